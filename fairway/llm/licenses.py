"""Find licence notices in texts with a generalised suffix automaton of licence wordings.

The automaton holds every run of words of all known wordings.  Reading a text word by word gives its matching
statistics: the longest run ending at each word that some wording contains too.  Long matches in the order of a
wording are chained over small gaps, and a chain that covers enough of the wording is a notice, even where names
were filled in or lines left out.  Short phrases are wordings that must stand complete.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from fairway.llm.words import NON_ALPHANUMERIC, word_hashes

#: Phrases that count wherever their words stand next to each other.
PHRASES = (
    ("cc-by", "cc by"),
    ("gpl", "general public license"),
    ("reserved", "all rights reserved"),
)

#: Customary notices of common licences.
NOTICES = (
    ("apache-2.0", "Licensed under the Apache License, Version 2.0"),
    ("apache-2.0", "you may not use this file except in compliance with the License. You may obtain a copy of the License at "
                   "http://www.apache.org/licenses/LICENSE-2.0"),
    ("bsd", "Redistribution and use in source and binary forms, with or without modification, are permitted provided that "
            "the following conditions are met"),
    ("cc-by", "This work is licensed under a Creative Commons Attribution 4.0 International License"),
    ("cc-by-sa", "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License"),
    ("gpl", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General "
            "Public License as published by the Free Software Foundation"),
    ("gpl", "licensed under the GNU General Public License, version 3"),
    ("lgpl", "under the terms of the GNU Lesser General Public License as published by the Free Software Foundation"),
    ("mit", "Released under the MIT License"),
    ("mit", "Licensed under the MIT License"),
    ("mit", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
            "documentation files (the \"Software\"), to deal in the Software without restriction"),
    ("mpl-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0"),
)


@dataclass(frozen=True)
class LicenseSettings:
    """A notice is a chain of matches of ``least_match`` words or more, at most ``gap`` words apart, that covers
    ``covered`` of its wording."""

    phrases: tuple[tuple[str, str], ...] = PHRASES
    notices: tuple[tuple[str, str], ...] = NOTICES
    least_match: int = 3
    gap: int = 12
    covered: float = 0.75


class Chain(NamedTuple):
    """Matches in the order of one wording: places in the text, the end in the wording, and the words covered."""

    start: int
    end: int
    wording_end: int
    words: int


class SuffixAutomaton:
    """All runs of words of several wordings; the states are classes of runs that end at the same places."""

    def __init__(self, wordings: Sequence[Sequence[int]]):
        self.next: list[dict[int, int]] = [{}]
        self.link, self.length = [-1], [0]
        self.ends: list[set[tuple[int, int]]] = [set()]
        for number, wording in enumerate(wordings):
            state = 0
            for place, word in enumerate(wording, 1):
                state = self._extend(state, word)
                self.ends[state].add((number, place))
        for state in sorted(range(1, len(self.link)), key=self.length.__getitem__, reverse=True):
            if self.link[state] > 0:
                self.ends[self.link[state]] |= self.ends[state]

    def _add(self, length: int, following: dict[int, int], link: int) -> int:
        self.next.append(following)
        self.link.append(link)
        self.length.append(length)
        self.ends.append(set())
        return len(self.link) - 1

    def _split(self, state: int, word: int) -> int:
        """The state of ``state``'s runs followed by ``word``, parted from longer runs that end at fewer places."""
        target = self.next[state][word]
        if self.length[target] == self.length[state] + 1:
            return target
        copy = self._add(self.length[state] + 1, dict(self.next[target]), self.link[target])
        self.link[target] = copy
        while state >= 0 and self.next[state].get(word) == target:
            self.next[state][word] = copy
            state = self.link[state]
        return copy

    def _extend(self, last: int, word: int) -> int:
        if word in self.next[last]:
            return self._split(last, word)
        new = self._add(self.length[last] + 1, {}, 0)
        while last >= 0 and word not in self.next[last]:
            self.next[last][word] = new
            last = self.link[last]
        if last >= 0:
            self.link[new] = self._split(last, word)
        return new

    def statistics(self, words: Sequence[int]) -> Iterator[tuple[int, int]]:
        """For every word, the state and length of the longest run ending there that a wording contains."""
        state = length = 0
        for word in words:
            while state and word not in self.next[state]:
                state = self.link[state]
                length = self.length[state]
            if word in self.next[state]:
                state, length = self.next[state][word], length + 1
            yield state, length


class LicenseScanner:
    """Finds the phrases and notices of ``settings`` in batches of texts."""

    def __init__(self, settings: LicenseSettings):
        self.settings = settings
        texts = [text for _, text in (*settings.phrases, *settings.notices)]
        parts = list(word_hashes(pa.array(texts, pa.string()), lower=True, separators=NON_ALPHANUMERIC))
        wordings = [part.hashes[a:b] for part in parts for a, b in zip(part.bounds[:-1], part.bounds[1:], strict=True)]
        self.known = np.unique(np.concatenate(wordings))
        wordings = [np.searchsorted(self.known, wording).tolist() for wording in wordings]
        self.sizes = list(map(len, wordings))
        self.automaton = SuffixAutomaton(wordings)
        self.phrases = self._phrases_of_states(wordings[: len(settings.phrases)])
        pairs = {a * len(self.known) + b for wording in wordings for a, b in zip(wording, wording[1:], strict=False)}
        self.pairs = np.array(sorted(pairs))

    def _phrases_of_states(self, phrases: list[list[int]]) -> list[tuple[int, ...]]:
        """For every state, the phrases that its longest run ends with."""
        automaton = self.automaton
        found: list[tuple[int, ...]] = [()] * len(automaton.link)
        for number, phrase in enumerate(phrases):
            *_, (state, _) = automaton.statistics(phrase)
            found[state] = (*found[state], number)
        for state in sorted(range(1, len(found)), key=automaton.length.__getitem__):
            found[state] += found[automaton.link[state]]
        return found

    def _runs(self, words: np.ndarray) -> Iterator[tuple[int, list[int]]]:
        """Start and words of every stretch in which all neighbouring words are neighbours in some wording too."""
        at = np.minimum(np.searchsorted(self.known, words), len(self.known) - 1)
        known = self.known[at] == words
        pairs = at[:-1] * len(self.known) + at[1:]
        linked = known[:-1] & known[1:]
        linked[linked] = self.pairs[np.minimum(np.searchsorted(self.pairs, pairs[linked]), len(self.pairs) - 1)] == pairs[linked]
        edges = np.flatnonzero(np.diff(np.concatenate([[False], linked, [False]]).astype(np.int8)))
        for start, end in zip(edges[::2].tolist(), edges[1::2].tolist(), strict=True):
            yield start, at[start : end + 1].tolist()

    def scan(self, words: np.ndarray) -> tuple[list[dict], list[dict]]:
        """Phrases (label, start) and notices (label, start, end, covered) in the hashed words of one text."""
        phrases, matches = [], []
        for start, run in self._runs(words) if len(words) > 1 else ():
            found = list(self.automaton.statistics(run))
            for place, (state, length) in enumerate(found, start + 1):
                for number in self.phrases[state]:
                    if self.sizes[number] <= length:
                        phrases.append({"label": self.settings.phrases[number][0], "start": place - self.sizes[number]})
                following = place - start
                longest = following == len(found) or found[following][1] <= length
                if longest and length >= self.settings.least_match:
                    matches.append((place, length, state))
        return phrases, self._notices(matches)

    def _notices(self, matches: list[tuple[int, int, int]]) -> list[dict]:
        settings, few = self.settings, len(self.settings.phrases)
        open_chains, found = defaultdict(list), defaultdict(list)
        for end, length, state in matches:
            for number, wording_end in self.automaton.ends[state]:
                if number < few:
                    continue
                chains = [chain for chain in open_chains[number] if end - length - chain.end <= settings.gap]
                best = Chain(end - length, end, wording_end, length)
                for chain in chains:
                    added = min(length, end - chain.end, wording_end - chain.wording_end)
                    if added > 0 and chain.words + added > best.words:
                        best = Chain(chain.start, end, wording_end, chain.words + added)
                open_chains[number] = [*chains, best]
                if best.words >= settings.covered * self.sizes[number]:
                    spans = found[number]
                    if spans and best.start < spans[-1].end:
                        spans[-1] = max(spans[-1], best, key=lambda chain: chain.words)
                    else:
                        spans.append(best)
        return self._apart([(number, chain) for number, spans in found.items() for chain in spans])

    def _apart(self, spans: list[tuple[int, Chain]]) -> list[dict]:
        """Of overlapping notices, the one with the most words in common with its wording."""
        apart: list[tuple[int, Chain]] = []
        for number, chain in sorted(spans, key=lambda span: (span[1].start, -span[1].words, span[0])):
            if not apart or chain.start >= apart[-1][1].end:
                apart.append((number, chain))
            elif chain.words > apart[-1][1].words:
                apart[-1] = (number, chain)
        labels = self.settings.notices
        return [
            {"label": labels[number - len(self.settings.phrases)][0], "start": chain.start, "end": chain.end, "covered": chain.words / self.sizes[number]}
            for number, chain in apart
        ]


@cache
def _scanner(settings: LicenseSettings) -> LicenseScanner:
    return LicenseScanner(settings)


def license_notices(text: Column, settings: LicenseSettings = LicenseSettings()) -> Column:
    """What each whole text says about its licence: a struct of ``n_words``, ``phrases`` and ``notices``.

    Words are runs of letters, digits and non-ASCII characters, with A to Z lowered.  ``phrases`` lists every place
    of every phrase (label, start), overlaps included; ``notices`` the covered stretches (label, start, end, covered
    share of the wording).  Places count words from 0, and ends are exclusive.  Null and empty texts have no words.
    """
    place = [("label", pa.string()), ("start", pa.int64())]
    kind = pa.struct([
        ("n_words", pa.int64()), ("phrases", pa.list_(pa.struct(place))),
        ("notices", pa.list_(pa.struct([*place, ("end", pa.int64()), ("covered", pa.float64())]))),
    ])

    @F.arrow_udf("struct<n_words: bigint, phrases: array<struct<label: string, start: bigint>>, "
                 "notices: array<struct<label: string, start: bigint, end: bigint, covered: double>>>")
    def scan(texts: pa.Array) -> pa.Array:
        scanner, rows = _scanner(settings), []
        for part in word_hashes(texts, lower=True, separators=NON_ALPHANUMERIC):
            for start, end in zip(part.bounds[:-1], part.bounds[1:], strict=True):
                phrases, notices = scanner.scan(part.hashes[start:end])
                rows.append({"n_words": int(end - start), "phrases": phrases, "notices": notices})
        return pa.array(rows, kind)

    return scan(text)
