"""Phrases, licence notices and importance resampling against plain versions, on small texts made up for the tests."""

from __future__ import annotations

import hashlib
import math
import random
import re
import zlib
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from fairway.llm import importance, licenses, phrases

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
LOWER = {upper: upper + 32 for upper in range(65, 91)}


def texts(count: int) -> list[str | None]:
    """Made-up prose with frequent phrases, runs of one word, punctuation, odd spaces and non-ASCII letters."""
    pick = random.Random(4)
    words = ["the", "The", "of", "new", "york", "city", "café", "É", "a\x00b", "x1", "ko", "lu"]
    found: list[str | None] = [None, "", " \t\n", ".", "one", "the the the the the the"]
    for _ in range(count):
        some = []
        for _ in range(pick.randint(1, 60)):
            some.append(pick.choice(words[: pick.randint(1, 12)]) if pick.random() < 0.8 else "new york  city\tof")
            some.append(pick.choice([" ", " ", " ", "  ", "\t", ", ", ".\n", "\r", " ?"]))
        found.append("".join(some))
    return found


def brute_phrases(docs, threshold: int, longest: int, top: int):
    counts, totals = defaultdict(Counter), Counter()
    for lang, text in docs:
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", (text or "").translate(LOWER)):
            words = re.findall(r"[^\x20\x09]+", piece)
            totals[lang or "und"] += len(words)
            for k in range(1, longest + 1):
                counts[lang or "und"].update(tuple(words[i : i + k]) for i in range(len(words) - k + 1))
    for lang, found in counts.items():
        frequent = {p: a for p, a in found.items() if len(p) > 1 and a >= threshold}
        rows = []
        for phrase, a in frequent.items():
            inside = any(b >= a and len(q) > len(phrase) and any(q[i : i + len(phrase)] == phrase for i in range(len(q))) for q, b in frequent.items())
            if not inside:
                cuts = [(1000 * a * totals[lang] // (found[phrase[:k]] * found[phrase[k:]]), k) for k in range(1, len(phrase))]
                score, k = min(cuts)
                rows.append((-score, -a, " ".join(phrase).encode(), found[phrase[:k]], found[phrase[k:]]))
        for rank, (score, a, phrase, l, r) in enumerate(sorted(rows)[:top], 1):
            yield lang, rank, phrase.decode(), -a, l, r, totals[lang], -score


@pytest.mark.parametrize("key_bits", [24, 15])
def test_phrases_match_all_runs(spark, key_bits):
    docs = [(["en", None, "fr"][i % 3], text, "extra") for i, text in enumerate(texts(150))]
    table = spark.createDataFrame(docs, "lang string, text string, shard string").repartition(5)
    settings = phrases.PhraseSettings(threshold=12, top=40, key_bits=key_bits, held_runs=500)
    found = phrases.collocations(table, settings)
    assert {tuple(r) for r in found.collect()} == set(brute_phrases([d[:2] for d in docs], 12, 5, 40))


def test_phrase_scores_exceed_64_bits(spark):
    n, a, left, right = 9 * 10**15, 7 * 10**12 + 1, 3 * 10**14 + 7, 8 * 10**13 + 9
    rows = [("en", "", 0, n), ("en", "new york", 2, a), ("en", "new", 1, left), ("en", "york", 1, right)]
    found = phrases.rank_phrases(spark.createDataFrame(rows, "lang string, phrase string, words int, n long")).first()
    assert found.score == 1000 * a * n // (left * right)


def test_phrases_of_an_empty_table(spark):
    for rows in ([], [(None, None), ("en", "")]):
        assert phrases.collocations(spark.createDataFrame(rows, "lang string, text string")).count() == 0


def test_phrase_places_match_a_plain_search(spark):
    pick = random.Random(8)
    words = ["CC", "by", "all", "rights", "reserved", "General", "public", "license", "gnu", "É", "the", "3"]
    docs = [(i, " ".join(pick.choice(words) + pick.choice(["", "-", ",", "\n"]) for _ in range(pick.randint(0, 400)))) for i in range(60)]
    docs += [(900, None), (901, ""), (902, "cc by cc by"), (903, "public license " * 3000 + "general public license")]
    expected = {}
    for i, text in docs:
        some = WORD.findall((text or "").translate(LOWER))
        places = [(label, at) for label, phrase in licenses.PHRASES for at in range(len(some)) if some[at : at + len(phrase.split())] == phrase.split()]
        expected[i] = (len(some), sorted(places))
    table = spark.createDataFrame(docs, "doc_id long, text string")
    found = table.select("doc_id", licenses.license_notices(F.col("text")).alias("f")).collect()
    assert {r.doc_id: (r.f.n_words, sorted(map(tuple, r.f.phrases))) for r in found} == expected


def longest_runs(words, wordings):
    """For every word, the longest run ending there that stands in some wording."""
    runs = {tuple(w[i:j]) for w in wordings for i in range(len(w)) for j in range(i + 1, len(w) + 1)}
    return [max((k for k in range(end + 1) if tuple(words[end - k : end]) in runs), default=0) for end in range(1, len(words) + 1)]


def test_matching_statistics_match_all_runs():
    pick = random.Random(2)
    wordings = [[pick.randint(0, 3) for _ in range(pick.randint(1, 30))] for _ in range(6)]
    automaton = licenses.SuffixAutomaton(wordings)
    words = [pick.randint(0, 4) for _ in range(400)]
    found = list(automaton.statistics(words))
    assert [length for _, length in found] == longest_runs(words, wordings)
    for end, (state, length) in enumerate(found, 1):
        places = {(n, j) for n, w in enumerate(wordings) for j in range(length, len(w) + 1) if length and w[j - length : j] == words[end - length : end]}
        assert automaton.ends[state] == places


def test_notices_with_changes(spark):
    mit = licenses.NOTICES[10][1]
    changed = mit.replace("to any person obtaining a copy", "to every one who obtains a copy").upper()
    share_alike = licenses.NOTICES[4][1]
    docs = [(1, f"Some words. {mit} More."), (2, changed), (3, share_alike), (4, "the software of the person is free of charge"),
            (5, "Released under the MIT License. " * 3), (6, "This work is in the terms of use.")]
    table = spark.createDataFrame(docs, "doc_id long, text string")
    found = {r.doc_id: r.f.notices for r in table.select("doc_id", licenses.license_notices(F.col("text")).alias("f")).collect()}
    assert [[n.label for n in found[i]] for i in range(1, 7)] == [["mit"], ["mit"], ["cc-by-sa"], [], ["mit"] * 3, []]
    assert (found[1][0].start, found[1][0].end, found[1][0].covered) == (2, 2 + len(WORD.findall(mit.translate(LOWER))), 1.0)
    assert 0.75 <= found[2][0].covered < 1


def test_draw_matches_a_plain_version(spark):
    docs = [(i, text) for i, text in enumerate(texts(200))] + [(5000, "new york " * 20_000), (7, "the same id"), (7, "the same id")]
    target = ["New York City, new york!", None, "café of É"]
    features = lambda text: [" ".join(w[i : i + k]) for w in [WORD.findall((text or "").translate(LOWER))] for k in (1, 2) for i in range(len(w) - k + 1)]
    bucket = lambda feature: zlib.crc32(feature.encode()) % 10_000
    source, wanted = (Counter(bucket(f) for text in some for f in features(text)) for some in ([t for _, t in docs], target))
    S, T = source.total(), wanted.total()
    gain = lambda b: math.floor(1000 * math.log((wanted[b] + 1) * (S + 10_000) / ((source[b] + 1) * (T + 10_000))))
    expected = []
    for i, text in docs:
        gains = [gain(bucket(f)) for f in features(text)]
        weight = sum(gains) // len(gains) if gains else 0
        h = int(hashlib.sha256(f"7:{i}".encode()).hexdigest()[:8], 16)
        noise = math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296)))
        expected.append((i, len(WORD.findall((text or "").translate(LOWER))), len(gains), weight, weight + noise))
    ranked = sorted((row for row in expected if row[1] >= 20), key=lambda row: (-row[4], row[0]))
    ranks = {row[0]: rank for rank, row in enumerate(ranked[: len(ranked) * 25 // 100], 1)}
    table = spark.createDataFrame(docs, "doc_id long, text string").repartition(4)
    found = importance.resample(table, spark.createDataFrame([(t,) for t in target], "text string")).collect()
    assert sorted(map(str, map(tuple, found))) == sorted(str((*row, ranks.get(row[0]))) for row in expected)


def test_draw_from_empty_tables(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert importance.resample(docs, docs).count() == 0
    assert importance.resample(spark.createDataFrame([(1, None)], docs.schema), docs).first().weight == 0
