"""Remove passages that repeat across documents, found by level-wise doubling of word windows.

The first level looks at windows of a quarter of the passage length.  Of every run of windows that one passage can
hold it takes the one with the smallest hash, so that equal passages always show the same windows while only a few
per cent of all positions are looked at.  Only where a window repeats in another document are windows of twice its
length looked at, and so on, until no window repeats or the next length is the passage's own.  Windows of half that
length are extended to both sides by as much as a passage around them can hold.  Where the extended window repeats as
well, so do all passages in it.  Where it differs, every passage of full length around the window is compared.  Hashes
and positions are shuffled; texts move only for documents with a repeated window.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fairway.llm.selection import one_row_per_id, with_ids
from fairway.llm.words import mix, window_hashes, word_hashes
from fairway.session import cut_lineage

WINDOWS = "array<struct<hash: bigint, place: int>>"


def _running_minimum(values: np.ndarray, width: int) -> np.ndarray:
    """Smallest value of every run of ``width`` neighbours, built by doubling shorter runs."""
    low, done = values, 1
    while done < width:
        step = min(done, width - done)
        low = np.minimum(low[: len(low) - step], low[step:])
        done += step
    return low


def chosen_windows(hashes: np.ndarray, width: int) -> np.ndarray:
    """Places of windows that are the smallest of some run of ``width`` neighbours."""
    if len(hashes) < width:
        return np.empty(0, dtype=np.int64)
    low = _running_minimum(hashes, width)
    ends = np.zeros(width - 1, dtype=np.uint64)
    highest = ~_running_minimum(~np.concatenate([ends, low, ends]), width)
    return np.flatnonzero(highest == hashes)


def _window_lists(hashes: list[np.ndarray], places: list[np.ndarray]) -> pa.Array:
    offsets = pa.array(np.cumsum([0, *map(len, places)]), pa.int32())
    values = [np.concatenate(x) if x else np.empty(0) for x in (hashes, places)]
    columns = [pa.array(values[0].astype(np.uint64).view(np.int64)), pa.array(values[1].astype(np.int32))]
    return pa.ListArray.from_arrays(offsets, pa.StructArray.from_arrays(columns, names=["hash", "place"]))


def window_lengths(window: int) -> list[int]:
    """Lengths of the levels below ``window``: its quarter and its half."""
    return [length for length in (window // 4, window // 2) if length]


def _first_level(length: int, window: int):
    """Word count, digest of the words joined by single spaces, and the chosen windows of ``length`` words."""

    @F.arrow_udf(f"struct<n_words: bigint, digest: binary, windows: {WINDOWS}>")
    def level(texts: pa.Array) -> pa.Array:
        counts, hashes, places = [], [], []
        for part in word_hashes(texts):
            for start, end in zip(part.bounds[:-1], part.bounds[1:], strict=True):
                counts.append(int(end - start))
                short = mix(window_hashes(part.hashes[start:end], length))
                places.append(chosen_windows(short, window - length + 1))
                hashes.append(short[places[-1]])
        digests = [hashlib.sha256(b" ".join((text.as_py() or "").encode().split())).digest() for text in texts]
        columns = [pa.array(counts, pa.int64()), pa.array(digests, pa.binary()), _window_lists(hashes, places)]
        return pa.StructArray.from_arrays(columns, names=["n_words", "digest", "windows"])

    return level


def _longer_level(before: int, length: int, window: int):
    """The chosen windows of ``length`` words that share a passage with a repeated window of ``before`` words."""

    @F.arrow_udf(WINDOWS)
    def level(texts: pa.Array, repeated: pa.Array) -> pa.Array:
        hashes, places = [], []
        for part in word_hashes(texts):
            for row, (start, end) in enumerate(zip(part.bounds[:-1], part.bounds[1:], strict=True), part.first):
                longer = mix(window_hashes(part.hashes[start:end], length))
                at, chosen = repeated[row].values.field("place").to_numpy(), chosen_windows(longer, window - length + 1)
                near = _covered(at + before - window, at + window - length + 1, len(longer))
                places.append(chosen[near[chosen]])
                hashes.append(longer[places[-1]])
        return _window_lists(hashes, places)

    return level


def _extended_level(window: int):
    """The repeated half-length windows with the hash of all that full-length windows around them can hold."""
    half, rest = window // 2, window - window // 2

    @F.arrow_udf("array<struct<hash: bigint, around: bigint, place: int>>")
    def level(texts: pa.Array, repeated: pa.Array) -> pa.Array:
        around, margin = [], np.zeros(rest, dtype=np.uint64)
        for part in word_hashes(texts):
            for row, (start, end) in enumerate(zip(part.bounds[:-1], part.bounds[1:], strict=True), part.first):
                extended = window_hashes(np.concatenate([margin, part.hashes[start:end], margin]), half + 2 * rest)
                around.append(mix(extended[repeated[row].values.field("place").to_numpy()]))
        flat = repeated.flatten()
        columns = [flat.field("hash"), pa.array(np.concatenate(around).view(np.int64)), flat.field("place")]
        offsets = pa.array(np.cumsum([0, *map(len, around)]), pa.int32())
        return pa.ListArray.from_arrays(offsets, pa.StructArray.from_arrays(columns, names=["hash", "around", "place"]))

    return level


def _full_level(window: int):
    """All full-length windows that hold one of the half-length windows at ``places``, with a second hash."""

    @F.arrow_udf("array<struct<hash: bigint, check: bigint, place: int>>")
    def level(texts: pa.Array, halves: pa.Array) -> pa.Array:
        hashes, checks, places = [], [], []
        for part in word_hashes(texts):
            for row, (start, end) in enumerate(zip(part.bounds[:-1], part.bounds[1:], strict=True), part.first):
                full = mix(window_hashes(part.hashes[start:end], window))
                second = window_hashes(mix(part.hashes[start:end] + np.uint64(1)), window)
                at = halves[row].values.to_numpy()
                places.append(np.flatnonzero(_covered(at - (window - window // 2), at + 1, len(full))))
                hashes.append(full[places[-1]])
                checks.append(second[places[-1]])
        windows = _window_lists(hashes, places)
        check = pa.array(np.concatenate([np.empty(0, dtype=np.uint64), *checks]).view(np.int64))
        columns = [windows.values.field("hash"), check, windows.values.field("place")]
        return pa.ListArray.from_arrays(windows.offsets, pa.StructArray.from_arrays(columns, names=["hash", "check", "place"]))

    return level


def _covered(starts: np.ndarray, ends: np.ndarray, length: int) -> np.ndarray:
    """Which of ``length`` places lie in one of the ranges."""
    change = np.zeros(length + 1, dtype=np.int64)
    np.add.at(change, np.clip(starts, 0, length), 1)
    np.add.at(change, np.clip(ends, 0, length), -1)
    return np.cumsum(change[:-1]) > 0


def _without_ranges():
    """Number of words in the ranges (start, end), and the other words with their digest."""

    @F.arrow_udf("struct<n_removed: bigint, digest: binary, text: string>")
    def without(texts: pa.Array, ranges: pa.Array) -> pa.Array:
        removed, digests, kept = [], [], []
        for text, some in zip(texts, ranges, strict=True):
            words = np.array(text.as_py().encode().split(), dtype=object)
            covered = _covered(some.values.field("start").to_numpy(), some.values.field("end").to_numpy(), len(words))
            rest = b" ".join(words[~covered].tolist())
            removed.append(int(covered.sum()))
            digests.append(hashlib.sha256(rest).digest())
            kept.append(rest.decode())
        columns = [pa.array(removed, pa.int64()), pa.array(digests, pa.binary()), pa.array(kept, pa.string())]
        return pa.StructArray.from_arrays(columns, names=["n_removed", "digest", "text"])

    return without


def _repeated_windows(windows: DataFrame) -> DataFrame:
    """The ``windows`` (doc_id, hash, place) that several documents hold, as one list for each document."""
    shared = windows.groupBy("hash").agg(F.min("doc_id").alias("low"), F.max("doc_id").alias("high")).where("low < high").select("hash")
    held = windows.join(cut_lineage(shared), "hash")
    return cut_lineage(held.groupBy("doc_id").agg(F.collect_list(F.struct("hash", "place")).alias("halves")))


def repeated_ranges(docs: DataFrame, first: DataFrame, window: int) -> DataFrame:
    """Ranges of words of each document in windows that also start in a document with a smaller id.

    ``first`` holds the chosen windows of the shortest length of ``docs``.  Returns doc_id and ``ranges``.
    """
    rest = window - window // 2
    texts, lengths = docs.select("doc_id", "text"), window_lengths(window)
    zones = _repeated_windows(first.select("doc_id", F.explode("windows").alias("half")).select("doc_id", "half.*"))
    for before, length in zip(lengths[:-1], lengths[1:], strict=True):
        longer = _longer_level(before, length, window)("text", "halves").alias("windows")
        found = cut_lineage(with_ids(texts, zones).join(zones, "doc_id").select("doc_id", longer))
        zones = _repeated_windows(found.select("doc_id", F.explode("windows").alias("half")).select("doc_id", "half.*"))

    extended = with_ids(texts, zones).join(zones, "doc_id").select("doc_id", _extended_level(window)("text", "halves").alias("halves"))
    extended = cut_lineage(extended).select("doc_id", F.explode("halves").alias("half")).select("doc_id", "half.*")
    kinds = cut_lineage(extended.groupBy("hash", "around").agg(F.min("doc_id").alias("low")))
    varied = kinds.groupBy("hash").count().where("count > 1").select("hash", F.lit(True).alias("varied"))
    judged = extended.join(cut_lineage(kinds.join(varied, "hash", "left")), ["hash", "around"])
    judged = cut_lineage(judged.where("low < doc_id or varied").select("doc_id", "place", (F.col("low") < F.col("doc_id")).alias("repeats")))
    whole = judged.where("repeats").select("doc_id", (F.col("place") - rest).alias("start"), (F.col("place") + window).alias("end"))

    places = cut_lineage(judged.where("not repeats").groupBy("doc_id").agg(F.collect_list("place").alias("places")))
    full = with_ids(texts, places).join(places, "doc_id").select("doc_id", F.explode(_full_level(window)("text", "places")).alias("full"))
    full = full.select("doc_id", "full.*")
    low = full.groupBy("hash", "check").agg(F.min("doc_id").alias("low"), F.max("doc_id").alias("high")).where("low < high")
    single = full.join(cut_lineage(low.drop("high")), ["hash", "check"]).where("low < doc_id").select("doc_id", F.col("place").alias("start"), (F.col("place") + window).alias("end"))
    return whole.union(single).groupBy("doc_id").agg(F.collect_list(F.struct("start", "end")).alias("ranges"))


def remove_repeats(docs: DataFrame, window: int = 50) -> DataFrame:
    """Remove every word of ``docs`` (doc_id, text) in a window that also starts in a document with a smaller id.

    Returns one row per document: doc_id, n_words, n_removed, ``digest`` (SHA-256 of the kept words joined by
    single spaces) and ``kept_text`` (null where nothing was removed, so that whole texts are not copied).
    Windows are judged on the input.  Null and short texts have no windows; an empty table gives an empty result.
    Of several rows with the same doc_id the one with the smallest text counts.
    """
    docs = one_row_per_id(docs.select("doc_id", "text"))
    level = _first_level(window_lengths(window)[0], window)
    first = cut_lineage(docs.select("doc_id", level("text").alias("first")).select("doc_id", "first.*"))
    ranges = cut_lineage(repeated_ranges(docs, first, window))
    texts = with_ids(docs.select("doc_id", "text"), ranges).join(ranges, "doc_id")
    changed = texts.select("doc_id", _without_ranges()("text", "ranges").alias("rest")).select("doc_id", "rest.*")
    changed = changed.select("doc_id", "n_removed", F.col("digest").alias("kept_digest"), F.col("text").alias("kept_text"))
    digest = F.coalesce("kept_digest", "digest").alias("digest")
    return first.join(changed, "doc_id", "left").select("doc_id", "n_words", F.coalesce("n_removed", F.lit(0)).alias("n_removed"), digest, "kept_text")
