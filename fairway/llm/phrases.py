"""Mine phrases whose words occur together more often than their parts suggest, by dynamic itemset counting.

The texts are dealt into shards that are scanned in a cycle.  A scan counts runs of several lengths at once: a run
joins in as soon as both of its parts (without the last and without the first word) have reached the threshold, in
the middle of a cycle if need be, and stays until it has been counted for one full cycle.  Scans go on until nothing
new reaches the threshold.

While scanning, runs share hashed counters, which can only count too much.  Which counters have reached the
threshold is sent to the tasks as bitmaps of a fixed size.  At the end the runs behind these counters are counted by
their text, which makes every number exact.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property
from uuid import uuid4
from zlib import compress, decompress

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fairway.llm.words import Words, mix, window_hashes, word_hashes
from fairway.session import cut_lineage, ensure_checkpoint_dir

#: Bytes that end a piece of text; no phrase crosses them.
BREAKS = np.isin(np.arange(256), [*b".,;:!?", *range(0x0A, 0x0E)])
#: Bytes between words.
SEPARATORS = BREAKS | np.isin(np.arange(256), [0x20, 0x09])

#: Positions in one bitmap of Spark's bitmap functions.
BITMAP_BITS = 32768


@dataclass(frozen=True)
class PhraseSettings:
    """Phrases have 2 to ``longest`` words and occur ``threshold`` times; the ``top`` of each language are reported.

    Counters have ``key_bits`` bits, which bounds the bitmaps; a task holds ``held_runs`` runs before it counts them.
    """

    threshold: int = 100
    longest: int = 5
    top: int = 2000
    shards: int = 3
    key_bits: int = 24
    held_runs: int = 1 << 20


class Bitmaps:
    """Which counters of each length have reached the threshold, and which of them within the last cycle.

    They travel compressed, because few counters of a small corpus are set.
    """

    def __init__(self, settings: PhraseSettings, rows: list):
        size = max(1, (1 << settings.key_bits) // BITMAP_BITS) * BITMAP_BITS // 8
        sets: dict[tuple[int, bool], np.ndarray] = {}
        for length, recent, bucket, bits in rows:
            packed = sets.setdefault((length, recent), np.zeros(size, dtype=np.uint8))
            packed[(bucket - 1) * BITMAP_BITS // 8 :][: len(bits)] |= np.frombuffer(bits, dtype=np.uint8)
        self.packed = {key: compress(bits.tobytes(), 1) for key, bits in sets.items()}

    @cached_property
    def sets(self) -> dict[tuple[int, bool], np.ndarray]:
        return {key: np.frombuffer(decompress(bits), dtype=np.uint8) for key, bits in self.packed.items()}

    def has(self, length: int, keys: np.ndarray, recent: bool = False) -> np.ndarray:
        packed = self.sets.get((length, recent))
        if packed is None:
            return np.zeros(len(keys), dtype=bool)
        return (packed[keys >> 3] >> (keys & 7).astype(np.uint8)) & 1 > 0


class Runs:
    """Runs of words in consecutive texts, none across the end of a piece."""

    def __init__(self, part: Words, salts: np.ndarray, settings: PhraseSettings):
        self.part, self.shift = part, np.uint64(64 - settings.key_bits)
        self.text = np.repeat(np.arange(len(part.bounds) - 1), np.diff(part.bounds)) + part.first
        self.piece = np.cumsum(BREAKS[part.data])[part.starts] + self.text if len(part.starts) else part.starts
        self.salt = salts[self.text]

    def hashes(self, length: int) -> np.ndarray:
        """Hash of the run of ``length`` words from each word on, told apart by language."""
        windows = window_hashes(self.part.hashes, length)
        return mix(windows + self.salt[: len(windows)])

    def whole(self, length: int) -> np.ndarray:
        """Whether the run from each word on lies within one piece."""
        return self.piece[length - 1 :] == self.piece[: max(0, len(self.piece) - length + 1)]

    def keys(self, length: int) -> np.ndarray:
        return (self.hashes(length) >> self.shift).astype(np.int64)


def _runs(batch: pa.RecordBatch, settings: PhraseSettings) -> Iterator[Runs]:
    salts = batch["salt"].to_numpy(zero_copy_only=False).astype(np.int64).view(np.uint64)
    for part in word_hashes(batch["text"], lower=True, separators=SEPARATORS):
        yield Runs(part, salts, settings)


def _count_keys(settings: PhraseSettings, known: Bitmaps, words: bool):
    """Count the active runs of a shard by counter: all words, and runs whose parts have reached the threshold."""

    def flush(held: list[np.ndarray]) -> pa.RecordBatch:
        codes, counts = np.unique(np.concatenate(held), return_counts=True)
        return pa.RecordBatch.from_arrays([pa.array(codes), pa.array(counts)], names=["code", "total"])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for batch in batches:
            for runs in _runs(batch, settings):
                active = [runs.keys(1) + (1 << settings.key_bits)] if words else []
                for length in range(2, settings.longest + 1):
                    if (length - 1, True) not in known.sets:
                        continue
                    parts = runs.keys(length - 1)
                    reached, new = known.has(length - 1, parts), known.has(length - 1, parts, recent=True)
                    counted = np.flatnonzero(reached[:-1] & reached[1:] & (new[:-1] | new[1:]) & runs.whole(length))
                    active.append(runs.keys(length)[counted] + (length << settings.key_bits))
                held += active
                size += sum(map(len, active))
                if size >= settings.held_runs:
                    yield flush(held)
                    held, size = [], 0
        if size:
            yield flush(held)

    return count


def _bitmaps(counters: DataFrame, scan: int, settings: PhraseSettings) -> Bitmaps:
    """The counters that have reached the threshold; at most two bitmaps of a fixed size per length."""
    reached = counters.where("reached IS NOT NULL").select(
        F.shiftright("code", settings.key_bits).alias("length"),
        F.explode(F.when(F.col("reached") > scan - settings.shards, F.array(F.lit(False), F.lit(True))).otherwise(F.array(F.lit(False)))).alias("recent"),
        (F.col("code") % (1 << settings.key_bits) + 1).alias("at"),
    )
    packed = reached.groupBy("length", "recent", F.bitmap_bucket_number("at").alias("bucket"))
    return Bitmaps(settings, packed.agg(F.bitmap_construct_agg(F.bitmap_bit_position("at"))).collect())


def _reached_counters(shards: DataFrame, folder: str, settings: PhraseSettings) -> Bitmaps:
    """Scan the shards in a cycle until no run that may be frequent is left to count."""
    spark, scan = shards.sparkSession, 0
    counters, known = None, Bitmaps(settings, [])
    while scan < settings.shards or any(recent and length < settings.longest for length, recent in known.packed):
        texts = shards.where(F.col("shard") == scan % settings.shards).select("text", "salt")
        found = texts.mapInArrow(_count_keys(settings, known, scan < settings.shards), "code bigint, total bigint")
        found = found.select("code", "total", F.lit(scan).alias("last"), F.lit(None).cast("int").alias("reached"))
        merged = (found if counters is None else found.union(counters)).groupBy("code").agg(
            F.sum("total").alias("total"), F.max("last").alias("last"), F.min("reached").alias("reached"))
        enough = F.col("total") >= settings.threshold
        merged = merged.withColumn("reached", F.coalesce("reached", F.when(enough, F.lit(scan))))
        # A run last seen a full cycle ago has been counted completely.
        merged.where(enough | (F.col("last") > scan - settings.shards)).write.parquet(f"{folder}/scan-{scan}")
        counters = spark.read.parquet(f"{folder}/scan-{scan}")
        known = _bitmaps(counters, scan, settings)
        scan += 1
    return known


def _count_texts(settings: PhraseSettings, known: Bitmaps):
    """Count the runs behind the reached counters by their text, and all words of each language (as length 0)."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            langs, held, size = batch["lang"], [], 0
            words = np.zeros(len(langs), dtype=np.int64)
            for runs in _runs(batch, settings):
                words[runs.part.first :][: len(runs.part.bounds) - 1] = np.diff(runs.part.bounds)
                for length in range(1, settings.longest + 1):
                    at = np.flatnonzero(known.has(length, runs.keys(length)) & runs.whole(length))
                    held.append((runs, length, at, runs.hashes(length)[at]))
                    size += len(at)
                if size >= settings.held_runs:
                    yield _texts(held, langs)
                    held, size = [], 0
            if size:
                yield _texts(held, langs)
            by_lang = pa.table({"lang": langs, "words": words}).group_by("lang").aggregate([("words", "sum")])
            columns = [by_lang["lang"].combine_chunks(), pa.array([""] * len(by_lang)), pa.array([0] * len(by_lang), pa.int32())]
            yield pa.RecordBatch.from_arrays([*columns, by_lang["words_sum"].combine_chunks()], names=["lang", "phrase", "words", "n"])

    return count


def _texts(held: list[tuple[Runs, int, np.ndarray, np.ndarray]], langs: pa.Array) -> pa.RecordBatch:
    """One row per distinct run: its language, its words joined by single spaces, their number and its count."""
    hashes = np.concatenate([part[3] for part in held])
    groups = np.repeat(np.arange(len(held)), [len(part[3]) for part in held])
    places = np.concatenate([part[2] for part in held])
    _, first, counts = np.unique(hashes, return_index=True, return_counts=True)
    phrases, lengths, texts = [], [], []
    for group, place in zip(groups[first].tolist(), places[first].tolist(), strict=True):
        runs, length, _, _ = held[group]
        part = runs.part
        written = part.data[part.starts[place] : part.ends[place + length - 1]].tobytes()
        phrases.append(b" ".join(written.lower().split()).decode())
        lengths.append(length)
        texts.append(runs.text[place])
    columns = [langs.take(pa.array(texts, pa.int64())), pa.array(phrases, pa.string()), pa.array(lengths, pa.int32()), pa.array(counts, pa.int64())]
    return pa.RecordBatch.from_arrays(columns, names=["lang", "phrase", "words", "n"])


def frequent_runs(docs: DataFrame, settings: PhraseSettings = PhraseSettings()) -> DataFrame:
    """Runs of 1 to ``longest`` words that occur ``threshold`` times in a language: lang, phrase, words and n.

    A row with 0 words and an empty phrase holds the number of all words of each language.
    """
    folder = f"{ensure_checkpoint_dir(docs.sparkSession)}/phrases-{uuid4().hex}"
    lang = F.coalesce(docs["lang"], F.lit("und"))
    texts = docs.select(lang.alias("lang"), "text").where("text IS NOT NULL")
    shard = F.monotonically_increasing_id() % settings.shards
    texts.select("lang", "text", F.xxhash64("lang").alias("salt"), shard.alias("shard")).write.partitionBy("shard").parquet(f"{folder}/texts")
    shards = docs.sparkSession.read.schema("lang string, text string, salt bigint, shard int").parquet(f"{folder}/texts")
    known = _reached_counters(shards, folder, settings)
    counted = shards.select("lang", "text", "salt").mapInArrow(_count_texts(settings, known), "lang string, phrase string, words int, n bigint")
    return counted.groupBy("lang", "phrase", "words").agg(F.sum("n").alias("n")).where((F.col("words") == 0) | (F.col("n") >= settings.threshold))


def _joined(words: str, start: Column | int, count: Column) -> Column:
    return F.array_join(F.slice(words, start, count), " ")


def rank_phrases(runs: DataFrame, settings: PhraseSettings = PhraseSettings()) -> DataFrame:
    """Score the phrases among ``runs`` (as from :func:`frequent_runs`) and return the best of each language.

    A cut parts a phrase in two; its score is 1000 * a * n / (l * r), rounded down, for the counts a of the phrase, n
    of all words, and l and r of the two parts.  The phrase's score is the lowest of its cuts', the first of equals.
    A phrase that only occurs inside one longer phrase is left out.
    """
    big = "decimal(38,0)"
    phrases = runs.where("words >= 2").select("lang", "phrase", "words", F.col("n").alias("a"))
    longer = phrases.where("words >= 3").select("lang", "a", F.split("phrase", " ").alias("list"), "words")
    inner = F.explode(F.array(_joined("list", 1, F.col("words") - 1), _joined("list", 2, F.col("words") - 1)))
    outer = longer.select("lang", inner.alias("phrase"), "a").groupBy("lang", "phrase").agg(F.max("a").alias("within"))
    apart = phrases.join(outer, ["lang", "phrase"], "left").where("within IS NULL OR within < a").drop("within")

    cut = apart.withColumn("list", F.split("phrase", " ")).withColumn("k", F.explode(F.sequence(F.lit(1), F.col("words") - 1)))
    cut = cut.select("lang", "phrase", "a", "k", _joined("list", 1, F.col("k")).alias("left"), _joined("list", F.col("k") + 1, F.col("words")).alias("right"))
    parts = runs.where("words >= 1")
    cut = cut.join(parts.select("lang", F.col("phrase").alias("left"), F.col("n").alias("l")), ["lang", "left"])
    cut = cut.join(parts.select("lang", F.col("phrase").alias("right"), F.col("n").alias("r")), ["lang", "right"])
    cut = cut.join(runs.where("words = 0").select("lang", "n"), "lang")
    above = F.lit(1000).cast("decimal(4,0)") * F.col("a").cast("decimal(19,0)") * F.col("n").cast("decimal(19,0)")
    below = F.col("l").cast("decimal(19,0)") * F.col("r").cast("decimal(19,0)")
    cut = cut.withColumns({"above": above.cast(big), "below": below.cast(big)}).withColumn("score", F.expr("above div below"))
    lowest = cut.groupBy("lang", "phrase", "a", "n").agg(F.min(F.struct("score", "k", "l", "r")).alias("cut"))
    best = Window.partitionBy("lang").orderBy(F.col("cut.score").desc(), F.col("a").desc(), "phrase")
    ranked = lowest.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= settings.top)
    return ranked.select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "cut.l", "cut.r", "n", "cut.score")


def collocations(docs: DataFrame, settings: PhraseSettings = PhraseSettings()) -> DataFrame:
    """The phrases of each language in ``docs`` (lang, text) that stand out most, with the counts behind them.

    A to Z are lowered, and texts end in pieces at punctuation and line breaks.  A null language counts as ``und``;
    null and empty texts have no words; every row counts, repeated ones too.  An empty table gives an empty result.
    """
    return rank_phrases(cut_lineage(frequent_runs(docs, settings)), settings)
