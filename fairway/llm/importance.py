"""Draw the documents that resemble a target collection, by importance resampling over hashed word n-grams.

An untrained pre-tokeniser splits each text into words with their offsets.  Every run of neighbouring words is the
stretch of text from the first word's start to the last one's end, and counts in one of a fixed number of buckets.
Comparing the buckets of all documents with those of the target texts gives each bucket a gain; a document's weight
is the mean gain of its runs.  Seeded Gumbel noise turns the highest scores into a draw without replacement.
"""

from __future__ import annotations

import re
from dataclasses import dataclass
from math import floor, log
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from tokenizers import Regex, pre_tokenizers

from fairway.functions.ranking import with_ordinal
from fairway.session import cut_lineage

#: Characters between words: all ASCII characters other than small letters and digits.
GAP = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


@dataclass(frozen=True)
class ImportanceSettings:
    """Runs have 1 to ``longest`` words; ``percent`` of the documents with ``least_words`` words are drawn."""

    longest: int = 2
    buckets: int = 10_000
    least_words: int = 20
    percent: int = 25
    seed: int = 7


def run_buckets(text: Column, settings: ImportanceSettings = ImportanceSettings()) -> Column:
    """Words of each text (``words``, null: 0) and the bucket of each of its runs (``buckets``, repeats included)."""

    @F.arrow_udf("struct<words: bigint, buckets: array<int>>")
    def hashed(texts: pa.Array) -> pa.Array:
        split = pre_tokenizers.Split(Regex(GAP), "removed")
        counts, sizes, found = [], [], []
        for value in texts:
            # Only A to Z are lowered.  One space between words makes a run's text equal to its words joined by spaces.
            plain = re.sub(GAP, " ", (value.as_py() or "").encode().lower().decode())
            offsets = [place for _, place in split.pre_tokenize_str(plain)]
            runs = [
                crc32(plain[first[0] : last[1]].encode()) % settings.buckets
                for length in range(settings.longest)
                for first, last in zip(offsets, offsets[length:], strict=False)
            ]
            counts.append(len(offsets))
            sizes.append(len(runs))
            found.append(np.array(runs, dtype=np.int32))
        places = np.concatenate([[0], np.cumsum(sizes)]).astype(np.int32)
        buckets = pa.ListArray.from_arrays(places, np.concatenate([np.empty(0, dtype=np.int32), *found]))
        return pa.StructArray.from_arrays([pa.array(counts, pa.int64()), buckets], ["words", "buckets"])

    return hashed(text)


def histogram(runs: DataFrame, settings: ImportanceSettings) -> list[int]:
    """How many runs of the whole table lie in each bucket; the result has one number per bucket."""
    counts = runs.select(F.explode("buckets").alias("bucket")).groupBy("bucket").count().collect()
    held = dict(map(tuple, counts))
    return [held.get(bucket, 0) for bucket in range(settings.buckets)]


def bucket_gains(source: list[int], target: list[int]) -> np.ndarray:
    """Thousandths of the log ratio of each bucket's share of the target to its share of the source, rounded down."""
    total, wanted, buckets = float(sum(source)), float(sum(target)), len(source)
    return np.array([
        floor(1000 * log((t + 1.0) * (total + buckets) / ((s + 1.0) * (wanted + buckets)))) for s, t in zip(source, target, strict=True)
    ])


def _gain_sums(gains: np.ndarray):
    @F.arrow_udf("bigint")
    def total(buckets: pa.Array) -> pa.Array:
        sums = np.concatenate([[0], np.cumsum(gains[buckets.flatten().to_numpy()])])
        places = buckets.offsets.to_numpy()
        return pa.array(sums[places[1:] - places[0]] - sums[places[:-1] - places[0]], pa.int64())

    return total


def resample(docs: DataFrame, target: DataFrame, settings: ImportanceSettings = ImportanceSettings()) -> DataFrame:
    """Weigh every row of ``docs`` (doc_id, text) by its likeness to the texts of ``target`` (text), and draw some.

    Returns doc_id, n_words, n_features (runs of words), weight, score and rank, which is null for rows that are not
    drawn.  Ties go to the smaller doc_id.  Null and empty texts have no runs and weight 0.  An empty target is
    allowed: all texts are then unlike it.  A row delivered twice counts and is drawn twice.  The runs' buckets are
    stored once, so texts are read and split a single time.
    """
    hashed = docs.select("doc_id", run_buckets(F.col("text"), settings).alias("runs")).select("doc_id", "runs.*")
    hashed = cut_lineage(hashed)
    wanted = target.select(run_buckets(F.col("text"), settings).alias("runs")).select("runs.buckets")
    gains = bucket_gains(histogram(hashed, settings), histogram(wanted, settings))

    size = F.size("buckets").cast("long")
    weight = F.when(size > 0, F.floor(_gain_sums(gains)("buckets").cast("decimal(20,0)") / size)).otherwise(0).cast("long")
    drawn_number = F.conv(F.substring(F.sha2(F.concat(F.lit(f"{settings.seed}:"), F.col("doc_id").cast("string")), 256), 1, 8), 16, 10)
    noise = F.floor(-1000 * F.log(-F.log((drawn_number.cast("double") + 0.5) / 4294967296.0)))
    eligible = F.col("words") >= settings.least_words
    scored = hashed.select("doc_id", F.col("words").alias("n_words"), size.alias("n_features"), weight.alias("weight"), eligible.alias("eligible"))
    scored = cut_lineage(scored.withColumn("score", F.col("weight") + noise))
    draws = scored.where("eligible").count() * settings.percent // 100
    placed = with_ordinal(scored, "eligible", [("score", True), ("doc_id", False)], "place", "long")
    rank = F.when(F.col("eligible") & (F.col("place") <= draws), F.col("place"))
    return placed.select("doc_id", "n_words", "n_features", "weight", "score", rank.alias("rank"))
