"""Toxicity scores from FTRL-proximal logistic regression over hashed word n-grams and skip-grams.

A text's words are its runs of letters, with ASCII capitals folded.  Its features are the distinct single
words, word stems (the first bytes of each word), pairs of neighbours and pairs with one or two words
between them, each hashed into a fixed number of buckets.  Per-coordinate learning rates and an L1 penalty
leave few non-zero weights, so the model is a small table whatever the size of the corpus.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fairway.llm.words import NON_LETTERS, mix, word_hashes


@dataclass(frozen=True)
class ToxicitySettings:
    """Training and scoring parameters.

    ``sample_rows`` bounds the labelled rows that training reads (about that many, chosen by a hash of the
    id); scoring always covers every row.
    """

    buckets: int = 1 << 20
    stem_bytes: int = 5
    skips: tuple[int, ...] = (1, 2)
    sample_rows: int = 10_000
    epochs: int = 3
    alpha: float = 0.3
    beta: float = 1.0
    l1: float = 4.0
    l2: float = 0.01
    threshold: float = 0.3


@dataclass(frozen=True)
class ToxicityModel:
    """Non-zero weights by feature bucket, and the intercept."""

    settings: ToxicitySettings
    buckets: np.ndarray
    weights: np.ndarray
    intercept: float

    def dense(self) -> np.ndarray:
        """One weight per bucket."""
        out = np.zeros(self.settings.buckets, dtype=np.float32)
        out[self.buckets] = self.weights
        return out


def text_features(texts: pa.Array, settings: ToxicitySettings) -> Iterator[np.ndarray]:
    """Distinct feature buckets of each text, in order; none for a text without letters."""
    whole = word_hashes(texts, lower=True, separators=NON_LETTERS)
    stems = word_hashes(texts, lower=True, separators=NON_LETTERS, prefix=settings.stem_bytes)
    buckets = np.uint64(settings.buckets)
    for part, short in zip(whole, stems, strict=True):
        stem = mix(short.hashes + np.uint64(1))
        for start, end in zip(part.bounds[:-1], part.bounds[1:], strict=True):
            words = part.hashes[start:end]
            grams = [words, stem[start:end]]
            for gap in (1, *(1 + skip for skip in settings.skips)):
                grams.append(mix(words[:-gap] * np.uint64(2 * gap + 1) + words[gap:]))
            yield np.unique(np.concatenate(grams) % buckets).astype(np.int64)


class Ftrl:
    """Logistic regression by FTRL-proximal: one gradient step per row."""

    def __init__(self, settings: ToxicitySettings):
        self.settings = settings
        self.gradients = np.zeros(settings.buckets + 1)
        self.squares = np.zeros(settings.buckets + 1)

    def weights(self, at: np.ndarray) -> np.ndarray:
        """Current weights of some buckets; the intercept stands last and is not shrunk."""
        s, sums = self.settings, self.gradients[at]
        shrunk = np.sign(sums) * np.maximum(np.abs(sums) - np.where(at == s.buckets, 0.0, s.l1), 0)
        return -shrunk / ((s.beta + np.sqrt(self.squares[at])) / s.alpha + s.l2)

    def learn(self, features: np.ndarray, label: int) -> None:
        """Take the step for one row."""
        at = np.append(features, self.settings.buckets)
        weights, squares = self.weights(at), self.squares[at]
        gradient = 1 / (1 + np.exp(-np.clip(weights.sum(), -35, 35))) - label
        self.squares[at] = squares + gradient**2
        self.gradients[at] += gradient - (np.sqrt(self.squares[at]) - np.sqrt(squares)) / self.settings.alpha * weights


def learnable(doc_id: Column) -> Column:
    """True for the three quarters of ids that models may learn from; the rest is held out for evaluation."""
    return F.crc32(doc_id.cast("string")) % 4 != 2


def train_toxicity(docs: DataFrame, labels: DataFrame, settings: ToxicitySettings = ToxicitySettings()) -> ToxicityModel:
    """Fit on the texts of ``docs`` (doc_id, text) that ``labels`` (doc_id, toxic) marks 0 or 1.

    Held-out ids and rows without text or label are not used.  Tasks turn the sampled texts into features, and
    one task makes the gradient steps over about ``sample_rows`` rows; only the non-zero weights reach the driver.
    Without any usable row there is no ground to call a text toxic, and the model scores every text 0.
    """
    usable = labels.where(F.col("toxic").isin(0, 1) & learnable(F.col("doc_id"))).select("doc_id", "toxic")
    share = int(2**20 * min(1.0, settings.sample_rows / max(1, usable.count())))
    chosen = F.pmod(F.xxhash64("doc_id"), F.lit(2**20)) < share
    texts = docs.where(chosen & F.col("text").isNotNull()).select("doc_id", "text")
    sample = texts.join(usable.where(chosen), "doc_id").select("doc_id", "toxic", _packed_features(settings)("text").alias("at"))

    def fit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        learner, batches = Ftrl(settings), [batch for batch in batches if batch.num_rows]
        if not batches:
            return
        for _ in range(settings.epochs):
            for batch in batches:
                for at, toxic in zip(batch["at"], batch["toxic"].to_pylist(), strict=True):
                    learner.learn(np.frombuffer(at.as_buffer(), dtype=np.int32), toxic)
        weights = learner.weights(np.arange(settings.buckets + 1))
        used = np.append(np.flatnonzero(weights[:-1]), settings.buckets)
        yield pa.RecordBatch.from_arrays([pa.array(used, pa.int32()), pa.array(weights[used])], names=["at", "weight"])

    ordered = sample.repartition(1).sortWithinPartitions(F.xxhash64("doc_id"), "doc_id")
    rows = ordered.mapInArrow(fit, "at int, weight double").toPandas().sort_values("at")
    weights = rows["weight"].to_numpy() if len(rows) else np.array([-np.inf])
    return ToxicityModel(settings, rows["at"].to_numpy()[:-1], weights[:-1].astype(np.float32), float(weights[-1]))


def _packed_features(settings: ToxicitySettings):
    @F.arrow_udf("binary")
    def pack(texts: pa.Array) -> pa.Array:
        data, offsets = bytearray(), [0]
        for at in text_features(texts, settings):
            data += at.astype(np.int32).tobytes()
            offsets.append(len(data))
        return pa.Array.from_buffers(pa.binary(), len(texts), [None, pa.py_buffer(np.array(offsets, dtype=np.int32)), pa.py_buffer(data)])

    return pack


def toxicity_score(text: Column, model: ToxicityModel) -> Column:
    """Probability, 0 to 1, that each whole text is toxic; texts without letters (or null) get the intercept's."""

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        weights = model.dense()
        logits = [weights[at].sum() for at in text_features(texts, model.settings)]
        with np.errstate(over="ignore"):
            return pa.array(1 / (1 + np.exp(-(np.array(logits, dtype=float) + model.intercept))), pa.float64())

    return score(text)


def drop_toxic(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """The rows of ``docs`` that score under the model's threshold, with their columns unchanged."""
    return docs.where(toxicity_score(F.col("text"), model) < model.settings.threshold)
