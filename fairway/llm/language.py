"""Language identification with string kernels.

The kernel of two texts counts the letter n-grams of several lengths that both contain, over the geometric mean
of their numbers of n-grams.  A few landmark texts per language give every text a short vector of kernel values
(Nyström), and one-versus-rest kernel ridge regression on these vectors reduces scoring to matrix products.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fairway.llm.toxicity import learnable
from fairway.llm.words import LOWER, NON_LETTERS

#: Small letters and bytes of other scripts as they are, everything else as a space.
LETTERS = np.where(NON_LETTERS, 32, LOWER).astype(np.uint64)


@dataclass(frozen=True)
class LanguageSettings:
    """``rows_per_language`` bounds the texts that training reads, and ``landmarks`` those kept, per language."""

    longest: int = 3
    buckets: int = 1 << 14
    rows_per_language: int = 600
    landmarks: int = 24
    ridge: float = 0.001
    sharpness: float = 8.0
    undetermined: str = "und"


@dataclass(frozen=True)
class LanguageModel:
    """Languages in order, the landmarks' normalised n-grams and the weights of their kernel values."""

    settings: LanguageSettings
    languages: list[str]
    landmarks: np.ndarray
    weights: np.ndarray


def gram_presence(texts: pa.Array, settings: LanguageSettings, rows: int = 64) -> Iterator[np.ndarray]:
    """Which n-gram buckets each text contains, as 0/1 rows for up to ``rows`` texts at a time."""
    texts = texts.cast(pa.large_string()).fill_null("")
    for first in range(0, len(texts), rows):
        part = texts[first : first + rows]
        _, offsets, data = part.buffers()
        offsets = np.frombuffer(offsets, dtype=np.int64)[part.offset : part.offset + len(part) + 1]
        held = np.zeros((len(part), settings.buckets), dtype=np.float32)
        for row, (start, end) in enumerate(zip(offsets[:-1], offsets[1:], strict=True)):
            for at in range(start, end, 1 << 20):
                letters = LETTERS[np.frombuffer(data, np.uint8, min(end, at + (1 << 20) + settings.longest) - at, at)]
                grams = letters
                for length in range(1, settings.longest + 1):
                    if length > 1:
                        grams = grams[:-1] * np.uint64(257) + letters[length - 1 :]
                    held[row, (grams * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(40)).astype(np.int64) % settings.buckets] = 1
        yield held


def _normalised(held: np.ndarray) -> np.ndarray:
    return held / np.sqrt(np.maximum(held.sum(axis=1, keepdims=True), 1))


def fit_language(held: np.ndarray, labels: np.ndarray, settings: LanguageSettings) -> LanguageModel:
    """Kernel ridge regression of one indicator per language on the kernel values of the landmarks."""
    languages = sorted(set(labels.tolist()))
    chosen = np.concatenate([np.flatnonzero(labels == language)[: settings.landmarks] for language in languages])
    texts = _normalised(held.astype(np.float32))
    landmarks = texts[chosen]
    values, vectors = np.linalg.eigh((landmarks @ landmarks.T).astype(float))
    useful = values > 1e-6 * values.max()
    whiten = vectors[:, useful] / np.sqrt(values[useful])
    mapped = (texts @ landmarks.T) @ whiten
    targets = np.stack([labels == language for language in languages], axis=1).astype(float)
    solved = np.linalg.solve(mapped.T @ mapped + settings.ridge * len(texts) * np.eye(mapped.shape[1]), mapped.T @ targets)
    return LanguageModel(settings, languages, landmarks.T.copy(), (whiten @ solved).astype(np.float32))


def train_language(docs: DataFrame, settings: LanguageSettings = LanguageSettings()) -> LanguageModel:
    """Learn the values of ``lang`` from ``docs`` (doc_id, text, lang), held-out ids excepted.

    For every language about ``rows_per_language`` rows are taken by a hash of their id.  Rows without text or
    language are not used.  Without any usable row every text is undetermined.
    """
    usable = docs.where(F.col("text").isNotNull() & F.col("lang").isNotNull() & learnable(F.col("doc_id")))
    counts = {row["lang"]: row["count"] for row in usable.groupBy("lang").count().collect()}
    if not counts:
        return LanguageModel(settings, [], np.empty((settings.buckets, 0), np.float32), np.empty((0, 0), np.float32))
    rows_of = F.create_map(*(F.lit(x) for pair in counts.items() for x in pair))[F.col("lang")]
    sample = usable.where(F.pmod(F.xxhash64("doc_id"), F.lit(2**20)) * rows_of < settings.rows_per_language * 2**20)

    @F.arrow_udf("binary")
    def packed(texts: pa.Array) -> pa.Array:
        return pa.array([row.tobytes() for held in gram_presence(texts, settings) for row in np.packbits(held > 0, axis=1)], pa.binary())

    rows = sample.select("doc_id", "lang", packed("text").alias("held")).toPandas().sort_values("doc_id")
    held = np.unpackbits(np.frombuffer(b"".join(rows["held"]), dtype=np.uint8).reshape(len(rows), -1), axis=1)
    return fit_language(held, rows["lang"].to_numpy(dtype=object), settings)


def predicted_language(text: Column, model: LanguageModel) -> Column:
    """Struct of ``lang`` and ``score`` (0 to 1) for each whole text; undetermined, score 0, if it has no letter."""

    @F.arrow_udf("struct<lang: string, score: double>")
    def predict(texts: pa.Array) -> pa.Array:
        best, scores = [], []
        for held in gram_presence(texts, model.settings):
            values = np.exp(model.settings.sharpness * ((_normalised(held) @ model.landmarks) @ model.weights))
            best.append(values.argmax(axis=1))
            scores.append(values.max(axis=1) / values.sum(axis=1))
        names = pa.array(model.languages, pa.string()).take(pa.array(np.concatenate(best)))
        return pa.StructArray.from_arrays([names, pa.array(np.concatenate(scores).astype(float))], names=["lang", "score"])

    unknown = F.struct(F.lit(model.settings.undetermined).alias("lang"), F.lit(0.0).alias("score"))
    if not model.languages:
        return unknown
    return F.when(F.coalesce(text.rlike(r"\p{L}"), F.lit(False)), predict(text)).otherwise(unknown)
