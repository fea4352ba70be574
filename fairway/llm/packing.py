"""Pack token sequences by minimum bin slack.

Documents become token ids and longer ones are cut, which leaves pieces of 1 to ``capacity`` tokens.  How to
fill the sequences depends only on how many pieces of each length there are, a table of at most ``capacity``
rows.  For one sequence after another, subset sums in a bitset find the fullest combination of available
lengths; the combination is used as often as the counts allow and removed.  Spark then numbers the pieces of
each length and hands them their places.
"""

from __future__ import annotations

import os
import zlib
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fairway.session import cut_lineage

PIECES = "array<struct<start: bigint, length: bigint, ids_crc32: bigint>>"
#: Words whose ids a worker remembers, and words or texts that it handles at once.
REMEMBERED, AT_ONCE = 600_000, 256
#: Pieces that one task numbers together.
SHARD_ROWS = 50_000


class WordEncoder:
    """Encodes texts word by word and remembers the words it met first.

    The tokenizer folds case, drops white space and treats words separately, so each distinct word is encoded
    once.  A comma or full stop after a letter is a token of its own, so such words share the word's ids.
    """

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        vocabulary = self.tokenizer.get_vocab()
        self.ends_word = np.zeros(max(vocabulary.values()) + 1, dtype=bool)
        self.ends_word[[i for token, i in vocabulary.items() if token.endswith("</w>")]] = True
        self.known: dict[bytes, bytes] = {}

    def encode_words(self, words: list[str]) -> list[bytes]:
        """Ids of single words; words of letters only are encoded as one text and told apart by their last tokens."""
        if all(map(str.isalpha, words)):
            ids = np.array(self.tokenizer.encode_batch_fast([" ".join(words)], add_special_tokens=False)[0].ids, dtype="<u4")
            ends = 4 * (np.flatnonzero(self.ends_word[ids]) + 1)
            if len(ends) == len(words):
                data = ids.tobytes()
                return [data[i:j] for i, j in zip([0, *ends[:-1].tolist()], ends.tolist(), strict=True)]
        return [np.array(x.ids, dtype="<u4").tobytes() for x in self.tokenizer.encode_batch_fast(words, add_special_tokens=False)]

    def encode(self, texts: list[str]) -> list[bytes]:
        """Token ids of each text as little-endian 32-bit numbers."""
        words, known = [text.encode().lower().split() for text in texts], self.known
        distinct = set().union(*words)
        new = distinct.difference(known)
        pointed = {word for word in new if word[-1:] in (b",", b".") and word[-2:-1].isalpha()}
        plain = [word.decode() for word in (new - pointed | {word[:-1] for word in pointed} | {b",", b"."}).difference(known)]
        plain.sort(key=str.isalpha)
        mixed = sum(not word.isalpha() for word in plain)
        for part in (plain[:mixed], *(plain[i : i + 4096] for i in range(mixed, len(plain), 4096))):
            if part:
                known.update(zip(map(str.encode, part), self.encode_words(part), strict=True))
        known.update((word, known[word[:-1]] + known[word[-1:]]) for word in pointed)
        ids_of = {word: known[word] for word in distinct}
        ids = [b"".join(map(ids_of.__getitem__, text)) for text in words]
        if len(known) > REMEMBERED:
            for word in new:
                del known[word]
        return ids


@lru_cache(maxsize=1)
def _encoder(path: str) -> WordEncoder:
    """The encoder that a Python worker keeps from batch to batch."""
    return WordEncoder(path)


def token_pieces(text: Column, tokenizer_path: str, capacity: int, end_id: int) -> Column:
    """Pieces of at most ``capacity`` tokens of each whole text (null: empty), which ends with ``end_id``."""
    end = np.array([end_id], dtype="<u4").tobytes()

    def cut(ids: bytes) -> list[dict]:
        parts = range(0, len(ids), 4 * capacity)
        return [{"start": i // 4, "length": len(part) // 4, "ids_crc32": zlib.crc32(part)} for i in parts for part in [ids[i : i + 4 * capacity]]]

    @F.arrow_udf(PIECES)
    def pieces(texts: pa.Array) -> pa.Array:
        rows, encoder = [], _encoder(tokenizer_path)
        for i in range(0, len(texts), AT_ONCE):
            rows += [cut(ids + end) for ids in encoder.encode(texts[i : i + AT_ONCE].fill_null("").to_pylist())]
        return pa.array(rows, pa.list_(pa.struct({"start": pa.int64(), "length": pa.int64(), "ids_crc32": pa.int64()})))

    return pieces(text)


def fullest_combination(counts: dict[int, int], capacity: int) -> dict[int, int]:
    """The lengths, with repeats, that fill ``capacity`` best; the longest available one is always used."""
    longest = max(counts)
    room, reached, steps = capacity - longest, 1, []
    within = (1 << (room + 1)) - 1
    for length in sorted((x for x in counts if x <= room), reverse=True):
        for _ in range(min(counts[length] - (length == longest), room // length)):
            wider = (reached | reached << length) & within
            if wider == reached:
                break
            steps.append((length, reached))
            reached = wider
        if reached >> room & 1:
            break
    chosen, total = {longest: 1}, reached.bit_length() - 1
    for length, before in reversed(steps):
        if not before >> total & 1:
            chosen[length] = chosen.get(length, 0) + 1
            total -= length
    return chosen


def pack_lengths(counts: dict[int, int], capacity: int) -> np.ndarray:
    """Places for ``counts`` pieces of each length, as runs of rows sorted by length and number.

    Columns: length, number of the run's first piece among those of its length, first sequence, offset.  The
    i-th piece of a run goes to the i-th sequence from the first one.
    """
    left, used, runs, sequence = dict(counts), dict.fromkeys(counts, 0), [], 0
    while left:
        chosen = fullest_combination(left, capacity)
        times, offset = min(left[length] // need for length, need in chosen.items()), 0
        for length, need in chosen.items():
            for _ in range(need):
                runs.append((length, used[length], sequence, offset))
                used[length] += times
                offset += length
            left[length] -= need * times
            if not left[length]:
                del left[length]
        sequence += times
    return np.array(sorted(runs), dtype=np.int64).reshape(-1, 4)


def pack_documents(docs: DataFrame, tokenizer_path: str, capacity: int = 4096, end_id: int = 1) -> DataFrame:
    """Pack the whole texts of ``docs`` (doc_id, text) into sequences of at most ``capacity`` tokens.

    Returns one row per piece: doc_id, piece (from 0), start, length, ids_crc32, sequence_id and offset.  A null
    or empty text is a piece that holds only the end id.  Repeated rows are packed each.  An empty table gives
    an empty result.
    """
    cut = docs.select("doc_id", F.posexplode(token_pieces(F.col("text"), tokenizer_path, capacity, end_id)))
    pieces = cut_lineage(cut.select("doc_id", F.col("pos").alias("piece"), "col.*"))
    shard = F.pmod(F.xxhash64("doc_id", "piece"), F.lit(1 + pieces.count() // SHARD_ROWS))
    pieces = pieces.withColumn("shard", shard)
    before = Window.partitionBy("length").orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    held = pieces.groupBy("length", "shard").agg(F.count("*").alias("held"))
    held = cut_lineage(held.withColumn("before", F.coalesce(F.sum("held").over(before), F.lit(0))))
    counts = {row["length"]: row["held"] for row in held.groupBy("length").agg(F.sum("held").alias("held")).collect()}
    runs = pack_lengths(counts, capacity)

    @F.arrow_udf("sequence_id: bigint, offset: bigint")
    def place(lengths: pa.Array, numbers: pa.Array) -> pa.Array:
        _encoder.cache_clear()  # all texts are encoded by now, and later jobs may need the worker's memory
        lengths, numbers = lengths.to_numpy(), numbers.to_numpy()
        at = np.searchsorted(runs[:, 0] << 48 | runs[:, 1], lengths << 48 | numbers, side="right") - 1
        columns = [runs[at, 2] + numbers - runs[at, 1], runs[at, 3]]
        return pa.StructArray.from_arrays([pa.array(x) for x in columns], names=["sequence_id", "offset"])

    number = F.row_number().over(Window.partitionBy("length", "shard").orderBy("doc_id", "piece")) - 1 + F.col("before")
    numbered = pieces.join(held, ["length", "shard"]).withColumn("place", place("length", number.cast("long")))
    return numbered.select("doc_id", "piece", "start", "length", "ids_crc32", "place.*")
