"""Hashes of the words of whole texts, computed on Arrow string columns without Python strings.

A batch's texts lie in one byte buffer.  Word boundaries and a 64-bit polynomial hash of every word come
from a few NumPy passes over slices of that buffer, so the cost per word is a few nanoseconds and memory
is bounded by the slice (or by the longest single text, if that is larger).
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

#: Bytes that separate words: space and the control characters tab to carriage return.
WHITESPACE = np.isin(np.arange(256), [0x20, *range(0x09, 0x0E)])
#: Bytes that separate runs of letters: all ASCII characters other than letters.
NON_LETTERS = np.array([b < 128 and not chr(b).isalpha() for b in range(256)])
#: Bytes that separate runs of letters and digits: all other ASCII characters.
NON_ALPHANUMERIC = np.array([b < 128 and not chr(b).isalnum() for b in range(256)])
#: Maps the ASCII capitals to small letters and leaves other bytes alone.
LOWER = np.array([b + 32 if 65 <= b <= 90 else b for b in range(256)], dtype=np.uint8)

SLICE_BYTES = 1 << 17
BASE = np.uint64(0x9E3779B97F4A7C15)


class Words(NamedTuple):
    """Words of consecutive texts: ``hashes[bounds[i]:bounds[i + 1]]`` belong to text ``first + i``.

    ``starts`` and ``ends`` are the words' places in ``data``, the bytes of these texts.
    """

    first: int
    hashes: np.ndarray
    bounds: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    data: np.ndarray


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly (a bijection, so distinct values stay distinct)."""
    out = values ^ (values >> np.uint64(30))
    out *= np.uint64(0xBF58476D1CE4E5B9)
    out ^= out >> np.uint64(27)
    out *= np.uint64(0x94D049BB133111EB)
    out ^= out >> np.uint64(31)
    return out


def powers(count: int, base: np.uint64 = BASE) -> np.ndarray:
    """``base ** i`` modulo 2**64 for i from 0."""
    out = np.full(max(count, 1), base, dtype=np.uint64)
    out[0] = 1
    return np.cumprod(out, dtype=np.uint64)


def _hash_slice(data: np.ndarray, starts: np.ndarray, lower: bool, separators: np.ndarray, prefix: int | None):
    inside = ~separators[data]
    begins = inside.copy()
    begins[1:] &= ~inside[:-1]
    begins[starts] = inside[starts]
    at = np.flatnonzero(begins)
    if not len(at):
        return np.empty(0, dtype=np.uint64), at, at
    index = np.flatnonzero(inside)
    first = np.searchsorted(index, at)
    lengths = np.diff(first, append=len(index))
    within = np.arange(len(index)) - np.repeat(first, lengths)
    terms = (LOWER[data] if lower else data)[index].astype(np.uint64) + np.uint64(1)
    terms *= powers(int(lengths.max()))[within]
    if prefix:
        terms[within >= prefix] = 0
    return mix(np.add.reduceat(terms, first)), at, at + lengths


def word_hashes(
    texts: pa.StringArray, lower: bool = False, separators: np.ndarray = WHITESPACE, prefix: int | None = None
) -> Iterator[Words]:
    """Yield the word hashes of all texts (null: no words), some texts at a time.

    ``lower`` folds ASCII capitals; ``prefix`` hashes only the first bytes of each word.
    """
    texts = texts.cast(pa.large_string()).fill_null("")
    if not len(texts):
        return
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, dtype=np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(data, dtype=np.uint8) if data is not None else np.empty(0, dtype=np.uint8)
    row = 0
    while row < len(texts):
        end = max(row + 1, int(np.searchsorted(offsets, offsets[row] + SLICE_BYTES, side="right")) - 1)
        bounds = offsets[row : end + 1] - offsets[row]
        part = data[offsets[row] : offsets[end]]
        hashes, at, ends = _hash_slice(part, bounds[:-1][np.diff(bounds) > 0], lower, separators, prefix)
        yield Words(row, hashes, np.searchsorted(at, bounds), at, ends, part)
        row = end


def window_hashes(words: np.ndarray, length: int) -> np.ndarray:
    """Hash of every run of ``length`` consecutive words, built by doubling shorter runs."""
    if len(words) < length:
        return np.empty(0, dtype=np.uint64)
    if length == 1:
        return words
    half = length // 2
    part = window_hashes(words, half)
    count = len(words) - length + 1
    out = part[:count] + part[half : half + count] * np.uint64(pow(int(BASE), half, 1 << 64))
    if length % 2:
        out += words[length - 1 : length - 1 + count] * np.uint64(pow(int(BASE), 2 * half, 1 << 64))
    return out
