"""Words of UTF-8 text, split and hashed a block of documents at a time.

A word is a maximal run of characters other than space, tab, newline, vertical tab,
form feed and carriage return.  All six are single bytes in UTF-8, so the functions
here work on the bytes of an Arrow string column, without a Python loop over rows.
Blocks are bounded in bytes, which bounds the memory a task needs; one document
longer than a block forms a block of its own.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

SPACE_CHARS = " \t\n\x0b\f\r"
BLOCK_BYTES = 1 << 21

IS_SPACE = np.zeros(256, bool)
IS_SPACE[[ord(c) for c in SPACE_CHARS]] = True

_BASE = np.uint64(0x9E3779B97F4A7C15)
_BASE_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))
_CODES = np.random.default_rng(20240229).integers(1, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_FOLDED = _CODES.copy()
_FOLDED[ord("A") : ord("Z") + 1] = _CODES[ord("a") : ord("z") + 1]
_powers: dict[str, np.ndarray] = {}


def split_words(text: Column) -> Column:
    """The words of ``text`` as an array column; NULL and blank texts give an empty array."""
    trimmed = F.btrim(F.coalesce(text, F.lit("")), F.lit(SPACE_CHARS))
    return F.when(trimmed == "", F.array().cast("array<string>")).otherwise(F.split(trimmed, r"[ \t-\r]+"))


def byte_blocks(column: pa.Array, limit: int = BLOCK_BYTES) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """``(first row, end row, bytes, offsets)`` of consecutive rows; NULL counts as empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = pc.fill_null(column, "").cast(pa.large_binary())
    _, offset_buffer, data_buffer = column.buffers()
    if not len(column):
        return
    offsets = np.frombuffer(offset_buffer, np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(data_buffer, np.uint8) if data_buffer is not None and data_buffer.size else np.zeros(0, np.uint8)
    low = 0
    while low < len(column):
        high = max(low + 1, int(np.searchsorted(offsets, offsets[low] + limit, "right")) - 1)
        yield low, high, data[offsets[low] : offsets[high]], offsets[low : high + 1] - offsets[low]
        low = high


def word_spans(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Byte start and end of each word, and the index of each document's first word (with the end appended)."""
    inside = ~IS_SPACE[data]
    begins, ends = inside.copy(), inside.copy()
    begins[1:] &= ~inside[:-1]
    ends[:-1] &= ~inside[1:]
    full = offsets[:-1] < offsets[1:]
    first, last = offsets[:-1][full], offsets[1:][full] - 1
    begins[first], ends[last] = inside[first], inside[last]
    starts = np.flatnonzero(begins)
    return starts, np.flatnonzero(ends) + 1, np.searchsorted(starts, offsets)


def powers(n: int, inverse: bool = False) -> np.ndarray:
    """The first ``n`` powers of the hash base, or of its inverse, modulo 2^64."""
    key = "inverse" if inverse else "base"
    have = _powers.get(key)
    if have is None or len(have) < n:
        steps = np.full(max(n, BLOCK_BYTES + 1), _BASE_INVERSE if inverse else _BASE, np.uint64)
        steps[0] = 1
        have = _powers[key] = np.cumprod(steps, dtype=np.uint64)
    return have[:n]


def prefix_hashes(data: np.ndarray, fold_case: bool = False) -> np.ndarray:
    """Running polynomial hash, from which :func:`span_hashes` reads any span in constant time."""
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum((_FOLDED if fold_case else _CODES)[data] * powers(len(data)), out=sums[1:])
    return sums


def span_hashes(sums: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """64-bit hashes of the byte spans; equal content gives equal hashes wherever it stands."""
    return mix((sums[ends] - sums[starts]) * powers(len(sums), inverse=True)[starts])


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def word_hashes(data: np.ndarray, offsets: np.ndarray, fold_case: bool = True) -> tuple[np.ndarray, np.ndarray]:
    """A hash of each word (A-Z read as a-z), and the index of each document's first word."""
    starts, ends, first = word_spans(data, offsets)
    return span_hashes(prefix_hashes(data, fold_case), starts, ends), first


def shingle_hashes(words: np.ndarray, first: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hash and document index of every run of ``size`` words; a shorter document gives one run of all its words."""
    counts = np.diff(first)
    n = max(len(words) - size + 1, 0)
    runs = np.zeros(n, np.uint64)
    for k in range(size):
        runs = mix(runs + words[k : k + n] + np.uint64(k + 1))
    owner = np.repeat(np.arange(len(counts)), counts)
    whole = owner[:n] == owner[size - 1 : size - 1 + n] if n else np.zeros(0, bool)
    few = np.flatnonzero((counts > 0) & (counts < size))
    short = np.zeros(len(few), np.uint64)
    for k in range(size - 1):
        more = counts[few] > k
        short[more] = mix(short[more] + words[first[few[more]] + k] + np.uint64(k + 1))
    return (
        np.concatenate([runs[whole], mix(short + counts[few].astype(np.uint64))]),
        np.concatenate([owner[:n][whole], few]),
    )
