"""Words and word-shingle hashes of many texts at once, on numpy arrays of UTF-8 bytes.

Both word rules used by the text operators separate words by ASCII characters
only, so a word is a run of bytes outside a separator set and no decoding is
needed.  Hashes are 64-bit; equal words and equal shingles have equal hashes,
and unequal ones collide with a chance of about 2**-64 a pair.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

WHITE_SPACE = bytes([0x20, *range(0x09, 0x0E)])
NOT_ALPHANUMERIC = bytes([*range(0x00, 0x30), *range(0x3A, 0x61), *range(0x7B, 0x80)])

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_BASE = 0x9E3779B97F4A7C15 | 1
_BASE_INVERSE = pow(_BASE, -1, 2**64)
_MIX = (np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB))


def small_batches(spark: SparkSession) -> None:
    """Send texts to Python a thousand at a time in this session, which bounds the memory of each task."""
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "1000")


class Words(NamedTuple):
    """Words of several texts: byte ranges, hashes, and where each text's words begin."""

    start: np.ndarray
    end: np.ndarray
    hash: np.ndarray
    first: np.ndarray  # texts + 1 entries: words first[i]:first[i + 1] belong to text i


def text_slices(column: pa.Array, max_bytes: int = 1 << 20, max_rows: int = 1 << 15) -> Iterator[tuple[int, int]]:
    """Row ranges of a text column with about max_bytes of text each (one row at least)."""
    sizes = pc.fill_null(pc.binary_length(column), 0).to_numpy(zero_copy_only=False)
    ends = np.cumsum(sizes, dtype=np.int64)
    at = 0
    while at < len(sizes):
        base = ends[at - 1] if at else 0
        to = max(at + 1, min(at + max_rows, int(np.searchsorted(ends, base + max_bytes, side="right"))))
        yield at, to
        at = to


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of a text column after one another, and each text's offset (null: empty)."""
    column = pc.fill_null(column.cast(pa.large_binary()), b"")
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset : column.offset + len(column) + 1]
    data = column.buffers()[2]
    if data is None or not len(column):
        return np.zeros(0, np.uint8), np.zeros(len(column) + 1, np.int64)
    return np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]], offsets - offsets[0]


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values so that every input bit changes half of the output bits."""
    x = (x ^ (x >> np.uint64(30))) * _MIX[0]
    x = (x ^ (x >> np.uint64(27))) * _MIX[1]
    return x ^ (x >> np.uint64(31))


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(max(n, 1), base, np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


_cached_powers: dict[int, np.ndarray] = {}


def _power_table(base: int, n: int) -> np.ndarray:
    if base not in _cached_powers or len(_cached_powers[base]) < n:
        _cached_powers[base] = _powers(base, max(n, 1 << 16))
    return _cached_powers[base]


def range_hashes(data: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Hash of the bytes data[start:end] of every range; equal bytes have equal hashes wherever they stand."""
    n = len(data)
    running = np.zeros(n + 1, np.uint64)
    np.cumsum((data.astype(np.uint64) + np.uint64(1)) * _power_table(_BASE, n)[:n], out=running[1:])
    return mix((running[end] - running[start]) * _power_table(_BASE_INVERSE, n + 1)[start])


def words(data: np.ndarray, offsets: np.ndarray, separators: bytes) -> Words:
    """Lower-case (A-Z) words of texts laid after one another; words never cross texts."""
    inside = np.ones(256, bool)
    inside[list(separators)] = False
    is_word = inside[_LOWER[data]]
    edge = np.zeros(len(data) + 1, bool)  # a text begins here
    edge[offsets] = True
    before = np.concatenate(([False], is_word))
    after = np.concatenate((is_word, [False]))
    start = np.flatnonzero(after & (~before | edge))
    end = np.flatnonzero(before & (~after | edge))
    return Words(start, end, range_hashes(_LOWER[data], start, end), np.searchsorted(start, offsets))


def shingle_hashes(word_hashes: np.ndarray, size: int) -> np.ndarray:
    """Hash of the words i .. i + size - 1 for every i that has so many after it."""
    n = len(word_hashes) - size + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    out = np.full(n, size, np.uint64)
    for k in range(size):
        out = out * np.uint64(_BASE) + word_hashes[k : k + n]
    return mix(out)


def word_count(text: Column, separators: bytes) -> Column:
    """Number of words of a text (null: 0)."""

    def count(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            counts = [np.diff(words(*text_bytes(texts.slice(a, b - a)), separators).first) for a, b in text_slices(texts)]
            yield pa.array(np.concatenate(counts) if counts else [], pa.int64())

    return F.arrow_udf(count, "long")(text)


def _sequence_hashes(word_hashes: np.ndarray, start: np.ndarray, size: int) -> np.ndarray:
    """What shingle_hashes gives for the shingles that begin at some words."""
    out = np.full(len(start), size, np.uint64)
    for k in range(size):
        out = out * np.uint64(_BASE) + word_hashes[start + k]
    return mix(out)


def shingle_sets(found: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingle hashes of each text, unordered, and the text that each belongs to.

    A text of fewer than ``size`` words, but not none, has its whole word
    sequence as its only shingle.
    """
    counts = np.diff(found.first)
    owner = np.repeat(np.arange(len(counts)), np.maximum(counts - size + 1, 0))
    at = np.repeat(found.first[:-1], np.maximum(counts - size + 1, 0)) + np.arange(len(owner)) - np.searchsorted(owner, owner)
    hashes = shingle_hashes(found.hash, size)[at] if len(at) else np.zeros(0, np.uint64)
    short = [np.flatnonzero(counts == n) for n in range(1, size)]
    whole = [_sequence_hashes(found.hash, found.first[texts], n) for n, texts in enumerate(short, 1)]
    owner, hashes = np.concatenate([owner, *short]), np.concatenate([hashes, *whole])
    order = np.lexsort((hashes, owner))
    owner, hashes = owner[order], hashes[order]
    new = np.ones(len(owner), bool)
    new[1:] = (owner[1:] != owner[:-1]) | (hashes[1:] != hashes[:-1])
    return owner[new], hashes[new]
