"""Counts over a whole table in an array of fixed size."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

_BLOCK = 1 << 14


def _packed(counts: np.ndarray) -> bytes:
    """Counts in as few bytes each as the largest needs."""
    return counts.astype(np.min_scalar_type(int(counts.max()))).tobytes()


def _unpacked(packed: bytes, size: int) -> np.ndarray:
    return np.frombuffer(packed, f"u{len(packed) // size}").astype(np.int64)


def _blocks(blocks: dict[int, np.ndarray]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays(
        [pa.array(list(blocks), pa.int32()), pa.array([_packed(x) for x in blocks.values()], pa.binary())], ["block", "counts"]
    )


def count_into(rows: DataFrame, size: int, add: Callable[[pa.RecordBatch, np.ndarray], None]) -> np.ndarray:
    """Call ``add(batch, counts)`` for every batch and return the sum of all tasks' counts.

    A task holds one array of ``size`` 64-bit counts.  The arrays are added up
    block by block in parallel tasks; only the sum reaches the driver.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(size, np.int64)
        for batch in batches:
            add(batch, counts)
        yield _blocks({i: counts[i : i + _BLOCK] for i in range(0, size, _BLOCK) if counts[i : i + _BLOCK].any()})

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            for block, counts in zip(batch["block"].to_pylist(), batch["counts"].to_pylist(), strict=True):
                part = _unpacked(counts, min(_BLOCK, size - block))
                sums[block] = sums[block] + part if block in sums else part
        yield _blocks(sums)

    schema = "block int, counts binary"
    found = rows.mapInArrow(count, schema).repartition(max(1, size // _BLOCK // 4), "block").mapInArrow(merge, schema).toArrow()
    out = np.zeros(size, np.int64)
    for block, counts in zip(found["block"].to_pylist(), found["counts"].to_pylist(), strict=True):
        out[block : block + _BLOCK] = _unpacked(counts, min(_BLOCK, size - block))
    return out
