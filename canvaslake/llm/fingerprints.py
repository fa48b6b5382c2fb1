"""Shift-resistant document fingerprints from content-defined chunks.

A gear hash runs over the bytes of a text and a chunk ends where the hash's top
bits are zero.  Chunking is normalised: up to the usual length a boundary needs
more zero bits than after it, which keeps lengths close together.  As the hash
depends on the last 16 bytes only, an edit changes the chunks around it and
leaves the others as they are.  A fingerprint is the set of chunk digests, each
with its length, so that shared text is measured in bytes.
"""

from __future__ import annotations

import base64
import hashlib
from collections.abc import Callable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from canvaslake.llm.words import range_hashes, text_bytes, text_slices

SHORTEST, USUAL, LONGEST = 16, 32, 128  # bytes in a chunk; the gear hash sees 16 bytes
_BEFORE, _AFTER = np.uint16(0xFC00), np.uint16(0xE000)  # 6 zero bits up to the usual length, then 3
_ENTRY = 9  # bytes of a fingerprint entry: 8 of digest, 1 of length; 12 characters in base64
_GEAR = np.random.default_rng(2017).integers(0, 1 << 16, 256, dtype=np.uint16)
_FIRST_ID = -(1 << 63)


def _gear_hashes(data: np.ndarray) -> np.ndarray:
    """h[i] = 2 h[i - 1] + gear[data[i]] in 16 bits, by doubling the bytes that are summed."""
    hashes = _GEAR[data]
    for width in (1, 2, 4, 8):
        hashes[width:] += hashes[:-width] << np.uint16(width)
    return hashes


def _next_true(flags: np.ndarray) -> np.ndarray:
    """For every position the first true one from there on (the length: none)."""
    n = len(flags)
    at = np.where(flags, np.arange(n, dtype=np.int32), np.int32(n))
    return np.append(np.minimum.accumulate(at[::-1])[::-1], np.int32(n))


def chunk_ends(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where the chunks of texts laid after one another begin and end; all texts advance together."""
    hashes = _gear_hashes(data)
    early, late = _next_true(hashes & _BEFORE == 0), _next_true(hashes & _AFTER == 0)
    at, stop = offsets[:-1], offsets[1:]
    starts, ends = [], []
    while len(at := at[keep := at < stop]):
        stop = stop[keep]
        usual = np.minimum(at + USUAL, stop)
        end = early[np.minimum(at + SHORTEST - 1, stop)].astype(np.int64) + 1
        end = np.where(end <= usual, end, late[usual] + 1)
        end = np.minimum(np.minimum(end, at + LONGEST), stop)
        starts.append(at)
        ends.append(end)
        at = end
    if not starts:
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    start, end = np.concatenate(starts), np.concatenate(ends)
    order = np.argsort(start)
    return start[order], end[order]


def fingerprints_of(texts: pa.Array) -> list[str]:
    """The fingerprint of every text (null and empty texts: an empty string)."""
    out: list[str] = []
    for first, last in text_slices(texts):
        data, offsets = text_bytes(texts.slice(first, last - first))
        start, end = chunk_ends(data, offsets)
        digest = range_hashes(data, start, end)
        owner = np.searchsorted(offsets, start, side="right") - 1
        order = np.lexsort((digest, owner))
        owner, digest, length = owner[order], digest[order], (end - start)[order]
        new = np.ones(len(owner), bool)
        new[1:] = (owner[1:] != owner[:-1]) | (digest[1:] != digest[:-1])
        entries = np.empty((int(new.sum()), _ENTRY), np.uint8)
        entries[:, :8] = digest[new].astype(">u8").view(np.uint8).reshape(-1, 8)
        entries[:, 8] = length[new]
        packed, at = entries.tobytes(), np.searchsorted(owner[new], np.arange(last - first + 1)) * _ENTRY
        out += [base64.b64encode(packed[a:b]).decode() for a, b in zip(at[:-1], at[1:], strict=True)]
    return out


def fingerprint(text: Column) -> Column:
    """The fingerprint of a text: base64, 12 characters a distinct chunk (8 bytes of digest, 1 of length), sorted."""

    def of(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            yield pa.array(fingerprints_of(texts), pa.string())

    return F.arrow_udf(of, "string").asNondeterministic()(text)


def _entries(packed: str | None) -> tuple[np.ndarray, np.ndarray]:
    raw = np.frombuffer(base64.b64decode(packed or ""), np.uint8).reshape(-1, _ENTRY)
    return np.ascontiguousarray(raw[:, :8]).view(">u8")[:, 0].astype(np.uint64), raw[:, 8].astype(np.int64)


def containment_of(a: str | None, b: str | None) -> tuple[float, float]:
    """Share of a's chunk bytes that b also has, and of b's that a has (an empty one is contained in an empty one only)."""
    if a == b or not (a or b):
        return 1.0, 1.0
    (x, x_length), (y, y_length) = _entries(a), _entries(b)
    if not len(x) or not len(y):
        return 0.0, 0.0
    shared = int(x_length[np.isin(x, y, assume_unique=True)].sum())
    return shared / int(x_length.sum()), shared / int(y_length.sum())


def likeness(a: Column, b: Column) -> Column:
    """The smaller of the two containments of two fingerprints: 1 for equal ones, 0 where nothing is shared."""

    def of(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        for left, right in batches:
            yield pa.array([min(containment_of(x.as_py(), y.as_py())) for x, y in zip(left, right, strict=True)], pa.float64())

    return F.arrow_udf(of, "double")(a, b)


def _beside_next(docs: DataFrame, key: str, text: str, schema: str, use: Callable[[pa.Array, pa.Array], pa.RecordBatch]) -> DataFrame:
    """Apply ``use`` to slices of the table in order of an integer key: some keys, and their texts with the one that follows.

    The first row follows the last.  Null keys come first, and rows of one key follow
    one another by text.

    The keys are cut into as many ranges as the table has partitions; the first
    row of each range is also sent to the range before it, so every task finds all
    its neighbours and nothing is ordered in one place.
    """
    ids = F.coalesce(F.col(key).cast("long"), F.lit(_FIRST_ID))
    n = max(1, docs.rdd.getNumPartitions())
    cuts = [i / n for i in range(1, n)]
    bounds = np.array(docs.select(ids.alias("id")).approxQuantile("id", cuts, 0.25 / n) if cuts else [], np.int64)
    own_range = F.arrow_udf(lambda x: pa.array(np.searchsorted(bounds, x.to_numpy(), side="right"), pa.int32()), "int")
    # One row a range at most.
    firsts = sorted(map(tuple, docs.groupBy(own_range(ids).alias("range")).agg(F.min(ids)).collect()))
    before = {first: firsts[i - 1][0] for i, (_, first) in enumerate(firsts)}

    def ranges_of(keys: pa.Array) -> pa.Array:
        found = np.searchsorted(bounds, keys.to_numpy(), side="right").tolist()
        return pa.array([[r, before[k]] if k in before else [r] for k, r in zip(keys.to_pylist(), found, strict=True)], pa.list_(pa.int32()))

    placed = docs.select(
        F.col(key).alias("_key"), F.col(text).alias("_text"), ids.alias("_id"), F.posexplode(F.arrow_udf(ranges_of, "array<int>")(ids)).alias("_copy", "_range")
    )

    def pair(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = None
        for batch in batches:
            for low, high in text_slices(batch["_text"]):
                part = pa.table([batch[c].slice(low, high - low) for c in ("_key", "_text", "_copy")], ["key", "text", "copy"])
                rows = (part if held is None else pa.concat_tables([held, part])).combine_chunks()
                held = rows.slice(len(rows) - 1)
                if len(rows) > 1:
                    keys, texts, copy = (column.chunk(0) for column in rows.columns)
                    yield use(keys[:-1], texts).filter(pc.equal(copy[:-1], 0))

    return placed.repartitionByRange(n, "_range").sortWithinPartitions("_range", "_copy", "_id", "_text").mapInArrow(pair, schema)
def with_next_text(docs: DataFrame, key: str = "doc_id", text: str = "text", output: str = "next_text") -> DataFrame:
    """Add the text of the following row in ascending order of an integer key; the first row follows the last.

    Returns key, text and the new column.  Null keys come first and rows of one
    key follow one another by text.
    """
    kind = docs.schema[key].dataType.simpleString()
    pairs = _beside_next(
        docs, key, text, f"_key {kind}, _text string, _next string",
        lambda keys, texts: pa.RecordBatch.from_arrays([keys, texts[:-1], texts[1:]], ["_key", "_text", "_next"]),
    )
    return pairs.select(F.col("_key").alias(key), F.col("_text").alias(text), F.col("_next").alias(output))


def _edits(keys: pa.Array, texts: pa.Array) -> pa.RecordBatch:
    """Fingerprints of some texts, and of each with its last quarter replaced by the beginning of the next one."""
    plain = [x or "" for x in texts.to_pylist()]
    edited = [text[: len(text) - len(text) // 4] + following[: len(text) // 4] for text, following in pairwise(plain)]
    prints, edited_prints = fingerprints_of(texts), fingerprints_of(pa.array(edited, pa.string()))
    return pa.RecordBatch.from_pydict(
        {
            "doc_id": keys,
            "n_chars": pa.array([len(text) for text in plain[:-1]], pa.int64()),
            "edited_sha256": [hashlib.sha256(text.encode()).hexdigest() for text in edited],
            "fingerprint": prints[:-1],
            "edited_fingerprint": edited_prints,
            "near_edited": [min(containment_of(a, b)) for a, b in zip(prints[:-1], edited_prints, strict=True)],
            "near_next": [min(containment_of(a, b)) for a, b in pairwise(prints)],
        }
    )


def edited_text_likeness(spark: SparkSession, root: str) -> DataFrame:
    """How fingerprints follow an edit: every document against itself with its last quarter replaced, and against the next one."""
    docs = spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text")
    schema = "doc_id long, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, near_edited double, near_next double"
    return _beside_next(docs, "doc_id", "text", schema, _edits)
