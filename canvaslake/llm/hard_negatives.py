"""Hard negatives by vertical scans: rows of another label that score almost as high as a positive.

Vectors are kept in blocks, dimension by dimension.  For an anchor, the
dimensions of a block are read in descending order of the anchor's magnitude.
After each few of them, what the others can still add lies between two bounds,
which follow from the block's least and greatest value in every dimension.  Rows
that can no longer reach a wanted range of scores leave the candidates, until
all dimensions are read and the remaining scores are exact.

Every group of anchors meets every block in a task of its own, so neither a
frequent label nor a repeated vector can fill a task.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from canvaslake.session import checkpoint_root

BLOCK_VALUES = 1 << 20  # in a block: 8 MB
GROUP_ANCHORS = 1024  # about so many anchors meet a block together
STEP = 8  # dimensions read between two looks at the bounds
_EXACT = 1 << 53  # floating-point sums of integers are exact below it


class Block(NamedTuple):
    """Some rows, dimension by dimension."""

    keys: np.ndarray
    labels: np.ndarray
    columns: np.ndarray  # dimensions x rows
    low: np.ndarray  # least value in each dimension
    high: np.ndarray


def block_of(keys: np.ndarray, labels: np.ndarray, columns: np.ndarray) -> Block:
    return Block(keys, labels, columns, columns.min(axis=1), columns.max(axis=1))


def best_in_ranges(block: Block, vector: np.ndarray, rows: np.ndarray, ranges: Sequence[tuple[float, float]], most: int) -> list[tuple[np.ndarray, np.ndarray]]:
    """For each range of scores, the given rows with the highest scores in it, ties by key, and their scores."""
    order = np.argsort(-np.abs(vector), kind="stable")
    ends = np.stack([vector * block.low, vector * block.high])[:, order]
    still = lambda values: np.append(np.cumsum(values[::-1])[::-1], 0)
    least, greatest = still(ends.min(axis=0)), still(ends.max(axis=0))
    score = np.zeros(len(rows), block.columns.dtype)
    for at in range(0, len(order), STEP):
        read = order[at : at + STEP]
        score = score + vector[read] @ block.columns[np.ix_(read, rows)]
        low, high = score + least[at + len(read)], score + greatest[at + len(read)]
        stays = np.zeros(len(rows), bool)
        for first, last in ranges:
            inside = low[(low >= first) & (high <= last)]
            if len(inside) > most:  # so many rows score at least as high as the last of these
                first = np.partition(inside, -most)[-most]
            stays |= (high >= first) & (low <= last)
        rows, score = rows[stays], score[stays]
        if not len(rows):
            break
    found = []
    for first, last in ranges:
        inside = np.flatnonzero((score >= first) & (score <= last))
        inside = inside[np.lexsort((block.keys[rows[inside]], -score[inside]))[:most]]
        found.append((block.keys[rows[inside]], score[inside].astype(np.int64)))
    return found


def _matrix(vectors: pa.ListArray) -> np.ndarray:
    """Vectors as rows; shorter ones end with zeros."""
    lengths = np.diff(vectors.offsets.to_numpy())
    out = np.zeros((len(vectors), max(lengths, default=0)), np.int64)
    out[np.arange(out.shape[1]) < lengths[:, None]] = vectors.flatten().to_numpy()
    return out


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    name = TaskContext.get().partitionId() << 32
    for batch in batches:
        columns = _matrix(batch["vector"]).T
        rows = max(1, BLOCK_VALUES // max(1, len(columns)))
        for i in range(0, columns.shape[1], rows):
            part = np.ascontiguousarray(columns[:, i : i + rows])
            lists = [pa.array([batch[c].slice(i, rows).to_pylist()], pa.list_(pa.int64())) for c in ("key", "label")]
            yield pa.RecordBatch.from_arrays([pa.array([name]), *lists, pa.array([part.tobytes()], pa.binary())], ["block", "keys", "labels", "columns"])
            name += 1


def _search(anchors: DataFrame, blocks: DataFrame, names: list[int], groups: int, same_label: bool, most: int, percent: tuple[int, int]) -> DataFrame:
    """The best rows of every block for each anchor: those of its label, or the others in a range below each of its ``scores``."""
    grouped = anchors.groupBy(F.pmod(F.xxhash64("key"), F.lit(groups)).alias("group")).agg(F.collect_list(F.struct("key", "label", "vector", "scores")).alias("anchors"))
    lowest, highest = percent

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(len(batch)):
                keys, labels = (batch[c][i].values.to_numpy() for c in ("keys", "labels"))
                columns = np.frombuffer(batch["columns"][i].as_py(), np.int64).reshape(-1, len(keys))
                near = batch["anchors"][i].values
                vectors = _matrix(near.field("vector"))
                shared = min(len(columns), vectors.shape[1])
                columns, vectors = columns[:shared], vectors[:, :shared]
                largest = [int(np.abs(x).max(initial=0)) for x in (columns, vectors)]
                kind = np.float64 if shared * largest[0] * largest[1] < _EXACT else np.int64
                block, vectors = block_of(keys, labels, columns.astype(kind)), vectors.astype(kind)
                out = []
                for key, label, vector, scores in zip(near.field("key").to_pylist(), near.field("label").to_pylist(), vectors, near.field("scores").to_pylist(), strict=True):
                    rows = np.flatnonzero((labels == label) & (keys != key) if same_label else labels != label)
                    ranges = [(-np.inf, np.inf)] if same_label else [(-(-lowest * x // 100), highest * x // 100) for x in scores]
                    for wanted, (found, score) in zip(scores or [None], best_in_ranges(block, vector, rows, ranges, most), strict=True):
                        out += [(key, wanted, *x) for x in zip(found.tolist(), score.tolist(), strict=True)]
                yield pa.RecordBatch.from_arrays([pa.array(x, pa.int64()) for x in (zip(*out, strict=True) if out else [[]] * 4)], ["anchor", "wanted", "key", "score"])

    meets = lambda values: F.explode(F.lit(values).cast("array<long>"))
    cells = grouped.withColumn("block", meets(names)).join(blocks.withColumn("group", meets(list(range(groups)))), ["block", "group"])
    found = cells.select("anchors", "keys", "labels", "columns").mapInArrow(search, "anchor long, wanted long, key long, score long")
    best = Window.partitionBy("anchor", "wanted").orderBy(F.desc("score"), "key")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= most)


def hard_negatives(
    vectors: DataFrame,
    is_anchor: Column,
    key: str = "vec_id",
    vector: str = "embedding",
    label: str = "label",
    positives: int = 5,
    negatives: int = 5,
    percent: tuple[int, int] = (80, 100),
    scale: int = 256,
) -> DataFrame:
    """The highest-scoring rows of other labels that score within some percent of each of an anchor's positives.

    Components become the integers floor(scale * x), so scores, which are inner
    products, are exact.  An anchor's positives are the other rows of its label
    with the highest scores; ties go by key.  Returns ``anchor_id, positive_id,
    rank, negative_id, positive_score, negative_score``, and no row for a positive
    without such negatives, as every one with a negative score is.

    ``is_anchor`` is a condition on the columns of ``vectors``; keys and labels are
    integers.  Rows with a null key, label or vector, or with a null or non-finite
    component, take no part.  Of rows that repeat a key, the one with the smallest
    label and vector counts.  Shorter vectors count as ending with zeros.
    """
    spark = vectors.sparkSession
    checkpoint_root(spark)
    finite = F.forall(vector, lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)))  # NaN is above infinity
    whole = F.transform(vector, lambda x: F.floor(x.cast("double") * scale).cast("long"))
    rows = (
        vectors.where(F.col(key).isNotNull() & F.col(label).isNotNull() & finite)
        .select(F.col(key).cast("long").alias("key"), F.struct(F.col(label).cast("long").alias("label"), whole.alias("vector"), F.coalesce(is_anchor, F.lit(False)).alias("is_anchor")).alias("row"))
        .groupBy("key").agg(F.min("row").alias("row")).select("key", "row.*").checkpoint()
    )
    blocks = rows.select("key", "label", "vector").mapInArrow(_blocks, "block long, keys array<long>, labels array<long>, columns binary").checkpoint()
    names = [x.block for x in blocks.select("block").collect()]  # a number for each block
    anchors = rows.where("is_anchor").select("key", "label", "vector")
    groups = max(1, anchors.count() // GROUP_ANCHORS)
    near = _search(anchors.withColumn("scores", F.lit(None).cast("array<long>")), blocks, names, groups, True, positives, percent)
    near = near.select("anchor", F.col("key").alias("positive_id"), F.col("score").alias("wanted")).checkpoint()
    scores = near.where("wanted >= 0").groupBy(F.col("anchor").alias("key")).agg(F.collect_set("wanted").alias("scores"))
    far = _search(anchors.join(scores, "key"), blocks, names, groups, False, negatives, percent)
    return near.join(far, ["anchor", "wanted"]).select(
        F.col("anchor").alias("anchor_id"), "positive_id", "rank", F.col("key").alias("negative_id"),
        F.col("wanted").alias("positive_score"), F.col("score").alias("negative_score"),
    )
