"""Neighbouring rows per key, safe for busy keys.

``lag(c) over (partition by key order by t)`` sends every row of a key to one
task.  One automated account holds a large share of all placements, and a few
pixels draw a large share of the paint, so the busiest keys are cut into time
slices first.  Every other key takes one shuffle and one window.

1. ``with_slices`` counts the rows per key (partially aggregated inside each map
   task) and gives the rows of busy keys the number of their time slice.
2. ``with_neighbour`` runs the window per (key, slice) and looks beyond the edge
   of a slice in a table with one row per slice.  The optimizer drops that table
   when no key is busy.

The result equals the plain window per key, whatever counts as busy.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from canvaslake.session import checkpoint_root

# Rows of one key that a task sorts with ease.
TASK_ROWS = 1_000_000
# At most so many keys are sliced, the busiest first, which bounds the broadcast.
# Any further key holds less than this fraction of the rows: no more than its
# task's fair share on a large cluster.
MAX_BUSY_KEYS = 10_000
# Slices are this much finer than an even spread needs, as activity comes in bursts.
SLICES_PER_TASK = 8

SLICE = "_slice"


def _dedupe(cols: Sequence[str]) -> list[str]:
    return list(dict.fromkeys(cols))


def with_slices(df: DataFrame, keys: Sequence[str], time: str, task_rows: int = TASK_ROWS) -> DataFrame:
    """Add ``_slice``: null for ordinary keys, the number of the row's time slice for busy ones.

    ``keys`` and the timestamp ``time`` must not be null.  The busy keys are counted
    at once, in a job that reads no other columns.  If there are any, the rows with
    their slices are checkpointed, as they are read for their edges too.
    """
    us = F.unix_micros(F.col(time))
    sizes = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n"), F.min(us).alias("_start"), F.max(us).alias("_stop"))
    busy = sizes.where(F.col("_n") > task_rows).orderBy(F.desc("_n"), *keys).limit(MAX_BUSY_KEYS)
    width = F.ceil((F.col("_stop") - F.col("_start") + 1) * (task_rows / SLICES_PER_TASK) / F.col("_n"))
    busy = busy.select(*keys, "_start", F.greatest(width, F.lit(1)).alias("_width"))
    found = busy.collect()
    if not found:
        return df.withColumn(SLICE, F.lit(None).cast("long"))
    checkpoint_root(df.sparkSession)
    sliced = df.join(F.broadcast(df.sparkSession.createDataFrame(found, busy.schema)), list(keys), "left")
    return sliced.select(*df.columns, F.floor((us - F.col("_start")) / F.col("_width")).alias(SLICE)).checkpoint()


def with_neighbour(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    carry: Sequence[str],
    following: bool = False,
    distinct_on: Sequence[str] = (),
) -> DataFrame:
    """Add ``prev_<c>`` (or ``next_<c>``) for each ``c`` in ``carry`` to rows that have a ``_slice``.

    Rows are ordered by ``order``, then ``carry``, nulls first.  The first (or
    last) row of a key gets nulls.  Of rows that are equal in the columns
    ``distinct_on`` one is kept: they follow each other in the sorted rows, so no
    table of the rows seen is held.
    """
    part, full_order = [*keys, SLICE], _dedupe([*order, *carry])
    sort, last, name = (F.desc, F.min, "next") if following else (F.asc, F.max, "prev")
    inside = Window.partitionBy(*part).orderBy(*[sort(c) for c in _dedupe([*full_order, *distinct_on])])
    compared = [c for c in distinct_on if c not in keys]
    near = rows.select(
        "*", F.row_number().over(inside).alias("_rn"), *[F.lag(c).over(inside).alias(f"_near_{c}") for c in _dedupe([*carry, *compared])]
    )
    if distinct_on:
        repeats = reduce(and_, [F.col(c).eqNullSafe(F.col(f"_near_{c}")) for c in compared], F.col("_rn") > 1)
        near = near.where(~repeats)
    edges = rows.where(F.col(SLICE).isNotNull()).groupBy(*part).agg(last(F.struct(*full_order)).alias("_edge"))
    beyond = edges.select(*part, F.lag("_edge").over(Window.partitionBy(*keys).orderBy(sort(SLICE))).alias("_beyond"))
    # The rows are already partitioned by these columns: only the edges move.
    joined = near.join(beyond, part, "left")
    return joined.select(
        *rows.columns,
        *[F.when(F.col("_rn") == 1, F.col("_beyond")[c]).otherwise(F.col(f"_near_{c}")).alias(f"{name}_{c}") for c in carry],
    )


def with_previous(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    carry: Sequence[str],
    distinct_on: Sequence[str] | None = None,
    task_rows: int = TASK_ROWS,
) -> DataFrame:
    """Add ``prev_<c>`` for each ``c`` in ``carry``: its value on the previous row of the key.

    ``order[0]`` must be a non-null timestamp.  With ``distinct_on``, exact repeats
    over those columns are dropped, in the same sorted rows, so they cost no extra
    shuffle.  The columns must determine the key and ``order[0]``.
    """
    sliced = with_slices(df, keys, order[0], task_rows)
    return with_neighbour(sliced, keys, order, carry, distinct_on=distinct_on or ()).drop(SLICE)
