"""Exact quantiles of a long-valued column per group, without one task per group.

Spark's exact ``percentile`` keeps every distinct value of a group in one
buffer.  Here the answer is found in two histogram passes instead:

1. a coarse histogram (value >> shift) per group, whose running counts locate,
   for each q, the coarse bucket holding rank ceil(q * n);
2. an exact histogram of the values in just those buckets, whose running
   counts give the exact value at that rank.

Both histograms are aggregations with map-side partial counts; the windows run
over at most (value range >> shift) and (1 << shift) rows per group, bounds
set by the value domain rather than by the data size.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def _rank(q_col, n_col):
    """ceil(q * n) in exact decimal arithmetic, at least 1."""
    return F.greatest(F.lit(1).cast("long"), F.ceil(q_col.cast("decimal(12,8)") * n_col).cast("long"))


def exact_quantiles(
    values: DataFrame, group: Sequence[str], value: str, qs: Sequence[float], shift: int = 20
) -> DataFrame:
    """One row per group and q: the smallest value v with at least q*n values <= v.

    ``value`` must be a non-negative long.  Output columns: ``*group, q, value, n``.
    """
    group = list(group)
    v = values.select(*group, F.col(value).cast("long").alias("v"))
    coarse = v.groupBy(*group, F.shiftright("v", shift).alias("b")).agg(F.count(F.lit(1)).alias("c"))
    w_all = Window.partitionBy(*group)
    w_run = Window.partitionBy(*group).orderBy("b").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    coarse = coarse.select(
        *group, "b", "c", F.sum("c").over(w_run).alias("cum"), F.sum("c").over(w_all).alias("n")
    )
    qs_arr = F.array(*[F.lit(float(q)) for q in qs])
    located = (
        coarse.select("*", F.explode(qs_arr).alias("q"))
        .withColumn("r", _rank(F.col("q"), F.col("n")))
        .where(F.col("cum") >= F.col("r"))
        .groupBy(*group, "q")
        .agg(F.min(F.struct("b", (F.col("cum") - F.col("c")).alias("before"), "r", "n")).alias("s"))
        .select(*group, "q", "s.b", "s.before", "s.r", "s.n")
    )
    # ``located`` has one row per group and q, so its size is proven small.
    fine = (
        v.withColumn("b", F.shiftright("v", shift))
        .join(F.broadcast(located), on=[*group, "b"])
        .groupBy(*group, "q", "v", "before", "r", "n")
        .agg(F.count(F.lit(1)).alias("c"))
    )
    w_fine = Window.partitionBy(*group, "q").orderBy("v").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    fine = fine.withColumn("cum", F.col("before") + F.sum("c").over(w_fine))
    return (
        fine.where(F.col("cum") >= F.col("r"))
        .groupBy(*group, "q")
        .agg(F.min("v").alias("value"), F.first("n").alias("n"))
    )
