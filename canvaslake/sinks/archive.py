"""Republish placements as equally large CSV shards in strict time order.

The rows are numbered without gathering them in one task: they are sorted by
ranges, each range counts its rows, and a row's position is its place within the
range plus the rows of all earlier ranges.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from canvaslake.layouts import CANONICAL_COLUMNS
from canvaslake.session import scratch_path
from canvaslake.sources.shards import CSV_QUOTING

SHARDS = 79


def with_positions(rows: DataFrame, order: Sequence[str] = CANONICAL_COLUMNS) -> DataFrame:
    """Add ``position``: the row's number from 0 in the order of some columns, nulls last.

    Rows equal in them take consecutive numbers.  The sorted rows are written to the
    checkpoint folder first, so that the counts and the numbers come from the
    same ranges even if an executor is lost.
    """
    spark = rows.sparkSession
    # The upper bits of the id number the range, the lower 33 the rows in it.
    # Equal rows are told apart by where they were read, so that a range never has to hold all of them.
    tie = rows.withColumn("_tie", F.monotonically_increasing_id())
    numbered = tie.orderBy(*(F.asc_nulls_last(c) for c in order), "_tie").drop("_tie").withColumn("_id", F.monotonically_increasing_id())
    path = scratch_path(spark, "ordered")
    numbered.write.parquet(path)
    stored = spark.read.parquet(path).withColumn("_range", F.shiftright("_id", 33))
    counts = stored.groupBy("_range").agg(F.count(F.lit(1)).alias("n")).orderBy("_range").collect()  # a row per range
    before, starts = 0, []
    for part, n in counts:
        starts.append((part, before))
        before += n
    starts = F.broadcast(spark.createDataFrame(starts, "_range long, _before long"))
    inside = F.col("_id").bitwiseAND((1 << 33) - 1)
    return stored.join(starts, "_range").select(*rows.columns, (F.col("_before") + inside).alias("position"))


def write_ordered_archive(rows: DataFrame, path: str, shards: int = SHARDS) -> DataFrame:
    """Write one gzipped CSV file per shard under ``path`` and return every row with its shard and position.

    Files have the columns of the hex layout and the names ``shard=<n>/part-*.csv.gz``.
    Times are written to the microsecond; null and empty text stay apart.
    """
    spark = rows.sparkSession
    placed_path = scratch_path(spark, "archive")
    positions = with_positions(rows.select(*CANONICAL_COLUMNS))
    total = positions.count()
    shard = F.expr(f"cast(position * {shards} div {max(total, 1)} as int)")
    positions.withColumn("shard", shard).write.parquet(placed_path)
    placed = spark.read.parquet(placed_path)
    text = F.date_format("timestamp_utc", "yyyy-MM-dd HH:mm:ss.SSSSSS")
    (
        placed.repartitionByRange(shards, "shard").sortWithinPartitions("shard", "position")
        .select("shard", F.concat(text, F.lit(" UTC")).alias("timestamp"), "user_id", "pixel_color", "coordinate")
        .write.mode("overwrite").partitionBy("shard").options(**CSV_QUOTING)
        .options(header=True, ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False, compression="gzip", maxRecordsPerFile=0).csv(path)
    )
    return placed.select("shard", "position", *CANONICAL_COLUMNS)
