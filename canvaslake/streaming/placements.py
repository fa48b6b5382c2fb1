"""Structured Streaming over raw placement files arriving as CSV shards.

Sources are folders that receive shard files of one layout; Spark's file
source tracks which files it has processed in the checkpoint, so a restarted
query resumes where it stopped.

Two sink styles:

* appends (the fact table) use the Parquet file sink, which commits each
  micro-batch through its metadata log: a restart never writes a batch twice
  and readers never see uncommitted files;
* live aggregates run in update mode and ``foreachBatch`` writes each batch's
  changed keys to its own folder ``_batch=<id>`` (overwritten if a batch is
  replayed, so retries are idempotent).  The current state is each key's row
  from its latest batch (``read_latest``).  Every ``MERGE_EVERY`` batches the
  state so far goes to a folder ``_state=<id>``, so that a reader never opens
  more than one state and that many batches.
"""

from __future__ import annotations

from collections.abc import Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from canvaslake.layouts import LAYOUT_EDITION, raw_schema
from canvaslake.operators.normalize import NORMALIZERS
from canvaslake.operators.prepare import known_user, paint_rows
from canvaslake.session import ensure_utc
from canvaslake.sources import fs
from canvaslake.sources.shards import CSV_QUOTING, SHARD_FILE_PATTERN, csv_null_options


# Micro-batches between two merged states of a live aggregate.
MERGE_EVERY = 20


def read_layout_stream(
    spark: SparkSession, folder: str, layout: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Raw rows of one layout as a stream, with ``shard`` from each file's name."""
    reader = (
        spark.readStream.schema(raw_schema(layout))
        .option("header", True)
        .option("multiLine", True)  # values may hold line breaks
        .option("enforceSchema", False)  # a file with other or reordered columns stops the stream
        .options(**CSV_QUOTING)
        .options(**csv_null_options(False))
    )
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    df = reader.csv(folder)
    return df.select("*", F.regexp_extract(F.col("_metadata.file_name"), SHARD_FILE_PATTERN, 1).alias("shard"))


def placement_stream(
    spark: SparkSession, folders: dict[str, str], max_files_per_trigger: int | None = None
) -> DataFrame:
    """Canonical placements with ``edition`` and ``shard`` from every layout's folder."""
    ensure_utc(spark)
    frames = []
    for layout, folder in folders.items():
        raw = read_layout_stream(spark, folder, layout, max_files_per_trigger)
        frames.append(NORMALIZERS[layout](raw, keep=["shard"]).withColumn("edition", F.lit(LAYOUT_EDITION[layout])))
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def _run(query: StreamingQuery) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def start_fact_append(
    spark: SparkSession,
    folders: dict[str, str],
    sink: str,
    checkpoint: str,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Normalize arriving shard files and append them, with their shard, to a Parquet table."""
    stream = placement_stream(spark, folders, max_files_per_trigger).select(
        "shard", "timestamp_utc", "user_id", "pixel_color", "coordinate"
    )
    writer = stream.writeStream.format("parquet").option("checkpointLocation", checkpoint).outputMode("append")
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    with exact_headers(spark):
        return writer.start(sink)


@contextmanager
def exact_headers(spark: SparkSession):
    """Streams started inside also refuse files whose column names differ in case only."""
    before = spark.conf.get("spark.sql.caseSensitive")
    spark.conf.set("spark.sql.caseSensitive", "true")
    try:
        yield
    finally:
        spark.conf.set("spark.sql.caseSensitive", before)


def write_batches(
    updates: DataFrame, path: str, checkpoint: str, keys: Sequence[str], available_now: bool = True
) -> StreamingQuery:
    """Run an update-mode aggregate, writing each micro-batch's changed rows to ``<path>/_batch=<id>``."""
    root = path.rstrip("/")

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{root}/_batch={batch_id}")
        if (batch_id + 1) % MERGE_EVERY == 0:
            state = read_latest(batch.sparkSession, root, keys, before=batch_id)
            state.write.mode("overwrite").parquet(f"{root}/_state={batch_id}")

    writer = updates.writeStream.outputMode("update").option("checkpointLocation", checkpoint).foreachBatch(write)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    with exact_headers(updates.sparkSession):
        return writer.start()


def read_latest(spark: SparkSession, path: str, keys: Sequence[str], before: int | None = None) -> DataFrame:
    """Current state of a batch-versioned table: each key's row from its latest batch.

    With ``before``, a state merged at that batch is left out, as it is about to be written.
    """
    root = path.rstrip("/")

    def numbers(kind: str) -> list[int]:
        names = [name for name in fs.children(spark, root) if name.startswith(f"_{kind}=")]
        return [n for n in (int(name.split("=")[1]) for name in names) if fs.is_committed(spark, f"{root}/_{kind}={n}")]

    merged = max((n for n in numbers("state") if before is None or n < before), default=-1)
    folders = [f"{root}/_batch={n}" for n in numbers("batch") if n > merged]
    folders += [f"{root}/_state={merged}"] if merged >= 0 else []
    df = spark.read.parquet(*folders)
    df = df.withColumn("_batch", F.regexp_extract(F.col("_metadata.file_path"), r"_(?:batch|state)=(\d+)", 1).cast("long"))
    values = [c for c in df.columns if c not in keys and c != "_batch"]
    latest = df.groupBy(*keys).agg(F.max_by(F.struct(*values), F.col("_batch")).alias("v"))
    return latest.select(*keys, *[F.col(f"v.{c}").alias(c) for c in values])


def minute_count_updates(placements: DataFrame, watermark: str | None = None) -> DataFrame:
    """Placements per edition and one-minute event-time window (rows with a time only).

    Without a watermark every window stays open, so rows arriving late are
    still counted; state then holds one row per edition and minute, bounded
    by the time span.  With a watermark, windows older than it are finalized
    and their state dropped.
    """
    rows = placements.where(F.col("timestamp_utc").isNotNull())
    if watermark:
        rows = rows.withWatermark("timestamp_utc", watermark)
    return rows.groupBy("edition", F.window("timestamp_utc", "1 minute").alias("w")).agg(
        F.count(F.lit(1)).alias("placements")
    ).select("edition", F.col("w.start").alias("window_start"), "placements")


def canvas_state_updates(placements: DataFrame) -> DataFrame:
    """Per pixel, the winning paint row so far (greatest time, then colour, then user).

    ``max`` over a struct is order-independent, so a late row older than the
    stored one never overwrites it, whatever the arrival order.
    """
    rows = paint_rows(placements)
    agg = rows.groupBy("x", "y").agg(F.max(F.struct("timestamp_utc", "colour", "user_id")).alias("w"))
    return agg.select(
        "x", "y", F.col("w.colour").alias("colour"), F.col("w.timestamp_utc").alias("last_ts"),
        F.col("w.user_id").alias("user_id"),
    )


def user_total_updates(placements: DataFrame) -> DataFrame:
    """Running placements and latest time per known user."""
    rows = placements.where(known_user())
    return rows.groupBy("edition", "user_id").agg(
        F.count(F.lit(1)).alias("placements"), F.max("timestamp_utc").alias("last_ts")
    )


def _run_updates(spark: SparkSession, folders: dict[str, str], path: str, checkpoint: str, updates, keys, **kw) -> DataFrame:
    stream = placement_stream(spark, folders, kw.get("max_files_per_trigger"))
    _run(write_batches(updates(stream), path, checkpoint, keys))
    return read_latest(spark, path, keys)


def run_minute_counts(spark: SparkSession, folders: dict[str, str], path: str, checkpoint: str, **kw) -> DataFrame:
    return _run_updates(spark, folders, path, checkpoint, minute_count_updates, ["edition", "window_start"], **kw)


def run_canvas_state(spark: SparkSession, folders: dict[str, str], path: str, checkpoint: str, **kw) -> DataFrame:
    return _run_updates(spark, folders, path, checkpoint, canvas_state_updates, ["x", "y"], **kw)


def run_user_totals(spark: SparkSession, folders: dict[str, str], path: str, checkpoint: str, **kw) -> DataFrame:
    return _run_updates(spark, folders, path, checkpoint, user_total_updates, ["edition", "user_id"], **kw)


def run_fact_append(spark: SparkSession, folders: dict[str, str], sink: str, checkpoint: str, **kw) -> DataFrame:
    _run(start_fact_append(spark, folders, sink, checkpoint, kw.get("max_files_per_trigger")))
    return spark.read.parquet(sink)
