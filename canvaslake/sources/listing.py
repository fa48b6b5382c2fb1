"""Reports over an object-store listing (``object_key, size_bytes, modified_at``).

The raw zone holds ``raw/YYYY/MM/DD/<shard>.csv`` and the transformed zone
``transformed/YYYY/MM/DD/<table>.parquet/<file>``, ``YYYY/MM/DD`` being the run
date of a load.  A listing has one row per object, so these are ordinary
aggregations over it; no file is opened.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from canvaslake.layouts import PUBLISHED_TABLES

# A key inside a dated zone folder: zone, date parts, and the rest of the key.
ZONE_KEY_PATTERN = r"^(raw|transformed)/(\d{4})/(\d{2})/(\d{2})/(.+)$"
# A key inside a dated table folder: date parts, table name, and the file.
TABLE_KEY_PATTERN = r"^transformed/(\d{4})/(\d{2})/(\d{2})/([^/]+)\.parquet/(.+)$"
# A raw CSV shard file name.
CSV_NAME_PATTERN = r"\.(csv|csv\.gz|csv\.gzip)$"


def _date(y: Column, m: Column, d: Column) -> Column:
    return F.try_to_date(F.concat_ws("-", y, m, d), "yyyy-MM-dd")


def zone_keys(listing: DataFrame) -> DataFrame:
    """Objects inside a dated zone folder, with ``zone``, ``run_date`` and ``rest``."""
    k = F.col("object_key")

    def part(i: int) -> Column:
        return F.regexp_extract(k, ZONE_KEY_PATTERN, i)

    return listing.where(k.rlike(ZONE_KEY_PATTERN)).select(
        "*",
        part(1).alias("zone"),
        _date(part(2), part(3), part(4)).alias("run_date"),
        part(5).alias("rest"),
    )


def table_folders(listing: DataFrame) -> DataFrame:
    """Objects inside a dated table folder, with ``run_date``, ``table_name`` and ``file``."""
    k = F.col("object_key")

    def part(i: int) -> Column:
        return F.regexp_extract(k, TABLE_KEY_PATTERN, i)

    return listing.where(k.rlike(TABLE_KEY_PATTERN)).select(
        "*",
        _date(part(1), part(2), part(3)).alias("run_date"),
        part(4).alias("table_name"),
        part(5).alias("file"),
    )


def audit_listing(listing: DataFrame) -> DataFrame:
    """Per run date: raw CSV shards, non-empty Parquet files, tables with data, and ok."""
    z = zone_keys(listing)
    raw_csv = (F.col("zone") == "raw") & F.col("object_key").rlike(CSV_NAME_PATTERN)
    table = F.regexp_extract(F.col("rest"), r"^([^/]+)\.parquet/", 1)
    data_file = (
        (F.col("zone") == "transformed") & F.col("object_key").endswith(".parquet") & (F.col("size_bytes") > 0)
    )
    per_date = z.groupBy("run_date").agg(
        F.count_if(raw_csv).alias("raw_csv"),
        F.count_if(data_file).alias("parquet_files"),
        F.count_distinct(F.when(data_file & table.isin(*PUBLISHED_TABLES), table)).cast("int").alias("tables"),
    )
    return per_date.withColumn("ok", (F.col("raw_csv") > 0) & (F.col("tables") == len(PUBLISHED_TABLES)))


def scan_run_snapshot(listing: DataFrame, run_date: dt.date | str) -> DataFrame:
    """The raw CSV shard objects one run date's load must read, stray files excluded."""
    d = dt.date.fromisoformat(str(run_date))
    prefix = f"raw/{d.year:04d}/{d.month:02d}/{d.day:02d}/"
    k = F.col("object_key")
    name = F.regexp_extract(k, r"([^/]*)$", 1)
    chosen = listing.where(k.startswith(prefix) & name.rlike(CSV_NAME_PATTERN))
    return chosen.select(
        "object_key", F.regexp_replace(name, CSV_NAME_PATTERN, "").alias("shard"), "size_bytes"
    )


def latest_staged_dates(listing: DataFrame, n: int = 1) -> list[str]:
    """The latest ``n`` run dates with a raw CSV shard, newest first."""
    staged = zone_keys(listing).where((F.col("zone") == "raw") & F.col("object_key").rlike(CSV_NAME_PATTERN))
    dates = staged.where(F.col("run_date").isNotNull()).select("run_date").distinct()
    return [r.run_date.isoformat() for r in dates.orderBy(F.desc("run_date")).limit(n).collect()]


def snapshot_history(listing: DataFrame) -> DataFrame:
    """Per run date and table folder: data files, bytes, commit marker, last write."""
    t = table_folders(listing)
    is_data = F.col("object_key").endswith(".parquet")
    return t.groupBy("run_date", "table_name").agg(
        F.count_if(is_data).alias("files"),
        F.coalesce(F.sum(F.when(is_data, F.col("size_bytes"))), F.lit(0)).cast("long").alias("bytes"),
        F.max(F.col("file") == "_SUCCESS").alias("committed"),
        F.max("modified_at").alias("written_at"),
    )


def incomplete_runs(listing: DataFrame, manifest: DataFrame) -> DataFrame:
    """Run dates whose raw zone lacks manifest shards or whose tables never all committed."""
    raw = zone_keys(listing).where(F.col("zone") == "raw")
    names = manifest.select(F.col("name"), F.concat(F.col("name"), F.lit(".csv")).alias("file_name"))
    tagged = raw.join(names, raw["rest"] == names["file_name"], "left")
    per_date = tagged.groupBy("run_date").agg(
        F.collect_set("name").alias("present"),
        F.count_if(F.col("name").isNull()).alias("strays"),
    )
    # The manifest as one array on a one-row table, joined to every date by a constant key.
    all_names = manifest.agg(F.array_sort(F.collect_set("name")).alias("all_names")).withColumn("k", F.lit(1))
    per_date = per_date.withColumn("k", F.lit(1)).join(F.broadcast(all_names), on="k").drop("k")
    committed = (
        snapshot_history(listing)
        .where(F.col("committed") & F.col("table_name").isin(*PUBLISHED_TABLES))
        .groupBy("run_date")
        .agg(F.count_distinct("table_name").alias("n_committed"))
    )
    joined = per_date.join(committed, on="run_date", how="left")
    out = joined.select(
        "run_date",
        F.array_sort(F.array_except("all_names", "present")).alias("missing"),
        F.col("strays").cast("long").alias("strays"),
        (F.coalesce("n_committed", F.lit(0)) == len(PUBLISHED_TABLES)).alias("published"),
    )
    return out.where((F.size("missing") > 0) | ~F.col("published"))


# --- Reference queries (DuckDB) ----------------------------------------------

AUDIT_LISTING_SQL = r"""
WITH z AS (
  SELECT object_key, size_bytes,
         regexp_extract(object_key, '^(raw|transformed)/', 1) AS zone,
         CAST(regexp_replace(regexp_extract(object_key, '^(raw|transformed)/(\d{4}/\d{2}/\d{2})/', 2), '/', '-', 'g') AS DATE) AS run_date,
         regexp_extract(object_key, '^transformed/\d{4}/\d{2}/\d{2}/([^/]+)\.parquet/', 1) AS tbl
  FROM zone_objects WHERE regexp_matches(object_key, '^(raw|transformed)/\d{4}/\d{2}/\d{2}/.+'))
SELECT run_date,
  count(*) FILTER (WHERE zone = 'raw' AND regexp_matches(object_key, '\.(csv|csv\.gz|csv\.gzip)$')) AS raw_csv,
  count(*) FILTER (WHERE zone = 'transformed' AND object_key LIKE '%.parquet' AND size_bytes > 0) AS parquet_files,
  CAST(count(DISTINCT tbl) FILTER (WHERE zone = 'transformed' AND object_key LIKE '%.parquet' AND size_bytes > 0
        AND tbl IN ('user_table', 'color_table', 'coordinate_table', 'fact_table')) AS INT) AS tables,
  count(*) FILTER (WHERE zone = 'raw' AND regexp_matches(object_key, '\.(csv|csv\.gz|csv\.gzip)$')) > 0
    AND count(DISTINCT tbl) FILTER (WHERE zone = 'transformed' AND object_key LIKE '%.parquet' AND size_bytes > 0
        AND tbl IN ('user_table', 'color_table', 'coordinate_table', 'fact_table')) = 4 AS ok
FROM z GROUP BY run_date
"""

SCAN_RUN_SNAPSHOT_SQL = r"""
SELECT object_key, regexp_replace(regexp_extract(object_key, '([^/]*)$', 1), '\.(csv|csv\.gz|csv\.gzip)$', '') AS shard,
       size_bytes
FROM zone_objects
WHERE starts_with(object_key, 'raw/2026/12/20/')
  AND regexp_matches(regexp_extract(object_key, '([^/]*)$', 1), '\.(csv|csv\.gz|csv\.gzip)$')
"""

SNAPSHOT_HISTORY_SQL = r"""
WITH t AS (
  SELECT *, CAST(regexp_replace(regexp_extract(object_key, '^transformed/(\d{4}/\d{2}/\d{2})/', 1), '/', '-', 'g') AS DATE) AS run_date,
         regexp_extract(object_key, '^transformed/\d{4}/\d{2}/\d{2}/([^/]+)\.parquet/(.+)$', 1) AS table_name,
         regexp_extract(object_key, '^transformed/\d{4}/\d{2}/\d{2}/([^/]+)\.parquet/(.+)$', 2) AS file
  FROM zone_objects WHERE regexp_matches(object_key, '^transformed/\d{4}/\d{2}/\d{2}/[^/]+\.parquet/.+'))
SELECT run_date, table_name, count(*) FILTER (WHERE object_key LIKE '%.parquet') AS files,
       coalesce(sum(size_bytes) FILTER (WHERE object_key LIKE '%.parquet'), 0) AS bytes,
       bool_or(file = '_SUCCESS') AS committed, timezone('UTC', max(modified_at)) AS written_at
FROM t GROUP BY run_date, table_name
"""

INCOMPLETE_RUNS_SQL = r"""
WITH raw AS (
  SELECT CAST(regexp_replace(regexp_extract(object_key, '^raw/(\d{4}/\d{2}/\d{2})/', 1), '/', '-', 'g') AS DATE) AS run_date,
         regexp_extract(object_key, '^raw/\d{4}/\d{2}/\d{2}/(.+)$', 1) AS rest
  FROM zone_objects WHERE regexp_matches(object_key, '^raw/\d{4}/\d{2}/\d{2}/.+')),
dates AS (SELECT DISTINCT run_date FROM raw),
miss AS (
  SELECT d.run_date, list_sort(list(m.name) FILTER (WHERE r.rest IS NULL)) AS missing
  FROM dates d CROSS JOIN shard_manifest m
  LEFT JOIN raw r ON r.run_date = d.run_date AND r.rest = m.name || '.csv'
  GROUP BY d.run_date),
strays AS (
  SELECT run_date, count(*) FILTER (WHERE rest NOT IN (SELECT name || '.csv' FROM shard_manifest)) AS strays
  FROM raw GROUP BY run_date),
t AS (
  SELECT CAST(regexp_replace(regexp_extract(object_key, '^transformed/(\d{4}/\d{2}/\d{2})/', 1), '/', '-', 'g') AS DATE) AS run_date,
         regexp_extract(object_key, '^transformed/\d{4}/\d{2}/\d{2}/([^/]+)\.parquet/', 1) AS table_name
  FROM zone_objects WHERE regexp_matches(object_key, '^transformed/\d{4}/\d{2}/\d{2}/[^/]+\.parquet/_SUCCESS$')),
pub AS (SELECT run_date, count(DISTINCT table_name) FILTER (
          WHERE table_name IN ('user_table', 'color_table', 'coordinate_table', 'fact_table')) = 4 AS published
        FROM t GROUP BY run_date)
SELECT miss.run_date, coalesce(miss.missing, []) AS missing, strays.strays, coalesce(pub.published, false) AS published
FROM miss JOIN strays ON miss.run_date = strays.run_date LEFT JOIN pub ON miss.run_date = pub.run_date
WHERE len(coalesce(miss.missing, [])) > 0 OR NOT coalesce(pub.published, false)
"""
