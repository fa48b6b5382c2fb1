"""Analyses over a folder of tables: each function takes ``(spark, root)``.

``root`` holds ``canvas_2017.parquet``, ``canvas_2022.parquet``,
``shard_manifest.parquet`` and ``zone_objects.parquet``.  Each function reads
what it needs, builds the canonical placements and returns a lazy DataFrame;
nothing runs until the caller acts on it.  Defaults for parameters (instants,
windows, k) are the ones a dashboard of the 2022 event would use.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from canvaslake.operators import activity, bursts, influence, moderation, normalize, pixels, presence, quality, users
from canvaslake.session import ensure_utc
from canvaslake.sources.tables import read_canvas, read_table

# Instants used by the canvas-state reports of the 2022 edition.
CANVAS_INSTANT = "2022-04-03 00:00:00"
DIFF_BEFORE = "2022-04-02 12:00:00"
DIFF_AFTER = "2022-04-03 12:00:00"


def _placements(spark: SparkSession, root: str, with_shard: bool = True) -> DataFrame:
    ensure_utc(spark)
    old, new = read_canvas(spark, root)
    return normalize.placements(old, new, with_shard=with_shard)


# Normalization and the published tables ----------------------------------------

def fact_table(spark: SparkSession, root: str) -> DataFrame:
    ensure_utc(spark)
    return normalize.fact_table(*read_canvas(spark, root))


def user_table(spark: SparkSession, root: str) -> DataFrame:
    return normalize.split_tables(fact_table(spark, root))["user_table"]


def color_table(spark: SparkSession, root: str) -> DataFrame:
    return normalize.split_tables(fact_table(spark, root))["color_table"]


def coordinate_table(spark: SparkSession, root: str) -> DataFrame:
    return normalize.split_tables(fact_table(spark, root))["coordinate_table"]


def split_tables(spark: SparkSession, root: str) -> DataFrame:
    return normalize.split_table_sizes(fact_table(spark, root))


def normalize_indexed(spark: SparkSession, root: str) -> DataFrame:
    ensure_utc(spark)
    return normalize.normalize_indexed(read_table(spark, root, "canvas_2017"))


def normalize_hex(spark: SparkSession, root: str) -> DataFrame:
    ensure_utc(spark)
    return normalize.normalize_hex(read_table(spark, root, "canvas_2022"))


def union_all(spark: SparkSession, root: str) -> DataFrame:
    ensure_utc(spark)
    return normalize.union_by_shard(*read_canvas(spark, root))


def strip_utc_suffix(spark: SparkSession, root: str) -> DataFrame:
    return normalize.strip_utc_suffix_rows(*read_canvas(spark, root))


def parse_timestamp(spark: SparkSession, root: str) -> DataFrame:
    ensure_utc(spark)
    return normalize.parse_timestamp_rows(*read_canvas(spark, root))


def decode_palette(spark: SparkSession, root: str) -> DataFrame:
    return normalize.decode_palette_rows(read_table(spark, root, "canvas_2017"))


def compose_coordinate(spark: SparkSession, root: str) -> DataFrame:
    return normalize.compose_coordinate_rows(read_table(spark, root, "canvas_2017"))


def rename_columns(spark: SparkSession, root: str) -> DataFrame:
    return normalize.renamed_rows(*read_canvas(spark, root))


def derive_and_drop(spark: SparkSession, root: str) -> DataFrame:
    return normalize.derive_and_drop(read_table(spark, root, "canvas_2017").drop("shard"))


# Pixels and the canvas -----------------------------------------------------------

def pixel_heat(spark: SparkSession, root: str) -> DataFrame:
    return pixels.pixel_heat(_placements(spark, root))


def pixel_contention(spark: SparkSession, root: str, k: int = 20) -> DataFrame:
    return pixels.pixel_contention(_placements(spark, root), k)


def final_canvas(spark: SparkSession, root: str) -> DataFrame:
    return pixels.final_canvas(_placements(spark, root))


def canvas_at_time(spark: SparkSession, root: str, edition: str = "2022", instant: str = CANVAS_INSTANT) -> DataFrame:
    return pixels.canvas_at_time(_placements(spark, root), edition, instant)


def canvas_diff(
    spark: SparkSession, root: str, edition: str = "2022", before: str = DIFF_BEFORE, after: str = DIFF_AFTER
) -> DataFrame:
    return pixels.canvas_diff(_placements(spark, root), edition, before, after)


def timelapse_frames(spark: SparkSession, root: str, edition: str = "2022") -> DataFrame:
    return pixels.timelapse_frames(_placements(spark, root), edition)


def pixel_overwrites(spark: SparkSession, root: str) -> DataFrame:
    return pixels.pixel_overwrites(_placements(spark, root))


def color_transitions(spark: SparkSession, root: str) -> DataFrame:
    return pixels.color_transitions(_placements(spark, root))


def tile_activity_rank(spark: SparkSession, root: str, size: int = 100, k: int = 5) -> DataFrame:
    return pixels.tile_activity_rank(_placements(spark, root), size, k)


def canvas_extent_by_hour(spark: SparkSession, root: str) -> DataFrame:
    return pixels.canvas_extent_by_hour(_placements(spark, root))


def edition_pixel_overlap(spark: SparkSession, root: str) -> DataFrame:
    return pixels.edition_pixel_overlap(_placements(spark, root))


def pixel_first_painters(spark: SparkSession, root: str) -> DataFrame:
    return pixels.pixel_first_painters(_placements(spark, root))


def hotspot_share_by_hour(spark: SparkSession, root: str) -> DataFrame:
    return pixels.hotspot_share_by_hour(_placements(spark, root))


def tile_hourly_cube(spark: SparkSession, root: str, size: int = 100) -> DataFrame:
    return pixels.tile_hourly_cube(_placements(spark, root), size)


def pixel_color_history(spark: SparkSession, root: str) -> DataFrame:
    return pixels.pixel_color_history(_placements(spark, root))


def user_communities(spark: SparkSession, root: str) -> DataFrame:
    from canvaslake.operators.communities import user_communities as communities

    return communities(_placements(spark, root))


def same_colour_regions(spark: SparkSession, root: str) -> DataFrame:
    from canvaslake.operators.regions import same_colour_regions as regions

    return regions(_placements(spark, root))


# Activity --------------------------------------------------------------------------

def edition_summary(spark: SparkSession, root: str) -> DataFrame:
    return activity.edition_summary(_placements(spark, root))


def placements_per_user(spark: SparkSession, root: str) -> DataFrame:
    return activity.placements_per_user(_placements(spark, root))


def top_users(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    return activity.top_users(_placements(spark, root), k)


def color_usage(spark: SparkSession, root: str) -> DataFrame:
    return activity.color_usage(_placements(spark, root))


def color_usage_hourly(spark: SparkSession, root: str) -> DataFrame:
    return activity.color_usage_hourly(_placements(spark, root))


def placements_per_minute(spark: SparkSession, root: str) -> DataFrame:
    return activity.placements_per_minute(_placements(spark, root))


def distinct_users_per_hour(spark: SparkSession, root: str) -> DataFrame:
    return activity.distinct_users_per_hour(_placements(spark, root))


def approx_users_per_hour(spark: SparkSession, root: str) -> DataFrame:
    return activity.approx_users_per_hour(_placements(spark, root))


def new_users_per_hour(spark: SparkSession, root: str) -> DataFrame:
    return activity.new_users_per_hour(_placements(spark, root))


def user_daily_return(spark: SparkSession, root: str) -> DataFrame:
    return activity.user_daily_return(_placements(spark, root))


def user_favourite_color(spark: SparkSession, root: str) -> DataFrame:
    return activity.user_favourite_color(_placements(spark, root))


# Users -----------------------------------------------------------------------------

def user_sessions(spark: SparkSession, root: str) -> DataFrame:
    return users.user_sessions(_placements(spark, root))


def cooldown_violations(spark: SparkSession, root: str) -> DataFrame:
    return users.cooldown_violations(_placements(spark, root))


def user_gap_quantiles(spark: SparkSession, root: str) -> DataFrame:
    return users.user_gap_quantiles(_placements(spark, root))


def approx_gap_quantiles(spark: SparkSession, root: str) -> DataFrame:
    return users.approx_gap_quantiles(_placements(spark, root))


def bot_account_scores(spark: SparkSession, root: str) -> DataFrame:
    return users.bot_account_scores(_placements(spark, root))


def user_behaviour_clusters(spark: SparkSession, root: str) -> DataFrame:
    return users.user_behaviour_clusters(_placements(spark, root))


# Quality ---------------------------------------------------------------------------

def dedup_placements(spark: SparkSession, root: str) -> DataFrame:
    return quality.dedup_placements(_placements(spark, root))


def duplicate_report(spark: SparkSession, root: str) -> DataFrame:
    return quality.duplicate_report(*read_canvas(spark, root))


def late_rows_by_shard(spark: SparkSession, root: str) -> DataFrame:
    ensure_utc(spark)
    return quality.late_rows_by_shard(read_table(spark, root, "canvas_2022"))


def out_of_window_rows(spark: SparkSession, root: str) -> DataFrame:
    return quality.out_of_window_rows(_placements(spark, root))


def color_format_check(spark: SparkSession, root: str) -> DataFrame:
    return quality.color_format_check(read_table(spark, root, "canvas_2022"))


def tile_bursts(spark: SparkSession, root: str) -> DataFrame:
    return bursts.tile_bursts(_placements(spark, root))


def colour_survival(spark: SparkSession, root: str) -> DataFrame:
    return pixels.colour_survival(_placements(spark, root))


def peak_concurrent_users(spark: SparkSession, root: str) -> DataFrame:
    return presence.peak_concurrent_users(_placements(spark, root))


def moderation_rectangle_effects(spark: SparkSession, root: str) -> DataFrame:
    ensure_utc(spark)
    return moderation.rectangle_effects(read_table(spark, root, "canvas_2022"), read_table(spark, root, "moderation_2022"))


def moderation_rectangles(spark: SparkSession, root: str) -> DataFrame:
    ensure_utc(spark)
    return quality.moderation_rectangles(read_table(spark, root, "canvas_2022"))


def parse_coordinate(spark: SparkSession, root: str) -> DataFrame:
    return quality.parse_coordinate_rows(_placements(spark, root))


def shard_row_counts(spark: SparkSession, root: str) -> DataFrame:
    old, new = read_canvas(spark, root)
    return quality.shard_row_counts(read_table(spark, root, "shard_manifest"), old, new)


def manifest_validation(spark: SparkSession, root: str) -> DataFrame:
    return quality.manifest_validation(read_table(spark, root, "shard_manifest"))


def sample_placements(spark: SparkSession, root: str, fraction: float = 0.01, seed: int = 42) -> DataFrame:
    tables = (quality.sample_rows(table, fraction, seed) for table in read_canvas(spark, root))
    return normalize.placements(*tables, with_shard=False)


def heavy_hitter_pixels(spark: SparkSession, root: str, phi: float = 0.001) -> DataFrame:
    return quality.heavy_hitter_pixels(_placements(spark, root), phi)


def overpaint_rank(spark: SparkSession, root: str) -> DataFrame:
    return influence.overpaint_rank(_placements(spark, root, with_shard=False))


# Object-store listing ----------------------------------------------------------------

# Run date used by the run-snapshot report when none is given.
SNAPSHOT_RUN_DATE = "2026-12-20"


def audit_listing(spark: SparkSession, root: str) -> DataFrame:
    from canvaslake.sources import listing

    return listing.audit_listing(read_table(spark, root, "zone_objects"))


def scan_run_snapshot(spark: SparkSession, root: str, run_date: str = SNAPSHOT_RUN_DATE) -> DataFrame:
    from canvaslake.sources import listing

    return listing.scan_run_snapshot(read_table(spark, root, "zone_objects"), run_date)


def snapshot_history(spark: SparkSession, root: str) -> DataFrame:
    from canvaslake.sources import listing

    ensure_utc(spark)
    return listing.snapshot_history(read_table(spark, root, "zone_objects"))


def incomplete_runs(spark: SparkSession, root: str) -> DataFrame:
    from canvaslake.sources import listing

    return listing.incomplete_runs(read_table(spark, root, "zone_objects"), read_table(spark, root, "shard_manifest"))
