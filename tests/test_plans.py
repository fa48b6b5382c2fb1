"""Physical plans have the shape the jobs rely on at scale."""

from __future__ import annotations

from canvaslake.operators import sequence
from canvaslake.plans import reports
from tests.conftest import sf_dir


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_normalization_has_no_shuffle_and_no_python(spark):
    plan = _plan(reports.fact_table(spark, sf_dir("sf0.01")))
    assert "Exchange" not in plan
    assert "EvalPython" not in plan and "PythonUDF" not in plan
    assert "WholeStageCodegen" in plan or "*(" in plan


def test_scans_read_only_needed_columns(spark):
    plan = _plan(reports.top_users(spark, sf_dir("sf0.01")))
    assert "ReadSchema: struct<user_hash:string>" in plan
    assert "ReadSchema: struct<user_id:string>" in plan


def test_top_k_limits_before_the_shuffle(spark):
    for fn in (reports.top_users, reports.pixel_contention, reports.tile_activity_rank):
        plan = _plan(fn(spark, sf_dir("sf0.01")))
        assert "WindowGroupLimit" in plan and "Partial" in plan, fn.__name__


def _busy_above(monkeypatch, task_rows: int) -> None:
    monkeypatch.setattr(sequence.with_slices, "__defaults__", (task_rows,))
    monkeypatch.setattr(sequence.with_previous, "__defaults__", (None, task_rows))


def test_per_key_sequences_partition_by_time_slice(spark, monkeypatch):
    _busy_above(monkeypatch, 50)  # only busy keys have slices
    for fn in (reports.pixel_overwrites, reports.cooldown_violations):
        plan = _plan(fn(spark, sf_dir("sf0.01")))
        windows = [line for line in plan.split("\n") if "row_number()" in line and "Window [" in line]
        assert windows and all("_slice" in line for line in windows), fn.__name__


def test_sessions_shuffle_only_bucket_summaries(spark):
    plan = _plan(reports.user_sessions(spark, sf_dir("sf0.01")))
    assert "Window [" in plan
    # The only row-level shuffle is fed by a partial aggregate.
    first_exchange = plan.split("Exchange hashpartitioning")[-1]
    assert "HashAggregate" in first_exchange


def test_hourly_reports_read_each_table_once(spark):
    for fn in (reports.new_users_per_hour, reports.hotspot_share_by_hour, reports.heavy_hitter_pixels):
        assert _plan(fn(spark, sf_dir("sf0.01"))).count("FileScan parquet") <= 2, fn.__name__


def test_sequences_read_each_table_once(spark, monkeypatch):
    for task_rows, scans in ((1_000_000, 2), (50, 0)):  # with busy keys, everything comes from the checkpointed rows
        _busy_above(monkeypatch, task_rows)
        for fn in (reports.pixel_overwrites, reports.pixel_color_history, reports.cooldown_violations):
            assert _plan(fn(spark, sf_dir("sf0.01"))).count("FileScan parquet") == scans, fn.__name__
