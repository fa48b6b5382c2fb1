"""Listing reports on a small hand-made object listing with stray and partial runs."""

from __future__ import annotations

import datetime as dt

from canvaslake.sources import listing

T = dt.datetime(2027, 1, 2, 3, 4, 5)
KEYS = [
    ("raw/2027/01/01/00.csv", 10),
    ("raw/2027/01/01/2017.csv", 20),
    ("raw/2027/01/01/notes_csv.txt", 5),
    ("raw/2027/01/01/extra.csv.gz", 7),
    ("raw/README.txt", 1),
    ("transformed/2027/01/01/fact_table.parquet/part-0.snappy.parquet", 100),
    ("transformed/2027/01/01/fact_table.parquet/part-1.snappy.parquet", 0),
    ("transformed/2027/01/01/fact_table.parquet/_SUCCESS", 0),
    ("transformed/2027/01/01/user_table.parquet/part-0.snappy.parquet", 50),
    ("transformed/2027/01/01/user_table.parquet/_SUCCESS", 0),
    ("transformed/2027/01/01/color_table.parquet/part-0.snappy.parquet", 50),
    ("transformed/2027/01/01/color_table.parquet/_SUCCESS", 0),
    ("transformed/2027/01/01/coordinate_table.parquet/part-0.snappy.parquet", 50),
    ("transformed/2027/01/01/coordinate_table.parquet/_SUCCESS", 0),
    ("raw/2027/01/02/00.csv", 10),
    ("transformed/2027/01/03/fact_table.parquet/part-0.snappy.parquet", 9),
]


def _listing(spark):
    return spark.createDataFrame(
        [(k, s, T) for k, s in KEYS], "object_key string, size_bytes long, modified_at timestamp"
    )


def _manifest(spark):
    return spark.createDataFrame(
        [("00", "u0", "hex"), ("01", "u1", "hex"), ("2017", "u2", "indexed")], "name string, url string, layout string"
    )


def test_audit_listing(spark):
    got = {r.run_date.isoformat(): (r.raw_csv, r.parquet_files, r.tables, r.ok) for r in listing.audit_listing(_listing(spark)).collect()}
    assert got == {
        "2027-01-01": (3, 4, 4, True),
        "2027-01-02": (1, 0, 0, False),
        "2027-01-03": (0, 1, 1, False),
    }


def test_scan_run_snapshot_skips_strays(spark):
    got = sorted(tuple(r) for r in listing.scan_run_snapshot(_listing(spark), "2027-01-01").collect())
    assert got == [
        ("raw/2027/01/01/00.csv", "00", 10),
        ("raw/2027/01/01/2017.csv", "2017", 20),
        ("raw/2027/01/01/extra.csv.gz", "extra", 7),
    ]
    assert listing.scan_run_snapshot(_listing(spark), "2026-12-31").count() == 0


def test_snapshot_history(spark):
    rows = {(r.run_date.isoformat(), r.table_name): (r.files, r.bytes, r.committed) for r in listing.snapshot_history(_listing(spark)).collect()}
    assert rows[("2027-01-01", "fact_table")] == (2, 100, True)
    assert rows[("2027-01-03", "fact_table")] == (1, 9, False)
    assert len(rows) == 5


def test_incomplete_runs(spark):
    got = {r.run_date.isoformat(): (list(r.missing), r.strays, r.published) for r in
           listing.incomplete_runs(_listing(spark), _manifest(spark)).collect()}
    assert got == {
        "2027-01-01": (["01"], 2, True),
        "2027-01-02": (["01", "2017"], 0, False),
    }
