"""Column functions and normalization on hand-made rows, including odd ones."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from canvaslake.functions import (
    colour_form,
    compose_coordinate,
    coordinate_kind,
    decode_palette,
    parse_timestamp,
    point_x,
    point_y,
    strip_utc_suffix,
    utc_date,
    utc_hour,
)
from canvaslake.layouts import PALETTE
from canvaslake.operators.normalize import fact_table, split_table_sizes

INDEXED_ROWS = [
    ("2017-04-01 10:00:00.123 UTC", "u1", "10", "20", "0"),
    ("2017-04-01 10:00:00.123 UTC", "u1", "10", "20", "0"),
    ("2017-04-01 10:00:01 UTC", "u2", "007", "999", "15"),
    ("2017-04-01 10:00:02.5 UTC", "u3", "5", None, "16"),
    ("2017-04-01 10:00:03 UTC", "u4", None, "5", "-1"),
    ("2017-04-01 10:00:04 UTC", None, None, None, None),
    ("not-a-time", "u5", "1", "1", "n/a"),
    (None, "u6", "2", "2", "03"),
]
HEX_ROWS = [
    ("2022-04-02 08:00:00.577 UTC", "v1", "#7EED56", "826,1048"),
    ("2022-04-02 08:00:00.577 UTC", "v2", "#ff4500", "0,0"),
    ("2022-04-02 08:00:01 UTC", "v3", None, "1,2,3,4"),
    ("2022-03-13 02:30:00 UTC", "v4", "#000000", None),
]
EXPECTED_FACT = [
    ("2017-04-01 10:00:00.123000", "u1", "#FFFFFF", "10,20"),
    ("2017-04-01 10:00:00.123000", "u1", "#FFFFFF", "10,20"),
    ("2017-04-01 10:00:01", "u2", "#820080", "007,999"),
    ("2017-04-01 10:00:02.500000", "u3", None, "5"),
    ("2017-04-01 10:00:03", "u4", None, "5"),
    ("2017-04-01 10:00:04", None, None, ""),
    (None, "u5", None, "1,1"),
    (None, "u6", "#222222", "2,2"),
    ("2022-04-02 08:00:00.577000", "v1", "#7EED56", "826,1048"),
    ("2022-04-02 08:00:00.577000", "v2", "#ff4500", "0,0"),
    ("2022-04-02 08:00:01", "v3", None, "1,2,3,4"),
    ("2022-03-13 02:30:00", "v4", "#000000", None),
]


def _iso(value):
    return None if value is None else value.replace(tzinfo=None).isoformat(sep=" ")


def _canvas(spark):
    old = spark.createDataFrame(
        [(*r, "2017") for r in INDEXED_ROWS],
        "ts string, user_hash string, x_coordinate string, y_coordinate string, color string, shard string",
    )
    new = spark.createDataFrame(
        [(*r, "00") for r in HEX_ROWS], "timestamp string, user_id string, pixel_color string, coordinate string, shard string"
    )
    return old, new


def test_fact_table_golden_rows(spark):
    rows = fact_table(*_canvas(spark)).collect()
    got = [(_iso(r.timestamp_utc), r.user_id, r.pixel_color, r.coordinate) for r in rows]
    assert sorted(got, key=str) == sorted(EXPECTED_FACT, key=str)


def test_split_table_sizes_equal_rows(spark):
    sizes = {r.table_name: r for r in split_table_sizes(fact_table(*_canvas(spark))).collect()}
    assert set(sizes) == {"user_table", "color_table", "coordinate_table", "fact_table"}
    assert {r.n_rows for r in sizes.values()} == {12}
    assert sizes["user_table"].non_null_value == 11
    assert sizes["color_table"].non_null_value == 7
    assert sizes["coordinate_table"].non_null_value == 11
    assert sizes["fact_table"].non_null_value == 5


def test_parse_timestamp_edge_cases(spark):
    cases = {
        "2022-04-01 12:45:00 UTC": dt.datetime(2022, 4, 1, 12, 45),
        "2022-04-01 12:45:00.1 UTC": dt.datetime(2022, 4, 1, 12, 45, 0, 100000),
        "2022-04-01T12:45:00.123456789": dt.datetime(2022, 4, 1, 12, 45, 0, 123456),
        "2022-04-01": dt.datetime(2022, 4, 1),
        "2022-03-13 02:30:00 UTC": dt.datetime(2022, 3, 13, 2, 30),
        "2024-02-29 00:00:00": dt.datetime(2024, 2, 29),
        "x UTC UTC": None,
        "2023-02-29 00:00:00": None,
        "2022-04-01 24:00:00": None,
        "2022-04-01 23:59:60": None,
        "2022-04-01 12:45:00+02:00": None,
        "2022-04-01 12:45:00 utc": None,
        "2022-04-01 1:02:03": None,
        "2022-04-01 01:02:03.": None,
        "NaN": None,
        "not-a-time": None,
        "": None,
        None: None,
    }
    df = spark.createDataFrame([(k,) for k in cases], "t string")
    got = {r.t: r.us for r in df.select("t", F.unix_micros(parse_timestamp("t")).alias("us")).collect()}
    epoch = dt.datetime(1970, 1, 1)
    for text, want in cases.items():
        expected = None if want is None else int((want - epoch).total_seconds()) * 1_000_000 + want.microsecond
        assert got[text] == expected, text


def test_time_does_not_depend_on_session_zone(spark):
    df = spark.createDataFrame([("2022-03-13 02:30:00 UTC",), ("2017-04-01 23:59:59 UTC",)], "t string")
    q = df.select(
        F.unix_micros(parse_timestamp("t")).alias("us"),
        F.unix_micros(utc_hour(parse_timestamp("t"))).alias("hour"),
        utc_date(parse_timestamp("t")).alias("day"),
    )
    before = q.collect()
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        after = q.collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert before == after
    assert after[1].day == dt.date(2017, 4, 1)


def test_strip_utc_suffix(spark):
    df = spark.createDataFrame([("a UTC b UTC",), (" utc",), ("",), (None,)], "t string")
    got = [r[0] for r in df.select(strip_utc_suffix("t")).collect()]
    assert got == ["a b", " utc", "", None]


def test_decode_palette(spark):
    cases = {str(i): c for i, c in enumerate(PALETTE)}
    cases.update({"03": "#222222", " 5": "#E50000", "+7": "#A06A42", "-0": "#FFFFFF", "16": None, "-1": None,
                  "3.0": None, "n/a": None, "": None, "1" * 200: None, None: None})
    df = spark.createDataFrame([(k,) for k in cases], "c string")
    got = {r.c: r.p for r in df.select("c", decode_palette("c").alias("p")).collect()}
    assert got == cases


def test_compose_and_parse_coordinate(spark):
    rows = [("5", None), (None, "5"), (None, None), ("", "5"), ("007", "9")]
    df = spark.createDataFrame(rows, "x string, y string")
    got = [r[0] for r in df.select(compose_coordinate("x", "y")).collect()]
    assert got == ["5", "5", "", ",5", "007,9"]
    coords = ["007,9", "1,2,3,4", " 1,2", "1", None, "-1,2", "1234567890,1", "3,4\n"]
    cdf = spark.createDataFrame([(c,) for c in coords], "c string")
    got = [tuple(r) for r in cdf.select(point_x("c"), point_y("c"), coordinate_kind("c")).collect()]
    assert got == [(7, 9, "point"), (None, None, "rect"), (None, None, "bad"), (None, None, "bad"),
                   (None, None, None), (None, None, "bad"), (None, None, "bad"), (None, None, "bad")]


def test_colour_form(spark):
    rows = ["#FF4500", "#ff4500", "#FFF", "FF4500", "#GGGGGG", None]
    df = spark.createDataFrame([(c,) for c in rows], "c string")
    assert [r[0] for r in df.select(colour_form("c")).collect()] == ["upper", "lower", "bad", "bad", "bad", "null"]
