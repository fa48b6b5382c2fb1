"""Read the canvas tables from a folder of Parquet tables.

Each table lives at ``<root>/<name>.parquet``.  Reads declare nothing else:
Catalyst prunes columns and pushes filters into the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(root, name))


def read_canvas(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame]:
    """The raw 2017 (indexed) and 2022 (hex) placement tables."""
    return read_table(spark, root, "canvas_2017"), read_table(spark, root, "canvas_2022")
