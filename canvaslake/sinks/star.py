"""A star schema of the placements: three dimensions and a fact table of keys.

A value's key is a hash of it, so the fact table needs no join to get its keys:
each row computes them.  The lowest eight bits of a key are zero unless two
values share the other 56 bits.  Then they number the values of that hash, and
the fact table looks those few values up.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

DIMENSIONS = {"user": "user_id", "color": "pixel_color", "coordinate": "coordinate"}
HASH_MASK = ~0xFF


def _hash(column: str, mask: int) -> Column:
    return F.xxhash64(column).bitwiseAND(F.lit(mask))


def dimension(values: DataFrame, column: str, key: str, mask: int = HASH_MASK) -> DataFrame:
    """Every distinct non-null value of ``column`` once, with its ``key``.

    ``mask`` chooses the bits of the hash that a key keeps.  More than 256 values
    with one hash raise an error.
    """
    by_hash = values.where(F.col(column).isNotNull()).groupBy(_hash(column, mask).alias("_hash"))
    sets = by_hash.agg(F.sort_array(F.collect_set(column)).alias("_values"))
    keyed = sets.select("_hash", F.posexplode("_values").alias("_n", column))
    full = F.raise_error(F.lit(f"more than 256 values of {column} share one hash")).cast("long")
    return keyed.select(F.when(F.col("_n") > 255, full).otherwise(F.col("_hash") + F.col("_n")).alias(key), column)


def write_star_schema(spark: SparkSession, fact: DataFrame, path: str, mask: int = HASH_MASK) -> DataFrame:
    """Write ``<path>/<name>_dimension`` and ``<path>/fact`` (time and keys); return the fact table.

    The values whose hash is shared are about n^2 / 2^57 of n values: one in a
    hundred million, seven hundred in ten thousand million.
    """
    keyed = fact
    for name, column in DIMENSIONS.items():
        key, target = f"{name}_key", f"{path}/{name}_dimension"
        dimension(fact.select(column), column, key, mask).write.mode("overwrite").parquet(target)
        shared = spark.read.parquet(target).where(F.col(key).bitwiseAND(F.lit(0xFF)) != 0)
        shared = shared.select(column, F.col(key).alias("_shared"))
        own = F.when(F.col(column).isNotNull(), _hash(column, mask))
        keyed = keyed.join(F.broadcast(shared), column, "left").withColumn(key, F.coalesce("_shared", own)).drop("_shared")
    keyed.select("timestamp_utc", *[f"{name}_key" for name in DIMENSIONS]).write.mode("overwrite").parquet(f"{path}/fact")
    return spark.read.parquet(f"{path}/fact")


def read_star_schema(spark: SparkSession, path: str) -> DataFrame:
    """The fact table with its keys looked up in the dimensions: every placement as it was."""
    rows = spark.read.parquet(f"{path}/fact")
    for name in DIMENSIONS:
        rows = rows.join(spark.read.parquet(f"{path}/{name}_dimension"), f"{name}_key", "left")
    return rows.select("timestamp_utc", *[f"{name}_key" for name in DIMENSIONS], *DIMENSIONS.values())
