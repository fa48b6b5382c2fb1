"""The shard manifest: which shards a load fetches, built from a few numbered URL templates."""

from __future__ import annotations

import re
from collections.abc import Sequence
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

MANIFEST_SCHEMA = "name string, url string, layout string"
_NUMBER = re.compile(r"\{:0(\d+)\}")


class Source(NamedTuple):
    """One shard, or with ``first`` and ``last`` one for each number from one to the other.

    In a numbered source's name and URL, ``{:03}`` stands for the number with at
    least three digits.
    """

    name: str
    url: str
    layout: str
    first: int | None = None
    last: int | None = None


#: Where the history of both editions is published.
EDITION_SOURCES = (
    Source("2017", "https://canvas-archive.example/history/2017/tiles.csv", "indexed"),
    Source("{:02}", "https://canvas-archive.example/history/2022/canvas-history-{:012}.csv.gzip", "hex", 0, 78),
)


def _filled(template: str, number: str) -> Column:
    """A template with a number column in the place of every ``{:0w}``."""
    texts, widths = _NUMBER.split(template)[::2], _NUMBER.findall(template)
    digits = [F.lpad(number, F.greatest(F.length(number), F.lit(int(width))), F.lit("0")) for width in widths]
    return F.concat(F.lit(texts[0]), *(part for pair in zip(digits, map(F.lit, texts[1:]), strict=True) for part in pair))


def manifest_from_templates(spark: SparkSession, sources: Sequence[Source] = EDITION_SOURCES) -> DataFrame:
    """The manifest of all shards that the sources give: ``name, url, layout``.

    Raises ``ValueError`` if two shards have one name, as each would replace the other.
    """
    single = spark.createDataFrame([s[:3] for s in sources if s.first is None], MANIFEST_SCHEMA)
    numbered = [
        spark.range(s.first, s.last + 1).select(F.col("id").cast("string").alias("n")).select(
            _filled(s.name, "n").alias("name"), _filled(s.url, "n").alias("url"), F.lit(s.layout).alias("layout")
        )
        for s in sources
        if s.first is not None
    ]
    manifest = reduce(DataFrame.unionByName, numbered, single)
    repeated = manifest.groupBy("name").count().where("count > 1").orderBy("name").take(5)
    if repeated:
        raise ValueError(f"several shards are named {', '.join(r.name for r in repeated)}")
    return manifest


def manifest_changes(new: DataFrame, present: DataFrame) -> DataFrame:
    """Every shard of either manifest with its change: new, dropped, changed (its URL or layout) or same."""
    joined = new.alias("n").join(present.alias("p"), F.col("n.name") == F.col("p.name"), "full_outer")
    same = F.col("n.url").eqNullSafe(F.col("p.url")) & F.col("n.layout").eqNullSafe(F.col("p.layout"))
    change = F.when(F.col("p.name").isNull(), "new").when(F.col("n.name").isNull(), "dropped").when(same, "same").otherwise("changed")
    either = lambda column: F.when(F.col("n.name").isNull(), F.col(f"p.{column}")).otherwise(F.col(f"n.{column}"))
    return joined.select(*(either(c).alias(c) for c in ("name", "url", "layout")), change.alias("change"))


# Reference query for the default sources.
MANIFEST_CHANGES_SQL = """
WITH n AS (
  SELECT '2017' AS name, 'https://canvas-archive.example/history/2017/tiles.csv' AS url, 'indexed' AS layout
  UNION ALL
  SELECT printf('%02d', i), printf('https://canvas-archive.example/history/2022/canvas-history-%012d.csv.gzip', i), 'hex' FROM range(79) t(i))
SELECT coalesce(n.name, p.name) AS name, CASE WHEN n.name IS NULL THEN p.url ELSE n.url END AS url,
       CASE WHEN n.name IS NULL THEN p.layout ELSE n.layout END AS layout,
       CASE WHEN p.name IS NULL THEN 'new' WHEN n.name IS NULL THEN 'dropped' WHEN n.url = p.url AND n.layout = p.layout THEN 'same' ELSE 'changed' END AS change
FROM n FULL JOIN shard_manifest p ON n.name = p.name
"""
