"""The filter of a set of hashes holds all members and few others, also of a large set."""

from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

from canvaslake.llm import filters


def test_filter_grows_with_its_members(spark, monkeypatch):
    monkeypatch.setattr(filters, "BITS", 12)
    hashes = spark.range(40_000).select("id", F.xxhash64("id").alias("hash"))
    values = hashes.orderBy("id").toArrow()["hash"].to_numpy().view(np.uint64)
    bloom = filters.bloom_filter(hashes.where("id < 20000"), "hash")
    passes = filters.may_contain(bloom, values)
    assert passes[:20_000].all()
    assert passes[20_000:].mean() < 0.02
