"""Held-out accuracy of the document selection, and its exact size."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from canvaslake.llm import quality
from tests.conftest import sf_dir


def test_held_out_accuracy(spark):
    root = sf_dir("sf0.1")
    if not os.path.exists(root):
        pytest.skip("no tables of this size")
    docs = spark.read.parquet(f"{root}/documents.parquet")
    labels = spark.read.parquet(f"{root}/labels.parquet")
    held_out = F.col("doc_id") % 2 == 0
    model = quality.fit(docs, labels.where(~held_out))
    rows = quality.score(docs.select("doc_id", "text"), model).join(labels.where(held_out), "doc_id").groupBy("quality").agg(F.avg(F.col("selected").cast("int"))).collect()
    shares = dict(map(tuple, rows))
    assert shares[1] > 0.97
    assert shares[0] < 0.06


def test_exact_number_is_sampled(spark):
    values = spark.range(1000).select(F.expr("cast(id % 900 as double)").alias("v"))
    assert quality._kth_largest(values, "v", 1) == 899
    assert quality._kth_largest(values, "v", 900) == 50
    assert quality._kth_largest(values, "v", 1000) == 0


def test_odd_rows(spark, documents):
    texts = ["good words here today"] * 30 + ["BAD!! STUFF!!"] * 10 + [None, "", "one"]
    docs = documents(texts).union(documents(["good words"]).withColumn("doc_id", F.lit(None).cast("long"))).withColumnRenamed("lang", "selected")
    labels = spark.createDataFrame([(i, int(i < 30), None) for i in range(40)] + [(None, 1, 0), (3, None, 1)], "doc_id long, quality int, toxic int")
    kept = {r.doc_id for r in quality.select_documents(docs.drop("selected"), labels).collect()}
    assert len(kept & {*range(30)}) >= 24 and not kept & {*range(30, 42)}  # equal weights: the noise decides
    assert quality.select_documents(documents([]), labels).collect() == []
    assert quality.select_documents(documents(["a", None]), labels.limit(0)).count() == 1


def test_own_columns_stay(spark):
    docs = spark.createDataFrame([(i, "good words here", f"s{i}", i / 4) for i in range(20)], "doc_id long, text string, selected string, importance double")
    labels = spark.createDataFrame([(i, 1, 0) for i in range(20)], "doc_id long, quality int, toxic int")
    kept = quality.select_documents(docs, labels)
    rows = kept.collect()
    assert kept.schema == docs.schema and rows
    assert all(r.selected == f"s{r.doc_id}" and r.importance == r.doc_id / 4 for r in rows)
