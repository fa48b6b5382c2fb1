"""Prepare a training corpus: from raw documents to token ids.

``STAGES`` lists the steps in order.  Each takes the session, the documents that
the step before it kept, and the folder of the other tables, and returns
documents again; the last one adds their token ids.  ``run`` applies them all
and writes each result to the shared checkpoint folder, so that a lost executor
costs work of one stage only.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from canvaslake.llm import bpe, decontaminate, jaccard_join, passages, quality
from canvaslake.session import scratch_path


def good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the documents that read like those labelled good."""
    return quality.select_documents(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))


def distinct_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    return jaccard_join.one_of_each_group(docs)


def distinct_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut passages that an earlier document already holds out of the texts."""
    return passages.without_repeats(docs).withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)).select(*docs.columns)


def clean_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that are contaminated with benchmark passages."""
    return decontaminate.without_contaminated(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))


def token_ids(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode the texts; ``ids`` and ``n_tokens`` join the documents' columns."""
    return bpe.encode(docs).withColumn("n_tokens", F.size("ids"))


STAGES = [
    ("good_documents", good_documents),
    ("distinct_documents", distinct_documents),
    ("distinct_passages", distinct_passages),
    ("clean_documents", clean_documents),
    ("token_ids", token_ids),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply every stage to the documents table and return the last one's result."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        path = scratch_path(spark, name)
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
