"""Select documents that read like a target set, by importance resampling.

Two generative models over hashed words and word pairs are counted: one from
labelled good documents, one from all text.  A document's weight is the mean
log ratio of the two over its words, so that long and short documents compare.
Documents are then sampled without replacement in proportion to their weights:
each gets its weight plus Gumbel noise, and the k largest sums stay.  k is the
number of documents whose weight reaches that of nearly all good ones.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from canvaslake.llm.counters import count_into
from canvaslake.llm.words import WHITE_SPACE, shingle_hashes, small_batches, text_bytes, text_slices, words
from canvaslake.session import checkpoint_root

BUCKETS = 1 << 16  # for each of words and word pairs
PRIOR = 20.0  # how many occurrences the raw model weighs in a bucket of the target model
TEMPERATURE = 0.01  # of the sampling, in units of the weight


class QualityModel(NamedTuple):
    ratios: np.ndarray  # log p(target) / p(raw): words, then word pairs
    least: float  # the sampled sum that a document must reach
    temperature: float
    seed: int


def _features(texts: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray]]:
    """First row of a slice, offsets of its texts' words, and the buckets of words and of pairs that begin at them."""
    for a, b in text_slices(texts):
        found = words(*text_bytes(texts.slice(a, b - a)), WHITE_SPACE)
        shift = np.uint64(48)
        pairs = np.append(shingle_hashes(found.hash, 2) >> shift, np.zeros(min(1, len(found.hash)), np.uint64)).astype(np.int64) + BUCKETS
        inside = np.ones(len(found.hash), bool)
        inside[found.first[1:][found.first[1:] > 0] - 1] = False  # a text's last word begins no pair
        yield a, found.first, (found.hash >> shift).astype(np.int64), np.where(inside, pairs, -1)


def _weights(texts: pa.Array, ratios: np.ndarray) -> np.ndarray:
    known = np.append(ratios, 0.0)  # bucket -1: no pair
    out = np.full(len(texts), np.nan)
    for a, first, single, pair in _features(texts):
        sums = np.concatenate(([0.0], np.cumsum(known[single] + known[pair])))
        n = np.diff(first)
        out[a : a + len(n)][n > 0] = ((sums[first[1:]] - sums[first[:-1]])[n > 0]) / n[n > 0]
    return out


def importance(docs: DataFrame, ratios: np.ndarray, output: str = "importance", text: str = "text") -> DataFrame:
    """Add the mean log ratio of target to raw text over a document's words; null where there are no words."""
    shared = docs.sparkSession.sparkContext.broadcast(ratios)

    def weigh(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            yield pa.array(_weights(texts, shared.value), from_pandas=True)

    return docs.withColumn(output, F.arrow_udf(weigh, "double").asNondeterministic()(F.col(text)))


def _noisy(weight: Column, key: str, seed: int, temperature: float) -> Column:
    """Weight plus Gumbel noise that depends on the key and the seed alone."""
    uniform = (F.shiftrightunsigned(F.xxhash64(F.lit(seed), F.col(key)), 12) + 0.5) / float(1 << 52)
    return weight - temperature * F.log(-F.log(uniform))


def _kth_largest(values: DataFrame, column: str, k: int, bins: int = 4096) -> float:
    """The k-th largest value of a column, by histograms that close in on it."""
    low, high, above = *values.agg(F.min(column), F.max(column)).first(), 0
    while low < high:
        width = (high - low) / bins
        if low + width == low or high - width == high:
            break
        place = F.least(F.floor((F.col(column) - low) / width), F.lit(bins - 1))
        inside = values.where(F.col(column).between(low, high)).groupBy(place.alias("bin"))
        rows = inside.agg(F.count(F.lit(1)).alias("n"), F.min(column).alias("low"), F.max(column).alias("high")).orderBy(F.desc("bin")).collect()
        for row in rows:
            if above + row.n >= k:
                low, high = row.low, row.high
                break
            above += row.n
    return low


def fit(
    docs: DataFrame, labels: DataFrame, key: str = "doc_id", sample: int = 50_000, keep_good: float = 0.99, temperature: float = TEMPERATURE, seed: int = 1
) -> QualityModel:
    """Count both models over all documents and find how many documents stay.

    ``labels`` has the key, ``quality`` and ``toxic``; good documents have
    quality 1 and are not labelled toxic.  At most ``sample`` labelled documents
    are used, those whose keys hash lowest.  Every fifth of them is left out of
    the target model, and the weight that a share ``keep_good`` of these reaches
    sets how many documents stay.  With fewer than five good labels every
    document with words stays.
    """
    checkpoint_root(docs.sparkSession)
    small_batches(docs.sparkSession)
    good = (
        labels.where(F.col(key).isNotNull() & (F.col("quality") == 1) & (F.coalesce("toxic", F.lit(0)) != 1))
        .select(F.col(key).cast("long").alias("id")).distinct().orderBy(F.xxhash64("id"), "id").limit(sample).toArrow()["id"].to_numpy()
    )
    held_out, good = good[4::5], np.delete(good, np.s_[4::5])
    texts = docs.select(F.coalesce(F.col(key).cast("long"), F.lit(-1)).alias("id"), F.col(key).isNotNull().alias("known"), "text")
    size = 2 * BUCKETS

    def add(batch: pa.RecordBatch, counts: np.ndarray) -> None:
        is_good = np.isin(batch["id"].to_numpy(), good) & batch["known"].to_numpy(zero_copy_only=False)
        for a, first, single, pair in _features(batch["text"]):
            target = np.repeat(is_good[a : a + len(first) - 1], np.diff(first))
            for buckets in (single, pair):
                counts[:size] += np.bincount(buckets[buckets >= 0], minlength=size)
                counts[size:] += np.bincount(buckets[(buckets >= 0) & target], minlength=size)

    raw, target = count_into(texts, 2 * size, add).reshape(2, 2, BUCKETS).astype(float)
    expected = raw * (target.sum(1, keepdims=True) / np.maximum(raw.sum(1, keepdims=True), 1))
    ratios = np.log((target + PRIOR) / (expected + PRIOR)).ravel()
    weights = importance(docs.select(key, "text"), ratios).where("importance IS NOT NULL").select(
        F.col(key).cast("long").alias("id"), "importance", _noisy(F.col("importance"), key, seed, temperature).alias("drawn")
    ).checkpoint()
    is_held_out = F.arrow_udf(lambda x: pa.array(np.isin(x.fill_null(-1).to_numpy(), held_out) & x.is_valid().to_numpy(zero_copy_only=False)), "boolean")
    least = weights.where(is_held_out("id")).agg(F.percentile("importance", F.lit(1 - keep_good))).first()[0]
    k = weights.where(F.col("importance") >= least).count() if least is not None else weights.count()
    return QualityModel(ratios, _kth_largest(weights, "drawn", k) if k else 0.0, temperature, seed)


def score(docs: DataFrame, model: QualityModel, key: str = "doc_id") -> DataFrame:
    """Add ``importance`` and ``selected``; documents without words have no importance and are not selected."""
    drawn = _noisy(F.col("importance"), key, model.seed, model.temperature)
    return importance(docs, model.ratios).withColumn("selected", F.coalesce(drawn >= model.least, F.lit(False)))


def select_documents(docs: DataFrame, labels: DataFrame, key: str = "doc_id") -> DataFrame:
    """The selected documents with their own columns, whatever these are named."""
    rows = docs.select(F.col(key), "text", F.struct(*(F.col(f"`{x}`") for x in docs.columns)).alias("document"))
    return score(rows, fit(docs, labels, key), key).where("selected").select("document.*")


def quality_report(spark: SparkSession, root: str) -> DataFrame:
    """Importance of every document against labelled good ones, and whether the sampling selects it."""
    docs = spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text")
    return score(docs, fit(docs, spark.read.parquet(f"{root}/labels.parquet"))).select("doc_id", "importance", "selected")
