"""Find benchmark passages in a training corpus by winnowed word fingerprints.

Of every sliding window of k-gram hashes only the smallest is kept.  Two texts
that share a span of ``words`` words share at least one kept k-gram in it, so
joining the fingerprints of corpus and benchmark misses no shared span.  Every
match is extended to the left and right over the words around it, and all words
of a span that reaches the full length are marked.

Benchmark items shorter than a span are matched whole: each length that occurs
among them is winnowed with a span of that length.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from canvaslake.llm.words import NOT_ALPHANUMERIC, mix, shingle_hashes, small_batches, text_bytes, text_slices, word_count, words
from canvaslake.operators.filters import bloom_filter, may_contain

GRAM = 5  # words in a fingerprint
_POINTS = "item string, span int, hash long, lead int, around array<long>"


def winnow(grams: np.ndarray, window: int) -> np.ndarray:
    """Positions of the smallest hash (the rightmost of equal ones) in every window of so many hashes."""
    if len(grams) < window:
        return np.zeros(0, np.int64)
    views = np.lib.stride_tricks.sliding_window_view(grams, window)[:, ::-1]
    return np.unique(np.arange(len(views)) + window - 1 - views.argmin(axis=1))


def _fingerprints(hashes: np.ndarray, span: int) -> tuple[np.ndarray, np.ndarray]:
    """Positions and hashes of the kept grams for spans of a length; the length is part of the hash."""
    gram = min(GRAM, span)
    grams = shingle_hashes(hashes, gram)
    at = winnow(grams, span - gram + 1)
    return at, mix(grams[at] + np.uint64(span))


def _item_points(batches: Iterator[pa.RecordBatch], span: int) -> Iterator[pa.RecordBatch]:
    """Fingerprints of benchmark items, each with the words around it that a span may reach."""
    for batch in batches:
        data, offsets = text_bytes(batch["text"])
        found = words(data, offsets, NOT_ALPHANUMERIC)
        rows = []
        for i, item in enumerate(batch["item"].to_pylist()):
            own = found.hash[found.first[i] : found.first[i + 1]]
            if item is None or not len(own):
                continue
            length = min(span, len(own))
            reach = length - min(GRAM, length)
            for at, value in zip(*_fingerprints(own, length), strict=True):
                first = max(0, at - reach)
                rows.append((item, length, int(value.view(np.int64)), int(at - first), own[first : at + length].view(np.int64)))
        yield pa.RecordBatch.from_arrays(
            [pa.array(x, t) for x, t in zip(zip(*rows, strict=True) if rows else [[]] * 5, (pa.string(), pa.int32(), pa.int64(), pa.int32(), pa.list_(pa.int64())), strict=True)],
            ["item", "span", "hash", "lead", "around"],
        )


def _shared_span(around: np.ndarray, lead: int, item_around: np.ndarray, item_lead: int, gram: int) -> tuple[int, int]:
    """Words before and after the start of a matching gram that both texts share; (0, 0) where the gram differs."""
    left, right = min(lead, item_lead), min(len(around) - lead, len(item_around) - item_lead)
    same = around[lead - left : lead + right] == item_around[item_lead - left : item_lead + right]
    if not same[left : left + gram].all() or right < gram:
        return 0, 0
    before = np.flatnonzero(~same[:left])
    after = np.flatnonzero(~same[left:])
    return left - (before[-1] + 1 if len(before) else 0), after[0] if len(after) else right


def _extend(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        columns = [batch[name].to_numpy(zero_copy_only=False) for name in ("around", "lead", "item_around", "item_lead", "span", "at")]
        starts, ends = [], []
        for around, lead, item_around, item_lead, span, at in zip(*columns, strict=True):
            before, after = _shared_span(around, lead, item_around, item_lead, min(GRAM, span))
            whole = before + after >= span
            starts.append(at - before if whole else None)
            ends.append(at + after if whole else None)
        yield pa.RecordBatch.from_arrays([batch["id"], batch["items"], pa.array(starts, pa.int64()), pa.array(ends, pa.int64())], ["id", "items", "start", "end"])


def benchmark_hits(docs: DataFrame, benchmark: DataFrame, span: int = 13, key: str = "doc_id") -> DataFrame:
    """Word ranges of documents that occur in benchmark items.

    ``docs`` has an integer key and ``text``, ``benchmark`` has ``item_id`` and
    ``text``.  Words are lower-case runs of letters, digits and non-ASCII
    characters.  A hit is a run of words inside which every word lies in a
    shared window of ``span`` words, or in a whole item that has fewer.

    Returns ``key, start, end`` (word positions, end exclusive) and ``items``,
    an array of the ids of the items that hold this run.  Null texts and empty
    texts have no words, and items with a null id are left out.
    """
    small_batches(docs.sparkSession)
    points = (
        benchmark.select(F.col("item_id").cast("string").alias("item"), "text")
        .mapInArrow(lambda batches: _item_points(batches, span), _POINTS)
        # Items that share a passage share its row, so that a passage is compared once.
        .groupBy("span", "hash", "lead", "around")
        .agg(F.collect_set("item").alias("items"))
    )
    spans = [row.span for row in points.select("span").distinct().collect()]  # at most `span` of them
    known = docs.sparkSession.sparkContext.broadcast(bloom_filter(points, "hash"))

    def document_points(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch["id"]
            for first, last in text_slices(batch["text"]):
                data, offsets = text_bytes(batch["text"].slice(first, last - first))
                found = words(data, offsets, NOT_ALPHANUMERIC)
                for length in spans:
                    at, value = _fingerprints(found.hash, length)
                    passes = may_contain(known.value, value)
                    at, value = at[passes], value[passes]
                    owner = np.searchsorted(found.first, at, side="right") - 1
                    begin, end = found.first[owner], found.first[owner + 1]
                    gram, reach = min(GRAM, length), length - min(GRAM, length)
                    inside = at + gram <= end
                    at, value, owner, begin, end = (x[inside] for x in (at, value, owner, begin, end))
                    low, high = np.maximum(begin, at - reach), np.minimum(end, at + length)
                    yield pa.RecordBatch.from_arrays(
                        [
                            ids.take(pa.array(owner + first)),
                            pa.array(np.full(len(at), length, np.int32)),
                            pa.array(value.view(np.int64)),
                            pa.array(at - begin),
                            pa.array((at - low).astype(np.int32)),
                            pa.array([found.hash[a:b].view(np.int64) for a, b in zip(low, high, strict=True)], pa.list_(pa.int64())),
                        ],
                        ["id", "span", "hash", "at", "lead", "around"],
                    )

    candidates = (
        docs.select(F.col(key).alias("id"), "text")
        .mapInArrow(document_points, f"id {docs.schema[key].dataType.simpleString()}, span int, hash long, at long, lead int, around array<long>")
    )
    joined = candidates.join(points.withColumnsRenamed({"lead": "item_lead", "around": "item_around"}), ["span", "hash"])
    return (
        joined.mapInArrow(_extend, f"id {docs.schema[key].dataType.simpleString()}, items array<string>, start long, end long")
        .where("start IS NOT NULL")
        .select(F.col("id").alias(key), "start", "end", "items")
    )


def contamination(docs: DataFrame, benchmark: DataFrame, span: int = 13, share: float = 0.05, key: str = "doc_id") -> DataFrame:
    """Per document its words, those inside a benchmark passage, the items found, and whether it is contaminated.

    A document is contaminated if at least one word in ``1 / share`` is hit.
    Every row of ``docs`` gives a row; rows with the same key, null included,
    share the hits of all of them.
    """
    hits = benchmark_hits(docs, benchmark, span, key)
    positions = F.array_distinct(F.flatten(F.collect_set(F.sequence("start", F.col("end") - 1))))
    found = hits.groupBy(F.col(key).alias("_key")).agg(
        F.size(positions).cast("long").alias("n_hit"), F.array_sort(F.array_distinct(F.flatten(F.collect_set("items")))).alias("items")
    )
    counted = docs.select(key, word_count(F.col("text"), NOT_ALPHANUMERIC).alias("n_words"))
    n_hit = F.coalesce("n_hit", F.lit(0).cast("long"))
    return counted.join(found, F.col(key).eqNullSafe(F.col("_key")), "left").select(
        key,
        "n_words",
        n_hit.alias("n_hit"),
        F.coalesce("items", F.array().cast("array<string>")).alias("items"),
        ((n_hit > 0) & (F.round(n_hit / F.lit(share), 6) >= F.col("n_words"))).alias("contaminated"),
    )


def without_contaminated(docs: DataFrame, benchmark: DataFrame, key: str = "doc_id") -> DataFrame:
    """The documents that are not contaminated, with all their columns."""
    bad = contamination(docs, benchmark, key=key).where("contaminated").select(F.col(key).alias("_key")).distinct()
    return docs.join(bad, docs[key].eqNullSafe(bad["_key"]), "left_anti")


def contamination_report(spark: SparkSession, root: str) -> DataFrame:
    """Benchmark passages in every document: word counts, the items found and the verdict."""
    found = contamination(
        spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text"), spark.read.parquet(f"{root}/benchmark.parquet")
    )
    return found.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        "contaminated",
    )
