"""Remove passages that other documents repeat, exactly or nearly.

Texts are cut into short paragraphs: a paragraph ends with a line, or with a
sentence of at least five words.  The rule looks at the text nearby only, so a
passage is cut in the same way wherever it is quoted.

Near copies are found by MinHash bands over the paragraphs' 5-word shingles.  All
paragraphs that collide in a band are compared by their exact Jaccard similarity,
and connected components of the links form the classes.  The first paragraph of a
class stays; runs of the others are removed if they are long enough to be a
passage rather than a common phrase.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StringType, StructField, StructType

from canvaslake.llm.jaccard_join import links_within
from canvaslake.llm.words import WHITE_SPACE, Words, mix, shingle_sets, small_batches, text_bytes, text_slices, words
from canvaslake.operators.components import connected_components
from canvaslake.operators.filters import bloom_filter, may_contain
from canvaslake.session import checkpoint_root

SIMILARITY_PERCENT, SHINGLE_WORDS = 75, 5
SENTENCE_WORDS, PASSAGE_WORDS = 5, 30
# Two paragraphs of similarity s meet in a band with a chance of 1 - (1 - s**3)**8: 98.7 % at 0.75, 99.7 % at 0.8.
BANDS, BAND_ROWS = 8, 3
BLOCK_NODES = 500  # a task compares two such blocks of different paragraphs at once


class Paragraphs(NamedTuple):
    owner: np.ndarray  # text of each paragraph
    place: np.ndarray  # its number within the text
    words: Words  # ``first`` holds the paragraphs' first words


def _paragraphs(texts: pa.Array) -> Paragraphs:
    data, offsets = text_bytes(texts)
    found = words(data, offsets, WHITE_SPACE)
    n = len(found.start)
    lines = np.concatenate(([0], np.cumsum(data == 10)))
    line_end = np.ones(n, bool)
    line_end[:-1] = lines[found.start[1:]] > lines[found.end[:-1]]
    line_end[found.first[1:][found.first[1:] > 0] - 1] = True
    sentence_end = line_end | np.isin(data[found.end - 1], list(b".!?"))
    ends = np.flatnonzero(sentence_end) + 1
    whole = line_end[ends - 1] | (np.diff(ends, prepend=0) >= SENTENCE_WORDS)
    first = np.concatenate(([0], ends[whole]))
    owner = np.searchsorted(found.first, first[:-1], side="right") - 1
    return Paragraphs(owner, np.arange(len(owner)) - np.searchsorted(owner, owner), found._replace(first=first))


class Signatures(NamedTuple):
    node: np.ndarray  # hash of each paragraph's shingle set: equal sets are one node
    size: np.ndarray  # number of shingles
    shingles: np.ndarray  # the sets after one another
    keys: np.ndarray  # a row of band keys for each paragraph


def _signatures(found: Words) -> Signatures:
    owner, shingles = shingle_sets(found, SHINGLE_WORDS)
    size = np.bincount(owner, minlength=len(found.first) - 1)
    first = np.cumsum(size) - size
    keys = np.zeros((len(size), BANDS), np.uint64)
    if not len(size):
        return Signatures(keys[:, 0], size, shingles, keys)
    node = mix(np.add.reduceat(mix(shingles), first) ^ size.astype(np.uint64))
    for band in range(BANDS):
        for row in range(BAND_ROWS):
            # An odd factor reorders the shingles; the upper half of the product decides.
            factor = mix(np.array([band * BAND_ROWS + row + 1], np.uint64)) | np.uint64(1)
            keys[:, band] = mix(keys[:, band] + np.minimum.reduceat(shingles * factor, first) + np.uint64(band + 1))
    return Signatures(node, size, shingles, keys)


def _band_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The band keys of a slice's different paragraphs."""
    for batch in batches:
        for a, b in text_slices(batch["text"]):
            found = _signatures(_paragraphs(batch["text"].slice(a, b - a)).words)
            # Sets of one or two shingles are similar to equal ones only: one band finds them.
            keys = np.concatenate([found.keys[:, 0], found.keys[found.size > 2, 1:].ravel()])
            yield pa.RecordBatch.from_arrays([pa.array(keys.view(np.int64))], ["key"])


def _lists(values: np.ndarray, sizes: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(np.append(0, np.cumsum(sizes)), pa.int32()), pa.array(values.view(np.int64)))


def similar_paragraphs(candidates: DataFrame) -> DataFrame:
    """Links ``a, b`` that connect all similar nodes among ``node, keys, shingles``, where nodes may repeat.

    The nodes that share a band key are compared with each other.  Those of a
    frequent key are cut into blocks, and each pair of blocks is a group of its
    own, so that no task holds them all.
    """
    placed = candidates.select("node", F.explode("keys").alias("key")).distinct()
    # Keys with the same smallest node mostly hold the same nodes: they are compared once.
    cells = placed.groupBy("key").agg(F.min("node").alias("cell"), F.max("node").alias("last")).where("cell < last")
    members = placed.join(cells, "key").select("cell", "node").distinct().checkpoint()
    blocks = members.groupBy("cell").agg(F.ceil(F.count(F.lit(1)) / BLOCK_NODES).cast("int").alias("blocks"))
    own = F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int")
    others = F.when(F.col("blocks") <= 2, F.array(F.lit(0))).otherwise(
        F.filter(F.sequence(F.lit(0), F.col("blocks") - 1), lambda x: x != F.col("own"))
    )
    pairs = members.join(blocks, "cell").withColumn("own", F.when(F.col("blocks") <= 2, 0).otherwise(own)).select(
        "cell", "node", "own", F.explode(others).alias("other")
    ).select("cell", "node", F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high"))

    def compare(group: pa.Table) -> pa.Table:
        node = group["node"].to_numpy()
        links = links_within([np.asarray(x) for x in group["shingles"].to_numpy()], SIMILARITY_PERCENT)
        a, b = np.array(links, np.int64).reshape(-1, 2).T
        return pa.table({"a": node[a], "b": node[b]})

    sets = candidates.select("node", "shingles").dropDuplicates(["node"])
    return pairs.join(sets, "node").groupBy("cell", "low", "high").applyInArrow(compare, "a long, b long")


def repeated_paragraphs(docs: DataFrame, key: str = "doc_id") -> DataFrame:
    """Paragraphs that repeat an earlier one (by document key, then place): ``key, place, kept``.

    ``kept`` is the key of the document whose paragraph stays.  Rows with a
    null key and null or empty texts have no paragraphs.  Equal paragraphs are
    always found; of similar ones, the bands miss about one pair in a hundred.
    """
    spark = docs.sparkSession
    checkpoint_root(spark)
    small_batches(spark)
    kind = docs.schema[key].dataType.simpleString()
    texts = docs.where(F.col(key).isNotNull()).select(F.col(key).alias("id"), "text")
    repeated = texts.select("text").mapInArrow(_band_keys, "key long").groupBy("key").count().where("count > 1")
    shared = spark.sparkContext.broadcast(bloom_filter(repeated, "key"))

    def candidates(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """The paragraphs with a band key that occurs again."""
        for batch in batches:
            for a, b in text_slices(batch["text"]):
                found = _paragraphs(batch["text"].slice(a, b - a))
                node, size, shingles, keys = _signatures(found.words)
                passes = may_contain(shared.value, keys.ravel()).reshape(keys.shape)
                passes[size <= 2, 1:] = False
                some = passes.any(axis=1)
                ids = batch["id"].slice(a, b - a).take(pa.array(found.owner[some]))
                unit = pa.StructArray.from_arrays([ids, pa.array(found.place[some].astype(np.int32))], ["id", "place"])
                yield pa.RecordBatch.from_arrays(
                    [unit, pa.array(node[some].view(np.int64)), _lists(keys[passes], passes.sum(axis=1)[some]), _lists(shingles[np.repeat(some, size)], size[some])],
                    ["unit", "node", "keys", "shingles"],
                )

    found = texts.mapInArrow(candidates, f"unit struct<id: {kind}, place: int>, node long, keys array<long>, shingles array<long>").checkpoint()
    groups = connected_components(similar_paragraphs(found)).withColumnRenamed("component", "root")
    firsts = found.groupBy("node").agg(F.min("unit").alias("first"), F.count(F.lit(1)).alias("n")).join(groups, "node", "left").where("n > 1 OR root IS NOT NULL")
    roots = firsts.select("node", "first", F.coalesce("root", "node").alias("root"))
    kept = roots.join(roots.groupBy("root").agg(F.min("first").alias("kept")), "root").select("node", "kept")
    return found.select("unit", "node").join(kept, "node").where("kept != unit").select(F.col("unit.id").alias(key), "unit.place", F.col("kept.id").alias("kept"))


def _cut(batches: Iterator[pa.RecordBatch], least: int) -> Iterator[pa.RecordBatch]:
    """Cut the repeats, in the last column, out of the texts, in the one before it."""
    for batch in batches:
        *rest, all_texts, repeated = batch.columns
        out, removed, sources = [], [], []
        for a, b in text_slices(all_texts):
            texts = all_texts.slice(a, b - a)
            data, offsets = text_bytes(texts)
            found = _paragraphs(texts)
            first, lengths = found.words.first, np.diff(found.words.first)
            units = np.searchsorted(found.owner, np.arange(b - a + 1))
            starts = np.append(found.words.start, len(data))[first]
            for i, repeats in enumerate(repeated.slice(a, b - a).to_pylist()):
                low, high = units[i], units[i + 1]
                kept = {x["place"]: x["kept"] for x in repeats or () if x["place"] < high - low}
                spans, places = [], sorted(kept)
                for run in np.split(places, np.flatnonzero(np.diff(places) != 1) + 1) if places else ():
                    n = int(lengths[low + run[0] : low + run[-1] + 1].sum())
                    if n >= least:
                        end = offsets[i + 1] if low + run[-1] + 1 == high else starts[low + run[-1] + 1]
                        spans.append((starts[low + run[0]], end, n, {kept[x] for x in run.tolist()}))
                if not spans:
                    out.append(texts[i].as_py())
                else:
                    edges = [offsets[i], *(x for span in spans for x in span[:2]), offsets[i + 1]]
                    out.append(b"".join(data[x:y].tobytes() for x, y in zip(edges[::2], edges[1::2], strict=True)).decode())
                removed.append(sum(x[2] for x in spans))
                sources.append(sorted(set().union(*(x[3] for x in spans))))
        names, kind = batch.schema.names[:-2], repeated.type.value_type.field("kept").type
        yield pa.RecordBatch.from_arrays(
            [*rest, pa.array(out, pa.string()), pa.array(removed, pa.int64()), pa.array(sources, pa.list_(kind))], [*names, "text", "removed_words", "repeats_of"]
        )


def without_repeats(docs: DataFrame, least_words: int = PASSAGE_WORDS, key: str = "doc_id") -> DataFrame:
    """Texts without the passages that an earlier document, or an earlier place, already holds.

    Adds ``removed_words`` and ``repeats_of``, the keys of the documents that keep
    what was removed (in place of columns of these names); a null text stays
    null.  A run of repeated paragraphs is removed if it has ``least_words``
    words or more.  Every row of ``docs`` gives a row; rows with the same key
    count as one document and do not repeat each other.
    """
    found = repeated_paragraphs(docs, key).groupBy(F.col(key).alias("id")).agg(F.collect_set(F.struct("place", "kept")).alias("repeats"))
    rest = docs.drop("text", "removed_words", "repeats_of")
    kind = docs.schema[key].dataType
    schema = StructType([*rest.schema, StructField("text", StringType()), StructField("removed_words", LongType()), StructField("repeats_of", ArrayType(kind))])
    joined = docs.alias("docs").join(found.alias("found"), F.col(f"docs.{key}") == F.col("found.id"), "left")
    columns = [F.col(f"docs.`{x}`") for x in (*rest.columns, "text")]
    return joined.select(*columns, F.col("found.repeats").alias("_repeats_found")).mapInArrow(lambda batches: _cut(batches, least_words), schema)


def repeated_passages(spark: SparkSession, root: str) -> DataFrame:
    """Every document without the passages that earlier ones hold."""
    return without_repeats(spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text"))
