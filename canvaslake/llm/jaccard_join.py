"""Exact similarity join of documents on the Jaccard distance of their word n-grams.

The distance is a metric, so pivots can divide the documents:

* A pivot that is a single n-gram is nearest to the documents that hold it.  By
  the triangle inequality two documents within the wanted distance share some of
  their few first n-grams in any common order, so a document is copied to the
  regions of those only.  Rare n-grams come first in the order; passages that
  many documents share thus found no regions.
* Regions that have the same smallest document are merged into one cell, and
  each cell is divided again by pivots that are documents: every member goes to
  its nearest pivot, and also to every other pivot that is not farther than the
  triangle inequality allows for a linked partner.  This is repeated until
  the parts are small or no longer shrink, and these are compared exactly.

N-grams that only one document has need no region.  They are found from a few bytes
of each hash, packed by ranges of hashes, so that far less than the n-grams is
shuffled; texts are compressed on their way to the cells.

Documents with equal n-gram sets are one node throughout.  The links between
nodes give connected components.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from canvaslake.llm.counters import count_into
from canvaslake.llm.words import WHITE_SPACE, mix, shingle_sets, small_batches, text_bytes, text_slices, words
from canvaslake.operators.components import connected_components
from canvaslake.operators.filters import bloom_filter, may_contain
from canvaslake.session import checkpoint_root

COUNTERS, MOST_COUNTERS = 1 << 16, 1 << 24  # for each input partition, and at most, to tell common n-grams from rare ones
PACKED_GRAMS = 1 << 21  # how many a task gathers before it sends them on
CELL_NODES, CELL_GRAMS = 1000, 2_000_000  # what one task compares at once
_SMALL = 64


def _sets(texts: pa.Array, size: int) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    for a, b in text_slices(texts):
        yield a, b, *shingle_sets(words(*text_bytes(texts.slice(a, b - a)), WHITE_SPACE), size)


def _counter(grams: np.ndarray, counters: int) -> np.ndarray:
    """Place of n-grams among a power of two of counters."""
    return (grams >> np.uint64(65 - counters.bit_length())).astype(np.int64)


def _first_grams(owner: np.ndarray, grams: np.ndarray, counts: np.ndarray, n: np.ndarray, percent: int) -> tuple[np.ndarray, np.ndarray]:
    """The first n-grams of each set, rarest first: as many as a partner may lack, and those that it must share."""
    order = np.lexsort((grams, counts[_counter(grams, len(counts))], owner))
    place = np.arange(len(owner)) - np.repeat(np.cumsum(n) - n, n)
    first = order[place < (n - (percent * n + 99) // 100 + _shared_first(n))[owner]]
    return owner[first], grams[first]


def _shared_first(n: np.ndarray) -> np.ndarray:
    """How many of their first n-grams linked documents share, by the size of the smaller set."""
    return np.minimum(n, 1 + n // 25)


def _exact_links(members: np.ndarray, node: np.ndarray, gram: np.ndarray, n: np.ndarray, percent: int) -> np.ndarray:
    """Matrix of the links among some nodes, from the incidence list (node, gram)."""
    place = np.full(len(n), -1)
    place[members] = np.arange(len(members))
    inside = place[node] >= 0
    rows, (_, columns, df) = place[node[inside]], np.unique(gram[inside], return_inverse=True, return_counts=True)
    rows, columns = rows[df[columns] > 1], (np.cumsum(df > 1) - 1)[columns][df[columns] > 1]
    shared, width = np.zeros((len(members), len(members)), np.float32), 2048
    order = np.argsort(columns, kind="stable")
    rows, columns = rows[order], columns[order]
    for low in range(0, int(columns[-1]) + 1 if len(columns) else 0, width):
        a, b = np.searchsorted(columns, (low, low + width))
        part = np.zeros((len(members), width), np.float32)
        part[rows[a:b], columns[a:b] - low] = 1
        shared += part @ part.T
    total = n[members][:, None] + n[members][None, :] - shared
    return (100 * shared >= percent * total) & (total > 0)


def _roots(links: np.ndarray) -> np.ndarray:
    """First member of every member's component in a symmetric link matrix."""
    root = np.full(len(links), -1)
    for i in range(len(links)):
        if root[i] < 0:
            reached = np.zeros(len(links), bool)
            new = np.zeros(len(links), bool)
            new[i] = True
            while new.any():
                reached |= new
                new = links[new].any(axis=0) & ~reached
            root[reached] = i
    return root


def links_within(sets: list[np.ndarray], percent: int) -> list[tuple[int, int]]:
    """Links that connect the components of some n-gram sets, by Voronoi regions around pivots."""
    n = np.array([len(x) for x in sets])
    node, gram = np.repeat(np.arange(len(sets)), n), np.unique(np.concatenate(sets), return_inverse=True)[1]
    wanted, found, parts = 1 - percent / 100, set(), [np.arange(len(sets))]
    while parts:
        members = parts.pop()
        regions = []
        if len(members) > _SMALL:
            pivots = members[:: len(members) // 8][:8]
            distance = np.empty((len(pivots), len(members)))
            for row, pivot in zip(distance, pivots, strict=True):
                held = np.zeros(int(gram.max()) + 1, bool)
                held[gram[node == pivot]] = True
                both = np.bincount(node, weights=held[gram], minlength=len(n))[members]
                row[:] = 1 - both / (n[members] + n[pivot] - both)
            # A partner within the wanted distance lies at most so much farther from each pivot.
            near = distance <= distance.min(axis=0) + 2 * wanted + 1e-9
            regions = [members[x] for x in near if x.any()]
        if regions and sum(len(x) ** 2 for x in regions) < len(members) ** 2 / 2:
            parts += regions
            continue
        for i, root in enumerate(_roots(_exact_links(members, node, gram, n, percent)).tolist()):
            if i != root:
                found.add((int(members[i]), int(members[root])))
    return sorted(found)


def jaccard_components(docs: DataFrame, percent: int = 75, size: int = 5, key: str = "doc_id") -> DataFrame:
    """The group of every document under links of at least ``percent`` % Jaccard similarity.

    Words are split at white space, with A-Z in lower case.  A document's set
    holds its distinct ``size``-word n-grams, or its whole word sequence if it
    is shorter.  Returns one row per row of ``docs``: the key, ``n_shingles``,
    and ``component_id``, the smallest key that links reach.  Documents without
    words are linked with nothing.  A null key is never the smallest one; a
    group of null keys alone has a null component.  Sets are told apart by
    64-bit hashes.
    """
    checkpoint_root(docs.sparkSession)
    small_batches(docs.sparkSession)
    share = docs.sparkSession.sparkContext.broadcast
    kind = docs.schema[key].dataType.simpleString()
    texts = docs.select(F.col(key).alias("id"), "text")

    def count(batch: pa.RecordBatch, counts: np.ndarray) -> None:
        for *_, grams in _sets(batch["text"], size):
            counts += np.bincount(_counter(grams, len(counts)), minlength=len(counts))

    partitions = texts.rdd.getNumPartitions()
    counters = min(MOST_COUNTERS, 1 << (COUNTERS * partitions).bit_length())
    counts = share(np.minimum(count_into(texts.select("text"), counters, count), 2**31 - 1).astype(np.int32))

    def nodes(a: int, b: int, owner: np.ndarray, grams: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Size of each document's set, and the hash that names the set."""
        n = np.bincount(owner, minlength=b - a)
        sums = np.concatenate(([np.uint64(0)], np.cumsum(mix(grams))))
        ends = np.cumsum(n)
        return n, mix((sums[ends] - sums[ends - n]) ^ n.astype(np.uint64)).view(np.int64)

    range_bits = min(16, partitions.bit_length() + 2)  # a task compares the hashes of one range, less than an input partition has

    def pack(grams: list[np.ndarray]) -> pa.RecordBatch:
        """For each range of hashes, the next 32 bits of those in it."""
        places = np.sort(np.concatenate(grams)) >> np.uint64(32 - range_bits)
        edges = np.searchsorted(places, np.arange((1 << range_bits) + 1, dtype=np.uint64) << np.uint64(32))
        low = places.astype(np.uint32).tobytes()
        held = np.flatnonzero(np.diff(edges))
        pieces = [low[4 * edges[i] : 4 * edges[i + 1]] for i in held]
        return pa.RecordBatch.from_arrays([pa.array(held, pa.int32()), pa.array(pieces, pa.binary())], ["range", "places"])

    def first_grams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        gathered, size_gathered = [], 0
        for batch in batches:
            for a, b, owner, grams in _sets(batch["text"], size):
                gathered.append(_first_grams(owner, grams, counts.value, np.bincount(owner, minlength=b - a), percent)[1])
                size_gathered += len(gathered[-1])
                if size_gathered >= PACKED_GRAMS:
                    yield pack(gathered)
                    gathered, size_gathered = [], 0
        if size_gathered:
            yield pack(gathered)

    def repeated(pieces: pa.Table) -> pa.Table:
        places = np.sort(np.concatenate([np.frombuffer(x, np.uint32) for x in pieces["places"].to_pylist()]))
        again = np.unique(places[1:][places[1:] == places[:-1]]).astype(np.uint64)
        return pa.table({"place": mix(again | np.uint64(pieces["range"][0].as_py() << 32)).view(np.int64)})

    several = texts.select("text").mapInArrow(first_grams, "range int, places binary").groupBy("range").applyInArrow(repeated, "place long")
    shared = share(bloom_filter(several, "place"))

    def candidates(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Every document's node; the first n-grams that others share and, where there are any, the packed text."""
        codec = pa.Codec("zstd")
        for batch in batches:
            for a, b, owner, grams in _sets(batch["text"], size):
                n, node = nodes(a, b, owner, grams)
                first_owner, first = _first_grams(owner, grams, counts.value, n, percent)
                passes = may_contain(shared.value, mix(first >> np.uint64(32 - range_bits)))
                first_owner, first = first_owner[passes], first[passes]
                some = np.bincount(first_owner, minlength=b - a)
                # A partner's set may be smaller.  Chance matches of long texts stay below this.
                some[some < _shared_first((percent * n + 99) // 100)] = 0
                first = first[some[first_owner] > 0]
                lists = pa.ListArray.from_arrays(pa.array(np.append(0, np.cumsum(some)), pa.int32()), pa.array(first.view(np.int64)))
                packed = [None] * (b - a)
                for i in np.flatnonzero(some):
                    text = batch["text"][a + int(i)].as_buffer()
                    packed[i] = text.size.to_bytes(4, "little") + codec.compress(text, asbytes=True)
                yield pa.RecordBatch.from_arrays(
                    [batch["id"].slice(a, b - a), pa.array(n), pa.array(node), lists, pa.array(packed, pa.binary())], ["id", "n", "node", "first", "packed"]
                )

    found = texts.mapInArrow(candidates, f"id {kind}, n long, node long, first array<long>, packed binary").checkpoint()
    held_grams = found.select("node", "n", F.explode("first").alias("gram"))
    regions = held_grams.groupBy("gram").agg(F.min("node").alias("cell"), F.max("node").alias("last")).where("cell < last").select("gram", "cell")
    cells = held_grams.join(regions, "gram").select("cell", "node", "n").distinct().checkpoint()
    sizes = cells.groupBy("cell").agg(
        F.greatest(F.ceil(F.count(F.lit(1)) * 2 / CELL_NODES), F.ceil(F.sum("n") * 2 / CELL_GRAMS)).cast("int").alias("blocks"), F.count(F.lit(1)).alias("nodes")
    ).where("nodes > 1")
    # A cell too large for one task is cut into blocks, and each pair of blocks is compared.
    own = F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int")
    pairs = F.when(F.col("blocks") <= 2, F.array(F.struct(F.lit(0).alias("a"), F.lit(0).alias("b")))).otherwise(
        F.transform(
            F.filter(F.sequence(F.lit(0), F.col("blocks") - 1), lambda x: x != F.col("own")),
            lambda x: F.struct(F.least(x, F.col("own")).alias("a"), F.greatest(x, F.col("own")).alias("b")),
        )
    )
    placed = cells.join(sizes, "cell").withColumn("own", own).select("cell", "node", F.explode(pairs).alias("pair"))

    def compare(cell: pa.Table) -> pa.Table:
        node = cell["node"].to_numpy()
        codec = pa.Codec("zstd")
        texts = pa.array([codec.decompress(x[4:], int.from_bytes(x[:4], "little"), asbytes=True) for x in cell["packed"].to_pylist()], pa.large_binary())
        sets = [x for a, b, owner, grams in _sets(texts, size) for x in np.split(grams, np.searchsorted(owner, np.arange(1, b - a)))]
        links = links_within(sets, percent)
        a, b = np.array(links, np.int64).reshape(-1, 2).T
        return pa.table({"a": node[a], "b": node[b]})

    # One row a node, whichever of its equal documents it comes from.
    held = found.where(F.col("packed").isNotNull()).select("node", "packed").dropDuplicates(["node"])
    links = (
        placed.join(held, "node").select("cell", "pair.a", "pair.b", "node", "packed")
        .groupBy("cell", "a", "b").applyInArrow(compare, "a long, b long")
    )
    smallest = found.where("n > 0").groupBy("node").agg(F.min("id").alias("id"))
    groups = connected_components(links).withColumnRenamed("component", "root")
    roots = smallest.join(groups, "node", "left").select("node", F.coalesce("root", "node").alias("root"), "id")
    labels = roots.groupBy("root").agg(F.min("id").alias("component_id"))
    labelled = roots.join(labels, "root").select(F.col("node").alias("_node"), "component_id")
    return found.join(labelled, (F.col("node") == F.col("_node")) & (F.col("n") > 0), "left").select(
        F.col("id").alias(key), F.col("n").alias("n_shingles"), F.when(F.col("n") > 0, F.col("component_id")).otherwise(F.col("id")).alias("component_id")
    )


def one_of_each_group(docs: DataFrame, key: str = "doc_id") -> DataFrame:
    """The documents with the smallest key of their group, with all their columns; null keys stay."""
    others = jaccard_components(docs, key=key).where(F.col("component_id") != F.col(key)).select(F.col(key).alias("_key")).distinct()
    return docs.join(others, F.col(key) == F.col("_key"), "left_anti")


def near_copies(spark: SparkSession, root: str) -> DataFrame:
    """Group of near copies of every document."""
    return jaccard_components(spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text"))
