"""Prefix trie of conversations: what a cache of shared beginnings holds, and how many words it saves.

A node is a distinct sequence of first turns, and each conversation runs from the
root down to the node where it ends.  Figures about subtrees come from an Euler
tour: every node has an arc into it and one out of it, each arc names its
successor, and list ranking turns the successors into places on the tour.  Sums
over a subtree are then differences of prefix sums between a node's two arcs.

Nothing is gathered by conversation, node or family.  Steps that follow an order
work on sorted ranges of rows and hand a small state from one range to the next,
so a turn with which a third of all conversations begin is no special case.

A conversation is the smallest member of nodes on one path only, so a node is
named by its smallest member and its depth.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator
from itertools import chain, groupby, islice
from operator import itemgetter

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from canvaslake.session import checkpoint_root

_PRIME, _BASE = (1 << 127) - 1, 0x2545F4914F6CDD1D9E3779B97F4A7C15  # of the hash of a sequence of turns
_ROOT = bytes(16)
_WORD = r"[^\x20\x09-\x0D]+"
_LIST_IDS = 10_000  # ids that are joined before they are digested
_BLOCK_ARCS = 1 << 16  # arcs that are summed up together
_TASK_STRINGS = 1 << 17  # strings of arcs that one task ranks; more are ranked in rounds
_ARROW = {"int": pa.int32(), "long": pa.int64(), "string": pa.string(), "binary": pa.binary()}


def _map_rows(df: DataFrame, schema: str, function: Callable[[Iterator[tuple]], Iterator[tuple]]) -> DataFrame:
    """Apply a function to the rows of every partition, as tuples."""
    names, kinds = zip(*(column.split() for column in schema.split(", ")), strict=True)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        out = iter(function(chain.from_iterable(zip(*(c.to_pylist() for c in batch.columns), strict=True) for batch in batches)))
        while held := list(islice(out, 10_000)):
            yield pa.RecordBatch.from_arrays([pa.array(x, _ARROW[kind]) for x, kind in zip(zip(*held, strict=True), kinds, strict=True)], list(names))

    return df.mapInArrow(run, schema)


def _described(ranges: DataFrame, schema: str, describe: Callable[[Iterator[tuple]], tuple | None]) -> list[tuple]:
    """One row for every partition that has any: its number, and what describes it."""

    def run(rows: Iterator[tuple]) -> Iterator[tuple]:
        found = describe(rows)
        if found:
            yield (TaskContext.get().partitionId(), *found)

    return sorted(map(tuple, _map_rows(ranges, f"range int, {schema}", run).collect()))


def _extended(prefix: int, said: bytes) -> int:
    return (prefix * _BASE + int.from_bytes(said) + 1) % _PRIME


def number_turns(turns: DataFrame, conversation: str = "conv_id", turn: str = "turn", role: str = "role", text: str = "text", keep_text: bool = True) -> DataFrame:
    """Number every conversation's turns from 1 and digest all that was said up to each.

    Turns follow one another by ``turn``, nulls first, then by role and digest.  A
    null role or text is an empty one; rows without a conversation are left out.
    Returns ``conv, position, prefix, before`` (the digest up to the turn before),
    ``words`` (of the text), and with ``keep_text`` also ``role`` and ``text``.
    """
    checkpoint_root(turns.sparkSession)
    who, what = F.coalesce(role, F.lit("")), F.coalesce(text, F.lit(""))
    said = F.unhex(F.md5(F.concat_ws(":", F.length(who), who, what)))
    kept = [who.alias("role"), what.alias("text")] if keep_text else []
    rows = turns.where(F.col(conversation).isNotNull()).select(
        F.col(conversation).cast("long").alias("conv"), said.alias("said"), F.regexp_count(what, F.lit(_WORD)).cast("long").alias("words"), *kept,
        F.col(turn).alias("_turn"), who.alias("_role"),
    )
    ranges = rows.orderBy("conv", F.asc_nulls_first("_turn"), "_role", "said").drop("_turn", "_role").checkpoint()

    def last_of(rows: Iterator[tuple]) -> tuple | None:
        """The last conversation of a range, its turns there and their hash, and whether the range has no other."""
        conv, n, prefix, alone = None, 0, 0, True
        for row in rows:
            if row[0] != conv:
                conv, n, prefix, alone = row[0], 0, 0, conv is None
            n, prefix = n + 1, _extended(prefix, row[1])
        return (conv, n, prefix.to_bytes(16), int(alone)) if n else None

    states, state = {}, (None, 0, 0)
    for number, conv, n, prefix, alone in _described(ranges, "conv long, n long, prefix binary, alone int", last_of):
        states[number], own = state, int.from_bytes(prefix)
        continues = alone and state[0] == conv
        state = (conv, state[1] + n, (state[2] * pow(_BASE, n, _PRIME) + own) % _PRIME) if continues else (conv, n, own)

    def number(rows: Iterator[tuple]) -> Iterator[tuple]:
        last, n, prefix = states.get(TaskContext.get().partitionId(), (None, 0, 0))
        for conv, said, *rest in rows:
            if conv != last:
                last, n, prefix = conv, 0, 0
            before, n, prefix = prefix, n + 1, _extended(prefix, said)
            yield (conv, n, prefix.to_bytes(16), before.to_bytes(16), *rest)

    return _map_rows(ranges, "conv long, position long, prefix binary, before binary, words long" + ", role string, text string" * keep_text, number)


def _digests(ends: DataFrame) -> DataFrame:
    """SHA-256 of the ascending ids of the conversations that end with each prefix, joined by commas."""

    def join(rows: Iterator[tuple]) -> Iterator[tuple]:
        for prefix, members in groupby(rows, itemgetter(0)):
            while ids := [conv for _, conv in islice(members, _LIST_IDS)]:
                yield prefix, ids[0], ",".join(map(str, ids))

    def digest(rows: Iterator[tuple]) -> Iterator[tuple]:
        for prefix, lists in groupby(rows, itemgetter(0)):
            found = hashlib.sha256()
            for i, (*_, ids) in enumerate(lists):
                found.update(("," * (i > 0) + ids).encode())
            yield prefix, found.hexdigest()

    lists = _map_rows(ends.select("prefix", "conv").orderBy("prefix", "conv"), "prefix binary, first long, ids string", join)
    return _map_rows(lists.repartition("prefix").sortWithinPartitions("prefix", "first"), "prefix binary, ends string", digest)


def _arcs(nodes: DataFrame) -> DataFrame:
    """The arcs of the tour and their successors; node (c, d) has arc (c, 2d) into it and (c, 2d + 1) out of it.

    In a range sorted by family, a parent is followed by its children in the order
    of their smallest members, so a row's successor is on the row after it.
    """
    parents = nodes.select(F.col("prefix").alias("family"), F.lit(0).alias("is_child"), "conv", "depth", "saving")
    children = nodes.where("depth > 0").select(F.col("before").alias("family"), F.lit(1).alias("is_child"), "conv", "depth", F.lit(0).cast("long").alias("saving"))
    ranges = parents.unionByName(children).orderBy("family", "is_child", "conv").checkpoint()

    def edges(rows: Iterator[tuple]) -> tuple | None:
        """The first row of a range, and its last parent."""
        first = parent = None
        for row in rows:
            first = first or row
            parent = parent if row[1] else row
        return (first[0], *first[2:4], *(parent[2:4] if parent else (None, None))) if first else None

    found = _described(ranges, "family binary, conv long, depth long, parent long, parent_depth long", edges)
    after = {a[0]: b[1:4] for a, b in zip(found[:-1], found[1:], strict=True)}
    above, parent = {}, (None, None)
    for number, *_, conv, depth in found:
        above[number] = parent
        parent = parent if conv is None else (conv, depth)

    def link(rows: Iterator[tuple]) -> Iterator[tuple]:
        number = TaskContext.get().partitionId()
        parent, row = above.get(number), next(rows, None)
        while row:
            family, is_child, conv, depth, saving = row
            row = next(rows, None)
            following, *child = (row[0], *row[2:4]) if row else after.get(number, (None, None, None))
            into = (child[0], 2 * child[1]) if following == family else None
            if is_child:
                yield (conv, 2 * depth + 1, *(into or (parent[0], 2 * parent[1] + 1)), 0, 0, parent[0])
                continue
            parent = conv, depth
            yield (conv, 2 * depth, *(into or (conv, 2 * depth + 1)), int(not into), saving, None)
            if not depth:
                yield conv, 1, None, None, 0, 0, None

    return _map_rows(ranges, "conv long, step long, next_conv long, next_step long, leaf long, saving long, parent long", link)


def _joined_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Join the arcs of one range to strings of successors.

    Each arc gets the first arc of its string and its place there.  Where a string
    begins, ``arcs`` is its length and the successor that of its last arc.
    """
    held = [x for x in batches if len(x)]
    if not held:
        return
    arcs = pa.Table.from_batches(held)
    column = lambda name: pc.fill_null(arcs[name], -1).to_numpy()
    own, following = ([column("conv"), column("step")], [column("next_conv"), column("next_step")])
    successor = pd.MultiIndex.from_arrays(own).get_indexer(pd.MultiIndex.from_arrays(following))
    first = np.arange(len(arcs))
    first[successor[successor >= 0]] = np.flatnonzero(successor >= 0)  # the arc before, or the arc itself
    place = (first != np.arange(len(arcs))).astype(np.int64)
    while (place[first] > 0).any():
        place, first = place + place[first], first[first]
    last = np.zeros(len(arcs), np.int64)
    ends = np.flatnonzero(successor < 0)
    last[first[ends]] = ends
    found = {"next_conv": following[0][last], "next_step": following[1][last], "first_conv": own[0][first], "first_step": own[1][first], "place": place, "arcs": place[last] + 1}
    arcs = arcs.drop_columns(["next_conv", "next_step"])
    for name, values in found.items():
        arcs = arcs.append_column(name, pa.array(values))
    yield from arcs.to_batches(10_000)


def _to_the_end(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Add to the length of each of a few strings the lengths of all that follow it."""
    strings = pa.Table.from_batches(batches)
    conv, step, left, next_conv, next_step = (column.to_numpy() for column in strings.columns)
    successor = pd.MultiIndex.from_arrays([conv, step]).get_indexer(pd.MultiIndex.from_arrays([next_conv, next_step]))
    while len(going := np.flatnonzero(successor >= 0)):
        ahead = successor[going]
        left, successor = left.copy(), successor.copy()
        left[going], successor[going] = left[going] + left[ahead], successor[ahead]
    yield from strings.select(["conv", "step"]).append_column("left", pa.array(left)).to_batches()


def _doubled(strings: DataFrame) -> DataFrame:
    """What ``_to_the_end`` does, for any number of strings: every round doubles how far each one sees."""
    while not (going := strings.where("next_step >= 0")).isEmpty():
        ahead = strings.toDF("next_conv", "next_step", "more", "then_conv", "then_step")
        longer = going.join(ahead, ["next_conv", "next_step"]).select(
            "conv", "step", (F.col("left") + F.col("more")).alias("left"), F.col("then_conv").alias("next_conv"), F.col("then_step").alias("next_step")
        )
        strings = strings.where("next_step < 0").unionByName(longer).checkpoint()
    return strings


def _ranked(arcs: DataFrame) -> DataFrame:
    """Add ``left``: how many arcs of the tour there are from each one to the end, itself included."""
    names = "conv long, step long, leaf long, saving long, parent long, next_conv long, next_step long, first_conv long, first_step long, place long, arcs long"
    # Arcs of neighbouring conversations mostly follow one another, which leaves few strings to rank.
    ranges = arcs.repartitionByRange("conv", "step").mapInArrow(_joined_up, names).checkpoint()
    strings = ranges.where("place = 0").select("conv", "step", F.col("arcs").alias("left"), "next_conv", "next_step")
    if strings.count() <= _TASK_STRINGS:
        strings = strings.repartition(1).mapInArrow(_to_the_end, "conv long, step long, left long")
    else:
        strings = _doubled(strings)
    places = strings.select(F.col("conv").alias("first_conv"), F.col("step").alias("first_step"), "left")
    return ranges.join(places, ["first_conv", "first_step"]).select("conv", "step", "leaf", "saving", "parent", (F.col("left") - F.col("place")).alias("left"))


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None, conversation: str = "conv_id", turn: str = "turn", role: str = "role", text: str = "text") -> DataFrame:
    """Every node of the conversations' trie, with its members and what a cache of its subtree saves.

    ``conversations`` may name further conversations, in a column of the same name,
    which have no turns and end at the root.  Ids are integers.  Turns are ordered as
    ``number_turns`` does; each row is a turn, also one that repeats another.  Returns
    ``conv_id`` (the smallest member), ``depth``, ``parent_conv_id``, ``n_convs``,
    ``n_children``, ``n_leaves``, ``saved_tokens`` (the words that members after the
    first need not send again, summed over the subtree) and ``ends_sha256`` (digest of
    the ids that end here).  Without any conversation there is no node.
    """
    numbered = number_turns(turns, conversation, turn, role, text, keep_text=False).checkpoint()
    ids = numbered.select("conv") if conversations is None else numbered.select("conv").unionByName(conversations.select(F.col(conversation).cast("long").alias("conv")))
    begun = ids.where("conv IS NOT NULL").distinct().select(
        "conv", F.lit(0).cast("long").alias("position"), F.lit(_ROOT).alias("prefix"), F.lit(None).cast("binary").alias("before"), F.lit(0).cast("long").alias("words")
    )
    steps = numbered.unionByName(begun)
    ends = steps.groupBy("conv").agg(F.max(F.struct("position", "prefix")).alias("end")).select("end.prefix", "conv")
    nodes = (
        steps.groupBy("prefix")
        .agg(F.min("conv").alias("conv"), F.max("position").alias("depth"), F.max("before").alias("before"), F.count(F.lit(1)).alias("n_convs"), F.max("words").alias("words"))
        .withColumn("saving", (F.col("n_convs") - 1) * F.col("words"))
        .join(_digests(ends), "prefix", "left").checkpoint()
    )
    tour = _ranked(_arcs(nodes)).withColumn("block", F.floor(F.col("left") / _BLOCK_ARCS))
    within = Window.partitionBy("block").orderBy("left")
    earlier = Window.orderBy("block").rowsBetween(Window.unboundedPreceding, -1)  # one row for each block
    blocks = tour.groupBy("block").agg(F.sum("leaf").alias("_leaf"), F.sum("saving").alias("_saving"))
    blocks = blocks.select("block", *(F.coalesce(F.sum(f"_{c}").over(earlier), F.lit(0)).alias(f"earlier_{c}") for c in ("leaf", "saving")))
    sign = F.when(F.col("step") % 2 == 0, 1).otherwise(-1)
    tour = tour.select("*", *(F.sum(c).over(within).alias(f"so_far_{c}") for c in ("leaf", "saving"))).join(blocks, "block").select(
        "conv", F.shiftright("step", 1).alias("depth"), "parent", *((sign * (F.col(f"so_far_{c}") + F.col(f"earlier_{c}"))).alias(c) for c in ("leaf", "saving"))
    ).checkpoint()
    families = tour.where("parent IS NOT NULL").select(F.col("parent").alias("conv"), (F.col("depth") - 1).alias("depth"), F.lit(1).alias("child"))
    facts = nodes.select("conv", "depth", "n_convs", "ends").unionByName(tour, allowMissingColumns=True).unionByName(families, allowMissingColumns=True)
    total = lambda column, name: F.coalesce(F.sum(column), F.lit(0)).cast("long").alias(name)
    return facts.groupBy("conv", "depth").agg(
        F.max("parent").alias("parent_conv_id"), F.max("n_convs").alias("n_convs"), total("child", "n_children"), total("leaf", "n_leaves"),
        total("saving", "saved_tokens"), F.coalesce(F.max("ends"), F.lit(hashlib.sha256().hexdigest())).alias("ends_sha256"),
    ).withColumnRenamed("conv", "conv_id")
