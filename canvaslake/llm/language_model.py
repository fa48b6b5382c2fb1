"""Hierarchical Pitman-Yor language model over word pairs, fitted and applied where the words are.

Every context, the hash class of the preceding word, is a restaurant: tokens
are customers and words are dishes.  A new table sends a customer to the parent
restaurant, which all contexts share and whose own base is uniform.  Gibbs
sweeps seat the customers of each dish anew, given all other restaurants; the
probabilities that follow from the sampled seatings are averaged.

Tokens are sent to parts by word, so a part holds all customers of its dishes.
Words too frequent for one part are spread over several by context.  Between
sweeps the parts exchange table counts of a fixed number of contexts and of
those few frequent words; no vocabulary is gathered in one place.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from canvaslake.llm.counters import count_into
from canvaslake.llm.words import WHITE_SPACE, Words, mix, small_batches, text_bytes, text_slices, words
from canvaslake.session import checkpoint_root

CONTEXTS = 1 << 16
BUCKETS = 1 << 20  # of words, to plan the parts
PART_TOKENS = 2_000_000  # tokens that a task holds
DISCOUNT, STRENGTH = 0.8, 1.0  # of the contexts
PARENT_DISCOUNT, PARENT_STRENGTH = 0.6, 10.0
SWEEPS, SAMPLES = 4, 2  # the last SAMPLES of the SWEEPS are averaged
_END = np.uint64(0x5EED)  # the token after the last word


class Plan(NamedTuple):
    """How tokens are dealt to parts."""

    part: np.ndarray  # of each word bucket
    parts: int
    heavy: np.ndarray  # words with several parts, sorted
    first: np.ndarray  # first part of each
    spread: np.ndarray  # number of parts of each
    customers: np.ndarray  # training tokens of each context


def _tokens(texts: pa.Array) -> Iterator[tuple[int, int, np.ndarray, np.ndarray, np.ndarray]]:
    """Slices of texts with the owner, hash and context of every token; each text ends with an end token."""
    for a, b in text_slices(texts, 1 << 21):
        found: Words = words(*text_bytes(texts.slice(a, b - a)), WHITE_SPACE)
        lengths = np.diff(found.first) + 1
        owner, ends = np.repeat(np.arange(b - a), lengths), np.cumsum(lengths)
        token = np.full(int(lengths.sum()), _END)
        is_word = np.ones(len(token), bool)
        is_word[ends - 1] = False
        token[is_word] = found.hash
        before = np.concatenate(([_END], token[:-1]))
        before[ends - lengths] = _END
        yield a, b, owner, token, (mix(before) >> np.uint64(48)).astype(np.int64)


def _bucket(token: np.ndarray) -> np.ndarray:
    return (mix(token) >> np.uint64(44)).astype(np.int64)


def _plan(texts: DataFrame) -> Plan:
    def count(batch: pa.RecordBatch, counts: np.ndarray) -> None:
        trained = batch["trained"].to_numpy(zero_copy_only=False)
        for a, b, owner, token, context in _tokens(batch["text"]):
            counts[:BUCKETS] += np.bincount(_bucket(token), minlength=BUCKETS)
            counts[BUCKETS:] += np.bincount(context[trained[a:b][owner]], minlength=CONTEXTS)

    counts = count_into(texts, BUCKETS + CONTEXTS, count)
    in_bucket, customers = counts[:BUCKETS], counts[BUCKETS:]
    frequent = in_bucket > PART_TOKENS // 4

    def frequent_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for *_, token, _ in _tokens(batch["text"]):
                word, n = np.unique(token[frequent[_bucket(token)]], return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(word.view(np.int64)), pa.array(n)], ["word", "n"])

    # At most one word for every PART_TOKENS // 4 tokens.
    rows = (
        texts.mapInArrow(frequent_words, "word long, n long").groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") > PART_TOKENS // 4).toArrow()
        if frequent.any() else pa.table({"word": pa.array([], pa.int64()), "n": pa.array([], pa.int64())})
    )
    heavy, n = rows["word"].to_numpy().view(np.uint64), rows["n"].to_numpy()
    order = np.argsort(heavy)
    heavy, n = heavy[order], n[order]
    rest = in_bucket - np.bincount(_bucket(heavy), weights=n, minlength=BUCKETS).astype(np.int64)
    part = np.maximum(np.cumsum(rest) - 1, 0) // PART_TOKENS
    spread = -(-n // (PART_TOKENS // 2))
    first = int(part[-1]) + 1 + np.cumsum(spread) - spread
    return Plan(part.astype(np.int32), int(part[-1]) + 1 + int(spread.sum()), heavy, first, spread, customers)


def _deal(batches: Iterator[pa.RecordBatch], plan: Plan) -> Iterator[pa.RecordBatch]:
    """A row for each slice of texts and part that has tokens of it, and one (part null) with the texts' keys.

    ``words`` and ``runs`` tell how many of the entries belong to a word; an
    entry packs context, whether the text is trained on, and its place in the slice.
    """
    task, number = TaskContext.get().partitionId(), 0
    for batch in batches:
        trained = batch["trained"].to_numpy(zero_copy_only=False)
        for a, b, owner, token, context in _tokens(batch["text"]):
            name, number = (task << 32) + number, number + 1
            part = plan.part[_bucket(token)].astype(np.int64)
            if len(plan.heavy):
                at = np.minimum(np.searchsorted(plan.heavy, token), len(plan.heavy) - 1)
                part = np.where(plan.heavy[at] == token, plan.first[at] + context % plan.spread[at], part)
            entry = (context << 16 | trained[a:b][owner].astype(np.int64) << 15 | owner).astype(np.uint32)
            order = np.lexsort((entry, token, part))
            part, token, entry = part[order], token[order], entry[order]
            new_word = np.append(True, (token[1:] != token[:-1]) | (part[1:] != part[:-1]))
            new = new_word | np.append(True, entry[1:] != entry[:-1])
            starts = np.flatnonzero(new)
            times = np.diff(np.append(starts, len(token))).astype(np.uint32)
            part, token, entry, new_word = part[new], token[new], entry[new], new_word[new]
            edges = np.flatnonzero(np.append(True, part[1:] != part[:-1]))
            rows = []
            for low, high in zip(edges, np.append(edges[1:], len(part)), strict=True):
                at = np.flatnonzero(new_word[low:high])
                runs = np.diff(np.append(at, high - low)).astype(np.uint32)
                rows.append((int(part[low]), *(x.tobytes() for x in (token[low:high][at], runs, entry[low:high], times[low:high]))))
            columns = list(zip(*rows, strict=True))
            kinds = [pa.int32(), *[pa.binary()] * 4]
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array([name] * (len(rows) + 1)),
                    *(pa.array([*x, None], t) for x, t in zip(columns, kinds, strict=True)),
                    pa.array([None] * len(rows) + [batch["id"].slice(a, b - a).to_pylist()], pa.list_(batch["id"].type)),
                    pa.array([None] * len(rows) + [np.bincount(owner, minlength=b - a).tolist()], pa.list_(pa.int64())),
                    pa.array([None] * len(rows) + [(~trained[a:b]).tolist()], pa.list_(pa.bool_())),
                ],
                ["slice", "part", "words", "runs", "entries", "times", "ids", "tokens", "held_out"],
            )


def _new_tables(customers: np.ndarray, tables: np.ndarray, share: np.ndarray, strength: float, discount: float, rng: np.random.Generator) -> np.ndarray:
    """Seat the customers of many dishes one after another and count each dish's tables.

    ``tables`` is how many tables the restaurant has for other dishes, and
    ``share`` the parent's probability of the dish.  The first customers are
    seated one by one; after them the number of customers until the next new
    table is drawn at once, so a dish takes as many steps as it has tables.
    """
    own = np.ones(len(customers), np.int64)
    for i in range(1, 17):
        at = np.flatnonzero(customers > i)
        if not len(at):
            return own
        opening = (strength + discount * (tables[at] + own[at])) * share[at]
        own[at] += rng.random(len(at)) * (i - discount * own[at] + opening) < opening
    at, seated = np.flatnonzero(customers > 17), np.full(int((customers > 17).sum()), 17.0)
    while len(at):
        opening = (strength + discount * (tables[at] + own[at])) * share[at]
        # Nobody opens a table up to n with probability ((n - c) / (seated - c)) ** -opening.
        c = discount * own[at] - (opening - 1) / 2
        with np.errstate(over="ignore"):
            seated = np.maximum(seated, c + (seated - c) * rng.random(len(at)) ** (-1 / opening)) + 1
        stays = seated <= customers[at]
        at, seated = at[stays], seated[stays]
        own[at] += 1
    return own


class Part:
    """The tokens of one part, and the seating of its dishes."""

    def __init__(self, rows: pa.Table, plan: Plan):
        unpack = lambda name, kind: [np.frombuffer(x, kind) for x in rows[name].to_pylist()]
        entries = unpack("entries", np.uint32)
        self.slices, self.sizes = rows["slice"].to_numpy(), np.array([len(x) for x in entries])
        entry = np.concatenate(entries)
        del entries
        self.times = np.concatenate(unpack("times", np.uint32))
        self.word, word = np.unique(np.repeat(np.concatenate(unpack("words", np.uint64)), np.concatenate(unpack("runs", np.uint32))), return_inverse=True)
        self.text, trained = entry & np.uint32(0x7FFF), entry >> np.uint32(15) & np.uint32(1) == 1
        pair, at = np.unique(word << 16 | (entry >> np.uint32(16)).astype(np.int64), return_inverse=True)
        del word, entry
        self.pair = at.astype(np.int32)
        self.dish, self.context = (pair >> 16).astype(np.int32), (pair & 0xFFFF).astype(np.int32)
        self.customers = np.bincount(self.pair, weights=self.times * trained, minlength=len(pair)).astype(np.int64)
        self.count = np.bincount(self.dish, weights=self.customers, minlength=len(self.word)).astype(np.int64)
        at = np.searchsorted(plan.heavy, self.word)
        heavy = np.append(plan.heavy, np.uint64(0))[at] == self.word if len(plan.heavy) else np.zeros(len(self.word), bool)
        self.heavy, self.heavy_at = np.flatnonzero(heavy), at[heavy]

    def seat(self, seed: int, states: list[np.ndarray], heavy: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """For each sweep so far: tables of every pair, and customers of every dish at the parent."""
        held = self.customers > 0
        tables = held.astype(np.int64)
        for sweep, state in enumerate([None, *states]):
            if state is not None:
                share = self.parent(tables, state, heavy, np.random.default_rng((seed, sweep, 1)))
                others = np.maximum(state[self.context] - tables, 0)[held]
                tables[held] = _new_tables(self.customers[held], others, share[self.dish][held], STRENGTH, DISCOUNT, np.random.default_rng((seed, sweep)))
            yield tables, np.bincount(self.dish, weights=tables, minlength=len(self.word)).astype(np.int64)

    def parent(self, tables: np.ndarray, state: np.ndarray, heavy: int, rng: np.random.Generator) -> np.ndarray:
        """Probability of every dish at the parent restaurant, given all tables of the sweep that ``state`` sums up."""
        customers = np.bincount(self.dish, weights=tables, minlength=len(self.word)).astype(np.int64)
        customers[self.heavy] = state[CONTEXTS : CONTEXTS + heavy][self.heavy_at]
        sent, dishes = state[:CONTEXTS].sum(), state[-1]
        base = 1 / (dishes + 1)
        known = customers > 0
        own = np.zeros(len(customers))
        # Nearly every dish has one table here, as the uniform base gives it a tiny share.
        own[known] = _new_tables(customers[known], np.full(known.sum(), dishes), np.full(known.sum(), base), PARENT_STRENGTH, PARENT_DISCOUNT, rng)
        return (customers - PARENT_DISCOUNT * own + (PARENT_STRENGTH + PARENT_DISCOUNT * dishes) * base) / (PARENT_STRENGTH + sent)


def _is_held_out(key: Column) -> Column:
    return F.coalesce(F.crc32(key.cast("string").cast("binary")) % 10 == 0, F.lit(False))


def score_texts(docs: DataFrame, key: str = "doc_id", sweeps: int = SWEEPS, samples: int = SAMPLES) -> DataFrame:
    """Log10 probability of every text under the model, learnt from nine tenths of them.

    Texts whose key's CRC-32 is divisible by 10 are held out; null keys are not.
    Tokens are lower-case (A-Z) words between white space and one end; a null
    text is an empty one.  Returns per row the key, ``held_out``, ``n_tokens``,
    ``n_known`` (tokens seen in training), ``train_tokens``, ``base_score`` (a
    smoothed unigram model), and ``score``.
    """
    spark = docs.sparkSession
    checkpoint_root(spark)
    small_batches(spark)
    kind = docs.schema[key].dataType.simpleString()
    texts = docs.select(F.col(key).alias("id"), "text", (~_is_held_out(F.col(key))).alias("trained"))
    plan = spark.sparkContext.broadcast(_plan(texts.select("text", "trained")))
    heavy, parts = len(plan.value.heavy), plan.value.parts
    dealt = texts.mapInArrow(
        lambda batches: _deal(batches, plan.value),
        f"slice long, part int, words binary, runs binary, entries binary, times binary, ids array<{kind}>, tokens array<long>, held_out array<boolean>",
    )
    # The rows with the texts' keys are spread evenly; the others go to their part.
    place = F.coalesce("part", F.pmod(F.xxhash64("slice"), F.lit(parts)).cast("int"))
    dealt = dealt.repartitionById(parts, place).checkpoint()
    tokens = dealt.where("part IS NOT NULL").select("slice", "part", "words", "runs", "entries", "times")

    def load(batches: Iterator[pa.RecordBatch]) -> tuple[Part, int] | None:
        rows = [x for x in batches if len(x)]
        return (Part(pa.Table.from_batches(rows).sort_by("slice"), plan.value), rows[0]["part"][0].as_py()) if rows else None

    states: list[np.ndarray] = []
    for _ in range(sweeps):
        known = spark.sparkContext.broadcast(states)

        def tables_of(batches: Iterator[pa.RecordBatch], known=known) -> Iterator[pa.RecordBatch]:
            if loaded := load(batches):
                part, seed = loaded
                *_, (tables, sent) = part.seat(seed, known.value, heavy)
                out = np.zeros(CONTEXTS + 2 * heavy + 2, np.int64)
                out[:CONTEXTS] = np.bincount(part.context, weights=tables, minlength=CONTEXTS)
                out[CONTEXTS + part.heavy_at] = sent[part.heavy]
                out[CONTEXTS + heavy + part.heavy_at] = part.count[part.heavy]
                light = np.delete(part.count, part.heavy)
                out[-2:] = part.count.sum(), (light > 0).sum()
                yield pa.RecordBatch.from_arrays([pa.array([out.tobytes()], pa.binary())], ["tables"])

        def add(batch: pa.RecordBatch, counts: np.ndarray) -> None:
            for x in batch["tables"].to_pylist():
                counts += np.frombuffer(x, np.int64)

        state = count_into(tokens.mapInArrow(tables_of, "tables binary"), CONTEXTS + 2 * heavy + 2, add)
        state[-1] += (state[CONTEXTS + heavy : CONTEXTS + 2 * heavy] > 0).sum()
        states.append(state)
    known = spark.sparkContext.broadcast(states)
    total, distinct = int(states[-1][-2]), int(states[-1][-1])

    def scores(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if not (loaded := load(batches)):
            return
        part, seed = loaded
        chance = np.zeros(len(part.context))
        for sweep, (tables, _) in enumerate(part.seat(seed, known.value[:-1], heavy)):
            if sweep >= sweeps - samples:
                state = known.value[sweep]
                share = part.parent(tables, state, heavy, np.random.default_rng((seed, sweep, 2)))[part.dish]
                seated = part.customers - DISCOUNT * tables
                chance += (seated + (STRENGTH + DISCOUNT * state[part.context]) * share) / (STRENGTH + plan.value.customers[part.context])
        count = part.count.copy()
        count[part.heavy] = known.value[-1][CONTEXTS + heavy + part.heavy_at]
        base = np.log10((count + 0.1) / (total + 0.1 * (distinct + 1)))[part.dish]
        values = [(count > 0).astype(float)[part.dish], base, np.log10(chance / samples)]
        ends = np.cumsum(part.sizes)
        edges = np.flatnonzero(np.append(True, part.slices[1:] != part.slices[:-1]))  # the rows are sorted by slice
        for first, last in zip(edges, np.append(edges[1:], len(ends)) - 1, strict=True):
            name, inside = part.slices[first], slice(ends[first] - part.sizes[first], ends[last])
            text, at = np.unique(part.text[inside], return_inverse=True)
            sums = [np.bincount(at, weights=x[part.pair[inside]] * part.times[inside]) for x in values]
            yield pa.RecordBatch.from_arrays(
                [pa.array([name]), pa.array([text.astype(np.uint16).tobytes()], pa.binary()), pa.array([np.stack(sums).tobytes()], pa.binary())], ["slice", "texts", "sums"]
            )

    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Sum the parts' scores of each slice; the rows are sorted by slice, its keys first."""
        row, sums = None, None
        finish = lambda: pa.RecordBatch.from_arrays(
            [row["ids"].values, row["held_out"].values, row["tokens"].values, pa.array(sums[0].astype(np.int64)), pa.array(sums[1]), pa.array(sums[2])],
            ["id", "held_out", "n_tokens", "n_known", "base_score", "score"],
        )
        for batch in batches:
            for i in range(len(batch)):
                if batch["ids"][i].is_valid:
                    if row:
                        yield finish()
                    row = {name: batch[name][i] for name in ("ids", "held_out", "tokens")}
                    sums = np.zeros((3, len(row["ids"])))
                else:
                    texts = np.frombuffer(batch["texts"][i].as_py(), np.uint16)
                    sums[:, texts] += np.frombuffer(batch["sums"][i].as_py()).reshape(3, -1)
        if row:
            yield finish()

    keys = dealt.where("part IS NULL").select("slice", "ids", "held_out", "tokens")
    both = keys.unionByName(tokens.mapInArrow(scores, "slice long, texts binary, sums binary"), allowMissingColumns=True)
    return (
        both.repartition("slice").sortWithinPartitions("slice", F.col("ids").isNull())
        .mapInArrow(gather, f"id {kind}, held_out boolean, n_tokens long, n_known long, base_score double, score double")
        .select(F.col("id").alias(key), "held_out", "n_tokens", "n_known", F.lit(total).cast("long").alias("train_tokens"), "base_score", "score")
    )


def document_scores(spark: SparkSession, root: str) -> DataFrame:
    """Probability of every document under the language model and under a unigram model."""
    return score_texts(spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text"))
