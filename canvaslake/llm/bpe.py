"""Byte-level byte-pair encoding and decoding with a given vocabulary.

A text is split by a pattern and every piece is encoded on its own.  Encoding a
piece keeps a segment tree over its byte positions: a leaf holds the rank of
the pair that begins there, an inner node the smallest rank below it and, among
equal ranks, the leftmost.  The root is thus the next merge, and a merge changes
three leaves, each in logarithmic time, so that even a piece of a million bytes
is encoded quickly.
"""

from __future__ import annotations

import base64
import os
from array import array
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from canvaslake.llm.words import small_batches

SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
RANK_FILE = "byte_bpe_50k.tiktoken"
_NO_PAIR = 1 << 62


class BytePairs:
    """A vocabulary of byte strings and their ranks, which are also their ids."""

    def __init__(self, rank_lines: bytes, pattern: str = SPLIT_PATTERN, remembered: int = 250_000):
        self.ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, rank_lines.splitlines())}
        self.split = regex.compile(pattern).findall
        self.remembered = remembered
        self.known: dict[str, bytes] = {}
        by_id = [b""] * (max(self.ranks.values(), default=-1) + 1)
        for token, rank in self.ranks.items():
            by_id[rank] = token
        self.lengths = np.array([len(token) for token in by_id], np.int64)
        self.starts = np.cumsum(self.lengths) - self.lengths
        self.bytes = np.frombuffer(b"".join(by_id), np.uint8)

    def encode_piece(self, piece: bytes) -> list[int]:
        """Merge the pair of lowest rank, leftmost first, until no pair is in the vocabulary."""
        ranks = self.ranks
        if piece in ranks:
            return [ranks[piece]]
        n = len(piece)
        width = 1 << (n - 1).bit_length()
        after = list(range(1, n + 1)) + [n]  # where the token that begins here ends
        before = list(range(-1, n))
        rank_of, no_pair = ranks.get, _NO_PAIR
        tree = [no_pair] * (2 * width)
        for i in range(n - 1):
            rank = rank_of(piece[i : i + 2])
            if rank is not None:
                tree[width + i] = rank * n + i
        for i in range(width - 1, 0, -1):
            left, right = tree[2 * i], tree[2 * i + 1]
            tree[i] = left if left < right else right
        while tree[1] != no_pair:
            i = tree[1] % n
            gone, previous = after[i], max(before[i], 0)
            end = after[i] = after[gone]
            before[end] = i
            tree[width + gone] = no_pair
            rank = rank_of(piece[i : after[end]]) if end < n else None
            tree[width + i] = no_pair if rank is None else rank * n + i
            if i:
                rank = rank_of(piece[previous:end])
                tree[width + previous] = no_pair if rank is None else rank * n + previous
            # The three paths to the root, which soon meet.
            x, y, z = (width + previous) >> 1, (width + i) >> 1, (width + gone) >> 1
            while x:
                left, right = tree[2 * x], tree[2 * x + 1]
                tree[x] = left if left < right else right
                if y != x:
                    left, right = tree[2 * y], tree[2 * y + 1]
                    tree[y] = left if left < right else right
                if z != y:
                    left, right = tree[2 * z], tree[2 * z + 1]
                    tree[z] = left if left < right else right
                x, y, z = x >> 1, y >> 1, z >> 1
        out, i = [], 0
        while i < n:
            out.append(ranks[piece[i : after[i]]])
            i = after[i]
        return out

    def encode(self, text: str) -> bytes:
        """The ids of a text, packed as 32-bit integers."""
        known, pieces = self.known, self.split(text)
        packed = list(map(known.get, pieces))
        if None in packed:
            for i, piece in enumerate(pieces):
                if packed[i] is None:
                    packed[i] = known.get(piece) or array("i", self.encode_piece(piece.encode())).tobytes()
                    if len(piece) <= 64:
                        if len(known) >= self.remembered:
                            known.clear()
                        known[piece] = packed[i]
        return b"".join(packed)

    def decode(self, ids: np.ndarray) -> np.ndarray:
        """The bytes of all ids, after one another."""
        lengths = self.lengths[ids]
        ends = np.cumsum(lengths)
        return self.bytes[np.repeat(self.starts[ids] - (ends - lengths), lengths) + np.arange(lengths.sum())]


def read_ranks(path: str | None = None) -> bytes:
    """The rank file (base64 token and rank a line), by default the one in the folder TOKENIZER_DIR."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], RANK_FILE), "rb") as file:
        return file.read()


def _coded(encoder: BytePairs, texts: pa.Array) -> pa.ListArray:
    packed = [encoder.encode(x.as_py() or "") for x in texts]
    ends = np.cumsum([0, *map(len, packed)]) // 4
    return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.frombuffer(b"".join(packed), np.int32)))


def _decoded(decoder: BytePairs, lists: pa.Array) -> pa.Array:
    return pa.array((decoder.decode(x.values.to_numpy()).tobytes() if x.is_valid else b"" for x in lists), pa.binary(), size=len(lists))


def encode(
    docs: DataFrame, text: str = "text", output: str = "ids", rank_path: str | None = None, pattern: str = SPLIT_PATTERN
) -> DataFrame:
    """Add the token ids of every whole text, an array of int (null and empty texts: empty).

    A column that has the output's name is replaced; all others stay.
    """
    small_batches(docs.sparkSession)
    lines = read_ranks(rank_path)

    def ids_of(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        pairs = BytePairs(lines, pattern)
        for texts in batches:
            yield _coded(pairs, texts)

    coded = F.arrow_udf(ids_of, "array<int>")
    # Not to be evaluated again for each later column that reads the ids.
    return docs.withColumn(output, coded.asNondeterministic()(F.col(text)))


def decode(docs: DataFrame, ids: str = "ids", output: str = "decoded", rank_path: str | None = None) -> DataFrame:
    """Add the bytes that token ids stand for (null: no bytes); ids outside the vocabulary raise an error."""
    lines = read_ranks(rank_path)

    def bytes_of(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        pairs = BytePairs(lines)
        for lists in batches:
            yield _decoded(pairs, lists)

    return docs.withColumn(output, F.arrow_udf(bytes_of, "binary").asNondeterministic()(F.col(ids)))


def round_trip(docs: DataFrame, text: str = "text", rank_path: str | None = None) -> DataFrame:
    """Add ``ids`` and ``decoded`` as encode and decode do, in one pass over the texts."""
    small_batches(docs.sparkSession)
    lines = read_ranks(rank_path)

    def both(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        pairs = BytePairs(lines)
        for texts in batches:
            ids = _coded(pairs, texts)
            yield pa.StructArray.from_arrays([ids, _decoded(pairs, ids)], ["ids", "decoded"])

    coded = docs.withColumn("_coded", F.arrow_udf(both, "ids array<int>, decoded binary").asNondeterministic()(F.col(text)))
    return coded.withColumns({"ids": F.col("_coded.ids"), "decoded": F.col("_coded.decoded")}).drop("_coded")


def token_digests(spark: SparkSession, root: str) -> DataFrame:
    """Token ids of every document and the text they decode to, as counts and SHA-256 digests."""
    docs = spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text")
    coded = round_trip(docs)
    return coded.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
