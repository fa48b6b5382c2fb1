"""Training sequences by power-of-two decomposition: no sequence crosses documents and none is padded.

A document of n tokens is cut into pieces whose lengths are powers of two: full
sequences first, then one piece for each binary digit of what is left, longest
first.  Every piece is a training sequence of its own.  Sequences of one length
form a bucket, and a training step takes its batch from one bucket, so that
nothing is padded and no token attends to another document.
"""

from __future__ import annotations

import os
import re
from array import array
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from canvaslake.llm.words import text_slices

VOCABULARY = "word_bpe_49k.json"
SEQUENCE_TOKENS = 2048
END_ID = 1  # follows the last token of every document
_REMEMBERED, _LONGEST = 500_000, 40  # words whose ids a task keeps, and their most characters
_TOGETHER = 2000  # words
_PARTITION_BITS, _COUNT_BITS = 22, 36  # of a sequence's id, below its bucket


class PlainPieces(dict):
    """Packed ids of lower-case ASCII pieces, which need none of the tokenizer's Unicode rules."""

    #: How the vocabulary splits a lower-case ASCII word.
    split = re.compile("'s|'t|'re|'ve|'m|'ll|'d|[a-z]+|[0-9]|[^a-z0-9]+").findall

    def __init__(self, tokenizer: Tokenizer):
        super().__init__()
        self.merged = tokenizer.model.tokenize

    def __missing__(self, piece: str) -> bytes:
        self[piece] = ids = array("I", [token.id for token in self.merged(piece)]).tobytes()
        return ids


class WordIds:
    """Token ids, as packed 32-bit integers, of whole texts.

    No token of the vocabulary holds white space, so words between spaces are
    encoded on their own, and a frequent word is encoded once.
    """

    def __init__(self, vocabulary: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # a task has one core
        self.tokenizer = Tokenizer.from_str(vocabulary)
        self.tokenizer.encode_special_tokens = True  # their names in a text are ordinary text
        self.known: dict[str, bytes] = {}
        self.pieces = PlainPieces(self.tokenizer)

    def encode(self, texts: list[str | None]) -> list[bytes]:
        split = [(text or "").replace("\n", " ").split(" ") for text in texts]
        if len(self.known) > _REMEMBERED:
            self.known.clear()
            self.pieces.clear()
        known, pieces, others = self.known, self.pieces, []
        new = set(chain.from_iterable(split)).difference(known)
        for word in new:
            if word.isascii() and word.isprintable():
                known[word] = b"".join(map(pieces.__getitem__, pieces.split(word.lower())))
            else:
                others.append(word)
        for i in range(0, len(others), _TOGETHER):
            self._learn(others[i : i + _TOGETHER])
        ids = [b"".join(map(known.__getitem__, words)) for words in split]
        for word in new:
            if len(word) > _LONGEST:
                del known[word]
        return ids

    def _learn(self, words: list[str]) -> None:
        """Encode words as one text, which costs half as much, and tell their tokens apart by their places."""
        found = self.tokenizer.encode(" ".join(words), add_special_tokens=False)
        ids, begins = np.array(found.ids, "<u4").tobytes(), np.array([begin for begin, _ in found.offsets], np.int64)
        starts = np.cumsum([0, *(len(word) + 1 for word in words)])
        at = (np.searchsorted(begins, starts) * 4).tolist()
        self.known.update((word, ids[a:b]) for word, a, b in zip(words, at[:-1], at[1:], strict=True))


def piece_lengths(tokens: int, longest: int = SEQUENCE_TOKENS) -> list[int]:
    """Full sequences, then the binary digits of the rest: 5000 gives 2048, 2048, 512, 256, 128, 8."""
    full, rest = divmod(tokens, longest)
    return [longest] * full + [1 << bit for bit in range(rest.bit_length() - 1, -1, -1) if rest >> bit & 1]


def decompose(docs: DataFrame, key: str = "doc_id", text: str = "text", vocabulary: str | None = None, longest: int = SEQUENCE_TOKENS) -> DataFrame:
    """Cut every document's tokens, and the end id after them, into sequences of power-of-two length.

    ``vocabulary`` is the path of a tokenizer file (by default ``word_bpe_49k.json``
    in the folder that TOKENIZER_DIR names) whose tokens hold no white space, and
    ``longest`` a power of two.  Returns a row per sequence: the key, ``start``
    (tokens of the document before it), ``length``, ``ids`` (little-endian unsigned
    32-bit integers), ``doc_tokens``, ``sequence_id`` and ``offset`` (always 0, as a
    sequence holds one piece).  Ids of one length follow one another, so a range of
    them is a bucket.

    A null or empty text is the end id alone.  Repeated rows and rows with a null
    key are packed like all others.  Columns other than key and text are left out.
    """
    if longest < 1 or longest & (longest - 1):
        raise ValueError(f"not a power of two: {longest}")
    with open(vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY), encoding="utf-8") as file:
        rules = docs.sparkSession.sparkContext.broadcast(file.read())  # a few megabytes

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, end = WordIds(rules.value), np.array([END_ID], "<u4").tobytes()
        first_id = TaskContext.get().partitionId() << _COUNT_BITS
        for batch in batches:
            for low, high in text_slices(batch["text"]):
                ids = [x + end for x in encoder.encode(batch["text"].slice(low, high - low).to_pylist())]
                tokens = np.array([len(x) // 4 for x in ids])
                pieces = [piece_lengths(n, longest) for n in tokens.tolist()]
                owner = np.repeat(np.arange(high - low), [len(x) for x in pieces])
                length = np.fromiter(chain.from_iterable(pieces), np.int64, len(owner))
                ends = np.append(0, np.cumsum(length))
                bucket = np.log2(length).astype(np.int64) << (_PARTITION_BITS + _COUNT_BITS)
                columns = {
                    "key": batch["key"].slice(low, high - low).take(pa.array(owner)),
                    "start": pa.array(ends[:-1] - (np.cumsum(tokens) - tokens)[owner]),
                    "length": pa.array(length),
                    "ids": pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(owner), [None, pa.py_buffer(ends * 4), pa.py_buffer(b"".join(ids))]).cast(pa.binary()),
                    "doc_tokens": pa.array(tokens[owner]),
                    "sequence_id": pa.array(bucket + first_id + np.arange(len(owner))),
                    "offset": pa.array(np.zeros(len(owner), np.int64)),
                }
                first_id += len(owner)
                yield pa.RecordBatch.from_pydict(columns)

    kind = docs.schema[key].dataType.simpleString()
    packed = docs.select(F.col(key).alias("key"), F.col(text).alias("text")).mapInArrow(
        cut, f"key {kind}, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long"
    )
    return packed.withColumnRenamed("key", key)


def write_buckets(sequences: DataFrame, path: str) -> None:
    """Write sequences as Parquet, one folder for each length, from which a training step reads its batch."""
    sequences.write.mode("overwrite").partitionBy("length").parquet(path)


def packed_documents(spark: SparkSession, root: str) -> DataFrame:
    """Where every token of every document lies in the training sequences, with a checksum of each sequence's ids."""
    sequences = decompose(spark.read.parquet(f"{root}/documents.parquet"))
    return sequences.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")
