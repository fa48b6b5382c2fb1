"""Token ids equal those of the tiktoken library and decode to the text."""

from __future__ import annotations

import base64

import tiktoken

from canvaslake.llm import bpe

TEXTS = [
    "Hello world, it's 12345 o'clock!  Two  spaces\n\n\ttabs ",
    "Éçeau — naïve 漢字かな 🙂🙂  x\x1c\x1d\x85y",
    "a" * 3000 + "ab" * 2000,
    " " * 500 + "end" + "\n" * 200,
    "#$%&" * 700,
    "<|endoftext|> is plain text here",
    "",
    None,
    "ééé" * 400,
]


def test_ids_equal_tiktoken_and_round_trip(spark, documents):
    ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, bpe.read_ranks().splitlines())}
    expected = tiktoken.Encoding("own", pat_str=bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    docs = documents(TEXTS + TEXTS[:2]).withColumnRenamed("lang", "decoded")
    rows = bpe.decode(bpe.encode(docs)).orderBy("doc_id").collect()
    assert len(rows) == len(TEXTS) + 2
    assert [r[-2:] for r in bpe.round_trip(docs.drop("decoded")).orderBy("doc_id").collect()] == [(r.ids, r.decoded) for r in rows]
    for row in rows:
        assert row.ids == expected.encode_ordinary(row.text or "")
        assert bytes(row.decoded) == (row.text or "").encode()


def test_empty_table(documents):
    assert bpe.decode(bpe.encode(documents([]))).collect() == []
