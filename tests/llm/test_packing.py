"""Sequences of power-of-two length hold every token once.  The texts are made up for the test."""

from __future__ import annotations

import os
from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from canvaslake.llm import packing

TEXTS = [
    "Hello world, it's 12345 o'clock!  Two  spaces\n\n\ttabs ",
    "T̈ ẗ İ ΑΣ ́á\x1c\x1dx\x85y z",
    "<|endoftext|> is text<|startoftext|>",
    "漢字かな交じり文" * 300,
    "a" * 9000,
    "lorem ipsum dolor sit amet " * 1500,
    "   \n ",
    "",
    None,
]


def test_sequences_hold_every_token_once(spark, documents, tmp_path):
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], packing.VOCABULARY))
    tokenizer.encode_special_tokens = True
    docs = documents(TEXTS).withColumnRenamed("lang", "length")
    rows = packing.decompose(docs.unionByName(docs)).collect()
    assert len({r.sequence_id for r in rows}) == len(rows)
    found = defaultdict(list)
    for r in rows:
        assert r.length & (r.length - 1) == 0 and r.length <= packing.SEQUENCE_TOKENS and r.offset == 0
        found[r.doc_id].append(r)
    for i, text in enumerate(TEXTS):
        expected = [*tokenizer.encode(text or "", add_special_tokens=False).ids, packing.END_ID]
        pieces = sorted(found[i], key=lambda r: r.start)
        for r in pieces:
            assert np.frombuffer(r.ids, "<u4").tolist() == expected[r.start : r.start + r.length]
            assert r.doc_tokens == len(expected)
        assert sum(r.length for r in pieces) == 2 * len(expected)

    path = str(tmp_path / "buckets")
    packing.write_buckets(packing.decompose(docs), path)
    assert spark.read.parquet(path).where("length = 2048").count() == len([r for r in rows if r.length == 2048]) // 2


def test_piece_lengths():
    assert packing.piece_lengths(5000) == [2048, 2048, 512, 256, 128, 8]
    assert packing.piece_lengths(0) == []


def test_empty_table_and_wrong_length(documents):
    assert packing.decompose(documents([])).collect() == []
    with pytest.raises(ValueError):
        packing.decompose(documents([]), longest=1000)
