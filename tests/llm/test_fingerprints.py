"""Chunk boundaries against a byte-by-byte version; neighbours and likeness on small tables."""

from __future__ import annotations

import hashlib
import random

import numpy as np
import pyarrow as pa

from canvaslake.llm import fingerprints as fp


def plain_chunks(data: bytes) -> list[bytes]:
    out, start, h = [], 0, 0
    hashes = []
    for byte in data:
        h = (2 * h + int(fp._GEAR[byte])) % 65536
        hashes.append(h)
    for i in range(len(data)):
        size = i + 1 - start
        mask = int(fp._BEFORE) if size <= fp.USUAL else int(fp._AFTER)
        if (size >= fp.SHORTEST and hashes[i] & mask == 0) or size == fp.LONGEST or i + 1 == len(data):
            out.append(data[start : i + 1])
            start = i + 1
    return out


def random_text(seed, n):
    rng = random.Random(seed)
    return " ".join("".join(rng.choices("abcdeéß漢", k=rng.randint(1, 9))) for _ in range(n))


def test_chunks_equal_plain_version():
    texts = [random_text(1, 400), "", "x", random_text(2, 3), "a" * 1000, random_text(3, 900)]
    raw = [x.encode() for x in texts]
    offsets = np.cumsum([0, *map(len, raw)])
    start, end = fp.chunk_ends(np.frombuffer(b"".join(raw), np.uint8), offsets)
    whole = b"".join(raw)
    assert [whole[a:b] for a, b in zip(start, end, strict=True)] == [x for text in raw for x in plain_chunks(text)]


def test_likeness_of_edited_and_other_texts():
    text, other = random_text(5, 300), random_text(6, 300)
    a, b, c, d = fp.fingerprints_of(pa.array([text, "inserted at the front " + text, other, text]))
    assert a == d
    assert min(fp.containment_of(a, b)) > 0.8
    assert max(fp.containment_of(a, c)) < 0.1
    assert fp.containment_of("", "") == (1, 1) and fp.containment_of(a, "") == (0, 0)


def test_next_text_over_many_partitions(spark, documents):
    texts = [random_text(i, 1 + i % 40) if i % 11 else None for i in range(200)]
    docs = documents(texts, first=-50).withColumnRenamed("lang", "_copy")
    for partitions in (1, 7):
        got = {r.doc_id: (r.text, r.next_text) for r in fp.with_next_text(docs.repartition(partitions)).collect()}
        assert got == {i - 50: (x, texts[(i + 1) % 200]) for i, x in enumerate(texts)}


def test_repeated_and_null_keys(spark):
    docs = spark.createDataFrame([(None, "n"), (1, "b"), (1, "a"), (1, "a"), (2, None)], "doc_id long, text string").repartition(3)
    got = sorted(map(tuple, fp.with_next_text(docs).collect()), key=str)
    assert got == sorted([(None, "n", "a"), (1, "a", "a"), (1, "a", "b"), (1, "b", None), (2, None, "n")], key=str)
    assert fp.with_next_text(docs.limit(0)).collect() == []


def test_query_on_small_table(documents, tmp_path):
    texts = [random_text(i, 60) for i in range(5)] + [None, ""]
    documents(texts).write.parquet(f"{tmp_path}/documents.parquet")
    spark = documents(texts).sparkSession
    rows = fp.edited_text_likeness(spark, str(tmp_path)).orderBy("doc_id").collect()
    for i, row in enumerate(rows):
        text, following = texts[i] or "", texts[(i + 1) % 7] or ""
        n = len(text)
        edited = text[: n - n // 4] + following[: n // 4]
        assert (row.n_chars, row.edited_sha256) == (n, hashlib.sha256(edited.encode()).hexdigest())
        assert row.near_edited > row.near_next or not text
