"""Benchmark hits against a brute-force search of every window."""

from __future__ import annotations

import random
import re

from canvaslake.llm.decontaminate import contamination, without_contaminated

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def split(text):
    return WORD.findall("".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or ""))


def brute_force(text, items, span=13):
    words, hit, found = split(text), set(), set()
    for item, passage in items:
        own = split(passage)
        size = min(span, len(own))
        windows = {tuple(own[i : i + size]) for i in range(len(own) - size + 1)} if own else set()
        for i in range(len(words) - size + 1):
            if tuple(words[i : i + size]) in windows:
                hit.update(range(i, i + size))
                found.add(str(item))
    return len(words), len(hit), sorted(found)


def test_hits_equal_brute_force(spark, documents):
    rng = random.Random(3)
    vocabulary = ["a", "B", "of", "é", "naïve", "x1", "漢字"]
    some = lambda n: " ".join(rng.choices(vocabulary, k=n))
    items = [(i, some(n)) for i, n in enumerate([40, 30, 13, 14, 5, 7, 12, 3, 0])] + [(20, None), (21, "a, a a a a a a a a a a a a a a"), (22, "a a a a")]
    items += [(30, items[0][1])]
    texts = [None, "", "one", "...", "a " * 50, some(2000)]
    for _ in range(40):
        passage = split(rng.choice(items)[1])
        a = rng.randrange(len(passage) + 1)
        texts.append(f"{some(rng.randrange(30))}. {'; '.join(passage[a : a + rng.randrange(8, 30)])} {some(rng.randrange(30))}")
    benchmark = spark.createDataFrame(items, "item_id long, text string").repartition(2)
    docs = documents(texts).withColumnRenamed("lang", "items")
    rows = contamination(docs, benchmark).orderBy("doc_id").collect()
    assert len(rows) == len(texts)
    for row, text in zip(rows, texts, strict=True):
        expected = brute_force(text, items)
        assert (row.n_words, row.n_hit, row["items"]) == expected
        assert row.contaminated == (expected[1] > 0 and 20 * expected[1] >= expected[0])
    kept = {r.doc_id for r in without_contaminated(docs, benchmark).collect()}
    assert kept == {r.doc_id for r in rows if not r.contaminated}


def test_empty_tables(spark, documents):
    nothing = spark.createDataFrame([], "item_id long, text string")
    assert [r.n_hit for r in contamination(documents(["a b", None]), nothing).collect()] == [0, 0]
    assert contamination(documents([]), nothing).collect() == []
