"""Repeated passages go from all documents but the first; everything else stays."""

from __future__ import annotations

import random

import pyarrow as pa

from canvaslake.llm.jaccard_join import jaccard_components
from canvaslake.llm.passages import _paragraphs, repeated_paragraphs, without_repeats


def prose(rng, sentences, words=12):
    return " ".join(" ".join(f"w{rng.randrange(10**6)}" for _ in range(rng.randint(6, words))) + "." for _ in range(sentences))


def test_paragraph_rule():
    found = _paragraphs(pa.array(["one two three four five. Six! Seven eight.\nnine", None, "a\n\nb c d e f g? h"]))
    starts = found.words.first
    assert found.owner.tolist() == [0, 0, 0, 2, 2, 2]
    assert (starts[1:] - starts[:-1]).tolist() == [5, 3, 1, 1, 6, 1]


def test_passages(documents):
    rng = random.Random(2)
    passage, phrase = prose(rng, 7), "Common words in this line."
    own = [prose(rng, 9) for _ in range(8)]
    near = passage.split()
    long_sentence = " ".join(f"v{i}" for i in range(60)) + "."
    near_sentence = long_sentence.replace("v30", "x")
    texts = [
        f"{own[0]}\n{phrase}",
        f"{own[1]} {passage} {own[2]}",
        f"{phrase}\n{own[3]}\n{passage}\n{own[4]}",
        f"{own[5]} {passage}",
        f"{own[6]}\n{long_sentence}",
        f"{near_sentence}\n{own[7]}",
        own[0],
        None,
        "",
        " ".join(near[:12]),
    ]
    rows = without_repeats(documents(texts).withColumnRenamed("lang", "place").repartition(3)).orderBy("doc_id").collect()
    got = [r.text for r in rows]
    assert got[:2] == texts[:2]
    assert got[2] == f"{phrase}\n{own[3]}\n{own[4]}"
    assert got[3] == f"{own[5]} "
    assert got[4:6] == [texts[4], own[7]]
    assert got[6] == "" and rows[6].repeats_of == [0]
    assert got[7:] == texts[7:]
    assert [r.removed_words > 0 for r in rows] == [i in (2, 3, 5, 6) for i in range(10)]


def test_odd_rows(spark, documents):
    assert without_repeats(documents([])).collect() == []
    text = prose(random.Random(3), 20)
    rows = without_repeats(spark.createDataFrame([(None, text), (1, text), (1, text), (0, text + "\n" + text)], "doc_id long, text string")).collect()
    assert {(r.doc_id, r.text) for r in rows if r.doc_id is None or r.doc_id == 0} == {(None, text), (0, text + "\n")}


def likeness(a, b):
    a, b = ({tuple(x.split()[i : i + 5]) for i in range(len(x.split()) - 4)} for x in (a, b))
    return len(a & b) / len(a | b)


def test_near_copies_among_paragraphs_with_a_common_phrase(documents):
    rng = random.Random(5)
    phrase = " ".join(f"p{i}" for i in range(14))
    texts = []
    for i in range(50):
        own = [f"w{rng.randrange(10**6)}" for _ in range(14)]
        texts += [f"{phrase} {' '.join(own)}", f"{phrase} {' '.join(own[:-rng.randint(1, 3)])}"]
    alike = {(b, a) for a in range(100) for b in range(a + 1, 100) if likeness(texts[a], texts[b]) >= 0.75}
    assert alike == {(2 * i + 1, 2 * i) for i in range(50)}
    assert {(r.doc_id, r.kept) for r in repeated_paragraphs(documents(texts)).collect()} == alike


def test_short_paragraphs_with_a_word_more(documents):
    a, b = ([f"{x}{i}" for i in range(11)] for x in "ab")
    texts = [" ".join(x) for x in (a[:10], a[:9], b, b[1:])]
    assert {(r.doc_id, r.kept) for r in repeated_paragraphs(documents(texts)).collect()} == {(1, 0), (3, 2)}


def test_bands_find_what_the_exact_join_finds(documents):
    rng = random.Random(7)
    texts = []
    for _ in range(400):
        own = [f"w{rng.randrange(10**6)}" for _ in range(rng.randint(12, 60))]
        edited = own.copy()
        for _ in range(rng.randint(0, 2)):
            edited[rng.randrange(len(own))] = f"x{rng.randrange(10**6)}"
        texts += [" ".join(own), " ".join(edited)]
    docs = documents(texts)
    exact = {(r.doc_id, r.component_id) for r in jaccard_components(docs).where("component_id != doc_id").collect()}
    found = {(r.doc_id, r.kept) for r in repeated_paragraphs(docs).collect()}
    assert len(exact) > 200
    assert found <= exact
    assert len(found) >= 0.95 * len(exact)


def test_frequent_bands_are_compared_in_blocks(documents, monkeypatch):
    monkeypatch.setattr("canvaslake.llm.passages.BLOCK_NODES", 7)
    rng = random.Random(9)
    own = [f"w{i}" for i in range(50)]
    texts = [" ".join([*own, f"x{rng.randrange(10**9)}"]) for _ in range(60)]
    assert {(r.doc_id, r.kept) for r in repeated_paragraphs(documents(texts)).collect()} == {(i, 0) for i in range(1, 60)}


def test_own_columns_stay(spark):
    text = prose(random.Random(4), 20)
    docs = spark.createDataFrame([(i, text, f"r{i}", i, "x") for i in range(2)], "doc_id long, text string, repeats string, id int, place string")
    rows = without_repeats(docs).orderBy("doc_id").collect()
    assert [(r.doc_id, r.text, r.repeats, r.id, r.place) for r in rows] == [(0, text, "r0", 0, "x"), (1, "", "r1", 1, "x")]
