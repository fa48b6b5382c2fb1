"""Groups of near copies against a comparison of every pair."""

from __future__ import annotations

import random
import re
from pathlib import Path
from urllib.parse import urlparse

import numpy as np
import pytest

from canvaslake.llm import jaccard_join
from canvaslake.llm.jaccard_join import jaccard_components, links_within, one_of_each_group
from canvaslake.session import checkpoint_root


def shingles(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or ""))
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def brute_force(sets):
    root = list(range(len(sets)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= 75 * len(a | b) and root[i] != root[j]:
                low, high = sorted((root[i], root[j]))
                root = [low if x == high else x for x in root]
    return root


def edited(rng, text, edits):
    words = text.split()
    for _ in range(edits):
        words[rng.randrange(len(words))] = f"w{rng.randrange(10**6)}"
    return " ".join(words)


@pytest.mark.parametrize("limit", [1000, 20])
def test_groups_equal_brute_force(documents, monkeypatch, limit):
    monkeypatch.setattr(jaccard_join, "CELL_NODES", limit)
    rng = random.Random(4)
    word = lambda: f"w{rng.randrange(3000)}"
    passage = " ".join(word() for _ in range(40))
    texts = [None, "", " \n ", "One two", "one  TWO", "one two three", passage, passage]
    for _ in range(12):
        base = " ".join(word() for _ in range(rng.randint(30, 200)))
        texts += [edited(rng, base, rng.randrange(6)) for _ in range(rng.randint(1, 12))] + [f"{base} {passage}", base]
    rng.shuffle(texts)
    rows = jaccard_components(documents(texts).withColumnRenamed("lang", "node").repartition(3)).orderBy("doc_id").collect()
    sets = [shingles(x) for x in texts]
    assert [r.n_shingles for r in rows] == [len(x) for x in sets]
    assert [r.component_id for r in rows] == brute_force(sets)


def test_regions_around_pivots():
    rng = np.random.default_rng(1)
    sets = []
    for group in range(60):
        base = np.arange(100) + 1000 * group
        sets += [np.unique(np.where(rng.random(100) < 0.07, rng.integers(10**6, 10**7, 100), base)) for _ in range(5)]
    root = list(range(len(sets)))
    for a, b in links_within(sets, 75):
        low, high = sorted((root[a], root[b]))
        root = [low if x == high else x for x in root]
    assert root == brute_force([set(x.tolist()) for x in sets])


def test_representatives_and_empty_table(documents):
    docs = documents(["a b c", "A b  c", "other", None, None])
    assert sorted(r.doc_id for r in one_of_each_group(docs).collect()) == [0, 2, 3, 4]
    assert jaccard_components(documents([])).collect() == []


def test_near_copies_are_kept_in_less_space_than_their_texts(spark, documents):
    rng = random.Random(5)
    texts = [edited(rng, base, 3) for base in [" ".join(f"w{rng.randrange(3000)}" for _ in range(4000)) for _ in range(10)] for _ in range(5)]
    root = Path(urlparse(checkpoint_root(spark)).path)
    size = lambda: sum(x.stat().st_size for x in root.rglob("part-*"))
    before = size()
    groups = jaccard_components(documents(texts))
    assert len({r.component_id for r in groups.collect()}) == 10
    assert size() - before < sum(map(len, texts))
