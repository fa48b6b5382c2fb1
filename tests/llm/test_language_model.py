"""Exact counts and base scores, and held-out gain over the unigram model."""

from __future__ import annotations

import math
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest

from canvaslake.llm import language_model
from canvaslake.llm.language_model import score_texts


def tokens(text):
    lower = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
    return [*re.findall(r"[^\x20\x09-\x0D]+", lower), None]


@pytest.mark.parametrize("part_tokens", [3_000_000, 400])
def test_scores(documents, monkeypatch, part_tokens):
    monkeypatch.setattr(language_model, "PART_TOKENS", part_tokens)
    rng = random.Random(5)
    follows = {i: rng.choices(range(200), k=3) for i in range(200)}

    def text():
        at, out = rng.randrange(200), []
        for _ in range(rng.randrange(60)):
            at = rng.choice(follows[at])
            out.append("The" if rng.random() < 0.3 else f"W{at}é")
        return " ".join(out)

    texts = [None, "", "unseen " * 3] + [text() for _ in range(300)]
    rows = score_texts(documents(texts).withColumnRenamed("lang", "ids").repartition(3)).orderBy("doc_id").collect()
    held_out = [zlib.crc32(str(i).encode()) % 10 == 0 for i in range(len(texts))]
    counts = Counter(t for x, h in zip(texts, held_out, strict=True) if not h for t in tokens(x))
    n, v = sum(counts.values()), len(counts)
    for row, x, held in zip(rows, texts, held_out, strict=True):
        own = tokens(x)
        assert (row.held_out, row.n_tokens, row.n_known, row.train_tokens) == (held, len(own), sum(counts[t] > 0 for t in own), n)
        assert row.base_score == pytest.approx(sum(math.log10((counts[t] + 0.1) / (n + 0.1 * (v + 1))) for t in own))
        assert row.score < 0
    tested = [r for r in rows if r.held_out]
    assert sum(r.score for r in tested) > 0.85 * sum(r.base_score for r in tested)


def test_tables_of_frequent_dishes():
    """Jumps to the next new table agree with seating every customer by itself."""
    rng, n = np.random.default_rng(1), 400
    customers, share, others = np.full(n, 600), np.full(n, 0.02), np.full(n, 40)
    slow = np.ones(n)
    for i in range(1, 600):
        opening = (1 + 0.8 * (others + slow)) * share
        slow += rng.random(n) * (i - 0.8 * slow + opening) < opening
    fast = language_model._new_tables(customers, others, share, 1, 0.8, rng)
    assert abs(fast.mean() - slow.mean()) < 0.3


def test_empty_table(documents):
    assert score_texts(documents([])).collect() == []
