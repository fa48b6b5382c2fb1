"""Tries equal those built in memory.  The turns are made up for the test."""

from __future__ import annotations

import hashlib
import random
import re
from collections import defaultdict

import pytest

from canvaslake.llm import prefix_trie

SCHEMA = "conv_id long, turn long, role string, text string, depth string"


def in_memory(turns, others=()):
    said = defaultdict(list, {c: [] for c in others})
    for conv, turn, role, text, _ in sorted(turns, key=lambda r: (r[1] is not None, r[1] or 0, r[2] or "")):
        said[conv].append((role or "", text or ""))
    members = defaultdict(list)
    for conv in sorted(said):
        for depth in range(len(said[conv]) + 1):
            members[tuple(said[conv][:depth])].append(conv)
    below = defaultdict(list)
    for node in members:
        for depth in range(len(node) + 1):
            below[node[:depth]].append(node)
    inner = {node[:-1] for node in members if node}
    saving = lambda n: (len(members[n]) - 1) * len(re.findall(r"[^\x20\x09-\x0D]+", n[-1][1])) if n else 0
    return {
        (
            m[0], len(n), members[n[:-1]][0] if n else None, len(m), sum(len(x) == len(n) + 1 for x in below[n]), sum(x not in inner for x in below[n]),
            sum(map(saving, below[n])), hashlib.sha256(",".join(str(c) for c in m if len(said[c]) == len(n)).encode()).hexdigest(),
        )
        for n, m in members.items()
    }


def made_up(seed, conversations):
    draw = random.Random(seed)
    rows = []
    for conv in draw.sample(range(conversations * 3), conversations):
        rows += [(conv, t if t else None, draw.choice(["user", None]), draw.choice(["yes", "no  no", "", None]), "x") for t in range(draw.choice([1, 2, 3, 7]))]
    return rows


@pytest.mark.parametrize(("partitions", "strings"), [("1", 10), ("7", 0), ("7", 1000)])
def test_equals_trie_in_memory(spark, monkeypatch, partitions, strings):
    monkeypatch.setattr(prefix_trie, "_TASK_STRINGS", strings)
    monkeypatch.setattr(prefix_trie, "_LIST_IDS", 3)
    monkeypatch.setattr(prefix_trie, "_BLOCK_ARCS", 50)
    rows = made_up(3, 120)
    rows += [(500, t, "user", f"{t} more", "") for t in range(60)] + [(501, t, "user", f"{t} more", "") for t in range(45)]  # long ones
    rows += [(2**60 + i, 0, "user", "5 more", "") for i in range(3)] + [(2**60 + 2, 1, "user", "far", "")]
    rows += [(600 + i, t, "user", "a b c", "") for i in range(40) for t in range(2)]  # copies
    settings = {"spark.sql.shuffle.partitions": partitions, "spark.sql.adaptive.coalescePartitions.enabled": "false"}
    before = {name: spark.conf.get(name) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        others = spark.createDataFrame([(700,), (2,), (None,)], "conv_id long")
        found = prefix_trie.prefix_trie(spark.createDataFrame([*rows, (None, 1, "user", "lost", "")], SCHEMA), others).collect()
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)
    columns = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256"]
    found = [tuple(r[c] for c in columns) for r in found]
    assert len(found) == len(set(found))
    assert set(found) == in_memory(rows, [700, 2])


def test_empty_table(spark):
    assert prefix_trie.prefix_trie(spark.createDataFrame([], SCHEMA)).collect() == []
