"""The whole pipeline on a small corpus with one case for every stage.  All texts are made up for the test."""

from __future__ import annotations

import random

import corpus_pipeline


def test_pipeline(spark, documents, tmp_path):
    rng = random.Random(8)
    vocabulary = [f"word{i}" for i in range(4000)]
    prose = lambda n: " ".join(" ".join(rng.choices(vocabulary, k=12)) + "." for _ in range(n))
    texts = [prose(12) for _ in range(60)]
    passage, item = prose(6), " ".join(rng.choices(vocabulary, k=20))
    texts[10] += "\n" + passage
    texts[11] += "\n" + passage
    texts[12] += " " + item
    texts[13] = texts[14] + " again"
    texts += ["!!! ### $$$ %%% " * 40] * 1 + [" ".join(rng.choices(["!!!", "###", "$$$"], k=200)) for _ in range(20)]
    documents(texts).write.parquet(f"{tmp_path}/documents.parquet")
    labels = [(i, int(i < 60), 0) for i in range(80)]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    rows = {r.doc_id: r for r in corpus_pipeline.run(spark, str(tmp_path)).collect()}
    assert set(rows) <= set(range(60)) - {12, 14}
    assert len(rows) > 50
    assert passage in rows[10].text and passage not in rows[11].text
    assert all(r.n_chars == len(r.text) and r.n_tokens == len(r.ids) > 0 for r in rows.values())
