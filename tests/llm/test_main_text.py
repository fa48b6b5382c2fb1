"""Block splitting, gradients of the labeller, and held-out accuracy on layouts and pages."""

from __future__ import annotations

import numpy as np

from canvaslake.llm import main_text as m

PROSE = [f"The {a} {b} walked over the old bridge and said nothing about it." for a in ("old", "young", "tall") for b in ("man", "woman", "dog", "king")]


def test_blocks():
    html = """<!DOCTYPE html><html><head><title>no</title><script>var x = "</p><p>no";</script><body>
    <p>One &amp; <b>t</b>wo&nbsp; 3<br>4<p>next<!-- no --><ul><li>a<li>b</ul><style>p{}</style>tail <a href="x">link</a>"""
    found = m.blocks(html)
    assert [x[0] for x in found] == ["One & two 3 4", "next", "a", "b", "tail link"]
    assert [x[2] for x in found] == [0, 0, 0, 0, 4]
    assert m.blocks(None) == m.blocks("") == m.blocks("<p><div>") == []
    assert m.blocks("plain < text")[0][0] == "plain < text"


def test_gradients_equal_differences():
    rng = np.random.default_rng(3)
    pages, labels = zip(*(m._composed(PROSE, rng) for _ in range(3)), strict=True)
    x, there = m._padded(list(pages))
    wanted = np.zeros_like(there)
    for row, y in zip(wanted, labels, strict=True):
        row[: len(y)] = y
    model = m.BlockLabeller()
    model.weights = {k: v.astype(np.float64) for k, v in model.weights.items()}
    got = model.gradients(x, there, wanted)

    def loss():
        z = model.run(x, there)[0]
        return ((np.logaddexp(0, z) - wanted * z) * there).sum() / there.sum()

    for name, value in model.weights.items():
        flat = value.reshape(-1)
        for i in rng.integers(0, len(flat), 4):
            flat[i] += 1e-3
            high = loss()
            flat[i] -= 2e-3
            low = loss()
            flat[i] += 1e-3
            assert abs((high - low) / 2e-3 - got[name].reshape(-1)[i]) < 1e-4


def test_pages(spark):
    page = """<html><body><header><h1>Site</h1></header><nav><a href="/">Home</a> <a href="/b">News</a></nav><div class="cookie-notice">We use cookies.</div>
    <div class="content"><h1>Title</h1><p>{}</p><p>{}</p></div><aside><p>Read this too</p></aside>
    <section class="comments"><p>{}</p></section><form><label>Name</label></form><footer>&copy; Site</footer></body></html>"""
    rows = [(i, "u", page.format(*PROSE[i : i + 3]), "clash") for i in range(9)] + [(9, None, None, None), (None, "v", "", None)]
    got = {r.page_id: r.text for r in m.main_text(spark.createDataFrame(rows, "page_id long, url string, html string, text string")).collect()}
    assert got == {i: f"Title {PROSE[i]} {PROSE[i + 1]}" for i in range(9)} | {9: "", None: ""}


def test_held_out_layouts_and_empty_table(spark):
    model, rng = m.fit(PROSE), np.random.default_rng(77)
    right = [np.mean(model.label([x])[0] == y) for x, y in (m._composed(PROSE, rng) for _ in range(200))]
    assert np.mean(right) > 0.97
    assert m.main_text(spark.createDataFrame([], "page_id long, html string")).collect() == []


def test_thousands_of_open_tags():
    page = "".join(f'<span class="c{i % 50}">' for i in range(8000)) + "text"
    parser = m._Blocks()
    parser.feed(page)
    assert len({id(path) for _, path in parser.open}) < 200
    assert [(text, len(path) == len(set(path))) for text, path, _ in m.blocks(page)] == [("text", True)]
