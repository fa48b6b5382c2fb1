"""Extract the main text of web pages with a recurrent block labeller.

A page is a sequence of blocks: runs of text between block-level tags, each
with its tag path.  A bidirectional LSTM reads the hashed tag path and words of
all blocks of a page and labels each block as article text or not, so that the
whole page decides about every block.

The model is fitted on page layouts composed from blocks of the given pages:
articles in the usual containers, among menus, headers, sidebars, notices,
adverts, forms, reader comments and footers.  The layout tells which blocks
are article text, so no labelled pages are needed.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from html.parser import HTMLParser
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from canvaslake.llm.words import WHITE_SPACE, small_batches, text_bytes, words

#: Elements that do not begin a block of their own.
INLINE = set("a abbr b bdi bdo cite code data del dfn em font i img input ins kbd mark q s samp small span strong sub sup time u var wbr".split())
#: Elements without an end tag.
VOID = set("area base br col embed hr img input link meta param source track wbr".split())
#: Elements whose text is never shown.
HIDDEN = {"head", "noscript", "script", "style", "svg", "template", "title"}
#: Elements that a page's head may hold; any other one ends it.
IN_HEAD = {"head", "html", "noscript", "script", "style", "template", "title"}
#: A new one ends an open one of the same kind.
SELF_CLOSING = {"p": {"p"}, "li": {"li"}, "dd": {"dd", "dt"}, "dt": {"dd", "dt"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}, "option": {"option"}}

#: Containers of article text, as CSS-like paths; the blocks are put inside.
ARTICLE_LAYOUTS = [
    "article", "article", "article", "main", "main article", "main div", "div.content", "div#content", "div.post", "div.entry-content", "div.post-content",
    "div.article-body", "div#main", "div.main-content", "section.article", "div.story", "div.page div.text", "div", "article section", "article div.body",
]
#: Containers of everything else.
OTHER_LAYOUTS = [
    "nav ul li a", "nav a", "ul.menu li a", "div.nav a", "div#menu a", "div.breadcrumb a", "ol.breadcrumbs li", "header", "header h1", "header p", "div.header",
    "div#header div.logo", "header nav a", "aside", "aside p", "aside h2", "aside ul li a", "div.sidebar", "div#sidebar p", "div.widget", "div.related a",
    "section.related h3", "div.recommended li", "div.ad", "div.ads", "div.advert", "div.advertisement p", "div.sponsored", "div.promo p", "div.banner",
    "div.cookie-notice", "div.cookie-banner p", "div.notice", "div#notice p", "div.consent", "div.popup", "div.modal p", "div.alert", "div.newsletter p",
    "div.subscribe", "form", "form label", "form p", "form button", "form select option", "button", "div.share a", "div.social", "div.comments p", "section.comments p",
    "div#comments p", "div.comment p", "section#comments article p", "ul.comments li p", "ol.comment-list li", "div.comment-body", "div.replies p", "footer", "footer p",
    "footer a", "footer ul li a", "div.footer", "div#footer p", "div.copyright", "div.legal", "div.tags a", "div.pagination a",
]
ARTICLE_PARTS = ["p"] * 12 + ["h1", "h2", "h3", "ul li", "blockquote p", "pre", "table tr td", "div", "figure figcaption"]

PATH_FEATURES, WORD_FEATURES, NUMBERS, HIDDEN_UNITS = 512, 32, 4, 16
_NAME = re.compile(r"[a-z]+")


def _path_features(tag: str, names: str) -> list[int]:
    return [crc32(x.encode()) % PATH_FEATURES for x in (f"<{tag}>", *_NAME.findall(names.lower()))]


class _Blocks(HTMLParser):
    """Collects the blocks of a page: text, path features, and characters inside links."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.open: list[tuple[str, tuple[int, ...]]] = []
        self.hidden = self.links = 0
        self.parts: list[str] = []
        self.linked = 0
        self.found: list[tuple[str, tuple[int, ...], int]] = []
        self.path: tuple[int, ...] = ()

    def end_block(self) -> None:
        if self.parts:
            if text := " ".join("".join(self.parts).split()):
                self.found.append((text, self.path, self.linked))
            self.parts, self.linked = [], 0

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag == "br":
            self.parts.append(" ")
        if tag in VOID:
            return
        if tag not in IN_HEAD and len(self.open) < 3:
            for i, (name, _) in enumerate(self.open):
                if name == "head":
                    self.leave(i)
                    break
        if tag not in INLINE:
            self.end_block()
            if tag in SELF_CLOSING:
                for i in range(len(self.open) - 1, -1, -1):
                    if self.open[i][0] in SELF_CLOSING[tag]:
                        self.leave(i)
                    if self.open[i:] and self.open[i][0] not in INLINE:
                        break
        names = " ".join(value for name, value in attrs if value and name in ("class", "id", "role"))
        above = self.open[-1][1] if self.open else ()
        own = [x for x in dict.fromkeys(_path_features(tag, names)) if x not in above]
        self.open.append((tag, (*above, *own) if own else above))  # thousands of open tags share few paths
        self.hidden += tag in HIDDEN
        self.links += tag == "a"

    def leave(self, i: int) -> None:
        for tag, _ in self.open[i:]:
            self.hidden -= tag in HIDDEN
            self.links -= tag == "a"
        del self.open[i:]

    def handle_endtag(self, tag: str) -> None:
        if tag not in INLINE:
            self.end_block()
        for i in range(len(self.open) - 1, -1, -1):
            if self.open[i][0] == tag:
                self.leave(i)
                break
            if tag in INLINE and self.open[i][0] not in INLINE:
                break

    def handle_data(self, data: str) -> None:
        if not self.hidden:
            if not self.parts:
                self.path = self.open[-1][1] if self.open else ()
            self.parts.append(data)
            self.linked += len(data) if self.links else 0


def blocks(html: str | None) -> list[tuple[str, tuple[int, ...], int]]:
    """Blocks of a page in order: text with single spaces, hashed tag path, characters inside links."""
    page = _Blocks()
    page.feed(html or "")
    page.close()
    page.end_block()
    return page.found


def _features(found: list[tuple[str, tuple[int, ...], int]]) -> np.ndarray:
    out = np.zeros((len(found), PATH_FEATURES + WORD_FEATURES + NUMBERS), np.float32)
    for row, (_, path, _) in zip(out, found, strict=True):
        row[list(path)] = 1
    own = words(*text_bytes(pa.array([x[0] for x in found], pa.string())), WHITE_SPACE)
    n = np.diff(own.first)
    at = np.repeat(np.arange(len(found)), n) * WORD_FEATURES + (own.hash >> np.uint64(59)).astype(np.int64)
    out[:, PATH_FEATURES:-NUMBERS] = np.bincount(at, minlength=len(found) * WORD_FEATURES).reshape(-1, WORD_FEATURES) / np.maximum(n, 1)[:, None]
    out[:, -4] = np.log1p(n) / 4
    out[:, -3] = [linked / len(text) for text, _, linked in found]
    out[:, -2] = [text[-1] in ".!?" for text, _, _ in found]
    out[:, -1] = 1
    return out


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * (1 + np.tanh(0.5 * x))


class BlockLabeller:
    """A bidirectional LSTM with one logistic output a block, in numpy."""

    def __init__(self, seed: int = 0):
        rng, h, d = np.random.default_rng(seed), HIDDEN_UNITS, PATH_FEATURES + WORD_FEATURES + NUMBERS
        scale = {"in": (2, d, 4 * h), "state": (2, h, 4 * h), "out": (2 * h,), "bias": (1,)}
        self.weights = {k: (rng.normal(0, 0.1, s)).astype(np.float32) for k, s in scale.items()}

    def run(self, x: np.ndarray, there: np.ndarray) -> tuple[np.ndarray, list]:
        """Logits of blocks (page, place); ``there`` is 0 for the padding after a page's last block."""
        w, h, kept, outputs = self.weights, HIDDEN_UNITS, [], []
        for way in (0, 1):
            gates, steps = x @ w["in"][way], range(x.shape[1])[:: 1 - 2 * way]
            state, cell, trace, out = np.zeros((len(x), h), np.float32), np.zeros((len(x), h), np.float32), [], np.empty((*x.shape[:2], h), np.float32)
            for t in steps:
                z = gates[:, t] + state @ w["state"][way]
                gate, new = _sigmoid(z[:, : 3 * h]), np.tanh(z[:, 3 * h :])
                before, cell_before, m = state, cell, there[:, t, None]
                cell = (gate[:, :h] * cell + gate[:, h : 2 * h] * new) * m
                squashed = np.tanh(cell)
                state = gate[:, 2 * h :] * squashed * m
                out[:, t] = state
                trace.append((t, before, cell_before, gate, new, squashed, m))
            kept.append(trace)
            outputs.append(out)
        both = np.concatenate(outputs, axis=2)
        return both @ w["out"] + w["bias"], [both, kept]

    def gradients(self, x: np.ndarray, there: np.ndarray, labels: np.ndarray) -> dict[str, np.ndarray]:
        """Of the logistic loss, averaged over blocks."""
        w, h = self.weights, HIDDEN_UNITS
        logits, (both, kept) = self.run(x, there)
        error = (_sigmoid(logits) - labels) * there / there.sum()
        out = {"out": np.einsum("bt,bth->h", error, both), "bias": error.sum(keepdims=True)[0], "in": np.zeros_like(w["in"]), "state": np.zeros_like(w["state"])}
        for way, trace in enumerate(kept):
            d_gates = np.zeros((*x.shape[:2], 4 * h), np.float32)
            d_state, d_cell = np.zeros((len(x), h), np.float32), np.zeros((len(x), h), np.float32)
            for t, before, cell_before, gate, new, squashed, m in reversed(trace):
                d_state = (d_state + error[:, t, None] * w["out"][way * h : way * h + h]) * m
                d_cell = (d_cell + d_state * gate[:, 2 * h :] * (1 - squashed**2)) * m
                parts = np.concatenate([d_cell * cell_before, d_cell * new, d_state * squashed], axis=1) * gate * (1 - gate)
                z = d_gates[:, t] = np.concatenate([parts, d_cell * gate[:, h : 2 * h] * (1 - new**2)], axis=1)
                out["state"][way] += before.T @ z
                d_state, d_cell = z @ w["state"][way].T, d_cell * gate[:, :h]
            out["in"][way] = np.einsum("btd,btg->dg", x, d_gates, optimize=True)
        return out

    def label(self, pages: list[np.ndarray]) -> list[np.ndarray]:
        """Whether each block of each page is article text; pages of similar length run together."""
        out: list[np.ndarray] = [np.zeros(0, bool)] * len(pages)
        order = [i for i in np.argsort([len(x) for x in pages], kind="stable").tolist() if len(pages[i])]
        while order:
            longest = len(pages[order[-1]])
            group = order[-max(1, min(64, 20_000 // longest)) :]
            del order[-len(group) :]
            logits = self.run(*_padded([pages[i] for i in group]))[0]
            for i, row in zip(group, logits, strict=True):
                out[i] = row[: len(pages[i])] > 0
        return out


def _padded(pages: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    x = np.zeros((len(pages), max(map(len, pages)), pages[0].shape[1]), np.float32)
    there = np.zeros(x.shape[:2], np.float32)
    for i, page in enumerate(pages):
        x[i, : len(page)], there[i, : len(page)] = page, 1
    return x, there


def _inside(layout: str) -> tuple[int, ...]:
    """Path features of a CSS-like path."""
    found: list[int] = []
    for part in layout.split():
        tag, *names = re.split(r"[.#]", part)
        found += _path_features(tag, " ".join(names))
    return tuple(found)


def _composed(texts: list[str], rng: np.random.Generator) -> tuple[np.ndarray, np.ndarray]:
    """Features and labels of a made-up layout: an article among other sections, some of them inside it."""
    around = _inside("html body") + (_inside("div.page") if rng.random() < 0.3 else ())
    short = lambda: " ".join(texts[rng.integers(len(texts))].split()[: rng.integers(1, 14)])
    whole = lambda: texts[rng.integers(len(texts))]

    def other(path: tuple[int, ...]) -> list:
        layout = OTHER_LAYOUTS[rng.integers(len(OTHER_LAYOUTS))]
        prose, linked = "comment" in layout or rng.random() < 0.3, layout.endswith(" a")
        section = [whole() if prose else short() for _ in range(rng.integers(1, 7 if linked or prose else 4))]
        return [(x, path + _inside(layout), len(x) * linked, 0) for x in section]

    rows, above = [], around + _inside(ARTICLE_LAYOUTS[rng.integers(len(ARTICLE_LAYOUTS))])
    for _ in range(rng.integers(0, 5)):
        rows += other(around)
    for _ in range(rng.integers(1, 12)):
        if rng.random() < 0.08:
            rows += other(above)
        part = ARTICLE_PARTS[rng.integers(len(ARTICLE_PARTS))]
        inline = _inside("b") if rng.random() < 0.1 else ()
        text = short() if rng.random() < 0.3 else whole()
        rows.append((text, above + (_inside(part) if rng.random() < 0.95 else ()) + inline, len(text) * (rng.random() < 0.03), 1))
    for _ in range(rng.integers(0, 5)):
        rows += other(above if rng.random() < 0.15 else around)
    return _features([x[:3] for x in rows]), np.array([x[3] for x in rows], np.float32)


def fit(texts: list[str], steps: int = 250, seed: int = 1) -> BlockLabeller:
    """Fit the labeller on layouts composed from some block texts, by Adam."""
    rng, model = np.random.default_rng(seed), BlockLabeller(seed)
    mean, square = ({k: np.zeros_like(v) for k, v in model.weights.items()} for _ in range(2))
    for step in range(1, steps + 1):
        pages, labels = zip(*(_composed(texts, rng) for _ in range(24)), strict=True)
        x, there = _padded(list(pages))
        wanted = np.zeros_like(there)
        for row, y in zip(wanted, labels, strict=True):
            row[: len(y)] = y
        for k, g in model.gradients(x, there, wanted).items():
            mean[k] += 0.1 * (g - mean[k])
            square[k] += 0.01 * (g**2 - square[k])
            rate = 0.01 * min(1, 2 * (1 - step / (steps + 1)))
            model.weights[k] -= rate * (mean[k] / (1 - 0.9**step)) / (np.sqrt(square[k] / (1 - 0.99**step)) + 1e-8)
    return model


def main_text(pages: DataFrame, key: str = "page_id", sample: int = 200) -> DataFrame:
    """Add ``text``, the main text of ``html``; empty where a page has none, or is null.

    The blocks of at most ``sample`` pages of up to 50,000 characters, those
    whose keys hash lowest, lend their words to the fit.  All columns but
    ``html`` stay; one named text is replaced.
    """
    small_batches(pages.sparkSession)
    some = pages.where(F.length("html").between(1, 50_000)).orderBy(F.xxhash64(key), key, "html").limit(sample).select("html").collect()
    texts = [text for row in some for text, *_ in blocks(row.html)] or ["text"]
    model = pages.sparkSession.sparkContext.broadcast(fit(texts).weights)

    def extract(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        labeller = BlockLabeller()
        labeller.weights = model.value
        for html in batches:
            out = []
            for a in range(0, len(html), 256):
                found = [blocks(x.as_py()) for x in html[a : a + 256]]
                chosen = labeller.label([_features(x) for x in found])
                out += [" ".join(text for (text, *_), keep in zip(x, y, strict=True) if keep) for x, y in zip(found, chosen, strict=True)]
            yield pa.array(out, pa.string())

    return pages.withColumn("text", F.arrow_udf(extract, "string").asNondeterministic()(F.col("html"))).drop("html")


def page_texts(spark: SparkSession, root: str) -> DataFrame:
    """Main text of every web page."""
    pages = main_text(spark.read.parquet(f"{root}/pages.parquet").select("page_id", "url", "html"))
    return pages.withColumn("n_chars", F.length("text").cast("long"))
