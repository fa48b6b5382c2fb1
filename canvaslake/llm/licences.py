"""Recognise licence texts by the digest of their canonical form.

Canonical form: lower case, copyright lines dropped, spellings that licences use
interchangeably unified, and everything but letters and digits turned into
single spaces.  Two texts that differ only in these respects have one digest,
so a licence is found with a hash join, whatever its layout.

Only passages that open like a licence and have as many words as one get a digest,
so other text is read once and costs little.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterable, Iterator
from importlib.resources import files
from itertools import product

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: Spellings that mean the same in licence texts, and the one that is kept.
EQUIVALENT_SPELLINGS = {
    "acknowledgement": "acknowledgment",
    "analogue": "analog",
    "analyse": "analyze",
    "artefact": "artifact",
    "authorisation": "authorization",
    "authorised": "authorized",
    "calibre": "caliber",
    "cancelled": "canceled",
    "catalogue": "catalog",
    "centre": "center",
    "copyright owner": "copyright holder",
    "emphasised": "emphasized",
    "favour": "favor",
    "favourite": "favorite",
    "fulfil": "fulfill",
    "fulfilment": "fulfillment",
    "https": "http",
    "initialise": "initialize",
    "judgement": "judgment",
    "labelling": "labeling",
    "labour": "labor",
    "licence": "license",
    "maximise": "maximize",
    "modelled": "modeled",
    "modelling": "modeling",
    "non commercial": "noncommercial",
    "offence": "offense",
    "optimise": "optimize",
    "organisation": "organization",
    "organise": "organize",
    "per cent": "percent",
    "practise": "practice",
    "programme": "program",
    "realise": "realize",
    "recognise": "recognize",
    "signalling": "signaling",
    "sub license": "sublicense",
    "utilisation": "utilization",
    "whilst": "while",
    "wilful": "willful",
}

#: Short licences and the usual notices, by SPDX identifier.
KNOWN_TEXTS = [
    ("MIT", "Released under the MIT License."),
    ("MIT", "Licensed under the MIT License."),
    ("MIT", "This project is licensed under the MIT License."),
    ("MIT", "SPDX-License-Identifier: MIT"),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("Apache-2.0", "Released under the Apache License, Version 2.0."),
    ("Apache-2.0", "SPDX-License-Identifier: Apache-2.0"),
    (
        "Apache-2.0",
        """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance
        with the License. You may obtain a copy of the License at""",
    ),
    ("GPL-3.0-only", "This work is licensed under the GNU General Public License, version 3."),
    ("GPL-3.0-only", "Licensed under the GNU General Public License, version 3."),
    ("GPL-3.0-only", "SPDX-License-Identifier: GPL-3.0-only"),
    ("BSD-3-Clause", "Released under the BSD 3-Clause License."),
    ("BSD-3-Clause", "SPDX-License-Identifier: BSD-3-Clause"),
    ("MPL-2.0", "SPDX-License-Identifier: MPL-2.0"),
    ("CC-BY-4.0", "This work is licensed under a Creative Commons Attribution 4.0 International License."),
    (
        "CC-BY-SA-4.0",
        "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License.",
    ),
    (
        "ISC",
        """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is
        hereby granted, provided that the above copyright notice and this permission notice appear in all copies.

        THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE INCLUDING
        ALL IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE AUTHOR BE LIABLE FOR ANY SPECIAL,
        DIRECT, INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR
        PROFITS, WHETHER IN AN ACTION OF CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION
        WITH THE USE OR PERFORMANCE OF THIS SOFTWARE.""",
    ),
    (
        "MIT",
        """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated
        documentation files (the "Software"), to deal in the Software without restriction, including without limitation
        the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and
        to permit persons to whom the Software is furnished to do so, subject to the following conditions:

        The above copyright notice and this permission notice shall be included in all copies or substantial portions
        of the Software.

        THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO
        THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE
        AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF
        CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS
        IN THE SOFTWARE.""",
    ),
]

#: Names that notices use, by SPDX identifier; "License" may follow.
NAMES = {
    "MIT": ["MIT"],
    "ISC": ["ISC"],
    "Apache-2.0": ["Apache License, Version 2.0", "Apache License 2.0", "Apache 2.0"],
    "BSD-2-Clause": ["BSD 2-Clause", "Simplified BSD"],
    "BSD-3-Clause": ["BSD 3-Clause", "New BSD", "Modified BSD"],
    "MPL-1.1": ["Mozilla Public License, Version 1.1", "Mozilla Public License 1.1", "MPL 1.1"],
    "MPL-2.0": ["Mozilla Public License, Version 2.0", "Mozilla Public License 2.0", "MPL 2.0"],
    "Unlicense": ["Unlicense"],
    "CC0-1.0": ["CC0 1.0", "CC0 1.0 Universal", "Creative Commons Zero 1.0", "Creative Commons CC0 1.0 Universal"],
} | {
    f"{short}-{n}-only": [x for v in {n, n.removesuffix(".0")} for x in (f"{long}, version {v}", f"{long} {v}", f"{long} v{v}", f"{short} {v}", f"{short} v{v}", f"{short}v{v}")]
    for short, long, numbers in (
        ("GPL", "GNU General Public License", ("1.0", "2.0", "3.0")),
        ("LGPL", "GNU Lesser General Public License", ("2.1", "3.0")),
        ("AGPL", "GNU Affero General Public License", ("3.0",)),
    )
    for n in numbers
} | {
    f"CC-{short}-{n}": [f"CC {short} {n}", *(f"{cc}{long} {n}{x}" for cc in ("Creative Commons ", "CC ") for x in ("", f" {region}"))]
    for short, long in {
        "BY": "Attribution",
        "BY-SA": "Attribution-ShareAlike",
        "BY-ND": "Attribution-NoDerivatives",
        "BY-NC": "Attribution-NonCommercial",
        "BY-NC-SA": "Attribution-NonCommercial-ShareAlike",
        "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives",
    }.items()
    for n, region in {"2.0": "Generic", "2.5": "Generic", "3.0": "Unported", "4.0": "International"}.items()
}
_SUBJECTS = ["", "This work is ", "This project is ", "This software is "]
_VERBS = ["Licensed under ", "Released under ", "Distributed under "]

_COPYRIGHT_LINE = re.compile(r"[\W_]*(?:(?:copyright\b|\(c\)|©)(?=.*(?:\d{4}|\(c\)|©|all rights reserved)).*|all rights reserved[\W_]*)$")
_words = re.compile(r"[^\W_]+").findall
_PAIRS = {tuple(variant.split()): kept.split() for variant, kept in EQUIVALENT_SPELLINGS.items() if " " in variant}
_OPENING = 2  # words by which a passage is compared with the licences before its digest is


def _plain_words(line: str) -> list[str]:
    """The words of a lower-case line in their usual spelling; a copyright line has none."""
    if ("copyright" in line or "(c)" in line or "©" in line or "all rights" in line) and _COPYRIGHT_LINE.match(line):
        return []
    return [EQUIVALENT_SPELLINGS.get(word, word) for word in _words(line)]


def canonical(lines: Iterable[str], most: int | None = None) -> tuple[list[str], list[int]]:
    """Canonical words of lower-case lines, and how many of them there are up to the end of each line.

    It stops at the end of the line with which there are more than ``most``.
    """
    words: list[str] = []
    ends = []
    for line in lines:
        for word in _plain_words(line):
            pair = _PAIRS.get((words[-1], word)) if words else None
            if pair:
                words[-1:] = pair
            else:
                words.append(word)
        ends.append(len(words))
        if most is not None and len(words) > most:
            break
    return words, ends


def _lines(text: str, at: int = 0) -> Iterator[tuple[int, str]]:
    """The lines of a text from some place on, and where each begins."""
    while at <= len(text):
        end = text.find("\n", at)
        end = len(text) if end < 0 else end
        yield at, text[at:end]
        at = end + 1


def _digest(words: list[str]) -> str:
    return hashlib.sha256(" ".join(words).encode()).hexdigest()


def known_licences(spark: SparkSession) -> DataFrame:
    """The built-in licences: ``licence``, ``text``; full texts, and the notices that name a licence."""
    full = [(x.name.removesuffix(".txt"), x.read_text("utf-8")) for x in files("canvaslake.llm").joinpath("licence_texts").iterdir() if x.name.endswith(".txt")]
    notices = [
        (licence, f"{subject}{verb}{article}{name}{end}")
        for licence, names in NAMES.items()
        for subject, verb, article, name, end in product(_SUBJECTS, _VERBS, ("", "the ", "a "), names, ("", " License"))
    ]
    identifiers = [(x, f"SPDX-License-Identifier: {x}") for x in NAMES]
    return spark.createDataFrame([*KNOWN_TEXTS, *full, *notices, *identifiers], "licence string, text string")


class Passages:
    """Finds the passages of a text that may be a licence: whole lines with the opening words and the length of one."""

    def __init__(self, forms: list[tuple[list[str], int]]):
        self.lengths: dict[tuple, set[int]] = {}
        for opening, length in forms:
            self.lengths.setdefault(tuple(opening), set()).add(length)
        spellings = {kept: [v for v, k in EQUIVALENT_SPELLINGS.items() if k == kept and " " not in v] for kept in EQUIVALENT_SPELLINGS.values()}
        either = lambda word: "(?:" + "|".join(map(re.escape, [word, *spellings.get(word, [])])) + ")"
        openings = "|".join(r"[\W_]+".join(map(either, opening)) for opening in sorted(self.lengths)) or "(?!)"
        self.begin = re.compile(rf"^(?:[^\w\n]|_)*({openings})(?![^\W_])", re.MULTILINE)

    def find(self, text: str) -> list[tuple[bool, str]]:
        """For each such passage, whether it is the whole text, and the digest of its canonical form."""
        text, found, first = text.lower(), set(), None
        for match in self.begin.finditer(text):
            start = match.start(1)
            lengths = self.lengths.get(tuple(canonical(match[1].split("\n"))[0]), set())
            words, ends = canonical((line for _, line in _lines(text, start)), max(lengths, default=0))
            for n in lengths.intersection(ends):
                if first is None:
                    first = next(at for at, line in _lines(text) if _plain_words(line))
                found.add((n == len(words) and text.rfind("\n", 0, start) + 1 == first, _digest(words[:n])))
        return sorted(found)


def licence_scan(docs: DataFrame, licences: DataFrame, key: str = "doc_id") -> DataFrame:
    """Licences of each document: of the text as a whole, and of passages within it.

    A passage is a run of whole lines, so titles, copyright lines and text around a
    licence do not hide it.  Returns every key with ``whole_text`` (the document is
    that licence) and ``within`` (a passage of it is, the whole text included), sorted
    arrays, empty where nothing is found.  Null and empty texts hold none.  Rows with the same key share
    what is found.  ``licences`` has a row per known text (``licence``, ``text``); it
    must fit into a task, as the list of all published licences does.
    """
    known = [(row.licence, canonical((row.text or "").lower().split("\n"))[0]) for row in licences.where("licence IS NOT NULL").select("licence", "text").collect()]
    known = [(licence, words) for licence, words in known if words]
    digests = docs.sparkSession.createDataFrame(sorted({(licence, _digest(words)) for licence, words in known}), "licence string, digest string")
    forms = docs.sparkSession.sparkContext.broadcast([(words[:_OPENING], len(words)) for _, words in known])

    def passages(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        search = Passages(forms.value)
        kind = pa.list_(pa.struct([("whole", pa.bool_()), ("digest", pa.string())]))
        for texts in batches:
            yield pa.array([[{"whole": whole, "digest": digest} for whole, digest in search.find(x.as_py() or "")] for x in texts], kind)

    found = F.arrow_udf(passages, "array<struct<whole: boolean, digest: string>>").asNondeterministic()(F.col("text"))
    parts = docs.select(F.col(key).alias("_key"), F.explode(found).alias("part")).select("_key", "part.*")
    licence_of = parts.join(digests, "digest").groupBy("_key").agg(
        F.array_sort(F.collect_set(F.when(F.col("whole"), F.col("licence")))).alias("whole_text"),
        F.array_sort(F.collect_set("licence")).alias("within"),
    )
    none = F.array().cast("array<string>")
    return docs.select(key).join(licence_of, F.col(key).eqNullSafe(F.col("_key")), "left").select(
        key, F.coalesce("whole_text", none).alias("whole_text"), F.coalesce("within", none).alias("within")
    )


def licence_report(spark: SparkSession, root: str) -> DataFrame:
    """Known licences in every document."""
    return licence_scan(spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text"), known_licences(spark))
