"""Licence texts are found in any layout, and other texts are not."""

from __future__ import annotations

from importlib.resources import files

from canvaslake.llm.licences import KNOWN_TEXTS, known_licences, licence_scan

MIT = next(text for name, text in KNOWN_TEXTS if name == "MIT" and len(text) > 500)


def test_layout_spelling_and_copyright_lines(spark, documents):
    other_layout = "The MIT text:\n\n" + " ".join(MIT.split()).replace(",", " ,").replace("copyright holders", "COPYRIGHT HOLDERS")
    texts = [
        "Copyright (c) 2020 Somebody\n\n" + MIT.upper(),
        other_layout,
        "Some prose.\nreleased under the MIT licence!\nMore prose.",
        "Some prose released under the MIT License.",
        MIT.replace("free of charge", "for a fee"),
        None,
        "",
        "Copyright 2020 Somebody",
        "x " * 100_000,
    ]
    docs = documents(texts + [texts[2]]).withColumnRenamed("lang", "licence")
    rows = [(r.whole_text, r.within) for r in licence_scan(docs, known_licences(spark)).orderBy("doc_id").collect()]
    assert rows[0] == (["MIT"], []) or rows[0] == (["MIT"], ["MIT"])
    assert rows[1:4] == [([], ["MIT"]), ([], ["MIT"]), ([], [])]
    assert rows[4:9] == [([], [])] * 5
    assert rows[9] == ([], ["MIT"])


def test_empty_tables(spark, documents):
    assert licence_scan(documents([]), known_licences(spark)).collect() == []
    assert licence_scan(documents(["a"]), known_licences(spark).limit(0)).collect()[0].within == []


def test_full_texts_and_notices(spark, documents):
    apache = files("canvaslake.llm").joinpath("licence_texts/Apache-2.0.txt").read_text("utf-8")
    texts = [apache, "Prose.\nLicensed under CC BY-NC 4.0.\nProse.", "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License."]
    rows = licence_scan(documents(texts), known_licences(spark)).orderBy("doc_id").collect()
    assert rows[0].whole_text == ["Apache-2.0"]
    assert [r.within for r in rows[1:]] == [["CC-BY-NC-4.0"]] * 2


def test_licence_files_and_licences_inside_longer_texts(spark, documents):
    bsd = files("canvaslake.llm").joinpath("licence_texts/BSD-3-Clause.txt").read_text("utf-8")
    texts = [
        "MIT License\n\nCopyright (c) 2021 Somebody\n\n" + MIT,
        "A manual.\n\n" + bsd.replace(" and\n", "\nand ") + "\n\nMore of the manual.",
        "-" * 50_000 + "\n" * 50_000 + "licensed\n" * 20_000,
        "Licensed under the MIT licence\n" * 5_000,
    ]
    rows = licence_scan(documents(texts), known_licences(spark)).orderBy("doc_id").collect()
    assert [(r.whole_text, r.within) for r in rows] == [([], ["MIT"]), ([], ["BSD-3-Clause"]), ([], []), ([], ["MIT"])]
