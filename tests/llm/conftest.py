"""Shared helpers of the corpus operator tests."""

from __future__ import annotations

import pytest

DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars long"


@pytest.fixture()
def documents(spark):
    """Builds a documents table from texts; the ids are their positions."""

    def build(texts, first=0):
        rows = [(first + i, x, "en", f"s{i % 3}", None if x is None else len(x)) for i, x in enumerate(texts)]
        return spark.createDataFrame(rows, DOCUMENTS)

    return build
