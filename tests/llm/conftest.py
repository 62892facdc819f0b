"""Small document tables with odd rows, built by the tests."""

from __future__ import annotations

import pytest

# Invented texts: nulls, blanks, repeats, a very long one, and a column that clashes.
TEXTS = [None, "", " \n\t ", "one", "Same text here, twice.", "Same text here, twice.", "word " * 30_000, "äöü ß 漢字 \x00 end", "x" * 50_000]


@pytest.fixture()
def odd_docs(spark):
    rows = [(i, t, None if i % 2 else "en", 7) for i, t in enumerate(TEXTS)] + [(4, TEXTS[4], None, 7), (None, "no number", None, None)]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, score int")


@pytest.fixture()
def no_docs(spark):
    return spark.createDataFrame([], "doc_id long, text string, lang string, score int")
