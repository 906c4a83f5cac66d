"""Small tables with odd rows, made up for the tests."""

from __future__ import annotations

import pytest

from .texts import words

DOCS = "doc_id long, text string, source string, lang string, score double, component long, _text int"


@pytest.fixture(scope="session")
def make_docs(spark):
    """Documents from (id, text) or (id, text, source) rows, with further columns whose names clash."""
    def make(rows):
        full = [(*row, *[None] * (3 - len(row)), "en", 1.0, 5, 7) for row in rows]
        return spark.createDataFrame(full, DOCS)
    return make


@pytest.fixture(scope="session")
def odd_rows():
    """Null, empty, blank, short, repeated and very long texts, and a missing id."""
    long = " ".join(words(1, 60_000))
    return [(1, None), (2, ""), (3, " \t\n "), (4, "one two"), (5, "one two"), (5, "one two"), (6, long), (7, long + " end"),
            (None, "one two"), (8, "\x00   é ß 漢字 🙂")]
