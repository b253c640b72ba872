"""Small document tables with the odd rows that every operator has to take."""

from __future__ import annotations

import pytest

SCHEMA = "doc_id long, text string, lang string, source string, n_words string, kept string, score string"


@pytest.fixture(scope="session")
def odd_docs(spark):
    """NULLs in every column, empty and blank texts, one very long text, repeated rows, clashing column names."""
    rows = [
        (1, "the quick brown fox jumps over the lazy dog " * 20, "en", "a", "x", "y", "z"),
        (1, "the quick brown fox jumps over the lazy dog " * 20, "en", "a", "x", "y", "z"),
        (2, "", "en", "a", None, None, None),
        (3, None, "en", None, "x", "y", "z"),
        (4, " \t\n ", None, "b", "x", "y", "z"),
        (5, "word", None, None, "x", "y", "z"),
        (6, "long text of many words, " * 60_000, "en", "b", "x", "y", "z"),
        (7, "x" * 300_000, "fr", "b", "x", "y", "z"),
        (None, "a row without an id has a text all the same", "en", "c", "x", "y", "z"),
        (8, None, None, None, None, None, None),
        (9, "12345 67890 !!! ???", "de", "c", "x", "y", "z"),
    ]
    return spark.createDataFrame(rows, SCHEMA)


@pytest.fixture(scope="session")
def no_docs(spark):
    return spark.createDataFrame([], SCHEMA)
