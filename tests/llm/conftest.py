"""Small documents for the corpus operators; all texts are made up for the tests."""

from __future__ import annotations

import pytest

SCHEMA = "text string, doc_id long, hash string, row int, n_chars long"


@pytest.fixture(scope="session")
def odd_docs(spark):
    """Nulls, empty and very long texts, repeated rows, ties, and columns with names that operators use."""
    plain = "one two three four five six seven eight nine ten eleven twelve " * 3
    long = " ".join(f"w{i % 977}x{i}" for i in range(20_000))
    rows = [(None, 1), ("", 2), ("  \n\t ", 3), (plain, 4), (plain, 4), (plain.replace(" ", "\n"), 5), (long, 6),
            (long + " end", 7), ("ünïcode ß <|endoftext|>  x   y\r\nz 'tis don't", 8), ("x", None), ("a" * 3000, 9)]
    return spark.createDataFrame([(t, i, "h", 1, None) for t, i in rows], SCHEMA)


@pytest.fixture(scope="session")
def no_docs(spark):
    return spark.createDataFrame([], SCHEMA)
