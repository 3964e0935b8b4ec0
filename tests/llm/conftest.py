"""Rows for the tests of text operators."""

from __future__ import annotations

import random

import pytest

SCHEMA = "doc_id long, text string, n_words string, kept string"


@pytest.fixture(scope="session")
def odd_rows() -> list[tuple]:
    """Made-up documents with nulls, blanks, repeated ids, rows and passages, and one long text."""
    rng = random.Random(5)
    vocabulary = ["alpha", "Beta", "gamma", "délta", "the", "of", "日本", "x|y", "#", "z" * 40]
    rows = []
    for i in range(120):
        words = [rng.choice(vocabulary) for _ in range(rng.choice([0, 1, 3, 19, 20, 60]))]
        text = "".join(w + rng.choice([" ", "\n", "  ", "\t", "\u00a0", " \n\n"]) for w in words)
        if i % 9 == 4:
            text = (rows[-1][1] or "") + text
        if i % 10 == 7:
            text = rows[-3][1]
        rows.append((None if i % 17 == 3 else i - i % 13 // 12, None if i % 23 == 5 else text, "n", "k"))
    rows.append((500, " ".join(rng.choice(vocabulary) for _ in range(20_000)), "n", "k"))
    rows.append((501, "a\n" * 300, "n", "k"))
    return rows + rows[:6]


@pytest.fixture(scope="session")
def odd_docs(spark, odd_rows):
    """``odd_rows`` with extra columns whose names the operators use themselves."""
    return spark.createDataFrame(odd_rows, SCHEMA)


@pytest.fixture(scope="session")
def no_docs(spark):
    return spark.createDataFrame([], SCHEMA)
