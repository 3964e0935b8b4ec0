"""Ranked search against scores computed document by document."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import numpy as np
import pytest

from marketlens.llm import search

TERM = re.compile("[^\x00-\x2f\x3a-\x40\x5b-\x60\x7b-\x7f]+")


def terms(text: str | None) -> list[str]:
    return TERM.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def ranked(docs: list[tuple], queries: list[tuple], k: int) -> list[tuple]:
    """(query id, rank, document id, score), by the formula."""
    split = [(i, Counter(terms(t))) for i, t in docs if terms(t)]
    df = Counter(t for _, c in split for t in c)
    total = sum(c.total() for _, c in split)
    out = []
    for key, text in queries:
        found = []
        for i, counts in split:
            m = 75 + 25 * counts.total() * len(split) // total
            score = sum(math.floor(1000 * math.log((2 * len(split) + 2) / (2 * df[t] + 1)))
                        * (10**9 * counts[t] // (1000 * counts[t] + 12 * m)) for t in terms(text) if t in counts)
            if score > 0:
                found.append((-score, i is None, i or 0, i))
        out += [(key, rank, i, -score) for rank, (score, *_, i) in enumerate(sorted(found)[:k], 1)]
    return out


def test_packed_numbers_come_back():
    values = np.array([0, 1, 127, 128, 16383, 16384, 2**21, 2**28, 2**31 - 1])
    data, ends = search._packed(values)
    assert search._unpacked(data).tolist() == values.tolist() and ends[-1] == len(data)


def test_search_of_odd_documents(spark, odd_rows, odd_docs):
    queries = [(1, "alpha beta ALPHA 日本"), (2, None), (3, "x|y délta of the"), (3, "nothing-here"),
               (None, odd_rows[40][1]), (5, "zzz gamma"), (5, "zzz gamma")]
    index = search.build_index(odd_docs, shard_terms=300)
    assert index.select("shard").distinct().count() > 3
    found = search.search(index, spark.createDataFrame(queries, "item_id long, text string"), k=7)
    assert found.columns == ["item_id", "rank", "doc_id", "score"]
    expected = ranked([r[:2] for r in odd_rows], queries, 7)
    assert Counter(map(tuple, found.collect())) == Counter(expected)


@pytest.mark.parametrize("k", [1, 20])
def test_long_lists_of_many_blocks(spark, k):
    rng = random.Random(3)
    words = [f"w{i}" for i in range(60)]
    docs = [(i, " ".join(rng.choices(words, [1 / (j + 1) for j in range(60)], k=rng.randint(1, 40))))
            for i in range(3000)]
    docs += [(3000 + i, "w1 w50 w59") for i in range(50)]  # many equal scores
    queries = [(i, " ".join(rng.choices(words, k=rng.randint(1, 12)))) for i in range(30)] + [(99, "w59 w50 w1")]
    index = search.build_index(spark.createDataFrame(docs, "doc_id long, text string"))
    found = search.search(index, spark.createDataFrame(queries, "item_id long, text string"), k=k)
    assert sorted(map(tuple, found.collect())) == sorted(ranked(docs, queries, k))


def test_search_without_documents_or_queries(spark, no_docs, odd_docs):
    queries = spark.createDataFrame([(1, "alpha")], "item_id long, text string")
    assert search.search(search.build_index(no_docs), queries).count() == 0
    assert search.search(search.build_index(odd_docs), queries.limit(0)).count() == 0
