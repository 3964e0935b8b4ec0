"""Spelling variants against a comparison of all words."""

from __future__ import annotations

import random
from collections import Counter

from marketlens.llm import spellings


def one_edit(a: str, b: str) -> bool:
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(a) + 1 == len(b) and any(a == b[:i] + b[i + 1:] for i in range(len(b)))


def grouped(counts: dict[str, int], ratio: int = 5) -> set[tuple]:
    """(word, form, root, n, n_near, form_n) by comparing every two words."""
    near = {w: [x for x in counts if one_edit(w, x)] for w in counts}
    form = {}
    for word, others in near.items():
        best = min(others, key=lambda x: (-counts[x], x), default=None)
        form[word] = best if best and counts[best] >= ratio * counts[word] else None

    def root(word: str) -> str:
        return root(form[word]) if form[word] else word

    return {(w, form[w], root(w), n, len(near[w]), counts.get(form[w])) for w, n in counts.items()}


def made_up_words(seed: int, n: int) -> dict[str, int]:
    """Words of few letters, so that many are near each other, with chains of forms."""
    rng = random.Random(seed)
    words = {"".join(rng.choices("abcéÿ", k=rng.randint(6, 8))): rng.choice([5, 6, 30, 200]) for _ in range(n)}
    return words | {"station": 700, "statiom": 130, "statim": 26, "statimo": 5, "a" * 300: 9, "a" * 301: 50}


def test_variants_of_made_up_words(spark, monkeypatch):
    counts = made_up_words(1, 400)
    rows = [((" - " if i % 2 else "1") .join([w.upper() if w.isascii() and i % 3 else w] * n),)
            for i, (w, n) in enumerate(counts.items())]
    rows += [(None,), ("",), ("short words, and once: wonderful",), ("x" * 5000,)]
    found = spellings.group_spellings(spark.createDataFrame(rows, "text string"))
    assert found.columns == ["word", "form", "root", "n", "n_near", "form_n"]
    assert Counter(map(tuple, found.collect())) == Counter(grouped(counts))


def test_many_small_filters_find_the_same(spark, monkeypatch):
    counts = made_up_words(2, 300)
    vocabulary = spark.createDataFrame(list(counts.items()), "word string, n long")
    for name, value in {"FILTER_WORDS": 20, "SENT_BYTES": 400, "LONGEST": 7, "EDITS_AT_ONCE": 1000}.items():
        monkeypatch.setattr(spellings, name, value)
    found = spellings.near_words(vocabulary)
    expected = [(a, counts[a], b, counts[b]) for a in counts for b in counts if one_edit(a, b)]
    assert Counter(map(tuple, found.collect())) == Counter(expected)


def test_no_words(spark, no_docs):
    assert spellings.group_spellings(no_docs).count() == 0
