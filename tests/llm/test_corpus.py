"""Operators that compare documents: repeats, lines, near duplicates, leaks and shards."""

from __future__ import annotations

import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from marketlens.llm import decontamination, lines, sharding, simhash, substrings
from marketlens.llm.components import components
from tests.llm import brute


def test_components_of_paths_and_stars(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 140)] + [(7, 7), (200, 201), (201, 200)]
    found = components(spark.createDataFrame(links, "u long, v long")).collect()
    expected = {(i, 0) for i in range(1, 41)} | {(i, 100) for i in range(101, 140)} | {(201, 200)}
    assert {tuple(r) for r in found} == expected and len(found) == len(expected)


@pytest.mark.parametrize("window, shard_segments", [(9, 2000), (12, 1), (35, 2000), (70, 2000)])
def test_repeats_equal_brute_force(odd_docs, odd_rows, window, shard_segments):
    found = substrings.remove_repeats(odd_docs, window, shard_segments=shard_segments).collect()
    expected = brute.without_repeats([r[1] for r in odd_rows], window)
    assert Counter(map(tuple, found)) == Counter((r[0], *e) for r, e in zip(odd_rows, expected))


def test_automaton_counts_weighted_occurrences():
    rng = random.Random(1)
    texts = [[rng.choice("ab") for _ in range(rng.randrange(1, 30))] for _ in range(20)]
    times = [rng.randrange(1, 3) for _ in texts]
    automaton = substrings.SuffixAutomaton()
    for text, n in zip(texts, times):
        automaton.add(text, n)
    automaton.finish()
    for size in (1, 4, 9):
        count = Counter()
        for text, n in zip(texts, times):
            for i in range(len(text) - size + 1):
                count[tuple(text[i:i + size])] += n
        for text in texts:
            expected = sum(1 << i for i in range(len(text) - size + 1) if count[tuple(text[i:i + size])] > 1)
            assert automaton.repeated(text, size) == expected


def test_line_runs_keep_every_row(odd_docs, odd_rows):
    found = lines.drop_repeated_lines(odd_docs, 2).collect()
    assert Counter(r.doc_id for r in found) == Counter(r[0] for r in odd_rows)
    assert sum(r.text is None for r in found) == sum(r[1] is None for r in odd_rows)
    assert found[0].asDict().keys() == {"doc_id", "text", "n_words", "kept"}


def test_line_runs_equal_brute_force(spark):
    rng = random.Random(2)
    rows = [(i, None if i == 9 else "\n".join(rng.choice(["a", "b", "c d", "", " ", "e"])
                                              for _ in range(rng.randrange(9)))) for i in range(60)]
    docs = spark.createDataFrame(rows + rows[:3], "doc_id int, text string")
    for size in (1, 2, 3, 4):
        expected = brute.without_repeated_lines(rows, size)
        for row in lines.drop_repeated_lines(docs, size, removed_col="n").collect():
            assert row.text == expected.get(rows[row.doc_id]), (size, row)


def test_one_long_line_is_a_run(spark):
    passage, shorter = (" \t".join(f"{c}{i}" for i in range(n)) for c, n in (("p", 35), ("q", 34)))
    texts = [f"{c}1\n{passage}\n{c}2\n{shorter}\n{c}3" for c in "abc"] + [passage]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")
    for size in (2, 3):
        found = dict(lines.drop_repeated_lines(docs, size).collect())
        assert found == {0: texts[0], 1: f"b1\nb2\n{shorter}\nb3", 2: f"c1\nc2\n{shorter}\nc3", 3: ""}
    runs = lines.repeated_runs(lines.numbered_lines(docs), 2).collect()
    assert sorted((r.id, r.first_line, r.last_line) for r in runs) == [(1, 1, 1), (2, 1, 1), (3, 0, 0)]


def test_repeated_runs_are_maximal(spark):
    docs = spark.createDataFrame([(1, "a\nb\nc\nd"), (2, "x\na\nb\nc\ny\nc\nd"), (3, "b\nq")], "doc_id int, text string")
    table = lines.numbered_lines(docs)
    runs = lines.repeated_runs(table, 2).join(table.select(F.col("place").alias("copied_from"),
                                                           F.col("line").alias("source")), "copied_from")
    assert {(r.id, r.first_line, r.last_line, r.source) for r in runs.collect()} == {(2, 1, 3, 0), (2, 5, 6, 2)}


def test_near_duplicates_equal_all_pairs(odd_docs, odd_rows):
    found = simhash.near_duplicates(odd_docs).collect()
    prints = [(r[0], int(np.array(brute.fingerprint(r[1]), np.uint64).view(np.int64))) for r in odd_rows]
    unsigned = [(i, p % 2**64) for i, p in prints]
    expected = Counter((i, int(np.array(p, np.uint64).view(np.int64)), c) for i, p, c, _ in brute.groups(unsigned, 4))
    assert Counter(map(tuple, found)) == expected


@pytest.mark.parametrize("most, segments", [(1, 3), (4, 3), (4, 2), (5, 3)])
def test_close_pairs_equal_all_pairs(spark, most, segments):
    rng = random.Random(most)
    values = [0, 2**64 - 1, *(rng.getrandbits(64) for _ in range(20))]
    values = sorted({v ^ sum(1 << b for b in rng.sample(range(64), k)) for v in values for k in range(7)})
    signed = [(v - 2**64 if v >= 2**63 else v,) for v in values]
    found = simhash.close_pairs(spark.createDataFrame(signed, "fingerprint long"), most, segments).distinct().collect()
    expected = {tuple(sorted((a, b))) for (a,) in signed for (b,) in signed if a < b and
                ((a ^ b) % 2**64).bit_count() <= most}
    assert {tuple(r) for r in found} == expected


def test_one_of_each_group_stays(odd_docs, odd_rows):
    kept = simhash.keep_one_of_each(odd_docs).collect()
    found = {(i, p): (least, group) for i, p, least, group in
             brute.groups([(r[0], brute.fingerprint(r[1])) for r in odd_rows], 4)}
    stayed = [(r.doc_id, *found[r.doc_id, brute.fingerprint(r.text)]) for r in kept]
    assert sorted(group for *_, group in stayed) == sorted({group for _, group in found.values()})
    assert all(i == least for i, least, _ in stayed)
    assert kept[0].asDict().keys() == {"doc_id", "text", "n_words", "kept"}


def test_leaks_are_found_when_edited(spark, no_docs):
    rng = random.Random(4)
    word = lambda: "".join(rng.choice("abcdefghij") for _ in range(5))
    common = [word() for _ in range(30)]
    items = [[rng.choice(common) if rng.random() < 0.5 else word() for _ in range(40)] for _ in range(12)]
    docs, expected = [], set()
    for i in range(60):
        words = [rng.choice(common) for _ in range(rng.choice([0, 100, 400]))]
        if i % 3 == 0:  # a copy with a tenth of its words replaced, dropped or doubled
            copy = [x for w in items[i % 12] for x in
                    ([w] if rng.random() > 0.1 else rng.choice([[word()], [], [w, w]]))]
            copy = [w.upper() + "," if rng.random() < 0.2 else w for w in copy]
            words[50:50] = copy
            expected.add((i, i % 12))
        docs.append((i, " ".join(words)))
    docs += [(97, None), (98, ""), (None, " ".join(items[1]))]
    expected.add((None, 1))
    benchmark = spark.createDataFrame([(i, " ".join(x)) for i, x in enumerate(items)] + [(50, None), (51, "a b")],
                                      "item_id int, text string")
    table = spark.createDataFrame(docs, "doc_id int, text string")
    found = decontamination.find_leaks(table, benchmark).collect()
    assert {(r.doc_id, r.item_id) for r in found} == expected and len(found) == len(expected)
    assert {r.score for r in found if r.doc_id is None} == {1.0}
    assert decontamination.find_leaks(no_docs, benchmark).count() == 0
    assert decontamination.find_leaks(table, benchmark.limit(0)).count() == 0


@pytest.mark.parametrize("every", [8, 7, 6, 5])
def test_leaks_are_found_when_every_few_words_differ(spark, every):
    items = [[f"w{i}x{j}" for j in range(40)] for i in range(6)]
    # Made-up copies with 12 to 20 % of their words replaced, beside whole copies.
    edited = [[f"new{j}" if j % every == every - 1 else w for j, w in enumerate(x)] for x in items]
    docs = [(i, " ".join(["before", *x, "after"])) for i, x in enumerate(edited + items * 3)]
    found = decontamination.find_leaks(
        spark.createDataFrame(docs, "doc_id int, text string"),
        spark.createDataFrame([(i, " ".join(x)) for i, x in enumerate(items)], "item_id int, text string"))
    assert sorted((r.doc_id, r.item_id) for r in found.collect()) == [(i, i % 6) for i in range(24)]


def test_long_passages_of_longer_items_are_found(spark):
    item = [f"w{j}" for j in range(500)]
    docs = [(0, "x y " + " ".join(item[100:400])), (1, " ".join(item[:49])), (2, " ".join(item[450:]))]
    found = decontamination.find_leaks(spark.createDataFrame(docs, "doc_id int, text string"),
                                       spark.createDataFrame([(7, " ".join(item))], "item_id int, text string"))
    assert sorted(map(tuple, found.collect())) == [(0, 7, 0.6), (2, 7, 0.1)]


def test_phrases_of_many_items_are_looked_up_in_parts(monkeypatch):
    items = [f"which of the following is {i} a{i} b{i} c{i}".encode() for i in range(50)]
    texts = [b"which of the following is it " * 9, items[7] + b" " + items[30]]
    block = decontamination._Block(items)
    found = sorted(block.matches(texts, decontamination._Seeds(block.seeds), 0.7))
    assert [f[:2] for f in found] == [(1, 7), (1, 30)]
    monkeypatch.setattr(decontamination, "SEED_PAIRS", 1)
    assert sorted(block.matches(texts, decontamination._Seeds(block.seeds), 0.7)) == found


def test_rare_words_lose_no_match_of_shared_phrases(monkeypatch):
    rng = random.Random(5)
    phrase = "which of the following is true about".split()
    items = [phrase * rng.choice([0, 1, 1]) + [f"w{rng.randrange(300)}" for _ in range(rng.choice([2, 6, 25, 90]))]
             for _ in range(400)]
    edited = lambda words: [f"new{rng.randrange(99)}" if rng.random() < 0.12 else w for w in words]
    texts = [" ".join(phrase + edited(rng.choice(items)) + edited(rng.choice(items))).encode() for _ in range(150)]
    matches = {}
    for shared in (0, decontamination.SHARED_SEED, 10**9):
        monkeypatch.setattr(decontamination, "SHARED_SEED", shared)
        block = decontamination._Block([" ".join(x).encode() for x in items])
        matches[shared] = sorted(block.matches(texts, decontamination._Seeds(block.seeds), 0.7))
    plain = matches.pop(10**9)
    assert len(plain) > 100 and all(found == plain for found in matches.values())


def test_short_items_are_found_word_by_word(spark):
    docs = spark.createDataFrame([(0, "It is Blue, whale!"), (1, "blue"), (2, "whale blue"), (3, None), (4, "")],
                                 "doc_id int, text string")
    items = spark.createDataFrame([(0, "blue whale"), (1, "Blue"), (2, "is blue whale"), (3, "blue blue"), (4, ""),
                                   (5, "blue whale")], "item_id int, text string")
    found = decontamination.find_leaks(docs, items).collect()
    assert sorted(map(tuple, found)) == [(0, 0, 1.0), (0, 1, 1.0), (0, 2, 1.0), (0, 5, 1.0), (1, 1, 1.0), (2, 1, 1.0)]
    assert [tuple(r) for r in decontamination.find_leaks(docs, items, least_words=3).collect()] == [(0, 2, 1.0)]


def test_local_alignment_equals_the_recurrence():
    rng = np.random.default_rng(0)
    a, b = rng.integers(2, 6, (30, 9)).astype(np.uint64), rng.integers(2, 6, (30, 14)).astype(np.uint64)
    for x, y, score in zip(a, b, decontamination.local_alignment(a, b)):
        h = np.zeros((10, 15))
        for i in range(1, 10):
            for j in range(1, 15):
                h[i, j] = max(0, h[i - 1, j - 1] + (1 if x[i - 1] == y[j - 1] else -0.5),
                              h[i - 1, j] - 0.5, h[i, j - 1] - 0.5)
        assert score == h.max()


def test_shards_are_even_and_gapless(spark, odd_docs, odd_rows, no_docs):
    hot = spark.range(9000).select("id", F.when(F.col("id") % 3 == 0, "the same text").otherwise(
        F.concat(F.lit("text "), "id")).alias("text"))
    rows = sharding.shard_rows(hot, 8, id_col="id").collect()
    size = Counter()
    for r in rows:
        assert r._size == len(r.text) + 1
        size[r._shard] += r._size
    assert max(size.values()) < 1.05 * min(size.values())
    for shard in range(8):
        assert sorted(r._slot for r in rows if r._shard == shard) == list(range(
            sum(r._shard == shard for r in rows)))
    odd = sharding.shard_rows(odd_docs, 3).collect()
    assert Counter(r[:4] for r in odd) == Counter(odd_rows)
    assert sharding.shard_rows(no_docs).count() == 0


def test_rows_equal_in_id_and_text_are_spread_over_shards(spark):
    same = F.col("n") % 3 == 0
    docs = spark.range(9000).withColumnRenamed("id", "n").select(
        F.when(same, 7).otherwise(F.col("n") + 10).alias("id"),
        F.when(same, "the same text").otherwise(F.concat(F.lit("text "), "n")).alias("text"), "n")
    rows = sharding.shard_rows(docs, 8, id_col="id").collect()
    assert sorted(r.n for r in rows) == list(range(9000))
    size, slots = Counter(), {}
    for r in rows:
        size[r._shard] += r._size
        slots.setdefault(r._shard, []).append(r._slot)
    assert len(size) == 8 and max(size.values()) < 1.05 * min(size.values())
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())


def test_long_items_are_aligned_in_smaller_batches(monkeypatch):
    words = [f"w{i}" for i in range(3000)]
    items = [" ".join(words[a:a + n]).encode() for a, n in ((0, 20), (100, 900), (1500, 1400))]
    texts = [b"x y z " + items[1], items[0] + b" " + items[2], b"nothing of the kind"]
    block = decontamination._Block(items)
    seeds = decontamination._Seeds(block.seeds)
    found = sorted(block.matches(texts, seeds, 0.7))
    assert found == [(0, 1, 1.0), (1, 0, 1.0), (1, 2, 1.0)]
    monkeypatch.setattr(decontamination, "ALIGNED_WORDS", 1)
    assert sorted(block.matches(texts, seeds, 0.7)) == found


@pytest.mark.parametrize("size", [2, 5, 12, 50])
def test_long_line_runs_equal_brute_force(spark, size):
    rng = random.Random(size)
    shared = [[f"{rng.choice('abc')} {rng.randrange(9)}" for _ in range(n)] for n in (3, 20, 50, 130)]
    rows = []
    for i in range(40):
        parts = []
        for _ in range(rng.randrange(4)):
            passage = rng.choice(shared)
            start = rng.randrange(len(passage))
            parts += passage[start:start + rng.choice([2, 7, 60, 130])] + [f"own {i}"] * rng.randrange(3)
        rows.append((i, "\n".join(parts)))
    rows += [(40, "\n".join(["again"] * 300)), (41, "\n".join(["again"] * 120)), (42, rows[3][1])]
    expected = brute.without_repeated_lines(rows, size)
    docs = spark.createDataFrame(rows, "doc_id int, text string")
    for row in lines.drop_repeated_lines(docs, size).collect():
        assert row.text == expected[rows[row.doc_id]], (size, row.doc_id)


def test_columns_of_any_name_are_kept(spark):
    names = ["_key", "_gone", "_gone_key", "_text_hash", "_id", "_hash", "_range", "_part", "_first", "_place",
             "_pieces", "id", "text_hash", "place", "key"]
    docs = spark.createDataFrame([(i, f"a b\nc d\n{i // 2}", *(f"{n}{i}" for n in names)) for i in range(6)],
                                 ["doc_id", "text", *names])
    for result, count in ((lines.drop_repeated_lines(docs), 6), (simhash.keep_one_of_each(docs), None),
                          (sharding.shard_rows(docs, 2), 6)):
        rows = result.collect()
        assert count in (None, len(rows)) and result.columns[:len(docs.columns)] == docs.columns
        assert all(r[n] == f"{n}{r.doc_id}" for r in rows for n in names)
