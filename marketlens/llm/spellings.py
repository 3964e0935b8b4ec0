"""Spelling variants of frequent words, found through Bloom filters of the vocabulary.

Two words are near if one edit - a letter inserted, deleted or replaced - turns one into the
other.  Each word's possible edits are hashed, without building them, and looked up in
blocked Bloom filters of the vocabulary, one or more for each word length.  Only edits that
a filter lets through become rows, and a join with the vocabulary drops those that are no
words.  An edit that inserts a letter is found from the longer word.

Filters are sent to the executors, some at a time: ``SENT_BYTES`` bounds a broadcast
whatever the size of the vocabulary.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.llm.text import text_chunks
from marketlens.sources.stored import written

# a to z and the letters of the Latin-1 range, which also has two signs.
LETTERS = "".join(map(chr, [*range(ord("a"), ord("z") + 1), *range(0xC0, 0x100)]))
COUNTED_WORDS = 200_000
FILTER_WORDS = 1 << 20
BYTES_PER_WORD = 4
SENT_BYTES = 64 << 20
LONGEST = 40            # words of this length or more share filters
EDITS_AT_ONCE = 1 << 20
_BASE = 0x9E3779B97F4A7C15


def count_words(docs: DataFrame, text_col: str = "text", letters: str = LETTERS,
                least_length: int = 6) -> DataFrame:
    """(word, n): the longest possible runs of ``letters`` with ``least_length`` or more of
    them, A to Z counted as a to z."""
    run = re.compile(f"[{re.escape(letters)}]{{{least_length},}}")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def table() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(found.keys(), pa.string()),
                                               pa.array(found.values(), pa.int64())], ["word", "n"])

        found = Counter()
        for batch in batches:
            for _, texts in text_chunks(batch.column(0)):
                for text in texts:
                    if text:
                        found.update(run.findall(text.lower().decode()))
                if len(found) > COUNTED_WORDS:
                    yield table()
                    found = Counter()
        yield table()

    return (docs.select(text_col).mapInArrow(count, "word string, n long")
            .groupBy("word").agg(F.sum("n").alias("n")))


def _letter_values(codes: np.ndarray) -> np.ndarray:
    x = (codes.astype(np.uint64) + np.uint64(1)) * np.uint64(0xD6E8FEB86659FD93)
    return (x ^ (x >> np.uint64(31))) * np.uint64(0xA0761D6478BD642F)


def _powers(n: int) -> np.ndarray:
    steps = np.full(n + 1, _BASE, np.uint64)
    steps[0] = 1
    return np.multiply.accumulate(steps)


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xE7037ED1A0B428DB)
    return x ^ (x >> np.uint64(32))


def _by_length(words: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each length, the rows that have it and their words as a matrix of code points."""
    length = pc.utf8_length(words).to_numpy(zero_copy_only=False)
    for n in np.unique(length):
        rows = np.flatnonzero(length == n)
        text = "".join(words.take(pa.array(rows)).to_pylist())
        yield rows, np.frombuffer(text.encode("utf-32-le"), "<u4").reshape(-1, n)


def _slot(hashes: np.ndarray, blocks: int) -> tuple[np.ndarray, np.ndarray]:
    """The block of each hash, one 64-bit number, and the five bits it has there."""
    bits = np.zeros_like(hashes)
    for i in range(5):
        bits |= np.uint64(1) << (hashes >> np.uint64(6 * i) & np.uint64(63))
    return ((hashes >> np.uint64(32)) * np.uint64(blocks) >> np.uint64(32)).astype(np.int64), bits


def _part(hashes: np.ndarray, parts: int) -> np.ndarray:
    return _mixed(hashes) % np.uint64(parts)


def word_hashes(words: pa.Array) -> np.ndarray:
    """A 64-bit hash per word, from which those of its edits follow."""
    out = np.zeros(len(words), np.uint64)
    for rows, codes in _by_length(words):
        out[rows] = _mixed((_letter_values(codes) * _powers(codes.shape[1])[:-1]).sum(axis=1, dtype=np.uint64))
    return out


def _filters(vocabulary: DataFrame) -> DataFrame:
    """(size, part, parts, bits): Bloom filters of at most about ``FILTER_WORDS`` words."""
    size = F.least(F.length("word"), F.lit(LONGEST)).alias("size")
    counts = vocabulary.groupBy(size).count().collect()  # one row per length
    parts = {row["size"]: -(-row["count"] // FILTER_WORDS) for row in counts}

    def keyed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            hashes = word_hashes(batch.column(0))
            own = np.array([parts[min(n, LONGEST)] for n in pc.utf8_length(batch.column(0)).to_pylist()], np.uint64)
            yield pa.RecordBatch.from_arrays(
                [pc.min_element_wise(pc.utf8_length(batch.column(0)), LONGEST).cast(pa.int32()),
                 pa.array(_part(hashes, own) if len(own) else own, pa.uint64()).cast(pa.int32()),
                 pa.array(hashes.view(np.int64))], ["size", "part", "hash"])

    def build(group: pa.Table) -> pa.Table:
        bits = np.zeros(max(1, len(group) * BYTES_PER_WORD // 8), np.uint64)
        np.bitwise_or.at(bits, *_slot(group["hash"].to_numpy().view(np.uint64), len(bits)))
        n = group["size"][0].as_py()
        return pa.table([pa.array([n], pa.int32()), group["part"].slice(0, 1), pa.array([parts[n]], pa.int32()),
                         pa.array([bits.tobytes()], pa.binary())], ["size", "part", "parts", "bits"])

    return (vocabulary.select("word").mapInArrow(keyed, "size int, part int, hash long")
            .groupBy("size", "part").applyInArrow(build, "size int, part int, parts int, bits binary"))


def _edits(codes: np.ndarray, letters: np.ndarray) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """(length, first place, hashes, new letters) of the words' edits, by row and place.

    A new letter of 0 deletes the old one, and -1 stands for no edit.  Others have higher code
    points than the old one: words with lower ones are found from the other side.
    """
    n = codes.shape[1]
    power = _powers(n)
    values = _letter_values(codes) * power[:-1]
    total = values.sum(axis=1, dtype=np.uint64)[:, None]
    before = np.cumsum(values, axis=1, dtype=np.uint64)
    less = np.uint64(pow(_BASE, -1, 2**64))
    deleted = before - values + (total - before) * less
    # Deleting either of two equal neighbours gives the same word.
    single = np.ones(codes.shape, bool)
    single[:, :-1] = codes[:, :-1] != codes[:, 1:]
    yield n - 1, 0, _mixed(deleted)[:, :, None], np.where(single, 0, -1)[:, :, None]
    step = max(1, EDITS_AT_ONCE // (len(codes) * len(letters)))
    for at in range(0, n, step):
        own = slice(at, at + step)
        replaced = (total - values[:, own])[:, :, None] + power[:-1][own, None] * _letter_values(letters)
        yield n, at, _mixed(replaced), np.where(letters > codes[:, own, None], letters, -1)


def _candidates(vocabulary: DataFrame, filters: list, letters: str) -> DataFrame:
    """(word, n, near): edits of each word that the filters let through."""
    spark = vocabulary.sparkSession
    sent = spark.sparkContext.broadcast([tuple(f) for f in filters])
    alphabet = np.array(sorted(map(ord, letters)), np.int64)
    low, high = min(f[0] for f in filters), max(f[0] for f in filters)

    def probe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shards: dict[int, list] = {}
        for size, part, parts, bits in sent.value:
            shards.setdefault(size, []).append((part, parts, np.frombuffer(bits, np.uint64)))
        for batch in batches:
            own, near = [], []
            for rows, codes in _by_length(batch.column(0)):
                step = max(1, EDITS_AT_ONCE // (codes.shape[1] * len(alphabet)))
                for at in range(0, len(rows), step):
                    for size, begin, hashes, new in _edits(codes[at:at + step], alphabet):
                        for part, parts, bits in shards.get(min(size, LONGEST), []):
                            block, wanted = _slot(hashes, len(bits))
                            hit = (bits[block] & wanted == wanted) & (new >= 0)
                            if parts > 1:
                                hit &= _part(hashes, parts) == part
                            for row, place, letter in zip(*(x.tolist() for x in np.nonzero(hit))):
                                word = codes[at + row].tolist()
                                code = int(new[row, place, letter])
                                word[begin + place:begin + place + 1] = [code] if code else []
                                own.append(rows[at + row])
                                near.append("".join(map(chr, word)))
            words = batch.take(pa.array(own, pa.int64()))
            yield pa.RecordBatch.from_arrays([*words.columns, pa.array(near, pa.string())], ["word", "n", "near"])

    # Words one letter longer than a filter's reach it by a deletion.
    reach = F.least(F.length("word"), F.lit(LONGEST + 1)).between(low, high + 1)
    found = written(vocabulary.where(reach).select("word", "n").mapInArrow(
        probe, "word string, n long, near string"), "edits")
    sent.destroy()
    return found


def near_words(vocabulary: DataFrame, letters: str = LETTERS) -> DataFrame:
    """(word, n, near, near_n) for each two words of ``vocabulary`` (word, n) that one edit
    turns into each other, in both directions.  ``vocabulary`` has each word once."""
    found, some, size = [], [], 0
    for row in _filters(vocabulary).toLocalIterator():
        if some and size + len(row["bits"]) > SENT_BYTES:
            found.append(_candidates(vocabulary, some, letters))
            some, size = [], 0
        some.append(row)
        size += len(row["bits"])
    if some:
        found.append(_candidates(vocabulary, some, letters))
    if not found:
        return vocabulary.select("word", "n", F.col("word").alias("near"), F.col("n").alias("near_n"))
    edits = found[0]
    for other in found[1:]:
        edits = edits.union(other)
    pairs = written(edits.join(vocabulary.select(F.col("word").alias("near"), F.col("n").alias("near_n")), "near")
                    .select("word", "n", "near", "near_n"), "near-words")
    return pairs.union(pairs.select("near", "near_n", "word", "n"))


def _roots(forms: DataFrame) -> DataFrame:
    """(word, root) of (word, form): the last of the forms that follow from a word.  Steps
    double in length each round."""
    roots = written(forms.select("word", F.col("form").alias("root")), "roots")
    while True:
        onward = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        longer = roots.join(onward, "root", "left")
        if longer.where("next is not null").isEmpty():
            return roots
        roots = written(longer.select("word", F.coalesce("next", "root").alias("root")), "roots")


def group_spellings(docs: DataFrame, text_col: str = "text", letters: str = LETTERS, least_length: int = 6,
                    least_count: int = 5, ratio: int = 5) -> DataFrame:
    """(word, form, root, n, n_near, form_n) for every word of ``least_length`` letters or more
    that occurs ``least_count`` times or more in all texts together.

    ``form`` is the most frequent near word (of equally frequent ones the first in
    code-point order) if it occurs at least ``ratio`` times as often as the word, else null.
    ``root`` is the last form that follows from the word, or the word itself.  ``n_near``
    counts its near words.  Null texts have no words; repeated rows count each time.
    """
    if ratio < 2:
        raise ValueError("a form must be more frequent than its variants")
    counts = count_words(docs, text_col, letters, least_length)
    vocabulary = written(counts.where(F.col("n") >= least_count), "vocabulary")
    near = (near_words(vocabulary, letters).groupBy("word")
            .agg(F.count("*").alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("less"), "near")).alias("best")))
    likely = -F.col("best.less") >= ratio * F.col("n")
    judged = written(vocabulary.join(near, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"),
        F.when(likely, F.col("best.near")).alias("form"), F.when(likely, -F.col("best.less")).alias("form_n")), "forms")
    return (judged.join(_roots(judged.where("form is not null")), "word", "left")
            .select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"))
