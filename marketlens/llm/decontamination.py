"""Passages of benchmark items in training documents, also edited ones.

Every n-gram of an item is a seed, as edits can spare any of them.  A seed found in a
document marks a passage, which is aligned with the item by the Smith-Waterman method over
words.  Case and punctuation do not count.

A phrase that many items share says little about which of them a document holds.  There, the
passage must also have one of the item's rarest words: as many as a passage can't all lack if
it is to score high enough, so no match is lost.

Items are taken in blocks of bounded size, each sent to all executors, and the documents
stream past once per block.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, LongType, StructField, StructType

from marketlens.llm.text import Words, run_hashes, sequence_hashes, text_chunks
from marketlens.sources.stored import written

SEED_WORDS = 4
BLOCK_CHARS = 8_000_000
LEAST_SCORE = 0.7
LONG_PASSAGE = 50  # alignment score in words that chance does not reach
ALIGNED_WORDS = 1 << 19
SEED_PAIRS = 1 << 20  # seeds in a text times items that have them, looked at together
SHARED_SEED = 8  # items with a seed from which on their rare words are looked up first
_MARKS = b".,;:!?\"'()[]"


def _clean(text: bytes | None) -> bytes:
    return (text or b"").lower().translate(None, _MARKS)


def _ngrams(first: np.ndarray, hashes: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """The n-grams that stay within a text, and where they start."""
    grams = sequence_hashes(hashes, size)
    row_end = np.repeat(first[1:], np.diff(first))[:len(grams)]
    starts = np.flatnonzero(np.arange(len(grams)) + size <= row_end)
    return grams[starts], starts


def _ranges(starts: np.ndarray, ends: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """(index of the range, place) for all places of many ranges, some ranges at a time."""
    sizes = ends - starts
    index = np.flatnonzero(sizes)
    for part in np.split(index, np.flatnonzero(np.diff(np.cumsum(sizes[index]) // SEED_PAIRS)) + 1):
        n = sizes[part]
        yield np.repeat(part, n), np.arange(n.sum()) + np.repeat(starts[part] - np.cumsum(n) + n, n)


def _equal(values: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where each wanted value begins and ends in sorted values."""
    return np.searchsorted(values, wanted), np.searchsorted(values, wanted, side="right")


class _Seeds:
    """Sorted n-gram hashes with a bitmap in front that rules out most others."""

    def __init__(self, grams: np.ndarray):
        self.grams = grams
        self.maybe = np.zeros(1 << 20, bool)
        self.maybe[grams & np.uint64((1 << 20) - 1)] = True

    def find(self, grams: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Indices into ``grams`` of those that are seeds, and which seeds they are."""
        at = np.flatnonzero(self.maybe[grams & np.uint64((1 << 20) - 1)])
        seed = np.searchsorted(self.grams, grams[at])
        hit = self.grams[np.minimum(seed, len(self.grams) - 1)] == grams[at]
        return at[hit], seed[hit]


def local_alignment(items: np.ndarray, passages: np.ndarray) -> np.ndarray:
    """Best local alignment score of each pair of rows: a match counts 1, a substitution,
    insertion or deletion -0.5.  Zeros pad items, ones pad passages."""
    width = passages.shape[1]
    slope = 0.5 * np.arange(width + 1)
    row = np.zeros((len(items), width + 1))
    best = np.zeros(len(items))
    for i in range(items.shape[1]):
        change = np.where(items[:, i:i + 1] == passages, 1.0, -0.5)
        new = np.zeros_like(row)
        np.maximum(row[:, :-1] + change, row[:, 1:] - 0.5, out=new[:, 1:])
        np.maximum(new, 0, out=new)
        row = np.maximum.accumulate(new + slope, axis=1) - slope
        np.maximum(best, row.max(axis=1), out=best)
    return best


class _Block:
    """Some items, ready to be looked up in documents."""

    def __init__(self, texts: list[bytes | None], least: float = LEAST_SCORE,
                 long_passage: float = LONG_PASSAGE, least_words: int = 1):
        words = Words.of([_clean(t) for t in texts])
        self.hashes, self.first = words.hashes(), words.first
        self.size = np.diff(self.first)
        self.short = {n: self._whole(np.flatnonzero(self.size == n)) for n in range(least_words, SEED_WORDS)
                      if (self.size == n).any()}
        grams, starts = _ngrams(self.first, self.hashes, SEED_WORDS)
        item = np.searchsorted(self.first, starts, side="right") - 1
        kept = self.size[item] >= least_words
        grams, starts, item = grams[kept], starts[kept], item[kept]
        order = np.argsort(grams, kind="stable")
        self.starts, self.item = starts[order], item[order]
        self.seeds, self.begin, times = np.unique(grams[order], return_index=True, return_counts=True)
        self.end = self.begin + times
        self.owners = np.repeat(np.arange(len(times)), times) * len(self.size) + self.item
        self.longest = (np.maximum.reduceat(self.size[self.item], self.begin) if len(times)
                        else np.zeros(0, np.int64))
        self.rare, self.rare_item = self._rare_words(least, long_passage)

    def _whole(self, items: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Items of one length, as sorted hashes of all their words."""
        whole = run_hashes(self.hashes, self.first[items], self.first[items + 1])
        order = np.argsort(whole, kind="stable")
        return whole[order], items[order]

    def _rare_words(self, least: float, long_passage: float) -> tuple[np.ndarray, np.ndarray]:
        """Words with their items, sorted: for each item those that the fewest items have, one
        more than a passage may lack."""
        item = np.repeat(np.arange(len(self.size)), self.size)
        _, word = np.unique(self.hashes, return_inverse=True)
        held = np.unique(word * len(self.size) + item) // max(1, len(self.size))
        order = np.lexsort((np.bincount(held, minlength=1)[word], item)) if len(word) else word
        needed = np.ceil(np.minimum(least * self.size, long_passage) - 1e-6).astype(np.int64)
        rank = np.arange(len(item)) - self.first[item]
        order = order[rank <= (self.size - needed)[item]]
        order = order[np.argsort(self.hashes[order], kind="stable")]
        return self.hashes[order], item[order]

    def _passages(self, first: np.ndarray, hashes: np.ndarray, places: np.ndarray,
                  seeds: np.ndarray) -> np.ndarray:
        """(text, item, band) of the passages around seeds, each once.  Seeds on nearly the
        same diagonal share one band."""
        found = [np.zeros((0, 3), np.int64)]
        for place, own in self._owned(first, hashes, places, seeds):
            item = self.item[own]
            row = np.searchsorted(first, place, side="right") - 1
            diagonal = place - (self.starts[own] - self.first[item])
            band = (diagonal - first[row] + self.size[item]) // np.maximum(8, self.size[item] // 4)
            found.append(np.unique(np.stack([row, item, band], axis=1), axis=0))
        return np.unique(np.concatenate(found), axis=0)

    def _owned(self, first: np.ndarray, hashes: np.ndarray, places: np.ndarray,
               seeds: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Places of seeds with each item place that can match there."""
        shared = self.end[seeds] - self.begin[seeds] > SHARED_SEED
        for hit, own in _ranges(self.begin[seeds[~shared]], self.end[seeds[~shared]]):
            yield places[~shared][hit], own
        places, seeds = places[shared], seeds[shared]
        row = np.searchsorted(first, places, side="right") - 1
        reach = self.longest[seeds] + 2 * np.maximum(8, self.longest[seeds] // 4)
        for near, at in _ranges(np.maximum(places - reach, first[row]),
                                np.minimum(places + reach, first[row + 1])):
            for word, rare in _ranges(*_equal(self.rare, hashes[at])):
                hit, item = np.divmod(np.unique(near[word] * len(self.size) + self.rare_item[rare]), len(self.size))
                for pair, own in _ranges(*_equal(self.owners, seeds[hit] * len(self.size) + item)):
                    yield places[hit[pair]], own

    def matches(self, texts: list[bytes | None], finder: _Seeds, least: float,
                long_passage: float = LONG_PASSAGE) -> list[tuple[int, int, float]]:
        """(text, item, score) of every text and item that align well enough."""
        words = Words.of([_clean(t) for t in texts])
        hashes = words.hashes()
        found: dict[tuple[int, int], float] = {}
        for n, (whole, items) in self.short.items():
            grams, starts = _ngrams(words.first, hashes, n)
            for place, own in _ranges(*_equal(whole, grams)):
                row = np.searchsorted(words.first, starts[place], side="right") - 1
                found.update(dict.fromkeys(zip(row.tolist(), items[own].tolist()), 1.0))
        grams, starts = _ngrams(words.first, hashes, SEED_WORDS)
        at, seed = finder.find(grams)
        key = self._passages(words.first, hashes, starts[at], seed)
        size = self.size[key[:, 1]]
        order = np.argsort(size, kind="stable")
        # Few pairs at a time, and fewer of long items, so that their tables stay small.
        batch = np.arange(len(order)) // 512 + np.cumsum(size[order]) // ALIGNED_WORDS
        for part in np.split(order, np.flatnonzero(np.diff(batch)) + 1):
            if not len(part):
                continue
            (row, item, band), n = key[part].T, size[part]
            gap = np.maximum(8, n // 4)
            begin = words.first[row] - n + (band - 1) * gap
            reach = n + 3 * gap
            left = self._rows(self.hashes, self.first[item], self.first[item + 1], 0)
            right = self._rows(hashes, np.maximum(begin, words.first[row]),
                               np.minimum(begin + reach, words.first[row + 1]), 1)
            scores = local_alignment(left, right)
            good = (scores / n >= least) | (scores >= long_passage)
            for r, i, score in zip(row[good].tolist(), item[good].tolist(), (scores / n)[good].tolist()):
                found[r, i] = max(score, found.get((r, i), 0.0))
        return [(r, i, score) for (r, i), score in found.items()]

    @staticmethod
    def _rows(values: np.ndarray, starts: np.ndarray, ends: np.ndarray, pad: int) -> np.ndarray:
        at = starts[:, None] + np.arange(max(1, int((ends - starts).max())))
        inside = at < ends[:, None]
        return np.where(inside, values[np.minimum(at, len(values) - 1)], np.uint64(pad))


def _blocks(benchmark: DataFrame, id_col: str, text_col: str) -> Iterator[list]:
    """The items in blocks of about ``BLOCK_CHARS`` characters, one at a time on the driver."""
    rows, size = [], 0
    for row in benchmark.select(id_col, text_col).where(F.col(text_col).isNotNull()).toLocalIterator():
        rows.append(row)
        size += len(row[1])
        if size >= BLOCK_CHARS:
            yield rows
            rows, size = [], 0
    if rows:
        yield rows


def find_leaks(docs: DataFrame, benchmark: DataFrame, least_score: float = LEAST_SCORE,
               id_col: str = "doc_id", text_col: str = "text", item_col: str = "item_id",
               item_text_col: str = "text", long_passage: float = LONG_PASSAGE,
               least_words: int = 1) -> DataFrame:
    """(document id, item id, score) of every document that holds a benchmark item or a long
    passage of one.

    ``score`` is the alignment score over the item's number of words, 1 for a word-by-word
    copy.  It is at least ``least_score``, or the passage alone scores ``long_passage`` words.
    Items of fewer than ``SEED_WORDS`` words are found word by word; as a document can hold them
    by chance, callers can leave out items of fewer than ``least_words`` words.  Null texts and
    items without words hold nothing.  Repeated documents and items are each listed.
    """
    spark = docs.sparkSession
    schema = StructType([docs.schema[id_col], StructField("item", LongType()),
                         StructField("score", DoubleType())])
    texts = docs.select(id_col, text_col)
    leaks = spark.createDataFrame([], StructType([
        docs.schema[id_col], StructField(item_col, benchmark.schema[item_col].dataType),
        StructField("score", DoubleType())]))
    for rows in _blocks(benchmark, item_col, item_text_col):
        block = _Block([row[1].encode() for row in rows], least_score, long_passage, least_words)
        sent = spark.sparkContext.broadcast(vars(block))

        def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            own = _Block([])
            vars(own).update(sent.value)
            finder = _Seeds(own.seeds)
            for batch in batches:
                for begin, part in text_chunks(batch.column(1)):
                    if found := own.matches(part, finder, least_score, long_passage):
                        row, item, score = zip(*found)
                        yield pa.RecordBatch.from_arrays(
                            [batch.column(0).take(pa.array(np.array(row) + begin)), pa.array(item, pa.int64()),
                             pa.array(score, pa.float64())], [id_col, "item", "score"])

        items = spark.createDataFrame(list(enumerate(row[0] for row in rows)), StructType([
            StructField("item", LongType()), StructField(item_col, benchmark.schema[item_col].dataType)]))
        # Stored, so that the executors need to hold one block only.
        leaks = leaks.union(written(texts.mapInArrow(search, schema).join(items, "item")
                                    .select(id_col, item_col, "score"), "leaks"))
        sent.destroy()
    return leaks
