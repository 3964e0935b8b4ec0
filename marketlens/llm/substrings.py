"""Removal of word sequences that occur more than once in a corpus.

The whole corpus is its own reference, so comparing every document with an automaton of
every shard would take quadratic time.  Instead, shards are made of text that can match:

1. Every window of ``window`` words has an anchor, its 8-word sequence of least hash.
   Equal windows have equal anchors.  Neighbouring windows with one anchor form a
   segment of at most ``2 * window - 8`` words.
2. Segments whose anchor occurs once in the corpus are unique and drop out.
3. The distinct segments of one anchor are a reference shard.  Its suffix automaton
   counts how often each sequence occurs, and the segments stream through it for
   matching statistics: a window is repeated if its state occurs twice or more.
4. Documents get back their repeated windows, and the words below them are removed.

An anchor with very many distinct segments, such as a phrase common to a large part of the
corpus, has no automaton: the windows of its segments are counted by hash, which spreads
over all tasks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from marketlens.llm.text import Words, run_hashes, sequence_hashes, text_chunks
from marketlens.sources.stored import written

WINDOW = 35
ANCHOR_WORDS = 8
SHARD_SEGMENTS = 2000


class SuffixAutomaton:
    """All subsequences of some word sequences, with their numbers of occurrences."""

    def __init__(self):
        self.next: list[dict] = [{}]
        self.link = [-1]
        self.length = [0]
        self.count = [0]

    def _state(self, length: int, link: int, arcs: dict) -> int:
        self.next.append(arcs)
        self.link.append(link)
        self.length.append(length)
        self.count.append(0)
        return len(self.link) - 1

    def _split(self, state: int, word: object, target: int) -> int:
        """The state for ``state`` plus ``word`` alone, cut off from a longer ``target``."""
        if self.length[target] == self.length[state] + 1:
            return target
        clone = self._state(self.length[state] + 1, self.link[target], dict(self.next[target]))
        self.link[target] = clone
        while state >= 0 and self.next[state].get(word) == target:
            self.next[state][word] = clone
            state = self.link[state]
        return clone

    def add(self, words: list, times: int = 1) -> None:
        """Adds a sequence that occurs ``times`` times."""
        last = 0
        for word in words:
            known = self.next[last].get(word)
            if known is not None:
                last = self._split(last, word, known)
            else:
                new, state = self._state(self.length[last] + 1, 0, {}), last
                while state >= 0 and word not in self.next[state]:
                    self.next[state][word] = new
                    state = self.link[state]
                if state >= 0:
                    self.link[new] = self._split(state, word, self.next[state][word])
                last = new
            self.count[last] += times

    def finish(self) -> None:
        """Hands each state's occurrences on to its suffixes; call it once, after all adds."""
        for state in sorted(range(1, len(self.link)), key=self.length.__getitem__, reverse=True):
            self.count[self.link[state]] += self.count[state]

    def repeated(self, words: list, size: int) -> int:
        """Bit i is set if words[i:i + size] occurs twice or more."""
        state, mask = 0, 0
        for i, word in enumerate(words):
            state = self.next[state][word]
            while self.length[self.link[state]] >= size:
                state = self.link[state]
            if i + 1 >= size and self.count[state] > 1:
                mask |= 1 << (i + 1 - size)
        return mask


def _segments(texts: list[bytes | None], window: int) -> tuple[Words, np.ndarray, np.ndarray, np.ndarray,
                                                           np.ndarray, np.ndarray]:
    """The words of some texts and their segments: row, first window, number of windows,
    anchor hash and segment hash."""
    words = Words.of(texts)
    hashes = words.hashes()
    row_end = np.repeat(words.first[1:], np.diff(words.first))
    starts = np.flatnonzero(np.arange(len(hashes)) + window <= row_end)
    if not len(starts):
        none = np.zeros(0, np.int64)
        return words, none, none, none, none, none
    anchors = sequence_hashes(hashes, ANCHOR_WORDS)
    least = np.lib.stride_tricks.sliding_window_view(anchors, window - ANCHOR_WORDS + 1).argmin(axis=1)
    place = starts + least[starts]
    new = np.ones(len(starts), bool)
    new[1:] = (np.diff(place) != 0) | (np.diff(starts) != 1)
    at = np.flatnonzero(new)
    first, n = starts[at], np.diff(np.append(at, len(starts)))
    row = np.searchsorted(words.first, first, side="right") - 1
    return (words, row, first, n, anchors[place[at]].view(np.int64),
            run_hashes(hashes, first, first + n + window - 1).view(np.int64))


def _anchored(texts: DataFrame, window: int) -> DataFrame:
    """(a, b, times, anchor, segment, windows) for each distinct text (a, b) and segment."""
    item = pa.struct([("anchor", pa.int64()), ("segment", pa.int64()), ("times", pa.int32()),
                      ("windows", pa.int32())])

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for begin, part in text_chunks(batch.column(2)):
                _, row, _, n, anchor, segment = _segments(part, window)
                key, first, times = np.unique(np.stack([row, segment], axis=1), axis=0,
                                              return_index=True, return_counts=True)
                items = pa.StructArray.from_arrays(
                    [pa.array(anchor[first]), pa.array(segment[first]), pa.array(times, pa.int32()),
                     pa.array(n[first], pa.int32())], fields=list(item))
                edges = np.searchsorted(key[:, 0], np.arange(len(part) + 1))
                rows = batch.slice(begin, len(part))
                yield pa.RecordBatch.from_arrays(
                    [rows.column(0), rows.column(1), pa.ListArray.from_arrays(pa.array(edges, pa.int32()), items)],
                    ["a", "b", "items"])

    rows = texts.mapInArrow(cut, "a long, b long, items array<struct<anchor:long,segment:long,times:int,windows:int>>")
    return written(rows.where(F.size("items") > 0), "segments")


def _cut_segments(texts: DataFrame, wanted: DataFrame, window: int) -> DataFrame:
    """The words of each wanted segment, or the hashes of its windows if its anchor is common,
    from the text that stands for it."""
    lists = wanted.groupBy("a", "b").agg(F.collect_list(
        F.struct("segment", "times", "common")).alias("wanted"))
    schema = pa.schema([("anchor", pa.int64()), ("segment", pa.int64()), ("times", pa.int64()),
                        ("words", pa.binary()), ("hashes", pa.list_(pa.int64()))])

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for begin, part in text_chunks(batch.column(0)):
                words, row, first, n, anchor, segment = _segments(part, window)
                windows = sequence_hashes(words.hashes(), window).view(np.int64)
                edges = np.searchsorted(row, np.arange(len(part) + 1))
                rows = []
                for i in range(len(part)):
                    places = {s: j for j, s in enumerate(segment[edges[i]:edges[i + 1]].tolist(), edges[i])}
                    for want in batch.column(1)[begin + i].as_py():
                        j = places[want["segment"]]
                        a, b = first[j], first[j] + n[j]
                        common = want["common"]
                        rows.append((anchor[j], want["segment"], want["times"],
                                     None if common else
                                     words.data[words.starts[a]:words.ends[b + window - 2]],
                                     windows[a:b] if common else None))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(list(x), f.type) for x, f in zip(zip(*rows) if rows else [()] * 5, schema)],
                    schema=schema)

    return written(texts.dropDuplicates(["a", "b"]).join(lists, ["a", "b"]).select("text", "wanted").mapInArrow(
        cut, "anchor long, segment long, times long, words binary, hashes array<long>"), "shards")


def _match(segments: DataFrame, window: int) -> DataFrame:
    """(segment, mask) of the segments with repeated windows, by one automaton per anchor."""
    def search(group: list[tuple[int, int, bytes]]) -> list[tuple[int, int]]:
        split = [(segment, times, words.split()) for segment, times, words in group]
        if len(split) == 1:  # a single sequence: all its windows occur as often as it does
            segment, times, words = split[0]
            return [(segment, (1 << (len(words) - window + 1)) - 1)] if times > 1 else []
        automaton = SuffixAutomaton()
        for _, times, words in split:
            automaton.add(words, times)
        automaton.finish()
        found = [(segment, automaton.repeated(words, window)) for segment, _, words in split]
        return [(segment, mask) for segment, mask in found if mask]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def table(found: list[tuple[int, int]]) -> pa.RecordBatch:
            columns = zip(*found) if found else ((), ())
            return pa.RecordBatch.from_arrays([pa.array(list(c), pa.int64()) for c in columns],
                                              ["segment", "mask"])

        group, own = [], None
        for batch in batches:
            found = []
            for anchor, *row in zip(*(c.to_pylist() for c in batch.columns)):
                if anchor != own and group:
                    found += search(group)
                    group = []
                own = anchor
                group.append(row)
            yield table(found)
        if group:
            yield table(search(group))

    return (segments.where("words is not null").select("anchor", "segment", "times", "words")
            .repartition("anchor").sortWithinPartitions("anchor")
            .mapInArrow(run, "segment long, mask long"))


def _count_windows(segments: DataFrame) -> DataFrame:
    """(segment, mask) of the segments of common anchors, by counts of window hashes."""
    rows = segments.where("hashes is not null").select(
        "segment", "times", F.posexplode("hashes").alias("i", "hash"))
    # As a table of its own, so that the join can split a window that fills many rows.
    repeated = written(rows.groupBy("hash").agg(F.sum("times").alias("n")).where("n > 1")
                       .select("hash"), "repeated")
    bit = F.expr("shiftleft(1L, i)")
    return rows.join(repeated, "hash").groupBy("segment").agg(F.bit_or(bit).alias("mask"))


def remove_repeats(docs: DataFrame, window: int = WINDOW, id_col: str = "doc_id",
                   text_col: str = "text", shard_segments: int = SHARD_SEGMENTS) -> DataFrame:
    """(id, text, n_words, n_removed) per document: ``text`` has the words outside repeated
    windows, joined by single spaces.

    A window is repeated if its words also start anywhere else, in the same document or in
    another; all copies go, and windows are judged on the input.  Rows that repeat a text
    are copies of each other.  A null text has no words.  ``window`` is from 9 to 70.
    """
    if not ANCHOR_WORDS < window <= ANCHOR_WORDS + 62:  # one bit per window
        raise ValueError("window must be from 9 to 70 words")
    text = F.coalesce(docs[text_col], F.lit(""))
    texts = docs.select(docs[id_col].alias("id"), F.xxhash64(text).alias("a"),
                        F.xxhash64(F.lit("b"), text).alias("b"), text.alias("text"))
    items = _anchored(texts.select("a", "b", "text"), window).select("a", "b", F.inline("items"))
    distinct = (items.groupBy("anchor", "segment")
                .agg(F.sum("times").alias("times"), F.first("a").alias("a"), F.first("b").alias("b")))
    distinct = written(distinct, "distinct")
    anchors = (distinct.groupBy("anchor").agg(F.sum("times").alias("n"), F.count("*").alias("kinds"))
               .where("n > 1").select("anchor", (F.col("kinds") > shard_segments).alias("common")))
    anchors = written(anchors, "anchors")
    shards = _cut_segments(texts.select("a", "b", "text"), distinct.join(anchors, "anchor"), window)
    masks = written(_match(shards, window).union(_count_windows(shards)), "masks")
    # As a table of its own, so that the join can split a text that fills many rows.
    known = written(items.select("a", "b", "segment").join(masks, "segment").groupBy("a", "b")
                    .agg(F.collect_set(F.struct("segment", "mask")).alias("masks")), "known")
    schema = StructType([StructField(id_col, docs.schema[id_col].dataType), StructField("text", StringType()),
                         StructField("n_words", LongType()), StructField("n_removed", LongType())])

    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for begin, part in text_chunks(batch.column(1)):
                words, row, first, n, _, segment = _segments(part, window)
                change = np.zeros(len(words.starts) + window + 1, np.int64)
                edges = np.searchsorted(row, np.arange(len(part) + 1))
                for i in range(len(part)):
                    found = batch.column(2)[begin + i].as_py()
                    if not found:
                        continue
                    mask = {f["segment"]: f["mask"] for f in found}
                    own = slice(edges[i], edges[i + 1])
                    bits = np.array([mask.get(s, 0) for s in segment[own].tolist()], np.int64)
                    starts = np.repeat(first[own], n[own])
                    offset = np.arange(len(starts)) - np.repeat(np.cumsum(n[own]) - n[own], n[own])
                    hit = (np.repeat(bits, n[own]) >> offset) & 1 == 1
                    np.add.at(change, (starts + offset)[hit], 1)
                    np.add.at(change, (starts + offset)[hit] + window, -1)
                kept = np.cumsum(change)[:len(words.starts)] == 0
                every = words.data.split()
                out, removed = [], []
                for a, b in zip(words.first, words.first[1:]):
                    own = kept[a:b]
                    left = every[a:b] if own.all() else [every[a + j] for j in np.flatnonzero(own)]
                    out.append(b" ".join(left).decode())
                    removed.append(b - a - len(left))
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(begin, len(part)), pa.array(out, pa.string()),
                     pa.array(np.diff(words.first)), pa.array(removed, pa.int64())],
                    [id_col, "text", "n_words", "n_removed"])

    return (texts.join(known, ["a", "b"], "left").select("id", "text", "masks")
            .mapInArrow(remove, schema))
