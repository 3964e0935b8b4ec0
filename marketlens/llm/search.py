"""Ranked lexical search over a sharded index, by the Block-Max MaxScore method.

A shard indexes some of the documents.  Each of its posting lists is cut into blocks of
compressed (document, occurrences) pairs with their largest number of occurrences.
Documents are numbered by length, so those of one block are about equally long and the
block's largest possible score is close to its true one.

A search takes a query's lists in the order of their largest possible scores.  As long as
the lists left could lift an unseen document into the best ``k``, they are essential and
read in full.  The others are only looked up for documents already found: the bound of
the block that would hold a document often rules it out before anything is decompressed.
Every shard returns its best ``k`` documents of each query, and these are merged.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import (ArrayType, BinaryType, IntegerType, LongType, StringType, StructField,
                               StructType)

from marketlens.llm.text import Words, text_chunks
from marketlens.sources.stored import written

BLOCK = 128             # postings
SHARD_TERMS = 1 << 21   # term occurrences that fill a shard
SHARD_DOCS = 1 << 16
QUERY_CHARS = 4_000_000  # of the queries searched for at once

# A to Z become lower case; ASCII characters other than letters and digits become spaces.
_FOLDED = bytes(c + 32 if 65 <= c <= 90 else c if c > 127 or chr(c).isalnum() else 32
                for c in range(256))


def query_terms(text: str | None) -> Counter:
    """The terms of a text with their numbers of occurrences."""
    return Counter(t.decode() for t in (text or "").encode().translate(_FOLDED).split())


def _packed(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Seven bits to a byte, the top bit set if more follow; and the end of each value."""
    size = 1 + sum((values >= 1 << bits).astype(np.int64) for bits in (7, 14, 21, 28))
    ends = np.cumsum(size)
    data = np.zeros(ends[-1] if len(ends) else 0, np.uint8)
    for i in range(5):
        more = size > i
        data[(ends - size)[more] + i] = (values[more] >> 7 * i & 127) | np.where(size[more] > i + 1, 128, 0)
    return data, ends


def _unpacked(data: np.ndarray) -> np.ndarray:
    last = data < 128
    starts = np.flatnonzero(np.append(True, last[:-1]))
    place = np.arange(len(data)) - np.repeat(starts, np.diff(np.append(starts, len(data))))
    return np.add.reduceat((data & 127).astype(np.int64) << 7 * place, starts)


class _ShardBuilder:
    """Collects the terms of documents and turns them into the rows of one shard."""

    def __init__(self):
        self.ids, self.lengths, self.parts = [], [], []
        self.n_docs = self.n_terms = 0

    def add(self, ids: pa.Array, texts: list[bytes | None]) -> None:
        words = Words.of([t.translate(_FOLDED) if t else t for t in texts])
        length = np.diff(words.first)
        full = length > 0
        if not full.any():
            return
        keys, at, same = np.unique(words.hashes(), return_index=True, return_inverse=True)
        terms = pa.array([words.data[a:b] for a, b in zip(words.starts[at].tolist(), words.ends[at].tolist())],
                         pa.binary())
        doc = np.repeat(np.cumsum(full) - 1, length)
        pair, times = np.unique(same * full.sum() + doc, return_counts=True)
        self.parts.append((keys, terms, *(x.astype(np.int32) for x in (
            pair // full.sum(), pair % full.sum() + self.n_docs, times))))
        self.ids.append(ids.filter(pa.array(full)))
        self.lengths.append(length[full])
        self.n_docs += int(full.sum())
        self.n_terms += int(length.sum())

    def rows(self, shard: int, schema: pa.Schema) -> Iterator[pa.RecordBatch]:
        """First the row of the documents, which has no term, then one per term."""
        lengths = np.concatenate(self.lengths)
        order = np.argsort(lengths, kind="stable")
        number = np.empty_like(order)
        number[order] = np.arange(len(order))
        edges = pa.array([0, self.n_docs], pa.int32())
        yield pa.RecordBatch.from_arrays([
            pa.array([shard]), pa.nulls(1, pa.string()), pa.array([self.n_docs]), pa.array([self.n_terms]),
            pa.nulls(1, schema.field("blocks").type), pa.nulls(1, pa.binary()),
            pa.ListArray.from_arrays(edges, pa.concat_arrays(self.ids).take(pa.array(order))),
            pa.ListArray.from_arrays(edges, pa.array(lengths[order], pa.int32()))], schema.names)

        keys, terms, which, docs, times = zip(*self.parts)
        shift = np.cumsum([0] + [len(k) for k in keys[:-1]])
        _, at, same = np.unique(np.concatenate(keys), return_index=True, return_inverse=True)
        terms = pa.concat_arrays(terms).take(pa.array(at)).cast(pa.string())
        term = same[np.concatenate([w + s for w, s in zip(which, shift)])]
        doc, times = number[np.concatenate(docs)], np.concatenate(times)
        self.parts = []
        order = np.argsort(term * self.n_docs + doc)
        term, doc, times = term[order], doc[order], times[order]

        heads = np.flatnonzero(np.diff(term, prepend=-1))
        sizes = np.diff(np.append(heads, len(term)))
        starts = np.flatnonzero((np.arange(len(term)) - np.repeat(heads, sizes)) % BLOCK == 0)
        ends = np.append(starts[1:], len(term))
        gaps = np.diff(doc, prepend=0)
        gaps[starts] = 0
        data, byte_ends = _packed(np.stack([gaps, times], axis=1).ravel())
        byte_edges = np.append(0, byte_ends[1::2])  # before and after each posting
        own = np.searchsorted(heads, starts, side="right") - 1
        as_int = lambda values: pa.array(values, pa.int32())
        blocks = pa.StructArray.from_arrays(
            [as_int(doc[starts]), as_int(doc[ends - 1]), as_int(np.maximum.reduceat(times, starts)),
             as_int(byte_edges[ends] - byte_edges[heads[own]])], fields=list(schema.field("blocks").type.value_type))
        n = len(heads)
        yield pa.RecordBatch.from_arrays([
            pa.array(np.full(n, shard)), terms, pa.array(sizes),
            pa.array(np.add.reduceat(times, heads, dtype=np.int64)),
            pa.ListArray.from_arrays(as_int(np.append(np.searchsorted(starts, heads), len(starts))), blocks),
            pa.Array.from_buffers(pa.binary(), n, [None, pa.py_buffer(
                byte_edges[np.append(heads, len(term))].astype(np.int32)), pa.py_buffer(data)]),
            pa.nulls(n, schema.field("ids").type), pa.nulls(n, schema.field("lengths").type)], schema.names)


def build_index(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                shard_terms: int = SHARD_TERMS) -> DataFrame:
    """The index of ``docs``, stored in the shared folder; later searches can reread it.

    One row per shard and term, with the number of documents that have it and of its
    occurrences.  The row without a term lists the shard's documents.  Texts without a term,
    null ones included, are left out; rows that repeat an id are documents of their own.
    """
    block = StructType([StructField(n, IntegerType()) for n in ("first", "last", "most", "end")])
    id_type = docs.schema[id_col].dataType
    schema = StructType([
        StructField("shard", LongType()), StructField("term", StringType()),
        StructField("n_docs", LongType()), StructField("n_terms", LongType()),
        StructField("blocks", ArrayType(block)), StructField("data", BinaryType()),
        StructField("ids", ArrayType(id_type)), StructField("lengths", ArrayType(IntegerType()))])

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number, own = TaskContext.get().partitionId() << 32, _ShardBuilder()
        fields = pa.struct([(n, pa.int32()) for n in ("first", "last", "most", "end")])
        for batch in batches:
            kinds = pa.schema([
                ("shard", pa.int64()), ("term", pa.string()), ("n_docs", pa.int64()), ("n_terms", pa.int64()),
                ("blocks", pa.list_(fields)), ("data", pa.binary()),
                ("ids", pa.list_(batch.column(0).type)), ("lengths", pa.list_(pa.int32()))])
            for begin, texts in text_chunks(batch.column(1)):
                own.add(batch.column(0).slice(begin, len(texts)), texts)
                if own.n_terms >= shard_terms or own.n_docs >= SHARD_DOCS:
                    yield from own.rows(number, kinds)
                    number, own = number + 1, _ShardBuilder()
        if own.n_docs:
            yield from own.rows(number, kinds)

    return written(docs.select(id_col, text_col).mapInArrow(build, schema), "lexical-index")


class _Postings:
    """One term's list in a shard, with ``weight`` and the largest score of each block."""

    def __init__(self, weight: int, blocks: pa.ListScalar, data: pa.BinaryScalar, length_part: np.ndarray):
        self.first, self.last, most, self.ends = (f.to_numpy().astype(np.int64) for f in blocks.values.flatten())
        self.weight, self.length_part = weight, length_part
        self.data = np.frombuffer(data.as_buffer(), np.uint8)
        # Later documents of a block are longer, so they score less for as many occurrences.
        self.top = self._impact(self.first, most)
        self.bound = int(self.top.max())
        self.whole = None

    def _impact(self, docs: np.ndarray, times: np.ndarray) -> np.ndarray:
        return 1_000_000_000 * times // (1000 * times + 12 * self.length_part[docs])

    def read(self, blocks: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
        """Documents and impacts of some blocks, or of all, which are then remembered."""
        if self.whole:
            return self.whole
        begins = np.append(0, self.ends[:-1])
        wanted = np.arange(len(self.ends)) if blocks is None else blocks
        data = self.data if blocks is None else np.concatenate(
            [self.data[a:b] for a, b in zip(begins[blocks], self.ends[blocks])])
        gaps, times = _unpacked(data).reshape(-1, 2).T
        gaps = gaps.copy()
        # All blocks but a list's last are full, so each wanted one starts at a multiple.
        gaps[np.arange(len(wanted)) * BLOCK] = self.first[wanted] - np.append(0, self.last[wanted[:-1]])
        docs = np.cumsum(gaps)
        found = docs, self._impact(docs, times)
        if blocks is None:
            self.whole = found
        return found


def _best(query: list[tuple[_Postings, int]], n_docs: int, ties: np.ndarray, k: int
          ) -> tuple[np.ndarray, np.ndarray]:
    """The ``k`` best documents of a shard and their scores."""
    lists = sorted(((p, p.weight * times) for p, times in query if p.weight),
                   key=lambda x: -x[0].bound * x[1])
    rest = np.append(np.cumsum([p.bound * w for p, w in lists][::-1])[::-1], 0).astype(np.int64)
    score, least = np.zeros(n_docs, np.int64), 1

    def raised(docs: np.ndarray) -> int:
        # The k-th best score of any documents is one that the final k-th best reaches.
        return least if len(docs) < k else max(least, int(np.partition(score[docs], -k)[-k]))

    essential = 0
    while essential < len(lists) and rest[essential] >= least:
        postings, weight = lists[essential]
        docs, impact = postings.read()
        score[docs] += weight * impact
        least = raised(docs)
        essential += 1
    found = np.flatnonzero(score + rest[essential] >= least)
    for i in range(essential, len(lists)):
        postings, weight = lists[i]
        block = np.minimum(np.searchsorted(postings.last, found), len(postings.last) - 1)
        inside = (postings.first[block] <= found) & (found <= postings.last[block])
        hope = score[found] + np.where(inside, weight * postings.top[block], 0) + rest[i + 1]
        kept = hope >= least
        found, block = found[kept], block[kept & inside]
        if len(block):
            docs, impact = postings.read(np.unique(block))
            at = np.minimum(np.searchsorted(docs, found), len(docs) - 1)
            hit = docs[at] == found
            score[found[hit]] += weight * impact[at[hit]]
        least = raised(found)
    found = found[score[found] >= least]
    found = found[np.lexsort((ties[found], -score[found]))[:k]]
    return found, score[found]


def _query_blocks(queries: DataFrame, id_col: str, text_col: str) -> Iterator[list]:
    """(id, terms) of the queries, as many at once as have ``QUERY_CHARS`` characters."""
    rows, size = [], 0
    for key, text in queries.select(id_col, text_col).toLocalIterator():
        rows.append((key, query_terms(text)))
        size += len(text or "") + 1
        if size >= QUERY_CHARS:
            yield rows
            rows, size = [], 0
    if rows:
        yield rows


def search(index: DataFrame, queries: DataFrame, k: int = 20, query_id_col: str = "item_id",
           query_text_col: str = "text", id_col: str = "doc_id") -> DataFrame:
    """(query id, rank, document id, score) of each query's ``k`` best documents.

    The score is BM25 (k1 = 1.2, b = 0.75) in whole numbers; only scores above 0 count.
    Equal scores are ranked by id, null ids last.  A null query finds nothing, and a query
    row that is repeated is answered each time.
    """
    spark = index.sparkSession
    id_type = index.schema["ids"].dataType.elementType
    query_type = queries.schema[query_id_col].dataType
    schema = StructType([StructField("query", LongType()), StructField("doc", id_type),
                         StructField("score", LongType())])
    n_docs, n_terms = index.where("term is null").agg(F.sum("n_docs"), F.sum("n_terms")).first()
    result = spark.createDataFrame([], StructType([
        StructField(query_id_col, query_type), StructField("rank", IntegerType()),
        StructField(id_col, id_type), StructField("score", LongType())]))
    if not n_docs:
        return result
    for rows in _query_blocks(queries, query_id_col, query_text_col):
        terms = spark.createDataFrame([(t,) for t in {t for _, q in rows for t in q}], "term string")
        weight = F.floor(1000 * F.log(F.lit(2.0 * n_docs + 2) / (2 * F.sum("n_docs") + 1)))
        # No more terms than the queries have.
        weights = (index.join(F.broadcast(terms), "term").groupBy("term").agg(weight.alias("weight")))
        lists = (index.join(F.broadcast(weights), "term", "left")
                 .where("term is null or weight is not null")
                 .select("shard", "term", "weight", "blocks", "data", "ids", "lengths"))
        sent = spark.sparkContext.broadcast([q for _, q in rows])

        def find(shard: pa.Table) -> pa.Table:
            own = shard.filter(pc.is_null(shard["term"]))
            ids = own["ids"][0].values
            lengths = own["lengths"][0].values.to_numpy().astype(np.int64)
            length_part = 75 + 25 * lengths * n_docs // n_terms
            ties = np.empty(len(ids), np.int64)
            ties[pc.sort_indices(ids).to_numpy()] = np.arange(len(ids))
            listed = shard.filter(pc.is_valid(shard["term"]))
            postings = {t.as_py(): _Postings(w.as_py(), b, d, length_part) for t, w, b, d in zip(
                *(listed[c] for c in ("term", "weight", "blocks", "data")))}
            found = [_best([(postings[t], n) for t, n in query.items() if t in postings], len(ids), ties, k)
                     for query in sent.value]
            docs, scores = (np.concatenate(x) for x in zip(*found))
            number = np.repeat(np.arange(len(found)), [len(d) for d, _ in found])
            return pa.table([pa.array(number), ids.take(pa.array(docs)), pa.array(scores)],
                            ["query", "doc", "score"])

        best = Window.partitionBy("query").orderBy(F.desc("score"), F.asc_nulls_last("doc"))
        merged = written(lists.groupBy("shard").applyInArrow(find, schema)
                         .withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k), "found")
        sent.destroy()
        names = spark.createDataFrame([(i, key) for i, (key, _) in enumerate(rows)], StructType([
            StructField("query", LongType()), StructField("key", query_type)]))
        result = result.union(merged.join(F.broadcast(names), "query").select(
            "key", "rank", "doc", "score"))
    return result
