"""Near-duplicate documents by SimHash fingerprints and multi-index hashing.

Two fingerprints that differ in at most ``max_bits`` bits differ in at most
``max_bits // n`` bits in one of their n segments.  So each fingerprint looks up, per
segment, all values within that small Hamming ball in a table of the other
fingerprints' segments, and full distances are verified on the matches.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from marketlens.llm.columns import free_names
from marketlens.llm.components import components
from marketlens.llm.text import Words, text_chunks
from marketlens.sources.stored import written

SEED = 42
SEGMENTS = 3
# From this many fingerprints on, two longer segments cost less: they take more lookups,
# but chance matches, which grow with the table, become rare again.  The pairs are the same.
TWO_SEGMENTS_FROM = 1 << 25


def text_fingerprints(texts: list[bytes | None], shingle: int = 4) -> np.ndarray:
    """64-bit SimHash of each text: a bit is set if it is set in over half the XXH64
    hashes of the text's word shingles.  A to Z count as a to z; a text of fewer words
    is one shingle; a text without words has fingerprint zero."""
    found = Words.of([t.lower() if t else t for t in texts])
    counts = np.diff(found.first)
    words = found.data.split()
    data = b" ".join(words)
    ends = np.cumsum(found.ends - found.starts + 1) - 1
    starts = ends - (found.ends - found.starts)
    shingles = np.where(counts > 0, np.maximum(counts - shingle + 1, 1), 0)
    row_ends = np.cumsum(shingles)
    row = np.repeat(np.arange(len(texts)), shingles)
    first = np.arange(len(row)) - (row_ends - shingles)[row] + found.first[row]
    last = np.minimum(first + shingle, found.first[row + 1]) - 1
    digest = xxhash.xxh64_intdigest
    hashes = np.fromiter((digest(data[a:b], SEED) for a, b in
                          zip(starts[first].tolist(), ends[last].tolist())),
                         np.uint64, len(row))
    out = np.zeros(len(texts), np.uint64)
    full = np.flatnonzero(shingles)
    if len(full):
        bits = np.unpackbits(hashes.astype("<u8").view(np.uint8).reshape(-1, 8), axis=1,
                             bitorder="little")
        ones = np.add.reduceat(bits, (row_ends - shingles)[full], axis=0, dtype=np.int64)
        out[full] = np.packbits(2 * ones > shingles[full, None], axis=1,
                                bitorder="little").view("<u8").ravel()
    return out


def fingerprints(docs: DataFrame, shingle: int = 4, id_col: str = "doc_id",
                 text_col: str = "text") -> DataFrame:
    """(id, fingerprint) per document; a null text counts as empty."""
    schema = StructType([docs.schema[id_col], StructField("fingerprint", LongType())])

    def of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = [text_fingerprints(texts, shingle).view(np.int64)
                      for _, texts in text_chunks(batch.column(1))]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(np.concatenate(values or [np.zeros(0, np.int64)]))],
                [id_col, "fingerprint"])

    return docs.select(id_col, text_col).mapInArrow(of, schema)


def close_pairs(prints: DataFrame, max_bits: int = 4, segments: int = SEGMENTS) -> DataFrame:
    """Pairs u < v of distinct ``fingerprint`` values at ``max_bits`` bits or fewer."""
    edges = [64 * i // segments for i in range(segments + 1)]
    exact, ball = [], []
    for i, (low, high) in enumerate(zip(edges, edges[1:])):
        part = F.shiftrightunsigned("fingerprint", low).bitwiseAND(F.lit((1 << (high - low)) - 1))
        value = F.shiftleft(part, 4).bitwiseOR(F.lit(i)) if high - low < 60 else part
        shift = 4 if high - low < 60 else 0
        exact.append(value)
        ball += [value.bitwiseXOR(F.lit(sum(1 << (b + shift) for b in flips)).cast("long"))
                 for r in range(max_bits // segments + 1)
                 for flips in combinations(range(high - low), r)]
    table = prints.select(F.col("fingerprint").alias("v"), F.explode(F.array(*exact)).alias("key"))
    probe = prints.select(F.col("fingerprint").alias("u"), F.explode(F.array(*ball)).alias("key"))
    near = F.bit_count(F.col("u").bitwiseXOR(F.col("v"))) <= max_bits
    return probe.join(table, (probe["key"] == table["key"]) & (F.col("u") < F.col("v")) & near
                      ).select("u", "v")


def _grouped(rows: DataFrame, id_col: str, max_bits: int) -> DataFrame:
    """``rows`` with ``root``, the smallest fingerprint reachable from each one's own, and
    ``component_id``, the smallest id that has one of those fingerprints."""
    distinct = written(rows.groupBy("fingerprint").agg(F.min(id_col).alias("least")), "distinct")
    segments = SEGMENTS if distinct.count() < TWO_SEGMENTS_FROM else 2
    links = components(close_pairs(distinct.select("fingerprint"), max_bits, segments))
    rooted = distinct.join(links, distinct["fingerprint"] == links["node"], "left").select(
        "fingerprint", "least", F.coalesce("root", "fingerprint").alias("root"))
    # As a table of its own, so that the join can split a very large component.
    least = written(rooted.groupBy("root").agg(F.min("least").alias("component_id")), "components")
    return rows.join(rooted.join(least, "root").drop("least"), "fingerprint")


def near_duplicates(docs: DataFrame, shingle: int = 4, max_bits: int = 4, id_col: str = "doc_id",
                    text_col: str = "text") -> DataFrame:
    """(id, fingerprint, component_id) per document.

    Documents are linked if their fingerprints differ in ``max_bits`` bits or fewer, and
    ``component_id`` is the smallest id reachable over links.  Equal fingerprints are
    reduced to one before any comparison, so a group of copies costs one lookup.  Null ids
    are ignored for the smallest id; a component without other ids has a null one.
    """
    rows = written(fingerprints(docs, shingle, id_col, text_col), "fingerprints")
    return _grouped(rows, id_col, max_bits).select(id_col, "fingerprint", "component_id")


def keep_one_of_each(docs: DataFrame, shingle: int = 4, max_bits: int = 4, id_col: str = "doc_id",
                     text_col: str = "text") -> DataFrame:
    """One document of each group of near duplicates: the one with the smallest id.

    A row without an id stays only if its whole group has none.  Of rows that share the
    smallest id, one stays.
    """
    text_hash, chosen_id, chosen_hash = free_names(docs, "text_hash", "id", "hash")
    keyed = docs.withColumn(text_hash, F.xxhash64(F.coalesce(docs[text_col], F.lit(""))))
    # The fingerprint follows from the text, so id and text hash name a row.
    ids = keyed.select(F.struct(F.col(id_col).isNull().alias("missing"), F.col(id_col).alias("id"),
                                F.col(text_hash).alias("hash")).alias("key"), F.col(text_col).alias("text"))
    rows = written(fingerprints(ids, shingle, "key", "text"), "fingerprints")
    chosen = _grouped(rows, "key", max_bits).select(
        F.col("component_id.id").alias(chosen_id), F.col("component_id.hash").alias(chosen_hash)).distinct()
    same = F.col(id_col).eqNullSafe(F.col(chosen_id)) & (F.col(text_hash) == F.col(chosen_hash))
    return keyed.join(chosen, same, "left_semi").dropDuplicates([id_col, text_hash]).drop(text_hash)
