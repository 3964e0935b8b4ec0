"""Even shards by sampled splitters.

Rows are ordered by a 64-bit key whose upper bits come from the text and whose lower
bits from the id, so equal texts lie side by side and a text that fills many rows can
still be cut.  A size-weighted sample of keys gives quantile boundaries of many small
ranges; their true sizes are then measured, ranges that turn out too full are cut
again, and consecutive ranges are dealt to the shards.  Rows of one key that overfill a
range are numbered and cut by a hash of their number.  Keys and sizes alone decide; the rows
themselves are shuffled once, for their slots, with the columns that the caller keeps.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketlens.llm.columns import free_names
from marketlens.sources.stored import written

RANGES_PER_SHARD = 64
SAMPLES_PER_RANGE = 16
_SIDE = 32  # bounds searched at once
_OWN_COLUMNS = {"_key", "_range", "_part", "_pieces", "_first", "_place"}


def _range_of(key: Column, bounds: list[int]) -> Column:
    """Number of sorted ``bounds`` at or below ``key``, found in two short searches."""
    if not bounds:
        return F.lit(0)
    blocks = [bounds[i:i + _SIDE] for i in range(0, len(bounds), _SIDE)]
    longs = lambda values: F.array(*map(F.lit, values)).cast("array<long>")
    below = lambda values: F.size(F.filter(values, lambda b: b <= key))
    block = below(longs([b[0] for b in blocks]))
    inside = F.get(F.array(*map(longs, blocks)), block - 1)
    return F.when(block == 0, 0).otherwise((block - 1) * _SIDE + below(inside))


def _measured(keyed: DataFrame, bounds: list[int]) -> list:
    """Rows, bytes and key span of each range; at most one row per range."""
    return (keyed.groupBy(_range_of(F.col("_key"), bounds).alias("range"))
            .agg(F.count("*").alias("rows"), F.sum("_size").alias("bytes"),
                 F.min("_key").alias("low"), F.max("_key").alias("high"))
            .orderBy("range").collect())


def shard_rows(docs: DataFrame, n_shards: int = 8, id_col: str = "doc_id", text_col: str = "text",
               ranges_per_shard: int = RANGES_PER_SHARD) -> DataFrame:
    """``docs`` with ``_size``, ``_shard`` (from 0) and ``_slot`` (from 0, without gaps).

    A row's size is its text's UTF-8 bytes plus one; a null text counts as empty.  Shards
    differ in bytes by about one range, ``1 / ranges_per_shard`` of a shard, or by the
    longest text if that is more.  Columns of these three names are replaced, all others stay.
    Rows equal in id and text are interchangeable.  The driver sees one row per range.  An
    empty table stays empty.
    """
    taken = [c for c in docs.columns if c.lower() in _OWN_COLUMNS]
    hidden = dict(zip(taken, free_names(docs, *taken)))
    shown = {new: old for old, new in hidden.items()}
    docs = docs.withColumnsRenamed(hidden)
    id_col, text_col = hidden.get(id_col, id_col), hidden.get(text_col, text_col)
    text = F.coalesce(docs[text_col], F.lit(""))
    by_text = F.xxhash64(text).bitwiseAND(F.lit(~((1 << 24) - 1)))
    by_id = F.shiftrightunsigned(F.xxhash64(docs[id_col].cast("string"), F.lit("id")), 40)
    keyed = docs.withColumns({"_size": F.octet_length(text).cast("long") + 1,
                              "_key": by_text.bitwiseOR(by_id)})
    narrow = keyed.select("_key", "_size")
    n_ranges = n_shards * ranges_per_shard
    total = narrow.agg(F.sum("_size")).first()[0] or 0
    if not total:
        return (keyed.withColumns({"_shard": F.lit(0), "_slot": F.lit(0).cast("long")})
                .drop("_key").withColumnsRenamed(shown))

    def splitters(rows: DataFrame, size: int, pieces: int) -> list[int]:
        """Quantiles of a sample that takes a row with a chance in proportion to its size."""
        chance = F.shiftrightunsigned(F.xxhash64("_key", F.lit("sample")), 11) / F.lit(2.0**53)
        share = F.lit(pieces * SAMPLES_PER_RANGE / size)
        wanted = [i / pieces for i in range(1, pieces)]
        return rows.where(chance < F.col("_size") * share).agg(
            F.percentile_approx("_key", wanted, pieces * SAMPLES_PER_RANGE)).first()[0] or []

    bounds = sorted(set(splitters(narrow, total, n_ranges)))
    ranges = _measured(narrow, bounds)
    most = 2 * total / n_ranges
    while full := [r for r in ranges if r["bytes"] > most and r["low"] < r["high"]]:
        # The middle key makes sure that each pass cuts every overfull range.
        within = [(r["low"], r["high"], r["bytes"]) for r in full]
        new = {(low + high + 1) // 2 for low, high, _ in within}
        spans = F.lit(False)
        for low, high, _ in within:
            spans = spans | F.col("_key").between(low, high)
        filled = sum(size for *_, size in within)
        new |= set(splitters(narrow.where(spans), filled, max(2, round(2 * filled / most))))
        bounds = sorted({*bounds, *new})
        ranges = _measured(narrow, bounds)

    placed = keyed.withColumns({"_range": _range_of(F.col("_key"), bounds), "_part": F.lit(0)})
    parts = [(r["range"], 0, r["rows"], r["bytes"]) for r in ranges]
    if same := {r["range"]: min(r["rows"], round(2 * r["bytes"] / most))
                for r in ranges if r["bytes"] > most and r["rows"] > 1}:
        pieces = docs.sparkSession.createDataFrame(list(same.items()), "_range int, _pieces int")
        # Stored with their numbers, so that a row has the same one whenever it is read.
        numbered = written(placed.withColumn("_part", F.monotonically_increasing_id()), "numbered")
        placed = numbered.join(F.broadcast(pieces), "_range", "left").withColumn("_part", F.coalesce(
            F.pmod(F.xxhash64("_part"), "_pieces").cast("int"), F.lit(0))).drop("_pieces")
        parts = (placed.groupBy("_range", "_part").agg(F.count("*"), F.sum("_size"))
                 .orderBy("_range", "_part").collect())

    plan, before, counted = [], 0, [0] * n_shards
    for number, part, rows, size in parts:
        shard = min(n_shards - 1, int((before + size / 2) * n_shards / total))
        plan.append((number, part, shard, counted[shard]))
        before += size
        counted[shard] += rows
    plan = docs.sparkSession.createDataFrame(plan, "_range int, _part int, _shard int, _first long")
    order = Window.partitionBy("_range", "_part").orderBy("_key", id_col, "_size")
    return (placed.withColumn("_place", F.row_number().over(order))
            .join(F.broadcast(plan), ["_range", "_part"])
            .withColumn("_slot", F.col("_first") + F.col("_place") - 1)
            .drop("_key", "_range", "_part", "_first", "_place").withColumnsRenamed(shown))
