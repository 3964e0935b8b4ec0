"""Seeded uniform samples of exactly ``min(n, rows)`` rows, without replacement.

Each row gets a pseudo-random 53-bit rank from a hash of the seed and its key, and
the sample is the ``n`` rows of smallest rank: the same seed and rows give the same
sample whatever the partitioning, and different seeds give independent draws.

Sorting the whole table for ``n`` rows would send ``n`` rows from every partition
to one task.  Instead, one pass over the keys counts the rows by the bits of their rank,
which tells how many fall below every power of two; the smallest such threshold that keeps
at least ``n`` rows is exact (the ``n`` smallest ranks all lie below it) and keeps fewer than
about ``2n`` rows.  Only those candidates are stored and ordered.  As the rank follows
from the key, Spark applies the threshold below the joins that made the input.
"""

from __future__ import annotations

from itertools import accumulate

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.functions import uniform_hash
from marketlens.sources.stored import written

RANK_BITS = 53


def draw_samples(df: DataFrame, n: int, key: list[str] | tuple[str, ...],
                 seeds: list[int] | tuple[int, ...], disjoint: bool = False) -> list[DataFrame]:
    """One sample of ``min(n, rows)`` rows of ``df`` per seed, drawn independently
    (samples of different seeds may overlap).  ``key`` must identify a row.
    Each sample carries ``_rank``, its order key.

    ``disjoint=True`` (two seeds) makes the second sample avoid the first: it is the
    ``n`` smallest second ranks among the rows left after the first sample.  Its
    threshold keeps at least ``2n`` rows, so at least ``n`` of them are outside the
    first sample, which has at most ``n`` rows and is excluded with an anti join.
    """
    if disjoint and len(seeds) != 2:
        raise ValueError("a disjoint draw takes exactly two seeds")
    if n <= 0:
        raise ValueError("sample size must be positive")
    key = list(key)
    ranks = [f"_rank{i}" for i in range(len(seeds))]
    ranked = df.withColumns({r: uniform_hash(s, *key) for r, s in zip(ranks, seeds)})

    bits = F.array(*[F.length(F.bin(r)) for r in ranks])
    counts = (ranked.select(F.posexplode(bits).alias("draw", "bits"))
              .groupBy("draw", "bits").count().collect())  # at most one row per seed and bit
    chosen = []
    for i in range(len(ranks)):
        need = 2 * n if disjoint and i == 1 else n
        own = {row["bits"]: row["count"] for row in counts if row["draw"] == i}
        below = accumulate(own.get(b, 0) for b in range(1, RANK_BITS + 1))
        chosen.append(1 << next((b for b, rows in enumerate(below, 1) if rows >= need), RANK_BITS))

    keep = None
    for r, t in zip(ranks, chosen):
        cond = F.col(r) < F.lit(t)
        keep = cond if keep is None else keep | cond
    candidates = written(ranked.where(keep), "sample")

    samples = []
    for i, (r, t) in enumerate(zip(ranks, chosen)):
        pool = candidates.where(F.col(r) < F.lit(t))
        if disjoint and i == 1:
            pool = pool.join(samples[0].select(*key), key, "left_anti")
        pick = (pool.orderBy(r, *key).limit(n)
                .withColumnRenamed(r, "_rank").drop(*[x for x in ranks if x != r]))
        samples.append(pick)
    return samples


def sample_n(df: DataFrame, n: int, key: list[str] | tuple[str, ...], seed: int) -> DataFrame:
    """Uniform sample of exactly ``min(n, rows)`` rows, fixed by ``seed``."""
    return draw_samples(df, n, key, [seed])[0].drop("_rank")
