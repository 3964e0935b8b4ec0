"""Seeded samples: exact size, partition independence, brute-force agreement."""

from __future__ import annotations

from pyspark.sql import functions as F

from marketlens.functions import uniform_hash
from marketlens.operators.sampling import draw_samples, sample_n


def keys_of(df):
    return sorted(r.k for r in df.select("k").collect())


def test_sample_is_exact_and_independent_of_partitioning(spark):
    base = spark.range(0, 5000).select(F.format_string("key%05d", "id").alias("k"),
                                       (F.col("id") * 1.5).alias("v"))
    a = sample_n(base.repartition(3), 700, ["k"], seed=7)
    b = sample_n(base.repartition(11, "v"), 700, ["k"], seed=7)
    assert a.count() == 700
    assert keys_of(a) == keys_of(b)
    c = sample_n(base, 700, ["k"], seed=8)
    assert keys_of(a) != keys_of(c)


def test_sample_matches_brute_force_smallest_ranks(spark):
    base = spark.range(0, 3000).select(F.format_string("k%d", "id").alias("k"))
    ranked = base.withColumn("r", uniform_hash(5, "k")).orderBy("r", "k").limit(250)
    assert keys_of(sample_n(base, 250, ["k"], seed=5)) == keys_of(ranked)


def test_small_input_returns_every_row(spark):
    base = spark.range(0, 40).select(F.col("id").cast("string").alias("k"))
    assert sample_n(base, 10_000, ["k"], seed=1).count() == 40
    empty = base.where(F.lit(False))
    assert sample_n(empty, 10, ["k"], seed=1).count() == 0


def test_two_draws_are_independent(spark):
    base = spark.range(0, 2000).select(F.col("id").cast("string").alias("k"))
    train, test = draw_samples(base, 500, ["k"], [1, 2])
    assert train.count() == test.count() == 500
    overlap = len(set(keys_of(train)) & set(keys_of(test)))
    assert 60 < overlap < 190      # about 500 * 500 / 2000 = 125 expected


def test_disjoint_draw_is_exact_hold_out(spark):
    base = spark.range(0, 2000).select(F.col("id").cast("string").alias("k"))
    train, test = draw_samples(base, 500, ["k"], [1, 2], disjoint=True)
    train_keys, test_keys = set(keys_of(train)), set(keys_of(test))
    assert len(train_keys) == len(test_keys) == 500 and not train_keys & test_keys
    # Brute force: the 500 smallest second ranks among rows outside the first sample.
    rest = (base.withColumn("r", uniform_hash(2, "k"))
            .where(~F.col("k").isin(list(train_keys))).orderBy("r", "k").limit(500))
    assert test_keys == set(keys_of(rest))


def test_disjoint_draw_of_a_small_table(spark):
    base = spark.range(0, 30).select(F.col("id").cast("string").alias("k"))
    train, test = draw_samples(base, 20, ["k"], [1, 2], disjoint=True)
    assert train.count() == 20 and test.count() == 10
