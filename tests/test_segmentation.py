"""Range scaling and k-means: known ranges, stable partitions, recovered blobs."""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import types as T

from marketlens.operators import segmentation as seg
from marketlens.plans import segmentation as plans

PROFILE = T.StructType([T.StructField("category", T.StringType()),
                        T.StructField("item_count", T.LongType()),
                        T.StructField("avg_price", T.DoubleType()),
                        T.StructField("avg_freight", T.DoubleType()),
                        T.StructField("seller_count", T.LongType())])


def profile(spark, rows):
    return spark.createDataFrame(rows, PROFILE)


def test_feature_ranges_and_scaling_without_subtracting_min(spark):
    df = profile(spark, [("a", 10, 5.0, 1.0, 3), ("b", 30, 15.0, 1.0, 3), ("c", 20, 10.0, 1.0, 3)])
    ranges = {r.feature: (r.min_value, r.max_value, r.range_value)
              for r in seg.feature_ranges(df).collect()}
    assert ranges["item_count"] == (10.0, 30.0, 20.0)
    assert ranges["avg_freight"] == (1.0, 1.0, 0.0)
    scaled = {r.category: r for r in seg.range_scale(df).collect()}
    assert scaled["b"].item_count_scaled == 1.5          # 30 / 20: may exceed 1
    assert scaled["a"].avg_price_scaled == 0.5
    assert scaled["a"].avg_freight_scaled == 0.0         # constant feature
    assert scaled["a"].seller_count_scaled == 0.0


def test_range_from_reproduces_borrowed_divisor(spark):
    df = profile(spark, [("a", 10, 5.0, 1.0, 3), ("b", 30, 15.0, 5.0, 7)])
    scaled = {r.category: r for r in seg.range_scale(
        df, range_from={"seller_count": "avg_freight"}).collect()}
    assert scaled["b"].seller_count_scaled == 7 / 4.0


def blobs(n_per=8, seed=3):
    rng = np.random.default_rng(seed)
    rows = []
    for b, (cx, cy) in enumerate([(0, 0), (100, 0), (0, 100)]):
        for i in range(n_per):
            rows.append((f"blob{b}_{i:02d}", int(1000 + rng.integers(0, 5)),
                         float(cx + rng.normal(0, 1)), float(cy + rng.normal(0, 1)), 5))
    return rows


def assert_stable(rows, features):
    """Each row is at least as near its own cluster mean as any other cluster mean."""
    by_cluster = {}
    for r in rows:
        by_cluster.setdefault(r["cluster"], []).append(r)
    means = {c: np.mean([[m[f] for f in features] for m in members], axis=0)
             for c, members in by_cluster.items()}
    for r in rows:
        x = np.array([r[f] for f in features])
        own = np.linalg.norm(x - means[r["cluster"]])
        for c, mu in means.items():
            assert own <= np.linalg.norm(x - mu) * (1 + 1e-6) + 1e-12


def test_blobs_are_recovered(spark):
    df = profile(spark, blobs())
    out = seg.cluster_profiles(df, k=3, seed=1).collect()
    groups = {}
    for r in out:
        groups.setdefault(r.cluster, set()).add(r.category.split("_")[0])
    assert sorted(map(sorted, groups.values())) == [["blob0"], ["blob1"], ["blob2"]]
    assert sorted(groups) == [0, 1, 2]


def test_fewer_distinct_points_than_k(spark):
    df = profile(spark, [(f"c{i}", 10 * (i % 2), 1.0, 1.0, 1) for i in range(6)])
    out = seg.cluster_profiles(df, k=14, seed=1).collect()
    assert len(out) == 6
    assert len({r.cluster for r in out}) == 2
    assert {r.cluster for r in out} == {0, 1}


def test_real_categories_partition_is_stable_and_summary_adds_up(spark, sf001):
    clustered = plans.cluster_categories(spark, sf001)
    scaled = {r.category: r for r in seg.range_scale(plans.profile_of(
        plans.Prepared.of(spark, sf001))).collect()}
    rows = []
    for r in clustered.collect():
        s = scaled[r.category]
        rows.append({"cluster": r.cluster, **{f: s[f"{f}_scaled"] for f in seg.PROFILE_FEATURES}})
    assert len({r["cluster"] for r in rows}) <= 14
    assert_stable(rows, [f for f in seg.PROFILE_FEATURES])

    summary = plans.cluster_summary_of(clustered).collect()
    assert sum(r.member_count for r in summary) == len(rows)
    for r in summary:
        assert r.member_count >= 1
        if r.centre_item_count:
            assert math.isclose(r.sellers_per_item, r.centre_seller_count / r.centre_item_count)


def test_clustering_repeats_exactly(spark, sf0001):
    a = sorted(tuple(r) for r in plans.cluster_categories(spark, sf0001).collect())
    b = sorted(tuple(r) for r in plans.cluster_categories(spark, sf0001).collect())
    assert a == b


def test_k6_has_at_most_six_labels(spark, sf001):
    labels = {r.cluster for r in plans.cluster_categories_k6(spark, sf001).collect()}
    assert labels <= set(range(6))


def test_small_profiles_take_one_task_a_pass(spark):
    points = spark.createDataFrame([(f"c{i}", float(i)) for i in range(70)], "category string, x double")
    assert seg.feature_vectors(points, "category", ["x"]).rdd.getNumPartitions() == 1
    assert seg.feature_vectors(points, "category", ["x"], 3).rdd.getNumPartitions() == 3
