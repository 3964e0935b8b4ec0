"""Building-block queries without reference SQL, checked by brute force."""

from __future__ import annotations

import pytest

from marketlens.plans import regression, segmentation, views
from marketlens.operators import segmentation as seg


def test_fit_linear_terms_equal_the_full_fit(spark, sf001):
    terms = {r.term: r.coefficient for r in regression.fit_linear(spark, sf001).collect()}
    fit = regression.freight_from_price_fit(spark, sf001).first()
    assert list(terms) == ["intercept", "goods_total"]
    assert terms["intercept"] == pytest.approx(fit.intercept, rel=1e-9)
    assert terms["goods_total"] == pytest.approx(fit.coef_goods_total, rel=1e-9)


def test_predict_linear_applies_the_fitted_line(spark, sf001):
    fit = regression.freight_from_price_fit(spark, sf001).first()
    rows = regression.predict_linear(spark, sf001).collect()
    assert len(rows) == views.order_totals(spark, sf001).count()
    for r in rows[:500]:
        expected = fit.intercept + fit.coef_goods_total * r.goods_total
        assert r.predicted_freight == pytest.approx(expected, rel=1e-9, abs=1e-9)


def test_assemble_features_packs_columns_in_order(spark, sf0001):
    packed = {(r.order_id, r.line_no): list(r.features)
              for r in segmentation.assemble_features(spark, sf0001).collect()}
    lines = spark.read.parquet(f"{sf0001}/order_lines.parquet").dropDuplicates(
        ["order_id", "line_no"])
    products = spark.read.parquet(f"{sf0001}/products.parquet")
    joined = lines.join(products, "product_id").collect()
    expected = {}
    for r in joined:
        values = [r.weight_g, r.length_cm, r.height_cm, r.width_cm, r.price]
        if all(v is not None for v in values):
            expected[(r.order_id, r.line_no)] = values
    assert packed == expected


def test_cluster_centres_are_member_means(spark, sf001):
    clustered = segmentation.cluster_categories(spark, sf001).collect()
    centres = {r.cluster: r for r in seg.cluster_centres(
        spark.createDataFrame(clustered)).collect()}
    for label, centre in centres.items():
        members = [r for r in clustered if r.cluster == label]
        for f in seg.PROFILE_FEATURES:
            mean = sum(float(m[f]) for m in members) / len(members)
            assert centre[f"centre_{f}"] == pytest.approx(mean, rel=1e-12)
    sizes = {r.cluster: r.member_count for r in segmentation.cluster_sizes(spark, sf001)
             .collect()}
    assert sum(sizes.values()) == len(clustered)
