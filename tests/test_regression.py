"""Least squares: exact lines, agreement with numpy, prediction tables."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import types as T

from marketlens.operators import regression as reg
from marketlens.plans import regression as plans

LINE = reg.Study("line", ("x",), "y", ("k",), 50, "predicted_y", ("k", "x", "y"))


def test_exact_line_with_a_null_row(spark):
    rows = [(f"r{i}", float(i), 3.0 + 2.0 * i) for i in range(30)] + [("bad", None, 1.0)]
    df = spark.createDataFrame(rows, "k string, x double, y double")
    eligible = reg.eligible_rows(df, LINE)
    fit = reg.fit_all(eligible, LINE).first()
    assert fit.intercept == pytest.approx(3.0) and fit.coef_x == pytest.approx(2.0)
    assert fit.r2 == pytest.approx(1.0) and fit.rmse == pytest.approx(0.0, abs=1e-9)
    result = reg.run_study(eligible, LINE)
    preds = result.predictions.collect()
    assert len(preds) == 30                       # min(sample size, eligible rows)
    assert sorted(r.id for r in preds) == list(range(30))
    assert all(r.predicted_y == pytest.approx(r.y) for r in preds)
    metrics = result.metrics.first()
    assert metrics.r2 == pytest.approx(1.0) and metrics.rmse == pytest.approx(0.0, abs=1e-9)


def test_five_feature_fit_matches_numpy(spark, sf001):
    study = plans.FREIGHT_FROM_PRODUCT
    eligible = plans.study_input(plans.Prepared.of(spark, sf001), study)
    pdf = eligible.toPandas()
    x = np.column_stack([np.ones(len(pdf)), pdf[list(study.features)].to_numpy()])
    y = pdf[study.label].to_numpy()
    beta, *_ = np.linalg.lstsq(x, y, rcond=None)
    resid = y - x @ beta
    fit = reg.fit_all(eligible, study).first()
    assert fit.intercept == pytest.approx(beta[0], rel=1e-6)
    for f, b in zip(study.features, beta[1:]):
        assert fit[f"coef_{f}"] == pytest.approx(b, rel=1e-5, abs=1e-9)
    assert fit.rmse == pytest.approx(math.sqrt(np.mean(resid ** 2)), rel=1e-9)
    assert fit.r2 == pytest.approx(1 - resid.var() / y.var(), rel=1e-9)


@pytest.mark.parametrize("study", plans.STUDIES, ids=lambda s: s.name)
def test_predictions_are_one_affine_function_and_rmse_matches(spark, sf001, study):
    result = plans.run(plans.Prepared.of(spark, sf001), study)
    pdf = result.predictions.toPandas()
    eligible = plans.study_input(plans.Prepared.of(spark, sf001), study).count()
    assert len(pdf) == min(study.sample_size, eligible)
    assert pdf["id"].is_unique
    assert not pdf.duplicated(list(study.key)).any()
    x = np.column_stack([np.ones(len(pdf)), pdf[list(study.features)].to_numpy()])
    coef, *_ = np.linalg.lstsq(x, pdf[study.prediction].to_numpy(), rcond=None)
    assert np.allclose(x @ coef, pdf[study.prediction], rtol=1e-9, atol=1e-7)
    rmse = math.sqrt(((pdf[study.label] - pdf[study.prediction]) ** 2).mean())
    assert result.metrics.first().rmse == pytest.approx(rmse, rel=1e-9)


def test_with_row_id_is_distinct(spark):
    df = spark.range(0, 1000).repartition(7)
    ids = [r.id for r in reg.with_row_id(df, name="id").select("id").collect()]
    assert len(set(ids)) == 1000
    ordered = reg.with_row_id(spark.createDataFrame([("b",), ("a",)], "k string"), ["k"])
    assert {r.k: r.id for r in ordered.collect()} == {"a": 0, "b": 1}


def test_sample_rows_is_exact_and_repeatable(spark, sf001):
    a = plans.sample_rows(spark, sf001, n=500, seed=3)
    b = plans.sample_rows(spark, sf001, n=500, seed=3)
    assert a.count() == 500
    assert sorted(r.order_id for r in a.collect()) == sorted(r.order_id for r in b.collect())
    schema = T.StructType(plans.Prepared.of(spark, sf001).order_totals.schema.fields)
    assert a.schema == schema
