"""Empty sources: every query runs and returns no rows (or one row of nulls for the
whole-table means and fits) instead of failing."""

from __future__ import annotations

import os

import pytest

from marketlens.plans import (categories, delivery, geography, payments, regression, reports,
                              reviews, scorecards, segmentation, views)
from marketlens.sources.schemas import SCHEMAS


@pytest.fixture(scope="module")
def empty(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("empty"))
    for name, schema in SCHEMAS.items():
        spark.createDataFrame([], schema).write.parquet(os.path.join(folder, f"{name}.parquet"))
    return folder


ROWLESS = [
    views.orders_located, views.items_with_sellers, views.order_totals, views.item_reviews,
    geography.orders_by_state, geography.cities_above_mean, geography.orders_in_busy_cities,
    geography.city_centroids, geography.order_value_quantiles_by_state,
    categories.category_profile, categories.categories_above_mean,
    reviews.review_score_by_category, payments.payment_usage, delivery.lead_times_by_state,
    delivery.late_deliveries, scorecards.state_scorecard, scorecards.city_scorecard,
    scorecards.city_scorecard_by_state, segmentation.range_scale,
    segmentation.cluster_categories, segmentation.cluster_summary,
    segmentation.category_scorecard, regression.freight_from_price_predictions,
    regression.score_from_lateness_predictions,
]


@pytest.mark.parametrize("query", ROWLESS, ids=lambda q: q.__name__)
def test_no_rows(spark, empty, query):
    assert query(spark, empty).count() == 0


@pytest.mark.parametrize("query", [geography.order_value_overall, reviews.review_score_overall,
                                   regression.freight_from_price_metrics,
                                   regression.freight_from_product_fit],
                         ids=lambda q: q.__name__)
def test_one_row_of_nulls(spark, empty, query):
    rows = query(spark, empty).collect()
    assert len(rows) == 1 and all(v is None for v in rows[0])


def test_all_reports_on_empty_sources(spark, empty, scratch):
    counts = {r.report: r.row_count for r in reports.run_all_reports(spark, empty, scratch)
              .collect()}
    assert len(counts) == 33
    assert counts["orders_by_state"] == 0 and counts["freight_from_price_metrics"] == 1
