"""CSV reports round-trip without loss; report jobs write what they count; the
scorecards built from saved reports equal the ones built from raw tables."""

from __future__ import annotations

import os
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from marketlens.plans import reports, reviews, scorecards, segmentation
from marketlens.sources.reports import MissingReportError, read_report, write_report
from marketlens.sources.schemas import TABLE_NAMES
from tests.conftest import rows_close

AWKWARD = [
    # Made-up values covering quoting, accents, whitespace and nulls.
    ("São Paulo", "01234", " trailing and leading ", "comma, inside", 1.0000000000000002,
     datetime(2024, 2, 29, 23, 59, 58, 123456)),
    ("Bêta", "0", "", 'quote " inside', -0.0, None),
    (None, None, None, "line\nbreak", None, datetime(2023, 1, 1)),
]
SCHEMA = "city string, zip string, padded string, note string, value double, at timestamp_ntz"


def test_csv_round_trip_is_lossless(spark, scratch):
    df = spark.createDataFrame(AWKWARD, SCHEMA)
    path = os.path.join(scratch, "awkward")
    assert write_report(df, path) == 3
    back = read_report(spark, path, SCHEMA)
    assert sorted(map(tuple, back.collect()), key=str) == sorted(AWKWARD, key=str)


def test_write_replaces_previous_report(spark, scratch):
    path = os.path.join(scratch, "again")
    write_report(spark.range(10), path)
    assert write_report(spark.range(3), path) == 3
    assert read_report(spark, path, "id bigint").count() == 3


def test_missing_report_fails_clearly(spark, scratch):
    with pytest.raises(MissingReportError, match="orders_by_state"):
        read_report(spark, os.path.join(scratch, "orders_by_state"))


def test_scorecards_from_saved_reports_equal_raw(spark, sf001, scratch):
    out = os.path.join(scratch, "reports")
    counts = {}
    for job in (reports.geography_reports, reports.category_reports, reports.review_reports,
                reports.payment_reports, reports.delivery_reports):
        counts.update({r.report: r.row_count for r in job(spark, sf001, out).collect()})
    assert set(counts) == set(reports.GEOGRAPHY_REPORTS + reports.CATEGORY_REPORTS
                              + reports.REVIEW_REPORTS + reports.PAYMENT_REPORTS
                              + reports.DELIVERY_REPORTS)
    assert counts["orders_by_state"] == 27
    saved = {r.report: r.row_count for r in reports.scorecard_reports(spark, sf001, out).collect()}
    assert set(saved) == set(reports.SCORECARD_REPORTS)

    raw_state = scorecards.state_scorecard(spark, sf001)
    assert rows_close(read_report(spark, f"{out}/state_scorecard").collect(), raw_state.collect())
    raw_city = scorecards.city_scorecard(spark, sf001)
    assert rows_close(read_report(spark, f"{out}/city_scorecard").collect(), raw_city.collect())
    assert saved["city_scorecard"] == raw_city.count()
    # The category scorecard keeps the saved clustering and adds the saved scores.
    cat = read_report(spark, f"{out}/category_scorecard").collect()
    labels = {r.category: r.cluster for r in read_report(spark, f"{out}/cluster_categories")
              .collect()}
    assert {r.category: r.cluster for r in cat} == labels
    assert saved["category_scorecard"] == segmentation.cluster_categories(spark, sf001).count()


def test_indicator_reports_share_their_views(spark, sf0001, scratch):
    saved = {r.report: r.row_count for r in reports.indicator_reports(spark, sf0001, scratch).collect()}
    assert set(os.listdir(f"{scratch}/tables")) == {"indicator_reports"}
    assert {r.report for r in reports.scorecard_reports(spark, sf0001, scratch).collect()} == set(reports.SCORECARD_REPORTS)
    raw_city = scorecards.city_scorecard(spark, sf0001)
    assert rows_close(read_report(spark, f"{scratch}/city_scorecard").collect(), raw_city.collect())
    assert saved["orders_by_state"] == scorecards.state_scorecard(spark, sf0001).count()


def test_scorecards_need_saved_inputs(spark, sf001, scratch):
    with pytest.raises(MissingReportError):
        reports.scorecard_reports(spark, sf001, os.path.join(scratch, "empty"))


def test_run_all_reports_writes_33_reports(spark, sf0001, scratch):
    out = os.path.join(scratch, "all")
    first = {r.report: r.row_count for r in reports.run_all_reports(spark, sf0001, out).collect()}
    assert len(first) == 33
    for name, count in first.items():
        assert read_report(spark, f"{out}/{name}").count() == count
    assert first["freight_from_price_metrics"] == 1
    again = {r.report: r.row_count for r in reports.run_all_reports(spark, sf0001, out).collect()}
    assert again == first
    assert rows_close(read_report(spark, f"{out}/state_scorecard").collect(),
                      scorecards.state_scorecard(spark, sf0001).collect())


def test_state_scorecard_report_reads_back_typed(spark, sf0001, scratch):
    rows = reports.state_scorecard_report(spark, sf0001, scratch).collect()
    assert [r.report for r in rows] == [reports.STATE_SCORECARD_FROM_SOURCES]
    back = read_report(spark, f"{scratch}/{reports.STATE_SCORECARD_FROM_SOURCES}")
    assert back.count() == rows[0].row_count
    assert rows_close(back.collect(), scorecards.state_scorecard(spark, sf0001).collect())


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_payment_reports_equal_their_queries(spark, request, folder, scratch):
    from marketlens.plans import payments
    source = request.getfixturevalue(folder)
    counts = {r.report: r.row_count for r in reports.payment_reports(spark, source, scratch)
              .collect()}
    for name in reports.PAYMENT_REPORTS:
        saved = read_report(spark, f"{scratch}/{name}").collect()
        assert counts[name] == len(saved)
        assert rows_close(saved, getattr(payments, name)(spark, source).collect()), name


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_value_and_review_reports_equal_their_queries(spark, request, folder, scratch):
    from marketlens.plans import geography
    from marketlens.plans import reviews as review_queries
    source = request.getfixturevalue(folder)
    reports.geography_reports(spark, source, scratch)
    reports.review_reports(spark, source, scratch)
    for module, names in ((geography, reports.GEOGRAPHY_REPORTS),
                          (review_queries, reports.REVIEW_REPORTS)):
        for name in names:
            saved = read_report(spark, f"{scratch}/{name}").collect()
            assert rows_close(saved, getattr(module, name)(spark, source).collect()), name


def test_review_reports_store_only_columns_that_they_read(spark, sf0001, scratch):
    # Reviews with repeated rows and null ids; copies and nulls are made up for the test.
    source = f"{scratch}/source"
    for name in TABLE_NAMES:
        table = spark.read.parquet(f"{sf0001}/{name}.parquet")
        if name in ("reviews", "order_lines", "shop_orders"):
            odd = table.limit(20).withColumn("order_id", F.lit(None).cast("string"))
            table = table.union(table.limit(50)).union(odd)
        table.write.parquet(f"{source}/{name}.parquet")
    reports.review_reports(spark, source, f"{scratch}/out")
    stored = lambda view: spark.read.parquet(f"{scratch}/out/tables/review_reports/{view}").columns
    assert stored("reviews") == ["review_id", "order_id", "score"]
    assert stored("review_places") == ["state", "city", "score"]
    assert stored("items_categorized") == ["order_id", "category"]
    for name in reports.REVIEW_REPORTS:
        saved = read_report(spark, f"{scratch}/out/{name}").collect()
        assert rows_close(saved, getattr(reviews, name)(spark, source).collect()), name
