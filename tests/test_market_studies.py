"""Cohorts, places, routes, seller scorecard, cluster counts, lateness and audit on small tables."""

from __future__ import annotations

from datetime import date, datetime, timedelta

import pytest
from pyspark.sql import functions as F

from marketlens.operators import indicators as ind
from marketlens.operators import lateness
from marketlens.operators import segmentation as seg
from marketlens.operators import views
from marketlens.operators.places import place_name
from marketlens.plans import audit, categories, delivery, geography, payments, reports, scorecards, segmentation
from marketlens.sources.reports import read_report
from marketlens.sources.schemas import TABLE_NAMES
from tests.conftest import rows_close
from tests.hand_fixture import write_fixture


@pytest.fixture(scope="module")
def market(spark, tmp_path_factory):
    return write_fixture(spark, str(tmp_path_factory.mktemp("market")))


@pytest.mark.parametrize("city, place", [
    ("  SÃO   Paulo\t", "sao paulo"), ("são paulo", "sao paulo"), ("Øster 007-a", "øster 007-a"),
    ("Praça XV", "praca xv"), ("İpek", "ipek"), ("", ""), (None, None)])
def test_place_name(city, place):
    assert place_name(city) == place
    assert place_name(place) == place


def test_city_spellings_count_all_rows(spark, market):
    rows = {(r.state_code, r.city): r for r in geography.city_spellings(spark, market).collect()}
    assert rows["AA", "rio"].row_count == 5  # a shopper, a merchant, three map points
    assert sum(r.row_count for r in rows.values()) == 11


def test_buyer_cohorts_follow_people_over_accounts(spark):
    # Person u has two accounts; all rows are made up.
    orders = spark.createDataFrame(
        [("1", "a", datetime(2023, 12, 31, 23)), ("2", "b", datetime(2024, 2, 1)),
         ("3", "b", datetime(2024, 2, 9)), ("4", "c", datetime(2023, 12, 1)), ("5", "c", None)],
        "order_id string, customer_id string, purchased_at timestamp_ntz")
    shoppers = spark.createDataFrame([("a", "u", "X"), ("b", "u", "X"), ("c", "v", "X")],
                                     "customer_id string, customer_unique_id string, state_code string")
    states = spark.createDataFrame([("X", "Xis")], "state_code string, state_name string")
    found = sorted(map(tuple, ind.buyer_cohorts(orders, shoppers, states).collect()))
    december = date(2023, 12, 1)
    assert found == [(december, 0, 2, 2, 1.0), (december, 2, 1, 2, 0.5)]


def test_distance(spark):
    row = spark.range(1).select(
        ind.distance_km(F.lit(0.0), F.lit(0.0), F.lit(0.0), F.lit(90.0)).alias("quarter"),
        ind.distance_km(F.lit(10.0), F.lit(0.0), F.lit(-10.0), F.lit(180.0)).alias("antipode"),
        ind.distance_km(F.lit(None).cast("double"), F.lit(0.0), F.lit(0.0), F.lit(1.0)).alias("unknown")
    ).first()
    assert row.quarter == pytest.approx(10007.543)
    assert row.antipode == pytest.approx(20015.087)
    assert row.unknown is None


def test_shipping_lanes(spark, market):
    lanes = {(r.seller_state, r.buyer_state): r for r in delivery.shipping_lanes(spark, market).collect()}
    assert lanes["Alpha", "Alpha"].line_count == 2
    assert lanes["Alpha", "Alpha"].avg_distance_km == 0
    assert lanes["Alpha", "Gamma"].avg_distance_km is None  # neither postcode has a map point
    assert lanes["Alpha", "Gamma"].avg_delivery_days is None
    assert lanes["Bêta", "Alpha"].avg_delivery_days == pytest.approx(11.5)


def test_seller_scorecard_report(spark, market, scratch):
    rows = {r.seller_id: r for r in reports.seller_scorecard_report(spark, market, scratch).collect()}
    assert tuple(rows["s1"])[3:] == (2, 1, 20.0, 5.0, 0.0)
    assert tuple(rows["s2"])[3:] == (1, 1, 40.0, 2.0, 1.0)
    assert tuple(rows["s3"])[3:] == (2, 2, 160.0, 2.0, 0.0)


def test_cluster_count_study_silhouettes(spark):
    points = {"a": 1.0, "b": 2.0, "c": 9.0, "d": 11.0}
    profile = spark.createDataFrame([(c, int(x), x, x, int(x)) for c, x in points.items()],
                                    "category string, item_count long, avg_price double, "
                                    "avg_freight double, seller_count long")
    rows = seg.cluster_count_study(profile, range(2, 4)).collect()
    for k in (2, 3):
        cluster = {r.category: r.cluster for r in rows if r.k == k}
        values = []
        for c, x in points.items():
            mean = {}
            for other in set(cluster.values()):
                far = [(x - y) ** 2 for d, y in points.items() if d != c and cluster[d] == other]
                mean[other] = sum(far) / len(far) if far else None
            own = mean.pop(cluster[c])
            near = min(mean.values())
            values.append(0 if own is None else (near - own) / max(near, own))
        assert {round(r.silhouette, 9) for r in rows if r.k == k} == {round(sum(values) / 4, 9)}


def test_late_probabilities_learn_from_the_past_alone(spark):
    # Made-up orders: those promised within five days are late.
    start = datetime(2024, 1, 1)
    rows = [(str(i), start + timedelta(days=i), start + timedelta(days=i + 8), i % 10 < 5, float(i % 10), 0.0,
             0.0, 0.0) for i in range(300)]
    orders = spark.createDataFrame(rows, "order_id string, purchased_at timestamp_ntz, delivered_at "
                                   "timestamp_ntz, late boolean, promised_days double, log_promised_days "
                                   "double, log_goods double, log_freight double")
    found = lateness.late_probabilities(orders).collect()
    assert {r.order_id for r in found} == {r[0] for r in rows if r[1] >= datetime(2024, 8, 1)}
    assert all((r.late_probability > 0.5) == r.late for r in found)
    recent = orders.where("purchased_at >= '2024-09-01'")
    assert {r.late_probability for r in lateness.late_probabilities(recent).collect()} == {0.5}


def test_audit_sets_failing_rows_aside(spark, market, scratch):
    found = {(r.check_name, r.table_name): (r.rows_checked, r.rows_failing)
             for r in audit.source_audit(spark, market, scratch).collect()}
    assert len(found) == 11
    assert found["unknown_customer", "shop_orders"] == (6, 1)
    assert found["bad_lead_time", "shop_orders"] == (6, 2)
    assert found["unknown_category", "products"] == (3, 1)
    assert found["unknown_state", "geo_points"] == (4, 1)
    aside = spark.read.parquet(f"{scratch}/quarantine/shop_orders")
    assert {(r.order_id, r.check_name) for r in aside.collect()} == {
        ("o6", "unknown_customer"), ("o3", "bad_lead_time"), ("o5", "bad_lead_time")}


def test_supplementary_reports_read_back(spark, market, scratch):
    for row in reports.supplementary_reports(spark, market, scratch).collect():
        assert read_report(spark, f"{scratch}/{row.report}").count() == row.row_count


@pytest.mark.parametrize("folder", ["market", "odd"])
def test_supplementary_reports_share_their_views(spark, request, folder, scratch, monkeypatch):
    source, built = request.getfixturevalue(folder), []
    for name in ("orders_located", "items_with_sellers"):
        view = getattr(views, name)
        monkeypatch.setattr(views, name, lambda *a, name=name, view=view: built.append(name) or view(*a))
    reports.supplementary_reports(spark, source, scratch)
    assert sorted(built) == ["items_with_sellers", "orders_located"]
    for query in (payments.installments_by_state, categories.categories_above_mean,
                  segmentation.cluster_categories_k6, scorecards.city_scorecard_by_state):
        saved = read_report(spark, f"{scratch}/{query.__name__}").collect()
        assert rows_close(saved, query(spark, source).collect()), query.__name__


def test_audit_of_empty_tables(spark, market, tmp_path, scratch):
    for name in TABLE_NAMES:
        spark.read.parquet(f"{market}/{name}.parquet").limit(0).write.parquet(f"{tmp_path}/{name}.parquet")
    rows = audit.source_audit(spark, str(tmp_path), scratch).collect()
    assert len(rows) == 11 and {(r.rows_checked, r.rows_failing) for r in rows} == {(0, 0)}
