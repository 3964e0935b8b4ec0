"""Known answers on the hand-made marketplace: grain, copies, nulls and fan-out."""

from __future__ import annotations

import pytest

from marketlens.plans import (categories, delivery, geography, payments, reviews, scorecards,
                              views)
from tests.hand_fixture import write_fixture


@pytest.fixture(scope="module")
def shop(spark, tmp_path_factory):
    return write_fixture(spark, str(tmp_path_factory.mktemp("hand")))


def as_dict(df, key, *values):
    rows = df.collect()
    return {r[key]: tuple(r[v] for v in values) if len(values) > 1 else r[values[0]]
            for r in rows}


def test_copies_and_unknown_customers_drop(spark, shop):
    located = views.orders_located(spark, shop)
    assert sorted(r.order_id for r in located.collect()) == ["o1", "o2", "o3", "o4", "o5"]
    assert views.items_located(spark, shop).count() == 5


def test_orders_by_state_counts_every_status(spark, shop):
    df = geography.orders_by_state(spark, shop)
    assert [tuple(r) for r in df.collect()] == [("Alpha", 3), ("Bêta", 1), ("Gamma", 1)]


def test_cities_above_mean_merges_namesakes(spark, shop):
    assert [tuple(r) for r in geography.cities_above_mean(spark, shop).collect()] == [("rio", 3)]


def test_busy_and_quiet_cities_partition_orders(spark, shop):
    busy = {r.order_id for r in geography.orders_in_busy_cities(spark, shop).collect()}
    quiet = {r.order_id for r in geography.orders_outside_busy_cities(spark, shop).collect()}
    assert busy == {"o1", "o2", "o3"} and quiet == {"o4", "o5"}


def test_order_value_is_per_order(spark, shop):
    row = geography.order_value_overall(spark, shop).first()
    assert (row.avg_goods, row.avg_freight) == (55.0, 9.0)
    by_state = as_dict(geography.order_value_by_state(spark, shop), "state", "avg_goods",
                       "avg_freight")
    assert by_state == {"Bêta": (100.0, 20.0), "Gamma": (60.0, 7.0), "Alpha": (30.0, 4.5)}
    assert [r.state for r in geography.order_value_by_state(spark, shop).collect()] == \
        ["Bêta", "Gamma", "Alpha"]


def test_city_centroids_keep_namesakes_apart(spark, shop):
    got = as_dict(geography.city_centroids(spark, shop), "state", "latitude", "longitude")
    assert got == {"Alpha": (-11.0, -41.0), "Bêta": (-20.0, -50.0)}


def test_category_profile_counts_lines(spark, shop):
    got = as_dict(categories.category_profile(spark, shop), "category", "item_count",
                  "avg_price", "avg_freight", "seller_count")
    assert got == {"books": (3, 20.0, 3.0, 2), "games": (1, 100.0, 20.0, 1)}


def test_review_scores(spark, shop):
    assert reviews.review_score_overall(spark, shop).first().avg_score == 2.75
    got = as_dict(reviews.review_score_by_category(spark, shop), "category", "avg_score")
    assert got == {"books": 4.0, "games": 2.0}


def test_item_reviews_pair_every_line_with_every_review(spark, shop):
    pairs = views.item_reviews(spark, shop).collect()
    assert sorted((r.order_id, r.line_no, r.review_id) for r in pairs) == [
        ("o1", 1, "r1"), ("o1", 2, "r1"), ("o2", 1, "r2"), ("o3", 1, "r3"), ("o3", 1, "r4")]


def test_payments(spark, shop):
    assert payments.installments_overall(spark, shop).first().avg_installments == 2.0
    assert as_dict(payments.card_installments_by_state(spark, shop), "state",
                   "avg_card_installments") == {"Alpha": 3.0}
    assert as_dict(payments.card_amount_by_state(spark, shop), "state",
                   "avg_card_amount") == {"Alpha": 32.5}
    usage = [tuple(r) for r in payments.payment_usage(spark, shop).collect()]
    assert usage == [("credit_card", 2), ("voucher", 1), ("boleto", 1)]


def test_lead_times_drop_bad_orders_from_both_means(spark, shop):
    got = as_dict(delivery.lead_times_by_state(spark, shop), "state", "avg_delivery_days",
                  "avg_logistics_days")
    assert got == {"Alpha": (8.0, 2.0)}


def test_late_deliveries_ignore_logistics(spark, shop):
    got = {(r.review_id, r.days_late, r.score) for r in delivery.late_deliveries(spark, shop)
           .collect()}
    assert got == {("r2", 2.5, 2.0), ("r3", 1.0, 1.0), ("r4", 1.0, 3.0)}


def test_state_scorecard_keeps_nulls(spark, shop):
    got = as_dict(scorecards.state_scorecard(spark, shop), "state", "seller_count",
                  "sellers_per_order")
    assert got["Alpha"] == (2, pytest.approx(2 / 3))
    assert got["Bêta"] == (1, 1.0)
    assert got["Gamma"] == (None, None)


def test_city_scorecard_fans_out_and_by_state_does_not(spark, shop):
    fanned = scorecards.city_scorecard(spark, shop).collect()
    assert len(fanned) == 4 and {r.city for r in fanned} == {"rio"}
    by_state = scorecards.city_scorecard_by_state(spark, shop).collect()
    assert len({(r.state, r.city) for r in by_state}) == len(by_state)


def test_freight_share_and_score_by_late_days(spark, shop):
    assert as_dict(categories.freight_share_by_category(spark, shop), "category",
                   "freight_share") == {"books": 0.15, "games": 0.2}
    assert as_dict(delivery.review_score_by_late_days(spark, shop), "late_days", "review_count",
                   "avg_score") == {2: (1, 2.0), 1: (2, 2.0)}


def rows_of(df):
    return {tuple(r) for r in df.collect()}


def test_sellers_by_city(spark, shop):
    assert rows_of(geography.sellers_by_city(spark, shop)) == {
        ("Alpha", "rio", 1), ("Alpha", "lago", 1), ("Bêta", "rio", 1)}


def test_review_scores_by_place(spark, shop):
    assert rows_of(reviews.review_score_by_state(spark, shop)) == {("Alpha", 3.5), ("Bêta", 2.0)}
    assert rows_of(reviews.review_score_by_city(spark, shop)) == {("rio", 2.75)}


def test_payments_by_type_and_state(spark, shop):
    assert rows_of(payments.payment_usage_by_state(spark, shop)) == {
        ("Alpha", "credit_card", 2), ("Alpha", "voucher", 1), ("Bêta", "boleto", 1)}
    assert rows_of(payments.installments_by_type(spark, shop)) == {
        ("credit_card", 3.0), ("voucher", 1.0), ("boleto", 1.0)}
    assert rows_of(scorecards.payment_scorecard(spark, shop)) == {
        ("credit_card", 2, 3.0), ("voucher", 1, 1.0), ("boleto", 1, 1.0)}


def test_city_scorecard_values(spark, shop):
    for row in scorecards.city_scorecard(spark, shop).collect():
        assert (row.order_count, row.avg_score, row.seller_count) == (3, 2.75, 1)
        assert row.avg_goods == pytest.approx(160 / 3) and row.avg_freight == pytest.approx(29 / 3)
        assert row.sellers_per_order == pytest.approx(1 / 3)
        assert (row.state, row.latitude) in {("Alpha", -11.0), ("Bêta", -20.0)}


def test_further_indicators(spark, shop):
    assert rows_of(categories.category_sales_by_state(spark, shop)) == {
        ("Alpha", "books", 3, 20.0, 3.0), ("Bêta", "games", 1, 100.0, 20.0)}
    assert rows_of(reviews.review_answer_days_by_state(spark, shop)) == {
        ("Alpha", 2, 1.0), ("Bêta", 2, 0.5)}
    assert rows_of(geography.repeat_buyers_by_state(spark, shop)) == {
        ("Alpha", 2, 1, 0.5), ("Bêta", 1, 0, 0.0), ("Gamma", 1, 0, 0.0)}
    assert rows_of(delivery.late_delivery_share_by_state(spark, shop)) == {
        ("Alpha", 2, 1, 0.5), ("Bêta", 1, 1, 1.0)}
    assert rows_of(delivery.seller_dispatch_days_by_state(spark, shop)) == {
        ("Alpha", 4, 1.0), ("Bêta", 1, 1.0)}
