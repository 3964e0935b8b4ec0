"""Plan shape: pruned scans, pushed filters, hash aggregation for copies, broadcast
lookups and no Python in the hot path."""

from __future__ import annotations

import pytest

from marketlens.plans import geography, payments, reviews, scorecards, segmentation
from marketlens.plans.common import Prepared


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def scan_of(plan: str, table: str) -> str:
    lines = [line for line in plan.splitlines() if f"{table}.parquet" in line]
    assert lines, f"no scan of {table}"
    return lines[0]


def test_copies_are_removed_by_hash_aggregation(spark, sf001):
    plan = plan_of(geography.orders_by_state(spark, sf001))
    assert "SortAggregate" not in plan and "HashAggregate" in plan
    assert "ReadSchema: struct<order_id:string,customer_id:string>" in scan_of(plan, "shop_orders")
    assert "PushedFilters: [IsNotNull(customer_id)]" in scan_of(plan, "shop_orders")


def test_card_filter_reaches_the_scan(spark, sf001):
    scan = scan_of(plan_of(payments.card_amount_by_state(spark, sf001)), "payments")
    assert "EqualTo(payment_type,credit_card)" in scan


def test_review_texts_are_never_read(spark, sf001):
    scan = scan_of(plan_of(reviews.review_score_by_state(spark, sf001)), "reviews")
    assert "comment_message" not in scan and "comment_title" not in scan


@pytest.mark.parametrize("query", [
    scorecards.state_scorecard, scorecards.city_scorecard, scorecards.city_scorecard_by_state,
    scorecards.payment_scorecard, segmentation.category_scorecard, geography.orders_in_busy_cities,
    geography.orders_outside_busy_cities, geography.repeat_buyers_by_state],
    ids=lambda q: q.__name__)
def test_each_large_table_is_read_once(spark, sf001, query):
    plan = plan_of(query(spark, sf001))
    for table in ("shop_orders", "shoppers", "order_lines", "payments", "products"):
        assert plan.count(f"{table}.parquet") <= 1, table


def test_lookups_are_broadcast_and_no_python_runs(spark, sf001):
    plan = plan_of(scorecards.state_scorecard(spark, sf001))
    assert "BroadcastExchange" in plan
    for python_node in ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas"):
        assert python_node not in plan


def test_shared_views_are_built_once(spark, sf001):
    p = Prepared.of(spark, sf001)
    assert p.orders_located is p.orders_located
    assert p.items_categorized is p.items_categorized
