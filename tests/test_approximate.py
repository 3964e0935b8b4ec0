"""Approximate queries stay within their allowed error of the exact answers."""

from __future__ import annotations

import math

import pytest

from marketlens.plans import categories, delivery, geography, views


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_approx_sellers_within_tolerance(spark, request, folder):
    source = request.getfixturevalue(folder)
    exact = {r.category: r.seller_count for r in categories.category_sellers(spark, source)
             .collect()}
    approx = {r.category: r.approx_seller_count
              for r in categories.category_sellers_approx(spark, source).collect()}
    assert set(approx) == set(exact)
    for cat, n in exact.items():
        allowed = 1 if n < 20 else 0.05 * n
        assert abs(approx[cat] - n) <= allowed


def _check_quantiles(groups, result, names):
    for state, values in groups.items():
        values = sorted(values)
        count = len(values)
        row = result[state]
        for q, name in zip((0.5, 0.9), names):
            got = row[name]
            assert got in values
            exact_rank = max(1, math.ceil(q * count))
            ranks = [i + 1 for i, v in enumerate(values) if v == got]
            assert min(abs(r - exact_rank) for r in ranks) <= max(1, 0.01 * count)


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_delivery_quantiles_within_one_percent_of_rank(spark, request, folder):
    source = request.getfixturevalue(folder)
    groups = {}
    for r in views.order_lead_times(spark, source).collect():
        groups.setdefault(r.state, []).append(r.delivery_days)
    result = {r.state: r for r in delivery.delivery_days_quantiles_by_state(spark, source)
              .collect()}
    assert set(result) == set(groups)
    _check_quantiles(groups, result, ("median_delivery_days", "p90_delivery_days"))


def test_order_value_quantiles_within_one_percent_of_rank(spark, sf001):
    groups = {}
    for r in views.order_totals(spark, sf001).collect():
        groups.setdefault(r.state, []).append(r.order_total)
    result = {r.state: r for r in geography.order_value_quantiles_by_state(spark, sf001)
              .collect()}
    assert set(result) == set(groups)
    _check_quantiles(groups, result, ("median_order_total", "p90_order_total"))
