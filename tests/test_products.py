"""Products bought together, recommendations and price changes on made-up sales."""

from __future__ import annotations

import random
from collections import Counter, defaultdict
from datetime import datetime, timedelta
from itertools import combinations

import pytest

from marketlens.operators import products as prod
from marketlens.plans import products
from marketlens.sources.reports import read_report
from marketlens.sources.stored import written


def sales(seed: int, orders: int = 150) -> list[tuple[str, str, str]]:
    """(person, order, product); two large orders are alike."""
    rng = random.Random(seed)
    rows = [(f"u{i * i % 41}", f"o{i}", f"p{int(rng.paretovariate(0.7)) % 30:02}")
            for i in range(orders) for _ in range(rng.randint(1, 4))]
    return sorted({*rows, *((u, o, f"p{i:02}") for u, o in (("u1", "x"), ("u50", "y")) for i in range(7))})


def test_bought_together_finds_sets_of_any_size(spark):
    rows = sales(1)
    baskets = defaultdict(set)
    for _, order, product in rows:
        baskets[order].add(product)
    count = Counter(s for b in baskets.values() for n in range(1, len(b) + 1) for s in combinations(sorted(b), n))
    expected = {}
    for s, n in count.items():
        if n >= 3 and len(s) > 1:
            for c in s:
                others = tuple(p for p in s if p != c)
                confidence = n / count[others]
                expected[others, c] = (n, confidence, confidence / (count[c,] / len(baskets)))
    found = prod.bought_together(spark.createDataFrame([r[1:] for r in rows], "order_id string, product_id string"), 3)
    rules = {(tuple(r.antecedent), r.consequent): pytest.approx(tuple(r)[2:]) for r in found.collect()}
    assert found.count() == len(rules) and expected == rules and max(len(a) for a, _ in rules) >= 2


def test_recommendations_follow_the_formula(spark):
    rows = sales(2)
    bought, held, people = defaultdict(set), defaultdict(set), defaultdict(set)
    for person, order, product in rows:
        bought[person].add(product)
        held[product].add(order)
        people[product].add(person)
    found = defaultdict(list)
    for r in sorted(prod.recommend(spark.createDataFrame(
            rows, "customer_unique_id string, order_id string, product_id string"), 4).collect()):
        found[r.customer_unique_id].append(r.product_id)
        assert r.rank == len(found[r.customer_unique_id])
    assert set(found) == set(bought)
    for person, own in bought.items():
        score = {p: round(sum((len(held[p] & held[x]) + prod.PRIOR_ORDERS * len(people[p]) / len(bought))
                              / (len(held[x]) + prod.PRIOR_ORDERS) for x in own), 9) for p in held if p not in own}
        best = sorted(score.values(), reverse=True)[:4]
        assert [score[p] for p in found[person]] == best


def test_people_with_equal_products_are_worked_out_once(spark, monkeypatch):
    stored = {}
    monkeypatch.setattr(prod, "written", lambda df, name: stored.setdefault(name, written(df, name)))
    sold = spark.createDataFrame([(f"u{i}", f"o{i}", f"p{i % 3}") for i in range(60)],
                                 "customer_unique_id string, order_id string, product_id string")
    assert prod.recommend(sold).count() == 120
    assert stored["owned"].count() == 3


def test_recommendation_quality_is_reported(spark, sf0001, scratch):
    found = products.product_recommendations(spark, sf0001, scratch).collect()
    assert len(found) == len({(r.customer_unique_id, r.product_id) for r in found})
    quality = {r.method: r for r in read_report(spark, f"{scratch}/recommendation_quality").collect()}
    assert set(quality) == {"recommended", "most popular"}
    assert quality["recommended"].people == quality["most popular"].people


def test_previous_sale_of_a_busy_product(spark):
    start = datetime(2024, 2, 28, 23)
    rng = random.Random(4)
    rows = [(f"o{i:03}", line, rng.choice("aab"), start + timedelta(hours=rng.randint(0, 60) // 3 * 3), float(i))
            for i in range(200) for line in (1, 2)]
    found = prod.price_changes(spark.createDataFrame(
        rows, "order_id string, line_no int, product_id string, purchased_at timestamp_ntz, price double"))
    expected = []
    for row in rows:
        before = max(((r[3], r[0], r[1], r[4]) for r in rows if r[2] == row[2] and r[3] < row[3]), default=[None] * 4)
        expected.append((*row, before[0], before[3]))
    assert Counter(map(tuple, found.collect())) == Counter(expected)


def test_unusual_prices_and_likely_corrections(spark):
    usual = [("a", 20.0 + i % 3) for i in range(40)] + [("b", 5.0)] * 9 + [("c", p) for p in (1.0, 10.0, 100.0, 40.0)]
    usual += [("d", 10.0 ** (i % 5)) for i in range(25)]  # no price is unusual here
    odd = [("a", 210.0, 21.0), ("a", 2.1, 21.0), ("a", 2000.0, 20.0), ("a", 70.0, None), ("b", 0.05, 5.0), ("b", 0.05, 5.0)]
    rows = [(f"o{i}", 1, *r[:2]) for i, r in enumerate([*usual, *odd, ("a", 0.0), ("b", None), ("b", -5.0)])]
    found = prod.price_outliers(spark.createDataFrame(rows, "order_id string, line_no int, product_id string, price double"))
    assert Counter((r.product_id, r.price, r.likely_price) for r in found.collect()) == Counter(odd)
    assert {(r.product_id, r.usual_price, r.sales) for r in found.collect()} == {("a", 21.0, 44), ("b", 5.0, 11)}
