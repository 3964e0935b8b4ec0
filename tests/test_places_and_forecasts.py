"""Repaired place names and weekly forecasts."""

from __future__ import annotations

import random
from collections import Counter, defaultdict
from datetime import date, datetime, timedelta

from marketlens.operators.forecast import weekly_forecast
from marketlens.operators.places import place_name, repaired_places
from marketlens.plans import categories, geography
from tests.conftest import duck_on


def edits(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        new = [i]
        for j, y in enumerate(b, 1):
            new.append(min(new[-1] + 1, row[j] + 1, row[j - 1] + (x != y)))
        row = new
    return row[-1]


def repaired(rows: list[tuple]) -> set[tuple]:
    """(state, place, town, rows) by comparing every two places."""
    count, zips = Counter(), defaultdict(set)
    for zip_prefix, city, state in rows:
        key = state.upper(), place_name(city)
        count[key] += 1
        zips[key].add(zip_prefix)

    def town(key: tuple) -> str:
        better = [k for k in count if k[0] == key[0] and count[k] > count[key] and zips[k] & zips[key]
                  and edits(k[1], key[1]) <= 2]
        return town(min(better, key=lambda k: (-count[k], k[1]))) if better else key[1]

    return {(*key, town(key), n) for key, n in count.items()}


def test_places_are_repaired_along_chains(spark):
    rng = random.Random(6)
    names = ["Lisboa", "lisbo", "lizbo", "lizb", " LISBÔA", "porto", "portto", "pörto", "Poto", "faro", "fa", ""]
    rows = [(str(rng.randint(1, 4)), rng.choice(names[:rng.randint(1, 12)]), rng.choice(["AA", "aa", "BB"]))
            for _ in range(300)]
    schema = "zip_prefix string, city string, state_code string"
    found = repaired_places([spark.createDataFrame(part, schema) for part in (rows[:100], rows[100:110], rows[110:])])
    assert Counter(map(tuple, found.collect())) == Counter(repaired(rows))


def test_city_repairs_of_all_tables(spark, sf0001):
    rows = duck_on(sf0001).execute(" UNION ALL ".join(
        f"SELECT zip_prefix, city, state_code FROM {t}" for t in ("shoppers", "merchants", "geo_points"))).fetchall()
    assert Counter(map(tuple, geography.city_repairs(spark, sf0001).collect())) == Counter(repaired(rows))


def test_forecasts_follow_each_category(spark):
    monday = datetime(2024, 1, 1)
    # Made-up sales: steady, doubled at week 20, and only in the last, unfinished week.
    sold = {"steady": [3] * 31, "doubled": [5] * 20 + [10] * 11, "new": [0] * 30 + [4]}
    lines = [(c, monday + timedelta(weeks=w, hours=i)) for c, weeks in sold.items() for w, n in enumerate(weeks)
             for i in range(n)]
    found = defaultdict(dict)
    for r in weekly_forecast(spark.createDataFrame(lines, "category string, purchased_at timestamp_ntz")).collect():
        found[r.category][r.week] = (r.item_count, r.forecast)
    weeks = [date(2024, 1, 1) + timedelta(weeks=w) for w in range(26, 34)]
    assert all(sorted(own) == weeks for own in found.values())
    assert [n for n, _ in map(found["doubled"].get, weeks)] == [10] * 4 + [None] * 4
    assert all(abs(f - 3) < 1e-9 for _, f in found["steady"].values())
    assert all(f == 0 for _, f in found["new"].values())
    assert 8 < found["doubled"][weeks[0]][1] < found["doubled"][weeks[4]][1] <= 10


def test_forecasts_of_few_weeks(spark):
    lines = spark.createDataFrame([("a", datetime(2024, 1, 3)), ("a", datetime(2024, 1, 9))],
                                  "category string, purchased_at timestamp_ntz")
    found = sorted(map(tuple, weekly_forecast(lines).collect()))
    assert [r[2] for r in found] == [0, 0, 0, 1] + [None] * 4 and found[0][3] == 0 < found[4][3]
    assert weekly_forecast(lines.limit(0)).count() == 0


def test_forecasts_are_as_good_as_a_plain_mean(spark, sf001):
    rows = categories.weekly_sales_forecast(spark, sf001).collect()
    tested = min(r.week for r in rows)
    lines = categories.Prepared.of(spark, sf001)
    sold = Counter((r.category, r.week) for r in lines.items_categorized.join(
        lines.src.orders.select("order_id", "purchased_at"), "order_id").selectExpr(
            "category", "trunc(to_date(purchased_at), 'week') as week").collect())
    mean = lambda c: sum(sold[c, tested - timedelta(weeks=i)] for i in range(1, 9)) / 8
    known = [r for r in rows if r.item_count is not None]
    assert all(r.item_count == sold[r.category, r.week] for r in known)
    assert sum(abs(r.forecast - r.item_count) for r in known) <= 1.1 * sum(abs(mean(r.category) - r.item_count) for r in known)
