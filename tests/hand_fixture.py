"""A tiny hand-made marketplace with known answers.

All names, ids and values are made up for the tests.  The rows include the awkward
cases: a repeated order, line, payment and review row (copies), an order of an
unknown customer, an order without lines, a product without a category, two
reviews on one order, a city name used in two states, a state with orders and no
seller, dates that are missing or out of order, and a map point whose state code
is lower case.
"""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import SparkSession

from marketlens.sources.schemas import SCHEMAS


def day(d: float) -> datetime:
    return datetime(2024, 1, 1) + timedelta(days=d - 1)


ROWS = {
    "state_codes": [("Alpha", "AA"), ("Bêta", "BB"), ("Gamma", "CC")],
    "category_names": [("livros", "books"), ("jogos", "games")],
    "shoppers": [("c1", "u1", "01001", "rio", "AA"), ("c2", "u2", "02002", "rio", "BB"),
                 ("c3", "u3", "01003", "lago", "AA"), ("c4", "u4", "03004", "serra", "CC")],
    "merchants": [("s1", "01001", "rio", "AA"), ("s2", "02002", "rio", "BB"),
                  ("s3", "01003", "lago", "AA")],
    "products": [("p1", "livros", 10, 100, 1, 300.0, 20.0, 3.0, 14.0),
                 ("p2", "jogos", 12, 120, 2, 900.0, 30.0, 8.0, 30.0),
                 ("p3", None, 8, 80, None, None, None, None, None)],
    "shop_orders": [
        ("o1", "c1", "delivered", day(1), day(1), day(2), day(5.5), day(10)),
        ("o1", "c1", "delivered", day(1), day(1), day(2), day(5.5), day(10)),
        ("o2", "c1", "delivered", day(1), day(1), day(4), day(12.5), day(10)),
        ("o3", "c2", "delivered", day(2), day(2), day(1), day(11), day(10)),
        ("o4", "c3", "canceled", day(3), None, None, None, day(10)),
        ("o5", "c4", "delivered", day(3), day(3), day(4), None, day(10)),
        ("o6", "c9", "delivered", day(3), day(3), day(4), day(20), day(10)),
    ],
    "order_lines": [
        ("o1", 1, "p1", "s1", day(2), 10.0, 2.0), ("o1", 1, "p1", "s1", day(2), 10.0, 2.0),
        ("o1", 2, "p1", "s1", day(2), 10.0, 2.0), ("o2", 1, "p1", "s2", day(2), 40.0, 5.0),
        ("o3", 1, "p2", "s3", day(3), 100.0, 20.0), ("o5", 1, "p3", "s3", day(4), 60.0, 7.0),
        ("o6", 1, "p1", "s1", day(4), 999.0, 99.0),
    ],
    "payments": [
        ("o1", 1, "credit_card", 2, 20.0), ("o1", 1, "credit_card", 2, 20.0),
        ("o1", 2, "voucher", 1, 4.0), ("o2", 1, "credit_card", 4, 45.0),
        ("o3", 1, "boleto", 1, 120.0), ("o6", 1, "credit_card", 9, 999.0),
    ],
    "reviews": [
        ("r1", "o1", 5, None, "fine", day(6), day(7)),
        ("r1", "o1", 5, None, "fine", day(6), day(7)),
        ("r2", "o2", 2, None, None, day(13), day(14)),
        ("r3", "o3", 1, None, None, day(12), day(12)),
        ("r4", "o3", 3, "ok", None, day(12), day(13)),
        ("r9", "o6", 1, None, None, day(21), day(21)),
    ],
    "geo_points": [
        ("01001", -10.0, -40.0, "rio", "AA"), ("01002", -12.0, -42.0, "rio", "AA"),
        ("02002", -20.0, -50.0, "rio", "BB"), ("02003", 0.0, 0.0, "rio", "aa"),
    ],
}


def write_fixture(spark: SparkSession, folder: str) -> str:
    """Write the hand-made tables as Parquet under ``folder``; returns ``folder``."""
    for name, rows in ROWS.items():
        spark.createDataFrame(rows, SCHEMAS[name]).coalesce(1).write.mode("overwrite") \
            .parquet(f"{folder}/{name}.parquet")
    return folder
