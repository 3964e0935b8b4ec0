"""Checks of the raw tables: broken references and impossible delivery times."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


class Reference(NamedTuple):
    """Every ``column`` of ``table`` must occur in the same column of ``target``."""

    check: str
    table: str
    column: str
    target: str


REFERENCES = [
    Reference("unknown_customer", "shop_orders", "customer_id", "shoppers"),
    Reference("unknown_order", "order_lines", "order_id", "shop_orders"),
    Reference("unknown_order", "payments", "order_id", "shop_orders"),
    Reference("unknown_order", "reviews", "order_id", "shop_orders"),
    Reference("unknown_product", "order_lines", "product_id", "products"),
    Reference("unknown_seller", "order_lines", "seller_id", "merchants"),
    Reference("unknown_category", "products", "category_local", "category_names"),
    Reference("unknown_state", "shoppers", "state_code", "state_codes"),
    Reference("unknown_state", "merchants", "state_code", "state_codes"),
    Reference("unknown_state", "geo_points", "state_code", "state_codes"),
]
BAD_LEAD_TIME = "bad_lead_time"


def bad_lead_time() -> Column:
    """A delivered order whose hand-over or delivery is missing or not after its purchase."""
    in_order = ((F.col("logistics_at") > F.col("purchased_at"))
                & (F.col("delivered_at") > F.col("purchased_at")))
    return (F.coalesce(F.col("order_status") == F.lit("delivered"), F.lit(False))
            & ~F.coalesce(in_order, F.lit(False)))


def failed_checks(rows: DataFrame, table: str, known: dict[tuple[str, str], DataFrame]
                  ) -> tuple[DataFrame, list[str]]:
    """``rows`` with the array ``failed`` of the checks that each row fails, and the names of
    all checks of the table.

    ``known`` has the distinct values of each (target, column); a null reference fails.
    """
    names, marks = [], []
    for check, _, column, target in (r for r in REFERENCES if r.table == table):
        found = known[target, column].withColumn(f"_{check}", F.lit(True))
        rows = rows.join(found, column, "left")
        names.append(check)
        marks.append(F.when(F.col(f"_{check}").isNull(), F.lit(check)))
    if table == "shop_orders":
        names.append(BAD_LEAD_TIME)
        marks.append(F.when(bad_lead_time(), F.lit(BAD_LEAD_TIME)))
    return (rows.withColumn("failed", F.array_compact(F.array(*marks)))
            .drop(*[f"_{name}" for name in names]), names)
