"""Declared schemas of the ten source tables and the keys that identify a row.

Every table is read with these names and types whatever the file format; a value
that does not parse to its declared type becomes null.
"""

from __future__ import annotations

from pyspark.sql import types as T

S = T.StringType()
I = T.IntegerType()
D = T.DoubleType()
TS = T.TimestampNTZType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


SCHEMAS: dict[str, T.StructType] = {
    "state_codes": _schema(("state_name", S), ("state_code", S)),
    "category_names": _schema(("category_local", S), ("category_english", S)),
    "shoppers": _schema(("customer_id", S), ("customer_unique_id", S), ("zip_prefix", S),
                        ("city", S), ("state_code", S)),
    "merchants": _schema(("seller_id", S), ("zip_prefix", S), ("city", S), ("state_code", S)),
    "products": _schema(("product_id", S), ("category_local", S), ("name_length", I),
                        ("description_length", I), ("photos_qty", I), ("weight_g", D),
                        ("length_cm", D), ("height_cm", D), ("width_cm", D)),
    "shop_orders": _schema(("order_id", S), ("customer_id", S), ("order_status", S),
                           ("purchased_at", TS), ("approved_at", TS), ("logistics_at", TS),
                           ("delivered_at", TS), ("estimated_at", TS)),
    "order_lines": _schema(("order_id", S), ("line_no", I), ("product_id", S), ("seller_id", S),
                           ("shipping_limit_at", TS), ("price", D), ("freight", D)),
    "payments": _schema(("order_id", S), ("payment_sequential", I), ("payment_type", S),
                        ("installments", I), ("amount", D)),
    "reviews": _schema(("review_id", S), ("order_id", S), ("score", I), ("comment_title", S),
                       ("comment_message", S), ("created_at", TS), ("answered_at", TS)),
    "geo_points": _schema(("zip_prefix", S), ("lat", D), ("lng", D), ("city", S),
                          ("state_code", S)),
}

TABLE_NAMES: tuple[str, ...] = tuple(SCHEMAS)

# Columns that identify one real row of a fact table.  Rows equal on these are
# re-exported copies of one another, so one of them is kept.
ROW_KEYS: dict[str, tuple[str, ...]] = {
    "shop_orders": ("order_id",),
    "order_lines": ("order_id", "line_no"),
    "payments": ("order_id", "payment_sequential"),
    "reviews": ("order_id", "review_id"),
}

# Columns the analytics use from each fact table.  Copies are removed with a
# DISTINCT over these columns only: copies are identical rows, so this equals
# keeping one row per key, while it leaves wide unused columns (review texts)
# unread, runs as a hash aggregation and lets filters on any of these columns
# pass below it to the scan.
USED_COLUMNS: dict[str, tuple[str, ...]] = {
    "shop_orders": ("order_id", "customer_id", "order_status", "purchased_at", "logistics_at",
                    "delivered_at", "estimated_at"),
    "order_lines": ("order_id", "line_no", "product_id", "seller_id", "price", "freight"),
    "payments": ("order_id", "payment_sequential", "payment_type", "installments", "amount"),
    "reviews": ("review_id", "order_id", "score"),
}

# Tables whose rows are unique by construction (lookups and registers).
UNIQUE_TABLES: tuple[str, ...] = ("state_codes", "category_names", "shoppers", "merchants",
                                  "products")

# Repeated map points are real observations and are all kept.
KEEP_REPEATS: tuple[str, ...] = ("geo_points",)
