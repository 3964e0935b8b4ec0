"""Prepared views: orders, lines, payments and reviews placed at the buyer's city and
state, and the per-order and per-line tables the indicators are computed from.

All inputs are typed source tables without copied rows (see ``marketlens.sources``).
No join carries a broadcast hint: the planner broadcasts a side only when its
estimated size is under ``spark.sql.autoBroadcastJoinThreshold`` - the two lookups
(27 states, 71 categories) always are - and adaptive execution re-checks sizes at
run time, otherwise shuffling both sides on the key and splitting skewed keys.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlens.functions import days_between

ORDER_COLUMNS = ["order_id", "customer_id", "order_status", "purchased_at", "logistics_at",
                 "delivered_at", "estimated_at", "city", "state"]
LINE_COLUMNS = ["order_id", "line_no", "product_id", "seller_id", "price", "freight",
                "city", "state"]
DIMENSION_COLUMNS = ["weight_g", "length_cm", "height_cm", "width_cm"]
CATEGORISED_COLUMNS = LINE_COLUMNS + DIMENSION_COLUMNS + ["category"]


def state_names(states: DataFrame) -> DataFrame:
    """state_code -> state (full name), from the state lookup."""
    return states.select("state_code", F.col("state_name").alias("state"))


def orders_located(orders: DataFrame, shoppers: DataFrame, states: DataFrame) -> DataFrame:
    """One row per order whose customer is a known shopper in a known state, with the
    shopper's raw city text and the state's full name.  Orders of every status.
    ``orders`` needs its two ids; of the other order columns, those it has are kept."""
    located = (orders
               .join(shoppers.select("customer_id", "city", "state_code"), "customer_id")
               .join(state_names(states), "state_code"))
    return located.select(*[c for c in ORDER_COLUMNS if c in located.columns])


def sellers_located(sellers: DataFrame, states: DataFrame) -> DataFrame:
    """One row per registered seller in a known state, with the seller's own city."""
    return sellers.join(state_names(states), "state_code").select("seller_id", "city", "state")


def items_located(lines: DataFrame, located: DataFrame) -> DataFrame:
    """One row per order line of a located order, placed at the buyer's city and state.
    Lines whose seller is not registered stay."""
    return (lines.join(located.select("order_id", "city", "state"), "order_id")
            .select(*LINE_COLUMNS))


def items_categorized(items: DataFrame, products: DataFrame, categories: DataFrame) -> DataFrame:
    """Located lines with the product's size and weight and its English category.
    Products that are unknown, uncategorised or untranslated drop out."""
    product_info = products.select("product_id", "category_local", *DIMENSION_COLUMNS)
    names = categories.select("category_local", F.col("category_english").alias("category"))
    return (items.join(product_info, "product_id")
            .join(names, "category_local")
            .select(*CATEGORISED_COLUMNS))


def items_with_sellers(categorised: DataFrame, sellers: DataFrame) -> DataFrame:
    """Categorised lines whose seller is in the merchant register (a semi join: no
    merchant column is added and no line is repeated)."""
    return categorised.join(sellers.select("seller_id"), "seller_id", "left_semi") \
        .select(*CATEGORISED_COLUMNS)


def order_totals(lines: DataFrame, located: DataFrame) -> DataFrame:
    """Goods, freight and overall total of each located order that has lines.

    Lines are summed per order before the join, so the join sees one row per order
    instead of one per line; the result equals summing the located lines.
    """
    sums = lines.groupBy("order_id").agg(
        F.sum("price").alias("goods_total"), F.sum("freight").alias("freight_total"))
    return (sums.join(located.select("order_id", "city", "state"), "order_id")
            .select("order_id", "city", "state", "goods_total", "freight_total",
                    (F.col("goods_total") + F.col("freight_total")).alias("order_total")))


def order_reviews(reviews: DataFrame, located: DataFrame) -> DataFrame:
    """One row per (review, order) of a located order, with the order's status,
    delivery dates and place.  An order keeps all its different reviews."""
    return (reviews.select("review_id", "order_id", "score")
            .join(located.select("order_id", "order_status", "delivered_at", "estimated_at",
                                 "city", "state"), "order_id")
            .select("review_id", "order_id", "score", "order_status", "delivered_at",
                    "estimated_at", "city", "state"))


def review_places(reviews: DataFrame, located: DataFrame) -> DataFrame:
    """Score, city and state of every review of a located order."""
    return (reviews.select("review_id", "order_id", "score")
            .join(located.select("order_id", "city", "state"), "order_id"))


def item_reviews(categorised: DataFrame, reviews: DataFrame) -> DataFrame:
    """Every review of an order paired with each categorised line of that order
    (three lines and two reviews give six rows)."""
    return (categorised.select("order_id", "line_no", "category")
            .join(reviews.select("order_id", "review_id", "score"), "order_id")
            .select("order_id", "line_no", "review_id", "category", "score"))


def order_payments(payments: DataFrame, located: DataFrame) -> DataFrame:
    """One row per payment of a located order, with the buyer's state."""
    return (payments.select("order_id", "payment_sequential", "payment_type", "installments",
                            "amount")
            .join(located.select("order_id", "state"), "order_id")
            .select("order_id", "payment_sequential", "payment_type", "installments",
                    "amount", "state"))


def delivered_orders(located: DataFrame) -> DataFrame:
    """Located orders whose status is exactly ``delivered``; null dates stay."""
    return located.where(F.col("order_status") == F.lit("delivered"))


def order_lead_times(delivered: DataFrame) -> DataFrame:
    """Logistics and delivery lead times in fractional days from purchase.

    An order stays only when both are non-null and strictly positive, so a bad date
    removes it from both means downstream.
    """
    return (delivered
            .select("order_id", "state", "city",
                    days_between("purchased_at", "logistics_at").alias("logistics_days"),
                    days_between("purchased_at", "delivered_at").alias("delivery_days"))
            .where((F.col("logistics_days") > 0) & (F.col("delivery_days") > 0)))


def valid_delivery_days() -> Column:
    """The delivery time that ``order_lead_times`` gives an order, or null if it leaves it out."""
    delivery = days_between("purchased_at", "delivered_at")
    return F.when((F.col("order_status") == F.lit("delivered")) & (delivery > 0)
                  & (days_between("purchased_at", "logistics_at") > 0), delivery)


def late_deliveries(reviews_of_orders: DataFrame) -> DataFrame:
    """Reviews of delivered orders that arrived strictly after the estimated date,
    with the days late (elapsed seconds over 86,400) and the score as a double."""
    return (reviews_of_orders
            .where((F.col("order_status") == F.lit("delivered"))
                   & (F.col("delivered_at") > F.col("estimated_at")))
            .select("review_id", "order_id", "delivered_at", "estimated_at",
                    days_between("estimated_at", "delivered_at").alias("days_late"),
                    F.col("score").cast("double").alias("score")))
