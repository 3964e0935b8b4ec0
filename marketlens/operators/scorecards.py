"""Scorecards: one wide row per state, city, category or payment type.

Each starts from a table whose keys decide the rows and left-joins measures onto
it; a measure missing for a key stays null, and so does any ratio built on it.
The inputs are per-group aggregates (one row per key), so the joins are small.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.functions import left_join_all, ratio


def state_scorecard(order_counts: DataFrame, order_value: DataFrame, scores: DataFrame,
                    seller_counts: DataFrame, card_payments: DataFrame,
                    lead_times: DataFrame) -> DataFrame:
    """Orders, order value, review score, sellers, credit-card installments and
    amount, lead times and sellers per order, for each state that has orders.

    ``card_payments`` carries both card measures (``card_payments_by_state``)."""
    card = card_payments.select("state", "avg_card_installments", "avg_card_amount")
    joined = left_join_all(order_counts.select("state", "order_count"),
                           [order_value.select("state", "avg_goods", "avg_freight"),
                            scores.select("state", "avg_score"),
                            seller_counts.select("state", "seller_count"),
                            card,
                            lead_times.select("state", "avg_delivery_days",
                                              "avg_logistics_days")],
                           "state")
    return joined.select("state", "order_count", "avg_goods", "avg_freight", "avg_score",
                         "seller_count", "avg_card_installments", "avg_card_amount",
                         "avg_delivery_days", "avg_logistics_days",
                         ratio("seller_count", "order_count").alias("sellers_per_order"))


def city_scorecard(busy_cities: DataFrame, order_value: DataFrame, scores: DataFrame,
                   seller_counts: DataFrame, centroids: DataFrame) -> DataFrame:
    """Above-mean cities matched on raw city text alone.

    Seller counts and centroids are keyed by state and city but joined on the city
    only, so a name present in several states fans out (s seller rows times c
    centroid rows).  Sums over this table double-count; use
    ``city_scorecard_by_state`` for one row per place.
    """
    joined = left_join_all(busy_cities.select("city", "order_count"),
                           [order_value.select("city", "avg_goods", "avg_freight"),
                            scores.select("city", "avg_score"),
                            seller_counts.select("city", "seller_count"),
                            centroids.select("city", "latitude", "longitude", "state")],
                           "city")
    return joined.select("city", "order_count", "avg_goods", "avg_freight", "avg_score",
                         "seller_count", "latitude", "longitude", "state",
                         ratio("seller_count", "order_count").alias("sellers_per_order"))


def city_scorecard_by_state(busy_places: DataFrame, order_value: DataFrame, scores: DataFrame,
                            seller_counts: DataFrame, centroids: DataFrame) -> DataFrame:
    """Above-mean (state, city) pairs with the same measures, one row per pair."""
    keys = ["state", "city"]
    joined = left_join_all(busy_places.select(*keys, "order_count"),
                           [order_value.select(*keys, "avg_goods", "avg_freight"),
                            scores.select(*keys, "avg_score"),
                            seller_counts.select(*keys, "seller_count"),
                            centroids.select(*keys, "latitude", "longitude")],
                           keys)
    return joined.select("state", "city", "order_count", "avg_goods", "avg_freight",
                         "avg_score", "seller_count", "latitude", "longitude",
                         ratio("seller_count", "order_count").alias("sellers_per_order"))


def category_scorecard(clustered: DataFrame, scores: DataFrame) -> DataFrame:
    """Clustered categories with their review score and sellers per line."""
    joined = clustered.join(scores.select("category", "avg_score"), "category", "left")
    return joined.select("category", "item_count", "avg_price", "avg_freight", "seller_count",
                         "cluster", "avg_score",
                         ratio("seller_count", "item_count").alias("sellers_per_item"))


def payment_scorecard(usage: DataFrame, installments: DataFrame) -> DataFrame:
    """Payment types with their use count and mean installments."""
    return (usage.select("payment_type", "use_count")
            .join(installments.select("payment_type", "avg_installments"), "payment_type", "left")
            .select("payment_type", "use_count", "avg_installments"))


def seller_scorecard(sellers: DataFrame, lines: DataFrame, located: DataFrame,
                     reviews: DataFrame) -> DataFrame:
    """Sales, review score and share of late hand-overs of each registered seller.

    A review counts once for every seller of its order, however many lines they have in
    it, so lines are summed per seller and order first.  A hand-over is late if the carrier
    got the order after the line's shipping limit; orders without a hand-over time do not
    count.  Sellers without sales have zero counts and null means.
    """
    handed_over = F.col("logistics_at").isNotNull()
    per_order = (lines.select("order_id", "seller_id", "price", "shipping_limit_at")
                 .join(located.select("order_id", "logistics_at"), "order_id")
                 .groupBy("seller_id", "order_id")
                 .agg(F.count(F.lit(1)).alias("lines"), F.sum("price").alias("goods"),
                      F.count_if(handed_over).alias("handed_over"),
                      F.count_if(F.col("logistics_at") > F.col("shipping_limit_at")).alias("late")))
    scores = reviews.groupBy("order_id").agg(F.count("score").alias("reviews"),
                                             F.sum("score").alias("score_sum"))
    sales = (per_order.join(scores, "order_id", "left").groupBy("seller_id")
             .agg(F.sum("lines").alias("item_count"), F.count("order_id").alias("order_count"),
                  F.sum("goods").alias("goods_total"),
                  ratio(F.sum("score_sum"), F.sum("reviews")).alias("avg_score"),
                  ratio(F.sum("late"), F.sum("handed_over")).alias("late_handover_share")))
    return (sellers.select("seller_id", "city", "state").join(sales, "seller_id", "left")
            .fillna(0, ["item_count", "order_count", "goods_total"]))
