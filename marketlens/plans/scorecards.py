"""Scorecards built straight from the source tables.

The report job ``scorecard_reports`` builds the same scorecards from saved
indicator reports instead (see ``marketlens.plans.reports``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from marketlens.operators import indicators as ind
from marketlens.operators import scorecards as sc
from marketlens.plans.base_sql import PREPARED_VIEWS_SQL
from marketlens.plans.common import Prepared


def state_scorecard_of(p: Prepared) -> DataFrame:
    """The state scorecard of prepared views."""
    return sc.state_scorecard(
        ind.orders_by_state(p.orders_located),
        ind.order_value_by(p.order_totals, "state"),
        ind.review_score_by(p.review_places, "state"),
        ind.sellers_by_state(p.sellers_located),
        ind.card_payments_by_state(p.order_payments),
        ind.lead_times_by_state(p.order_lead_times))


def city_scorecard_of(p: Prepared) -> DataFrame:
    """The city scorecard (namesakes fan out) of prepared views."""
    busy = ind.cities_above_mean(ind.orders_by_city(p.order_places))
    return sc.city_scorecard(
        busy,
        ind.order_value_by(p.order_totals, "city"),
        ind.review_score_by(p.review_places, "city"),
        ind.sellers_by_city(p.sellers_located),
        ind.city_centroids(p.src.geo_points, p.src.states))


def city_scorecard_by_state_of(p: Prepared) -> DataFrame:
    """The (state, city) scorecard of prepared views."""
    keys = ["state", "city"]
    places = ind.orders_by(p.order_places, keys)
    return sc.city_scorecard_by_state(
        ind.above_mean(places, "order_count"),
        ind.order_value_by(p.order_totals, keys),
        ind.review_score_by(p.review_places, keys),
        ind.sellers_by_city(p.sellers_located),
        ind.city_centroids(p.src.geo_points, p.src.states))


def payment_scorecard_of(p: Prepared) -> DataFrame:
    """The payment scorecard of prepared views."""
    return ind.payment_profile(p.order_payments)


def state_scorecard(spark: SparkSession, source_dir: str, fmt: str = "parquet") -> DataFrame:
    """One row per state with orders: orders, value, score, sellers, card payments,
    lead times and sellers per order."""
    return state_scorecard_of(Prepared.of(spark, source_dir, fmt).stored("orders_located"))


def city_scorecard(spark: SparkSession, source_dir: str, fmt: str = "parquet") -> DataFrame:
    """Above-mean cities with value, score, sellers and centroid, matched on city text."""
    return city_scorecard_of(Prepared.of(spark, source_dir, fmt).stored("order_places"))


def city_scorecard_by_state(spark: SparkSession, source_dir: str, fmt: str = "parquet",
                            views: Prepared | None = None) -> DataFrame:
    """Above-mean (state, city) pairs with the same measures, one row per pair."""
    return city_scorecard_by_state_of(
        views or Prepared.of(spark, source_dir, fmt).stored("order_places"))


def payment_scorecard(spark: SparkSession, source_dir: str, fmt: str = "parquet") -> DataFrame:
    """Payment types with use count and mean installments."""
    return payment_scorecard_of(Prepared.of(spark, source_dir, fmt))


def seller_scorecard(spark: SparkSession, source_dir: str, fmt: str = "parquet") -> DataFrame:
    """One row per registered seller: sales, review score and share of late hand-overs."""
    p = Prepared.of(spark, source_dir, fmt)
    lines = p.src.only("order_lines", "seller_id", "price", "shipping_limit_at")
    return sc.seller_scorecard(p.sellers_located, lines, p.orders_located, p.src.reviews)


SELLER_SCORECARD_SQL = PREPARED_VIEWS_SQL + """,
sold AS (SELECT l.seller_id, l.order_id, l.price, ol.logistics_at, l.shipping_limit_at
         FROM lines_clean l JOIN orders_located ol ON l.order_id = ol.order_id),
sales AS (SELECT seller_id, count(*) AS item_count, count(DISTINCT order_id) AS order_count,
                 sum(price) AS goods_total,
                 avg(CASE WHEN logistics_at IS NULL THEN NULL
                          WHEN logistics_at > shipping_limit_at THEN 1.0 ELSE 0.0 END)
                     AS late_handover_share
          FROM sold GROUP BY seller_id),
scores AS (SELECT s.seller_id, avg(r.score) AS avg_score
           FROM (SELECT DISTINCT seller_id, order_id FROM sold) s
           JOIN order_reviews r ON s.order_id = r.order_id GROUP BY s.seller_id)
SELECT sl.seller_id, sl.city, sl.state, coalesce(sales.item_count, 0) AS item_count,
       coalesce(sales.order_count, 0) AS order_count,
       coalesce(sales.goods_total, 0.0) AS goods_total, scores.avg_score,
       sales.late_handover_share
FROM sellers_located sl LEFT JOIN sales ON sl.seller_id = sales.seller_id
LEFT JOIN scores ON sl.seller_id = scores.seller_id"""

STATE_SCORECARD_SQL = PREPARED_VIEWS_SQL + """,
ob AS (SELECT state, count(order_id) AS order_count FROM orders_located GROUP BY state),
ov AS (SELECT state, avg(goods_total) AS avg_goods, avg(freight_total) AS avg_freight
       FROM order_totals GROUP BY state),
rs AS (SELECT state, avg(score) AS avg_score FROM order_reviews GROUP BY state),
sb AS (SELECT state, count(seller_id) AS seller_count FROM sellers_located GROUP BY state),
cp AS (SELECT state, avg(installments) AS avg_card_installments,
              avg(amount) AS avg_card_amount
       FROM order_payments WHERE payment_type = 'credit_card' GROUP BY state),
lt AS (SELECT state, avg(delivery_days) AS avg_delivery_days,
              avg(logistics_days) AS avg_logistics_days
       FROM order_lead_times GROUP BY state)
SELECT ob.state, ob.order_count, ov.avg_goods, ov.avg_freight, rs.avg_score, sb.seller_count,
       cp.avg_card_installments, cp.avg_card_amount, lt.avg_delivery_days,
       lt.avg_logistics_days,
       CAST(sb.seller_count AS DOUBLE) / ob.order_count AS sellers_per_order
FROM ob LEFT JOIN ov ON ob.state = ov.state
LEFT JOIN rs ON ob.state = rs.state
LEFT JOIN sb ON ob.state = sb.state
LEFT JOIN cp ON ob.state = cp.state
LEFT JOIN lt ON ob.state = lt.state"""

CITY_SCORECARD_SQL = PREPARED_VIEWS_SQL + """,
ov AS (SELECT city, avg(goods_total) AS avg_goods, avg(freight_total) AS avg_freight
       FROM order_totals GROUP BY city),
rs AS (SELECT city, avg(score) AS avg_score FROM order_reviews GROUP BY city),
sc AS (SELECT state, city, count(seller_id) AS seller_count FROM sellers_located
       GROUP BY state, city)
SELECT b.city, b.order_count, ov.avg_goods, ov.avg_freight, rs.avg_score, sc.seller_count,
       cc.latitude, cc.longitude, cc.state,
       CAST(sc.seller_count AS DOUBLE) / b.order_count AS sellers_per_order
FROM busy_cities b LEFT JOIN ov ON b.city = ov.city
LEFT JOIN rs ON b.city = rs.city
LEFT JOIN sc ON b.city = sc.city
LEFT JOIN city_centroids cc ON b.city = cc.city"""

CITY_SCORECARD_BY_STATE_SQL = PREPARED_VIEWS_SQL + """,
pc AS (SELECT state, city, count(order_id) AS order_count FROM orders_located
       GROUP BY state, city),
busy AS (SELECT * FROM pc WHERE order_count > (SELECT avg(order_count) FROM pc)),
ov AS (SELECT state, city, avg(goods_total) AS avg_goods, avg(freight_total) AS avg_freight
       FROM order_totals GROUP BY state, city),
rs AS (SELECT state, city, avg(score) AS avg_score FROM order_reviews GROUP BY state, city),
sc AS (SELECT state, city, count(seller_id) AS seller_count FROM sellers_located
       GROUP BY state, city)
SELECT b.state, b.city, b.order_count, ov.avg_goods, ov.avg_freight, rs.avg_score,
       sc.seller_count, cc.latitude, cc.longitude,
       CAST(sc.seller_count AS DOUBLE) / b.order_count AS sellers_per_order
FROM busy b
LEFT JOIN ov ON b.state = ov.state AND b.city = ov.city
LEFT JOIN rs ON b.state = rs.state AND b.city = rs.city
LEFT JOIN sc ON b.state = sc.state AND b.city = sc.city
LEFT JOIN city_centroids cc ON b.state = cc.state AND b.city = cc.city"""

PAYMENT_SCORECARD_SQL = PREPARED_VIEWS_SQL + """,
pu AS (SELECT payment_type, count(*) AS use_count FROM order_payments GROUP BY payment_type),
ib AS (SELECT payment_type, avg(installments) AS avg_installments FROM order_payments
       GROUP BY payment_type)
SELECT pu.payment_type, pu.use_count, ib.avg_installments
FROM pu LEFT JOIN ib ON pu.payment_type = ib.payment_type"""
