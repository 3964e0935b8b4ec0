"""Delivery lead-time and lateness indicators."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from marketlens.operators import indicators as ind
from marketlens.plans.base_sql import PREPARED_VIEWS_SQL
from marketlens.plans.common import Prepared


def lead_times_by_state(spark: SparkSession, source_dir: str,
                        fmt: str = "parquet") -> DataFrame:
    """Mean delivery and logistics lead times in days per customer state."""
    return ind.lead_times_by_state(Prepared.of(spark, source_dir, fmt).order_lead_times)


def late_deliveries(spark: SparkSession, source_dir: str, fmt: str = "parquet") -> DataFrame:
    """Reviews of delivered orders that arrived after the estimate, with days late."""
    return Prepared.of(spark, source_dir, fmt).late_deliveries


def review_score_by_late_days(spark: SparkSession, source_dir: str,
                              fmt: str = "parquet") -> DataFrame:
    """Mean review score of late deliveries per whole number of days late."""
    return ind.review_score_by_late_days(Prepared.of(spark, source_dir, fmt).late_deliveries)


def delivery_time_curves(spark: SparkSession, source_dir: str, fmt: str = "parquet") -> DataFrame:
    """Share of orders still awaited after each day since purchase, per customer state."""
    return ind.delivery_time_curves(Prepared.of(spark, source_dir, fmt).stored("orders_located").orders_located)


def delivery_days_quantiles_by_state(spark: SparkSession, source_dir: str,
                                     fmt: str = "parquet") -> DataFrame:
    """Approximate median and 90th percentile of delivery days per customer state."""
    return ind.quantiles_by(Prepared.of(spark, source_dir, fmt).order_lead_times, "state",
                            "delivery_days", ("median_delivery_days", "p90_delivery_days"))


def late_delivery_share_by_state(spark: SparkSession, source_dir: str,
                                 fmt: str = "parquet") -> DataFrame:
    """Share of dated delivered orders that arrived after the estimate, per state."""
    return ind.late_delivery_share_by_state(Prepared.of(spark, source_dir, fmt).orders_located)


def seller_dispatch_days_by_state(spark: SparkSession, source_dir: str,
                                  fmt: str = "parquet") -> DataFrame:
    """Mean days from purchase to the line's shipping limit, per seller state."""
    p = Prepared.of(spark, source_dir, fmt)
    timed = p.src.with_columns("order_lines", ("shipping_limit_at",))
    return ind.seller_dispatch_days_by_state(timed, p.orders_located, p.sellers_located)


def shipping_lanes(spark: SparkSession, source_dir: str, fmt: str = "parquet") -> DataFrame:
    """Lines, freight, distance and delivery time from each seller state to each buyer state."""
    src = Prepared.of(spark, source_dir, fmt).src
    return ind.shipping_lanes(src.only("order_lines", "seller_id", "freight"), src.orders,
                              src.shoppers, src.merchants, src.states, src.geo_points)


SHIPPING_LANES_SQL = PREPARED_VIEWS_SQL + """,
points AS (SELECT zip_prefix, avg(lat) AS lat, avg(lng) AS lng FROM geo_points GROUP BY zip_prefix),
lanes AS (
    SELECT sl.state AS seller_state, ol.state AS buyer_state, l.freight, lt.delivery_days,
           2 * 6371 * asin(sqrt(pow(sin(radians(a.lat - b.lat) / 2), 2)
               + cos(radians(a.lat)) * cos(radians(b.lat)) * pow(sin(radians(a.lng - b.lng) / 2), 2)))
               AS km
    FROM lines_clean l
    JOIN orders_located ol ON l.order_id = ol.order_id
    JOIN sellers_located sl ON l.seller_id = sl.seller_id
    JOIN merchants m ON l.seller_id = m.seller_id
    JOIN shoppers s ON ol.customer_id = s.customer_id
    LEFT JOIN points a ON m.zip_prefix = a.zip_prefix
    LEFT JOIN points b ON s.zip_prefix = b.zip_prefix
    LEFT JOIN order_lead_times lt ON l.order_id = lt.order_id)
SELECT seller_state, buyer_state, count(*) AS line_count, avg(freight) AS avg_freight,
       avg(km) AS avg_distance_km, avg(delivery_days) AS avg_delivery_days
FROM lanes GROUP BY seller_state, buyer_state"""

REVIEW_SCORE_BY_LATE_DAYS_SQL = PREPARED_VIEWS_SQL + """
SELECT CAST(floor(days_late) AS BIGINT) AS late_days, avg(score) AS avg_score, count(*) AS review_count
FROM late_deliveries GROUP BY late_days"""

DELIVERY_TIME_CURVES_SQL = PREPARED_VIEWS_SQL + """,
observed AS (
    SELECT state, delivered_at IS NOT NULL AS arrived,
           (epoch_us(coalesce(delivered_at, (SELECT greatest(max(purchased_at), max(delivered_at))
                                             FROM orders_located))) - epoch_us(purchased_at))
               // 86400000000 AS day
    FROM orders_located
    WHERE order_status NOT IN ('canceled', 'unavailable')
          AND CASE WHEN delivered_at IS NULL THEN order_status <> 'delivered' ELSE delivered_at > purchased_at END),
days AS (SELECT state, day, count(*) AS arrived_count FROM observed WHERE arrived GROUP BY state, day),
risk AS (SELECT d.state, d.day, d.arrived_count, count(*) AS at_risk
         FROM days d JOIN observed o ON o.state = d.state AND o.day >= d.day GROUP BY ALL)
SELECT state, CAST(day AS INTEGER) AS day, at_risk, arrived_count,
       product(1 - arrived_count / at_risk) OVER (PARTITION BY state ORDER BY day) AS waiting_share
FROM risk"""

LATE_DELIVERY_SHARE_BY_STATE_SQL = PREPARED_VIEWS_SQL + """
SELECT state, count(order_id) AS delivered_count,
       count(*) FILTER (WHERE delivered_at > estimated_at) AS late_count,
       CAST(count(*) FILTER (WHERE delivered_at > estimated_at) AS DOUBLE) / count(order_id)
           AS late_share
FROM orders_located
WHERE order_status = 'delivered' AND delivered_at IS NOT NULL AND estimated_at IS NOT NULL
GROUP BY state"""

SELLER_DISPATCH_DAYS_BY_STATE_SQL = PREPARED_VIEWS_SQL + """
SELECT sl.state, count(*) AS line_count,
       avg(CAST(epoch_us(l.shipping_limit_at) - epoch_us(ol.purchased_at) AS DOUBLE)
           / 86400000000) AS avg_dispatch_days
FROM (SELECT DISTINCT order_id, line_no, product_id, seller_id, price, freight,
             shipping_limit_at FROM order_lines) l
JOIN orders_located ol ON l.order_id = ol.order_id
JOIN sellers_located sl ON l.seller_id = sl.seller_id
WHERE l.shipping_limit_at IS NOT NULL
GROUP BY sl.state"""

LEAD_TIMES_BY_STATE_SQL = PREPARED_VIEWS_SQL + """
SELECT state, avg(delivery_days) AS avg_delivery_days, avg(logistics_days) AS avg_logistics_days
FROM order_lead_times GROUP BY state"""

LATE_DELIVERIES_SQL = PREPARED_VIEWS_SQL + "SELECT * FROM late_deliveries"
