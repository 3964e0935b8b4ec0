"""Order, order-value, seller and centroid indicators by state and city."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.operators import indicators as ind
from marketlens.operators import nearest
from marketlens.operators.places import place_names, repaired_places
from marketlens.plans.base_sql import PREPARED_VIEWS_SQL
from marketlens.plans.common import Prepared


def orders_by_state(spark: SparkSession, source_dir: str, fmt: str = "parquet") -> DataFrame:
    """Located orders of every status per customer state."""
    return (ind.orders_by_state(Prepared.of(spark, source_dir, fmt).order_places)
            .orderBy(F.desc("order_count"), "state"))


def orders_by_city(spark: SparkSession, source_dir: str, fmt: str = "parquet") -> DataFrame:
    """Located orders per raw customer city text."""
    return ind.orders_by_city(Prepared.of(spark, source_dir, fmt).order_places)


def cities_above_mean(spark: SparkSession, source_dir: str, fmt: str = "parquet") -> DataFrame:
    """Cities with more orders than the mean city."""
    return (ind.cities_above_mean(orders_by_city(spark, source_dir, fmt))
            .orderBy(F.desc("order_count"), "city"))


def orders_in_busy_cities(spark: SparkSession, source_dir: str,
                          fmt: str = "parquet") -> DataFrame:
    """Located orders in above-mean cities."""
    p = Prepared.of(spark, source_dir, fmt).stored("orders_located")
    busy = ind.cities_above_mean(ind.orders_by_city(p.orders_located))
    return ind.orders_in_cities(p.orders_located, busy, keep=True)


def orders_outside_busy_cities(spark: SparkSession, source_dir: str,
                               fmt: str = "parquet") -> DataFrame:
    """Located orders with a city that is not above the mean."""
    p = Prepared.of(spark, source_dir, fmt).stored("orders_located")
    busy = ind.cities_above_mean(ind.orders_by_city(p.orders_located))
    return ind.orders_in_cities(p.orders_located, busy, keep=False)


def order_value_overall(spark: SparkSession, source_dir: str, fmt: str = "parquet") -> DataFrame:
    """Mean goods value and freight per located order with lines."""
    return ind.order_value_overall(Prepared.of(spark, source_dir, fmt).order_totals)


def order_value_by_state(spark: SparkSession, source_dir: str,
                         fmt: str = "parquet") -> DataFrame:
    """Mean goods value and freight per order by customer state."""
    return (ind.order_value_by(Prepared.of(spark, source_dir, fmt).order_totals, "state")
            .orderBy(F.desc("avg_goods"), "state"))


def order_value_by_city(spark: SparkSession, source_dir: str, fmt: str = "parquet") -> DataFrame:
    """Mean goods value and freight per order by raw customer city, every city."""
    return (ind.order_value_by(Prepared.of(spark, source_dir, fmt).order_totals, "city")
            .orderBy(F.desc("avg_goods"), "city"))


def sellers_by_city(spark: SparkSession, source_dir: str, fmt: str = "parquet") -> DataFrame:
    """Registered sellers per seller state and city."""
    return (ind.sellers_by_city(Prepared.of(spark, source_dir, fmt).sellers_located)
            .orderBy(F.desc("seller_count"), "state", "city"))


def sellers_by_state(spark: SparkSession, source_dir: str, fmt: str = "parquet") -> DataFrame:
    """Registered sellers per seller state."""
    return (ind.sellers_by_state(Prepared.of(spark, source_dir, fmt).sellers_located)
            .orderBy(F.desc("seller_count"), "state"))


def city_centroids(spark: SparkSession, source_dir: str, fmt: str = "parquet") -> DataFrame:
    """Mean map point per raw city text and state."""
    p = Prepared.of(spark, source_dir, fmt)
    return ind.city_centroids(p.src.geo_points, p.src.states)


def order_value_quantiles_by_state(spark: SparkSession, source_dir: str,
                                   fmt: str = "parquet") -> DataFrame:
    """Approximate median and 90th percentile of order total per customer state."""
    return ind.quantiles_by(Prepared.of(spark, source_dir, fmt).order_totals, "state",
                            "order_total", ("median_order_total", "p90_order_total"))


def repeat_buyers_by_state(spark: SparkSession, source_dir: str,
                           fmt: str = "parquet") -> DataFrame:
    """People buying per customer state and the share with two or more orders."""
    p = Prepared.of(spark, source_dir, fmt)
    return ind.repeat_buyers_by_state(p.src.only("shop_orders", "customer_id"), p.src.shoppers,
                                      p.src.states)


def buyer_cohorts(spark: SparkSession, source_dir: str, fmt: str = "parquet") -> DataFrame:
    """People by the month of their first order, and how many buy again in later months."""
    p = Prepared.of(spark, source_dir, fmt)
    return ind.buyer_cohorts(p.src.only("shop_orders", "customer_id", "purchased_at"),
                             p.src.shoppers, p.src.states)


def city_spellings(spark: SparkSession, source_dir: str, fmt: str = "parquet") -> DataFrame:
    """Every raw city spelling of shoppers, merchants and map points with its place name."""
    src = Prepared.of(spark, source_dir, fmt).src
    return place_names([src.raw(name) for name in ("shoppers", "merchants", "geo_points")])


def city_repairs(spark: SparkSession, source_dir: str, fmt: str = "parquet") -> DataFrame:
    """Every place name with the town that it stands for, so that misspelt ones count there."""
    src = Prepared.of(spark, source_dir, fmt).src
    return repaired_places([src.shoppers, src.merchants, src.geo_points])


def nearest_sellers(spark: SparkSession, source_dir: str, fmt: str = "parquet") -> DataFrame:
    """The five sellers nearest to each shopper, by their postcodes."""
    src = Prepared.of(spark, source_dir, fmt).src
    return nearest.nearest_sellers(src.shoppers, src.merchants, src.geo_points)


BUYER_COHORTS_SQL = PREPARED_VIEWS_SQL + """,
bought AS (SELECT s.customer_unique_id AS person, ol.order_id,
                  date_trunc('month', ol.purchased_at)::DATE AS month
           FROM orders_located ol JOIN shoppers s ON ol.customer_id = s.customer_id),
first_month AS (SELECT person, min(month) AS cohort_month FROM bought GROUP BY person),
sizes AS (SELECT cohort_month, count(*) AS people FROM first_month GROUP BY cohort_month)
SELECT f.cohort_month, date_diff('month', f.cohort_month, b.month)::INT AS months_later,
       count(DISTINCT b.person) AS buyer_count, count(*) AS order_count,
       count(DISTINCT b.person)::DOUBLE / any_value(z.people) AS buyer_share
FROM bought b JOIN first_month f ON b.person = f.person
JOIN sizes z ON f.cohort_month = z.cohort_month
WHERE b.month IS NOT NULL
GROUP BY f.cohort_month, b.month"""

REPEAT_BUYERS_BY_STATE_SQL = PREPARED_VIEWS_SQL + """,
per_person AS (
    SELECT ol.state, s.customer_unique_id, count(ol.order_id) AS orders
    FROM orders_located ol JOIN shoppers s ON ol.customer_id = s.customer_id
    GROUP BY ol.state, s.customer_unique_id)
SELECT state, count(*) AS buyer_count, count(*) FILTER (WHERE orders >= 2) AS repeat_buyer_count,
       CAST(count(*) FILTER (WHERE orders >= 2) AS DOUBLE) / count(*) AS repeat_share
FROM per_person GROUP BY state"""

ORDERS_BY_STATE_SQL = PREPARED_VIEWS_SQL + """
SELECT state, count(order_id) AS order_count FROM orders_located
GROUP BY state ORDER BY order_count DESC, state"""

ORDERS_BY_CITY_SQL = PREPARED_VIEWS_SQL + "SELECT * FROM city_counts"

CITIES_ABOVE_MEAN_SQL = PREPARED_VIEWS_SQL + """
SELECT * FROM busy_cities ORDER BY order_count DESC, city"""

ORDERS_IN_BUSY_CITIES_SQL = PREPARED_VIEWS_SQL + """
SELECT order_id, order_status, purchased_at, city, state FROM orders_located
WHERE city IN (SELECT city FROM busy_cities)"""

ORDERS_OUTSIDE_BUSY_CITIES_SQL = PREPARED_VIEWS_SQL + """
SELECT order_id, order_status, purchased_at, city, state FROM orders_located
WHERE city IS NOT NULL
  AND city NOT IN (SELECT city FROM busy_cities WHERE city IS NOT NULL)"""

ORDER_VALUE_OVERALL_SQL = PREPARED_VIEWS_SQL + """
SELECT avg(goods_total) AS avg_goods, avg(freight_total) AS avg_freight FROM order_totals"""

ORDER_VALUE_BY_STATE_SQL = PREPARED_VIEWS_SQL + """
SELECT state, avg(goods_total) AS avg_goods, avg(freight_total) AS avg_freight
FROM order_totals GROUP BY state ORDER BY avg_goods DESC, state"""

ORDER_VALUE_BY_CITY_SQL = PREPARED_VIEWS_SQL + """
SELECT city, avg(goods_total) AS avg_goods, avg(freight_total) AS avg_freight
FROM order_totals GROUP BY city ORDER BY avg_goods DESC, city"""

SELLERS_BY_CITY_SQL = PREPARED_VIEWS_SQL + """
SELECT state, city, count(seller_id) AS seller_count FROM sellers_located
GROUP BY state, city ORDER BY seller_count DESC, state, city"""

SELLERS_BY_STATE_SQL = PREPARED_VIEWS_SQL + """
SELECT state, count(seller_id) AS seller_count FROM sellers_located
GROUP BY state ORDER BY seller_count DESC, state"""

CITY_CENTROIDS_SQL = PREPARED_VIEWS_SQL + "SELECT * FROM city_centroids"

NEAREST_SELLERS_SQL = """
WITH points AS (SELECT zip_prefix, avg(lat) AS lat, avg(lng) AS lng FROM geo_points GROUP BY zip_prefix),
pairs AS (
    SELECT s.customer_id, m.seller_id, 2 * 6371 * asin(sqrt(least(1, pow(sin(radians(b.lat - a.lat) / 2), 2)
           + cos(radians(a.lat)) * cos(radians(b.lat)) * pow(sin(radians(b.lng - a.lng) / 2), 2)))) AS distance_km
    FROM shoppers s JOIN points a ON s.zip_prefix = a.zip_prefix
    CROSS JOIN (merchants m JOIN points b ON m.zip_prefix = b.zip_prefix)),
ranked AS (SELECT customer_id, CAST(row_number() OVER (PARTITION BY customer_id ORDER BY distance_km, seller_id)
                                    AS INTEGER) AS rank, seller_id, distance_km FROM pairs)
SELECT * FROM ranked WHERE rank <= 5"""
