"""Queries returning the prepared views of a source folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from marketlens.plans.base_sql import PREPARED_VIEWS_SQL
from marketlens.plans.common import Prepared


def orders_located(spark: SparkSession, source_dir: str, fmt: str = "parquet") -> DataFrame:
    """One row per located order with the shopper's city and state name."""
    return Prepared.of(spark, source_dir, fmt).orders_located


def sellers_located(spark: SparkSession, source_dir: str, fmt: str = "parquet") -> DataFrame:
    """One row per registered seller in a known state."""
    return Prepared.of(spark, source_dir, fmt).sellers_located


def items_located(spark: SparkSession, source_dir: str, fmt: str = "parquet") -> DataFrame:
    """Order lines of located orders, placed at the buyer."""
    return Prepared.of(spark, source_dir, fmt).items_located


def items_categorized(spark: SparkSession, source_dir: str, fmt: str = "parquet") -> DataFrame:
    """Located lines with product size, weight and English category."""
    return Prepared.of(spark, source_dir, fmt).items_categorized


def items_with_sellers(spark: SparkSession, source_dir: str, fmt: str = "parquet") -> DataFrame:
    """Categorised located lines of registered sellers."""
    return Prepared.of(spark, source_dir, fmt).items_with_sellers


def order_totals(spark: SparkSession, source_dir: str, fmt: str = "parquet") -> DataFrame:
    """Goods, freight and overall total of each located order with lines."""
    return Prepared.of(spark, source_dir, fmt).order_totals


def order_reviews(spark: SparkSession, source_dir: str, fmt: str = "parquet") -> DataFrame:
    """One row per review of a located order."""
    return Prepared.of(spark, source_dir, fmt).order_reviews


def item_reviews(spark: SparkSession, source_dir: str, fmt: str = "parquet") -> DataFrame:
    """Each review of an order paired with each categorised line of the order."""
    return Prepared.of(spark, source_dir, fmt).item_reviews


def order_payments(spark: SparkSession, source_dir: str, fmt: str = "parquet") -> DataFrame:
    """One row per payment of a located order."""
    return Prepared.of(spark, source_dir, fmt).order_payments


def delivered_orders(spark: SparkSession, source_dir: str, fmt: str = "parquet") -> DataFrame:
    """Located orders with status delivered."""
    return Prepared.of(spark, source_dir, fmt).delivered_orders


def order_lead_times(spark: SparkSession, source_dir: str, fmt: str = "parquet") -> DataFrame:
    """Lead times in days of delivered orders with both times positive."""
    return Prepared.of(spark, source_dir, fmt).order_lead_times


ORDERS_LOCATED_SQL = PREPARED_VIEWS_SQL + "SELECT * FROM orders_located"
SELLERS_LOCATED_SQL = PREPARED_VIEWS_SQL + "SELECT * FROM sellers_located"
ITEMS_LOCATED_SQL = PREPARED_VIEWS_SQL + "SELECT * FROM items_located"
ITEMS_CATEGORIZED_SQL = PREPARED_VIEWS_SQL + "SELECT * FROM items_categorized"
ITEMS_WITH_SELLERS_SQL = PREPARED_VIEWS_SQL + "SELECT * FROM items_with_sellers"
ORDER_TOTALS_SQL = PREPARED_VIEWS_SQL + "SELECT * FROM order_totals"
ORDER_REVIEWS_SQL = PREPARED_VIEWS_SQL + "SELECT * FROM order_reviews"
ITEM_REVIEWS_SQL = PREPARED_VIEWS_SQL + "SELECT * FROM item_reviews"
ORDER_PAYMENTS_SQL = PREPARED_VIEWS_SQL + "SELECT * FROM order_payments"
DELIVERED_ORDERS_SQL = PREPARED_VIEWS_SQL + "SELECT * FROM delivered_orders"
ORDER_LEAD_TIMES_SQL = PREPARED_VIEWS_SQL + "SELECT * FROM order_lead_times"
