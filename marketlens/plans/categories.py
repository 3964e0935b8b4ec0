"""Category indicators over categorised lines of registered sellers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.operators import indicators as ind
from marketlens.operators.forecast import weekly_forecast
from marketlens.plans.base_sql import PREPARED_VIEWS_SQL
from marketlens.plans.common import Prepared


def category_sales(spark: SparkSession, source_dir: str, fmt: str = "parquet") -> DataFrame:
    """Line count, mean price and mean freight per English category."""
    return (ind.category_sales(Prepared.of(spark, source_dir, fmt).items_with_sellers)
            .orderBy(F.desc("item_count"), "category"))


def freight_share_by_category(spark: SparkSession, source_dir: str,
                              fmt: str = "parquet") -> DataFrame:
    """Freight as a share of goods value per English category."""
    return (ind.freight_share_by_category(Prepared.of(spark, source_dir, fmt).items_with_sellers)
            .orderBy(F.desc("freight_share"), "category"))


def weekly_sales_forecast(spark: SparkSession, source_dir: str, fmt: str = "parquet") -> DataFrame:
    """Weekly lines per category for the last four full weeks and the coming four, with forecasts."""
    p = Prepared.of(spark, source_dir, fmt)
    lines = p.items_categorized.select("order_id", "category").join(
        p.src.only("shop_orders", "purchased_at"), "order_id")
    return weekly_forecast(lines)


def category_sellers(spark: SparkSession, source_dir: str, fmt: str = "parquet") -> DataFrame:
    """Exact distinct sellers per English category."""
    return ind.category_sellers(Prepared.of(spark, source_dir, fmt).items_with_sellers)


def category_sellers_approx(spark: SparkSession, source_dir: str,
                            fmt: str = "parquet") -> DataFrame:
    """Estimated distinct sellers per English category."""
    return ind.category_sellers_approx(Prepared.of(spark, source_dir, fmt).items_with_sellers)


def category_profile(spark: SparkSession, source_dir: str, fmt: str = "parquet") -> DataFrame:
    """The four clustering measures per category."""
    return ind.category_profile(Prepared.of(spark, source_dir, fmt).items_with_sellers)


def categories_above_mean(spark: SparkSession, source_dir: str, fmt: str = "parquet",
                          views: Prepared | None = None) -> DataFrame:
    """Categories with more lines than the mean category."""
    p = views or Prepared.of(spark, source_dir, fmt)
    sales = ind.category_sales(p.items_with_sellers)
    return ind.categories_above_mean(sales).orderBy(F.desc("item_count"), "category")


def category_sales_by_state(spark: SparkSession, source_dir: str,
                            fmt: str = "parquet") -> DataFrame:
    """Line count, mean price and mean freight per customer state and category."""
    return (ind.category_sales_by_state(Prepared.of(spark, source_dir, fmt).items_with_sellers)
            .orderBy("state", F.desc("item_count"), "category"))


CATEGORY_SALES_BY_STATE_SQL = PREPARED_VIEWS_SQL + """
SELECT state, category, count(*) AS item_count, avg(price) AS avg_price,
       avg(freight) AS avg_freight
FROM items_with_sellers GROUP BY state, category ORDER BY state, item_count DESC, category"""

CATEGORY_SALES_SQL = PREPARED_VIEWS_SQL + """
SELECT category, count(*) AS item_count, avg(price) AS avg_price, avg(freight) AS avg_freight
FROM items_with_sellers GROUP BY category ORDER BY item_count DESC, category"""

FREIGHT_SHARE_BY_CATEGORY_SQL = PREPARED_VIEWS_SQL + """
SELECT category, sum(freight) / nullif(sum(price), 0) AS freight_share
FROM items_with_sellers GROUP BY category ORDER BY freight_share DESC, category"""

CATEGORY_SELLERS_SQL = PREPARED_VIEWS_SQL + """
SELECT category, count(DISTINCT seller_id) AS seller_count
FROM items_with_sellers GROUP BY category"""

CATEGORY_PROFILE_SQL = PREPARED_VIEWS_SQL + """
SELECT category, count(*) AS item_count, avg(price) AS avg_price, avg(freight) AS avg_freight,
       count(DISTINCT seller_id) AS seller_count
FROM items_with_sellers GROUP BY category"""

CATEGORIES_ABOVE_MEAN_SQL = PREPARED_VIEWS_SQL + """,
sales AS (SELECT category, count(*) AS item_count, avg(price) AS avg_price,
                 avg(freight) AS avg_freight
          FROM items_with_sellers GROUP BY category)
SELECT * FROM sales WHERE item_count > (SELECT avg(item_count) FROM sales)
ORDER BY item_count DESC, category"""
