"""Products: what is bought together, what to recommend, how prices change, and which are unusual."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.operators import products as prod
from marketlens.operators.lateness import first_test_day
from marketlens.operators.views import orders_located
from marketlens.plans.base_sql import PREPARED_VIEWS_SQL
from marketlens.plans.common import Prepared
from marketlens.plans.reports import ReportRun, default_output_dir
from marketlens.sources.stored import written


def _dated_lines(p: Prepared, *columns: str) -> DataFrame:
    """Lines of located orders with ``columns``, the order's purchase time and its customer."""
    orders = orders_located(p.src.only("shop_orders", "customer_id", "purchased_at"), p.src.shoppers, p.src.states)
    return p.src.only("order_lines", *columns).join(
        orders.select("order_id", "customer_id", "purchased_at"), "order_id")


def products_bought_together(spark: SparkSession, source_dir: str, fmt: str = "parquet",
                             min_orders: int = 2) -> DataFrame:
    """Sets of products that ``min_orders`` orders or more hold, with confidence and lift."""
    p = Prepared.of(spark, source_dir, fmt)
    baskets = (p.src.only("order_lines", "product_id").join(p.order_places.select("order_id"), "order_id")
               .select("order_id", "product_id").distinct())
    return prod.bought_together(written(baskets, "baskets"), min_orders)


def product_recommendations(spark: SparkSession, source_dir: str, output_dir: str | None = None,
                            fmt: str = "parquet", test_months: int = 3) -> DataFrame:
    """Ten products for each person, learnt from all but the last ``test_months`` months.

    Writes the report ``recommendation_quality``: the share of people who bought a recommended
    product in those months, beside the share that the most popular products reach.
    """
    p = Prepared.of(spark, source_dir, fmt)
    buyers = p.src.shoppers.join(p.src.states.select("state_code"), "state_code").select(
        "customer_id", "customer_unique_id")
    orders = p.src.raw("shop_orders").select("order_id", "customer_id", "purchased_at").join(buyers, "customer_id")
    # Copies of orders and lines go after the join, which has them side by side.
    sold = written(p.src.raw("order_lines").select("order_id", "product_id").join(orders, "order_id")
                   .select("customer_unique_id", "order_id", "product_id", "purchased_at").distinct(), "dated-sales")
    start = F.lit(first_test_day(sold, test_months)).cast("timestamp_ntz")
    before, later = sold.where(F.col("purchased_at") < start), sold.where(F.col("purchased_at") >= start)
    recommended = written(prod.recommend(before), "recommendations")
    methods = {"recommended": recommended, "most popular": prod.popular_products(before)}
    quality = [prod.hit_share(found, before, later).select(F.lit(name).alias("method"), "people", "hit_share")
               for name, found in methods.items()]
    run = ReportRun(spark, output_dir or default_output_dir(spark, source_dir))
    run.write("recommendation_quality", quality[0].union(quality[1]))
    return recommended


def price_changes(spark: SparkSession, source_dir: str, fmt: str = "parquet") -> DataFrame:
    """Each sold line beside the time and price of the product's previous sale."""
    sold = _dated_lines(Prepared.of(spark, source_dir, fmt), "product_id", "price")
    return prod.price_changes(written(sold.drop("customer_id"), "sold-lines"))


def price_outliers(spark: SparkSession, source_dir: str, fmt: str = "parquet") -> DataFrame:
    """Sold lines priced far from the product's usual price, to find typing errors."""
    p = Prepared.of(spark, source_dir, fmt)
    sold = p.src.only("order_lines", "product_id", "price").join(p.order_places.select("order_id"), "order_id")
    return prod.price_outliers(written(sold, "sold-lines"))


PRODUCTS_BOUGHT_TOGETHER_SQL = PREPARED_VIEWS_SQL.replace("WITH", "WITH RECURSIVE", 1) + """,
baskets AS (SELECT DISTINCT order_id, product_id FROM items_located),
held AS (
    SELECT order_id, [product_id] AS products FROM baskets
    UNION ALL SELECT h.order_id, list_append(h.products, b.product_id)
    FROM held h JOIN baskets b ON h.order_id = b.order_id AND b.product_id > h.products[-1]),
sets AS (SELECT products, count(*) AS order_count FROM held GROUP BY products),
rules AS (SELECT list_filter(products, lambda x: x <> consequent) AS antecedent, consequent, order_count
          FROM (SELECT products, order_count, unnest(products) AS consequent FROM sets
                WHERE order_count >= 2 AND len(products) > 1))
SELECT r.antecedent, r.consequent, r.order_count, r.order_count / a.order_count AS confidence,
       r.order_count / a.order_count / (c.order_count / (SELECT count(DISTINCT order_id) FROM baskets)) AS lift
FROM rules r JOIN sets a ON r.antecedent = a.products JOIN sets c ON c.products = [r.consequent]"""

PRICE_CHANGES_SQL = PREPARED_VIEWS_SQL + """,
sold AS (SELECT i.order_id, i.line_no, i.product_id, o.purchased_at, i.price
         FROM items_located i JOIN orders_located o ON i.order_id = o.order_id),
moments AS (SELECT product_id, purchased_at, arg_max(price, (order_id, line_no)) AS price
            FROM sold GROUP BY product_id, purchased_at)
SELECT s.order_id, s.line_no, s.product_id, s.purchased_at, s.price, m.purchased_at AS previous_at,
       m.price AS previous_price
FROM sold s ASOF LEFT JOIN moments m ON s.product_id = m.product_id AND s.purchased_at > m.purchased_at"""

PRICE_OUTLIERS_SQL = PREPARED_VIEWS_SQL + """,
sold AS (SELECT order_id, line_no, product_id, price FROM items_located WHERE price > 0),
usual AS (SELECT product_id, median(price) AS usual_price, count(*) AS sales FROM sold
          GROUP BY product_id HAVING count(*) >= 5),
far AS (SELECT s.*, u.usual_price, u.sales, abs(ln(s.price / u.usual_price)) AS distance
        FROM sold s JOIN usual u ON s.product_id = u.product_id),
middle AS (SELECT product_id, median(distance) AS middle FROM far GROUP BY product_id)
SELECT f.order_id, f.line_no, f.product_id, f.price, f.usual_price, f.sales,
       (SELECT round(f.price * m.factor, 2)
        FROM (VALUES (1, 0.1::DOUBLE), (2, 10), (3, 0.01), (4, 100)) m(place, factor)
        WHERE abs(ln(f.price * m.factor / f.usual_price)) <= ln(2) ORDER BY m.place LIMIT 1) AS likely_price
FROM far f JOIN middle d ON f.product_id = d.product_id
WHERE f.distance > ln(2) AND f.distance > 5 * d.middle"""
