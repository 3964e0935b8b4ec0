"""Audit of the raw source tables before reports use them."""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from marketlens.operators.audit import REFERENCES, failed_checks
from marketlens.plans.reports import default_output_dir
from marketlens.sources.schemas import KEEP_REPEATS
from marketlens.sources.stored import written
from marketlens.sources.tables import read_table


def source_audit(spark: SparkSession, source_dir: str, output_dir: str | None = None,
                 fmt: str = "parquet") -> DataFrame:
    """Rows checked and rows failing per check and table.

    Exact repeats count once, except for map points.  Every failing row is written, with
    the column ``check_name``, to ``<output_dir>/quarantine/<table>``, which replaces that of
    the previous audit; the sources stay as they are.
    """
    out = f"{(output_dir or default_output_dir(spark, source_dir)).rstrip('/')}/quarantine"
    # As tables of their own, so that the joins can split a value that fills many rows.
    known = {(target, column): written(
        read_table(spark, source_dir, target, fmt).select(column).where(F.col(column).isNotNull())
        .distinct(), f"known-{column}")
        for target, column in dict.fromkeys((r.target, r.column) for r in REFERENCES)}
    counts = []
    for table in dict.fromkeys(r.table for r in REFERENCES):
        rows = read_table(spark, source_dir, table, fmt)
        if table not in KEEP_REPEATS:
            rows = rows.distinct()
        flagged, checks = failed_checks(rows, table, known)
        # Counted in the pass that writes the failing rows; no others are stored.
        seen = Observation()
        failing = [F.count_if(F.array_contains("failed", c)).alias(c) for c in checks]
        (flagged.observe(seen, F.count(F.lit(1)).alias("rows_checked"), *failing)
         .withColumn("check_name", F.explode("failed")).drop("failed")
         .write.mode("overwrite").parquet(f"{out}/{table}"))
        found = seen.get  # without any value if an empty table needed no task
        counts += [(c, table, found.get("rows_checked", 0), found.get(c, 0)) for c in checks]
    return spark.createDataFrame(
        counts, "check_name string, table_name string, rows_checked bigint, rows_failing bigint")


SOURCE_AUDIT_SQL = """
WITH o AS (SELECT DISTINCT * FROM shop_orders), l AS (SELECT DISTINCT * FROM order_lines),
p AS (SELECT DISTINCT * FROM payments), r AS (SELECT DISTINCT * FROM reviews),
pr AS (SELECT DISTINCT * FROM products), s AS (SELECT DISTINCT * FROM shoppers),
m AS (SELECT DISTINCT * FROM merchants)
SELECT 'unknown_customer' AS check_name, 'shop_orders' AS table_name, count(*) AS rows_checked,
       count(*) FILTER (WHERE NOT EXISTS (FROM shoppers x WHERE x.customer_id = o.customer_id))
           AS rows_failing FROM o
UNION ALL SELECT 'bad_lead_time', 'shop_orders', count(*), count(*) FILTER (
    WHERE order_status = 'delivered' AND (logistics_at IS NULL OR delivered_at IS NULL
          OR logistics_at <= purchased_at OR delivered_at <= purchased_at)) FROM o
UNION ALL SELECT 'unknown_order', 'order_lines', count(*), count(*) FILTER (
    WHERE NOT EXISTS (FROM shop_orders x WHERE x.order_id = l.order_id)) FROM l
UNION ALL SELECT 'unknown_order', 'payments', count(*), count(*) FILTER (
    WHERE NOT EXISTS (FROM shop_orders x WHERE x.order_id = p.order_id)) FROM p
UNION ALL SELECT 'unknown_order', 'reviews', count(*), count(*) FILTER (
    WHERE NOT EXISTS (FROM shop_orders x WHERE x.order_id = r.order_id)) FROM r
UNION ALL SELECT 'unknown_product', 'order_lines', count(*), count(*) FILTER (
    WHERE NOT EXISTS (FROM products x WHERE x.product_id = l.product_id)) FROM l
UNION ALL SELECT 'unknown_seller', 'order_lines', count(*), count(*) FILTER (
    WHERE NOT EXISTS (FROM merchants x WHERE x.seller_id = l.seller_id)) FROM l
UNION ALL SELECT 'unknown_category', 'products', count(*), count(*) FILTER (
    WHERE NOT EXISTS (FROM category_names x WHERE x.category_local = pr.category_local)) FROM pr
UNION ALL SELECT 'unknown_state', 'shoppers', count(*), count(*) FILTER (
    WHERE NOT EXISTS (FROM state_codes x WHERE x.state_code = s.state_code)) FROM s
UNION ALL SELECT 'unknown_state', 'merchants', count(*), count(*) FILTER (
    WHERE NOT EXISTS (FROM state_codes x WHERE x.state_code = m.state_code)) FROM m
UNION ALL SELECT 'unknown_state', 'geo_points', count(*), count(*) FILTER (
    WHERE NOT EXISTS (FROM state_codes x WHERE x.state_code = g.state_code)) FROM geo_points g"""
