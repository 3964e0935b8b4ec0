"""CSV reports: write any result with a header, read a saved report back typed.

Reports round-trip without loss: whitespace inside values is kept (Spark's CSV
writer trims it by default, which would merge raw city spellings), timestamps are
written to the microsecond, doubles in Java's round-trip form, null as an empty
field and an empty string as ``""``, and each reads back as it was written.
"""

from __future__ import annotations

import os

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"

CSV_OPTIONS = {
    "header": "true",
    "encoding": "UTF-8",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampNTZFormat": TIMESTAMP_FORMAT,
    "escape": '"',
}

# Reading: an unquoted empty field is null and a quoted empty field ("") is an
# empty string.  Spark's reader treats both as null when its null marker is the
# empty text, so the marker is set to a control character no report contains.
READ_OPTIONS = {
    "nullValue": "\u0001",
    "multiLine": "true",
    "mode": "FAILFAST",
}

# Declared columns of every saved report, for reading them back typed.
REPORT_SCHEMAS: dict[str, str] = {
    "recommendation_quality": "method string, people bigint, hit_share double",
    "orders_by_state": "state string, order_count bigint",
    "cities_above_mean": "city string, order_count bigint",
    "order_value_overall": "avg_goods double, avg_freight double",
    "order_value_by_state": "state string, avg_goods double, avg_freight double",
    "order_value_by_city": "city string, avg_goods double, avg_freight double",
    "sellers_by_city": "state string, city string, seller_count bigint",
    "sellers_by_state": "state string, seller_count bigint",
    "city_centroids": "city string, state string, latitude double, longitude double",
    "cluster_categories": "category string, item_count bigint, avg_price double, "
                          "avg_freight double, seller_count bigint, cluster int",
    "cluster_summary": "cluster int, centre_item_count double, centre_avg_price double, "
                       "centre_avg_freight double, centre_seller_count double, "
                       "member_count bigint, sellers_per_item double",
    "review_score_overall": "avg_score double",
    "review_score_by_state": "state string, avg_score double",
    "review_score_by_city": "city string, avg_score double",
    "review_score_by_category": "category string, avg_score double",
    "payment_usage": "payment_type string, use_count bigint",
    "payment_usage_by_state": "state string, payment_type string, use_count bigint",
    "installments_overall": "avg_installments double",
    "installments_by_type": "payment_type string, avg_installments double",
    "card_installments_by_state": "state string, avg_card_installments double",
    "card_amount_by_state": "state string, avg_card_amount double",
    "lead_times_by_state": "state string, avg_delivery_days double, avg_logistics_days double",
    "freight_from_price_predictions": "order_id string, goods_total double, "
                                      "freight_total double, predicted_freight double, id bigint",
    "freight_from_price_metrics": "r2 double, rmse double",
    "freight_from_product_predictions": "order_id string, line_no int, weight_g double, "
                                        "length_cm double, height_cm double, width_cm double, "
                                        "price double, freight double, "
                                        "predicted_freight double, id bigint",
    "freight_from_product_metrics": "r2 double, rmse double",
    "installments_from_amount_predictions": "order_id string, payment_sequential int, "
                                            "amount double, installments double, "
                                            "predicted_installments double, id bigint",
    "installments_from_amount_metrics": "r2 double, rmse double",
    "score_from_lateness_predictions": "review_id string, order_id string, "
                                       "delivered_at timestamp_ntz, estimated_at timestamp_ntz, "
                                       "days_late double, score double, "
                                       "predicted_score double, id bigint",
    "score_from_lateness_metrics": "r2 double, rmse double",
    "state_scorecard_from_sources": "state string, order_count bigint, avg_goods double, "
                                    "avg_freight double, avg_score double, "
                                    "seller_count bigint, avg_card_installments double, "
                                    "avg_card_amount double, avg_delivery_days double, "
                                    "avg_logistics_days double, sellers_per_order double",
    "state_scorecard": "state string, order_count bigint, avg_goods double, "
                       "avg_freight double, avg_score double, seller_count bigint, "
                       "avg_card_installments double, avg_card_amount double, "
                       "avg_delivery_days double, avg_logistics_days double, "
                       "sellers_per_order double",
    "city_scorecard": "city string, order_count bigint, avg_goods double, avg_freight double, "
                      "avg_score double, seller_count bigint, latitude double, "
                      "longitude double, state string, sellers_per_order double",
    "category_scorecard": "category string, item_count bigint, avg_price double, "
                          "avg_freight double, seller_count bigint, cluster int, "
                          "avg_score double, sellers_per_item double",
    "payment_scorecard": "payment_type string, use_count bigint, avg_installments double",
    "installments_by_state": "state string, avg_installments double",
    "categories_above_mean": "category string, item_count bigint, avg_price double, "
                             "avg_freight double",
    "cluster_categories_k6": "category string, item_count bigint, avg_price double, "
                             "avg_freight double, seller_count bigint, cluster int",
    "city_scorecard_by_state": "state string, city string, order_count bigint, avg_goods double, "
                               "avg_freight double, avg_score double, seller_count bigint, "
                               "latitude double, longitude double, sellers_per_order double",
    "seller_scorecard": "seller_id string, city string, state string, item_count bigint, "
                        "order_count bigint, goods_total double, avg_score double, "
                        "late_handover_share double",
    "late_delivery_predictions": "order_id string, late boolean, late_probability double",
    "late_delivery_auc": "area_under_roc double",
}


class MissingReportError(FileNotFoundError):
    """A saved report needed as input does not exist."""


def observed_rows(observation: Observation, recount) -> int:
    """The row count an observation collected during a write, or ``recount()`` when
    the plan ran no task (an empty input with no partitions reports no metrics)."""
    try:
        return int(observation.get["rows"])
    except Exception:
        return int(recount())


def write_report(df: DataFrame, path: str, single_file: bool = False) -> int:
    """Write ``df`` as comma-separated CSV with a header to the folder ``path``,
    replacing what was there; returns the number of data rows written.

    The count is observed while writing (no second pass).  ``single_file=True``
    writes one part file, for small reports meant to be opened by hand.
    """
    observation = Observation()
    out = df.coalesce(1) if single_file else df
    out = out.observe(observation, F.count(F.lit(1)).alias("rows"))
    out.write.mode("overwrite").options(**CSV_OPTIONS).csv(path)
    spark = df.sparkSession
    return observed_rows(observation, lambda: spark.read.options(**CSV_OPTIONS)
                         .options(**READ_OPTIONS).csv(path).count())


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists on its file system.  Defining a text reader lists
    the path on the driver and fails at once when it is absent; no job runs."""
    try:
        spark.read.text(path)
    except AnalysisException as err:
        if "PATH_NOT_FOUND" in str(err) or "does not exist" in str(err):
            return False
        raise
    return True


def report_exists(spark: SparkSession, path: str) -> bool:
    """Whether a completed report (with its ``_SUCCESS`` marker) is at ``path``."""
    return path_exists(spark, path.rstrip("/") + "/_SUCCESS")


def read_report(spark: SparkSession, path: str,
                schema: str | T.StructType | None = None) -> DataFrame:
    """Read a saved report back as a typed table.

    ``schema`` defaults to the declared schema of the report named by the folder.
    Raises ``MissingReportError`` when the report is absent or incomplete.
    """
    if schema is None:
        name = os.path.basename(path.rstrip("/"))
        if name not in REPORT_SCHEMAS:
            raise KeyError(f"no declared schema for report {name!r}; pass one")
        schema = REPORT_SCHEMAS[name]
    if not report_exists(spark, path):
        raise MissingReportError(f"saved report not found (or incomplete): {path}")
    return (spark.read.schema(schema).options(**CSV_OPTIONS).options(**READ_OPTIONS)
            .csv(path))
