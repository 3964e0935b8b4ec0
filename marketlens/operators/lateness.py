"""A model of late deliveries from what is known when an order is placed."""

from __future__ import annotations

from datetime import date

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.functions import days_between

FEATURES = ["promised_days", "log_promised_days", "log_goods", "log_freight"]
TEST_MONTHS = 3


def dated_deliveries(delivered: DataFrame, totals: DataFrame) -> DataFrame:
    """Delivered orders with a delivery date, whether they were ``late``, and what was known
    at purchase: promised time, goods value and freight.  Orders without lines have zeros."""
    promised = F.coalesce(days_between("purchased_at", "estimated_at"), F.lit(0.0))
    log = lambda c: F.log1p(F.greatest(F.coalesce(F.col(c), F.lit(0.0)), F.lit(0.0)))
    return (delivered.where(F.col("delivered_at").isNotNull())
            .join(totals, "order_id", "left")
            .select("order_id", "purchased_at", "delivered_at",
                    F.coalesce(F.col("delivered_at") > F.col("estimated_at"), F.lit(False)).alias("late"),
                    promised.alias("promised_days"),
                    F.log1p(F.greatest(promised, F.lit(0.0))).alias("log_promised_days"),
                    log("goods_total").alias("log_goods"), log("freight_total").alias("log_freight")))


def first_test_day(orders: DataFrame, months: int = TEST_MONTHS) -> date | None:
    """First day of the last ``months`` calendar months in which orders were placed."""
    return orders.agg(F.add_months(F.trunc(F.to_date(F.max("purchased_at")), "month"),
                                   1 - months)).first()[0]


def late_probabilities(orders: DataFrame, months: int = TEST_MONTHS) -> DataFrame:
    """(order_id, late, late_probability) of the orders placed in the last ``months`` months.

    The model is a logistic regression on the orders placed and delivered before those
    months.  Without any such order every probability is 0.5.
    """
    start = F.lit(first_test_day(orders, months)).cast("timestamp_ntz")
    past = orders.where((F.col("purchased_at") < start) & (F.col("delivered_at") < start))
    test = orders.where(F.col("purchased_at") >= start)
    if past.isEmpty():
        return test.select("order_id", "late", F.lit(0.5).alias("late_probability"))
    vectors = VectorAssembler(inputCols=FEATURES, outputCol="features").transform(
        past.withColumn("label", F.col("late").cast("double")))
    model = LogisticRegression(regParam=1e-3).fit(vectors)
    score = F.lit(float(model.intercept))
    for name, weight in zip(FEATURES, model.coefficients):
        score += float(weight) * F.col(name)
    return test.select("order_id", "late", (1 / (1 + F.exp(-score))).alias("late_probability"))
