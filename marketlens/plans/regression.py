"""Linear regression studies: freight, installments and review score.

Each study has three queries: ``<study>_predictions`` and ``<study>_metrics`` from
seeded 10,000 / 25,000 / 5,000-row train and test samples, and ``<study>_fit``, the
least-squares fit over every eligible row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marketlens.operators import regression as reg
from marketlens.operators.indicators import CARD
from marketlens.operators.sampling import sample_n
from marketlens.plans.base_sql import PREPARED_VIEWS_SQL
from marketlens.plans.common import Prepared
from marketlens.sources.stored import written

FREIGHT_FROM_PRICE = reg.Study(
    "freight_from_price", ("goods_total",), "freight_total", ("order_id",), 10_000,
    "predicted_freight", ("order_id", "goods_total", "freight_total"))
FREIGHT_FROM_PRODUCT = reg.Study(
    "freight_from_product", ("weight_g", "length_cm", "height_cm", "width_cm", "price"),
    "freight", ("order_id", "line_no"), 10_000, "predicted_freight",
    ("order_id", "line_no", "weight_g", "length_cm", "height_cm", "width_cm", "price",
     "freight"))
INSTALLMENTS_FROM_AMOUNT = reg.Study(
    "installments_from_amount", ("amount",), "installments",
    ("order_id", "payment_sequential"), 25_000, "predicted_installments",
    ("order_id", "payment_sequential", "amount", "installments"))
SCORE_FROM_LATENESS = reg.Study(
    "score_from_lateness", ("days_late",), "score", ("review_id", "order_id"), 5_000,
    "predicted_score",
    ("review_id", "order_id", "delivered_at", "estimated_at", "days_late", "score"))

STUDIES = (FREIGHT_FROM_PRICE, FREIGHT_FROM_PRODUCT, INSTALLMENTS_FROM_AMOUNT,
           SCORE_FROM_LATENESS)


def study_input(p: Prepared, study: reg.Study) -> DataFrame:
    """Eligible rows of a study."""
    if study is FREIGHT_FROM_PRICE:
        base = p.order_totals
    elif study is FREIGHT_FROM_PRODUCT:
        base = p.items_categorized
    elif study is INSTALLMENTS_FROM_AMOUNT:
        # Card payments read directly, located or not; installments as a double.
        base = (p.src.payments.where(F.col("payment_type") == F.lit(CARD))
                .withColumn("installments", F.col("installments").cast("double")))
    elif study is SCORE_FROM_LATENESS:
        base = p.late_deliveries
    else:
        raise ValueError(f"unknown study {study.name}")
    return reg.eligible_rows(base, study)


def run(p: Prepared, study: reg.Study) -> reg.StudyResult:
    """Predictions and metrics of a study on prepared views."""
    return reg.run_study(study_input(p, study), study)


def fit_of(p: Prepared, study: reg.Study) -> DataFrame:
    """Least-squares fit of a study over all of its eligible rows."""
    return reg.fit_all(study_input(p, study), study)


def freight_from_price_predictions(spark: SparkSession, source_dir: str,
                                   fmt: str = "parquet") -> DataFrame:
    """Test-sample predictions of an order's freight total from its goods total (10,000-row
    samples)."""
    return run(Prepared.of(spark, source_dir, fmt), FREIGHT_FROM_PRICE).predictions


def freight_from_price_metrics(spark: SparkSession, source_dir: str,
                               fmt: str = "parquet") -> DataFrame:
    """Train R squared and test RMSE of the model of an order's freight total from its
    goods total."""
    return run(Prepared.of(spark, source_dir, fmt), FREIGHT_FROM_PRICE).metrics


def freight_from_price_fit(spark: SparkSession, source_dir: str,
                           fmt: str = "parquet") -> DataFrame:
    """Least-squares fit of an order's freight total from its goods total over every
    eligible row."""
    return fit_of(Prepared.of(spark, source_dir, fmt), FREIGHT_FROM_PRICE)


def freight_from_product_predictions(spark: SparkSession, source_dir: str,
                                     fmt: str = "parquet") -> DataFrame:
    """Test-sample predictions of a line's freight from product weight, sizes and price
    (10,000-row samples)."""
    return run(Prepared.of(spark, source_dir, fmt), FREIGHT_FROM_PRODUCT).predictions


def freight_from_product_metrics(spark: SparkSession, source_dir: str,
                                 fmt: str = "parquet") -> DataFrame:
    """Train R squared and test RMSE of the model of a line's freight from product weight,
    sizes and price."""
    return run(Prepared.of(spark, source_dir, fmt), FREIGHT_FROM_PRODUCT).metrics


def freight_from_product_fit(spark: SparkSession, source_dir: str,
                             fmt: str = "parquet") -> DataFrame:
    """Least-squares fit of a line's freight from product weight, sizes and price over
    every eligible row."""
    return fit_of(Prepared.of(spark, source_dir, fmt), FREIGHT_FROM_PRODUCT)


def installments_from_amount_predictions(spark: SparkSession, source_dir: str,
                                         fmt: str = "parquet") -> DataFrame:
    """Test-sample predictions of credit-card installments from the payment amount
    (25,000-row samples)."""
    return run(Prepared.of(spark, source_dir, fmt), INSTALLMENTS_FROM_AMOUNT).predictions


def installments_from_amount_metrics(spark: SparkSession, source_dir: str,
                                     fmt: str = "parquet") -> DataFrame:
    """Train R squared and test RMSE of the model of credit-card installments from the
    payment amount."""
    return run(Prepared.of(spark, source_dir, fmt), INSTALLMENTS_FROM_AMOUNT).metrics


def installments_from_amount_fit(spark: SparkSession, source_dir: str,
                                 fmt: str = "parquet") -> DataFrame:
    """Least-squares fit of credit-card installments from the payment amount over every
    eligible row."""
    return fit_of(Prepared.of(spark, source_dir, fmt), INSTALLMENTS_FROM_AMOUNT)


def score_from_lateness_predictions(spark: SparkSession, source_dir: str,
                                    fmt: str = "parquet") -> DataFrame:
    """Test-sample predictions of a review score from the days the delivery was late
    (5,000-row samples)."""
    return run(Prepared.of(spark, source_dir, fmt), SCORE_FROM_LATENESS).predictions


def score_from_lateness_metrics(spark: SparkSession, source_dir: str,
                                fmt: str = "parquet") -> DataFrame:
    """Train R squared and test RMSE of the model of a review score from the days the
    delivery was late."""
    return run(Prepared.of(spark, source_dir, fmt), SCORE_FROM_LATENESS).metrics


def score_from_lateness_fit(spark: SparkSession, source_dir: str,
                            fmt: str = "parquet") -> DataFrame:
    """Least-squares fit of a review score from the days the delivery was late over every
    eligible row."""
    return fit_of(Prepared.of(spark, source_dir, fmt), SCORE_FROM_LATENESS)


def sample_rows(spark: SparkSession, source_dir: str, fmt: str = "parquet",
                n: int = 10_000, seed: int = reg.TRAIN_SEED) -> DataFrame:
    """Seeded uniform sample of min(n, rows) order totals."""
    return sample_n(Prepared.of(spark, source_dir, fmt).order_totals, n, ["order_id"], seed)


def fit_linear(spark: SparkSession, source_dir: str, fmt: str = "parquet") -> DataFrame:
    """Least-squares terms of order freight total on goods total over all located
    orders with lines: one row per term (intercept first)."""
    study = FREIGHT_FROM_PRICE
    eligible = written(study_input(Prepared.of(spark, source_dir, fmt), study), "eligible")
    model = reg.fit_linear(eligible, study.features, study.label)
    rows = [("intercept", float(model.intercept))] + [
        (f, float(c)) for f, c in zip(study.features, model.coefficients)]
    schema = T.StructType([T.StructField("term", T.StringType()),
                           T.StructField("coefficient", T.DoubleType())])
    return spark.createDataFrame(rows, schema)


def predict_linear(spark: SparkSession, source_dir: str, fmt: str = "parquet") -> DataFrame:
    """Every located order with lines scored by the freight-from-goods-total line
    fitted on all of them."""
    study = FREIGHT_FROM_PRICE
    rows = written(study_input(Prepared.of(spark, source_dir, fmt), study), "eligible")
    model = reg.fit_linear(rows, study.features, study.label)
    return reg.predict_linear(model, rows, study.features, study.prediction)


def regression_metrics(spark: SparkSession, source_dir: str, fmt: str = "parquet",
                       study: reg.Study = FREIGHT_FROM_PRICE) -> DataFrame:
    """Train R squared and test RMSE of a study's model."""
    return run(Prepared.of(spark, source_dir, fmt), study).metrics


def with_row_id(spark: SparkSession, source_dir: str, fmt: str = "parquet") -> DataFrame:
    """Order totals with a distinct long id per row."""
    return reg.with_row_id(Prepared.of(spark, source_dir, fmt).order_totals)


def _line_fit_sql(source: str, x: str, y: str, coef: str) -> str:
    return PREPARED_VIEWS_SQL + f""",
fit_input AS ({source}),
fit AS (SELECT regr_intercept({y}, {x}) AS intercept, regr_slope({y}, {x}) AS {coef},
               regr_r2({y}, {x}) AS r2 FROM fit_input)
SELECT intercept, {coef}, r2,
       (SELECT sqrt(avg(power({y} - (intercept + {coef} * {x}), 2))) FROM fit_input) AS rmse
FROM fit"""


FREIGHT_FROM_PRICE_FIT_SQL = _line_fit_sql(
    "SELECT goods_total, freight_total FROM order_totals "
    "WHERE goods_total IS NOT NULL AND freight_total IS NOT NULL",
    "goods_total", "freight_total", "coef_goods_total")

INSTALLMENTS_FROM_AMOUNT_FIT_SQL = _line_fit_sql(
    "SELECT amount, CAST(installments AS DOUBLE) AS installments FROM payments_clean "
    "WHERE payment_type = 'credit_card' AND amount IS NOT NULL AND installments IS NOT NULL",
    "amount", "installments", "coef_amount")

SCORE_FROM_LATENESS_FIT_SQL = _line_fit_sql(
    "SELECT days_late, score FROM late_deliveries", "days_late", "score", "coef_days_late")
