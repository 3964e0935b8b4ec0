"""Payment usage and installment indicators."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.operators import indicators as ind
from marketlens.plans.base_sql import PREPARED_VIEWS_SQL
from marketlens.plans.common import Prepared


def payment_usage(spark: SparkSession, source_dir: str, fmt: str = "parquet") -> DataFrame:
    """Payments per payment type."""
    return (ind.payment_usage(Prepared.of(spark, source_dir, fmt).order_payments)
            .orderBy(F.desc("use_count"), F.desc("payment_type")))


def payment_usage_by_state(spark: SparkSession, source_dir: str,
                           fmt: str = "parquet") -> DataFrame:
    """Payments per customer state and payment type."""
    return (ind.payment_usage_by_state(Prepared.of(spark, source_dir, fmt).order_payments)
            .orderBy("state", "payment_type"))


def installments_overall(spark: SparkSession, source_dir: str,
                         fmt: str = "parquet") -> DataFrame:
    """Mean installments over all payments."""
    return ind.installments_overall(Prepared.of(spark, source_dir, fmt).order_payments)


def installments_by_type(spark: SparkSession, source_dir: str,
                         fmt: str = "parquet") -> DataFrame:
    """Mean installments per payment type."""
    return ind.installments_by(Prepared.of(spark, source_dir, fmt).order_payments,
                               "payment_type")


def installments_by_state(spark: SparkSession, source_dir: str, fmt: str = "parquet",
                          views: Prepared | None = None) -> DataFrame:
    """Mean installments per customer state over payments of all types."""
    p = views or Prepared.of(spark, source_dir, fmt)
    return ind.installments_by(p.order_payments, "state")


def card_installments_by_state(spark: SparkSession, source_dir: str,
                               fmt: str = "parquet") -> DataFrame:
    """Mean installments of credit-card payments per customer state."""
    card = ind.card_payments_by_state(Prepared.of(spark, source_dir, fmt).order_payments)
    return card.select("state", "avg_card_installments")


def card_amount_by_state(spark: SparkSession, source_dir: str,
                         fmt: str = "parquet") -> DataFrame:
    """Mean whole amount of a credit-card payment per customer state."""
    card = ind.card_payments_by_state(Prepared.of(spark, source_dir, fmt).order_payments)
    return card.select("state", "avg_card_amount")


PAYMENT_USAGE_SQL = PREPARED_VIEWS_SQL + """
SELECT payment_type, count(*) AS use_count FROM order_payments
GROUP BY payment_type ORDER BY use_count DESC, payment_type DESC"""

PAYMENT_USAGE_BY_STATE_SQL = PREPARED_VIEWS_SQL + """
SELECT state, payment_type, count(*) AS use_count FROM order_payments
GROUP BY state, payment_type ORDER BY state, payment_type"""

INSTALLMENTS_OVERALL_SQL = PREPARED_VIEWS_SQL + """
SELECT avg(installments) AS avg_installments FROM order_payments"""

INSTALLMENTS_BY_TYPE_SQL = PREPARED_VIEWS_SQL + """
SELECT payment_type, avg(installments) AS avg_installments FROM order_payments
GROUP BY payment_type"""

INSTALLMENTS_BY_STATE_SQL = PREPARED_VIEWS_SQL + """
SELECT state, avg(installments) AS avg_installments FROM order_payments GROUP BY state"""

CARD_INSTALLMENTS_BY_STATE_SQL = PREPARED_VIEWS_SQL + """
SELECT state, avg(installments) AS avg_card_installments FROM order_payments
WHERE payment_type = 'credit_card' GROUP BY state"""

CARD_AMOUNT_BY_STATE_SQL = PREPARED_VIEWS_SQL + """
SELECT state, avg(amount) AS avg_card_amount FROM order_payments
WHERE payment_type = 'credit_card' GROUP BY state"""
