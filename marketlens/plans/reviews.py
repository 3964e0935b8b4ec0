"""Review score indicators."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from marketlens.operators import indicators as ind
from marketlens.operators import terms
from marketlens.plans.base_sql import PREPARED_VIEWS_SQL
from marketlens.plans.common import Prepared


def review_score_overall(spark: SparkSession, source_dir: str,
                         fmt: str = "parquet") -> DataFrame:
    """Mean score over all reviews of located orders."""
    return ind.review_score_overall(Prepared.of(spark, source_dir, fmt).review_places)


def review_score_by_state(spark: SparkSession, source_dir: str,
                          fmt: str = "parquet") -> DataFrame:
    """Mean score per customer state."""
    return ind.review_score_by(Prepared.of(spark, source_dir, fmt).review_places, "state")


def review_score_by_city(spark: SparkSession, source_dir: str,
                         fmt: str = "parquet") -> DataFrame:
    """Mean score per raw customer city text."""
    return ind.review_score_by(Prepared.of(spark, source_dir, fmt).review_places, "city")


def review_score_by_category(spark: SparkSession, source_dir: str,
                             fmt: str = "parquet") -> DataFrame:
    """Mean score per category, each review weighted by its order's lines there."""
    p = Prepared.of(spark, source_dir, fmt)
    return ind.review_score_by_category(p.items_categorized, p.src.reviews)


def review_terms(spark: SparkSession, source_dir: str, fmt: str = "parquet") -> DataFrame:
    """Words and phrases of review texts with their reviews and mean score."""
    p = Prepared.of(spark, source_dir, fmt)
    texts = p.src.only("reviews", "score", "comment_title", "comment_message")
    return terms.review_terms(texts.join(p.order_places.select("order_id"), "order_id"))


def review_answer_days_by_state(spark: SparkSession, source_dir: str,
                                fmt: str = "parquet") -> DataFrame:
    """Mean days from review creation to answer per customer state."""
    p = Prepared.of(spark, source_dir, fmt)
    timed = p.src.with_columns("reviews", ("created_at", "answered_at"))
    return ind.review_answer_days_by_state(timed, p.order_places)


REVIEW_ANSWER_DAYS_BY_STATE_SQL = PREPARED_VIEWS_SQL + """
SELECT ol.state, count(*) AS answered_reviews,
       avg(CAST(epoch_us(r.answered_at) - epoch_us(r.created_at) AS DOUBLE) / 86400000000)
           AS avg_answer_days
FROM reviews_clean r JOIN orders_located ol ON r.order_id = ol.order_id
WHERE r.answered_at >= r.created_at
GROUP BY ol.state"""

REVIEW_SCORE_OVERALL_SQL = PREPARED_VIEWS_SQL + """
SELECT avg(score) AS avg_score FROM order_reviews"""

REVIEW_SCORE_BY_STATE_SQL = PREPARED_VIEWS_SQL + """
SELECT state, avg(score) AS avg_score FROM order_reviews GROUP BY state"""

REVIEW_SCORE_BY_CITY_SQL = PREPARED_VIEWS_SQL + """
SELECT city, avg(score) AS avg_score FROM order_reviews GROUP BY city"""

REVIEW_SCORE_BY_CATEGORY_SQL = PREPARED_VIEWS_SQL + """
SELECT category, avg(score) AS avg_score FROM item_reviews GROUP BY category"""

REVIEW_TERMS_SQL = PREPARED_VIEWS_SQL + """,
texts AS (SELECT DISTINCT r.review_id, r.order_id, r.score, t.place, regexp_extract_all(
              nfc_normalize(lower(CASE t.place WHEN 1 THEN r.comment_title ELSE r.comment_message END)),
              '[\\p{L}\\p{M}]+') AS words
          FROM reviews_clean r JOIN orders_located o ON r.order_id = o.order_id, (VALUES (1), (2)) t(place)),
terms AS (SELECT review_id, order_id, score, unnest(words) AS term FROM texts
          UNION SELECT review_id, order_id, score, unnest(list_transform(
              range(1, len(words)), lambda i: words[i] || ' ' || words[i + 1])) FROM texts)
SELECT term, count(*) AS review_count, avg(score) AS avg_score FROM terms GROUP BY term"""
