"""Words and phrases of review texts."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

WORD = "[\\p{L}\\p{M}]+"


@F.pandas_udf(StringType())
def _composed(texts: pd.Series) -> pd.Series:
    """Lower-case texts with each letter and its marks as one character where there is one."""
    return texts.map(lambda t: t if t is None else unicodedata.normalize("NFC", t.lower()))


def _terms(text: str) -> Column:
    """The words of a text and its pairs of successive words; none if it is null."""
    words = F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(WORD), F.lit(0))
    return F.transform(F.array(words), lambda w: F.concat(w, F.transform(
        F.slice(w, 2, F.greatest(F.size(w) - 1, F.lit(0))), lambda x, i: F.concat_ws(" ", F.get(w, i), x))))[0]


def review_terms(reviews: DataFrame) -> DataFrame:
    """(term, review_count, avg_score) for each word and each two successive words of the
    titles and messages of ``reviews``.  A review counts once however often it has the term."""
    texts = reviews.select("score", _composed("comment_title").alias("title"), _composed("comment_message").alias("message"))
    return (texts.select("score", F.explode(F.array_distinct(F.concat(_terms("title"), _terms("message")))).alias("term"))
            .groupBy("term").agg(F.count(F.lit(1)).alias("review_count"), F.avg("score").alias("avg_score")))
