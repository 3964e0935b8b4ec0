"""Weekly sales forecasts by exponential smoothing."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlens.sources.stored import written

AHEAD = 4                            # weeks forecast at once
TRIALS = 8                           # earlier forecasts that choose a category's smoothing
HALF_LIVES = (2.0, 4.0, 8.0, 16.0)   # weeks after which a week counts half


def _level(series: Column, weeks: int, half_life: float) -> Column:
    """Mean of the first ``weeks`` of a series, the latest of which count most."""
    keep = F.lit(0.5 ** (1 / half_life))
    start = F.struct(F.lit(0.0).alias("sum"), F.lit(0.0).alias("weight"))
    return F.aggregate(F.slice(series, 1, max(weeks, 0)), start, lambda acc, n: F.struct(
        (acc["sum"] * keep + n).alias("sum"), (acc["weight"] * keep + 1).alias("weight")),
        lambda acc: F.coalesce(F.try_divide(acc["sum"], acc["weight"]), F.lit(0.0)))


def _forecast(series: Column, weeks: int) -> Column:
    """The level after ``weeks`` weeks, smoothed as would have been best for the forecasts made
    in the weeks before."""
    def missed(half_life: float, made: int) -> Column:
        """How far the weeks after week ``made`` lay from the level then."""
        return F.transform(F.array(_level(series, made, half_life)), lambda level: F.aggregate(
            F.slice(series, made + 1, AHEAD), F.lit(0.0), lambda acc, n: acc + F.abs(n - level)))[0]

    def error(half_life: float) -> Column:
        trials = range(max(1, weeks - AHEAD - TRIALS + 1), weeks - AHEAD + 1)
        return sum((missed(half_life, made) for made in trials), F.lit(0.0))

    # Of equally good ones, the slowest.
    tried = [F.struct(error(h).alias("error"), F.lit(-h).alias("half_life"), _level(series, weeks, h).alias("level"))
             for h in HALF_LIVES]
    return F.array_min(F.array(*tried))["level"]


def weekly_forecast(lines: DataFrame) -> DataFrame:
    """(category, week, item_count, forecast) of each category of ``lines`` (category,
    purchased_at) for its last ``AHEAD`` full weeks and as many after them.

    Weeks are named by their Monday.  The full weeks are forecast from what was sold before
    them, the later ones from all full weeks; their ``item_count`` is null.  After the count per
    category and week, a category is one row with its weeks in an array.
    """
    monday = F.trunc(F.to_date("purchased_at"), "week").alias("week")
    counts = written(lines.groupBy("category", monday).agg(F.count(F.lit(1)).alias("item_count")), "weekly-sales")
    first, current = counts.agg(F.min("week"), F.max("week")).first()
    if current is None:
        return counts.withColumn("forecast", F.lit(0.0))
    weeks = (current - first).days // 7  # full ones
    number = (F.date_diff("week", F.lit(first)) / 7).cast("int")
    sold = counts.groupBy("category").agg(F.map_from_entries(F.collect_list(F.struct(number, "item_count"))).alias("sold"))
    series = sold.select("category", F.transform(
        F.sequence(F.lit(min(0, weeks - AHEAD)), F.lit(max(weeks - 1, 0))),
        lambda i: F.coalesce(F.col("sold")[i], F.lit(0))).alias("series"))
    known = max(weeks, AHEAD)  # the series begins with empty weeks if there are fewer
    rows = [F.struct(F.lit(current + timedelta(weeks=i)).alias("week"),
                     (F.get("series", F.lit(known + i)) if i < 0 else F.lit(None).cast("long")).alias("item_count"),
                     F.col("tested" if i < 0 else "coming").alias("forecast")) for i in range(-AHEAD, AHEAD)]
    return (series.withColumns({"tested": _forecast(F.col("series"), known - AHEAD),
                                "coming": _forecast(F.col("series"), known)})
            .select("category", F.inline(F.array(*rows))))
