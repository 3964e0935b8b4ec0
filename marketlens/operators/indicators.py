"""Indicators: grouped counts and means by state, city, category and payment type.

Indicators are unsorted; the queries that publish them as reports sort last,
with the group keys as tie-breakers, so no sort sits below a join.

Each takes a prepared view and returns one row per group.  Every aggregate is
decomposable (count, sum, mean, min, max), so Spark combines rows on the map side
before the shuffle and a hot group - one state holds about 40% of orders - costs
one partial row per input partition, not a hot reducer.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketlens.functions import days_between, ratio
from marketlens.operators.views import valid_delivery_days

CARD = "credit_card"


def above_mean(df: DataFrame, measure: str) -> DataFrame:
    """Rows whose ``measure`` is strictly above its unweighted mean over all rows.
    The mean is a scalar subquery, so no row is collected to the driver."""
    mean = df.select(F.avg(measure)).scalar()
    return df.where(F.col(measure) > mean)


# -- orders and sellers by place ---------------------------------------------------------

def orders_by(located: DataFrame, key: str | list[str]) -> DataFrame:
    """Located orders of every status per ``key``: ``"state"``, ``"city"`` (raw text,
    namesakes of different states merge) or ``["state", "city"]`` (one row per place)."""
    keys = [key] if isinstance(key, str) else list(key)
    return located.groupBy(*keys).agg(F.count("order_id").alias("order_count"))


def orders_by_state(located: DataFrame) -> DataFrame:
    """Located orders of every status per customer state."""
    return orders_by(located, "state")


def orders_by_city(located: DataFrame) -> DataFrame:
    """Located orders per raw city text; namesakes in different states merge."""
    return orders_by(located, "city")


def cities_above_mean(city_counts: DataFrame) -> DataFrame:
    """Cities whose order count is strictly above the mean count over cities."""
    return above_mean(city_counts, "order_count")


def filter_by_cities(df: DataFrame, cities: DataFrame, keep: bool = True) -> DataFrame:
    """Rows of any table whose ``city`` is (``keep``) or is not (``not keep``) one of
    ``cities``, compared exactly; rows without a city are in neither set.  A semi or
    anti join: no column is added and no row repeated."""
    with_city = df.where(F.col("city").isNotNull())
    how = "left_semi" if keep else "left_anti"
    return with_city.join(cities.select("city").where(F.col("city").isNotNull()), "city", how)


def orders_in_cities(located: DataFrame, cities: DataFrame, keep: bool = True) -> DataFrame:
    """Located orders in (or outside) ``cities``: id, status, purchase time and place."""
    return (filter_by_cities(located, cities, keep)
            .select("order_id", "order_status", "purchased_at", "city", "state"))


def order_value_overall(totals: DataFrame) -> DataFrame:
    """Mean goods value and mean freight per order (each order weighs once)."""
    return totals.agg(F.avg("goods_total").alias("avg_goods"),
                      F.avg("freight_total").alias("avg_freight"))


def order_value_by(totals: DataFrame, key: str | list[str]) -> DataFrame:
    """Mean goods value and mean freight per order, grouped by ``key``."""
    keys = [key] if isinstance(key, str) else list(key)
    return totals.groupBy(*keys).agg(F.avg("goods_total").alias("avg_goods"),
                                     F.avg("freight_total").alias("avg_freight"))


def sellers_by_city(sellers: DataFrame) -> DataFrame:
    """Registered sellers per seller state and raw city text."""
    return sellers.groupBy("state", "city").agg(F.count("seller_id").alias("seller_count"))


def sellers_by_state(sellers: DataFrame) -> DataFrame:
    """Registered sellers per seller state; states without sellers have no row."""
    return sellers.groupBy("state").agg(F.count("seller_id").alias("seller_count"))


def city_centroids(geo_points: DataFrame, states: DataFrame) -> DataFrame:
    """Mean latitude and longitude per raw city text and raw state code, then the
    state's full name.  Points are averaged before the lookup join, and codes that
    match no state (for example lower case) drop out."""
    means = geo_points.groupBy("city", "state_code").agg(
        F.avg("lat").alias("latitude"), F.avg("lng").alias("longitude"))
    names = states.select("state_code", F.col("state_name").alias("state"))
    return means.join(names, "state_code").select("city", "state", "latitude", "longitude")


# -- categories ----------------------------------------------------------------------------

def category_sales(items: DataFrame) -> DataFrame:
    """Line count, mean price and mean freight per category (lines, not orders)."""
    return items.groupBy("category").agg(F.count(F.lit(1)).alias("item_count"),
                                         F.avg("price").alias("avg_price"),
                                         F.avg("freight").alias("avg_freight"))


def category_sellers(items: DataFrame) -> DataFrame:
    """Exact number of distinct sellers per category."""
    return items.groupBy("category").agg(F.count_distinct("seller_id").alias("seller_count"))


def category_sellers_approx(items: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct sellers per category (relative standard
    deviation ``rsd``); one fixed-size sketch per group instead of a distinct set."""
    return items.groupBy("category").agg(
        F.approx_count_distinct("seller_id", rsd=rsd).alias("approx_seller_count"))


def category_profile(items: DataFrame) -> DataFrame:
    """Line count, mean price, mean freight and distinct sellers per category, in
    one aggregation: the clustering input."""
    return items.groupBy("category").agg(F.count(F.lit(1)).alias("item_count"),
                                         F.avg("price").alias("avg_price"),
                                         F.avg("freight").alias("avg_freight"),
                                         F.count_distinct("seller_id").alias("seller_count"))


def categories_above_mean(sales: DataFrame) -> DataFrame:
    """Categories whose line count is strictly above the mean over categories."""
    return above_mean(sales, "item_count")


# -- reviews -------------------------------------------------------------------------------

def review_score_overall(reviews_of_orders: DataFrame) -> DataFrame:
    """Mean score over all reviews of located orders."""
    return reviews_of_orders.agg(F.avg("score").alias("avg_score"))


def review_score_by(reviews_of_orders: DataFrame, key: str | list[str]) -> DataFrame:
    """Mean score per ``key`` (for example state or raw city text)."""
    keys = [key] if isinstance(key, str) else list(key)
    return reviews_of_orders.groupBy(*keys).agg(F.avg("score").alias("avg_score"))


def review_score_by_category(categorised: DataFrame, reviews: DataFrame) -> DataFrame:
    """Mean score over (line, review) pairs per category: each review counts once
    for each line of its order in the category.

    The pairs are never built: per order and category the pairs number
    ``lines * reviews`` and their scores sum to ``lines * score_sum``, so lines are
    counted per (order, category), reviews summed per order, and the two joined one
    row to one row.  A busy order cannot blow up into a quadratic group.
    """
    lines = categorised.groupBy("order_id", "category").agg(F.count(F.lit(1)).alias("lines"))
    scores = reviews.groupBy("order_id").agg(F.count("score").alias("reviews"),
                                             F.sum("score").alias("score_sum"))
    pairs = lines.join(scores, "order_id")
    return pairs.groupBy("category").agg(
        ratio(F.sum(F.col("lines") * F.col("score_sum")),
              F.sum(F.col("lines") * F.col("reviews"))).alias("avg_score"))


# -- payments ------------------------------------------------------------------------------

def payment_usage(payments: DataFrame) -> DataFrame:
    """Payments per payment type (rows, not orders)."""
    return payments.groupBy("payment_type").agg(F.count(F.lit(1)).alias("use_count"))


def payment_profile(payments: DataFrame) -> DataFrame:
    """Payments and mean installments per payment type, in one aggregation."""
    return payments.groupBy("payment_type").agg(F.count(F.lit(1)).alias("use_count"),
                                                F.avg("installments").alias("avg_installments"))


def payment_usage_by_state(payments: DataFrame) -> DataFrame:
    """Payments per (state, payment type) pair that occurs, in long form."""
    return payments.groupBy("state", "payment_type").agg(F.count(F.lit(1)).alias("use_count"))


def installments_overall(payments: DataFrame) -> DataFrame:
    """Mean installments over all payments, zeros included."""
    return payments.agg(F.avg("installments").alias("avg_installments"))


def installments_by(payments: DataFrame, key: str) -> DataFrame:
    """Mean installments per ``key`` over payments of every type."""
    return payments.groupBy(key).agg(F.avg("installments").alias("avg_installments"))


def card_payments_by_state(payments: DataFrame, payment_type: str = CARD) -> DataFrame:
    """Mean installments and mean whole amount of one payment type per state, in
    one aggregation (the amount is not divided by installments)."""
    return (payments.where(F.col("payment_type") == F.lit(payment_type))
            .groupBy("state")
            .agg(F.avg("installments").alias("avg_card_installments"),
                 F.avg("amount").alias("avg_card_amount")))


def by_levels(df: DataFrame, keys: list[str], sets: list[list[str]], *aggs) -> DataFrame:
    """``aggs`` for each grouping set of ``keys`` in one aggregation (one scan of
    ``df``), with the set's ``grouping_id`` in ``_level`` (see ``level_of``)."""
    return df.groupingSets([list(g) for g in sets], *keys).agg(
        F.grouping_id().alias("_level"), *aggs)


def level_of(keys: list[str], grouped_by: list[str]) -> int:
    """The ``grouping_id`` of grouping ``keys`` by ``grouped_by``: one bit per key,
    set when the key is rolled up."""
    n = len(keys)
    return sum(1 << (n - 1 - i) for i, k in enumerate(keys) if k not in grouped_by)


# Levels of ``payment_indicators``: the value of ``grouping_id()`` over (state, type).
ALL_PAYMENTS, BY_STATE, BY_TYPE, BY_STATE_AND_TYPE = 3, 1, 2, 0


def payment_indicators(payments: DataFrame, payment_type: str = CARD) -> DataFrame:
    """Every payment indicator in one pass: a grouping-sets aggregation over all
    payments, per type, per (state, type) and per state, with the level in
    ``_level`` (see ``BY_TYPE`` and friends).  Each level carries the use count and
    mean installments, and the state level the count, mean installments and mean
    amount of ``payment_type`` payments.  The result has one row per group, so the
    reports cut from it never scan the payments again."""
    card = F.col("payment_type") == F.lit(payment_type)
    return (payments.groupingSets([[], ["payment_type"], ["state", "payment_type"], ["state"]],
                                  "state", "payment_type")
            .agg(F.grouping_id().alias("_level"),
                 F.count(F.lit(1)).alias("use_count"),
                 F.avg("installments").alias("avg_installments"),
                 F.count_if(card).alias("card_count"),
                 F.avg(F.when(card, F.col("installments"))).alias("avg_card_installments"),
                 F.avg(F.when(card, F.col("amount"))).alias("avg_card_amount")))


# -- delivery ------------------------------------------------------------------------------

def lead_times_by_state(lead_times: DataFrame) -> DataFrame:
    """Mean delivery and logistics lead times per state over the same kept orders."""
    return lead_times.groupBy("state").agg(F.avg("delivery_days").alias("avg_delivery_days"),
                                           F.avg("logistics_days").alias("avg_logistics_days"))


def quantiles_by(df: DataFrame, key: str, measure: str, names: tuple[str, str],
                 accuracy: int = 10_000) -> DataFrame:
    """Approximate median and 90th percentile of ``measure`` per ``key``.

    Greenwald-Khanna sketches (``percentile_approx``) merge on the map side; with
    the default accuracy the rank error is at most 1/10,000 of the group size and
    every returned value is one of the group's inputs.
    """
    q = F.percentile_approx(measure, [0.5, 0.9], accuracy)
    return (df.where(F.col(measure).isNotNull()).groupBy(key).agg(q.alias("_q"))
            .select(key, F.col("_q")[0].alias(names[0]), F.col("_q")[1].alias(names[1])))


# -- further indicators --------------------------------------------------------------------

def category_sales_by_state(items: DataFrame) -> DataFrame:
    """Line count, mean price and mean freight per (customer state, category)."""
    return items.groupBy("state", "category").agg(F.count(F.lit(1)).alias("item_count"),
                                                  F.avg("price").alias("avg_price"),
                                                  F.avg("freight").alias("avg_freight"))


def review_answer_days_by_state(timed_reviews: DataFrame, located: DataFrame) -> DataFrame:
    """Mean days from a review's creation to its answer, per customer state, over
    reviews of located orders answered no earlier than created."""
    days = days_between("created_at", "answered_at")
    return (timed_reviews.select("review_id", "order_id", days.alias("answer_days"))
            .where(F.col("answer_days") >= 0)
            .join(located.select("order_id", "state"), "order_id")
            .groupBy("state").agg(F.count(F.lit(1)).alias("answered_reviews"),
                                  F.avg("answer_days").alias("avg_answer_days")))


def repeat_buyers_by_state(orders: DataFrame, shoppers: DataFrame, states: DataFrame
                           ) -> DataFrame:
    """People (``customer_unique_id``) buying from each customer state, those with two
    or more located orders there, and their share.  Orders are counted per person
    first, so a person with many accounts or orders is one row before the state
    aggregation."""
    names = states.select("state_code", F.col("state_name").alias("state"))
    per_person = (orders.select("order_id", "customer_id")
                  .join(shoppers.select("customer_id", "customer_unique_id", "state_code"),
                        "customer_id")
                  .join(names, "state_code").groupBy("state", "customer_unique_id")
                  .agg(F.count("order_id").alias("orders")))
    return (per_person.groupBy("state")
            .agg(F.count(F.lit(1)).alias("buyer_count"),
                 F.count_if(F.col("orders") >= 2).alias("repeat_buyer_count"))
            .withColumn("repeat_share", ratio("repeat_buyer_count", "buyer_count")))


def late_delivery_share_by_state(located: DataFrame) -> DataFrame:
    """Per customer state, delivered orders with both a delivery and an estimated
    date, how many arrived strictly after the estimate, and their share."""
    dated = located.where((F.col("order_status") == F.lit("delivered"))
                          & F.col("delivered_at").isNotNull()
                          & F.col("estimated_at").isNotNull())
    return (dated.groupBy("state")
            .agg(F.count("order_id").alias("delivered_count"),
                 F.count_if(F.col("delivered_at") > F.col("estimated_at")).alias("late_count"))
            .withColumn("late_share", ratio("late_count", "delivered_count")))


def seller_dispatch_days_by_state(timed_lines: DataFrame, located: DataFrame,
                                  sellers: DataFrame) -> DataFrame:
    """Mean days from an order's purchase to each line's shipping limit, per seller
    state, over lines of located orders sold by registered sellers."""
    days = days_between("purchased_at", "shipping_limit_at")
    return (timed_lines.select("order_id", "seller_id", "shipping_limit_at")
            .join(located.select("order_id", "purchased_at"), "order_id")
            .join(sellers.select("seller_id", "state"), "seller_id")
            .where(days.isNotNull())
            .groupBy("state").agg(F.count(F.lit(1)).alias("line_count"),
                                  F.avg(days).alias("avg_dispatch_days")))


def freight_share_by_category(categorised: DataFrame) -> DataFrame:
    """Total freight over total goods value of each category's lines; null without value."""
    return categorised.groupBy("category").agg(
        ratio(F.sum("freight"), F.sum("price")).alias("freight_share"))


def review_score_by_late_days(late: DataFrame) -> DataFrame:
    """Mean score and number of reviews per whole number of days late, begun days not counted."""
    return late.groupBy(F.floor("days_late").alias("late_days")).agg(
        F.avg("score").alias("avg_score"), F.count("score").alias("review_count"))


def delivery_time_curves(located: DataFrame) -> DataFrame:
    """Share of each state's orders still awaited after every day since purchase on which some
    arrive, by the Kaplan-Meier estimate.

    An order without a delivery time counts as awaited up to the latest time known from any
    order.  Left out are orders that won't arrive (canceled, unavailable), and those whose
    arrival is unknown: delivered ones without a time, and times not after the purchase.
    """
    status, arrived = F.col("order_status"), F.col("delivered_at").isNotNull()
    latest = located.agg(F.greatest(F.max("purchased_at"), F.max("delivered_at"))).first()[0]
    end = F.coalesce("delivered_at", F.lit(latest).cast("timestamp_ntz"))
    known = (~status.isin("canceled", "unavailable")
             & F.when(arrived, F.col("delivered_at") > F.col("purchased_at")).otherwise(status != F.lit("delivered")))
    per_day = (located.where(known)
               .groupBy("state", F.floor(days_between(F.col("purchased_at"), end)).cast("int").alias("day"))
               .agg(F.count(F.lit(1)).alias("orders"), F.count("delivered_at").alias("arrived_count")))
    # One row per state and day from here on.
    by_day = Window.partitionBy("state").orderBy("day")
    onward = by_day.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    waiting = F.product(1 - F.col("arrived_count") / F.col("at_risk")).over(by_day)
    return (per_day.withColumn("at_risk", F.sum("orders").over(onward)).where(F.col("arrived_count") > 0)
            .select("state", "day", "at_risk", "arrived_count", waiting.alias("waiting_share")))


def buyer_cohorts(orders: DataFrame, shoppers: DataFrame, states: DataFrame) -> DataFrame:
    """People grouped by the month of their first located order: how many of them order in
    each later month, their orders, and their share of the cohort.

    Orders are counted per person and month first, so a person with very many orders is a
    few rows afterwards.  Orders without a purchase time are left out.
    """
    monthly = (orders.select("order_id", "customer_id",
                             F.trunc(F.to_date("purchased_at"), "month").alias("month"))
               .where(F.col("month").isNotNull())
               .join(shoppers.select("customer_id", "customer_unique_id", "state_code"),
                     "customer_id")
               .join(states.select("state_code"), "state_code")
               .groupBy("customer_unique_id", "month").agg(F.count("order_id").alias("orders")))
    first = F.min("month").over(Window.partitionBy("customer_unique_id"))
    cohorts = (monthly.withColumn("cohort_month", first)
               .groupBy("cohort_month", F.months_between("month", "cohort_month").cast("int")
                        .alias("months_later"))
               .agg(F.count(F.lit(1)).alias("buyer_count"), F.sum("orders").alias("order_count")))
    # Everyone orders in the month that names the cohort, so its count is the cohort's size.
    size = F.max(F.when(F.col("months_later") == 0, F.col("buyer_count"))).over(
        Window.partitionBy("cohort_month"))
    return cohorts.withColumn("buyer_share", ratio(F.col("buyer_count"), size))


# -- routes ----------------------------------------------------------------------------------

EARTH_RADIUS_KM = 6371.0


def distance_km(lat1: Column, lng1: Column, lat2: Column, lng2: Column) -> Column:
    """Great-circle distance between two points given in degrees."""
    half = lambda a, b: F.pow(F.sin(F.radians(b - a) / 2), 2)
    chord = half(lat1, lat2) + F.cos(F.radians(lat1)) * F.cos(F.radians(lat2)) * half(lng1, lng2)
    return 2 * EARTH_RADIUS_KM * F.asin(F.sqrt(F.when(chord > 1, 1.0).otherwise(chord)))


def shipping_lanes(lines: DataFrame, orders: DataFrame, shoppers: DataFrame, sellers: DataFrame,
                   states: DataFrame, geo_points: DataFrame) -> DataFrame:
    """Lines, mean freight, mean distance and mean delivery time from each seller state to
    each buyer state.

    A postcode lies at the mean of its map points; lines with an unplaced postcode are left
    out of the mean distance, and lines of orders without valid lead times out of the mean
    delivery time.
    """
    points = geo_points.groupBy("zip_prefix").agg(F.avg("lat").alias("lat"), F.avg("lng").alias("lng"))

    def placed(people: DataFrame, key: str, side: str) -> DataFrame:
        """State and coordinates of each shopper or merchant in a known state."""
        return (people.select(key, "zip_prefix", "state_code")
                .join(states.select("state_code", F.col("state_name").alias(f"{side}_state")),
                      "state_code")
                .join(points, "zip_prefix", "left")
                .select(key, f"{side}_state", F.col("lat").alias(f"{side}_lat"),
                        F.col("lng").alias(f"{side}_lng")))

    bought = (orders.select("order_id", "customer_id", valid_delivery_days().alias("delivery_days"))
              .join(placed(shoppers, "customer_id", "buyer"), "customer_id"))
    distance = distance_km(F.col("seller_lat"), F.col("seller_lng"), F.col("buyer_lat"),
                           F.col("buyer_lng"))
    return (lines.select("order_id", "seller_id", "freight").join(bought, "order_id")
            .join(placed(sellers, "seller_id", "seller"), "seller_id")
            .groupBy("seller_state", "buyer_state")
            .agg(F.count(F.lit(1)).alias("line_count"), F.avg("freight").alias("avg_freight"),
                 F.avg(distance).alias("avg_distance_km"),
                 F.avg("delivery_days").alias("avg_delivery_days")))
