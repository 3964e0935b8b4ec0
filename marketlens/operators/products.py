"""Products bought together, recommendations, earlier prices and unusual ones."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketlens.functions import ratio
from marketlens.sources.stored import written

RECOMMENDED = 10
PARTNERS = 50         # products remembered as bought with one product
PRIOR_ORDERS = 100.0  # orders that a product's overall popularity counts for


def frequent_sets(baskets: DataFrame, min_orders: int = 2) -> DataFrame:
    """(products, order_count) of every set of products that ``min_orders`` orders or more hold.

    ``baskets`` has each product of an order once, as (order_id, product_id).  Sets grow by one
    product a round, in ascending order, and only within the orders that hold a frequent set:
    a set can't be more frequent than its parts.  Neither the products nor the sets ever
    gather in one place.
    """
    def often(rows: DataFrame) -> tuple[DataFrame, DataFrame]:
        """The frequent sets of ``rows`` (order_id, products), and the rows that hold them."""
        # As a table of its own, so that the join can split a set that fills many rows.
        counts = written(rows.groupBy("products").agg(F.count(F.lit(1)).alias("order_count"))
                         .where(F.col("order_count") >= min_orders), "frequent-sets")
        return counts, written(rows.join(counts.select("products"), "products"), "orders-with-sets")

    found, rows = often(baskets.select("order_id", F.array("product_id").alias("products")))
    single = rows.select("order_id", F.col("products")[0].alias("added"))
    while not rows.isEmpty():
        longer = rows.join(single, "order_id").where(F.col("added") > F.element_at("products", -1))
        counts, rows = often(longer.select("order_id", F.concat("products", F.array("added")).alias("products")))
        found = found.union(counts)
    return found


def bought_together(baskets: DataFrame, min_orders: int = 2) -> DataFrame:
    """For each frequent set of two products or more, and each product in it: how many orders
    hold the set, how likely the product is where the others are (confidence), and by what
    factor that exceeds its share of all orders (lift)."""
    orders = baskets.agg(F.count_distinct("order_id")).first()[0]
    sets = frequent_sets(baskets, min_orders)
    rules = (sets.where(F.size("products") > 1)
             .select("products", "order_count", F.explode("products").alias("consequent"))
             .withColumn("antecedent", F.array_remove("products", F.col("consequent"))))
    others = sets.select(F.col("products").alias("antecedent"), F.col("order_count").alias("others_count"))
    alone = sets.where(F.size("products") == 1).select(
        F.col("products")[0].alias("consequent"), F.col("order_count").alias("own_count"))
    confidence = F.col("order_count") / F.col("others_count")
    return (rules.join(others, "antecedent").join(alone, "consequent")
            .select("antecedent", "consequent", "order_count", confidence.alias("confidence"),
                    (confidence / (F.col("own_count") / F.lit(orders))).alias("lift")))


def recommend(sold: DataFrame, n: int = RECOMMENDED, partners: int = PARTNERS) -> DataFrame:
    """(customer_unique_id, rank, product_id): the ``n`` products that each person is most
    likely to buy next, out of those that they have not bought.

    ``sold`` has (customer_unique_id, order_id, product_id).  A product's chance after product x
    is the share of the orders with x that also hold it, drawn towards its share of all people
    by ``PRIOR_ORDERS``; the chances after all of a person's products add up.  Products that
    were never bought with one of them differ by popularity alone, so of those only the most
    popular are looked at.

    People who bought the same products get the same ones recommended, so these are worked out
    once for each set of products, under the smallest id of its people.
    """
    one = F.count(F.lit(1))
    people = written(sold.groupBy("customer_unique_id").agg(
        F.sort_array(F.collect_set(F.struct("product_id"))).alias("products")), "people")
    sets = written(people.groupBy("products").agg(
        F.min("customer_unique_id").alias("set_id"), one.alias("people")), "product-sets")
    n_people, most = sets.agg(F.sum("people"), F.max(F.size("products"))).first()

    baskets = written(sold.groupBy("order_id").agg(F.collect_set("product_id").alias("products")), "baskets")
    held = baskets.select(F.explode("products").alias("product_id")).groupBy("product_id").agg(one.alias("orders"))
    share = (F.sum("people") / F.lit(n_people or 1)).alias("share")
    popularity = sets.select("people", F.inline("products")).groupBy("product_id").agg(share)
    known = written(popularity.join(held, "product_id", "left").select(
        "product_id", "share", (1 / (F.col("orders") + PRIOR_ORDERS)).alias("weight")), "known-products")

    pairs = (baskets.where(F.size("products") > 1).select("products", F.explode("products").alias("product_id"))
             .select("product_id", F.explode("products").alias("other")).where(F.col("product_id") != F.col("other"))
             .groupBy("product_id", "other").agg(one.alias("together")))
    closest = Window.partitionBy("product_id").orderBy(F.desc("together"), "other")
    near = (pairs.withColumn("place", F.row_number().over(closest)).where(F.col("place") <= partners)
            .join(known.select(F.col("product_id").alias("other"), "share"), "other"))

    ranked = Window.orderBy(F.desc("share"), "product_id")
    # No more than one person can have bought, and n others.
    top = (known.orderBy(F.desc("share"), "product_id").limit(n + (most or 0))
           .withColumn("place", F.row_number().over(ranked)))
    none = F.lit(None).cast("double")
    popular = (sets.select("set_id", F.explode(F.sequence(F.lit(1), F.size("products") + n)).alias("place"))
               .join(top, "place").select("set_id", "product_id", "share", F.lit(0.0).alias("chance"), none.alias("weight")))
    owned = written(sets.select("set_id", F.inline("products")).join(known, "product_id")
                    .select("set_id", "product_id", "weight"), "owned")
    together = owned.join(near, "product_id").select(
        "set_id", F.col("other").alias("product_id"), "share", (F.col("together") * F.col("weight")).alias("chance"),
        none.alias("weight"))
    own = owned.select("set_id", "product_id", none.alias("share"), F.lit(0.0).alias("chance"), "weight")

    # One shuffle by set serves the sums, the priors and the ranks.
    prior = PRIOR_ORDERS * F.sum("weight").over(Window.partitionBy("set_id"))
    best = Window.partitionBy("set_id").orderBy(F.desc("score"), "product_id")
    found = (popular.union(together).union(own).repartition("set_id").groupBy("set_id", "product_id")
             .agg(F.max("share").alias("share"), F.sum("chance").alias("chance"), F.max("weight").alias("weight"))
             .withColumn("score", F.col("chance") + prior * F.col("share"))
             .where(F.col("weight").isNull() & F.col("score").isNotNull())
             .withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= n)
             .groupBy("set_id").agg(F.collect_list(F.struct("rank", "product_id")).alias("found")))
    return (people.where(F.col("customer_unique_id").isNotNull()).join(sets.join(found, "set_id").select("products", "found"), "products")
            .select("customer_unique_id", F.inline("found")))


def popular_products(sold: DataFrame, n: int = RECOMMENDED) -> DataFrame:
    """(customer_unique_id, rank, product_id): for each person the ``n`` products that most
    people have bought, without their own.  The yardstick for ``recommend``."""
    return recommend(sold, n, partners=0)


def hit_share(recommended: DataFrame, before: DataFrame, later: DataFrame) -> DataFrame:
    """(people, hit_share): people with recommendations who later bought a product that was new
    to them, and the share of them who bought a recommended one."""
    keys = ["customer_unique_id", "product_id"]
    new = later.select(*keys).distinct().join(before.select(*keys), keys, "left_anti")
    # A row for each person, as there are many more of them than new purchases.
    offers = recommended.groupBy("customer_unique_id").agg(F.collect_list("product_id").alias("offered"))
    hits = new.join(offers, "customer_unique_id").groupBy("customer_unique_id").agg(
        F.max(F.array_contains("offered", F.col("product_id"))).alias("hit"))
    return hits.agg(F.count(F.lit(1)).alias("people"), ratio(F.count_if("hit"), F.count(F.lit(1))).alias("hit_share"))


def price_changes(sold: DataFrame) -> DataFrame:
    """Each line of ``sold`` with the time and price of its product's previous sale: the latest
    one strictly before, of equally late ones that with the highest order and line number.

    Sales are compared within a product's day, and the first of a day with the last of the
    product's day before, so that a product with very many sales keeps many tasks busy.
    """
    keys = ["product_id", "purchased_at"]
    last = F.max(F.struct("order_id", "line_no", "price")).alias("last")
    sale = F.struct("purchased_at", F.col("last.price").alias("price")).alias("sale")
    moments = sold.groupBy(*keys).agg(last).select(*keys, F.to_date("purchased_at").alias("day"), sale)
    moments = written(moments, "sale-moments")
    days = moments.groupBy("product_id", "day").agg(F.max("sale").alias("sale"))
    day_before = days.select("product_id", "day", F.lag("sale").over(
        Window.partitionBy("product_id").orderBy("day")).alias("day_before"))
    same_day = F.lag("sale").over(Window.partitionBy("product_id", "day").orderBy("purchased_at"))
    previous = (moments.withColumn("same_day", same_day).join(day_before, ["product_id", "day"])
                .select(*keys, F.coalesce("same_day", "day_before").alias("previous")))
    return (sold.join(written(previous, "previous-sales"), keys, "left")
            .select("order_id", "line_no", *keys, "price", F.col("previous.purchased_at").alias("previous_at"),
                    F.col("previous.price").alias("previous_price")))


def price_outliers(sold: DataFrame, least_sales: int = 5, spreads: float = 5.0,
                   least_ratio: float = 2.0) -> DataFrame:
    """Lines of ``sold`` priced far from their product's usual price, with a likely correction.

    The usual price is the median over the product's lines.  A line is far from it if their
    ratio, either way, is over ``least_ratio`` and over ``spreads`` times as large as that of the
    product's middle line, on a log scale.  ``likely_price`` is the price with its decimal point
    moved by one or two places, if that brings it within ``least_ratio`` of the usual price;
    else null.  Products of fewer than ``least_sales`` lines are left out, and so are lines whose price is
    null, zero or negative.

    Lines are counted by price first, so a product with very many sales is a few rows.
    """
    counts = written(sold.where(F.col("price") > 0).groupBy("product_id", "price")
                     .agg(F.count(F.lit(1)).alias("n")), "price-counts")
    usual = written(counts.groupBy("product_id").agg(
        F.percentile("price", F.lit(0.5), F.col("n")).alias("usual_price"), F.sum("n").alias("sales"))
        .where(F.col("sales") >= least_sales), "usual-prices")
    distance = F.abs(F.ln(F.col("price") / F.col("usual_price")))
    far = counts.join(usual, "product_id").withColumn("distance", distance)
    middle = far.groupBy("product_id").agg(F.percentile("distance", F.lit(0.5), F.col("n")).alias("middle"))
    far = (far.join(middle, "product_id")
           .where((F.col("distance") > math.log(least_ratio)) & (F.col("distance") > spreads * F.col("middle"))))
    moved = [F.col("price") * factor for factor in (0.1, 10.0, 0.01, 100.0)]
    near = [F.when(F.abs(F.ln(p / F.col("usual_price"))) <= math.log(least_ratio), F.round(p, 2)) for p in moved]
    found = written(far.select("product_id", "price", "usual_price", "sales", F.coalesce(*near).alias("likely_price")),
                    "far-prices")
    return sold.join(found, ["product_id", "price"]).select(
        "order_id", "line_no", "product_id", "price", "usual_price", "sales", "likely_price")
