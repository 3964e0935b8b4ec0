"""Orders followed as their rows arrive: hourly sales, settlement and overdue deliveries.

Hourly sales and settlements grow with the data, so a micro-batch publishes only the hours
or orders that it changed.  It writes them to a folder of its own, which a repeated batch
replaces, and ``latest_rows`` picks each key's newest row.

Overdue orders wait in folders by the day on which they are due.  As the clock, the latest
purchase time seen, moves on, the folders that it passes are read: every order is written
once and read once, however long it waits.

Copies are dropped over the whole stream, progress is checkpointed, and late rows count
(see ``marketlens.streaming.running``).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import LongType, StructField, StructType

from marketlens.operators.views import state_names
from marketlens.plans.base_sql import PREPARED_VIEWS_SQL
from marketlens.plans.common import Prepared
from marketlens.sources.stored import written
from marketlens.streaming.running import stream_paths, stream_table

HALF_CENT = 0.005


# -- results that change row by row ------------------------------------------------------------

def start_changes(result: DataFrame, checkpoint: str, output: str,
                  trigger: dict | None = None) -> StreamingQuery:
    """Start a streaming aggregate that writes the groups changed by each micro-batch to
    ``<output>/batch=<number>``.  By default it stops at the end of the available input."""

    def publish(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{output}/batch={batch_id}")

    return (result.writeStream.outputMode("update").foreachBatch(publish)
            .option("checkpointLocation", checkpoint).trigger(**(trigger or {"availableNow": True})).start())


def latest_rows(spark: SparkSession, output: str, schema: StructType, key: str) -> DataFrame:
    """The newest row of each ``key`` that ``start_changes`` has written to ``output``."""
    rows = spark.read.schema(StructType([*schema, StructField("batch", LongType())])).parquet(output)
    row = F.struct(*schema.names)
    return rows.groupBy(key).agg(F.max_by(row, "batch").alias("row")).select("row.*")


def _run_changes(result: DataFrame, paths: tuple[str, str], key: str) -> DataFrame:
    start_changes(result, *paths).awaitTermination()
    return latest_rows(result.sparkSession, paths[1], result.schema, key)


def hour_of(time: str) -> Column:
    """The start of a zone-free time's clock hour."""
    day = F.to_date(time)
    return F.make_timestamp_ntz(F.year(day), F.month(day), F.day(day), F.hour(time), F.lit(0), F.lit(0))


def hourly_sales_running(located: DataFrame, totals: DataFrame) -> DataFrame:
    """Orders, goods and freight per hour of purchase over a stream of located orders."""
    value = lambda c: F.sum(F.coalesce(c, F.lit(0.0))).alias(c)
    return (located.join(totals, "order_id", "left").groupBy(hour_of("purchased_at").alias("hour"))
            .agg(F.count(F.lit(1)).alias("order_count"), value("goods_total"), value("freight_total")))


def _homes(p: Prepared) -> DataFrame:
    """The state of each shopper in a known one, computed once a run."""
    return written(p.src.shoppers.join(state_names(p.src.states), "state_code").select("customer_id", "state"),
                   "shopper-states")


def hourly_sales_stream(spark: SparkSession, source_dir: str, fmt: str = "parquet",
                        max_files_per_trigger: int | None = None) -> DataFrame:
    """Orders and sales per hour of purchase, shop_orders streaming.  An hour already
    published is corrected when a late order arrives."""
    p = Prepared.of(spark, source_dir, fmt)
    totals = written(p.src.only("order_lines", "price", "freight").groupBy("order_id").agg(
        F.sum("price").alias("goods_total"), F.sum("freight").alias("freight_total")), "order-sums")
    orders = stream_table(spark, source_dir, "shop_orders", fmt, max_files_per_trigger)
    result = hourly_sales_running(orders.join(_homes(p), "customer_id"), totals)
    return _run_changes(result, stream_paths(spark, "hourly_sales_stream", source_dir), "hour")


def order_balances_running(lines: DataFrame, payments: DataFrame, located: DataFrame) -> DataFrame:
    """(order_id, due_total, paid_total) over streams of lines and payments, whichever comes
    first.  Both become rows of one stream, so neither waits for the other."""
    amount = lambda *parts: sum((F.coalesce(c, F.lit(0.0)) for c in parts), F.lit(0.0))
    due = lines.select("order_id", amount("price", "freight").alias("due"), F.lit(0.0).alias("paid"))
    paid = payments.select("order_id", F.lit(0.0).alias("due"), amount("amount").alias("paid"))
    return (due.union(paid).join(located.select("order_id"), "order_id").groupBy("order_id")
            .agg(F.sum("due").alias("due_total"), F.sum("paid").alias("paid_total")))


def settled(balances: DataFrame) -> DataFrame:
    """Adds ``settlement``: ``short``, ``over`` or, within half a cent, ``exact``."""
    more = F.col("paid_total") - F.col("due_total")
    return balances.withColumn("settlement", F.when(more < -HALF_CENT, "short").when(more > HALF_CENT, "over")
                               .otherwise("exact"))


def order_settlement_stream(spark: SparkSession, source_dir: str, fmt: str = "parquet",
                            max_files_per_trigger: int | None = None) -> DataFrame:
    """What each located order costs and what was paid for it, order_lines and payments
    streaming."""
    located = written(Prepared.of(spark, source_dir, fmt).order_places.select("order_id"), "located-orders")
    result = order_balances_running(
        stream_table(spark, source_dir, "order_lines", fmt, max_files_per_trigger),
        stream_table(spark, source_dir, "payments", fmt, max_files_per_trigger), located)
    return settled(_run_changes(result, stream_paths(spark, "order_settlement_stream", source_dir), "order_id"))


# -- orders reported when their time has come ---------------------------------------------------

OVERDUE_SCHEMA = "order_id string, state string, estimated_at timestamp_ntz"


def may_be_overdue() -> Column:
    """An order that has not arrived by its estimated time, and still could or did later."""
    status, arrived = F.col("order_status"), F.col("delivered_at")
    return (~status.isin("canceled", "unavailable")
            & F.when(arrived.isNull(), status != F.lit("delivered")).otherwise(arrived > F.col("estimated_at")))


def start_overdue(orders: DataFrame, checkpoint: str, output: str, trigger: dict | None = None) -> StreamingQuery:
    """Start a query that reports each order of the stream once, when the clock has passed its
    estimated time without its arrival.

    ``orders`` has every order once, with its ``state``, which is null for unlocated ones:
    they only move the clock.  Reports go to ``<output>/reported``, orders not yet due to
    ``<output>/waiting`` and the clock to ``<output>/clock``, each in folders by micro-batch.
    A repeated batch replaces its own folders and reads those of earlier ones alone.  Waiting
    days that the clock has passed are not read again and can be deleted.
    """
    def advance(batch: DataFrame, batch_id: int) -> None:
        spark, own = batch.sparkSession, f"batch={batch_id}"
        # Without the customer: a join by shuffle sorts the stream by it, and Spark can't reread a batch stored so.
        batch = batch.select("order_id", "state", "order_status", "purchased_at", "delivered_at", "estimated_at").persist()
        clock = spark.createDataFrame([], "clock timestamp_ntz")
        if batch_id:
            clock = spark.read.schema(clock.schema).parquet(f"{output}/clock/batch={batch_id - 1}")
        before = clock.agg(F.max("clock")).first()[0]
        now = max((t for t in (before, batch.agg(F.max("purchased_at")).first()[0]) if t), default=None)
        passed = F.col("estimated_at") < F.lit(now).cast("timestamp_ntz")
        late = batch.where(F.col("state").isNotNull() & may_be_overdue())
        late = late.select("order_id", "state", "estimated_at")
        due = late.where(passed)
        if before:
            since = F.lit(before).cast("timestamp_ntz")
            waiting = (spark.read.schema(f"{OVERDUE_SCHEMA}, batch long, day date").parquet(f"{output}/waiting")
                       .where((F.col("batch") < batch_id) & F.col("day").between(since.cast("date"), F.lit(now).cast("date")))
                       .where(passed & (F.col("estimated_at") >= since)))
            due = due.union(waiting.select(*due.columns))
        due.write.mode("overwrite").parquet(f"{output}/reported/{own}")
        (late.where(~F.coalesce(passed, F.lit(False))).withColumn("day", F.to_date("estimated_at"))
         .write.mode("overwrite").partitionBy("day").parquet(f"{output}/waiting/{own}"))
        spark.createDataFrame([(now,)], clock.schema).write.mode("overwrite").parquet(f"{output}/clock/{own}")
        batch.unpersist()

    return (orders.writeStream.foreachBatch(advance).option("checkpointLocation", checkpoint)
            .trigger(**(trigger or {"availableNow": True})).start())


def overdue_orders_stream(spark: SparkSession, source_dir: str, fmt: str = "parquet",
                          max_files_per_trigger: int | None = None) -> DataFrame:
    """Every order that had not arrived by its estimated time, reported once, shop_orders
    streaming."""
    orders = stream_table(spark, source_dir, "shop_orders", fmt, max_files_per_trigger)
    checkpoint, output = stream_paths(spark, "overdue_orders_stream", source_dir)
    placed = orders.join(_homes(Prepared.of(spark, source_dir, fmt)), "customer_id", "left")
    start_overdue(placed, checkpoint, output).awaitTermination()
    return spark.read.schema(f"{OVERDUE_SCHEMA}, batch long").parquet(f"{output}/reported").drop("batch")


HOURLY_SALES_STREAM_SQL = PREPARED_VIEWS_SQL + """
SELECT date_trunc('hour', o.purchased_at) AS hour, count(*) AS order_count,
       sum(coalesce(t.goods_total, 0)) AS goods_total, sum(coalesce(t.freight_total, 0)) AS freight_total
FROM orders_located o LEFT JOIN order_totals t ON o.order_id = t.order_id GROUP BY hour"""

ORDER_SETTLEMENT_STREAM_SQL = PREPARED_VIEWS_SQL + """,
paid AS (SELECT order_id, sum(amount) AS paid_total FROM order_payments GROUP BY order_id),
balances AS (SELECT coalesce(t.order_id, p.order_id) AS order_id, coalesce(t.order_total, 0) AS due_total,
                    coalesce(p.paid_total, 0) AS paid_total
             FROM order_totals t FULL JOIN paid p ON t.order_id = p.order_id)
SELECT *, CASE WHEN paid_total - due_total < -0.005 THEN 'short' WHEN paid_total - due_total > 0.005 THEN 'over'
               ELSE 'exact' END AS settlement FROM balances"""

OVERDUE_ORDERS_STREAM_SQL = PREPARED_VIEWS_SQL + """
SELECT order_id, state, estimated_at FROM orders_located
WHERE estimated_at < (SELECT max(purchased_at) FROM shop_orders)
      AND order_status NOT IN ('canceled', 'unavailable')
      AND CASE WHEN delivered_at IS NULL THEN order_status <> 'delivered' ELSE delivered_at > estimated_at END"""
