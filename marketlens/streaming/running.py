"""Running indicators over fact tables that arrive as a stream of files.

One fact table is read with Structured Streaming (files in arrival order); the
other tables are static.  Copies are removed with a streaming ``dropDuplicates``
on the row key and no watermark: every key seen is kept in the state store, so a
copy arriving long after the original is still dropped and a late row still
counts.  That state grows with the number of distinct keys; on a cluster use the
RocksDB state store (see ``marketlens.session.RECOMMENDED_CONF``).

Progress lives in a checkpoint folder, so a query stopped and started again neither
loses nor double-counts rows:

* aggregates run in ``complete`` mode; each micro-batch overwrites a Parquet
  snapshot of the whole (small, one row per group) result, so a replayed batch
  rewrites the same snapshot;
* ``late_deliveries_stream`` appends each row once to a Parquet file sink, whose
  commit log makes the append exactly-once.

Each query function processes everything available (``availableNow``) and returns
the result as a batch DataFrame read from the output.  For a long-running query,
build the streaming plan with the ``*_running`` functions or the same views and
start it with ``start_snapshot`` / ``start_append`` and a processing-time trigger.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from marketlens.functions import ratio
from marketlens.operators import indicators as ind
from marketlens.operators import views as v
from marketlens.plans.common import Prepared
from marketlens.session import shared_path, source_tag
from marketlens.sources.schemas import ROW_KEYS, SCHEMAS
from marketlens.sources.tables import Sources, csv_options, named_by_header, typed


def stream_table(spark: SparkSession, source_dir: str, name: str, fmt: str = "parquet",
                 max_files_per_trigger: int | None = None,
                 keys: tuple[str, ...] | None = None) -> DataFrame:
    """A source table read as a stream (``<source_dir>/<name>.<fmt>``, a file or a
    folder of files), typed, keeping the first row seen of each key (the table's
    row key unless ``keys`` is given; with ``()``, every row) across the whole stream."""
    # A glob matching exactly ``<name>.<fmt>``: the file source then accepts a single
    # file as well as a folder of files.
    path = f"{source_dir.rstrip('/')}/{name}[.]{fmt}"
    reader = spark.readStream
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if fmt == "csv":
        # Columns go by the header, as in batch reads; a later file with another header fails.
        options = csv_options(name)
        header = spark.read.options(**options).csv(path).schema
        raw = named_by_header(reader.options(**options, enforceSchema=False).schema(header).csv(path))
    else:
        raw = reader.schema(SCHEMAS[name]).format(fmt).load(path)
    rows = typed(raw, SCHEMAS[name])
    return rows if keys == () else rows.dropDuplicates(list(keys or ROW_KEYS[name]))


# Version of the streaming plans' state layout.  A checkpoint can only be resumed by
# the plan that wrote it, so a change to a stateful plan takes a new version and
# starts fresh checkpoints instead of failing on old ones.
STATE_LAYOUT = "v4"


def stream_paths(spark: SparkSession, query: str, source_dir: str) -> tuple[str, str]:
    """(checkpoint, output) folders of one streaming query over one source folder."""
    base = shared_path(spark, "streams", STATE_LAYOUT, query, source_tag(source_dir))
    return f"{base}/checkpoint", f"{base}/output"


def start_snapshot(result: DataFrame, checkpoint: str, output: str,
                   trigger: dict | None = None) -> StreamingQuery:
    """Start a streaming aggregate that keeps its latest complete result as a Parquet
    snapshot at ``output``.  ``trigger`` takes ``DataStreamWriter.trigger`` keywords
    (for example ``{"processingTime": "1 minute"}``); the default processes what is
    available and stops."""

    def publish(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(output)

    return (result.writeStream.outputMode("complete").foreachBatch(publish)
            .option("checkpointLocation", checkpoint)
            .trigger(**(trigger or {"availableNow": True})).start())


def start_append(result: DataFrame, checkpoint: str, output: str,
                 trigger: dict | None = None) -> StreamingQuery:
    """Start a streaming query appending each new row once to the Parquet table at
    ``output`` (the file sink's commit log makes the append exactly-once)."""
    return (result.writeStream.outputMode("append").format("parquet")
            .option("path", output).option("checkpointLocation", checkpoint)
            .trigger(**(trigger or {"availableNow": True})).start())


def run_snapshot(result: DataFrame, checkpoint: str, output: str) -> DataFrame:
    """Run a streaming aggregate to the end of the available input and return its
    complete result."""
    start_snapshot(result, checkpoint, output).awaitTermination()
    return _read_output(result.sparkSession, output, result)


def run_append(result: DataFrame, checkpoint: str, output: str) -> DataFrame:
    """Run an appending streaming query to the end of the available input and
    return every row emitted so far."""
    start_append(result, checkpoint, output).awaitTermination()
    return _read_output(result.sparkSession, output, result)


def _read_output(spark: SparkSession, output: str, result: DataFrame) -> DataFrame:
    try:
        return spark.read.schema(result.schema).parquet(output)
    except Exception as err:  # no batch has produced output yet
        if "PATH_NOT_FOUND" not in str(err) and "does not exist" not in str(err):
            raise
        return spark.createDataFrame([], result.schema)


# -- streaming plans ------------------------------------------------------------------------

def orders_by_state_running(orders: DataFrame, shoppers: DataFrame,
                            states: DataFrame) -> DataFrame:
    """Count of located orders per state over a deduplicated order stream."""
    return ind.orders_by_state(v.orders_located(orders, shoppers, states))


def measured_orders(lines: DataFrame) -> DataFrame:
    """(order_id, measure) once per order for each of goods and freight that any of its
    lines states, over a stream of lines with copies.

    Each measure drops its copies by order id alone, so the rows are already dealt as a
    join by order needs them and are not shuffled again for it."""
    goods, freight = (lines.where(F.col(column).isNotNull()).select("order_id").dropDuplicates(["order_id"])
                      .withColumn("measure", F.lit(measure))
                      for column, measure in (("price", "goods"), ("freight", "freight")))
    return goods.unionByName(freight)


def order_value_by_state_running(lines: DataFrame, measured: DataFrame, located: DataFrame
                                 ) -> DataFrame:
    """Mean goods value and freight per order by state over a line stream.

    A streaming query cannot aggregate twice (lines to orders, orders to states),
    so the per-state sums of line prices are divided by the number of orders with a
    price, counted from further readings of the same stream (``measured_orders``):
    ``sum over orders of goods_total = sum over lines of price``.
    """
    places = located.select("order_id", "state")
    # Placed apart: only the lines are shuffled for it, and both joins share the shuffled places.
    placed = (lines.select("order_id", "price", "freight").join(places, "order_id")
              .unionByName(measured.join(places, "order_id"), allowMissingColumns=True))
    # The two streams read the same files through two sources; until
    # both have caught up a state may count lines before its orders, so the ratio
    # is null-safe rather than an error.
    return placed.groupBy("state").agg(
        ratio(F.sum("price"), F.count_if(F.col("measure") == "goods")).alias("avg_goods"),
        ratio(F.sum("freight"), F.count_if(F.col("measure") == "freight")).alias("avg_freight"))


def _stored_view(spark: SparkSession, source_dir: str, fmt: str, name: str) -> DataFrame:
    """A view of the static tables, computed once a run instead of for each micro-batch."""
    return getattr(Prepared.of(spark, source_dir, fmt).stored(name), name)


def orders_by_state_stream(spark: SparkSession, source_dir: str, fmt: str = "parquet",
                           max_files_per_trigger: int | None = None) -> DataFrame:
    """Running count of located orders per customer state, shop_orders streaming."""
    static = Sources(spark, source_dir, fmt)
    orders = stream_table(spark, source_dir, "shop_orders", fmt, max_files_per_trigger)
    result = orders_by_state_running(orders, static.shoppers, static.states)
    return run_snapshot(result, *stream_paths(spark, "orders_by_state_stream", source_dir))


def order_value_by_state_stream(spark: SparkSession, source_dir: str, fmt: str = "parquet",
                                max_files_per_trigger: int | None = None) -> DataFrame:
    """Running mean goods value and freight per order by state, order_lines streaming."""
    located = _stored_view(spark, source_dir, fmt, "order_places")
    lines = stream_table(spark, source_dir, "order_lines", fmt, max_files_per_trigger)
    measured = measured_orders(stream_table(spark, source_dir, "order_lines", fmt,
                                            max_files_per_trigger, keys=()))
    result = order_value_by_state_running(lines, measured, located)
    return run_snapshot(result, *stream_paths(spark, "order_value_by_state_stream", source_dir))


def payment_usage_stream(spark: SparkSession, source_dir: str, fmt: str = "parquet",
                         max_files_per_trigger: int | None = None) -> DataFrame:
    """Running count of payments of located orders per payment type."""
    located = _stored_view(spark, source_dir, fmt, "order_places")
    pays = stream_table(spark, source_dir, "payments", fmt, max_files_per_trigger)
    result = ind.payment_usage(v.order_payments(pays, located))
    return run_snapshot(result, *stream_paths(spark, "payment_usage_stream", source_dir))


def review_score_by_state_stream(spark: SparkSession, source_dir: str, fmt: str = "parquet",
                                 max_files_per_trigger: int | None = None) -> DataFrame:
    """Running mean review score per customer state, reviews streaming."""
    located = _stored_view(spark, source_dir, fmt, "order_places")
    reviews = stream_table(spark, source_dir, "reviews", fmt, max_files_per_trigger)
    result = ind.review_score_by(v.review_places(reviews, located), "state")
    return run_snapshot(result, *stream_paths(spark, "review_score_by_state_stream", source_dir))


def lead_times_by_state_stream(spark: SparkSession, source_dir: str, fmt: str = "parquet",
                               max_files_per_trigger: int | None = None) -> DataFrame:
    """Running mean delivery and logistics lead times per state, shop_orders streaming."""
    static = Sources(spark, source_dir, fmt)
    orders = stream_table(spark, source_dir, "shop_orders", fmt, max_files_per_trigger)
    located = v.orders_located(orders, static.shoppers, static.states)
    result = ind.lead_times_by_state(v.order_lead_times(v.delivered_orders(located)))
    return run_snapshot(result, *stream_paths(spark, "lead_times_by_state_stream", source_dir))


def late_deliveries_stream(spark: SparkSession, source_dir: str, fmt: str = "parquet",
                           max_files_per_trigger: int | None = None) -> DataFrame:
    """Each review of a late delivery emitted once as reviews stream in."""
    located = _stored_view(spark, source_dir, fmt, "orders_located")
    reviews = stream_table(spark, source_dir, "reviews", fmt, max_files_per_trigger)
    result = v.late_deliveries(v.order_reviews(reviews, located))
    return run_append(result, *stream_paths(spark, "late_deliveries_stream", source_dir))
