"""Streams of orders against SQL over the whole tables, across a stop and a restart, with
copies far apart and late rows."""

from __future__ import annotations

from datetime import datetime

import pytest

from marketlens.streaming import orders
from tests.conftest import duck_on, rows_close
from tests.test_streaming import release, split_source

STREAMS = [("shop_orders", "hourly_sales_stream"), ("payments", "order_settlement_stream"),
           ("order_lines", "order_settlement_stream"), ("shop_orders", "overdue_orders_stream")]


@pytest.mark.parametrize("table,name", STREAMS)
def test_stream_equals_sql_across_restart(spark, sf0001, scratch, table, name):
    stream = getattr(orders, name)
    staged = split_source(spark, sf0001, scratch, table, 4)
    # The newest part comes first, so that later ones hold late rows.
    release(staged[3], scratch, table, 3)
    early = stream(spark, scratch, max_files_per_trigger=1).collect()
    release(staged[0], scratch, table, 0)
    release(staged[1], scratch, table, 1)
    release(staged[2], scratch, table, 2)
    found = stream(spark, scratch, max_files_per_trigger=1)
    result = duck_on(sf0001).execute(getattr(orders, f"{name.upper()}_SQL"))
    assert found.columns == [c[0] for c in result.description]
    assert rows_close(found.collect(), result.fetchall()) and early
    assert rows_close(stream(spark, scratch).collect(), found.collect())


def test_overdue_orders_with_many_shoppers(spark, sf0001, scratch):
    """A shopper table too large to broadcast is joined by a shuffle on the shopper."""
    for i, part in enumerate(split_source(spark, sf0001, scratch, "shop_orders", 2)):
        release(part, scratch, "shop_orders", i)
    usual = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        found = orders.overdue_orders_stream(spark, scratch).collect()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", usual)
    assert found and rows_close(found, duck_on(sf0001).execute(orders.OVERDUE_ORDERS_STREAM_SQL).fetchall())


def test_a_repeated_batch_reports_nothing_twice(spark, scratch):
    # Made-up orders: b falls due when c arrives.
    day = lambda n: datetime(2024, 1, n)
    schema = "order_id string, order_status string, purchased_at timestamp_ntz, delivered_at timestamp_ntz, " \
             "estimated_at timestamp_ntz, state string"
    batches = [[("a", "shipped", day(1), None, day(20), "X"), ("b", "shipped", day(2), None, day(5), "X")],
               [("c", "shipped", day(9), None, day(3), "X"), ("d", "delivered", day(3), None, day(4), "X")],
               [("e", "canceled", day(3), None, day(4), "X"), ("f", "shipped", day(30), None, day(4), None)]]
    for i, rows in enumerate(batches):
        spark.createDataFrame(rows, schema).coalesce(1).write.parquet(f"{scratch}/in/{i}")

    class Repeating:
        """Runs each batch of the query a second time, as after a failure."""

        def __init__(self, stream):
            self.stream = stream

        def foreachBatch(self, function):
            return self.stream.foreachBatch(lambda batch, i: (function(batch, i), function(batch, i)) and None)

    for i in range(3):
        source = spark.readStream.schema(schema).option("maxFilesPerTrigger", 1).parquet(f"{scratch}/in/[0-{i}]")
        holder = type("Orders", (), {"writeStream": Repeating(source.writeStream)})
        orders.start_overdue(holder, f"{scratch}/ckpt{i}", f"{scratch}/out{i}").awaitTermination()
        found = spark.read.parquet(f"{scratch}/out{i}/reported").select("order_id").collect()
        assert sorted(r.order_id for r in found) == [[], ["b", "c"], ["a", "b", "c"]][i]
