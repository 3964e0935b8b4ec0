"""Streaming indicators: equal to batch at the end, across stops and restarts,
with copies far apart and rows arriving late."""

from __future__ import annotations

import os
import re

import pytest

from marketlens.plans import delivery, geography, payments, reviews
from marketlens.streaming import running
from tests.conftest import rows_close
from tests.hand_fixture import write_fixture

STREAMS = [
    ("shop_orders", running.orders_by_state_stream, geography.orders_by_state),
    ("shop_orders", running.lead_times_by_state_stream, delivery.lead_times_by_state),
    ("order_lines", running.order_value_by_state_stream, geography.order_value_by_state),
    ("payments", running.payment_usage_stream, payments.payment_usage),
    ("reviews", running.review_score_by_state_stream, reviews.review_score_by_state),
    ("reviews", running.late_deliveries_stream, delivery.late_deliveries),
]


def split_source(spark, source: str, target: str, table: str, parts: int) -> list[str]:
    """Copy ``source`` to ``target`` with ``table`` cut into ``parts`` files; return
    the staged part folders (not yet visible to the stream)."""
    for name in os.listdir(source):
        if name.endswith(".parquet") and name != f"{table}.parquet":
            spark.read.parquet(os.path.join(source, name)).write.parquet(
                os.path.join(target, name))
    df = spark.read.parquet(os.path.join(source, f"{table}.parquet"))
    # Copies of the same rows in the first and the last part: far-apart repeats.
    df = df.unionByName(df.limit(25))
    staged = []
    for i, piece in enumerate(df.randomSplit([1.0] * parts, seed=11)):
        path = os.path.join(target, "staging", f"part{i}")
        piece.coalesce(1).write.parquet(path)
        staged.append(path)
    os.makedirs(os.path.join(target, f"{table}.parquet"))
    return staged


def release(staged: str, target: str, table: str, index: int) -> None:
    files = [f for f in os.listdir(staged) if f.endswith(".parquet")]
    for f in files:
        os.rename(os.path.join(staged, f),
                  os.path.join(target, f"{table}.parquet", f"part{index}-{f}"))


@pytest.mark.parametrize("table,stream,batch", STREAMS, ids=lambda x: getattr(x, "__name__", x))
def test_stream_equals_batch_across_restart(spark, sf0001, scratch, table, stream, batch):
    staged = split_source(spark, sf0001, scratch, table, 3)
    release(staged[0], scratch, table, 0)
    stream(spark, scratch, max_files_per_trigger=1)
    release(staged[1], scratch, table, 1)
    release(staged[2], scratch, table, 2)
    final = stream(spark, scratch, max_files_per_trigger=1).collect()
    assert rows_close(final, batch(spark, sf0001).collect())
    # Running again with nothing new changes nothing.
    assert rows_close(stream(spark, scratch).collect(), final)


def test_late_deliveries_emit_each_row_once(spark, tmp_path):
    src = write_fixture(spark, str(tmp_path / "hand"))
    first = running.late_deliveries_stream(spark, src).collect()
    again = running.late_deliveries_stream(spark, src).collect()
    assert sorted(r.review_id for r in first) == ["r2", "r3", "r4"]
    assert sorted(map(tuple, again)) == sorted(map(tuple, first))


def test_continuous_query_with_processing_time_trigger(spark, sf0001, tmp_path):
    from marketlens.operators import views as v
    from marketlens.sources.tables import load_tables
    static = load_tables(spark, sf0001)
    located = v.orders_located(static.orders, static.shoppers, static.states)
    pays = running.stream_table(spark, sf0001, "payments")
    result = running.ind.payment_usage(v.order_payments(pays, located))
    output = str(tmp_path / "out")
    query = running.start_snapshot(result, str(tmp_path / "ckpt"), output,
                                   trigger={"processingTime": "1 second"})
    try:
        query.processAllAvailable()
    finally:
        query.stop()
    assert rows_close(spark.read.parquet(output).collect(),
                      payments.payment_usage(spark, sf0001).collect())
    assert result.isStreaming


def test_orders_without_a_price_do_not_count_in_the_mean(spark, tmp_path):
    src = write_fixture(spark, str(tmp_path / "hand"))
    lines = spark.read.parquet(f"{src}/order_lines.parquet")
    more = spark.createDataFrame([("o4", 1, "p1", "s1", None, None, 8.5)], lines.schema)
    lines.unionByName(more).coalesce(1).write.parquet(f"{tmp_path}/order_lines.parquet")
    for name in ("shop_orders", "shoppers", "state_codes"):
        spark.read.parquet(f"{src}/{name}.parquet").write.parquet(f"{tmp_path}/{name}.parquet")
    found = {tuple(r) for r in running.order_value_by_state_stream(spark, str(tmp_path)).collect()}
    # Alpha: goods of two orders, freight of three.
    assert found == {("Alpha", 30.0, 17.5 / 3), ("Bêta", 100.0, 20.0), ("Gamma", 60.0, 7.0)}
    assert found == {tuple(r) for r in geography.order_value_by_state(spark, str(tmp_path)).collect()}


def test_orders_are_shuffled_once_to_count_and_place_them(spark, tmp_path, capsys):
    # Made-up lines: one comes twice, some lack a price, a freight or an order id.
    lines = spark.createDataFrame(
        [("a", 1, 5.0, 1.0), ("a", 1, 5.0, 1.0), ("a", 2, None, 2.0), ("b", 1, None, 3.0), ("c", 1, 7.0, None),
         (None, 1, 9.0, 9.0), ("elsewhere", 1, 9.0, 9.0)], "order_id string, line_no int, price double, freight double")
    lines.selectExpr("*", "'p' product_id", "'s' seller_id", "timestamp_ntz'2024-01-01' shipping_limit_at").write.parquet(
        f"{tmp_path}/order_lines.parquet")
    located = spark.createDataFrame([(x, "Xis") for x in "abc"], "order_id string, state string")
    table = lambda **keys: running.stream_table(spark, str(tmp_path), "order_lines", **keys)
    result = running.order_value_by_state_running(table(), running.measured_orders(table(keys=())), located)
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # as with more orders than a broadcast holds
    try:
        query = running.start_snapshot(result, f"{tmp_path}/checkpoint", f"{tmp_path}/output")
        query.awaitTermination()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    assert [tuple(r) for r in spark.read.parquet(f"{tmp_path}/output").collect()] == [("Xis", 6.0, 3.0)]
    query.explain()
    plan = capsys.readouterr().out
    assert "StreamingDeduplicate" in plan
    assert not re.search(r"Exchange hashpartitioning\(order_id.*\n[\s:+-]*Union", plan)
