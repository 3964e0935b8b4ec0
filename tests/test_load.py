"""Loading: declared types, bad values to null, copies dropped except map points."""

from __future__ import annotations

import csv
import os

import pytest

from marketlens.plans import reports
from marketlens.sources.load import load_sources
from marketlens.sources.schemas import TABLE_NAMES
from marketlens.sources.tables import Sources
from tests.hand_fixture import ROWS, write_fixture


def write_csv_sources(folder: str) -> None:
    """The hand-made tables as CSV, with a byte-order mark on one file and a bad number,
    a bad time and a repeated map point added (all made up)."""

    from marketlens.sources.schemas import SCHEMAS
    for name in TABLE_NAMES:
        rows = [list(r) for r in ROWS[name]]
        if name == "payments":
            rows.append(["o2", 2, "voucher", "two", "12.5"])
        if name == "shop_orders":
            rows.append(["o7", "c4", "delivered", "not a time", None, None, None,
                         "2024-01-10 00:00:00"])
        if name == "geo_points":
            rows.append(list(ROWS[name][0]))
        header = [f.name for f in SCHEMAS[name].fields]
        with open(os.path.join(folder, f"{name}.csv"), "w", encoding="utf-8", newline="") as fh:
            if name == "category_names":
                fh.write("﻿")
            w = csv.writer(fh)
            w.writerow(header)
            for r in rows:
                w.writerow(["" if v is None else v for v in r])


def test_load_from_csv_parses_and_dedups(spark, scratch):
    src = os.path.join(scratch, "csv")
    os.makedirs(src)
    write_csv_sources(src)
    out = os.path.join(scratch, "typed")
    result = {r.table_name: (r.rows_read, r.rows_written)
              for r in load_sources(spark, src, out, fmt="csv").collect()}
    assert result["shop_orders"] == (8, 7)
    assert result["order_lines"] == (7, 6)
    assert result["payments"] == (7, 6)
    assert result["geo_points"] == (5, 5)
    assert result["category_names"] == (2, 2)
    typed = Sources(spark, out, deduplicated=True)
    bad = typed.payments.where("order_id = 'o2' AND payment_sequential = 2").first()
    assert bad.installments is None and bad.amount == 12.5
    assert typed.orders.where("order_id = 'o7'").first().purchased_at is None
    assert typed.categories.columns == ["category_local", "category_english"]
    assert typed.orders.schema["purchased_at"].dataType.typeName() == "timestamp_ntz"


def test_load_job_on_parquet(spark, scratch):
    src = write_fixture(spark, os.path.join(scratch, "pq"))
    rows = {r.table_name: r for r in reports.load_sources(spark, src, scratch).collect()}
    assert set(rows) == set(TABLE_NAMES)
    assert rows["reviews"].rows_read == 6 and rows["reviews"].rows_written == 5


def test_missing_source_fails_before_writing(spark, scratch):
    import pytest
    src = write_fixture(spark, os.path.join(scratch, "partial"))
    out = os.path.join(scratch, "typed")
    with pytest.raises(FileNotFoundError, match="reviews"):
        load_sources(spark, src, out, fmt="csv")
    assert not os.path.exists(out)


def test_queries_read_csv_sources_like_parquet(spark, scratch):
    from marketlens.plans import delivery, geography, scorecards
    from tests.conftest import rows_close
    csv_dir = os.path.join(scratch, "csv_src")
    os.makedirs(csv_dir)
    write_csv_sources(csv_dir)
    pq_dir = os.path.join(scratch, "pq_src")
    load_sources(spark, csv_dir, pq_dir, fmt="csv")
    for query in (geography.orders_by_state, geography.order_value_by_state,
                  delivery.lead_times_by_state, scorecards.state_scorecard):
        assert rows_close(query(spark, csv_dir, "csv").collect(),
                          query(spark, pq_dir).collect())


def test_csv_columns_go_by_their_header(spark, scratch):
    from marketlens.plans.payments import payment_usage
    from marketlens.streaming.running import payment_usage_stream

    write_csv_sources(scratch)
    path = os.path.join(scratch, "payments.csv")
    with open(path, encoding="utf-8", newline="") as fh:
        rows = [[b, a, *rest] for a, b, *rest in csv.reader(fh)]
    with open(path, "w", encoding="utf-8", newline="") as fh:
        csv.writer(fh).writerows(rows)
    batch = sorted(payment_usage(spark, scratch, fmt="csv").collect())
    assert batch and sorted(payment_usage_stream(spark, scratch, fmt="csv").collect()) == batch


def test_missing_column_is_named(spark, scratch):
    spark.createDataFrame([("o1", 1)], "order_id string, line_no int").write.parquet(
        f"{scratch}/order_lines.parquet")
    with pytest.raises(ValueError, match="price"):
        Sources(spark, scratch).lines
