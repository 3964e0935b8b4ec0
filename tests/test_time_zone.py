"""Elapsed days between zone-free timestamps in a zone with daylight-saving time."""

from __future__ import annotations

from datetime import datetime

import pytest
from pyspark.sql import functions as F

from marketlens.functions import days_between
from marketlens.plans import delivery
from tests.hand_fixture import write_fixture


@pytest.fixture
def sao_paulo(spark):
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/Sao_Paulo")
    yield spark
    spark.conf.set("spark.sql.session.timeZone", before)


def test_days_ignore_the_clock_change(sao_paulo):
    # Clocks there went from 00:00 to 01:00 on 2017-10-15.
    times = [(datetime(2017, 10, 14, 12), datetime(2017, 10, 15, 0, 30), 12.5 * 3600.0),
             (datetime(2017, 10, 15, 0, 10), datetime(2017, 10, 15, 1, 5), 55 * 60.0),
             (datetime(1969, 12, 31, 23, 59, 59, 250000), datetime(1970, 1, 1, 0, 0, 1), 1.75)]
    rows = sao_paulo.createDataFrame(times, "a timestamp_ntz, b timestamp_ntz, seconds double")
    for row in rows.select(days_between("a", "b").alias("days"), F.col("seconds")).collect():
        assert row.days * 86_400 == pytest.approx(row.seconds, abs=1e-6)


def test_lead_times_do_not_depend_on_the_zone(sao_paulo, scratch):
    shop = write_fixture(sao_paulo, scratch)
    row = delivery.lead_times_by_state(sao_paulo, shop).first()
    assert (row.avg_delivery_days, row.avg_logistics_days) == (8.0, 2.0)
