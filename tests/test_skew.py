"""Hot keys: one customer, one order, one seller and one group of copies holding a
large share of the rows.  With broadcasts off and skew splitting forced, the plans
shuffle and split the hot partitions; results must still equal the reference SQL."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from marketlens.plans import categories, geography, reviews, scorecards, views
from tests.conftest import duck_on, rows_close

SKEW_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1.5",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "512",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "256",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


@pytest.fixture(scope="module")
def skewed(spark, sf0001, tmp_path_factory):
    """sf0.001 plus made-up hot rows: 3,000 orders of one customer, 4,000 lines of
    one order from one seller, and 3,000 copies of one line."""
    out = str(tmp_path_factory.mktemp("skewed"))
    for name in os.listdir(sf0001):
        if not name.endswith(".parquet"):
            continue
        df = spark.read.parquet(os.path.join(sf0001, name))
        if name == "shop_orders.parquet":
            one = df.where("order_status = 'delivered'").orderBy("order_id").limit(1)
            hot = (spark.range(3000).crossJoin(one.drop("order_id"))
                   .withColumn("order_id", F.format_string("hot%028d", "id")).drop("id"))
            df = df.unionByName(hot)
        if name == "order_lines.parquet":
            one = df.orderBy("order_id", "line_no").limit(1)
            hot = (spark.range(4000).crossJoin(one.drop("line_no"))
                   .withColumn("line_no", (F.col("id") + 100).cast("int")).drop("id"))
            copies = spark.range(3000).crossJoin(one).drop("id")
            df = df.unionByName(hot).unionByName(copies)
        df.write.parquet(os.path.join(out, name))
    return out


@pytest.fixture
def skew_session(spark):
    saved = {k: spark.conf.get(k, None) for k in SKEW_CONF}
    for k, v in SKEW_CONF.items():
        spark.conf.set(k, v)
    yield spark
    for k, v in saved.items():
        if v is None:
            spark.conf.unset(k)
        else:
            spark.conf.set(k, v)


CASES = [
    (views, "order_totals"), (geography, "orders_by_state"), (geography, "order_value_by_state"),
    (categories, "category_profile"), (reviews, "review_score_by_category"),
    (scorecards, "state_scorecard"), (views, "item_reviews"),
]


@pytest.mark.parametrize("module,query", CASES, ids=[q for _, q in CASES])
def test_hot_keys_give_whole_results(skew_session, skewed, module, query):
    df = getattr(module, query)(skew_session, skewed)
    expected = duck_on(skewed).execute(getattr(module, query.upper() + "_SQL")).fetchall()
    assert rows_close(df.collect(), expected)


def test_hot_customer_join_is_split(skew_session, skewed):
    df = geography.orders_by_state(skew_session, skewed)
    df.collect()
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin(skew=true) [customer_id" in plan
