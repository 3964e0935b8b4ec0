"""Report jobs: compute indicators from source tables and write them as CSV reports.

Each job writes every report to its own folder ``<output_dir>/<report>/``, replacing
the previous one, and returns one row per report with the number of data rows
written.  Views that feed several reports are first written as Parquet tables
under ``<output_dir>/tables/<job>/`` and read back, so each is computed once per job and
later stages start from stored data instead of a long lineage.

``output_dir`` defaults to a folder per source under the shared checkpoint folder
(``spark.checkpoint.dir``), so a rerun replaces the reports of the previous run; the
single-area jobs share it (the scorecard job reads what they saved), and
``run_all_reports`` defaults to its own ``all`` folder below it.
"""

from __future__ import annotations

from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.operators import indicators as ind
from marketlens.operators import lateness
from marketlens.operators import scorecards as sc
from marketlens.operators import regression as reg
from marketlens.plans import regression, segmentation
from marketlens.plans.common import Prepared
from marketlens.session import checkpoint_root, shared_path, source_tag
from marketlens.sources.load import load_sources as load_source_tables
from marketlens.sources.reports import read_report, write_report
from marketlens.sources.stored import written
from marketlens.sources.tables import Sources

REPORT_RESULT_SCHEMA = "report string, row_count bigint"

GEOGRAPHY_REPORTS = ("cities_above_mean", "orders_by_state", "order_value_overall",
                     "order_value_by_city", "order_value_by_state", "sellers_by_city",
                     "sellers_by_state", "city_centroids")
CATEGORY_REPORTS = ("cluster_categories", "cluster_summary")
REVIEW_REPORTS = ("review_score_overall", "review_score_by_state", "review_score_by_city",
                  "review_score_by_category")
PAYMENT_REPORTS = ("payment_usage", "payment_usage_by_state", "installments_overall",
                   "installments_by_type", "card_installments_by_state", "card_amount_by_state")
DELIVERY_REPORTS = ("lead_times_by_state",)
REGRESSION_REPORTS = tuple(f"{s.name}_{kind}" for s in regression.STUDIES
                           for kind in ("predictions", "metrics"))
SCORECARD_REPORTS = ("state_scorecard", "city_scorecard", "category_scorecard",
                     "payment_scorecard")


def default_output_dir(spark: SparkSession, source_dir: str) -> str:
    """Reports of one source folder, under the shared checkpoint folder."""
    return shared_path(spark, "reports", source_tag(source_dir))


class ReportRun:
    """Writes reports of one job under ``output_dir`` and records their row counts.

    Views the job stores go to ``<output_dir>/tables/<job>/``, so jobs sharing an
    output folder never overwrite each other's stored views.
    """

    def __init__(self, spark: SparkSession, output_dir: str, job: str = "reports"):
        self.spark = spark
        self.output_dir = output_dir.rstrip("/")
        self.job = job
        self.written: list[tuple[str, int]] = []

    def path(self, name: str) -> str:
        return f"{self.output_dir}/{name}"

    def write(self, name: str, df: DataFrame) -> None:
        self.written.append((name, write_report(df, self.path(name))))

    def read(self, name: str) -> DataFrame:
        return read_report(self.spark, self.path(name))

    def materialize(self, p: Prepared, names: tuple[str, ...],
                    columns: dict[str, tuple[str, ...]] | None = None) -> Prepared:
        """Write the named views of ``p`` as Parquet tables, in order, and return
        prepared views that read them back.  Each view is built from the views
        already written (``items_located`` reads the stored located orders), so no
        view is computed twice.  ``columns`` narrows views as in ``Prepared.stored``."""
        return p.stored(*names, folder=f"{self.output_dir}/tables/{self.job}", columns=columns)

    def result(self) -> DataFrame:
        return self.spark.createDataFrame(self.written, REPORT_RESULT_SCHEMA)


# -- report groups on prepared views ----------------------------------------------------------

PLACE_KEYS = ["state", "city"]


def _levels(df: DataFrame, aggs: list) -> DataFrame:
    """``aggs`` overall, per state and per raw city in one pass, stored (one row per
    group) so that the reports cut from it do not scan ``df`` again."""
    checkpoint_root(df.sparkSession)
    return ind.by_levels(df, PLACE_KEYS, [[], ["state"], ["city"]], *aggs).checkpoint(eager=True)


def _level(levels: DataFrame, grouped_by: list[str]) -> DataFrame:
    return levels.where(F.col("_level") == F.lit(ind.level_of(PLACE_KEYS, grouped_by)))


def _overall(levels: DataFrame, cols: list[str]) -> DataFrame:
    """The overall row; a global aggregate keeps one row even for empty input."""
    return _level(levels, []).agg(*[F.max(c).alias(c) for c in cols])


def write_geography_reports(run: ReportRun, p: Prepared) -> None:
    located, totals = p.order_places, p.order_totals
    run.write("cities_above_mean", ind.cities_above_mean(ind.orders_by_city(located))
              .orderBy(F.desc("order_count"), "city"))
    run.write("orders_by_state", ind.orders_by_state(located)
              .orderBy(F.desc("order_count"), "state"))
    # The three order-value reports from one aggregation of the order totals.
    value = _levels(totals, [F.avg("goods_total").alias("avg_goods"),
                             F.avg("freight_total").alias("avg_freight")])
    run.write("order_value_overall", _overall(value, ["avg_goods", "avg_freight"]))
    run.write("order_value_by_city", _level(value, ["city"])
              .select("city", "avg_goods", "avg_freight")
              .orderBy(F.desc("avg_goods"), "city"))
    run.write("order_value_by_state", _level(value, ["state"])
              .select("state", "avg_goods", "avg_freight")
              .orderBy(F.desc("avg_goods"), "state"))
    run.write("sellers_by_city", ind.sellers_by_city(p.sellers_located)
              .orderBy(F.desc("seller_count"), "state", "city"))
    run.write("sellers_by_state", ind.sellers_by_state(p.sellers_located)
              .orderBy(F.desc("seller_count"), "state"))
    run.write("city_centroids", ind.city_centroids(p.src.geo_points, p.src.states))


def write_category_reports(run: ReportRun, p: Prepared) -> None:
    run.write("cluster_categories", segmentation.clustered_of(p))
    # The summary is built from the saved labels, so both reports share one clustering.
    run.write("cluster_summary", segmentation.cluster_summary_of(run.read("cluster_categories")))


def write_review_reports(run: ReportRun, p: Prepared) -> None:
    # Overall, per state and per city from one aggregation of the reviews.
    scores = _levels(p.review_places, [F.avg("score").alias("avg_score")])
    run.write("review_score_overall", _overall(scores, ["avg_score"]))
    run.write("review_score_by_state", _level(scores, ["state"]).select("state", "avg_score"))
    run.write("review_score_by_city", _level(scores, ["city"]).select("city", "avg_score"))
    run.write("review_score_by_category",
              ind.review_score_by_category(p.items_categorized, p.reviews))


def write_payment_reports(run: ReportRun, p: Prepared) -> None:
    # One scan of the payments for all six reports: a grouping-sets aggregation,
    # stored (one row per group), then cut into the reports.
    checkpoint_root(run.spark)
    levels = ind.payment_indicators(p.order_payments).checkpoint(eager=True)

    def level(n: int) -> DataFrame:
        return levels.where(F.col("_level") == F.lit(n))

    by_type = level(ind.BY_TYPE)
    run.write("payment_usage", by_type.select("payment_type", "use_count")
              .orderBy(F.desc("use_count"), F.desc("payment_type")))
    run.write("payment_usage_by_state", level(ind.BY_STATE_AND_TYPE)
              .select("state", "payment_type", "use_count").orderBy("state", "payment_type"))
    # A global aggregate keeps the one-row report even when there is no payment.
    run.write("installments_overall", level(ind.ALL_PAYMENTS)
              .agg(F.max("avg_installments").alias("avg_installments")))
    run.write("installments_by_type", by_type.select("payment_type", "avg_installments"))
    card = level(ind.BY_STATE).where(F.col("card_count") > 0)
    run.write("card_installments_by_state", card.select("state", "avg_card_installments"))
    run.write("card_amount_by_state", card.select("state", "avg_card_amount"))


def write_delivery_reports(run: ReportRun, p: Prepared) -> None:
    run.write("lead_times_by_state", ind.lead_times_by_state(p.order_lead_times))


def write_regression_reports(run: ReportRun, p: Prepared) -> None:
    for study in regression.STUDIES:
        result = regression.run(p, study)
        run.write(f"{study.name}_predictions", result.predictions)
        # Metrics from the saved predictions: the RMSE is that of the written rows.
        saved = run.read(f"{study.name}_predictions")
        run.write(f"{study.name}_metrics",
                  reg.metrics_of(saved, result.train_r2, study.label, study.prediction))


def write_scorecard_reports(run: ReportRun) -> None:
    """The four scorecards from saved indicator reports only."""
    r = run.read
    card = r("card_installments_by_state").join(r("card_amount_by_state"), "state", "full")
    run.write("state_scorecard", sc.state_scorecard(
        r("orders_by_state"), r("order_value_by_state"), r("review_score_by_state"),
        r("sellers_by_state"), card, r("lead_times_by_state")))
    run.write("city_scorecard", sc.city_scorecard(
        r("cities_above_mean"), r("order_value_by_city"), r("review_score_by_city"),
        r("sellers_by_city"), r("city_centroids")))
    run.write("category_scorecard", sc.category_scorecard(
        r("cluster_categories"), r("review_score_by_category")))
    run.write("payment_scorecard", sc.payment_scorecard(
        r("payment_usage"), r("installments_by_type")))


# -- jobs from a source folder ------------------------------------------------------------------

def _job(spark: SparkSession, source_dir: str, output_dir: str | None, fmt: str,
         views: tuple[str, ...], writer, columns: dict[str, tuple[str, ...]] | None = None) -> DataFrame:
    job = writer.__name__.removeprefix("write_")
    run = ReportRun(spark, output_dir or default_output_dir(spark, source_dir), job)
    p = run.materialize(Prepared.of(spark, source_dir, fmt), views, columns)
    writer(run, p)
    return run.result()


def geography_reports(spark: SparkSession, source_dir: str, output_dir: str | None = None,
                      fmt: str = "parquet") -> DataFrame:
    """Order, order-value, seller and centroid reports by state and city."""
    return _job(spark, source_dir, output_dir, fmt,
                ("order_places", "order_totals", "sellers_located"), write_geography_reports)


def category_reports(spark: SparkSession, source_dir: str, output_dir: str | None = None,
                     fmt: str = "parquet") -> DataFrame:
    """Category k-means segmentation and cluster summary reports."""
    return _job(spark, source_dir, output_dir, fmt, ("items_with_sellers",),
                write_category_reports)


def review_reports(spark: SparkSession, source_dir: str, output_dir: str | None = None,
                   fmt: str = "parquet") -> DataFrame:
    """Review score reports overall and by state, city and category."""
    return _job(spark, source_dir, output_dir, fmt,
                ("order_places", "reviews", "review_places", "items_categorized"), write_review_reports,
                {"review_places": ("state", "city", "score"), "items_categorized": ("order_id", "category")})


def payment_reports(spark: SparkSession, source_dir: str, output_dir: str | None = None,
                    fmt: str = "parquet") -> DataFrame:
    """Payment usage and installment reports."""
    return _job(spark, source_dir, output_dir, fmt, ("order_payments",), write_payment_reports)


def delivery_reports(spark: SparkSession, source_dir: str, output_dir: str | None = None,
                     fmt: str = "parquet") -> DataFrame:
    """Lead-time report by state."""
    return _job(spark, source_dir, output_dir, fmt, (), write_delivery_reports)


INDICATOR_WRITERS = (write_geography_reports, write_category_reports, write_review_reports,
                     write_payment_reports, write_delivery_reports)
INDICATOR_VIEWS = ("orders_located", "sellers_located", "items_categorized", "items_with_sellers",
                   "order_totals", "review_places", "order_payments")


def indicator_reports(spark: SparkSession, source_dir: str, output_dir: str | None = None,
                      fmt: str = "parquet") -> DataFrame:
    """The geography, category, review, payment and delivery reports, which the scorecards
    read, in one job: the views that they share are computed once, not for each area."""
    run = ReportRun(spark, output_dir or default_output_dir(spark, source_dir), "indicator_reports")
    p = run.materialize(Prepared.of(spark, source_dir, fmt), INDICATOR_VIEWS)
    for writer in INDICATOR_WRITERS:
        writer(run, p)
    return run.result()


def regression_reports(spark: SparkSession, source_dir: str, output_dir: str | None = None,
                       fmt: str = "parquet") -> DataFrame:
    """Predictions and metrics of the four regression studies."""
    return _job(spark, source_dir, output_dir, fmt,
                ("orders_located", "order_totals", "items_categorized", "late_deliveries"),
                write_regression_reports)


def supplementary_reports(spark: SparkSession, source_dir: str, output_dir: str | None = None,
                   fmt: str = "parquet") -> DataFrame:
    """Finer cuts beside the standard reports: installments by state, categories above the
    mean, categories in six clusters, and the city scorecard with one row per place.

    All four need the place of each order, and the two on categories the same sold lines."""
    from marketlens.plans import categories, payments, scorecards

    run = ReportRun(spark, output_dir or default_output_dir(spark, source_dir), "supplementary_reports")
    p = run.materialize(Prepared.of(spark, source_dir, fmt), ("order_places", "items_with_sellers"),
                        {"items_with_sellers": ("category", "seller_id", "price", "freight")})
    for query in (payments.installments_by_state, categories.categories_above_mean,
                  segmentation.cluster_categories_k6, scorecards.city_scorecard_by_state):
        run.write(query.__name__, query(spark, source_dir, fmt, p))
    return run.result()


def seller_scorecard_report(spark: SparkSession, source_dir: str, output_dir: str | None = None,
                            fmt: str = "parquet") -> DataFrame:
    """Writes the seller scorecard as a CSV report and returns the saved rows."""
    from marketlens.plans.scorecards import seller_scorecard

    run = ReportRun(spark, output_dir or default_output_dir(spark, source_dir))
    run.write("seller_scorecard", seller_scorecard(spark, source_dir, fmt))
    return run.read("seller_scorecard")


def late_delivery_reports(spark: SparkSession, source_dir: str, output_dir: str | None = None,
                          fmt: str = "parquet") -> DataFrame:
    """Chances of late delivery for the orders of the last three months, as known at purchase.

    Writes them, and the area under the ROC curve that they reach, as CSV reports and
    returns the saved predictions.  The area is null unless some orders were late and some
    were not."""
    run = ReportRun(spark, output_dir or default_output_dir(spark, source_dir))
    p = Prepared.of(spark, source_dir, fmt)
    lines = p.src.only("order_lines", "price", "freight").groupBy("order_id").agg(
        F.sum("price").alias("goods_total"), F.sum("freight").alias("freight_total"))
    orders = written(lateness.dated_deliveries(p.delivered_orders, lines), "dated-deliveries")
    run.write("late_delivery_predictions", lateness.late_probabilities(orders))
    saved = run.read("late_delivery_predictions")
    both = saved.agg(F.count_distinct("late")).first()[0] == 2
    area = BinaryClassificationEvaluator(
        rawPredictionCol="late_probability", labelCol="label").evaluate(
            saved.withColumn("label", F.col("late").cast("double"))) if both else None
    run.write("late_delivery_auc", spark.createDataFrame([(area,)], "area_under_roc double"))
    return saved


def scorecard_reports(spark: SparkSession, source_dir: str, output_dir: str | None = None,
                      fmt: str = "parquet") -> DataFrame:
    """The four scorecards, built from the indicator reports already saved under
    ``output_dir`` (read back with their declared types).  Raises
    ``MissingReportError`` naming the first input report that is missing."""
    run = ReportRun(spark, output_dir or default_output_dir(spark, source_dir),
                    "scorecard_reports")
    write_scorecard_reports(run)
    return run.result()


def state_scorecard_report(spark: SparkSession, source_dir: str, output_dir: str | None = None,
                           fmt: str = "parquet") -> DataFrame:
    """Write the state scorecard, computed from the source tables, as one CSV report
    (``<output_dir>/state_scorecard_from_sources/``); one row with its row count.
    ``read_report`` reads it back with its declared types."""
    from marketlens.plans.scorecards import state_scorecard_of

    run = ReportRun(spark, output_dir or default_output_dir(spark, source_dir),
                    "state_scorecard_report")
    run.write(STATE_SCORECARD_FROM_SOURCES,
              state_scorecard_of(Prepared.of(spark, source_dir, fmt).stored("orders_located"))
              .orderBy("state"))
    return run.result()


STATE_SCORECARD_FROM_SOURCES = "state_scorecard_from_sources"


ALL_VIEWS = ("orders_located", "sellers_located", "items_located", "items_categorized",
             "items_with_sellers", "order_totals", "review_places", "order_payments",
             "order_lead_times", "late_deliveries")


def run_all_reports(spark: SparkSession, source_dir: str, output_dir: str | None = None,
                    fmt: str = "parquet") -> DataFrame:
    """Load and validate the sources, then write all 33 reports.

    Order: typed tables first (``<output_dir>/sources/``), then the shared views as
    tables, then the indicator, segmentation and regression reports, and the
    scorecards last, from the saved indicator reports.  Every step overwrites its
    output and is deterministic, so a rerun after a stop gives the same rows.
    """
    run = ReportRun(spark, output_dir or f"{default_output_dir(spark, source_dir)}/all",
                    "run_all_reports")
    typed_dir = f"{run.output_dir}/sources"
    load_source_tables(spark, source_dir, typed_dir, fmt)
    p = run.materialize(Prepared(Sources(spark, typed_dir, "parquet", deduplicated=True)),
                        ALL_VIEWS)
    for writer in (*INDICATOR_WRITERS, write_regression_reports):
        writer(run, p)
    write_scorecard_reports(run)
    return run.result()


def load_sources(spark: SparkSession, source_dir: str, output_dir: str | None = None,
                 fmt: str = "parquet") -> DataFrame:
    """Typed, deduplicated copies of the ten source tables under
    ``<output_dir>/sources/``; one row per table with rows read and written."""
    out = output_dir or default_output_dir(spark, source_dir)
    return load_source_tables(spark, source_dir, f"{out.rstrip('/')}/sources", fmt)
