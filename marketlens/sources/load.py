"""The load job: raw source tables in, clean typed tables out."""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from marketlens.sources.reports import path_exists
from marketlens.sources.schemas import KEEP_REPEATS, TABLE_NAMES
from marketlens.sources.tables import read_table

LOAD_RESULT_SCHEMA = "table_name string, rows_read bigint, rows_written bigint"


def missing_sources(spark: SparkSession, source_dir: str, fmt: str = "parquet") -> list[str]:
    """Names of source tables absent from ``source_dir`` (any Hadoop file system)."""
    return [name for name in TABLE_NAMES
            if not path_exists(spark, f"{source_dir.rstrip('/')}/{name}.{fmt}")]


def validate_sources(spark: SparkSession, source_dir: str, fmt: str = "parquet") -> None:
    """Fail before any work when a source table is missing."""
    missing = missing_sources(spark, source_dir, fmt)
    if missing:
        raise FileNotFoundError(
            f"source tables missing from {source_dir}: {', '.join(missing)} "
            f"(expected <table>.{fmt} for each of {', '.join(TABLE_NAMES)})")


def typed_table_path(output_dir: str, name: str) -> str:
    """Where ``load_sources`` writes a table (readable by ``Sources(..., 'parquet')``)."""
    return f"{output_dir.rstrip('/')}/{name}.parquet"


def load_sources(spark: SparkSession, source_dir: str, output_dir: str,
                 fmt: str = "parquet") -> DataFrame:
    """Read the ten source tables (CSV with a header, or Parquet) with their declared
    schemas, parse bad numbers and times to null, drop exactly repeated rows (all
    map points stay: repeats there are real) and write one typed Parquet table per
    source under ``output_dir``.

    All ten tables must exist; a missing one fails the job before anything is
    written.  Returns one row per table: rows read and rows written, both counted
    in the single pass that writes the table.
    """
    validate_sources(spark, source_dir, fmt)
    results = []
    for name in TABLE_NAMES:
        rows = read_table(spark, source_dir, name, fmt)
        if name in KEEP_REPEATS:
            rows = rows.withColumn("_copies", F.lit(1))
        else:
            # Exact repeats collapse in one aggregation that also counts them.
            rows = rows.groupBy(*rows.columns).agg(F.count(F.lit(1)).alias("_copies"))
        # Observed in the writing stage: its task results count exactly once, even
        # when an executor is lost and earlier stages run again.
        counts = Observation()
        rows = rows.observe(counts, F.count(F.lit(1)).alias("written"),
                            F.sum("_copies").alias("read")).drop("_copies")
        target = typed_table_path(output_dir, name)
        rows.write.mode("overwrite").parquet(target)
        try:
            metrics = counts.get
            read, written = int(metrics["read"] or 0), int(metrics["written"])
        except Exception:  # no task ran (empty input), so no metrics arrived
            written = spark.read.parquet(target).count()
            read = read_table(spark, source_dir, name, fmt).count()
        results.append((name, read, written))
    return spark.createDataFrame(results, LOAD_RESULT_SCHEMA)
