"""Range scaling and k-means segmentation of category profiles.

Features are divided by their range (maximum minus minimum) without subtracting the
minimum, so scaled values can exceed 1 and a constant feature scales to 0.0.
Clustering is MLlib k-means (Lloyd iterations after k-means|| seeding); iterations
run until no centre moves, so every row ends nearest the mean of its own cluster.
"""

from __future__ import annotations

from functools import reduce
from multiprocessing.pool import ThreadPool

from pyspark.ml.clustering import KMeans
from pyspark.ml.evaluation import ClusteringEvaluator
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketlens.functions import ratio
from marketlens.session import checkpoint_root

PROFILE_FEATURES = ("item_count", "avg_price", "avg_freight", "seller_count")
PROFILE_COLUMNS = ("category",) + PROFILE_FEATURES


def feature_ranges(df: DataFrame, cols: tuple[str, ...] | list[str] = PROFILE_FEATURES
                   ) -> DataFrame:
    """Minimum, maximum and range of each feature, in one pass: one row per feature."""
    aggs = []
    for c in cols:
        aggs += [F.min(c).cast("double").alias(f"min_{c}"),
                 F.max(c).cast("double").alias(f"max_{c}")]
    entries = [F.struct(F.lit(c).alias("feature"), F.col(f"min_{c}").alias("min_value"),
                        F.col(f"max_{c}").alias("max_value")) for c in cols]
    return (df.agg(*aggs).select(F.inline(F.array(*entries)))
            .withColumn("range_value", F.col("max_value") - F.col("min_value")))


def range_scale(df: DataFrame, cols: tuple[str, ...] | list[str] = PROFILE_FEATURES,
                range_from: dict[str, str] | None = None, suffix: str = "_scaled") -> DataFrame:
    """Add ``<col>_scaled`` = col / (max - min) over all rows, minimum not subtracted.

    A zero range scales to 0.0.  ``range_from`` maps a feature to another feature
    whose range divides it instead, to match results scaled that way.  The ranges are one scalar subquery (a struct of all ranges), so the
    table is aggregated once and nothing is collected to the driver.
    """
    range_from = range_from or {}
    ranges = df.select(F.struct(*[
        (F.max(c).cast("double") - F.min(c).cast("double")).alias(c) for c in cols
    ]).alias("ranges")).scalar()
    scaled = {}
    for c in cols:
        divisor = ranges.getField(range_from.get(c, c))
        scaled[f"{c}{suffix}"] = (F.when(divisor == 0, F.lit(0.0))
                                  .otherwise(ratio(F.col(c), divisor)))
    return df.withColumns(scaled)


def assemble_features(df: DataFrame, cols: tuple[str, ...] | list[str],
                      output: str = "features", handle_invalid: str = "error") -> DataFrame:
    """Pack numeric columns into one vector column, in the order given.
    ``handle_invalid='skip'`` drops rows with a null or NaN input instead of failing."""
    assembler = VectorAssembler(inputCols=list(cols), outputCol=output,
                                handleInvalid=handle_invalid)
    return assembler.transform(df)


def cluster(df: DataFrame, key: str, features: tuple[str, ...] | list[str], k: int,
            seed: int = 1, partitions: int | None = None, max_iter: int = 500) -> DataFrame:
    """k-means on ``features`` (already scaled), adding an int ``cluster`` label.

    The input is hash-partitioned on ``key`` into ``partitions`` (as many as its size needs
    unless given) and sorted within them (a checkpoint keeps that layout), so the seeded
    initialisation sees the same layout on every run.  Labels are renumbered from
    0 in the order of each cluster's smallest key, so they do not depend on the
    order centres were found in; empty clusters get no label, so there are at most
    ``k`` labels and fewer when there are fewer distinct points.  An empty input
    gives an empty result.  Fails if centres still move after ``max_iter`` iterations.
    """
    vectors = feature_vectors(df, key, features, partitions)
    return label_clusters(vectors, key, k, seed, max_iter).drop("_features")


def feature_vectors(df: DataFrame, key: str, features: tuple[str, ...] | list[str],
                    partitions: int | None = None) -> DataFrame:
    """``df`` with its features in the vector ``_features``, stored in the layout that
    ``cluster`` describes.

    One row per key, fitted over several passes, then labelled and numbered: storing it
    once keeps the upstream plan from running for each pass.  Every pass runs a task per
    partition, so unless ``partitions`` is given, adaptive execution merges small ones."""
    checkpoint_root(df.sparkSession)
    layout = [partitions, key] if partitions else [key]
    return (assemble_features(df, features, "_features")
            .repartition(*layout).sortWithinPartitions(key)
            .checkpoint(eager=True))


def label_clusters(vectors: DataFrame, key: str, k: int, seed: int = 1, max_iter: int = 500
                   ) -> DataFrame:
    """``vectors`` with their ``cluster`` among at most ``k`` (see ``cluster``)."""
    if vectors.isEmpty():
        return vectors.withColumn("cluster", F.lit(None).cast("int"))
    # The block solver fails if seeding finds fewer than k centres, as with few distinct points.
    model = KMeans(k=k, seed=seed, maxIter=max_iter, tol=0.0, solver="row",
                   featuresCol="_features", predictionCol="_centre").fit(vectors)
    if model.summary.numIter >= max_iter:
        raise RuntimeError(f"k-means did not converge in {max_iter} iterations")
    labelled = model.transform(vectors)
    # One row per non-empty cluster - at most k rows, so broadcasting it is bounded -
    # numbered by its first key.
    firsts = labelled.groupBy("_centre").agg(F.min(key).alias("_first"))
    numbering = firsts.select(
        "_centre", (F.row_number().over(Window.orderBy("_first")) - 1).cast("int").alias("cluster"))
    return labelled.join(F.broadcast(numbering), "_centre").drop("_centre")


def cluster_count_study(profile: DataFrame, counts: range = range(2, 21), seed: int = 1,
                        features: tuple[str, ...] = PROFILE_FEATURES, parallelism: int = 8
                        ) -> DataFrame:
    """(k, category, cluster, silhouette) of category profiles for each number of clusters.

    The silhouette compares each category's mean squared distance to its own cluster with
    that to the nearest other one; its mean over all categories is null if there is only one
    cluster.
    """
    checkpoint_root(profile.sparkSession)
    scaled = range_scale(profile.checkpoint(eager=True), features)
    vectors = feature_vectors(scaled, "category", [f"{c}_scaled" for c in features])
    evaluator = ClusteringEvaluator(featuresCol="_features", predictionCol="cluster")

    def study(k: int) -> DataFrame:
        labelled = label_clusters(vectors, "category", k, seed).select(
            "category", "cluster", "_features").checkpoint(eager=True)
        several = (labelled.agg(F.max("cluster")).first()[0] or 0) > 0
        silhouette = evaluator.evaluate(labelled) if several else None
        return labelled.select(F.lit(k).alias("k"), "category", "cluster",
                               F.lit(silhouette).cast("double").alias("silhouette"))

    # Each fit is a chain of short jobs, so several run at the same time.
    with ThreadPool(parallelism) as pool:
        return reduce(DataFrame.union, pool.map(study, counts))


def cluster_profiles(profile: DataFrame, k: int = 14, seed: int = 1,
                     features: tuple[str, ...] = PROFILE_FEATURES,
                     range_from: dict[str, str] | None = None) -> DataFrame:
    """Segment category profiles by k-means on range-scaled features: the profile
    columns and ``cluster``."""
    checkpoint_root(profile.sparkSession)
    # The ranges and the points both read the profile: compute it once.
    scaled = range_scale(profile.checkpoint(eager=True), features, range_from)
    labelled = cluster(scaled, "category", [f"{c}_scaled" for c in features], k, seed)
    return labelled.select(*PROFILE_COLUMNS, "cluster")


def cluster_centres(clustered: DataFrame, features: tuple[str, ...] = PROFILE_FEATURES
                    ) -> DataFrame:
    """Centre of each cluster in original units: the mean of each feature over the
    cluster's members."""
    return clustered.groupBy("cluster").agg(
        *[F.avg(c).alias(f"centre_{c}") for c in features])


def cluster_sizes(clustered: DataFrame) -> DataFrame:
    """Number of members of each cluster."""
    return clustered.groupBy("cluster").agg(F.count(F.lit(1)).alias("member_count"))


def cluster_summary(centres: DataFrame, sizes: DataFrame) -> DataFrame:
    """Centres with sizes and the ratio of the seller-count centre to the line-count
    centre (a ratio of centres, not a mean of ratios; null when the latter is 0)."""
    return (centres.join(sizes, "cluster")
            .withColumn("sellers_per_item",
                        ratio("centre_seller_count", "centre_item_count")))
