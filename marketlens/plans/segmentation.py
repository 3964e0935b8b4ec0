"""Category segmentation queries: ranges, scaling, k-means and cluster summaries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from marketlens.operators import indicators as ind
from marketlens.operators import scorecards as sc
from marketlens.operators import segmentation as seg
from marketlens.operators.views import DIMENSION_COLUMNS
from marketlens.plans.base_sql import PREPARED_VIEWS_SQL
from marketlens.plans.common import Prepared

CLUSTERS = 14


def profile_of(p: Prepared) -> DataFrame:
    """Category profiles (the clustering input) of prepared views."""
    return ind.category_profile(p.items_with_sellers)


def clustered_of(p: Prepared, k: int = CLUSTERS) -> DataFrame:
    """Category profiles labelled with their k-means cluster."""
    return seg.cluster_profiles(profile_of(p), k=k, seed=1)


def feature_ranges(spark: SparkSession, source_dir: str, fmt: str = "parquet") -> DataFrame:
    """Minimum, maximum and range of each clustering feature over categories."""
    return seg.feature_ranges(profile_of(Prepared.of(spark, source_dir, fmt)))


def range_scale(spark: SparkSession, source_dir: str, fmt: str = "parquet") -> DataFrame:
    """Category profiles with each feature divided by its range."""
    return seg.range_scale(profile_of(Prepared.of(spark, source_dir, fmt)))


def assemble_features(spark: SparkSession, source_dir: str, fmt: str = "parquet") -> DataFrame:
    """Order lines with their product's weight, sizes and the price packed into one
    feature vector (lines with a missing value are skipped)."""
    p = Prepared.of(spark, source_dir, fmt)
    lines = p.src.lines.select("order_id", "line_no", "product_id", "price").join(
        p.src.products.select("product_id", *DIMENSION_COLUMNS), "product_id")
    return seg.assemble_features(lines, [*DIMENSION_COLUMNS, "price"], "features",
                                 handle_invalid="skip").select("order_id", "line_no", "features")


def cluster_categories(spark: SparkSession, source_dir: str, fmt: str = "parquet") -> DataFrame:
    """Categories segmented into at most 14 k-means clusters."""
    return clustered_of(Prepared.of(spark, source_dir, fmt), CLUSTERS)


def cluster_categories_k6(spark: SparkSession, source_dir: str, fmt: str = "parquet",
                          views: Prepared | None = None) -> DataFrame:
    """Categories segmented into at most 6 k-means clusters."""
    return clustered_of(views or Prepared.of(spark, source_dir, fmt), 6)


def cluster_centres(spark: SparkSession, source_dir: str, fmt: str = "parquet") -> DataFrame:
    """Centre of each category cluster in original units."""
    return seg.cluster_centres(cluster_categories(spark, source_dir, fmt))


def cluster_sizes(spark: SparkSession, source_dir: str, fmt: str = "parquet") -> DataFrame:
    """Number of categories in each cluster."""
    return seg.cluster_sizes(cluster_categories(spark, source_dir, fmt))


def cluster_count_study(spark: SparkSession, source_dir: str, fmt: str = "parquet") -> DataFrame:
    """Category segmentations of 2 to 20 clusters with their silhouettes."""
    return seg.cluster_count_study(profile_of(Prepared.of(spark, source_dir, fmt)))


def cluster_summary_of(clustered: DataFrame) -> DataFrame:
    """Centres, sizes and sellers per line of one clustering."""
    return seg.cluster_summary(seg.cluster_centres(clustered), seg.cluster_sizes(clustered))


def cluster_summary(spark: SparkSession, source_dir: str, fmt: str = "parquet") -> DataFrame:
    """Cluster centres with sizes and the centre sellers-per-line ratio."""
    return cluster_summary_of(cluster_categories(spark, source_dir, fmt))


def category_scorecard_of(p: Prepared, clustered: DataFrame) -> DataFrame:
    """Clustered categories with review score and sellers per line."""
    return sc.category_scorecard(
        clustered, ind.review_score_by_category(p.items_categorized, p.src.reviews))


def category_scorecard(spark: SparkSession, source_dir: str, fmt: str = "parquet") -> DataFrame:
    """Clustered categories with review score and sellers per line."""
    p = Prepared.of(spark, source_dir, fmt).stored("items_categorized")
    return category_scorecard_of(p, clustered_of(p))


FEATURE_RANGES_SQL = PREPARED_VIEWS_SQL + """,
profile AS (SELECT category, count(*) AS item_count, avg(price) AS avg_price,
                   avg(freight) AS avg_freight, count(DISTINCT seller_id) AS seller_count
            FROM items_with_sellers GROUP BY category),
mm AS (SELECT min(item_count)::DOUBLE AS a0, max(item_count)::DOUBLE AS b0,
              min(avg_price) AS a1, max(avg_price) AS b1,
              min(avg_freight) AS a2, max(avg_freight) AS b2,
              min(seller_count)::DOUBLE AS a3, max(seller_count)::DOUBLE AS b3 FROM profile)
SELECT 'item_count' AS feature, a0 AS min_value, b0 AS max_value, b0 - a0 AS range_value FROM mm
UNION ALL SELECT 'avg_price', a1, b1, b1 - a1 FROM mm
UNION ALL SELECT 'avg_freight', a2, b2, b2 - a2 FROM mm
UNION ALL SELECT 'seller_count', a3, b3, b3 - a3 FROM mm"""

RANGE_SCALE_SQL = PREPARED_VIEWS_SQL + """,
profile AS (SELECT category, count(*) AS item_count, avg(price) AS avg_price,
                   avg(freight) AS avg_freight, count(DISTINCT seller_id) AS seller_count
            FROM items_with_sellers GROUP BY category),
r AS (SELECT (max(item_count) - min(item_count))::DOUBLE AS r0,
             max(avg_price) - min(avg_price) AS r1,
             max(avg_freight) - min(avg_freight) AS r2,
             (max(seller_count) - min(seller_count))::DOUBLE AS r3 FROM profile)
SELECT p.*,
       CASE WHEN r0 = 0 THEN 0.0 ELSE item_count / r0 END AS item_count_scaled,
       CASE WHEN r1 = 0 THEN 0.0 ELSE avg_price / r1 END AS avg_price_scaled,
       CASE WHEN r2 = 0 THEN 0.0 ELSE avg_freight / r2 END AS avg_freight_scaled,
       CASE WHEN r3 = 0 THEN 0.0 ELSE seller_count / r3 END AS seller_count_scaled
FROM profile p, r"""
