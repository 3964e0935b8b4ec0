"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.sources.stored import written


def _stars(links: DataFrame, small: bool) -> DataFrame:
    """Ties the neighbours of each node to the smallest node among them: only those
    below the node (``small``), or only those above it."""
    both = links if small else links.union(links.select(F.col("v").alias("u"), F.col("u").alias("v")))
    # As a table of its own, so that the join can split a node with very many links.
    lowest = written(both.groupBy("u").agg(F.min("v").alias("m")).withColumn("m", F.least("u", "m")), "lowest")
    tied = both.join(lowest, "u")
    if small:  # every v is below u
        out = tied.select(F.col("v").alias("u"), F.col("m").alias("v")).union(
            lowest.select("u", F.col("m").alias("v")))
    else:
        out = tied.where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v"))
    return out.where("u > v").distinct()


def components(links: DataFrame) -> DataFrame:
    """(node, root) for every node of ``links`` (u, v): root is the smallest node that can
    be reached, and is not itself listed.

    Alternates large-star and small-star steps until every node hangs on its root, which
    takes about log(n) rounds; each round's links are written to the shared folder.  A
    node with very many links is pre-aggregated, and its join can be split.
    """
    links = written(links.select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v"))
                    .where("u > v").distinct(), "links")
    state = None
    while True:
        new = links.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if new == state:
            return links.select(F.col("u").alias("node"), F.col("v").alias("root"))
        state = new
        links = written(_stars(_stars(links, small=False), small=True), "links")
