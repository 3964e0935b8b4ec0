"""URL verdicts from explicit rules and learned path templates.

URLs without a rule are judged by a tree of path templates.  Per host, a path segment
becomes a wildcard where it is a number, leads to one page only, or has no sure share of the
pages of its node, which a test on proportions decides at any size of the crawl; branches of a host whose labelled pages do equally well, as far as a test on proportions
can tell, are merged; and a template is blocked if its smoothed share of good pages is
low.  All steps are grouped counts and joins.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketlens.sources.stored import written


LEAST_SHARE = 0.01   # of a node's pages that a segment must surely have to stay apart
PRIOR_WEIGHT = 10.0  # labelled pages that the overall share of good pages counts for
LEAST_PURITY = 0.5
SAME_BELOW_Z = 1.96


def url_parts(url: Column) -> tuple[Column, Column]:
    """Host (A to Z lower-cased) and path; both empty if there is no ``://``."""
    rest = F.regexp_extract(url, "(?s)^.*?://(.*)$", 1)
    host = F.translate(F.regexp_extract(rest, "(?s)^([^/?#]*)", 1),
                       "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    path = F.regexp_extract(rest, "(?s)^[^/?#]*([^?#]*)", 1)
    return F.coalesce(host, F.lit("")), F.coalesce(path, F.lit(""))


def matching_rule(host: Column, path: Column, rules: list[tuple[str, str]]) -> tuple[Column, Column]:
    """The longest fitting rule and its verdict, or nulls.  A rule such as
    ("block", "example.com/en/") fits the host and its subdomains below that path."""
    rule, verdict = F.lit(None).cast("string"), F.lit(None).cast("string")
    for kind, text in sorted(rules, key=lambda r: len(r[1])):
        name, slash, rest = text.partition("/")
        fits = ((host == name) | host.endswith("." + name)) & path.startswith(slash + rest)
        rule = F.when(fits, text).otherwise(rule)
        verdict = F.when(fits, kind).otherwise(verdict)
    return rule, verdict


def _templates(pages: DataFrame) -> DataFrame:
    """Adds ``template``: the path with its variable segments as wildcards.

    All levels of the tree are counted in one pass over the distinct paths, so deep paths
    take no more steps than short ones.
    """
    numeric = lambda x: F.when(x.rlike("^[^A-Za-z]*[0-9][^A-Za-z]*(\\.[a-z]{1,5})?$"), "*").otherwise(x)
    pages = pages.withColumn("parts", F.transform(F.array_remove(F.split("path", "/"), ""), numeric))
    shapes = written(pages.groupBy("host", "parts").agg(F.count("*").alias("n"))
                     .withColumn("shape", F.monotonically_increasing_id()), "path-shapes")
    # A branch is known by the combined hashes of its host and of all segments down to it,
    # each hashed with its place; without the last segment, that is the node it leaves.
    down = Window.partitionBy("shape").orderBy("place").rowsBetween(Window.unboundedPreceding, 0)
    steps = written(
        shapes.select("shape", "n", F.xxhash64("host").alias("root"), F.posexplode("parts").alias("place", "value"))
        .withColumn("step", F.xxhash64("place", "value"))
        .withColumn("branch", F.bit_xor("step").over(down).bitwiseXOR(F.col("root")))
        .select("shape", "n", "place", "branch", F.col("branch").bitwiseXOR(F.col("step")).alias("node")), "path-steps")
    # As tables of their own, so that the joins can split a host with most of the pages.
    branches = written(steps.groupBy("node", "branch").agg(F.sum("n").alias("pages")), "branches")
    nodes = written(branches.groupBy("node").agg(F.sum("pages").alias("node_pages")), "nodes")
    kinds = branches.join(nodes, "node").select(
        "branch", ((F.col("pages") > 1) & (_least_share(F.col("pages"), F.col("node_pages")) >= LEAST_SHARE)
                   ).alias("fixed"), (F.col("node_pages") == 1).alias("alone"))
    marks = steps.join(kinds, "branch").groupBy("shape").agg(
        F.sort_array(F.collect_list(F.struct("place", "fixed"))).alias("marks"),
        F.bool_or(F.col("alone") & (F.col("place") == 0)).alias("alone"))
    named = F.transform("parts", lambda x, i: F.when(
        F.col("alone") | F.get("marks", i)["fixed"], x).otherwise("*"))
    templates = shapes.join(marks, "shape", "left").select("host", "parts", F.when(
        F.size("parts") == 0, "").otherwise(F.concat(F.lit("/"), F.array_join(named, "/"))).alias("template"))
    return written(pages.join(templates, ["host", "parts"]).drop("parts"), "templates")


def _least_share(part: Column, whole: Column) -> Column:
    """Lower end of the 95% interval (Wilson's) of a share."""
    share, z2 = part / whole, SAME_BELOW_Z ** 2
    spread = SAME_BELOW_Z * F.sqrt(share * (1 - share) / whole + z2 / (4 * whole * whole))
    return (share + z2 / (2 * whole) - spread) / (1 + z2 / whole)


def judge_urls(pages: DataFrame, labels: DataFrame, rules: list[tuple[str, str]],
               id_col: str = "page_id", url_col: str = "url") -> DataFrame:
    """(id, host, path, rule, template, purity, verdict) per page.

    ``labels`` has an ``id`` and a boolean ``good`` for some pages; of contradictory ones
    each counts.  ``verdict`` is the longest fitting rule's, else ``block`` for templates
    whose purity is below ``LEAST_PURITY``.  Without any labels, nothing else is blocked.
    A null URL, or one without a host, has an empty host and path.  The only page of a host
    keeps its path as the template.
    """
    host, path = url_parts(pages[url_col])
    tree = _templates(pages.select(F.col(id_col).alias("id"), host.alias("host"), path.alias("path")))
    known = (labels.where("id is not null and good is not null").groupBy("id")
             .agg(F.count("*").alias("n"), F.count_if("good").alias("good")))
    nodes = (tree.join(known, "id", "left").groupBy("host", "template")
             .agg(F.sum(F.coalesce("n", F.lit(0))).alias("n"),
                  F.sum(F.coalesce("good", F.lit(0))).alias("good")))
    hosts = nodes.groupBy("host").agg(F.sum("n").alias("host_n"), F.sum("good").alias("host_good"))
    whole = hosts.agg(((F.sum("host_good") + 1) / (F.sum("host_n") + 1)).alias("prior"))
    # A branch stays apart if it differs from the rest of its host.
    rest_n, rest_good = F.col("host_n") - F.col("n"), F.col("host_good") - F.col("good")
    pooled = F.try_divide("host_good", "host_n")
    spread = F.sqrt(pooled * (1 - pooled) * (F.try_divide(F.lit(1.0), "n")
                                             + F.try_divide(F.lit(1.0), rest_n)))
    z = F.abs(F.try_divide("good", "n") - F.try_divide(rest_good, rest_n)) / F.nullif(spread, F.lit(0.0))
    merged = F.coalesce(z, F.lit(0.0)) < SAME_BELOW_Z
    branches = nodes.join(hosts, "host").withColumn("merged", merged)
    shared = (branches.where("merged").groupBy("host")
              .agg(F.sum("n").alias("same_n"), F.sum("good").alias("same_good")))
    n = F.when(F.col("merged"), F.col("same_n")).otherwise(F.col("n"))
    good = F.when(F.col("merged"), F.col("same_good")).otherwise(F.col("good"))
    judged = written(branches.join(shared, "host", "left").crossJoin(F.broadcast(whole))
              .select("host", "template", ((good + PRIOR_WEIGHT * F.col("prior"))
                                           / (n + PRIOR_WEIGHT)).alias("purity")), "purity")
    rule, verdict = matching_rule(F.col("host"), F.col("path"), rules)
    learned = F.when(F.col("purity") < LEAST_PURITY, "block").otherwise("allow")
    return (tree.join(judged, ["host", "template"])
            .select(F.col("id").alias(id_col), "host", "path", rule.alias("rule"), "template",
                    "purity", F.coalesce(verdict, learned).alias("verdict")))
