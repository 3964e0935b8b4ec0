"""One name for each place, whatever its spelling in the source tables."""

from __future__ import annotations

import unicodedata
from functools import reduce

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from marketlens.sources.stored import written

MOST_EDITS = 2


def place_name(city: str | None) -> str | None:
    """``city`` in lower case, without diacritical marks and surplus white space."""
    if city is None:
        return None
    letters = unicodedata.normalize("NFD", city.lower())
    plain = "".join(c for c in letters if not unicodedata.combining(c))
    return " ".join(unicodedata.normalize("NFC", plain).split())


@F.pandas_udf(StringType())
def _place_names(cities: pd.Series) -> pd.Series:
    return cities.map(place_name)


def place_names(tables: list[DataFrame]) -> DataFrame:
    """(state_code, city, place, row_count) for each pair of upper-case state code and raw
    city text in any of ``tables``.

    Spark has no function that takes marks off letters, so Python does, but it sees each
    spelling once: rows are counted before.
    """
    rows = reduce(DataFrame.union, [
        t.select(F.upper("state_code").alias("state_code"), "city") for t in tables])
    counts = rows.groupBy("state_code", "city").agg(F.count(F.lit(1)).alias("row_count"))
    return counts.select("state_code", "city", _place_names("city").alias("place"), "row_count")


def _ends(links: DataFrame) -> DataFrame:
    """(place, town) of (place, town) links: the last one that follows from each place.  Steps
    double in length each round."""
    links = written(links, "town-links")
    while True:
        onward = links.select(F.col("place").alias("town"), F.col("town").alias("next"))
        longer = links.join(onward, "town", "left")
        if longer.where("next is not null").isEmpty():
            return links
        links = written(longer.select("place", F.coalesce("next", "town").alias("town")), "town-links")


def repaired_places(tables: list[DataFrame]) -> DataFrame:
    """(state_code, place, town, row_count) for each place name of ``tables``.

    A name misspells another of its state if both occur with one postcode, the other fills more
    rows, and one or two edits turn one into the other.  ``town`` is what the most frequent of
    those others stands for, or the name itself if there is none.
    """
    spellings = written(place_names(tables), "spellings")
    named = spellings.select("state_code", "city", F.struct("state_code", "place").alias("place"), "row_count")
    counts = written(named.groupBy("place").agg(F.sum("row_count").alias("row_count")), "places")
    seen = reduce(DataFrame.union, [
        t.select(F.upper("state_code").alias("state_code"), "city", "zip_prefix") for t in tables]).distinct()
    # As a table of its own, so that the join can split a postcode with very many names.
    found = written(seen.join(named.drop("row_count"), ["state_code", "city"]).select("place", "zip_prefix")
                    .distinct().join(counts, "place")
                    .select(F.col("place.state_code").alias("state_code"), "zip_prefix", "place", "row_count"),
                    "places-by-postcode")
    other = found.select("state_code", "zip_prefix", F.col("place").alias("other"), F.col("row_count").alias("other_count"))
    name, other_name = F.col("place.place"), F.col("other.place")
    alike = ((F.col("other_count") > F.col("row_count"))
             & (F.abs(F.length(name) - F.length(other_name)) <= MOST_EDITS)
             & (F.levenshtein(name, other_name) <= MOST_EDITS))
    links = (found.join(other, ["state_code", "zip_prefix"]).where(alike).groupBy("place")
             .agg(F.min(F.struct((-F.col("other_count")).alias("less"), "other")).alias("best"))
             .select("place", F.col("best.other").alias("town")))
    return counts.join(_ends(links), "place", "left").select(
        "place.state_code", "place.place", F.coalesce("town.place", "place.place").alias("town"), "row_count")
