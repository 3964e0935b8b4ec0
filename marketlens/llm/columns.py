"""Column helpers."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with ``value`` computed once."""
    return F.transform(F.array(value), use)[0]


def free_names(df: DataFrame, *names: str) -> list[str]:
    """``names``, each with as many underscores in front as no column of ``df`` starts with."""
    longest = max((len(c) - len(c.lstrip("_")) for c in df.columns), default=0)
    return ["_" * (longest + 1) + name for name in names]
