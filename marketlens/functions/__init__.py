"""Column expressions shared by the operators."""

from marketlens.functions.columns import (
    days_between,
    left_join_all,
    ratio,
    uniform_hash,
)

__all__ = ["days_between", "left_join_all", "ratio", "uniform_hash"]
