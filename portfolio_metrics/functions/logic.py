"""Conditional expressions."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def case_when(branches: Sequence[tuple[Column, Column | object]], default: Column | object | None = None) -> Column:
    """The value of the first branch whose condition is true; a NULL condition counts as false."""
    expr = None
    for cond, value in branches:
        v = value if isinstance(value, Column) else F.lit(value)
        expr = F.when(cond, v) if expr is None else expr.when(cond, v)
    if default is None:
        return expr
    return expr.otherwise(default if isinstance(default, Column) else F.lit(default))
