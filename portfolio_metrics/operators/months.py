"""Gap-free monthly series per key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def fill_months(monthly: DataFrame, keys: Sequence[str], month: str = "month", carry: Sequence[str] = ()) -> DataFrame:
    """Every calendar month of each key, from its first to its last one.

    ``monthly`` has one row per key and month (its first day).  A missing month
    repeats the row before it; ``observed`` is the month that row was for, so
    ``observed = month`` marks the rows that were there.  Columns in ``carry``
    take the last non-NULL value up to the month.  The window sees one row per
    month, so a key with many feed rows is no larger than any other.
    """
    in_order = Window.partitionBy(*keys).orderBy(month)
    so_far = in_order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    last_gap = F.coalesce(F.add_months("__next", -1), F.col(month))
    rows = monthly.withColumns({"__next": F.lead(month).over(in_order), "observed": F.col(month),
                                **{c: F.last(c, ignorenulls=True).over(so_far) for c in carry}})
    return rows.withColumn(month, F.explode(F.sequence(F.col(month), last_gap, F.expr("interval 1 month")))).drop("__next")
