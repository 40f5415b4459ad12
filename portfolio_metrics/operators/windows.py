"""Window operators that stay balanced when one key holds a large share of rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _safe_key_columns(keys: Sequence[str]) -> tuple[list[Column], list[str]]:
    """Non-NULL stand-ins for possibly-NULL keys: (text or '', is-NULL flag) per key.

    The pair is exact (NULL and '' stay apart) and lets the window and the join
    below share one hash partitioning.
    """
    cols, names = [], []
    for i, k in enumerate(keys):
        cols.append(F.coalesce(F.col(k).cast("string"), F.lit("")).alias(f"__k{i}"))
        cols.append(F.col(k).isNull().alias(f"__n{i}"))
        names += [f"__k{i}", f"__n{i}"]
    return cols, names


def running_total(df: DataFrame, keys: Sequence[str], period: str | Sequence[str], order: Sequence[Column],
                  value: str, out: str = "running_sum") -> DataFrame:
    """Cumulative sum of ``value`` per key, ordered by ``period`` then ``order``, on every row.

    Each row adds itself to all before it; NULL values add nothing and the sum
    is NULL until the first non-NULL value.  Instead of one window per key
    (which would put a dominant key's whole history in one task), the work is
    split into pieces by (key, *period*): a windowed sum within each piece,
    plus the total of the key's earlier pieces taken from a small per-piece
    aggregate.  ``period`` may list several columns (for example the period and
    the load day) to cut a large key into finer pieces; together with
    ``order`` they must give the intended order.
    """
    splits = [period] if isinstance(period, str) else list(period)
    key_cols, key_names = _safe_key_columns(keys)
    rows = df.select("*", *key_cols)
    part = [*key_names, *splits]

    piece_totals = rows.groupBy(*part).agg(F.sum(value).alias("__piece_total"))
    before = Window.partitionBy(*key_names).orderBy(*splits).rowsBetween(Window.unboundedPreceding, -1)
    offsets = piece_totals.select(*part, F.sum("__piece_total").over(before).alias("__offset"))

    within = Window.partitionBy(*part).orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    local = rows.withColumn("__local", F.sum(value).over(within))
    joined = local.join(offsets, part, "left")
    total = F.when(F.col("__offset").isNull() & F.col("__local").isNull(), F.lit(None)).otherwise(
        F.coalesce(F.col("__offset"), F.lit(0)) + F.coalesce(F.col("__local"), F.lit(0)))
    return joined.withColumn(out, total).drop(*key_names, "__offset", "__local")


def running_sum(df: DataFrame, key: str | Sequence[str], period: str | Sequence[str], order: Sequence[Column],
                value: str, out: str = "running_sum") -> DataFrame:
    """Cumulative sum per key in period order (see ``running_total``)."""
    keys = [key] if isinstance(key, str) else list(key)
    return running_total(df, keys, period, order, value, out)
