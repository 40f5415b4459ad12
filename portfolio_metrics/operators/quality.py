"""Feed-quality operators: validation reasons, conformance counts and latest-load selection."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from portfolio_metrics.functions.dates import parse_iso_date


def quarantine_reason(period_text: str = "rpt_prd_end_dt", key: str = "uen") -> Column:
    """First failing check of a snapshot row, or NULL for a valid row.

    ``missing_period``: no period text; ``bad_period``: text that is not a strict
    ``yyyy-MM-dd`` date; ``missing_uen``: no customer key.
    """
    text = F.col(period_text)
    return (F.when(text.isNull(), F.lit("missing_period"))
             .when(parse_iso_date(text).isNull(), F.lit("bad_period"))
             .when(F.col(key).isNull(), F.lit("missing_uen")))


def conformance_counts(df: DataFrame, table_name: str, date_text_cols: Sequence[str],
                       amount_cols: Sequence[str]) -> DataFrame:
    """Rows, NULLs and unparseable values per checked column of one table.

    One global aggregate per table (partial counts per task, merged once), then
    unpivoted to one row per column.
    """
    aggs = [F.count(F.lit(1)).alias("n_rows")]
    entries = []
    for i, c in enumerate(date_text_cols):
        aggs.append(F.count_if(F.col(c).isNull()).alias(f"d_null_{i}"))
        aggs.append(F.count_if(F.col(c).isNotNull() & parse_iso_date(c).isNull()).alias(f"d_bad_{i}"))
        entries.append((c, f"d_null_{i}", f"d_bad_{i}"))
    for i, c in enumerate(amount_cols):
        aggs.append(F.count_if(F.col(c).isNull()).alias(f"a_null_{i}"))
        entries.append((c, f"a_null_{i}", None))
    totals = df.agg(*aggs)
    items = F.array(*[
        F.struct(F.lit(col).alias("column_name"), F.col(n_null).alias("n_null"),
                 (F.col(n_bad) if n_bad else F.lit(0).cast("bigint")).alias("n_invalid"))
        for col, n_null, n_bad in entries
    ])
    return totals.select(F.lit(table_name).alias("table_name"), "n_rows", F.explode(items).alias("e")).select(
        "table_name", "e.column_name", "n_rows", "e.n_null", "e.n_invalid")


def latest_load(df: DataFrame, keys: Sequence[str], order: str, values: Sequence[str]) -> DataFrame:
    """Per key, the values of the row with the greatest ``order`` (ties must be exact copies).

    ``max_by`` per value column: a plain reduction, independent of row order
    and batching, that stays a code-generated hash aggregate when the values
    are fixed-width (amounts, dates, ids).  A NULL value on the latest row is
    returned as NULL.
    """
    aggs = [F.max(order).alias(order), *[F.max_by(v, order).alias(v) for v in values]]
    return df.groupBy(*keys).agg(*aggs).select(*keys, order, *values)
