"""Period selection: strict parsing, date windows and latest-period rows."""

from __future__ import annotations

import datetime as dt
import functools
import operator
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from portfolio_metrics.functions.dates import (
    in_range,
    month_start,
    next_month_start,
    parse_iso_date,
    text_date_range,
)
from portfolio_metrics.operators.joins import materialize, null_safe_join

PERIOD_TEXT = "rpt_prd_end_dt"


def with_period(df: DataFrame, text_col: str = PERIOD_TEXT, out: str = "d") -> DataFrame:
    """Adds the strictly parsed period date as ``out``."""
    return df.withColumn(out, parse_iso_date(text_col))


def rows_in_window(df: DataFrame, lo: dt.date, hi_exclusive: dt.date, text_col: str = PERIOD_TEXT,
                   out: str = "d") -> DataFrame:
    """Rows whose strict period date lies in ``[lo, hi)``, with that date as ``out``.

    The text range test runs first so the scan can skip row groups; the parsed
    date then decides exactly.
    """
    return (df.filter(text_date_range(text_col, lo, hi_exclusive))
              .withColumn(out, parse_iso_date(text_col))
              .filter(in_range(F.col(out), lo, hi_exclusive)))


def rows_on_dates(df: DataFrame, dates: Sequence[dt.date], text_col: str = PERIOD_TEXT,
                  out: str = "d") -> DataFrame:
    """Rows whose strict period date is one of ``dates``; the text test is pushed to the scan."""
    texts = [d.isoformat() for d in dates]
    return (df.filter(F.col(text_col).isin(texts))
              .withColumn(out, parse_iso_date(text_col))
              .filter(F.col(out).isin(list(dates))))


def latest_period(df: DataFrame, keys: Sequence[str], date_col: str = "d", out: str = "latest") -> DataFrame:
    """Greatest non-NULL date per key (NULL keys form a group).

    A plain aggregate: map-side partial maxima keep a dominant key from
    loading one task.
    """
    return df.filter(F.col(date_col).isNotNull()).groupBy(*keys).agg(F.max(date_col).alias(out))


def rows_at_latest(df: DataFrame, keys: Sequence[str], date_col: str = "d") -> DataFrame:
    """All rows of each key at its latest date, ties kept; rows without a date never count.

    The latest date per key comes from an aggregate.  When that table is small
    it is broadcast and rows are matched where they lie; otherwise it is joined
    back on the key *and* the date, so a key with many periods spreads over
    many join partitions instead of one.
    """
    latest = materialize(latest_period(df, keys, date_col, "__latest"), "latest_dates")
    return null_safe_join(df, latest, keys, how="inner",
                          extra=F.col(date_col) == F.col("__latest")).drop("__latest")


def rows_in_trailing_window(df: DataFrame, keys: Sequence[str], date_col: str = "d", days: int = 365,
                            latest_out: str = "latest") -> DataFrame:
    """Rows of each key with ``L - days < d <= L``, where L is the key's latest date.

    The (key, date) pairs inside each key's window are found on the small
    distinct-pairs table first; rows then meet them in an equi-join on key *and*
    date, so a key with many rows is spread over its dates instead of landing in
    one join partition.
    """
    pairs = df.filter(F.col(date_col).isNotNull()).select(*keys, date_col).distinct()
    latest = latest_period(pairs, keys, date_col, latest_out)
    d, last = F.col(date_col), F.col(latest_out)
    in_window = null_safe_join(pairs, latest, keys, how="inner",
                               extra=(d > F.date_sub(last, days)) & (d <= last))
    renamed = materialize(in_window.withColumnRenamed(date_col, "__pair_date"), "trailing_pairs")
    joined = null_safe_join(df, renamed, keys, how="inner", extra=F.col(date_col) == F.col("__pair_date"))
    return joined.drop("__pair_date")


def rows_in_months(df: DataFrame, months: Sequence[dt.date], text_col: str = PERIOD_TEXT,
                   out: str = "d") -> DataFrame:
    """Rows whose strict period date falls in any of the calendar months of ``months``.

    Each month becomes one text range, so the scan reads only those months.
    """
    ranges = [(month_start(m), next_month_start(m)) for m in months]
    text_cond = functools.reduce(operator.or_, [text_date_range(text_col, lo, hi) for lo, hi in ranges])
    d = F.col(out)
    date_cond = functools.reduce(operator.or_, [in_range(d, lo, hi) for lo, hi in ranges])
    return df.filter(text_cond).withColumn(out, parse_iso_date(text_col)).filter(date_cond)
