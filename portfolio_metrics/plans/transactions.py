"""Incoming transaction volume: long monthly rows and month-per-column history.

The long feed has one row per customer and month (several for customers with
sub-ledgers).  The wide form has one row per customer and report month with
``sum_credit_trans1`` (the report month) back to ``sum_credit_trans18``.
"""

from __future__ import annotations

import datetime as dt
import functools
import logging
import operator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from portfolio_metrics import settings
from portfolio_metrics.functions.dates import add_months, month_start, next_month_start, utc_date
from portfolio_metrics.functions.money import as_double, at_fixed_rate, percent_change, zero_if_null
from portfolio_metrics.operators.periods import rows_in_window, with_period
from portfolio_metrics.operators.windows import running_total
from portfolio_metrics.plans.snapshot import transaction_window_sums
from portfolio_metrics.sources.sinks import write_dataset
from portfolio_metrics.sources.tables import INCOMING_TXN_MONTHLY, INCOMING_TXN_WIDE, read_table

log = logging.getLogger(__name__)

WIDE_VOLUME_COLUMNS = ["uen", "rpt_prd_end_dt", "inc_trx_curr_usd", "inc_trx_curr_cad", "inc_trx_prev_usd",
                       "inc_trx_prev_cad", "inc_trx_yoy"]


def month_column(i: int) -> str:
    """Name of the monthly column ``i`` months back, counting the report month as 1."""
    return f"sum_credit_trans{i}"


def transaction_volume(txns: DataFrame, as_of: dt.date, days: int = settings.LOOKBACK_DAYS) -> DataFrame:
    """Per customer with a current-month row: volume this month and over the prior ``days`` days."""
    sums = transaction_window_sums(txns, as_of, days).filter(F.col("has_current") == 1)
    return sums.select(
        "uen",
        as_double(zero_if_null("curr_usd")).alias("inc_trx_curr_usd"),
        as_double(zero_if_null("curr_cad")).alias("inc_trx_curr_cad"),
        as_double(zero_if_null("prev_usd")).alias("inc_trx_prev_usd"),
        as_double(zero_if_null("prev_cad")).alias("inc_trx_prev_cad"),
    )


def wide_transaction_volume(wide: DataFrame, rate: float = settings.WIDE_USD_RATE) -> DataFrame:
    """Per wide row: current month, twelve-month total (current month included) and percent change.

    The change compares the twelve-month total with the sum of months 13-18; it
    is NULL when any of those is NULL or absent from the input, or sums to 0.
    Row-wise ``+`` makes a total NULL when any month in it is NULL.
    """
    twelve = functools.reduce(operator.add, [F.col(month_column(i)) for i in range(1, 13)])
    older_cols = [month_column(i) for i in range(13, 19)]
    if all(c in wide.columns for c in older_cols):
        older = functools.reduce(operator.add, [F.col(c) for c in older_cols])
        yoy = percent_change(twelve, older)
    else:
        yoy = F.lit(None).cast("double")
    curr = F.col(month_column(1))
    return wide.select(
        "uen", "rpt_prd_end_dt",
        as_double(at_fixed_rate(curr, rate)).alias("inc_trx_curr_usd"),
        as_double(curr).alias("inc_trx_curr_cad"),
        as_double(at_fixed_rate(twelve, rate)).alias("inc_trx_prev_usd"),
        as_double(twelve).alias("inc_trx_prev_cad"),
        yoy.alias("inc_trx_yoy"),
    )


def txn_long_to_wide(txns: DataFrame, report_date: dt.date, months: int = settings.WIDE_MONTHS,
                     exact: bool = False) -> DataFrame:
    """Month-per-column history from the long feed: one row per customer active in the months.

    Column ``i`` holds the customer's incoming credits in the month ``i - 1``
    months before the report month (0 when it has none).  All months are filled
    in one aggregation over the window; ``exact=True`` keeps decimal values.
    """
    report_month = month_start(report_date)
    first = add_months(report_month, -(months - 1))
    rows = rows_in_window(txns.select("uen", "rpt_prd_end_dt", "sum_credit_trans1"), first,
                          next_month_start(report_date))
    index = (F.lit(report_month.year * 12 + report_month.month)
             - (F.year("d") * 12 + F.month("d")) + 1)
    rows = rows.withColumn("i", index)
    sums = [zero_if_null(F.sum(F.when(F.col("i") == i, F.col("sum_credit_trans1")))).alias(month_column(i))
            for i in range(1, months + 1)]
    wide = rows.groupBy("uen").agg(*sums)
    cast = (lambda c: F.col(c)) if exact else as_double
    return wide.select("uen", F.lit(report_date).alias("rpt_prd_end_dt"),
                       *[cast(month_column(i)).alias(month_column(i)) for i in range(1, months + 1)])


def wide_volume_from_long(txns: DataFrame, report_date: dt.date, rate: float = settings.WIDE_USD_RATE) -> DataFrame:
    """The wide volume report computed straight from the long feed."""
    return wide_transaction_volume(txn_long_to_wide(txns, report_date, exact=True), rate)


def running_transaction_total(txns: DataFrame) -> DataFrame:
    """Every dated transaction row with its customer's running total of external credits."""
    rows = with_period(txns.select("uen", "rpt_prd_end_dt", "load_ts", "sum_credit_trans_ext1")).filter(
        F.col("d").isNotNull()).withColumn("__load_day", utc_date("load_ts"))
    order = [F.col("load_ts"), F.col("sum_credit_trans_ext1").asc_nulls_first()]
    # pieces of (period, load day): the load day follows load_ts, so the overall order is unchanged
    out = running_total(rows, ["uen"], ["d", "__load_day"], order, "sum_credit_trans_ext1")
    return out.select("uen", F.col("d").alias("rpt_prd_end_dt"), "load_ts",
                      as_double("sum_credit_trans_ext1").alias("sum_credit_trans_ext1"),
                      as_double("running_sum").alias("running_sum"))


def _log_preview(df: DataFrame, n: int = settings.PREVIEW_ROWS) -> None:
    for row in df.take(n):
        log.info("%s", row.asDict())


def transaction_volume_job(spark: SparkSession, data_dir: str, as_of: dt.date = settings.REPORT_AS_OF) -> DataFrame:
    """Transaction volume, written over ``transaction_volume``; its first rows are logged for review."""
    result = write_dataset(transaction_volume(read_table(spark, data_dir, INCOMING_TXN_MONTHLY), as_of),
                           "transaction_volume")
    _log_preview(result)
    return result


def wide_transaction_volume_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Wide volume report, written over ``wide_transaction_volume``."""
    return write_dataset(wide_transaction_volume(read_table(spark, data_dir, INCOMING_TXN_WIDE)),
                         "wide_transaction_volume")


def txn_long_to_wide_job(spark: SparkSession, data_dir: str, report_date: dt.date = settings.REPORT_AS_OF) -> DataFrame:
    return txn_long_to_wide(read_table(spark, data_dir, INCOMING_TXN_MONTHLY), report_date)


def wide_volume_from_long_job(spark: SparkSession, data_dir: str,
                              report_date: dt.date = settings.REPORT_AS_OF) -> DataFrame:
    return wide_volume_from_long(read_table(spark, data_dir, INCOMING_TXN_MONTHLY), report_date)


def running_transaction_total_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return running_transaction_total(read_table(spark, data_dir, INCOMING_TXN_MONTHLY))
