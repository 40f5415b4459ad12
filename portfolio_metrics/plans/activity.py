"""Dated activity measures: trailing totals per key, and customers' monthly cash flow.

For a trailing total, a row *qualifies* when its activity type equals the chosen type exactly and
its strict date is on or after the cut-off (there is no upper bound).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from portfolio_metrics import settings
from portfolio_metrics.functions.dates import lookback_start, parse_iso_date
from portfolio_metrics.functions.money import as_double, sum_when
from portfolio_metrics.operators.joins import join_per_key
from portfolio_metrics.operators.periods import with_period
from portfolio_metrics.operators.quality import latest_load
from portfolio_metrics.sources.sinks import write_dataset
from portfolio_metrics.sources.tables import ACCOUNT_SNAPSHOTS, ACTIVITY_METRICS, read_table


def standard_cutoff(as_of: dt.date, days: int = settings.LOOKBACK_DAYS) -> dt.date:
    """Cut-off of the monthly run: ``days`` days before the as-of date."""
    return lookback_start(as_of, days)


def _typed(activity: DataFrame) -> DataFrame:
    return activity.select("row_id", "primary_key", parse_iso_date("date").alias("date"), "col1", "numerical_value")


def _qualifies(cutoff: dt.date, activity_type: str) -> Column:
    return (F.col("col1") == activity_type) & (F.col("date") >= F.lit(cutoff))


def trailing_total_by_key(activity: DataFrame, cutoff: dt.date,
                          activity_type: str = settings.TRAILING_ACTIVITY) -> DataFrame:
    """Per key with a qualifying row: total of qualifying values and their count."""
    rows = _typed(activity).filter(_qualifies(cutoff, activity_type))
    return rows.groupBy("primary_key").agg(
        F.sum("numerical_value").alias("total_sum_last_12_months"),
        F.count(F.lit(1)).alias("n_rows"),
    )


def trailing_total(activity: DataFrame, cutoff: dt.date, activity_type: str = settings.TRAILING_ACTIVITY) -> DataFrame:
    """Every activity row with its key's trailing total attached (NULL for a NULL key or no qualifying row).

    Totals come from an aggregate (one row per key) joined back on the key, so
    a dominant key is never gathered into one window partition.  A totals table
    within the broadcast limit is broadcast, so activity rows are not shuffled
    at all; a larger one joins on (key, salt), which spreads a dominant key over
    many tasks.  A NULL key never qualifies, so its rows get no total.
    """
    rows = _typed(activity)
    totals = (rows.filter(_qualifies(cutoff, activity_type) & F.col("primary_key").isNotNull())
                  .groupBy("primary_key").agg(F.sum("numerical_value").alias("total_sum_last_12_months")))
    return join_per_key(rows, totals, ["primary_key"], "trailing_totals").select(
        "row_id", "primary_key", "date", "col1", "numerical_value", "total_sum_last_12_months")


# Activity types that bring money in, take it out, or are fees, in capitals.
MONEY_IN = ("WIRE_IN", "EFT_IN", "CHEQUE_DEP", "CASH_DEP")
MONEY_OUT = ("WIRE_OUT", "EFT_OUT")
FEES = ("FEE",)


def customer_cash_flow(activity: DataFrame, accounts: DataFrame, deposit: str = settings.DEPOSIT_LABEL) -> DataFrame:
    """Per customer and month with activity: money in and out beside the deposits at the month's end.

    Activity knows customers by their master id.  The borrower key is that of the
    customer's latest snapshot row with one; of several the smallest counts.
    Deposits count the latest load of each account and date.
    """
    rows = activity.select("primary_key", parse_iso_date("date").alias("date"), F.upper(F.trim("col1")).alias("kind"), "numerical_value")
    rows = rows.filter(F.col("primary_key").isNotNull() & F.col("date").isNotNull())

    def total(*kinds: str) -> Column:
        return F.coalesce(sum_when(F.col("kind").isin(*kinds), "numerical_value"), F.lit(0.0))

    flows = rows.groupBy(F.col("primary_key").alias("apms_cstmr_id"), F.last_day("date").alias("rpt_prd_end_dt")).agg(
        total(*MONEY_IN).alias("money_in"), total(*MONEY_OUT).alias("money_out"), total(*FEES).alias("fees"))

    known = accounts.filter(F.col("apms_cstmr_id").isNotNull() & F.col("uen").isNotNull())
    newest = F.min(F.struct((-F.unix_micros("load_ts")).alias("age"), F.trim("uen").alias("uen")))
    borrowers = known.groupBy("apms_cstmr_id").agg(newest["uen"].alias("uen"))
    current = latest_load(with_period(accounts.select("acct_id", "apms_cstmr_id", "rpt_prd_end_dt", "load_ts", "lvl1_prod_dsc", "balance")).filter(
        F.col("d") == F.last_day("d")), ["acct_id", "d"], "load_ts", ["apms_cstmr_id", "lvl1_prod_dsc", "balance"])
    deposits = current.filter(F.col("apms_cstmr_id").isNotNull() & (F.col("lvl1_prod_dsc") == deposit)).groupBy(
        "apms_cstmr_id", F.col("d").alias("rpt_prd_end_dt")).agg(as_double(F.sum("balance")).alias("dep_bal_cad"))
    joined = flows.join(deposits, ["apms_cstmr_id", "rpt_prd_end_dt"], "left").join(borrowers, "apms_cstmr_id", "left")
    return joined.select("apms_cstmr_id", "rpt_prd_end_dt", "uen", "money_in", "money_out", "fees",
                         (F.col("money_in") - F.col("money_out") - F.col("fees")).alias("net_flow"), "dep_bal_cad")


def customer_cash_flow_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return customer_cash_flow(read_table(spark, data_dir, ACTIVITY_METRICS), read_table(spark, data_dir, ACCOUNT_SNAPSHOTS))


def trailing_total_job(spark: SparkSession, data_dir: str, as_of: dt.date = settings.REPORT_AS_OF) -> DataFrame:
    """Activity rows with trailing totals, written over the ``trailing_total`` table."""
    activity = read_table(spark, data_dir, ACTIVITY_METRICS)
    return write_dataset(trailing_total(activity, standard_cutoff(as_of)), "trailing_total")


def trailing_total_by_key_job(spark: SparkSession, data_dir: str, as_of: dt.date = settings.REPORT_AS_OF) -> DataFrame:
    return trailing_total_by_key(read_table(spark, data_dir, ACTIVITY_METRICS), standard_cutoff(as_of))
