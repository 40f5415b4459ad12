"""Like-for-like comparisons: the as-of month against the same month a year earlier.

Unlike the customer snapshot, which sets one month against twelve, these
reports compare one month with one month, so a flat balance shows no change.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from portfolio_metrics import settings
from portfolio_metrics.functions.dates import add_months, month_start
from portfolio_metrics.functions.lists import size_change, sorted_set
from portfolio_metrics.functions.money import as_double, relative_change, sum_when
from portfolio_metrics.operators.periods import rows_in_months, rows_on_dates
from portfolio_metrics.sources.tables import (
    ACCOUNT_SNAPSHOTS,
    INCOMING_TXN_MONTHLY,
    TERM_LOAN_FEATURES,
    read_table,
)


def _two_months(df: DataFrame, as_of: dt.date, *cols: str) -> tuple[DataFrame, Column]:
    curr_month = month_start(as_of)
    rows = rows_in_months(df.select("rpt_prd_end_dt", *cols), [add_months(curr_month, -12), curr_month])
    return rows, F.col("d") >= F.lit(curr_month)


def same_period_yoy(accounts: DataFrame, as_of: dt.date, deposit: str = settings.DEPOSIT_LABEL,
                    loan: str = settings.LOAN_LABEL) -> DataFrame:
    """Per customer: deposit and loan balances and products, as-of month against a year earlier."""
    rows, curr = _two_months(accounts, as_of, "uen", "lvl1_prod_dsc", "balance", "exg_rate_val", "prod_nm")
    prev = ~curr
    dep = F.col("lvl1_prod_dsc") == deposit
    lon = F.col("lvl1_prod_dsc") == loan
    usd = F.col("balance") * F.col("exg_rate_val")
    agg = rows.groupBy("uen").agg(
        sum_when(curr & dep, usd).alias("cdu"), sum_when(curr & dep, "balance").alias("cdc"),
        sum_when(prev & dep, usd).alias("pdu"), sum_when(prev & dep, "balance").alias("pdc"),
        sum_when(curr & lon, usd).alias("clu"), sum_when(curr & lon, "balance").alias("clc"),
        sum_when(prev & lon, usd).alias("plu"), sum_when(prev & lon, "balance").alias("plc"),
        sorted_set(F.when(curr, F.col("prod_nm"))).alias("prd_curr"),
        sorted_set(F.when(prev, F.col("prod_nm"))).alias("prd_prev"),
    )
    return agg.select(
        "uen",
        as_double("cdu").alias("dep_bal_curr_usd"), as_double("cdc").alias("dep_bal_curr_cad"),
        as_double("pdu").alias("dep_bal_prev_usd"), as_double("pdc").alias("dep_bal_prev_cad"),
        relative_change("cdu", "pdu").alias("dep_bal_yoy"),
        as_double("clu").alias("crd_bal_curr_usd"), as_double("clc").alias("crd_bal_curr_cad"),
        as_double("plu").alias("crd_bal_prev_usd"), as_double("plc").alias("crd_bal_prev_cad"),
        relative_change("clu", "plu").alias("crd_bal_yoy"),
        "prd_curr", "prd_prev",
        size_change("prd_curr", "prd_prev").alias("prd_penetration"),
    )


def product_changes_yoy(accounts: DataFrame, as_of: dt.date) -> DataFrame:
    """Per customer: products added and dropped between the same month a year earlier and now."""
    rows, curr = _two_months(accounts, as_of, "uen", "prod_nm")
    sets = rows.groupBy("uen").agg(
        sorted_set(F.when(curr, F.col("prod_nm"))).alias("c"),
        sorted_set(F.when(~curr, F.col("prod_nm"))).alias("p"),
    )
    return sets.select(
        "uen",
        F.array_sort(F.array_except("c", "p")).alias("added"),
        F.array_sort(F.array_except("p", "c")).alias("dropped"),
        F.size(F.array_intersect("c", "p")).cast("int").alias("n_kept"),
    )


def transaction_volume_same_month_yoy(txns: DataFrame, as_of: dt.date) -> DataFrame:
    """Per customer: incoming credits in the as-of month against the same month a year earlier."""
    rows, curr = _two_months(txns, as_of, "uen", "sum_credit_trans1", "exg_rate_val")
    usd = F.col("sum_credit_trans1") * F.col("exg_rate_val")
    agg = rows.groupBy("uen").agg(
        sum_when(curr, usd).alias("cu"), sum_when(curr, "sum_credit_trans1").alias("cc"),
        sum_when(~curr, usd).alias("pu"), sum_when(~curr, "sum_credit_trans1").alias("pc"),
    )
    return agg.select(
        "uen",
        as_double("cu").alias("inc_trx_curr_usd"), as_double("cc").alias("inc_trx_curr_cad"),
        as_double("pu").alias("inc_trx_prev_usd"), as_double("pc").alias("inc_trx_prev_cad"),
        relative_change("cu", "pu").alias("inc_trx_yoy"),
    )


def term_loan_yoy(loans: DataFrame, current: dt.date, prior: dt.date) -> DataFrame:
    """Per term loan with a row at the current date: its balance then and a year earlier.

    Rows of one loan and date are exact copies, so each date's rows reduce to
    one per loan with a whole-row ``distinct`` (a hash aggregate), and the two
    dates meet in a join on the loan.
    """
    rows = rows_on_dates(loans.select("acct_id", "uen", "rpt_prd_end_dt", "balance_new_1"), [current, prior])
    cur = rows.filter(F.col("d") == F.lit(current)).select("acct_id", "uen", F.col("balance_new_1").alias("cur"))
    prev = rows.filter(F.col("d") == F.lit(prior)).select("acct_id", F.col("balance_new_1").alias("prev"))
    joined = cur.distinct().join(prev.distinct(), "acct_id", "left")
    return joined.select(
        "acct_id", "uen",
        as_double("cur").alias("balance_curr"), as_double("prev").alias("balance_prev"),
        relative_change("cur", "prev").alias("balance_change"),
    )


def same_period_yoy_job(spark: SparkSession, data_dir: str, as_of: dt.date = settings.REPORT_AS_OF) -> DataFrame:
    return same_period_yoy(read_table(spark, data_dir, ACCOUNT_SNAPSHOTS), as_of)


def product_changes_yoy_job(spark: SparkSession, data_dir: str,
                            as_of: dt.date = settings.REPORT_AS_OF) -> DataFrame:
    return product_changes_yoy(read_table(spark, data_dir, ACCOUNT_SNAPSHOTS), as_of)


def transaction_volume_same_month_yoy_job(spark: SparkSession, data_dir: str,
                                          as_of: dt.date = settings.REPORT_AS_OF) -> DataFrame:
    return transaction_volume_same_month_yoy(read_table(spark, data_dir, INCOMING_TXN_MONTHLY), as_of)


def term_loan_yoy_job(spark: SparkSession, data_dir: str, current: dt.date = settings.TERM_LOAN_DATES[0],
                      prior: dt.date = settings.TERM_LOAN_DATES[1]) -> DataFrame:
    return term_loan_yoy(read_table(spark, data_dir, TERM_LOAN_FEATURES), current, prior)
