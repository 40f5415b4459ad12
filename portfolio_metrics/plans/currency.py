"""Currency-aware balance and volume reports for the as-of month.

``currency_balances`` converts each current-month row by its own currency
code: USD rows keep their amount in USD and are divided by the rate into CAD;
CAD rows are multiplied by the rate into USD; other codes convert to nothing.
Revolving products are left out.  ``volume_by_currency`` sums incoming volume
per account currency for the as-of month and the same month a year earlier.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from portfolio_metrics import settings
from portfolio_metrics.functions.dates import add_months, month_start, next_month_start
from portfolio_metrics.functions.money import as_double, convert_by_currency, percent_change, sum_when
from portfolio_metrics.operators.periods import rows_in_months, rows_in_window
from portfolio_metrics.operators.relational import currency_sums, preview_rows
from portfolio_metrics.sources.tables import ACCOUNT_SNAPSHOTS, read_table

CURRENCY_BALANCE_COLUMNS = ["uen", "curr_dep_bal_usd", "curr_dep_bal_cad", "curr_crd_bal_usd", "curr_crd_bal_cad"]


def non_revolving_category(level1: str, level2: str, category: str, revolving: str) -> Column:
    """Level 1 contains the category word (case kept) and lower-cased level 2 lacks the revolving word.

    A NULL level 2 never qualifies.
    """
    return F.col(level1).contains(category) & ~F.lower(F.col(level2)).contains(revolving)


def currency_balances(accounts: DataFrame, as_of: dt.date, deposit: str = settings.DEPOSIT_LABEL,
                      loan: str = settings.LOAN_LABEL, revolving: str = settings.REVOLVING_WORD) -> DataFrame:
    """Per customer with a current-month row: non-revolving deposit and loan balances in USD and CAD."""
    rows = rows_in_window(
        accounts.select("uen", "rpt_prd_end_dt", "lvl1_prod_dsc", "lvl2_prod_dsc", "ccy", "balance", "exg_rate_val"),
        month_start(as_of), next_month_start(as_of))
    dep = non_revolving_category("lvl1_prod_dsc", "lvl2_prod_dsc", deposit, revolving)
    lon = non_revolving_category("lvl1_prod_dsc", "lvl2_prod_dsc", loan, revolving)
    conversions = {"usd": convert_by_currency("balance", "ccy", "exg_rate_val", "USD"),
                   "cad": convert_by_currency("balance", "ccy", "exg_rate_val", "CAD")}
    sums = currency_sums(rows, "uen", {"dep": dep, "crd": lon}, conversions)
    return sums.select("uen", *[as_double(f"{cls}_{cur}").alias(f"curr_{cls}_bal_{cur}")
                                for cls in ("dep", "crd") for cur in ("usd", "cad")])


def report_preview(accounts: DataFrame, as_of: dt.date, n: int = settings.PREVIEW_ROWS) -> DataFrame:
    """The first rows of the currency-balance report in customer order, NULL customer first."""
    return preview_rows(currency_balances(accounts, as_of), [F.col("uen").asc_nulls_first()], n)


def volume_by_currency(accounts: DataFrame, as_of: dt.date) -> DataFrame:
    """Per customer: incoming volume by account currency, as-of month against a year earlier."""
    curr_month = month_start(as_of)
    prev_month = add_months(curr_month, -12)
    rows = rows_in_months(accounts.select("uen", "rpt_prd_end_dt", "ccy", "txn_vol"), [prev_month, curr_month])
    curr = F.col("d") >= F.lit(curr_month)
    prev = ~curr
    usd = F.col("ccy") == "USD"
    cad = F.col("ccy") == "CAD"
    agg = rows.groupBy("uen").agg(
        sum_when(curr & usd, "txn_vol").alias("cu"), sum_when(curr & cad, "txn_vol").alias("cc"),
        sum_when(prev & usd, "txn_vol").alias("pu"), sum_when(prev & cad, "txn_vol").alias("pc"),
    )
    return agg.select(
        "uen",
        as_double("cu").alias("inc_txn_vol_curr_usd"), as_double("cc").alias("inc_txn_vol_curr_cad"),
        as_double("pu").alias("inc_txn_vol_prev_usd"), as_double("pc").alias("inc_txn_vol_prev_cad"),
        percent_change("cu", "pu").alias("inc_txn_vol_yoy_change_usd"),
        percent_change("cc", "pc").alias("inc_txn_vol_yoy_change_cad"),
    )


def currency_balances_job(spark: SparkSession, data_dir: str, as_of: dt.date = settings.REPORT_AS_OF) -> DataFrame:
    return currency_balances(read_table(spark, data_dir, ACCOUNT_SNAPSHOTS), as_of)


def report_preview_job(spark: SparkSession, data_dir: str, as_of: dt.date = settings.REPORT_AS_OF) -> DataFrame:
    return report_preview(read_table(spark, data_dir, ACCOUNT_SNAPSHOTS), as_of)


def volume_by_currency_job(spark: SparkSession, data_dir: str, as_of: dt.date = settings.REPORT_AS_OF) -> DataFrame:
    return volume_by_currency(read_table(spark, data_dir, ACCOUNT_SNAPSHOTS), as_of)
