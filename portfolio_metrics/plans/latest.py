"""Reports anchored at each customer's or account's own latest period.

``L`` is the greatest strict period date of a key.  The latest-period report
compares the balances at ``L`` with the trailing year ``L - 365 < d <= L``.

Plan shape.  A customer can hold a large share of all rows, so nothing here
partitions raw rows by customer alone.  The report first aggregates per
(customer, date, product), which partial aggregation reduces before the
shuffle, and only then partitions those rows by customer; a customer has one
such row per period and product, so that step is small and even.  Row-level
outputs find ``L`` by aggregation and join it back on (customer, date), which
spreads a large customer over its many dates.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from portfolio_metrics import settings
from portfolio_metrics.functions.money import as_double, relative_change, sum_when
from portfolio_metrics.operators.periods import rows_at_latest, rows_in_trailing_window, with_period
from portfolio_metrics.sources.sinks import write_dataset
from portfolio_metrics.sources.tables import ACCOUNT_SNAPSHOTS, read_table

LATEST_PERIOD_COLUMNS = [
    "uen", "dep_bal_usd", "dep_bal_cad", "crd_bal_usd", "crd_bal_cad",
    "rolling_dep_bal_usd", "rolling_dep_bal_cad", "rolling_crd_bal_usd", "rolling_crd_bal_cad",
    "rolling_prd_list", "last_rpt_prd_end_dt", "dep_bal_yoy", "crd_bal_yoy", "data_availability_indicator",
]


def latest_period_report(accounts: DataFrame, days: int = settings.LOOKBACK_DAYS,
                         deposit: str = settings.DEPOSIT_LABEL, loan: str = settings.LOAN_LABEL) -> DataFrame:
    """Per customer: balances at its latest period against the trailing year ending there."""
    rows = with_period(accounts.select("uen", "rpt_prd_end_dt", "lvl1_prod_dsc", "balance", "exg_rate_val",
                                       "prod_nm")).filter(F.col("d").isNotNull())
    dep = F.col("lvl1_prod_dsc") == deposit
    lon = F.col("lvl1_prod_dsc") == loan
    usd = F.col("balance") * F.col("exg_rate_val")
    # Fold rows per (customer, date, product) with a plain hash aggregate; a
    # customer then has one row per period and product, which is all the
    # window and the final aggregate below ever hold for it.
    slices = rows.groupBy("uen", "d", "prod_nm").agg(
        sum_when(dep, usd).alias("du"), sum_when(dep, "balance").alias("dc"),
        sum_when(lon, usd).alias("lu"), sum_when(lon, "balance").alias("lc"),
    )
    ranged = slices.withColumn("L", F.max("d").over(Window.partitionBy("uen")))
    at_l = F.col("d") == F.col("L")
    trailing = F.col("d") > F.date_sub(F.col("L"), days)
    agg = ranged.groupBy("uen").agg(
        F.max("L").alias("L"),
        sum_when(at_l, "du").alias("du"), sum_when(at_l, "dc").alias("dc"),
        sum_when(at_l, "lu").alias("lu"), sum_when(at_l, "lc").alias("lc"),
        sum_when(trailing, "du").alias("rdu"), sum_when(trailing, "dc").alias("rdc"),
        sum_when(trailing, "lu").alias("rlu"), sum_when(trailing, "lc").alias("rlc"),
        F.array_sort(F.collect_set(F.when(trailing, F.col("prod_nm")))).alias("rolling_prd_list"),
    )
    out = agg.select(
        "uen",
        as_double("du").alias("dep_bal_usd"), as_double("dc").alias("dep_bal_cad"),
        as_double("lu").alias("crd_bal_usd"), as_double("lc").alias("crd_bal_cad"),
        as_double("rdu").alias("rolling_dep_bal_usd"), as_double("rdc").alias("rolling_dep_bal_cad"),
        as_double("rlu").alias("rolling_crd_bal_usd"), as_double("rlc").alias("rolling_crd_bal_cad"),
        "rolling_prd_list",
        F.col("L").alias("last_rpt_prd_end_dt"),
        F.when((F.col("du") > 0) | (F.col("lu") > 0), 1).otherwise(0).cast("int").alias("data_availability_indicator"),
    )
    return out.select(
        *LATEST_PERIOD_COLUMNS[:11],
        relative_change("dep_bal_usd", "rolling_dep_bal_usd").alias("dep_bal_yoy"),
        relative_change("crd_bal_usd", "rolling_crd_bal_usd").alias("crd_bal_yoy"),
        "data_availability_indicator",
    )


def latest_customer_rows(accounts: DataFrame) -> DataFrame:
    """Every row of each customer at the customer's latest valid period, ties and copies kept."""
    rows = with_period(accounts.select("acct_id", "uen", "rpt_prd_end_dt", "load_ts", "lvl1_prod_dsc", "balance"))
    latest = rows_at_latest(rows.filter(F.col("d").isNotNull()), ["uen"])
    return latest.select("acct_id", "uen", F.col("d").alias("rpt_prd_end_dt"), "load_ts", "lvl1_prod_dsc",
                         as_double("balance").alias("balance"))


def latest_account_rows(accounts: DataFrame) -> DataFrame:
    """Every row of each account at the account's latest valid period, ties kept: the current state.

    An account has at most a few rows per period, so a window per account is
    bounded; ``rank() = 1`` lets Spark drop non-latest rows before the shuffle.
    """
    rows = with_period(accounts.select("acct_id", "uen", "rpt_prd_end_dt", "load_ts", "prod_cd", "ccy", "balance"))
    w = Window.partitionBy("acct_id").orderBy(F.col("d").desc())
    ranked = rows.filter(F.col("d").isNotNull()).withColumn("r", F.rank().over(w)).filter(F.col("r") == 1)
    return ranked.select("acct_id", "uen", F.col("d").alias("rpt_prd_end_dt"), "load_ts", "prod_cd", "ccy",
                         as_double("balance").alias("balance"))


def trailing_year_rows(accounts: DataFrame, days: int = settings.LOOKBACK_DAYS) -> DataFrame:
    """Each customer's rows from the ``days`` days ending at its latest period."""
    rows = with_period(accounts.select("acct_id", "uen", "rpt_prd_end_dt", "load_ts", "balance"))
    kept = rows_in_trailing_window(rows.filter(F.col("d").isNotNull()), ["uen"], days=days,
                                   latest_out="last_rpt_prd_end_dt")
    return kept.select("acct_id", "uen", F.col("d").alias("rpt_prd_end_dt"), "load_ts",
                       as_double("balance").alias("balance"), "last_rpt_prd_end_dt")


def latest_period_report_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest-period report, written over the ``latest_period_report`` table."""
    accounts = read_table(spark, data_dir, ACCOUNT_SNAPSHOTS)
    return write_dataset(latest_period_report(accounts), "latest_period_report")


def latest_customer_rows_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return latest_customer_rows(read_table(spark, data_dir, ACCOUNT_SNAPSHOTS))


def latest_account_rows_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return latest_account_rows(read_table(spark, data_dir, ACCOUNT_SNAPSHOTS))


def trailing_year_rows_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return trailing_year_rows(read_table(spark, data_dir, ACCOUNT_SNAPSHOTS))
