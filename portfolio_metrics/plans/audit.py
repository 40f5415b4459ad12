"""Spot checks for reconciling reports by hand.

Each check takes a list of customers (``None`` means every non-NULL customer)
and its audit dates, so one run can audit any number of customers.
"""

from __future__ import annotations

import datetime as dt
import functools
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from portfolio_metrics import settings
from portfolio_metrics.functions.dates import utc_date
from portfolio_metrics.functions.money import as_double
from portfolio_metrics.operators.periods import rows_in_window, rows_on_dates
from portfolio_metrics.operators.windows import running_total
from portfolio_metrics.sources.tables import ACCOUNT_SNAPSHOTS, INCOMING_TXN_MONTHLY, TERM_LOAN_FEATURES, read_table

# Account types of deposit accounts: demand and term deposits.
DEPOSIT_ACCOUNT_TYPES = ("D", "T")


def _customers(df: DataFrame, customers: Sequence[str] | None) -> DataFrame:
    uen = F.col("uen")
    return df.filter(uen.isNotNull() if customers is None else uen.isin(list(customers)))


def audit_deposits(accounts: DataFrame, dates: Sequence[dt.date], customers: Sequence[str] | None = None,
                   types: Sequence[str] = DEPOSIT_ACCOUNT_TYPES) -> DataFrame:
    """Summed deposit-account balances per customer at each audit date."""
    rows = _customers(rows_on_dates(accounts.select("uen", "rpt_prd_end_dt", "ac_tp_cd", "balance"), dates),
                      customers).filter(F.col("ac_tp_cd").isin(list(types)))
    return rows.groupBy("uen", "d").agg(as_double(F.sum("balance")).alias("agg_balance")).select(
        "uen", "agg_balance", F.col("d").alias("rpt_prd_end_dt"))


def audit_credit(loans: DataFrame, dates: Sequence[dt.date], customers: Sequence[str] | None = None) -> DataFrame:
    """Distinct term-loan balances per customer at each audit date (equal balances collapse)."""
    rows = _customers(rows_on_dates(loans.select("uen", "rpt_prd_end_dt", "balance_new_1"), dates), customers)
    return rows.select("uen", as_double("balance_new_1").alias("balance_new_1"),
                       F.col("d").alias("rpt_prd_end_dt")).distinct()


def audit_products(accounts: DataFrame, dates: Sequence[dt.date], customers: Sequence[str] | None = None) -> DataFrame:
    """Distinct level-3 products per customer at each audit date."""
    rows = _customers(rows_on_dates(accounts.select("uen", "rpt_prd_end_dt", "lvl3_prod_dsc"), dates), customers)
    return rows.select("uen", "lvl3_prod_dsc", F.col("d").alias("rpt_prd_end_dt")).distinct()


def audit_transactions(txns: DataFrame, lo: dt.date, hi: dt.date, customers: Sequence[str] | None = None) -> DataFrame:
    """External incoming credits per customer between two dates (both included), with a running total.

    The running total starts at ``lo``; rows are returned in date order.
    """
    rows = _customers(rows_in_window(txns.select("uen", "rpt_prd_end_dt", "load_ts", "sum_credit_trans_ext1"),
                                     lo, hi + dt.timedelta(days=1)), customers)
    order = [F.col("load_ts"), F.col("sum_credit_trans_ext1").asc_nulls_first()]
    # pieces of (period, load day): the load day follows load_ts, so the overall order is unchanged
    rows = rows.withColumn("__load_day", utc_date("load_ts"))
    out = running_total(rows, ["uen"], ["d", "__load_day"], order, "sum_credit_trans_ext1")
    return out.select(
        "uen", as_double("sum_credit_trans_ext1").alias("sum_credit_trans_ext1"),
        F.col("d").alias("rpt_prd_end_dt"), as_double("running_sum").alias("running_sum"),
    ).orderBy("rpt_prd_end_dt", "uen", "running_sum")


def customer_spot_check(accounts: DataFrame, loans: DataFrame, txns: DataFrame, customers: Sequence[str],
                        dates: Sequence[dt.date]) -> DataFrame:
    """All four checks of chosen customers in one list, told apart by ``check_name``.

    Deposits, loan balances and products are those at the given dates, incoming
    credits those from the first to the last of them.  Columns that a check does
    not have are NULL.
    """
    parts = [
        ("deposits", audit_deposits(accounts, dates, customers).withColumnRenamed("agg_balance", "amount")),
        ("credit", audit_credit(loans, dates, customers).withColumnRenamed("balance_new_1", "amount")),
        ("products", audit_products(accounts, dates, customers).withColumnRenamed("lvl3_prod_dsc", "product")),
        ("transactions", audit_transactions(txns, min(dates), max(dates), customers)
         .withColumnRenamed("sum_credit_trans_ext1", "amount")),
    ]
    kinds = {"uen": "string", "check_name": "string", "rpt_prd_end_dt": "date", "product": "string", "amount": "double",
             "running_sum": "double"}
    same = [rows.withColumn("check_name", F.lit(name)) for name, rows in parts]
    same = [rows.select(*[(F.col(c) if c in rows.columns else F.lit(None)).cast(kind).alias(c) for c, kind in kinds.items()])
            for rows in same]
    return functools.reduce(DataFrame.unionByName, same)


def audit_deposits_job(spark: SparkSession, data_dir: str, dates: Sequence[dt.date] = settings.AUDIT_DATES,
                       customers: Sequence[str] | None = None) -> DataFrame:
    return audit_deposits(read_table(spark, data_dir, ACCOUNT_SNAPSHOTS), dates, customers)


def audit_credit_job(spark: SparkSession, data_dir: str, dates: Sequence[dt.date] = settings.AUDIT_DATES,
                     customers: Sequence[str] | None = None) -> DataFrame:
    return audit_credit(read_table(spark, data_dir, TERM_LOAN_FEATURES), dates, customers)


def audit_products_job(spark: SparkSession, data_dir: str, dates: Sequence[dt.date] = settings.AUDIT_DATES,
                       customers: Sequence[str] | None = None) -> DataFrame:
    return audit_products(read_table(spark, data_dir, ACCOUNT_SNAPSHOTS), dates, customers)


def audit_transactions_job(spark: SparkSession, data_dir: str, dates: Sequence[dt.date] = settings.TRANSACTION_AUDIT_RANGE,
                           customers: Sequence[str] | None = None) -> DataFrame:
    return audit_transactions(read_table(spark, data_dir, INCOMING_TXN_MONTHLY), min(dates), max(dates), customers)


def customer_spot_check_job(spark: SparkSession, data_dir: str, dates: Sequence[dt.date] = settings.AUDIT_DATES,
                            customers: Sequence[str] = settings.SPOT_CHECK_CUSTOMERS) -> DataFrame:
    tables = [read_table(spark, data_dir, name) for name in (ACCOUNT_SNAPSHOTS, TERM_LOAN_FEATURES, INCOMING_TXN_MONTHLY)]
    return customer_spot_check(*tables, customers, dates)
