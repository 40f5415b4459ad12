"""Calendar-year report: each period of the as-of year against last year's totals.

One row per customer and period of the as-of year that has a deposit row.
Current sums are the customer's deposit and loan sums at that period; previous
sums are its totals over the whole previous calendar year, repeated on each of
its rows.  Product names of both years are listed as bags (one entry per row)
or, in the sets variant, once per distinct name.

The report is one parameterised Spark SQL statement over the registered
snapshot table (``calendar_year_report_spark.sql``).  It reads the two years
once and works as a chain: rows are folded per (customer, date, year,
product); then per (customer, date) into sums plus a list of (name, repeat)
pairs, one per distinct name; then per customer, whose few period rows carry
last year's totals and both years' lists.  Repeats are restored with
``array_repeat`` only in the final value, so nothing gathers one entry per
raw row.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from portfolio_metrics import settings
from portfolio_metrics.sources.tables import ACCOUNT_SNAPSHOTS, read_table
from portfolio_metrics.sqltext import load_sql


def calendar_year_report(spark: SparkSession, as_of: dt.date, distinct: bool = False,
                         deposit: str = settings.DEPOSIT_LABEL, loan: str = settings.LOAN_LABEL) -> DataFrame:
    """Runs the report over the table registered as ``account_snapshots``."""
    year_start = dt.date(as_of.year, 1, 1)
    prev_year_start = dt.date(as_of.year - 1, 1, 1)
    next_year_start = dt.date(as_of.year + 1, 1, 1)
    args = {
        "year_start": year_start,
        "prev_year_start": prev_year_start,
        "next_year_start": next_year_start,
        "prev_year_start_text": prev_year_start.isoformat(),
        "next_year_start_text": next_year_start.isoformat(),
        "deposit": deposit,
        "loan": loan,
        "as_sets": distinct,
    }
    return spark.sql(load_sql("portfolio_metrics.plans", "calendar_year_report_spark"), args=args)


def calendar_year_report_job(spark: SparkSession, data_dir: str, as_of: dt.date = settings.REPORT_AS_OF,
                             distinct: bool = False) -> DataFrame:
    """Registers the snapshot feed under its name and runs the report for the as-of year."""
    read_table(spark, data_dir, ACCOUNT_SNAPSHOTS).createOrReplaceTempView(ACCOUNT_SNAPSHOTS)
    return calendar_year_report(spark, as_of, distinct)


def calendar_year_report_sets_job(spark: SparkSession, data_dir: str,
                                  as_of: dt.date = settings.REPORT_AS_OF) -> DataFrame:
    """The calendar-year report with distinct product names per year."""
    return calendar_year_report_job(spark, data_dir, as_of, distinct=True)
