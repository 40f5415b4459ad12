"""Publishes reports as named tables that others open by name, and lists what was published."""

from __future__ import annotations

import datetime as dt
import functools

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from portfolio_metrics import settings
from portfolio_metrics.plans import activity, latest, portfolio, snapshot, transactions
from portfolio_metrics.sources.sinks import publish_table
from portfolio_metrics.sources.tables import (
    ACCOUNT_SNAPSHOTS,
    ACTIVITY_METRICS,
    INCOMING_TXN_MONTHLY,
    INCOMING_TXN_WIDE,
    read_table,
)


def described_table(table: DataFrame, name: str) -> DataFrame:
    """One row per column of a table: its place, name and type, the table's rows, and those in which it is NULL."""
    nulls = [F.count_if(F.col(c).isNull()).alias(f"n{i}") for i, c in enumerate(table.columns)]
    entries = [F.struct(F.lit(i + 1).alias("position"), F.lit(c).alias("column_name"), F.lit(kind).alias("column_type"),
                        F.col("n_rows"), F.col(f"n{i}").alias("n_null")) for i, (c, kind) in enumerate(table.dtypes)]
    counts = table.agg(F.count(F.lit(1)).alias("n_rows"), *nulls)
    return counts.select(F.explode(F.array(*entries)).alias("e")).select(F.lit(name).alias("table_name"), "e.*")


def standard_reports(spark: SparkSession, data_dir: str, as_of: dt.date) -> dict[str, DataFrame]:
    """The reports of the monthly close that others read, by table name."""
    accounts = read_table(spark, data_dir, ACCOUNT_SNAPSHOTS)
    cutoff = activity.standard_cutoff(as_of)
    return {
        "customer_snapshot": snapshot.customer_snapshot(accounts, as_of),
        "latest_period_report": latest.latest_period_report(accounts),
        "transaction_volume": transactions.transaction_volume(read_table(spark, data_dir, INCOMING_TXN_MONTHLY), as_of),
        "wide_transaction_volume": transactions.wide_transaction_volume(read_table(spark, data_dir, INCOMING_TXN_WIDE)),
        "trailing_total": activity.trailing_total(read_table(spark, data_dir, ACTIVITY_METRICS), cutoff),
        "product_adoption": portfolio.product_adoption(accounts),
        "distinct_projection": portfolio.distinct_projection(accounts, portfolio.DISTINCT_PROJECTION_COLUMNS),
    }


def publish_reports(reports: dict[str, DataFrame]) -> DataFrame:
    """Writes each report as the table of its name, replacing an earlier one, and describes the tables as read back."""
    return functools.reduce(DataFrame.unionByName, [described_table(publish_table(df, name), name) for name, df in reports.items()])


def published_reports_job(spark: SparkSession, data_dir: str, as_of: dt.date = settings.REPORT_AS_OF) -> DataFrame:
    return publish_reports(standard_reports(spark, data_dir, as_of))
