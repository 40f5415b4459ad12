"""Closing a month's feed: repairs what can be repaired, and accounts for every delivered row."""

from __future__ import annotations

import functools
import operator

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from portfolio_metrics.functions.money import as_double
from portfolio_metrics.operators.joins import materialize
from portfolio_metrics.operators.periods import with_period
from portfolio_metrics.operators.quality import quarantine_reason
from portfolio_metrics.sources.sinks import write_dataset
from portfolio_metrics.sources.tables import ACCOUNT_SNAPSHOTS, read_table

# Layouts in which feeds spoil a period's date, each with its parser; a year and month alone stand for the whole month.
TIME_OF_DAY = r"( ([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9])?"
PERIOD_LAYOUTS = (
    (rf"^[0-9]{{4}}-[0-9]{{1,2}}-[0-9]{{1,2}}{TIME_OF_DAY}$", lambda text: F.try_to_date(F.substring_index(text, " ", 1), "yyyy-M-d")),
    (r"^[0-9]{8}$", lambda text: F.try_to_date(text, "yyyyMMdd")),
    (r"^[0-9]{2}/[0-9]{2}/[0-9]{4}$", lambda text: F.try_to_date(text, "dd/MM/yyyy")),
    (r"^[0-9]{4}-[0-9]{2}-?$", lambda text: F.try_to_date(F.concat(F.substring(text, 1, 7), F.lit("-01")), "yyyy-MM-dd")),
)


def period_month(text: Column) -> Column:
    """First day of the month that a period's text means in any of the known layouts; NULL if it names no real date."""
    text = F.trim(text)
    return F.trunc(F.coalesce(*[F.when(text.rlike(shape), parse(text)) for shape, parse in PERIOD_LAYOUTS]), "month")


def conformed_snapshots(accounts: DataFrame) -> DataFrame:
    """One usable row per account and month: its latest load, with spoilt dates, keys and codes repaired.

    Customer, category and currency lose outer spaces and take one letter case.
    A missing one comes from the account's latest load that has it, rows without
    a readable period included.  ``is_repaired`` marks rows in which anything differs from the feed.
    """
    stored = {"uen": "uen", "category": "lvl1_prod_dsc", "ccy": "ccy"}
    clean = {name: F.nullif(F.trim(column), F.lit("")) for name, column in stored.items()}
    clean |= {"category": F.lower(clean["category"]), "ccy": F.upper(clean["ccy"])}
    rows = accounts.select(
        "acct_id", period_month(F.col("rpt_prd_end_dt")).alias("month"),
        F.struct("load_ts", "rpt_prd_end_dt", "prod_cd", "balance", *stored.values()).alias("row"),
        *[F.when(c.isNotNull(), F.struct("load_ts", c.alias("value"))).alias(f"last_{name}") for name, c in clean.items()])
    # One row per account and month first, so the window holds months and not deliveries.
    monthly = rows.groupBy("acct_id", "month").agg(F.max_by("row", "row.load_ts").alias("row"),
                                                   *[F.max(f"last_{name}").alias(f"last_{name}") for name in stored])
    of_account = Window.partitionBy("acct_id")
    filled = monthly.select("acct_id", F.last_day("month").alias("d"), "row.*",
                            *[F.max(f"last_{name}").over(of_account)["value"].alias(f"last_{name}") for name in stored])
    repaired = filled.filter(F.col("d").isNotNull()).select("*", *[F.coalesce(clean[name], f"last_{name}").alias(f"new_{name}") for name in stored])
    unchanged = [F.col("d").cast("string").eqNullSafe(F.col("rpt_prd_end_dt")),
                 *[F.col(f"new_{name}").eqNullSafe(F.col(column)) for name, column in stored.items()]]
    return repaired.select(
        "acct_id", F.col("d").alias("rpt_prd_end_dt"), F.col("new_uen").alias("uen"), "prod_cd", F.col("new_category").alias("category"),
        F.col("new_ccy").alias("ccy"), as_double("balance").alias("balance"), "load_ts",
        (~functools.reduce(operator.and_, unchanged)).alias("is_repaired"))


def row_fates(accounts: DataFrame) -> DataFrame:
    """Each delivery of an account once, with its number of copies and what became of it.

    ``no_period`` and ``no_customer`` are left out of reports, ``superseded``
    rows have a later load with a customer for the same date, and the others are ``reported``.
    """
    rows = with_period(accounts.select("acct_id", "load_ts", "rpt_prd_end_dt", "src_stm_cd", "uen", "lvl1_prod_dsc", "balance"))
    values = ["d", "src_stm_cd", "uen", "lvl1_prod_dsc", "balance"]
    once = rows.groupBy("acct_id", "load_ts").agg(F.count(F.lit(1)).alias("n"), *[F.any_value(c).alias(c) for c in values])
    latest = F.max(F.when(F.col("uen").isNotNull(), F.col("load_ts"))).over(Window.partitionBy("acct_id", "d"))
    fate = (F.when(F.col("d").isNull(), "no_period").when(F.col("uen").isNull(), "no_customer")
            .when(F.col("latest") > F.col("load_ts"), "superseded").otherwise("reported"))
    return once.withColumn("latest", latest).select("*", fate.alias("fate")).drop("latest")


def control_totals(fates: DataFrame) -> DataFrame:
    """Rows and balances per date, source system and fate, with second and further copies as a fate of their own."""
    parts = F.array(F.struct("fate", F.lit(1).cast("bigint").alias("n")), F.struct(F.lit("copy").alias("fate"), (F.col("n") - 1).alias("n")))
    counted = fates.select("d", "src_stm_cd", "balance", F.explode(parts).alias("part")).filter(F.col("part.n") > 0)
    return counted.groupBy(F.col("d").alias("rpt_prd_end_dt"), "src_stm_cd", F.col("part.fate").alias("fate")).agg(
        F.sum("part.n").alias("n_rows"), F.coalesce(as_double(F.sum(F.col("balance") * F.col("part.n"))), F.lit(0.0)).alias("balance"))


def reported_balances(fates: DataFrame) -> DataFrame:
    """Per customer, date and category as stored: the summed balance of reported rows."""
    return fates.filter(F.col("fate") == "reported").groupBy("uen", F.col("d").alias("rpt_prd_end_dt"), "lvl1_prod_dsc").agg(
        F.sum("balance").alias("balance"))


def require_agreement(delivered: DataFrame, fates: DataFrame, balances: DataFrame) -> None:
    """Raises unless every delivered row has one fate and ``balances`` add up to the reported rows."""
    n_fates, reported = fates.agg(F.sum("n"), F.sum(F.when(F.col("fate") == "reported", F.col("balance")))).first()
    n_rows, written = delivered.count(), balances.agg(F.sum("balance")).first()[0]
    if (n_fates or 0) != n_rows or (reported or 0) != (written or 0):
        raise RuntimeError(f"control totals disagree: {n_fates} of {n_rows} rows have a fate, balances are {written} of {reported}")


def conformed_snapshots_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repaired snapshots, written over ``conformed_snapshots``; rows without a readable period go to ``conformed_snapshots_quarantine``."""
    accounts = read_table(spark, data_dir, ACCOUNT_SNAPSHOTS)
    write_dataset(accounts.filter(period_month(F.col("rpt_prd_end_dt")).isNull()), "conformed_snapshots_quarantine")
    return write_dataset(conformed_snapshots(accounts), "conformed_snapshots")


def month_end_close_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Control totals of the feed.

    Customers' balances replace ``month_end_balances`` only if the totals agree.
    Rows without a period or customer go to ``month_end_quarantine``.
    """
    accounts = read_table(spark, data_dir, ACCOUNT_SNAPSHOTS)
    fates = materialize(row_fates(accounts), "row_fates")
    balances = materialize(reported_balances(fates), "reported_balances")
    require_agreement(accounts, fates, balances)
    reason = quarantine_reason("rpt_prd_end_dt", "uen")
    write_dataset(accounts.withColumn("reason", reason).filter(F.col("reason").isNotNull()), "month_end_quarantine")
    write_dataset(balances, "month_end_balances")
    return control_totals(fates)
