"""Intake of the raw snapshot feed: validation, copies, restatements and typed exports.

The snapshot feed arrives in load order with malformed period text, late rows,
restatements (same account and period, new balance, later ``load_ts``) and
exact re-sent copies.  These jobs measure and clean that, and keep a current
table with one row per account and period.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from portfolio_metrics import settings
from portfolio_metrics.functions.dates import parse_iso_date, utc_date
from portfolio_metrics.functions.money import as_double
from portfolio_metrics.operators.joins import materialize
from portfolio_metrics.operators.periods import with_period
from portfolio_metrics.operators.quality import conformance_counts, latest_load, quarantine_reason
from portfolio_metrics.operators.relational import date_durations, encode_flags
from portfolio_metrics.sources.sinks import (
    feed_scoped_name,
    output_path,
    read_if_exists,
    rebalanced,
    replace_partitions,
    write_dataset,
)
from portfolio_metrics.sources.tables import (
    ACCOUNT_SNAPSHOTS,
    ACTIVITY_METRICS,
    INCOMING_TXN_MONTHLY,
    TERM_LOAN_FEATURES,
    read_table,
)

# Columns kept in the current (latest-load) snapshot table, after the key.
CURRENT_VALUE_COLUMNS = ("uen", "prod_cd", "ccy", "balance", "exg_rate_val")
CURRENT_TABLE_DDL = ("acct_id bigint, rpt_prd_end_dt date, uen string, prod_cd string, ccy string, "
                     "balance double, exg_rate_val double, load_ts timestamp")


def type_conformance(accounts: DataFrame, loans: DataFrame, txns: DataFrame, activity: DataFrame) -> DataFrame:
    """Missing and unparseable values of the text date and amount columns of the raw feeds."""
    parts = [
        conformance_counts(accounts, ACCOUNT_SNAPSHOTS, ["rpt_prd_end_dt"], ["balance", "txn_vol", "exg_rate_val"]),
        conformance_counts(loans, TERM_LOAN_FEATURES, ["rpt_prd_end_dt"], ["balance_new_1"]),
        conformance_counts(txns, INCOMING_TXN_MONTHLY, ["rpt_prd_end_dt"], ["sum_credit_trans1"]),
        conformance_counts(activity, ACTIVITY_METRICS, ["date"], ["numerical_value"]),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def checked_snapshots(accounts: DataFrame) -> DataFrame:
    """All snapshot rows with the parsed ``period``, the quarantine ``reason`` and an ``outcome``."""
    reason = quarantine_reason()
    return accounts.select(
        "*", parse_iso_date("rpt_prd_end_dt").alias("period"), reason.alias("reason"),
        F.when(reason.isNull(), F.lit("valid")).otherwise(F.lit("quarantined")).alias("outcome"))


def quarantined_rows(checked: DataFrame) -> DataFrame:
    return checked.filter(F.col("outcome") == "quarantined").select("acct_id", "load_ts", "rpt_prd_end_dt", "reason")


def late_snapshot_rows(accounts: DataFrame, max_days: int = settings.LATE_LOAD_DAYS) -> DataFrame:
    """Rows loaded more than ``max_days`` days (UTC calendar) after their period end."""
    rows = with_period(accounts.select("acct_id", "uen", "rpt_prd_end_dt", "load_ts")).filter(F.col("d").isNotNull())
    late = rows.withColumn("days_late", F.datediff(utc_date("load_ts"), F.col("d")).cast("int"))
    return late.filter(F.col("days_late") > max_days).select(
        "acct_id", "uen", F.col("d").alias("rpt_prd_end_dt"), "load_ts", "days_late")


def restatement_changes(accounts: DataFrame) -> DataFrame:
    """Per account and period loaded more than once: first and last loads and their balances."""
    rows = with_period(accounts.select("acct_id", "rpt_prd_end_dt", "load_ts", "balance")).filter(
        F.col("d").isNotNull())
    agg = rows.groupBy("acct_id", "d").agg(
        F.count_distinct("load_ts").alias("n_loads"),
        F.min("load_ts").alias("first_load_ts"), F.max("load_ts").alias("last_load_ts"),
        F.min_by("balance", "load_ts").alias("first_balance"), F.max_by("balance", "load_ts").alias("last_balance"))
    return agg.filter(F.col("n_loads") >= 2).select(
        "acct_id", F.col("d").alias("rpt_prd_end_dt"), "n_loads", "first_load_ts", "last_load_ts",
        as_double("first_balance").alias("first_balance"), as_double("last_balance").alias("last_balance"))


def resent_row_counts(accounts: DataFrame) -> DataFrame:
    """Per period (NULL for rows without one): rows delivered, distinct rows and re-sent copies.

    The feed guarantees that rows sharing ``acct_id`` and ``load_ts`` are exact
    copies, so distinct rows are counted on that pair instead of all columns.
    """
    rows = with_period(accounts.select("rpt_prd_end_dt", "acct_id", "load_ts"))
    agg = rows.groupBy("d").agg(F.count(F.lit(1)).alias("n_rows"),
                                F.count_distinct("acct_id", "load_ts").alias("n_distinct_rows"))
    return agg.select(F.col("d").alias("rpt_prd_end_dt"), "n_rows", "n_distinct_rows",
                      (F.col("n_rows") - F.col("n_distinct_rows")).alias("n_copies"))


def snapshot_dedup(accounts: DataFrame) -> DataFrame:
    """Each distinct snapshot row once; restatements are distinct rows and stay."""
    return accounts.distinct()


def typed_snapshots(accounts: DataFrame) -> DataFrame:
    """The feed with its period text replaced by the strict date (NULL when malformed)."""
    return accounts.withColumn("rpt_prd_end_dt", parse_iso_date("rpt_prd_end_dt"))


def current_rows(delivery: DataFrame) -> DataFrame:
    """A delivery reduced to one row per account and period: the latest load wins."""
    rows = with_period(delivery).filter(F.col("d").isNotNull()).select(
        "acct_id", F.col("d").alias("rpt_prd_end_dt"), "uen", "prod_cd", "ccy",
        as_double("balance").alias("balance"), as_double("exg_rate_val").alias("exg_rate_val"), "load_ts")
    return _reduce_current(rows)


def _reduce_current(rows: DataFrame) -> DataFrame:
    best = latest_load(rows, ["acct_id", "rpt_prd_end_dt"], "load_ts", CURRENT_VALUE_COLUMNS)
    return best.select("acct_id", "rpt_prd_end_dt", *CURRENT_VALUE_COLUMNS, "load_ts")


def merge_delivery(current: DataFrame | None, delivery: DataFrame) -> DataFrame:
    """Upsert a delivery into the current table by account and period; the newer load wins.

    Only the current rows of the delivery's periods take part.  The result does
    not depend on delivery order or batching, and merging a delivery twice
    changes nothing.
    """
    incoming = current_rows(delivery)
    if current is None:
        return incoming
    # A delivery has a few month-ends.  They are named as literals, so only their partitions of the table are read.
    periods = [row["d"] for row in with_period(delivery.select("rpt_prd_end_dt")).select("d").distinct().collect() if row["d"]]
    touched = current.filter(F.col("rpt_prd_end_dt").isin(periods)).select(*incoming.columns)
    return _reduce_current(touched.unionByName(incoming))


def merge_into_current_table(spark: SparkSession, delivery: DataFrame, table: str) -> DataFrame:
    """Merges a delivery into the period-partitioned current table and returns the table.

    The merged periods are materialised in the checkpoint folder before their
    partitions are replaced, so the table is never read and overwritten by the
    same plan, and a stop mid-way leaves a state that the same merge repairs.
    """
    path = output_path(spark, table)
    current = read_if_exists(spark, path, CURRENT_TABLE_DDL)
    merged = merge_delivery(current, delivery)
    if current is not None:
        merged = materialize(merged, "merged_current")
    replace_partitions(merged, table, ["rpt_prd_end_dt"])
    return spark.read.schema(CURRENT_TABLE_DDL).parquet(path).select(*merged.columns)


def snapshot_balance_history(accounts: DataFrame) -> DataFrame:
    """Per account and period, every loaded balance with the load time it became current and when it was replaced.

    ``valid_to`` is the next load of the same account and period, NULL while the
    balance is current.  Copies of a load collapse to one row.  The window runs
    per (account, period), whose few loads are all it ever holds, so a report
    can be rerun as it stood at any past load time.
    """
    loads = with_period(accounts.select("acct_id", "rpt_prd_end_dt", "load_ts", "balance")).filter(
        F.col("d").isNotNull()).select("acct_id", "d", "load_ts", "balance").distinct()
    w = Window.partitionBy("acct_id", "d").orderBy("load_ts")
    return loads.select(
        "acct_id", F.col("d").alias("rpt_prd_end_dt"), F.col("load_ts").alias("valid_from"),
        F.lead("load_ts").over(w).alias("valid_to"), as_double("balance").alias("balance"))


def loan_balance_reconciliation(loans: DataFrame, accounts: DataFrame) -> DataFrame:
    """Term-loan feature balances against the latest-loaded snapshot balance of the same loan and period."""
    features = with_period(loans.select("acct_id", "rpt_prd_end_dt", "balance_new_1")).filter(
        F.col("d").isNotNull()).groupBy("acct_id", "d").agg(F.max("balance_new_1").alias("feature_balance"))
    features = materialize(features, "loan_features")
    snaps = with_period(accounts.select("acct_id", "rpt_prd_end_dt", "load_ts", "balance")).filter(
        F.col("d").isNotNull())
    # Only snapshot rows of (loan, date) pairs present in the features take part in the latest-load step.
    snaps = snaps.join(features.select("acct_id", "d"), ["acct_id", "d"], "left_semi")
    latest = latest_load(snaps, ["acct_id", "d"], "load_ts", ["balance"]).select(
        "acct_id", "d", F.col("balance").alias("snapshot_balance"))
    joined = features.join(latest, ["acct_id", "d"], "left")
    return joined.select(
        "acct_id", F.col("d").alias("rpt_prd_end_dt"),
        as_double("feature_balance").alias("feature_balance"),
        as_double("snapshot_balance").alias("snapshot_balance"),
        as_double(F.col("snapshot_balance") - F.col("feature_balance")).alias("diff"))


def account_durations(accounts: DataFrame) -> DataFrame:
    """Per row: account term in days (opening to maturity) and days left at the period end."""
    rows = accounts.select("acct_id", "load_ts", parse_iso_date("rpt_prd_end_dt").alias("rpt_prd_end_dt"),
                           "ac_open_dt", "ac_maturity_dt")
    spans = {"term_days": ("ac_open_dt", "ac_maturity_dt"), "days_to_maturity": ("rpt_prd_end_dt", "ac_maturity_dt")}
    return date_durations(rows, spans).select("acct_id", "load_ts", "rpt_prd_end_dt", "term_days", "days_to_maturity")


# Y/N indicator codes and the numbers they stand for.
YES_NO_CODES = {"Y": 1, "N": 0}


def flag_encoding(accounts: DataFrame) -> DataFrame:
    """Per row: rollover, amortizing and revolving Y/N codes as 1/0."""
    mappings = {"rollover_flag": ("rlvr_ind", YES_NO_CODES), "amortizing_flag": ("amortizing_ind", YES_NO_CODES),
                "revolving_flag": ("rvlvr_ind", YES_NO_CODES)}
    return encode_flags(accounts, mappings).select("acct_id", "load_ts", *mappings)


# Jobs over a data folder -------------------------------------------------------------------

def _accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, ACCOUNT_SNAPSHOTS)


def type_conformance_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return type_conformance(_accounts(spark, data_dir), read_table(spark, data_dir, TERM_LOAN_FEATURES),
                            read_table(spark, data_dir, INCOMING_TXN_MONTHLY),
                            read_table(spark, data_dir, ACTIVITY_METRICS))


def snapshot_date_quarantine_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validates the feed in one pass, writing valid and quarantined rows side by side.

    The ``snapshot_intake`` table is partitioned by outcome: ``outcome=valid``
    holds rows with their parsed ``period``, ``outcome=quarantined`` rows with
    their ``reason``.  Returns the quarantined rows.
    """
    intake = write_dataset(checked_snapshots(_accounts(spark, data_dir)), "snapshot_intake", ["outcome"])
    return quarantined_rows(intake)


def late_snapshot_rows_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return late_snapshot_rows(_accounts(spark, data_dir))


def restatement_changes_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return restatement_changes(_accounts(spark, data_dir))


def resent_row_counts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return resent_row_counts(_accounts(spark, data_dir))


def snapshot_dedup_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The de-duplicated feed, written over the ``snapshot_dedup`` table."""
    return write_dataset(snapshot_dedup(_accounts(spark, data_dir)), "snapshot_dedup")


def snapshot_parquet_export_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The typed feed written as Parquet partitioned by period, and read back."""
    typed = rebalanced(typed_snapshots(_accounts(spark, data_dir)), ["rpt_prd_end_dt"])
    return write_dataset(typed, "snapshot_export", ["rpt_prd_end_dt"])


def snapshot_restatement_merge_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merges the feed into its current table (one row per account and period) and returns the table."""
    table = feed_scoped_name("snapshot_current", data_dir)
    return merge_into_current_table(spark, _accounts(spark, data_dir), table)


def snapshot_balance_history_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return snapshot_balance_history(_accounts(spark, data_dir))


def loan_balance_reconciliation_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return loan_balance_reconciliation(read_table(spark, data_dir, TERM_LOAN_FEATURES), _accounts(spark, data_dir))


def account_durations_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return account_durations(_accounts(spark, data_dir))


def flag_encoding_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return flag_encoding(_accounts(spark, data_dir))
