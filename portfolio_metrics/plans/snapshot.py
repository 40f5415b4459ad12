"""Customer snapshot: this month's balances against the prior year, per customer.

For an as-of date A with month start M, a customer's *current* rows are those
dated in A's month and its *prior* rows those with ``M - 365 days <= d < M``.
Deposit and loan balances are summed in CAD (the stored amount) and in USD (at
each row's rate), product names are collected as sorted sets, and the report
adds availability flags, year-over-year ratios and product penetration.  Every
customer found anywhere in the feed gets a row, zero-filled when it has no
rows in the window.

Plan shape.  The window rows and a key-only projection of the whole feed are
unioned and aggregated once per (customer, as-of date): one shuffle, with
map-side partial aggregation so a dominant customer is reduced before it is
moved.  The text-range prefilter on the window branch reaches the Parquet scan,
while the key-only branch reads a single column.  The backfill evaluates many
as-of dates in the same single pass: each row is tagged with every as-of date
whose window holds it, instead of re-reading the feed per month.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from portfolio_metrics import settings
from portfolio_metrics.functions.dates import lookback_start, month_ends, month_start, next_month_start
from portfolio_metrics.functions.lists import non_empty_flag, size_change
from portfolio_metrics.functions.money import as_double, relative_change, sum_when, zero_if_null
from portfolio_metrics.operators.joins import null_safe_join
from portfolio_metrics.operators.periods import rows_in_window
from portfolio_metrics.sources.sinks import feed_scoped_name, replace_partitions, write_dataset
from portfolio_metrics.sources.tables import ACCOUNT_SNAPSHOTS, INCOMING_TXN_MONTHLY, read_table

SNAPSHOT_COLUMNS = [
    "uen",
    "curr_dep_bal_usd", "curr_dep_bal_cad", "curr_crd_bal_usd", "curr_crd_bal_cad",
    "curr_bal_data_availability_indicator",
    "prev_dep_bal_usd", "prev_dep_bal_cad", "prev_crd_bal_usd", "prev_crd_bal_cad",
    "rolling_bal_data_availability_indicator",
    "prd_curr", "prd_prev", "product_list_data_availability_indicator",
    "dep_bal_yoy", "crd_bal_yoy", "prd_penetration", "rpt_prd_end_dt",
]


def customer_snapshot_history(accounts: DataFrame, as_of_dates: Sequence[dt.date], *,
                              days: int = settings.LOOKBACK_DAYS,
                              deposit: str = settings.DEPOSIT_LABEL,
                              loan: str = settings.LOAN_LABEL) -> DataFrame:
    """The customer snapshot for each as-of date, one row per (customer, as-of date)."""
    windows = []
    for a in as_of_dates:
        m = month_start(a)
        windows.append((a, m, next_month_start(a), lookback_start(m, days)))
    lo = min(w[3] for w in windows)
    hi = max(w[2] for w in windows)

    rows = rows_in_window(
        accounts.select("uen", "rpt_prd_end_dt", "lvl1_prod_dsc", "balance", "exg_rate_val", "prod_nm"), lo, hi).select(
        "uen", "d", "lvl1_prod_dsc", "prod_nm", F.col("balance").alias("cad"), (F.col("balance") * F.col("exg_rate_val")).alias("usd"))
    if len(as_of_dates) > 1:
        # summed first, so only sums are repeated for each as-of date that needs them
        rows = rows.groupBy("uen", "d", "lvl1_prod_dsc", "prod_nm").agg(F.sum("cad").alias("cad"), F.sum("usd").alias("usd"))
    spec = F.array(*[
        F.struct(F.lit(a).alias("as_of"), F.lit(m).alias("month"), F.lit(nxt).alias("next"),
                 F.lit(since).alias("since"))
        for a, m, nxt, since in windows
    ])
    d = F.col("d")
    tagged = rows.select(
        *rows.columns,
        F.explode(F.filter(spec, lambda w: (d >= w["since"]) & (d < w["next"]))).alias("w"))
    facts = tagged.select(
        "uen",
        F.col("w.as_of").alias("as_of"),
        (d >= F.col("w.month")).alias("is_curr"),
        (F.col("lvl1_prod_dsc") == deposit).alias("is_dep"),
        (F.col("lvl1_prod_dsc") == loan).alias("is_loan"),
        "cad",
        "usd",
        F.col("prod_nm").alias("product"),
    )
    # Every customer of the feed, once per as-of date, so customers without
    # window rows still get a (zero-filled) row.
    customers = accounts.select("uen")
    if len(as_of_dates) > 1:
        # distinct customers first, so the feed is not multiplied by the number of as-of dates
        customers = customers.distinct()
    keys = customers.select("uen", F.explode(F.array(*[F.lit(a) for a in as_of_dates])).alias("as_of"))
    both = facts.unionByName(keys, allowMissingColumns=True)
    if len(as_of_dates) > 1:
        # repeated rows go straight to their group, so that Spark sizes the tasks that hold groups by these rows
        both = both.repartition("uen", "as_of")

    curr, prev = F.col("is_curr"), ~F.col("is_curr")
    dep, lon = F.col("is_dep"), F.col("is_loan")
    # First a plain (code-generated) hash aggregate per (customer, as-of, role,
    # product) folds the rows; product sets are then gathered from that much
    # smaller input, so no object aggregate ever runs over raw rows.
    slices = both.groupBy("uen", "as_of", "is_curr", "product").agg(
        sum_when(dep, "usd").alias("du"), sum_when(dep, "cad").alias("dc"),
        sum_when(lon, "usd").alias("lu"), sum_when(lon, "cad").alias("lc"),
    )
    sums = slices.groupBy("uen", "as_of").agg(
        sum_when(curr, "du").alias("cdu"), sum_when(curr, "dc").alias("cdc"),
        sum_when(curr, "lu").alias("clu"), sum_when(curr, "lc").alias("clc"),
        sum_when(prev, "du").alias("pdu"), sum_when(prev, "dc").alias("pdc"),
        sum_when(prev, "lu").alias("plu"), sum_when(prev, "lc").alias("plc"),
        F.array_sort(F.collect_set(F.when(curr, F.col("product")))).alias("prd_curr"),
        F.array_sort(F.collect_set(F.when(prev, F.col("product")))).alias("prd_prev"),
    )
    z = {c: zero_if_null(c) for c in ("cdu", "cdc", "clu", "clc", "pdu", "pdc", "plu", "plc")}
    out = sums.select(
        "uen",
        as_double(z["cdu"]).alias("curr_dep_bal_usd"), as_double(z["cdc"]).alias("curr_dep_bal_cad"),
        as_double(z["clu"]).alias("curr_crd_bal_usd"), as_double(z["clc"]).alias("curr_crd_bal_cad"),
        F.when(z["cdu"] + z["clu"] > 0, 1).otherwise(0).cast("int").alias("curr_bal_data_availability_indicator"),
        as_double(z["pdu"]).alias("prev_dep_bal_usd"), as_double(z["pdc"]).alias("prev_dep_bal_cad"),
        as_double(z["plu"]).alias("prev_crd_bal_usd"), as_double(z["plc"]).alias("prev_crd_bal_cad"),
        F.when(z["pdu"] + z["plu"] > 0, 1).otherwise(0).cast("int").alias("rolling_bal_data_availability_indicator"),
        "prd_curr", "prd_prev",
        non_empty_flag("prd_curr").alias("product_list_data_availability_indicator"),
        F.col("as_of").alias("rpt_prd_end_dt"),
    )
    return out.select(
        *SNAPSHOT_COLUMNS[:14],
        relative_change("curr_dep_bal_usd", "prev_dep_bal_usd").alias("dep_bal_yoy"),
        relative_change("curr_crd_bal_usd", "prev_crd_bal_usd").alias("crd_bal_yoy"),
        size_change("prd_curr", "prd_prev").alias("prd_penetration"),
        "rpt_prd_end_dt",
    )


def customer_snapshot(accounts: DataFrame, as_of: dt.date, **kwargs) -> DataFrame:
    """Per customer: current-month balances against the prior 365 days, with flags and YoY."""
    return customer_snapshot_history(accounts, [as_of], **kwargs)


def transaction_window_sums(txns: DataFrame, as_of: dt.date, days: int = settings.LOOKBACK_DAYS) -> DataFrame:
    """Incoming credits per customer: current month and prior 365 days, CAD and USD (decimal sums).

    Also returns ``has_current``: whether the customer has any current-month row.
    """
    m = month_start(as_of)
    nxt = next_month_start(as_of)
    since = lookback_start(m, days)
    rows = rows_in_window(txns.select("uen", "rpt_prd_end_dt", "sum_credit_trans1", "exg_rate_val"), since, nxt)
    curr = F.col("d") >= F.lit(m)
    prev = ~curr
    usd = F.col("sum_credit_trans1") * F.col("exg_rate_val")
    return rows.groupBy("uen").agg(
        sum_when(curr, usd).alias("curr_usd"), sum_when(curr, "sum_credit_trans1").alias("curr_cad"),
        sum_when(prev, usd).alias("prev_usd"), sum_when(prev, "sum_credit_trans1").alias("prev_cad"),
        F.max(curr.cast("int")).alias("has_current"),
    )


def customer_metric_mart(accounts: DataFrame, txns: DataFrame, as_of: dt.date) -> DataFrame:
    """The customer snapshot with current and prior-year incoming transaction volume attached.

    Both sides are one row per customer, so the join moves only customer-sized
    data; customers without transactions get zeros.
    """
    snap = customer_snapshot(accounts, as_of)
    vol = transaction_window_sums(txns, as_of)
    joined = null_safe_join(snap, vol, ["uen"], how="left")
    return joined.select(
        *SNAPSHOT_COLUMNS,
        as_double(zero_if_null("curr_usd")).alias("inc_trx_curr_usd"),
        as_double(zero_if_null("curr_cad")).alias("inc_trx_curr_cad"),
        as_double(zero_if_null("prev_usd")).alias("inc_trx_prev_usd"),
        as_double(zero_if_null("prev_cad")).alias("inc_trx_prev_cad"),
    )


def customer_snapshot_job(spark: SparkSession, data_dir: str, as_of: dt.date = settings.REPORT_AS_OF) -> DataFrame:
    """Monthly close: the customer snapshot, written over the ``customer_snapshot`` table."""
    accounts = read_table(spark, data_dir, ACCOUNT_SNAPSHOTS)
    return write_dataset(customer_snapshot(accounts, as_of), "customer_snapshot")


def customer_snapshot_backfill_job(spark: SparkSession, data_dir: str,
                                   first: dt.date = settings.BACKFILL_RANGE[0],
                                   last: dt.date = settings.BACKFILL_RANGE[1]) -> DataFrame:
    """Monthly snapshot history for every month-end in a range, partitioned by as-of date.

    Returns the months of the range.  In the feed's stored history only they are
    replaced; other months stay.
    """
    accounts = read_table(spark, data_dir, ACCOUNT_SNAPSHOTS)
    history = customer_snapshot_history(accounts, month_ends(first, last))
    stored = replace_partitions(history, feed_scoped_name("customer_snapshot_history", data_dir), ["rpt_prd_end_dt"])
    return stored.filter(F.col("rpt_prd_end_dt").between(first, last))


def customer_metric_mart_job(spark: SparkSession, data_dir: str, as_of: dt.date = settings.REPORT_AS_OF) -> DataFrame:
    """The per-customer metric mart, written over the ``customer_metric_mart`` table."""
    accounts = read_table(spark, data_dir, ACCOUNT_SNAPSHOTS)
    txns = read_table(spark, data_dir, INCOMING_TXN_MONTHLY)
    return write_dataset(customer_metric_mart(accounts, txns, as_of), "customer_metric_mart")
