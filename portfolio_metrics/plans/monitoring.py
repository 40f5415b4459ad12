"""Monitoring views over the snapshot feed: overdrafts and balances by product category.

``overdraft_history`` first reduces the feed to each account's latest load per
period, so restatements and re-sent copies never double count, then keeps
overdrawn deposit accounts.  ``customer_snapshot_by_category`` is the
customer snapshot comparison (as-of month against the prior 365 days) for
every level-1 category, in long form, not only deposits and loans.
``exposure_concentration`` measures how much of each period's deposits and
loans the largest customers hold.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from portfolio_metrics import settings
from portfolio_metrics.functions.dates import lookback_start, month_start, next_month_start
from portfolio_metrics.functions.money import as_double, relative_change, sum_when
from portfolio_metrics.functions.text import normalize_level
from portfolio_metrics.operators.joins import materialize
from portfolio_metrics.operators.periods import rows_in_window, rows_on_dates, with_period
from portfolio_metrics.operators.quality import latest_load
from portfolio_metrics.sources.tables import ACCOUNT_SNAPSHOTS, read_table


def overdraft_history(accounts: DataFrame, deposit: str = settings.DEPOSIT_LABEL) -> DataFrame:
    """Per customer and period with an overdrawn deposit account: how many, and by how much (CAD and USD).

    Only the latest load of each account and period counts.  Amounts are the
    overdrawn totals as positive numbers.
    """
    rows = with_period(accounts.select("acct_id", "uen", "rpt_prd_end_dt", "load_ts", "lvl1_prod_dsc", "balance",
                                       "exg_rate_val")).filter(F.col("d").isNotNull())
    current = latest_load(rows, ["acct_id", "d"], "load_ts", ["uen", "lvl1_prod_dsc", "balance", "exg_rate_val"])
    overdrawn = current.filter((F.col("lvl1_prod_dsc") == deposit) & (F.col("balance") < 0))
    return overdrawn.groupBy("uen", "d").agg(
        F.count_distinct("acct_id").alias("n_overdrawn_accounts"),
        as_double(-F.sum("balance")).alias("overdrawn_cad"),
        as_double(-F.sum(F.col("balance") * F.col("exg_rate_val"))).alias("overdrawn_usd"),
    ).select("uen", F.col("d").alias("rpt_prd_end_dt"), "n_overdrawn_accounts", "overdrawn_cad", "overdrawn_usd")


def customer_snapshot_by_category(accounts: DataFrame, as_of: dt.date,
                                  days: int = settings.LOOKBACK_DAYS) -> DataFrame:
    """Per customer and level-1 category (as stored, NULL a group) with rows in the window:
    current-month and prior-year balances in CAD and USD, and the USD change."""
    m = month_start(as_of)
    rows = rows_in_window(accounts.select("uen", "rpt_prd_end_dt", "lvl1_prod_dsc", "balance", "exg_rate_val"),
                          lookback_start(m, days), next_month_start(as_of))
    curr = F.col("d") >= F.lit(m)
    usd = F.col("balance") * F.col("exg_rate_val")
    agg = rows.groupBy("uen", "lvl1_prod_dsc").agg(
        sum_when(curr, usd).alias("cu"), sum_when(curr, "balance").alias("cc"),
        sum_when(~curr, usd).alias("pu"), sum_when(~curr, "balance").alias("pc"),
    )
    return agg.select(
        "uen", "lvl1_prod_dsc",
        as_double("cu").alias("curr_bal_usd"), as_double("cc").alias("curr_bal_cad"),
        as_double("pu").alias("prev_bal_usd"), as_double("pc").alias("prev_bal_cad"),
        relative_change("cu", "pu").alias("bal_yoy"),
        F.lit(as_of).alias("rpt_prd_end_dt"),
    )


def overdraft_history_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return overdraft_history(read_table(spark, data_dir, ACCOUNT_SNAPSHOTS))


def customer_snapshot_by_category_job(spark: SparkSession, data_dir: str,
                                      as_of: dt.date = settings.REPORT_AS_OF) -> DataFrame:
    return customer_snapshot_by_category(read_table(spark, data_dir, ACCOUNT_SNAPSHOTS), as_of)


# Number of largest customers whose share of the portfolio is reported.
CONCENTRATION_TOP_N = 10


def exposure_concentration(accounts: DataFrame, top_n: int = CONCENTRATION_TOP_N,
                           deposit: str = settings.DEPOSIT_LABEL, loan: str = settings.LOAN_LABEL) -> DataFrame:
    """Per period: the share of deposit and of loan balances (CAD) held by the ``top_n`` largest customers.

    Only the latest load of each account and period counts.  Customers are
    ranked per period by their balance of each category (``row_number`` with the
    customer key breaking ties); rows without a customer count in the totals
    alone.  The ``<= top_n`` filter on the ranking lets Spark keep each task's
    best ``top_n`` per period before the shuffle, so the ranking step never
    holds a whole period.
    """
    rows = with_period(accounts.select("acct_id", "uen", "rpt_prd_end_dt", "load_ts", "lvl1_prod_dsc", "balance")).filter(
        F.col("d").isNotNull())
    current = latest_load(rows, ["acct_id", "d"], "load_ts", ["uen", "lvl1_prod_dsc", "balance"])
    # Stored once: the totals and both rankings read it instead of the feed.
    per_customer = materialize(current.groupBy("d", "uen").agg(
        sum_when(F.col("lvl1_prod_dsc") == deposit, "balance").alias("dep"),
        sum_when(F.col("lvl1_prod_dsc") == loan, "balance").alias("crd"),
    ), "customer_exposures")
    totals = per_customer.groupBy("d").agg(F.sum("dep").alias("dep_total"), F.sum("crd").alias("crd_total"))

    def top(col: str) -> DataFrame:
        order = Window.partitionBy("d").orderBy(F.col(col).desc(), "uen")
        ranked = per_customer.filter(F.col(col).isNotNull() & F.col("uen").isNotNull()).withColumn("__r", F.row_number().over(order))
        return ranked.filter(F.col("__r") <= top_n).groupBy("d").agg(F.sum(col).alias(f"{col}_top"))

    joined = totals.join(top("dep"), "d", "left").join(top("crd"), "d", "left")
    return joined.select(
        F.col("d").alias("rpt_prd_end_dt"),
        as_double("dep_total").alias("dep_bal_cad"), as_double("dep_top").alias("dep_top_cad"),
        F.try_divide(as_double("dep_top"), F.when(F.col("dep_total") != 0, as_double("dep_total"))).alias("dep_top_share"),
        as_double("crd_total").alias("crd_bal_cad"), as_double("crd_top").alias("crd_top_cad"),
        F.try_divide(as_double("crd_top"), F.when(F.col("crd_total") != 0, as_double("crd_total"))).alias("crd_top_share"),
    )


def exposure_concentration_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return exposure_concentration(read_table(spark, data_dir, ACCOUNT_SNAPSHOTS))


def balance_change_bridge(accounts: DataFrame, prev: dt.date, curr: dt.date) -> DataFrame:
    """Per product category: what changed the balances between two dates (CAD).

    An account was ``opened`` or ``closed`` in between, or it stayed and has
    ``grown``, ``declined`` or is ``unchanged``.  Its latest load at each date
    counts, with a NULL balance as 0.  Its category is that of the later date it
    appears at, in small letters and without outer spaces.
    """
    rows = rows_on_dates(accounts.select("acct_id", "rpt_prd_end_dt", "load_ts", "lvl1_prod_dsc", "balance"), [prev, curr])
    loaded = latest_load(rows, ["acct_id", "d"], "load_ts", ["lvl1_prod_dsc", "balance"])
    balance, at_end = F.coalesce("balance", F.lit(0)), F.col("d") == F.lit(curr)
    per_account = loaded.groupBy("acct_id").agg(
        F.max(F.when(~at_end, balance)).alias("prev"), F.max(F.when(at_end, balance)).alias("curr"),
        normalize_level(F.max_by("lvl1_prod_dsc", "d")).alias("category"))
    driver = (F.when(F.col("prev").isNull(), "opened").when(F.col("curr").isNull(), "closed")
              .when(F.col("curr") > F.col("prev"), "grown").when(F.col("curr") < F.col("prev"), "declined")
              .otherwise("unchanged"))
    sums = per_account.groupBy("category", driver.alias("driver")).agg(
        F.count(F.lit(1)).alias("n_accounts"),
        F.coalesce(F.sum("prev"), F.lit(0)).alias("p"), F.coalesce(F.sum("curr"), F.lit(0)).alias("c"))
    return sums.select("category", "driver", "n_accounts", as_double("p").alias("balance_prev"),
                       as_double("c").alias("balance_curr"), as_double(F.col("c") - F.col("p")).alias("balance_change"))


def balance_change_bridge_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return balance_change_bridge(read_table(spark, data_dir, ACCOUNT_SNAPSHOTS), *settings.BRIDGE_DATES)


def revolving_credit_utilisation(accounts: DataFrame) -> DataFrame:
    """Per customer and period: limits of cards and credit lines, the amount drawn and the share used.

    Only the latest load of each account and period counts.  An account's limit
    is its card limit, else its authorised amount; accounts without a limit or
    a balance are left out.
    """
    rows = with_period(accounts.select("acct_id", "uen", "rpt_prd_end_dt", "load_ts", "rvlvr_ind", "tsys_corp_limit",
                                       "original_auth_amt", "balance")).filter(F.col("d").isNotNull())
    current = latest_load(rows, ["acct_id", "d"], "load_ts",
                          ["uen", "rvlvr_ind", "tsys_corp_limit", "original_auth_amt", "balance"])
    limit = F.coalesce("tsys_corp_limit", "original_auth_amt")
    lines = current.filter(F.col("uen").isNotNull() & (F.upper(F.trim("rvlvr_ind")) == "Y")).select(
        "uen", "d", limit.alias("limit"), "balance").filter(F.col("limit").isNotNull() & F.col("balance").isNotNull())
    totals = lines.groupBy("uen", "d").agg(
        as_double(F.sum("limit")).alias("limit_total"), as_double(F.sum("balance")).alias("drawn_total"),
        F.count(F.lit(1)).alias("n_accounts"), F.count_if(F.col("balance") > F.col("limit")).alias("n_over_limit"))
    used = F.try_divide("drawn_total", "limit_total")
    return totals.select("uen", F.col("d").alias("rpt_prd_end_dt"), "limit_total", "drawn_total", used.alias("utilisation"),
                         "n_accounts", "n_over_limit")


def revolving_credit_utilisation_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return revolving_credit_utilisation(read_table(spark, data_dir, ACCOUNT_SNAPSHOTS))
