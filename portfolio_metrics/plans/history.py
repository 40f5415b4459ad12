"""Balance histories: without gaps per account, and at constant exchange rates per customer."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from portfolio_metrics import settings
from portfolio_metrics.functions.money import as_double, sum_when
from portfolio_metrics.operators.joins import join_per_key
from portfolio_metrics.operators.months import fill_months
from portfolio_metrics.operators.periods import with_period
from portfolio_metrics.operators.quality import latest_load
from portfolio_metrics.sources.tables import ACCOUNT_SNAPSHOTS, EXCHANGE_RATES, read_table

# Currency of accounts without one.
HOME_CURRENCY = "CAD"


def complete_balance_history(accounts: DataFrame) -> DataFrame:
    """Per account and month between its first and last one: its balance, or the last one known before.

    The balance, its customer and its date come from the account's latest row
    with a balance (by date, then by load).  ``is_filled`` marks months that
    take them from an earlier month.  Months before the first known balance
    have none.
    """
    rows = with_period(accounts.select("acct_id", "uen", "rpt_prd_end_dt", "load_ts", "balance")).filter(F.col("d").isNotNull())
    known = F.when(F.col("balance").isNotNull(), F.struct("d", "load_ts", "uen", "balance"))
    monthly = rows.groupBy("acct_id", F.trunc("d", "month").alias("month")).agg(F.max(known).alias("known"))
    return fill_months(monthly, ["acct_id"], carry=["known"]).select(
        "acct_id", F.last_day("month").alias("rpt_prd_end_dt"), "known.uen", as_double("known.balance").alias("balance"),
        F.col("known.d").alias("source_dt"), F.coalesce(F.col("known.d") < F.col("month"), F.lit(False)).alias("is_filled"))


def currency_code(ccy: str) -> Column:
    """Currency codes compare in capitals and without outer spaces."""
    return F.upper(F.trim(ccy))


def usd_rates_as_of(wanted: DataFrame, rates: DataFrame) -> DataFrame:
    """Adds to each row of (``ccy``, ``day``) the rate to USD last known on that day, as ``usd``.

    Of several rates for one day, the one published last counts.  Rates of 0 or
    less are no rates.  A USD amount needs none; other currencies without a
    rate so far get NULL.  ``wanted`` should hold each pair once: it is sorted
    together with the rates, one currency to a task.
    """
    daily = (rates.filter(F.col("usd_per_unit") > 0).groupBy(currency_code("ccy").alias("ccy"), F.col("rate_dt").alias("day"))
                  .agg(F.max_by("usd_per_unit", F.struct("published_ts", "rate_id")).alias("rate")))
    both = daily.withColumn("asked", F.lit(False)).unionByName(wanted.withColumn("asked", F.lit(True)), allowMissingColumns=True)
    known = F.last("rate", ignorenulls=True).over(
        Window.partitionBy("ccy").orderBy("day").rangeBetween(Window.unboundedPreceding, Window.currentRow))
    return both.withColumn("usd", F.when(F.col("ccy") == "USD", F.lit(1)).otherwise(known)).filter("asked").drop("asked", "rate")


def constant_rate_history(accounts: DataFrame, rates: DataFrame, rate_date: dt.date,
                          deposit: str = settings.DEPOSIT_LABEL, loan: str = settings.LOAN_LABEL) -> DataFrame:
    """Per customer and period: balances at the rates of the time and at those of ``rate_date``, in USD and CAD.

    Amounts at one day's rates change only by what customers did; the rest of
    a change is currency movement.  Only the latest load of each account and
    period counts.  The rates needed follow from the few different currencies
    and dates of the feed, so they are looked up once and joined as a small table.
    """
    rows = with_period(accounts.select("acct_id", "uen", "rpt_prd_end_dt", "load_ts", "lvl1_prod_dsc", "balance", "ccy")).filter(
        F.col("d").isNotNull()).withColumn("ccy", F.coalesce(currency_code("ccy"), F.lit(HOME_CURRENCY)))

    home, restated = F.lit(HOME_CURRENCY), F.lit(rate_date)
    lookups = {"then": (F.col("ccy"), F.col("d")), "restated": (F.col("ccy"), restated),
               "home_then": (home, F.col("d")), "home_restated": (home, restated)}
    pairs = rows.select("ccy", "d").distinct().select(
        F.col("ccy").alias("of_ccy"), "d",
        F.explode(F.array(*[F.struct(F.lit(k).alias("use"), c.alias("ccy"), day.alias("day")) for k, (c, day) in lookups.items()])).alias("w"))
    found = usd_rates_as_of(pairs.select("of_ccy", "d", "w.*"), rates)
    per_pair = found.groupBy(F.col("of_ccy").alias("ccy"), "d").agg(
        *[F.max(F.when(F.col("use") == k, F.col("usd"))).alias(k) for k in lookups])

    current = latest_load(rows, ["acct_id", "d"], "load_ts", ["uen", "lvl1_prod_dsc", "balance", "ccy"])
    priced = join_per_key(current, per_pair, ["ccy", "d"], "period_rates")
    sums, kinds = [F.max("home_then").alias("home_then"), F.max("home_restated").alias("home_restated")], {"dep": deposit, "crd": loan}
    for kind, label in kinds.items():
        sums += [sum_when(F.col("lvl1_prod_dsc") == label, F.col("balance") * F.col(use)).alias(f"{kind}_{use}") for use in ("then", "restated")]
    totals = priced.groupBy("uen", "d").agg(*sums)
    columns = [as_double(f"{kind}_{use}").alias(f"{kind}_usd_{use}") if unit == "usd" else
               F.try_divide(as_double(f"{kind}_{use}"), as_double(f"home_{use}")).alias(f"{kind}_cad_{use}")
               for kind in kinds for unit in ("usd", "cad") for use in ("then", "restated")]
    return totals.select("uen", F.col("d").alias("rpt_prd_end_dt"), *columns)


def complete_balance_history_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return complete_balance_history(read_table(spark, data_dir, ACCOUNT_SNAPSHOTS))


def constant_rate_history_job(spark: SparkSession, data_dir: str,
                              rate_date: dt.date = settings.RESTATEMENT_RATE_DATE) -> DataFrame:
    return constant_rate_history(read_table(spark, data_dir, ACCOUNT_SNAPSHOTS),
                                 read_table(spark, data_dir, EXCHANGE_RATES), rate_date)
