"""Product offers and loyalty: what customers lack, in which order they take products, how long they keep them.

Customers who hold the same products, or took them in the same order, are
counted together first.  All comparisons between products then run on these few
groups, never on pairs of rows of one customer.
"""

from __future__ import annotations

import datetime as dt
import functools

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from portfolio_metrics import settings
from portfolio_metrics.functions.dates import month_start, next_month_start
from portfolio_metrics.operators.joins import join_per_key, materialize
from portfolio_metrics.operators.periods import rows_in_window, with_period
from portfolio_metrics.sources.tables import ACCOUNT_SNAPSHOTS, read_table

# Products suggested to each customer.
SUGGESTIONS = 3

# A path is common if at least one customer in this many follows it.
COMMON_PATH_ONE_IN = 500


def cross_sell_candidates(accounts: DataFrame, as_of: dt.date, top_n: int = SUGGESTIONS) -> DataFrame:
    """Per customer: the ``top_n`` products it lacks that holders of one of its products most often have.

    ``score`` is the largest share, over the customer's products, of that
    product's holders who also have the suggested one; ``based_on`` names the
    product it comes from.  Products held in the as-of month count.
    """
    rows = rows_in_window(accounts.select("uen", "prod_cd", "rpt_prd_end_dt"), month_start(as_of), next_month_start(as_of))
    held = F.array_sort(F.collect_set("prod_cd"))
    customers = materialize(rows.filter(F.col("uen").isNotNull()).groupBy("uen").agg(held.alias("held")), "product_holdings")
    groups = customers.groupBy("held").agg(F.count(F.lit(1)).alias("n"))

    one = groups.select("held", "n", F.explode("held").alias("based_on"))
    both = one.select("based_on", "n", F.explode("held").alias("prod_cd")).groupBy("based_on", "prod_cd").agg(F.sum("n").alias("n_both"))
    holders = both.filter(F.col("based_on") == F.col("prod_cd")).select("based_on", F.col("n_both").alias("n_holders"))
    shares = both.join(holders, "based_on").select("based_on", "prod_cd", (F.col("n_both") / F.col("n_holders")).alias("share"))

    lacking = one.join(shares, "based_on").filter(~F.array_contains("held", F.col("prod_cd")))
    # The smallest product of those with the largest share: the least of (-share, product).
    best = lacking.groupBy("held", "prod_cd").agg(F.min(F.struct((-F.col("share")).alias("minus"), "based_on")).alias("best"))
    order = Window.partitionBy("held").orderBy("best.minus", "prod_cd")
    offers = best.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= top_n).select(
        "held", "rank", "prod_cd", (-F.col("best.minus")).alias("score"), F.col("best.based_on").alias("based_on"))
    return join_per_key(customers, offers, ["held"], "product_offers", how="inner").select("uen", "rank", "prod_cd", "score", "based_on")


def first_taken(accounts: DataFrame) -> DataFrame:
    """Per customer: its products with the month it first had each, as ``steps`` in order of time.

    Months are numbered within the customer, so equal orders are equal values
    whatever the dates.
    """
    rows = with_period(accounts.select("uen", "prod_cd", "rpt_prd_end_dt")).filter(F.col("d").isNotNull() & F.col("uen").isNotNull())
    firsts = rows.groupBy("uen", "prod_cd").agg(F.trunc(F.min("d"), "month").alias("month"))
    taken = firsts.groupBy("uen").agg(F.array_sort(F.collect_list(F.struct("month", "prod_cd"))).alias("taken"))
    months = F.array_distinct(F.transform("taken", lambda t: t["month"]))
    return taken.select("uen", F.transform("taken", lambda t: F.struct(
        F.array_position(months, t["month"]).cast("int").alias("step"), t["prod_cd"].alias("prod_cd"))).alias("steps"))


def product_paths(accounts: DataFrame, one_in: int = COMMON_PATH_ONE_IN) -> DataFrame:
    """Orders of two or more products that at least one customer in ``one_in`` took in successive months.

    Paths grow by one product a round.  Each row holds a path, the products
    taken later by some customers who follow it, and their number; rows that
    agree in both are one.  Only common paths are continued, since no longer
    path has more customers.  There are at most as many rounds as products.
    """
    orders = materialize(first_taken(accounts).groupBy("steps").agg(F.count(F.lit(1)).alias("n")), "product_orders")
    customers = orders.agg(F.coalesce(F.sum("n"), F.lit(0))).first()[0]
    none_yet = F.array().cast("array<string>")
    open_paths, common = orders.select(none_yet.alias("path"), F.col("steps").alias("later"), "n"), []
    while True:
        longer = open_paths.select("path", "later", "n", F.explode("later").alias("next")).select(
            F.array_append("path", F.col("next.prod_cd")).alias("path"), F.col("path").alias("start"),
            F.filter("later", lambda s: s["step"] > F.col("next.step")).alias("later"), "n")
        grown = materialize(longer.groupBy("path", "start", "later").agg(F.sum("n").alias("n")), "longer_paths")
        found = materialize(grown.groupBy("path", "start").agg(F.sum("n").alias("n_customers")).filter(
            F.col("n_customers") * one_in >= customers), "common_paths")
        if found.isEmpty():
            break
        common.append(found)
        open_paths = grown.drop("start").join(found.select("path"), "path", "left_semi")

    steps = [_with_share_of_start(found, before) for before, found in zip(common, common[1:])]
    empty = orders.select(none_yet.alias("path"), F.lit(0).cast("bigint").alias("n_customers"), F.lit(0.0).alias("next_share")).limit(0)
    return functools.reduce(DataFrame.unionByName, steps, empty).select(
        F.array_join("path", " > ").alias("path"), F.size("path").alias("n_products"), "n_customers",
        (F.col("n_customers") / F.lit(customers)).alias("share"), "next_share")


def _with_share_of_start(found: DataFrame, before: DataFrame) -> DataFrame:
    starts = before.select(F.col("path").alias("start"), F.col("n_customers").alias("n_start"))
    return found.join(starts, "start").select("path", "n_customers", (F.col("n_customers") / F.col("n_start")).alias("next_share"))


def _months_between(first: Column, last: Column) -> Column:
    return (F.year(last) - F.year(first)) * 12 + F.month(last) - F.month(first)


def product_retention(accounts: DataFrame, as_of: dt.date) -> DataFrame:
    """Per product and account age in months: accounts at risk, accounts closed at that age, share still open.

    This is the survival curve for accounts that enter the feed at different
    ages and of which many have not closed yet: each counts only at the ages at
    which the feed shows it.  An account whose last period lies before the as-of
    month has closed.  Its product is that of its latest load.
    """
    rows = with_period(accounts.select("acct_id", "prod_cd", "ac_open_dt", "load_ts", "rpt_prd_end_dt")).filter(F.col("d") <= F.lit(as_of))
    per_account = rows.groupBy("acct_id").agg(
        F.min("d").alias("first"), F.max("d").alias("last"), F.least(F.min("d"), F.min("ac_open_dt")).alias("opened"),
        F.max_by("prod_cd", "load_ts").alias("prod_cd"))
    ages = per_account.select("prod_cd", _months_between(F.col("opened"), F.col("first")).alias("entered"),
                              _months_between(F.col("opened"), F.col("last")).alias("left"),
                              (F.col("last") < F.lit(month_start(as_of))).cast("int").alias("closed"))
    # An account is at risk from the age it enters at to the one it leaves at: +1 there, -1 a month after.
    changes = ages.select("prod_cd", F.explode(F.array(
        F.struct(F.col("entered").alias("age"), F.lit(1).alias("change"), F.lit(0).alias("closed")),
        F.struct(F.col("left").alias("age"), F.lit(0).alias("change"), F.col("closed").alias("closed")),
        F.struct((F.col("left") + 1).alias("age"), F.lit(-1).alias("change"), F.lit(0).alias("closed")))).alias("c"))
    by_age = changes.groupBy("prod_cd", "c.age").agg(F.sum("c.change").alias("change"), F.sum("c.closed").alias("n_closed"))

    in_order = Window.partitionBy("prod_cd").orderBy("age")
    so_far = in_order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    until = F.coalesce(F.lead("age").over(in_order) - 1, F.col("age"))
    at_risk = by_age.select("prod_cd", "age", F.sum("change").over(so_far).alias("n_at_risk"), "n_closed", until.alias("until"))
    every_age = at_risk.filter(F.col("n_at_risk") > 0).withColumn("age_months", F.explode(F.sequence("age", "until"))).withColumn(
        "n_closed", F.when(F.col("age_months") == F.col("age"), F.col("n_closed")).otherwise(0))
    kept = F.product(1 - F.col("n_closed") / F.col("n_at_risk")).over(
        Window.partitionBy("prod_cd").orderBy("age_months").rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return every_age.select("prod_cd", "age_months", "n_at_risk", "n_closed", kept.alias("share_open"))


def cross_sell_candidates_job(spark: SparkSession, data_dir: str, as_of: dt.date = settings.REPORT_AS_OF) -> DataFrame:
    return cross_sell_candidates(read_table(spark, data_dir, ACCOUNT_SNAPSHOTS), as_of)


def product_paths_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return product_paths(read_table(spark, data_dir, ACCOUNT_SNAPSHOTS))


def product_retention_job(spark: SparkSession, data_dir: str, as_of: dt.date = settings.FEED_END) -> DataFrame:
    return product_retention(read_table(spark, data_dir, ACCOUNT_SNAPSHOTS), as_of)
