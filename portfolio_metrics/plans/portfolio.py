"""Portfolio-wide and per-customer period aggregates of the account snapshots.

These are the monthly series behind the reports: balances per customer and
period, portfolio totals, category penetration, product holdings and currency
exposure.  Each is a single aggregation whose grouping keys include the period,
so partial aggregation before the shuffle keeps any dominant customer from
concentrating in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from portfolio_metrics import settings
from portfolio_metrics.functions.money import as_double, sum_when
from portfolio_metrics.operators.joins import materialize
from portfolio_metrics.operators.periods import with_period
from portfolio_metrics.operators.relational import product_bag
from portfolio_metrics.sources.sinks import write_dataset
from portfolio_metrics.sources.tables import ACCOUNT_SNAPSHOTS, read_table

# Approximate distinct counts: relative standard deviation of the sketch.
DISTINCT_SKETCH_RSD = 0.01
# Approximate quantiles: sketch accuracy (rank error is at most n / accuracy).
QUANTILE_ACCURACY = 10_000


def _dated(accounts: DataFrame, *cols: str) -> DataFrame:
    """Rows with a strict period date ``d``, projected to the columns needed."""
    return with_period(accounts.select("rpt_prd_end_dt", *cols)).filter(F.col("d").isNotNull())


def customer_period_balances(accounts: DataFrame, deposit: str = settings.DEPOSIT_LABEL,
                             loan: str = settings.LOAN_LABEL) -> DataFrame:
    """Per customer and period: deposit and loan sums in CAD and USD, and row count."""
    rows = _dated(accounts, "uen", "lvl1_prod_dsc", "balance", "exg_rate_val")
    dep = F.col("lvl1_prod_dsc") == deposit
    lon = F.col("lvl1_prod_dsc") == loan
    usd = F.col("balance") * F.col("exg_rate_val")
    return rows.groupBy("uen", "d").agg(
        as_double(sum_when(dep, "balance")).alias("dep_bal_cad"),
        as_double(sum_when(dep, usd)).alias("dep_bal_usd"),
        as_double(sum_when(lon, "balance")).alias("crd_bal_cad"),
        as_double(sum_when(lon, usd)).alias("crd_bal_usd"),
        F.count(F.lit(1)).alias("n_rows"),
    ).select("uen", F.col("d").alias("rpt_prd_end_dt"), "dep_bal_cad", "dep_bal_usd",
             "crd_bal_cad", "crd_bal_usd", "n_rows")


def portfolio_period_totals(accounts: DataFrame, deposit: str = settings.DEPOSIT_LABEL,
                            loan: str = settings.LOAN_LABEL) -> DataFrame:
    """Per period: portfolio deposit and loan totals with distinct customers and accounts."""
    rows = _dated(accounts, "uen", "acct_id", "lvl1_prod_dsc", "balance", "exg_rate_val")
    dep = F.col("lvl1_prod_dsc") == deposit
    lon = F.col("lvl1_prod_dsc") == loan
    usd = F.col("balance") * F.col("exg_rate_val")
    # One row per account, and apart from it one per customer, so that neither count repeats the other's rows.
    per_account = rows.groupBy("d", "acct_id").agg(
        sum_when(dep, "balance").alias("dep_cad"), sum_when(dep, usd).alias("dep_usd"),
        sum_when(lon, "balance").alias("crd_cad"), sum_when(lon, usd).alias("crd_usd"))
    totals = per_account.groupBy("d").agg(
        as_double(F.sum("dep_cad")).alias("dep_bal_cad"), as_double(F.sum("dep_usd")).alias("dep_bal_usd"),
        as_double(F.sum("crd_cad")).alias("crd_bal_cad"), as_double(F.sum("crd_usd")).alias("crd_bal_usd"),
        F.count("acct_id").alias("n_accounts"))
    customers = _dated(accounts, "uen").select("d", "uen").distinct().groupBy("d").agg(F.count("uen").alias("n_customers"))
    return totals.join(customers, "d").select(
        F.col("d").alias("rpt_prd_end_dt"), "dep_bal_cad", "dep_bal_usd", "crd_bal_cad", "crd_bal_usd", "n_customers", "n_accounts")


def category_penetration(accounts: DataFrame) -> DataFrame:
    """Per period and level-1 category: customers holding it and their share of the period's customers.

    The distinct (period, category, customer) triples are stored once; both the
    per-category and the per-period counts read them instead of the feed.
    """
    triples = materialize(_dated(accounts, "uen", "lvl1_prod_dsc")
                          .filter(F.col("uen").isNotNull())
                          .select("d", "lvl1_prod_dsc", "uen").distinct(), "held_categories")
    by_cat = triples.groupBy("d", "lvl1_prod_dsc").agg(F.count(F.lit(1)).alias("n_customers"))
    by_period = triples.select("d", "uen").distinct().groupBy("d").agg(F.count(F.lit(1)).alias("n_all"))
    return by_cat.join(by_period, "d").select(
        F.col("d").alias("rpt_prd_end_dt"), "lvl1_prod_dsc", "n_customers",
        (F.col("n_customers") / F.col("n_all")).cast("double").alias("share"))


def approx_customers_by_product(accounts: DataFrame, rsd: float = DISTINCT_SKETCH_RSD) -> DataFrame:
    """Per period and level-1 category: a sketch estimate of distinct customers.

    HyperLogLog++ sketches merge map-side, so the shuffle carries one small
    sketch per group and partition, never the customer keys themselves.
    """
    rows = _dated(accounts, "uen", "lvl1_prod_dsc").filter(F.col("uen").isNotNull())
    return rows.groupBy("d", "lvl1_prod_dsc").agg(
        F.approx_count_distinct("uen", rsd).cast("double").alias("approx_customers"),
    ).withColumnRenamed("d", "rpt_prd_end_dt").select("rpt_prd_end_dt", "lvl1_prod_dsc", "approx_customers")


def approx_balance_quantiles(accounts: DataFrame, deposit: str = settings.DEPOSIT_LABEL,
                             accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Per period: approximate median and 90th percentile of customer deposit balances (CAD).

    Customer balances are summed first (one row per customer and period), then
    a mergeable quantile sketch per period summarises them.
    """
    rows = _dated(accounts, "uen", "lvl1_prod_dsc", "balance").filter(F.col("lvl1_prod_dsc") == deposit)
    per_customer = (rows.groupBy("d", "uen").agg(F.sum("balance").alias("x"))
                        .filter(F.col("x").isNotNull()))
    q = F.percentile_approx(F.col("x").cast("double"), [0.5, 0.9], accuracy)
    return per_customer.groupBy("d").agg(F.count(F.lit(1)).alias("n_customers"), q.alias("q")).select(
        F.col("d").alias("rpt_prd_end_dt"), "n_customers",
        F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"))


def product_holdings_by_period(accounts: DataFrame) -> DataFrame:
    """Per customer and period: distinct level-3 products held, sorted, and how many.

    Rows are first reduced to distinct (customer, period, product) triples by a
    hash aggregate, so the set is gathered from one row per product held.
    """
    triples = _dated(accounts, "uen", "lvl3_prod_dsc").select("uen", "d", "lvl3_prod_dsc").distinct()
    return triples.groupBy("uen", "d").agg(F.array_sort(F.collect_set("lvl3_prod_dsc")).alias("products")).select(
        "uen", F.col("d").alias("rpt_prd_end_dt"), "products", F.size("products").cast("int").alias("n_products"))


def product_adoption(accounts: DataFrame, sep: str = ", ") -> DataFrame:
    """Per customer and reporting date: product names held, duplicates kept, sorted and joined.

    Names are counted per (customer, date, name) before they are gathered (see
    ``product_bag``), so a customer with many accounts never gathers one entry
    per row.  Rows whose date text is malformed form a NULL-date group.
    """
    rows = with_period(accounts.select("uen", "rpt_prd_end_dt", "prod_nm"))
    bags = product_bag(rows, ["uen", "d"], "prod_nm", out="names")
    return bags.select("uen", F.col("d").alias("rpt_prd_end_date"), F.array_join("names", sep).alias("product_list"))


def distinct_projection(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Each distinct combination of the chosen columns once (NULL equals NULL)."""
    return df.select(*cols).distinct()


def currency_exposure_by_period(accounts: DataFrame) -> DataFrame:
    """Per period and stored currency code: native balance total, distinct accounts and rows."""
    rows = _dated(accounts, "ccy", "acct_id", "balance")
    return rows.groupBy("d", "ccy").agg(
        as_double(F.sum("balance")).alias("balance_native"),
        F.count_distinct("acct_id").alias("n_accounts"),
        F.count(F.lit(1)).alias("n_rows"),
    ).withColumnRenamed("d", "rpt_prd_end_dt")


def customer_latest_period(accounts: DataFrame) -> DataFrame:
    """Per customer of the feed: latest valid period (NULL if none) and distinct periods seen."""
    rows = with_period(accounts.select("uen", "rpt_prd_end_dt"))
    return rows.groupBy("uen").agg(
        F.max("d").alias("last_rpt_prd_end_dt"),
        F.count_distinct("d").alias("n_periods"),
    )


# Jobs over a data folder -------------------------------------------------------------------

def _accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, ACCOUNT_SNAPSHOTS)


def customer_period_balances_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return customer_period_balances(_accounts(spark, data_dir))


def portfolio_period_totals_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return portfolio_period_totals(_accounts(spark, data_dir))


def category_penetration_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return category_penetration(_accounts(spark, data_dir))


def approx_customers_by_product_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx_customers_by_product(_accounts(spark, data_dir))


def approx_balance_quantiles_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx_balance_quantiles(_accounts(spark, data_dir))


def product_holdings_by_period_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return product_holdings_by_period(_accounts(spark, data_dir))


def product_adoption_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Product lists per customer and date, written over the ``product_adoption`` table."""
    return write_dataset(product_adoption(_accounts(spark, data_dir)), "product_adoption")


# Columns of the distinct-combinations extract: source system, account type, category, currency.
DISTINCT_PROJECTION_COLUMNS = ("src_stm_cd", "ac_tp_cd", "lvl1_prod_dsc", "ccy")


def distinct_projection_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct source/type/category/currency combinations, written over ``distinct_projection``."""
    return write_dataset(distinct_projection(_accounts(spark, data_dir), DISTINCT_PROJECTION_COLUMNS),
                         "distinct_projection")


def currency_exposure_by_period_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return currency_exposure_by_period(_accounts(spark, data_dir))


def customer_latest_period_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return customer_latest_period(_accounts(spark, data_dir))
