"""Row-level account metrics under display labels.

One output row per snapshot row: the balance in USD and CAD at a single fixed
rate, changes against stand-in prior values (fixed shares of the current
amount), the customer's incoming volume per currency against a stand-in prior,
the number of filled product levels and the penetration against a catalogue
size.  There is no product filter, so deposit and credit balances are equal.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from portfolio_metrics.functions.dates import parse_iso_date
from portfolio_metrics.functions.lists import level_count, share
from portfolio_metrics.functions.money import as_double, fx_fallback, percent_change, scaled_baseline
from portfolio_metrics.operators.relational import partition_totals, relabel_columns
from portfolio_metrics.sources.tables import ACCOUNT_SNAPSHOTS, read_table

# Fixed CAD-to-USD rate of this report.
FALLBACK_RATE = 1.25
# Shares of the current amount that stand in for last year's deposit balance, credit balance and volume.
DEPOSIT_BASELINE, CREDIT_BASELINE, VOLUME_BASELINE = 0.9, 0.8, 0.85
# Number of products in the catalogue, for penetration.
CATALOGUE_SIZE = 10

# Display labels of the output columns, in output order.
DISPLAY_LABELS = {
    "uen": "Unique Identifier",
    "rpt_prd_end_dt": "Report Period End Date",
    "dep_bal_curr_usd": "Deposit Balance in USD",
    "dep_bal_curr_cad": "Deposit Balance in CAD",
    "dep_bal_yoy_change_usd": "Year-over-Year Deposit Change in USD",
    "dep_bal_yoy_change_cad": "Year-over-Year Deposit Change in CAD",
    "crd_bal_curr_usd": "Credit Balance in USD",
    "crd_bal_curr_cad": "Credit Balance in CAD",
    "crd_bal_yoy_change_usd": "Year-over-Year Credit Change in USD",
    "crd_bal_yoy_change_cad": "Year-over-Year Credit Change in CAD",
    "inc_txn_vol_curr_usd": "Incoming Transaction Volume in USD",
    "inc_txn_vol_curr_cad": "Incoming Transaction Volume in CAD",
    "inc_txn_vol_yoy_change_usd": "Year-over-Year Transaction Volume Change in USD",
    "inc_txn_vol_yoy_change_cad": "Year-over-Year Transaction Volume Change in CAD",
    "prod_cnt": "Current Product Count",
    "prod_pen": "Product Penetration",
}


def account_metrics(accounts: DataFrame, rate: float = FALLBACK_RATE, catalogue_size: int = CATALOGUE_SIZE,
                    count_null_levels: bool = False) -> DataFrame:
    """Per snapshot row: converted balances, changes, customer volume, level count and penetration.

    The customer's volume per currency (over all its rows) comes from an
    aggregate joined back on the customer, not from a window per customer.
    """
    rows = accounts.select("uen", "rpt_prd_end_dt", "ccy", "balance", "txn_vol",
                           "lvl1_prod_dsc", "lvl2_prod_dsc", "lvl3_prod_dsc", "lvl4_prod_dsc")
    rows = partition_totals(rows, "uen", {"vol_usd": ("txn_vol", F.col("ccy") == "USD"),
                                          "vol_cad": ("txn_vol", F.col("ccy") == "CAD")})
    usd = fx_fallback("balance", "ccy", "USD", rate)
    cad = fx_fallback("balance", "ccy", "CAD", rate)
    dep_prev = scaled_baseline("balance", DEPOSIT_BASELINE)
    crd_prev = scaled_baseline("balance", CREDIT_BASELINE)
    vol_prev = scaled_baseline("txn_vol", VOLUME_BASELINE)
    cnt = level_count("lvl1_prod_dsc", "lvl2_prod_dsc", "lvl3_prod_dsc", "lvl4_prod_dsc", count_nulls=count_null_levels)
    metrics = rows.select(
        "uen", parse_iso_date("rpt_prd_end_dt").alias("rpt_prd_end_dt"),
        as_double(usd).alias("dep_bal_curr_usd"), as_double(cad).alias("dep_bal_curr_cad"),
        percent_change(usd, dep_prev).alias("dep_bal_yoy_change_usd"),
        percent_change(cad, dep_prev).alias("dep_bal_yoy_change_cad"),
        as_double(usd).alias("crd_bal_curr_usd"), as_double(cad).alias("crd_bal_curr_cad"),
        percent_change(usd, crd_prev).alias("crd_bal_yoy_change_usd"),
        percent_change(cad, crd_prev).alias("crd_bal_yoy_change_cad"),
        as_double("vol_usd").alias("inc_txn_vol_curr_usd"), as_double("vol_cad").alias("inc_txn_vol_curr_cad"),
        percent_change("vol_usd", vol_prev).alias("inc_txn_vol_yoy_change_usd"),
        percent_change("vol_cad", vol_prev).alias("inc_txn_vol_yoy_change_cad"),
        cnt.alias("prod_cnt"),
        share(cnt, F.lit(catalogue_size)).alias("prod_pen"),
    )
    return relabel_columns(metrics, DISPLAY_LABELS)


def account_metrics_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return account_metrics(read_table(spark, data_dir, ACCOUNT_SNAPSHOTS))
