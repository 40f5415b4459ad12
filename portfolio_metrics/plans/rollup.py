"""The draft per-customer roll-up: two-rate conversion, changes and product counts.

Each roll-up row carries its own currency and two conversion rates (to USD and
to CAD), previous-year values and a comma-separated product list.  All reports
here keep one output row per input row and need no shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from portfolio_metrics.functions.lists import count_listed_items, share
from portfolio_metrics.functions.money import convert_two_rates, percent_change
from portfolio_metrics.sources.tables import CUSTOMER_ROLLUP, read_table

RATE_ARGS = ("currency", "conversion_rate_to_usd", "conversion_rate_to_cad")


def _converted(amount: str, target: str) -> Column:
    return convert_two_rates(amount, *RATE_ARGS, target=target)


def two_rate_conversion(rollup: DataFrame) -> DataFrame:
    """Per roll-up row: deposit and credit balances in USD and CAD from the row's two rates."""
    return rollup.select(
        "uen", "rpt_prd_end_dt", "currency",
        _converted("deposit_balance", "USD").alias("dep_bal_curr_usd"),
        _converted("deposit_balance", "CAD").alias("dep_bal_curr_cad"),
        _converted("credit_balance", "USD").alias("crd_bal_curr_usd"),
        _converted("credit_balance", "CAD").alias("crd_bal_curr_cad"),
    )


def listed_product_count(rollup: DataFrame) -> DataFrame:
    """Per roll-up row: number of listed products and penetration against the catalogue size."""
    cnt = count_listed_items("current_products")
    return rollup.select("uen", "rpt_prd_end_dt", "current_products", cnt.alias("prod_cnt"),
                         share(cnt, "total_possible_products").alias("prod_pen"))


def draft_summary_mapping(rollup: DataFrame) -> DataFrame:
    """The draft customer summary: converted balances, prior values, percent changes and products."""
    dep_usd, dep_cad = _converted("deposit_balance", "USD"), _converted("deposit_balance", "CAD")
    crd_usd, crd_cad = _converted("credit_balance", "USD"), _converted("credit_balance", "CAD")
    cnt = count_listed_items("current_products")
    p = F.col
    return rollup.select(
        "uen", "rpt_prd_end_dt",
        dep_usd.alias("dep_bal_curr_usd"), dep_cad.alias("dep_bal_curr_cad"),
        p("prev_deposit_balance_usd").alias("dep_bal_prev_usd"), p("prev_deposit_balance_cad").alias("dep_bal_prev_cad"),
        percent_change(dep_usd, "prev_deposit_balance_usd").alias("dep_bal_yoy_change_usd"),
        percent_change(dep_cad, "prev_deposit_balance_cad").alias("dep_bal_yoy_change_cad"),
        crd_usd.alias("crd_bal_curr_usd"), crd_cad.alias("crd_bal_curr_cad"),
        p("prev_credit_balance_usd").alias("crd_bal_prev_usd"), p("prev_credit_balance_cad").alias("crd_bal_prev_cad"),
        percent_change(crd_usd, "prev_credit_balance_usd").alias("crd_bal_yoy_change_usd"),
        percent_change(crd_cad, "prev_credit_balance_cad").alias("crd_bal_yoy_change_cad"),
        p("incoming_txn_usd").alias("inc_txn_vol_curr_usd"), p("incoming_txn_cad").alias("inc_txn_vol_curr_cad"),
        p("prev_incoming_txn_usd").alias("inc_txn_vol_prev_usd"), p("prev_incoming_txn_cad").alias("inc_txn_vol_prev_cad"),
        percent_change("incoming_txn_usd", "prev_incoming_txn_usd").alias("inc_txn_vol_yoy_change_usd"),
        percent_change("incoming_txn_cad", "prev_incoming_txn_cad").alias("inc_txn_vol_yoy_change_cad"),
        cnt.alias("prod_cnt"),
        share(cnt, "total_possible_products").alias("prod_pen"),
    )


def two_rate_conversion_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return two_rate_conversion(read_table(spark, data_dir, CUSTOMER_ROLLUP))


def listed_product_count_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return listed_product_count(read_table(spark, data_dir, CUSTOMER_ROLLUP))


def draft_summary_mapping_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return draft_summary_mapping(read_table(spark, data_dir, CUSTOMER_ROLLUP))
