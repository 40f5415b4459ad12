"""The single-pass reports against slower compositions of the general building blocks."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

from portfolio_metrics.operators import relational as R
from portfolio_metrics.operators.periods import with_period
from portfolio_metrics.plans.latest import latest_period_report
from portfolio_metrics.plans.snapshot import customer_snapshot
from portfolio_metrics.sources.tables import read_table
from tests.support import assert_same_rows

AS_OF = dt.date(2024, 12, 31)


def test_snapshot_does_not_depend_on_partitioning(spark, data_root):
    accounts = read_table(spark, f"{data_root}/odd", "account_snapshots")
    base = customer_snapshot(accounts, AS_OF).collect()
    for shuffled in (accounts.repartition(7, "acct_id"), accounts.repartition(1), accounts.repartition(13)):
        assert_same_rows(customer_snapshot(shuffled, AS_OF).collect(), base)


def test_latest_period_report_does_not_depend_on_partitioning(spark, data_root):
    accounts = read_table(spark, f"{data_root}/odd", "account_snapshots")
    assert_same_rows(latest_period_report(accounts.repartition(5, "uen")).collect(),
                     latest_period_report(accounts).collect())


def test_snapshot_equals_composition_of_building_blocks(spark, data_root):
    accounts = with_period(read_table(spark, f"{data_root}/odd", "account_snapshots"))
    current = R.filter_period(accounts, "d", AS_OF)
    prior = R.filter_prior_window(accounts, "d", AS_OF)
    cats = {"dep": "deposits", "crd": "loans"}
    cur = R.category_sums(current, "uen", "lvl1_prod_dsc", cats).withColumnsRenamed(
        {"dep_cad": "c_dep_cad", "dep_usd": "c_dep_usd", "crd_cad": "c_crd_cad", "crd_usd": "c_crd_usd"})
    prev = R.category_sums(prior, "uen", "lvl1_prod_dsc", cats).withColumnsRenamed(
        {"dep_cad": "p_dep_cad", "dep_usd": "p_dep_usd", "crd_cad": "p_crd_cad", "crd_usd": "p_crd_usd"})
    products_c = R.product_set(current, "uen", "prod_nm", out="prd_curr")
    products_p = R.product_set(prior, "uen", "prod_nm", out="prd_prev")
    keys = R.complete_keys(accounts, cur, "uen").select("uen")
    composed = R.join_metrics(keys, [cur, prev, products_c, products_p], "uen").filter(F.col("uen").isNotNull())
    def zero(c: str) -> Column:
        return F.coalesce(F.col(c), F.lit(0)).cast("double")

    expected = composed.select(
        "uen", zero("c_dep_usd"), zero("c_dep_cad"), zero("c_crd_usd"), zero("c_crd_cad"),
        zero("p_dep_usd"), zero("p_dep_cad"), zero("p_crd_usd"), zero("p_crd_cad"),
        F.coalesce("prd_curr", F.array().cast("array<string>")), F.coalesce("prd_prev", F.array().cast("array<string>")))
    got = customer_snapshot(read_table(spark, f"{data_root}/odd", "account_snapshots"), AS_OF).filter(
        F.col("uen").isNotNull()).select(
        "uen", "curr_dep_bal_usd", "curr_dep_bal_cad", "curr_crd_bal_usd", "curr_crd_bal_cad",
        "prev_dep_bal_usd", "prev_dep_bal_cad", "prev_crd_bal_usd", "prev_crd_bal_cad", "prd_curr", "prd_prev")
    assert_same_rows(got.collect(), expected.collect())
