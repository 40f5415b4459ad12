"""Properties that a single SQL statement cannot state: sketch accuracy, merge order, restarts."""

from __future__ import annotations

import datetime as dt
import math
import os

import pytest
from pyspark.sql import functions as F

from portfolio_metrics.plans import audit, feed, portfolio, snapshot
from portfolio_metrics.sources.sinks import feed_scoped_name, output_path
from portfolio_metrics.sources.tables import read_table
from portfolio_metrics.streaming import ingest
from portfolio_metrics.streaming.ingest import ingest_snapshots, ingest_transaction_totals
from tests.support import assert_same_rows, duck_views

DATE_SQL = ("CASE WHEN regexp_full_match(rpt_prd_end_dt, '[0-9]{4}-[0-9]{2}-[0-9]{2}') "
            "THEN TRY_CAST(rpt_prd_end_dt AS DATE) END")


def test_approx_customers_within_five_percent(spark, data_root):
    data_dir = f"{data_root}/sf0.01"
    got = {(r[0], r[1]): r[2] for r in portfolio.approx_customers_by_product_job(spark, data_dir).collect()}
    exact = duck_views(data_dir).execute(
        f"SELECT {DATE_SQL} AS d, lvl1_prod_dsc, count(DISTINCT uen) FROM account_snapshots "
        f"WHERE uen IS NOT NULL AND {DATE_SQL} IS NOT NULL GROUP BY 1, 2").fetchall()
    assert set(got) == {(r[0], r[1]) for r in exact}
    for d, cat, n in exact:
        assert abs(got[(d, cat)] - n) <= 0.05 * n, (d, cat, got[(d, cat)], n)


def test_approx_quantiles_within_rank_tolerance(spark, data_root):
    data_dir = f"{data_root}/sf0.01"
    got = {r[0]: r for r in portfolio.approx_balance_quantiles_job(spark, data_dir).collect()}
    per_customer = duck_views(data_dir).execute(
        f"SELECT d, list(x ORDER BY x) FROM (SELECT {DATE_SQL} AS d, uen, CAST(sum(balance) AS DOUBLE) AS x "
        f"FROM account_snapshots WHERE lvl1_prod_dsc = 'deposits' GROUP BY 1, 2) "
        f"WHERE d IS NOT NULL AND x IS NOT NULL GROUP BY d").fetchall()
    assert set(got) == {d for d, _ in per_customer}
    for d, xs in per_customer:
        n = len(xs)
        row = got[d]
        assert row["n_customers"] == n
        for q, value in ((0.5, row["p50"]), (0.9, row["p90"])):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, x in enumerate(xs) if math.isclose(x, value, rel_tol=1e-12, abs_tol=1e-9)]
            assert ranks and min(abs(r - target) for r in ranks) <= 0.01 * n + 1e-9, (d, q, value)


def _merged_rows(df):
    return df.orderBy("acct_id", "rpt_prd_end_dt").collect()


def test_restatement_merge_ignores_order_batching_and_reruns(spark, data_root):
    accounts = read_table(spark, f"{data_root}/odd", "account_snapshots")
    ranked = accounts.withColumn("part", F.abs(F.hash("acct_id", "load_ts")) % 3)
    parts = [ranked.filter(F.col("part") == i).drop("part") for i in range(3)]
    whole = feed.current_rows(accounts)

    def merge_all(order, table):
        result = None
        for i in order:
            result = feed.merge_into_current_table(spark, parts[i], table)
        return result

    forward = merge_all([0, 1, 2], "merge_forward")
    backward = merge_all([2, 1, 0, 1], "merge_backward")  # part 1 delivered twice
    assert_same_rows(_merged_rows(forward), _merged_rows(whole))
    assert_same_rows(_merged_rows(backward), _merged_rows(whole))


def _split_into_files(spark, df, folder, n):
    """Writes the rows as ``n`` Parquet files; copies of a row may land in different files."""
    keyed = df.withColumn("__f", F.abs(F.hash(F.monotonically_increasing_id())) % n)
    for i in range(n):
        keyed.filter(F.col("__f") == i).drop("__f").coalesce(1).write.mode("overwrite").parquet(f"{folder}/part{i}")
    return [f"{folder}/part{i}" for i in range(n)]


def test_stream_ingest_survives_restart_and_drops_cross_batch_copies(spark, data_root, scratch_dir):
    accounts = read_table(spark, f"{data_root}/odd", "account_snapshots")
    staged = _split_into_files(spark, accounts, f"{scratch_dir}/staged", 4)
    landing = f"{scratch_dir}/landing"
    os.makedirs(landing)
    table, checkpoint = f"{scratch_dir}/table", f"{scratch_dir}/checkpoint"

    def land(i):
        for name in os.listdir(staged[i]):
            if name.endswith(".parquet"):
                os.link(f"{staged[i]}/{name}", f"{landing}/batch{i}-{name}")

    land(0)
    land(1)
    ingest_snapshots(spark, landing, table, checkpoint, max_files_per_trigger=1)
    land(2)
    land(3)
    result = ingest_snapshots(spark, landing, table, checkpoint, max_files_per_trigger=1)
    expected = duck_views(f"{data_root}/odd").execute(
        f"SELECT DISTINCT *, {DATE_SQL} AS period FROM account_snapshots").fetchall()
    assert_same_rows(result.collect(), expected)


def test_transaction_totals_update_late_months(spark, data_root, scratch_dir):
    txns = read_table(spark, f"{data_root}/odd", "incoming_txn_monthly")
    staged = _split_into_files(spark, txns, f"{scratch_dir}/staged", 3)
    landing = f"{scratch_dir}/landing"
    os.makedirs(landing)
    rows, totals, checkpoint = (f"{scratch_dir}/rows", f"{scratch_dir}/totals", f"{scratch_dir}/checkpoint")
    for i in range(3):
        for name in os.listdir(staged[i]):
            if name.endswith(".parquet"):
                os.link(f"{staged[i]}/{name}", f"{landing}/batch{i}-{name}")
        result = ingest_transaction_totals(spark, landing, rows, totals, checkpoint, max_files_per_trigger=1)
    expected = duck_views(f"{data_root}/odd").execute(
        f"SELECT uen, d, CAST(sum(sum_credit_trans1) AS DOUBLE), CAST(sum(sum_credit_trans1 * exg_rate_val) AS DOUBLE), "
        f"count(*) FROM (SELECT *, {DATE_SQL} AS d FROM (SELECT DISTINCT * FROM incoming_txn_monthly)) "
        f"WHERE d IS NOT NULL GROUP BY uen, d").fetchall()
    assert_same_rows(result.collect(), expected)


def test_backfill_rerun_of_one_month_replaces_only_that_month(spark, data_root):
    data_dir = f"{data_root}/sf0.001"
    full = snapshot.customer_snapshot_backfill_job(spark, data_dir)
    before = full.groupBy("rpt_prd_end_dt").count().orderBy("rpt_prd_end_dt").collect()
    assert len(before) == 12
    again = snapshot.customer_snapshot_backfill_job(spark, data_dir, dt.date(2024, 6, 30), dt.date(2024, 6, 30))
    assert again.groupBy("rpt_prd_end_dt").count().collect() == [r for r in before if r["rpt_prd_end_dt"] == dt.date(2024, 6, 30)]
    stored = spark.read.parquet(output_path(spark, feed_scoped_name("customer_snapshot_history", data_dir)))
    assert stored.groupBy("rpt_prd_end_dt").count().orderBy("rpt_prd_end_dt").collect() == before


@pytest.mark.parametrize("job,feed", [(ingest.snapshot_stream_ingest_job, "account_snapshots"), (ingest.txn_stream_monthly_totals_job, "incoming_txn_monthly")])
def test_streams_read_folders_of_files(spark, data_root, scratch_dir, job, feed):
    spark.read.parquet(f"{data_root}/sf0.001/{feed}.parquet").repartition(3).write.parquet(f"{scratch_dir}/{feed}.parquet")
    assert_same_rows(job(spark, scratch_dir).collect(), job(spark, f"{data_root}/sf0.001").collect())


def test_transaction_audit_comes_back_in_date_order(spark, data_root):
    dates = [r["rpt_prd_end_dt"] for r in audit.audit_transactions_job(spark, f"{data_root}/sf0.01").collect()]
    assert dates and dates == sorted(dates)
    assert min(dates) >= dt.date(2023, 9, 30) and max(dates) <= dt.date(2024, 9, 30)
