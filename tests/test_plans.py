"""Physical plans: pushed-down period filters, pruned reads, no Python evaluation, few shuffles."""

from __future__ import annotations

import contextlib
import datetime as dt
import io

from portfolio_metrics.plans import currency, feed, latest, portfolio, snapshot, transactions
from portfolio_metrics.sources.tables import read_table

AS_OF = dt.date(2024, 12, 31)


def _explain(df, mode: str) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode=mode)
    return out.getvalue()


def _plan(df) -> str:
    return _explain(df, "simple")


def _formatted(df) -> str:
    return _explain(df, "formatted")


def test_customer_snapshot_single_scan_shape(spark, data_root):
    accounts = read_table(spark, f"{data_root}/sf0.001", "account_snapshots")
    df = snapshot.customer_snapshot(accounts, AS_OF)
    text = _formatted(df)
    assert "GreaterThanOrEqual(rpt_prd_end_dt,2023-12-02)" in text
    assert "LessThan(rpt_prd_end_dt,2025-01-01)" in text
    assert "ReadSchema: struct<uen:string>" in text
    assert "BatchEvalPython" not in text and "ArrowEvalPython" not in text


def test_backfill_moves_repeated_rows_before_it_groups_them(spark, data_root):
    accounts = read_table(spark, f"{data_root}/sf0.001", "account_snapshots")
    plan = _plan(snapshot.customer_snapshot_history(accounts, [dt.date(2024, 5, 31), dt.date(2024, 6, 30)]))
    above = plan[: plan.index("Union")]
    assert above.rindex("Exchange") > above.rindex("HashAggregate")


def test_window_reports_push_month_ranges(spark, data_root):
    accounts = read_table(spark, f"{data_root}/sf0.001", "account_snapshots")
    text = _formatted(currency.currency_balances(accounts, AS_OF))
    assert "GreaterThanOrEqual(rpt_prd_end_dt,2024-12-01)" in text and "LessThan(rpt_prd_end_dt,2025-01-01)" in text
    assert "fcy_purpose" not in text


def test_reports_stay_in_the_jvm(spark, data_root):
    data_dir = f"{data_root}/sf0.001"
    accounts = read_table(spark, data_dir, "account_snapshots")
    txns = read_table(spark, data_dir, "incoming_txn_monthly")
    for df in (latest.latest_period_report(accounts), portfolio.product_adoption(accounts),
               transactions.running_transaction_total(txns), transactions.txn_long_to_wide(txns, AS_OF)):
        plan = _plan(df)
        assert "EvalPython" not in plan and "PythonUDF" not in plan


def test_latest_period_report_partitions_raw_rows_only_once(spark, data_root):
    accounts = read_table(spark, f"{data_root}/sf0.001", "account_snapshots")
    plan = _plan(latest.latest_period_report(accounts))
    # one exchange on (customer, date, product) for the raw rows, one on customer for the folded rows
    assert plan.count("Exchange hashpartitioning") == 2, plan


def test_top_customers_are_limited_before_the_shuffle(spark, data_root):
    from portfolio_metrics.plans.monitoring import exposure_concentration

    accounts = read_table(spark, f"{data_root}/sf0.001", "account_snapshots")
    plan = _plan(exposure_concentration(accounts))
    assert "WindowGroupLimit" in plan and "Partial" in plan


def test_small_per_key_sides_leave_the_rows_in_place(spark, data_root):
    from portfolio_metrics.plans.activity import trailing_total

    activity = read_table(spark, f"{data_root}/sf0.001", "activity_metrics")
    plan = _plan(trailing_total(activity, dt.date(2023, 12, 2)))
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan


def test_merging_one_month_reads_only_its_partition(spark, data_root, scratch_dir):
    delivery = spark.read.parquet(f"{data_root}/sf0.001/account_snapshots.parquet")
    table = f"{scratch_dir}/current"
    feed.current_rows(delivery).write.partitionBy("rpt_prd_end_dt").parquet(table)
    stored = spark.read.schema(feed.CURRENT_TABLE_DDL).parquet(table)
    merged = feed.merge_delivery(stored, delivery.filter("rpt_prd_end_dt = '2024-09-30'"))
    filters = [line for line in _formatted(merged).splitlines() if line.startswith("PartitionFilters")]
    assert len(filters) == 1 and "2024-09-30" in filters[0]
    assert [r[0].isoformat() for r in merged.select("rpt_prd_end_dt").distinct().collect()] == ["2024-09-30"]
