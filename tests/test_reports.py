"""Hand-built edge cases for the main reports (rows made up for the tests)."""

from __future__ import annotations

import datetime as dt
import decimal

from portfolio_metrics.plans import activity
from portfolio_metrics.plans.currency import currency_balances
from portfolio_metrics.plans.latest import latest_period_report
from portfolio_metrics.plans.transactions import transaction_volume, wide_transaction_volume
from portfolio_metrics.sources.tables import (
    ACCOUNT_SNAPSHOT_COLUMNS,
    ACCOUNT_SNAPSHOTS_DDL,
    ACTIVITY_METRICS_DDL,
    INCOMING_TXN_MONTHLY_DDL,
)

D = decimal.Decimal
AS_OF = dt.date(2024, 12, 31)


def _row(uen, period, l1, l2, ccy, balance, rate="0.5000"):
    row = dict.fromkeys(ACCOUNT_SNAPSHOT_COLUMNS)
    row.update(uen=uen, rpt_prd_end_dt=period, lvl1_prod_dsc=l1, lvl2_prod_dsc=l2, ccy=ccy,
               balance=None if balance is None else D(balance), exg_rate_val=None if rate is None else D(rate),
               acct_id=1, acct_num="x", src_stm_cd="S", prod_cd="C", prod_nm="P", load_ts=dt.datetime(2025, 1, 2))
    return [row[c] for c in ACCOUNT_SNAPSHOT_COLUMNS]


def test_currency_balances_conversion_and_exclusions(spark):
    rows = [
        _row("A", "2024-12-31", "deposits", "Chequing", "USD", "100.00"),          # USD 100, CAD 200
        _row("A", "2024-12-31", "term deposits", "Term", "CAD", "10.00"),         # contains 'deposits': USD 5, CAD 10
        _row("A", "2024-12-31", "deposits", "Non-Revolving", "CAD", "999.00"),    # 'revolving' in lower level 2
        _row("A", "2024-12-31", "deposits", None, "CAD", "999.00"),               # NULL level 2 never qualifies
        _row("A", "2024-12-31", "Deposits", "Savings", "CAD", "999.00"),          # level 1 is case-sensitive
        _row("A", "2024-12-31", "loans", "Term", "usd ", "999.00"),               # unknown code converts to nothing
        _row("A", "2024-12-31", "loans", "Term", "USD", "40.00", rate="0"),       # zero rate: USD kept, CAD NULL
        _row("B", "2024-12-31", "cards", "Revolving", "CAD", "1.00"),             # current row, nothing qualifies
        _row("C", "2024-11-30", "deposits", "Savings", "CAD", "5.00"),            # not current
    ]
    got = {r["uen"]: tuple(r)[1:] for r in currency_balances(spark.createDataFrame(rows, ACCOUNT_SNAPSHOTS_DDL),
                                                             AS_OF).collect()}
    assert set(got) == {"A", "B"}
    assert got["A"] == (105.0, 210.0, 40.0, None)
    assert got["B"] == (None, None, None, None)


def test_latest_period_report_window_edges(spark):
    rows = [
        _row("A", "2024-06-30", "cards", "Revolving", "CAD", "1.00"),     # latest date of A, any category
        _row("A", "2024-06-30", "deposits", "Savings", "CAD", "10.00"),
        _row("A", "2023-07-01", "deposits", "Savings", "CAD", "20.00"),   # 365 days before: outside
        _row("A", "2023-07-02", "deposits", "Savings", "CAD", "30.00"),   # inside the trailing year
        _row("B", "bad-date", "deposits", "Savings", "CAD", "5.00"),      # no valid date: no row for B
    ]
    got = {r["uen"]: r for r in latest_period_report(spark.createDataFrame(rows, ACCOUNT_SNAPSHOTS_DDL)).collect()}
    assert set(got) == {"A"}
    a = got["A"]
    assert a["last_rpt_prd_end_dt"] == dt.date(2024, 6, 30)
    assert (a["dep_bal_cad"], a["rolling_dep_bal_cad"], a["crd_bal_cad"]) == (10.0, 40.0, None)
    assert a["dep_bal_yoy"] == (5.0 - 20.0) / 20.0 and a["crd_bal_yoy"] is None
    assert a["data_availability_indicator"] == 1 and a["rolling_prd_list"] == ["P"]


def test_wide_volume_without_the_older_months(spark):
    cols = ", ".join(f"sum_credit_trans{i} decimal(18,2)" for i in range(1, 13))
    wide = spark.createDataFrame([("A", AS_OF, *[D("1.00")] * 12), ("B", AS_OF, None, *[D("1.00")] * 11)],
                                 f"uen string, rpt_prd_end_dt date, {cols}")
    got = {r["uen"]: r for r in wide_transaction_volume(wide).collect()}
    assert (got["A"]["inc_trx_prev_cad"], got["A"]["inc_trx_prev_usd"], got["A"]["inc_trx_yoy"]) == (12.0, 9.0, None)
    assert got["B"]["inc_trx_curr_cad"] is None and got["B"]["inc_trx_prev_cad"] is None


def test_transaction_volume_keeps_customers_with_a_current_row(spark):
    t = dt.datetime(2025, 1, 3)
    txns = spark.createDataFrame([
        ("A", "2024-12-31", D("10.00"), None, 1, D("0.5000"), t),
        ("A", "2023-12-02", D("5.00"), None, 1, D("0.5000"), t),      # first day of the prior window
        ("A", "2023-12-01", D("7.00"), None, 1, D("0.5000"), t),      # one day before it
        ("B", "2024-12-31", None, None, 1, D("0.5000"), t),           # current row without an amount
        ("C", "2024-11-30", D("3.00"), None, 1, D("0.5000"), t),      # prior rows only: absent
    ], INCOMING_TXN_MONTHLY_DDL)
    got = {r["uen"]: tuple(r)[1:] for r in transaction_volume(txns, AS_OF).collect()}
    assert got == {"A": (5.0, 10.0, 2.5, 5.0), "B": (0.0, 0.0, 0.0, 0.0)}


def test_calendar_year_report_bags_sets_and_deposit_rule(spark):
    from portfolio_metrics.plans.calendar_year import calendar_year_report

    rows = [
        _row("A", "2024-03-31", "deposits", "Savings", "CAD", "10.00"),
        _row("A", "2024-03-31", "loans", "Term", "CAD", "4.00"),
        _row("A", "2024-04-30", "loans", "Term", "CAD", "6.00"),          # no deposit row: no output row
        _row("A", "2023-05-31", "deposits", "Savings", "CAD", "8.00"),
        _row("A", "2023-06-30", "deposits", "Savings", "CAD", "2.00"),
        _row("B", "2023-03-31", "deposits", "Savings", "CAD", "1.00"),   # last year only: no output row
    ]
    spark.createDataFrame(rows, ACCOUNT_SNAPSHOTS_DDL).createOrReplaceTempView("account_snapshots")
    bags = calendar_year_report(spark, AS_OF).collect()
    sets = calendar_year_report(spark, AS_OF, distinct=True).collect()
    assert [(r["uen"], r["rpt_prd_end_date"]) for r in bags] == [("A", dt.date(2024, 3, 31))]
    r = bags[0]
    assert (r["dep_bal_curr_cad"], r["dep_bal_prev_cad"], r["crd_bal_curr_cad"], r["crd_bal_prev_cad"]) == (
        10.0, 10.0, 4.0, None)
    assert r["dep_bal_yoy"] == 0.0 and r["crd_bal_yoy"] is None
    assert (r["prd_curr"], r["prd_prev"], r["prd_penetration"]) == (["P", "P", "P"], ["P", "P"], 0.5)
    s = sets[0]
    assert (s["prd_curr"], s["prd_prev"], s["prd_penetration"]) == (["P"], ["P"], 0.0)


def test_quarantine_reasons_take_the_first_failing_check(spark):
    from portfolio_metrics.plans.feed import checked_snapshots, quarantined_rows

    rows = [_row(None, None, "deposits", "S", "CAD", "1.00"),
            _row(None, "2024-13-01", "deposits", "S", "CAD", "1.00"),
            _row(None, "2024-12-31", "deposits", "S", "CAD", "1.00"),
            _row("A", "2024-12-31", "deposits", "S", "CAD", "1.00")]
    checked = checked_snapshots(spark.createDataFrame(rows, ACCOUNT_SNAPSHOTS_DDL))
    assert sorted(r["reason"] for r in quarantined_rows(checked).collect()) == [
        "bad_period", "missing_period", "missing_uen"]
    valid = checked.filter("outcome = 'valid'").collect()
    assert len(valid) == 1 and valid[0]["period"] == dt.date(2024, 12, 31)


def test_conformance_counts_nulls_and_bad_dates(spark):
    from portfolio_metrics.operators.quality import conformance_counts

    df = spark.createDataFrame([("2024-12-31", D("1.00")), ("2024-2-9", None), (None, D("2.00")), ("", None)],
                               "d string, amount decimal(18,2)")
    got = {r["column_name"]: tuple(r)[2:] for r in conformance_counts(df, "t", ["d"], ["amount"]).collect()}
    assert got == {"d": (4, 1, 2), "amount": (4, 2, 0)}


def test_trailing_totals_start_365_days_before_the_as_of_date(spark):
    """Of two wires made up for the test, that of 2023-12-31 is too old and that of 2024-01-01 counts."""
    rows = [(1, 7, "2023-12-31", "WIRE_IN", 1.0), (2, 7, "2024-01-01", "WIRE_IN", 10.0), (3, 7, "2024-01-01", "wire_in", 100.0)]
    feed = spark.createDataFrame(rows, ACTIVITY_METRICS_DDL)
    cutoff = activity.standard_cutoff(dt.date(2024, 12, 31))
    assert [tuple(r) for r in activity.trailing_total_by_key(feed, cutoff).collect()] == [(7, 10.0, 1)]
    assert {r["total_sum_last_12_months"] for r in activity.trailing_total(feed, cutoff).collect()} == {10.0}
