"""Hand-built cases for the shared expressions and the skew-safe running total."""

from __future__ import annotations

import datetime as dt
import decimal
import itertools

from pyspark.sql import functions as F

from portfolio_metrics.functions import (
    composite_key,
    convert_by_currency,
    count_listed_items,
    fx_fallback,
    level_count,
    parse_iso_date,
    percent_change,
    relative_change,
    text_date_range,
    utc_date,
    yes_no_flag,
)
from portfolio_metrics.operators.windows import running_total
from portfolio_metrics.plans.snapshot import customer_snapshot
from portfolio_metrics.sources.tables import ACCOUNT_SNAPSHOT_COLUMNS, ACCOUNT_SNAPSHOTS_DDL

D = decimal.Decimal


def test_strict_dates(spark):
    texts = ["2024-12-31", "2024-02-29", "2023-02-29", "2023-9-30", "2023-09-30 00:00:00", " 2023-09-30",
             "20230930", "30/09/2023", "2023-09-", "", None]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r[0] for r in df.select(parse_iso_date("t")).collect()]
    assert got == [dt.date(2024, 12, 31), dt.date(2024, 2, 29)] + [None] * 9


def test_text_range_keeps_exactly_the_valid_dates_in_range(spark):
    days = [dt.date(2023, 12, 1) + dt.timedelta(days=i) for i in range(0, 60)]
    df = spark.createDataFrame([(d.isoformat(),) for d in days] + [("2023-12-15 ",), ("2023-12-5",)], "t string")
    lo, hi = dt.date(2023, 12, 10), dt.date(2024, 1, 10)
    kept = df.filter(text_date_range("t", lo, hi)).select(parse_iso_date("t").alias("d")).filter(
        (F.col("d") >= lo) & (F.col("d") < hi))
    assert sorted(r[0] for r in kept.collect()) == [d for d in days if lo <= d < hi]


def test_currency_conversion_by_code(spark):
    rows = [(D("100.00"), "USD", D("0.7500")), (D("100.00"), "CAD", D("0.7500")), (D("100.00"), "EUR", D("0.7500")),
            (D("100.00"), None, D("0.7500")), (D("100.00"), "usd ", D("0.7500")), (D("100.00"), "USD", D("0")),
            (D("100.00"), "USD", None)]
    df = spark.createDataFrame(rows, "amount decimal(18,2), ccy string, rate decimal(9,4)")
    got = df.select(convert_by_currency("amount", "ccy", "rate", "USD").cast("double"),
                    convert_by_currency("amount", "ccy", "rate", "CAD").cast("double")).collect()
    expected = [(100.0, 100.0 / 0.75), (75.0, 100.0), (None, None), (None, None), (None, None), (100.0, None),
                (100.0, None)]
    for r, e in zip(got, expected):
        for x, y in zip(r, e):
            assert (x is None and y is None) or abs(x - y) < 1e-9


def test_fixed_rate_fallback_converts_everything_but_the_target(spark):
    df = spark.createDataFrame([(D("125.00"), "USD"), (D("125.00"), "CAD"), (D("125.00"), None)],
                               "amount decimal(18,2), ccy string")
    got = df.select(fx_fallback("amount", "ccy", "USD").cast("double"),
                    fx_fallback("amount", "ccy", "CAD").cast("double")).collect()
    assert [tuple(r) for r in got] == [(125.0, 100.0), (156.25, 125.0), (156.25, 100.0)]


def test_changes_guard_zero_and_null(spark):
    df = spark.createDataFrame([(110.0, 100.0), (5.0, 0.0), (None, 1.0), (1.0, None), (0.0, -5.0)], "c double, p double")
    got = df.select(relative_change("c", "p"), percent_change("c", "p")).collect()
    assert abs(got[0][0] - 0.1) < 1e-12 and abs(got[0][1] - 10.0) < 1e-9
    assert got[1][0] is None and got[2][0] is None and got[3][0] is None
    assert got[4][0] == -1.0


def test_listed_items_and_levels(spark):
    df = spark.createDataFrame([("a,b",), ("a, b,",), (" ,",), ("",), (None,), ("a,,a",)], "t string")
    assert [r[0] for r in df.select(count_listed_items("t")).collect()] == [2, 2, 1, 0, 0, 2]
    lv = spark.createDataFrame([("a", None, "c", None)], "l1 string, l2 string, l3 string, l4 string")
    assert lv.select(level_count("l1", "l2", "l3", "l4"), level_count("l1", "l2", "l3", "l4", count_nulls=True)).first() == (2, 4)


def test_keys_and_flags(spark):
    df = spark.createDataFrame([("  Loans ", None, "A|B", "x"), ("y", " n", "", None)], "a string, b string, c string, d string")
    keys = [r[0] for r in df.select(composite_key(["a", "b", "c", "d"])).collect()]
    assert keys == ["loans|default_value|a|b|x", "y|n||default_value"]
    flags = spark.createDataFrame([("Y",), (" y ",), ("N",), ("",), (None,), ("X",)], "f string")
    assert [r[0] for r in flags.select(yes_no_flag("f")).collect()] == [1, 1, 0, None, None, None]


def test_utc_date_ignores_session_zone(spark):
    df = spark.createDataFrame([(dt.datetime(2024, 1, 31, 23, 30),)], "ts timestamp")
    spark.conf.set("spark.sql.session.timeZone", "America/Toronto")
    try:
        got = df.select(utc_date("ts")).first()[0]
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert got == dt.date(2024, 1, 31)


def test_running_total_matches_a_plain_window(spark):
    """Hand-built rows (made up for the test): NULL keys, NULL amounts, ties and empty periods."""
    rows = []
    for i, (key, month, amount) in enumerate(itertools.product(["a", None, "b"], [1, 2, 3], [None, 5, 5, 2])):
        rows.append((key, dt.date(2024, month, 28), i % 3, None if amount is None else D(amount)))
    rows.append(("c", dt.date(2024, 1, 28), 0, None))
    df = spark.createDataFrame(rows, "k string, d date, t int, v decimal(18,2)")
    order = [F.col("t"), F.col("v").asc_nulls_first()]
    got = running_total(df, ["k"], "d", order, "v").select("k", "d", "t", "v", "running_sum")

    def brute():
        out = []
        by_key = {}
        for r in rows:
            by_key.setdefault(r[0], []).append(r)
        for key, items in by_key.items():
            items.sort(key=lambda r: (r[1], r[2], (r[3] is not None, r[3] or 0)))
            total = None
            for r in items:
                if r[3] is not None:
                    total = (total or 0) + r[3]
                out.append((*r, total))
        return sorted(out, key=repr)

    assert sorted([tuple(r) for r in got.collect()], key=repr) == brute()


def _row(uen, period, category, balance, product="P1"):
    """A snapshot row made up for the test; columns the report ignores stay NULL."""
    row = dict.fromkeys(ACCOUNT_SNAPSHOT_COLUMNS)
    row.update(uen=uen, rpt_prd_end_dt=period, lvl1_prod_dsc=category, prod_nm=product,
               balance=None if balance is None else D(balance), exg_rate_val=D("0.5000"),
               acct_id=1, acct_num="x", src_stm_cd="S", prod_cd="C", load_ts=dt.datetime(2025, 1, 2))
    return [row[c] for c in ACCOUNT_SNAPSHOT_COLUMNS]


def test_customer_snapshot_window_edges(spark):
    rows = [
        _row("A", "2024-12-31", "deposits", "100.00"),
        _row("A", "2024-12-31", "deposits", "100.00"),        # a repeated row counts again
        _row("A", "2024-12-31 ", "deposits", "999.00"),       # malformed: no period
        _row("A", "2023-12-02", "deposits", "10.00", "P2"),   # first day of the look-back window
        _row("A", "2023-12-01", "deposits", "7.00", "P3"),    # one day before it
        _row("A", "2024-11-30", "loans", "40.00", "P2"),
        _row(None, "2024-12-31", "loans", "5.00"),
        _row("B", "2022-01-31", "deposits", "1.00"),           # only old history
        _row("C", "2024-12-31", "Deposits", "50.00"),         # category is case-sensitive
    ]
    df = spark.createDataFrame(rows, ACCOUNT_SNAPSHOTS_DDL)
    got = {r["uen"]: r for r in customer_snapshot(df, dt.date(2024, 12, 31)).collect()}
    a = got["A"]
    assert (a["curr_dep_bal_cad"], a["curr_dep_bal_usd"]) == (200.0, 100.0)
    assert (a["prev_dep_bal_cad"], a["prev_crd_bal_cad"], a["prev_crd_bal_usd"]) == (10.0, 40.0, 20.0)
    assert a["prd_curr"] == ["P1"] and a["prd_prev"] == ["P2"]
    assert a["dep_bal_yoy"] == (100.0 - 5.0) / 5.0 and a["prd_penetration"] == 0.0
    assert a["curr_bal_data_availability_indicator"] == 1
    assert got[None]["curr_crd_bal_cad"] == 5.0
    b = got["B"]
    assert (b["curr_dep_bal_cad"], b["prev_dep_bal_cad"], b["prd_curr"], b["prd_penetration"]) == (0.0, 0.0, [], None)
    assert b["curr_bal_data_availability_indicator"] == 0 and b["dep_bal_yoy"] is None
    assert got["C"]["curr_dep_bal_cad"] == 0.0 and got["C"]["prd_curr"] == ["P1"]
    assert {r["rpt_prd_end_dt"] for r in got.values()} == {dt.date(2024, 12, 31)}
