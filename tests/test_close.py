"""Hand-worked cases of the month-end close and of repaired snapshots (rows made up for the tests)."""

from __future__ import annotations

import datetime as dt
import decimal

import pytest
from pyspark.sql import functions as F

from portfolio_metrics.plans import close
from portfolio_metrics.sources.tables import ACCOUNT_SNAPSHOTS_DDL
from tests.support import feed_rows

D = decimal.Decimal


def load(period, balance, acct=1, uen="A", loaded=1, **more) -> dict:
    return dict(acct_id=acct, uen=uen, rpt_prd_end_dt=period, balance=D(balance), load_ts=dt.datetime(2025, 1, loaded), src_stm_cd="S") | more


def test_periods_in_known_layouts_are_read(spark):
    texts = {
        "2024-09-30": 9, " 2024-9-30": 9, "2024-09-30 00:00:00": 9, "2024-09-": 9, "2024-09": 9, "20240930": 9, "30/09/2024": 9, "2024-9-1": 9,
        "2024-02-30": None, "2024-13-01": None, "20240931": None, "31/09/2024": None, "2024-9": None, "2024-09-30 25:00:00": None, "soon": None,
        "": None, None: None}
    rows = spark.createDataFrame([(t,) for t in texts], "t string").select("t", close.period_month(F.col("t")).alias("m")).collect()
    assert {r["t"]: r["m"] and r["m"].month for r in rows} == texts


def test_snapshots_are_repaired_from_the_accounts_other_loads(spark):
    rows = [load("2024-09-30", "1", uen=" A ", loaded=1, lvl1_prod_dsc="Loans", ccy="cad"),
            load("2024-10", "2", uen=None, loaded=2, lvl1_prod_dsc="", ccy=None),
            load("never", "3", uen="B", loaded=3, ccy="usd"),                 # unreadable, but it names a customer
            load("2024-11-30", "4", acct=2, lvl1_prod_dsc="loans", ccy="CAD")]
    got = sorted(tuple(r) for r in close.conformed_snapshots(feed_rows(spark, ACCOUNT_SNAPSHOTS_DDL, rows)).drop("prod_cd", "load_ts").collect())
    assert got == [(1, dt.date(2024, 9, 30), "A", "loans", "CAD", 1.0, True), (1, dt.date(2024, 10, 31), "B", "loans", "USD", 2.0, True),
                   (2, dt.date(2024, 11, 30), "A", "loans", "CAD", 4.0, False)]


def test_every_row_has_one_fate_and_the_balances_agree(spark):
    end = "2024-12-31"
    rows = [load(end, "1"), load(end, "1"), load(end, "1"), load(end, "2", loaded=2), load(end, "4", loaded=3, uen=None),
            load("2024-12", "8", acct=2), load(end, "16", acct=3)]
    feed = feed_rows(spark, ACCOUNT_SNAPSHOTS_DDL, rows)
    fates = close.row_fates(feed)
    day = dt.date(2024, 12, 31)
    assert {tuple(r) for r in close.control_totals(fates).collect()} == {
        (day, "S", "copy", 2, 2.0), (day, "S", "superseded", 1, 1.0), (day, "S", "no_customer", 1, 4.0), (day, "S", "reported", 2, 18.0),
        (None, "S", "no_period", 1, 8.0)}
    balances = close.reported_balances(fates)
    assert [tuple(r) for r in balances.collect()] == [("A", day, None, D("18.00"))]
    close.require_agreement(feed, fates, balances)
    with pytest.raises(RuntimeError, match="disagree"):
        close.require_agreement(feed, fates, balances.filter("balance > 20"))
    with pytest.raises(RuntimeError, match="disagree"):
        close.require_agreement(feed.limit(3), fates, balances)
