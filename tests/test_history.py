"""Hand-worked cases of balance histories, volume alerts and published tables (rows made up for the tests)."""

from __future__ import annotations

import datetime as dt
import decimal

import pytest

from portfolio_metrics.plans.alerts import unusual_volume_alerts
from portfolio_metrics.plans.history import complete_balance_history, constant_rate_history
from portfolio_metrics.plans.publishing import publish_reports
from portfolio_metrics.sources.tables import ACCOUNT_SNAPSHOTS_DDL, EXCHANGE_RATES_DDL, INCOMING_TXN_MONTHLY_DDL
from tests.support import feed_rows

D = decimal.Decimal


def day(text: str) -> dt.date:
    return dt.date.fromisoformat(text)


def load(period: str, balance, acct=1, uen="A", loaded=1, **more) -> dict:
    balance = None if balance is None else D(balance)
    return dict(acct_id=acct, uen=uen, rpt_prd_end_dt=period, balance=balance, load_ts=dt.datetime(2025, 1, loaded), **more)


def test_gaps_take_the_last_known_balance(spark):
    rows = [
        load("2024-01-31", None),                        # nothing known yet
        load("2024-02-29", "10"), load("2024-02-29", "10"),  # sent twice
        load("2024-02-29", "11", loaded=2, uen="B"),      # restated
        load("2024-05-31", None, loaded=3),              # no balance: that of February goes on
        load("2024-06-30", "20"),
        load("2024-6-30", "99", loaded=4),               # not a date
        load("2024-03-31", "7", acct=2),
    ]
    got = sorted(map(tuple, complete_balance_history(feed_rows(spark, ACCOUNT_SNAPSHOTS_DDL, rows)).collect()))
    feb = day("2024-02-29")
    assert got == [
        (1, day("2024-01-31"), None, None, None, False),
        (1, feb, "B", 11.0, feb, False),
        (1, day("2024-03-31"), "B", 11.0, feb, True),
        (1, day("2024-04-30"), "B", 11.0, feb, True),
        (1, day("2024-05-31"), "B", 11.0, feb, True),
        (1, day("2024-06-30"), "A", 20.0, day("2024-06-30"), False),
        (2, day("2024-03-31"), "A", 7.0, day("2024-03-31"), False),
    ]


def test_rates_are_those_last_known(spark):
    published = dt.datetime(2024, 2, 1)
    rates = feed_rows(spark, EXCHANGE_RATES_DDL, [dict(zip(("rate_id", "rate_dt", "ccy", "usd_per_unit", "published_ts"), r)) for r in [
        (1, day("2024-01-30"), "CAD", D("0.5"), published),                    # Friday's rate holds on the 31st
        (2, day("2024-02-28"), "CAD", D("0.9"), published),
        (3, day("2024-02-28"), "cad ", D("0.8"), dt.datetime(2024, 3, 9)),      # corrected later
        (4, day("2024-02-29"), "CAD", D("0"), published),                       # no rate
        (5, day("2024-02-27"), "EUR", D("2"), published),                       # too late for January
    ]])
    rows = [load("2024-01-31", "100", 1, lvl1_prod_dsc="deposits"), load("2024-01-31", "10", 2, ccy=" usd", lvl1_prod_dsc="deposits"),
            load("2024-01-31", "10", 3, ccy="EUR", lvl1_prod_dsc="deposits"), load("2024-01-31", "5", 4, ccy="XXX", lvl1_prod_dsc="loans")]
    got = constant_rate_history(feed_rows(spark, ACCOUNT_SNAPSHOTS_DDL, rows), rates, day("2024-02-29")).collect()
    assert [tuple(r) for r in got] == [("A", day("2024-01-31"), 60.0, 110.0, 120.0, pytest.approx(137.5), None, None, None, None)]


def test_alerts_need_a_year_and_treat_empty_months_as_zero(spark):
    def month(uen, i, amount, **more):
        end = dt.date(2023 + i // 12, i % 12 + 1, 28)
        return dict(uen=uen, rpt_prd_end_dt=end.isoformat(), sum_credit_trans1=D(amount), txn_nbr=1, load_ts=dt.datetime(2025, 1, 1), **more)

    rows = [month("steady", i, "0.10") for i in range(12)] + [month("steady", 12, "0.10"), month("steady", 13, "0.11")]
    rows += [month("young", i, "1") for i in range(11)] + [month("young", 11, "1000")]
    rows += [month("twice", i, "5") for i in range(13)] * 2                       # copies change nothing
    rows += [month("rare", 0, "12"), month("rare", 12, "50")]                     # eleven empty months between
    got = {r["uen"]: r for r in unusual_volume_alerts(feed_rows(spark, INCOMING_TXN_MONTHLY_DDL, rows)).collect()}
    assert set(got) == {"steady", "rare"}
    steady, rare = got["steady"], got["rare"]
    assert (steady["rpt_prd_end_dt"], steady["stddev_prior"], steady["deviation"]) == (day("2024-02-29"), 0.0, None)
    assert (rare["volume"], rare["mean_prior"]) == (50.0, 1.0)
    assert rare["stddev_prior"] == pytest.approx(12**0.5) and rare["deviation"] == pytest.approx(49 / 12**0.5)


def test_published_tables_open_by_name_and_are_replaced(spark):
    first = spark.createDataFrame([(1, ["x"]), (2, None)], "k int, names array<string>")
    second = spark.createDataFrame([(1.5, "y")], "v double, t string")
    for _ in range(2):
        got = sorted(map(tuple, publish_reports({"published_first": first, "published_second": second}).collect()))
        assert got == [("published_first", 1, "k", "int", 2, 0), ("published_first", 2, "names", "array<string>", 2, 1),
                       ("published_second", 1, "v", "double", 1, 0), ("published_second", 2, "t", "string", 1, 0)]
    publish_reports({"published_first": second})
    assert spark.table("published_first").collect() == second.collect()
