"""Hand-worked cases of product offers, paths and retention (rows made up for the tests)."""

from __future__ import annotations

import datetime as dt

import pytest

from portfolio_metrics.plans.products import cross_sell_candidates, product_paths, product_retention
from portfolio_metrics.sources.tables import ACCOUNT_SNAPSHOTS_DDL
from tests.support import feed_rows


def holding(spark, rows):
    """A feed of (customer, product, period)."""
    return feed_rows(spark, ACCOUNT_SNAPSHOTS_DDL, [dict(uen=u, prod_cd=p, rpt_prd_end_dt=d) for u, p, d in rows])


def test_offers_follow_the_closest_product(spark):
    held = {"1": "AB", "2": "AB", "3": "AC", "4": "A", "5": "D", None: "AD"}
    rows = [(u, p, "2024-12-31") for u, ps in held.items() for p in ps] + [("4", "B", "2024-11-30"), ("1", "A", "2024-12-31")]
    got = sorted(map(tuple, cross_sell_candidates(holding(spark, rows), dt.date(2024, 12, 31)).collect()))
    assert got == [("1", 1, "C", 0.25, "A"), ("2", 1, "C", 0.25, "A"), ("3", 1, "B", 0.5, "A"),
                   ("4", 1, "B", 0.5, "A"), ("4", 2, "C", 0.25, "A")]  # nobody else has D


def test_paths_count_later_months_only(spark):
    months = ["2024-01-31", "2024-02-29", "2024-03-31"]
    took = {"1": "A B C", "2": "A B C", "3": "AB  C", "4": "B A"}
    rows = [(u, p, months[i]) for u, text in took.items() for i, ps in enumerate(text.split(" ")) for p in ps]
    rows += [("1", "A", months[2]), (None, "A", months[0]), ("5", "A", "soon")]  # held on; no customer; no date
    got = {r["path"]: tuple(r)[1:] for r in product_paths(holding(spark, rows), one_in=2).collect()}
    assert got == {
        "A > B": (2, 2, 0.5, 0.5), "A > C": (2, 3, 0.75, 0.75), "B > C": (2, 3, 0.75, 0.75), "A > B > C": (3, 2, 0.5, 1.0)}
    assert product_paths(holding(spark, [])).collect() == []


def test_retention_allows_for_open_accounts(spark):
    def account(i, first, last, opened=None, product="P"):
        return [dict(acct_id=i, prod_cd=product, ac_open_dt=opened, rpt_prd_end_dt=d, load_ts=dt.datetime.fromisoformat(d)) for d in (first, last)]

    rows = (account(1, "2024-01-31", "2024-01-31")                               # closed at age 0
            + account(2, "2024-01-31", "2024-03-31")                             # closed at age 2
            + account(3, "2024-03-31", "2024-04-30", dt.date(2024, 1, 9))        # seen from age 2 on, still open
            + account(4, "2024-04-30", "2024-04-30") + account(4, "2024-05-31", "2024-05-31", product="Q"))  # after the as-of date
    got = sorted(map(tuple, product_retention(feed_rows(spark, ACCOUNT_SNAPSHOTS_DDL, rows), dt.date(2024, 4, 30)).collect()))
    assert [r[:4] for r in got] == [("P", 0, 3, 1), ("P", 1, 1, 0), ("P", 2, 2, 1), ("P", 3, 1, 0)]
    assert [r[4] for r in got] == pytest.approx([2 / 3, 2 / 3, 1 / 3, 1 / 3])
