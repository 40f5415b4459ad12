"""Segmentation and risk scoring: whole-population properties and hand-checked scorecard points."""

from __future__ import annotations

import datetime as dt
import decimal
import zlib

from portfolio_metrics.plans import analytics
from portfolio_metrics.sources.tables import ACCOUNT_SNAPSHOT_COLUMNS, ACCOUNT_SNAPSHOTS_DDL, INCOMING_TXN_MONTHLY_DDL

AS_OF = dt.date(2024, 12, 31)


def test_segmentation_labels_every_customer_once(spark, data_root):
    df = analytics.customer_segmentation_job(spark, f"{data_root}/sf0.01")
    rows = df.collect()
    keys = [r["uen"] for r in rows]
    assert len(keys) == len(set(keys))
    for r in rows:
        assert r["segment"] == "/".join([r["value_tier"], r["orientation"], r["activity"], r["breadth"]])
        assert (r["orientation"] == "borrower") == (r["crd_bal_cad"] > r["dep_bal_cad"])
        assert (r["breadth"] == "multi_product") == (r["n_products"] >= 3)
    # value tiers are ordered by total balance
    highs = [r["total_bal_cad"] for r in rows if r["value_tier"] == "high"]
    lows = [r["total_bal_cad"] for r in rows if r["value_tier"] == "low"]
    assert highs and lows and min(highs) > max(lows)


def _snapshot_row(uen, period, category, balance, auth=None, product="P"):
    """A snapshot row made up for the test; unused columns are NULL."""
    row = dict.fromkeys(ACCOUNT_SNAPSHOT_COLUMNS)
    row.update(uen=uen, rpt_prd_end_dt=period, acct_id=zlib.crc32(f"{uen} {category}".encode()), acct_num="x", src_stm_cd="S", prod_cd="C",
               lvl1_prod_dsc=category, prod_nm=product, original_auth_amt=auth,
               balance=decimal.Decimal(balance), load_ts=dt.datetime(2025, 1, 3))
    return row


def test_scorecard_points_for_a_stretched_borrower(spark):
    snaps = [
        _snapshot_row("A", "2024-12-31", "loans", "950.00", auth=1000.0),      # utilisation 0.95 -> 30
        _snapshot_row("A", "2024-12-31", "deposits", "-5.00"),                 # overdrawn now
        _snapshot_row("A", "2024-06-30", "deposits", "-1.00"),                 # and in June -> 2 periods -> 10
        _snapshot_row("A", "2024-03-31", "deposits", "-1.00"),                 # and in March -> 3 periods -> 20
        _snapshot_row("B", "2024-12-31", "loans", "100.00", auth=1000.0),      # utilisation 0.1 -> 0
    ]
    snaps.append(snaps[0])  # sent twice
    snaps.append(snaps[0] | {"balance": decimal.Decimal("5000.00"), "load_ts": dt.datetime(2025, 1, 2)})  # restated since
    accounts = spark.createDataFrame([[r[c] for c in ACCOUNT_SNAPSHOT_COLUMNS] for r in snaps], ACCOUNT_SNAPSHOTS_DDL)
    txns = spark.createDataFrame(
        [("A", "2024-11-30", decimal.Decimal("100.00"), None, 1, decimal.Decimal("0.7"), dt.datetime(2024, 12, 2)),
         ("B", "2024-11-30", decimal.Decimal("1000.00"), None, 1, decimal.Decimal("0.7"), dt.datetime(2024, 12, 2))],
        INCOMING_TXN_MONTHLY_DDL)
    loans = spark.createDataFrame([], "uen string, acct_id bigint, rpt_prd_end_dt string, balance_new_1 decimal(18,2), "
                                      "int_rate double, amortization_end_loan_months int, maturity_dt date")
    got = {r["uen"]: r for r in analytics.credit_risk_scoring(accounts, loans, txns, AS_OF).collect()}
    # A: utilisation 30 + coverage 100/950 < 0.5 -> 25 + three overdrawn periods 20 = 75 -> band E
    assert got["A"]["risk_points"] == 75 and got["A"]["risk_band"] == "E"
    # B: utilisation 0 + coverage 1000/100 = 10 -> 0 + no overdrafts = 0 -> band A
    assert got["B"]["risk_points"] == 0 and got["B"]["risk_band"] == "A"
    assert got["A"]["overdrawn_periods"] == 3 and got["A"]["crd_bal_cad"] == 950.0
