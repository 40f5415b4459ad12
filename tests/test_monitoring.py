"""Hand-built cases for the monitoring views (rows made up for the tests)."""

from __future__ import annotations

import datetime as dt
import decimal

from portfolio_metrics.plans.monitoring import exposure_concentration, overdraft_history
from portfolio_metrics.sources.tables import ACCOUNT_SNAPSHOT_COLUMNS, ACCOUNT_SNAPSHOTS_DDL

D = decimal.Decimal


def _row(acct, uen, period, loaded, category, balance):
    row = dict.fromkeys(ACCOUNT_SNAPSHOT_COLUMNS)
    row.update(acct_id=acct, uen=uen, rpt_prd_end_dt=period, load_ts=loaded, lvl1_prod_dsc=category,
               balance=D(balance), exg_rate_val=D("0.5000"), acct_num="x", src_stm_cd="S", prod_cd="C")
    return [row[c] for c in ACCOUNT_SNAPSHOT_COLUMNS]


def test_overdrafts_count_only_the_latest_load(spark):
    t1, t2 = dt.datetime(2025, 1, 3), dt.datetime(2025, 2, 10)
    rows = [
        _row(1, "A", "2024-12-31", t1, "deposits", "-50.00"),   # restated below: not overdrawn any more
        _row(1, "A", "2024-12-31", t2, "deposits", "20.00"),
        _row(2, "A", "2024-12-31", t1, "deposits", "-30.00"),   # overdrawn, sent twice
        _row(2, "A", "2024-12-31", t1, "deposits", "-30.00"),
        _row(3, "A", "2024-12-31", t1, "loans", "-99.00"),      # not a deposit
        _row(4, None, "2024-12-31", t1, "deposits", "-1.00"),   # NULL customer is a customer
        _row(5, "B", "2024-12-31 ", t1, "deposits", "-7.00"),   # malformed period
    ]
    df = spark.createDataFrame(rows, ACCOUNT_SNAPSHOTS_DDL)
    got = sorted((tuple(r) for r in overdraft_history(df).collect()), key=repr)
    assert got == sorted([("A", dt.date(2024, 12, 31), 1, 30.0, 15.0), (None, dt.date(2024, 12, 31), 1, 1.0, 0.5)],
                         key=repr)


def test_concentration_counts_the_top_customers(spark):
    t = dt.datetime(2025, 1, 3)
    rows = [_row(i, f"C{i:02d}", "2024-12-31", t, "deposits", f"{i}.00") for i in range(1, 13)]
    rows.append(_row(99, "L", "2024-12-31", t, "loans", "5.00"))
    got = exposure_concentration(spark.createDataFrame(rows, ACCOUNT_SNAPSHOTS_DDL), top_n=10).collect()
    assert len(got) == 1
    r = got[0]
    assert r["dep_bal_cad"] == float(sum(range(1, 13))) and r["dep_top_cad"] == float(sum(range(3, 13)))
    assert abs(r["dep_top_share"] - sum(range(3, 13)) / sum(range(1, 13))) < 1e-12
    assert (r["crd_bal_cad"], r["crd_top_cad"], r["crd_top_share"]) == (5.0, 5.0, 1.0)
