"""Attrition scores and deposit forecasts: what they may learn from, and how well they do."""

from __future__ import annotations

import datetime as dt
import decimal

import pytest
from pyspark.sql import functions as F

from portfolio_metrics.plans import deposits
from portfolio_metrics.sources.sinks import output_path
from portfolio_metrics.sources.tables import ACCOUNT_SNAPSHOTS, ACCOUNT_SNAPSHOTS_DDL, read_table
from tests.support import feed_rows

AS_OF = dt.date(2024, 12, 31)


def test_history_counts_latest_loads_and_knows_no_future(spark):
    def row(period, balance, acct=1, uen="A", loaded=1):
        return dict(acct_id=acct, uen=uen, rpt_prd_end_dt=period, balance=decimal.Decimal(balance), lvl1_prod_dsc="deposits",
                    load_ts=dt.datetime(2025, 2, loaded))

    rows = [row("2024-09-30", "100"), row("2024-10-31", "80"), row("2024-12-31", "20"),
            row("2024-12-31", "30", loaded=2), row("2024-12-31", "5", acct=2), row("2024-12-31", "5", acct=2, uen=None, loaded=2),
            row("2025-01-31", "9999")]
    got = deposits.deposit_history(feed_rows(spark, ACCOUNT_SNAPSHOTS_DDL, rows), AS_OF)
    columns = ["d", "dep", "after_1", "after_2", "after_3"]
    assert sorted(tuple(r) for r in got.select(columns).collect()) == [
        (dt.date(2024, 9, 30), 100.0, 80.0, 0.0, 30.0), (dt.date(2024, 10, 31), 80.0, 0.0, 30.0, None), (AS_OF, 30.0, None, None, None)]
    lost = {r["d"]: r["lost"] for r in deposits.with_outcome(got).collect()}
    assert lost == {dt.date(2024, 9, 30): 1}


@pytest.fixture(scope="module")
def history(spark, data_root):
    from portfolio_metrics.operators.joins import materialize

    return materialize(deposits.deposit_history(read_table(spark, f"{data_root}/sf0.01", ACCOUNT_SNAPSHOTS), AS_OF), "history")


def test_attrition_model_finds_a_planted_cause(spark, history):
    """Customers made to leave when they have few accounts must score higher than others."""
    planted = history.withColumn("after_3", F.when(F.col("after_3").isNotNull(), F.when(F.col("accounts") < 0.8, 0.0).otherwise(F.col("dep"))))
    scores = deposits.attrition_scores(deposits.with_outcome(planted), planted.filter(F.col("d") == F.lit(AS_OF)))
    few, many = (scores.filter(c).agg(F.avg("score")).first()[0] for c in (F.col("accounts") < 0.8, F.col("accounts") >= 0.8))
    assert few > 0.9 and many < 0.1
    assert deposits.attrition_quality(planted, AS_OF).first()["area_under_roc"] > 0.95


def test_attrition_without_lessons_gives_everybody_the_same_chance(history):
    now = history.filter(F.col("d") == F.lit(AS_OF))
    assert {r["score"] for r in deposits.attrition_scores(deposits.with_outcome(now), now).collect()} == {0.5}


def test_rows_after_the_as_of_date_change_nothing(spark, data_root, tmp_path):
    source = read_table(spark, f"{data_root}/sf0.01", ACCOUNT_SNAPSHOTS)
    source.filter(F.coalesce(F.col("rpt_prd_end_dt") < "2025", F.lit(True))).write.parquet(f"{tmp_path}/account_snapshots.parquet")
    for job in (deposits.deposit_attrition_risk_job, deposits.deposit_forecast_job):
        full, cut = (sorted(map(tuple, job(spark, d).collect())) for d in (f"{data_root}/sf0.01", str(tmp_path)))
        assert len(full) > 50 and [r[:2] for r in full] == [r[:2] for r in cut]
        assert [x for r in full for x in r[2:]] == pytest.approx([x for r in cut for x in r[2:]], rel=1e-6)


def test_forecast_ranges_hold_for_later_months(spark, data_root):
    """At sf0.1, against the months that the forecast could not see."""
    folder = f"{data_root}/sf0.1"
    made = deposits.deposit_forecast_job(spark, folder)
    truth = deposits.deposit_history(read_table(spark, folder, ACCOUNT_SNAPSHOTS), dt.date(2025, 3, 31)).select(
        "uen", F.col("d").alias("rpt_prd_end_dt"), F.col("dep").alias("truth"))
    both = made.join(truth, ["uen", "rpt_prd_end_dt"], "left").fillna(0.0, ["truth"])
    near = F.abs(F.col("truth") - F.col("forecast")) <= 0.2 * F.col("dep_bal_cad")
    rows = both.groupBy("rpt_prd_end_dt").agg(
        F.avg(F.col("truth").between(F.col("low"), F.col("high")).cast("int")).alias("held"), F.avg(near.cast("int")).alias("near"),
        F.count_if(~F.col("forecast").between(F.col("low"), F.col("high"))).alias("outside")).collect()
    assert len(rows) == 3
    assert all(0.7 <= r["held"] <= 0.95 and r["near"] >= 0.5 and r["outside"] == 0 for r in rows)
    quality = spark.read.parquet(output_path(spark, "deposit_forecast_quality")).collect()
    assert len(quality) == 3 and all(0.7 <= q["share_in_range"] <= 0.95 for q in quality)
