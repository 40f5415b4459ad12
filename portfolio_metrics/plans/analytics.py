"""Customer analytics built on the portfolio metrics: segmentation and credit-risk scoring.

Both start from per-customer features of the as-of month and the trailing
year, computed with the same single-pass aggregates as the reports, and then
apply transparent rules: segments from portfolio-wide quantile cut points, and
risk from a points scorecard whose weights are parameters.  Cut points come
from a mergeable quantile sketch; only those few numbers reach the driver.
"""

from __future__ import annotations

import dataclasses
import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from portfolio_metrics import settings
from portfolio_metrics.functions.dates import add_months, lookback_start, month_start, next_month_start
from portfolio_metrics.functions.money import as_double, sum_when, zero_if_null
from portfolio_metrics.operators.joins import materialize, null_safe_join
from portfolio_metrics.operators.periods import rows_in_months, rows_in_window
from portfolio_metrics.operators.quality import latest_load
from portfolio_metrics.sources.tables import ACCOUNT_SNAPSHOTS, INCOMING_TXN_MONTHLY, TERM_LOAN_FEATURES, read_table

SEGMENT_QUANTILE_ACCURACY = 10_000


def customer_features(accounts: DataFrame, txns: DataFrame, as_of: dt.date, days: int = settings.LOOKBACK_DAYS,
                      deposit: str = settings.DEPOSIT_LABEL, loan: str = settings.LOAN_LABEL) -> DataFrame:
    """Per customer with rows in the trailing year: balances, authorised credit, overdrafts, products, inflows.

    * ``dep_bal_cad`` / ``crd_bal_cad``: deposit and loan balances of the as-of month;
    * ``auth_amt``: authorised amount of the as-of month's loans;
    * ``overdrawn_periods``: trailing-year periods with an overdrawn deposit row;
    * ``n_products``: distinct products held in the as-of month;
    * ``inc_vol_12m_cad``: incoming credits over the trailing year and the as-of month.
    """
    m = month_start(as_of)
    since, nxt = lookback_start(m, days), next_month_start(as_of)
    values = ["uen", "lvl1_prod_dsc", "balance", "original_auth_amt", "prod_nm"]
    rows = rows_in_window(accounts.select("acct_id", "rpt_prd_end_dt", "load_ts", *values), since, nxt)
    # Restated and re-sent rows must not add up.
    rows = latest_load(rows, ["acct_id", "d"], "load_ts", values)
    curr = F.col("d") >= F.lit(m)
    dep = F.col("lvl1_prod_dsc") == deposit
    lon = F.col("lvl1_prod_dsc") == loan
    acct = rows.groupBy("uen").agg(
        zero_if_null(sum_when(curr & dep, "balance")).alias("dep"),
        zero_if_null(sum_when(curr & lon, "balance")).alias("crd"),
        sum_when(curr & lon, "original_auth_amt").alias("auth_amt"),
        F.count_distinct(F.when(dep & (F.col("balance") < 0), F.col("d"))).alias("overdrawn_periods"),
        F.size(F.collect_set(F.when(curr, F.col("prod_nm")))).alias("n_products"),
    )
    vol = rows_in_window(txns, since, nxt).distinct().groupBy("uen").agg(F.sum("sum_credit_trans1").alias("vol"))
    joined = null_safe_join(acct, vol, ["uen"], how="left")
    return joined.select(
        "uen", as_double("dep").alias("dep_bal_cad"), as_double("crd").alias("crd_bal_cad"),
        as_double("auth_amt").alias("auth_amt"), "overdrawn_periods", F.col("n_products").cast("int"),
        as_double(zero_if_null("vol")).alias("inc_vol_12m_cad"))


def _cut_points(df: DataFrame, named: dict[str, tuple[Column, list[float]]]) -> dict[str, list[float]]:
    """Portfolio-wide approximate quantiles of a few expressions: one aggregate, a few numbers back.

    NULL values are left out of each quantile.
    """
    row = df.agg(*[F.percentile_approx(expr, probs, SEGMENT_QUANTILE_ACCURACY).alias(name)
                   for name, (expr, probs) in named.items()]).first()
    return {name: [float(v) if v is not None else 0.0 for v in (row[name] or [0.0] * len(probs))]
            for name, (_, probs) in named.items()}


def customer_segmentation(accounts: DataFrame, txns: DataFrame, as_of: dt.date) -> DataFrame:
    """Segments customers by relationship value, balance orientation, activity and product breadth.

    * ``value_tier``: ``high`` from the 90th percentile of total balance
      (deposits plus loans), ``mid`` from the median, else ``low``;
    * ``orientation``: ``borrower`` when loans exceed deposits, ``depositor``
      when deposits are positive, else ``inactive``;
    * ``activity``: ``transactional`` when trailing-year inflows reach the median
      of customers with inflows, else ``quiet``;
    * ``breadth``: ``multi_product`` with three or more products, else ``focused``.

    ``segment`` joins the four labels.
    """
    feats = customer_features(accounts, txns, as_of).withColumn(
        "total_bal_cad", F.col("dep_bal_cad") + F.col("crd_bal_cad"))
    # Customer-level features are read twice (cut points, labels): materialise them once.
    feats = materialize(feats, "customer_features")
    vol = F.col("inc_vol_12m_cad")
    cuts = _cut_points(feats, {"total": (F.col("total_bal_cad"), [0.5, 0.9]),
                               "vol": (F.when(vol > 0, vol), [0.5])})
    cuts, vol_cut = cuts["total"], cuts["vol"][0]
    total = F.col("total_bal_cad")
    tier = F.when(total >= cuts[1], "high").when(total >= cuts[0], "mid").otherwise("low")
    orientation = (F.when(F.col("crd_bal_cad") > F.col("dep_bal_cad"), "borrower")
                   .when(F.col("dep_bal_cad") > 0, "depositor").otherwise("inactive"))
    activity = F.when((F.col("inc_vol_12m_cad") > 0) & (F.col("inc_vol_12m_cad") >= vol_cut),
                      "transactional").otherwise("quiet")
    breadth = F.when(F.col("n_products") >= 3, "multi_product").otherwise("focused")
    out = feats.select("*", tier.alias("value_tier"), orientation.alias("orientation"), activity.alias("activity"),
                       breadth.alias("breadth"))
    return out.withColumn("segment", F.concat_ws("/", "value_tier", "orientation", "activity", "breadth")).select(
        "uen", "dep_bal_cad", "crd_bal_cad", "total_bal_cad", "inc_vol_12m_cad", "n_products",
        "value_tier", "orientation", "activity", "breadth", "segment")


@dataclasses.dataclass(frozen=True)
class Scorecard:
    """Points added by each risk factor, and the band limits of the total."""

    high_utilisation: tuple[tuple[float, int], ...] = ((0.9, 30), (0.75, 20), (0.5, 10))
    low_coverage: tuple[tuple[float, int], ...] = ((0.5, 25), (1.0, 15), (2.0, 5))
    overdrafts: tuple[tuple[int, int], ...] = ((3, 20), (1, 10))
    term_growth_limit: float = 0.25
    term_growth_points: int = 10
    near_maturity_days: int = 183
    near_maturity_points: int = 10
    bands: tuple[tuple[int, str], ...] = ((15, "A"), (30, "B"), (45, "C"), (60, "D"))
    worst_band: str = "E"


def _points_above(x: Column, steps: tuple[tuple[float, int], ...]) -> Column:
    expr = None
    for limit, pts in steps:
        expr = F.when(x > limit, pts) if expr is None else expr.when(x > limit, pts)
    return F.coalesce(expr.otherwise(0), F.lit(0))


def _points_below(x: Column, steps: tuple[tuple[float, int], ...]) -> Column:
    expr = None
    for limit, pts in steps:
        expr = F.when(x < limit, pts) if expr is None else expr.when(x < limit, pts)
    return F.coalesce(expr.otherwise(0), F.lit(0))


def _points_at_least(x: Column, steps: tuple[tuple[int, int], ...]) -> Column:
    expr = None
    for limit, pts in steps:
        expr = F.when(x >= limit, pts) if expr is None else expr.when(x >= limit, pts)
    return F.coalesce(expr.otherwise(0), F.lit(0))


def term_loan_features(loans: DataFrame, as_of: dt.date) -> DataFrame:
    """Per customer: term-loan balance in the as-of month and a year earlier, and days to the nearest maturity."""
    curr_month = month_start(as_of)
    prev_month = add_months(curr_month, -12)
    rows = rows_in_months(loans.select("uen", "acct_id", "rpt_prd_end_dt", "balance_new_1", "maturity_dt"),
                          [prev_month, curr_month]).distinct()
    curr = F.col("d") >= F.lit(curr_month)
    return rows.groupBy("uen").agg(
        sum_when(curr, "balance_new_1").alias("term_bal_now"),
        sum_when(~curr, "balance_new_1").alias("term_bal_prev"),
        F.min(F.when(curr, F.datediff("maturity_dt", "d"))).alias("days_to_nearest_maturity"),
    )


def credit_risk_scoring(accounts: DataFrame, loans: DataFrame, txns: DataFrame, as_of: dt.date,
                        card: Scorecard = Scorecard()) -> DataFrame:
    """Scores each borrower (loan balance or a term loan in the as-of month) with a points scorecard.

    Factors: utilisation of authorised credit, trailing inflows against the
    loan balance, overdrawn deposit periods, term-loan growth over the year and
    a maturity within about six months.  ``risk_points`` is their sum and
    ``risk_band`` runs from A (lowest) to E.
    """
    feats = customer_features(accounts, txns, as_of)
    terms = term_loan_features(loans, as_of)
    joined = _full_by_customer(feats, terms)
    crd = F.col("crd_bal_cad")
    utilisation = F.try_divide(crd, F.when(F.col("auth_amt") > 0, F.col("auth_amt")))
    coverage = F.try_divide(F.col("inc_vol_12m_cad"), F.when(crd > 0, crd))
    growth = F.try_divide(F.col("term_bal_now") - F.col("term_bal_prev"),
                          F.when(F.col("term_bal_prev") > 0, F.col("term_bal_prev")))
    scored = joined.select(
        "*", utilisation.alias("utilisation"), coverage.alias("inflow_coverage"), as_double(growth).alias("term_growth"))
    points = (_points_above(F.col("utilisation"), card.high_utilisation)
              + F.when(crd > 0, _points_below(F.col("inflow_coverage"), card.low_coverage)).otherwise(0)
              + _points_at_least(F.col("overdrawn_periods"), card.overdrafts)
              + F.when(F.col("term_growth") > card.term_growth_limit, card.term_growth_points).otherwise(0)
              + F.when(F.col("days_to_nearest_maturity") <= card.near_maturity_days,
                       card.near_maturity_points).otherwise(0))
    band = None
    for limit, name in card.bands:
        band = F.when(F.col("risk_points") < limit, name) if band is None else band.when(F.col("risk_points") < limit, name)
    band = band.otherwise(card.worst_band)
    borrowers = scored.filter((crd > 0) | F.col("term_bal_now").isNotNull())
    return borrowers.withColumn("risk_points", points.cast("int")).withColumn("risk_band", band).select(
        "uen", "crd_bal_cad", "auth_amt", "utilisation", "inc_vol_12m_cad", "inflow_coverage", "overdrawn_periods",
        as_double("term_bal_now").alias("term_bal_now"), "term_growth", "days_to_nearest_maturity",
        "risk_points", "risk_band")


def _full_by_customer(feats: DataFrame, terms: DataFrame) -> DataFrame:
    """Customers of either side, features zero-filled where a side has no row (NULL key matches NULL)."""
    terms = terms.withColumnRenamed("uen", "__uen")
    joined = feats.join(terms, F.col("uen").eqNullSafe(F.col("__uen")), "full")
    counts = ["dep_bal_cad", "crd_bal_cad", "overdrawn_periods", "n_products", "inc_vol_12m_cad"]
    return joined.withColumn("uen", F.coalesce("uen", "__uen")).drop("__uen").fillna(0, counts)


def customer_segmentation_job(spark: SparkSession, data_dir: str, as_of: dt.date = settings.REPORT_AS_OF) -> DataFrame:
    return customer_segmentation(read_table(spark, data_dir, ACCOUNT_SNAPSHOTS),
                                 read_table(spark, data_dir, INCOMING_TXN_MONTHLY), as_of)


def credit_risk_scoring_job(spark: SparkSession, data_dir: str, as_of: dt.date = settings.REPORT_AS_OF) -> DataFrame:
    return credit_risk_scoring(read_table(spark, data_dir, ACCOUNT_SNAPSHOTS),
                               read_table(spark, data_dir, TERM_LOAN_FEATURES),
                               read_table(spark, data_dir, INCOMING_TXN_MONTHLY), as_of)
