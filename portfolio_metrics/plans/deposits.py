"""Looking ahead on deposits: the risk that a customer withdraws most of its money, and a forecast with a range.

Both learn from the portfolio's own history.  A month of the past counts as a
lesson once its outcome is known; each model is measured first on months later
than all it learned from, and only then learns from everything known.
"""

from __future__ import annotations

import datetime as dt
import functools

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from portfolio_metrics import settings
from portfolio_metrics.functions.dates import month_start
from portfolio_metrics.functions.money import as_double
from portfolio_metrics.operators.joins import join_per_key, materialize
from portfolio_metrics.operators.periods import with_period
from portfolio_metrics.operators.quality import latest_load
from portfolio_metrics.sources.sinks import write_dataset
from portfolio_metrics.sources.tables import ACCOUNT_SNAPSHOTS, read_table

# Months ahead in which a loss of more than LOST_SHARE of the deposits counts as attrition.
ATTRITION_MONTHS = 3
LOST_SHARE = 0.5

# Months ahead that are forecast, and the shares of past outcomes below and above the range.
FORECAST_MONTHS = (1, 2, 3)
FORECAST_RANGE = (0.08, 0.92)

# Last months of known outcomes that only measure the models.
MEASURED_MONTHS = 12

RISK_FEATURES = ["size", "accounts", "largest_share", "against_year", "against_last_month", "swing"]


def deposit_history(accounts: DataFrame, as_of: dt.date, deposit: str = settings.DEPOSIT_LABEL) -> DataFrame:
    """Per customer and month-end up to ``as_of`` with deposits above 0: the amount, what led to it and what followed.

    ``after_1`` to ``after_3`` are the deposits one to three months later, 0
    without rows, and NULL where that month lies after ``as_of``.  The other
    columns describe the customer as known at the month-end.  Only the latest
    load of each account and date counts.
    """
    columns = accounts.select("acct_id", "uen", "rpt_prd_end_dt", "load_ts", "lvl1_prod_dsc", "balance")
    rows = with_period(columns.filter(F.col("rpt_prd_end_dt") <= as_of.isoformat())).filter(F.col("d") == F.last_day("d"))
    current = latest_load(rows, ["acct_id", "d"], "load_ts", ["uen", "lvl1_prod_dsc", "balance"])
    months = current.filter(F.col("uen").isNotNull() & (F.col("lvl1_prod_dsc") == deposit)).groupBy("uen", "d").agg(
        as_double(F.sum("balance")).alias("dep"), as_double(F.max("balance")).alias("largest"), F.count("balance").alias("n"))
    numbered = months.withColumn("month", F.year("d") * 12 + F.month("d"))

    in_order = Window.partitionBy("uen").orderBy("month")
    last_known = as_of.year * 12 + as_of.month
    year = in_order.rangeBetween(-12, -1)

    def later(k: int) -> Column:
        amount = F.max("dep").over(in_order.rangeBetween(k, k))
        return F.when(F.col("month") + k <= last_known, F.coalesce(amount, F.lit(0.0))).alias(f"after_{k}")

    def times(before: Column) -> Column:  # on a log scale, within a factor of 20; 0 without an amount before
        ratio = F.when(before > 0, F.log(F.col("dep") / before))
        return F.greatest(F.lit(-3.0), F.least(F.lit(3.0), F.coalesce(ratio, F.lit(0.0))))

    described = numbered.select(
        "uen", "d", "month", "dep", *[later(k) for k in FORECAST_MONTHS], F.log1p(F.abs("dep")).alias("size"),
        F.log1p(F.col("n").cast("double")).alias("accounts"),
        F.least(F.lit(1.0), F.coalesce(F.try_divide("largest", "dep"), F.lit(1.0))).alias("largest_share"),
        times(F.avg("dep").over(year)).alias("against_year"),
        times(F.max("dep").over(in_order.rangeBetween(-1, -1))).alias("against_last_month"),
        F.least(F.lit(3.0), F.coalesce(F.try_divide(F.stddev("dep").over(year), F.abs(F.avg("dep").over(year))), F.lit(0.0))).alias("swing"))
    return described.filter(F.col("dep") > 0)


def _split_month(as_of: dt.date, ahead: int) -> int:
    """Number of the first month that only measures: all outcomes learned from are known by then."""
    return as_of.year * 12 + as_of.month - ahead - MEASURED_MONTHS + 1


def attrition_scores(lessons: DataFrame, to_score: DataFrame) -> DataFrame:
    """``to_score`` with ``score``, the chance of ``lost`` = 1 as a logistic regression learns it from ``lessons``.

    Lessons that all end alike, or none at all, give everybody the same chance.
    """
    lost, total = lessons.agg(F.coalesce(F.sum("lost"), F.lit(0)), F.count(F.lit(1))).first()
    if not 0 < lost < total:
        return to_score.withColumn("score", F.lit((lost + 1) / (total + 2)))
    vectors = VectorAssembler(inputCols=RISK_FEATURES, outputCol="features")
    model = LogisticRegression(labelCol="lost", maxIter=50, regParam=1e-4).fit(vectors.transform(lessons))
    scored = model.transform(vectors.transform(to_score))
    return scored.withColumn("score", vector_to_array("probability")[1]).select(*to_score.columns, "score")


def with_outcome(history: DataFrame) -> DataFrame:
    """Months whose outcome is known, with ``lost`` = 1 where most of the deposits left in time."""
    after = F.col(f"after_{ATTRITION_MONTHS}")
    return history.filter(after.isNotNull()).withColumn("lost", (after < F.col("dep") * (1 - LOST_SHARE)).cast("int"))


def attrition_quality(history: DataFrame, as_of: dt.date) -> DataFrame:
    """How well the model tells months it did not learn from.

    One row: months measured, their share of attrition, the mean score, the
    area under the ROC curve (0.5 is chance), and the mean squared error of the
    scores beside that of one chance for everybody.
    """
    known, split = with_outcome(history), _split_month(as_of, ATTRITION_MONTHS)
    lessons, tests = known.filter(F.col("month") + ATTRITION_MONTHS <= split), known.filter(F.col("month") >= split)
    scored = materialize(attrition_scores(lessons, tests), "measured_attrition")
    usual = lessons.agg(F.avg("lost")).first()[0]
    area = BinaryClassificationEvaluator(labelCol="lost", rawPredictionCol="score").evaluate(scored) if scored.take(1) else None
    return scored.agg(
        F.count(F.lit(1)).alias("n_measured"), F.avg("lost").alias("share_lost"), F.avg("score").alias("mean_score"),
        F.lit(area).cast("double").alias("area_under_roc"), F.avg(F.pow(F.col("score") - F.col("lost"), 2)).alias("squared_error"),
        F.avg(F.pow(F.lit(usual).cast("double") - F.col("lost"), 2)).alias("squared_error_of_usual_share"))


def deposit_attrition_risk(history: DataFrame, as_of: dt.date) -> DataFrame:
    """Per customer with deposits at ``as_of``: the estimated chance that over half of them leave within three months."""
    scored = attrition_scores(with_outcome(history), history.filter(F.col("d") == F.lit(as_of)))
    return scored.select("uen", F.col("dep").alias("dep_bal_cad"), "score")


def _alike() -> list[Column]:
    """Customers are compared with those of a similar number of accounts and similar swings over their last year."""
    return [F.least(F.lit(4), F.floor(F.col("accounts") * 2)).cast("int").alias("few_or_many"),
            F.least(F.lit(5), F.floor(F.col("swing") * 5)).cast("int").alias("calm_or_not")]


def deposit_forecast(lessons: DataFrame, months: DataFrame) -> DataFrame:
    """Per row of ``months`` and month ahead: the expected deposits with a range.

    The forecast multiplies today's deposits by the median change of comparable
    customers over as many months; the range holds the middle part of their
    changes.  Comparable customers are few groups, so the changes stay a small
    table.  Groups without a lesson take the changes of all customers.
    """
    low, high = FORECAST_RANGE
    changes = functools.reduce(DataFrame.unionByName, [
        lessons.filter(F.col(f"after_{k}").isNotNull()).select(*_alike(), F.lit(k).alias("ahead"), (F.col(f"after_{k}") / F.col("dep")).alias("change"))
        for k in FORECAST_MONTHS])
    middle = F.percentile_approx("change", F.array(F.lit(low), F.lit(0.5), F.lit(high)), 10_000)
    keys = ["ahead", "few_or_many", "calm_or_not"]
    per_group = changes.groupBy(*keys).agg(middle.alias("q"))
    of_all = changes.groupBy("ahead").agg(middle.alias("q_all"))
    asked = months.select("*", *_alike(), F.explode(F.array(*[F.lit(k) for k in FORECAST_MONTHS])).alias("ahead"))
    found = join_per_key(join_per_key(asked, per_group, keys, "group_changes"), of_all, ["ahead"], "all_changes")
    q = F.coalesce("q", "q_all", F.array(F.lit(1.0), F.lit(1.0), F.lit(1.0)))
    return found.select(*months.columns, "ahead", (F.col("dep") * q[1]).alias("forecast"),
                        (F.col("dep") * q[0]).alias("low"), (F.col("dep") * q[2]).alias("high"))


def forecast_quality(history: DataFrame, as_of: dt.date) -> DataFrame:
    """Per month ahead, on months not learned from: how often the range holds, and misses beside carrying today's deposits forward."""
    ahead = max(FORECAST_MONTHS)
    split = _split_month(as_of, ahead)
    tests = history.filter((F.col("month") >= split) & F.col(f"after_{ahead}").isNotNull())
    made = deposit_forecast(history.filter(F.col("month") + ahead <= split), tests)
    truth = F.element_at(F.array(*[F.col(f"after_{k}") for k in FORECAST_MONTHS]), F.col("ahead"))
    miss, carried = [F.abs(F.col(c) - truth) / F.col("dep") for c in ("forecast", "dep")]
    return made.groupBy("ahead").agg(
        F.count(F.lit(1)).alias("n_measured"), F.avg(truth.between(F.col("low"), F.col("high")).cast("int")).alias("share_in_range"),
        F.median(miss).alias("median_miss"), F.median(carried).alias("median_miss_carried_forward"))


def deposit_attrition_risk_job(spark: SparkSession, data_dir: str, as_of: dt.date = settings.REPORT_AS_OF) -> DataFrame:
    """Attrition scores; the model's measured quality is written over ``deposit_attrition_quality``."""
    history = materialize(deposit_history(read_table(spark, data_dir, ACCOUNT_SNAPSHOTS), as_of), "deposit_history")
    write_dataset(attrition_quality(history, as_of), "deposit_attrition_quality")
    return deposit_attrition_risk(history, as_of)


def deposit_forecast_job(spark: SparkSession, data_dir: str, as_of: dt.date = settings.REPORT_AS_OF) -> DataFrame:
    """Deposits expected at the next month-ends; the measured error is written over ``deposit_forecast_quality``."""
    history = materialize(deposit_history(read_table(spark, data_dir, ACCOUNT_SNAPSHOTS), as_of), "deposit_history")
    write_dataset(forecast_quality(history, as_of), "deposit_forecast_quality")
    made = deposit_forecast(history, history.filter(F.col("d") == F.lit(as_of)))
    return made.select("uen", F.last_day(F.add_months(F.lit(month_start(as_of)), F.col("ahead"))).alias("rpt_prd_end_dt"),
                       F.col("dep").alias("dep_bal_cad"), "forecast", "low", "high")
