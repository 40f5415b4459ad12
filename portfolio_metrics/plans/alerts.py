"""Transaction monitoring: months in which a customer's incoming volume leaves its usual range."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from portfolio_metrics.functions.money import as_double
from portfolio_metrics.operators.months import fill_months
from portfolio_metrics.operators.periods import with_period
from portfolio_metrics.sources.tables import INCOMING_TXN_MONTHLY, INCOMING_TXN_MONTHLY_COLUMNS, read_table

# Months before a month that say what is usual, and the standard deviations from their mean that count as unusual.
USUAL_MONTHS = 12
UNUSUAL_DEVIATIONS = 3.0


def unusual_volume_alerts(txns: DataFrame, months: int = USUAL_MONTHS, deviations: float = UNUSUAL_DEVIATIONS) -> DataFrame:
    """Customer months whose incoming volume is more than ``deviations`` standard deviations off the mean before.

    Rows sent twice count once.  Months without rows have a volume of 0, and a
    customer's first ``months`` months never raise an alert.  Distances from the
    mean are taken in exact decimals, so a steady customer has a deviation of
    exactly 0 and any change from it is an alert, with no ``deviation`` to state.
    """
    rows = with_period(txns.select(*INCOMING_TXN_MONTHLY_COLUMNS)).filter(F.col("d").isNotNull() & F.col("uen").isNotNull()).distinct()
    monthly = rows.groupBy("uen", F.trunc("d", "month").alias("month")).agg(F.sum("sum_credit_trans1").alias("volume"))
    observed = F.when(F.col("observed") == F.col("month"), F.col("volume"))
    series = fill_months(monthly, ["uen"]).withColumn("volume", F.coalesce(observed, F.lit(0)))

    before = Window.partitionBy("uen").orderBy("month").rowsBetween(-months, -1)
    prior = series.select("uen", "month", "volume", F.sum("volume").over(before).alias("total"),
                          F.collect_list("volume").over(before).alias("volumes")).filter(F.size("volumes") == months)

    def gap(volume):  # from the mean; times ``months``, which needs no rounding
        return as_double(volume * F.lit(months) - F.col("total")) / months

    squares = F.aggregate(F.transform("volumes", lambda v: gap(v) * gap(v)), F.lit(0.0), lambda a, b: a + b)
    measured = prior.select("uen", "month", as_double("volume").alias("volume"), (as_double("total") / months).alias("mean_prior"),
                            F.sqrt(squares / (months - 1)).alias("stddev_prior"), gap(F.col("volume")).alias("gap"))
    return measured.filter(F.abs("gap") > deviations * F.col("stddev_prior")).select(
        "uen", F.last_day("month").alias("rpt_prd_end_dt"), "volume", "mean_prior", "stddev_prior",
        F.try_divide("gap", "stddev_prior").alias("deviation"))


def unusual_volume_alerts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return unusual_volume_alerts(read_table(spark, data_dir, INCOMING_TXN_MONTHLY))
