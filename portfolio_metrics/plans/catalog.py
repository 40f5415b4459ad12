"""Attaching the hand-kept product catalogue to snapshot rows.

The catalogue is a small, fixed lookup whose four product levels are typed by
hand in mixed case with stray spaces.  Matching ignores case and outer spaces.
Spark broadcasts the catalogue while it is small, so the snapshot side
is never shuffled for these joins.
"""

from __future__ import annotations

import functools
import operator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from portfolio_metrics.functions.text import normalize_level
from portfolio_metrics.operators import relational
from portfolio_metrics.sources.tables import ACCOUNT_SNAPSHOTS, PRODUCT_CATALOG, read_table

LEVELS = ("lvl1_prod_dsc", "lvl2_prod_dsc", "lvl3_prod_dsc", "lvl4_prod_dsc")
SNAPSHOT_SIDE = ("acct_id", "load_ts", "rpt_prd_end_dt", *LEVELS)
CATALOGUE_SIDE = ("catalogue_id", "cat_prod_cd", "status")


def _catalogue(catalog: DataFrame) -> DataFrame:
    """The catalogue's identifying columns and levels."""
    return catalog.select("catalogue_id", F.col("prod_cd").alias("cat_prod_cd"), "status", *LEVELS)


def normalized_join(accounts: DataFrame, catalog: DataFrame) -> DataFrame:
    """Every snapshot row once per catalogue row whose normalised levels all match (NULL matches NULL)."""
    joined = relational.normalized_join(accounts.select(*SNAPSHOT_SIDE), _catalogue(catalog), LEVELS)
    return joined.select(*SNAPSHOT_SIDE, *CATALOGUE_SIDE)


def concat_key_join(accounts: DataFrame, catalog: DataFrame) -> DataFrame:
    """The joined-text-key lookup: levels cleaned, NULL replaced by a default word, joined with '|'."""
    joined = relational.join_concat_key(accounts.select(*SNAPSHOT_SIDE), _catalogue(catalog), LEVELS)
    return joined.select(*SNAPSHOT_SIDE, *CATALOGUE_SIDE)


def unmatched_products(accounts: DataFrame, catalog: DataFrame) -> DataFrame:
    """Normalised product-level combinations of the snapshots that match no catalogue entry, with row counts.

    Rows are counted per combination first; only the (few) combinations meet
    the catalogue.
    """
    names = ["lvl1", "lvl2", "lvl3", "lvl4"]
    counts = accounts.select(*[normalize_level(c).alias(n) for c, n in zip(LEVELS, names)]).groupBy(*names).agg(
        F.count(F.lit(1)).alias("n_rows"))
    known = catalog.select(*[normalize_level(c).alias(f"__c{i}") for i, c in enumerate(LEVELS)])
    cond = functools.reduce(operator.and_, [F.col(n).eqNullSafe(F.col(f"__c{i}")) for i, n in enumerate(names)])
    return counts.join(known, cond, "left_anti")


def normalized_join_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return normalized_join(read_table(spark, data_dir, ACCOUNT_SNAPSHOTS), read_table(spark, data_dir, PRODUCT_CATALOG))


def concat_key_join_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return concat_key_join(read_table(spark, data_dir, ACCOUNT_SNAPSHOTS), read_table(spark, data_dir, PRODUCT_CATALOG))


def unmatched_products_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return unmatched_products(read_table(spark, data_dir, ACCOUNT_SNAPSHOTS),
                              read_table(spark, data_dir, PRODUCT_CATALOG))
