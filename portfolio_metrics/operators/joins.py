"""Join helpers: NULL-safe key matching and sides that are computed once."""

from __future__ import annotations

import functools
import operator
import uuid
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame

from portfolio_metrics.sources.sinks import checkpoint_root


def null_safe_join(left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "left",
                   extra: Column | None = None) -> DataFrame:
    """Join on equal keys where NULL matches NULL, keeping the left key columns.

    Report grouping treats a NULL customer key as a customer of its own, so the
    pieces of one report must also meet on it.  Spark plans ``<=>`` keys as a
    regular equi-join, so hash and sort-merge strategies stay available.
    """
    renamed = {k: f"__right_{k}" for k in keys}
    r = right.withColumnsRenamed(renamed)
    conds = [left[k].eqNullSafe(r[v]) for k, v in renamed.items()]
    if extra is not None:
        conds.append(extra)
    cond = functools.reduce(operator.and_, conds)
    return left.join(r, cond, how).drop(*renamed.values())


def materialize(df: DataFrame, label: str) -> DataFrame:
    """Writes ``df`` once as Parquet under ``spark.checkpoint.dir`` and returns the data read back.

    This cuts the lineage (a later failure re-reads the files instead of
    recomputing the plan) and gives the planner the real size of the data.
    """
    spark = df.sparkSession
    path = f"{checkpoint_root(spark)}/{label}-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return spark.read.parquet(path)


def join_per_key(rows: DataFrame, per_key: DataFrame, keys: Sequence[str], label: str, how: str = "left") -> DataFrame:
    """Attaches a one-row-per-key side to many rows (NULL keys match NULL keys).

    The side is written once, so the planner knows its size in bytes: it
    broadcasts a small one, and for a large one adaptive execution splits the
    partition of a dominant key.
    """
    return null_safe_join(rows, materialize(per_key, label), keys, how=how)
