"""Writers for report outputs.

Outputs are Parquet folders under one output root: the session setting
``spark.portfolio_metrics.output_dir`` when present, else the session's warehouse
folder, which on a cluster is shared storage.  Writers return the data read
back from storage, so a caller's result never depends on re-running the plan.
"""

from __future__ import annotations

import hashlib
import re
import tempfile
from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

OUTPUT_DIR_SETTING = "spark.portfolio_metrics.output_dir"


def output_root(spark: SparkSession) -> str:
    root = spark.conf.get(OUTPUT_DIR_SETTING, None) or spark.conf.get("spark.sql.warehouse.dir")
    return root.rstrip("/")


def output_path(spark: SparkSession, name: str) -> str:
    return f"{output_root(spark)}/{name}"


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder the cluster names in ``spark.checkpoint.dir``.

    A session that runs in one process (``local[...]``) and names none gets a
    temporary folder for its lifetime.  A cluster must name a shared one.
    """
    context = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    if not root:
        if not re.fullmatch(r"local(\[.*\])?", context.master):
            raise RuntimeError("set spark.checkpoint.dir to a folder that the driver and all executors share")
        context.setCheckpointDir(tempfile.mkdtemp(prefix="portfolio-checkpoints-"))
        root = context.getCheckpointDir()
    return root.rstrip("/")


def write_parquet(df: DataFrame, path: str, partition_by: Sequence[str] = ()) -> DataFrame:
    """Overwrite a Parquet folder (optionally partitioned) and read it back."""
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path).select(*df.columns)


def write_dataset(df: DataFrame, name: str, partition_by: Sequence[str] = ()) -> DataFrame:
    """Overwrite the named output table under the output root and read it back."""
    return write_parquet(df, output_path(df.sparkSession, name), partition_by)


def publish_table(df: DataFrame, name: str) -> DataFrame:
    """Write a table with its schema under a name of the session's catalog, replacing an earlier one, and open it by that name.

    Its files lie in the output root, so they stay where they are when a
    catalog that lasts only for the session forgets the name.
    """
    spark = df.sparkSession
    df.write.mode("overwrite").format("parquet").option("path", output_path(spark, f"published/{name}")).saveAsTable(name)
    return spark.table(name)


def rebalanced(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Groups rows by the output partition columns before a partitioned write.

    Adaptive execution then splits large partitions and merges small ones, so
    each output partition gets a few well-sized files instead of one small file
    per task.  Used where the rows come out of a shuffle (aggregates, merges,
    de-duplicated batches), which scatters every period over every task.
    """
    return df.hint("rebalance", *cols)


def replace_partitions(df: DataFrame, name: str, partition_by: Sequence[str]) -> DataFrame:
    """Overwrite only the partitions present in ``df``; others stay as they are.

    Re-running one period therefore replaces that period alone.
    """
    path = output_path(df.sparkSession, name)
    (rebalanced(df, partition_by).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
       .partitionBy(*partition_by).parquet(path))
    return df.sparkSession.read.schema(df.schema).parquet(path).select(*df.columns)


def feed_scoped_name(base: str, source: str) -> str:
    """Name of a stateful table kept per source feed (a stable digest of the source location).

    Tables that accumulate deliveries (merged current state, streamed ingests)
    must never mix two feeds, so each source location gets its own table.
    """
    digest = hashlib.sha1(source.rstrip("/").encode("utf-8")).hexdigest()[:12]
    return f"{base}_{digest}"


def read_if_exists(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame | None:
    """The Parquet dataset at ``path`` with the given schema, or None when nothing is there yet."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None
