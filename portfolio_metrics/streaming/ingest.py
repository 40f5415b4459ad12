"""Streaming intake of the snapshot and transaction feeds.

Feeds land as Parquet files in a folder.  A file stream source picks up new
files; each micro-batch is merged into period-partitioned tables by
``foreachBatch``:

* copies are removed within the batch, then by an anti-join against rows
  already stored in the batch's periods, so a re-sent row is dropped however
  late it arrives, with no streaming state that grows with the feed and no
  watermark that would discard late rows;
* a restart re-runs the last uncommitted batch, and the anti-join makes that
  re-run add nothing, so rows are neither lost nor repeated.

The monthly transaction totals are rebuilt for exactly the periods a batch
touched (dynamic partition overwrite), so late rows update their month.
"""

from __future__ import annotations

import functools
import operator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from portfolio_metrics.functions.dates import parse_iso_date
from portfolio_metrics.functions.money import as_double
from portfolio_metrics.sources.sinks import (
    feed_scoped_name,
    output_path,
    read_if_exists,
    rebalanced,
)
from portfolio_metrics.sources.tables import (
    ACCOUNT_SNAPSHOT_COLUMNS,
    ACCOUNT_SNAPSHOTS,
    ACCOUNT_SNAPSHOTS_DDL,
    INCOMING_TXN_MONTHLY,
    INCOMING_TXN_MONTHLY_DDL,
    table_path,
)

INGESTED_SNAPSHOTS_DDL = ACCOUNT_SNAPSHOTS_DDL + ", period date"
STORED_TXN_DDL = INCOMING_TXN_MONTHLY_DDL + ", period date"
MONTHLY_TOTALS_DDL = "uen string, total_cad double, total_usd double, n_rows bigint, rpt_prd_end_dt date"
MONTHLY_TOTAL_COLUMNS = ["uen", "rpt_prd_end_dt", "total_cad", "total_usd", "n_rows"]


def feed_stream(spark: SparkSession, folder: str, ddl: str, file_glob: str,
                max_files_per_trigger: int | None = None) -> DataFrame:
    """New Parquet files of one feed in ``folder`` as a stream, read with a declared schema."""
    reader = spark.readStream.schema(ddl).option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(folder)


def _stored_in_periods(stored: DataFrame, batch: DataFrame) -> DataFrame:
    """Stored rows of the periods present in the batch (NULL period included).

    A batch has a few month-ends.  They are named as literals, so only their
    partitions of the stored table are read.
    """
    periods = [row["period"] for row in batch.select("period").distinct().collect()]
    dated = F.col("period").isin([p for p in periods if p is not None])
    return stored.filter(dated | F.col("period").isNull() if None in periods else dated)


def new_snapshot_rows(batch: DataFrame, stored: DataFrame | None) -> DataFrame:
    """Rows of a batch not yet stored, each once.

    Copies within the batch go by a whole-row ``distinct`` (a plain hash
    aggregate).  Against stored rows, the feed's guarantee that rows sharing
    ``acct_id`` and ``load_ts`` are exact copies lets that pair identify a row.
    """
    fresh = batch.distinct()
    if stored is None:
        return fresh
    seen = _stored_in_periods(stored, fresh).select("acct_id", "load_ts")
    return fresh.join(seen, ["acct_id", "load_ts"], "left_anti")


def new_transaction_rows(batch: DataFrame, stored: DataFrame | None) -> DataFrame:
    """Rows of a batch not yet stored, each once, comparing all columns with NULL equal to NULL."""
    fresh = batch.distinct()
    if stored is None:
        return fresh
    seen = _stored_in_periods(stored, fresh).select(*[F.col(c).alias(f"__s_{c}") for c in fresh.columns])
    cond = functools.reduce(operator.and_, [fresh[c].eqNullSafe(seen[f"__s_{c}"]) for c in fresh.columns])
    return fresh.join(seen, cond, "left_anti")


def monthly_totals(rows: DataFrame) -> DataFrame:
    """Per customer and period: incoming credits in CAD and USD and the number of rows."""
    usd = F.col("sum_credit_trans1") * F.col("exg_rate_val")
    return rows.filter(F.col("period").isNotNull()).groupBy("uen", "period").agg(
        as_double(F.sum("sum_credit_trans1")).alias("total_cad"),
        as_double(F.sum(usd)).alias("total_usd"),
        F.count(F.lit(1)).alias("n_rows"),
    ).select("uen", "total_cad", "total_usd", "n_rows", F.col("period").alias("rpt_prd_end_dt"))


def ingest_snapshots(spark: SparkSession, folder: str, table_path: str, checkpoint: str,
                     file_glob: str = "*", max_files_per_trigger: int | None = None) -> DataFrame:
    """Streams snapshot files into a period-partitioned table without copies; returns the table."""
    stream = feed_stream(spark, folder, ACCOUNT_SNAPSHOTS_DDL, file_glob, max_files_per_trigger).withColumn(
        "period", parse_iso_date("rpt_prd_end_dt"))

    def merge_batch(batch: DataFrame, batch_id: int) -> None:
        stored = read_if_exists(spark, table_path, INGESTED_SNAPSHOTS_DDL)
        fresh = rebalanced(new_snapshot_rows(batch, stored), ["period"])
        fresh.write.mode("append").partitionBy("period").parquet(table_path)

    query = (stream.writeStream.foreachBatch(merge_batch).option("checkpointLocation", checkpoint)
             .trigger(availableNow=True).start())
    query.awaitTermination()
    result = read_if_exists(spark, table_path, INGESTED_SNAPSHOTS_DDL)
    if result is None:
        return spark.createDataFrame([], INGESTED_SNAPSHOTS_DDL)
    return result.select(*ACCOUNT_SNAPSHOT_COLUMNS, "period")


def ingest_transaction_totals(spark: SparkSession, folder: str, rows_path: str, totals_path: str, checkpoint: str,
                              file_glob: str = "*", max_files_per_trigger: int | None = None) -> DataFrame:
    """Streams transaction files, keeps distinct rows and per-month totals; returns the totals."""
    stream = feed_stream(spark, folder, INCOMING_TXN_MONTHLY_DDL, file_glob, max_files_per_trigger).withColumn(
        "period", parse_iso_date("rpt_prd_end_dt"))

    def merge_batch(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        stored = read_if_exists(spark, rows_path, STORED_TXN_DDL)
        fresh = rebalanced(new_transaction_rows(batch, stored), ["period"])
        fresh.write.mode("append").partitionBy("period").parquet(rows_path)
        everything = spark.read.schema(STORED_TXN_DDL).parquet(rows_path)
        touched = _stored_in_periods(everything, batch.filter(F.col("period").isNotNull()))
        (rebalanced(monthly_totals(touched), ["rpt_prd_end_dt"]).write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("rpt_prd_end_dt").parquet(totals_path))
        batch.unpersist()

    query = (stream.writeStream.foreachBatch(merge_batch).option("checkpointLocation", checkpoint)
             .trigger(availableNow=True).start())
    query.awaitTermination()
    result = read_if_exists(spark, totals_path, MONTHLY_TOTALS_DDL)
    if result is None:
        return spark.createDataFrame([], MONTHLY_TOTALS_DDL).select(*MONTHLY_TOTAL_COLUMNS)
    return result.select(*MONTHLY_TOTAL_COLUMNS)


def _checkpoint_for(table: str) -> str:
    """Checkpoint folder of a stream: inside the table it fills.

    Progress and output live and go together: if the table is removed, so is
    the record of which files it holds, and the next run ingests them again
    instead of skipping them.  Parquet readers ignore folders starting with
    an underscore.
    """
    return f"{table.rstrip('/')}/_checkpoint"


def _files_of(data_dir: str, feed: str) -> str:
    """A feed's path as a pattern, so that streams read it alike whether it is one file or a folder of files.

    The pattern matches no other name: its last letter is a set of one.
    """
    path = table_path(data_dir, feed)
    return f"{path[:-1]}[{path[-1]}]"


def snapshot_stream_ingest_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Streams the snapshot feed of a data folder into its ingested table."""
    table = output_path(spark, feed_scoped_name("snapshot_stream", data_dir))
    return ingest_snapshots(spark, _files_of(data_dir, ACCOUNT_SNAPSHOTS), table, _checkpoint_for(table))


def txn_stream_monthly_totals_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Streams the monthly transaction feed of a data folder into per-month totals."""
    name = feed_scoped_name("txn_stream", data_dir)
    rows, totals = output_path(spark, f"{name}_rows"), output_path(spark, f"{name}_totals")
    return ingest_transaction_totals(spark, _files_of(data_dir, INCOMING_TXN_MONTHLY), rows, totals, _checkpoint_for(totals))

