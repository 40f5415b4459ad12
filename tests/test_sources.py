"""Readers and writers: round trips, partition replacement and parameterised SQL."""

from __future__ import annotations

import datetime as dt

from portfolio_metrics.sources import (
    read_catalog_table,
    read_dataset,
    read_table,
    replace_partitions,
    write_dataset,
    write_parquet,
)
from portfolio_metrics.sources.sinks import read_if_exists
from portfolio_metrics.sources.tables import ACCOUNT_SNAPSHOT_COLUMNS, run_sql


def test_feed_reads_with_its_stored_schema(spark, data_root):
    accounts = read_table(spark, f"{data_root}/sf0.001", "account_snapshots")
    assert accounts.columns == ACCOUNT_SNAPSHOT_COLUMNS
    assert dict(accounts.dtypes)["balance"] == "decimal(18,2)"
    assert read_dataset(spark, f"{data_root}/sf0.001/product_catalog.parquet").count() == 24


def test_parquet_round_trip_keeps_rows_and_order_of_columns(spark, scratch_dir):
    df = spark.createDataFrame([(1, "a", dt.date(2024, 1, 31)), (2, None, None)], "k int, v string, d date")
    back = write_parquet(df, f"{scratch_dir}/t", partition_by=["d"])
    assert back.columns == ["k", "v", "d"]
    assert sorted(map(tuple, back.collect()), key=repr) == sorted(map(tuple, df.collect()), key=repr)


def test_replacing_partitions_keeps_the_others(spark):
    first = spark.createDataFrame([(1, dt.date(2024, 1, 31)), (2, dt.date(2024, 2, 29))], "k int, d date")
    replace_partitions(first, "unit_partitions", ["d"])
    again = spark.createDataFrame([(3, dt.date(2024, 2, 29))], "k int, d date")
    result = replace_partitions(again, "unit_partitions", ["d"])
    assert sorted(map(tuple, result.collect())) == [(1, dt.date(2024, 1, 31)), (3, dt.date(2024, 2, 29))]


def test_named_outputs_overwrite(spark):
    write_dataset(spark.createDataFrame([(1,)], "k int"), "unit_named")
    assert [r[0] for r in write_dataset(spark.createDataFrame([(2,)], "k int"), "unit_named").collect()] == [2]


def test_sql_with_named_parameters_and_catalog_reads(spark):
    spark.createDataFrame([(1, "a"), (2, "b")], "k int, v string").createOrReplaceTempView("unit_view")
    assert [r[0] for r in run_sql(spark, "SELECT v FROM unit_view WHERE k = :k", {"k": 2}).collect()] == ["b"]
    assert read_catalog_table(spark, "unit_view").count() == 2


def test_missing_dataset_reads_as_none(spark, scratch_dir):
    assert read_if_exists(spark, f"{scratch_dir}/nothing-here", "k int") is None


def test_every_feed_matches_its_declared_schema(spark, data_root):
    from portfolio_metrics.sources.tables import FEED_SCHEMAS, check_schema, require_schema

    for folder in ("sf0.001", "odd"):
        for name in FEED_SCHEMAS:
            df = read_table(spark, f"{data_root}/{folder}", name)
            assert check_schema(df, FEED_SCHEMAS[name]) == [], (folder, name)
            assert require_schema(df, name) is df


def test_schema_check_lists_every_difference(spark):
    import pytest

    from portfolio_metrics.sources.tables import check_schema, require_schema

    df = spark.createDataFrame([(1, "x", 2.0)], "row_id bigint, primary_key string, extra double")
    problems = check_schema(df, "row_id bigint, primary_key bigint, date string")
    assert problems == ["missing column date (string)", "column primary_key is string, expected bigint",
                        "unexpected column extra (double)"]
    with pytest.raises(ValueError, match="activity_metrics does not match"):
        require_schema(df, "activity_metrics")
