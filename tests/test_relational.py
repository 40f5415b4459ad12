"""Hand-built cases for the DataFrame building blocks (rows made up for the tests)."""

from __future__ import annotations

import datetime as dt
import decimal

from pyspark.sql import functions as F

from portfolio_metrics.operators import relational as R

D = decimal.Decimal
day = dt.date


def _rows(df, *cols):
    return sorted((tuple(r) for r in df.select(*cols).collect()), key=repr)


def test_period_filters_have_the_documented_edges(spark):
    dates = [day(2023, 12, 1), day(2023, 12, 2), day(2024, 11, 30), day(2024, 12, 1), day(2024, 12, 31),
             day(2025, 1, 1), day(2023, 12, 31), day(2024, 1, 1)]
    df = spark.createDataFrame([(d,) for d in dates], "d date")
    as_of = day(2024, 12, 31)
    assert _rows(R.filter_period(df, "d", as_of), "d") == [(day(2024, 12, 1),), (day(2024, 12, 31),)]
    assert {r[0] for r in R.filter_prior_window(df, "d", as_of).collect()} == {
        day(2023, 12, 2), day(2024, 11, 30), day(2023, 12, 31), day(2024, 1, 1)}
    assert {r[0] for r in R.filter_since(df, "d", as_of).collect()} == {
        day(2024, 1, 1), day(2024, 11, 30), day(2024, 12, 1), day(2024, 12, 31), day(2025, 1, 1)}
    assert {r[0] for r in R.filter_between(df, "d", day(2023, 12, 31), day(2024, 1, 1)).collect()} == {
        day(2023, 12, 31), day(2024, 1, 1)}
    assert {r[0] for r in R.filter_year(df, "d", as_of, offset=1).collect()} == {
        day(2023, 12, 1), day(2023, 12, 2), day(2023, 12, 31)}


def test_value_product_and_presence_filters(spark):
    df = spark.createDataFrame(
        [("deposits", "Chequing", "D"), ("deposits", "Revolving", "T"), ("Deposits", "Savings", "D"),
         ("term deposits", None, "L"), ("term deposits", "Non-Revolving", None), ("loans", "TERM", "D")],
        "l1 string, l2 string, t string")
    assert _rows(R.filter_values(df, "t", ["D", "T"]), "l1", "l2") == sorted(
        [("deposits", "Chequing"), ("deposits", "Revolving"), ("Deposits", "Savings"), ("loans", "TERM")], key=repr)
    assert _rows(R.filter_values(df, "t", "L"), "l1") == [("term deposits",)]
    assert _rows(R.filter_product(df, "deposits", "revolving", "l1", "l2"), "l1", "l2") == [("deposits", "Chequing")]
    assert R.filter_present(df, ["l2", "t"]).count() == 4


def test_projection_helpers(spark):
    df = spark.createDataFrame([(1, 2.0)], "a int, b double")
    assert R.relabel_columns(df, {"b": "Value in CAD", "a": "Row"}).columns == ["Value in CAD", "Row"]
    derived = R.derive_columns(df, {"c": "a + 1", "d": F.col("b") * 2, "e": 7})
    assert tuple(derived.select("c", "d", "e").first()) == (2, 4.0, 7)
    assert R.derive_if_present(df, ["a", "zz"], "x", F.col("a")).first()["x"] is None
    assert R.derive_if_present(df, ["a"], "x", F.col("a")).first()["x"] == 1
    assert R.fill_defaults(spark.createDataFrame([(None,)], "v double"), {"v": 0.0}).first()[0] == 0.0


def test_key_completion_and_joins(spark):
    source = spark.createDataFrame([("a",), ("a",), ("b",), (None,)], "k string")
    metrics = spark.createDataFrame([("a", 1), (None, 9)], "k string, m int")
    # SQL join semantics: the NULL key of the source finds no metric row
    assert _rows(R.complete_keys(source, metrics, "k"), "k", "m") == sorted([("a", 1), ("b", None), (None, None)],
                                                                             key=repr)
    detail = spark.createDataFrame([("a", 1), ("a", 2)], "k string, v int")
    dup_metric = spark.createDataFrame([("a", 5), ("a", 5)], "k string, t int")
    assert _rows(R.join_back(detail, dup_metric, "k"), "v", "t") == [(1, 5), (2, 5)]
    left = spark.createDataFrame([("a", day(2024, 1, 31))], "k string, d date")
    right = spark.createDataFrame([("a", day(2024, 1, 31), 3), ("a", day(2024, 2, 29), 4)], "k string, d date, x int")
    assert _rows(R.join_on_period(left, right, "k", "d"), "x") == [(3,)]
    chained = R.join_metrics(source.distinct(), [metrics, metrics.withColumnRenamed("m", "m2")], "k")
    assert set(chained.columns) == {"k", "m", "m2"}


def test_latest_and_trailing_rows_keep_ties_and_null_keys(spark):
    df = spark.createDataFrame(
        [("a", day(2024, 12, 31), 1), ("a", day(2024, 12, 31), 2), ("a", day(2023, 12, 31), 3),
         ("a", day(2024, 1, 1), 4), (None, day(2024, 6, 30), 5), (None, None, 6)],
        "k string, d date, v int")
    assert sorted(r["v"] for r in R.latest_rows(df, "k", "d").collect()) == [1, 2, 5]
    # 2024-01-01 is exactly 365 days before 2024-12-31: the window L - 365 < d <= L leaves it out
    assert sorted(r["v"] for r in R.trailing_rows(df, "k", "d").collect()) == [1, 2, 5]
    assert sorted(r["v"] for r in R.trailing_rows(df, "k", "d", days=366).collect()) == [1, 2, 4, 5]


def test_sums_sets_bags_and_totals(spark):
    df = spark.createDataFrame(
        [("a", "deposits", D("10.00"), D("0.5000"), "P2"), ("a", "deposits", D("10.00"), None, "P1"),
         ("a", "loans", D("4.00"), D("0.5000"), "P2"), ("b", "cards", D("1.00"), D("0.5000"), None),
         (None, "loans", D("2.00"), D("0.5000"), "P3")],
        "k string, cat string, amount decimal(18,2), rate decimal(9,4), p string")
    cats = R.category_sums(df, "k", "cat", {"dep": "deposits", "crd": "loans"}, "amount", "rate")
    got = {r["k"]: r for r in cats.collect()}
    assert (got["a"]["dep_cad"], got["a"]["dep_usd"], got["a"]["crd_usd"]) == (D("20.00"), D("5.000000"), D("2.000000"))
    assert got["b"]["dep_cad"] is None and got[None]["crd_cad"] == D("2.00")
    sums = {r["k"]: r for r in R.grouped_sum(df, ["k"], "amount", "rate").collect()}
    assert sums["a"]["total_cad"] == D("24.00") and sums["a"]["total_usd"] == D("7.000000")
    assert {r["k"]: r["products"] for r in R.product_set(df, "k", "p").collect()} == {
        "a": ["P1", "P2"], "b": [], None: ["P3"]}
    bags = {r["k"]: r["products"] for r in R.product_bag(df, ["k"], "p").collect()}
    assert bags == {"a": ["P1", "P2", "P2"], "b": [], None: ["P3"]}
    totals = R.partition_totals(df, "k", {"dep": ("amount", F.col("cat") == "deposits"), "all": ("amount", None)})
    assert {(r["k"], r["dep"], r["all"]) for r in totals.collect()} == {
        ("a", D("20.00"), D("24.00")), ("b", None, D("1.00")), (None, None, D("2.00"))}


def test_ordering_preview_and_union(spark):
    df = spark.createDataFrame([(3,), (1,), (2,), (None,)], "v int")
    assert [r[0] for r in R.sort_rows(df, [F.col("v").asc_nulls_first()]).collect()] == [None, 1, 2, 3]
    assert [r[0] for r in R.preview_rows(df, [F.col("v").desc_nulls_last()], 2).collect()] == [3, 2]
    a = spark.createDataFrame([(1, "x"), (1, "x"), (None, None)], "a int, b string")
    b = spark.createDataFrame([(None, None), (2, "y")], "a int, b string")
    assert _rows(R.union_distinct(a, b), "a", "b") == sorted([(1, "x"), (None, None), (2, "y")], key=repr)
    assert R.distinct_rows(a).count() == 2


def test_bags_by_year_and_lookup_joins(spark):
    df = spark.createDataFrame(
        [("a", day(2024, 3, 31), "X"), ("a", day(2024, 4, 30), "X"), ("a", day(2023, 3, 31), "Y"),
         ("a", day(2022, 3, 31), "Z"), ("b", day(2024, 1, 31), None)], "k string, d date, p string")
    assert _rows(R.product_bags_by_year(df, "k", "d", "p", day(2024, 12, 31)), "k", "curr", "prev") == [
        ("a", ["X", "X"], ["Y"])]
    assert _rows(R.product_bags_by_year(df, "k", "d", "p", day(2024, 12, 31), True), "curr") == [(["X"],)]
    left = spark.createDataFrame([(1, " Loans", None), (2, "cards", "Gold"), (3, None, None)], "id int, a string, b string")
    lookup = spark.createDataFrame([("LOANS ", None, "L1"), ("loans", None, "L2"), ("cards", "gold", "C1"),
                                    ("default_value", "default_value", "D1")], "a string, b string, code string")
    assert _rows(R.normalized_join(left, lookup, ["a", "b"]), "id", "code") == sorted(
        [(1, "L1"), (1, "L2"), (2, "C1"), (3, None)], key=repr)
    with_clash = lookup.withColumn("id", F.lit(99))
    assert "id_lookup" in R.normalized_join(left, with_clash, ["a", "b"]).columns
    # the joined text key lets a NULL meet a stored default word
    assert _rows(R.join_concat_key(left, lookup, ["a", "b"]), "id", "code") == sorted(
        [(1, "L1"), (1, "L2"), (2, "C1"), (3, "D1")], key=repr)


def test_per_key_join_gives_the_same_rows_for_small_and_large_sides(spark):
    from portfolio_metrics.operators.joins import join_per_key

    # made-up rows: one dominant key, a few small ones and NULL keys
    rows = spark.createDataFrame([("hot", i) for i in range(300)] + [("x", 1), ("y", 2), (None, 3), (None, 4)],
                                 "k string, v int")
    per_key = spark.createDataFrame([("hot", 10), ("x", 20), (None, 30)], "k string, total int")
    joined = join_per_key(rows, per_key, ["k"], "unit_totals")
    expected = sorted([("hot", i, 10) for i in range(300)] + [("x", 1, 20), ("y", 2, None), (None, 3, 30),
                                                                (None, 4, 30)], key=repr)
    assert _rows(joined, "k", "v", "total") == expected
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # as if the side were large
    try:
        assert _rows(join_per_key(rows, per_key, ["k"], "unit_totals"), "k", "v", "total") == expected
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
