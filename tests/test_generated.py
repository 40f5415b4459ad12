"""Generated inputs checked against plain-Python statements of the same rules."""

from __future__ import annotations

import re

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from portfolio_metrics.functions import count_listed_items, parse_iso_date

SHAPE = re.compile(r"[0-9]{4}-[0-9]{2}-[0-9]{2}")


def python_strict_date(text):
    """The date as ``yyyy-MM-dd`` text, or None; proleptic Gregorian, so year 0000 is a (leap) year."""
    if text is None or not SHAPE.fullmatch(text):
        return None
    y, m, d = int(text[:4]), int(text[5:7]), int(text[8:10])
    leap = y % 4 == 0 and (y % 100 != 0 or y % 400 == 0)
    days = [31, 29 if leap else 28, 31, 30, 31, 30, 31, 31, 30, 31, 30, 31]
    return text if 1 <= m <= 12 and 1 <= d <= days[m - 1] else None


def python_listed_count(text):
    return len([p for p in (text or "").split(",") if p != ""])


digits = st.text(alphabet="0123456789", min_size=1, max_size=5)
date_like = st.one_of(
    st.builds(lambda y, m, d: f"{y}-{m}-{d}", digits, digits, digits),
    st.builds(lambda y, m, d, tail: f"{y:04d}-{m:02d}-{d:02d}{tail}", st.integers(0, 9999), st.integers(0, 13),
              st.integers(0, 32), st.sampled_from(["", "", " ", " 00:00:00", "T00:00"])),
    st.text(alphabet="0123456789-/ :T", max_size=14),
    st.none(),
)


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(date_like, min_size=1, max_size=60))
def test_strict_date_matches_python(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r[0] for r in df.select(F.date_format(parse_iso_date("t"), "yyyy-MM-dd")).collect()]
    assert got == [python_strict_date(t) for t in texts]


listed = st.one_of(st.none(), st.text(alphabet="ab ,", max_size=12))


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(listed, min_size=1, max_size=60))
def test_listed_count_matches_python(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r[0] for r in df.select(count_listed_items("t")).collect()]
    assert got == [python_listed_count(t) for t in texts]


row = st.tuples(st.sampled_from(["a", "b", None]), st.integers(1, 4), st.integers(0, 2),
                st.one_of(st.none(), st.integers(-5, 9)))


@settings(max_examples=6, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(row, min_size=1, max_size=40))
def test_split_running_total_matches_brute_force(spark, rows):
    import datetime as dt
    import decimal

    from portfolio_metrics.operators.windows import running_total

    data = [(k, dt.date(2024, m, 28), t, None if v is None else decimal.Decimal(v)) for k, m, t, v in rows]
    df = spark.createDataFrame(data, "k string, d date, t int, v decimal(18,2)")
    order = [F.col("t"), F.col("v").asc_nulls_first()]
    got = running_total(df, ["k"], "d", order, "v")
    got_rows = sorted((tuple(r) for r in got.select("k", "d", "t", "v", "running_sum").collect()), key=repr)
    # finer pieces (period, then the first ordering column) must give the same sums
    finer = running_total(df, ["k"], ["d", "t"], order, "v")
    finer_rows = sorted((tuple(r) for r in finer.select("k", "d", "t", "v", "running_sum").collect()), key=repr)

    expected = []
    for key in {r[0] for r in data}:
        items = sorted((r for r in data if r[0] == key), key=lambda r: (r[1], r[2], r[3] is not None, r[3] or 0))
        total = None
        for r in items:
            if r[3] is not None:
                total = (total or 0) + r[3]
            expected.append((*r, total))
    assert got_rows == sorted(expected, key=repr)
    assert finer_rows == got_rows
