"""General DataFrame building blocks used by the reports.

Plain functions over DataFrames: projections and relabelling, period and
value filters, joins that complete key sets, grouped and conditional sums,
product sets and bags, per-key totals, sorting, previews and unions.  Each is
written so Catalyst can push its filters to the scan and plan it with the rest
of the query.
"""

from __future__ import annotations

import datetime as dt
import functools
import operator
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from portfolio_metrics.functions.dates import (
    in_range,
    lookback_start,
    month_start,
    next_month_start,
)
from portfolio_metrics.functions.lists import bag_from_counts, sorted_set
from portfolio_metrics.functions.money import at_row_rate, sum_when
from portfolio_metrics.functions.text import MISSING_LEVEL_WORD, composite_key, normalize_level
from portfolio_metrics.operators.joins import join_per_key, null_safe_join
from portfolio_metrics.operators.periods import rows_at_latest, rows_in_trailing_window


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


# Projections ---------------------------------------------------------------------------------

def select_columns(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Keeps the listed columns, in order."""
    return df.select(*cols)


def relabel_columns(df: DataFrame, mapping: Mapping[str, str]) -> DataFrame:
    """Selects columns under display labels (labels may hold spaces and hyphens)."""
    return df.select(*[F.col(c).alias(label) for c, label in mapping.items()])


def derive_columns(df: DataFrame, exprs: Mapping[str, Column | str | object]) -> DataFrame:
    """Adds or replaces columns from Column expressions, SQL expression text or constants."""
    cols = {}
    for name, e in exprs.items():
        if isinstance(e, Column):
            cols[name] = e
        elif isinstance(e, str):
            cols[name] = F.expr(e)
        else:
            cols[name] = F.lit(e)
    return df.withColumns(cols)


def derive_if_present(df: DataFrame, needs: Sequence[str], name: str, expr: Column,
                      null_type: str = "double") -> DataFrame:
    """Computes a column when all its input columns exist, else adds a typed NULL."""
    if all(c in df.columns for c in needs):
        return df.withColumn(name, expr)
    return df.withColumn(name, F.lit(None).cast(null_type))


# Filters -------------------------------------------------------------------------------------

def filter_period(df: DataFrame, date_col: str, as_of: dt.date) -> DataFrame:
    """Keeps rows dated in the calendar month of ``as_of``."""
    return df.filter(in_range(F.col(date_col), month_start(as_of), next_month_start(as_of)))


def filter_prior_window(df: DataFrame, date_col: str, as_of: dt.date, days: int = 365) -> DataFrame:
    """Keeps ``M - days <= d < M``, where M is the first day of the as-of month."""
    m = month_start(as_of)
    return df.filter(in_range(F.col(date_col), lookback_start(m, days), m))


def filter_since(df: DataFrame, date_col: str, as_of: dt.date, days: int = 365) -> DataFrame:
    """Keeps ``d >= as_of - days``, with no upper bound."""
    return df.filter(F.col(date_col) >= F.lit(as_of - dt.timedelta(days=days)))


def filter_between(df: DataFrame, date_col: str, lo: dt.date, hi: dt.date) -> DataFrame:
    """Keeps a date range closed at both ends."""
    return df.filter(F.col(date_col).between(F.lit(lo), F.lit(hi)))


def filter_year(df: DataFrame, date_col: str, as_of: dt.date, offset: int = 0) -> DataFrame:
    """Keeps one calendar year (``offset`` years before the as-of year) as a date range.

    A range on the bare column, unlike ``year(d) = y``, reaches the scan.
    """
    y = as_of.year - offset
    return df.filter(in_range(F.col(date_col), dt.date(y, 1, 1), dt.date(y + 1, 1, 1)))


def filter_values(df: DataFrame, col: str, values: object | Sequence[object]) -> DataFrame:
    """Case-sensitive equality with one value, or membership in a list."""
    if isinstance(values, (list, tuple, set, frozenset)):
        return df.filter(F.col(col).isin(list(values)))
    return df.filter(F.col(col) == F.lit(values))


def filter_product(df: DataFrame, include: str, exclude: str, level1: str = "lvl1_prod_dsc",
                   level2: str = "lvl2_prod_dsc") -> DataFrame:
    """Level 1 contains ``include`` (case kept) and lower-cased level 2 lacks ``exclude``; NULL level 2 fails."""
    return df.filter(F.col(level1).contains(include) & ~F.lower(F.col(level2)).contains(exclude))


def filter_present(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Keeps rows where every listed column is non-NULL."""
    return df.filter(functools.reduce(operator.and_, [F.col(c).isNotNull() for c in cols]))


def fill_defaults(df: DataFrame, defaults: Mapping[str, object]) -> DataFrame:
    """Replaces NULL with a per-column constant."""
    return df.fillna(dict(defaults))


# Joins ---------------------------------------------------------------------------------------

def join_metrics(base: DataFrame, others: Sequence[DataFrame], key: str | Sequence[str]) -> DataFrame:
    """Chain of left joins on the key (SQL semantics: a NULL key matches nothing)."""
    keys = [key] if isinstance(key, str) else list(key)
    return functools.reduce(lambda acc, o: acc.join(o, keys, "left"), others, base)


def join_on_period(left: DataFrame, right: DataFrame, key: str, date_col: str) -> DataFrame:
    """Left join on customer and period."""
    return left.join(right, [key, date_col], "left")


def complete_keys(source: DataFrame, metrics: DataFrame, key: str) -> DataFrame:
    """Every key of the source, with its metrics where there are any."""
    return source.select(key).distinct().join(metrics, key, "left")


def latest_rows(df: DataFrame, key: str | Sequence[str], date_col: str) -> DataFrame:
    """Rows of each key at its latest non-NULL date, ties kept."""
    keys = [key] if isinstance(key, str) else list(key)
    return rows_at_latest(df.filter(F.col(date_col).isNotNull()), keys, date_col)


def trailing_rows(df: DataFrame, key: str | Sequence[str], date_col: str, days: int = 365) -> DataFrame:
    """Rows of each key with ``L - days < d <= L`` for its latest date L."""
    keys = [key] if isinstance(key, str) else list(key)
    return rows_in_trailing_window(df.filter(F.col(date_col).isNotNull()), keys, date_col, days).drop("latest")


def join_back(df: DataFrame, metric: DataFrame, key: str | Sequence[str]) -> DataFrame:
    """Left-joins de-duplicated (key, value) rows onto the detail rows."""
    keys = [key] if isinstance(key, str) else list(key)
    return df.join(metric.distinct(), keys, "left")


# Aggregates ----------------------------------------------------------------------------------

def grouped_sum(df: DataFrame, keys: Sequence[str], amount: str, rate: str,
                names: tuple[str, str] = ("total_cad", "total_usd")) -> DataFrame:
    """Sums the amount and the amount at the row rate per group."""
    return df.groupBy(*keys).agg(F.sum(amount).alias(names[0]), F.sum(at_row_rate(amount, rate)).alias(names[1]))


def category_sums(df: DataFrame, key: str | Sequence[str], category_col: str, categories: Mapping[str, str],
                  amount: str = "balance", rate: str = "exg_rate_val") -> DataFrame:
    """Pivots categories into ``<name>_cad`` and ``<name>_usd`` sums; a NULL rate affects only USD."""
    keys = [key] if isinstance(key, str) else list(key)
    aggs = []
    for name, label in categories.items():
        cond = F.col(category_col) == label
        aggs += [sum_when(cond, amount).alias(f"{name}_cad"), sum_when(cond, at_row_rate(amount, rate)).alias(f"{name}_usd")]
    return df.groupBy(*keys).agg(*aggs)


def currency_sums(df: DataFrame, key: str, classes: Mapping[str, Column], conversions: Mapping[str, Column]) -> DataFrame:
    """Sums each product class in each currency: ``<class>_<currency>`` per key."""
    return df.groupBy(key).agg(*[sum_when(cond, conv).alias(f"{cls}_{cur}")
                                 for cls, cond in classes.items() for cur, conv in conversions.items()])


def product_set(df: DataFrame, key: str | Sequence[str], col: str, cond: Column | None = None,
                out: str = "products") -> DataFrame:
    """Distinct non-NULL values per key under a condition, sorted."""
    keys = [key] if isinstance(key, str) else list(key)
    value = F.col(col) if cond is None else F.when(cond, F.col(col))
    return df.groupBy(*keys).agg(sorted_set(value).alias(out))


def product_bag(df: DataFrame, keys: Sequence[str], col: str, out: str = "products") -> DataFrame:
    """Non-NULL values per group with duplicates kept, sorted; groups with none get ``[]``.

    Values are counted per (group, value) first, so what is gathered per group
    is one entry per distinct value however many rows repeat it.
    """
    counted = df.groupBy(*keys, col).agg(F.count(F.lit(1)).alias("__n"))
    entry = F.when(F.col(col).isNotNull(), F.struct(F.col(col).alias("v"), F.col("__n").alias("n")))
    grouped = counted.groupBy(*keys).agg(F.array_sort(F.collect_list(entry)).alias("__vals"))
    bag = F.flatten(F.transform("__vals", lambda s: bag_from_counts(s["v"], s["n"])))
    return grouped.select(*keys, bag.alias(out))


def distinct_rows(df: DataFrame) -> DataFrame:
    """Removes duplicate rows; NULLs count as equal."""
    return df.distinct()


def partition_total(df: DataFrame, key: str, value: Column | str, cond: Column | None = None,
                    out: str = "partition_total") -> DataFrame:
    """The key's total of ``value`` over rows meeting ``cond``, repeated on each of its rows.

    Computed as an aggregate joined back on the key (NULL keys form a group),
    so a dominant key is reduced map-side rather than gathered into one window.
    """
    return partition_totals(df, key, {out: (value, cond)})


def partition_totals(df: DataFrame, key: str, totals: Mapping[str, tuple[Column | str, Column | None]]) -> DataFrame:
    """Several conditional per-key totals attached to every row with one aggregate and one join.

    ``totals`` maps an output name to ``(value, condition)``; a ``None``
    condition takes every row.
    """
    aggs = [F.sum(_col(v) if c is None else F.when(c, _col(v))).alias(name) for name, (v, c) in totals.items()]
    return join_per_key(df, df.groupBy(key).agg(*aggs), [key], "key_totals")


# Ordering and sets ---------------------------------------------------------------------------

def sort_rows(df: DataFrame, cols: Sequence[Column | str]) -> DataFrame:
    """Global ascending sort."""
    return df.orderBy(*cols)


def preview_rows(df: DataFrame, order: Sequence[Column | str], n: int = 20) -> DataFrame:
    """The first ``n`` rows in the given order (each task keeps its best ``n`` before the merge)."""
    return df.orderBy(*order).limit(n)


def union_distinct(a: DataFrame, b: DataFrame) -> DataFrame:
    """Positional union that removes duplicates, also within one side."""
    return a.union(b).distinct()


# Lookup joins --------------------------------------------------------------------------------

def _lookup_columns(left: DataFrame, lookup: DataFrame, join_cols: Sequence[str]) -> list[Column]:
    """Lookup columns to keep: join columns dropped, other clashes with the left side suffixed."""
    return [F.col(c).alias(f"{c}_lookup" if c in left.columns else c)
            for c in lookup.columns if c not in join_cols]


def normalized_join(left: DataFrame, lookup: DataFrame, cols: Sequence[str], how: str = "left") -> DataFrame:
    """Joins on columns compared lower-cased and trimmed of outer spaces, NULL matching only NULL.

    Values that are not text are compared as text.  Left columns keep their
    stored values; the lookup's join columns are dropped and its other columns
    named like left ones get a ``_lookup`` suffix.
    """
    left_keys = [normalize_level(F.col(c).cast("string")).alias(f"__l{i}") for i, c in enumerate(cols)]
    right_keys = [normalize_level(F.col(c).cast("string")).alias(f"__r{i}") for i, c in enumerate(cols)]
    lhs = left.select("*", *left_keys)
    rhs = lookup.select(*_lookup_columns(left, lookup, cols), *right_keys)
    cond = functools.reduce(operator.and_, [F.col(f"__l{i}").eqNullSafe(F.col(f"__r{i}")) for i in range(len(cols))])
    return lhs.join(rhs, cond, how).drop(*[f"__l{i}" for i in range(len(cols))], *[f"__r{i}" for i in range(len(cols))])


def join_concat_key(left: DataFrame, lookup: DataFrame, cols: Sequence[str], sep: str = "|",
                    default: str = MISSING_LEVEL_WORD, how: str = "left") -> DataFrame:
    """Joins on one text key: the columns cleaned, NULL replaced by a default word, joined by ``sep``.

    Repeated lookup keys multiply left rows.  A NULL matches a stored default
    word, and the separator inside values can make different tuples meet.
    Column names are handled as in ``normalized_join``.
    """
    lhs = left.select("*", composite_key(cols, sep, default).alias("__lkey"))
    rhs = lookup.select(*_lookup_columns(left, lookup, cols), composite_key(cols, sep, default).alias("__rkey"))
    return lhs.join(rhs, F.col("__lkey") == F.col("__rkey"), how).drop("__lkey", "__rkey")


def product_bags_by_year(df: DataFrame, key: str, date_col: str, col: str, as_of: dt.date,
                         distinct: bool = False) -> DataFrame:
    """Per key: non-NULL values of the as-of calendar year and of the year before, sorted.

    Bags keep one entry per row; ``distinct=True`` keeps each value once.
    Values are counted per (key, year, value) before they are gathered.  Keys
    with no value in either year are absent.
    """
    this_start, next_start = dt.date(as_of.year, 1, 1), dt.date(as_of.year + 1, 1, 1)
    prev_start = dt.date(as_of.year - 1, 1, 1)
    rows = df.filter(in_range(F.col(date_col), prev_start, next_start) & F.col(col).isNotNull()).select(
        key, (F.col(date_col) >= F.lit(this_start)).alias("__this"), F.col(col).alias("__v"))
    counted = rows.groupBy(key, "__this", "__v").agg(F.count(F.lit(1)).alias("__n"))
    reps = F.lit(1) if distinct else F.col("__n")
    entry = F.struct(F.col("__v").alias("v"), reps.alias("n"))
    grouped = counted.groupBy(key).agg(
        F.array_sort(F.collect_list(F.when(F.col("__this"), entry))).alias("__c"),
        F.array_sort(F.collect_list(F.when(~F.col("__this"), entry))).alias("__p"))
    def expand(arr: str) -> Column:
        return F.flatten(F.transform(arr, lambda s: bag_from_counts(s["v"], s["n"])))

    return grouped.select(key, expand("__c").alias("curr"), expand("__p").alias("prev"))


# Row-level derivations -----------------------------------------------------------------------

def date_durations(df: DataFrame, spans: Mapping[str, tuple[Column | str, Column | str]]) -> DataFrame:
    """Adds day counts between pairs of dates: ``{out: (start, end)}`` gives ``end - start`` in days.

    NULL when either date is NULL; negative when the end comes first.
    """
    return df.withColumns({out: F.datediff(_col(end), _col(start)).cast("int") for out, (start, end) in spans.items()})


def encode_flags(df: DataFrame, mappings: Mapping[str, tuple[str, Mapping[str, int]]]) -> DataFrame:
    """Maps code columns to numbers: ``{out: (column, {code: number})}``.

    Codes are compared upper-cased and trimmed of outer spaces; any other value,
    NULL included, gives NULL.
    """
    cols = {}
    for out, (col, codes) in mappings.items():
        v = F.upper(F.trim(F.col(col)))
        expr = None
        for code, number in codes.items():
            cond = v == F.lit(code.strip().upper())
            expr = F.when(cond, F.lit(number)) if expr is None else expr.when(cond, F.lit(number))
        cols[out] = expr.cast("int")
    return df.withColumns(cols)
