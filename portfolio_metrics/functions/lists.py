"""Product-list expressions: sets, bags, sizes and penetration."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def sorted_set(c: Column | str) -> Column:
    """Aggregate: distinct non-NULL values in code-point order (empty if none)."""
    return F.array_sort(F.collect_set(_col(c)))


def union_of_sets(arrays: Column | str) -> Column:
    """Aggregate over array values: their distinct union, sorted."""
    return F.array_sort(F.array_distinct(F.flatten(F.collect_list(_col(arrays)))))


def or_empty(arr: Column | str) -> Column:
    """A NULL list becomes the empty list."""
    return F.coalesce(_col(arr), F.array().cast("array<string>"))


def non_empty_flag(arr: Column | str) -> Column:
    """1 if the list has elements, else 0."""
    return F.when(F.size(_col(arr)) > 0, F.lit(1)).otherwise(F.lit(0)).cast("int")


def size_change(curr: Column | str, prev: Column | str) -> Column:
    """Relative change in list size; NULL when the earlier list is empty."""
    n_curr = F.size(_col(curr)).cast("double")
    n_prev = F.size(_col(prev)).cast("double")
    return F.when(n_prev > 0, (n_curr - n_prev) / n_prev)


def bag_from_counts(value: Column | str, count: Column | str) -> Column:
    """A value repeated ``count`` times, for building bags from pre-counted values."""
    return F.array_repeat(_col(value), _col(count).cast("int"))


def count_listed_items(text: Column | str, sep: str = ",") -> Column:
    """Number of non-empty pieces of a separated list; NULL or '' gives 0.

    Pieces are not trimmed, so ``' '`` counts and a trailing separator does not.
    """
    pieces = F.split(F.coalesce(_col(text), F.lit("")), F.lit(_escape_regex(sep)))
    return F.size(F.filter(pieces, lambda x: x != F.lit(""))).cast("int")


def share(count: Column | str, total: Column | str) -> Column:
    """``count / total`` as double; NULL when total is NULL or 0."""
    total = _col(total).cast("double")
    return F.try_divide(_col(count).cast("double"), F.when(total != 0, total))


def join_list(arr: Column | str, sep: str = ", ") -> Column:
    """Joins list elements into text; the empty list gives ''."""
    return F.array_join(_col(arr), sep)


def _escape_regex(sep: str) -> str:
    special = set(r".^$*+?()[]{}|\\")
    return "".join("\\" + ch if ch in special else ch for ch in sep)


def level_count(*levels: Column | str, count_nulls: bool = False) -> Column:
    """Number of filled product levels; ``count_nulls=True`` counts every level given."""
    if count_nulls:
        return F.lit(len(levels)).cast("int")
    return F.size(F.array_compact(F.array(*[_col(c) for c in levels]))).cast("int")
