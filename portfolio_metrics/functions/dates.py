"""Date expressions for reporting periods delivered as text.

Feeds deliver the period end as ``yyyy-MM-dd`` text, with a share of malformed
values (``2023-9-30``, ``30/09/2023``, trailing times, leading spaces).  Every
report reads the text strictly: a value is a date only if it has exactly four,
two and two digits separated by hyphens and names a real calendar day.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# Exact shape of a well-formed period: 4-digit year, 2-digit month, 2-digit day.
ISO_DATE_SHAPE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_iso_date(c: Column | str) -> Column:
    """Text to date, strictly ``yyyy-MM-dd``; any other text or NULL gives NULL.

    The shape test rejects layouts the date parser would tolerate; the parser
    then rejects impossible days such as ``2023-02-30``.
    """
    c = _col(c)
    return F.when(c.rlike(ISO_DATE_SHAPE), F.try_to_date(c, "yyyy-MM-dd"))


def is_iso_date_text(c: Column | str) -> Column:
    """True when a non-NULL text value is a valid strict ``yyyy-MM-dd`` date."""
    return parse_iso_date(c).isNotNull()


def text_date_range(c: Column | str, lo: dt.date, hi_exclusive: dt.date) -> Column:
    """Filter on raw period text that keeps every strict date in ``[lo, hi)``.

    Well-formed values are fixed-width and zero-padded, so text order equals
    date order.  Comparing the stored text with literals lets Parquet skip row
    groups by their min/max statistics before any parsing happens; the exact
    test on the parsed date still follows.
    """
    c = _col(c)
    return (c >= F.lit(lo.isoformat())) & (c < F.lit(hi_exclusive.isoformat()))


def month_start(d: dt.date) -> dt.date:
    return d.replace(day=1)


def next_month_start(d: dt.date) -> dt.date:
    first = d.replace(day=1)
    return (first + dt.timedelta(days=32)).replace(day=1)


def month_end(d: dt.date) -> dt.date:
    return next_month_start(d) - dt.timedelta(days=1)


def add_months(d: dt.date, months: int) -> dt.date:
    """Shift a month-start date by whole months."""
    index = d.year * 12 + (d.month - 1) + months
    return dt.date(index // 12, index % 12 + 1, 1)


def lookback_start(month_first: dt.date, days: int = 365) -> dt.date:
    """Start of the look-back window that ends just before ``month_first``."""
    return month_first - dt.timedelta(days=days)


def month_ends(first: dt.date, last: dt.date) -> list[dt.date]:
    """Every month-end from the month of ``first`` to the month of ``last``."""
    out = []
    m = month_start(first)
    while m <= last:
        out.append(month_end(m))
        m = next_month_start(m)
    return out


def utc_date(ts: Column | str) -> Column:
    """Calendar date of a timestamp in UTC, whatever the session time zone."""
    micros_per_day = 86_400_000_000
    return F.date_from_unix_date(F.floor(F.unix_micros(_col(ts)) / F.lit(micros_per_day)).cast("int"))


def in_range(d: Column, lo: dt.date, hi_exclusive: dt.date) -> Column:
    """Half-open date range test ``lo <= d < hi``."""
    return (d >= F.lit(lo)) & (d < F.lit(hi_exclusive))


def parse_date(c: Column | str) -> Column:
    """Text to date as every report reads it: strict ``yyyy-MM-dd`` (see ``parse_iso_date``)."""
    return parse_iso_date(c)


def period_bounds(d: Column | str, days: int = 365) -> Column:
    """Struct of the month start of ``d`` and the start of the ``days``-day look-back before it."""
    first = F.trunc(_col(d), "month")
    return F.struct(first.alias("month_start"), F.date_sub(first, days).alias("lookback_start"))


def year_offset(d: Column | str, as_of: dt.date) -> Column:
    """Calendar years between a row's date and the as-of date (0 = same year)."""
    return F.lit(as_of.year) - F.year(_col(d))
