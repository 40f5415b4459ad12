"""Money expressions: currency conversion, exact sums and change ratios.

Amounts arrive as ``decimal(18,2)`` and rates as ``decimal(9,4)``.  Sums are
taken in decimal, which is exact and independent of row order, and cast to
double only on output.
"""

from __future__ import annotations

import functools
import operator

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def as_double(c: Column | str) -> Column:
    return _col(c).cast("double")


def at_row_rate(amount: Column | str, rate: Column | str) -> Column:
    """USD value of an amount at the row's CAD-to-USD rate (every amount read as CAD)."""
    return _col(amount) * _col(rate)


def at_fixed_rate(amount: Column | str, rate: float | str) -> Column:
    """Amount times a constant rate, kept exact by writing the rate as a decimal."""
    return _col(amount) * F.lit(rate).cast("decimal(9,4)")


def convert_by_currency(amount: Column | str, ccy: Column | str, rate: Column | str, target: str) -> Column:
    """Convert by the row's currency code with a CAD-to-USD rate.

    To USD: USD rows keep their amount, CAD rows multiply by the rate.  To CAD:
    CAD rows keep their amount, USD rows divide by the rate (NULL for a NULL or
    zero rate).  Any other code, NULL included, gives NULL.
    """
    amount, ccy, rate = _col(amount), _col(ccy), _col(rate)
    if target == "USD":
        return F.when(ccy == "USD", amount).when(ccy == "CAD", amount * rate)
    if target == "CAD":
        return F.when(ccy == "CAD", amount).when(ccy == "USD", F.try_divide(amount, rate))
    raise ValueError(f"unsupported target currency {target!r}")


def convert_two_rates(amount: Column | str, currency: Column | str, to_usd: Column | str,
                      to_cad: Column | str, target: str) -> Column:
    """Convert with two per-row rates: multiply into USD, divide into CAD.

    An amount already in the target currency (exact code) is unchanged; any
    other code, NULL included, is converted.  A NULL or zero CAD rate gives NULL.
    """
    amount, currency = _col(amount), _col(currency)
    if target == "USD":
        return F.when(currency == "USD", amount).otherwise(amount * _col(to_usd))
    if target == "CAD":
        return F.when(currency == "CAD", amount).otherwise(F.try_divide(amount, _col(to_cad)))
    raise ValueError(f"unsupported target currency {target!r}")


def sum_when(cond: Column, amount: Column | str) -> Column:
    """Aggregate: sum of the amount over rows meeting ``cond``; NULL if none is non-NULL."""
    return F.sum(F.when(cond, _col(amount)))


def relative_change(curr: Column | str, prev: Column | str) -> Column:
    """``(curr - prev) / prev`` as double; NULL when either is NULL or prev is 0."""
    curr, prev = as_double(curr), as_double(prev)
    return F.try_divide(curr - prev, F.when(prev != 0, prev))


def percent_change(curr: Column | str, prev: Column | str) -> Column:
    """Relative change times 100."""
    return relative_change(curr, prev) * F.lit(100.0)


def zero_if_null(c: Column | str) -> Column:
    return F.coalesce(_col(c), F.lit(0))


def fx_fallback(amount: Column | str, ccy: Column | str, target: str, rate: float = 1.25) -> Column:
    """Amount in the target currency with one fixed rate.

    Rows already in the target currency (exact code) keep their amount; every
    other row, NULL code included, is multiplied by the rate into USD or divided
    by it into CAD.
    """
    amount, ccy = _col(amount), _col(ccy)
    r = F.lit(rate).cast("decimal(9,4)")
    if target == "USD":
        return F.when(ccy == "USD", amount).otherwise(amount * r)
    if target == "CAD":
        return F.when(ccy == "CAD", amount).otherwise(F.try_divide(amount, r))
    raise ValueError(f"unsupported target currency {target!r}")


def scaled_baseline(amount: Column | str, factor: float) -> Column:
    """A stand-in prior value: the amount times a constant factor (kept exact as a decimal)."""
    return _col(amount) * F.lit(factor).cast("decimal(9,4)")


def sum_columns(cols: list[Column | str]) -> Column:
    """Row-wise sum of columns; NULL when any of them is NULL."""
    return functools.reduce(operator.add, [_col(c) for c in cols])


def flag_net_positive(*amounts: Column | str) -> Column:
    """1 if the sum of the amounts is above 0, else 0."""
    return F.when(sum_columns(list(amounts)) > 0, F.lit(1)).otherwise(F.lit(0)).cast("int")


def flag_any_positive(*amounts: Column | str) -> Column:
    """1 if any amount is above 0 (NULL is not), else 0."""
    cond = functools.reduce(operator.or_, [_col(a) > 0 for a in amounts])
    return F.when(cond, F.lit(1)).otherwise(F.lit(0)).cast("int")
