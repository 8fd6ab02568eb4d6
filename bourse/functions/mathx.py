"""Per-bar arithmetic: simple returns, signed logarithm, typical price, true range.

Divisions follow IEEE rules whatever the session's ANSI setting: a zero base
gives +/-Infinity, or NaN when the numerator is zero too.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_INF = float("inf")


def ieee_divide(num: Column, den: Column) -> Column:
    """``num / den`` with IEEE results for a zero denominator.

    Spark returns NULL (or raises, under ANSI) on division by zero; prices
    can be zero, and the screen needs +/-Infinity or NaN there instead.
    """
    # atan2(0, -0.0) is pi, so this is -1 for a negative zero denominator.
    den_sign = F.when(F.atan2(F.lit(0.0), den) > 0, F.lit(-1.0)).otherwise(F.lit(1.0))
    return (
        F.when(num.isNull() | den.isNull(), F.lit(None).cast("double"))
        .when(den != 0, num / den)
        .when(F.isnan(num) | (num == 0), F.lit(float("nan")))
        .when(num > 0, F.lit(_INF) * den_sign)
        .otherwise(F.lit(-_INF) * den_sign)
    )


def simple_return(x: Column, base: Column) -> Column:
    """``(x - base) / base`` by IEEE division; NULL when ``base`` is NULL."""
    return ieee_divide(x - base, base)


def signed_log(r: Column) -> Column:
    """``ln(r)`` for r > 0, ``-ln(-r)`` for r < 0, otherwise r itself (0, NaN)."""
    return F.when(r > 0, F.ln(r)).when(r < 0, -F.ln(-r)).otherwise(r)


def typical_price(high: Column, low: Column, close: Column) -> Column:
    """Mean of high, low and close."""
    return (high + low + close) / F.lit(3.0)


def true_range(high: Column, low: Column, prev_close: Column) -> Column:
    """Largest of ``high - low``, ``|high - pc|`` and ``|low - pc|``; NaN if any is NaN."""
    a = high - low
    b = F.abs(high - prev_close)
    c = F.abs(low - prev_close)
    any_nan = F.isnan(a) | F.isnan(b) | F.isnan(c)
    return F.when(any_nan, F.lit(float("nan"))).otherwise(F.greatest(a, b, c))
