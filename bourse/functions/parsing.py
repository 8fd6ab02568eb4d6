"""Parsing of landed price text into typed values.

A date parses when it is a four-digit year, a one- or two-digit month and a
one- or two-digit day joined by '-', naming a real calendar date. A number
parses when it is a decimal with optional sign, fraction and exponent, or
NaN / Infinity / inf in any letter case, optionally signed; surrounding white
space is ignored. Everything else (``null``, ``N/A``, ``1,234.50``, ``12f``,
``0x1p3``) fails and gives NULL, so a NULL after parsing always means "did
not parse".

Each field is tested with one regular expression and converted with one
cast. The tests are kept separate from the conversions so that a filter on
"every field parses" (which Catalyst pushes down to the scan) repeats only
the cheap tests, never the conversions.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from bourse.schemas import PRICE_FIELDS, PRICE_HEADER, PRICE_NUMBERS

# Ends at the very end of the text: a date followed by a line break is none.
_DATE_SHAPE = r"^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}\z"
_NUMBER = r"^\s*[+-]?(?:(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?|(?i:nan|inf|infinity))\s*$"


def date_value(text: Column) -> Column:
    """``yyyy-M-d`` text to DATE, NULL for an impossible date.

    Only meaningful where :func:`is_date_shape` holds; use :func:`parse_date`
    otherwise.
    """
    return text.try_cast("date")


def is_date_shape(text: Column) -> Column:
    """True when ``text`` has the digits and dashes of ``yyyy-M-d``."""
    return F.coalesce(text.rlike(_DATE_SHAPE), F.lit(False))


def parse_date(text: Column) -> Column:
    """``yyyy-M-d`` text to DATE; NULL unless it is a real calendar date."""
    return F.when(is_date_shape(text), date_value(text))


def date_text_in_years(first_year: int, last_year: int, column: str = "date") -> Column:
    """A cheap test on raw date text that every parsable date from those years passes.

    A date parses only as four year digits, a dash, month and day, so its
    text sorts among texts exactly as its year sorts among years. The test is
    two plain string comparisons, which the Parquet scan uses to skip row
    groups; it only narrows the lines to parse, and the exact date filter
    still runs on the parsed value.
    """
    text = F.col(column)
    cond = text >= F.lit(f"{first_year:04d}")
    if last_year < 9999:
        cond = cond & (text < F.lit(f"{last_year + 1:04d}"))
    return cond


def is_number(text: Column) -> Column:
    """True when ``text`` is a number by the rules above (FALSE for NULL)."""
    return F.coalesce(text.rlike(_NUMBER), F.lit(False))


def number_value(text: Column) -> Column:
    """The DOUBLE that number text stands for; only meaningful where :func:`is_number` holds.

    The cast reads decimals, exponents, ``inf`` and ``Infinity`` in any case
    and ignores surrounding white space; a signed or lower-case NaN is
    handled apart, as the cast reads only ``NaN`` and ``nan``.
    """
    return F.when(F.lower(text).contains("nan"), F.lit(float("nan"))).otherwise(
        text.try_cast("double")
    )


def parse_double(text: Column) -> Column:
    """Number text to DOUBLE by the rules above; NULL when it does not parse."""
    return F.when(is_number(text), number_value(text))


def is_complete(prefix: str = "") -> Column:
    """True when none of the eight CSV fields is NULL."""
    cond = F.lit(True)
    for f in PRICE_FIELDS:
        cond = cond & F.col(prefix + f).isNotNull()
    return cond


def is_header() -> Column:
    """True when the line is exactly the price-file header."""
    cond = F.lit(True)
    for f, h in zip(PRICE_FIELDS, PRICE_HEADER):
        cond = cond & (F.col(f) == F.lit(h))
    return F.coalesce(cond, F.lit(False))


def field_checks() -> list[Column]:
    """Per-field parse tests, named ``ok_date``, ``ok_open`` ... ``ok_volume``."""
    cols = [
        (is_date_shape(F.col("date")) & date_value(F.col("date")).isNotNull()).alias("ok_date")
    ]
    cols += [is_number(F.col(c)).alias(f"ok_{c}") for c in PRICE_NUMBERS]
    return cols


def all_fields_parse() -> Column:
    """True when the date and all six numbers parse (the ticker always does)."""
    cond = is_date_shape(F.col("date")) & date_value(F.col("date")).isNotNull()
    for c in PRICE_NUMBERS:
        cond = cond & is_number(F.col(c))
    return cond


def typed_values() -> list[Column]:
    """The typed date and numbers, for lines known to parse (see :func:`all_fields_parse`)."""
    return [date_value(F.col("date")).alias("date")] + [
        number_value(F.col(c)).alias(c) for c in PRICE_NUMBERS
    ]


def typed_fields() -> list[Column]:
    """Parsed date and numbers, named ``p_date``, ``p_open`` ... ``p_volume``.

    Expects the ``ok_*`` columns of :func:`field_checks`; NULL where a field
    does not parse.
    """
    cols = [F.when(F.col("ok_date"), date_value(F.col("date"))).alias("p_date")]
    cols += [F.when(F.col(f"ok_{c}"), number_value(F.col(c))).alias(f"p_{c}") for c in PRICE_NUMBERS]
    return cols


def first_bad_field() -> Column:
    """Name of the first field (date, then the numbers) that does not parse.

    Expects the ``ok_*`` columns of :func:`field_checks`; NULL when all parse.
    """
    expr = None
    for f in ["date", *PRICE_NUMBERS]:
        cond = ~F.col(f"ok_{f}")
        expr = F.when(cond, F.lit(f)) if expr is None else expr.when(cond, F.lit(f))
    return expr
