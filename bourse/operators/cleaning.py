"""Cleaning of landed prices and asset records.

Every price line ends in exactly one of three places: dropped (a field is
missing), rejected (complete but some field does not parse) or kept (a typed
bar). Rejection replaces logging or failing the job, so one bad line never
stops a load and every line can be accounted for.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bourse.functions.parsing import (
    all_fields_parse,
    date_text_in_years,
    field_checks,
    first_bad_field,
    is_complete,
    typed_fields,
    typed_values,
)
from bourse.schemas import ASSET_PROJECTED_COLUMNS, PRICE_FIELDS, PRICE_NUMBERS

BAR_OUTPUT = ["line_id", "ticker", "date", *PRICE_NUMBERS]


def drop_incomplete_prices(lines: DataFrame) -> DataFrame:
    """Lines whose eight CSV fields are all non-NULL, unchanged.

    The text ``null`` or junk is not NULL and passes; a line missing only
    ``open`` is dropped although it has a close.
    """
    return lines.where(is_complete())


def classify_prices(lines: DataFrame) -> DataFrame:
    """Each line with its outcome and typed values, in one pass.

    Adds ``status`` (``dropped``, ``rejected`` or ``kept``), ``bad_field`` (the
    first field that does not parse, for rejected lines) and the parsed
    ``p_date``, ``p_open`` ... ``p_volume``. Other columns pass through.
    """
    checked = lines.select("*", *field_checks())
    bad = first_bad_field()
    out = checked.select(
        *lines.columns,
        *typed_fields(),
        F.when(~is_complete(), F.lit("dropped"))
        .when(bad.isNotNull(), F.lit("rejected"))
        .otherwise(F.lit("kept"))
        .alias("status"),
        F.when(is_complete(), bad).alias("bad_field"),
    )
    return out


def parse_prices(lines: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Typed bars of the lines where all seven typed fields parse.

    The ticker is kept exactly as written. ``keep`` names extra input columns
    to carry (for example ``ingested_at``). Repeated lines each give a bar.
    The filter holds only the per-field tests, so it runs inside the scan and
    each value is converted once, for the lines that are kept.
    """
    extra = [c for c in (keep or []) if c not in BAR_OUTPUT]
    kept = lines.where(is_complete() & all_fields_parse())
    typed = kept.select(*extra, "line_id", "ticker", *typed_values())
    return typed.select(*BAR_OUTPUT, *extra)


def parse_prices_between(
    lines: DataFrame, first_date: dt.date, last_date: dt.date, keep: list[str] | None = None
) -> DataFrame:
    """Typed bars dated ``first_date`` to ``last_date``, both included.

    The same bars as :func:`parse_prices` followed by a date filter, but the
    lines are first narrowed by a test on their raw date text that the scan
    can evaluate, so lines from other years are neither parsed nor, where
    row-group statistics allow, read.
    """
    narrowed = lines.where(date_text_in_years(first_date.year, last_date.year))
    typed = parse_prices(narrowed, keep=keep)
    return typed.where(F.col("date").between(F.lit(first_date), F.lit(last_date)))


def reject_prices(lines: DataFrame) -> DataFrame:
    """Complete lines that do not parse, with the first field at fault.

    With :func:`parse_prices` this partitions the complete lines.
    """
    return (
        classify_prices(lines)
        .where(F.col("status") == "rejected")
        .select("line_id", "src_file", "bad_field", F.col("date").alias("raw_date"))
    )


def project_assets(records: DataFrame) -> DataFrame:
    """The nine fields the screen uses; NULL P/E or growth become 0.0.

    Text stays as written, NULL included; NaN stays NaN, so only a missing or
    unusable number turns into 0.0 (and then fails any positive screen).
    Records with a NULL symbol are kept here.
    """
    keys = [c for c in ("file_id", "file_name", "loaded_at", "pos") if c in records.columns]
    cols = []
    for c in ASSET_PROJECTED_COLUMNS:
        if c in ("price_earning_ratio", "growth"):
            cols.append(F.coalesce(F.col(c), F.lit(0.0)).alias(c))
        else:
            cols.append(F.col(c))
    return records.select(*keys, *cols)


__all__ = [
    "PRICE_FIELDS",
    "classify_prices",
    "drop_incomplete_prices",
    "parse_prices",
    "parse_prices_between",
    "project_assets",
    "reject_prices",
]
