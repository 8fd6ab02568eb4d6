"""Delivery checks: per-file line and record quality, ticker coverage, join gaps."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from bourse.functions.parsing import is_header
from bourse.operators.cleaning import classify_prices
from bourse.schemas import PRICE_NUMBERS
from bourse.session import stored


def price_file_quality(lines: DataFrame) -> DataFrame:
    """Per ``src_file``: lines, headers, incomplete, rejected and kept lines, landing span.

    ``n_lines = n_incomplete + n_rejected + n_kept``. One aggregation with
    map-side combine, so a very large file is counted by many tasks.
    """
    c = classify_prices(lines)

    def count_if(cond):
        return F.count(F.when(cond, F.lit(1))).alias

    return c.groupBy("src_file").agg(
        F.count(F.lit(1)).alias("n_lines"),
        count_if(is_header())("n_header"),
        count_if(F.col("status") == "dropped")("n_incomplete"),
        count_if(F.col("status") == "rejected")("n_rejected"),
        count_if(F.col("status") == "kept")("n_kept"),
        F.min("ingested_at").alias("first_ingested"),
        F.max("ingested_at").alias("last_ingested"),
    )


def asset_file_quality(records: DataFrame, files: DataFrame) -> DataFrame:
    """Per asset file: records, NULL symbols, P/E read as 0.0, NaN P/E, repeats in file.

    ``records`` are scanned records (before projection) with ``file_id``;
    ``n_pe_zeroed`` counts P/E values that were absent, NULL or text (a
    literal 0 is not counted); ``n_repeat_in_file`` counts records whose
    symbol already appeared earlier in the same file. Files with no records
    are reported with zeros.
    """
    pe = F.col("price_earning_ratio")
    per_file = records.groupBy("file_id").agg(
        F.count(F.lit(1)).alias("n_records"),
        F.count(F.when(F.col("symbol").isNull(), F.lit(1))).alias("n_symbol_null"),
        F.count(F.when(pe.isNull(), F.lit(1))).alias("n_pe_zeroed"),
        F.count(F.when(F.isnan(pe), F.lit(1))).alias("n_pe_nan"),
        (F.count("symbol") - F.count_distinct("symbol")).alias("n_repeat_in_file"),
    )
    zero = F.lit(0).cast("long")
    out = files.select("file_id", "file_name").join(per_file, "file_id", "left")
    return out.select(
        "file_id", "file_name",
        *[F.coalesce(F.col(c), zero).alias(c) for c in
          ("n_records", "n_symbol_null", "n_pe_zeroed", "n_pe_nan", "n_repeat_in_file")],
    )


def ticker_coverage(bars: DataFrame, records: DataFrame) -> DataFrame:
    """Per ticker: first and last date, bars, distinct dates, and whether metadata names it."""
    per = bars.groupBy("ticker").agg(
        F.min("date").alias("first_date"),
        F.max("date").alias("last_date"),
        F.count(F.lit(1)).alias("n_bars"),
        F.count_distinct("date").alias("n_dates"),
    )
    symbols = records.where(F.col("symbol").isNotNull()).select(F.col("symbol").alias("ticker")).distinct()
    named = per.join(symbols.withColumn("has_metadata", F.lit(True)), "ticker", "left")
    return named.select(
        "ticker", "first_date", "last_date", "n_bars", "n_dates",
        F.coalesce(F.col("has_metadata"), F.lit(False)).alias("has_metadata"),
    )


def unmatched_tickers(bars: DataFrame, records: DataFrame) -> DataFrame:
    """Tickers with bars but no record, and symbols with records but no bars.

    ``side`` is ``prices_only`` or ``metadata_only``; ``n_rows`` counts the
    ticker's bars or the symbol's records. Matching is exact.
    """
    priced = bars.groupBy(F.col("ticker").alias("symbol")).agg(F.count(F.lit(1)).alias("n_bars"))
    named = records.where(F.col("symbol").isNotNull()).groupBy("symbol").agg(F.count(F.lit(1)).alias("n_records"))
    # One outer join, so that the bars are read once for both sides.
    return priced.join(named, "symbol", "full").where("n_bars is null or n_records is null").select(
        F.when(F.col("n_records").isNull(), "prices_only").otherwise("metadata_only").alias("side"),
        "symbol", F.coalesce("n_bars", "n_records").alias("n_rows"))


def suspect_bars(bars: DataFrame) -> DataFrame:
    """Bars that parse but can't be right, with a flag per fault; repeated lines are judged one by one.

    ``not_finite``: a NaN or infinite value. ``not_positive``: a price of zero
    or less, or a volume below zero. ``outside_range``: high below low, or open
    or close outside the two. NaN sets only the first. ``bars`` carry ``src_file``.
    """
    def number(c: str) -> Column:
        # Comparisons with null are null, so NaN neither exceeds nor falls short of anything.
        return F.when(~F.isnan(c), F.col(c))

    def any_of(tests: list[Column]) -> Column:
        return F.coalesce(F.greatest(*tests), F.lit(False))

    prices = [number(c) for c in PRICE_NUMBERS if c != "volume"]
    o, h, low, close = (number(c) for c in ("open", "high", "low", "close"))
    flags = {
        "not_finite": any_of([F.isnan(c) | (F.abs(c) == float("inf")) for c in PRICE_NUMBERS]),
        "not_positive": any_of([*[p <= 0 for p in prices], number("volume") < 0]),
        "outside_range": any_of([h < low, o < low, o > h, close < low, close > h]),
    }
    judged = bars.select("line_id", "src_file", "ticker", "date", *[f.alias(name) for name, f in flags.items()])
    return judged.where("not_finite or not_positive or outside_range")


def price_gaps(bars: DataFrame) -> DataFrame:
    """``ticker, gap_start, gap_end, n_missing``: stretches of trading dates a ticker lacks.

    A trading date is one on which any ticker has a bar. Only dates between a
    ticker's own first and last bars count. The numbered trading dates are one
    row per day, so they are ordered in one task and are small beside the bars.
    """
    held = stored(bars.select("ticker", "date").distinct(), "ticker-dates")
    order = Window.orderBy("date")
    trading = held.select("date").distinct().select(
        "date", F.row_number().over(order).alias("number"),
        F.lag("date").over(order).alias("before"), F.lead("date").over(order).alias("after"))
    own = Window.partitionBy("ticker").orderBy("date")
    steps = held.join(trading, "date").select(
        "ticker", F.lag("after").over(own).alias("gap_start"), F.col("before").alias("gap_end"),
        (F.col("number") - F.lag("number").over(own) - 1).cast("long").alias("n_missing"))
    return steps.where("n_missing > 0")
