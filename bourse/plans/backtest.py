"""Backtest of the screen: what it would have ranked on every trading date, and what came of it."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from bourse.config import DEFAULT_PARAMS, ScreenParams
from bourse.functions import mathx
from bourse.operators.bars import dedupe_price_bars
from bourse.plans.runs import rank_investments_by_run


def runs_of_every_date(bars: DataFrame, params: ScreenParams = DEFAULT_PARAMS) -> DataFrame:
    """One screening request per distinct bar date, numbered by that date's days since 1970."""
    return bars.select(F.col("date").alias("end_date")).distinct().select(
        F.unix_date("end_date").cast("long").alias("run_id"), "end_date",
        F.lit(float(params.volatility_ceiling)).alias("volatility_ceiling"),
        F.lit(float(params.pe_threshold)).alias("pe_threshold"),
        F.lit(params.return_periods).alias("return_periods"), F.lit(params.top_k).alias("top_k"),
        F.lit(params.lookback_days).alias("lookback_days"), F.lit(params.tz).alias("tz"),
    )


def forward_returns(ranked: DataFrame, bars: DataFrame, periods: int = 5) -> DataFrame:
    """``ranked`` (with ``ticker, as_of``) plus ``exit_date, forward_return``.

    ``bars`` are unique per ticker and date. A position opens at the ticker's
    latest close on or before ``as_of`` and closes ``periods`` bars later; both
    columns are null if fewer bars follow. One ordered pass per ticker finds
    the opening bar, and a ticker has at most one bar a day.
    """
    series = Window.partitionBy("ticker").orderBy("date")
    entries = bars.select(
        "ticker", "date", "close", F.lead("date", periods).over(series).alias("exit_date"),
        F.lead("close", periods).over(series).alias("exit_close"),
    ).select("ticker", "date", F.struct("close", "exit_date", "exit_close").alias("entry"))
    rows = ranked.select("ticker", F.col("as_of").alias("date"), F.struct(*ranked.columns).alias("row"))
    until_now = Window.partitionBy("ticker").orderBy("date", F.col("row").isNotNull()).rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    followed = entries.unionByName(rows, allowMissingColumns=True).withColumn(
        "entry", F.last("entry", ignorenulls=True).over(until_now)).where("row is not null")
    return followed.select(
        "row.*", "entry.exit_date",
        F.when(F.col("entry.exit_date").isNotNull(),
               mathx.simple_return(F.col("entry.exit_close"), F.col("entry.close"))).alias("forward_return"))


def backtest_screen(bars: DataFrame, records: DataFrame, params: ScreenParams = DEFAULT_PARAMS) -> DataFrame:
    """The screen's ranking as of every bar date, and each ranked asset's return afterwards.

    ``bars`` carry ``ingested_at``, as the latest landing of a day is the one
    that is traded. All dates use the same metadata. Returns ``as_of, rank,
    ticker, asset_return, volatility, exit_date, forward_return``; a date
    without survivors gives no rows.
    """
    ranked = rank_investments_by_run(bars, records, runs_of_every_date(bars, params)).select(
        F.date_from_unix_date(F.col("run_id").cast("int")).alias("as_of"), "rank", "ticker", "asset_return", "volatility")
    return forward_returns(ranked, dedupe_price_bars(bars), params.return_periods)
