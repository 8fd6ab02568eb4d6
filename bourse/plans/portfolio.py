"""Portfolios that follow the screen: bought at each month's end, held until the next.

Any number of settings is followed at once. What a ticker did in a lookback
depends only on its end and length, so settings that share these share the
features, and only tickers with usable metadata are looked at.
"""

from __future__ import annotations

from dataclasses import asdict
from itertools import zip_longest

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from bourse.config import DEFAULT_PARAMS, ScreenParams
from bourse.operators.bars import sound_closes
from bourse.operators.ranking import top_k_per_group
from bourse.plans.runs import asset_features_by_run, metadata_by_threshold, with_metadata
from bourse.session import broadcast_if_small, stored

#: The first day of the years that settings are tested on.
TEST_START = "2019-01-01"


def holding_periods(bars: DataFrame) -> Column:
    """An array of ``date, next_date``: each calendar month's last bar date, and the following one.

    The last ``next_date`` is null. At most twelve dates a year come back to
    the driver, however many bars there are.
    """
    ends = sorted(r[0] for r in bars.groupBy(F.trunc("date", "month")).agg(F.max("date").alias("end")).select("end").collect())
    periods = [F.struct(F.lit(d).alias("date"), F.lit(after).cast("date").alias("next_date"))
               for d, after in zip_longest(ends, ends[1:])]
    return F.array(*periods).cast("array<struct<date:date,next_date:date>>")


def holdings(rankable: DataFrame, chosen: DataFrame, periods: DataFrame) -> DataFrame:
    """``run_id, date, next_date, ticker``: what every run's settings rank at the start of each period.

    ``rankable`` are the bars of tickers in ``chosen``, which comes from
    :func:`metadata_by_threshold`. ``periods`` holds ``run_id, date, next_date``
    and the settings of the run.
    """
    lookback = F.struct(F.col("date").alias("end_date"), "lookback_days", "tz", "return_periods")
    lookbacks = periods.select(lookback.alias("run_id")).distinct().select("run_id", "run_id.*")
    features = asset_features_by_run(rankable, lookbacks).withColumnRenamed("run_id", "lookback")
    asked = broadcast_if_small(periods.withColumn("lookback", lookback), 1_000_000)
    passing = features.join(asked, "lookback").where(
        ~F.isnan("volatility") & (F.col("volatility") < F.col("volatility_ceiling")))
    ranked = top_k_per_group(with_metadata(passing, chosen), ["run_id", "date"], F.col("top_k"))
    return ranked.select("run_id", "date", "next_date", "ticker")


def monthly_growth(closes: DataFrame) -> DataFrame:
    """``ticker, month, growth``: each month's last close divided by the last one of any earlier month.

    A ticker's first month has none. A month without a close has no row, as
    the price stays what it was.
    """
    last = closes.groupBy("ticker", F.trunc("date", "month").alias("month")).agg(F.max_by("close", "date").alias("close"))
    before = F.lag("close").over(Window.partitionBy("ticker").orderBy("month"))
    return last.select("ticker", "month", (F.col("close") / before).alias("growth")).where("growth is not null")


def period_growth(bars: DataFrame, records: DataFrame, runs: DataFrame) -> DataFrame:
    """``run_id, date, next_date, n_held, growth`` for every run and period.

    Equal parts go into the assets ranked on ``date`` and stay there until
    ``next_date``. ``growth`` is the mean of theirs: 1 if nothing is held, null
    for the last date. All dates use the same metadata. ``bars`` carry
    ``ingested_at`` and are read several times, so store them first.
    """
    settings = runs.select("run_id", "volatility_ceiling", "pe_threshold", "return_periods", "top_k", "lookback_days", "tz")
    periods = settings.select("*", F.inline(holding_periods(bars)))
    chosen = stored(metadata_by_threshold(records), "run_metadata")
    rankable = bars.join(chosen.select(F.col("symbol").alias("ticker")), "ticker", "left_semi")
    held = holdings(rankable, chosen, periods).withColumn("month", F.trunc("next_date", "month"))
    closes = sound_closes(rankable.select("ticker", "date", "close", "ingested_at", "line_id"))
    grown = held.join(monthly_growth(closes), ["ticker", "month"], "left").groupBy("run_id", "date").agg(
        F.count(F.lit(1)).cast("int").alias("n_held"), F.avg(F.coalesce("growth", F.lit(1.0))).alias("growth"))
    return periods.select("run_id", "date", "next_date").join(grown, ["run_id", "date"], "left").select(
        "run_id", "date", "next_date", F.coalesce("n_held", F.lit(0)).alias("n_held"),
        F.when(F.col("next_date").isNotNull(), F.coalesce("growth", F.lit(1.0))).alias("growth"))


def simulate_portfolio(bars: DataFrame, records: DataFrame, params: ScreenParams = DEFAULT_PARAMS) -> DataFrame:
    """``date, n_held, period_return, value, drawdown`` of a portfolio that follows one screen.

    ``value`` starts at 1. ``drawdown`` is its distance from the highest value
    so far, from -1 to 0. Trading is free.
    """
    settings = {name: F.lit(value) for name, value in asdict(params).items()}
    run = bars.sparkSession.range(1).select(F.col("id").alias("run_id"), *[c.alias(name) for name, c in settings.items()])
    order = Window.partitionBy("run_id").orderBy("date")
    value = F.coalesce(F.product("growth").over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(1.0))
    valued = period_growth(bars, records, run).withColumn("value", value)
    peak = F.max("value").over(order.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return valued.select("date", "n_held", (F.col("growth") - 1).alias("period_return"), "value",
                         (F.col("value") / peak - 1).alias("drawdown"))


def tune_screen(bars: DataFrame, records: DataFrame, runs: DataFrame, test_start: str = TEST_START) -> DataFrame:
    """``run_id, train_return, test_return, n_empty, train_rank`` for the settings of every run.

    A run's ``end_date`` isn't used: its settings are followed through the whole
    history. Periods that end before ``test_start`` are for training, and the
    rank rests on them alone; returns within 1e-9 of each other count as equal.
    ``n_empty`` counts the periods in which nothing was held.
    """
    early = F.col("next_date") < F.lit(test_start).cast("date")

    def total(periods: Column) -> Column:
        return F.coalesce(F.product(F.when(periods, F.col("growth"))), F.lit(1.0)) - 1

    followed = period_growth(bars, records, runs).where("next_date is not null").groupBy("run_id").agg(
        total(early).alias("train_return"), total(~early).alias("test_return"),
        F.count(F.when(F.col("n_held") == 0, 1)).cast("int").alias("n_empty"))
    zero = F.lit(0.0)
    every = runs.select("run_id").join(followed, "run_id", "left").select(
        "run_id", F.coalesce("train_return", zero).alias("train_return"),
        F.coalesce("test_return", zero).alias("test_return"), F.coalesce("n_empty", F.lit(0)).alias("n_empty"))
    # One small row per run is ordered here.
    better = F.expr("count(1) over (order by -train_return range between unbounded preceding and 1e-9D preceding)")
    return every.select("*", (better + 1).cast("int").alias("train_rank"))
