"""Approximate aggregates: mergeable sketches, so any group size stays cheap."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bourse.operators.series import pct_change


def distinct_tickers_per_day(bars: DataFrame, precision: int = 14) -> DataFrame:
    """Per date: exact bar count and a HyperLogLog estimate of distinct tickers.

    The sketch has ``2 ** precision`` registers. At 14 its relative standard
    deviation is below 1%, and small counts are kept apart almost exactly, so
    the estimate is within 5% of the exact count on quiet days too.
    """
    return bars.groupBy("date").agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.hll_sketch_estimate(F.hll_sketch_agg("ticker", precision)).cast("double").alias("n_tickers_est"),
    )


def return_quantiles(bars: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Per ticker: count and approximate 5th, 50th and 95th percentiles of finite one-step returns.

    ``percentile_approx`` keeps a mergeable summary, so a very long series is
    summarised in many tasks; its rank error is at most ``N / accuracy``.
    """
    r = pct_change(bars, 1)
    x = F.col("pct_change")
    finite = r.where(x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    q = F.percentile_approx("pct_change", [0.05, 0.5, 0.95], accuracy)
    per = finite.groupBy("ticker").agg(F.count(F.lit(1)).alias("n_returns"), q.alias("_q"))
    return per.select("ticker", "n_returns", F.col("_q")[0].alias("p05"), F.col("_q")[1].alias("p50"),
                      F.col("_q")[2].alias("p95"))


def pe_quantiles_by_sector(chosen: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Per sector (NULL its own group): count and approximate quartiles of finite positive P/E."""
    pe = F.col("price_earning_ratio")
    vals = chosen.where(~F.isnan(pe) & (pe > 0) & (pe != float("inf")))
    q = F.percentile_approx("price_earning_ratio", [0.25, 0.5, 0.75], accuracy)
    per = vals.groupBy("sector").agg(F.count(F.lit(1)).alias("n_assets"), q.alias("_q"))
    return per.select("sector", "n_assets", F.col("_q")[0].alias("q1"), F.col("_q")[1].alias("median"),
                      F.col("_q")[2].alias("q3"))
