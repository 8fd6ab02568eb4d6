"""Per-ticker features of the screen: trailing return and volatility.

* **Trailing return**: ``(c_m - c_(m-n)) / c_(m-n)`` over the closes of the
  series, ``n`` rows back from the last; 0.0 when there are at most ``n``
  rows. A fraction, counted in rows, by IEEE division.
* **Volatility**: population standard deviation of the *signed logarithm* of
  the one-step simple returns, ``ln(r)`` for gains and ``-ln(-r)`` for
  losses. This is the screen's own measure, not the deviation of log
  returns: small moves score high. 0.0 with fewer than two rows; NaN if any
  signed log is NaN or infinite (a zero close before the last).

Both come from one pass: per-row lags over the chunked series layout, then
one aggregation per ticker whose partial aggregates are combined map-side, so
a very long series is spread over many tasks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bourse.config import DEFAULT_ROWS_PER_CHUNK
from bourse.functions import mathx
from bourse.operators.series import KEYS, layout, own_rows, series_window


def _non_finite(x: Column) -> Column:
    return F.isnan(x) | (F.abs(x) == float("inf"))


def volatility_of(s: Column) -> Column:
    """Aggregate: the volatility measure of signed logs ``s`` (NULLs ignored)."""
    bad = F.max(_non_finite(s).cast("int"))
    return F.when(F.coalesce(bad, F.lit(0)) > 0, F.lit(float("nan"))).otherwise(
        F.coalesce(F.stddev_pop(s), F.lit(0.0))
    )


def clear_negative_zero(x: Column) -> Column:
    """``x + 0.0``: turns -0.0 into 0.0 and leaves everything else alone."""
    return x + F.lit(0.0)


def asset_features(
    bars: DataFrame,
    n: int = 5,
    keys: Sequence[str] = KEYS,
    rows_per_chunk: int = DEFAULT_ROWS_PER_CHUNK,
) -> DataFrame:
    """``keys, n_bars, asset_return, volatility`` from the bars given.

    Apply the lookback filter first: the series is whatever ``bars`` holds,
    so lags never reach outside it. Bars with equal dates are separate
    observations, in series order.
    """
    if n < 1:
        raise ValueError("n must be >= 1")
    keys = list(keys)
    frame = layout(bars.select(*keys, "date", "open", "high", "low", "close", "adj_close", "volume"),
                   max(1, n), keys=keys, rows_per_chunk=rows_per_chunk)
    w = series_window(keys)
    prev = F.lag("close", 1).over(w)
    frame = frame.select(
        *keys, "pos", "close", "is_halo",
        mathx.signed_log(mathx.simple_return(F.col("close"), prev)).alias("s"),
        F.lag("close", n).over(w).alias("base"),
    )
    per_ticker = own_rows(frame).groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n_bars"),
        F.max_by("close", "pos").alias("last_close"),
        F.max_by("base", "pos").alias("base_close"),
        volatility_of(F.col("s")).alias("volatility"),
    )
    ret = F.coalesce(mathx.simple_return(F.col("last_close"), F.col("base_close")), F.lit(0.0))
    return per_ticker.select(
        *keys, "n_bars",
        clear_negative_zero(ret).alias("asset_return"),
        clear_negative_zero(F.col("volatility")).alias("volatility"),
    )


def trailing_return(bars: DataFrame, n: int = 5, rows_per_chunk: int = DEFAULT_ROWS_PER_CHUNK) -> DataFrame:
    """``ticker, asset_return``: see :func:`asset_features`."""
    return asset_features(bars, n, rows_per_chunk=rows_per_chunk).select("ticker", "asset_return")


def volatility(bars: DataFrame, rows_per_chunk: int = DEFAULT_ROWS_PER_CHUNK) -> DataFrame:
    """``ticker, volatility``: see :func:`asset_features`."""
    return asset_features(bars, 1, rows_per_chunk=rows_per_chunk).select("ticker", "volatility")


def series_stats(bars: DataFrame) -> DataFrame:
    """``ticker, n_bars, close_sum, close_mean, close_std`` over each whole history.

    Order does not matter, so this is a plain aggregation with map-side
    combine. The deviation divides by ``n`` (population form). NaN propagates.
    """
    return bars.groupBy("ticker").agg(
        F.count(F.lit(1)).alias("n_bars"),
        F.sum("close").alias("close_sum"),
        F.avg("close").alias("close_mean"),
        F.stddev_pop("close").alias("close_std"),
    )
