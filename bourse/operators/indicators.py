"""Per-bar indicators over each ticker's series.

True range, typical price and signed log are row expressions (the first two
need the previous close). Exponential moving averages follow the plain
recurrence ``y1 = x1``, ``yi = y(i-1) + alpha * (xi - y(i-1))`` with
``alpha = 2 / (1 + span)``: not the bias-corrected weighted mean, and a NaN
input makes every later value NaN rather than being stepped over.

The recurrence forgets: after K rows with ``(1 - alpha)^K`` below the rounding
error of a double, earlier values no longer count. So each series is cut into
blocks of K rows. Inside a block the average is a scaled running sum, and all
earlier history enters through the end value of the block before. Everything is
a window over rows already in place, linear in the number of rows.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from bourse.config import DEFAULT_ROWS_PER_CHUNK
from bourse.functions import mathx
from bourse.operators.series import layout, own_rows, series_window


def with_prev_close(bars: DataFrame, rows_per_chunk: int = DEFAULT_ROWS_PER_CHUNK) -> DataFrame:
    """Series layout (own rows only) with ``prev_close``: the close one row back, NULL first."""
    frame = layout(bars, 1, rows_per_chunk=rows_per_chunk)
    frame = frame.withColumn("prev_close", F.lag("close", 1).over(series_window()))
    return own_rows(frame)


def true_range(bars: DataFrame, rows_per_chunk: int = DEFAULT_ROWS_PER_CHUNK) -> DataFrame:
    """``ticker, pos, date, true_range``; the first bar uses its own close as the previous one."""
    frame = with_prev_close(bars, rows_per_chunk)
    pc = F.coalesce(F.col("prev_close"), F.col("close"))
    return frame.select("ticker", "pos", "date", mathx.true_range(F.col("high"), F.col("low"), pc).alias("true_range"))


def typical_price(bars: DataFrame) -> DataFrame:
    """``line_id, ticker, date, typical_price``: mean of high, low and close."""
    return bars.select(
        "line_id", "ticker", "date",
        mathx.typical_price(F.col("high"), F.col("low"), F.col("close")).alias("typical_price"),
    )


def signed_log(bars: DataFrame, rows_per_chunk: int = DEFAULT_ROWS_PER_CHUNK) -> DataFrame:
    """Signed log of each one-step return, for positions 2 onwards."""
    frame = with_prev_close(bars, rows_per_chunk)
    r = mathx.simple_return(F.col("close"), F.col("prev_close"))
    return frame.where(F.col("prev_close").isNotNull()).select(
        "ticker", "pos", "date", mathx.signed_log(r).alias("signed_log")
    )


def _alpha(span: float) -> float:
    if span < 1:
        raise ValueError("span must be >= 1")
    return 2.0 / (1.0 + span)


def _non_finite(x: Column) -> Column:
    return F.isnan(x) | (F.abs(x) == float("inf"))


def ewm_lookback(span: float, rel_error: float = 1e-16) -> int:
    """Rows of history after which the recurrence forgets its seed to ``rel_error``."""
    decay = 1.0 - _alpha(span)
    if decay <= 0.0:
        return 0
    return int(math.ceil(math.log(rel_error) / math.log(decay)))


def ewm_halo(size: int) -> int:
    """Earlier rows that :func:`ewm_column` needs in a chunk: two blocks of ``size``, and the row before."""
    return 2 * size + 1


def in_blocks(frame: DataFrame, size: int) -> DataFrame:
    """Cut each series into blocks of ``size`` rows, for any number of calls of :func:`ewm_column`."""
    return frame.withColumn("_block", F.floor((F.col("pos") - 1) / F.lit(max(size, 1))))


def ewm_column(frame: DataFrame, value: str, span: float, out: str, size: int) -> DataFrame:
    """Add ``out``, the EWM of ``value``, to a frame from :func:`in_blocks` with blocks of ``size`` rows.

    ``size`` is at least :func:`ewm_lookback` of the span and the wanted error.
    The frame still holds its halo rows (at least :func:`ewm_halo` of them) and
    ``seen_before``, the mark of series whose earlier days hold a non-finite
    value. A non-finite value is itself the average at its row, and every later
    average is NaN. Otherwise a value differs from the recurrence by no more
    than the error times the largest earlier average.
    """
    alpha = _alpha(span)
    # By block, then position: the order that the windows over blocks need too, so all share one sort.
    order = Window.partitionBy("ticker", "chunk").orderBy("_block", "pos")
    bad = _non_finite(F.col(value))
    # The mark counts whole days; rows of the day at hand are in this chunk.
    lost = F.coalesce(F.lag("seen_before", 1).over(order), F.lit(False)) | F.coalesce(
        F.max(bad).over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(False))
    frame = frame.withColumn("_lost", lost)
    if alpha == 1.0:
        average = F.col(value)
    else:
        # Row j of a block weighs decay^-j in the running sum, which decay^j scales back.
        decay = F.lit(1.0 - alpha)
        place = F.pmod(F.col("pos") - 1, F.lit(size)) + 1
        weight = F.when(F.col("pos") == 1, 1.0).otherwise(alpha) * F.pow(decay, -place)
        frame = frame.withColumn("_part", F.when(bad, 0.0).otherwise(F.col(value) * weight))
        block = Window.partitionBy("ticker", "chunk", "_block").orderBy("pos")
        frame = frame.select(
            "*",
            F.sum("_part").over(block.rowsBetween(Window.unboundedPreceding, Window.currentRow)).alias("_sum"),
            F.sum("_part").over(
                block.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)).alias("_total"),
        )
        before = F.coalesce(F.lag("_total", size).over(order), F.lit(0.0)) * F.pow(decay, F.lit(size))
        average = F.pow(decay, place) * (F.col("_sum") + before)
    result = F.when(F.col("_lost"), F.lit(float("nan"))).when(bad, F.col(value)).otherwise(average)
    return frame.withColumn(out, result).drop("_lost", "_part", "_sum", "_total")


def ewm(
    bars: DataFrame, span: float = 12, rows_per_chunk: int = DEFAULT_ROWS_PER_CHUNK, rel_error: float = 1e-16
) -> DataFrame:
    """``ticker, pos, date, ewm``: EWM of the close per ticker, exact to the rounding of a double."""
    size = ewm_lookback(span, rel_error)
    frame = layout(bars, ewm_halo(size), rows_per_chunk=rows_per_chunk, seen=_non_finite(F.col("close")))
    frame = frame.select("ticker", "chunk", "is_halo", "seen_before", "pos", "date", "close")
    frame = ewm_column(in_blocks(frame, size), "close", span, "ewm", size)
    return own_rows(frame).select("ticker", "pos", "date", "ewm")


def ewm_bounded(
    bars: DataFrame,
    span: float = 12,
    rel_error: float = 1e-12,
    rows_per_chunk: int = DEFAULT_ROWS_PER_CHUNK,
) -> DataFrame:
    """The EWM of the close from fewer earlier rows, to a stated error.

    Each value rests on at most ``2 K`` rows, where ``(1 - alpha)^K <=
    rel_error``; what lies further back would change it by at most
    ``rel_error`` times the average at that point. A NaN or infinite close
    makes all later values NaN, however far back it lies.
    """
    return ewm(bars, span, rows_per_chunk, rel_error)


def average_true_range(
    bars: DataFrame, span: float = 14, rows_per_chunk: int = DEFAULT_ROWS_PER_CHUNK
) -> DataFrame:
    """``ticker, pos, date, atr``: EWM of the true range, seeded with the first."""
    unusable = _non_finite(F.col("high")) | _non_finite(F.col("low")) | _non_finite(F.col("close"))
    size = ewm_lookback(span)
    frame = layout(bars, ewm_halo(size) + 1, rows_per_chunk=rows_per_chunk, seen=unusable)
    pc = F.coalesce(F.lag("close", 1).over(series_window()), F.col("close"))
    frame = frame.withColumn("_range", mathx.true_range(F.col("high"), F.col("low"), pc))
    return own_rows(ewm_column(in_blocks(frame, size), "_range", span, "atr", size)).select("ticker", "pos", "date", "atr")


def macd(
    bars: DataFrame,
    fast: float = 12,
    slow: float = 26,
    signal: float = 9,
    rows_per_chunk: int = DEFAULT_ROWS_PER_CHUNK,
) -> DataFrame:
    """``ticker, pos, date, macd, signal, hist``.

    ``macd`` is the fast EWM of the close minus the slow one, ``signal`` the
    EWM of ``macd`` (seeded with the first, 0.0) and ``hist`` their gap. The
    series is laid out, cut into blocks and sorted once for all three averages.
    """
    size = max(ewm_lookback(span) for span in (fast, slow, signal))
    frame = layout(bars, 2 * ewm_halo(size), rows_per_chunk=rows_per_chunk, seen=_non_finite(F.col("close")))
    frame = frame.select("ticker", "chunk", "is_halo", "seen_before", "pos", "date", "close")
    frame = in_blocks(frame, size)
    frame = ewm_column(ewm_column(frame, "close", fast, "_fast", size), "close", slow, "_slow", size)
    frame = frame.withColumn("macd", F.col("_fast") - F.col("_slow"))
    return own_rows(ewm_column(frame, "macd", signal, "signal", size)).select(
        "ticker", "pos", "date", "macd", "signal", (F.col("macd") - F.col("signal")).alias("hist")
    )


def moving_average(
    bars: DataFrame, size: int = 20, rows_per_chunk: int = DEFAULT_ROWS_PER_CHUNK
) -> DataFrame:
    """``ticker, pos, date, sma``: mean of the last ``size`` closes, full windows only."""
    frame = layout(bars, size - 1, rows_per_chunk=rows_per_chunk)
    frame_w = series_window().rowsBetween(1 - size, 0)
    frame = frame.withColumn("sma", F.sum("close").over(frame_w) / F.lit(float(size)))
    return own_rows(frame).where(F.col("pos") >= size).select("ticker", "pos", "date", "sma")


def rolling_volatility(
    bars: DataFrame, size: int = 253, rows_per_chunk: int = DEFAULT_ROWS_PER_CHUNK
) -> DataFrame:
    """Volatility measure over the last ``size`` closes of each position.

    Population deviation of the signed logs of the ``size - 1`` one-step
    returns in the window; NaN if any of them is NaN or infinite. Full
    windows only (``pos >= size``).

    A sliding frame would re-aggregate all ``size - 1`` values at every row.
    Instead the series is cut into blocks of ``b = size - 1`` rows, and each
    window is the end of one block plus the start of the next. Count, mean and
    deviation run forwards through every block for the starts and backwards for
    the ends, and the two parts are merged by their moments. The cost is linear,
    and no large sums of squares are subtracted, so a window whose returns
    barely vary keeps its digits.
    """
    if size < 2:
        raise ValueError("size must be >= 2")
    b = size - 1
    frame = layout(bars, size, rows_per_chunk=rows_per_chunk)
    w = series_window()
    s = mathx.signed_log(mathx.simple_return(F.col("close"), F.lag("close", 1).over(w)))
    frame = frame.withColumn("_s", s).select(
        "ticker", "chunk", "pos", "date", "is_halo", "_s",
        F.floor((F.col("pos") - 1) / F.lit(b)).alias("_block"),
    )
    block = Window.partitionBy("ticker", "chunk", "_block")
    start = block.orderBy("pos").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    end = block.orderBy(F.desc("pos")).rowsBetween(Window.unboundedPreceding, -1)

    def moments(frame_w: Window) -> Column:
        return F.struct(F.count("_s").over(frame_w).alias("n"), F.avg("_s").over(frame_w).alias("mean"),
                        F.var_pop("_s").over(frame_w).alias("var"))

    frame = frame.withColumn("_end", moments(end)).withColumn("_start", moments(start))
    # Ordered by block, then position: the same order as the block window, so no new sort.
    back = Window.partitionBy("ticker", "chunk").orderBy("_block", "pos")
    frame = frame.withColumn("_end", F.lag("_end", b).over(back))
    n_end, n_start = F.coalesce(F.col("_end.n"), F.lit(0)), F.col("_start.n")
    gap = F.coalesce(F.col("_end.mean") - F.col("_start.mean"), F.lit(0.0))
    var = (
        n_end * F.coalesce("_end.var", F.lit(0.0)) + n_start * F.coalesce("_start.var", F.lit(0.0))
        + n_end * n_start / F.lit(float(b)) * gap * gap
    ) / F.lit(float(b))
    vol = F.when(_non_finite(var), F.lit(float("nan"))).otherwise(F.sqrt(var))
    return (
        frame.where(~F.col("is_halo") & (F.col("pos") >= size))
        .select("ticker", "pos", "date", vol.alias("volatility"))
    )
