"""Rolling medians and other order statistics of each ticker's series.

Sorting every window would cost a window's length per bar. Instead the values of a
chunk are ranked once, and the ranks are halved bit by bit, keeping series order in each
half. Counts of how many ranks went left tell, for all windows at once, in which half the
wanted one lies. After one pass per bit each window has its answer.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from bourse.config import DEFAULT_ROWS_PER_CHUNK
from bourse.operators.series import layout


def window_order_statistic(values: np.ndarray, size: int, k: int) -> np.ndarray:
    """The ``k``-th smallest value, from 0, of every window of ``size`` neighbours.

    A window that holds a NaN gives NaN.
    """
    n = len(values)
    if n < size:
        return np.zeros(0)
    order = np.argsort(values, kind="stable")
    ranks = np.empty(n, np.int64)
    ranks[order] = np.arange(n)
    start = np.arange(n - size + 1)
    end = start + size
    left = np.full(len(start), k)
    found = np.zeros(len(start), np.int64)
    for bit in reversed(range(int(n).bit_length())):
        high = (ranks >> bit & 1).astype(bool)
        lows = np.concatenate([[0], np.cumsum(~high)])
        here = lows[end] - lows[start]
        above = left >= here
        found |= above.astype(np.int64) << bit
        left = np.where(above, left - here, left)
        start, end = (np.where(above, lows[-1] + edge - lows[edge], lows[edge]) for edge in (start, end))
        ranks = np.concatenate([ranks[~high], ranks[high]])
    unknown = np.concatenate([[0], np.cumsum(np.isnan(values))])
    return np.where(unknown[size:] > unknown[:-size], np.nan, values[order[found]])


def rolling_median(
    bars: DataFrame, size: int = 253, rows_per_chunk: int = DEFAULT_ROWS_PER_CHUNK,
) -> DataFrame:
    """``ticker, pos, date, median`` of the last ``size`` closes, for full windows only.

    For an even size it is the lower of the two middle values. A NaN close makes the
    median NaN for as long as it is in the window.
    """
    if size < 1:
        raise ValueError("size must be >= 1")
    frame = layout(bars, size - 1, rows_per_chunk=rows_per_chunk)

    def medians(chunk: pa.Table) -> pa.Table:
        chunk = chunk.sort_by("pos")
        found = window_order_statistic(chunk["close"].to_numpy(), size, (size - 1) // 2)
        own = chunk.slice(size - 1)
        own = own.append_column("median", pa.array(found, pa.float64()))
        return own.filter(pa.compute.invert(own["is_halo"])).select(["ticker", "pos", "date", "median"])

    return frame.select("ticker", "chunk", "pos", "date", "close", "is_halo").groupBy("ticker", "chunk").applyInArrow(
        medians, "ticker string, pos long, date date, median double")
