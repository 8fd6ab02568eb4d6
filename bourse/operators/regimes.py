"""Split each ticker's history into stretches of steady volatility.

Each stretch costs the squared distance of its moves from their mean, and each cut
costs a penalty. The cheapest way to cut the moves up to some day is a cut followed by
the cheapest way before it. Running sums give the cost of a stretch at once. A start that
already costs more than the best way to a later day can never win again, so it is dropped,
and few starts remain to be compared.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame


def cheapest_cuts(values: np.ndarray, penalty: float, least: int) -> list[int]:
    """Ends of the stretches of ``values`` with the least total cost.

    Every stretch has ``least`` values or more; fewer than two stretches' worth stay in
    one. Among equally cheap ways, the one with the fewest cuts is taken.
    """
    n = len(values)
    if n < 2 * least:
        return [n]
    centred = values - values.mean()
    sums = np.concatenate([[0.0], np.cumsum(centred)])
    squares = np.concatenate([[0.0], np.cumsum(centred * centred)])
    # Costs that differ by less are equal but for rounding.
    same = 1e-12 * squares[-1]
    cost, cuts, before = np.full(n + 1, np.inf), np.zeros(n + 1, np.int64), np.zeros(n + 1, np.int64)
    cost[0] = 0.0
    starts = np.zeros(0, np.int64)
    #: A start that lost at one end still serves ends closer than a whole stretch.
    last_use = np.full(n + 1, n)
    for end in range(least, n + 1):
        starts = np.append(starts[last_use[starts] >= end], end - least)
        size = end - starts
        total = sums[end] - sums[starts]
        way = cost[starts] + squares[end] - squares[starts] - total * total / size
        cheapest = way.min()
        equal = starts[way <= cheapest + same]
        best = equal[np.lexsort((equal, cuts[equal]))[0]]
        cost[end], cuts[end], before[end] = cheapest + penalty, cuts[best] + 1, best
        lost = starts[way > cheapest + penalty + same]
        last_use[lost] = np.minimum(last_use[lost], end + least - 1)
    ends = [n]
    while before[ends[-1]] > 0:
        ends.append(int(before[ends[-1]]))
    return ends[::-1]


def regime_changes(closes: DataFrame, least: int = 20) -> DataFrame:
    """``ticker, stretch, start_date, end_date, n_moves, level``: stretches of steady volatility.

    ``closes`` are bars with one positive close per ticker and date. A move is the size of
    a close's change from the one before, as a share of that one, and a stretch has
    ``least`` moves or more. A cut must lower the squared distances by the variance of all
    moves times the logarithm of their number. ``level`` is a stretch's mean move. Tickers with one
    close give no row. A ticker's closes are handled together: one a day, so the calendar bounds them.
    """

    def split(series: pa.Table) -> pa.Table:
        series = series.sort_by("date")
        close = series["close"].to_numpy()
        moves = np.abs(np.diff(close)) / close[:-1]
        ends = cheapest_cuts(moves, np.log(len(moves)) * moves.var(), least) if len(moves) else []
        starts = [0, *ends[:-1]] if ends else []
        dates = series["date"].combine_chunks()
        return pa.table({
            "ticker": pa.array(series["ticker"].to_pylist()[: len(ends)], pa.string()),
            "stretch": pa.array(range(1, len(ends) + 1), pa.int32()),
            "start_date": dates.take(pa.array([s + 1 for s in starts], pa.int64())),
            "end_date": dates.take(pa.array(ends, pa.int64())),
            "n_moves": pa.array([e - s for s, e in zip(starts, ends)], pa.int64()),
            "level": pa.array([moves[s:e].mean() for s, e in zip(starts, ends)], pa.float64()),
        })

    return closes.select("ticker", "date", "close").groupBy("ticker").applyInArrow(
        split, "ticker string, stretch int, start_date date, end_date date, n_moves long, level double")
