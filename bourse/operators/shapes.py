"""Find past stretches of other tickers that look like each ticker's latest closes.

Stretches are compared by shape: each is scaled to mean 0 and deviation 1. Cutting one into
a few segments and taking their means gives a short summary, and summaries are never further
apart than the stretches, once weighted by segment length. Summaries fall into the cells of a grid, whose
number doesn't grow with the data. That index is used in two steps:

1. A few stretches per cell give each ticker a distance within which its matches must lie.
2. Only cells nearer than that are searched, and only their stretches are compared in full.

A cell is searched in parts of bounded size, dealt by ticker. Each part returns its best
matches alone, so no list of pairs is ever built.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from bourse.session import stored

SEGMENTS = 4
#: Width of a grid cell. Segment means lie between -2 and 2.
CELL = 0.25
#: Stretches of one part of a cell, about.
PART_ROWS = 50_000
#: Pairs of stretches looked at a time, and those compared in full at a time.
PAIRS, FULL_PAIRS = 1_000_000, 100_000
#: Distances are rounded to this many decimals, so that equal shapes tie.
DECIMALS = 6

STRETCH = "ticker string, start date, end date, next_return double, latest boolean, shape array<double>, cell array<int>"


def stretches_of(closes: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """First positions and scaled values of all windows of ``closes`` that move."""
    if len(closes) < length:
        return np.zeros(0, np.int64), np.zeros((0, length))
    windows = np.lib.stride_tricks.sliding_window_view(closes, length)
    start = np.flatnonzero(windows.max(axis=1) > windows.min(axis=1))
    # Relative to the highest close, so that no close is too large or small to square.
    windows = windows[start] / windows[start].max(axis=1, keepdims=True)
    centred = windows - windows.mean(axis=1, keepdims=True)
    return start, centred / np.sqrt((centred * centred).mean(axis=1, keepdims=True))


def stretches(closes: DataFrame, length: int = 20, ahead: int = 5) -> DataFrame:
    """All scaled windows of ``length`` closes, with their grid cell and the return after them.

    ``latest`` marks a ticker's last window. A ticker's closes are handled together: one a
    day, so the calendar bounds them.
    """

    def cut(series: pa.Table) -> pa.Table:
        series = series.sort_by("date")
        close = series["close"].to_numpy()
        start, shapes = stretches_of(close, length)
        end = start + length - 1
        later = np.minimum(end + ahead, len(close) - 1)
        cells = np.floor(shapes.reshape(len(start), SEGMENTS, length // SEGMENTS).mean(axis=2) / CELL).astype(np.int32)
        dates = series["date"].combine_chunks()
        return pa.table({
            "ticker": pa.array(series["ticker"].to_pylist()[: len(start)], pa.string()),
            "start": dates.take(pa.array(start)), "end": dates.take(pa.array(end)),
            "next_return": pa.array((close[later] - close[end]) / close[end], mask=end + ahead >= len(close)),
            "latest": pa.array(end == len(close) - 1),
            "shape": pa.array(list(shapes), pa.list_(pa.float64())), "cell": pa.array(list(cells), pa.list_(pa.int32())),
        })

    if length % SEGMENTS:
        raise ValueError(f"length must be a multiple of {SEGMENTS}")
    return closes.select("ticker", "date", "close").groupBy("ticker").applyInArrow(cut, STRETCH)


def _matrix(column: pa.ChunkedArray, rows: int) -> np.ndarray:
    return column.combine_chunks().flatten().to_numpy(zero_copy_only=False).reshape(rows, -1) if rows else np.zeros((0, 1))


def _first_per(*keys: np.ndarray) -> np.ndarray:
    """Positions, ordered by ``keys``, of the first row of each pair of the first two keys."""
    order = np.lexsort(keys[::-1])
    a, b = keys[0][order], keys[1][order]
    return order[np.concatenate([[True], (a[1:] != a[:-1]) | (b[1:] != b[:-1])])] if len(order) else order


def best_matches(queries: pa.Table, others: pa.Table, k: int) -> pa.Table:
    """For each query the closest stretch of each of the ``k`` closest other tickers.

    ``reach``, a column of ``queries``, bounds the distance. Only stretches that end before
    the query starts count.
    """
    shapes, other = _matrix(queries["shape"], len(queries)), _matrix(others["shape"], len(others))
    names = pa.concat_arrays([t["ticker"].combine_chunks() for t in (queries, others)]).to_numpy(zero_copy_only=False)
    number = np.unique(names.astype(str), return_inverse=True)[1]  # in the order of the names
    own, theirs = number[: len(queries)], number[len(queries) :]
    start, end = (t[c].cast(pa.int32()).to_numpy() for t, c in ((queries, "start"), (others, "end")))
    reach = queries["reach"].to_numpy()
    found = []
    block = max(1, PAIRS // max(1, len(others)))
    for first in range(0, len(queries), block):
        some = slice(first, first + block)
        # Both have the same length, so their product gives the squared distance, nearly.
        near = 2 * (shapes.shape[1] - shapes[some] @ other.T) <= (reach[some, None] + 1e-5) ** 2
        near &= (end[None, :] < start[some, None]) & (theirs[None, :] != own[some, None])
        q, s = np.nonzero(near)
        q += first
        gap = np.empty(len(q))
        for i in range(0, len(q), FULL_PAIRS):
            few = slice(i, i + FULL_PAIRS)
            gap[few] = np.round(np.sqrt(((shapes[q[few]] - other[s[few]]) ** 2).sum(axis=1)), DECIMALS)
        one = _first_per(q, theirs[s], gap, end[s])
        q, s, gap = q[one], s[one], gap[one]
        order = np.lexsort((theirs[s], gap, q))
        q, s, gap = q[order], s[order], gap[order]
        place = np.arange(len(q)) - np.searchsorted(q, q)
        found.append((q[place < k], s[place < k], gap[place < k]))
    q, s, gap = (np.concatenate(c) for c in zip(*found))
    return pa.table({
        "ticker": queries["ticker"].take(pa.array(q)), "match_ticker": others["ticker"].take(pa.array(s)),
        "match_start": others["start"].take(pa.array(s)), "match_end": others["end"].take(pa.array(s)),
        "distance": pa.array(gap), "next_return": others["next_return"].take(pa.array(s)),
    })


MATCH = ("ticker string, match_ticker string, match_start date, match_end date, "
         "distance double, next_return double")


def _with_reach(queries: DataFrame, index: DataFrame, k: int) -> DataFrame:
    """``queries`` with a distance that their ``k`` closest tickers don't exceed.

    The earliest stretch of ``k + 1`` tickers from every cell is compared with each query. The
    grid bounds their number, so they travel to every task.
    """
    tickers = index.groupBy("cell", "ticker").agg(F.min_by(F.struct("start", "end", "next_return", "shape"), "end").alias("s"))
    early = Window.partitionBy("cell").orderBy("s.end", "ticker")
    seeds = tickers.withColumn("n", F.row_number().over(early)).where(F.col("n") <= k + 1).select("ticker", "s.*").toArrow()

    def reach(batches):
        for batch in batches:
            table = pa.Table.from_batches([batch])
            bound = dict.fromkeys(table["ticker"].to_pylist(), np.inf)
            if len(seeds) and len(table):
                far = table.append_column("reach", pa.array(np.full(len(table), np.inf)))
                matches = best_matches(far, seeds, k)
                counted = matches.group_by("ticker").aggregate([("distance", "max"), ("distance", "count")])
                bound |= {r["ticker"]: r["distance_max"] for r in counted.to_pylist() if r["distance_count"] == k}
            yield from table.append_column(
                "reach", pa.array([bound[t] for t in table["ticker"].to_pylist()], pa.float64())).to_batches()

    return queries.select("ticker", "start", "shape").mapInArrow(
        reach, "ticker string, start date, shape array<double>, reach double")


def similar_series(closes: DataFrame, k: int = 5, length: int = 20, ahead: int = 5) -> DataFrame:
    """The ``k`` other tickers with the past stretches closest in shape to each ticker's latest closes.

    ``closes`` are bars with one positive close per ticker and date. A stretch has ``length``
    closes that aren't all equal, and must end before the latest ``length`` closes of the ticker begin.
    Returns ``ticker, rank, match_ticker, match_start, match_end, distance, next_return``: the closest
    stretch of each match (the earlier of equally close ones) and the return of its ticker
    over the next ``ahead`` closes, null if fewer follow. Ties go to the smaller match_ticker.
    """
    index = stored(stretches(closes, length, ahead), "stretches")
    queries = stored(_with_reach(index.where("latest"), index, k), "latest-stretches")
    sizes = stored(index.groupBy("cell").agg(F.ceil(F.count(F.lit(1)) / PART_ROWS).cast("int").alias("parts")), "cells")
    # The distance from a summary to a cell, side by side, is no more than that of any stretch in it.
    weight = length // SEGMENTS
    means = [F.aggregate(F.slice("shape", 1 + i * weight, weight), F.lit(0.0), lambda a, x: a + x) / weight
             for i in range(SEGMENTS)]
    sides = [F.greatest(F.col("cell")[i] * CELL - F.col("means")[i], F.col("means")[i] - (F.col("cell")[i] + 1) * CELL,
                        F.lit(0.0)) for i in range(SEGMENTS)]
    apart = F.sqrt(weight * sum(s * s for s in sides))
    # Every latest stretch meets the grid's cells, whose number is fixed, not other stretches.
    asked = (
        queries.withColumn("means", F.array(*means)).join(F.broadcast(sizes), apart <= F.col("reach") + 1e-5)
        .select("ticker", "start", "shape", "reach", "cell", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("part"))
    )
    parts = index.join(F.broadcast(sizes), "cell").select(
        "ticker", "start", "end", "next_return", "shape", "cell", F.pmod(F.xxhash64("ticker"), "parts").cast("int").alias("part"))

    def compare(left: pa.Table, right: pa.Table) -> pa.Table:
        if len(left) and len(right):
            return best_matches(left, right, k)
        return pa.schema([("ticker", pa.string()), ("match_ticker", pa.string()), ("match_start", pa.date32()),
                          ("match_end", pa.date32()), ("distance", pa.float64()),
                          ("next_return", pa.float64())]).empty_table()

    found = asked.groupBy("cell", "part").cogroup(parts.groupBy("cell", "part")).applyInArrow(compare, MATCH)
    closest = found.groupBy("ticker", "match_ticker").agg(
        F.min_by(F.struct("match_start", "match_end", "distance", "next_return"), F.struct("distance", "match_end")).alias("m"))
    rank = F.row_number().over(Window.partitionBy("ticker").orderBy("m.distance", "match_ticker"))
    return closest.withColumn("rank", rank).where(F.col("rank") <= k).select("ticker", "rank", "match_ticker", "m.*")
