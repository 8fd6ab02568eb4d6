"""Per-ticker series: ordering, positions, and windows that scale with skew.

A ticker's series is its bars ordered by date, then open, high, low, close,
adjusted close and volume (NaN above every number). Bars equal in all those
columns are interchangeable, so a position identifies a row's values even
when repeated lines share them.

Why not ``Window.partitionBy("ticker")``? One ticker may hold a large share of
all rows (a composite tracker re-sent in many snapshots), and a window puts a
whole partition key into one task. Instead each ticker's days are cut into
*chunks* of about ``rows_per_chunk`` rows, and windows run per
``(ticker, chunk)``. A ticker with no more rows than that is one chunk. For the others:

1. ``(ticker, date)`` row counts are aggregated with a map-side combine; a
   ticker has at most one row per calendar date here, so the running count
   over its dates (the first position of each day) is a small window.
2. A day's chunk is ``floor(first position / rows_per_chunk)``; chunk
   boundaries fall between days.
3. Frames that look back ``halo`` rows need the end of the previous chunk.
   The days that end within ``halo`` rows of a later chunk's first possible
   row are copied into that chunk as *halo* rows, then dropped after the
   window. Positions stay global: ``pos`` is 1-based over the whole series.
4. Running totals (cumulative sums, expanding aggregates, recurrences) carry
   the totals of earlier chunks through a small per-chunk table.

With the default chunk size every ordinary ticker is one chunk; only very
long series are split. The smallest unit of work is one ticker-day.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from bourse.config import DEFAULT_ROWS_PER_CHUNK
from bourse.functions.mathx import simple_return
from bourse.schemas import SERIES_ORDER

KEYS = ("ticker",)


def series_window(keys: Sequence[str] = KEYS) -> Window:
    """Window over one chunk of a series, in series order."""
    return Window.partitionBy(*keys, "chunk").orderBy(*SERIES_ORDER)


def running(keys: Sequence[str] = KEYS) -> Window:
    """Frame from the start of the chunk up to and including the current row."""
    return series_window(keys).rowsBetween(Window.unboundedPreceding, Window.currentRow)


#: Up to this many series of several chunks, their days are sent to every task instead of shuffling all bars.
FEW_LONG_SERIES = 100


def long_series_days(
    bars: DataFrame, halo: int, keys: Sequence[str], rows_per_chunk: int, seen: Column | None
) -> DataFrame:
    """:func:`chunk_days` of the series that need several chunks; of all series if those are many.

    One count per key tells which they are.
    """
    counts = bars.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n"))
    long = counts.where(F.col("_n") > rows_per_chunk).select(*keys)
    found = long.limit(FEW_LONG_SERIES + 1).collect()
    if len(found) > FEW_LONG_SERIES:
        return chunk_days(bars, halo, keys, rows_per_chunk, seen)
    # As literals, so that no Python worker is started for them.
    rows = F.array(*[F.struct(*[F.lit(row[k]).alias(k) for k in keys]) for row in found]).cast(ArrayType(long.schema))
    few = F.broadcast(bars.sparkSession.range(1).select(F.inline(rows)))
    return F.broadcast(chunk_days(bars.join(few, keys, "left_semi"), halo, keys, rows_per_chunk, seen))


def chunk_days(
    bars: DataFrame, halo: int, keys: Sequence[str], rows_per_chunk: int, seen: Column | None = None
) -> DataFrame:
    """One row per key and date: the day's first position, and the chunks that it goes to.

    Its size per key is bounded by the calendar, not by the data.
    """
    r = F.lit(rows_per_chunk)
    flag = [] if seen is None else [F.max(seen).alias("_seen")]
    days = bars.groupBy(*keys, "date").agg(F.count(F.lit(1)).alias("_n"), *flag)
    by_key = Window.partitionBy(*keys)
    before = by_key.orderBy("date").rowsBetween(Window.unboundedPreceding, -1)
    days = days.select(
        *keys, "date", "_n",
        F.coalesce(F.sum("_n").over(before), F.lit(0)).cast("long").alias("_start"),
        F.sum("_n").over(by_key).cast("long").alias("_len"),
        *[F.coalesce(F.max("_seen").over(before), F.lit(False)).alias("_seen_before") for _ in flag],
    )
    chunk = F.floor(F.col("_start") / r).cast("long")
    targets = F.array(F.struct(chunk.alias("c"), F.lit(False).alias("h")))
    if halo > 0:
        # A day is copied into every later chunk whose first row lies less
        # than ``halo`` rows after the day's end. A chunk starts at or after
        # ``c * rows_per_chunk``, so this set holds every day the chunk needs
        # (and possibly a few more, which only lengthen its history).
        last_chunk = F.floor((F.col("_len") - 1) / r).cast("long")
        reach = F.least(
            F.floor((F.col("_start") + F.col("_n") + F.lit(halo) - 1) / r).cast("long"), last_chunk
        )
        later = F.when(
            reach > chunk,
            F.transform(F.sequence(chunk + 1, reach),
                        lambda c: F.struct(c.alias("c"), F.lit(True).alias("h"))),
        ).otherwise(F.array().cast("array<struct<c:bigint,h:boolean>>"))
        targets = F.concat(targets, later)
    return days.select(*keys, "date", "_start", "_len", *["_seen_before" for _ in flag], targets.alias("_targets"))


def layout(
    bars: DataFrame,
    halo: int = 0,
    keys: Sequence[str] = KEYS,
    rows_per_chunk: int = DEFAULT_ROWS_PER_CHUNK,
    seen: Column | None = None,
) -> DataFrame:
    """Bars placed in chunks, with global positions and halo copies.

    Adds ``chunk``, ``is_halo``, ``pos`` and ``series_len`` (the number of
    bars in the whole series). Windows over
    :func:`series_window` then see, before each chunk's own rows, at least the
    ``halo`` rows that precede it in the series. Keep only ``~is_halo`` rows
    in the result (see :func:`own_rows`). With a condition ``seen``, the column
    ``seen_before`` tells for series of several chunks whether a bar of any
    earlier day meets it. It is false where one chunk holds the whole series.

    A count per key comes first. Series that fit into one chunk need no day
    table, so their bars are shuffled once, by series. The few longer ones get
    chunks from their days, which are small enough to be sent to every task.
    """
    if halo < 0:
        raise ValueError("halo must be >= 0")
    rows_per_chunk = max(int(rows_per_chunk), 1)
    keys = list(keys)
    columns = bars.columns
    bars = bars.where(reduce(and_, [F.col(c).isNotNull() for c in (*keys, "date")]))
    days = long_series_days(bars, halo, keys, rows_per_chunk, seen)
    mark = [] if seen is None else [F.coalesce("_seen_before", F.lit(False)).alias("seen_before")]
    one = F.array(F.struct(F.lit(0).cast("long").alias("c"), F.lit(False).alias("h")))
    placed = bars.join(days, [*keys, "date"], "left").select(
        *columns, F.coalesce("_start", F.lit(0)).alias("_start"), "_len", *mark,
        F.explode(F.coalesce("_targets", one)).alias("_t"),
    ).select("*", F.col("_t.c").alias("chunk"), F.col("_t.h").alias("is_halo"))
    w = series_window(keys)
    whole = w.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    # The days of a chunk follow each other, so its first row tells where they all lie.
    start = F.first("_start").over(running(keys))
    return placed.select(
        *columns, F.coalesce("_len", F.count(F.lit(1)).over(whole)).alias("series_len"),
        *["seen_before" for _ in mark], "chunk", "is_halo", (start + F.row_number().over(w)).alias("pos"))


def own_rows(frame: DataFrame) -> DataFrame:
    """Drop halo copies and the chunk flag (keeps ``chunk`` and ``series_len``)."""
    return frame.where(~F.col("is_halo")).drop("is_halo")


def carry(
    frame: DataFrame,
    parts: dict[str, tuple[str, Column]],
    keys: Sequence[str] = KEYS,
) -> DataFrame:
    """Add ``prior_<name>`` columns: totals of earlier chunks of the same series.

    ``parts`` maps a name to ``(kind, column)`` with kind ``sum``, ``min`` or
    ``max``. The per-chunk table is one row per chunk, so this is a small
    aggregate plus a small window, joined back on ``(keys, chunk)``.
    """
    keys = list(keys)
    agg_fn = {"sum": F.sum, "min": F.min, "max": F.max}
    own = frame.where(~F.col("is_halo"))
    per_chunk = own.groupBy(*keys, "chunk").agg(
        *[agg_fn[k](c).alias(f"_c_{n}") for n, (k, c) in parts.items()]
    )
    earlier = Window.partitionBy(*keys).orderBy("chunk").rowsBetween(Window.unboundedPreceding, -1)
    prior = per_chunk.select(
        *keys, "chunk",
        *[agg_fn[k](F.col(f"_c_{n}")).over(earlier).alias(f"prior_{n}") for n, (k, _) in parts.items()],
    )
    return frame.join(prior, [*keys, "chunk"], "left")


def price_series(bars: DataFrame, rows_per_chunk: int = DEFAULT_ROWS_PER_CHUNK) -> DataFrame:
    """``ticker, pos, date, close`` for every bar, ``pos`` 1-based in series order."""
    frame = layout(bars, 0, rows_per_chunk=rows_per_chunk)
    return own_rows(frame).select("ticker", "pos", "date", "close")


def pct_change(
    bars: DataFrame, n: int = 1, rows_per_chunk: int = DEFAULT_ROWS_PER_CHUNK
) -> DataFrame:
    """Simple return of the close against the close ``n`` rows earlier.

    NULL for the first ``n`` positions; a zero base gives +/-Infinity or NaN.
    """
    frame = layout(bars, n, rows_per_chunk=rows_per_chunk)
    w = series_window()
    frame = frame.withColumn(
        "pct_change", simple_return(F.col("close"), F.lag("close", n).over(w))
    )
    return own_rows(frame).select("ticker", "pos", "date", "pct_change")


def rolling_return(
    bars: DataFrame, n: int = 5, rows_per_chunk: int = DEFAULT_ROWS_PER_CHUNK
) -> DataFrame:
    """The screen's trailing return as it stood at each bar: 0.0 for the first ``n`` positions."""
    returns = pct_change(bars, n, rows_per_chunk)
    return returns.select("ticker", "pos", "date", F.coalesce("pct_change", F.lit(0.0)).alias("rolling_return"))


def diff(bars: DataFrame, rows_per_chunk: int = DEFAULT_ROWS_PER_CHUNK) -> DataFrame:
    """First difference of the close; 0.0 (not NULL) at the first bar."""
    frame = layout(bars, 1, rows_per_chunk=rows_per_chunk)
    prev = F.coalesce(F.lag("close", 1).over(series_window()), F.col("close"))
    frame = frame.withColumn("diff", F.col("close") - prev)
    return own_rows(frame).select("ticker", "pos", "date", "diff")


def cum_sum(bars: DataFrame, rows_per_chunk: int = DEFAULT_ROWS_PER_CHUNK) -> DataFrame:
    """Running total of the close, current bar included, one row at a time."""
    frame = layout(bars, 0, rows_per_chunk=rows_per_chunk)
    frame = carry(frame, {"sum": ("sum", F.col("close"))})
    local = F.sum("close").over(running())
    frame = frame.withColumn("cum_sum", F.coalesce(F.col("prior_sum"), F.lit(0.0)) + local)
    return own_rows(frame).select("ticker", "pos", "date", "cum_sum")


def sliding(
    bars: DataFrame, size: int = 5, rows_per_chunk: int = DEFAULT_ROWS_PER_CHUNK
) -> DataFrame:
    """Every full window of ``size`` consecutive closes, oldest first, step one.

    One row per position ``pos >= size``; windows never cross tickers and are
    never partial.
    """
    if size < 1:
        raise ValueError("size must be >= 1")
    frame = layout(bars, size - 1, rows_per_chunk=rows_per_chunk)
    frame_w = series_window().rowsBetween(1 - size, 0)
    frame = frame.withColumn("window", F.collect_list("close").over(frame_w))
    return (
        own_rows(frame).where(F.col("pos") >= size).select("ticker", "pos", "window")
    )


def rolling(
    bars: DataFrame,
    size: int,
    aggs: dict[str, Column],
    extra: dict[str, Column] | None = None,
    rows_per_chunk: int = DEFAULT_ROWS_PER_CHUNK,
) -> DataFrame:
    """Aggregates over the last ``size`` rows of each position with a full window.

    ``extra`` adds per-row columns (computed with the halo in place, so they
    may use ``lag``) before the window aggregates ``aggs`` are evaluated.
    Returns ``ticker, pos, date`` and the aggregate columns.
    """
    frame = layout(bars, size, rows_per_chunk=rows_per_chunk)
    for name, col in (extra or {}).items():
        frame = frame.withColumn(name, col)
    frame_w = series_window().rowsBetween(1 - size, 0)
    frame = frame.select("*", *[agg.over(frame_w).alias(n) for n, agg in aggs.items()])
    return own_rows(frame).where(F.col("pos") >= size).select("ticker", "pos", "date", *aggs)


def expanding(
    bars: DataFrame, inclusive: bool = False, rows_per_chunk: int = DEFAULT_ROWS_PER_CHUNK
) -> DataFrame:
    """Aggregates over the strictly earlier closes of each bar.

    As the original list helper does, the expansion stops one bar early: a
    ticker with ``m`` bars gives positions ``1 .. m - 1``, whose prefixes are
    closes ``1 .. pos - 1`` (lengths ``0 .. m - 2``). ``inclusive=True`` gives
    the usual prefixes instead: every position, over closes ``1 .. pos``.

    Columns: ``n_prior``, ``prior_sum`` (0.0 when empty), ``prior_min`` and
    ``prior_max`` (NULL when empty). A NaN close makes all three NaN from then on.
    """
    frame = layout(bars, 0, rows_per_chunk=rows_per_chunk)
    frame = carry(
        frame,
        {
            "s": ("sum", F.col("close")),
            "lo": ("min", F.col("close")),
            "hi": ("max", F.col("close")),
            "nan": ("max", F.isnan("close").cast("int")),
        },
    )
    end = Window.currentRow if inclusive else -1
    frame_w = series_window().rowsBetween(Window.unboundedPreceding, end)
    local_nan = F.max(F.isnan("close").cast("int")).over(frame_w)
    any_nan = F.greatest(F.coalesce(F.col("prior_nan"), F.lit(0)), F.coalesce(local_nan, F.lit(0))) > 0

    def nan_or(x: Column) -> Column:
        return F.when(x.isNull(), x).when(any_nan, F.lit(float("nan"))).otherwise(x)

    total = F.coalesce(F.col("prior_s"), F.lit(0.0)) + F.coalesce(F.sum("close").over(frame_w), F.lit(0.0))
    frame = frame.select(
        "*",
        (F.col("pos") - (0 if inclusive else 1)).alias("n_prior"),
        F.when(any_nan, F.lit(float("nan"))).otherwise(total).alias("prior_sum"),
        nan_or(F.least(F.col("prior_lo"), F.min("close").over(frame_w))).alias("prior_min"),
        nan_or(F.greatest(F.col("prior_hi"), F.max("close").over(frame_w))).alias("prior_max"),
    )
    out = own_rows(frame)
    if not inclusive:
        out = out.where(F.col("pos") < F.col("series_len"))
    return out.select("ticker", "pos", "n_prior", "prior_sum", "prior_min", "prior_max")
