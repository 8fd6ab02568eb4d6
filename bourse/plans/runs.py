"""Many screens at once: one per row of a table of screening requests.

Each request (``run_id, end_date, volatility_ceiling, pe_threshold,
return_periods, top_k, lookback_days, tz``) is the standard screen with its
own parameters. Runs are evaluated together, without a driver-side loop:

* Every ticker's whole series is laid out once (global positions, previous
  close, signed log of the one-step return).
* A run's lookback keeps a contiguous slice of each series. Bars are first
  reduced to one row per ticker and date. Every lookback is then cut in two at
  a date that many lookbacks share, and running results outwards from that
  date serve all of them: a bar is not copied once per run that covers it.
* The base close of the trailing return is the bar ``n`` positions before
  the slice's last one, looked up by an equi-join on ``(ticker, pos)``.
* The P/E screen depends only on a run's threshold. Each record learns the
  range of thresholds for which it is its symbol's last passing one, and runs
  join on the symbol within that range.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from bourse.config import DEFAULT_ROWS_PER_CHUNK
from bourse.functions import mathx
from bourse.functions.timeutil import lookback_columns
from bourse.operators.assets import latest_record
from bourse.operators.features import clear_negative_zero
from bourse.operators.ranking import top_k_per_group
from bourse.operators.series import layout, own_rows, series_window
from bourse.session import broadcast_if_small, stored

RUN_RANKING_COLUMNS = [
    "run_id", "rank", "ticker", "name", "industry", "sector", "asset_return", "volatility", "pe_ratio",
]


#: Added to days since 1970, so that no date has a number below zero.
FIRST_DAY = 1 << 20


def lookback_bounds(runs: DataFrame) -> DataFrame:
    """``run_id, start_instant, end_instant, first_date, last_date, n_dates`` per run."""
    cols = lookback_columns(F.col("end_date"), F.col("lookback_days"), F.col("tz"))
    return runs.select("run_id", *[c.alias(n) for n, c in cols.items()])


def covering_dates(runs: DataFrame) -> tuple[dt.date, dt.date] | None:
    """The earliest first date and the latest last date over all runs; None without runs.

    One aggregate row comes back to the driver, so the bars can be narrowed
    to the dates any run can use by a filter that reaches the scan.
    """
    row = lookback_bounds(runs).agg(F.min("first_date"), F.max("last_date")).first()
    if row is None or row[0] is None:
        return None
    return row[0], row[1]


def series_steps(bars: DataFrame, rows_per_chunk: int = DEFAULT_ROWS_PER_CHUNK) -> DataFrame:
    """Every bar with ``chunk``, ``pos``, ``prev_date`` and the signed log ``s`` of its one-step return."""
    frame = layout(bars.select("ticker", "date", "open", "high", "low", "close", "adj_close", "volume"),
                   1, rows_per_chunk=rows_per_chunk)
    w = series_window()
    frame = frame.select(
        "ticker", "chunk", "pos", "date", "close", "is_halo",
        F.lag("date", 1).over(w).alias("prev_date"),
        mathx.signed_log(mathx.simple_return(F.col("close"), F.lag("close", 1).over(w))).alias("s"),
    )
    return own_rows(frame)


def run_slices(runs: DataFrame) -> DataFrame:
    """``run_id, level, first_day, mid_day, last_day``: every lookback, cut in two at ``mid_day``.

    Days are numbered from a point before any date. ``mid_day`` is the multiple
    of the highest power of two (``2**level``) inside the lookback, so all
    lookbacks with one ``mid_day`` and ``level`` share two blocks of days, and
    each is the end of the first block and the start of the second.
    """
    day = {c: F.unix_date(c) + FIRST_DAY for c in ("first_date", "last_date")}
    slices = lookback_bounds(runs).where("first_date <= last_date").select(
        "run_id", day["first_date"].alias("first_day"), day["last_date"].alias("last_day"))
    level = F.length(F.bin((F.col("first_day") - 1).bitwiseXOR(F.col("last_day")))) - 1
    return slices.withColumn("level", level).withColumn("mid_day", F.expr("shiftleft(shiftright(last_day, level), level)"))


def slice_ends(slices: DataFrame) -> DataFrame:
    """``first_day, last_day, level, late, block, edge``: the one or two parts of every lookback.

    The early part runs from ``edge`` to the end of its block, the late part
    from the start of its block to ``edge``.
    """
    early = slices.where("first_day < mid_day").select(
        "first_day", "last_day", "level", F.lit(False).alias("late"), F.expr("shiftright(first_day, level)").alias("block"),
        F.col("first_day").alias("edge"))
    late = slices.select("first_day", "last_day", "level", F.lit(True).alias("late"),
                         F.expr("shiftright(last_day, level)").alias("block"), F.col("last_day").alias("edge"))
    return early.union(late)


def daily_moments(steps: DataFrame) -> DataFrame:
    """One row per ticker and date: positions, closes, and the moments of its signed logs.

    ``cross`` is the signed log of the step from the date before, kept apart
    because a lookback that starts on this date leaves it out. ``n, mean, m2``
    cover the finite ones of the other steps and ``bad`` counts the rest.
    ``closes`` are in series order. A day is never split between chunks, and its
    rows follow each other in the series layout. So they are summed up by a
    window, which needs neither a shuffle nor a sort, and the first one is kept.
    """
    within = F.col("prev_date") == F.col("date")
    finite = ~F.isnan("s") & (F.abs("s") != float("inf"))
    inner = F.when(within & finite, F.col("s"))
    day = Window.partitionBy("ticker", "chunk", "date")
    columns = {
        "first_pos": F.min("pos"), "last_pos": F.max("pos"), "last_close": F.max_by("close", "pos"),
        "cross": F.max(F.when(~within, F.col("s"))), "n": F.count(inner), "mean": F.avg(inner), "var": F.var_pop(inner),
        "bad": F.count(F.when(within & ~finite, 1)), "closes": F.collect_list(F.struct("pos", "close")),
    }
    days = steps.select("ticker", "date", "pos", *[c.over(day).alias(name) for name, c in columns.items()])
    return days.where("pos = first_pos").select(
        "ticker", "date", "first_pos", "last_pos", "last_close", "cross", "n", F.coalesce("mean", F.lit(0.0)).alias("mean"),
        F.coalesce(F.col("var") * F.col("n"), F.lit(0.0)).alias("m2"), "bad", F.sort_array("closes")["close"].alias("closes"))


def merged(a: dict[str, Column], b: dict[str, Column]) -> dict[str, Column]:
    """Count, mean, squared deviation and bad count of two sets of values together."""
    n = a["n"] + b["n"]
    share = F.when(n > 0, b["n"] / n).otherwise(0.0)
    gap = b["mean"] - a["mean"]
    return {"n": n, "mean": a["mean"] + gap * share, "m2": a["m2"] + b["m2"] + gap * gap * a["n"] * share,
            "bad": a["bad"] + b["bad"]}


def single(s: Column) -> dict[str, Column]:
    """The moments of one signed log, which may be null (none) or not finite (bad)."""
    finite = s.isNotNull() & ~F.isnan(s) & (F.abs(s) != float("inf"))
    return {"n": finite.cast("long"), "mean": F.when(finite, s).otherwise(0.0), "m2": F.lit(0.0),
            "bad": (s.isNotNull() & ~finite).cast("long")}


#: What is known of a part of a lookback.
PART = ("first_pos", "last_pos", "last_close", "cross", "n", "mean", "m2", "bad")


def slice_parts(days: DataFrame, ends: DataFrame) -> DataFrame:
    """Every lookback's parts per ticker: ``first_day, last_day, ticker, late`` and the columns of ``PART``.

    Inside a block the moments run on from the day next to the middle outwards,
    so one pass serves all lookbacks that share the block. A day takes part
    once per level in use, of which there are at most 22 however many runs
    there are. Days are dealt out by ticker before they are multiplied, and
    stay where they are until a lookback's parts have met.
    """
    # One row per day of the blocks in use: bounded by the calendar, not by the number of runs.
    blocks = ends.groupBy("level", "late", "block").agg(F.min("edge").alias("low"), F.max("edge").alias("high"))
    low = F.when(F.col("late"), F.expr("shiftleft(block, level)")).otherwise(F.col("low"))
    high = F.when(F.col("late"), F.col("high")).otherwise(F.expr("shiftleft(block + 1, level) - 1"))
    calendar = blocks.select("level", "late", "block", low.alias("low"), high.alias("high")).withColumn(
        "day", F.explode(F.sequence("low", "high")))
    tasks = int(days.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    placed = days.repartition(tasks, "ticker").withColumn("day", F.unix_date("date") + FIRST_DAY).join(
        broadcast_if_small(calendar, 1_000_000), "day")

    outwards = Window.partitionBy("ticker", "level", "late", "block").orderBy(
        F.when(F.col("late"), F.col("day")).otherwise(-F.col("day")))
    so_far = outwards.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    # The step between a day and the one before it in this order; the first day has none.
    link = F.when(F.lag("day").over(outwards).isNotNull(),
                  F.when(F.col("late"), F.col("cross")).otherwise(F.lag("cross").over(outwards)))
    own = merged({c: F.col(c) for c in ("n", "mean", "m2", "bad")}, single(F.col("link")))
    after = F.lead("day").over(outwards)
    placed = placed.withColumn("link", link).select(
        "ticker", "level", "late", "block", "day", "first_pos", "last_pos", "last_close", "cross",
        *[c.alias(name) for name, c in own.items()],
        F.when(F.col("late"), F.coalesce(after - 1, F.col("high"))).otherwise(
            F.coalesce(after + 1, F.col("low"))).alias("until"))
    running = placed.select(
        "*", F.sum("n").over(so_far).alias("n_all"), F.sum(F.col("n") * F.col("mean")).over(so_far).alias("total"))
    # Each day adds its own deviation and that of its mean from the mean before it: no difference of large sums.
    before = F.col("n_all") - F.col("n")
    gap = F.col("mean") - F.lag(F.col("total") / F.nullif(F.col("n_all"), F.lit(0))).over(outwards)
    grown = F.col("m2") + F.coalesce(gap * gap * F.col("n") * before / F.nullif(F.col("n_all"), F.lit(0)), F.lit(0.0))
    middle = {c: F.first(c).over(so_far) for c in ("first_pos", "last_pos", "last_close", "cross")}
    late = F.col("late")
    states = running.withColumn("grown", grown).select(
        "ticker", "level", "late", "day", "until",
        F.when(late, middle["first_pos"]).otherwise(F.col("first_pos")).alias("first_pos"),
        F.when(late, F.col("last_pos")).otherwise(middle["last_pos"]).alias("last_pos"),
        F.when(late, F.col("last_close")).otherwise(middle["last_close"]).alias("last_close"),
        middle["cross"].alias("cross"), F.col("n_all").alias("n"),
        F.coalesce(F.col("total") / F.nullif(F.col("n_all"), F.lit(0)), F.lit(0.0)).alias("mean"),
        F.sum("grown").over(so_far).alias("m2"), F.sum("bad").over(so_far).alias("bad"),
    )
    parts = states.select(
        "ticker", "level", "late",
        F.explode(F.sequence(F.least("day", "until"), F.greatest("day", "until"))).alias("edge"), *PART)
    return parts.join(broadcast_if_small(ends.drop("block"), 1_000_000), ["level", "late", "edge"]).select(
        "first_day", "last_day", "ticker", "late", *PART)


def asset_features_by_run(
    bars: DataFrame, runs: DataFrame, rows_per_chunk: int = DEFAULT_ROWS_PER_CHUNK,
) -> DataFrame:
    """``run_id, ticker, n_bars, asset_return, volatility`` over every run's lookback.

    The bars of a ticker-day become one row of moments, and each lookback merges
    two running results of them (see :func:`slice_parts`). Runs with the same
    lookback share it. So the work grows with the bars and with the rows
    returned, not with their product.
    """
    # The days are read twice (for their moments, then for base closes), so they are written once.
    days = stored(daily_moments(series_steps(bars, rows_per_chunk)), "series_days")
    lookbacks = run_slices(runs).distinct()
    parts = slice_parts(days.drop("closes"), slice_ends(lookbacks.drop("run_id").distinct()))
    # At most one row of each kind: single columns are put together by hashing, where structs would be sorted.
    both = parts.groupBy("ticker", "first_day", "last_day").agg(*[
        F.max(F.when(F.col("late") == (side == "late"), F.col(c))).alias(f"{side}_{c}") for side in ("early", "late") for c in PART])

    def moments(side: str) -> dict[str, Column]:
        return {c: F.coalesce(F.col(f"{side}_{c}"), F.lit(0)) for c in ("n", "mean", "m2", "bad")}

    # The step over the middle counts only where both parts hold bars.
    over = single(F.when(F.col("early_first_pos").isNotNull(), F.col("late_cross")))
    every = merged(merged(moments("early"), over), moments("late"))
    deviation = F.when(every["bad"] > 0, float("nan")).when(every["n"] > 0, F.sqrt(every["m2"] / every["n"])).otherwise(0.0)
    per = both.select(
        "first_day", "last_day", "ticker", F.coalesce("early_first_pos", "late_first_pos").alias("_first"),
        F.coalesce("late_last_pos", "early_last_pos").alias("_last"),
        F.when(F.col("late_first_pos").isNotNull(), F.col("late_last_close")).otherwise(F.col("early_last_close")).alias("_last_close"),
        deviation.alias("volatility"),
    )
    asked = lookbacks.select("run_id", "first_day", "last_day").join(
        runs.select("run_id", F.col("return_periods").cast("long").alias("_n")), "run_id")
    per = per.join(broadcast_if_small(asked, 100_000), ["first_day", "last_day"]).withColumn(
        "pos", F.when(F.col("_last") - F.col("_n") >= F.col("_first"), F.col("_last") - F.col("_n")))
    closes = days.select("ticker", "first_pos", F.posexplode("closes").alias("_i", "_base")).select(
        "ticker", (F.col("first_pos") + F.col("_i")).alias("pos"), "_base")
    out = per.join(closes, ["ticker", "pos"], "left")
    ret = F.coalesce(mathx.simple_return(F.col("_last_close"), F.col("_base")), F.lit(0.0))
    return out.select(
        "run_id", "ticker", (F.col("_last") - F.col("_first") + 1).alias("n_bars"),
        clear_negative_zero(ret).alias("asset_return"),
        clear_negative_zero(F.col("volatility")).alias("volatility"),
    )


#: What the rankings show of a record, and what chooses it.
METADATA_COLUMNS = ("file_name", "pos", "symbol", "name", "industry", "sector", "price_earning_ratio")


def metadata_by_threshold(records: DataFrame) -> DataFrame:
    """Every record that is its symbol's last passing one for some P/E threshold.

    A record passes thresholds above its own P/E, and it is the last to pass
    up to ``highest_threshold``, the lowest P/E of any later record (null if
    none is later). So one table serves all thresholds, and the ranges of a
    symbol do not overlap. Of equal P/Es only the last record can win, which
    is settled first, so that often repeated symbols shrink before the shuffle.
    """
    needed = [c for c in METADATA_COLUMNS if c in records.columns]
    pe = F.col("price_earning_ratio")
    usable = records.select(*needed).where(~F.isnan(pe) & (pe > 0))
    later = Window.partitionBy("symbol").orderBy(F.desc("file_name"), F.desc("pos")).rowsBetween(
        Window.unboundedPreceding, -1)
    return (
        latest_record(usable, keys=["symbol", "price_earning_ratio"])
        .withColumn("highest_threshold", F.min(pe).over(later))
        .where(F.col("highest_threshold").isNull() | (pe < F.col("highest_threshold")))
    )


def symbols_by_threshold(chosen: DataFrame, runs: DataFrame) -> DataFrame:
    """``pe_threshold, n_pe_pass``: symbols with a record below each run's P/E threshold."""
    lowest = chosen.groupBy("symbol").agg(F.min("price_earning_ratio").alias("lowest")).groupBy("lowest").count()
    thresholds = broadcast_if_small(runs.select("pe_threshold").distinct(), 10_000)
    return lowest.join(thresholds, F.col("lowest") < F.col("pe_threshold")).groupBy("pe_threshold").agg(
        F.sum("count").alias("n_pe_pass"))


def with_metadata(passing: DataFrame, chosen: DataFrame) -> DataFrame:
    """Rows with ``ticker, pe_threshold`` joined to the record that the threshold chooses, if any.

    ``chosen`` comes from :func:`metadata_by_threshold`.
    """
    chosen = chosen.select(
        F.col("symbol").alias("ticker"), "name", "industry", "sector",
        F.col("price_earning_ratio").alias("pe_ratio"), "highest_threshold",
    )
    threshold = F.col("pe_threshold")
    return passing.join(chosen, "ticker").where(
        (F.col("pe_ratio") < threshold)
        & (F.col("highest_threshold").isNull() | (threshold <= F.col("highest_threshold")))
    ).drop("highest_threshold")


def screened_by_run(
    bars: DataFrame,
    records: DataFrame,
    runs: DataFrame,
    rows_per_chunk: int = DEFAULT_ROWS_PER_CHUNK,
    chosen: DataFrame | None = None,
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Per-run features, volatility-passing tickers, and their enriched rows.

    The per-run features (one row per run and ticker) are written once, as
    every later count and join reads them. ``chosen`` may pass in
    :func:`metadata_by_threshold` when the caller already has it.
    """
    feats = stored(asset_features_by_run(bars, runs, rows_per_chunk), "run_features")
    params = broadcast_if_small(runs.select("run_id", "volatility_ceiling", "pe_threshold", "top_k"), 100_000)
    v = F.col("volatility")
    passing = feats.join(params, "run_id").where(~F.isnan(v) & (v < F.col("volatility_ceiling")))
    return feats, passing, with_metadata(passing, metadata_by_threshold(records) if chosen is None else chosen)


def rank_investments_by_run(
    bars: DataFrame, records: DataFrame, runs: DataFrame, rows_per_chunk: int = DEFAULT_ROWS_PER_CHUNK
) -> DataFrame:
    """The ranking of every run, prefixed with ``run_id``; runs with no survivors give no rows."""
    _, _, enriched = screened_by_run(bars, records, runs, rows_per_chunk)
    ranked = top_k_per_group(enriched, ["run_id"], F.col("top_k"))
    return ranked.select(*RUN_RANKING_COLUMNS)


def run_stability(ranked: DataFrame, runs: DataFrame) -> DataFrame:
    """Per ticker, how many of the ranked runs hold it, its best and mean rank, first and last end date."""
    return ranked.join(runs.select("run_id", "end_date"), "run_id").groupBy("ticker").agg(
        F.count(F.lit(1)).alias("n_runs"), F.min("rank").alias("best_rank"), F.avg("rank").alias("mean_rank"),
        F.min("end_date").alias("first_end_date"), F.max("end_date").alias("last_end_date"),
    )


def screen_funnel(
    bars: DataFrame, records: DataFrame, runs: DataFrame, rows_per_chunk: int = DEFAULT_ROWS_PER_CHUNK
) -> DataFrame:
    """What survives each stage of every run's screen.

    ``n_bars`` and ``n_tickers`` in range, ``n_vol_pass`` below the ceiling,
    ``n_pe_pass`` symbols with a passing record, ``n_joined`` tickers passing
    both, and ``n_ranked = min(n_joined, top_k)``.
    """
    chosen = stored(metadata_by_threshold(records), "run_metadata")
    feats, passing, enriched = screened_by_run(bars, records, runs, rows_per_chunk, chosen)
    by_feats = feats.groupBy("run_id").agg(
        F.sum("n_bars").alias("n_bars"), F.count(F.lit(1)).alias("n_tickers")
    )
    by_vol = passing.groupBy("run_id").agg(F.count(F.lit(1)).alias("n_vol_pass"))
    by_pe = runs.select("run_id", "pe_threshold").join(symbols_by_threshold(chosen, runs), "pe_threshold", "left")
    by_join = enriched.groupBy("run_id").agg(F.count(F.lit(1)).alias("n_joined"))
    out = (
        runs.select("run_id", "top_k")
        .join(by_feats, "run_id", "left")
        .join(by_vol, "run_id", "left")
        .join(by_pe.select("run_id", "n_pe_pass"), "run_id", "left")
        .join(by_join, "run_id", "left")
    )
    zero = F.lit(0).cast("long")
    n_joined = F.coalesce(F.col("n_joined"), zero)
    return out.select(
        "run_id",
        F.coalesce(F.col("n_bars"), zero).cast("long").alias("n_bars"),
        F.coalesce(F.col("n_tickers"), zero).alias("n_tickers"),
        F.coalesce(F.col("n_vol_pass"), zero).alias("n_vol_pass"),
        F.coalesce(F.col("n_pe_pass"), zero).alias("n_pe_pass"),
        n_joined.alias("n_joined"),
        F.least(n_joined, F.col("top_k").cast("long")).alias("n_ranked"),
    )
