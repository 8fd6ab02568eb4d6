"""Drawdowns, medians, regimes, similar shapes, known metadata, changes and cubes against plain Python."""

from __future__ import annotations

import datetime as dt
import math
import random
import tracemalloc
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest
from conftest import make_bars
from pyspark.sql import functions as F

from bourse.operators import shapes
from bourse.operators.bars import monthly_bars
from bourse.operators.changes import state_changes
from bourse.operators.drawdown import max_drawdown
from bourse.operators.medians import rolling_median
from bourse.operators.regimes import cheapest_cuts, regime_changes
from bourse.plans.cube import merged_cube, monthly_sketches
from bourse.plans.history import metadata_as_known

DAY = dt.timedelta(days=1)


def invented_closes(rng: random.Random, n: int) -> list[float]:
    """A made-up walk with steps that repeat, so that ties occur."""
    closes = [100.0]
    while len(closes) < n:
        closes.append(max(closes[-1] + rng.choice([-10.0, -5.0, 0.0, 5.0, 10.0]), 5.0))
    return closes


# --- drawdown ---------------------------------------------------------------------

def plain_drawdown(closes):
    worst = (0.0, None, None)
    for j, b in enumerate(closes):
        for i, a in enumerate(closes[:j]):
            fall = (b - a) / a
            if fall < worst[0] or (fall == worst[0] < 0 and j == worst[2]):
                worst = (fall, i, j)
    fall, i, j = worst
    back = next((k for k in range(j + 1, len(closes)) if closes[k] >= closes[i]), None) if j is not None else None
    return fall, i, j, back


@pytest.mark.parametrize("rows_per_chunk", [3, 1_000_000])
def test_max_drawdown_equals_all_pairs(spark, rows_per_chunk):
    rng = random.Random(7)
    series = {f"T{i}": invented_closes(rng, rng.randint(1, 40)) for i in range(30)}
    series |= {"UP": [1.0, 2.0, 3.0], "FLAT": [2.0] * 5, "ONE": [4.0]}
    start = dt.date(2020, 3, 24)
    got = {r.ticker: r for r in max_drawdown(make_bars(spark, series, start), rows_per_chunk).collect()}
    assert set(got) == set(series)
    for ticker, closes in series.items():
        fall, *places = plain_drawdown(closes)
        r = got[ticker]
        assert r.drawdown == fall
        assert [r.peak_date, r.trough_date, r.recovery_date] == [None if p is None else start + p * DAY for p in places]


# --- medians ----------------------------------------------------------------------

@pytest.mark.parametrize("rows_per_chunk", [4, 25, 1_000_000])
def test_rolling_median_equals_sorting(spark, rows_per_chunk):
    rng = random.Random(8)
    series = {f"T{i}": [float(rng.randint(0, 9)) for _ in range(n)] for i, n in enumerate((1, 6, 7, 8, 60))}
    series["T4"][20], series["T4"][40], series["T3"][0] = float("nan"), float("inf"), float("-inf")
    bars = make_bars(spark, series)
    got = {(r.ticker, r.pos): r.median for r in rolling_median(bars, 7, rows_per_chunk).collect()}
    want = {}
    for ticker, closes in series.items():
        for end in range(7, len(closes) + 1):
            window = closes[end - 7 : end]
            want[ticker, end] = float("nan") if any(map(math.isnan, window)) else sorted(window)[3]
    assert set(got) == set(want)
    assert all(got[k] == v or (math.isnan(got[k]) and math.isnan(v)) for k, v in want.items())


# --- regimes ----------------------------------------------------------------------

def plain_cuts(values, penalty, least):
    """The least cost over all ways to cut, with the number of cuts."""
    def cost(part):
        return sum((x - sum(part) / len(part)) ** 2 for x in part)

    best = {0: (-penalty, -1)}
    for end in range(least, len(values) + 1):
        ways = [(best[s][0] + penalty + cost(values[s:end]), best[s][1] + 1) for s in best if end - s >= least]
        if ways:
            best[end] = min(ways)
    return best[len(values)]


@pytest.mark.parametrize("seed", range(8))
def test_cuts_cost_the_least(seed):
    rng = np.random.default_rng(seed)
    for least in (1, 2, 5):
        values = np.concatenate([rng.normal(m, 0.3, rng.integers(2, 15)) for m in rng.integers(0, 3, 6)])
        penalty = float(values.var() * np.log(len(values)))
        ends = cheapest_cuts(values, penalty, least)
        starts = [0, *ends[:-1]]
        assert ends[-1] == len(values) and all(e - s >= least for s, e in zip(starts, ends))
        cost = sum(((values[s:e] - values[s:e].mean()) ** 2).sum() for s, e in zip(starts, ends))
        assert cost + penalty * (len(ends) - 1) == pytest.approx(plain_cuts(values.tolist(), penalty, least)[0])
    assert cheapest_cuts(np.zeros(100), 0.0, 20) == [100]


def test_regime_changes_finds_a_planted_change(spark):
    calm, wild = [1.0, 1.01] * 50, [1.0, 1.3] * 30
    series = {"A": calm + wild, "STILL": [3.0] * 90, "ONE": [1.0], "TWO": [1.0, 2.0]}
    start = dt.date(2020, 1, 1)
    got = sorted(tuple(r) for r in regime_changes(make_bars(spark, series, start)).collect())
    assert [(t, n, a, b, m) for t, n, a, b, m, _ in got] == [
        ("A", 1, start + DAY, start + 100 * DAY, 100), ("A", 2, start + 101 * DAY, start + 159 * DAY, 59),
        ("STILL", 1, start + DAY, start + 89 * DAY, 89), ("TWO", 1, start + DAY, start + DAY, 1)]
    assert got[-1][-1] == 1.0 and got[-2][-1] == 0.0


# --- known metadata ---------------------------------------------------------------

def test_metadata_as_known_equals_a_search_per_bar(spark):
    rng = random.Random(9)
    start = dt.date(2019, 11, 1)
    bars = make_bars(spark, {t: [1.0] * 500 for t in ("A", "B", "NONE")}, start)
    records = []
    for i in range(60):
        at = dt.datetime(2019, 6, 1) + dt.timedelta(days=rng.randrange(900), hours=rng.choice([0, 0, 23]))
        records.append((rng.choice(["A", "B", "b", None]), at, rng.choice("xy"), i, 0, str(i), None, float(i)))
    table = spark.createDataFrame(
        records, "symbol string, loaded_at timestamp, file_name string, file_id long, pos int, name string, "
                 "sector string, price_earning_ratio double")
    got = metadata_as_known(bars, table).collect()
    assert len(got) == 1500
    for r in got:
        known = [x for x in records if x[0] == r.ticker and x[1].date() <= r.date]
        want = max(known, key=lambda x: x[1:5])[3] if known else None
        assert r.file_id == want and r.name == (None if want is None else str(want))


# --- changes ----------------------------------------------------------------------

def test_state_changes_equal_a_full_comparison(spark):
    old = make_bars(spark, {f"T{i}": [1.0 * i] * 400 for i in range(6)}, dt.date(2019, 6, 1))
    odd = F.col("date") == dt.date(2020, 2, 2)
    old = old.withColumn("low", F.when(odd, float("nan")).otherwise(F.lit(0.0)))
    touched = (F.col("ticker") == "T2") & (F.dayofmonth("date") == 7)
    new = (
        old.where("not (ticker = 'T3' and year(date) = 2020)").withColumn("low", F.when(odd, F.col("low")).otherwise(-0.0))
        .withColumn("close", F.when(touched, F.lit(9.0)).otherwise(F.col("close")))
        .withColumn("volume", F.when(touched, F.lit(8.0)).otherwise(F.col("volume")))
        .withColumn("line_id", F.lit(0).cast("long"))
        .union(make_bars(spark, {"NEW": [5.0, 6.0]}))
    )
    before, after = ({(r.ticker, r.date): r for r in s.collect()} for s in (old, new))
    want = {}
    for key in {*before, *after}:
        if key not in before or key not in after:
            want[key] = ("added" if key in after else "removed", None)
        elif before[key].close != after[key].close:
            want[key] = ("changed", ["close", "volume"])
    assert {(r.ticker, r.date): (r.change, r.changed_fields) for r in state_changes(old, new).collect()} == want
    assert state_changes(old, old).count() == 0
    swapped = {(r.ticker, r.date): r.change for r in state_changes(new, old).collect()}
    other = {"added": "removed", "removed": "added", "changed": "changed"}
    assert swapped == {k: other[c] for k, (c, _) in want.items()}


# --- cube -------------------------------------------------------------------------

def test_cube_quantiles_keep_their_rank(spark):
    rng = random.Random(10)
    tickers = [f"T{i}" for i in range(120)]
    bars = make_bars(spark, {t: [rng.uniform(1, 9) for _ in range(900)] for t in tickers}, dt.date(2018, 1, 1))
    # Made-up metadata, with unusable ratios and without a sector.
    meta = [(t, rng.choice(["S1", "S2", None]), rng.choice(["I1", "I2"]), rng.choice([0.0, -1.0, 7.0, 8.0, float("nan")]))
            for t in tickers]
    records = spark.createDataFrame(meta, "symbol string, sector string, industry string, price_earning_ratio double")
    months = monthly_bars(bars)
    closes = {(r.ticker, r.month): r.close for r in months.collect()}
    known = {t: rest for t, *rest in meta}
    groups, ratios = defaultdict(list), defaultdict(list)
    for ticker in tickers:
        own = sorted((m, c) for (t, m), c in closes.items() if t == ticker)
        sector, industry, ratio = known[ticker]
        for (_, p), (month, c) in zip(own, own[1:]):
            for flags in range(8):
                key = tuple((None, True) if flags >> i & 1 else (v, False) for i, v in enumerate((sector, industry, month)))
                groups[key].append((c - p) / p)
                if ratio > 0:
                    ratios[key].append(ratio)
    rows = merged_cube(monthly_sketches(months, records)).collect()
    assert len(rows) == len(groups)
    for r in rows:
        key = ((r.sector, r.all_sectors), (r.industry, r.all_industries), (r.month, r.all_months))
        values = sorted(groups[key])
        assert r.n_rows == len(values)
        for q, found in ((0.25, r.return_q1), (0.5, r.return_median), (0.75, r.return_q3)):
            assert abs(values.index(found) + 1 - q * len(values)) <= max(1, 0.01 * len(values))
        assert (r.pe_median is None) == (not ratios[key]) and (r.pe_median is None or r.pe_median in ratios[key])


# --- similar shapes ---------------------------------------------------------------

def plain_matches(series, start, k, length, ahead):
    def scaled(window):
        return (np.array(window) - np.mean(window)) / np.std(window) if max(window) > min(window) else None

    want = {}
    for ticker, closes in series.items():
        last = scaled(closes[-length:]) if len(closes) >= length else None
        best = []
        for other, theirs in series.items():
            ways = []
            for i in range(len(theirs) - length + 1):
                end = i + length - 1
                shape = scaled(theirs[i : end + 1])
                if other != ticker and last is not None and shape is not None and end < len(closes) - length:
                    gap = round(float(np.sqrt(((last - shape) ** 2).sum())), 6)
                    after = (theirs[end + ahead] - theirs[end]) / theirs[end] if end + ahead < len(theirs) else None
                    ways.append((gap, end, after))
            if ways:
                gap, end, after = min(ways, key=lambda w: w[:2])
                best.append((gap, other, start + (end - length + 1) * DAY, start + end * DAY, after))
        for rank, (gap, other, first, end, after) in enumerate(sorted(best, key=lambda b: b[:2])[:k], 1):
            want[ticker, rank] = (other, first, end, gap, after)
    return want


def test_comparing_shapes_takes_bounded_memory():
    rng = np.random.default_rng(7)

    def table(n, name, day):
        shape = rng.normal(size=(n, 20))
        shape = (shape - shape.mean(axis=1, keepdims=True)) / shape.std(axis=1, keepdims=True)
        return pa.table({"ticker": [f"{name}{i % 50}" for i in range(n)], "start": [day] * n, "end": [day] * n,
                         "next_return": np.zeros(n), "shape": list(shape), "reach": np.full(n, np.inf)})

    queries, others = table(250, "Q", dt.date(2021, 1, 1)), table(8000, "O", dt.date(2020, 1, 1))
    tracemalloc.start()
    try:
        found = shapes.best_matches(queries, others, 5)
        peak = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert len(found) == 5 * 250
    # All distances at once, 20 numbers for each of 2,000,000 pairs, would take 320 MB.
    assert peak < 150_000_000


@pytest.mark.parametrize("part_rows", [7, 50_000])
def test_similar_series_equals_comparing_all(spark, monkeypatch, part_rows):
    monkeypatch.setattr(shapes, "PART_ROWS", part_rows)
    rng = random.Random(11)
    series = {f"T{i}": invented_closes(rng, rng.choice([3, 20, 31, 60, 90, 120])) for i in range(25)}
    series |= {"COPY": [2 * c for c in series["T3"]], "STILL": [5.0] * 100}
    start = dt.date(2020, 1, 1)
    got = shapes.similar_series(make_bars(spark, series, start)).collect()
    want = plain_matches(series, start, 5, 20, 5)
    assert {(r.ticker, r.rank) for r in got} == set(want)
    for r in got:
        other, first, end, gap, after = want[r.ticker, r.rank]
        assert (r.match_ticker, r.match_start, r.match_end) == (other, first, end)
        assert r.distance == pytest.approx(gap, abs=2e-6) and r.next_return == (after and pytest.approx(after))
