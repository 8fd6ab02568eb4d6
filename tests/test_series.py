"""Per-ticker series operators on a hand-made series, and independence from chunking."""

import math

import pytest
from conftest import make_bars
from pyspark.sql import functions as F

from bourse.operators import indicators as I
from bourse.operators import series as S
from bourse.operators.features import series_stats

CLOSES = [10.0, 11.0, 9.0, 12.0, 12.0]
HIGHS = [10.5, 12.0, 10.0, 12.5, 12.0]
LOWS = [9.5, 10.75, 8.5, 8.75, 12.0]


@pytest.fixture(scope="module")
def one(spark):
    import datetime as dt

    rows = [(i, "X", dt.date(2020, 1, 1 + i), c, h, lo, c, c, 1.0)
            for i, (c, h, lo) in enumerate(zip(CLOSES, HIGHS, LOWS))]
    return spark.createDataFrame(rows, "line_id bigint, ticker string, date date, open double, high double, "
                                       "low double, close double, adj_close double, volume double")


def values(df, col):
    return [getattr(r, col) for r in df.orderBy("pos").collect()]


def test_fixture_series(one):
    assert values(S.cum_sum(one), "cum_sum") == [10, 21, 30, 42, 54]
    assert values(S.diff(one), "diff") == [0, 1, -2, 3, 0]
    assert values(I.ewm(one, 3), "ewm") == pytest.approx([10, 10.5, 9.75, 10.875, 11.4375], abs=1e-12)
    assert values(I.true_range(one), "true_range") == [1, 2, 2.5, 3.75, 0]
    tp = [r.typical_price for r in I.typical_price(one).orderBy("date").collect()]
    assert tp == pytest.approx([10, 11.25, 9.166666667, 11.083333333, 12], abs=1e-9)
    assert values(S.price_series(one), "pos") == [1, 2, 3, 4, 5]


def test_windows(one):
    assert [list(w) for w in values(S.sliding(one, 3), "window")] == [[10, 11, 9], [11, 9, 12], [9, 12, 12]]
    assert S.sliding(one, 6).count() == 0
    ex = S.expanding(one).orderBy("pos").collect()
    assert [(r.n_prior, r.prior_sum, r.prior_min, r.prior_max) for r in ex] == [
        (0, 0.0, None, None), (1, 10.0, 10.0, 10.0), (2, 21.0, 10.0, 11.0), (3, 30.0, 9.0, 11.0)
    ]
    assert S.expanding(one, inclusive=True).count() == 5


def test_stats(one):
    r = series_stats(one).collect()[0]
    assert (r.close_sum, r.close_mean) == (54, 10.8)
    assert r.close_std == pytest.approx(1.166190379, abs=1e-9)


def test_ewm_nan_stays_nan(spark):
    bars = make_bars(spark, {"N": [10.0, float("nan"), 9.0]})
    got = values(I.ewm(bars, 3), "ewm")
    assert got[0] == 10 and math.isnan(got[1]) and math.isnan(got[2])
    assert all(math.isnan(v) for v in values(I.ewm_bounded(bars, 3), "ewm")[1:])


def test_ewm_span_one_is_identity(one):
    assert values(I.ewm(one, 1), "ewm") == CLOSES


def test_pct_change_zero_base(spark):
    bars = make_bars(spark, {"Z": [0.0, 1.0, 0.0, 0.0, -1.0]})
    got = values(S.pct_change(bars, 1), "pct_change")
    assert got[0] is None and got[1] == math.inf and got[2] == -1.0
    assert math.isnan(got[3]) and got[4] == -math.inf


@pytest.fixture(scope="module")
def many(spark):
    """Several tickers, one long and repeated, with equal dates and odd values."""
    import datetime as dt
    import random

    rng = random.Random(7)
    rows = []
    i = 0
    for t, n in (("HOT", 400), ("B", 60), ("C", 3), ("D", 1)):
        for k in range(n):
            d = dt.date(2020, 1, 1) + dt.timedelta(days=k // 3)
            c = round(rng.uniform(1, 100), 2)
            if t == "HOT" and k % 97 == 50:
                c = 0.0
            if t == "B" and k == 30:
                c = float("nan")
            for _ in range(2 if k % 11 == 0 else 1):
                rows.append((i, t, d, c, c + 1, c - 1, c, c, 10.0))
                i += 1
    return spark.createDataFrame(rows, "line_id bigint, ticker string, date date, open double, high double, "
                                       "low double, close double, adj_close double, volume double")


def _norm(v):
    if isinstance(v, float) and math.isnan(v):
        return "NaN"
    if isinstance(v, list):
        return tuple(_norm(x) for x in v)
    return v


def _rows(df):
    return sorted((tuple(_norm(v) for v in r) for r in df.collect()), key=repr)


def _close(a, b):
    if len(a) != len(b):
        return False
    for ra, rb in zip(a, b):
        for x, y in zip(ra, rb):
            if isinstance(x, float) and isinstance(y, float):
                if not (x == y or abs(x - y) <= 1e-9 * max(1.0, abs(x))):
                    return False
            elif x != y:
                return False
    return True


@pytest.mark.parametrize("op", [
    lambda b, r: S.price_series(b, rows_per_chunk=r),
    lambda b, r: S.pct_change(b, 5, rows_per_chunk=r),
    lambda b, r: S.cum_sum(b, rows_per_chunk=r),
    lambda b, r: S.diff(b, rows_per_chunk=r),
    lambda b, r: S.sliding(b, 4, rows_per_chunk=r),
    lambda b, r: S.expanding(b, rows_per_chunk=r),
    lambda b, r: I.true_range(b, rows_per_chunk=r),
    lambda b, r: I.ewm(b, 12, rows_per_chunk=r),
    lambda b, r: I.ewm_bounded(b, 12, rows_per_chunk=r),
    lambda b, r: I.macd(b, rows_per_chunk=r),
    lambda b, r: I.moving_average(b, 20, rows_per_chunk=r),
    lambda b, r: I.rolling_volatility(b, 30, rows_per_chunk=r),
])
def test_results_do_not_depend_on_chunking(many, op):
    whole = _rows(op(many, 10**9))
    for r in (7, 50):
        assert _close(_rows(op(many, r)), whole)


def test_positions_are_a_permutation(many):
    ps = S.price_series(many, rows_per_chunk=13)
    per = ps.groupBy("ticker").agg(F.count("*").alias("n"), F.min("pos").alias("lo"),
                                   F.max("pos").alias("hi"), F.countDistinct("pos").alias("d"))
    for r in per.collect():
        assert (r.lo, r.hi, r.d) == (1, r.n, r.n)
    ordered = ps.orderBy("ticker", "pos").collect()
    for a, b in zip(ordered, ordered[1:]):
        if a.ticker == b.ticker:
            assert a.date <= b.date


def test_cum_sum_of_diff_is_close_minus_first(many):
    d = S.diff(many.where("ticker = 'HOT'"), rows_per_chunk=29).orderBy("pos").collect()
    c = S.price_series(many.where("ticker = 'HOT'")).orderBy("pos").collect()
    run = 0.0
    for x, y in zip(d, c):
        run += x.diff
        assert run == pytest.approx(y.close - c[0].close, abs=1e-9)


def _brute_rolling_volatility(closes, size):
    """Direct evaluation: population deviation of the signed logs in each full window."""
    out = {}
    logs = [None]
    for a, b in zip(closes, closes[1:]):
        r = (b - a) / a if a != 0 else (math.copysign(math.inf, b - a) if b != a else math.nan)
        logs.append(math.log(r) if r > 0 else (-math.log(-r) if r < 0 else r))
    for pos in range(size, len(closes) + 1):
        window = logs[pos - size + 1:pos]
        if any(math.isnan(v) or math.isinf(v) for v in window):
            out[pos] = math.nan
            continue
        mean = sum(window) / len(window)
        out[pos] = math.sqrt(sum((v - mean) ** 2 for v in window) / len(window))
    return out


def test_rolling_volatility_matches_direct_evaluation(spark):
    # Made-up series: tiny relative moves (signed logs near -11 with a small
    # spread, where sums of squares cancel badly), a long flat run, then a
    # zero close and a NaN close, which poison the windows that hold them.
    closes = [1000.0 + 0.01 * math.sin(k / 7.0) + 1e-4 * (k % 3) for k in range(700)]
    closes += [1000.0] * 60
    closes += [1000.0 + k for k in range(40)] + [0.0] + [5.0 + k for k in range(30)] + [math.nan]
    closes += [3.0 + 0.5 * math.cos(k) for k in range(300)]
    bars = make_bars(spark, {"X": closes})
    size = 30
    want = _brute_rolling_volatility(closes, size)
    for chunk in (10_000, 97):
        got = {r.pos: r.volatility for r in I.rolling_volatility(bars, size, rows_per_chunk=chunk).collect()}
        assert set(got) == set(want)
        for pos, v in want.items():
            if math.isnan(v):
                assert math.isnan(got[pos]), pos
            else:
                assert got[pos] == pytest.approx(v, rel=1e-9, abs=1e-9), pos


def test_rolling_volatility_of_constant_growth_keeps_its_digits(spark):
    closes = [100.0 * 1.001**k for k in range(900)]
    want = _brute_rolling_volatility(closes, 253)
    got = {r.pos: r.volatility for r in I.rolling_volatility(make_bars(spark, {"X": closes}), 253).collect()}
    assert set(got) == set(want)
    assert max(abs(got[pos] - v) for pos, v in want.items()) < 1e-12


def _brute_ewm(xs, span):
    alpha = 2.0 / (1.0 + span)
    out, acc = [], None
    for x in xs:
        acc = x if acc is None else acc + alpha * (x - acc)
        out.append(acc)
    return out


@pytest.mark.parametrize("partitions", ["1", "5"])
def test_ewm_matches_the_recurrence_across_tiny_chunks(spark, partitions):
    # Made-up series: one long ticker split into many chunks, one with an
    # infinite close (NaN from the next bar on), one with a NaN close, one short.
    series = {
        "LONG": [50.0 + 5.0 * math.sin(k / 9.0) + 0.1 * k for k in range(400)],
        "INF": [10.0 + k for k in range(30)] + [math.inf] + [12.0 + k for k in range(30)],
        "NAN": [7.0 + 0.5 * k for k in range(25)] + [math.nan] + [3.0] * 20,
        "ONE": [42.0],
    }
    bars = make_bars(spark, series, dates=None)
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", partitions)
    try:
        got = {}
        for r in I.ewm(bars, 12, rows_per_chunk=7).collect():
            got[(r.ticker, r.pos)] = r.ewm
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    for ticker, closes in series.items():
        want = _brute_ewm(closes, 12)
        for pos, v in enumerate(want, start=1):
            g = got[(ticker, pos)]
            if math.isnan(v):
                assert math.isnan(g), (ticker, pos)
            elif math.isinf(v):
                assert g == v, (ticker, pos)
            else:
                assert g == pytest.approx(v, rel=1e-12), (ticker, pos)


def test_average_true_range_after_unusable_prices(spark):
    # Made-up series: an infinite close counts from the next bar's range on.
    closes = [10.0 + k % 5 for k in range(40)] + [math.inf] + [12.0] * 10
    bars = make_bars(spark, {"X": closes}).withColumn("high", F.lit(20.0)).withColumn("low", F.lit(5.0))
    ranges = [max(15.0, abs(20.0 - pc), abs(5.0 - pc)) for pc in [closes[0], *closes[:-1]]]
    want = _brute_ewm(ranges, 14)
    for chunk in (10_000, 7):
        got = [r.atr for r in I.average_true_range(bars, 14, rows_per_chunk=chunk).orderBy("pos").collect()]
        assert got == pytest.approx(want, rel=1e-12, nan_ok=True)


def test_averages_of_one_series_share_a_sort(spark):
    plan = I.macd(make_bars(spark, {"A": [1.0, 2.0, 3.0]}))._jdf.queryExecution().sparkPlan().toString()
    prepared = I.macd(make_bars(spark, {"A": [1.0, 2.0, 3.0]}))._jdf.queryExecution().executedPlan().toString()
    # Up to the last join the series is laid out; above it stand one sort into series order and one into blocks.
    above = prepared[: prepared.index("Join")]
    assert plan.count("Window") >= 7
    assert len([line for line in above.splitlines() if "Sort [" in line]) == 2


@pytest.mark.parametrize("few", [100, 0])
def test_layout_shuffles_bars_once_unless_many_series_are_long(spark, monkeypatch, few):
    monkeypatch.setattr(S, "FEW_LONG_SERIES", few)
    closes = {"LONG": [float(i % 7) for i in range(30)], "SHORT": [1.0, 2.0, 3.0]}
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        frame = S.layout(make_bars(spark, closes), 2, rows_per_chunk=10)
        plan = frame._jdf.queryExecution().executedPlan().toString()
        rows = S.own_rows(frame).collect()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    assert ("SortMergeJoin" in plan) == (few == 0)
    assert {(r.ticker, r.pos): (r.close, r.series_len) for r in rows} == {
        (t, i): (c, len(xs)) for t, xs in closes.items() for i, c in enumerate(xs, 1)}
    assert {r.chunk for r in rows if r.ticker == "LONG"} == {0, 1, 2}
