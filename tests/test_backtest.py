"""Screens of every date, their explanation, suspect bars, gaps, and the screen from files."""

from __future__ import annotations

import datetime as dt
import math
import statistics

from conftest import make_bars
from pyspark.sql import functions as F

from bourse import jobs
from bourse.config import ScreenParams
from bourse.operators.quality import price_gaps, suspect_bars
from bourse.plans.backtest import forward_returns
from bourse.plans.runs import asset_features_by_run
from bourse.sources.prices import read_prices_csv


def _signed_log(r):
    return math.copysign(1, r) * math.log(abs(r)) if r else r


def _expected(series, first, last, n):
    """Bars, return and volatility of (date, close) pairs in one lookback, by their definitions."""
    closes = [c for d, c in series if first <= d <= last]
    if not closes:
        return None
    logs = [_signed_log((b - a) / a) if a else math.nan for a, b in zip(closes, closes[1:])]
    base = closes[-1 - n] if len(closes) > n else closes[-1]
    ret = (closes[-1] - base) / base if base else math.inf if closes[-1] else 0.0
    return len(closes), ret, math.nan if any(map(math.isnan, logs)) else statistics.pstdev(logs) if logs else 0.0


def test_hundreds_of_lookbacks_equal_direct_evaluation(spark):
    day = dt.date(1969, 11, 20)
    dates = [day + dt.timedelta(days=k) for k in range(120)]
    series = {
        "STEADY": [(d, 1.001 ** i) for i, d in enumerate(dates)],
        "SPARSE": [(d, 5.0 + (i * 7919) % 13) for i, d in enumerate(dates) if i % 17 == 3],
        "TWICE": [(d, c) for i, d in enumerate(dates) for c in (10.0 + i % 5, 10.5 + i % 5)],
        "ZERO": [(d, 0.0 if i == 60 else 3.0 + i % 4) for i, d in enumerate(dates)],
    }
    bars = None
    for ticker, rows in series.items():
        one = make_bars(spark, {ticker: [c for _, c in rows]}, dates=[d for d, _ in rows])
        bars = one if bars is None else bars.union(one)
    runs = [(i, dates[i % 120], length, 3) for i, length in enumerate([0, 1, 2, 9, 40, 75] * 60)]
    table = spark.createDataFrame(runs, "run_id long, end_date date, lookback_days int, return_periods int").withColumn(
        "tz", F.lit("UTC"))
    got = {(r.run_id, r.ticker): r for r in asset_features_by_run(bars, table).collect()}
    found = 0
    for run_id, end, length, n in runs:
        for ticker, rows in series.items():
            want = _expected(rows, end - dt.timedelta(days=length), end, n)
            row = got.get((run_id, ticker))
            assert (row is None) == (want is None), (run_id, ticker)
            if want:
                found += 1
                assert row.n_bars == want[0] and math.isclose(row.asset_return, want[1], abs_tol=1e-12)
                assert math.isnan(row.volatility) == math.isnan(want[2])
                assert math.isnan(want[2]) or abs(row.volatility - want[2]) < 1e-10, (run_id, ticker, row, want)
    assert found == len(got) > 1000


def test_backtest_holds_the_screen_of_its_date(spark, medium_dir):
    tested = jobs.backtest_screen(spark, medium_dir).cache()
    today = tested.where(F.col("as_of") == F.lit(ScreenParams().end_date)).orderBy("rank").collect()
    alone = jobs.rank_investments(spark, medium_dir).orderBy("rank").collect()
    assert alone and [(r.rank, r.ticker, round(r.asset_return, 9)) for r in today] == [
        (r.rank, r.ticker, round(r.asset_return, 9)) for r in alone]
    assert tested.where("exit_date <= as_of and forward_return is null").count() == 0

    explained = jobs.explain_screen(spark, medium_dir).cache()
    assert explained.count() == jobs.bars(spark, medium_dir).select("ticker").distinct().count()
    ranked = explained.where("outcome = 'ranked'").orderBy("rank").collect()
    assert [(r.rank, r.ticker, r.pe_ratio) for r in ranked] == [(r.rank, r.ticker, r.pe_ratio) for r in alone]
    assert explained.where("(outcome = 'no_bars') <> (volatility is null) or (outcome = 'ranked') = (rank is null)").count() == 0


def test_forward_return_counts_bars(spark):
    bars = make_bars(spark, {"A": [1.0, 2.0, 4.0, 8.0]}, start=dt.date(2020, 1, 1))
    ranked = spark.sql("select date'2020-01-02' as_of, 'A' ticker union all select date'2020-01-20', 'A'")
    early, late = forward_returns(ranked, bars, 2).orderBy("as_of").collect()
    assert (early.exit_date, early.forward_return) == (dt.date(2020, 1, 4), 3.0)
    assert (late.exit_date, late.forward_return) == (None, None)


def test_suspect_bars(spark):
    nan, day = math.nan, dt.date(2020, 1, 1)
    rows = [(1, 2.0, 3.0, 1.0, 2.0, 9.0, 0.0), (2, nan, 3.0, 1.0, 2.0, 2.0, 1.0), (3, 2.0, 3.0, 1.0, 4.0, 2.0, 1.0),
            (4, 0.0, 0.0, 0.0, 0.0, 0.0, 1.0), (5, 2.0, math.inf, 1.0, 2.0, 2.0, -1.0), (6, nan, nan, nan, nan, nan, nan)]
    bars = spark.createDataFrame(
        [("f", "A", day, *r) for r in rows], "src_file string, ticker string, date date, line_id long, open double, "
        "high double, low double, close double, adj_close double, volume double")
    got = {r.line_id: (r.not_finite, r.not_positive, r.outside_range) for r in suspect_bars(bars).collect()}
    assert got == {2: (True, False, False), 3: (False, False, True), 4: (False, True, False),
                   5: (True, True, False), 6: (True, False, False)}


def test_price_gaps(spark):
    held = {"A": [1, 2, 5, 6, 9], "B": [1, 5, 9, 9], "C": [6]}
    bars = spark.createDataFrame([(t, dt.date(2020, 1, d)) for t, days in held.items() for d in days], "ticker string, date date")
    got = sorted((r.ticker, r.gap_start.day, r.gap_end.day, r.n_missing) for r in price_gaps(bars).collect())
    assert got == [("B", 2, 2, 1), ("B", 6, 6, 1)]


def test_csv_fields_read_back_as_written(spark, tmp_path):
    # Made-up odd fields: missing, empty, quoted, spaced, with a comma, a backslash and a tab.
    (tmp_path / "prices.csv").write_text('2020-01-02,,"", 1 ,"1,5","say ""x""",a\\,"é\t"\n,,,,,,,\n', encoding="utf-8")
    first, second = read_prices_csv(spark, str(tmp_path)).drop("src_file").collect()
    assert tuple(first) == ("2020-01-02", None, "", " 1 ", "1,5", 'say "x"', "a\\", "é\t")
    assert tuple(second) == (None,) * 8
