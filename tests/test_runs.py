"""Many screening requests at once agree with running each request alone."""

import datetime as dt
import re

import pytest
from conftest import make_bars
from pyspark.sql import functions as F

from bourse import jobs
from bourse.config import ScreenParams
from bourse.operators.assets import filter_pe, latest_record
from bourse.plans import runs as R
from bourse.plans.screen import rank_investments, screen_features


@pytest.fixture(scope="module")
def inputs(spark, small_dir):
    bars = jobs.bars(spark, small_dir).cache()
    recs = jobs.records(spark, small_dir).cache()
    runs = jobs.screen_runs(spark, small_dir).cache()
    return bars, recs, runs


def _params(run):
    return ScreenParams(run.end_date, run.volatility_ceiling, run.pe_threshold, run.return_periods,
                        run.top_k, run.lookback_days, run.tz)


def _rows(df, drop=None):
    cols = [c for c in df.columns if c != drop]
    return sorted(tuple(round(v, 9) if isinstance(v, float) and v == v else ("NaN" if isinstance(v, float) else v)
                        for v in r) for r in df.select(*cols).collect())


def test_by_run_equals_single_runs(inputs):
    bars, recs, runs = inputs
    ranked = R.rank_investments_by_run(bars, recs, runs).cache()
    feats = R.asset_features_by_run(bars, runs).cache()
    for run in runs.orderBy("run_id").collect()[::5]:
        p = _params(run)
        assert _rows(ranked.where(F.col("run_id") == run.run_id), "run_id") == _rows(rank_investments(bars, recs, p))
        assert _rows(feats.where(F.col("run_id") == run.run_id), "run_id") == _rows(screen_features(bars, p))


def test_run_one_is_the_default_screen(inputs):
    bars, recs, runs = inputs
    one = R.rank_investments_by_run(bars, recs, runs).where("run_id = 1")
    assert _rows(one, "run_id") == _rows(rank_investments(bars, recs, ScreenParams()))


def test_one_record_per_symbol_wins_at_every_threshold(inputs):
    _, recs, _ = inputs
    chosen = R.metadata_by_threshold(recs).collect()
    for threshold in (0.5, 8.0, 15.0, 25.0, 60.0, 1e6):
        won = sorted((r.symbol, r.file_name, r.pos) for r in chosen if r.price_earning_ratio < threshold
                     and (r.highest_threshold is None or threshold <= r.highest_threshold))
        alone = latest_record(filter_pe(recs, threshold)).select("symbol", "file_name", "pos")
        assert won == sorted(tuple(r) for r in alone.collect())


def test_funnel_is_consistent(inputs):
    bars, recs, runs = inputs
    fun = R.screen_funnel(bars, recs, runs).collect()
    ranked = {r.run_id: r.n for r in R.rank_investments_by_run(bars, recs, runs).groupBy("run_id")
              .agg(F.count("*").alias("n")).collect()}
    assert len(fun) == runs.count()
    for r in fun:
        assert r.n_vol_pass <= r.n_tickers and r.n_joined <= min(r.n_vol_pass, r.n_pe_pass)
        assert r.n_ranked == ranked.get(r.run_id, 0)


def test_no_runs_give_no_rows(inputs):
    bars, recs, runs = inputs
    none = runs.limit(0)
    assert R.covering_dates(none) is None
    assert R.rank_investments_by_run(bars, recs, none).count() == 0
    funnel = R.screen_funnel(bars, recs, none)
    assert funnel.count() == 0


def test_covering_dates_span_every_run(inputs):
    _, _, runs = inputs
    first, last = R.covering_dates(runs)
    bounds = R.lookback_bounds(runs).collect()
    assert first == min(b.first_date for b in bounds)
    assert last == max(b.last_date for b in bounds)


def test_days_are_grouped_where_the_series_layout_left_them(spark):
    bars = make_bars(spark, {"A": [1.0, 2.0, 4.0], "B": [5.0, 3.0]}, dates=[dt.date(2020, 3, 2)] * 2 + [dt.date(2020, 3, 3)])
    steps = R.series_steps(bars)
    days = R.daily_moments(steps)
    shuffles = [f._jdf.queryExecution().executedPlan().toString().count("Exchange") for f in (steps, days)]
    assert shuffles[0] == shuffles[1] > 0
    assert {(r.ticker, r.date.day): (r.first_pos, r.last_pos, r.closes) for r in days.collect()} == {
        ("A", 2): (1, 2, [1.0, 2.0]), ("A", 3): (3, 3, [4.0]), ("B", 2): (1, 1, [5.0]), ("B", 3): (2, 2, [3.0])}


def test_runs_with_one_lookback_share_it(spark):
    bars = make_bars(spark, {"A": [float(d) for d in range(1, 9)]}, start=dt.date(2020, 1, 1))
    runs = spark.createDataFrame(
        [(i, dt.date(2020, 1, 8), n, 5, tz) for i, (n, tz) in enumerate([(1, "UTC"), (2, "UTC"), (1, "Europe/London")])],
        "run_id bigint, end_date date, return_periods int, lookback_days int, tz string")
    feats = R.asset_features_by_run(bars, runs)
    plan = feats._jdf.queryExecution().executedPlan().toString()
    # The parts of a lookback meet where its ticker's days are, without sorting or another shuffle.
    assert "SortAggregate" not in plan
    assert not re.search(r"hashpartitioning\((run_id|ticker)#\w+, (ticker|first_day)#", plan)
    assert [tuple(r) for r in feats.select("run_id", "n_bars", "asset_return").orderBy("run_id").collect()] == [
        (0, 6, 1 / 7), (1, 6, 2 / 6), (2, 6, 1 / 7)]
