"""Curated bars, portfolios that follow the screen, and volatility forecasts, on made-up prices."""

from __future__ import annotations

import datetime as dt
import math
import random
import statistics

from conftest import make_bars
from pyspark.sql import functions as F

from bourse.operators.bars import sound_closes
from bourse.operators.forecasts import forecast_volatility
from bourse.plans.portfolio import monthly_growth

NAN, INF = math.nan, math.inf
CURATED = ("line_id long, ticker string, date date, open double, high double, low double, close double, "
           "adj_close double, volume double, ingested_at timestamp")


def landed(spark, rows):
    """Bars of one day from (line_id, ticker, open, high, low, close, adj_close, volume, hour landed)."""
    day = dt.date(2020, 1, 2)
    return spark.createDataFrame([(i, t, day, *v, dt.datetime(2020, 1, 3, hour)) for i, t, *v, hour in rows], CURATED)


def test_growth_skips_months_without_closes(spark):
    days = [dt.date(2020, 1, 5), dt.date(2020, 1, 30), dt.date(2020, 2, 3), dt.date(2020, 5, 9)]
    got = monthly_growth(make_bars(spark, {"A": [9.0, 2.0, 4.0, 1.0]}, dates=days)).orderBy("month").collect()
    assert [(r.month, r.growth) for r in got] == [(dt.date(2020, 2, 1), 2.0), (dt.date(2020, 5, 1), 0.25)]


def spread(closes):
    """The screen's volatility of a list of closes, by its definition."""
    returns = [(b - a) / a for a, b in zip(closes, closes[1:])]
    return statistics.pstdev([math.copysign(1, r) * math.log(abs(r)) if r else 0.0 for r in returns])


def random_walks(spark, n_days, change_from=None):
    """Made-up closes from August 2018 on; from day ``change_from`` they go another way."""
    series = {}
    for k, ticker in enumerate(["CALM", "WILD", "FLAT"]):
        rng, close, closes = random.Random(k), 50.0, []
        for i in range(n_days):
            if i == change_from:
                rng = random.Random(99 + k)
            close *= 1 if ticker == "FLAT" else math.exp(rng.gauss(0, (0.004, 0.05)[k]))
            closes.append(close)
        series[ticker] = closes
    series["NEW"] = series["CALM"][-15:]
    return series, make_bars(spark, series, dates=[dt.date(2018, 8, 1) + dt.timedelta(days=i) for i in range(n_days)])


def test_forecasts_rest_on_the_past(spark):
    n = 250
    series, bars = random_walks(spark, n)
    got = {(r.ticker, r.date): r for r in forecast_volatility(bars).collect()}
    dates = [dt.date(2018, 8, 1) + dt.timedelta(days=i) for i in range(n)]
    ends = [i for i, d in enumerate(dates) if d.year == 2019 and (i + 1 == n or dates[i + 1].month != d.month)]
    assert set(got) == {(t, dates[i]) for t in ("CALM", "WILD", "FLAT") for i in ends}
    for (ticker, date), row in got.items():
        i, closes = dates.index(date), series[ticker]
        assert math.isclose(row.recent, spread(closes[i - 20: i + 1]), abs_tol=1e-9)
        assert (row.actual is None) == (i + 20 >= n)
        assert row.actual is None or math.isclose(row.actual, spread(closes[i: i + 21]), abs_tol=1e-9)
        assert row.forecast >= 0

    # Other closes from March on leave every forecast up to February as it was.
    changed = dates.index(dt.date(2019, 3, 1))
    other = forecast_volatility(random_walks(spark, n, changed)[1]).where(F.col("date") < "2019-03-01").collect()
    assert len(other) == 6
    for row in other:
        assert math.isclose(row.forecast, got[row.ticker, row.date].forecast, rel_tol=1e-9)


def test_forecasts_without_earlier_years(spark):
    closes = [10.0 + i % 3 for i in range(40)]
    rows = forecast_volatility(make_bars(spark, {"A": closes}, start=dt.date(2020, 1, 1))).collect()
    assert len(rows) == 2 and all(r.forecast > 0 for r in rows)
    assert forecast_volatility(make_bars(spark, {"A": closes}).limit(0)).count() == 0


def test_sound_closes_need_no_other_numbers(spark):
    bars = landed(spark, [(1, "A", *[1.0] * 6, 1), (2, "A", *[2.0] * 6, 2), (3, "B", *[NAN] * 6, 1)])
    closes = sound_closes(bars.select("line_id", "ticker", "date", "close", "ingested_at"))
    assert [(r.ticker, r.line_id, r.close) for r in closes.collect()] == [("A", 2, 2.0)]
