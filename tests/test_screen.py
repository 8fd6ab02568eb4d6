"""The screen end to end on a hand-made market, and its features."""

import datetime as dt
import json
import math

import pytest

from bourse.config import ScreenParams
from bourse.operators.cleaning import project_assets
from bourse.operators.features import asset_features
from bourse.plans.screen import rank_investments
from bourse.sources.assets import read_assets_json

DATES = [dt.date(2020, 3, d) for d in (24, 25, 26, 27, 30, 31)] + [dt.date(2020, 4, 1)]

MARKET = {
    "DUP": [20, 21, 22, 24, 25, 27, 28],
    "UP": [100, 102, 104, 107, 110, 113, 117],
    "SWING": [100, 110, 99, 112, 101, 115, 120],
    "FLAT": [50] * 7,
    "SHORT": [10, 11, 12, 13, 14],
    "DOWN": [100, 98, 95, 93, 90, 88, 85],
    "CALM": [100, 100.1, 100, 100.1, 100, 100.1, 100],
    "ZERO": [10, 11, 0, 12, 13, 14, 30],
    "PE25": [10, 12, 15, 19, 24, 30, 38],
    "NOPE": [10, 12, 15, 19, 24, 30, 38],
    "NOMETA": [10, 12, 15, 19, 24, 30, 38],
}

# Made-up metadata records; DUP has three, in file order.
RECORDS = [
    ("DUP", 9.0), ("UP", 10.0), ("SWING", 24.99), ("FLAT", 5.0), ("SHORT", 8.0), ("DOWN", 12.0),
    ("CALM", 10.0), ("ZERO", 10.0), ("PE25", 25.0), ("NOPE", None), ("DUP", 15.0), ("DUP", 40.0),
]


@pytest.fixture(scope="module")
def market(spark):
    rows = []
    i = 0
    # An old bar outside the lookback must not count.
    rows.append((i, "UP", dt.date(2019, 4, 1), 1.0, 1.0, 1.0, 1.0, 1.0, 1.0))
    for t, closes in MARKET.items():
        for d, c in zip(DATES[len(DATES) - len(closes):], closes):
            i += 1
            rows.append((i, t, d, float(c), float(c), float(c), float(c), float(c), 1.0))
    bars = spark.createDataFrame(rows, "line_id bigint, ticker string, date date, open double, high double, "
                                       "low double, close double, adj_close double, volume double")
    body = json.dumps([{"symbol": s, "name": f"{s} Co", "industry": "Water", "sector": None,
                        "price_earning_ratio": pe} for s, pe in RECORDS], indent=2)
    files = spark.createDataFrame([(0, "meta/a.json", dt.datetime(2021, 7, 1), body)],
                                  "file_id bigint, file_name string, loaded_at timestamp, body string")
    return bars, project_assets(read_assets_json(files))


def test_ranking(market):
    bars, records = market
    got = rank_investments(bars, records, ScreenParams()).orderBy("rank").collect()
    assert [(r.rank, r.ticker) for r in got] == [(1, "DUP"), (2, "UP"), (3, "SWING"), (4, "FLAT"), (5, "SHORT")]
    assert got[0].pe_ratio == 15.0
    assert got[0].asset_return == pytest.approx(0.333333333, abs=1e-9)
    assert got[2].volatility == pytest.approx(2.235056523, abs=1e-9)
    assert (got[3].asset_return, got[3].volatility) == (0.0, 0.0)
    assert got[4].volatility == pytest.approx(0.097802438, abs=1e-9)


def test_features(market):
    bars, _ = market
    from bourse.plans.screen import filter_lookback

    f = {r.ticker: r for r in asset_features(filter_lookback(bars), 5).collect()}
    assert f["UP"].n_bars == 7
    assert f["DOWN"].asset_return == pytest.approx(-0.132653061, abs=1e-9)
    assert f["CALM"].volatility == pytest.approx(6.908255029, abs=1e-9)
    assert f["ZERO"].asset_return == pytest.approx(1.727272727, abs=1e-9)
    assert math.isnan(f["ZERO"].volatility)
    assert f["SHORT"].asset_return == 0.0


def test_shorter_ranking_without_padding(market):
    bars, records = market
    got = rank_investments(bars, records, ScreenParams(top_k=50)).count()
    assert got == 6


def test_plan_shape(market, spark):
    bars, records = market
    ranking = rank_investments(bars, records, ScreenParams())
    plan = ranking._jdf.queryExecution().executedPlan().toString()
    assert "TakeOrderedAndProject" in plan
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
