"""Quoted numbers, quiet days, empty loads, rolling and monthly figures, emptied rankings."""

from __future__ import annotations

import math
import os
from pyspark.sql import functions as F

from bourse import jobs
from bourse.operators.approx import distinct_tickers_per_day
from bourse.operators.bars import monthly_bars
from bourse.plans.runs import run_stability
from bourse.session import fresh_folder
from bourse.sources.assets import explode_asset_bodies
from bourse.streaming.screen import current_ranking


def test_numbers_in_quotes_are_text(spark):
    body = (
        '[{"symbol": "A", "price_earning_ratio": "NaN", "growth": "Infinity", "yield": "1.5"},\n'
        ' {"symbol": "B", "price_earning_ratio": NaN, "growth": 2, "description": "\\"growth\\": \\"3\\""},'
        ' {"symbol": "C", "price_earning_ratio" : "N/A", "growth": null}]'
    )
    rows = explode_asset_bodies(spark.createDataFrame([(body,)], "body string")).collect()
    assert [(r.symbol, r.growth, r["yield"]) for r in rows] == [("A", None, None), ("B", 2.0, None), ("C", None, None)]
    assert rows[0].price_earning_ratio is None and math.isnan(rows[1].price_earning_ratio)
    assert rows[1].description == '"growth": "3"'


def test_distinct_tickers_on_many_quiet_days(spark):
    bars = spark.range(20_000 * 15).select(
        F.expr("date_add(date'1970-01-01', cast(id div 15 as int))").alias("date"), F.col("id").cast("string").alias("ticker"))
    off = distinct_tickers_per_day(bars).where("abs(n_tickers_est - 15) > 0.75").count()
    assert off == 0


def test_rolling_return_ends_at_the_trailing_return(spark, small_dir):
    rolling = jobs.rolling_return(spark, small_dir)
    last = rolling.groupBy("ticker").agg(F.max_by("rolling_return", "pos").alias("last"))
    assert rolling.where("pos <= 5 and rolling_return <> 0").count() == 0
    closes = {(r.ticker, r.pos): r.close for r in jobs.price_series(spark, small_dir).collect()}
    for r in last.collect():
        m = max(pos for ticker, pos in closes if ticker == r.ticker)
        if m > 5 and closes[r.ticker, m - 5]:
            base = closes[r.ticker, m - 5]
            assert r.last == (closes[r.ticker, m] - base) / base


def test_monthly_bars_open_first_and_close_last(spark):
    rows = [("A", "2020-01-03", 2.0, 9.0, 1.0, 3.0, 3.0, 10.0), ("A", "2020-01-02", 1.0, 8.0, float("nan"), 2.0, 2.0, 5.0),
            ("A", "2020-02-01", 4.0, 5.0, 3.0, 4.0, 4.0, 1.0)]
    bars = spark.createDataFrame(
        rows, "ticker string, date string, open double, high double, low double, close double, adj_close double, "
        "volume double").withColumn("date", F.to_date("date"))
    jan, feb = monthly_bars(bars).orderBy("month").collect()
    assert (jan.open, jan.high, jan.close, jan.volume, jan.n_dates) == (1.0, 9.0, 3.0, 15.0, 2)
    assert math.isnan(jan.low) and (feb.low, feb.n_dates) == (3.0, 1)


def test_run_stability_counts_every_ranking_row(spark):
    ranked = spark.createDataFrame([(1, 2, "A"), (2, 1, "A"), (2, 2, "B")], "run_id long, rank int, ticker string")
    runs = spark.sql("select id as run_id, date_add(date'2020-01-01', cast(id as int)) as end_date from range(5)")
    a, b = run_stability(ranked, runs).orderBy("ticker").collect()
    assert (a.n_runs, a.best_rank, a.mean_rank, str(a.first_end_date), str(a.last_end_date)) == (
        2, 1, 1.5, "2020-01-02", "2020-01-03")
    assert b.n_runs == 1


def test_an_emptied_ranking_is_current(spark):
    out = fresh_folder(spark, "ranking-test")
    row = "select 1 rank, 'A' ticker, 'n' name, 'i' industry, 's' sector, 1D asset_return, 1D volatility, 2D pe_ratio"
    for batch, keep in ((0, "true"), (1, "false")):
        spark.sql(row).where(keep).write.parquet(f"{out}/ranking/batch_id={batch}")
        spark.range(1).write.parquet(f"{out}/ranking_versions/batch_id={batch}")
        assert current_ranking(spark, out).count() == 1 - batch
