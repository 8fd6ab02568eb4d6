"""Loads, written reports, repeated bars and upserts."""

import os

import pytest
from pyspark.sql import functions as F

from bourse import jobs
from bourse.operators.bars import dedupe_price_bars, upsert_price_bars
from bourse.session import fresh_folder


def test_run_reports(spark, small_dir):
    out = fresh_folder(spark, "test-run-reports")
    lines = jobs.write_run_reports(spark, small_dir, out_dir=out)
    per_run = {r.run_id: r.n for r in lines.groupBy("run_id").agg(F.count("*").alias("n")).collect()}
    ranked = {r.run_id: r.n for r in jobs.rank_investments_by_run(spark, small_dir).groupBy("run_id")
              .agg(F.count("*").alias("n")).collect()}
    assert per_run == {k: 7 * v for k, v in ranked.items()}


def test_dedupe_and_upsert(spark, small_dir):
    typed = jobs.bars(spark, small_dir, keep=["ingested_at"])
    full = dedupe_price_bars(typed)
    keys = full.groupBy("ticker", "date").count()
    assert keys.where("count > 1").count() == 0
    assert keys.count() == typed.select("ticker", "date").distinct().count()
    merged = jobs.upsert_price_bars(spark, small_dir)
    cols = merged.columns
    assert merged.exceptAll(full.select(*cols)).count() == 0 and full.select(*cols).exceptAll(merged).count() == 0
    cutoff = F.to_timestamp(F.lit(jobs.UPSERT_CUTOFF))
    batch = dedupe_price_bars(typed.where(F.col("ingested_at") >= cutoff))
    twice = upsert_price_bars(upsert_price_bars(full, batch), batch)
    assert twice.exceptAll(full).count() == 0 and full.exceptAll(twice).count() == 0


def test_duplicate_bars(spark, small_dir):
    dup = jobs.duplicate_bars(spark, small_dir)
    assert dup.where("n_lines < 2 or n_versions < 1 or n_versions > n_lines").count() == 0


def test_approximate_bounds(spark, medium_dir):
    bars = jobs.bars(spark, medium_dir)
    exact = {r.date: r.n for r in bars.groupBy("date").agg(F.countDistinct("ticker").alias("n")).collect()}
    for r in jobs.approx_distinct_tickers_per_day(spark, medium_dir).collect():
        assert abs(r.n_tickers_est - exact[r.date]) <= 0.05 * exact[r.date]
    q = jobs.approx_return_quantiles(spark, medium_dir).collect()
    assert q and all(r.p05 <= r.p50 <= r.p95 for r in q)
