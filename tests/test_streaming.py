"""Streaming jobs end equal to the batch jobs, across restarts."""

import os

import pytest
from conftest import make_lines
from pyspark.sql import functions as F

from bourse.operators.cleaning import parse_prices, reject_prices
from bourse.operators.quality import price_file_quality
from bourse.session import fresh_folder
from bourse.streaming import ingest, quality, screen
from bourse.streaming.batches import add_batch, spans
from bourse.streaming.sources import landed_lines

LINES = [
    ("2020-03-30", "1", "2", "0.5", "1.5", "1.4", "100", "A"),
    ("2020-03-31", "1", "2", "0.5", "1.6", "1.4", "100", "A"),
    ("Date", "Open", "High", "Low", "Close", "Adj Close", "Volume", "Stock"),
    ("2020-04-01", None, "2", "0.5", "1.5", "1.4", "100", "A"),
    ("2020-03-31", "1", "2", "0.5", "n/a", "1.4", "100", "B"),
    ("2020-03-25", "1", "2", "0.5", "2.5", "1.4", "100", "B"),
    ("2020-04-01", "1", "2", "0.5", "1.7", "1.4", "100", "A"),
    ("2020-03-26", "1", "2", "0.5", "2.6", "1.4", "100", "B"),
    ("2019-01-01", "1", "2", "0.5", "9.9", "1.4", "100", "B"),
    ("2020-03-26", "1", "2", "0.5", "2.6", "1.4", "100", "B"),
]


def _same(a, b):
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


@pytest.fixture()
def deliveries(spark):
    first = make_lines(spark, LINES[:5], "eod/first.csv", 0)
    # The second delivery carries late lines for dates already seen.
    second = make_lines(spark, LINES[5:], "corr/second.csv", 100)
    return first, second


def _run(spark, start, deliveries):
    base = fresh_folder(spark, "test-stream")
    landing, out, ckpt = f"{base}/landing", f"{base}/out", f"{base}/ckpt"
    for part in deliveries:
        part.coalesce(1).write.mode("append").parquet(landing)
        q = start(landed_lines(spark, landing, 1), out, ckpt)
        q.awaitTermination()
    return out


def test_ingest(spark, deliveries):
    out = _run(spark, lambda s, o, c: ingest.start_ingest(s, o, c, available_now=True), deliveries)
    all_lines = deliveries[0].unionByName(deliveries[1])
    assert _same(ingest.ingested_bars(spark, out), parse_prices(all_lines))
    assert _same(ingest.ingested_rejects(spark, out), reject_prices(all_lines))


def test_file_quality(spark, deliveries):
    out = _run(spark, lambda s, o, c: quality.start_file_quality(s, o, c, available_now=True), deliveries)
    all_lines = deliveries[0].unionByName(deliveries[1])
    assert _same(quality.latest_file_quality(spark, out), price_file_quality(all_lines))


def test_a_batch_writes_the_counts_of_its_own_lines(spark):
    deliveries = [make_lines(spark, LINES[:5], "eod/one.csv", 0), make_lines(spark, LINES[5:], "eod/one.csv", 100)]
    out = _run(spark, lambda s, o, c: quality.start_file_quality(s, o, c, available_now=True), deliveries)
    own = {r.batch_id: (r.n_lines, r.n_incomplete, r.n_rejected) for r in spark.read.parquet(out).collect()}
    assert own == {0: (5, 1, 2), 1: (5, 0, 0)}
    assert _same(quality.latest_file_quality(spark, out), price_file_quality(deliveries[0].unionByName(deliveries[1])))


def test_ingest_parses_each_line_once(spark, deliveries):
    plan = ingest.typed_lines(deliveries[0])._jdf.queryExecution().optimizedPlan().toString()
    filters = [step for step in plan.splitlines() if "Filter" in step]
    assert filters and not any("RLIKE" in step for step in filters)


def test_features(spark, deliveries):
    from bourse.plans.screen import screen_features

    out = _run(spark, lambda s, o, c: screen.start_asset_features(s, o, c, buckets=4, available_now=True),
               deliveries)
    all_lines = deliveries[0].unionByName(deliveries[1])
    want = screen_features(parse_prices(all_lines))
    assert _same(screen.current_features(spark, out), want)


def test_batches_stay_in_few_folders(spark):
    schema = "value long, part int"
    path = fresh_folder(spark, "test-batches")
    for batch in [0, 1, 2, 3, 3, 4, 5, 6, 6]:       # 3 and 6 are replayed
        # Batch 4 is empty.
        rows = spark.range(10 * batch, 10 * batch + (0 if batch == 4 else 3)).selectExpr("id as value", "cast(id % 2 as int) as part")
        added, every = add_batch(rows, batch, path, ["part"], schema)
        assert _same(added, rows)
        want = [10 * b + i for b in range(batch + 1) if b != 4 for i in range(3)]
        assert sorted(tuple(r) for r in every.collect()) == [(v, v % 2) for v in want]
    for last in range(200):
        held = spans(last)
        assert len(held) <= (last + 1).bit_length()
        assert sorted(b for first, end in held for b in range(first, end + 1)) == list(range(last + 1))
