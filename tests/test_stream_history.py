"""Streams that take late and repeated rows, across restarts."""

from __future__ import annotations

import datetime as dt
import math
import random
import uuid

import pytest
from conftest import make_lines

from bourse.operators.cleaning import parse_prices
from bourse.operators.indicators import ewm
from bourse.session import fresh_folder
from bourse.streaming.averages import bars_beside, current_ewm, start_ewm
from bourse.streaming.deliveries import match_deliveries
from bourse.streaming.sources import landed_lines


def test_stream_ewm_equals_ewm_after_late_and_repeated_lines(spark):
    rng = random.Random(12)
    rows = []
    for ticker in ("A", "2019 A", "ODD", "HIGH"):
        for day in range(0, 900, 7):
            date = (dt.date(2018, 6, 1) + dt.timedelta(days=day)).isoformat()
            rows.append((date, *[str(rng.randint(1, 99))] * 6, ticker))
    # Made-up faults: a NaN and an endless price in the middle, repeated lines, and a line that doesn't parse.
    rows[290] = (*rows[290][:4], "NaN", *rows[290][5:])
    rows[460] = (*rows[460][:4], "Infinity", *rows[460][5:])
    rows += rows[:20] + [("never", *["1"] * 6, "A")]
    rng.shuffle(rows)
    base = fresh_folder(spark, f"stream-test-{uuid.uuid4().hex[:6]}")
    for part in range(3):
        make_lines(spark, rows[part::3], start_id=part * 1000).coalesce(1).write.mode("append").parquet(f"{base}/landing")
        run = start_ewm(landed_lines(spark, f"{base}/landing"), f"{base}/out", f"{base}/progress", buckets=2, available_now=True)
        run.awaitTermination()
        seen = parse_prices(spark.read.parquet(f"{base}/landing"))
        want = {(r.ticker, r.pos): (r.date, r.ewm) for r in ewm(seen).collect()}
        got = {(r.ticker, r.pos): (r.date, r.ewm) for r in current_ewm(spark, f"{base}/out").collect()}
        assert set(got) == set(want)
        for key, (date, value) in want.items():
            assert got[key][0] == date
            assert got[key][1] == pytest.approx(value, rel=1e-12) or (math.isnan(value) and math.isnan(got[key][1]))


def test_delivery_matches_equal_a_search(spark):
    rng = random.Random(13)
    start = dt.datetime(2021, 1, 1)
    prices = [(f"f{i}", start + dt.timedelta(hours=rng.randrange(0, 3000))) for i in range(150)]
    assets = [(i, start + dt.timedelta(hours=rng.choice([0, 10, 10, 400, 1500, 2200, rng.randrange(3000)]))) for i in range(12)]
    # One pair exactly at the limit, and one just beyond it.
    prices += [("edge", start + dt.timedelta(hours=5000)), ("beyond", start + dt.timedelta(hours=8000))]
    assets += [(90, start + dt.timedelta(hours=5720)), (91, start + dt.timedelta(hours=8720, microseconds=1))]
    got = match_deliveries(spark.createDataFrame(prices, "src_file string, landed_at timestamp"),
                           spark.createDataFrame(assets, "file_id long, loaded_at timestamp"))
    want, used = set(), set()
    for name, at in prices:
        later = [(t, i) for i, t in assets if at <= t <= at + dt.timedelta(hours=720)]
        match = min(later)[1] if later else None
        used.add(match)
        want.add((name, match, "matched" if later else "price_only"))
    want |= {(None, i, "asset_only") for i, _ in assets if i not in used}
    rows = got.collect()
    assert len(rows) == len(want) and {(r.src_file, r.file_id, r.status) for r in rows} == want
    assert got.columns == ["src_file", "landed_at", "file_id", "loaded_at", "status"]


def test_a_late_line_changes_the_averages_of_its_own_month_only(spark):
    base = fresh_folder(spark, f"stream-test-{uuid.uuid4().hex[:6]}")
    days = [(f"2020-{month:02d}-{day:02d}", *["7"] * 6, "A") for month in (1, 2, 3) for day in (3, 5)]

    def files() -> dict[str, set[str]]:
        found: dict[str, set[str]] = {}
        for path in spark.read.parquet(f"{base}/out/averages").inputFiles():
            found.setdefault(path.split("month=")[1].split("/")[0], set()).add(path)
        return found

    seen = []
    for i, rows in enumerate((days, [("2020-02-04", *["9"] * 6, "A")])):
        make_lines(spark, rows, start_id=i * 100).coalesce(1).write.mode("append").parquet(f"{base}/landing")
        start_ewm(landed_lines(spark, f"{base}/landing"), f"{base}/out", f"{base}/progress", available_now=True).awaitTermination()
        seen.append(files())
    before, after = seen
    assert set(before) == set(after) == {"202001", "202002", "202003"}
    assert [m for m in sorted(before) if before[m] != after[m]] == ["202002"]


def test_a_batch_reads_the_folders_of_its_own_months_only(spark, tmp_path):
    kept = [(bucket, month) for bucket in (0, 1, 2) for month in (201912, 202001, 202002)]
    spark.createDataFrame(kept, "bucket int, month int").selectExpr("bucket + month AS line_id", "*").write.partitionBy(
        "bucket", "month").parquet(str(tmp_path / "bars"))
    bars = spark.read.parquet(str(tmp_path / "bars"))
    late = spark.createDataFrame([(2, 201912), (0, 202002), (2, 201912), (1, 202003)], "bucket int, month int")
    found = bars_beside(late, bars, 3)
    assert sorted((r.bucket, r.month) for r in found.collect()) == [(0, 202002), (2, 201912)]
    scan = found._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [" in scan and "PartitionFilters: []" not in scan
    assert bars_beside(late.limit(0), bars, 3).count() == 0
