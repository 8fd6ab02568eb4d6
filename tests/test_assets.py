"""Scanning asset files with a declared schema, projecting, choosing and merging records."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from bourse.operators.assets import dedupe_assets, filter_pe, flatten_assets, merge_assets
from bourse.operators.cleaning import project_assets
from bourse.operators.quality import asset_file_quality
from bourse.sources.assets import read_assets_json

FILE_SCHEMA = "file_id bigint, file_name string, loaded_at timestamp, body string"

# Made-up file bodies: integer and text P/E values, a bare NaN token, a lone object.
BODIES = [
    (0, "meta/2021/a.json", '[{"symbol": "A", "price_earning_ratio": 10, "growth": 1},\n'
                            ' {"symbol": "B", "price_earning_ratio": 12, "name": "Ünï 東京"}]'),
    (1, "meta/2021/b.json", '[{"symbol": "C", "price_earning_ratio": 10.5, "num_employees": "x"},\n'
                            ' {"symbol": "D", "price_earning_ratio": "N/A"},\n'
                            ' {"symbol": "E", "price_earning_ratio": NaN},\n'
                            ' {"symbol": null, "price_earning_ratio": 3},\n'
                            ' {"symbol": "C", "price_earning_ratio": 0}]'),
    (2, "meta/2021/c.json", '{"symbol": "Z"}'),
    (3, "meta/2022/d.json", "not json"),
    (4, "meta/2022/e.json", '[{"symbol": "A", "price_earning_ratio": 30}, {"symbol": "F"}]'),
]


@pytest.fixture(scope="module")
def files(spark):
    rows = [(i, n, dt.datetime(2021 if "2021" in n else 2022, 6, 1), b) for i, n, b in BODIES]
    return spark.createDataFrame(rows, FILE_SCHEMA)


def test_scan_keeps_every_value_it_can(files):
    recs = {(r.file_id, r.pos): r for r in read_assets_json(files).collect()}
    assert set(recs) == {(0, 0), (0, 1), (1, 0), (1, 1), (1, 2), (1, 3), (1, 4), (4, 0), (4, 1)}
    assert recs[(0, 0)].price_earning_ratio == 10.0 and recs[(0, 0)].growth == 1.0
    assert recs[(0, 1)].name == "Ünï 東京"
    assert recs[(1, 0)].price_earning_ratio == 10.5 and recs[(1, 0)].num_employees is None
    assert recs[(1, 1)].price_earning_ratio is None
    assert recs[(1, 2)].price_earning_ratio != recs[(1, 2)].price_earning_ratio  # NaN


def test_projection_zeroes_missing_numbers(files):
    p = {(r.file_id, r.pos): r for r in project_assets(read_assets_json(files)).collect()}
    assert p[(1, 1)].price_earning_ratio == 0.0
    assert p[(4, 1)].price_earning_ratio == 0.0 and p[(4, 1)].growth == 0.0
    assert p[(1, 3)].symbol is None


def test_dedupe_keeps_last_in_file_order(files):
    d = {r.symbol: r for r in dedupe_assets(project_assets(read_assets_json(files))).collect()}
    assert (d["A"].file_id, d["A"].pos) == (4, 0)
    assert (d["C"].file_id, d["C"].pos) == (1, 4)
    assert None not in d


def test_screen_before_choice(files):
    recs = project_assets(read_assets_json(files))
    passing = {r.symbol for r in filter_pe(recs, 25.0).collect()}
    assert passing == {"A", "B", "C", None}
    from bourse.operators.assets import latest_record

    chosen = {r.symbol: r.price_earning_ratio for r in latest_record(filter_pe(recs, 25.0)).collect()}
    assert chosen == {"A": 10.0, "B": 12.0, "C": 10.5}


def test_merge_laws(spark):
    left = spark.createDataFrame([("A", 1), ("B", 2)], "symbol string, v int")
    right = spark.createDataFrame([("B", 9), ("C", 3)], "symbol string, v int")
    got = sorted((r.symbol, r.v, r.side) for r in merge_assets(left, right).collect())
    assert got == [("A", 1, "left"), ("B", 2, "left"), ("C", 3, "right")]
    same = sorted((r.symbol, r.v) for r in merge_assets(left, left).collect())
    assert same == [("A", 1), ("B", 2)]


def test_file_quality(files):
    q = {r.file_id: r for r in asset_file_quality(read_assets_json(files), files).collect()}
    assert (q[1].n_records, q[1].n_symbol_null, q[1].n_pe_zeroed, q[1].n_pe_nan, q[1].n_repeat_in_file) == (5, 1, 1, 1, 1)
    assert q[2].n_records == 0 and q[3].n_records == 0
    assert q[4].n_pe_zeroed == 1


def test_nulls_in_the_array_give_no_record(spark):
    bodies = ["[null]", '[{"symbol": "A"}, null, {"symbol": "B"}]', "[]"]
    files = spark.createDataFrame([(i, "x", dt.datetime(2021, 6, 1), b) for i, b in enumerate(bodies)], FILE_SCHEMA)
    assert [(r.file_id, r.pos, r.symbol) for r in project_assets(read_assets_json(files)).collect()] \
        == [(1, 0, "A"), (1, 2, "B")]


def test_flatten_gives_a_row_per_entry(spark):
    maps = spark.createDataFrame(
        [({"A": ("A", 1.0), "B": ("B", 2.0)},), ({},), (None,), ({"C": ("C", None)},)],
        "assets map<string, struct<ticker: string, asset_return: double>>")
    got = flatten_assets(maps)
    assert got.columns == ["ticker", "asset_return"]
    assert sorted((r.ticker, r.asset_return) for r in got.collect()) == [("A", 1.0), ("B", 2.0), ("C", None)]
