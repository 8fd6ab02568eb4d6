"""Classification of landed price lines: dropped, rejected (first bad field) or kept."""

import datetime as dt
import math

from conftest import make_lines
from pyspark.sql import functions as F

from bourse.functions.parsing import parse_date
from bourse.operators.cleaning import classify_prices, drop_incomplete_prices, parse_prices, reject_prices

LINES = [
    ("2020-04-01", "1", "2", "0.5", "1.5", "1.4", "100", "A"),
    ("2020-4-1", "1", "2", "0.5", "1.5", "1.4", "100", "B"),
    ("2020-04-01", None, "2", "0.5", "1.5", "1.4", "100", "C"),
    ("2020-04-01", "1", "2", None, None, None, None, None),
    ("2020-04-01", "null", "2", "0.5", "1.5", "1.4", "100", "D"),
    ("2020-02-30", "1", "2", "0.5", "1.5", "1.4", "100", "E"),
    ("Date", "Open", "High", "Low", "Close", "Adj Close", "Volume", "Stock"),
    ("2020-04-01", " 12 ", "2.5464E+04", "-inf", "NaN", "Infinity", "-nan", " F\t"),
    ("2020-04-01", "1", "2", "0.5", "1,234.50", "1.4", "100", "G"),
    ("2020-04-01", "1", "2", "0.5", "1.5", "1.4", "12f", "H"),
    ("20190402", "1", "2", "0.5", "1.5", "1.4", "100", "I"),
    ("2020-04-01", ".5", "12.", "+3", "N/A", "1", "1", "J"),
]


def test_each_line_lands_in_exactly_one_place(spark):
    lines = make_lines(spark, LINES)
    status = {r.line_id: (r.status, r.bad_field) for r in classify_prices(lines).collect()}
    assert status == {
        0: ("kept", None),
        1: ("kept", None),
        2: ("dropped", None),
        3: ("dropped", None),
        4: ("rejected", "open"),
        5: ("rejected", "date"),
        6: ("rejected", "date"),
        7: ("kept", None),
        8: ("rejected", "close"),
        9: ("rejected", "volume"),
        10: ("rejected", "date"),
        11: ("rejected", "close"),
    }
    kept = parse_prices(lines).count()
    rejected = reject_prices(lines).count()
    assert drop_incomplete_prices(lines).count() == kept + rejected == 10


def test_typed_values(spark):
    bars = {r.line_id: r for r in parse_prices(make_lines(spark, LINES)).collect()}
    assert bars[0].date == bars[1].date == dt.date(2020, 4, 1)
    f = bars[7]
    assert f.open == 12.0 and f.high == 25464.0 and f.low == -math.inf
    assert math.isnan(f.close) and f.adj_close == math.inf and math.isnan(f.volume)
    # The ticker keeps its spaces and tabs.
    assert f.ticker == " F\t"


def test_reject_report_columns(spark):
    rows = reject_prices(make_lines(spark, LINES)).orderBy("line_id").collect()
    assert [(r.line_id, r.bad_field, r.raw_date) for r in rows][:3] == [
        (4, "open", "2020-04-01"), (5, "date", "2020-02-30"), (6, "date", "Date")
    ]
    assert all(r.src_file == "test.csv" for r in rows)


def test_parsing_does_not_depend_on_ansi_mode(spark):
    lines = make_lines(spark, LINES)
    before = sorted(tuple(r) for r in classify_prices(lines).select("line_id", "status").collect())
    spark.conf.set("spark.sql.ansi.enabled", "false")
    try:
        after = sorted(tuple(r) for r in classify_prices(lines).select("line_id", "status").collect())
    finally:
        spark.conf.set("spark.sql.ansi.enabled", "true")
    assert before == after


BOUNDARY_LINES = [
    ("2019-03-31", "1", "2", "0.5", "1.5", "1.4", "100", "A"),
    ("2019-4-1", "1", "2", "0.5", "1.5", "1.4", "100", "A"),
    ("2019-04-01", "1", "2", "0.5", "1.5", "1.4", "100", "B"),
    ("2018-12-31", "1", "2", "0.5", "1.5", "1.4", "100", "B"),
    ("2020-4-1", "1", "2", "0.5", "1.5", "1.4", "100", "C"),
    ("2020-04-02", "1", "2", "0.5", "1.5", "1.4", "100", "C"),
    ("2020-12-31", "1", "2", "0.5", "1.5", "1.4", "100", "C"),
    ("2021-01-01", "1", "2", "0.5", "1.5", "1.4", "100", "C"),
    ("2020-02-30", "1", "2", "0.5", "1.5", "1.4", "100", "D"),
    ("2019-10-10", "1", "2", "0.5", "1.5", "1.4", "100", "E"),
    ("9999-12-31", "1", "2", "0.5", "1.5", "1.4", "100", "F"),
    (" 2019-10-10", "1", "2", "0.5", "1.5", "1.4", "100", "G"),
]


def _ids(df):
    return sorted(r.line_id for r in df.collect())


def test_narrowed_parse_equals_parse_then_filter(spark, odd_dir):
    import pyspark.sql.functions as F

    from bourse.operators.cleaning import parse_prices_between

    lines = make_lines(spark, BOUNDARY_LINES)
    for first, last in [
        (dt.date(2019, 4, 1), dt.date(2020, 4, 1)),
        (dt.date(2019, 1, 1), dt.date(2019, 12, 31)),
        (dt.date(2020, 1, 1), dt.date(9999, 12, 31)),
    ]:
        want = parse_prices(lines).where(F.col("date").between(first, last))
        assert _ids(parse_prices_between(lines, first, last)) == _ids(want)

    odd = spark.read.parquet(f"{odd_dir}/price_lines.parquet")
    first, last = dt.date(2019, 4, 1), dt.date(2020, 4, 1)
    want = parse_prices(odd).where(F.col("date").between(first, last))
    assert _ids(parse_prices_between(odd, first, last)) == _ids(want)


def test_year_test_reaches_the_scan(spark, odd_dir, capsys):
    from bourse.operators.cleaning import parse_prices_between

    odd = spark.read.parquet(f"{odd_dir}/price_lines.parquet")
    parse_prices_between(odd, dt.date(2019, 4, 1), dt.date(2020, 4, 1)).explain()
    plan = capsys.readouterr().out
    assert "GreaterThanOrEqual(date,2019)" in plan and "LessThan(date,2021)" in plan


def test_dates_are_read_without_a_format_pattern(spark):
    texts = ["2020-2-3", "2020-02-29", "2019-02-29", "2020-01-01\n", " 2020-01-01", "2020-01-01T00", "2020-13-01"]
    parsed = spark.createDataFrame([(x,) for x in texts], "text string").select(parse_date(F.col("text")).cast("string"))
    assert [r[0] for r in parsed.collect()] == ["2020-02-03", "2020-02-29", None, None, None, None, None]
    assert "gettimestamp" not in parsed._jdf.queryExecution().optimizedPlan().toString()
