"""Lookback bounds between zone midnights, on the driver and as columns."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from bourse.functions.timeutil import day_start, lookback, lookback_columns

CASES = [
    (dt.date(2020, 4, 1), dt.date(2019, 4, 2), 366),
    (dt.date(2020, 3, 30), dt.date(2019, 3, 31), 366),
    (dt.date(2019, 3, 28), dt.date(2018, 3, 29), 365),
    (dt.date(2000, 10, 30), dt.date(1999, 11, 1), 365),
    (dt.date(2000, 4, 1), dt.date(1999, 4, 2), 366),
]


@pytest.mark.parametrize("end,first,n", CASES)
def test_london_lookback(end, first, n):
    lb = lookback(end, 365, "Europe/London")
    assert (lb.first_date, lb.n_dates) == (first, n)


def test_utc_lookback_is_calendar_days():
    lb = lookback(dt.date(2019, 3, 28), 365, "UTC")
    assert lb.first_date == dt.date(2018, 3, 28) and lb.n_dates == 366


@pytest.mark.parametrize("session_tz", ["UTC", "America/New_York", "Asia/Tokyo"])
def test_columns_agree_with_driver_in_any_session_zone(spark, session_tz):
    rows = [(i, e, d, tz) for i, (e, _, _) in enumerate(CASES)
            for d in (182, 365, 730) for tz in ("Europe/London", "UTC")]
    runs = spark.createDataFrame(rows, "run_id int, end_date date, lookback_days int, tz string")
    cols = lookback_columns(F.col("end_date"), F.col("lookback_days"), F.col("tz"))
    old = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", session_tz)
    try:
        got = runs.select("end_date", "lookback_days", "tz", cols["first_date"].alias("first"),
                          F.unix_micros(cols["start_instant"]).alias("start"), cols["n_dates"].alias("n")).collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)
    for r in got:
        lb = lookback(r.end_date, r.lookback_days, r.tz)
        assert r.first == lb.first_date and r.n == lb.n_dates
        assert r.start == int(lb.start_instant.timestamp() * 1_000_000)


def test_day_start_is_london_midnight(spark):
    df = spark.createDataFrame([(dt.date(2020, 4, 1),), (dt.date(2020, 1, 1),)], "d date")
    got = [r.u for r in df.select(F.unix_seconds(day_start(F.col("d"))).alias("u")).collect()]
    assert got == [
        int(dt.datetime(2020, 3, 31, 23, tzinfo=dt.timezone.utc).timestamp()),
        int(dt.datetime(2020, 1, 1, tzinfo=dt.timezone.utc).timestamp()),
    ]
