"""Session helpers: the check before a broadcast, and how tables are written."""

from pyspark.sql import functions as F

from bourse.session import broadcast_if_small, open_writers, stored


def hinted(df):
    return "ResolvedHint" in df._jdf.queryExecution().analyzed().toString()


def test_broadcast_needs_few_rows_and_few_bytes(spark):
    rows = spark.range(100).select("id", F.repeat(F.lit("é"), 500).alias("text"))
    lists = rows.select("id", F.array_repeat("id", 1000).alias("ids"), F.array(F.struct("text")).alias("texts"),
                        F.create_map("id", "text").alias("by id"))
    for df in (rows, lists):
        assert hinted(broadcast_if_small(df))
        assert not hinted(broadcast_if_small(df, max_rows=99))
        assert not hinted(broadcast_if_small(df, max_bytes=100_000))
    assert hinted(broadcast_if_small(rows, max_bytes=110_000)) and hinted(broadcast_if_small(rows.limit(0)))
    assert not hinted(broadcast_if_small(lists, max_bytes=900_000))


def test_open_writers_hold_only_inside(spark):
    key = "spark.sql.maxConcurrentOutputFileWriters"
    before = spark.conf.get(key)
    with open_writers(spark, 7):
        assert spark.conf.get(key) == "7"
        with open_writers(spark, 3):
            assert spark.conf.get(key) == "3"
        assert spark.conf.get(key) == "7"
    assert spark.conf.get(key) == before


def test_stored_tables_are_packed_tightly(spark):
    table = stored(spark.range(5), "test-stored")
    assert sorted(r.id for r in table.collect()) == [0, 1, 2, 3, 4]
    assert all(f.endswith(".zstd.parquet") for f in table.inputFiles())
