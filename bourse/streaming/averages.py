"""Moving averages kept current as price lines land, however late.

A moving average is linear in the average that it starts from. So every ticker keeps
averages of its own for each month, as if its series began there, and reading them adds what the
months before contribute. A line that lands late changes the averages of its own month only. All
later positions and averages follow from one small row per ticker and month.

Bars are stored by bucket of tickers and month (see :mod:`bourse.streaming.batches`), and each
month of a bucket that a batch touches is worked out again from its bars.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from bourse.config import DEFAULT_ROWS_PER_CHUNK
from bourse.operators.cleaning import parse_prices
from bourse.operators.indicators import ewm
from bourse.streaming.batches import add_batch
from bourse.streaming.sources import read_or_empty

BAR_SCHEMA = (
    "line_id bigint, ticker string, date date, open double, high double, low double, close double, "
    "adj_close double, volume double, bucket int, month int"
)
AVERAGE_SCHEMA = "ticker string, pos bigint, date date, ewm double, bucket int, month int"


def _place(buckets: int) -> dict[str, Column]:
    """Where a bar is kept: its bucket, and its month as a number like 202003."""
    return {"bucket": F.pmod(F.xxhash64("ticker"), F.lit(buckets)).cast("int"), "month": F.year("date") * 100 + F.month("date")}


def bars_beside(added: DataFrame, bars: DataFrame, buckets: int) -> DataFrame:
    """The ``bars`` in every month and bucket that ``added`` has bars in. No other folder is read.

    At most ``buckets`` rows a calendar month come back to the driver, as a
    filter on folders has to be known before the scan.
    """
    place = F.col("month") * buckets + F.col("bucket")
    return bars.where(place.isin([row.place for row in added.select(place.alias("place")).distinct().collect()]))


def _update(batch: DataFrame, batch_id: int, out_dir: str, span: float, buckets: int, rows_per_chunk: int) -> None:
    place = _place(buckets)
    added, bars = add_batch(
        parse_prices(batch).withColumns(place), batch_id, f"{out_dir}/bars", ["bucket", "month"], BAR_SCHEMA)
    # Each month of a ticker is a series by itself; the month goes before the ticker, in six digits and a space.
    series = bars_beside(added, bars, buckets).withColumn(
        "ticker", F.concat(F.lpad("month", 6, "0"), F.lit(" "), F.col("ticker")))
    averages = ewm(series, span, rows_per_chunk).withColumn("ticker", F.expr("substring(ticker, 8)"))
    averages.withColumns(place).repartition("bucket", "month").write.mode("overwrite").option(
        "partitionOverwriteMode", "dynamic").partitionBy("bucket", "month").parquet(f"{out_dir}/averages")


def start_ewm(
    lines: DataFrame,
    out_dir: str,
    checkpoint_dir: str,
    span: float = 12,
    buckets: int = 16,
    available_now: bool = False,
    rows_per_chunk: int = DEFAULT_ROWS_PER_CHUNK,
) -> StreamingQuery:
    """Keep the averages below ``out_dir`` equal to :func:`bourse.operators.indicators.ewm` of all lines so far.

    Lines may land in any order and more than once. Read the result with :func:`current_ewm`.
    """

    def run(batch: DataFrame, batch_id: int) -> None:
        _update(batch, batch_id, out_dir, span, buckets, rows_per_chunk)

    writer = lines.writeStream.foreachBatch(run).option("checkpointLocation", checkpoint_dir)
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def _finite_or_nan(x: Column) -> Column:
    return F.when(F.abs(x) < float("inf"), x).otherwise(float("nan"))


def current_ewm(spark, out_dir: str, span: float = 12) -> DataFrame:
    """``ticker, pos, date, ewm`` as of the last completed batch; ``span`` is that of the stream."""
    rows = read_or_empty(spark, f"{out_dir}/averages", AVERAGE_SCHEMA)
    decay = F.lit(1.0 - 2.0 / (1.0 + span))
    months = rows.groupBy("ticker", "month").agg(
        F.max("pos").alias("n"), F.min_by("ewm", "pos").alias("first"), F.max_by("ewm", "pos").alias("last"))

    def follow(done: Column, y: Column) -> Column:
        """Add to the list ``done`` how many bars precede month ``y``, and the average it starts from."""
        before = F.get(done, F.size(done) - 1)
        start = F.when(F.size(done) == 0, y["first"]).otherwise(before["end"])
        end = _finite_or_nan(y["last"] + F.pow(decay, y["n"]) * (start - y["first"]))
        return F.concat(done, F.array(F.struct(
            y["month"].alias("month"), F.coalesce(before["upto"], F.lit(0)).alias("earlier"), start.alias("start"),
            y["first"].alias("first"), (F.coalesce(before["upto"], F.lit(0)) + y["n"]).alias("upto"), end.alias("end"))))

    none = F.array().cast("array<struct<month: int, earlier: bigint, start: double, first: double, upto: bigint, end: double>>")
    chained = months.groupBy("ticker").agg(F.array_sort(F.collect_list(F.struct("month", "n", "first", "last"))).alias("months"))
    starts = chained.select("ticker", F.explode(F.aggregate("months", none, follow)).alias("y")).select("ticker", "y.*")
    own = F.col("ewm")
    average = (
        F.when(F.isnan("start") & (F.col("earlier") > 0), F.lit(float("nan")))
        .when(F.isnan(own) | (F.abs(own) == float("inf")), own)
        .otherwise(own + F.pow(decay, F.col("pos")) * (F.col("start") - F.col("first")))
    )
    return rows.join(starts, ["ticker", "month"]).select(
        "ticker", (F.col("pos") + F.col("earlier")).alias("pos"), "date", average.alias("ewm"))
