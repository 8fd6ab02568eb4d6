"""Bars with the metadata that was known on their day, for backtests without look-ahead.

Each record is valid from the day it was loaded until the day before the next one of its
symbol. Those spans are cut at the turn of the year, and bars meet them by symbol and year.
So a symbol with a long history spreads over as many groups as it has years, and a bar is
compared with the records of one year only.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: What a bar learns from its record.
KNOWN = ["loaded_at", "file_id", "pos", "name", "sector", "price_earning_ratio"]


def metadata_as_known(bars: DataFrame, records: DataFrame) -> DataFrame:
    """Every bar's ticker, date and close with the record that was known by the end of its day (UTC).

    ``bars`` are unique per ticker and date. ``records`` are projected metadata records; one
    belongs to a bar if its symbol is exactly the ticker. The one loaded last counts, ties
    going to the greater file name, file id and position. Bars before the first load have nulls.
    """
    loaded_on = F.date_from_unix_date(F.floor(F.unix_seconds("loaded_at") / 86_400).cast("int"))
    order = F.struct("loaded_at", "file_name", "file_id", "pos")
    daily = (
        records.where("symbol is not null and loaded_at is not null")
        .groupBy(F.col("symbol").alias("ticker"), loaded_on.alias("known_from"))
        .agg(F.max_by(F.struct(*KNOWN), order).alias("record"))
    )
    following = F.lead("known_from").over(Window.partitionBy("ticker").orderBy("known_from"))
    last_year = bars.agg(F.max(F.year("date"))).first()[0] or 0
    spans = daily.withColumn("known_to", following).where(F.year("known_from") <= last_year)
    end_year = F.least(F.coalesce(F.year("known_to"), F.lit(last_year)), F.lit(last_year))
    spans = spans.withColumn("year", F.explode(F.sequence(F.year("known_from"), end_year)))
    return (
        bars.select("ticker", "date", "close", F.year("date").alias("year")).alias("b")
        .join(spans.alias("s"), (F.col("b.ticker") == F.col("s.ticker")) & (F.col("b.year") == F.col("s.year"))
              & (F.col("date") >= F.col("known_from")) & (F.col("known_to").isNull() | (F.col("date") < F.col("known_to"))),
              "left")
        .select("b.ticker", "date", "close", *[F.col(f"record.{c}").alias(c) for c in KNOWN])
    )
