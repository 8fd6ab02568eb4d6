"""Repeated bars: finding them, keeping the latest landing, and upserting batches.

No key is enforced on (ticker, date) when lines land: corrections re-send a
bar, snapshots re-send whole histories. The latest landing of a ticker-day
(greatest ``ingested_at``, then ``line_id``) is the one to keep.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bourse.schemas import PRICE_NUMBERS

BAR_TABLE_COLUMNS = ["ticker", "date", "line_id", *PRICE_NUMBERS]


def duplicate_bars(bars: DataFrame) -> DataFrame:
    """Ticker-days with two or more bars: copies, distinct value versions, landing span.

    ``bars`` must carry ``ingested_at``. Versions compare the six numbers with
    NaN equal to NaN (grouping semantics).
    """
    values = F.struct(*PRICE_NUMBERS)
    per = bars.groupBy("ticker", "date").agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.count_distinct(values).alias("n_versions"),
        F.min("ingested_at").alias("first_ingested"),
        F.max("ingested_at").alias("last_ingested"),
    )
    return per.where(F.col("n_lines") >= 2)


def dedupe_price_bars(bars: DataFrame) -> DataFrame:
    """One bar per (ticker, date): the latest landing, values unchanged.

    ``bars`` must carry ``ingested_at``, and may lack some of the six numbers. A ``max_by`` aggregate, so the many
    copies of a re-sent history collapse map-side before any shuffle.
    """
    order = F.struct("ingested_at", "line_id")
    numbers = [c for c in PRICE_NUMBERS if c in bars.columns]
    latest = bars.groupBy("ticker", "date").agg(
        F.max_by(F.struct("line_id", *numbers, "ingested_at"), order).alias("_b")
    )
    return latest.select("ticker", "date", "_b.line_id", *[f"_b.{c}" for c in numbers], "_b.ingested_at")


def sound_closes(bars: DataFrame) -> DataFrame:
    """The latest version of each ticker-day whose close is finite and above 0."""
    close = F.col("close")
    return dedupe_price_bars(bars).where((close > 0) & (close < float("inf")))


def monthly_bars(bars: DataFrame) -> DataFrame:
    """One bar per ticker and calendar month of bars that are unique per ticker and date.

    The month opens with its earliest bar and closes with its latest. A NaN
    among the values makes that column NaN.
    """
    low = F.when(F.max(F.isnan("low")), F.lit(float("nan"))).otherwise(F.min("low"))
    return bars.groupBy("ticker", F.trunc("date", "month").alias("month")).agg(
        F.min_by("open", "date").alias("open"), F.max("high").alias("high"), low.alias("low"),
        F.max_by("close", "date").alias("close"), F.max_by("adj_close", "date").alias("adj_close"),
        F.sum("volume").alias("volume"), F.count(F.lit(1)).alias("n_dates"),
    )


def upsert_price_bars(existing: DataFrame, batch: DataFrame) -> DataFrame:
    """Merge a batch of deduplicated bars into a bar table keyed on (ticker, date).

    A batch row replaces the existing row with its key, new keys are
    inserted, existing keys absent from the batch stay. Applying the same
    batch again changes nothing. Both inputs hold one row per key, so the
    anti-join is an even shuffle on the key.
    """
    cols = [c for c in existing.columns]
    kept = existing.join(batch.select("ticker", "date"), ["ticker", "date"], "left_anti")
    return kept.unionByName(batch.select(*cols))
