"""Sound bars from raw deliveries: repaired tickers and ranges, and a quarantine for the rest."""

from __future__ import annotations

import string

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bourse.schemas import PRICE_NUMBERS

CURATED_COLUMNS = ["ticker", "date", "line_id", *PRICE_NUMBERS, "swapped"]


def repair_bars(bars: DataFrame) -> DataFrame:
    """``bars`` with repaired tickers and ranges, plus ``swapped`` and ``sound``.

    Tickers lose spaces, tabs and line breaks around them, and their letters a
    to z become capitals. A high below its low changes places with it. A bar is
    sound if it has a ticker, six finite numbers, five prices above 0 and no
    negative volume.
    """
    ticker = F.translate(F.btrim("ticker", F.lit(" \t\r\n")), string.ascii_lowercase, string.ascii_uppercase)
    swapped = F.col("high") < F.col("low")
    # NaN sorts above infinity, so one upper bound leaves out both.
    finite = [(F.col(c) < float("inf")) & (F.col(c) >= 0 if c == "volume" else F.col(c) > 0) for c in PRICE_NUMBERS]
    sound = F.col("ticker") != ""
    for test in finite:
        sound &= test
    return bars.withColumns({
        "ticker": ticker, "swapped": swapped,
        "high": F.when(swapped, F.col("low")).otherwise(F.col("high")),
        "low": F.when(swapped, F.col("high")).otherwise(F.col("low")),
    }).withColumn("sound", sound)


def latest_sound_bars(repaired: DataFrame) -> DataFrame:
    """One sound bar per ticker and date, the one landed last; equal times go to the greater ``line_id``.

    An unsound correction never replaces an earlier sound bar. Copies of a
    re-sent history collapse before the shuffle.
    """
    values = F.struct("line_id", *PRICE_NUMBERS, "swapped")
    return repaired.where("sound").groupBy("ticker", "date").agg(
        F.max_by(values, F.struct("ingested_at", "line_id")).alias("bar")).select("ticker", "date", "bar.*")
