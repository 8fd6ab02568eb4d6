"""The worst fall of each ticker's price from an earlier peak.

The best peak to fall from is always the highest close so far. It runs along the
series, and a chunk starts from the highest close of the chunks before it, so a
series of any length spreads over many tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bourse.config import DEFAULT_ROWS_PER_CHUNK
from bourse.operators.series import carry, layout, running


def max_drawdown(closes: DataFrame, rows_per_chunk: int = DEFAULT_ROWS_PER_CHUNK) -> DataFrame:
    """``ticker, drawdown, peak_date, trough_date, recovery_date``, one row per ticker.

    ``closes`` are bars with one positive close per ticker and date; they are read
    three times, so store them first. ``drawdown`` is the fall as a share of the peak, from -1 to
    0. Among equally deep falls the one that ends first counts, from the latest of equal peaks. The
    recovery is the first later date with a close of at least the peak's, or null. A
    ticker that never fell has a drawdown of 0 and no dates.
    """
    here = F.struct("close", "date")
    frame = carry(layout(closes, rows_per_chunk=rows_per_chunk), {"peak": ("max", here)})
    frame = frame.withColumn("_peak", F.greatest("prior_peak", F.max(here).over(running())))
    fall = (F.col("close") - F.col("_peak.close")) / F.col("_peak.close")
    worst = frame.groupBy("ticker").agg(
        F.min(F.struct(fall.alias("fall"), F.col("date").alias("trough"), F.col("_peak").alias("peak"))).alias("_w"))
    fell = F.col("_w.fall") < 0
    back = (
        closes.join(worst, "ticker").where(fell & (F.col("date") > F.col("_w.trough")) & (F.col("close") >= F.col("_w.peak.close")))
        .groupBy("ticker").agg(F.min("date").alias("recovery_date"))
    )
    return worst.join(back, "ticker", "left").select(
        "ticker", F.when(fell, F.col("_w.fall")).otherwise(0.0).alias("drawdown"),
        F.when(fell, F.col("_w.peak.date")).alias("peak_date"),
        F.when(fell, F.col("_w.trough")).alias("trough_date"), "recovery_date",
    )
