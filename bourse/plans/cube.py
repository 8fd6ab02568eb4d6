"""Monthly returns and P/E ratios by sector, industry and month, with all subtotals.

Each sector, industry and month keeps mergeable sketches of its values. Every subtotal is
merged from them, so no value is read twice, and a new month only adds its own sketches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

LEVELS = ["sector", "industry", "month"]
#: A quantile's rank is then off by about 0.2% of the values, in rare cases by twice that.
SKETCH_SIZE = 1600


def monthly_sketches(months: DataFrame, records: DataFrame) -> DataFrame:
    """Sketches of returns and P/E ratios: ``sector, industry, month, n_rows, returns, ratios``.

    ``months`` are monthly bars, ``records`` one metadata record per symbol. A return is the
    change of a ticker's close from its bar before; rows without a finite one are left out. ``ratios``
    covers finite P/E ratios above 0 and is null without any.
    """
    before = F.lag("close").over(Window.partitionBy("ticker").orderBy("month"))
    change = F.try_divide(F.col("close") - F.col("before"), F.col("before"))
    returns = months.withColumn("before", before).where("before is not null").select(
        "ticker", "month", change.alias("change")).where(~F.isnan("change") & (F.abs("change") < float("inf")))
    ratio = F.col("price_earning_ratio")
    known = records.select(F.col("symbol").alias("ticker"), "sector", "industry",
                           F.when((ratio > 0) & (ratio < float("inf")), ratio).alias("ratio"))
    return returns.join(known, "ticker").groupBy(*LEVELS).agg(
        F.count(F.lit(1)).alias("n_rows"), F.kll_sketch_agg_double("change", SKETCH_SIZE).alias("returns"),
        F.when(F.count("ratio") > 0, F.kll_sketch_agg_double("ratio", SKETCH_SIZE)).alias("ratios"))


def merged_cube(sketches: DataFrame) -> DataFrame:
    """Row counts and quartiles for every choice of sector, industry and month.

    A column that is summed over is null and has its ``all_`` flag set. Each quantile is one of
    the group's own values.
    """
    def quantile(column: str, q: float):
        return F.kll_sketch_get_quantile_double(column, F.lit(q))

    merged = sketches.cube(*LEVELS).agg(
        *[F.grouping(c).cast("boolean").alias(f"_{c}") for c in LEVELS], F.sum("n_rows").alias("n_rows"),
        F.kll_merge_agg_double("returns", SKETCH_SIZE).alias("returns"),
        F.when(F.count("ratios") > 0, F.kll_merge_agg_double("ratios", SKETCH_SIZE)).alias("ratios"))
    return merged.select(
        *LEVELS, F.col("_sector").alias("all_sectors"), F.col("_industry").alias("all_industries"),
        F.col("_month").alias("all_months"), "n_rows", quantile("returns", 0.25).alias("return_q1"),
        quantile("returns", 0.5).alias("return_median"), quantile("returns", 0.75).alias("return_q3"),
        quantile("ratios", 0.5).alias("pe_median"))
