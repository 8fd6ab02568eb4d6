"""What changed between two states of the price history.

Most tickers don't change from one delivery to the next. So each state is first summed
up as one digest per ticker and year. Only ticker-years with different digests are compared
bar by bar.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bourse.schemas import PRICE_NUMBERS
from bourse.session import broadcast_if_small, stored


def _by_value(name: str) -> Column:
    """A number in one form per value: one NaN, and 0.0 for both zeros."""
    return F.when(F.isnan(name), F.lit(float("nan"))).otherwise(F.col(name) + F.lit(0.0))


def branch_digests(state: DataFrame) -> DataFrame:
    """``ticker, year, digest``: a digest of all bars of each ticker-year, whatever their order."""
    row = F.xxhash64("date", *[_by_value(c) for c in PRICE_NUMBERS])
    return state.groupBy("ticker", F.year("date").alias("year")).agg(
        F.struct(F.count(F.lit(1)), F.sum(row.cast("decimal(20,0)"))).alias("digest"))


def state_changes(old: DataFrame, new: DataFrame) -> DataFrame:
    """``ticker, date, change, changed_fields, old_close, new_close`` for every bar that differs.

    Both states have one bar per ticker and date; they are read twice, so store them first.
    ``change`` is ``added``, ``removed`` or ``changed``; for the last, ``changed_fields`` names the
    numbers that differ. NaN equals NaN, and both zeros are equal.
    """
    was, now = branch_digests(old).alias("was"), branch_digests(new).alias("now")
    same_branch = (F.col("was.ticker") == F.col("now.ticker")) & (F.col("was.year") == F.col("now.year"))
    branches = was.join(now, same_branch, "full").where(~F.col("was.digest").eqNullSafe(F.col("now.digest"))).select(
        F.coalesce("was.ticker", "now.ticker").alias("ticker"), F.coalesce("was.year", "now.year").alias("year"))
    branches = broadcast_if_small(stored(branches, "changed-branches"))

    def changed_part(state: DataFrame) -> DataFrame:
        return state.withColumn("year", F.year("date")).join(branches, ["ticker", "year"], "left_semi").select(
            "ticker", "date", F.struct(*[_by_value(c).alias(c) for c in PRICE_NUMBERS]).alias("bar"))

    o, n = F.col("o.bar"), F.col("n.bar")
    fields = F.filter(F.array(*[F.when(~o[c].eqNullSafe(n[c]), c) for c in PRICE_NUMBERS]), lambda c: c.isNotNull())
    change = F.when(o.isNull(), "added").when(n.isNull(), "removed").when(F.size(fields) > 0, "changed")
    pairs = changed_part(old).alias("o").join(
        changed_part(new).alias("n"),
        (F.col("o.ticker") == F.col("n.ticker")) & (F.col("o.date") == F.col("n.date")), "full")
    return pairs.select(
        F.coalesce("o.ticker", "n.ticker").alias("ticker"), F.coalesce("o.date", "n.date").alias("date"),
        change.alias("change"), F.when(change == "changed", fields).alias("changed_fields"),
        o["close"].alias("old_close"), n["close"].alias("new_close")).where("change is not null")
