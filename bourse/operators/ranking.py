"""Ranking: order by return, highest first, and keep the best ``k``.

NaN ranks above every number and +Infinity next (Spark's ordering of
doubles); 0.0 and -0.0 are equal; ties go to the smaller ticker. Fewer rows
give fewer ranks, never padding.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

def order() -> list:
    """Return descending (NaN first), then ticker ascending."""
    return [F.col("asset_return").desc(), F.col("ticker").asc()]


def top_k(df: DataFrame, k: int = 5) -> DataFrame:
    """The best ``k`` rows with ``rank`` 1..k.

    ``orderBy().limit()`` plans as a top-k (each task keeps its best ``k``;
    one small final merge), then ``rank`` is numbered over those ``k`` rows only.
    """
    best = df.orderBy(*order()).limit(k)
    return best.withColumn(
        "rank", F.row_number().over(Window.orderBy(*order())).cast("int")
    )


def top_k_per_group(
    df: DataFrame, group: list[str], k: int | Column = 5, salt_buckets: int = 16
) -> DataFrame:
    """The best ``k`` rows of each group, ranked 1..k within it.

    Two stages so a very large group never sorts in one task: first the best
    ``k`` within each ``(group, hash(ticker) % salt_buckets)``, then the best
    ``k`` among those few candidates per group. Any row of a group's true top
    ``k`` is in the top ``k`` of its own bucket, so the result is exact.
    ``k`` may be a column, for a length that differs per group.
    """
    k = k if isinstance(k, Column) else F.lit(k)
    salted = df.withColumn("_salt", F.pmod(F.xxhash64("ticker"), F.lit(salt_buckets)))
    w1 = Window.partitionBy(*group, "_salt").orderBy(*order())
    cand = salted.withColumn("_r", F.row_number().over(w1)).where(F.col("_r") <= k).drop("_r", "_salt")
    w2 = Window.partitionBy(*group).orderBy(*order())
    return cand.withColumn("rank", F.row_number().over(w2).cast("int")).where(F.col("rank") <= k)
