"""Connected components of links that no single machine could hold."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bourse.session import stored


def _fingerprint(pairs: DataFrame) -> tuple:
    return tuple(pairs.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(20,0)"))).first())


def connected_components(links: DataFrame) -> DataFrame:
    """For every id in ``links`` (a, b), the smallest id reachable: (id, component).

    Each pass ties every id and its neighbours to the smallest of them, first
    the larger neighbours, then the smaller ones, until the links form stars
    around their smallest ids. The number of passes grows with the logarithm
    of the number of ids. Each pass is a written table, so a lost executor
    costs no earlier pass. Rows with a null or equal ids are no links.
    """
    pairs = stored(
        links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
        .where("a <> b").distinct(), "links")
    state = _fingerprint(pairs)
    while True:
        both = pairs.union(pairs.select("b", "a"))
        low = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("low"))
        larger = (
            pairs.select(F.col("b").alias("a"), F.col("a").alias("b"))
            .join(low, "a").select(F.col("b").alias("a"), F.col("low").alias("b")).where("a <> b")
        )
        up = larger.distinct()
        least = up.groupBy("a").agg(F.min("b").alias("low"))
        ties = up.join(least, "a")
        pairs = stored(
            ties.select(F.col("b").alias("a"), F.col("low").alias("b")).where("a <> b")
            .union(least.select("a", F.col("low").alias("b"))).distinct(), "links")
        found = _fingerprint(pairs)
        if found == state:
            break
        state = found
    return pairs.select(F.col("a").alias("id"), F.col("b").alias("component")).union(
        pairs.select(F.col("b").alias("id"), F.col("b").alias("component")).distinct())
