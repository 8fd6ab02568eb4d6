"""Asset metadata: screening, choosing one record per symbol, merging, joining.

Symbols compare exactly: ``ABCD``, ``abcd`` and ``'ABCD '`` are three symbols.
When a symbol has several records, a later one overwrites an earlier one, so
the record kept is the greatest ``(file_name, pos)``; when a screen applies,
it runs before that choice, so the winner is the last record that passes.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

DEDUPE_COLUMNS = ["symbol", "file_id", "pos", "name", "industry", "sector", "price_earning_ratio", "growth"]


def filter_pe(records: DataFrame, threshold: float | Column = 25.0) -> DataFrame:
    """Records with ``0 < price_earning_ratio < threshold``, both strict.

    NaN fails both comparisons only if tested explicitly (Spark orders NaN
    above every number), so the upper bound is always applied and NaN is
    excluded outright.
    """
    pe = F.col("price_earning_ratio")
    t = threshold if isinstance(threshold, Column) else F.lit(float(threshold))
    return records.where(~F.isnan(pe) & (pe > 0) & (pe < t))


def latest_record(records: DataFrame, keys: list[str] | None = None) -> DataFrame:
    """One record per ``keys`` (default: symbol), the greatest ``(file_name, pos)``.

    An aggregate with ``max_by``: partial results combine map-side, so a
    symbol with very many records never lands whole in one task. Records with
    a NULL symbol are left out.
    """
    keys = keys or ["symbol"]
    others = [c for c in records.columns if c not in keys]
    order = F.struct(F.col("file_name"), F.col("pos"))
    picked = (
        records.where(F.col("symbol").isNotNull())
        .groupBy(*keys)
        .agg(F.max_by(F.struct(*others), order).alias("_r"))
    )
    return picked.select(*keys, *[F.col(f"_r.{c}").alias(c) for c in others])


def dedupe_assets(records: DataFrame) -> DataFrame:
    """One record per symbol: the last in file order. No screen is applied."""
    return latest_record(records).select(*DEDUPE_COLUMNS)


def merge_assets(left: DataFrame, right: DataFrame, key: str = "symbol") -> DataFrame:
    """Union of two keyed collections; the left side wins every conflict.

    Adds ``side`` (``left`` or ``right``). Symbols are the union of both
    sides, merging a side with itself gives it back, and a symbol only on the
    right keeps its right values. Both sides must share columns.
    """
    only_right = right.join(left.select(key), key, "left_anti")
    return left.withColumn("side", F.lit("left")).unionByName(
        only_right.withColumn("side", F.lit("right"))
    )


def enrich_assets(features: DataFrame, chosen: DataFrame) -> DataFrame:
    """Inner join of ticker features with one chosen metadata record per symbol.

    Exact, case-sensitive ``ticker = symbol``. Adds name, industry, sector and
    ``pe_ratio``. Both sides hold at most one row per key, so the join never
    multiplies rows; Spark (with AQE) broadcasts whichever side turns out
    small at run time, and otherwise shuffles both on the key.
    """
    meta = chosen.select(
        F.col("symbol").alias("ticker"), "name", "industry", "sector",
        F.col("price_earning_ratio").alias("pe_ratio"),
    )
    return features.join(meta, "ticker", "inner").select(
        "ticker", "name", "industry", "sector", "asset_return", "volatility", "pe_ratio"
    )


def assets_as_maps(enriched: DataFrame) -> DataFrame:
    """One single-entry ``ticker -> asset`` map per ticker, as a keyed aggregate holds them."""
    asset = F.struct("ticker", "name", "industry", "sector", "asset_return", "volatility", "pe_ratio")
    return enriched.select(F.create_map(F.col("ticker"), asset).alias("assets"))


def flatten_assets(maps: DataFrame, column: str = "assets") -> DataFrame:
    """Turn a column of ``ticker -> asset`` maps into one row per asset."""
    return maps.select(F.explode(column).alias("_key", "_asset")).select("_asset.*")
