"""The screen: as of an end date, rank low-volatility, modest-P/E assets by return.

Prices are cut to the lookback, each ticker's trailing return and volatility
are computed from its unadjusted closes, tickers at or above the volatility
ceiling drop out; metadata records are screened on ``0 < P/E < threshold``
and one record per symbol is kept (the last that passes); an exact join on
ticker = symbol adds the names; the best ``k`` by return are numbered.

The plan is one lazy query: filter -> series window -> aggregate -> join ->
top-k. The lookback bounds are worked out once on the driver so the date
filter is two literals.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bourse.config import DEFAULT_PARAMS, DEFAULT_ROWS_PER_CHUNK, ScreenParams
from bourse.functions.timeutil import lookback
from bourse.operators.assets import enrich_assets, filter_pe, latest_record
from bourse.operators.features import asset_features
from bourse.operators.ranking import top_k
from bourse.schemas import RANKING_COLUMNS
from bourse.session import stored


def filter_lookback(bars: DataFrame, params: ScreenParams = DEFAULT_PARAMS) -> DataFrame:
    """Bars dated inside the lookback that ends on ``params.end_date``, both ends kept."""
    lb = lookback(params.end_date, params.lookback_days, params.tz)
    return bars.where(F.col("date").between(F.lit(lb.first_date), F.lit(lb.last_date)))


def screen_features(
    bars: DataFrame, params: ScreenParams = DEFAULT_PARAMS, rows_per_chunk: int = DEFAULT_ROWS_PER_CHUNK
) -> DataFrame:
    """``ticker, n_bars, asset_return, volatility`` over the lookback."""
    return asset_features(filter_lookback(bars, params), params.return_periods, rows_per_chunk=rows_per_chunk)


def filter_volatility(features: DataFrame, ceiling: float = 4.0) -> DataFrame:
    """Tickers with ``volatility < ceiling``, strict; NaN fails."""
    v = F.col("volatility")
    return features.where(~F.isnan(v) & (v < F.lit(float(ceiling))))


def chosen_metadata(records: DataFrame, pe_threshold: float = 25.0) -> DataFrame:
    """P/E-screened records reduced to the last passing one per symbol."""
    return latest_record(filter_pe(records, pe_threshold))


def enriched_screen(
    bars: DataFrame,
    records: DataFrame,
    params: ScreenParams = DEFAULT_PARAMS,
    rows_per_chunk: int = DEFAULT_ROWS_PER_CHUNK,
) -> DataFrame:
    """Tickers passing both screens, with their metadata (before ranking)."""
    feats = filter_volatility(screen_features(bars, params, rows_per_chunk), params.volatility_ceiling)
    return enrich_assets(feats, chosen_metadata(records, params.pe_threshold))


def rank_investments(
    bars: DataFrame,
    records: DataFrame,
    params: ScreenParams = DEFAULT_PARAMS,
    rows_per_chunk: int = DEFAULT_ROWS_PER_CHUNK,
) -> DataFrame:
    """The ranking: ``rank, ticker, name, industry, sector, asset_return, volatility, pe_ratio``.

    ``bars`` are typed price bars (``parse_prices``); ``records`` are projected
    metadata records with ``file_name`` and ``pos`` (``project_assets``).
    """
    enriched = enriched_screen(bars, records, params, rows_per_chunk)
    return top_k(enriched, params.top_k).select(*RANKING_COLUMNS)


def explain_screen(
    bars: DataFrame,
    records: DataFrame,
    params: ScreenParams = DEFAULT_PARAMS,
    rows_per_chunk: int = DEFAULT_ROWS_PER_CHUNK,
) -> DataFrame:
    """Why each ticker with bars is or isn't ranked: one row per ticker with its ``outcome``.

    The first that applies: ``no_bars`` in the lookback, ``volatility`` not
    below the ceiling, ``no_metadata`` record of that symbol, ``pe`` outside the
    bounds in all of them, ``outranked``, or ``ranked``. Adds ``asset_return``
    and ``volatility`` where there are bars in the lookback, the ``pe_ratio`` of
    the last passing record if any, and the ``rank`` of ranked tickers.
    """
    features = stored(screen_features(bars, params, rows_per_chunk), "screen-features")
    named = records.select(F.col("symbol").alias("ticker")).distinct().withColumn("named", F.lit(True))
    chosen = stored(chosen_metadata(records, params.pe_threshold), "screen-metadata")
    ranked = top_k(enrich_assets(filter_volatility(features, params.volatility_ceiling), chosen), params.top_k)
    v = F.col("volatility")
    outcome = (
        F.when(v.isNull(), "no_bars").when(F.isnan(v) | (v >= params.volatility_ceiling), "volatility")
        .when(F.col("named").isNull(), "no_metadata").when(F.col("pe_ratio").isNull(), "pe")
        .when(F.col("rank").isNull(), "outranked").otherwise("ranked")
    )
    return (
        bars.select("ticker").distinct()
        .join(features, "ticker", "left").join(named, "ticker", "left")
        .join(chosen.select(F.col("symbol").alias("ticker"), F.col("price_earning_ratio").alias("pe_ratio")), "ticker", "left")
        .join(ranked.select("ticker", "rank"), "ticker", "left")
        .select("ticker", outcome.alias("outcome"), "asset_return", "volatility", "pe_ratio", "rank")
    )
