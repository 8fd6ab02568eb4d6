"""Runnable jobs over a folder of landed tables.

Each function takes a ``SparkSession`` and the folder holding the Parquet
tables ``price_lines``, ``asset_files`` and ``screen_runs`` (as
``<folder>/<name>.parquet``) and returns a lazy DataFrame. Jobs that write
output put it in a fresh folder below the session's ``spark.checkpoint.dir``
unless given ``out_dir``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from bourse.config import DEFAULT_PARAMS
from bourse.operators.cleaning import parse_prices, parse_prices_between, project_assets
from bourse.session import read_table, stored
from bourse.sources.assets import read_assets_json


def price_lines(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "price_lines")


def bars(spark: SparkSession, folder: str, keep: list[str] | None = None) -> DataFrame:
    """Typed bars of every price line that parses (a lazy plan over the raw lines)."""
    return parse_prices(price_lines(spark, folder), keep=keep)


def stored_bars(spark: SparkSession, folder: str, keep: list[str] | None = None) -> DataFrame:
    """Typed bars parsed once and written as a table, for jobs that read them more than once.

    Series layouts read the bars twice (day counts, then placement); reading
    a typed Parquet table twice prunes to the needed columns, where reading
    the raw lines twice would parse every line twice.
    """
    return stored(bars(spark, folder, keep=keep), "bars")


def lookback_bars(spark: SparkSession, folder: str, params=DEFAULT_PARAMS) -> DataFrame:
    """Typed bars inside one screen's lookback, parsed and written once.

    Only lines whose date text can fall in the lookback's years are parsed, so
    a screen over a long history reads and types about one year of it.
    """
    from bourse.functions.timeutil import lookback

    lb = lookback(params.end_date, params.lookback_days, params.tz)
    return stored(parse_prices_between(price_lines(spark, folder), lb.first_date, lb.last_date), "bars")


def run_bars(spark: SparkSession, folder: str, runs: DataFrame) -> DataFrame:
    """Typed bars dated inside any run's lookback, parsed and written once, without their ``line_id``."""
    from bourse.plans.runs import covering_dates

    span = covering_dates(runs)
    if span is None:
        return bars(spark, folder).limit(0)
    return stored(parse_prices_between(price_lines(spark, folder), *span).drop("line_id"), "bars")


def records(spark: SparkSession, folder: str) -> DataFrame:
    """Projected metadata records with ``file_id``, ``file_name``, ``loaded_at`` and ``pos``."""
    return project_assets(read_assets_json(read_table(spark, folder, "asset_files")))


def screen_runs(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "screen_runs")


def rank_investments(spark: SparkSession, folder: str) -> DataFrame:
    """The default screen over the landed tables."""
    from bourse.plans.screen import rank_investments as rank

    return rank(lookback_bars(spark, folder), records(spark, folder), DEFAULT_PARAMS)


# --- cleaning -------------------------------------------------------------------

def read_price_lines(spark: SparkSession, folder: str) -> DataFrame:
    from bourse.sources.prices import read_price_lines as scan

    return scan(price_lines(spark, folder))


def drop_incomplete_prices(spark: SparkSession, folder: str) -> DataFrame:
    from bourse.operators.cleaning import drop_incomplete_prices as drop
    from bourse.sources.prices import read_price_lines as scan

    return drop(scan(price_lines(spark, folder)))


def parse_prices_job(spark: SparkSession, folder: str) -> DataFrame:
    return bars(spark, folder)


def reject_prices(spark: SparkSession, folder: str) -> DataFrame:
    from bourse.operators.cleaning import reject_prices as reject

    return reject(price_lines(spark, folder))


# --- series ---------------------------------------------------------------------

def price_series(spark: SparkSession, folder: str) -> DataFrame:
    from bourse.operators.series import price_series as op

    return op(stored_bars(spark, folder))


def pct_change(spark: SparkSession, folder: str) -> DataFrame:
    from bourse.operators.series import pct_change as op

    return op(stored_bars(spark, folder), 1)


def rolling_return(spark: SparkSession, folder: str) -> DataFrame:
    """Per bar, the screen's five-row return as it stood at that bar."""
    from bourse.operators.series import rolling_return as op

    return op(stored_bars(spark, folder), 5)


def monthly_bars(spark: SparkSession, folder: str) -> DataFrame:
    """One bar per ticker and calendar month, from the latest version of each day."""
    from bourse.operators.bars import dedupe_price_bars, monthly_bars as op

    return op(dedupe_price_bars(bars(spark, folder, keep=["ingested_at"])))


def sound_closes(spark: SparkSession, folder: str) -> DataFrame:
    """The latest version of each ticker-day with a usable close, written once."""
    from bourse.operators.bars import sound_closes as op

    return stored(op(bars(spark, folder, keep=["ingested_at"])), "closes")


def max_drawdown(spark: SparkSession, folder: str) -> DataFrame:
    """Per ticker, its worst fall from a peak and when it recovered."""
    from bourse.operators.drawdown import max_drawdown as op

    return op(sound_closes(spark, folder))


def rolling_median(spark: SparkSession, folder: str) -> DataFrame:
    """Per bar, the median of the last 253 closes."""
    from bourse.operators.medians import rolling_median as op

    return op(stored_bars(spark, folder), 253)


def regime_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Each ticker's history as stretches of steady volatility."""
    from bourse.operators.regimes import regime_changes as op

    return op(sound_closes(spark, folder))


def forecast_volatility(spark: SparkSession, folder: str) -> DataFrame:
    """Per ticker and month, how volatile its next twenty bars will be, learned from earlier years."""
    from bourse.operators.forecasts import forecast_volatility as op

    return op(sound_closes(spark, folder))


def similar_series(spark: SparkSession, folder: str) -> DataFrame:
    """Per ticker, the past stretches of other tickers shaped most like its latest closes."""
    from bourse.operators.shapes import similar_series as op

    return op(sound_closes(spark, folder))


def metadata_as_known(spark: SparkSession, folder: str) -> DataFrame:
    """Every bar with the metadata record known on its day."""
    from bourse.operators.bars import dedupe_price_bars as dedupe
    from bourse.plans.history import metadata_as_known as op

    latest = stored(dedupe(bars(spark, folder, keep=["ingested_at"])).select("ticker", "date", "close"), "closes")
    return op(latest, records(spark, folder))


def screen_cube(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly returns and P/E ratios by sector, industry and month, with all subtotals."""
    from bourse.operators.assets import dedupe_assets as dedupe
    from bourse.plans.cube import merged_cube, monthly_sketches

    return merged_cube(stored(monthly_sketches(monthly_bars(spark, folder), dedupe(records(spark, folder))), "sketches"))


#: Deliveries from here on are compared with the state before them.
DIFF_CUTOFF = "2021-01-01 00:00:00Z"


def delivery_diff(spark: SparkSession, folder: str) -> DataFrame:
    """Bars that the deliveries since the cutoff added, changed or removed."""
    from pyspark.sql import functions as F

    from bourse.operators.bars import dedupe_price_bars as dedupe
    from bourse.operators.changes import state_changes

    typed = stored_bars(spark, folder, keep=["ingested_at"])
    old = stored(dedupe(typed.where(F.col("ingested_at") < F.to_timestamp(F.lit(DIFF_CUTOFF)))), "bar-state")
    return state_changes(old, stored(dedupe(typed), "bar-state"))


def cum_sum(spark: SparkSession, folder: str) -> DataFrame:
    from bourse.operators.series import cum_sum as op

    return op(stored_bars(spark, folder))


def diff(spark: SparkSession, folder: str) -> DataFrame:
    from bourse.operators.series import diff as op

    return op(stored_bars(spark, folder))


def sliding(spark: SparkSession, folder: str) -> DataFrame:
    from bourse.operators.series import sliding as op

    return op(stored_bars(spark, folder), 5)


def expanding(spark: SparkSession, folder: str) -> DataFrame:
    from bourse.operators.series import expanding as op

    return op(stored_bars(spark, folder))


def series_sum(spark: SparkSession, folder: str) -> DataFrame:
    from bourse.operators.features import series_stats

    return series_stats(bars(spark, folder)).select("ticker", "n_bars", "close_sum")


def series_mean(spark: SparkSession, folder: str) -> DataFrame:
    from bourse.operators.features import series_stats

    return series_stats(bars(spark, folder)).select("ticker", "close_mean")


def series_std(spark: SparkSession, folder: str) -> DataFrame:
    from bourse.operators.features import series_stats

    return series_stats(bars(spark, folder)).select("ticker", "close_std")


# --- indicators -----------------------------------------------------------------

def true_range(spark: SparkSession, folder: str) -> DataFrame:
    from bourse.operators.indicators import true_range as op

    return op(stored_bars(spark, folder))


def typical_price(spark: SparkSession, folder: str) -> DataFrame:
    from bourse.operators.indicators import typical_price as op

    return op(bars(spark, folder))


def signed_log(spark: SparkSession, folder: str) -> DataFrame:
    from bourse.operators.indicators import signed_log as op

    return op(stored_bars(spark, folder))


def ewm(spark: SparkSession, folder: str) -> DataFrame:
    from bourse.operators.indicators import ewm as op

    return op(stored_bars(spark, folder), 12)


def ewm_bounded(spark: SparkSession, folder: str) -> DataFrame:
    from bourse.operators.indicators import ewm_bounded as op

    return op(stored_bars(spark, folder), 12)


def average_true_range(spark: SparkSession, folder: str) -> DataFrame:
    from bourse.operators.indicators import average_true_range as op

    return op(stored_bars(spark, folder), 14)


def macd(spark: SparkSession, folder: str) -> DataFrame:
    from bourse.operators.indicators import macd as op

    return op(stored_bars(spark, folder))


def moving_average(spark: SparkSession, folder: str) -> DataFrame:
    from bourse.operators.indicators import moving_average as op

    return op(stored_bars(spark, folder), 20)


def rolling_volatility(spark: SparkSession, folder: str) -> DataFrame:
    from bourse.operators.indicators import rolling_volatility as op

    return op(stored_bars(spark, folder), 253)


# --- features and screen --------------------------------------------------------

def filter_lookback(spark: SparkSession, folder: str) -> DataFrame:
    from bourse.functions.timeutil import lookback
    from bourse.plans.screen import filter_lookback as op

    lb = lookback(DEFAULT_PARAMS.end_date, DEFAULT_PARAMS.lookback_days, DEFAULT_PARAMS.tz)
    return op(parse_prices_between(price_lines(spark, folder), lb.first_date, lb.last_date), DEFAULT_PARAMS)


def asset_features(spark: SparkSession, folder: str) -> DataFrame:
    from bourse.plans.screen import screen_features

    return screen_features(lookback_bars(spark, folder), DEFAULT_PARAMS)


def trailing_return(spark: SparkSession, folder: str) -> DataFrame:
    return asset_features(spark, folder).select("ticker", "asset_return")


def volatility(spark: SparkSession, folder: str) -> DataFrame:
    return asset_features(spark, folder).select("ticker", "volatility")


def filter_volatility(spark: SparkSession, folder: str) -> DataFrame:
    from bourse.plans.screen import filter_volatility as op

    return op(asset_features(spark, folder), DEFAULT_PARAMS.volatility_ceiling).select(
        "ticker", "asset_return", "volatility"
    )


# --- assets ---------------------------------------------------------------------

def read_assets_json_job(spark: SparkSession, folder: str) -> DataFrame:
    from bourse.schemas import ASSET_RECORD_COLUMNS

    recs = read_assets_json(read_table(spark, folder, "asset_files"))
    return recs.select("file_id", "pos", *ASSET_RECORD_COLUMNS)


def project_assets_job(spark: SparkSession, folder: str) -> DataFrame:
    from bourse.schemas import ASSET_PROJECTED_COLUMNS

    return records(spark, folder).select("file_id", "pos", *ASSET_PROJECTED_COLUMNS)


def dedupe_assets(spark: SparkSession, folder: str) -> DataFrame:
    from bourse.operators.assets import dedupe_assets as op

    return op(records(spark, folder))


def enrich_assets(spark: SparkSession, folder: str) -> DataFrame:
    from bourse.plans.screen import enriched_screen

    return enriched_screen(lookback_bars(spark, folder), records(spark, folder), DEFAULT_PARAMS)


def filter_pe(spark: SparkSession, folder: str) -> DataFrame:
    from bourse.operators.assets import filter_pe as op

    return op(records(spark, folder), DEFAULT_PARAMS.pe_threshold).select(
        "file_id", "pos", "symbol", "name", "industry", "sector", "price_earning_ratio"
    )


def top_assets(spark: SparkSession, folder: str) -> DataFrame:
    """Best returns among all tickers with features and metadata (no screens)."""
    from bourse.operators.assets import dedupe_assets as dedupe
    from bourse.operators.assets import enrich_assets as join
    from bourse.operators.ranking import top_k

    feats = asset_features(spark, folder)
    joined = join(feats, dedupe(records(spark, folder)))
    return top_k(joined, DEFAULT_PARAMS.top_k).select(
        "rank", "ticker", "asset_return", "volatility", "pe_ratio"
    )


def sector_summary(spark: SparkSession, folder: str) -> DataFrame:
    from pyspark.sql import functions as F

    return enrich_assets(spark, folder).groupBy("sector").agg(
        F.count(F.lit(1)).alias("n_assets"),
        F.avg("asset_return").alias("mean_return"),
        F.avg("volatility").alias("mean_volatility"),
    )


def top_assets_by_sector(spark: SparkSession, folder: str) -> DataFrame:
    from bourse.operators.ranking import top_k_per_group

    ranked = top_k_per_group(enrich_assets(spark, folder), ["sector"], DEFAULT_PARAMS.top_k)
    return ranked.select("sector", "rank", "ticker", "asset_return", "pe_ratio")


# --- many runs ------------------------------------------------------------------

def lookback_bounds(spark: SparkSession, folder: str) -> DataFrame:
    from bourse.plans.runs import lookback_bounds as op

    return op(screen_runs(spark, folder))


def asset_features_by_run(spark: SparkSession, folder: str) -> DataFrame:
    from bourse.plans.runs import asset_features_by_run as op

    runs = screen_runs(spark, folder)
    return op(run_bars(spark, folder, runs), runs)


def rank_investments_by_run(spark: SparkSession, folder: str) -> DataFrame:
    from bourse.plans.runs import rank_investments_by_run as op

    runs = screen_runs(spark, folder)
    return op(run_bars(spark, folder, runs), records(spark, folder), runs)


def run_stability(spark: SparkSession, folder: str) -> DataFrame:
    """Per ticker, how often and how high the screening runs rank it."""
    from bourse.plans.runs import run_stability as op

    return op(rank_investments_by_run(spark, folder), screen_runs(spark, folder))


def screen_funnel(spark: SparkSession, folder: str) -> DataFrame:
    from bourse.plans.runs import screen_funnel as op

    runs = screen_runs(spark, folder)
    return op(run_bars(spark, folder, runs), records(spark, folder), runs)


def backtest_screen(spark: SparkSession, folder: str) -> DataFrame:
    """The default screen as of every bar date, and what its assets returned afterwards."""
    from bourse.plans.backtest import backtest_screen as op

    return op(stored_bars(spark, folder, keep=["ingested_at"]), records(spark, folder))


def simulate_portfolio(spark: SparkSession, folder: str) -> DataFrame:
    """A portfolio that holds the default screen's best assets from month to month."""
    from bourse.plans.portfolio import simulate_portfolio as op

    return op(stored_bars(spark, folder, keep=["ingested_at"]), records(spark, folder))


def tune_screen(spark: SparkSession, folder: str) -> DataFrame:
    """Every run's settings followed through the history, ranked on its early years and tested on the later ones."""
    from bourse.plans.portfolio import tune_screen as op

    return op(stored_bars(spark, folder, keep=["ingested_at"]), records(spark, folder), screen_runs(spark, folder))


def explain_screen(spark: SparkSession, folder: str) -> DataFrame:
    """Per ticker, the stage at which the default screen drops it, or its rank."""
    from bourse.plans.screen import explain_screen as op

    return op(stored_bars(spark, folder), records(spark, folder))


# --- quality, coverage, repeated bars -------------------------------------------

def price_file_quality(spark: SparkSession, folder: str) -> DataFrame:
    from bourse.operators.quality import price_file_quality as op

    return op(price_lines(spark, folder))


def asset_file_quality(spark: SparkSession, folder: str) -> DataFrame:
    from bourse.operators.quality import asset_file_quality as op

    files = read_table(spark, folder, "asset_files")
    return op(read_assets_json(files), files)


def ticker_coverage(spark: SparkSession, folder: str) -> DataFrame:
    from bourse.operators.quality import ticker_coverage as op

    return op(bars(spark, folder), records(spark, folder))


def unmatched_tickers(spark: SparkSession, folder: str) -> DataFrame:
    from bourse.operators.quality import unmatched_tickers as op

    return op(bars(spark, folder), records(spark, folder))


def suspect_bars(spark: SparkSession, folder: str) -> DataFrame:
    from bourse.operators.quality import suspect_bars as op

    return op(bars(spark, folder, keep=["src_file"]))


def price_gaps(spark: SparkSession, folder: str) -> DataFrame:
    from bourse.operators.quality import price_gaps as op

    return op(bars(spark, folder))


def duplicate_bars(spark: SparkSession, folder: str) -> DataFrame:
    from bourse.operators.bars import duplicate_bars as op

    return op(bars(spark, folder, keep=["ingested_at"]))


def dedupe_price_bars(spark: SparkSession, folder: str) -> DataFrame:
    from bourse.operators.bars import BAR_TABLE_COLUMNS
    from bourse.operators.bars import dedupe_price_bars as op

    return op(bars(spark, folder, keep=["ingested_at"])).select(*BAR_TABLE_COLUMNS)


UPSERT_CUTOFF = "2020-01-01 00:00:00Z"


def upsert_price_bars(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Bars landed before the cutoff form the stored table; later landings are merged in."""
    from pyspark.sql import functions as F

    from bourse.operators.bars import BAR_TABLE_COLUMNS, dedupe_price_bars, upsert_price_bars as merge
    from bourse.session import fresh_folder

    out_dir = out_dir or fresh_folder(spark, "upsert_price_bars")
    cutoff = F.to_timestamp(F.lit(UPSERT_CUTOFF))
    typed = bars(spark, folder, keep=["ingested_at"])
    dedupe_price_bars(typed.where(F.col("ingested_at") < cutoff)).write.parquet(f"{out_dir}/v0")
    batch = dedupe_price_bars(typed.where(F.col("ingested_at") >= cutoff))
    merge(spark.read.parquet(f"{out_dir}/v0"), batch).write.parquet(f"{out_dir}/v1")
    return spark.read.parquet(f"{out_dir}/v1").select(*BAR_TABLE_COLUMNS)


def merge_assets(spark: SparkSession, folder: str) -> DataFrame:
    """Metadata loaded before 2022 merged with later files, the older record winning."""
    from pyspark.sql import functions as F

    from bourse.operators.assets import dedupe_assets as dedupe
    from bourse.operators.assets import merge_assets as merge

    recs = records(spark, folder)
    cutoff = F.to_timestamp(F.lit("2022-01-01 00:00:00Z"))
    left = dedupe(recs.where(F.col("loaded_at") < cutoff))
    right = dedupe(recs.where(F.col("loaded_at") >= cutoff))
    return merge(left, right).select("symbol", "side", "file_id", "pos", "price_earning_ratio")


def trading_day_start(spark: SparkSession, folder: str) -> DataFrame:
    from pyspark.sql import functions as F

    from bourse.functions.timeutil import day_start

    dates = bars(spark, folder).select("date").distinct()
    return dates.select("date", day_start(F.col("date"), "Europe/London").alias("day_start"))


def format_prices(spark: SparkSession, folder: str) -> DataFrame:
    from bourse.functions.text import price_line

    return bars(spark, folder).select("line_id", price_line().alias("text"))


def flatten_assets(spark: SparkSession, folder: str) -> DataFrame:
    """Screened assets held as single-entry ticker maps, flattened back to rows."""
    from bourse.operators.assets import assets_as_maps
    from bourse.operators.assets import flatten_assets as flatten

    return flatten(assets_as_maps(enrich_assets(spark, folder)))


# --- approximate ----------------------------------------------------------------

def approx_distinct_tickers_per_day(spark: SparkSession, folder: str) -> DataFrame:
    from bourse.operators.approx import distinct_tickers_per_day

    return distinct_tickers_per_day(bars(spark, folder))


def approx_return_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    from bourse.operators.approx import return_quantiles

    return return_quantiles(stored_bars(spark, folder))


def approx_pe_quantiles_by_sector(spark: SparkSession, folder: str) -> DataFrame:
    from bourse.operators.approx import pe_quantiles_by_sector
    from bourse.operators.assets import dedupe_assets as dedupe

    return pe_quantiles_by_sector(dedupe(records(spark, folder)))


# --- loads and reports ----------------------------------------------------------

def load_price_bars(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    from bourse.operators.cleaning import BAR_OUTPUT
    from bourse.plans.reports import load_price_bars as load
    from bourse.session import fresh_folder

    out_dir = out_dir or fresh_folder(spark, "load_price_bars")
    return load(price_lines(spark, folder), out_dir).bars.select(*BAR_OUTPUT)


def curate_prices(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Write one sound bar per ticker and day, and the unsound ones to a quarantine table."""
    from bourse.plans.reports import curate_prices as curate
    from bourse.session import fresh_folder

    return curate(bars(spark, folder, keep=["ingested_at"]), out_dir or fresh_folder(spark, "curate_prices"))


def load_asset_metadata(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    from bourse.plans.reports import load_asset_metadata as load
    from bourse.schemas import ASSET_PROJECTED_COLUMNS
    from bourse.session import fresh_folder

    out_dir = out_dir or fresh_folder(spark, "load_asset_metadata")
    files = read_table(spark, folder, "asset_files")
    return load(files, out_dir).select("file_id", "pos", *ASSET_PROJECTED_COLUMNS)


def format_ranking(spark: SparkSession, folder: str) -> DataFrame:
    from bourse.plans.reports import format_ranking as fmt

    return fmt(rank_investments(spark, folder))


def write_ranking(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    from bourse.plans.reports import write_ranking as write
    from bourse.session import fresh_folder

    out_dir = out_dir or fresh_folder(spark, "write_ranking")
    return write(rank_investments(spark, folder), out_dir)


def daily_screen_report(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    from bourse.plans.reports import daily_screen_report as report
    from bourse.session import fresh_folder

    out_dir = out_dir or fresh_folder(spark, "daily_screen_report")
    files = read_table(spark, folder, "asset_files")
    return report(price_lines(spark, folder), files, out_dir, DEFAULT_PARAMS)


def write_run_reports(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    from bourse.plans.reports import write_run_reports as write
    from bourse.session import fresh_folder

    out_dir = out_dir or fresh_folder(spark, "write_run_reports")
    return write(rank_investments_by_run(spark, folder), out_dir)
