"""Screen features and ranking kept current as price lines land.

State is the set of typed bars inside the screen's lookback, stored by
``bucket = hash(ticker) % buckets`` in a few folders (see
:mod:`bourse.streaming.batches`). After each micro-batch only the buckets it
touched are recomputed from their state and replaced in the features table
(dynamic partition overwrite), so the cost of a batch follows the tickers it
touches, and late or repeated lines change their ticker exactly as in a batch
run. The ranking is then rebuilt from the features table, which holds one row
per ticker.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from bourse.config import DEFAULT_PARAMS, DEFAULT_ROWS_PER_CHUNK, ScreenParams
from bourse.functions.timeutil import lookback
from bourse.operators.cleaning import parse_prices_between
from bourse.operators.ranking import top_k
from bourse.plans.screen import chosen_metadata, filter_volatility
from bourse.operators.assets import enrich_assets
from bourse.operators.features import asset_features
from bourse.schemas import RANKING_COLUMNS
from bourse.streaming.batches import add_batch
from bourse.streaming.sources import read_or_empty

FEATURE_COLUMNS = ["ticker", "n_bars", "asset_return", "volatility"]

STATE_SCHEMA = (
    "line_id bigint, ticker string, date date, open double, high double, low double, close double, "
    "adj_close double, volume double, bucket int"
)


def _bucket(buckets: int):
    return F.pmod(F.xxhash64("ticker"), F.lit(buckets)).cast("int")


def _update_features(
    batch: DataFrame, batch_id: int, out_dir: str, params: ScreenParams, buckets: int, rows_per_chunk: int
) -> bool:
    """Fold one micro-batch into the state and features tables; True if anything changed."""
    spark = batch.sparkSession
    lb = lookback(params.end_date, params.lookback_days, params.tz)
    bars = parse_prices_between(batch, lb.first_date, lb.last_date).withColumn("bucket", _bucket(buckets))
    added, state = add_batch(bars, batch_id, f"{out_dir}/state", ["bucket"], STATE_SCHEMA)
    touched = added.select("bucket").distinct()
    if touched.limit(1).count() == 0:
        return False
    # At most ``buckets`` rows, so the broadcast has a fixed bound.
    fresh = state.join(F.broadcast(touched), "bucket", "left_semi")
    feats = asset_features(fresh, params.return_periods, rows_per_chunk=rows_per_chunk)
    (
        feats.withColumn("bucket", _bucket(buckets))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("bucket")
        .parquet(f"{out_dir}/features")
    )
    return True


def start_asset_features(
    lines: DataFrame,
    out_dir: str,
    checkpoint_dir: str,
    params: ScreenParams = DEFAULT_PARAMS,
    buckets: int = 64,
    available_now: bool = False,
    rows_per_chunk: int = DEFAULT_ROWS_PER_CHUNK,
) -> StreamingQuery:
    """Keep ``<out_dir>/features`` equal to the batch screen features of all lines so far."""

    def run(batch: DataFrame, batch_id: int) -> None:
        _update_features(batch, batch_id, out_dir, params, buckets, rows_per_chunk)

    writer = lines.writeStream.foreachBatch(run).option("checkpointLocation", checkpoint_dir)
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


FEATURE_SCHEMA = "ticker string, n_bars bigint, asset_return double, volatility double, bucket int"


def current_features(spark, out_dir: str) -> DataFrame:
    """``ticker, n_bars, asset_return, volatility`` as of the last completed batch."""
    return read_or_empty(spark, f"{out_dir}/features", FEATURE_SCHEMA).select(*FEATURE_COLUMNS)


def start_rank_investments(
    lines: DataFrame,
    records: DataFrame,
    out_dir: str,
    checkpoint_dir: str,
    params: ScreenParams = DEFAULT_PARAMS,
    buckets: int = 64,
    available_now: bool = False,
    rows_per_chunk: int = DEFAULT_ROWS_PER_CHUNK,
) -> StreamingQuery:
    """Keep a ranking table current: ``<out_dir>/ranking/batch_id=<n>`` after each batch.

    ``records`` are projected metadata records, read as a table.
    """
    chosen = chosen_metadata(records, params.pe_threshold)

    def run(batch: DataFrame, batch_id: int) -> None:
        if not _update_features(batch, batch_id, out_dir, params, buckets, rows_per_chunk):
            return
        spark = batch.sparkSession
        feats = filter_volatility(current_features(spark, out_dir), params.volatility_ceiling)
        ranking = top_k(enrich_assets(feats, chosen), params.top_k).select(*RANKING_COLUMNS)
        ranking.write.mode("overwrite").parquet(f"{out_dir}/ranking/batch_id={batch_id}")
        # An empty ranking leaves no rows to tell its version by.
        spark.range(1).write.mode("overwrite").parquet(f"{out_dir}/ranking_versions/batch_id={batch_id}")

    writer = lines.writeStream.foreachBatch(run).option("checkpointLocation", checkpoint_dir)
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


RANKING_SCHEMA = (
    "rank int, ticker string, name string, industry string, sector string, "
    "asset_return double, volatility double, pe_ratio double, batch_id bigint"
)


def current_ranking(spark, out_dir: str) -> DataFrame:
    """The ranking written by the last batch that changed anything."""
    versions = read_or_empty(spark, f"{out_dir}/ranking", RANKING_SCHEMA)
    written = read_or_empty(spark, f"{out_dir}/ranking_versions", "id bigint, batch_id bigint")
    last = written.agg(F.max("batch_id").alias("batch_id"))
    return versions.join(last, "batch_id").select(*RANKING_COLUMNS)
