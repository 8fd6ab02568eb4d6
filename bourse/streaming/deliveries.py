"""Pair price deliveries with the metadata deliveries that follow them.

Two streams run side by side, one over price lines and one over asset files. Each keeps one
small row per delivery. The pairs follow from those rows, so it doesn't matter which
stream is ahead, how the batches fall, or how late a line lands. A join of the two
streams themselves would have to give up on a delivery at some point; this one never does.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from bourse.streaming.sources import read_or_empty

PRICE_SCHEMA = "src_file string, landed_at timestamp, batch_id bigint"
ASSET_SCHEMA = "file_id bigint, loaded_at timestamp, batch_id bigint"


def _keep(rows: DataFrame, out_dir: str, checkpoint_dir: str, available_now: bool, reduce) -> StreamingQuery:
    def run(batch: DataFrame, batch_id: int) -> None:
        # A replayed batch replaces its own rows.
        reduce(batch).write.mode("overwrite").parquet(f"{out_dir}/batch_id={batch_id}")

    writer = rows.writeStream.foreachBatch(run).option("checkpointLocation", checkpoint_dir)
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def start_price_deliveries(lines: DataFrame, out_dir: str, checkpoint_dir: str, available_now: bool = False) -> StreamingQuery:
    """Keep when each ``src_file`` of a stream of price lines first landed."""
    return _keep(lines, f"{out_dir}/prices", checkpoint_dir, available_now,
                 lambda batch: batch.groupBy("src_file").agg(F.min("ingested_at").alias("landed_at")))


def start_asset_deliveries(files: DataFrame, out_dir: str, checkpoint_dir: str, available_now: bool = False) -> StreamingQuery:
    """Keep when each asset file of a stream was loaded."""
    return _keep(files, f"{out_dir}/assets", checkpoint_dir, available_now, lambda batch: batch.select("file_id", "loaded_at"))


def match_deliveries(prices: DataFrame, assets: DataFrame, limit_hours: int = 720) -> DataFrame:
    """Pair each price delivery with the first asset delivery up to ``limit_hours`` after it.

    ``prices`` has src_file and landed_at, ``assets`` file_id and loaded_at, one row per delivery. Both
    ends of the time limit count, and ties go to the smaller file_id. Returns ``src_file, landed_at,
    file_id, loaded_at, status``: ``matched`` or ``price_only`` per price delivery, and ``asset_only`` per
    asset delivery that serves none. Time is cut into slots as long as the limit, so
    the wanted delivery is in the same slot or the first of the next one.
    """
    limit = limit_hours * 3_600_000_000

    def slot(time: str):
        return F.floor(F.unix_micros(time) / limit)

    asset = F.struct("loaded_at", "file_id")
    loads = assets.select(slot("loaded_at").alias("slot"), F.col("loaded_at").alias("at"), asset.alias("asset"))
    events = prices.select(slot("landed_at").alias("slot"), F.col("landed_at").alias("at"), "src_file", "landed_at") \
        .unionByName(loads, allowMissingColumns=True)
    # Range frames include all events of the same instant.
    onwards = Window.partitionBy("slot").orderBy(F.unix_micros("at")).rangeBetween(Window.currentRow, Window.unboundedFollowing)
    following = events.withColumn("here", F.min("asset").over(onwards)).where("src_file is not null")
    next_slot = loads.groupBy((F.col("slot") - 1).alias("slot")).agg(F.min("asset").alias("later"))
    found = F.coalesce("here", "later")
    near = F.unix_micros(found["loaded_at"]) - F.unix_micros("landed_at") <= limit
    pairs = following.join(next_slot, "slot", "left").select("src_file", "landed_at", F.when(near, found).alias("asset")).select(
        "src_file", "landed_at", "asset.file_id", "asset.loaded_at",
        F.when(F.col("asset").isNotNull(), "matched").otherwise("price_only").alias("status"))
    alone = assets.join(pairs.where("status = 'matched'").select("file_id").distinct(), "file_id", "left_anti")
    return pairs.unionByName(
        alone.select("file_id", "loaded_at", F.lit("asset_only").alias("status")), allowMissingColumns=True)


def current_matches(spark, out_dir: str, limit_hours: int = 720) -> DataFrame:
    """:func:`match_deliveries` for all deliveries that the streams below ``out_dir`` have seen."""
    prices = read_or_empty(spark, f"{out_dir}/prices", PRICE_SCHEMA).groupBy("src_file").agg(F.min("landed_at").alias("landed_at"))
    return match_deliveries(prices, read_or_empty(spark, f"{out_dir}/assets", ASSET_SCHEMA).drop("batch_id"), limit_hours)
