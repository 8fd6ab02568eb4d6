"""Per-file line-quality counts maintained as lines land."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from bourse.operators.quality import price_file_quality
from bourse.streaming.sources import read_or_empty


def start_file_quality(
    lines: DataFrame, out_dir: str, checkpoint_dir: str, available_now: bool = False
) -> StreamingQuery:
    """Keep the counts of :func:`price_file_quality` for a stream of landed lines.

    Each batch counts its own lines and writes a row per file it holds lines of
    to ``<out_dir>/batch_id=<n>``. Counts of earlier batches are neither read nor
    written again; :func:`latest_file_quality` adds them up.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        # A replayed batch replaces its own counts.
        price_file_quality(batch).write.mode("overwrite").parquet(f"{out_dir}/batch_id={batch_id}")

    writer = lines.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint_dir)
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


QUALITY_SCHEMA = (
    "src_file string, n_lines bigint, n_header bigint, n_incomplete bigint, n_rejected bigint, "
    "n_kept bigint, first_ingested timestamp, last_ingested timestamp, batch_id bigint"
)


def latest_file_quality(spark, out_dir: str) -> DataFrame:
    """The counts of every file as of the last completed batch."""
    counts = read_or_empty(spark, out_dir, QUALITY_SCHEMA)
    totals = [F.sum(c).alias(c) for c in counts.columns if c.startswith("n_")]
    return counts.groupBy("src_file").agg(
        *totals, F.min("first_ingested").alias("first_ingested"), F.max("last_ingested").alias("last_ingested"))
