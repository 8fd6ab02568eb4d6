"""Streaming ingestion of landed lines into typed bar and reject tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from bourse.operators.cleaning import BAR_OUTPUT, classify_prices, drop_incomplete_prices
from bourse.schemas import PRICE_NUMBERS
from bourse.session import open_writers
from bourse.streaming.sources import read_or_empty


def typed_lines(lines: DataFrame) -> DataFrame:
    """Every complete line with its typed values, its ``status`` and the field at fault.

    Incomplete lines go before anything is parsed. A filter on the status would parse each line twice.
    """
    return classify_prices(drop_incomplete_prices(lines)).select(
        "line_id", "src_file", "ticker", "bad_field",
        F.col("date").alias("raw_date"),
        F.col("p_date").alias("date"),
        *[F.col(f"p_{n}").alias(n) for n in PRICE_NUMBERS],
        "status",
    )


def _write_batch(out_dir: str):
    def run(batch: DataFrame, batch_id: int) -> None:
        # One folder per batch, replaced if the batch is replayed after a failure.
        with open_writers(batch.sparkSession, 2):
            typed_lines(batch).write.mode("overwrite").partitionBy("status").parquet(f"{out_dir}/batch_id={batch_id}")

    return run


def start_ingest(
    lines: DataFrame, out_dir: str, checkpoint_dir: str, available_now: bool = False
) -> StreamingQuery:
    """Start ingesting a stream of landed lines.

    Each micro-batch is classified like a batch load and written below
    ``<out_dir>/batch_id=<n>/status=kept|rejected``. Progress lives in
    ``checkpoint_dir``; read the tables with :func:`ingested_bars` and
    :func:`ingested_rejects`.
    """
    writer = lines.writeStream.foreachBatch(_write_batch(out_dir)).option(
        "checkpointLocation", checkpoint_dir
    )
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


INGESTED_SCHEMA = (
    "line_id bigint, src_file string, ticker string, bad_field string, raw_date string, date date, "
    "open double, high double, low double, close double, adj_close double, volume double, "
    "batch_id bigint, status string"
)


def _read(spark, out_dir: str) -> DataFrame:
    return read_or_empty(spark, out_dir, INGESTED_SCHEMA)


def ingested_bars(spark, out_dir: str) -> DataFrame:
    """Typed bars written so far: the rows of a batch load, each line once."""
    return _read(spark, out_dir).where(F.col("status") == "kept").select(*BAR_OUTPUT)


def ingested_rejects(spark, out_dir: str) -> DataFrame:
    """Rejected lines written so far: ``line_id, src_file, bad_field, raw_date``."""
    return _read(spark, out_dir).where(F.col("status") == "rejected").select(
        "line_id", "src_file", "bad_field", "raw_date"
    )
