"""Streams of landed price lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from bourse.schemas import LANDED_LINE_SCHEMA


def landed_lines(spark: SparkSession, landing_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """A stream of price lines from Parquet files arriving in ``landing_dir``.

    Files are taken oldest first; ``max_files_per_trigger`` bounds a batch.
    """
    reader = spark.readStream.schema(LANDED_LINE_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(landing_dir)


def read_or_empty(spark: SparkSession, path: str, schema) -> DataFrame:
    """Read a Parquet table, or an empty one with ``schema`` if nothing was written yet."""
    from pyspark.errors import AnalysisException

    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)
