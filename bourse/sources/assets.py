"""Asset-metadata files: each a multi-line JSON array of records.

The record schema is declared (see ``bourse.schemas``), never inferred, so a
file whose P/E values are all integers, or that holds one ``"N/A"``, still
yields the numbers of its other records: a value that does not fit its type
becomes NULL on its own. A body that is not a JSON array gives no records.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bourse.schemas import ASSET_FILE_SCHEMA, ASSET_RECORD_COLUMNS


#: A numeric field whose value is written in quotes, up to that value.
QUOTED_NUMBER = r'("(?:price_earning_ratio|growth|yield|num_employees)"\s*:\s*)"[^"\\]*"'


def explode_asset_bodies(files: DataFrame, body: str = "body") -> DataFrame:
    """One row per object in the array of each file body, with its 0-based ``pos``.

    A null in the array gives no row, but counts for the positions after it.

    Columns other than ``body`` are carried along (file id, name, load time).
    Parsing is per file, inside the task that reads it; the bodies are never
    gathered anywhere.
    """
    keep = [c for c in files.columns if c != body]
    is_array = F.col(body).rlike(r"^\s*\[")
    # The JSON reader takes "NaN" and "Infinity" in quotes for numbers; text is no number here.
    plain = F.regexp_replace(F.col(body), QUOTED_NUMBER, "$1null")
    records = F.when(is_array, F.from_json(plain, ASSET_FILE_SCHEMA))
    exploded = files.select(*keep, F.posexplode(records).alias("pos", "rec")).where("rec is not null")
    return exploded.select(
        *keep, F.col("pos").cast("int").alias("pos"),
        *[F.col("rec")[c].alias(c) for c in ASSET_RECORD_COLUMNS],
    )


def read_assets_json(asset_files: DataFrame) -> DataFrame:
    """Records of a landed-file table (``file_id, file_name, loaded_at, body``)."""
    return explode_asset_bodies(asset_files.select("file_id", "file_name", "loaded_at", "body"))


def read_assets_json_files(spark: SparkSession, path: str) -> DataFrame:
    """Records of multi-line JSON files on storage, one task per file.

    ``file_name`` is the file's path, used as the record order between files.
    """
    files = spark.read.text(path, wholetext=True).select(
        F.col("_metadata.file_path").alias("file_name"), F.col("value").alias("body")
    )
    return explode_asset_bodies(files)
