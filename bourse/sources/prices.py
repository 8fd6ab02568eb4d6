"""Price lines as landed: eight positional text fields per CSV line.

No type inference and no header handling: a header line is data like any
other and is rejected later by the parser, so nothing about the file's first
line is assumed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bourse.schemas import PRICE_FIELDS, RAW_PRICE_SCHEMA

RAW_LINE_COLUMNS = ["line_id", *PRICE_FIELDS]


def read_price_lines(landed: DataFrame) -> DataFrame:
    """The eight CSV fields of each landed line, as text, with its ``line_id``.

    ``landed`` is a table of lines already split into fields (one row per
    line). Values pass through untouched: no trimming, case change or parsing.
    """
    return landed.select(*RAW_LINE_COLUMNS)


def read_prices_csv(spark: SparkSession, path: str) -> DataFrame:
    """Scan headerless CSV files into eight text fields plus their source file.

    The schema is declared, so the scan never infers types. An empty field
    reads as NULL and a quoted empty one as empty text; a quote inside a quoted
    field is doubled. ``src_file`` comes from the file metadata column.
    """
    return (
        spark.read.schema(RAW_PRICE_SCHEMA)
        .option("header", "false")
        .option("mode", "PERMISSIVE")
        .option("escape", '"')
        # Text equal to the null marker would read as NULL, so the marker is one no field holds.
        .option("nullValue", "\n")
        .csv(path)
        .select(*PRICE_FIELDS, F.col("_metadata.file_path").alias("src_file"))
    )
