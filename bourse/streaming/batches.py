"""The rows of a stream's batches, kept in few folders however many batches there have been.

Every batch is written to a folder of its own. Folders are then merged the way a
binary counter carries: two batches become one folder, two such folders one of
four batches, and so on. After n batches at most log2(n) + 1 folders are read,
and each row has been written at most that often. A replayed batch writes the
same folders again. Folders that were merged are not read any more; they may be
deleted while the stream is stopped.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession


def spans(batch_id: int) -> list[tuple[int, int]]:
    """First and last batch of each folder that holds the batches 0 to ``batch_id``, the newest folder first."""
    found, count = [], batch_id + 1
    while count:
        shorter = count & (count - 1)
        found.append((shorter, count - 1))
        count = shorter
    return found


def _folder(path: str, span: tuple[int, int]) -> str:
    return f"{path}/batches={span[0]}_{span[1]}"


def _read(spark: SparkSession, path: str, held: Sequence[tuple[int, int]], schema: str) -> DataFrame:
    reader = spark.read.schema(f"{schema}, batches string").option("basePath", path)
    return reader.parquet(*[_folder(path, span) for span in held]).drop("batches")


def add_batch(rows: DataFrame, batch_id: int, path: str, by: Sequence[str], schema: str) -> tuple[DataFrame, DataFrame]:
    """Add the rows of batch ``batch_id`` below ``path``; returns them, and the rows of all batches so far.

    Batches count up from 0. Folders are divided by the columns ``by``, which
    come last in ``schema``.
    """
    spark = rows.sparkSession

    def write(part: DataFrame, span: tuple[int, int]) -> None:
        # Rows of one folder meet in few tasks; a crowded one is split again.
        part.hint("rebalance", *by).write.mode("overwrite").partitionBy(*by).parquet(_folder(path, span))

    own, newest = (batch_id, batch_id), spans(batch_id)[0]
    write(rows, own)
    if newest != own:
        earlier = [span for span in spans(batch_id - 1) if span[0] >= newest[0]]
        write(_read(spark, path, [own, *earlier], schema), newest)
    return _read(spark, path, [own], schema), _read(spark, path, spans(batch_id), schema)
