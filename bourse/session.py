"""Session helpers: shared working folders, table access, size-checked broadcast."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def checkpoint_root(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder, from ``spark.checkpoint.dir``.

    Jobs write intermediate tables and streaming progress below it, so every
    executor sees them and they survive the loss of any one machine.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder every executor can reach"
        )
    return root.rstrip("/")


def fresh_folder(spark: SparkSession, purpose: str) -> str:
    """A new, unused folder name below the shared checkpoint folder."""
    return f"{checkpoint_root(spark)}/bourse/{purpose}-{uuid.uuid4().hex[:12]}"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one Parquet table ``<folder>/<name>.parquet``."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


@contextmanager
def open_writers(spark: SparkSession, most: int) -> Iterator[None]:
    """Inside, tables divided by columns are written without sorting their rows first.

    A task keeps a file open for each folder that it writes to. Once it needs
    more than ``most``, it sorts the rest of its rows.
    """
    key = "spark.sql.maxConcurrentOutputFileWriters"
    before = spark.conf.get(key, None)
    spark.conf.set(key, most)
    try:
        yield
    finally:
        if before is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, before)


def _width(value: Column, kind: T.DataType) -> Column:
    """About how many bytes ``value`` takes in a row."""
    if isinstance(kind, (T.StringType, T.BinaryType)):
        size = F.octet_length(value)
    elif isinstance(kind, T.StructType):
        size = sum((_width(value[f.name], f.dataType) for f in kind), F.lit(0))
    elif isinstance(kind, T.ArrayType):
        if isinstance(kind.elementType, (T.StringType, T.BinaryType, T.StructType, T.ArrayType, T.MapType)):
            size = F.aggregate(value, F.lit(0), lambda total, x: total + _width(x, kind.elementType).cast("int"))
        else:
            size = 8 * F.size(value)
    elif isinstance(kind, T.MapType):
        size = _width(F.map_keys(value), T.ArrayType(kind.keyType)) + _width(F.map_values(value), T.ArrayType(kind.valueType))
    else:
        size = F.lit(0)
    return 8 + F.coalesce(size, F.lit(0))


def broadcast_if_small(df: DataFrame, max_rows: int = 100_000, max_bytes: int = 256_000_000) -> DataFrame:
    """Mark ``df`` for broadcast only after checking that it has few rows and few bytes.

    The check runs one cheap job over a small side. Above a bound the frame
    is returned unchanged and Spark (with AQE) picks a shuffle join.
    """
    row = sum((_width(F.col(f"`{f.name}`"), f.dataType) for f in df.schema), F.lit(0))
    rows, size = df.limit(max_rows + 1).agg(F.count(F.lit(1)), F.sum(row.cast("long"))).first()
    return F.broadcast(df) if rows <= max_rows and (size or 0) <= max_bytes else df


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` once as Parquet below the shared checkpoint folder and read it back.

    Used where a plan would otherwise evaluate the same input more than once
    (a layout that counts days and then places bars, a table consulted by
    several later steps): the expensive part runs once, later reads prune to
    the columns they need, and the lineage is cut, so a lost executor costs a
    re-read of these files rather than a re-run of everything before them.
    """
    spark = df.sparkSession
    path = fresh_folder(spark, purpose)
    df.write.option("compression", "zstd").parquet(path)
    return spark.read.parquet(path)
