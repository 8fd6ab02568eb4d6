"""Numbers that tell the rows of a table apart, whatever their ids."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bourse.session import stored


def numbered(documents: DataFrame, column: str = "row_id") -> DataFrame:
    """``documents`` with a whole number of its own for each row, in ``column``.

    Where ``doc_id`` is a whole number, never null and never repeated, that is the number. Otherwise
    the rows are written once with new numbers, so that later reads agree on them.
    """
    unique = documents.schema["doc_id"].dataType.simpleString() in ("int", "bigint") and not (
        documents.groupBy("doc_id").count().where("doc_id is null or count > 1").take(1))
    if unique:
        return documents.withColumn(column, F.col("doc_id").cast("long"))
    return stored(documents.withColumn(column, F.monotonically_increasing_id()), "numbered-rows")
