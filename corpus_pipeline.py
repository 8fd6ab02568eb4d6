"""Prepare a document corpus for training: five stages, each written before the next."""

from __future__ import annotations

from collections.abc import Callable
from functools import wraps

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bourse.llm.decontamination import contaminated_documents
from bourse.llm.languages import identify_languages, language_profiles
from bourse.llm.near_copies import near_copy_classes
from bourse.llm.passages import remove_passages, repeated_passages
from bourse.llm.queries import mix_documents
from bourse.llm.rows import numbered
from bourse.session import broadcast_if_small, read_table, stored

#: Decisions on more rows than this travel by a shuffle, not by broadcast.
SMALL_ROWS = 1_000_000
#: Texts whose language profile scores lower are in no learned language. Of 61,282
#: labelled documents none scored below 0.34; other languages and random letters
#: of 30 characters and more scored at most 0.27.
LEAST_SCORE = 0.3
#: Documents are long rows, so fewer of them than Spark's default travel to Python at a time.
BATCH_ROWS, BATCH_SETTING = 1_000, "spark.sql.execution.arrow.maxRecordsPerBatch"
#: Names for a row's own number and its given id while a stage works on it.
ROW, GIVEN = "_row_number", "_given_doc_id"


def _bound_batches(spark: SparkSession) -> None:
    """Lower the session's batch size, which bounds the memory of Python workers and executors."""
    if not 0 < int(spark.conf.get(BATCH_SETTING)) <= BATCH_ROWS:
        spark.conf.set(BATCH_SETTING, BATCH_ROWS)


def _each_row(stage: Callable[[DataFrame, str], DataFrame]) -> Callable[[SparkSession, DataFrame, str], DataFrame]:
    """A stage that judges rows one by one, also those that share an id or have none.

    ``stage`` sees a number of its own for each row as ``doc_id``; the given ids come back afterwards.
    """

    @wraps(stage)
    def run(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
        _bound_batches(spark)
        rows = numbered(docs, ROW).withColumnRenamed("doc_id", GIVEN).withColumnRenamed(ROW, "doc_id")
        done = stage(rows, folder)
        added = [c for c in done.columns if c not in rows.columns]
        return done.drop("doc_id").withColumnRenamed(GIVEN, "doc_id").select(*docs.columns, *added)

    return run


def _without(docs: DataFrame, dropped: DataFrame) -> DataFrame:
    """``docs`` without the ids in ``dropped``."""
    return docs.join(broadcast_if_small(stored(dropped.select("doc_id").distinct(), "dropped"), SMALL_ROWS),
                     "doc_id", "left_anti").select(*docs.columns)


def keep_known_languages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents without a letter and those in none of the labelled languages.

    The others get the language found as their ``lang``.
    """
    _bound_batches(spark)
    found = identify_languages(docs, language_profiles(docs), keep=docs.columns)
    known = found.where((F.col("lang_pred") != "und") & (F.col("score") >= LEAST_SCORE))
    return known.withColumn("lang", F.col("lang_pred")).select(*docs.columns)


@_each_row
def keep_one_of_near_copies(docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of every class of near copies: the one with the smallest id."""
    return _without(docs, near_copy_classes(docs).where("not kept"))


@_each_row
def drop_repeated_passages(docs: DataFrame, folder: str) -> DataFrame:
    """Cut passages of 50 words and more that an earlier document holds too."""
    cut = remove_passages(docs, repeated_passages(docs))
    if "n_chars" in docs.columns:
        cut = cut.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return cut


@_each_row
def drop_contaminated(docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that hold ten words in a row of a benchmark item."""
    return _without(docs, contaminated_documents(docs, read_table(docs.sparkSession, folder, "benchmark")))


@_each_row
def mix_to_weights(docs: DataFrame, folder: str) -> DataFrame:
    """Take the training mix from what is left."""
    return mix_documents(docs)


STAGES = [
    ("language identification", keep_known_languages),
    ("near-copy removal", keep_one_of_near_copies),
    ("repeated passage removal", drop_repeated_passages),
    ("benchmark decontamination", drop_contaminated),
    ("mixing to target weights", mix_to_weights),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to ``documents`` of ``folder``."""
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
