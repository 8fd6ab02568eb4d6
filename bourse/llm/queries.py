"""One function per job over the tables of a folder, with production parameters."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bourse.llm.credentials import credential_examples, find_secrets, learn_formats, secret_report
from bourse.llm.decontamination import contamination_report
from bourse.llm.languages import identify_languages, language_profiles
from bourse.llm.mixing import mix_sources
from bourse.llm.near_copies import near_copy_classes
from bourse.llm.near_vectors import link_near_vectors
from bourse.llm.passages import repeated_passages
from bourse.llm.token_counts import count_tokens
from bourse.llm.url_rules import apply_rules
from bourse.llm.vector_codes import code_report, compress_vectors
from bourse.session import read_table

#: Hosts and paths to crawl or to leave out.
URL_RULES = [
    ("org", "/", "allow"),
    ("example.org", "/es/", "block"),
    ("example.org", "/en/1", "block"),
    ("com", "/fr/", "allow"),
    ("com", "/de/", "block"),
]
#: The tree of sources and what its branches weigh; sources weigh alike.
MIX_LEVELS = ("domain", "lang", "source")
MIX_WEIGHTS = {
    "domain": {"crawl": 0.4, "curated": 0.6},
    "lang": {"en": 0.5, "de": 0.2, "fr": 0.2, "es": 0.1},
}
TOKEN_LIMIT = 4096


def repeated_passages_in_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Passages of 50 words and more that nearly repeat an earlier document."""
    return repeated_passages(read_table(spark, folder, "documents"))


def judge_page_urls(spark: SparkSession, folder: str) -> DataFrame:
    """The crawl rule and verdict for the address of every page."""
    rules = spark.createDataFrame(URL_RULES, "host string, path string, verdict string")
    return apply_rules(read_table(spark, folder, "pages"), rules)


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Words of every document that lie in ten-word windows of benchmark items."""
    return contamination_report(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))


def mix_documents(documents: DataFrame) -> DataFrame:
    """Documents mixed by domain, language and source to half the words of the corpus.

    ``src0`` is the open crawl; all other sources are curated.
    """
    domain = F.when(F.col("source") == "src0", "crawl").otherwise("curated")
    return mix_sources(documents.withColumn("domain", domain), MIX_LEVELS, MIX_WEIGHTS)


def training_mix(spark: SparkSession, folder: str) -> DataFrame:
    """The documents of a training mix, once per epoch."""
    return mix_documents(read_table(spark, folder, "documents"))


def near_vector_links(spark: SparkSession, folder: str) -> DataFrame:
    """Links and classes of embeddings with a cosine of 0.9 or more."""
    return link_near_vectors(read_table(spark, folder, "embeddings"))


def document_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Tokens of every document and whether it exceeds a context of 4096."""
    model = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    counts = count_tokens(read_table(spark, folder, "documents"), model)
    return counts.withColumn("over_limit", F.col("n_tokens") > TOKEN_LIMIT)


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every document, learned from the two thirds that are not held out."""
    documents = read_table(spark, folder, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    profiles = language_profiles(documents.where(~held_out))
    return identify_languages(documents, profiles).select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score")


def near_copies_of_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Classes of documents that share four fifths of their four-word shingles."""
    return near_copy_classes(read_table(spark, folder, "documents"), similarity=0.8, shingle=4)


def secrets_in_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Passwords, keys and strings of their formats in every document."""
    documents = read_table(spark, folder, "documents")
    return secret_report(find_secrets(documents, learn_formats(credential_examples(documents))))


def compressed_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Embeddings as four code bytes each, with the error that this makes."""
    return code_report(compress_vectors(read_table(spark, folder, "embeddings")))
