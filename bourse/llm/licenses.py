"""Recognise documents that are, as a whole, the text of a known licence.

Both sides are reduced to one canonical form: lower case, copyright lines
removed, every run of punctuation or white space a single space, and
equivalent spellings unified. Equal canonical texts have equal digests, so one
hash join over fixed-size digests finds every match, however long the texts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bourse.session import broadcast_if_small

#: Spellings that licence texts use interchangeably, and the one kept.
EQUIVALENT_SPELLINGS = (
    ("licence", "license"),
    ("sub license", "sublicense"),
    ("non commercial", "noncommercial"),
    ("copyright owner", "copyright holder"),
    ("authorisation", "authorization"),
    ("organisation", "organization"),
    ("recognise", "recognize"),
    ("favour", "favor"),
    ("whilst", "while"),
    ("fulfilment", "fulfillment"),
)

#: A line that only states who holds the copyright, or reserves all rights.
COPYRIGHT_LINE = (
    r"(?m)^[^\p{L}\p{N}\n]*(?:"
    r"(?:copyright|\(c\)|©)[^\p{L}\p{N}\n]*(?:\(c\)|©|c\b|copyright|[0-9]{4}|year|yyyy)[^\n]*"
    r"|(?:\(c\)|©)[^\n]*"
    r"|all rights reserved[^\p{L}\p{N}\n]*)$"
)


def canonical_text(text: Column) -> Column:
    """The canonical form of a licence text; null for null."""
    plain = F.regexp_replace(F.lower(text), COPYRIGHT_LINE, " ")
    plain = F.trim(F.regexp_replace(plain, r"[^\p{L}\p{N}]+", " "))
    for variant, kept in EQUIVALENT_SPELLINGS:
        plain = F.replace(plain, F.lit(variant), F.lit(kept))
    return plain


def canonical_digest(text: Column) -> Column:
    """SHA-256 of the canonical form; null where nothing is left to compare."""
    return F.sha2(F.nullif(canonical_text(text), F.lit("")), 256)


def license_digests(licenses: DataFrame) -> DataFrame:
    """One row per distinct canonical licence text of (license_id, text).

    Licences without text are left out. Where two share a canonical text, the
    smaller id stands for both.
    """
    return (
        licenses.select(canonical_digest(F.col("text")).alias("digest"), "license_id")
        .where("digest is not null and license_id is not null")
        .groupBy("digest")
        .agg(F.min("license_id").alias("license_id"))
    )


def scan_licenses(documents: DataFrame, licenses: DataFrame, digests: DataFrame | None = None) -> DataFrame:
    """Per row of ``documents`` its doc_id, the digest and the licence it equals.

    ``licenses`` holds texts (license_id, text); ``digests`` adds licences of
    which only the canonical digest is at hand (license_id, digest).
    ``license_id`` is null where the whole text is no known licence. Null and
    empty texts, and texts of punctuation alone, have a null digest and match
    nothing. Repeated rows stay repeated; other columns are not read.
    """
    docs = documents.select("doc_id", canonical_digest(F.col("text")).alias("digest"))
    known = license_digests(licenses)
    if digests is not None:
        known = known.unionByName(digests.select("digest", "license_id").where("digest is not null")).groupBy(
            "digest").agg(F.min("license_id").alias("license_id"))
    return docs.join(broadcast_if_small(known), "digest", "left").select("doc_id", "digest", "license_id")
