"""Identify languages by rank-order profiles of character n-grams.

A language's profile lists its most frequent n-grams in order. A document's own
list is compared with each: every n-gram adds the difference of its ranks, or
the length of the profile if the language's list lacks it. The language with
the smallest sum wins.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: N-grams per profile, of languages and of documents.
PROFILE_SIZE = 300
#: Characters of training text counted at a time, to bound memory.
COUNTED_TOGETHER = 500_000
_SHIFT = 21
_NONE = (1 << _SHIFT) - 1


@cache
def _letters() -> np.ndarray:
    return np.frombuffer(bytes(chr(c).isalpha() for c in range(0x110000)), np.uint8)


def gram_counts(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Codes and counts of a text's n-grams of one to three characters.

    Letters count in lower case; everything else is a blank, which n-grams may
    only begin or end with.
    """
    code = np.frombuffer(f" {text} ".lower().encode("utf-32-le", "surrogatepass"), np.uint32).astype(np.int64)
    code *= _letters()[code]
    middle, before, after = code[1:-1], code[:-2], code[2:]
    at = np.flatnonzero(middle)
    if len(at) == 0:
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    one, left, right = middle[at], before[at], after[at]
    pair = one << _SHIFT | right
    grams = np.sort(np.concatenate([
        _NONE << 2 * _SHIFT | _NONE << _SHIFT | one, _NONE << 2 * _SHIFT | pair,
        _NONE << 2 * _SHIFT | one[left == 0], left << 2 * _SHIFT | pair]))
    edge = np.flatnonzero(np.concatenate([[True], grams[1:] != grams[:-1], [True]]))
    return grams[edge[:-1]], np.diff(edge)


def language_profiles(documents: DataFrame) -> DataFrame:
    """Profiles (lang, gram, rank) learned from all rows of (text, lang).

    Rows whose lang or text is null, or whose text has no letter, teach
    nothing. Equally frequent n-grams rank by code.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows: dict[str, list[int]] = {}
            for row, lang in enumerate(batch.column("lang").to_pylist()):
                rows.setdefault(lang, []).append(row)
            for lang, own in rows.items():
                texts: list[str] = []
                for row in own:
                    texts.append(batch.column("text")[row].as_py())
                    if row != own[-1] and sum(map(len, texts)) < COUNTED_TOGETHER:
                        continue
                    grams, n = gram_counts(" ".join(texts))
                    texts = []
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([lang] * len(grams), pa.string()), pa.array(grams), pa.array(n)],
                        ["lang", "gram", "n"])

    counts = documents.select("text", F.col("lang").cast("string").alias("lang")).where(
        "text is not null and lang is not null").mapInArrow(count, "lang string, gram long, n long")
    order = Window.partitionBy("lang").orderBy(F.desc("n"), "gram")
    return (
        counts.groupBy("lang", "gram").agg(F.sum("n").alias("n"))
        .withColumn("rank", F.row_number().over(order) - 1).where(F.col("rank") < PROFILE_SIZE)
        .select("lang", "gram", "rank")
    )


def identify_languages(documents: DataFrame, profiles: DataFrame, keep: Sequence[str] = ("doc_id",)) -> DataFrame:
    """Language of every row of ``documents`` (text): the columns ``keep``, lang_pred and score.

    The score is 1 for a list that equals the profile and 0 for one that
    shares nothing with it. Texts that are null or have no letter are ``und``
    with score 0, and so is every text if there are no profiles. Of equally
    near languages the first in text order wins. The profiles, a few hundred
    rows per language, go to every task.
    """
    learned = profiles.collect()
    langs = sorted({r.lang for r in learned})
    grams = np.array(sorted({r.gram for r in learned}), np.int64)
    ranks = np.full((len(grams) + 1, len(langs)), -1)
    for r in learned:
        ranks[np.searchsorted(grams, r.gram), langs.index(r.lang)] = r.rank

    def identify(text: str | None) -> tuple[str, float]:
        own, n = gram_counts(text or "")
        if len(own) == 0 or not langs:
            return "und", 0.0
        own = own[np.argsort(-n, kind="stable")[:PROFILE_SIZE]]
        at = np.searchsorted(grams, own)
        at[(at == len(grams)) | (grams[np.minimum(at, len(grams) - 1)] != own)] = len(grams)
        theirs = ranks[at]
        away = np.where(theirs < 0, PROFILE_SIZE, np.abs(theirs - np.arange(len(own))[:, None])).sum(axis=0)
        best = int(away.argmin())
        return langs[best], 1.0 - float(away[best]) / (PROFILE_SIZE * len(own))

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [identify(text.as_py()) for text in batch.column("text")]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[: len(keep)], pa.array([f[0] for f in found], pa.string()),
                 pa.array([f[1] for f in found], pa.float64())],
                [*keep, "lang_pred", "score"])

    schema = documents.select(*keep).schema.add("lang_pred", "string").add("score", "double")
    text = [] if "text" in keep else ["text"]
    return documents.select(*keep, *text).mapInArrow(predict, schema)
