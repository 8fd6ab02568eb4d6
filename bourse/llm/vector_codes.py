"""Compress vectors to one code byte per part, with codebooks fitted by Lloyd's rounds.

Every vector is cut into parts, and each part position has a codebook. A round
gives every part its nearest codebook entry, then moves each entry to the mean
of its parts. Rows keep the entry and exact distance of their last round. If that
entry has not moved since, only the entries that did can be nearer, so a part
compares those alone; all other parts look at the whole codebook. Both ways give
the same result, because distances are whole numbers and ties go to the lower index.

The rows stay spread over the cluster. Each task adds up its own parts per entry,
so what travels between rounds has the size of the codebooks, not of the table.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bourse.session import broadcast_if_small, stored

#: Components of this size and more, before scaling, could overflow a squared distance.
LARGEST = 2.0**16


def distances(parts: np.ndarray, book: np.ndarray) -> np.ndarray:
    """Exact squared distance of each part to each entry, as whole numbers."""
    most = max(int(np.abs(parts).max(initial=0)), int(np.abs(book).max(initial=0)))
    if 4 * parts.shape[1] * most * most < 2**53:
        # Doubles hold all these sums exactly, and multiply much faster.
        parts, book = parts.astype(np.float64), book.astype(np.float64)
    own = (parts * parts).sum(axis=1)[:, None]
    return (own - 2 * (parts @ book.T) + (book * book).sum(axis=1)).astype(np.int64)


def reassign(
    parts: np.ndarray, code: np.ndarray, error: np.ndarray, book: np.ndarray, moved: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Nearest entry and distance of each part, given those of the round before.

    ``moved`` marks the entries that changed since; a code of -1 is none yet.
    """
    code, error = code.copy(), error.copy()
    fixed = (code >= 0) & ~moved[code]
    active = np.flatnonzero(moved)
    if fixed.any() and len(active):
        gap = distances(parts[fixed], book[active])
        best = gap.argmin(axis=1)
        least, entry = gap[np.arange(len(gap)), best], active[best]
        closer = (least < error[fixed]) | ((least == error[fixed]) & (entry < code[fixed]))
        code[fixed] = np.where(closer, entry, code[fixed])
        error[fixed] = np.where(closer, least, error[fixed])
    if not fixed.all():
        gap = distances(parts[~fixed], book)
        best = gap.argmin(axis=1)
        code[~fixed], error[~fixed] = best, gap[np.arange(len(gap)), best]
    return code, error


def _matrix(column: pa.Array, rows: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(rows, -1)


def _assigned(state: DataFrame, edges: np.ndarray, books: list[np.ndarray], moved: list[np.ndarray]) -> DataFrame:
    """``state`` with the codes and errors of its parts under ``books``."""

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            n = batch.num_rows
            if n == 0:
                continue
            values, codes, errors = (_matrix(batch.column(c), n) for c in ("values", "codes", "errors"))
            found = [reassign(values[:, edges[p] : edges[p + 1]], codes[:, p], errors[:, p], books[p], moved[p])
                     for p in range(len(books))]
            offsets = pa.array(np.arange(n + 1) * len(books), pa.int32())
            lists = [pa.ListArray.from_arrays(offsets, pa.array(np.stack(c, axis=1).ravel()))
                     for c in zip(*found, strict=True)]
            kept = [batch.column(c) for c in ("vec_id", "label", "values")]
            yield pa.RecordBatch.from_arrays([*kept, *lists], ["vec_id", "label", "values", "codes", "errors"])

    return state.mapInArrow(work, state.schema)


def _moved_books(state: DataFrame, edges: np.ndarray, books: list[np.ndarray]) -> list[np.ndarray]:
    """Each entry moved to the mean of its parts, rounded down; unused entries stay."""
    widest = int(np.diff(edges).max())

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = [np.zeros((len(b), widest + 1), np.int64) for b in books]
        for batch in batches:
            if batch.num_rows == 0:
                continue
            values, codes = (_matrix(batch.column(c), batch.num_rows) for c in ("values", "codes"))
            for p, total in enumerate(totals):
                np.add.at(total[:, : edges[p + 1] - edges[p]], codes[:, p], values[:, edges[p] : edges[p + 1]])
                total[:, -1] += np.bincount(codes[:, p], minlength=len(total))
        for p, total in enumerate(totals):
            entry = np.flatnonzero(total[:, -1])
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.full(len(entry), p)), pa.array(entry), pa.array(list(total[entry]), pa.list_(pa.int64()))],
                ["part", "entry", "total"])

    totals = state.select("values", "codes").mapInArrow(work, "part long, entry long, total array<long>")
    sums = totals.groupBy("part", "entry").agg(*[F.sum(F.col("total")[i]).alias(f"s{i}") for i in range(widest + 1)])
    books = [b.copy() for b in books]
    for part, entry, *total in sums.collect():  # one row per entry of a codebook
        width = edges[part + 1] - edges[part]
        books[part][entry] = np.array(total[:width]) // total[-1]
    return books


def compress_vectors(
    vectors: DataFrame, parts: int = 4, entries: int = 256, rounds: int = 4, scale: int = 1024,
) -> DataFrame:
    """Codes and exact errors of ``vectors`` (vec_id, embedding, label).

    Components are multiplied by ``scale`` and rounded down to whole numbers. The
    codebooks start as the parts of the ``entries`` smallest ids. After ``rounds``
    rounds every part is assigned once more. Returns vec_id, label, codes (one
    per part), errors (squared distances, one per part) and codebooks_sha256, the
    digest of all final entries' components.

    Left out are vectors that are null or empty, hold a component that is null, not
    finite or 65,536 or more in size, or have another length than that of the smallest
    id. A length that the parts don't divide makes the earlier parts shorter by one. Repeated
    ids are rows of their own; a null id comes after all others. Other columns are not read.
    """
    usable = F.forall("embedding", lambda x: F.coalesce(~F.isnan(x) & (F.abs(x) < LARGEST), F.lit(False)))
    whole = F.transform("embedding", lambda x: F.floor(x.cast("double") * scale))
    state = stored(
        vectors.where(F.col("embedding").isNotNull() & (F.size("embedding") > 0) & usable)
        .select("vec_id", "label", whole.alias("values")), "whole-vectors")
    by_id = state.orderBy(F.asc_nulls_last("vec_id"), "values")
    size = next((len(r["values"]) for r in by_id.limit(1).collect()), parts)
    state = state.where(F.size("values") == size)
    first = [r["values"] for r in state.orderBy(F.asc_nulls_last("vec_id"), "values").limit(entries).collect()]
    start = np.array(first, np.int64).reshape(-1, size)
    edges = np.arange(parts + 1) * size // parts
    books = [start[:, edges[p] : edges[p + 1]] for p in range(parts)]
    moved = [np.ones(len(start), bool)] * parts
    none = F.array_repeat(F.lit(-1).cast("long"), parts)
    state = state.select("*", none.alias("codes"), none.alias("errors"))
    for _ in range(rounds):
        state = stored(_assigned(state, edges, books, moved), "vector-codes")
        before, books = books, _moved_books(state, edges, books)
        moved = [(a != b).any(axis=1) for a, b in zip(before, books, strict=True)]
    digest = hashlib.sha256(",".join(str(x) for b in books for x in b.ravel().tolist()).encode()).hexdigest()
    return stored(_assigned(state, edges, books, moved).drop("values"), "vector-codes").withColumn(
        "codebooks_sha256", F.lit(digest))


def code_report(compressed: DataFrame, parts: int = 4) -> DataFrame:
    """Codes as text, and errors summed by vector and by label, for :func:`compress_vectors` rows.

    ``code`` has two hexadecimal digits per part. ``label_error`` sums the errors of all
    vectors with an equal label; null labels count as equal.
    """
    digits = F.format_string("%02x" * parts, *[F.col("codes")[p] for p in range(parts)])
    error = F.aggregate("errors", F.lit(0).cast("long"), lambda a, x: a + x)
    rows = compressed.select("vec_id", "label", digits.alias("code"), error.alias("error"), "codebooks_sha256")
    by_label = rows.groupBy(F.col("label").alias("_label")).agg(F.sum("error").alias("label_error"))
    return rows.join(broadcast_if_small(by_label), F.col("label").eqNullSafe(F.col("_label"))).select(
        "vec_id", "code", "error", "label_error", "codebooks_sha256")
