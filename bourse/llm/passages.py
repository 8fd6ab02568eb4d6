"""Find and remove passages that nearly repeat one of an earlier document.

A hash function over word shingles gives each stretch of text a signature, its
smallest hash. The stretches with one signature form a compact window: the
subtree of one position in the Cartesian tree over the hashes. Windows long
enough to hold a passage are few, about two per passage length. A passage and
its near copy share a signature under most hash functions, so each signature's
windows are tied to its first document, and the shared regions that several
functions and positions give for a pair of documents are joined into one. The
shingles of both regions then decide what really repeats.

The first document may hold only a looser variant or a part of a passage that
two later ones share. So windows outside the repeats found that way are tied once
more, to the first document that also has the same words before or after, for half
the length of a passage. A part of a passage or a looser variant seldom does.

A repeat must lie in one piece in the other document too: shingles only count where they
are shifted by about as much as the signatures that tie the two.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bourse.llm.wordhash import byte_values, mix, shingles, span_hashes, text_groups, words
from bourse.session import broadcast_if_small, stored

#: Hash functions, and how many signatures a document must share with the first
#: that holds them to be compared with it at once. One common shingle gives
#: unrelated texts no more than one; what shares fewer must share the words beside it.
FUNCTIONS = 4
LEAST_SHARED = 2
#: Shingles whose words, with their spaces, have fewer bytes than this on average
#: come later in the order of every hash function, the shorter the later. They are
#: mostly made of common words and would tie unrelated documents together.
LONG_WORDS = 8
#: Shingles of a repeat may be out of place by this many words, one way or the other.
DRIFT = 16
#: Regions begin and end at multiples of this many words, so that few differ.
GRID = 64
#: Rows whose texts are cut at a time.
REWRITTEN_TOGETHER = 500


def compact_windows(hashes: np.ndarray, row: np.ndarray, length: int) -> np.ndarray:
    """Positions that are the smallest of some ``length`` neighbours in one row."""
    n = len(hashes) - length + 1
    if n <= 0:
        return np.zeros(0, np.int64)
    bits = np.uint64(int(len(hashes)).bit_length())
    packed = hashes >> bits << bits | np.arange(len(hashes), dtype=np.uint64)
    padded = np.full(-(-len(hashes) // length) * length, np.iinfo(np.uint64).max)
    padded[: len(hashes)] = packed
    blocks = padded.reshape(-1, length)
    ahead = np.minimum.accumulate(blocks, axis=1).ravel()
    behind = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    least = np.minimum(behind[:n], ahead[length - 1 : length - 1 + n])
    least = least[row[:n] == row[length - 1 :]]
    changed = np.concatenate([[True], least[1:] != least[:-1]]) if len(least) else np.zeros(0, bool)
    return np.unique((least[changed] & ((np.uint64(1) << bits) - np.uint64(1))).astype(np.int64))


def _text_shingles(texts: pa.Array, size: int) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """Per group of rows: first row, shingle hashes, their row, place in it and bytes."""
    values = byte_values(lower=True)
    for first, data, offsets in text_groups(texts):
        start, end, row = words(data, offsets)
        runs, at = shingles(span_hashes(data, start, end, values), row, size)
        row_start = np.searchsorted(row, np.arange(len(offsets) - 1))
        yield first, runs, row[at], at - row_start[row[at]], end[at + size - 1] - start[at]


def _beside(runs: np.ndarray, row: np.ndarray, at: np.ndarray, steps: np.ndarray) -> np.ndarray:
    """A short hash of the shingles ``steps`` away from ``at``, 0 where the text ends sooner."""
    last = at + steps[-1]
    inside = (last >= 0) & (last < len(runs))
    at, last = at[inside], last[inside]
    total = np.zeros(len(at), np.uint64)
    for step in steps:
        total = mix(total + runs[at + step])
    found = np.zeros(len(inside), np.int16)
    found[inside] = np.where(row[last] == row[at], total.astype(np.int16) | np.int16(1), np.int16(0))
    return found


def _signatures(documents: DataFrame, length: int, size: int) -> DataFrame:
    # On one side of any shingle, a passage goes on for at least this many.
    half = max((length - 1) // 2, 1)
    beside = np.append(np.arange(size, half, size), half)

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column("doc_id").to_numpy(zero_copy_only=False)
            for first, runs, row, place, n_bytes in _text_shingles(batch.column("text"), size):
                plain = np.clip((LONG_WORDS * size - n_bytes) // size, 0, 3).astype(np.uint64) << np.uint64(62)
                for function in range(FUNCTIONS):
                    own = mix(runs ^ mix(np.array([function + 1], np.uint64))) >> np.uint64(2) | plain
                    at = compact_windows(own, row, length)
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(own[at].view(np.int64)), pa.array(ids[first + row[at]]),
                         pa.array(place[at].astype(np.int32)),
                         *(pa.array(_beside(runs, row, at, step)) for step in (-beside, beside))],
                        ["signature", "doc_id", "place", "before", "after"])

    return documents.mapInArrow(find, "signature long, doc_id long, place int, before short, after short")


def _region_shingles(documents: DataFrame, regions: DataFrame, size: int) -> DataFrame:
    """Shingles of each of the distinct ``regions`` (doc_id, low, high)."""
    wanted = broadcast_if_small(stored(
        regions.groupBy("doc_id").agg(F.collect_set(F.struct("low", "high")).alias("regions")),
        "passage-regions"), 1_000_000)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, asked = batch.column("doc_id"), batch.column("regions")
            for first, runs, row, _, _ in _text_shingles(batch.column("text"), size):
                short = mix(runs).astype(np.uint32).view(np.int32)
                out_id, low, high, values = [], [], [], []
                rows = int(row[-1]) + 1 if len(row) else 0
                edge = np.searchsorted(row, np.arange(rows + 1))
                for i in range(rows):
                    for region in asked[first + i].as_py():
                        out_id.append(ids[first + i].as_py())
                        low.append(region["low"])
                        high.append(region["high"])
                        values.append(short[edge[i] : edge[i + 1]][region["low"] : region["high"]])
                yield pa.RecordBatch.from_arrays(
                    [pa.array(out_id, pa.int64()), pa.array(low, pa.int32()), pa.array(high, pa.int32()),
                     pa.array(values, pa.list_(pa.int32()))], ["doc_id", "low", "high", "shingles"])

    return documents.join(wanted, "doc_id").mapInArrow(
        cut, "doc_id long, low int, high int, shingles array<int>")


def shared_spans(
    own: np.ndarray, other: np.ndarray, shifts: np.ndarray, least: int, share: float,
) -> list[tuple[int, int]]:
    """Spans of ``own`` that lie in ``other`` in one piece, but for a few values.

    Of any ``least`` neighbours, ``share`` must be the same. A span ends where its last common value does.
    A value counts if ``other`` has it further on by one of ``shifts``, give or take ``DRIFT``.
    """
    places = np.sort((other.astype(np.int64) << 32) + np.arange(len(other)))
    here = np.arange(len(own))
    spans: list[tuple[int, int]] = []
    for shift in shifts:
        low = np.maximum(here + shift - DRIFT, 0)
        high = np.maximum(here + shift + DRIFT + 1, 0)
        first, end = (np.searchsorted(places, (own.astype(np.int64) << 32) + edge) for edge in (low, high))
        same = np.concatenate([[False], end > first, [False]])
        change = np.flatnonzero(same[1:] != same[:-1])
        grown: list[list[int]] = []
        for start, stop in change.reshape(-1, 2).tolist():
            if grown and grown[-1][2] + stop - start >= share * (stop - grown[-1][0]):
                grown[-1][1:] = [stop, grown[-1][2] + stop - start]
            else:
                grown.append([start, stop, stop - start])
        spans += [(s, e) for s, e, n in grown if n >= share * least]
    merged: list[tuple[int, int]] = []
    for start, end in sorted(spans):
        if merged and start <= merged[-1][1]:
            merged[-1] = (merged[-1][0], max(end, merged[-1][1]))
        else:
            merged.append((start, end))
    return merged


def _later_ties(shared: DataFrame, found: DataFrame, size: int) -> DataFrame:
    """Ties of the ``shared`` windows outside the repeats ``found``, by the words beside them.

    Returns doc_id, first_doc_id, place and first_place.
    """
    spans = broadcast_if_small(stored(found.groupBy("doc_id").agg(
        F.collect_set(F.struct("first_word", "end_word")).alias("spans")), "found-spans"))
    inside = F.exists("spans", lambda s: (F.col("place") >= s["first_word"]) & (F.col("place") <= s["end_word"] - size))
    asked = (F.col("doc_id") > F.col("first_doc_id")) & ~F.coalesce(inside, F.lit(False))
    sides = [F.when(F.col(side) != 0, F.xxhash64("signature", F.lit(side), side)) for side in ("before", "after")]
    keys = shared.join(spans, "doc_id", "left").select(
        "doc_id", "place", asked.alias("asked"), F.explode(F.array(*sides)).alias("key")).where("key is not null")
    firsts = keys.groupBy("key").agg(F.min(F.struct("doc_id", "place")).alias("first"), F.max("doc_id").alias("last")).where(
        "first.doc_id < last")
    return keys.where("asked").join(firsts, "key").where("first.doc_id < doc_id").select(
        "doc_id", F.col("first.doc_id").alias("first_doc_id"), "place", F.col("first.place").alias("first_place"))


def _verified(documents: DataFrame, ties: DataFrame, least: int, length: int, size: int, share: float) -> DataFrame:
    """What really repeats around the ``ties`` of pairs of documents that have at least ``least``."""

    def low(place: str):
        return F.floor((F.greatest(F.min(place) - 2 * length, F.lit(0))) / GRID).cast("int") * GRID

    def high(place: str):
        return F.ceil((F.max(place) + 2 * length) / GRID).cast("int") * GRID

    pairs = stored(
        ties.groupBy("doc_id", "first_doc_id").agg(
            low("place").alias("low"), high("place").alias("high"),
            low("first_place").alias("first_low"), high("first_place").alias("first_high"),
            F.collect_set(F.round((F.col("first_place") - F.col("place")) / DRIFT).cast("int")).alias("shifts"),
            F.count(F.lit(1)).alias("n"))
        .where(F.col("n") >= least).drop("n"), "passage-pairs")
    regions = stored(_region_shingles(
        documents, pairs.select("doc_id", "low", "high").union(
            pairs.select("first_doc_id", "first_low", "first_high")), size), "passage-shingles")

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for doc, first, start, first_start, shifts, own, other in zip(*batch.columns, strict=True):
                # Places count from the start of each region.
                moved = shifts.values.to_numpy() * DRIFT + start.as_py() - first_start.as_py()
                for a, b in shared_spans(own.values.to_numpy(), other.values.to_numpy(), moved, length, share):
                    found.append((doc.as_py(), first.as_py(), start.as_py() + a, start.as_py() + b + size - 1))
            columns = list(zip(*found, strict=True)) or [()] * 4
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, pa.int64()) for c in columns], ["doc_id", "first_doc_id", "first_word", "end_word"])

    own = regions.select("doc_id", "low", "high", F.col("shingles").alias("own"))
    other = regions.select(F.col("doc_id").alias("first_doc_id"), F.col("low").alias("first_low"),
                           F.col("high").alias("first_high"), F.col("shingles").alias("other"))
    return (
        pairs.join(own, ["doc_id", "low", "high"]).join(other, ["first_doc_id", "first_low", "first_high"])
        .select("doc_id", "first_doc_id", "low", "first_low", "shifts", "own", "other")
        .mapInArrow(compare, "doc_id long, first_doc_id long, first_word long, end_word long")
    )


def repeated_passages(
    documents: DataFrame, min_words: int = 50, similarity: float = 0.8, shingle: int = 5,
) -> DataFrame:
    """Passages of ``documents`` (doc_id, text) that nearly repeat an earlier document.

    Returns doc_id, first_doc_id (a document with a smaller id that holds the
    passage), first_word and end_word (counted from 0, the end excluded). A
    passage has at least ``min_words`` words between ASCII white space, and so
    many shingles in common that equally long passages reach the Jaccard
    similarity. Words at its ends that differ are left out, so a few less may be
    reported. Passages found through different documents may overlap.
    Repeats inside one document, null and short texts and rows without id
    give no row; rows that share an id count as one document. Ids are whole
    numbers; other columns are not read.
    """
    documents = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text").where(
        "doc_id is not null and text is not null")
    length = max(min_words - shingle + 1, 1)
    windows = stored(_signatures(documents, length, shingle), "signatures")
    firsts = windows.groupBy("signature").agg(
        F.min("doc_id").alias("first_doc_id"), F.max("doc_id").alias("last")
    ).where("first_doc_id < last").drop("last")
    shared = stored(windows.join(firsts, "signature"), "shared-signatures")
    origins = shared.where("doc_id = first_doc_id").groupBy("signature").agg(F.min("place").alias("first_place"))
    ties = shared.where("doc_id > first_doc_id").join(origins, "signature")
    share = 2 * similarity / (1 + similarity)
    found = stored(_verified(documents, ties, LEAST_SHARED, length, shingle, share), "first-passages")
    later = _later_ties(shared, found, shingle)
    return found.union(_verified(documents, later, 1, length, shingle, share)).distinct()


def remove_passages(documents: DataFrame, passages: DataFrame) -> DataFrame:
    """``documents`` without the words of ``passages`` (doc_id, first_word, end_word).

    All rows and columns are kept; other texts stay exactly as they are. Rows that share an
    id are cut alike, but for passages beyond a row's end.
    """
    spans = passages.groupBy("doc_id").agg(
        F.collect_set(F.struct("first_word", "end_word")).alias("_spans")).withColumnRenamed("doc_id", "_doc")
    marked = documents.join(broadcast_if_small(stored(spans, "passage-spans"), 100_000),
                            F.col("doc_id") == F.col("_doc"), "left").drop("_doc")
    at = documents.columns.index("text")

    def cut(text: str, spans: list[dict]) -> str:
        data = text.encode()
        start, end, _ = words(np.frombuffer(data, np.uint8), np.array([0, len(data)]))
        keep = np.ones(len(data), bool)
        for span in spans:
            if span["end_word"] <= len(end):
                keep[start[span["first_word"]] : end[span["end_word"] - 1]] = False
        return np.frombuffer(data, np.uint8)[keep].tobytes().decode()

    def rewrite(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            # A few rows at a time, so that only their texts are held twice.
            for first in range(0, whole.num_rows, REWRITTEN_TOGETHER):
                batch = whole.slice(first, REWRITTEN_TOGETHER)
                spans, texts = batch.column("_spans"), batch.column(at)
                changed = pc.and_(spans.is_valid(), texts.is_valid())
                if pc.any(changed).as_py():
                    cuts = [cut(t.as_py(), s.as_py()) for t, s in zip(
                        texts.filter(changed), spans.filter(changed), strict=True)]
                    texts = pc.replace_with_mask(texts, changed, pa.array(cuts, texts.type))
                columns = [texts if i == at else batch.column(i) for i in range(batch.num_columns - 1)]
                yield pa.RecordBatch.from_arrays(columns, batch.schema.names[:-1])

    return marked.mapInArrow(rewrite, documents.schema)
