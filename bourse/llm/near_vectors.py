"""Link vectors of high cosine similarity by joining on subspaces.

Near vectors stay near in most low-dimensional blocks of their coordinates,
however these are rotated. In a block, a vector is known by the axis it leans
to most, with its sign. A key joins the directions of a few blocks, and vectors
that share a key are compared whole. So what is linked is exact. Pairs may still
lean to different axes, so there are many keys from many rotations: as many as
it takes to find 999 of 1,000 pairs that only just reach the threshold.

A key takes more blocks the more vectors there are. The vectors that share one
by chance therefore stay few, and the work per vector hardly grows.

Equal vectors are compared once. Cells (the vectors of one key) with many
vectors are cut into tiles and every pair of tiles is compared in a task of its
own, so no task holds a whole cell. A pair that meets in several cells counts in
the first one only.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bourse.llm.components import connected_components
from bourse.llm.wordhash import group_edges, mix, sorted_groups
from bourse.session import stored

#: Coordinates of a block.
BLOCK = 16
#: Unrelated vectors that may share a key, on average.
CELL_SIZE = 64
#: Share of the pairs at the threshold that the keys must find, and the made-up pairs to measure it.
FOUND = 0.999
SAMPLE = 4000
#: Coordinates are whole multiples of 1 / SCALE: their sums are exact, so every task gets the same directions.
SCALE = 2.0**20
#: Vectors per tile of a crowded cell.
TILE = 2000
#: Near pairs looked at together.
PAIRS = 50_000


class Keys:
    """The keys of vectors of ``size`` coordinates in a table of ``count`` such vectors."""

    def __init__(self, size: int, count: int, cosine: float, seed: int = 7):
        self.block = min(BLOCK, size)
        self.blocks = -(-size // self.block)
        self.depth = max(1, math.ceil(math.log(max(count, 1) / CELL_SIZE, 2 * self.block)))
        self.rotations: list[np.ndarray] = []
        self.number = 0
        rng = np.random.default_rng(seed)
        one, other = pairs_at(cosine, size, SAMPLE, rng)
        # Directions of the sample that fill no whole key yet.
        left = np.empty((2, SAMPLE, 0), np.uint8)
        missed = np.ones(SAMPLE, bool)
        while missed.mean() > 1 - FOUND:
            padded = self.blocks * self.block
            turn = np.rint(np.linalg.qr(rng.normal(size=(padded, padded)))[0][:size] * SCALE)
            self.rotations.append(turn)
            left = np.concatenate([left, [self._directions(one, turn), self._directions(other, turn)]], axis=2)
            while left.shape[2] >= self.depth and missed.mean() > 1 - FOUND:
                missed &= (left[0, :, :self.depth] != left[1, :, :self.depth]).any(axis=1)
                left = left[:, :, self.depth:]
                self.number += 1

    def _directions(self, unit: np.ndarray, turn: np.ndarray) -> np.ndarray:
        """Per vector and block, the axis of the largest coordinate and its sign."""
        parts = (np.rint(unit * SCALE) @ turn).reshape(len(unit), self.blocks, self.block)
        axis = np.abs(parts).argmax(axis=2)
        ahead = np.take_along_axis(parts, axis[:, :, None], axis=2)[:, :, 0] > 0
        return (2 * axis + ahead).astype(np.uint8)

    def cells(self, unit: np.ndarray) -> np.ndarray:
        """The cell of every vector under each key."""
        directions = np.concatenate([self._directions(unit, turn) for turn in self.rotations], axis=1)
        directions = directions[:, :self.number * self.depth].reshape(len(unit), self.number, self.depth)
        cell = np.full(directions.shape[:2], unit.shape[1], np.uint64) << np.uint64(32)
        cell += np.arange(self.number, dtype=np.uint64)
        for level in range(self.depth):
            cell = mix(cell + np.uint64(1)) + directions[:, :, level]
        return mix(cell).view(np.int64)


def pairs_at(cosine: float, size: int, n: int, rng: np.random.Generator) -> tuple[np.ndarray, np.ndarray]:
    """Random pairs of unit vectors at the given cosine."""
    one, off = rng.normal(size=(2, n, size))
    one /= np.linalg.norm(one, axis=1, keepdims=True)
    off -= (one * off).sum(axis=1, keepdims=True) * one
    off /= np.maximum(np.linalg.norm(off, axis=1, keepdims=True), 1e-9)
    return one, cosine * one + math.sqrt(1 - cosine**2) * off


def unit_rows(vectors: list[np.ndarray]) -> np.ndarray:
    """Vectors of finite, non-zero length scaled to length 1, in double precision."""
    rows = np.stack(vectors).astype(np.float64)
    rows /= np.abs(rows).max(axis=1, keepdims=True)
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def _vectors(column: pa.ChunkedArray | pa.Array) -> list[np.ndarray]:
    flat = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    offsets, values = flat.offsets.to_numpy(), flat.values.to_numpy(zero_copy_only=False)
    return [values[a:b] for a, b in zip(offsets[:-1], offsets[1:], strict=True)]


def near_pairs(unit: np.ndarray, tiles: np.ndarray, own: bool, cosine: float) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of vectors that reach ``cosine``: all pairs of a tile with ``own``, else those of two tiles."""
    near = np.triu(unit @ unit.T >= cosine, 1)
    if not own:
        near &= tiles[:, None] != tiles[None, :]
    return np.nonzero(near)


def first_meetings(one: np.ndarray, other: np.ndarray, cell: np.ndarray) -> np.ndarray:
    """Whether ``cell`` is the first that a pair shares, given the cells (pair, key) of both vectors."""
    unmet, first = np.ones(len(cell), bool), np.zeros(len(cell), bool)
    for x, y in zip(one.T, other.T, strict=True):
        met = unmet & (x == y)
        first |= met & (x == cell)
        unmet &= ~met
    return first


def class_heads(n: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """For each of ``n`` items the first item reachable over the pairs (a, b)."""
    head = np.arange(n)
    while True:
        low = np.minimum(head[a], head[b])
        new = head.copy()
        np.minimum.at(new, a, low)
        np.minimum.at(new, b, low)
        new = new[new]
        if (new == head).all():
            return head
        head = new


def _cells(distinct: DataFrame, keys: dict[int, Keys]) -> DataFrame:
    """The cells (id, cell) of every vector."""

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            vectors = _vectors(batch.column("vector"))
            sizes = np.array([len(v) for v in vectors])
            for size in np.unique(sizes):
                at = np.flatnonzero(sizes == size)
                cells = keys[int(size)].cells(unit_rows([vectors[i] for i in at]))
                yield pa.RecordBatch.from_arrays(
                    [batch.column("id").take(pa.array(at)), pa.array(list(cells), pa.list_(pa.int64()))],
                    ["id", "cells"])

    return distinct.select("id", "vector").mapInArrow(assign, "id long, cells array<long>").select(
        "id", F.explode("cells").alias("cell"))


def _compare(tasks: DataFrame, keys: dict[int, Keys], cosine: float) -> DataFrame:
    """Per task and linked vector (id, n, head): its links there and the head of its class."""

    def links(table: pa.Table, vectors: list[np.ndarray], pairs: list[tuple]) -> pa.RecordBatch:
        ids, copies, cells = (table.column(c).to_numpy() for c in ("id", "copies", "cell"))
        a, b = (np.concatenate(side) for side in zip(*pairs, strict=True))
        rows = np.concatenate([a, b])
        some, at, place = np.unique(ids[rows], return_index=True, return_inverse=True)
        x, y = np.split(place, 2)
        own = keys[len(vectors[a[0]])].cells(unit_rows([vectors[i] for i in rows[at]]))
        new = np.concatenate([
            first_meetings(own[x[i:i + PAIRS]], own[y[i:i + PAIRS]], cells[a[i:i + PAIRS]])
            for i in range(0, len(a), PAIRS)])
        a, b, x, y = a[new], b[new], x[new], y[new]
        n = np.bincount(x, copies[b], len(some)) + np.bincount(y, copies[a], len(some))
        linked = np.flatnonzero(n)
        head = class_heads(len(some), x, y)
        return pa.RecordBatch.from_arrays(
            [pa.array(c) for c in (some[linked], n[linked].astype(np.int64), some[head[linked]])], ["id", "n", "head"])

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in sorted_groups(batches, "task"):
            edges = group_edges(table.column("task").to_numpy())
            tiles, own = table.column("tile").to_numpy(), table.column("own").to_numpy()
            vectors = _vectors(table.column("vector"))
            waiting, number = [], 0
            for start, end in zip(edges[:-1], edges[1:], strict=True):
                if end - start < 2:
                    continue
                a, b = near_pairs(unit_rows(vectors[start:end]), tiles[start:end], own[start], cosine)
                if len(a) == 0:
                    continue
                if waiting and (number + len(a) > PAIRS or len(vectors[start]) != len(vectors[waiting[0][0][0]])):
                    yield links(table, vectors, waiting)
                    waiting, number = [], 0
                waiting.append((a + start, b + start))
                number += len(a)
            if waiting:
                yield links(table, vectors, waiting)

    return (
        tasks.repartition("task").sortWithinPartitions("task", "id")
        .mapInArrow(compare, "id long, n long, head long")
    )


def link_near_vectors(vectors: DataFrame, cosine: float = 0.9) -> DataFrame:
    """Link the rows of ``vectors`` (vec_id, embedding) whose cosine reaches ``cosine``.

    Returns vec_id, n_links (other rows linked directly), component_id (the
    smallest vec_id reachable over links) and kept (true for that row). Vectors
    that are null, empty or zero or hold null or non-finite values link with
    nothing, and neither do vectors of different length. Rows without id stand
    alone and are kept. Repeated rows count as rows of their own. Ids are whole
    numbers; other columns are not read. The lower ``cosine`` is, the more keys
    are needed; it must lie above 0.
    """
    if not 0 < cosine <= 1:
        raise ValueError(f"cosine must lie above 0 and not above 1, not at {cosine}")
    rows = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("embedding").alias("vector"))
    fit = (
        "vec_id is not null and size(vector) > 0 and exists(vector, x -> x <> 0) and "
        "forall(vector, x -> x is not null and not isnan(x) and abs(x) < double('infinity'))"
    )
    rows = rows.withColumn("fit", F.coalesce(F.expr(fit), F.lit(False)))
    distinct = stored(rows.where("fit").groupBy("vector").agg(
        F.min("vec_id").alias("id"), F.count(F.lit(1)).alias("copies")), "vectors")
    sizes = distinct.groupBy(F.size("vector")).count().collect()
    keys = {size: Keys(size, count, cosine) for size, count in sizes}
    cells = stored(_cells(distinct, keys), "vector-cells")
    crowded = cells.groupBy("cell").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select(
        "cell", F.ceil(F.col("n") / TILE).cast("int").alias("tiles"))
    tile = F.pmod(F.xxhash64("id"), F.col("tiles")).cast("int")
    tasks = (
        cells.join(crowded, "cell")
        .select("id", "cell", tile.alias("tile"), F.explode(F.sequence(F.lit(0), F.col("tiles") - 1)).alias("other"))
        .select("id", "cell", "tile", (F.col("tile") == F.col("other")).alias("own"),
                F.xxhash64("cell", F.least("tile", "other"), F.greatest("tile", "other")).alias("task"))
        .join(distinct, "id")
    )
    found = stored(_compare(tasks, keys, cosine), "vector-links")
    classes = connected_components(found.select(F.col("id").alias("a"), F.col("head").alias("b")))
    linked = (
        distinct.join(found.groupBy("id").agg(F.sum("n").alias("n")), "id", "left")
        .join(classes, "id", "left")
        .select("vector", (F.coalesce("n", F.lit(0)) + F.col("copies") - 1).alias("n"),
                F.coalesce("component", "id").alias("component")).where("n > 0")
    )
    joined = rows.where("fit").join(linked, "vector", "left").select("vec_id", "n", "component").union(
        rows.where("not fit").select("vec_id", F.lit(0), F.col("vec_id")))
    component = F.coalesce("component", "vec_id")
    return joined.select(
        "vec_id", F.coalesce("n", F.lit(0)).cast("long").alias("n_links"), component.alias("component_id"),
        F.coalesce(F.col("vec_id") == component, F.lit(True)).alias("kept"))
