"""Group documents whose word shingles nearly coincide.

One hash function orders all shingles. A document's sketch is its smallest
hashes. Similar sets agree on most of their smallest hashes, so two documents
with a Jaccard similarity of 0.8 share some run of three neighbouring retained
values unless chance is against them (about 1 in 100,000 for sketches of 32).
Inverted lists of such runs gather documents into loose groups. Inside a group,
overlap of the sketches picks the pairs worth checking, and the full shingle
sets decide.

Only groups matter, not pairs. Documents with equal sets are compared once. In
a group, a document is compared with all others only while it lies outside the
largest class found so far, because two members of one class need no check.
Groups too large for one task are cut into tiles, and every pair of tiles is a
task of its own.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bourse.llm.components import connected_components
from bourse.llm.wordhash import group_edges, shingle_sets, sorted_groups
from bourse.session import broadcast_if_small, stored

SKETCH_SIZE = 32
RUN = 3
#: Least share of the smaller sketch that a pair worth checking has in common.
#: Chance pushes a pair at 0.8 below it less than once in a million.
LEAST_SHARED = 0.4
#: Shingles per tile of a large group.
TILE_SHINGLES = 2_000_000


def sketch_documents(documents: DataFrame, shingle: int) -> DataFrame:
    """Per row of (doc_id, text): doc_id, n_shingles, digest of the set, sketch.

    Rows without words have no sketch and a digest of their own.
    """

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column("doc_id")
            sizes, digests, sketches = [], [], []
            for row, values in shingle_sets(batch.column("text"), shingle):
                sizes.append(len(values))
                digests.append(
                    hashlib.blake2b(values.tobytes(), digest_size=16).digest() if len(values)
                    else str(ids[row]).encode()
                )
                sketches.append(values[:SKETCH_SIZE].view(np.int64).copy())
            yield pa.RecordBatch.from_arrays(
                [ids, pa.array(sizes, pa.int64()), pa.array(digests, pa.binary()),
                 pa.array(sketches, pa.list_(pa.int64()))],
                ["doc_id", "n_shingles", "digest", "sketch"])

    return documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(
        sketch, "doc_id long, n_shingles long, digest binary, sketch array<long>")


def _loose_groups(sets: DataFrame) -> DataFrame:
    """Groups (id, component) of sets (rep, sketch) joined by shared runs of retained values."""
    neighbours = F.expr(
        f"transform(sequence(0, greatest(size(sketch) - {RUN}, 0)), i -> xxhash64(slice(sketch, i + 1, {RUN})))")
    # Five values less the middle one leave no run of three whole, yet four of five is a similarity of 0.8.
    around = F.expr("if(size(sketch) = 5, array(xxhash64(array(sketch[0], sketch[1], sketch[3]))), array())")
    runs = sets.select("rep", F.explode(F.concat(neighbours, around)).alias("run"))
    lists = runs.groupBy("run").agg(F.min("rep").alias("lead"), F.max("rep").alias("last")).where("lead < last")
    links = runs.join(lists, "run").select(F.col("rep").alias("a"), F.col("lead").alias("b"))
    return connected_components(links)


def classes_in_group(sets: list[np.ndarray], similarity: float) -> np.ndarray:
    """A class number per set; sets joined by links of ``similarity`` share one."""
    sizes = np.array([len(s) for s in sets])
    heads = np.concatenate([[0], np.cumsum(sizes)[:-1]])
    _, codes = np.unique(np.concatenate(sets), return_inverse=True)
    shared = np.minimum(sizes, SKETCH_SIZE)
    sketch_codes = np.concatenate([codes[h : h + n] for h, n in zip(heads, shared, strict=True)])
    sketch_heads = np.concatenate([[0], np.cumsum(shared)[:-1]])
    mine = np.zeros(codes.max() + 1, bool)
    label = np.arange(len(sets))
    waiting = np.ones(len(sets), bool)
    while True:
        largest = np.bincount(label).argmax()
        outside = np.flatnonzero(waiting & (label != largest))
        if len(outside) == 0:
            return label
        i = outside[0]
        waiting[i] = False
        own = codes[heads[i] : heads[i] + sizes[i]]
        mine[own[: shared[i]]] = True
        overlap = np.add.reduceat(mine[sketch_codes], sketch_heads, dtype=np.int64)
        mine[own] = True
        near = np.flatnonzero((overlap >= LEAST_SHARED * np.minimum(shared, shared[i])) & (label != label[i]))
        if len(near) > 32:
            common = np.add.reduceat(mine[codes], heads, dtype=np.int64)[near]
        else:
            common = np.array([np.count_nonzero(mine[codes[heads[j] : heads[j] + sizes[j]]]) for j in near], int)
        mine[own] = False
        linked = near[common * (1 + similarity) >= similarity * (sizes[near] + sizes[i]) - 1e-9]
        if len(linked):
            merged = np.unique(np.append(label[linked], label[i]))
            label[np.isin(label, merged)] = merged[0]


def _links(documents: DataFrame, sets: DataFrame, groups: DataFrame, shingle: int, similarity: float) -> DataFrame:
    """Links (a, b) that join the members of each final class, from the full sets."""
    members = groups.join(sets.select(F.col("rep").alias("id"), "n_shingles"), "id")
    tiles = members.groupBy("component").agg(
        F.ceil(F.sum("n_shingles") / TILE_SHINGLES).cast("int").alias("tiles"))
    tile = F.pmod(F.xxhash64("id"), F.col("tiles")).cast("int")
    cells = members.join(tiles, "component").select(
        F.col("id").alias("doc_id"), F.transform(F.sequence(F.lit(0), F.col("tiles") - 1), lambda other: F.xxhash64(
            "component", F.least(tile, other), F.greatest(tile, other))).alias("cells"))
    cells = broadcast_if_small(stored(cells, "near-copy-cells"), 1_000_000)

    def full_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = [v.view(np.int64) for _, v in shingle_sets(batch.column("text"), shingle)]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("cells"), pa.array(values, pa.list_(pa.int64()))],
                ["doc_id", "cells", "shingles"])

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in sorted_groups(batches, "cell"):
            ids = table.column("doc_id").to_numpy()
            edges = group_edges(table.column("cell").to_numpy())
            column = table.column("shingles").combine_chunks()
            offsets = column.offsets.to_numpy()
            values = column.values.to_numpy().view(np.uint64)
            a, b = [], []
            for start, end in zip(edges[:-1], edges[1:], strict=True):
                if end - start < 2:
                    continue
                sets = [values[offsets[i] : offsets[i + 1]] for i in range(start, end)]
                label = classes_in_group(sets, similarity)
                _, first, back = np.unique(label, return_index=True, return_inverse=True)
                a.append(ids[start:end])
                b.append(ids[start:end][first][back])
            if a:
                a, b = np.concatenate(a), np.concatenate(b)
                yield pa.RecordBatch.from_arrays([pa.array(a[a != b]), pa.array(b[a != b])], ["a", "b"])

    return (
        documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text").join(cells, "doc_id")
        .mapInArrow(full_sets, "doc_id long, cells array<long>, shingles array<long>")
        .where("size(shingles) > 0").select(F.explode("cells").alias("cell"), "doc_id", "shingles")
        .repartition("cell").sortWithinPartitions("cell", "doc_id")
        .mapInArrow(compare, "a long, b long")
    )


def near_copy_classes(documents: DataFrame, similarity: float = 0.8, shingle: int = 5) -> DataFrame:
    """Group the rows of ``documents`` (doc_id, text) into classes of near copies.

    Two texts are linked if the Jaccard similarity of their sets of word
    shingles is at least ``similarity``; links chain. Words lie between ASCII
    white space, with A to Z in lower case; a text of fewer words than a
    shingle has one shingle. Returns doc_id, n_shingles, component_id (the
    smallest doc_id of the class) and kept (true for that document). Null,
    empty and blank texts stand alone and are kept. Rows with equal ids belong
    to one class. A row without id is kept only if no row with an id has its
    set. Ids are whole numbers; other columns are not read.
    """
    sketches = stored(sketch_documents(documents, shingle), "sketches")
    sets = stored(
        sketches.where("n_shingles > 0").groupBy("digest").agg(
            F.min("doc_id").alias("rep"), F.first("n_shingles").alias("n_shingles"),
            F.first("sketch").alias("sketch"), F.count(F.lit(1)).alias("copies"))
        .where("rep is not null"), "distinct-sets")
    groups = _loose_groups(sets.select("rep", "sketch"))
    links = connected_components(_links(documents, sets, groups, shingle, similarity))
    classes = sets.join(links.withColumnRenamed("id", "rep"), "rep", "left").where(
        "component is not null or copies > 1").select("digest", F.coalesce("component", "rep").alias("component"))
    component = F.coalesce("component", "doc_id")
    return sketches.select("doc_id", "n_shingles", "digest").join(classes, "digest", "left").select(
        "doc_id", "n_shingles", component.alias("component_id"),
        F.coalesce(F.col("doc_id") == component, component.isNull()).alias("kept"))
