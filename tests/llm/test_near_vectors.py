"""Vector links and components against all pairs."""

from __future__ import annotations

import numpy as np
import pytest

from bourse.llm import near_vectors
from bourse.llm.components import connected_components

VECTORS = "vec_id long, embedding array<float>, cell long"


def all_pairs(rows, cosine):
    unit = np.array([v for _, v, _ in rows], np.float64)
    unit /= np.linalg.norm(unit, axis=1, keepdims=True)
    near = unit @ unit.T >= cosine
    head = np.arange(len(rows))
    for _ in rows:
        head = np.where(near, head[None, :], len(rows)).min(axis=1)
    return {i: (int(near[i].sum()) - 1, int(head[i])) for i in range(len(rows))}


def made_up_vectors():
    rng = np.random.default_rng(2)
    base = rng.normal(size=(300, 64))
    near = np.repeat(base[:30], 5, axis=0) + rng.normal(size=(150, 64)) * 0.15
    every = np.concatenate([base, near, base[:20] * 4, base[:1].repeat(30, axis=0)]).astype(np.float32)
    return [(i, v.tolist(), 0) for i, v in enumerate(every)]


def test_links_equal_all_pairs(spark, monkeypatch):
    rows = made_up_vectors()
    expected = all_pairs(rows, 0.9)
    for tile in (2000, 7):
        monkeypatch.setattr(near_vectors, "TILE", tile)
        found = near_vectors.link_near_vectors(spark.createDataFrame(rows, VECTORS)).collect()
        assert {r.vec_id: (r.n_links, r.component_id) for r in found} == expected


@pytest.mark.parametrize(("size", "count"), [(1, 100), (2, 10_000), (8, 50_000), (20, 50_000), (64, 500_000)])
def test_nearly_all_pairs_at_the_threshold_are_found_once(size, count):
    keys = near_vectors.Keys(size, count, 0.9)
    a, b = near_vectors.pairs_at(0.9001, size, 3000, np.random.default_rng(5))
    x, y = keys.cells(a), keys.cells(b)
    found = sum((near_vectors.first_meetings(x, y, cell).astype(int) for cell in x.T))
    assert found.max() == 1
    assert found.mean() > 0.99


def test_compared_pairs_per_vector_hardly_grow_with_the_table():
    rng = np.random.default_rng(6)
    compared = []
    for count in (20_000, 200_000):
        unit = rng.normal(size=(count, 64))
        unit /= np.linalg.norm(unit, axis=1, keepdims=True)
        cells = near_vectors.Keys(64, count, 0.9).cells(unit)
        compared.append(sum((np.unique(c, return_counts=True)[1] ** 2.0).sum() for c in cells.T) / count)
    assert compared[1] < 2 * compared[0]


def test_unusable_vectors_stand_alone(spark):
    rows = [(1, None), (2, []), (3, [0.0, 0.0]), (4, [float("nan"), 1.0]), (5, [None, 1.0]), (6, [1.0, 0.0]),
            (7, [2.0, 0.0]), (8, [1.0, 0.0, 0.0]), (None, [1.0, 0.0]), (9, [float("inf"), 1.0])]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    found = {r.vec_id: (r.n_links, r.component_id, r.kept) for r in near_vectors.link_near_vectors(table).collect()}
    alone = {i: (0, i, True) for i in (1, 2, 3, 4, 5, 8, 9, None)}
    assert found == alone | {6: (1, 6, True), 7: (1, 6, False)}
    assert near_vectors.link_near_vectors(table.where("false")).count() == 0


def test_components_of_a_long_path_and_a_star(spark):
    path = [(i, i + 1) for i in range(10, 60)]
    star = [(100, i) for i in range(101, 140)]
    links = spark.createDataFrame([*path, *star, (5, 5), (None, 3)], "a long, b long")
    found = {r.id: r.component for r in connected_components(links).collect()}
    assert found == dict.fromkeys(range(10, 61), 10) | dict.fromkeys(range(100, 140), 100)
