"""Links and components of vectors against all pairs."""

from __future__ import annotations

import numpy as np
import pytest

from cartwright.llm import similar_vectors as sv


def test_links_equal_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(sv, "LEAF_ROWS", 60)
    monkeypatch.setattr(sv, "TASK_ROWS", 90)  # so that large leaves are compared in blocks
    random = np.random.default_rng(2)
    centres = random.standard_normal((30, 16)).repeat(12, axis=0)
    vectors = np.vstack([centres + 0.25 * random.standard_normal(centres.shape), random.standard_normal((240, 16))])
    vectors = np.vstack([vectors, vectors[:5], 3 * vectors[5:8]])
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    near = unit @ unit.T >= 0.9
    component = np.arange(len(near))
    for _ in range(len(near)):
        component = np.where(near, component[None, :], len(near)).min(axis=1)
    odd = [None, [], [0.0] * 16, [float("nan")] + [1.0] * 15, [None] + [1.0] * 15, [float("inf")] + [1.0] * 15, [1.0, 2.0]]
    rows = [(i, v.tolist(), i) for i, v in enumerate(vectors)] + [(1000 + i, v, 1) for i, v in enumerate(odd)] + [(None, vectors[0].tolist(), 1)]
    got = sv.similar_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>, id int")).collect()
    links = {r.vec_id: r.n_links for r in got}
    assert len(got) == len(rows)
    assert all(links[i] <= n for i, n in enumerate(near.sum(axis=1) - 1))
    assert sum(links[i] for i in range(len(near))) >= 0.98 * (near.sum() - len(near))
    assert np.mean([r.component_id == component[r.vec_id] for r in got if r.vec_id is not None and r.vec_id < 1000]) >= 0.98
    assert all((r.n_links, r.component_id, r.kept) == (0, r.vec_id, True) for r in got if r.vec_id is None or r.vec_id >= 1000)


def test_links_within_a_dense_group_are_found_at_any_depth(spark, monkeypatch):
    monkeypatch.setattr(sv, "LEAF_ROWS", 10)  # as deep as for a table of many more rows
    monkeypatch.setattr(sv, "TASK_ROWS", 700)
    random = np.random.default_rng(5)
    centre, around = random.standard_normal(64), random.standard_normal((1000, 64))
    vectors = np.vstack([0.96 * centre / np.linalg.norm(centre) + 0.28 * around / 8, random.standard_normal((2000, 64))])
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    expected = (unit @ unit.T >= 0.9).sum(axis=1) - 1
    got = sv.similar_vectors(spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "vec_id long, embedding array<double>"))
    links = np.array([r.n_links for r in got.orderBy("vec_id").collect()])
    assert (links <= expected).all() and links.sum() >= 0.99 * expected.sum() > 0


@pytest.mark.parametrize("kind", ["double", "float"])
def test_vectors_are_compared_with_those_of_their_length(spark, kind):
    rows = [(1, [1.0, 0.0]), (2, [2.0, 0.1]), (3, [1.0, 0.0, 0.0]), (4, [1.0, 0.1, 0.0]), (5, [0.0, 1.0, 0.0]), (6, [1.0])]
    got = sv.similar_vectors(spark.createDataFrame(rows, f"vec_id long, embedding array<{kind}>")).collect()
    assert {r.vec_id: (r.n_links, r.component_id) for r in got} == {1: (1, 1), 2: (1, 1), 3: (1, 3), 4: (1, 3), 5: (0, 5), 6: (0, 6)}


def test_empty_table(spark):
    assert sv.similar_vectors(spark.createDataFrame([], "vec_id long, embedding array<float>")).count() == 0
