"""Links between near-equal vectors, against all cosines."""

import numpy as np
import pytest

import weft.llm.vectors as vectors
from weft.llm.vectors import near_equal_vectors

SCHEMA = "vec_id long, embedding array<float>, label int, id int"


@pytest.mark.parametrize("tile", [1024, 8])
def test_matches_all_cosines(spark, monkeypatch, tile):
    monkeypatch.setattr(vectors, "TILE", tile)
    rng = np.random.default_rng(3)
    base = rng.standard_normal((30, 24))
    rows = []
    for i in range(500):
        v = base[i % 30] + rng.choice([0, 0.02, 0.12]) * rng.standard_normal(24)
        rows.append((i, [float(x) for x in v.astype(np.float32)], int(i % 60 // 30), 0))
    x = np.array([r[1] for r in rows])
    x /= np.linalg.norm(x, axis=1)[:, None]
    label = np.array([r[2] for r in rows])
    near = (x @ x.T >= 0.98) & (label[:, None] == label)
    root = np.arange(500)
    for _ in range(500):
        root = np.where(near, root, 10**6).min(axis=1)
    got = near_equal_vectors(spark.createDataFrame(rows, SCHEMA)).orderBy("vec_id").collect()
    missed = near.sum(axis=1) - 1 - np.array([r.n_links for r in got])
    assert (missed >= 0).all() and missed.sum() <= 0.002 * near.sum()
    assert np.mean([r.component_id == c for r, c in zip(got, root)]) > 0.99


def test_odd_rows(spark):
    nan, inf = float("nan"), float("inf")
    rows = [(1, [1.0, 0.0], 1), (2, [2.0, 0.0], 1), (3, [1.0, 0.0], 2), (4, [1.0, 0.0], None), (5, None, 1), (6, [], 1), (7, [0.0, 0.0], 1),
            (8, [nan, 1.0], 1), (9, [inf, 1.0], 1), (10, [None, 1.0], 1), (11, [1.0, 0.0, 0.0], 1), (12, [1.0, 0.0], 1), (12, [1.0, 0.0], 1), (None, [1.0, 0.0], 1)]
    table = spark.createDataFrame([(*r, 9) for r in rows], SCHEMA)
    got = near_equal_vectors(table).collect()
    assert len(got) == len(rows)
    linked = {1: 3, 2: 3, 12: 3}
    for r in got:
        assert r.n_links == linked.get(r.vec_id, 0)
        assert r.component_id == (1 if r.vec_id in linked else r.vec_id) and r.kept == (r.vec_id not in (2, 12))
    assert near_equal_vectors(table.limit(0)).count() == 0
