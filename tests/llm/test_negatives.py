"""Hard negatives and exact matrix products, against direct computation."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from weft.llm.negatives import hard_negatives
from weft.llm.strassen import multiply


@pytest.mark.parametrize("shape", [(1, 1, 1), (3, 64, 200), (64, 64, 64), (130, 200, 257), (0, 5, 7)])
def test_products_are_exact(shape):
    rng = np.random.default_rng(sum(shape))
    for largest in (300, 2**28):
        a, b = rng.integers(-largest, largest, shape[:2]), rng.integers(-largest, largest, shape[1:])
        assert (multiply(a, b) == a.astype(object) @ b.astype(object)).all()


def searched(rows):
    """The expected rows for ``(vec_id, vector, label)``, anchors being multiples of ten."""
    x = {i: np.floor(256 * np.array(v, np.float32).astype(float)).astype(int) for i, v, _ in rows}
    label, out = {i: lab for i, _, lab in rows}, set()
    for a in (i for i in x if i % 10 == 0):
        score = {i: int(x[a] @ x[i]) for i in x}
        order = sorted(x, key=lambda i: (-score[i], i))
        for p in [i for i in order if i != a and label[i] == label[a]][:5]:
            near = [i for i in order if label[i] != label[a] and 80 * score[p] <= 100 * score[i] <= 100 * score[p]]
            out |= {(a, p, r, i, score[p], score[i]) for r, i in enumerate(near[:5], 1)}
    return out


def test_matches_full_search(spark):
    rng = np.random.default_rng(2)
    rows = [(i, [float(c) for c in rng.integers(-3, 4, 5) / 4], int(rng.choice([0, 0, 1, 2]))) for i in range(300)]
    rows += [(300 + i, rows[i][1], rows[i][2]) for i in range(60)] + [(400, [-1.0] * 5, 9), (410, [1.0] * 5, 9)]
    odd = [(500, None, 1), (510, [math.nan] * 5, 1), (520, [1.0, None] * 2, 1), (530, [1.0] * 5, None), (None, [1.0] * 5, 1)]
    table = spark.createDataFrame([(*r, 0) for r in rows + odd + rows[:3]], "vec_id long, embedding array<float>, label int, rank int")
    want = searched(rows)
    for tile in ((512, 4096), (7, 50)):
        got = hard_negatives(table, F.col("vec_id") % 10 == 0, tile=tile).collect()
        assert len(got) == len(want) > 300 and {tuple(r) for r in got} == want


def test_tables_without_pairs(spark):
    schema = "vec_id long, embedding array<float>, label int"
    for rows in ([], [(1, [1.0], 1)], [(0, [1.0], 1), (1, [1.0], 2)], [(0, [], 1), (1, [2.0], 1)]):
        assert hard_negatives(spark.createDataFrame(rows, schema), F.col("vec_id") % 10 == 0).count() == 0
