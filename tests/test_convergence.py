"""The rank walk that ends by itself, against the same walk worked out directly."""

import pytest

from weft.operators import graph

LINKS = [(1, 2, 0.5), (1, 3, 0.5), (2, 3, 1.0), (4, 4, 1.0)]


def test_ends_after_the_first_small_change(spark):
    ranks, steps, change = {1: 1.0, 4: 0.5}, 0, 1.0
    while change > 0.01:
        new = {n: 0.15 * ranks.get(n, 0) + 0.85 * sum(p * ranks.get(u, 0) for u, v, p in LINKS if v == n) for n in (1, 2, 3, 4)}
        change = max(abs(new[n] - ranks.get(n, 0)) for n in new)
        ranks, steps = new, steps + 1
    start = spark.createDataFrame([(1, 1.0), (4, 0.5)], "node long, rank double")
    got = graph.pagerank_until_stable(spark.createDataFrame(LINKS, "src long, dst long, prob double"), start, tolerance=0.01).collect()
    assert {r.node: r.rank for r in got} == pytest.approx(ranks) and {r.steps for r in got} == {steps}


def test_too_few_steps_fail(spark):
    edges = spark.createDataFrame([(1, 2, 1.0), (2, 1, 1.0)], "src long, dst long, prob double")
    ranks = spark.createDataFrame([(1, 1.0)], "node long, rank double")
    with pytest.raises(RuntimeError):
        graph.pagerank_until_stable(edges, ranks, tolerance=1e-9, max_steps=2)


def test_ranks_are_not_sent_through_the_driver(spark):
    links = spark.createDataFrame([(1, 2, 1.0), (2, 1, 0.5), (2, 3, 0.5)], "src long, dst long, prob double")
    ranks = spark.createDataFrame([(1, 0.5), (2, 0.5)], "node long, rank double")
    plan = graph.pagerank_step(links, ranks)._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" in plan and "Broadcast" not in plan
