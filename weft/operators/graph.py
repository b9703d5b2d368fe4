"""Link ranking over a directed multigraph.

The rank walk is the lazy one of the original jobs: each step a page keeps a
share ``beta`` of its own rank and passes ``1 - beta`` to its targets in
proportion to the multiplicity of its links:

    p'[v] = beta * p[v] + (1 - beta) * sum over links (u, v) of prob(u, v) * p[u]

There is no teleport term: a page without out-links loses ``1 - beta`` of its
rank each step and nothing renormalizes.  The textbook variant with teleport
and dangling redistribution is ``pagerank_teleport``.

Iterations save every step's ranks under a state folder and read them back, so
the plan of a step never grows with the number of steps, a lost executor costs
at most one step, and a stopped run resumes from its last complete step.
"""

from __future__ import annotations

import re
import uuid

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from weft.plans.storage import new_run_dir, read_if_present


def parse_adjacency(link_lists: DataFrame) -> DataFrame:
    """One edge ``(src, dst)`` per listed target of ``(page_id, out_links)``.

    Targets are split at commas and trimmed of spaces; empty pieces are
    dropped.  Every row of a page contributes; repeats and self-loops stay.
    """
    pieces = F.explode(F.split(F.col("out_links"), ",")).alias("piece")
    e = link_lists.select(F.col("page_id").alias("src"), pieces)
    return e.select("src", F.trim("piece").alias("piece")).where(F.col("piece") != "").select(
        "src", F.col("piece").cast("long").alias("dst")
    )


def transition_matrix(edges: DataFrame) -> DataFrame:
    """``(src, dst, prob)``: the share of ``src``'s listed links that go to
    ``dst`` (multiplicity over out-degree).  Both counts are partially
    aggregated; the join on ``src`` is split by adaptive execution when one
    source has many targets."""
    mult = edges.groupBy("src", "dst").agg(F.count(F.lit(1)).alias("m"))
    outdeg = edges.groupBy("src").agg(F.count(F.lit(1)).alias("deg"))
    return mult.join(outdeg, "src").select(
        "src", "dst", (F.col("m") / F.col("deg")).alias("prob")
    )


def graph_node_ids(link_lists: DataFrame, edges: DataFrame) -> DataFrame:
    """Every page of the link lists (also those with no list) and every
    target: ``(node)``."""
    return (
        link_lists.select(F.col("page_id").alias("node"))
        .unionByName(edges.select(F.col("dst").alias("node")))
        .distinct()
    )


def uniform_ranks(nodes: DataFrame) -> DataFrame:
    """``(node, rank)`` with rank ``1/N`` over the ``N`` distinct nodes."""
    n = nodes.count()
    return nodes.select("node", F.lit(1.0 / n if n else 0.0).alias("rank"))


def _coefficients(beta: float, float32_beta: bool) -> tuple[float, float]:
    """The kept share and the passed-on share of a rank."""
    if float32_beta:
        b = np.float32(beta)
        return float(b), float(np.float32(np.float32(1.0) - b))
    return beta, 1.0 - beta


def rank_contributions(
    transitions: DataFrame, ranks: DataFrame, beta: float = 0.15, float32_beta: bool = False
) -> DataFrame:
    """``(src, dst, value)``: the rank each transition passes on in one step,
    ``(1 - beta) * prob * rank[src]``; a source with no rank passes 0."""
    _, share = _coefficients(beta, float32_beta)
    # Ranks that are few now may be many later; they never go through the driver.
    r = ranks.select(F.col("node").alias("src"), "rank").hint("merge")
    return transitions.join(r, "src", "left").select(
        "src", "dst", (F.lit(share) * F.col("prob") * F.coalesce("rank", F.lit(0.0))).alias("value")
    )


def retained_rank(ranks: DataFrame, beta: float = 0.15, float32_beta: bool = False) -> DataFrame:
    """``(node, value)``: the share ``beta`` of its own rank each page keeps."""
    keep, _ = _coefficients(beta, float32_beta)
    return ranks.select("node", (F.lit(keep) * F.col("rank")).alias("value"))


def pagerank_step(
    transitions: DataFrame,
    ranks: DataFrame,
    beta: float = 0.15,
    round_digits: int | None = None,
    float32_beta: bool = False,
) -> DataFrame:
    """One step of the lazy walk: ``(node, rank)`` for every transition target
    and every node ranked before.  ``round_digits`` rounds half to even."""
    passed = (
        rank_contributions(transitions, ranks, beta, float32_beta)
        .groupBy(F.col("dst").alias("node"))
        .agg(F.sum("value").alias("passed"))
    )
    kept = retained_rank(ranks, beta, float32_beta).withColumnRenamed("value", "kept")
    rank = F.coalesce("passed", F.lit(0.0)) + F.coalesce("kept", F.lit(0.0))
    if round_digits is not None:
        rank = F.bround(rank, round_digits)
    return passed.join(kept, "node", "full").select("node", rank.alias("rank"))


_STEP_LOG = "step int, path string, settings string"


def _step_log(spark: SparkSession, state_dir: str) -> DataFrame:
    return read_if_present(spark, f"{state_dir}/finished", _STEP_LOG)


def completed_steps(spark: SparkSession, state_dir: str) -> dict[int, str]:
    """Saved steps of a run: step number to its folder.  A step is logged once it is
    written, so one that was interrupted is not among them."""
    return {r.step: r.path for r in _step_log(spark, state_dir).orderBy(F.desc("path")).collect()}


def pagerank(
    transitions: DataFrame,
    initial: DataFrame,
    iterations: int,
    beta: float = 0.15,
    round_digits: int | None = None,
    float32_beta: bool = False,
    state_dir: str | None = None,
    stop_after: int | None = None,
) -> DataFrame:
    """Runs the lazy walk for ``iterations`` steps from ``initial`` ``(node,
    rank)`` and returns the last step's ``(node, rank)``.

    Each step is saved as ``<state_dir>/step-NNNNN-<attempt>`` with columns
    ``(iteration, node, rank)``.  A run started again on the same
    ``state_dir`` continues after its last complete step, so no step is applied
    twice; other settings than the saved steps' are refused.  ``stop_after`` ends the run early after that step number (a
    planned stop).  The transitions are hash-partitioned by source once and
    kept in memory; each step shuffles only the rank vector to meet them.
    """
    spark = transitions.sparkSession
    state_dir = state_dir or new_run_dir(spark, "pagerank")
    done = completed_steps(spark, state_dir)
    settings = f"beta={beta} round_digits={round_digits} float32_beta={float32_beta}"
    other = _step_log(spark, state_dir).where(F.col("settings") != settings).first()
    if other:
        raise ValueError(f"{state_dir} holds a run with {other.settings}, not {settings}")
    start = max((t for t in done if t <= iterations), default=0)
    ranks = spark.read.parquet(done[start]).select("node", "rank") if start else initial
    last = min(iterations, stop_after) if stop_after is not None else iterations
    if start < last:
        trans = transitions.repartition("src").sortWithinPartitions("src").persist()
        try:
            for t in range(start + 1, last + 1):
                new = pagerank_step(trans, ranks, beta, round_digits, float32_beta)
                path = f"{state_dir}/step-{t:05d}-{uuid.uuid4().hex[:8]}"
                new.select(F.lit(t).alias("iteration"), "node", "rank").write.parquet(path)
                spark.createDataFrame([(t, path, settings)], _STEP_LOG).write.mode("append").parquet(f"{state_dir}/finished")
                ranks = spark.read.parquet(path).select("node", "rank")
        finally:
            trans.unpersist()
    return ranks


def pagerank_until_stable(
    transitions: DataFrame,
    initial: DataFrame,
    tolerance: float,
    beta: float = 0.15,
    max_steps: int = 1000,
    state_dir: str | None = None,
) -> DataFrame:
    """Runs the lazy walk until a step changes no rank by more than ``tolerance``.

    Returns ``(node, rank, steps)`` after that step, ``steps`` being its number.  A node
    ranked for the first time changed from 0.  Raises if ``max_steps`` do not suffice.
    Each step is saved with the ranks before it, so the change is one small aggregate.
    """
    spark = transitions.sparkSession
    state_dir = state_dir or new_run_dir(spark, "stable-ranks")
    ranks = initial.select("node", "rank")
    trans = transitions.repartition("src").sortWithinPartitions("src").persist()
    try:
        for t in range(1, max_steps + 1):
            before = ranks.withColumnRenamed("rank", "before")
            path = f"{state_dir}/step-{t:05d}"
            pagerank_step(trans, ranks, beta).join(before.hint("merge"), "node", "left").write.parquet(path)
            step = spark.read.parquet(path)
            change = step.agg(F.max(F.abs(F.col("rank") - F.coalesce("before", F.lit(0.0))))).first()[0]
            ranks = step.select("node", "rank")
            if change is None or change <= tolerance:
                return ranks.withColumn("steps", F.lit(t))
    finally:
        trans.unpersist()
    raise RuntimeError(f"ranks still change by more than {tolerance} after {max_steps} steps")


def rank_history(spark: SparkSession, state_dir: str) -> DataFrame:
    """``(iteration, node, rank)`` of every saved step of a run."""
    paths = [p for _, p in sorted(completed_steps(spark, state_dir).items())]
    if not paths:
        raise ValueError(f"no saved steps under {state_dir}")
    return spark.read.parquet(*paths).select(
        F.col("iteration").cast("int").alias("iteration"), "node", "rank"
    )


def pagerank_teleport(
    transitions: DataFrame,
    nodes: DataFrame,
    damping: float = 0.85,
    tol: float = 1e-9,
    max_iter: int = 500,
    state_dir: str | None = None,
) -> DataFrame:
    """Textbook ranking with teleport and dangling redistribution, iterated to
    its fixed point: ``r[v] = (1 - d)/N + d * (sum of prob * r[u] over links
    (u, v) + D/N)``, ``D`` the rank of pages without out-links.

    Iterates until no rank changes by more than ``tol`` relative to itself
    (the distance to the fixed point is then below ``tol * d / (1 - d)``).
    Each iteration is saved under ``state_dir`` and read back; the dangling
    mass and the change are one small aggregate per iteration.
    """
    spark = transitions.sparkSession
    state_dir = state_dir or new_run_dir(spark, "teleport")
    n = nodes.count()
    sources = transitions.select(F.col("src").alias("node")).distinct()
    flagged = nodes.join(sources.withColumn("has_out", F.lit(True)), "node", "left").select(
        "node", F.col("has_out").isNull().alias("dangling")
    )
    path = f"{state_dir}/iter-00000"
    flagged.select("node", "dangling", F.lit(1.0 / n).alias("rank")).write.parquet(path)
    ranks = spark.read.parquet(path)
    dangling_mass = ranks.where("dangling").agg(F.sum("rank")).first()[0] or 0.0
    trans = transitions.repartition("src").sortWithinPartitions("src").persist()
    try:
        for it in range(1, max_iter + 1):
            base = (1.0 - damping) / n + damping * dangling_mass / n
            passed = (
                trans.join(ranks.select(F.col("node").alias("src"), "rank").hint("merge"), "src")
                .groupBy(F.col("dst").alias("node"))
                .agg(F.sum(F.col("prob") * F.col("rank")).alias("passed"))
            )
            new = ranks.select("node", "dangling", F.col("rank").alias("old")).join(
                passed.hint("merge"), "node", "left"
            ).select(
                "node",
                "dangling",
                (F.lit(base) + F.lit(damping) * F.coalesce("passed", F.lit(0.0))).alias("rank"),
                "old",
            )
            path = f"{state_dir}/iter-{it:05d}"
            new.write.parquet(path)
            saved = spark.read.parquet(path)
            stats = saved.agg(
                F.max(F.abs(F.col("rank") - F.col("old")) / F.col("rank")).alias("change"),
                F.sum(F.when(F.col("dangling"), F.col("rank")).otherwise(0.0)).alias("d"),
            ).first()
            ranks = saved.select("node", "dangling", "rank")
            dangling_mass = stats["d"] or 0.0
            if stats["change"] is None or stats["change"] < tol:
                break
        else:
            raise RuntimeError(f"the ranks still change by more than {tol} after {max_iter} iterations")
    finally:
        trans.unpersist()
    return ranks.select("node", "rank")


def ranked_links(edges: DataFrame, ranks: DataFrame) -> DataFrame:
    """``(source, target, value)``: each edge with the rank of its target, null
    when the target has no rank."""
    r = ranks.select(F.col("node").alias("dst"), F.col("rank").alias("value"))
    return edges.join(r, "dst", "left").select(
        F.col("src").alias("source"), F.col("dst").alias("target"), "value"
    )


def graph_nodes(links: DataFrame, groups: int = 3) -> DataFrame:
    """Distinct endpoints ``(id, node_group)`` with ``node_group = id mod
    groups``, taken as non-negative."""
    ids = links.select(F.explode(F.array("source", "target")).alias("id")).distinct()
    return ids.select("id", F.pmod("id", F.lit(groups)).cast("int").alias("node_group"))


def id_range_subgraph(links: DataFrame, center: int, radius: int = 1000) -> DataFrame:
    """Links with either endpoint id in ``[center - radius, center + radius]``
    (an id range, not a hop distance)."""
    lo, hi = center - radius, center + radius
    return links.where(F.col("source").between(lo, hi) | F.col("target").between(lo, hi))


def node_link_document(links: DataFrame, groups: int = 3) -> DataFrame:
    """One row ``(nodes, links)`` holding all of ``links`` (``source, target, value``).

    ``links`` keeps repeats and is ordered by source, then target; ``nodes`` has each
    endpoint once, ``(id, group)`` with ``group = id mod groups``, ordered by id.  The row
    grows with the links, so cut out the part of the graph to show first
    (``id_range_subgraph``).  Without links, both lists are empty.
    """
    every = F.sort_array(F.collect_list(F.struct("source", "target", "value")))
    ids = F.array_sort(F.array_distinct(F.flatten(F.transform("links", lambda e: F.array(e["source"], e["target"])))))
    node = lambda i: F.struct(i.alias("id"), F.pmod(i, F.lit(groups)).cast("int").alias("group"))
    return links.agg(every.alias("links")).select(F.transform(ids, node).alias("nodes"), "links")


def top_ranked(ranks: DataFrame, k: int = 100) -> DataFrame:
    """``(pos, node, rank)``: the ``k`` highest ranks, ties by ascending node."""
    from pyspark.sql import Window

    order = [F.desc("rank"), F.asc("node")]
    top = ranks.orderBy(*order).limit(k)
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("pos"), "node", "rank")
