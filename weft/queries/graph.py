"""Link ranking over ``link_lists`` (the crawled graph) and ``rank_priors``
(the stored starting ranks)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from weft.operators import graph
from weft.plans import jobs
from weft.plans.storage import new_run_dir
from weft.sources.tables import read_table

STEPS = 30
BETA = 0.15


def _links(spark: SparkSession, d: str) -> DataFrame:
    return read_table(spark, d, "link_lists")


def _edges(spark: SparkSession, d: str) -> DataFrame:
    return graph.parse_adjacency(_links(spark, d))


def _transitions(spark: SparkSession, d: str) -> DataFrame:
    return graph.transition_matrix(_edges(spark, d))


def _priors(spark: SparkSession, d: str) -> DataFrame:
    return read_table(spark, d, "rank_priors").select(F.col("page_id").alias("node"), "rank")


_EDGES = """WITH pieces AS (SELECT page_id, trim(unnest(string_split(out_links, ','))) AS p
                FROM link_lists WHERE out_links IS NOT NULL),
edges AS (SELECT page_id AS src, CAST(p AS BIGINT) AS dst FROM pieces WHERE p <> '')"""

_TRANS = _EDGES + """,
deg AS (SELECT src, count(*) AS deg FROM edges GROUP BY src),
trans AS (SELECT e.src, e.dst, count(*) / any_value(d.deg) AS prob
          FROM edges e JOIN deg d USING (src) GROUP BY e.src, e.dst)"""


def parse_adjacency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One edge per listed target of every adjacency list."""
    return _edges(spark, tables_dir)


PARSE_ADJACENCY_SQL = _EDGES + """
SELECT src, dst FROM edges
"""


def transition_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Link probabilities: multiplicity over out-degree."""
    return _transitions(spark, tables_dir)


TRANSITION_MATRIX_SQL = _TRANS + """
SELECT src, dst, prob FROM trans
"""


def uniform_ranks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The uniform start vector over every page and every target."""
    return graph.uniform_ranks(graph.graph_node_ids(_links(spark, tables_dir), _edges(spark, tables_dir)))


UNIFORM_RANKS_SQL = _EDGES + """,
nodes AS (SELECT page_id AS node FROM link_lists UNION SELECT dst FROM edges)
SELECT node, 1.0 / (SELECT count(*) FROM nodes) AS rank FROM nodes
"""


def rank_contributions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The rank each transition passes on in one step from the stored ranks."""
    return graph.rank_contributions(_transitions(spark, tables_dir), _priors(spark, tables_dir), BETA)


RANK_CONTRIBUTIONS_SQL = _TRANS + """
SELECT t.src, t.dst, 0.85 * t.prob * coalesce(r.rank, 0.0) AS value
FROM trans t LEFT JOIN rank_priors r ON t.src = r.page_id
"""


def retained_rank(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The share of its stored rank each page keeps in one step."""
    return graph.retained_rank(_priors(spark, tables_dir), BETA)


RETAINED_RANK_SQL = """
SELECT page_id AS node, 0.15 * rank AS value FROM rank_priors
"""


def pagerank_step(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One step of the lazy walk from the stored ranks."""
    return graph.pagerank_step(_transitions(spark, tables_dir), _priors(spark, tables_dir), BETA)


PAGERANK_STEP_SQL = _TRANS + """,
passed AS (SELECT t.dst AS node, sum(0.85 * t.prob * coalesce(r.rank, 0.0)) AS passed
           FROM trans t LEFT JOIN rank_priors r ON t.src = r.page_id GROUP BY t.dst),
kept AS (SELECT page_id AS node, 0.15 * rank AS kept FROM rank_priors)
SELECT coalesce(p.node, k.node) AS node, coalesce(passed, 0.0) + coalesce(kept, 0.0) AS rank
FROM passed p FULL JOIN kept k ON p.node = k.node
"""


def _walk_sql(start: str, keep: str = "0.15", share: str = "0.85", rounded: bool = False) -> str:
    """The rank walk as a recursive query: ``walk(it, node, rank)`` for the
    start vector (``it = 0``, from the ``start`` query) and each of the 30
    steps."""
    step = "sum(v)" if not rounded else "round_even(sum(v), 5)"
    return ("WITH RECURSIVE" + _TRANS[len("WITH"):]) + f""",
walk(it, node, rank) AS (
  {start}
  UNION ALL
  SELECT it + 1, node, {step} FROM (
    SELECT p.it, t.dst AS node, {share} * t.prob * p.rank AS v FROM walk p JOIN trans t ON p.node = t.src
    UNION ALL SELECT p.it, p.node, {keep} * p.rank FROM walk p
    UNION ALL SELECT i.it, t.dst, 0.0 FROM trans t, (SELECT DISTINCT it FROM walk) i
  ) s WHERE it < 30 GROUP BY it, node
)"""


_PRIOR_START = "SELECT 0, page_id, rank FROM rank_priors"


def _run(spark: SparkSession, tables_dir: str, state_dir: str, **kw) -> DataFrame:
    return graph.pagerank(
        _transitions(spark, tables_dir), _priors(spark, tables_dir), STEPS, BETA, state_dir=state_dir, **kw
    )


def pagerank_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Thirty steps of the lazy walk from the stored ranks, every step saved."""
    return _run(spark, tables_dir, new_run_dir(spark, "pagerank"))


PAGERANK_JOB_SQL = _walk_sql(_PRIOR_START) + """
SELECT node, rank FROM walk WHERE it = 30
"""


def pagerank_rounded_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ranking run as originally configured: 32-bit ``beta`` and ranks
    rounded to 5 decimals after every step."""
    return _run(
        spark, tables_dir, new_run_dir(spark, "pagerank-rounded"), round_digits=5, float32_beta=True
    )


PAGERANK_ROUNDED_JOB_SQL = _walk_sql(
    _PRIOR_START,
    keep="CAST(CAST(0.15 AS FLOAT) AS DOUBLE)",
    share="CAST(CAST(1 - CAST(0.15 AS FLOAT) AS FLOAT) AS DOUBLE)",
    rounded=True,
) + """
SELECT node, rank FROM walk WHERE it = 30
"""


def pagerank_resume_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A run stopped after step 12 and started again on its saved state; the
    second start continues at step 13."""
    state = new_run_dir(spark, "pagerank-resume")
    _run(spark, tables_dir, state, stop_after=12)
    return _run(spark, tables_dir, state)


PAGERANK_RESUME_JOB_SQL = PAGERANK_JOB_SQL


def pagerank_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every node's rank after each of the 30 steps."""
    state = new_run_dir(spark, "pagerank-history")
    _run(spark, tables_dir, state)
    return graph.rank_history(spark, state)


PAGERANK_HISTORY_SQL = _walk_sql(_PRIOR_START) + """
SELECT CAST(it AS INTEGER) AS iteration, node, rank FROM walk WHERE it >= 1
"""


def rank_mass_by_step(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Total rank and ranked nodes at the start and after each step."""
    state = new_run_dir(spark, "pagerank-mass")
    _run(spark, tables_dir, state)
    start = _priors(spark, tables_dir).select(F.lit(0).alias("iteration"), "node", "rank")
    steps = graph.rank_history(spark, state)
    return (
        start.unionByName(steps)
        .groupBy("iteration")
        .agg(F.sum("rank").alias("total_rank"), F.count(F.lit(1)).alias("n_nodes"))
        .select(F.col("iteration").cast("int").alias("iteration"), "total_rank", "n_nodes")
    )


RANK_MASS_BY_STEP_SQL = _walk_sql(_PRIOR_START) + """
SELECT CAST(it AS INTEGER) AS iteration, sum(rank) AS total_rank, count(*) AS n_nodes FROM walk GROUP BY it
"""


def pagerank_uniform_start(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Thirty steps of the lazy walk from the uniform start vector."""
    links, edges = _links(spark, tables_dir), _edges(spark, tables_dir)
    start = graph.uniform_ranks(graph.graph_node_ids(links, edges))
    return graph.pagerank(
        graph.transition_matrix(edges), start, STEPS, BETA, state_dir=new_run_dir(spark, "pagerank-uniform")
    )


PAGERANK_UNIFORM_START_SQL = _walk_sql(
    """SELECT 0, node, 1.0 / (SELECT count(*) FROM nodes) FROM nodes"""
).replace(
    ",\nwalk(it", ",\nnodes AS (SELECT page_id AS node FROM link_lists UNION SELECT dst FROM edges),\nwalk(it", 1
) + """
SELECT node, rank FROM walk WHERE it = 30
"""


def pagerank_teleport(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ranking with teleport and dangling redistribution, to its fixed point."""
    links, edges = _links(spark, tables_dir), _edges(spark, tables_dir)
    nodes = graph.graph_node_ids(links, edges)
    return graph.pagerank_teleport(graph.transition_matrix(edges), nodes, damping=0.85)


def pagerank_convergence(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The lazy walk until no rank changes by more than 0.00001, and its number of steps."""
    transitions = graph.transition_matrix(_edges(spark, tables_dir))
    return graph.pagerank_until_stable(transitions, _priors(spark, tables_dir), tolerance=1e-5, beta=BETA)


def top_ranked_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 100 highest-ranked pages after the 30-step run."""
    return graph.top_ranked(pagerank_job(spark, tables_dir), 100)


TOP_RANKED_PAGES_SQL = _walk_sql(_PRIOR_START) + """
SELECT CAST(row_number() OVER (ORDER BY rank DESC, node) AS INTEGER) AS pos, node, rank
FROM walk WHERE it = 30 ORDER BY rank DESC, node LIMIT 100
"""


def ranked_links(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every listed link with its target's stored rank."""
    return graph.ranked_links(_edges(spark, tables_dir), _priors(spark, tables_dir))


RANKED_LINKS_SQL = _EDGES + """
SELECT e.src AS source, e.dst AS target, r.rank AS value FROM edges e LEFT JOIN rank_priors r ON e.dst = r.page_id
"""


def graph_nodes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct link endpoints with their display group."""
    e = _edges(spark, tables_dir)
    return graph.graph_nodes(e.select(F.col("src").alias("source"), F.col("dst").alias("target")))


GRAPH_NODES_SQL = _EDGES + """,
ids AS (SELECT src AS id FROM edges UNION SELECT dst FROM edges)
SELECT id, CAST(((id % 3) + 3) % 3 AS INTEGER) AS node_group FROM ids
"""


def id_range_subgraph(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ranked links with an endpoint id within 1000 of page 1025."""
    return graph.id_range_subgraph(ranked_links(spark, tables_dir), 1025, 1000)


ID_RANGE_SUBGRAPH_SQL = _EDGES + """
SELECT e.src AS source, e.dst AS target, r.rank AS value FROM edges e LEFT JOIN rank_priors r ON e.dst = r.page_id
WHERE e.src BETWEEN 25 AND 2025 OR e.dst BETWEEN 25 AND 2025
"""


def pagerank_export_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ranks the graph, then exports its links with their targets' final ranks
    as CSV and the node-link graph as JSON; returns the links read back from
    the CSV."""
    out = new_run_dir(spark, "pagerank-export")
    ranks = _run(spark, tables_dir, f"{out}/ranks")
    return jobs.pagerank_export_job(_edges(spark, tables_dir), ranks, f"{out}/links_csv", f"{out}/graph_json")


PAGERANK_EXPORT_JOB_SQL = _walk_sql(_PRIOR_START) + """
SELECT e.src AS source, e.dst AS target, w.rank AS value
FROM edges e LEFT JOIN (SELECT node, rank FROM walk WHERE it = 30) w ON e.dst = w.node
"""
