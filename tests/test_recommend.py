"""Recommendations with exact ties, and joins on keys that hold most of the rows."""

import random
from collections import Counter, defaultdict
from fractions import Fraction
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from weft.operators import linalg
from weft.plans import jobs
from weft.plans.skew import grid_product, salted_join

SCHEMA = "user_id long, item_id long, rating double"


def some_ratings(seed=5, users=40, titles=60):
    rng = random.Random(seed)
    rows = [(u, rng.randrange(titles) ** 2 % 97, rng.choice([1.0, 2.5, 4.0])) for u in range(users) for _ in range(rng.choice([1, 1, 2, 3, 12]))]
    rows += [(users, i, 3.0) for i in {r[1] for r in rows}]  # has rated everything
    return rows + [(users + 1, 9000, 2.0), (users + 2, rows[0][1], 2.0), rows[0]]


def expected(rows, n=10):
    """Each user's best unrated titles by exact arithmetic."""
    by_user, cooc = defaultdict(lambda: defaultdict(list)), defaultdict(Counter)
    for u, i, r in rows:
        by_user[u][i].append(Fraction(r))
    for seen in by_user.values():
        for a in seen:
            for b in seen:
                cooc[a][b] += len(seen[a]) * len(seen[b])
    out = {}
    for u, seen in by_user.items():
        every = [r for rs in seen.values() for r in rs]
        mean = sum(every) / len(every)
        off = {i: sum(rs) / len(rs) - mean for i, rs in seen.items()}
        score = {a: mean + sum(cooc[a][b] * off[b] for b in seen if b in cooc[a]) / cooc[a].total() for a in cooc if a not in seen}
        out[u] = sorted(((-s, a) for a, s in score.items()))[:n]
    return {(u, pos, a): float(-s) for u, best in out.items() for pos, (s, a) in enumerate(best, 1)}


def assert_recommended(got, want):
    got = {(r.user_id, r.pos, r.item_id): r.score for r in got}
    assert got.keys() == want.keys()
    assert all(got[k] == pytest.approx(want[k], rel=1e-9) for k in want)


def popular_titles(spark, users=400, titles=300):
    """Title 0 is rated by all users, so every user is linked to every title."""
    rows = [(u, i, float(u % 3 + i % 2)) for u in range(users) for i in {0, u % titles, u * 7 % titles}]
    return spark.createDataFrame(rows, SCHEMA)


def largest_stored(spark, run):
    """The most rows of a table with users that ``run`` leaves under the checkpoint folder."""
    folder = Path(spark.conf.get("spark.checkpoint.dir"))
    before = set(folder.glob("stored-*"))
    run()
    tables = [spark.read.parquet(str(path)) for path in set(folder.glob("stored-*")) - before]
    return max(table.count() for table in tables if "user_id" in table.columns)


def test_predictions_are_written_as_gzipped_text(spark, tmp_dir):
    assert jobs.recommender_job(popular_titles(spark), f"{tmp_dir}/job").count() == 400 * 300
    parts = list(Path(tmp_dir, "job", "predictions").glob("part-*"))
    assert parts and all(path.name.endswith(".txt.gz") for path in parts)


def test_a_grid_of_small_tables_is_made_by_many_tasks(spark):
    left, right = (spark.range(300).withColumnRenamed("id", c).coalesce(1) for c in ("a", "b"))
    grid = grid_product(left, right, ["a"], ["b"], 50)
    sizes = [r["count"] for r in grid.groupBy(F.spark_partition_id()).count().collect()]
    assert sum(sizes) == 300 * 300 and len(sizes) > 10


@pytest.fixture
def plain_shuffles(spark):
    """Shuffled partitions stay as they are dealt."""
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield
    spark.conf.unset("spark.sql.adaptive.enabled")
    spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def test_a_hot_key_is_spread_over_tasks(spark, plain_shuffles):
    cells = spark.range(200_000).select("id", F.when(F.col("id") % 10 > 0, 7).otherwise(F.col("id")).cast("long").alias("col"))
    a = cells.select((F.col("id") % 1000).alias("row"), "col", F.lit(1.0).alias("value"))
    x = spark.range(0, 200_000, 3).select(F.col("id").alias("idx"), F.lit(2.0).alias("value"))
    terms = linalg.matvec_terms(a, x)
    sizes = [r["count"] for r in terms.groupBy(F.spark_partition_id()).count().collect()]
    assert sum(sizes) == 200_000 and max(sizes) < 2 * 200_000 / 8
    assert terms.where("col = 7").agg(F.count("*"), F.sum("value")).first() == (180_000, 0.0)
    plain = cells.join(x.withColumnRenamed("idx", "col"), "col", "left_semi").count()
    assert salted_join(cells, x.withColumnRenamed("idx", "col"), "col", "left_semi").count() == plain
