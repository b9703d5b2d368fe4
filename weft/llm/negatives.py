"""Hard negatives: rows of another label that score nearly as high as a positive one.

Anchors and candidates are cut into blocks, and every two blocks meet in a tile, whose
scores are one matrix product.  A tile keeps a short heap for each of its anchors, and heaps
merge by a ranked window, so no task ever holds all candidates of an anchor.  The first
round of tiles finds the positives; the second, which then knows the window of scores below
each positive, finds the negatives.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from weft.llm.storage import saved
from weft.llm.strassen import multiply
from weft.llm.whitening import finite, whole_numbers

ANCHORS, CANDIDATES = 512, 4096  # rows of a tile's sides
LOWEST = np.iinfo(np.int64).min


def _matrix(vectors: pa.ChunkedArray, width: int) -> np.ndarray:
    """Vectors as the rows of a matrix; shorter ones end in zeros."""
    lists = vectors.combine_chunks()
    sizes = np.diff(lists.offsets.to_numpy())
    out = np.zeros((len(lists), width), np.int64)
    out[np.arange(width) < sizes[:, None]] = lists.flatten().to_numpy()
    return out


def _width(*tables: pa.Table) -> int:
    return max(int(np.diff(t["x"].combine_chunks().offsets.to_numpy()).max(initial=1)) for t in tables)


def _first(scores: np.ndarray, count: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """The ``count`` highest entries of each row, as (rows, columns, scores).

    Equal ones come in the order of columns.  ``LOWEST`` marks what does not count.
    """
    rows = np.arange(len(scores))
    for _ in range(min(count, scores.shape[1])):
        best = scores.argmax(axis=1)
        value = scores[rows, best]
        some = np.flatnonzero(value != LOWEST)
        if not len(some):
            return
        yield some, best[some], value[some]
        scores[rows, best] = LOWEST


def _positives(count: int):
    def find(anchors: pa.Table, candidates: pa.Table) -> pa.Table:
        candidates = candidates.sort_by("vec_id")
        found = [(np.zeros(0, np.int64),) * 3]
        if len(anchors) and len(candidates):
            width = _width(anchors, candidates)
            scores = multiply(_matrix(anchors["x"], width), _matrix(candidates["x"], width).T)
            a, c = anchors["vec_id"].to_numpy(), candidates["vec_id"].to_numpy()
            same = anchors["label"].to_numpy()[:, None] == candidates["label"].to_numpy()
            scores[~same | (a[:, None] == c)] = LOWEST
            found += [(a[i], c[j], s) for i, j, s in _first(scores, count)]
        return pa.table(dict(zip(("anchor_id", "positive_id", "positive_score"), map(np.concatenate, zip(*found)))))

    return find


def _negatives(count: int, low: int, high: int):
    def find(anchors: pa.Table, candidates: pa.Table) -> pa.Table:
        candidates = candidates.sort_by("vec_id")
        found = [(np.zeros(0, np.int64),) * 5]
        if len(anchors) and len(candidates):
            width = _width(anchors, candidates)
            scores = multiply(_matrix(anchors["x"], width), _matrix(candidates["x"], width).T)
            a, c = anchors["vec_id"].to_numpy(), candidates["vec_id"].to_numpy()
            scores[anchors["label"].to_numpy()[:, None] == candidates["label"].to_numpy()] = LOWEST
            lists = anchors["positives"].combine_chunks()
            owner = np.repeat(np.arange(len(anchors)), np.diff(lists.offsets.to_numpy()))
            positives, tops = (lists.flatten().field(f).to_numpy() for f in ("positive_id", "positive_score"))
            # low * positive <= 100 * negative <= high * positive, in whole numbers
            least, most = -(-low * tops // 100), high * tops // 100
            place = np.arange(len(owner)) - np.searchsorted(owner, owner)
            for turn in range(place.max(initial=-1) + 1):
                here = np.flatnonzero(place == turn)
                window = scores[owner[here]]
                window[(window < least[here, None]) | (window > most[here, None])] = LOWEST
                found += [(a[owner[here[i]]], positives[here[i]], tops[here[i]], c[j], s) for i, j, s in _first(window, count)]
        names = ("anchor_id", "positive_id", "positive_score", "negative_id", "negative_score")
        return pa.table(dict(zip(names, map(np.concatenate, zip(*found)))))

    return find


def _in_tiles(anchors: DataFrame, candidates: DataFrame, sides: tuple[int, int], find, schema: str) -> DataFrame:
    """``find`` applied to every block of ``anchors`` with every block of ``candidates``."""
    across, down = (max(1, -(-df.count() // side)) for df, side in zip((anchors, candidates), sides))
    block = lambda n: F.pmod(F.xxhash64("vec_id"), F.lit(n)).cast("int")
    each = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    tasks = across * down
    left = anchors.withColumn("across", block(across)).withColumn("down", each(down)).repartition(tasks, "across", "down")
    right = candidates.withColumn("down", block(down)).withColumn("across", each(across)).repartition(tasks, "across", "down")
    return left.groupBy("across", "down").cogroup(right.groupBy("across", "down")).applyInArrow(find, schema)


def _best(found: DataFrame, keys: list[str], score: str, other: str, count: int) -> DataFrame:
    rank = F.row_number().over(Window.partitionBy(*keys).orderBy(F.desc(score), F.asc(other)))
    return found.withColumn("rank", rank.cast("int")).where(F.col("rank") <= count)


def hard_negatives(
    vectors: DataFrame,
    is_anchor: Column,
    positives: int = 5,
    negatives: int = 5,
    window: tuple[int, int] = (80, 100),
    tile: tuple[int, int] = (ANCHORS, CANDIDATES),
) -> DataFrame:
    """Negatives for the anchors among ``vectors`` (``vec_id, embedding, label``).

    Rows are scored by the inner product of their vectors on a grid of 1/256.  Each row for
    which ``is_anchor`` holds gets the ``positives`` highest-scored other rows of its label.
    For each of those, the result has the ``negatives`` highest-scored rows of other labels
    whose score lies within ``window`` percent of the positive one's, if that is positive:
    ``(anchor_id, positive_id, rank, negative_id, positive_score, negative_score)``.  Equal
    scores are ranked by the smaller ``vec_id``.

    Rows with a null id or label take no part, nor do those whose vector is null or holds null
    or non-finite components.  Shorter vectors count as ending in zeros.  Of rows that repeat an
    id, only one takes part: the one with the smallest label, then vector.
    """
    usable = vectors.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & finite("embedding"))
    row = F.min(F.struct(F.col("label").cast("long").alias("label"), whole_numbers("embedding").alias("x"), is_anchor.alias("anchor")))
    rows = usable.groupBy(F.col("vec_id").cast("long").alias("vec_id")).agg(row.alias("row")).select("vec_id", "row.*")
    rows = saved(rows, "scored-vectors")
    anchors, candidates = rows.where("anchor").drop("anchor"), rows.drop("anchor")
    found = _in_tiles(anchors, candidates, tile, _positives(positives), "anchor_id long, positive_id long, positive_score long")
    best = _best(found, ["anchor_id"], "positive_score", "positive_id", positives)
    lists = best.groupBy(F.col("anchor_id").alias("vec_id")).agg(F.collect_list(F.struct("positive_id", "positive_score")).alias("positives"))
    known = saved(anchors.join(lists, "vec_id"), "anchors-with-positives")
    schema = "anchor_id long, positive_id long, positive_score long, negative_id long, negative_score long"
    found = _in_tiles(known, candidates, tile, _negatives(negatives, *window), schema)
    best = _best(found, ["anchor_id", "positive_id", "positive_score"], "negative_score", "negative_id", negatives)
    return best.select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")
