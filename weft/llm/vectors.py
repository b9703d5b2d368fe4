"""Near-equal vectors by counting collisions on one-dimensional projections.

Vectors are projected onto many random lines and cut into windows along each.  Vectors
that share the windows of a whole group of lines meet in a cell; ``CELLS`` groups make
it all but certain that a near-equal pair meets.  In a cell, collisions of each pair
are counted on a full set of perpendicular lines, in windows centred on the vector.
Two unit vectors at distance ``d`` can be further apart than ``w`` on no more than
``(d / w)**2`` of these lines, so the count that a pair must reach loses no pair.  What
passes is verified with the exact cosine.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from weft.llm.bytearrays import mix
from weft.llm.components import components
from weft.llm.storage import saved

CELLS, LINES = 32, 16
TILE = 1024
ROWS_PER_TASK = 20_000


def _unit(vectors: pa.Array, size: int) -> np.ndarray:
    found = vectors.flatten().to_numpy().astype(np.float64).reshape(-1, size)
    found = found / np.abs(found).max(axis=1, keepdims=True)
    return found / np.linalg.norm(found, axis=1, keepdims=True)


def _cell_keys(unit: np.ndarray, distance: float) -> np.ndarray:
    """The cell of each vector in each of ``CELLS`` groups of lines."""
    size = unit.shape[1]
    rng = np.random.default_rng(size)
    lines = rng.standard_normal((size, CELLS * LINES))
    lines /= np.linalg.norm(lines, axis=0)
    width = 8 * distance / size**0.5
    window = np.floor(unit @ lines / width + rng.random(CELLS * LINES)).astype(np.int64).view(np.uint64)
    factors = mix(np.arange(1, LINES + 1, dtype=np.uint64)) | np.uint64(1)
    return mix((window.reshape(-1, CELLS, LINES) * factors).sum(axis=2, dtype=np.uint64)).view(np.int64)


def _near_pairs(x: np.ndarray, y: np.ndarray, least: float) -> tuple[np.ndarray, np.ndarray]:
    """Rows of ``x`` and ``y`` that collide often enough and have the cosine."""
    size = x.shape[1]
    distance2 = 2 - 2 * least
    window = 2 * (distance2 / size) ** 0.5
    needed = size - int(distance2 / window**2 + 1e-6)
    lines = np.linalg.qr(np.random.default_rng(size + 1).standard_normal((size, size)))[0]
    p, q = x @ lines, y @ lines
    hits = np.zeros((len(x), len(y)), np.int32)
    for line in range(size):
        hits += np.abs(p[:, line, None] - q[None, :, line]) <= window + 1e-9
    i, j = np.nonzero(hits >= needed)
    cosine = np.einsum("ij,ij->i", x[i], y[j])
    return i[cosine >= least], j[cosine >= least]


def _linked(least: float):
    """Links within the tiles of one task: the number by vector, and who joins whom."""

    def link(part: pa.Table) -> pa.Table:
        part = part.sort_by([(c, "ascending") for c in ("kind", "cell", "key", "low", "high")])
        columns = {c: part[c].to_numpy() for c in ("cell", "key", "low", "high", "block", "id", "n")}
        vectors, keys = part["vector"].combine_chunks(), part["cells"].combine_chunks()
        size = np.asarray(part["size"])
        new = np.any([np.diff(columns[c]) != 0 for c in ("cell", "key", "low", "high")] + [np.diff(part["kind"].to_numpy()) != 0], axis=0)
        cuts = [0, *(np.flatnonzero(new) + 1), len(part)]
        ids, links, roots = [], [], []
        for a, b in zip(cuts[:-1], cuts[1:]):
            if b - a < 2:
                continue
            here = {c: v[a:b] for c, v in columns.items()}
            x = _unit(vectors.slice(a, b - a), int(size[a]))
            cells = keys.slice(a, b - a).flatten().to_numpy().reshape(b - a, CELLS)
            low, high, cell = here["low"][0], here["high"][0], here["cell"][0]
            left, right = np.flatnonzero(here["block"] == low), np.flatnonzero(here["block"] == high)
            i, j = _near_pairs(x[left], x[right], least)
            i, j = left[i], right[j]
            # A pair counts where it first meets.
            fresh = (here["id"][i] < here["id"][j]) if low == high else np.ones(len(i), bool)
            fresh &= ~(cells[i, :cell] == cells[j, :cell]).any(axis=1)
            i, j = i[fresh], j[fresh]
            if not len(i):
                continue
            n = np.bincount(i, here["n"][j], b - a) + np.bincount(j, here["n"][i], b - a)
            root = here["id"].copy()
            while True:
                before = root.copy()
                np.minimum.at(root, i, root[j])
                np.minimum.at(root, j, root[i])
                if (root == before).all():
                    break
            some = np.flatnonzero(n)
            ids.append(here["id"][some])
            links.append(n[some].astype(np.int64))
            roots.append(root[some])
        join = lambda parts: np.concatenate([np.zeros(0, np.int64), *parts])
        return pa.table({"id": join(ids), "links": join(links), "root": join(roots)})

    return link


def near_equal_vectors(vectors: DataFrame, least: float = 0.98) -> DataFrame:
    """Links vectors with equal labels whose cosine is at least ``least``.

    ``vectors`` has ``vec_id, embedding, label``.  Returns every row's ``(vec_id, n_links,
    component_id, kept)``: the number of other rows linked with it, the smallest id that
    can be reached over links, itself included, and whether that is its own.  Rows
    with a null label or id, and vectors that are null, empty, zero or hold null or
    non-finite components are linked with nothing.  Equal vectors are compared once.
    """
    usable = (
        F.col("label").isNotNull()
        & F.col("vec_id").isNotNull()
        & F.forall("embedding", lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
        & F.exists("embedding", lambda x: x != 0)
    )
    same = [F.xxhash64("label", F.size("embedding")).alias("kind"), F.xxhash64("embedding").alias("h1"), F.hash("embedding", F.lit(1)).alias("h2")]
    rows = vectors.select("vec_id", "embedding", *(F.when(F.coalesce(usable, F.lit(False)), c).alias(n) for c, n in zip(same, ("kind", "h1", "h2"))))
    classes = (
        rows.where("kind is not null")
        .groupBy("kind", "h1", "h2")
        .agg(F.min("vec_id").cast("long").alias("id"), F.count("*").alias("n"), F.any_value("embedding").alias("vector"))
    )
    distance = (2 - 2 * least) ** 0.5

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = batch.column("size").to_numpy()
            for size in np.unique(sizes):
                some = batch.take(pa.array(np.flatnonzero(sizes == size)))
                keys = np.concatenate([_cell_keys(_unit(some.column("vector").slice(a, 4096), int(size)), distance) for a in range(0, len(some), 4096)])
                cells = pa.ListArray.from_arrays(pa.array(np.arange(len(some) + 1) * CELLS, pa.int32()), pa.array(keys.ravel()))
                yield pa.RecordBatch.from_arrays([*some.columns, cells], [*some.schema.names, "cells"])

    sized = classes.select("kind", "h1", "h2", "id", "n", F.size("vector").alias("size"), F.col("vector").cast("array<double>").alias("vector"))
    placed = saved(
        sized.mapInArrow(place, "kind long, h1 long, h2 int, id long, n long, size int, vector array<double>, cells array<long>"), "cells"
    )
    members = placed.select("kind", "id", F.posexplode("cells").alias("cell", "key"))
    crowded = members.groupBy("kind", "cell", "key").agg(F.count("*").alias("m")).where("m > 1")
    # Large cells are cut into blocks, and every two blocks meet in a tile of their own.
    blocks = F.ceil(F.col("m") / TILE).cast("int")
    tiles = (
        members.join(crowded, ["kind", "cell", "key"])
        .withColumn("block", F.pmod(F.xxhash64("id"), blocks).cast("int"))
        .withColumn("other", F.explode(F.sequence(F.lit(0), blocks - 1)))
        .select("kind", "id", "cell", "key", "block", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"))
    )
    tiles = saved(tiles, "tiles")
    tasks = tiles.count() // ROWS_PER_TASK + 1
    found = saved(
        tiles.join(placed.select("kind", "id", "n", "size", "vector", "cells"), ["kind", "id"])
        .withColumn("task", F.pmod(F.xxhash64("kind", "cell", "key", "low", "high"), F.lit(tasks)))
        .groupBy("task")
        .applyInArrow(_linked(least), "id long, links long, root long"),
        "vector-links",
    )
    links = found.groupBy("id").agg(F.sum("links").alias("links"))
    joined = components(found.select(F.col("id").alias("a"), F.col("root").alias("b")))
    result = placed.select("kind", "h1", "h2", "id", "n").join(links, "id", "left").join(joined, "id", "left")
    own = F.col("vec_id").cast("long")
    return rows.select("vec_id", "kind", "h1", "h2").join(result, ["kind", "h1", "h2"], "left").select(
        "vec_id",
        (F.coalesce("n", F.lit(1)) - 1 + F.coalesce("links", F.lit(0))).cast("long").alias("n_links"),
        F.coalesce("component_id", "id", own).alias("component_id"),
        F.coalesce(F.coalesce("component_id", "id", own) == own, F.lit(True)).alias("kept"),
    )
