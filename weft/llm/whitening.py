"""Whitens embeddings on their leading principal components.

The covariance is never formed.  Its leading eigenvectors come from the Jacobi-Davidson
method: a small search space is kept on Spark's driver, and each product of the
covariance with a few directions is one pass over the stored vectors.

1. Rayleigh-Ritz takes the best approximate eigenvectors out of the search space.
2. For each of those still open, the correction equation, projected onto what is
   perpendicular to all known eigenvectors, is solved by some steps of MINRES.  All
   equations share their passes.
3. The corrections widen the search space.  A pair whose residual is down to rounding
   error is locked and leaves it.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from weft.llm.storage import saved

SCALE = 256  # steps of a vector's whole-number grid in one unit
COMPONENTS = 4
INNER_STEPS = 3
OUTER_STEPS = 100
WIDEST = 40  # directions that the search space starts with and is cut back to
ROUNDING = 2.0**-46  # residual, relative to the largest eigenvalue, that counts as none

Product = Callable[[np.ndarray], np.ndarray]


def whole_numbers(vector: str | Column) -> Column:
    """The vector on a grid of whole numbers: ``floor(SCALE * component)``."""
    return F.transform(vector, lambda c: F.floor(c.cast("double") * SCALE))


def finite(vector: str | Column) -> Column:
    """Whether a vector is there and all its components are; false, not null, if not."""
    good = F.forall(vector, lambda c: c.isNotNull() & (F.abs(c) < float("inf")))
    return F.coalesce(good, F.lit(False))


def _minres(product: Product, right: np.ndarray, steps: int) -> np.ndarray:
    """Approximate solutions of ``A x = right`` for each column, ``A`` being symmetric.

    ``product`` takes all columns at once.  Lanczos vectors are kept perpendicular by their
    recurrence; the least residual over them follows from a small system for each column.
    """
    size, columns = right.shape
    norm = np.linalg.norm(right, axis=0)
    basis = [right / np.where(norm > 0, norm, 1)]
    alphas, betas = [], []
    for _ in range(steps):
        w = product(basis[-1])
        if len(basis) > 1:
            w = w - betas[-1] * basis[-2]
        alphas.append((w * basis[-1]).sum(axis=0))
        w = w - alphas[-1] * basis[-1]
        betas.append(np.linalg.norm(w, axis=0))
        basis.append(np.where(betas[-1] > 1e-13 * np.abs(alphas[0]), w / np.where(betas[-1] > 0, betas[-1], 1), 0))
    found = np.zeros((size, columns))
    for c in range(columns):
        lanczos = np.zeros((steps + 1, steps))
        for i in range(steps):
            lanczos[i, i], lanczos[i + 1, i] = alphas[i][c], betas[i][c]
            if i:
                lanczos[i - 1, i] = betas[i - 1][c]
        wanted = np.zeros(steps + 1)
        wanted[0] = norm[c]
        found[:, c] = np.stack([b[:, c] for b in basis[:steps]], axis=1) @ np.linalg.lstsq(lanczos, wanted)[0]
    return found


def _perpendicular(new: np.ndarray, known: np.ndarray) -> np.ndarray:
    """An orthonormal basis of what ``new`` adds to the orthonormal ``known``."""
    kept = known
    for column in new.T:
        size = np.linalg.norm(column)
        for _ in range(3):
            column = column - kept @ (kept.T @ column)
        if size and np.linalg.norm(column) > 1e-10 * size:
            kept = np.column_stack([kept, column / np.linalg.norm(column)])
    return kept[:, known.shape[1] :]


def leading_eigenpairs(product: Product, size: int, count: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``count`` largest eigenvalues, falling, and eigenvectors of a symmetric matrix.

    ``product`` multiplies the matrix, which has no negative eigenvalues, with some
    columns.  Raises if the residuals do not come down to rounding error.
    """
    count = min(count, size)
    rng = np.random.default_rng(size)
    space = _perpendicular(rng.standard_normal((size, min(size, WIDEST))), np.zeros((size, 0)))
    image = product(space)
    locked, values = np.zeros((size, 0)), []
    for _ in range(OUTER_STEPS):
        theta, turn = np.linalg.eigh(space.T @ image)
        turn = turn[:, ::-1]
        theta, space, image = theta[::-1], space @ turn, image @ turn
        residual = image - space * theta
        residual -= locked @ (locked.T @ residual)
        done = 0
        limit = ROUNDING * max([*values, *theta])
        while done < len(theta) and len(values) < count and np.linalg.norm(residual[:, done]) <= limit:
            values.append(theta[done])
            done += 1
        locked = np.column_stack([locked, space[:, :done]])
        theta, space, image, residual = theta[done:], space[:, done:], image[:, done:], residual[:, done:]
        if len(values) == count and not (len(theta) and theta[0] > min(values) + limit):
            order = np.argsort(values)[::-1]
            return np.array(values)[order], locked[:, order]
        if len(values) == count:  # a larger one turned up late
            least = int(np.argmin(values))
            locked, values = np.delete(locked, least, axis=1), values[:least] + values[least + 1 :]
        space, image = space[:, :WIDEST], image[:, :WIDEST]
        wanted = slice(0, count - len(values))
        known = np.column_stack([locked, space[:, wanted]])
        outside = lambda x: x - known @ (known.T @ x)
        shifted = lambda x: outside(product(outside(x)) - outside(x) * theta[wanted])
        steps = max(1, min(INNER_STEPS, size - known.shape[1]))
        correction = _minres(shifted, outside(-residual[:, wanted]), steps)
        both = np.column_stack([locked, space])
        new = _perpendicular(correction, both)
        if not new.shape[1] and both.shape[1] < size:
            new = _perpendicular(rng.standard_normal((size, 1)), both)
        if new.shape[1]:
            space, image = np.column_stack([space, new]), np.column_stack([image, product(new)])
    raise RuntimeError(f"the eigenvectors are not exact after {OUTER_STEPS} steps")


def _packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The vectors of each batch as the bytes of one matrix."""
    for batch in batches:
        if len(batch):
            yield pa.record_batch({"rows": [batch.column("x").flatten().to_numpy().tobytes()]})


def _centred(x: np.ndarray, n: int, sums: np.ndarray) -> np.ndarray:
    """The whole-number rows less their mean, rounded once."""
    return (n * x - sums) / n


def _sum_over(blocks: DataFrame, part: Callable[[np.ndarray], np.ndarray], size: int) -> np.ndarray:
    """The sum of ``part`` over the matrices of all ``blocks``, a matrix as large as any part.

    Each task adds up its own blocks; what reaches Spark's driver is one sum.
    """

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            for rows in batch.column("rows"):
                found = part(np.frombuffer(rows.as_buffer(), np.int64).reshape(-1, size))
                total = found if total is None else total + found
        if total is not None:
            flat = total.ravel()
            yield pa.record_batch({"at": pa.array(np.arange(len(flat)), pa.int32()), "value": flat})

    sums = blocks.mapInArrow(add, "at int, value double").groupBy("at").agg(F.sum("value").alias("value"))
    return sums.orderBy("at").toPandas()["value"].to_numpy().reshape(size, -1)


def whiten(vectors: DataFrame, components: int = COMPONENTS) -> DataFrame:
    """Projects vectors (``vec_id, embedding``) on their leading principal components.

    Components are put on a grid of 1/256 first.  Mean and covariance are those of the
    distinct vectors.  Returns a row ``(vec_id, component, n, deviation, whitened, explained,
    identity_error)`` for each vector and component: the number of distinct vectors, the
    exact squared distance from ``n`` times the mean in units of the grid, the projection
    scaled to unit variance, the component's share of all variance, and how far the
    covariance of the whitened distinct vectors is from the identity anywhere.

    Rows whose vector is null or empty, or holds null or non-finite components, are left out,
    and so are those whose length differs from the most common one.  Repeated rows each
    return.  Directions without variance are no components, so a table with a single
    distinct vector, like an empty one, gives no rows.
    """
    rows = vectors.where(finite("embedding") & (F.size("embedding") > 0)).select("vec_id", whole_numbers("embedding").alias("x"))
    rows = saved(rows, "whole-vectors")
    lengths = rows.groupBy(F.size("x").alias("size")).agg(F.count("*").alias("m")).orderBy(F.desc("m"), F.desc("size"))
    common = lengths.first()
    schema = "vec_id long, component int, n long, deviation long, whitened double, explained double, identity_error double"
    if common is None:
        return vectors.sparkSession.createDataFrame([], schema)
    size = common["size"]
    rows = rows.where(F.size("x") == size)
    distinct = saved(rows.select("x").distinct(), "distinct-vectors")
    n = distinct.count()
    fit = saved(distinct.mapInArrow(_packed, "rows binary"), "vector-blocks")
    added = distinct.select(F.posexplode("x").alias("at", "value")).groupBy("at").agg(F.sum("value").alias("value"))
    sums = added.orderBy("at").toPandas()["value"].to_numpy(np.int64)

    def covariance(directions: np.ndarray) -> np.ndarray:
        def part(x: np.ndarray) -> np.ndarray:
            centred = _centred(x, n, sums)
            return centred.T @ (centred @ directions)

        return _sum_over(fit, part, size) / n

    trace = _sum_over(fit, lambda x: (_centred(x, n, sums) ** 2).sum(axis=0), size).sum() / n
    values, axes = leading_eigenpairs(covariance, size, components) if trace > 0 else (np.zeros(0), np.zeros((size, 0)))
    real = values > 1e-12 * trace
    scaled = axes[:, real] / np.sqrt(values[real])
    if not real.any():
        return vectors.sparkSession.createDataFrame([], schema)
    error = float(np.abs(scaled.T @ covariance(scaled) - np.eye(scaled.shape[1])).max())

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            centred = _centred(batch.column("x").flatten().to_numpy().reshape(-1, size), n, sums)
            found = centred @ scaled
            offsets = pa.array(np.arange(len(batch) + 1) * found.shape[1], pa.int32())
            yield pa.RecordBatch.from_arrays(
                [*batch.select(["vec_id", "deviation"]).columns, pa.ListArray.from_arrays(offsets, pa.array(found.ravel()))],
                ["vec_id", "deviation", "whitened"],
            )

    far = F.aggregate(
        F.zip_with("x", F.lit(sums.tolist()), lambda c, s: c * F.lit(n).cast("long") - s.cast("long")), F.lit(0).cast("long"), lambda a, d: a + d * d
    )
    shares = F.array(*(F.lit(float(v / trace)) for v in values[real]))
    found = rows.select("vec_id", far.alias("deviation"), "x").mapInArrow(project, "vec_id long, deviation long, whitened array<double>")
    return found.select("vec_id", "deviation", F.posexplode("whitened").alias("at", "whitened")).select(
        "vec_id",
        (F.col("at") + 1).cast("int").alias("component"),
        F.lit(n).cast("long").alias("n"),
        "deviation",
        "whitened",
        shares[F.col("at")].alias("explained"),
        F.lit(error).alias("identity_error"),
    )
