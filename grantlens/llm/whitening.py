"""Whitening of embeddings: leading principal components with unit variance.

Components come from the Jacobi-Davidson method without forming the covariance. Spark
multiplies it with a few directions at a time, from centred vectors. For every component
that isn't exact yet, a correction is solved for by MINRES with all of them projected out,
the search space grows by the corrections, and its best directions are taken anew.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from grantlens.llm.storage import stored

#: Steps of the inner solver per correction, further components that are improved beside the
#: wanted ones, and search directions per component before a restart.
INNER_STEPS, GUARDS, DIRECTIONS = 4, 4, 6
#: Residuals relative to the largest eigenvalue: as good as zero, and good enough if rounding keeps them there.
EXACT, STALLED = 64 * np.finfo(float).eps, 1e-11
#: Vectors in one block of the table that products read.
BLOCK = 4096
#: Tasks that add up the sums of all others.
ADDERS = 4

Product = Callable[[np.ndarray], np.ndarray]


@dataclass
class Components:
    """Leading components of a table of distinct vectors."""

    count: int                  # vectors
    sums: list[int]             # per dimension
    directions: np.ndarray      # a unit vector per column, by falling variance
    variances: np.ndarray
    total_variance: float
    identity_error: float       # largest deviation of the whitened covariance from the identity

    def whitened(self, vectors: np.ndarray) -> np.ndarray:
        """The components of rows of ``vectors``, centred and with unit variance."""
        return (vectors - np.array(self.sums) / max(self.count, 1)) @ self.directions / np.sqrt(self.variances)


def whole_numbers(vector: Column, scale: int) -> Column:
    """``vector`` in steps of ``1 / scale``, rounded down; null if it is null or has a null or non-finite entry."""
    usable = F.forall(vector, lambda c: c.isNotNull() & (F.abs(c) < float("inf")))
    return F.when(usable, F.transform(vector, lambda c: F.floor(F.lit(float(scale)) * c.cast("double"))))


def _matrices(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[np.ndarray]:
    for batch in batches:
        for block in batch.column(0):
            yield np.frombuffer(block.as_buffer(), dtype="<i8").reshape(-1, size)


def _blocks(vectors: DataFrame, size: int) -> DataFrame:
    """``vectors`` (one array of longs a row) as binary blocks of many."""
    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = batch.column(0).flatten().to_numpy().reshape(-1, size)
            yield pa.RecordBatch.from_arrays(
                [pa.array([values[i:i + BLOCK].tobytes() for i in range(0, len(values), BLOCK)], pa.binary())], ["block"])

    return stored(vectors.mapInArrow(packed, "block binary"), "vector-blocks")


def summed(blocks: DataFrame, size: int, of_matrix: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
    """The sum of ``of_matrix`` (doubles or longs) over all blocks, flat.

    Tasks add up their blocks, ``ADDERS`` tasks the sums of the tasks, and the driver theirs.
    """
    def partial(arrays: Iterator[np.ndarray]) -> Iterator[pa.RecordBatch]:
        total = sum(arrays)
        if np.ndim(total):
            yield pa.RecordBatch.from_arrays([pa.array([total.tobytes()]), pa.array([total.dtype.str])], ["total", "kind"])

    def of_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return partial(map(of_matrix, _matrices(batches, size)))

    def of_partials(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return partial(np.frombuffer(r["total"], r["kind"]) for batch in batches for r in batch.to_pylist())

    schema = "total binary, kind string"
    rows = blocks.mapInArrow(of_blocks, schema).repartition(ADDERS).mapInArrow(of_partials, schema).collect()
    return sum(np.frombuffer(r["total"], r["kind"]) for r in rows)


def _orthonormal(new: np.ndarray, base: np.ndarray) -> np.ndarray:
    """Unit columns for what ``new`` adds to the orthonormal ``base``."""
    for _ in range(2):
        new = new - base @ (base.T @ new)
        lengths = np.linalg.norm(new, axis=0)
        new = np.linalg.svd(new[:, lengths > 0] / lengths[lengths > 0], full_matrices=False)
        new = new[0][:, new[1] > 1e-8]
    return new


def corrections(product: Product, values: np.ndarray, residuals: np.ndarray, known: np.ndarray, steps: int) -> np.ndarray:
    """Approximate solutions of ``(A - value) t = -residual`` outside ``known``, one a column, by MINRES.

    All columns advance together, so that a step costs one product.
    """
    outside = lambda m: m - known @ (known.T @ m)
    norm = lambda m: np.linalg.norm(m, axis=0)
    safe = lambda x: np.where(x > 0, x, 1.0)
    right = outside(-residuals)
    beta = norm(right)
    stop = beta * 1e-4
    old, new = np.zeros_like(right), right / safe(beta)
    solution, w_old, w_new = (np.zeros_like(right) for _ in range(3))
    rest, offset = beta.copy(), np.zeros_like(beta)
    cos_old, sin_old, cos_new, sin_new = np.ones_like(beta), np.zeros_like(beta), np.ones_like(beta), np.zeros_like(beta)
    for _ in range(steps):
        if not (np.abs(rest) > stop).any():
            break
        image = outside(product(new) - new * values) - old * offset
        alpha = (new * image).sum(axis=0)
        image -= new * alpha
        following = norm(image)
        above, upper = sin_old * offset, cos_old * offset
        diagonal = cos_new * alpha - sin_new * upper
        upper = sin_new * alpha + cos_new * upper
        length = np.hypot(diagonal, following)
        cos_old, sin_old = cos_new, sin_new
        cos_new, sin_new = diagonal / safe(length), following / safe(length)
        w_old, w_new = w_new, (new - w_new * upper - w_old * above) / safe(length)
        active = (np.abs(rest) > stop) & (length > 0)
        solution += w_new * np.where(active, cos_new * rest, 0)
        rest = rest * -sin_new
        old, new, offset = new, image / safe(following), following
    return outside(solution)


def leading_eigenvectors(product: Product, size: int, count: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``count`` largest eigenvalues of a symmetric operator and their unit eigenvectors, as columns.

    Ends when every residual is down to rounding, or the search space is complete.
    """
    count, aim = min(count, size), min(count + GUARDS, size)
    basis = _orthonormal(np.random.default_rng(0).standard_normal((size, aim)), np.zeros((size, 0)))
    images, largest = product(basis), []
    while True:
        values, turns = np.linalg.eigh((basis.T @ images + images.T @ basis) / 2)
        basis, images, values = basis @ turns[:, ::-1], images @ turns[:, ::-1], values[::-1]
        residuals = images[:, :aim] - basis[:, :aim] * values[:aim]
        errors = np.linalg.norm(residuals, axis=0) / max(values[0], np.finfo(float).tiny)
        open_ = errors > EXACT
        largest.append(errors[:count].max())
        stalled = largest[-1] < STALLED and largest[-1] > min(largest[:-2], default=np.inf) / 2
        if not open_[:count].any() or stalled or basis.shape[1] == size:
            return values[:count], basis[:, :count]
        if basis.shape[1] > DIRECTIONS * aim:
            basis = np.linalg.qr(basis[:, :2 * aim])[0]
            images = product(basis)
            continue
        # Finished components stay in the projection and need no correction.
        new = corrections(product, values[:aim][open_], residuals[:, open_], basis[:, :aim], INNER_STEPS)
        new = _orthonormal(new, basis)
        if not new.shape[1]:
            return values[:count], basis[:, :count]
        basis, images = np.hstack([basis, new]), np.hstack([images, product(new)])


def fit_components(vectors: DataFrame, size: int, count: int) -> Components:
    """The ``count`` leading components of the distinct ``vectors``, a table of one column with ``size`` longs a row.

    At least one row is needed. Components without variance are left out.
    """
    blocks = _blocks(vectors.distinct(), size)
    totals = summed(blocks, size, lambda m: np.append(m.sum(axis=0), len(m))).tolist()
    *sums, rows = totals
    mean = np.array(sums) / rows

    def product(directions: np.ndarray) -> np.ndarray:
        def multiplied(matrix: np.ndarray) -> np.ndarray:
            centred = matrix - mean
            return centred.T @ (centred @ directions)
        return summed(blocks, size, multiplied).reshape(directions.shape) / rows

    total = float(summed(blocks, size, lambda m: np.array([((m - mean) ** 2).sum()]))[0]) / rows
    variances, directions = leading_eigenvectors(product, size, count)
    real = variances > EXACT * total
    fit = Components(rows, sums, directions[:, real], variances[real], total, 0.0)
    width = int(real.sum())
    if width:
        middle = summed(blocks, size, lambda m: fit.whitened(m).sum(axis=0)) / rows

        def covariance(matrix: np.ndarray) -> np.ndarray:
            centred = fit.whitened(matrix) - middle
            return centred.T @ centred

        fit.identity_error = float(np.abs(summed(blocks, size, covariance).reshape(width, width) / rows - np.eye(width)).max())
    return fit


def whiten(vectors: DataFrame, count: int = 4, scale: int = 256, id_col: str = "vec_id",
           vector_col: str = "embedding") -> tuple[DataFrame, Components]:
    """Per usable row: the id, its vector in whole ``steps`` of ``1 / scale`` and the ``whitened`` components.

    Also returns the components, fitted to every distinct vector once. The covariance of
    ``whitened`` over the distinct vectors is the identity matrix.

    * rows whose vector is null or empty, holds a null or non-finite entry, or has another length than most are left out
    * repeated rows are returned each, and count once in the fit
    * fewer components come back where the vectors vary in fewer directions; an empty table has none
    * among components of equal variance, the directions are arbitrary but the same for all rows
    * other columns are ignored
    """
    rows = vectors.select(F.col(id_col).alias("id"), whole_numbers(F.col(vector_col), scale).alias("steps")).where("size(steps) > 0")
    sizes = rows.groupBy(F.size("steps").alias("size")).count().orderBy(F.desc("count"), "size").first()
    size = sizes["size"] if sizes else 1
    rows = rows.where(F.size("steps") == size)
    fit = (fit_components(rows.select("steps"), size, count) if sizes
           else Components(0, [0], np.zeros((1, 0)), np.zeros(0), 0.0, 0.0))

    def whitened(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = fit.whitened(batch.column("steps").flatten().to_numpy().reshape(-1, size))
            ends = np.arange(len(found) + 1, dtype=np.int32) * found.shape[1]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.ListArray.from_arrays(pa.array(ends), pa.array(found.ravel()))], ["id", "steps", "whitened"])

    kind = dict(rows.dtypes)["id"]
    return (rows.mapInArrow(whitened, f"id {kind}, steps array<long>, whitened array<double>")
            .withColumnRenamed("id", id_col), fit)
