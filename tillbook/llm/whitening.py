"""Whitening of embeddings by their leading principal components, found with the Jacobi-Davidson method.

The covariance matrix is never formed. Tasks multiply centred vectors with a few directions at a time, and
the driver keeps only these directions: it takes the best ones within the space searched so far
(Rayleigh-Ritz), asks for a correction of each by solving the projected correction equation with MINRES,
and widens the space by the corrections, until the residuals are down to rounding errors.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.session import ensure_checkpoint_dir

#: Integer components lie below this size and fit 32 bits.
LARGEST = 1 << 31
#: Vectors that are stored together in one row.
ROWS = 1 << 12
#: Steps of MINRES for one correction at most, and rounds of corrections at most.
INNER, OUTER = 4, 60
#: Directions that are corrected at a time, for each that is wanted.
WIDER = 4
#: Distinct vectors that one task multiplies in each pass.
TASK_ROWS = 1 << 16

Batches = Iterator[pa.RecordBatch]
Product = Callable[[np.ndarray], np.ndarray]


def minres(product: Product, right: np.ndarray, steps: int, reduction: float) -> np.ndarray:
    """Approximate solutions of symmetric systems, one for each column of ``right``; a product serves all columns."""
    norm = np.linalg.norm(right, axis=0)
    left, beta = norm.copy(), np.zeros_like(norm)
    old, v = np.zeros_like(right), right / np.where(norm > 0, norm, 1)
    c0, c1, s0, s1 = np.ones_like(norm), np.ones_like(norm), np.zeros_like(norm), np.zeros_like(norm)
    w0, w1, x = np.zeros_like(right), np.zeros_like(right), np.zeros_like(right)
    for _ in range(steps):
        image = product(v)
        alpha = (v * image).sum(axis=0)
        u = image - alpha * v - beta * old
        following = np.linalg.norm(u, axis=0)
        r0 = c1 * alpha - c0 * s1 * beta
        r1 = np.hypot(r0, following)
        r1 = np.where(r1 > 0, r1, 1)
        w = (v - s0 * beta * w0 - (s1 * alpha + c0 * c1 * beta) * w1) / r1
        c0, s0, c1, s1 = c1, s1, r0 / r1, following / r1
        x += c1 * left * w
        left = -s1 * left
        if (np.abs(left) <= reduction * norm).all():
            break
        old, v, beta, w0, w1 = v, u / np.where(following > 0, following, 1), following, w1, w
    return x


def _orthonormal(new: np.ndarray, *others: np.ndarray) -> np.ndarray:
    """The part of ``new`` that is orthogonal to ``others``, as orthonormal columns; what is left of others is dropped."""
    known = np.hstack(others)
    scale = np.linalg.norm(new, axis=0)
    new = new[:, scale > 0] / scale[scale > 0]
    kept = np.empty((len(new), 0))
    for column in new.T:
        for _ in range(3):
            column = column - known @ (known.T @ column) - kept @ (kept.T @ column)
            length = np.linalg.norm(column)
            if length < 1e-10:
                break
            column = column / length
        else:
            kept = np.column_stack((kept, column))
    return kept


def leading_eigenvectors(product: Product, size: int, count: int, space: int = 96) -> tuple[np.ndarray, np.ndarray]:
    """(eigenvalues, eigenvectors as columns) of a symmetric positive semidefinite matrix, largest first.

    ``product`` multiplies the matrix with the columns of an array. An eigenvector is locked once its residual
    is down to rounding errors, or falls no further; ``space`` bounds the directions kept at a time.
    """
    count = min(count, size)
    locked, values = np.empty((size, 0)), []
    basis = _orthonormal(np.random.default_rng(1).standard_normal((size, min(size, 4 * count))), locked)
    images = product(basis)
    best, largest = [np.inf] * count, 0.0
    for turn in range(OUTER):
        theta, turned = np.linalg.eigh((basis.T @ images + images.T @ basis) / 2)
        theta, turned = theta[::-1], turned[:, ::-1]
        basis, images = basis @ turned, images @ turned
        largest = max([largest, *theta[:1]])
        while len(values) < count and basis.shape[1]:
            error = np.linalg.norm(images[:, 0] - theta[0] * basis[:, 0] - locked @ (locked.T @ images[:, 0]))
            number, full = len(values), basis.shape[1] + len(values) == size
            settled = error <= 1e-10 * largest and error > best[number] / 4
            best[number] = min(best[number], error)
            if error > 4e-15 * largest and not settled and not (full and turn):
                break
            locked, values = np.column_stack((locked, basis[:, 0])), [*values, theta[0]]
            basis, images, theta = basis[:, 1:], images[:, 1:], theta[1:]
        if len(values) == count or not basis.shape[1]:
            break
        # A product costs a pass over the data, however many directions it serves, so further ones are corrected too.
        wanted = min(WIDER * count, basis.shape[1])
        if basis.shape[1] + wanted > space:
            basis, images, theta = (x[..., : WIDER * count] for x in (basis, images, theta))
        near, shift = np.column_stack((locked, basis[:, :wanted])), theta[:wanted]

        def projected(t: np.ndarray, near: np.ndarray = near, shift: np.ndarray = shift) -> np.ndarray:
            t = t - near @ (near.T @ t)
            t = product(t) - shift * t
            return t - near @ (near.T @ t)

        residuals = images[:, :wanted] - basis[:, :wanted] * shift
        residuals -= near @ (near.T @ residuals)
        new = _orthonormal(minres(projected, -residuals, INNER, 2.0 ** -(turn + 2)), locked, basis)
        if not new.shape[1]:
            new = _orthonormal(np.random.default_rng(turn + 2).standard_normal((size, wanted)), locked, basis)
        basis, images = np.column_stack((basis, new)), np.column_stack((images, product(new)))
    order = np.argsort(-np.array(values), kind="stable")
    return np.array(values)[order], locked[:, order]


def _blocks(batches: Batches) -> Batches:
    """Vectors of 32-bit integers, many in one row."""
    for batch in batches:
        for at in range(0, len(batch), ROWS):
            yield pa.record_batch([pa.array([batch.column(0).slice(at, ROWS).flatten().to_numpy().astype(np.int32).tobytes()])], ["block"])


def _task_sums(batches: Batches, size: int, of: Callable[[np.ndarray], np.ndarray]) -> Batches:
    """(item, total): the sum of what ``of`` makes of each block, over the blocks of a task."""
    total = None
    for batch in batches:
        for block in batch.column(0):
            own = of(np.frombuffer(block.as_buffer(), np.int32).reshape(-1, size)).ravel()
            total = own if total is None else total + own
    if total is not None:
        yield pa.record_batch([pa.array(np.arange(len(total))), pa.array(total)], ["item", "total"])


def _summed(blocks: DataFrame, size: int, of: Callable[[np.ndarray], np.ndarray], kind: str) -> list:
    """The sum of ``of`` over all blocks; no more numbers reach the driver than one block gives."""
    parts = blocks.mapInArrow(partial(_task_sums, size=size, of=of), f"item long, total {kind}")
    total = F.col("total").cast("decimal(38,0)") if kind == "long" else F.col("total")
    return [r["total"] for r in parts.groupBy("item").agg(F.sum(total).alias("total")).orderBy("item").collect()]


def _counts(x: np.ndarray) -> np.ndarray:
    return np.append(x.sum(axis=0, dtype=np.int64), len(x))


def _centred_product(x: np.ndarray, mean: np.ndarray, directions: np.ndarray) -> np.ndarray:
    centred = x - mean
    return centred.T @ (centred @ directions)


def _squares(x: np.ndarray, mean: np.ndarray) -> np.ndarray:
    return np.array([((x - mean) ** 2).sum()])


def _outer(x: np.ndarray, mean: np.ndarray, directions: np.ndarray) -> np.ndarray:
    z = (x - mean) @ directions
    return z.T @ z


def _deviations(x: np.ndarray, n: int, sums: list[int]) -> list[int | None]:
    """Per vector the sum of (n * x - sum) ** 2, exact; null if it exceeds 64 bits."""
    bound = max((n * LARGEST + abs(s)) ** 2 for s in sums) * len(sums)
    near = max((n * int(np.abs(x).max(initial=0)) + abs(s)) ** 2 for s in sums) * len(sums)
    if min(bound, near) < 1 << 63:
        return ((n * x.astype(np.int64) - np.array(sums, np.int64)) ** 2).sum(axis=1).tolist()
    exact = ((n * x.astype(object) - np.array(sums, object)) ** 2).sum(axis=1)
    return [v if v < 1 << 63 else None for v in exact]


def _projected_rows(batches: Batches, n: int, sums: list[int], mean: np.ndarray, directions: np.ndarray) -> Batches:
    count = directions.shape[1]
    for batch in batches:
        if not len(batch):
            continue
        x = batch.column(1).flatten().to_numpy().reshape(len(batch), -1)
        deviation = pa.array(_deviations(x, n, sums), pa.int64())
        row = pa.array(np.repeat(np.arange(len(batch)), count))
        component = np.tile(np.arange(1, count + 1, dtype=np.int32), len(batch))
        yield pa.record_batch([batch.column(0).take(row), pa.array(component), deviation.take(row), pa.array(((x - mean) @ directions).ravel())], ["vec_id", "component", "deviation", "whitened"])


def whiten(vectors: DataFrame, components: int = 4, scale: int = 256, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """(vec_id, component, n, deviation, whitened, explained, identity_error) per vector and leading component.

    An entry c counts as the integer floor(scale * c). Mean and covariance (divisor n) are those of the ``n``
    distinct integer vectors. Components are numbered by falling eigenvalue; ``whitened`` is the centred vector's
    coordinate along the component in units of its standard deviation, and ``explained`` the component's share of
    all variance. ``deviation`` is n squared times the vector's squared distance from the mean, an exact integer (null
    beyond 64 bits). ``identity_error`` is the largest difference between the covariance of all whitened distinct
    vectors and the identity matrix.

    Vectors that are null, empty or hold a null or non-finite entry are left out, as are those with a scaled entry
    of 2 ** 31 or more and those of another length than most (of equally frequent lengths the smallest counts).
    Components without variance have no rows, so a table with fewer than two distinct vectors gives an empty result.
    Repeated rows and null ids are kept.
    """
    spark = vectors.sparkSession
    ensure_checkpoint_dir(spark)
    rows = vectors.select(F.col(id_col).cast("long").alias("vec_id"), F.col(vector_col).cast("array<double>").alias("v"))
    rows = rows.where(f"size(v) > 0 AND forall(v, c -> c IS NOT NULL AND NOT isnan(c) AND abs(c) * {scale} < {LARGEST - 1}D)")
    lengths = rows.groupBy(F.size("v").alias("size")).count().orderBy(F.desc("count"), "size").first()
    columns = "vec_id long, component int, n long, deviation long, whitened double, explained double, identity_error double"
    if lengths is None:
        return spark.createDataFrame([], columns)
    size = lengths["size"]
    whole = rows.where(F.size("v") == size).select("vec_id", F.expr(f"transform(v, c -> CAST(floor({scale}D * c) AS INT))").alias("x"))
    tasks = -(-lengths["count"] // TASK_ROWS)
    blocks = whole.select("x").distinct().coalesce(tasks).mapInArrow(_blocks, "block binary").checkpoint()
    *sums, n = map(int, _summed(blocks, size, _counts, "long"))
    mean = np.array([s / n for s in sums])

    def product(directions: np.ndarray) -> np.ndarray:
        return np.array(_summed(blocks, size, partial(_centred_product, mean=mean, directions=directions), "double")).reshape(directions.shape) / n

    variance = _summed(blocks, size, partial(_squares, mean=mean), "double")[0] / n
    if not variance:
        return spark.createDataFrame([], columns)
    values, directions = leading_eigenvectors(product, size, components)
    real = values > 1e-13 * variance
    values, scaled = values[real], directions[:, real] / np.sqrt(values[real])
    spread = np.array(_summed(blocks, size, partial(_outer, mean=mean, directions=scaled), "double")).reshape(len(values), -1) / n
    explained = F.array(*(F.lit(float(v / variance)) for v in values))
    placed = whole.mapInArrow(partial(_projected_rows, n=n, sums=sums, mean=mean, directions=scaled), "vec_id long, component int, deviation long, whitened double")
    return placed.select(
        "vec_id",
        "component",
        F.lit(n).cast("long").alias("n"),
        "deviation",
        "whitened",
        F.element_at(explained, F.col("component")).alias("explained"),
        F.lit(float(np.abs(spread - np.eye(len(values))).max())).alias("identity_error"),
    )
