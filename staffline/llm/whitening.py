"""Whitening of embeddings along their strongest principal components.

The covariance matrix is never formed. A block of directions is improved by Chebyshev
polynomials of the covariance, which leave the wanted end of the spectrum large and damp the
rest; each degree costs one pass over the vectors. Between polynomials the block
is made orthonormal (QR) and turned to the best eigenvectors inside it (Rayleigh-Ritz), until
the residuals certify them. The driver holds only the block.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .common import saved, slices

COMPONENTS = 16
# Directions carried for each wanted one; more of them need fewer passes.
BLOCK_FACTOR = 3
# Residual at which an eigenvector counts as exact, as a share of the largest eigenvalue.
TOLERANCE = 1e-13
# A polynomial may enlarge the strongest direction this much before the block is made orthonormal again.
GROWTH = 1e8
MAX_ROUNDS = 200


@dataclass
class Whitening:
    """A fitted transformation: sums and number of the vectors, components as columns, eigenvalues, trace."""

    n: int
    sums: np.ndarray
    components: np.ndarray
    eigenvalues: np.ndarray
    trace: float
    identity_error: float


def matrix(column: pa.ListArray) -> np.ndarray:
    """A column of equally long lists, one row each."""
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def centred(x: np.ndarray, n: int, sums: np.ndarray) -> np.ndarray:
    """``x - sums / n``, subtracted in whole numbers so that a large common offset costs no precision."""
    whole, rest = np.divmod(sums, n)
    return (x - whole) - rest / n


def column_sums(points: DataFrame) -> tuple[int, np.ndarray]:
    """Number of vectors and exact sums of each dimension."""
    def add(batches):
        n, sums = 0, 0
        for batch in slices(batches, 1024):
            x = matrix(batch.column("x"))
            n, sums = n + len(x), sums + x.sum(axis=0)
        if n:
            yield pa.RecordBatch.from_pydict({"i": np.arange(-1, len(sums)), "s": np.r_[n, sums]})

    rows = sorted(points.select("x").mapInArrow(add, "i bigint, s bigint").groupBy("i").agg(F.sum("s")).collect())
    totals = np.array([r[1] for r in rows] or [0], np.int64)
    return int(totals[0]), totals[1:]


def covariance_product(points: DataFrame, n: int, sums: np.ndarray) -> Callable[[np.ndarray], np.ndarray]:
    """``q -> V q`` for the covariance V of ``points``, in one pass over them; V itself is not built."""
    def apply(q: np.ndarray) -> np.ndarray:
        names = [f"c{j}" for j in range(q.shape[1])]

        def multiply(batches):
            total = None
            for batch in slices(batches, 1024):
                x = centred(matrix(batch.column("x")), n, sums)
                part = x.T @ (x @ q)
                total = part if total is None else total + part
            if total is not None:
                yield pa.RecordBatch.from_arrays([pa.array(range(len(total))), *map(pa.array, total.T)], names=["i", *names])

        parts = points.select("x").mapInArrow(multiply, "i bigint, " + ", ".join(f"{c} double" for c in names))
        rows = sorted(parts.groupBy("i").agg(*[F.sum(c) for c in names]).collect())
        return np.array([r[1:] for r in rows]) / n

    return apply


def variance_sum(points: DataFrame, n: int, sums: np.ndarray) -> float:
    """Trace of the covariance."""
    def add(batches):
        yield pa.RecordBatch.from_pydict({"s": [float(sum(np.square(centred(matrix(b.column("x")), n, sums)).sum()
                                                          for b in slices(batches, 1024)))]})

    return points.select("x").mapInArrow(add, "s double").agg(F.sum("s")).first()[0] / n


def spectrum_floor(product: Callable, dimensions: int, rng: np.random.Generator, steps: int = 10) -> float:
    """An estimate from below of the smallest eigenvalue, by a few Lanczos steps. It decides about speed only."""
    basis, alphas, betas = [rng.standard_normal(dimensions)], [], []
    basis[0] /= np.linalg.norm(basis[0])
    for _ in range(min(steps, dimensions)):
        w = product(basis[-1][:, None])[:, 0]
        alphas.append(basis[-1] @ w)
        for _ in range(2):
            for b in basis:
                w = w - (b @ w) * b
        betas.append(np.linalg.norm(w))
        if betas[-1] <= 1e-9 * max(map(abs, alphas)):
            break
        basis.append(w / betas[-1])
    values, vectors = np.linalg.eigh(np.diag(alphas) + np.diag(betas[:len(alphas) - 1], 1) + np.diag(betas[:len(alphas) - 1], -1))
    return max(float(values[0] - betas[-1] * abs(vectors[-1, 0])), 0.0)


def strongest_components(product: Callable, dimensions: int, wanted: int, seed: int = 0) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The ``wanted`` largest eigenvalues of a symmetric, non-negative operator, their unit vectors ``q``, and ``V q``."""
    rng = np.random.default_rng(seed)
    width = min(dimensions, BLOCK_FACTOR * wanted)
    q = np.linalg.qr(rng.standard_normal((dimensions, width)))[0]
    floor = spectrum_floor(product, dimensions, rng) if width < dimensions else 0.0
    best = None
    for _ in range(MAX_ROUNDS):
        image = product(q)
        inner = q.T @ image
        values, turn = np.linalg.eigh((inner + inner.T) / 2)
        values, turn = values[::-1], turn[:, ::-1]
        q, image = q @ turn, image @ turn
        largest = max(values[0], 0.0)
        residual = np.abs(image - q * values)[:, :wanted].max()
        if best is None or residual < best[0]:
            best, since = (residual, values[:wanted], q[:, :wanted], image[:, :wanted]), 0
        else:
            since += 1
        # Rounding sets a floor to the residual; once it is reached, more passes change nothing.
        if residual <= TOLERANCE * largest or width == dimensions or (since >= 3 and best[0] <= 1e3 * TOLERANCE * largest):
            return best[1:]
        # Damp [floor, smallest value in the block]; the polynomial grows outside.
        low, high = min(floor, values[-1] * (1 - 1e-6)), values[-1]
        centre, half = (high + low) / 2, max((high - low) / 2, 1e-12 * largest)
        degree = max(1, int(np.arccosh(GROWTH) / np.arccosh(max((largest - centre) / half, 1 + 1e-9))))
        scale = half / (largest - centre)
        before, now, first = q, (image - centre * q) * (scale / half), scale
        for _ in range(min(degree, 20) - 1):
            following = 1 / (2 / first - scale)
            before, now = now, (product(now) - centre * now) * (2 * following / half) - scale * following * before
            scale = following
        q = np.linalg.qr(now)[0]
    raise ArithmeticError("the components did not converge")


def fit_whitening(points: DataFrame, components: int = COMPONENTS) -> Whitening | None:
    """Fit on the distinct vectors of ``x`` (equally long lists of long); None without any.

    Components along which the vectors do not vary are left out, so fewer than asked for may come back.
    """
    # Equal vectors are merged before they are moved, so a vector that fills the table is no burden.
    points = saved(points.select("x").distinct(), "distinct-vectors")
    n, sums = column_sums(points)
    if not n:
        return None
    trace = variance_sum(points, n, sums)
    product = covariance_product(points, n, sums)
    values, q, image = strongest_components(product, len(sums), min(components, len(sums)))
    varies = values > 1e-12 * max(trace, 1e-300)
    values, q, image = values[varies], q[:, varies], image[:, varies]
    spread = (q.T @ image) / np.sqrt(np.outer(values, values))
    error = float(np.abs(spread - np.eye(len(values))).max()) if len(values) else 0.0
    return Whitening(n, sums, q, values, trace, error)


def whiten(vectors: DataFrame, fitted: Whitening | None) -> DataFrame:
    """One row per vector and component: ``vec_id``, ``component`` (from 1), ``n``, ``deviation``, ``whitened``, ``explained``, ``identity_error``.

    ``deviation`` is the exact sum of squares of ``n * x - sums``, null where a long cannot hold it.
    """
    id_type = vectors.schema["vec_id"].dataType.simpleString()

    def project(batches):
        f = fitted
        scaled = f.components / np.sqrt(f.eigenvalues)
        k = len(f.eigenvalues)
        for batch in slices(batches, 1024):
            x = matrix(batch.column("x"))
            from_mean = f.n * x - f.sums
            too_large = np.square(from_mean.astype(float)).sum(axis=1) >= 2.0 ** 63
            ids = batch.column("vec_id").take(pa.array(np.repeat(np.arange(len(x)), k)))
            yield pa.RecordBatch.from_arrays(
                [ids, pa.array(np.tile(np.arange(1, k + 1, dtype=np.int32), len(x))), pa.array(np.full(len(x) * k, f.n)),
                 pa.array(np.repeat(np.square(from_mean).sum(axis=1), k), mask=np.repeat(too_large, k)),
                 pa.array((centred(x, f.n, f.sums) @ scaled).ravel()), pa.array(np.tile(f.eigenvalues / f.trace, len(x))),
                 pa.array(np.full(len(x) * k, f.identity_error))],
                names=["vec_id", "component", "n", "deviation", "whitened", "explained", "identity_error"])

    usable = vectors.select("vec_id", "x") if fitted and len(fitted.eigenvalues) else vectors.select("vec_id", "x").limit(0)
    return usable.mapInArrow(project, f"vec_id {id_type}, component int, n bigint, deviation bigint, whitened double, "
                                      "explained double, identity_error double")


def on_grid(embeddings: DataFrame, steps: int, offset: int = 0) -> DataFrame:
    """Usable vectors as whole numbers: ``vec_id`` and ``x``, each entry ``floor(steps * entry) + offset``.

    Vectors that are null, empty, or hold null or non-finite entries are left out, and so are
    those whose length is not the commonest (the longer of two equally common). Repeated rows stay.
    """
    entries = F.transform("embedding", lambda v: v.cast("double"))
    finite = F.forall("v", lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf")))
    usable = embeddings.select("vec_id", entries.alias("v")).filter(F.size("v") > 0).filter(finite)
    length = usable.groupBy(F.size("v").alias("length")).count().orderBy(F.desc("count"), F.desc("length")).first()
    return (usable.filter(F.size("v") == (length["length"] if length else 0))
            .select("vec_id", F.transform("v", lambda v: F.floor(v * steps) + offset).alias("x")))


def whitened_embeddings(embeddings: DataFrame, steps: int = 64, offset: int = 0, components: int = COMPONENTS) -> DataFrame:
    """Every usable vector of ``vec_id`` and ``embedding``, whitened; see :func:`on_grid` and :func:`whiten`.

    An empty table, or one whose vectors are all equal, gives no rows.
    """
    points = on_grid(embeddings, steps, offset)
    return whiten(points, fit_whitening(points, components))
