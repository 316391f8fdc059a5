"""Whitening of embeddings: directions without correlation, each of variance one.

The covariance of all vectors is summed on the cluster, centred before it is multiplied. Its
eigenvectors come from spectral divide and conquer. The polar factor of the
covariance, shifted by a number between its eigenvalues, is the sign of each; so half its sum with the
identity projects on the part above the shift. The covariance is cut into that part and the
rest, and each is split the same way until single components are left. The
polar factor comes from the dynamically weighted Halley iteration (QDWH), which
needs no inverse of an ill-conditioned matrix. Only matrices of the vectors' dimensions
reach the driver, and a matrix of as many rows goes back to the tasks.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from auditflow.llm.common import summed

SEED = 11
COMPONENTS = 8
# Largest whole number whose sums and products still fit 64 bits with room to spare.
SAFE = 2**62


def scaled_components(vector: Column, scale: int = 1024, shift: int = 100_000) -> Column:
    """``floor(scale * c) + shift`` of each entry as long; null if the vector or any entry is null or not finite."""
    whole = F.transform(vector, lambda c: F.floor(F.lit(float(scale)) * c.cast("double")) + F.lit(shift).cast("long"))
    return F.when(F.forall(vector, lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf"))), whole)


def polar_factor(matrix: np.ndarray) -> np.ndarray:
    """The orthogonal factor of a symmetric matrix: its eigenvectors with the signs of the eigenvalues."""
    x = matrix / np.linalg.norm(matrix)
    size, one = len(x), np.eye(len(x))
    # ``low`` bounds the smallest singular value from below; with each step it nears one.
    low = np.finfo(float).eps
    for _ in range(20):
        root = np.cbrt(4 * (1 - low**2) / low**4)
        a = np.sqrt(1 + root) + np.sqrt(8 - 4 * root + 8 * (2 - low**2) / (low**2 * np.sqrt(1 + root))) / 2
        b = (a - 1) ** 2 / 4
        c = a + b - 1
        if c > 100:
            q, _ = np.linalg.qr(np.vstack([np.sqrt(c) * x, one]))
            step = q[:size] @ q[size:].T / np.sqrt(c)
        else:
            step = np.linalg.solve(one + c * (x.T @ x), x.T).T
        new = b / c * x + (a - b / c) * step
        new = (new + new.T) / 2
        low = min(1.0, low * (a + b * low**2) / (1 + c * low**2))
        moved, x = np.linalg.norm(new - x), new
        if 1 - low < 1e-15 and moved < 1e-10:
            break
    return x


def invariant_bases(matrix: np.ndarray, shift: float) -> tuple[np.ndarray, np.ndarray] | None:
    """Bases of the parts with eigenvalues above and below ``shift``; nothing if one is empty or an eigenvalue is too near."""
    size, scale = len(matrix), np.linalg.norm(matrix)
    projector = (polar_factor(matrix - shift * np.eye(size)) + np.eye(size)) / 2
    above = round(np.trace(projector))
    if not 0 < above < size:
        return None
    basis = np.random.default_rng(SEED).normal(size=(size, above))
    for _ in range(3):
        both, _ = np.linalg.qr(projector @ basis, mode="complete")
        basis, rest = both[:, :above], both[:, above:]
        if np.linalg.norm(rest.T @ matrix @ basis) <= 10 * size * np.finfo(float).eps * scale:
            return basis, rest
    return None


def eigen(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Falling eigenvalues of a symmetric matrix and its unit eigenvectors, as columns."""
    found: list[tuple[float, np.ndarray]] = []
    least = len(matrix) * np.finfo(float).eps * np.linalg.norm(matrix)
    parts = [(matrix, np.eye(len(matrix)))]
    while parts:
        part, basis = parts.pop()
        middle = np.diag(part)
        if np.linalg.norm(part - np.diag(middle)) <= least:
            found += [(value, basis[:, at]) for at, value in enumerate(middle)]
            continue
        # The mean lies between the eigenvalues; the others help where one lies on it, or nearly.
        spread = np.linalg.norm(part - middle.mean() * np.eye(len(part)))
        shifts = [np.median(middle), middle.mean(), *(middle.mean() + spread * k / 64 / len(part) for k in (1, -1, 2, -2, 5, -5, 11, -11))]
        bases = next(filter(None, (invariant_bases(part, shift) for shift in shifts)), None)
        if bases is None:
            raise ArithmeticError("no shift parts the eigenvalues")
        for own in bases:
            block = own.T @ part @ own
            parts.append(((block + block.T) / 2, basis @ own))
    found.sort(key=lambda one: -one[0])
    return np.array([value for value, _ in found]), np.array([vector for _, vector in found]).T.reshape(len(matrix), -1)


@dataclass
class Whitening:
    """``n`` vectors with the exact ``sums`` of each dimension; ``values`` and ``directions`` of their covariance."""

    n: int
    sums: list[int]
    values: np.ndarray
    directions: np.ndarray

    def centred(self, vectors: np.ndarray) -> np.ndarray:
        whole = np.array([total // self.n for total in self.sums], dtype=np.int64)
        rest = np.array([total % self.n / self.n for total in self.sums])
        return (vectors - whole) - rest

    def explained(self) -> np.ndarray:
        """Each component's part of the whole variance; zeros if there is none."""
        total = self.values.sum()
        return self.values / total if total > 0 else np.zeros(len(self.values))

    def projection(self, components: int) -> np.ndarray:
        """Matrix from centred vectors to whitened ones; not a number for directions without variance."""
        values = self.values[:components]
        real = values > len(self.values) * np.finfo(float).eps * max(self.values[0], 0)
        return self.directions[:, :components] / np.sqrt(np.where(real, values, np.nan))

    def deviations(self, vectors: np.ndarray) -> list[int | None]:
        """Exact sum of ``(n * x - sum)**2`` over each vector; nothing where that exceeds 64 bits."""
        most = self.n * int(np.abs(vectors).max(initial=0)) + max(map(abs, self.sums))
        exact = np.int64 if most < SAFE else object
        apart = vectors.astype(exact) * self.n - np.array(self.sums, dtype=exact)
        if int(np.abs(apart).max(initial=0)) ** 2 * len(self.sums) >= SAFE:
            apart = apart.astype(object)
        return [total if total < 2**63 else None for total in map(int, (apart * apart).sum(axis=1))]


def stacked(vectors: pa.Array) -> np.ndarray:
    """Vectors of one length as the rows of a matrix."""
    return vectors.flatten().to_numpy(zero_copy_only=False).reshape(len(vectors), -1)


def _summed(vectors: DataFrame, size: int, term: Callable[[np.ndarray], np.ndarray], kind: type) -> np.ndarray:
    """Sum of ``term`` over blocks of vectors; ``size`` numbers."""

    def partial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(size, dtype=kind)
        for batch in batches:
            if batch.num_rows:
                total += term(stacked(batch.column(0)))
        yield pa.RecordBatch.from_pydict({"sums": [total.tobytes()]})

    return summed(vectors.mapInArrow(partial, "sums binary"), size, kind)


def usable(vectors: DataFrame) -> DataFrame:
    """Rows whose ``vector`` is neither null nor empty and has the length that most have (of equally common ones the largest)."""
    filled = vectors.where(F.size("vector") > 0)
    common = filled.groupBy(F.size("vector").alias("length")).count().orderBy(F.desc("count"), F.desc("length")).first()
    return filled.where(F.size("vector") == (common["length"] if common else 0))


def fit_whitening(vectors: DataFrame) -> Whitening | None:
    """Whitening of all rows of ``vectors``, whose ``vector`` holds whole numbers and has one length; nothing without rows."""
    first = vectors.select(F.size("vector")).first()
    if first is None:
        return None
    size, vector = first[0], vectors.select("vector")
    totals = _summed(vector, size + 1, lambda x: np.append(x.sum(axis=0), len(x)), np.int64)
    model = Whitening(int(totals[-1]), [int(total) for total in totals[:-1]], np.zeros(0), np.zeros((0, 0)))

    def products(x: np.ndarray) -> np.ndarray:
        apart = model.centred(x)
        return (apart.T @ apart).ravel()

    covariance = _summed(vector, size * size, products, np.float64).reshape(size, size) / model.n
    values, directions = eigen(covariance)
    return Whitening(model.n, model.sums, np.maximum(values, 0), directions)


def identity_error(vectors: DataFrame, model: Whitening, components: int = COMPONENTS) -> float:
    """Largest difference between the covariance of the whitened vectors and the identity, over directions with variance."""
    projection = model.projection(components)
    projection = projection[:, ~np.isnan(projection).any(axis=0)]
    size = projection.shape[1]

    def products(x: np.ndarray) -> np.ndarray:
        white = model.centred(x) @ projection
        return (white.T @ white).ravel()

    found = _summed(vectors.select("vector"), size * size, products, np.float64).reshape(size, size) / model.n
    return float(np.abs(found - np.eye(size)).max(initial=0))


def whiten(vectors: DataFrame, model: Whitening, components: int = COMPONENTS) -> DataFrame:
    """``vec_id``, ``deviation`` and ``whitened``, its first components, for every row of ``vectors``.

    ``deviation`` is the exact sum of ``(n * x - sum)**2`` over the dimensions, null beyond 64 bits. A
    component without variance is null. Repeated rows each count and each return.
    """
    projection = model.projection(components)

    def white(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            x = stacked(batch.column(1))
            found = model.centred(x) @ projection
            flat = pa.array(found.ravel(), mask=np.isnan(found.ravel()))
            lists = pa.ListArray.from_arrays(np.arange(len(x) + 1, dtype=np.int32) * found.shape[1], flat)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(model.deviations(x), pa.int64()), lists], ["vec_id", "deviation", "whitened"])

    kind = vectors.schema["vec_id"].dataType.simpleString()
    return vectors.select("vec_id", "vector").mapInArrow(white, f"vec_id {kind}, deviation long, whitened array<double>")
