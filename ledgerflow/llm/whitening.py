"""Whitened embeddings: leading components by contour integrals, scaled to unit variance.

Spark gathers sums and the covariance; only those, whose size depends on the number of dimensions and not on
the number of vectors, come to the driver. There a contour around an interval of eigenvalues filters a random
basis: the integral of complex shifted solves keeps just the eigenvectors inside. Rayleigh-Ritz extracts them,
and inertia counts of shifted matrices say how many there must be, so that none is missed.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerflow.llm.arrow import small_batches
from ledgerflow.llm.components import stored
from ledgerflow.session import ship_package

COMPONENTS = 8
#: Entries become whole numbers: so many steps to one, from this offset.
STEPS, OFFSET = 1024, 100_000
#: Points of the quadrature on half the contour, and the most times that a basis is filtered.
POINTS, ROUNDS = 12, 60


def inertia(matrix: np.ndarray) -> Callable[[np.ndarray], np.ndarray]:
    """How many eigenvalues of a symmetric matrix lie above each of some shifts.

    The matrix is made tridiagonal by reflections. By Sylvester's law the signs of the pivots of a shifted
    matrix then count its positive eigenvalues.
    """
    a = matrix.copy()
    for k in range(len(a) - 2):
        mirror = a[k + 1:, k].copy()
        mirror[0] += np.copysign(np.linalg.norm(mirror), mirror[0])
        if length := np.linalg.norm(mirror):
            mirror /= length
            a[k + 1:] -= 2 * np.outer(mirror, mirror @ a[k + 1:])
            a[:, k + 1:] -= 2 * np.outer(a[:, k + 1:] @ mirror, mirror)
    diagonal, beside = np.diag(a), np.append(0.0, np.diag(a, 1)) ** 2
    least = np.finfo(float).tiny ** 0.5 + np.finfo(float).eps ** 2 * np.abs(diagonal).max(initial=0)

    def above(shifts: np.ndarray) -> np.ndarray:
        pivot, count = np.ones(len(shifts)), np.zeros(len(shifts), np.int64)
        for own, link in zip(diagonal, beside):
            pivot = own - shifts - link / pivot
            pivot[np.abs(pivot) < least] = -least
            count += pivot > 0
        return count
    return above


def locate(above: Callable[[np.ndarray], np.ndarray], size: int, bound: float) -> np.ndarray:
    """All eigenvalues from the largest on, roughly, by bisection with inertia counts. None exceeds ``bound``."""
    low, high = np.full(size, -bound), np.full(size, bound)
    for _ in range(45):
        middle = (low + high) / 2
        over = above(middle) > np.arange(size)
        low, high = np.where(over, middle, low), np.where(over, high, middle)
    return (low + high) / 2


def inside(matrix: np.ndarray, low: float, high: float, count: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``count`` eigenvalues between ``low`` and ``high``, falling, and their unit eigenvectors in columns."""
    size, scale = len(matrix), np.abs(matrix).sum(1).max()
    basis = np.random.default_rng(0).standard_normal((size, min(size, 2 * count + 8)))
    nodes, weights = np.polynomial.legendre.leggauss(POINTS)
    arc = (high - low) / 2 * np.exp(0.5j * np.pi * (nodes + 1))
    shifted = [(low + high) / 2 * np.eye(size) + z * np.eye(size) - matrix for z in arc]
    best, found = np.inf, None
    for _ in range(ROUNDS):
        filtered = sum(w / 2 * (z * np.linalg.solve(s, basis)).real for w, z, s in zip(weights, arc, shifted))
        basis = np.linalg.qr(filtered)[0]
        values, turn = np.linalg.eigh(basis.T @ matrix @ basis)
        basis = basis @ turn
        off = np.linalg.norm(matrix @ basis - basis * values, axis=0)
        off[(values <= low) | (values >= high)] = np.inf
        chosen = np.argsort(off)[:count]
        error = off[chosen].max()
        if error < best:
            order = chosen[np.argsort(-values[chosen])]
            found = values[order], basis[:, order]
        if error <= 1e-11 * scale and error > best / 4:  # as exact as doubles allow
            return found
        best = min(best, error)
    if best > 1e-11 * scale:
        raise ArithmeticError(f"{count} eigenvalues are known to lie between {low} and {high}, but not all were found")
    return found


def components(matrix: np.ndarray, most: int = COMPONENTS) -> tuple[np.ndarray, np.ndarray]:
    """The largest eigenvalues of a covariance, falling, and their unit eigenvectors in columns.

    Eigenvalues that are zero but for rounding have no direction of their own and are left out.
    """
    bound = np.abs(matrix).sum(1).max(initial=0)
    if not bound:
        return np.zeros(0), np.zeros((len(matrix), 0))
    values = locate(inertia(matrix), len(matrix), bound * 1.01)
    most = min(most, int((values > 1e-12 * bound).sum()))
    gaps = values - np.append(values[1:], -bound)
    found, first, high = [], 0, bound * 1.02
    for k, gap in enumerate(gaps):
        # Intervals end in wide gaps; the last may have to end in a narrow one, but never between equal values.
        if gap > 0.1 * values[k] or k + 1 >= most and gap > 1e-9 * bound:
            low = values[k] - gap / 2
            found.append(inside(matrix, low, high, k + 1 - first))
            first, high = k + 1, low
            if first >= most:
                break
    return np.concatenate([v for v, _ in found])[:most], np.concatenate([v for _, v in found], axis=1)[:, :most]


def whole_numbers(column: pa.Array, size: int | None = None) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each length of vector (or just ``size``): the rows that have it and only finite entries, and these as whole numbers."""
    lengths = column.value_lengths().fill_null(0).to_numpy()
    entries = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64)  # nulls become NaN
    first = np.cumsum(lengths) - lengths
    for length in np.unique(lengths[lengths > 0]).tolist() if size is None else [size]:
        rows = np.flatnonzero(lengths == length)
        vectors = entries[first[rows][:, None] + np.arange(length)]
        finite = np.isfinite(vectors).all(1)
        yield rows[finite], np.floor(vectors[finite] * STEPS).astype(np.int64) + OFFSET


def gather(vectors: DataFrame, summed: Callable[[Iterator[pa.Array]], dict], kind: str) -> DataFrame:
    """Arrays that each task sums up by a whole number, added over all tasks: (key, place, total)."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = summed(batch.column(0) for batch in batches)
        for key, values in found.items():
            yield pa.RecordBatch.from_arrays([pa.array([key]), pa.array([values])], names=["key", "total"])

    parts = vectors.mapInArrow(run, f"key long, total array<{kind}>")
    return parts.select("key", F.posexplode("total").alias("place", "total")).groupBy("key", "place").agg(F.sum("total").alias("total"))


def covariance(vectors: DataFrame, n: int, mean: np.ndarray, basis: np.ndarray) -> np.ndarray:
    """Covariance of the vectors, centred and then projected on the columns of ``basis``."""
    def summed(columns: Iterator[pa.Array]) -> dict:
        total = np.zeros((basis.shape[1],) * 2)
        for column in columns:
            for _, x in whole_numbers(column, len(mean)):
                y = (x - mean) @ basis
                total += y.T @ y
        return dict(enumerate(total))

    found = np.zeros((basis.shape[1],) * 2)
    for row in gather(vectors, summed, "double").collect():
        found[row["key"], row["place"]] = row["total"] / n
    return (found + found.T) / 2


def whiten(vectors: DataFrame, vec_id: str = "vec_id", embedding: str = "embedding", most: int = COMPONENTS) -> DataFrame:
    """One row per vector and component: ``vec_id``, ``component`` (from 1, by falling variance), ``n``, ``deviation``,
    ``whitened``, ``explained`` and ``identity_error``.

    Entries are first turned into whole numbers x. ``deviation`` is the exact sum of (n * x - sum of all x) squared, or
    null beyond the largest long. ``explained`` is the component's part of all variance. ``identity_error`` is the largest
    difference of the whitened vectors' covariance, measured over all of them, from the identity.

    Vectors that are null or empty, hold nulls or entries that aren't finite, or have another length than most are left
    out. Repeated rows and ids count each. There are fewer components where the vectors vary in fewer directions, and no
    rows for an empty table or vectors that are all alike.
    """
    spark = vectors.sparkSession
    ship_package(spark)
    small_batches(spark)
    vectors = vectors.select(F.col(embedding).cast("array<double>").alias("embedding"), F.col(vec_id).alias("vec_id"))

    def summed(columns: Iterator[pa.Array]) -> dict:
        totals: dict = {}
        for column in columns:
            for rows, x in whole_numbers(column):
                totals[x.shape[1]] = totals.get(x.shape[1], 0) + np.append(x.sum(0), len(rows))
        return totals

    sums = stored(gather(vectors.select("embedding"), summed, "long"), "embedding_sums")
    common = sums.where("key = place").orderBy(F.desc("total"), F.desc("key")).first()
    n, size = (common["total"], common["key"]) if common else (0, 0)
    total = np.array([r["total"] for r in sums.where(F.col("key") == size).orderBy("place").collect()][:-1], np.int64)
    mean = total / max(n, 1)
    matrix = covariance(vectors.select("embedding"), n, mean, np.eye(size)) if n else np.zeros((0, 0))
    values, directions = components(matrix, most)
    basis = directions / np.sqrt(values)
    error = float(np.abs(covariance(vectors.select("embedding"), n, mean, basis) - np.eye(len(values))).max()) if len(values) else 0.0
    explained = values / max(np.trace(matrix), np.finfo(float).tiny)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        k = len(values)
        for batch in batches:
            for rows, x in whole_numbers(batch.column(0), size) if k else ():
                off = n * x - total
                beyond = (off.astype(float) ** 2).sum(1) >= 2.0**63
                yield pa.RecordBatch.from_arrays([
                    batch.column(1).take(pa.array(np.repeat(rows, k))), pa.array(np.tile(np.arange(1, k + 1, dtype=np.int32), len(rows))),
                    pa.array(np.full(len(rows) * k, n)), pa.array(np.repeat((off * off).sum(1), k), mask=np.repeat(beyond, k)),
                    pa.array(((x - mean) @ basis).ravel()), pa.array(np.tile(explained, len(rows))), pa.array(np.full(len(rows) * k, error))],
                    names=["vec_id", "component", "n", "deviation", "whitened", "explained", "identity_error"])

    kind = vectors.schema["vec_id"].dataType.simpleString()
    return vectors.mapInArrow(run, f"vec_id {kind}, component int, n long, deviation long, whitened double, explained double, identity_error double")
