"""Whitening of embeddings by their leading principal components.

Coordinates become whole numbers, so their sums and products over all vectors are exact and do not depend on
how the table is split. The covariance is reduced to three diagonals; counting the negative pivots of its LDLT
factors after a shift tells how many eigenvalues lie below that shift. The counts slice the spectrum until each
leading eigenvalue stands alone, Rayleigh quotient iteration then converges to it, and a last count certifies
its number.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources.tables import read_table
from .frames import written

STEPS = 1024
OFFSET = 100_000
EXACT = 1 << 53  # whole numbers up to here are exact as doubles


def finite_vectors(table: DataFrame, id_column: str, vector_column: str) -> DataFrame:
    """``(id, vector)`` of the rows whose vector is neither null nor holds a null, NaN or infinite entry."""
    entry_ok = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))
    vector = F.col(vector_column).cast("array<double>")
    return (table.select(F.col(id_column).alias("id"), vector.alias("vector"))
            .where(F.col("vector").isNotNull() & F.coalesce(F.forall("vector", entry_ok), F.lit(False))))


def whole_numbers(vectors: pd.Series, width: int) -> np.ndarray:
    """One row of ``floor(1024 c) + 100000`` per vector; a vector shorter than ``width`` is filled up with zeros."""
    table = np.zeros((len(vectors), width))
    for row, vector in zip(table, vectors):
        row[:len(vector)] = vector
    return np.floor(table * STEPS).astype(np.int64) + OFFSET


def _products(x: np.ndarray) -> np.ndarray:
    """``x.T @ x`` for whole numbers, exact as Python integers; doubles do the work where they hold every sum."""
    if len(x) * int(np.abs(x).max(initial=0)) ** 2 < EXACT:
        return (x.astype(float).T @ x.astype(float)).astype(np.int64).astype(object)
    return x.astype(object).T @ x.astype(object)


@dataclass
class Moments:
    """Exact sums over all ``n`` vectors: ``sums`` per dimension and ``scatter``, that is n^2 times the covariance."""

    n: int
    sums: list[int]
    scatter: list[list[int]]

    def covariance(self) -> np.ndarray:
        size = len(self.sums)
        return np.array([[float(Fraction(v, self.n ** 2)) for v in row] for row in self.scatter]).reshape(size, size)


def moments(vectors: DataFrame) -> Moments:
    """Exact moments of the ``vector`` column in two passes, the second around the rounded means of the first.

    Every task adds up its own rows; what is shuffled is one number per task and pair of dimensions.
    """
    width = vectors.agg(F.max(F.size("vector"))).first()[0] or 0

    def add_up(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        count, total = 0, np.zeros(width, object)
        for frame in frames:
            count += len(frame)
            total += whole_numbers(frame["vector"], width).astype(object).sum(axis=0)
        yield pd.DataFrame({"dimension": range(-1, width), "total": [str(v) for v in (count, *total)]})

    def collected(parts: DataFrame, *keys: str) -> dict[tuple[int, ...], int]:
        totals = parts.groupBy(*keys).agg(F.sum(F.col("total").cast("decimal(38,0)")).alias("total")).collect()
        return {tuple(r[k] for k in keys): int(r["total"]) for r in totals}

    first = collected(vectors.select("vector").mapInPandas(add_up, "dimension int, total string"), "dimension")
    n, sums = first.get((-1,), 0), [first.get((i,), 0) for i in range(width)]
    centre = np.array([round(Fraction(s, n)) for s in sums] if n else [], np.int64)
    upper = np.triu_indices(width)

    def multiply(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros((width, width), object)
        for frame in frames:
            total += _products(whole_numbers(frame["vector"], width) - centre)
        yield pd.DataFrame({"i": upper[0], "j": upper[1], "total": [str(v) for v in total[upper]]})

    second = collected(vectors.select("vector").mapInPandas(multiply, "i int, j int, total string"), "i", "j") if n else {}
    rest = [s - n * int(c) for s, c in zip(sums, centre)]
    scatter = [[n * second[min(i, j), max(i, j)] - rest[i] * rest[j] for j in range(width)] for i in range(width)] if n else []
    return Moments(n, sums if n else [], scatter)


def _three_diagonals(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Main and side diagonal of an orthogonally similar tridiagonal matrix (Householder reflections)."""
    a = matrix.copy()
    for k in range(len(a) - 2):
        v = a[k + 1:, k].copy()
        v[0] += np.copysign(np.linalg.norm(v), v[0])
        norm = np.linalg.norm(v)
        if norm > 0:
            v /= norm
            a[k + 1:] -= 2 * np.outer(v, v @ a[k + 1:])
            a[:, k + 1:] -= 2 * np.outer(a[:, k + 1:] @ v, v)
    return np.diag(a).copy(), np.diag(a, 1).copy()


def count_below(diagonal: np.ndarray, side: np.ndarray, shift: float) -> int:
    """How many eigenvalues lie below ``shift``: the negative pivots of the LDLT factors of the shifted matrix."""
    tiny = np.finfo(float).tiny ** 0.5
    count, pivot = 0, 1.0
    for d, s in zip(diagonal, np.r_[0.0, side]):
        pivot = d - shift - s * s / pivot
        if abs(pivot) < tiny:
            pivot = -tiny
        count += pivot < 0
    return count


def leading_eigenpairs(covariance: np.ndarray, most: int) -> tuple[np.ndarray, np.ndarray]:
    """Up to ``most`` largest eigenvalues, falling, and their unit eigenvectors as rows.

    Eigenvalues that are zero within rounding are left out. Equal eigenvalues can't be told apart by counts; they
    take orthogonal vectors of their common space.
    """
    size = len(covariance)
    values, vectors = np.zeros(0), np.zeros((0, size))
    if not size or not covariance.any():
        return values, vectors
    diagonal, side = _three_diagonals(covariance)
    bound = float(np.abs(covariance).sum(axis=1).max())
    rounding = 4 * size * np.finfo(float).eps * bound
    below = lambda shift: count_below(diagonal, side, shift)
    draw = np.random.default_rng(0)
    for number in range(1, min(most, size) + 1):
        low, high = -rounding, bound + rounding  # the interval that holds eigenvalue ``number`` from the top
        alone = False
        while high - low > rounding:
            middle = (low + high) / 2
            low, high = (middle, high) if size - below(middle) >= number else (low, middle)
            if not alone and below(high) - below(low) == 1:
                alone = True
                pair = _rayleigh(covariance, vectors, (low + high) / 2, draw.normal(size=size), rounding)
                if low < pair[0] <= high:
                    break
        else:
            pair = _rayleigh(covariance, vectors, (low + high) / 2, draw.normal(size=size), rounding)
        value, vector = pair
        if value <= rounding:
            break
        if not size - below(value + 2 * rounding) < number <= size - below(value - 2 * rounding):
            raise ArithmeticError(f"eigenvalue {number} is not where the counts place it")
        values, vectors = np.append(values, value), np.vstack([vectors, vector])
    return values, vectors


def _rayleigh(matrix: np.ndarray, found: np.ndarray, shift: float, vector: np.ndarray, rounding: float,
              rounds: int = 60) -> tuple[float, np.ndarray]:
    """Rayleigh quotient iteration from ``shift``, kept orthogonal to the vectors already found."""
    identity = np.eye(len(matrix))
    value = shift
    for step in range(rounds):
        try:
            vector = np.linalg.solve(matrix - value * identity, vector)
        except np.linalg.LinAlgError:  # the shift is an eigenvalue to the last bit
            vector = np.linalg.solve(matrix - (value + rounding) * identity, vector)
        for _ in range(2):
            vector -= found.T @ (found @ vector)
        vector /= np.linalg.norm(vector)
        quotient = float(vector @ matrix @ vector)
        if step < 2:
            continue  # the fixed shift first turns the vector towards the wanted eigenvalue
        if np.linalg.norm(matrix @ vector - quotient * vector) < rounding:
            break
        value = quotient
    return quotient, vector


def whiten(table: DataFrame, components: int = 8, id_column: str = "vec_id", vector_column: str = "embedding") -> DataFrame:
    """Every usable vector on each leading principal component, scaled to variance one.

    Columns: id, ``component`` from 1, ``n`` vectors in all, ``deviation`` (n^2 times the squared distance from the mean,
    exact; null beyond a long), ``whitened``, ``explained`` (the component's share of the variance) and ``identity_error``
    (how far the covariance of ``whitened`` is from the identity). Rows with a null vector or entry, or one that is not
    finite, are left out. Shorter vectors are filled up with zeros. There are fewer components where the vectors vary in
    fewer directions, and no rows where they don't vary at all. Repeated rows stay repeated and null ids pass through.
    """
    vectors = finite_vectors(table, id_column, vector_column)
    known = moments(vectors)
    covariance = known.covariance()
    values, axes = leading_eigenpairs(covariance, components)
    n, sums = known.n, np.array(known.sums, object)
    width, count = len(sums), len(values)
    whole = np.array([int(s) // n for s in sums], np.int64)
    part = np.array([float(Fraction(int(s) % n, n)) for s in sums])
    scaled = axes.T / np.sqrt(values)

    def project(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            x = whole_numbers(frame["vector"], width)
            off = x.astype(object) * n - sums if width * (n * int(np.abs(x - whole).max(initial=0) + 1)) ** 2 >= 1 << 63 \
                else (x - whole) * n - (sums - whole.astype(object) * n).astype(np.int64)
            deviation = [int(v) if v < 1 << 63 else None for v in (off * off).sum(axis=1)]
            yield pd.DataFrame({"id": frame["id"], "deviation": pd.array(deviation, "Int64"), "whitened": list((x - whole - part) @ scaled)})

    id_type = table.schema[id_column].dataType.simpleString()
    rows = written((vectors if count else vectors.where("false"))
                   .mapInPandas(project, f"id {id_type}, deviation long, whitened array<double>"), "whitened")
    axis = [F.col("whitened")[i] for i in range(count)]
    spread = rows.agg(F.lit(0.0), *[F.abs(F.covar_pop(axis[i], axis[j]) - float(i == j)) for i in range(count) for j in range(i + 1)])
    error = max(v for v in spread.first() if v is not None)
    explained = F.array(*[F.lit(float(v / np.trace(covariance))) for v in values]).cast("array<double>")
    return (rows.select("id", "deviation", F.posexplode("whitened").alias("place", "value"))
            .select(F.col("id").alias(id_column), (F.col("place") + 1).alias("component"), F.lit(n).cast("long").alias("n"), "deviation",
                    F.col("value").alias("whitened"), explained[F.col("place")].alias("explained"), F.lit(error).alias("identity_error")))


def whiten_embeddings_job(spark: SparkSession, root: str) -> DataFrame:
    """All embeddings on their eight leading components."""
    return whiten(read_table(spark, root, "embeddings"))
