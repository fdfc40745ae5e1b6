"""Whitening vectors through a singular value decomposition of the centred rows.

Tasks reduce their rows to triangular factors, which are merged by further QR
steps; only one small square factor reaches the driver.  There Householder
reflections make it bidiagonal, quotient-difference sweeps find its singular
values to high relative accuracy, and twisted factorisations give their
directions.  Rows are then projected where they lie.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loglayers.session import checkpoint_root

EPS = np.finfo(float).eps


def bidiagonalise(r: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Diagonal and upper diagonal of ``U' r W``, and the orthogonal ``W``, by Householder reflections."""
    r, n = r.copy(), len(r)
    w = np.eye(n)

    def reflector(x: np.ndarray) -> np.ndarray | None:
        x = x.copy()
        norm = np.linalg.norm(x)
        if norm == 0:
            return None
        x[0] += np.copysign(norm, x[0])
        return x / np.linalg.norm(x)

    for k in range(n):
        v = reflector(r[k:, k])
        if v is not None:
            r[k:] -= 2 * np.outer(v, v @ r[k:])
        v = reflector(r[k, k + 1 :]) if k < n - 1 else None
        if v is not None:
            r[:, k + 1 :] -= 2 * np.outer(r[:, k + 1 :] @ v, v)
            w[:, k + 1 :] -= 2 * np.outer(w[:, k + 1 :] @ v, v)
    return np.diag(r).copy(), np.diag(r, 1).copy(), w


def _sweep(q: list[float], e: list[float], shift: float) -> tuple[list[float], list[float], list[float]]:
    """One differential quotient-difference sweep: the same values less ``shift``, and the pivots on the way."""
    d, new_q, new_e, pivots = q[0] - shift, [], [], []
    for k in range(len(e)):
        pivots.append(d)
        new_q.append(d + e[k])
        ratio = q[k + 1] / new_q[k] if new_q[k] else 0.0
        new_e.append(e[k] * ratio)
        d = d * ratio - shift
    return [*new_q, d], new_e, [*pivots, d]


def squared_singular_values(diagonal: np.ndarray, upper: np.ndarray) -> np.ndarray:
    """The squared singular values of an upper bidiagonal matrix, in falling order.

    The pivots of an unshifted sweep are the reciprocals of the inverse's
    diagonal, so the reciprocal of their summed reciprocals is a shift that no
    value lies below; it nears the least value quadratically.
    """
    found, blocks = [], [((diagonal**2).tolist(), (upper**2).tolist(), 0.0)]
    while blocks:
        q, e, moved = blocks.pop()
        while len(q) > 1:
            small = [k for k, x in enumerate(e) if x <= EPS * EPS * (moved + min(q[k], q[k + 1])) or x == 0]
            if small:
                k = small[-1]
                blocks.append((q[: k + 1], e[:k], moved))
                q, e = q[k + 1 :], e[k + 1 :]
                continue
            q, e, pivots = _sweep(q, e, 0.0)
            shift = 0.0 if min(pivots) <= 0 else (1 - 8 * EPS * len(q)) / sum(1 / x for x in pivots)
            if shift > EPS * moved:
                tried = _sweep(q, e, shift)
                if min(tried[2]) >= 0:
                    q, e, moved = tried[0], tried[1], moved + shift
        found.append(max(moved + q[0], 0.0))
    return np.sort(found)[::-1]


def _twisted(diagonal: np.ndarray, upper: np.ndarray, value: float) -> tuple[np.ndarray, list[float], list[float]]:
    """The twist pivots of ``B'B - value`` and the multipliers of its downward and upward factorisations."""
    n, tiny = len(diagonal), EPS * EPS
    d, squares, links = diagonal**2, upper**2, diagonal[:-1] * upper
    down, up, s, p = [], [0.0] * (n - 1), np.empty(n), np.empty(n)
    s[0] = -value
    for k in range(n - 1):
        pivot = (s[k] + d[k]) or tiny
        down.append(links[k] / pivot)
        s[k + 1] = squares[k] * (s[k] / pivot) - value
    p[n - 1] = d[n - 1] - value
    for k in range(n - 2, -1, -1):
        pivot = (squares[k] + p[k + 1]) or tiny
        up[k] = links[k] / pivot
        p[k] = d[k] * (p[k + 1] / pivot) - value
    return s + p + value, down, up


def right_vectors(diagonal: np.ndarray, upper: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Unit right singular vectors (columns) of a bidiagonal matrix for its squared singular ``values``, in falling order.

    Each vector solves a twisted factorisation from its smallest pivot.  Values
    that lie close together get vectors that are made orthogonal to each other;
    where little of one is left, it is solved from another pivot.
    """
    n = len(diagonal)
    found: list[np.ndarray] = []
    first = 0
    for j, value in enumerate(values):
        if j and values[j - 1] - value > 1e-3 * values[j - 1]:
            first = j
        pivots, down, up = _twisted(diagonal, upper, value)

        def solve(twist: int) -> np.ndarray:
            z = np.zeros(n)
            z[twist] = 1.0
            for k in range(twist - 1, -1, -1):
                z[k] = -down[k] * z[k + 1]
            for k in range(twist, n - 1):
                z[k + 1] = -up[k] * z[k]
            z /= np.abs(z).max()
            return z / np.linalg.norm(z)

        order = np.argsort(np.abs(pivots), kind="stable")
        group, best, longest = np.array(found[first:j]).reshape(j - first, n), np.zeros(n), 0.0
        for twist in order:
            rest = solve(twist)
            for _ in range(2):
                rest = rest - group.T @ (group @ rest)
            length = np.linalg.norm(rest)
            if length > longest:
                best, longest = rest / length, length
            if longest > 0.5:
                break
        found.append(best)
    return np.array(found).T


def decompose(r: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Squared singular values of a square matrix in falling order, and its unit right singular vectors (columns)."""
    scale = np.abs(r).max(initial=0.0) or 1.0
    diagonal, upper, w = bidiagonalise(r / scale)
    n, size = len(r), np.abs(diagonal)
    # Links below rounding error part the matrix; equal values thereby lie in different parts.
    upper[np.abs(upper) <= 4 * n * EPS * np.minimum(size[:-1], size[1:])] = 0.0
    bounds = [0, *(np.flatnonzero(upper == 0) + 1).tolist(), n]
    values, vectors = [], np.zeros((n, n))
    for a, b in zip(bounds, bounds[1:]):
        own = squared_singular_values(diagonal[a:b], upper[a : b - 1])
        vectors[a:b, a:b] = right_vectors(diagonal[a:b], upper[a : b - 1], own)
        values.extend(own * scale**2)
    order = np.argsort(values, kind="stable")[::-1]
    return np.array(values)[order], (w @ vectors)[:, order]


@dataclass(frozen=True)
class Whitening:
    """Row count, sums per dimension, and the fitted directions (columns) with their variances."""

    count: int
    sums: np.ndarray
    total_variance: float
    variances: np.ndarray
    directions: np.ndarray

    def centred(self, rows: np.ndarray) -> np.ndarray:
        """Rows less the mean.  Whole numbers are reduced first, so that no digit is lost."""
        if rows.dtype.kind == "i":
            return (rows - self.sums // self.count) - (self.sums % self.count) / self.count
        return rows - self.sums / self.count

    def project(self, rows: np.ndarray) -> np.ndarray:
        """Whitened coordinates, one column per direction."""
        return self.centred(rows) @ self.directions / np.sqrt(self.variances)


#: The fit of an empty table.
NOTHING = Whitening(0, np.zeros(0, int), 0.0, np.zeros(0), np.zeros((0, 0)))


def _matrix(column: pa.Array) -> np.ndarray:
    """The rows of a list column without nulls, all of one length."""
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def _summed(vectors: DataFrame, partial: Callable[[np.ndarray], np.ndarray], kind: str) -> np.ndarray:
    """Element-wise sums of the array that ``partial`` makes of each batch of rows."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            if batch.num_rows:
                part = partial(_matrix(batch.column(0)))
                total = part if total is None else total + part
        if total is not None:
            yield pa.RecordBatch.from_pydict({"part": [total.ravel()]})

    parts = vectors.mapInArrow(add, f"part array<{kind}>").select(F.posexplode("part").alias("at", "part"))
    rows = parts.groupBy("at").agg(F.sum("part")).orderBy("at").collect()  # one row per entry, whatever the rows
    return np.array([row[1] for row in rows])


def _triangular_factor(vectors: DataFrame, fitted: Whitening, merge: int = 64) -> np.ndarray:
    """The factor R of a QR decomposition of all centred rows."""

    def reduce_rows(blocks: Iterator[np.ndarray]) -> np.ndarray | None:
        factor = None
        for block in blocks:
            factor = np.linalg.qr(block if factor is None else np.concatenate([factor, block]), mode="r")
        return factor

    def factor_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        factor = reduce_rows(fitted.centred(_matrix(batch.column(0))) for batch in batches if batch.num_rows)
        if factor is not None:
            yield pa.RecordBatch.from_pydict({"factor": [factor.ravel()]})

    def merge_factors(rows: pa.Table) -> pa.Table:
        width = len(fitted.sums)
        factor = reduce_rows(np.asarray(x.as_py()).reshape(-1, width) for x in rows["factor"])
        return pa.table({"factor": [factor.ravel()]})

    checkpoint_root(vectors.sparkSession)
    factors = vectors.mapInArrow(factor_batches, "factor array<double>").checkpoint()
    left = factors.count()
    while left > 1:
        left = -(-left // merge)
        dealt = factors.withColumn("block", F.pmod(F.monotonically_increasing_id() + F.spark_partition_id(), F.lit(left)))
        factors = dealt.groupBy("block").applyInArrow(merge_factors, "factor array<double>").checkpoint()
        left = factors.count()
    width = len(fitted.sums)
    factor = np.array(factors.first()[0]).reshape(-1, width)
    return np.concatenate([factor, np.zeros((width - len(factor), width))])


def _whole(vectors: DataFrame, vector_col: str) -> bool:
    return vectors.schema[vector_col].dataType.elementType.simpleString() in ("tinyint", "smallint", "int", "bigint")


def usable_vectors(vectors: DataFrame, vector_col: str) -> DataFrame:
    """Rows whose vector has only finite entries and the most common length (the longest of equally common ones).

    Vectors that are null or empty, or hold nulls, are left out.  Repeated rows and ids stay.
    """
    broken = F.exists(vector_col, lambda x: x.isNull() | F.isnan(x.cast("double")) | (F.abs(x.cast("double")) == float("inf")))
    whole = vectors.where(F.col(vector_col).isNotNull() & ~broken & (F.size(vector_col) > 0))
    length = F.size(vector_col)
    common = whole.groupBy(length.alias("length")).count().orderBy(F.desc("count"), F.desc("length")).first()
    return whole.where(length == (common["length"] if common else 0))


def fit_whitening(vectors: DataFrame, vector_col: str, components: int = 32) -> Whitening:
    """Fit at most ``components`` directions to usable vectors; ``NOTHING`` for an empty table.

    Sums of whole numbers are exact.  Directions without variance are left out,
    so equal vectors alone give a fit without any.
    """
    kind = "bigint" if _whole(vectors, vector_col) else "double"
    vectors = vectors.select(F.col(vector_col).cast(f"array<{kind}>").alias("vector"))
    totals = _summed(vectors, lambda x: np.append(x.sum(0), x.dtype.type(len(x))), kind)
    if not len(totals):
        return NOTHING
    none = np.zeros(0)
    fitted = Whitening(int(totals[-1]), totals[:-1], 0.0, none, none)
    values, directions = decompose(_triangular_factor(vectors, fitted))
    used = min(components, int((values > len(values) * EPS * values[0]).sum()))
    variances = values / fitted.count
    return Whitening(fitted.count, fitted.sums, float(variances.sum()), variances[:used], directions[:, :used])


def identity_error(vectors: DataFrame, vector_col: str, fitted: Whitening) -> float:
    """How far the covariance of the whitened rows is from the identity: its largest absolute difference."""
    used = len(fitted.variances)
    if not used:
        return 0.0

    def squares(rows: np.ndarray) -> np.ndarray:
        projected = fitted.project(rows)
        return projected.T @ projected

    covariance = _summed(vectors.select(vector_col), squares, "double").reshape(used, used) / fitted.count
    return float(np.abs(covariance - np.eye(used)).max())


def whiten(vectors: DataFrame, vector_col: str, fitted: Whitening) -> DataFrame:
    """A row per vector and component: all columns but the vector, ``component`` (from 1), ``whitened`` and ``explained``.

    ``explained`` is the component's share of all variance.  Existing columns
    with the names of results are replaced.  A fit without directions gives no rows.
    """
    results = "component int, whitened double, explained double"
    kept = [c for c in vectors.columns if c not in (vector_col, "component", "whitened", "explained")]
    used = len(fitted.variances)

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = batch.num_rows
            if rows and used:
                owners = pa.array(np.repeat(np.arange(rows), used))
                columns = [batch.column(k).take(owners) for k in range(len(kept))]
                columns.append(pa.array(np.tile(np.arange(1, used + 1, dtype=np.int32), rows)))
                columns.append(pa.array(fitted.project(_matrix(batch.column(len(kept)))).ravel()))
                columns.append(pa.array(np.tile(fitted.variances / fitted.total_variance, rows)))
                yield pa.RecordBatch.from_arrays(columns, [*kept, "component", "whitened", "explained"])

    schema = ", ".join([*(f"`{c}` {vectors.schema[c].dataType.simpleString()}" for c in kept), results])
    return vectors.select(*kept, vector_col).mapInArrow(project, schema)
