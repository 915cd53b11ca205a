"""Whitens embeddings: projects them on their main directions and scales each to unit variance.

Entries become integers in steps of 1/64, so equal vectors are found exactly and
sums are exact. The directions are fitted to every distinct vector once; a vector
copied a million times doesn't bend them.

The directions are the leading eigenvectors of the covariance V, which is never
built. A block of trial directions is refined by Chebyshev polynomials of V: each
recurrence step is one pass over the vectors that sums centred XᵀXQ in every task,
and damps the part of the spectrum below the block. QR and a Rayleigh-Ritz step
follow, until the residuals certify every eigenpair. Tasks hold a batch of vectors
and one matrix of dimensions x block, whatever the number of vectors.

Rows whose vector is null or has null or non-finite entries are left out, as are
vectors of another length than the most common one. Directions without variance are
left out too, so an empty table, or one distinct vector, has no components.
Repeated rows all come back; other columns stay, but ``whitened`` and
``deviation`` are replaced.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from wardline.llm.shared import stored

STEPS = 64  # of an entry's unit
SHIFT = 1_000_000
COMPONENTS = 16
#: Passes between two Rayleigh-Ritz steps.
DEGREE = 10
#: Largest residual of a certified eigenpair, as a share of the largest eigenvalue.
RESIDUAL = 1e-13
MOST_ROUNDS = 200


@dataclass(frozen=True)
class Whitening:
    """Fitted directions: ``sums`` over the ``n`` fitted vectors, unit columns, their variances and shares."""

    n: int
    sums: np.ndarray
    directions: np.ndarray
    variances: np.ndarray
    explained: np.ndarray
    identity_error: float


def steps_of(column: str) -> Column:
    """A vector's entries as integers, or NULL if the vector can't be used."""
    entry = lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf"))
    values = F.col(f"`{column}`").cast("array<double>")
    return F.when(F.forall(values, entry), F.transform(values, lambda c: F.floor(c * STEPS) + SHIFT))


def _matrix(column: pa.Array, size: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(-1, size)


def _summed(vectors: DataFrame, size: int, kind: str, part: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
    """The sum of ``part(batch)`` over all batches of vectors, added up in tasks first."""
    dtype = np.int64 if kind == "long" else np.float64

    def total(parts: Iterator[np.ndarray]) -> Iterator[pa.RecordBatch]:
        found = None
        for p in parts:
            found = p if found is None else found + p
        if found is not None:
            yield pa.RecordBatch.from_arrays([pa.array([found.ravel().astype(dtype)])], ["total"])

    of_vectors = lambda batches: total(part(_matrix(b.column(0), size)) for b in batches if b.num_rows)
    of_totals = lambda batches: total(np.asarray(t.values) for b in batches for t in b.column(0))
    totals = vectors.mapInArrow(of_vectors, f"total array<{kind}>").repartition(8).mapInArrow(of_totals, f"total array<{kind}>")
    return np.sum([np.array(r.total, dtype) for r in totals.collect()], axis=0)


def _leading(product: Callable[[np.ndarray], np.ndarray], size: int, wanted: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``wanted`` largest eigenpairs of the symmetric matrix behind ``product``."""
    block = min(size, 2 * wanted + 8)
    basis = np.linalg.qr(np.random.default_rng(7).standard_normal((size, block)))[0]
    for _ in range(MOST_ROUNDS):
        image = product(basis)
        values, turn = np.linalg.eigh((basis.T @ image + image.T @ basis) / 2)
        values, turn = values[::-1], turn[:, ::-1]
        basis, image = basis @ turn, image @ turn
        residuals = np.linalg.norm(image - basis * values, axis=0)[:wanted]
        if values[0] <= 0 or residuals.max() <= RESIDUAL * size * values[0]:
            return values[:wanted], basis[:, :wanted]
        # Scaled Chebyshev recurrence: small on [0, cut], growing fast above it.
        cut = max(values[-1], 1e-12 * values[0])
        centre = half = cut / 2
        scale = first = half / (values[0] - centre)
        before, now = basis, (image - centre * basis) * (scale / half)
        for _ in range(DEGREE - 1):
            following = 1 / (2 / first - scale)
            before, now = now, 2 * following / half * (product(now) - centre * now) - scale * following * before
            scale = following
        basis = np.linalg.qr(now)[0]
    raise RuntimeError("the directions did not settle")


def fit(vectors: DataFrame, column: str = "embedding", components: int = COMPONENTS) -> Whitening:
    """Finds the main directions of the distinct vectors in ``column``."""
    distinct = stored(vectors.select(steps_of(column).alias("x")).where("size(x) > 0").distinct(), "distinct-vectors")
    lengths = distinct.groupBy(F.size("x").alias("size")).count().orderBy(F.desc("count"), F.desc("size")).first()
    if lengths is None:
        return Whitening(0, np.zeros(0, np.int64), np.zeros((0, 0)), np.zeros(0), np.zeros(0), 0.0)
    size, n = lengths
    distinct = distinct.where(F.size("x") == size)
    sums = _summed(distinct, size, "long", lambda x: x.sum(axis=0))
    mean = sums / n
    variance = _summed(distinct, size, "double", lambda x: ((x - mean) ** 2).sum(axis=0)).sum() / n

    def product(q: np.ndarray) -> np.ndarray:
        def part(x: np.ndarray) -> np.ndarray:
            centred = x - mean
            return centred.T @ (centred @ q)

        return _summed(distinct, size, "double", part).reshape(size, -1) / n

    values, directions = _leading(product, size, min(size, components))
    real = values > 1e-12 * max(variance, 1e-300)
    values, directions = values[real], directions[:, real]
    k = len(values)
    if not k:
        return Whitening(n, sums, directions, values, values, 0.0)

    def moments(x: np.ndarray) -> np.ndarray:
        w = (x - mean) @ directions / np.sqrt(values)
        return np.vstack([w.sum(axis=0), w.T @ w])

    found = _summed(distinct, size, "double", moments).reshape(k + 1, k) / n
    error = np.abs(found[1:] - np.outer(found[0], found[0]) - np.eye(k)).max()
    return Whitening(n, sums, directions, values, values / variance, float(error))


def _deviations(x: np.ndarray, n: int, sums: np.ndarray) -> list[int | None]:
    """Squared distance of each vector from the mean, times n², exactly; None beyond 64 bits."""
    if len(x) and float(np.abs(x * float(n) - sums).max()) ** 2 * x.shape[1] < 2.0**62:
        return ((x * n - sums) ** 2).sum(axis=1).tolist()
    exact = [sum((n * a - s) ** 2 for a, s in zip(row, sums.tolist())) for row in x.tolist()]
    return [d if d < 1 << 63 else None for d in exact]


def whiten(vectors: DataFrame, model: Whitening, column: str = "embedding") -> DataFrame:
    """Usable rows with ``whitened``, an entry for each component, and ``deviation``.

    ``deviation`` is the squared distance from the mean in steps, times n².
    """
    size, mean = len(model.sums), model.sums / max(model.n, 1)
    scaled = model.directions / np.sqrt(model.variances) if model.n else model.directions
    kept = [f for f in vectors.schema.fields if f.name not in ("whitened", "deviation")]
    schema = T.StructType(kept + [T.StructField("whitened", T.ArrayType(T.DoubleType())), T.StructField("deviation", T.LongType())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = _matrix(batch.column(batch.num_columns - 1), size) if batch.num_rows else np.zeros((0, size), np.int64)
            whitened = pa.array(list((x - mean) @ scaled), pa.list_(pa.float64()))
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], whitened, pa.array(_deviations(x, model.n, model.sums), pa.int64())], schema.names)

    steps = vectors.select(*[F.col(f"`{f.name}`") for f in kept], steps_of(column).alias("_steps"))
    return steps.where((F.size("_steps") == size) & F.lit(size > 0)).mapInArrow(run, schema)
