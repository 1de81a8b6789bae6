"""Whitening of vectors: uncorrelated components of variance 1.

The covariance is summed up over all machines. Its eigenvectors are computed in
single precision, then corrected in higher precision by matrix products, each turn
about squaring the error (the iteration of Ogita and Aishima). Eigenvalues too close
together for that are told apart by small problems of their own."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventflow.llm.components import stored

#: Entries further from zero, after scaling, are taken as this.
LARGEST = 1 << 26

#: A component with a smaller share of the variance than this has none.
LEAST_SHARE = 1e-12


def refine(matrix: np.ndarray, basis: np.ndarray, turns: int = 12) -> tuple[np.ndarray, np.ndarray]:
    """Eigenvalues, falling, and eigenvectors of a symmetric matrix in double
    precision, from approximate eigenvectors."""
    a, x = matrix.astype(np.longdouble), basis.astype(np.longdouble)
    eye = np.eye(len(a), dtype=np.longdouble)
    for _ in range(turns):
        error, product = eye - x.T @ x, x.T @ a @ x
        values = product.diagonal() / (1 - error.diagonal())
        gap = values - values[:, None]
        noise = 2 * (np.linalg.norm(product - np.diag(values)) + np.linalg.norm(a) * np.linalg.norm(error))
        close = np.abs(gap) <= noise
        step = np.where(close, error / 2, (product + values * error) / np.where(close, 1, gap))
        x = x + x @ step
        order = np.argsort(-values, kind="stable")
        x, values = x[:, order], values[order]
        # Runs of close eigenvalues: rotate their vectors, seen from their mean.
        runs = np.split(np.arange(len(a)), np.flatnonzero(values[:-1] - values[1:] > noise) + 1)
        for run in (r for r in runs if len(r) > 1):
            part = x[:, run]
            inner = part.T @ (a @ part - values[run].mean() * part)
            x[:, run] = part @ np.linalg.eigh(inner.astype(float))[1][:, ::-1]
        if np.abs(step).max() < 1e-17:
            break
    # Rounding errors of close eigenvalues mix their vectors; make these orthogonal again.
    x = x + x @ (eye - x.T @ x) / 2
    values = (x * (a @ x)).sum(0) / (x * x).sum(0)
    order = np.argsort(-values, kind="stable")
    return values[order].astype(float), (x / np.sqrt((x * x).sum(0)))[:, order].astype(float)


def _dense(column: pa.Array, size: int, kind: type = np.int64) -> np.ndarray:
    """The vectors as a matrix, shorter ones filled up with zeros."""
    lengths = column.value_lengths().to_numpy()
    out = np.zeros((len(column), size), kind)
    out[np.arange(size) < lengths[:, None]] = column.flatten().to_numpy()
    return out


def _sums(size: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = sum((_dense(b.column("x"), size).sum(0) for b in batches), np.zeros(size, np.int64))
        yield pa.RecordBatch.from_arrays([pa.array(range(size), pa.int64()), pa.array(total)], ["i", "total"])

    return run


def _products(size: int, mean: np.ndarray, basis: np.ndarray):
    """Sums of products of the centred vectors' coordinates in a basis, by row."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((basis.shape[1],) * 2)
        for batch in batches:
            x = (_dense(batch.column("x"), size) - mean) @ basis
            total += x.T @ x
        yield pa.RecordBatch.from_arrays([pa.array(range(len(total)), pa.int64()), pa.array(list(total), pa.list_(pa.float64()))], ["i", "products"])

    return run


def _added(table: pa.Table) -> pa.Table:
    """Add up one row of a matrix over all tasks."""
    total = np.sum(table.column("products").to_pylist(), axis=0)
    return pa.table({"i": table.column("i")[:1], "products": pa.array([total], pa.list_(pa.float64()))})


@dataclass(frozen=True)
class Whitening:
    """What whitening takes from the vectors it was fitted on.

    ``n`` distinct vectors with the exact ``sums`` of each dimension; a column of
    ``basis`` and a share of the variance in ``explained`` for each component.
    ``identity_error`` is the largest entry of the whitened vectors' covariance minus
    the identity, as measured over the same vectors."""

    n: int
    sums: list[int]
    basis: np.ndarray
    explained: np.ndarray
    identity_error: float


def whole_vectors(vector: Column, scale: int) -> Column:
    """``floor(scale * entry)`` for each entry; null for vectors that are null or that
    hold a null or a value that isn't finite."""
    usable = F.forall(vector, lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf")))
    scaled = F.transform(vector.cast("array<double>"), lambda c: F.floor(F.greatest(F.lit(-float(LARGEST)), F.least(F.lit(float(LARGEST)), c * scale))))
    return F.when(usable, scaled)


def fit_whitening(vectors: DataFrame, components: int = 4) -> Whitening:
    """Fit on each distinct vector of the column ``x`` of whole numbers once.

    Only sums and a matrix with a row for each dimension reach the driver. Vectors of
    different lengths are treated as if the shorter ones ended in zeros. Components
    without variance are left out, so that equal vectors have none."""
    distinct = stored(vectors.select("x").filter("x is not null").distinct(), "distinct-vectors")
    n, size = distinct.agg(F.count("*"), F.coalesce(F.max(F.size("x")), F.lit(0))).first()
    if not size:
        return Whitening(n, [], np.zeros((0, 0)), np.zeros(0), 0.0)
    sums = distinct.mapInArrow(_sums(size), "i long, total long").groupBy("i").agg(F.sum(F.col("total").cast("decimal(38,0)")).alias("total")).orderBy("i")
    sums = [int(r["total"]) for r in sums.collect()]
    mean = np.array([s / n for s in sums])

    def covariance(basis: np.ndarray) -> np.ndarray:
        parts = distinct.mapInArrow(_products(size, mean, basis), "i long, products array<double>")
        return np.array([r["products"] for r in parts.groupBy("i").applyInArrow(_added, parts.schema).orderBy("i").collect()]) / n

    matrix = covariance(np.eye(size))
    total = np.trace(matrix)
    start = np.linalg.eigh((matrix / (total or 1)).astype(np.float32))[1][:, ::-1]
    values, basis = refine(matrix, start)
    kept = np.flatnonzero(values > LEAST_SHARE * total)[:components]
    basis = basis[:, kept] / np.sqrt(values[kept])
    error = np.abs(covariance(basis) - np.eye(len(kept))).max() if len(kept) else 0.0
    return Whitening(n, sums, basis, values[kept] / (total or 1), float(error))


def _project(model: Whitening):
    size, count = len(model.sums), model.basis.shape[1]
    mean = np.array([s / model.n for s in model.sums])
    high, low = (np.array([part(s) for s in model.sums], np.int64) for part in (lambda s: s >> 24, lambda s: s & 0xFFFFFF))
    squares = sum(s * s for s in model.sums)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = _dense(batch.column("x"), size)
            # The sum of (n x - s)^2, in whole numbers of any size.
            parts = zip((x * x).sum(1).tolist(), (x @ high).tolist(), (x @ low).tolist(), strict=True)
            deviation = [model.n * (model.n * xx - 2 * ((h << 24) + w)) + squares for xx, h, w in parts]
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), pa.array(deviation, pa.decimal128(38)), pa.array(list((x - mean) @ model.basis), pa.list_(pa.float64()))],
                ["id", "deviation", "whitened"],
            )

    return run if count else lambda batches: iter(())


def whiten(vectors: DataFrame, components: int = 4, scale: int = 256, id_column: str = "vec_id", vector_column: str = "embedding") -> DataFrame:
    """``(<id_column>, component, n, deviation, whitened, explained, identity_error)``
    for every row and component, numbered from 1 by falling variance.

    Entries become whole numbers, ``floor(scale * entry)``, so that equal vectors are
    equal on each machine. The model is fitted on each distinct vector once (``n`` of
    them); :class:`Whitening` describes it. ``deviation`` is n² times the squared
    distance from the mean, exactly. Vectors that are null or that hold a null or a
    value that isn't finite are left out; repeated rows are all returned."""
    rows = vectors.select(F.col(id_column).alias("id"), whole_vectors(F.col(vector_column), scale).alias("x")).filter("x is not null")
    model = fit_whitening(rows, components)
    kind = rows.schema["id"].dataType.simpleString()
    found = rows.mapInArrow(_project(model), f"id {kind}, deviation decimal(38,0), whitened array<double>")
    explained = F.array(*map(F.lit, model.explained.tolist())).cast("array<double>")
    return found.select("id", "deviation", F.posexplode("whitened").alias("i", "value")).select(
        F.col("id").alias(id_column), (F.col("i") + 1).alias("component"), F.lit(model.n).cast("long").alias("n"), "deviation",
        F.col("value").alias("whitened"), F.get(explained, F.col("i")).alias("explained"), F.lit(model.identity_error).alias("identity_error"),
    )
