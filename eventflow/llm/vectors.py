"""Near-duplicate vectors: all pairs with at least a given cosine.

Spherical k-means divides the sphere into cells, one per centre. The vectors of a
cell are stored in blocks, and each block is compared with its own cell and with
every other one that has room for a vector close enough to one of its own: the
distance to the plane between two centres says so exactly, so no pair is missed.
Tasks read the blocks where they are stored, so that however many comparisons a
vector takes part in, it is written once. Blocks are compared by matrix products in
double precision."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventflow.llm.components import components, stored

#: At most so many cells, and so many vectors for each to fit the centres on.
MOST_CELLS, SAMPLED = 1024, 16

#: Vectors in a cell and in a block of it to aim at.
CELL, BLOCK = 4096, 4096

#: Vectors of a block that are multiplied at a time, and pairs of blocks that are
#: sent to Python at a time.
STRIP, SENT = 1024, 4


def _raw(column: pa.Array, size: int) -> np.ndarray:
    """Vectors as rows, shorter ones filled up with zeros."""
    lengths, values = column.value_lengths().to_numpy(), column.flatten().to_numpy()
    out = np.zeros((len(column), size), values.dtype)
    out[np.repeat(np.arange(len(lengths)), lengths), np.arange(len(values)) - np.repeat(np.cumsum(lengths) - lengths, lengths)] = values
    return out


def _unit(rows: np.ndarray) -> np.ndarray:
    rows = rows / np.abs(rows).max(1, keepdims=True)
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def _matrix(column: pa.Array, size: int) -> np.ndarray:
    """Unit vectors, shorter ones filled up with zeros."""
    return _unit(_raw(column, size).astype(np.float64))


def _centres(sample: np.ndarray, k: int, turns: int = 10) -> np.ndarray:
    """Unit centres of ``k`` cells at most."""
    centres = sample[:k]
    for _ in range(turns):
        cell = (sample @ centres.T).argmax(1)
        sums = np.zeros_like(centres)
        np.add.at(sums, cell, sample)
        norms = np.linalg.norm(sums, axis=1)
        centres = sums[norms > 1e-9] / norms[norms > 1e-9, None]
    return centres


def _gaps(centres: np.ndarray, cosine: float) -> np.ndarray:
    """By how much a vector at home in one cell may be nearer to its centre than to
    another one, if the other cell can hold a vector with that cosine to it."""
    return np.sqrt(np.maximum(0, 2 - 2 * centres @ centres.T)) * np.sqrt(2 - 2 * cosine) + 1e-9


def _assign(centres: np.ndarray):
    """Add the nearest cell of each vector."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first in range(0, len(batch), BLOCK):
                part = batch.slice(first, BLOCK)
                cell = (_matrix(part.column("vector"), centres.shape[1]) @ centres.T).argmax(1)
                yield part.append_column("cell", pa.array(cell, pa.int64()))

    return run


def _block(centres: np.ndarray, cosine: float):
    """One row for the vectors of a block, with the cells that they have to be
    compared with."""
    gaps = _gaps(centres, cosine)

    def run(table: pa.Table) -> pa.Table:
        table = table.combine_chunks()
        cell, part = table.column("cell")[0].as_py(), table.column("part")[0].as_py()
        vectors, column = [], table.column("vector").combine_chunks()
        reached = np.zeros(len(centres), bool)
        for first in range(0, len(column), STRIP):
            some = column.slice(first, STRIP)
            unit = _matrix(some, centres.shape[1])
            near = unit @ centres.T
            reached |= (near[:, [cell]] - near <= gaps[cell]).any(0)
            vectors.append(_raw(some, centres.shape[1]).tobytes())
        keys, counts = (table.column(c).to_numpy().astype(np.int64).tobytes() for c in ("key", "n"))
        row = {"cell": cell, "part": part, "reached": np.flatnonzero(reached).tolist(), "keys": keys, "counts": counts, "vectors": b"".join(vectors)}
        return pa.Table.from_pylist([row], _BLOCK_FIELDS)

    return run


_BLOCK_FIELDS = pa.schema([("cell", pa.int64()), ("part", pa.int64()), ("reached", pa.list_(pa.int64())), ("keys", pa.binary()), ("counts", pa.binary()), ("vectors", pa.binary())])


def _least(keys: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The smallest key that each place reaches over links between places."""
    least, before = keys.copy(), None
    while before is None or (least != before).any():
        before = least.copy()
        np.minimum.at(least, a, before[b])
        np.minimum.at(least, b, least[a])
    return least


def _compare(centres: np.ndarray, cosine: float, kind: str):
    """Links between the vectors of two blocks: how many each vector has, and stars
    that connect the same vectors."""
    gaps = _gaps(centres, cosine)

    def block(row: dict, side: str, other: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Those of its vectors that may be close enough to one of the other's cell."""
        cell, keys, counts = row["cell" + side], *(np.frombuffer(row[c + side], np.int64) for c in ("keys", "counts"))
        unit = _unit(np.frombuffer(row["vectors" + side], kind).reshape(len(keys), -1).astype(np.float64))
        near = unit @ centres[[cell, other]].T
        visits = near[:, 0] - near[:, 1] <= gaps[cell, other]
        return unit[visits], keys[visits], counts[visits]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in (r for batch in batches for k in range(len(batch)) for r in batch.slice(k, 1).to_pylist()):
            same = row["cell_a"] == row["cell_b"] and row["part_a"] == row["part_b"]
            x, x_keys, x_counts = block(row, "_a", row["cell_b"])
            y, y_keys, y_counts = block(row, "_b", row["cell_a"])
            keys = np.concatenate([x_keys, y_keys])
            links, stars = np.zeros(len(keys)), []
            for first in range(0, len(x), STRIP):
                i, j = np.nonzero(x[first : first + STRIP] @ y.T >= cosine)
                i += first
                if same:  # each pair is found from both sides, and each vector finds itself
                    i, j = i[i != j], j[i != j]
                if not len(i):
                    continue
                links[: len(x)] += np.bincount(i, y_counts[j], len(x))
                if not same:
                    links[len(x) :] += np.bincount(j, x_counts[i], len(y))
                places, pairs = np.unique(np.concatenate([i, j + (0 if same else len(x))]), return_inverse=True)
                least = _least(keys[places], *np.split(pairs, 2))
                stars.append((keys[places], least))
            if stars:
                linked = np.flatnonzero(links)
                key, least = (np.concatenate(c) for c in zip(*stars, strict=True))
                count = np.concatenate([links[linked].astype(np.int64), np.zeros(len(key), np.int64)])
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in (np.concatenate([keys[linked], key]), count, np.concatenate([keys[linked], least]))], ["key", "n_links", "least"])

    return run


def _links(blocks: DataFrame, centres: np.ndarray, cosine: float, kind: str) -> DataFrame:
    """Compare each two blocks that reach each other's cells, once."""
    a, b = (blocks.select(*(F.col(c).alias(c + side) for c in blocks.columns)) for side in ("_a", "_b"))
    once = F.struct("cell_a", "part_a") <= F.struct("cell_b", "part_b")
    reached = F.array_contains("reached_a", F.col("cell_b")) & F.array_contains("reached_b", F.col("cell_a"))
    # Each task reads two files of blocks; nothing is shuffled.
    pairs = a.join(b.hint("shuffle_replicate_nl"), once & reached).drop("reached_a", "reached_b")
    setting = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = blocks.sparkSession.conf.get(setting)
    blocks.sparkSession.conf.set(setting, SENT)
    try:
        return stored(pairs.mapInArrow(_compare(centres, cosine, kind), "key long, n_links long, least long"), "vector-links")
    finally:
        blocks.sparkSession.conf.set(setting, before)


def near_vectors(vectors: DataFrame, cosine: float = 0.9, id_column: str = "vec_id", vector_column: str = "embedding") -> DataFrame:
    """``(<id_column>, n_links, component_id, kept)`` for every row: how many
    other vectors have at least that cosine to it, the smallest id that can be
    reached over such links, and whether that is its own.

    Vectors that are null, empty or zero, or that hold a null or a value that
    isn't finite, are linked with nothing. Vectors of different lengths are
    compared as if the shorter one ended in zeros. Equal vectors are compared
    once and count as often as they occur."""
    v = F.col("vector")
    usable = (F.size(v) > 0) & F.forall(v, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & F.exists(v, lambda x: x != 0)
    # Vectors of single precision are stored as such, at half the size.
    kind = "float" if vectors.schema[vector_column].dataType.simpleString() == "array<float>" else "double"
    rows = vectors.select(F.col(id_column).alias("id"), F.col(vector_column).cast("array<double>").alias("vector"))
    rows = rows.select("id", F.col("vector").cast(f"array<{kind}>").alias("vector"), F.when(usable, F.xxhash64("vector")).alias("key"))
    distinct = stored(rows.filter("key is not null").groupBy("key").agg(F.first("vector").alias("vector"), F.count("*").alias("n"), F.min("id").alias("id")), "vectors")
    total, size = distinct.agg(F.count("*"), F.coalesce(F.max(F.size("vector")), F.lit(1))).first()
    cells = int(min(MOST_CELLS, max(1, total // CELL)))
    sample = distinct.select("key", "vector").orderBy("key").limit(cells * SAMPLED).toArrow().combine_chunks()  # MOST_CELLS * SAMPLED rows at most
    centres = _centres(_matrix(sample.column("vector").combine_chunks(), size), cells) if total else np.ones((1, size))

    placed = distinct.select("key", "n", "vector").mapInArrow(_assign(centres), f"key long, n long, vector array<{kind}>, cell long")
    parts = placed.groupBy("cell").agg(F.ceil(F.count("*") / BLOCK).alias("parts"))  # MOST_CELLS rows at most
    dealt = placed.join(F.broadcast(parts), "cell").select("cell", F.pmod(F.xxhash64("key"), "parts").alias("part"), "key", "n", "vector")
    blocks = dealt.groupBy("cell", "part").applyInArrow(_block(centres, cosine), "cell long, part long, reached array<long>, keys binary, counts binary, vectors binary")
    found = _links(stored(blocks, "blocks"), centres, cosine, {"float": "f4", "double": "f8"}[kind])

    groups = components(found.select(F.col("key").alias("a"), F.col("least").alias("b"))).withColumnRenamed("id", "key")
    named = distinct.select("key", "id", "n").join(groups, "key", "left").withColumn("component", F.coalesce("component", "key"))
    least = stored(named.groupBy("component").agg(F.min("id").alias("component_id")), "least-ids")
    links = found.groupBy("key").agg(F.sum("n_links").alias("links"))
    result = stored(named.join(least, "component").join(links, "key", "left").select("key", "component_id", (F.coalesce("links", F.lit(0)) + F.col("n") - 1).alias("n_links")), "vector-groups")
    component = F.coalesce("component_id", "id")
    return rows.drop("vector").join(result, "key", "left").select(
        F.col("id").alias(id_column), F.coalesce("n_links", F.lit(0)).alias("n_links"), component.alias("component_id"), F.coalesce(F.col("id") == component, F.lit(False)).alias("kept")
    )
