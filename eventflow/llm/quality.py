"""Quality scores of documents by the labels of their nearest neighbours.

A document is a vector of how often each word and each pair of kinds of characters
occurs in it, and of how much it repeats itself. A singular value decomposition of the
labelled documents' vectors gives a space of a few latent dimensions. Every
document is compared there with all labelled ones, and the nearest vote, weighted
by their similarity."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventflow.llm.labelled import labelled_sample
from eventflow.llm.packed import ASCII_SPACE, Stretches, packed, slices, words

#: Labelled documents to compare with, latent dimensions, and voters.
LABELLED, DIMENSIONS, VOTERS = 4000, 48, 15

#: Products that bring random vectors into the latent space, to the precision of its numbers.
STEPS = 14

# Kinds of characters: lower case, upper case, digits, line ends, other control
# characters, and each other ASCII character. Bytes beyond ASCII count as lower case.
_KINDS = np.zeros(256, np.int64)
for _b in range(128):
    _c = chr(_b)
    _KINDS[_b] = 0 if _c.islower() else 1 if _c.isupper() else 2 if _c.isdigit() else 3 if _c == "\n" else 4 if not _c.isprintable() else 5 + _b
_KINDS = np.unique(_KINDS, return_inverse=True)[1]
_N = int(_KINDS.max()) + 1

#: Columns that words are dealt to by their hashes.
WORDS = 1024

#: Words, pairs of kinds, repeated words by distance, words seen before, and no text.
FEATURES = WORDS + _N * _N + 6


def _features(batch: pa.RecordBatch) -> np.ndarray:
    """One row of frequencies for each text."""
    data, ends = packed(batch.column("text"))
    every = np.zeros((len(batch), FEATURES))
    counts, out = every[:, :WORDS], every[:, WORDS:]
    sizes = np.diff(ends)
    if len(data) > 1:
        kind, text = _KINDS[data], np.repeat(np.arange(len(batch)), sizes)
        same = text[1:] == text[:-1]
        pairs = text[:-1] * (_N * _N) + kind[:-1] * _N + kind[1:]
        out[:, : _N * _N] = np.bincount(pairs[same], minlength=len(batch) * _N * _N).reshape(len(batch), -1) / np.maximum(1, sizes)[:, None]
    first, last, begins = words(data, ends, ASCII_SPACE)
    h, n = Stretches(data).hashes(first, last), np.diff(begins)
    text = np.repeat(np.arange(len(batch)), n)
    counts[:] = np.bincount(text * WORDS + (h % np.uint64(WORDS)).astype(np.int64), minlength=len(batch) * WORDS).reshape(len(batch), -1) / np.maximum(1, n)[:, None]
    for k in (1, 2, 3):
        again = (h[k:] == h[:-k]) & (text[k:] == text[:-k])
        out[:, _N * _N + k - 1] = np.bincount(text[k:][again], minlength=len(batch)) / np.maximum(1, n)
    for i in range(len(batch)):
        long = h[begins[i] : begins[i + 1]][(last - first)[begins[i] : begins[i + 1]] >= 6]
        if len(long):
            out[i, -3] = 1 - len(np.unique(long)) / len(long)
    out[:, -2] = n == 0
    return np.sqrt(every)


@dataclass
class Neighbours:
    """Labelled documents in latent space."""

    weights: np.ndarray
    axes: np.ndarray
    vectors: np.ndarray
    labels: np.ndarray

    @classmethod
    def fit(cls, features: np.ndarray, labels: np.ndarray) -> Neighbours:
        """``features`` is overwritten, as each copy takes as much memory again."""
        weights = (np.log((1 + len(features)) / (1 + np.count_nonzero(features, 0))) + 1).astype(np.float32)
        features *= weights
        scaled = _unit(features, out=features)
        axes = _right_singular(scaled)
        return cls(weights, axes, _unit(scaled @ axes), labels.astype(float))

    def score(self, features: np.ndarray) -> np.ndarray:
        """The share of label 1 among the nearest, weighted by similarity."""
        near = _unit(_unit(features * self.weights) @ self.axes) @ self.vectors.T
        voters = np.argpartition(-near, min(VOTERS, near.shape[1]) - 1, 1)[:, :VOTERS]
        votes = np.maximum(np.take_along_axis(near, voters, 1), 1e-6) ** 8
        return np.clip((votes * self.labels[voters]).sum(1) / votes.sum(1), 0, 1)


def _unit(x: np.ndarray, out: np.ndarray | None = None) -> np.ndarray:
    return np.divide(x, np.sqrt(np.maximum(np.einsum("ij,ij->i", x, x), 1e-24))[:, None], out=out)


def _right_singular(x: np.ndarray) -> np.ndarray:
    """The right singular vectors of the largest ``DIMENSIONS`` singular values.

    They are found in the space that a few random vectors reach within ``STEPS``
    products with the square of ``x``. Decomposing that as a whole would take ten times
    its memory."""
    square, width = x.T @ x, DIMENSIONS + 16

    def product(y: np.ndarray) -> np.ndarray:
        """In double precision, for some rows at a time."""
        return np.concatenate([square[k : k + 256] @ y for k in range(0, len(square), 256)])

    basis = np.zeros((len(square), width * STEPS))
    y = np.random.default_rng(0).standard_normal((len(square), width))
    for k in range(0, basis.shape[1], width):
        for _ in range(2):  # once leaves rounding errors
            y = np.linalg.qr(y - basis[:, :k] @ (basis[:, :k].T @ y))[0]
        basis[:, k : k + width] = y
        y = product(y)
    inner = np.concatenate([basis.T @ product(basis[:, k : k + width]) for k in range(0, basis.shape[1], width)], 1)
    return (basis @ np.linalg.eigh(inner)[1][:, -DIMENSIONS:]).astype(x.dtype)


def _vectors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each text's features other than zero, and their columns."""
    for batch in slices(batches, "text"):
        features = _features(batch).astype(np.float32)
        columns = [np.flatnonzero(x) for x in features]
        values = pa.array([x[at].tobytes() for x, at in zip(features, columns, strict=True)], pa.binary())
        columns = pa.array([at.astype(np.uint16).tobytes() for at in columns], pa.binary())
        yield pa.RecordBatch.from_arrays([values, columns, batch.column("label")], ["features", "columns", "label"])


def fit_quality(docs: DataFrame, labels: DataFrame, id_column: str = "doc_id", text_column: str = "text", labelled: int = LABELLED) -> Neighbours | None:
    """The latent space of up to ``labelled`` documents, none of them held out
    (see ``labelled.held_out``), with their ``quality`` in ``labels``; none if
    there are no labels."""
    docs = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    sample = labelled_sample(docs, labels, "quality", labelled).select("text", F.col("label").cast("int").alias("label"))
    rows = sample.mapInArrow(_vectors, "features binary, columns binary, label int").toArrow()  # 2 * labelled rows at most
    if not len(rows):
        return None
    columns, ends = packed(rows.column("columns"))
    features = np.zeros((len(rows), FEATURES), np.float32)
    features[np.repeat(np.arange(len(rows)), np.diff(ends) // 2), np.frombuffer(columns, np.uint16)] = np.frombuffer(packed(rows.column("features"))[0], np.float32)
    return Neighbours.fit(features, rows.column("label").to_numpy())


def score_quality(docs: DataFrame, model: Neighbours | None, keep: Sequence[str] = ("doc_id",), text_column: str = "text") -> DataFrame:
    """The columns ``keep`` of every row, and its ``score``: from 0 to 1, higher
    if the text is more like those of good quality.

    Null and empty texts are scored alike; without a model every score is 0.5."""
    shared = docs.sparkSession.sparkContext.broadcast(model)
    names = [f"kept_{k}" for k in range(len(keep))]
    docs = docs.select(*(F.col(c).alias(n) for c, n in zip(keep, names, strict=True)), F.col(text_column).alias("text"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            scores = shared.value.score(_features(batch)) if shared.value else np.full(len(batch), 0.5)
            yield pa.RecordBatch.from_arrays([*(batch.column(n) for n in names), pa.array(scores)], [*names, "score"])

    kinds = [f"{n} {docs.schema[n].dataType.simpleString()}" for n in names]
    return docs.mapInArrow(run, ", ".join([*kinds, "score double"])).toDF(*keep, "score")
