"""Packing tokenized documents into sequences of fixed length with little padding.

Documents are cut into full windows and one rest. How many rests there are of
each length is all that the plan needs: non-negative least squares finds how
often to repeat each combination of two or three lengths that fills a window, so
that together they use up the rests. The counts are rounded, what is left is
packed greedily, and each rest then finds its place by its rank among the rests
of its length."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from eventflow.llm.components import stored
from eventflow.llm.encoding import byte_level_encoder
from eventflow.llm.packed import slices

#: Parts in which the rests of one length are ranked.
PARTS = 256

#: Turns of the least-squares solver; what it leaves over is packed greedily.
TURNS = 400


def _pieces(path: str, window: int, end_id: int, content: Callable[[bytes], object], kind: pa.DataType):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        end = np.array([end_id], "<u4").tobytes()
        encoder = byte_level_encoder(path)
        for batch in slices(batches, "text"):
            row, starts, lengths, totals, contents = [], [], [], [], []
            for i, text in enumerate(batch.column("text").to_pylist()):
                ids = encoder.ids(text or "") + end
                n = len(ids) // 4
                for start in range(0, n, window):
                    row.append(i)
                    starts.append(start)
                    lengths.append(min(window, n - start))
                    totals.append(n)
                    contents.append(content(ids[4 * start : 4 * (start + window)]))
            yield pa.RecordBatch.from_arrays(
                [batch.column("id").take(pa.array(row, pa.int64())), *(pa.array(x, pa.int64()) for x in (starts, lengths, totals)), pa.array(contents, kind)],
                ["id", "start", "length", "doc_tokens", "content"],
            )

    return run


def _combinations(window: int) -> np.ndarray:
    """All sets of two or three lengths that fill a window, a row each; a third
    length of 0 is none."""
    a, b = np.meshgrid(np.arange(1, window), np.arange(1, window), indexing="ij")
    c = window - a - b
    ok = (a >= b) & (b >= c) & (c >= 0)
    return np.stack([a[ok], b[ok], c[ok]], 1)


def _repeats(combinations: np.ndarray, histogram: np.ndarray) -> np.ndarray:
    """How often to use each combination: the least squares of what the lengths
    lack or have left, with no negative counts, by accelerated projected
    gradients."""

    def used(x: np.ndarray) -> np.ndarray:
        return np.bincount(combinations.ravel(), np.repeat(x, 3), len(histogram))

    weights = np.ones(len(histogram))
    weights[0] = 0
    v = np.random.default_rng(0).random(len(combinations))
    for _ in range(20):
        v = (used(v) * weights)[combinations].sum(1)
        norm = np.linalg.norm(v)
        v /= norm
    x = y = np.zeros(len(combinations))
    t = 1.0
    for _ in range(TURNS):
        new = np.maximum(0, y - ((used(y) - histogram) * weights)[combinations].sum(1) / (1.05 * norm))
        t, before = (1 + np.sqrt(1 + 4 * t * t)) / 2, t
        x, y = new, new + (before - 1) / t * (new - x)
    return x


def plan(histogram: np.ndarray, window: int) -> pd.DataFrame:
    """Where the rests go, given how many there are of each length (0 to window
    - 1): rests of ``length`` with ranks from ``rank`` on go to ``offset`` in the
    sequences from ``sequence`` on, up to the next row of that length."""
    left, used, places, sequence = histogram.astype(np.int64).copy(), np.zeros(window, np.int64), [], 0

    def place(lengths: list[int], times: int) -> None:
        nonlocal sequence
        offset = 0
        for n in lengths:
            places.append((n, used[n], sequence, offset))
            used[n] += times
            left[n] -= times
            offset += n
        sequence += times

    def possible(lengths: list[int]) -> int:
        return min((left[n] // lengths.count(n) for n in set(lengths)), default=0)

    combinations = _combinations(window)
    counts = _repeats(combinations, histogram)
    for k in np.argsort(-counts, kind="stable")[: np.count_nonzero(counts >= 0.5)]:
        lengths = [int(n) for n in combinations[k] if n]
        if times := min(round(counts[k]), possible(lengths)):
            place(lengths, times)
    while (longest := np.flatnonzero(left)).size:
        lengths, room = [], window
        while room and (fits := longest[longest <= room]).size:
            n = next((int(n) for n in fits[::-1] if left[n] > lengths.count(n)), 0)
            if not n:
                break
            lengths.append(n)
            room -= n
        place(lengths, possible(lengths))
    return pd.DataFrame(places, columns=["length", "rank", "sequence", "offset"], dtype="int64").sort_values(["length", "rank"])


def _placed(places: pd.DataFrame):
    """Sequence and offset of each rest, by its length and rank."""
    key = places["length"].to_numpy() * (1 << 50) + places["rank"].to_numpy()
    rank, sequence, offset = (places[c].to_numpy() for c in ("rank", "sequence", "offset"))

    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for f in frames:
            at = np.searchsorted(key, f["length"].to_numpy() * (1 << 50) + f["rank"].to_numpy(), "right") - 1
            f["sequence_id"] = sequence[at] + f["rank"] - rank[at]
            f["offset"] = offset[at]
            yield f.drop(columns="rank")

    return run


def _ranked(pieces: DataFrame, by: str, order: list[str]) -> DataFrame:
    """Number the rows of each value of ``by`` from 0, in parts, so that a common
    value isn't numbered by one task."""
    pieces = pieces.withColumn("part", F.pmod(F.xxhash64(*order), F.lit(PARTS)).cast("int"))
    counts = pieces.groupBy(by, "part").agg(F.count("*").alias("n"))
    before = F.sum("n").over(Window.partitionBy(by).orderBy("part")) - F.col("n")
    # PARTS rows for each length of a window at most, whatever the input.
    ahead = F.broadcast(counts.select(by, "part", before.alias("before")))
    own = F.row_number().over(Window.partitionBy(by, "part").orderBy(*order)) - 1
    return pieces.withColumn("own", own).join(ahead, [by, "part"]).withColumn("rank", F.col("own") + F.col("before")).drop("own", "before", "part")


def pack(
    docs: DataFrame,
    tokenizer: str,
    window: int = 1024,
    end_id: int = 0,
    id_column: str = "doc_id",
    text_column: str = "text",
    content: Callable[[bytes], object] = bytes,
    content_type: str = "binary",
) -> DataFrame:
    """Cut every text into pieces and pack these into sequences of ``window``
    tokens: ``(<id_column>, start, length, doc_tokens, content, sequence_id,
    offset)`` for each piece.

    ``tokenizer`` is the path of a byte-level vocabulary that all machines can
    read; ``end_id`` closes each text. ``content`` makes a piece's last column of
    its ids, given as little-endian unsigned 32-bit integers; by default it keeps
    them. Null and empty texts are one piece with ``end_id`` alone."""
    docs = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    kind = docs.schema["id"].dataType.simpleString()
    arrow_type = {"binary": pa.binary(), "long": pa.int64()}[content_type]
    columns = f"id {kind}, start long, length long, doc_tokens long, content {content_type}"
    pieces = stored(docs.mapInArrow(_pieces(tokenizer, window, end_id, content, arrow_type), columns), "pieces")
    full, rests = pieces.filter(F.col("length") == window), pieces.filter(F.col("length") < window)
    histogram = np.zeros(window, np.int64)
    for length, n in rests.groupBy("length").count().collect():  # window - 1 rows at most
        histogram[length] = n
    places = plan(histogram, window)
    base = int(histogram.sum())  # there are fewer sequences of rests
    order = ["id", "start", "doc_tokens", "content"]
    rests = _ranked(rests, "length", order).select(*pieces.columns, "rank").mapInPandas(_placed(places), f"{columns}, sequence_id long, offset long")
    full = full.select("*", (F.monotonically_increasing_id() + base).alias("sequence_id"), F.lit(0).cast("long").alias("offset"))
    return rests.unionByName(full).withColumnRenamed("id", id_column)
