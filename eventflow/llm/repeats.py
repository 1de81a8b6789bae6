"""Passages that occur more than once in a corpus, found byte for byte.

Passages are found by fingerprints, 64-bit hashes of stretches of text. No suffix
array or Burrows-Wheeler transform is built: to merge those of many machines, all
suffixes of the corpus have to be put in order, while equal fingerprints meet by a
plain grouping.

Only anchors have fingerprints: the position with the smallest hash in every window
of half a passage, which any two copies of a passage have in common. An anchor
stands for a block of neighbouring passages. A turn puts those blocks together that
share what all passages of a block have in common (their ``name``), and tells them
apart by everything that the block covers (its ``letter``). A name that only one
block has ends there; if all that share it agree in everything, their passages are
repeated; the others go on in smaller blocks, down to single passages. So each turn
handles less than the one before.

Two differing passages have to agree in 128 bits to be taken as equal."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventflow.llm.components import remove_stored, stored
from eventflow.llm.packed import Stretches, counted_words, hashed_words, mixed, packed, slices


def _anchors(data: np.ndarray, ends: np.ndarray, length: int) -> tuple[np.ndarray, ...]:
    """The anchors of all passages of ``length`` bytes or words: for each run of
    passages with the same anchor the text, first and last start, and the anchor."""
    window, n = length // 2, len(data)
    starts = np.zeros(n + 1, np.int32)
    long = np.diff(ends) >= length
    np.add.at(starts, ends[:-1][long], 1)
    np.add.at(starts, ends[1:][long] - length + 1, -1)
    at = np.flatnonzero(np.cumsum(starts[:-1]))
    if not len(at):
        return (np.zeros(0, np.int64),) * 4
    # Eight bytes from each position on, or one of each of eight words, hashed, with
    # the position as low bits; fewer if they would reach beyond a short passage.
    eight = data.astype(np.uint8).astype(np.uint64)
    for k in (1, 2, 4):
        if window + 2 * k <= length + 1:
            eight[:-k] |= eight[k:] << np.uint64(8 * k)
    low = np.uint64((1 << n.bit_length()) - 1)
    least = (mixed(eight) & ~low) | np.arange(n, dtype=np.uint64)
    span = 1
    while 2 * span <= window:
        least[: n - span] = np.minimum(least[: n - span], least[span:])
        span *= 2
    least = np.minimum(least[at], least[at + window - span])
    anchor, text = (least & low).astype(np.int64), np.searchsorted(ends, at, "right") - 1
    new = np.flatnonzero(np.concatenate([[True], (anchor[1:] != anchor[:-1]) | (text[1:] != text[:-1])]))
    last = np.concatenate([new[1:], [len(at)]]) - 1
    return text[new], at[new], at[last], anchor[new]


COLUMNS = "name long, letter long, text_key long, n_bytes int, first int, last int, anchor int, through int, n long"


def _blocks(batch: pa.RecordBatch, data: np.ndarray, ends: np.ndarray, length: int, width: int, text, first, last, anchor, name) -> pa.RecordBatch:
    """Split runs of passages into blocks of ``width`` starts, counted back from
    the anchor. ``name`` hashes what a block's passages have in common, and
    ``letter`` all that they cover.

    A text that says the same over and over has equal blocks side by side. They
    make one row: the first of them, their number ``n``, and the last start of
    the last one, ``through``."""
    low, high = (anchor - last) // width, (anchor - first) // width
    n = high - low + 1
    row = np.repeat(np.arange(len(n)), n)
    block = np.arange(len(row)) - np.repeat(np.cumsum(n) - n, n) + low[row]
    text, first, last, anchor, name = text[row], first[row], last[row], anchor[row], name[row]
    end = anchor - width * block
    begin = end - width + 1
    before, after = np.maximum(ends[text], begin), np.minimum(ends[text + 1], end + length)
    name = mixed(name + Stretches(data).hashes(end, begin + length) + block.astype(np.uint64))
    letter = mixed(Stretches(data, 1).hashes(before, after) + (end - before).astype(np.uint64))
    first, last = np.maximum(first, begin), np.minimum(last, end)
    new = np.ones(len(row), bool)
    new[1:] = (name[1:] != name[:-1]) | (letter[1:] != letter[:-1]) | (text[1:] != text[:-1]) | (first[1:] != last[:-1] + 1)
    at = np.flatnonzero(new)
    n = np.diff(np.append(at, len(row)))
    zero, rows = ends[text[at]], pa.array(text[at])
    places = [(x - zero).astype(np.int32) for x in (first[at], last[at], anchor[at], last[at + n - 1])]
    return pa.RecordBatch.from_arrays(
        [pa.array(name[at].view(np.int64)), pa.array(letter[at].view(np.int64)), batch.column("text_key").take(rows), batch.column("n_bytes").take(rows), *map(pa.array, places), pa.array(n)],
        ["name", "letter", "text_key", "n_bytes", "first", "last", "anchor", "through", "n"],
    )


def _anchored(length: int, units: Callable):
    """The block of passages at each anchor."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            data, ends = units(batch.column("text"))
            text, first, last, anchor = _anchors(data, ends, length)
            yield _blocks(batch, data, ends, length, length // 2, text, first, last, anchor, np.zeros(len(text), np.uint64))

    return run


def _counted(length: int, units: Callable):
    """How often each slice of the corpus has each kind of block."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for blocks in _anchored(length, units)(batches):
            name, letter, n = (blocks.column(c).to_numpy() for c in ("name", "letter", "n"))
            order = np.lexsort((letter, name))
            name, letter, n = name[order], letter[order], n[order]
            new = np.ones(len(name), bool)
            new[1:] = (name[1:] != name[:-1]) | (letter[1:] != letter[:-1])
            at = np.flatnonzero(new)
            yield pa.RecordBatch.from_arrays([pa.array(name[at]), pa.array(letter[at]), pa.array(np.add.reduceat(n, at))], ["name", "letter", "n"])

    return run


def _narrower(length: int, width: int, units: Callable):
    """The ``open`` runs of passages of each text, in smaller blocks."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            data, ends = units(batch.column("text"))
            lists = batch.column("open")
            text, runs = pc.list_parent_indices(lists).to_numpy().astype(np.int64), pc.list_flatten(lists)
            first, last, anchor = (runs.field(k).to_numpy() + ends[text] for k in ("first", "last", "anchor"))
            yield _blocks(batch, data, ends, length, width, text, first, last, anchor, runs.field("name").to_numpy().view(np.uint64))

    return run


def _cut(length: int, in_words: bool):
    """Join the ranges of starts to the runs of bytes they cover, and cut them."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            spans, kept = [], []
            for text, starts in zip(batch.column("text"), batch.column("starts"), strict=True):
                text = (text.as_py() or "").encode()
                runs: list[list[int]] = []
                for first, last in sorted((s["first"], s["last"]) for s in starts.as_py() or ()):
                    if runs and first <= runs[-1][1]:
                        runs[-1][1] = max(runs[-1][1], last + length)
                    else:
                        runs.append([first, last + length])
                if in_words and runs:
                    begin, end, _ = counted_words(np.frombuffer(text, np.uint8), np.array([0, len(text)]))
                    runs = [[int(begin[a]), int(end[b - 1])] for a, b in runs]
                spans.append([{"first": a, "last": b} for a, b in runs])
                edges = [0, *(x for r in runs for x in r), len(text)]
                kept.append(b"".join(text[a:b] for a, b in zip(edges[::2], edges[1::2], strict=True)))
            kinds = pa.list_(pa.struct([("first", pa.int32()), ("last", pa.int32())]))
            yield pa.RecordBatch.from_arrays([batch.column("id"), batch.column("n_bytes"), pa.array(spans, kinds), pa.array(kept, pa.binary())], ["id", "n_bytes", "spans", "kept"])

    return run


KEY = ["text_key", "n_bytes"]
RUN = [*KEY, "first", "through"]


def _matched(counts: DataFrame, blocks: DataFrame, made: list[str]) -> tuple[DataFrame, DataFrame]:
    """One turn: the runs of passages that are repeated as a whole, and one run
    for each kind of block that still has to be split."""
    shared = counts.groupBy("name").agg(F.sum("n").alias("n"), (F.min("letter") != F.max("letter")).alias("splits")).filter("n > 1")
    met = stored(blocks.join(stored(shared.select("name", "splits"), "shared-names", made), "name"), "matches", made)
    split = met.filter("splits")
    kinds = stored(split.groupBy("name", "letter").agg(F.sum("n").alias("n"), F.min(F.struct(*KEY, "first", "last", "anchor")).alias("one")), "kinds", made)
    whole = split.join(kinds.filter("n > 1").select("name", "letter"), ["name", "letter"])
    return met.filter("not splits").select(RUN).unionByName(whole.select(RUN)), kinds.select("name", "one.*")


def _repeated_starts(texts: DataFrame, length: int, units: Callable, made: list[str]) -> DataFrame:
    """``(text_key, n_bytes, first, through)``: runs of starts of the passages that
    occur elsewhere too. They are read from the tables added to ``made``."""
    anchored = texts.mapInArrow(_anchored(length, units), COLUMNS)
    repeated, still_open = _matched(texts.mapInArrow(_counted(length, units), "name long, letter long, n long"), anchored, made)
    for width in (max(1, min(16, length // 10)), 1):
        runs = still_open.groupBy(KEY).agg(F.collect_list(F.struct("name", "first", "last", "anchor")).alias("open"))
        texts = stored(texts.drop("open").join(runs, KEY), "open-texts", made)
        blocks = stored(texts.mapInArrow(_narrower(length, width, units), COLUMNS), "blocks", made)
        more, still_open = _matched(blocks, blocks, made)
        repeated = repeated.unionByName(more)
    return repeated


def remove_repeats(docs: DataFrame, length: int = 400, id_column: str = "doc_id", text_column: str = "text", in_words: bool = False) -> DataFrame:
    """Cut every byte that lies in a passage of ``length`` bytes which also
    starts anywhere else in the corpus, in the same text or in another.

    Returns ``(<id_column>, n_bytes, spans, kept)`` for every row: the length of
    the text in UTF-8, the maximal runs of bytes removed, and the bytes left,
    joined. Passages never cross texts, may overlap, and are judged on the texts
    as given. Null texts count as empty; repeated rows are copies of each other.

    With ``in_words``, passages are ``length`` whole words (see
    ``packed.counted_words``), whatever white space stands between them."""
    docs = docs.select(
        F.col(id_column).alias("id"), F.coalesce(text_column, F.lit("")).alias("text")
    ).select("id", "text", F.xxhash64("text").alias("text_key"), F.octet_length("text").alias("n_bytes"))
    made: list[str] = []
    starts = _repeated_starts(docs.filter(F.col("n_bytes") >= length).drop("id"), length, hashed_words if in_words else packed, made).distinct()
    by_text = stored(starts.groupBy(KEY).agg(F.collect_list(F.struct("first", F.col("through").alias("last"))).alias("starts")), "starts")
    remove_stored(docs.sparkSession, made)
    kind = docs.schema["id"].dataType.simpleString()
    out = docs.join(by_text, KEY, "left").mapInArrow(_cut(length, in_words), f"id {kind}, n_bytes int, spans array<struct<first: int, last: int>>, kept binary")
    return out.withColumnRenamed("id", id_column)
