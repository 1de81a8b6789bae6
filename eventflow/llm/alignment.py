"""Which tokens of two vocabularies stand for the same text, counted over a corpus.

Both token sequences of a text are cut where tokens of either end at the same
byte. No token goes on from one word to the next, so each word is encoded and cut once
in a task, and a text puts its words' groups together. Most of the resulting groups hold one token of each vocabulary with the same
bytes. Such pairs follow from the first id alone, so a vector as long as the
vocabulary counts them; only pairs of other groups are shuffled."""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache
from hashlib import sha256
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from eventflow.llm.components import stored
from eventflow.llm.encoding import ByteLevelEncoder, byte_letters
from eventflow.llm.packed import slices

#: Columns of lists: ids linked with the same bytes and other pairs of ids, each once
#: in a text, and how often.
_LISTS = ["same", "same_times", "pairs", "pairs_times"]
_ID = (1 << 32) - 1
_COUNTS = ["n_a", "n_b", "n_groups", "n_links"]

#: Words that a task remembers, and how many linked pairs they have on average at most;
#: then it starts anew.
REMEMBERED, PAIRS_EACH = 200_000, 8

#: The spaces that tokens of neither vocabulary go on over: those behind something else
#: than white space, but for one that ends the text.
_BETWEEN = re.compile(r" (?<=\S )(?!\Z)")


def _crossed(group_a: np.ndarray, a: np.ndarray, group_b: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, ...]:
    """Each different id of either side with each of the other side's, within every
    group: ``(group, a, b, times)``. Ids have fewer than 32 bits."""
    a, times_a = np.unique(group_a << 32 | a, return_counts=True)
    b, times_b = np.unique(group_b << 32 | b, return_counts=True)
    first, last = (np.searchsorted(b >> 32, a >> 32, side) for side in ("left", "right"))
    own = np.repeat(np.arange(len(a)), last - first)
    other = np.arange(len(own)) - np.repeat(np.cumsum(last - first) - last, last - first)
    return a[own] >> 32, a[own] & _ID, b[other] & _ID, times_a[own] * times_b[other]


def _lists(row: np.ndarray, n: int, *columns: np.ndarray | pa.Array) -> list[pa.ListArray]:
    """Lists of the values of each of ``n`` rows, which come in order."""
    ends = pa.array(np.append(0, np.cumsum(np.bincount(row, minlength=n))).astype(np.int32))
    return [pa.ListArray.from_arrays(ends, pa.array(c)) for c in columns]


class PieceEncoder:
    """Encodes texts in a sentencepiece vocabulary."""

    def __init__(self, path: str):
        self.library = SentencePieceProcessor(model_file=path)
        pieces = [self.library.id_to_piece(i) for i in range(len(self.library))]
        self.bytes = [bytes([int(p[1:-1], 16)]) if self.library.is_byte(i) else p.replace("▁", " ").encode() for i, p in enumerate(pieces)]
        if any("▁" in p.lstrip("▁") for p in pieces):
            raise ValueError(f"{path} has pieces of several words")

    def encoded(self, texts: list[str]) -> Iterator[list[int] | None]:
        """The ids of each text; None if they don't give back the text."""
        for text, ids in zip(texts, self.library.encode(texts, num_threads=1), strict=True):
            yield ids if b"".join([self.bytes[i] for i in ids]) == b" " + text.encode() else None


class _Numbers(dict):
    """A number for each key, in the order in which they are first looked up."""

    def __missing__(self, key: str) -> int:
        self[key] = number = len(self)
        return number


class Aligner:
    """Aligns the tokens of texts in two vocabularies, word by word."""

    def __init__(self, a: str, b: str):
        self.encoders = ByteLevelEncoder(a), PieceEncoder(b)
        library, letters = self.encoders[0].library, byte_letters()
        self.encoders[0].special, library.encode_special_tokens = [], True
        tokens = {i: t for t, i in library.get_vocab().items()}
        sides = [bytes(letters.get(c, 0) for c in tokens.get(i, "")) for i in range(max(tokens) + 1)], self.encoders[1].bytes
        # Single bytes come first, as a piece is preferred to them.
        same = {sides[1][i]: i for i in sorted(range(len(sides[1])), key=self.encoders[1].library.is_byte, reverse=True)}
        self.same = np.array([same.get(t, -1) for t in sides[0]])
        self.lengths = [np.array([len(t) for t in side]) for side in sides]
        self.names = [np.array([[f"{i}{end}" for i in range(len(side))] for end in ends], object) for side, ends in zip(sides, (",|", ",;"), strict=True)]
        self.forget()

    def forget(self) -> None:
        """Remember no words."""
        self.numbers, self.known = _Numbers(), self.aligned([])

    def aligned(self, words: list[str]) -> pa.RecordBatch:
        """For each word with a space before it: its counts, its groups as text, and its
        linked pairs of ids, each as one number, with how often they are linked. The
        groups are null if its tokens don't give it back."""
        n = len(words)
        found = [list(self.encoders[0].encoded([f" {w}" for w in words])), list(self.encoders[1].encoded(words))]
        lost = np.array([ids is None for ids in found[1]], bool)
        found = [[[] if gone else ids for gone, ids in zip(lost, side, strict=True)] for side in found]
        sizes = [np.fromiter(map(len, side), np.int64, n) for side in found]
        a, b = (np.fromiter(chain.from_iterable(side), np.int64, size.sum()) for side, size in zip(found, sizes, strict=True))
        # Bytes of all words one after another, so that words end where groups do.
        ends, others = np.cumsum(self.lengths[0][a]), np.cumsum(self.lengths[1][b])
        cut, other_cut = (np.isin(x, y, assume_unique=True) for x, y in ((ends, others), (others, ends)))
        group, other_group = np.cumsum(cut) - cut, np.cumsum(other_cut) - other_cut
        word = np.repeat(np.arange(n), sizes[0])[cut]
        in_a, in_b = np.bincount(group), np.bincount(other_group)

        # A name for each token, in the order of groups; the last of each side differs.
        names = np.empty(len(a) + len(b), object)
        names[np.arange(len(a)) + (np.cumsum(in_b) - in_b)[group]] = self.names[0][cut.astype(int), a]
        names[np.arange(len(b)) + np.cumsum(in_a)[other_group]] = self.names[1][other_cut.astype(int), b]
        stops = np.cumsum(sizes[0] + sizes[1]).tolist()
        groups = [None if gone else "".join(names[i:j].tolist())[:-1] for gone, i, j in zip(lost, [0, *stops], stops, strict=False)]

        single = (in_a == 1) & (in_b == 1)
        one, other_one = single[group], single[other_group]
        more, x, y, times = _crossed(group[~one], a[~one], other_group[~other_one], b[~other_one])
        row = np.concatenate([word[group[one]], word[more]])
        pairs = np.concatenate([a[one], x]) * len(self.lengths[1]) + np.concatenate([b[other_one], y])
        times, order = np.concatenate([np.ones(one.sum(), np.int64), times]), np.argsort(row, kind="stable")
        counts = [*sizes, np.bincount(word, minlength=n), np.bincount(row, times, n).astype(np.int64)]
        return pa.RecordBatch.from_arrays([*map(pa.array, counts), pa.array(groups, pa.large_string()), *_lists(row, n, pairs[order], times[order])], [*_COUNTS, "groups", "pairs", "times"])

    def align(self, texts: list[str]) -> tuple[list[pa.Array], list[str], list[pa.ListArray]]:
        """The columns of counts, the groups as text and the columns of lists."""
        if len(self.numbers) > REMEMBERED or len(self.known["pairs"].values) > PAIRS_EACH * REMEMBERED:
            self.forget()
        n, words = len(texts), [_BETWEEN.split(t) if t else [] for t in texts]
        row = np.repeat(np.arange(n), [len(w) for w in words])
        word = np.fromiter(map(self.numbers.__getitem__, chain.from_iterable(words)), np.int64, len(row))
        self.known = pa.concat_batches([self.known, self.aligned(list(self.numbers)[len(self.known) :])])
        lost = self.known["groups"].is_null().to_numpy(zero_copy_only=False)[word]
        whole = ~np.isin(row, row[lost])
        row, found = row[whole], self.known.take(pa.array(word[whole]))
        counts = [pa.array(np.bincount(row, found[c], n).astype(np.int64)) for c in _COUNTS]
        groups = pc.binary_join(_lists(row, n, found["groups"])[0], pa.scalar(";", pa.large_string())).to_pylist()

        # Each pair of a text once. Those with the same bytes follow from the first id.
        size_a, size_b = map(len, self.lengths)
        row = np.repeat(row, found["pairs"].value_lengths())
        keys, at = np.unique(row * (size_a * size_b) + found["pairs"].flatten().to_numpy(), return_inverse=True)
        times = np.bincount(at, found["times"].flatten()).astype(np.int64)
        keys, y = np.divmod(keys, size_b)
        row, x = np.divmod(keys, size_a)
        equal = self.same[x] == y
        return counts, groups, [*_lists(row[equal], n, x[equal], times[equal]), *_lists(row[~equal], n, x[~equal] << 32 | y[~equal], times[~equal])]


@lru_cache(maxsize=1)
def _aligner(a: str, b: str) -> Aligner:
    return Aligner(a, b)


def _aligned(a: str, b: str, digest: bool):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = _aligner(a, b)
        for batch in slices(batches, "text"):
            counts, groups, lists = aligner.align([t or "" for t in batch.column("text").to_pylist()])
            if digest:
                groups = [g and sha256(g.encode()).hexdigest() for g in groups]
            yield pa.RecordBatch.from_arrays([batch.column("id"), *counts, pa.array(groups, pa.string()), *lists], ["id", *_COUNTS, "groups", *_LISTS])

    return run


def _id_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How many texts of the task link each id with the same bytes."""
    counts = np.zeros(0, np.int64)
    for batch in batches:
        more = np.bincount(batch.column("same").flatten().to_numpy(), minlength=len(counts))
        more[: len(counts)] += counts
        counts = more
    ids = np.flatnonzero(counts)
    yield pa.RecordBatch.from_arrays([pa.array(ids), pa.array(counts[ids])], ["a", "n"])


def _scored(same: np.ndarray, best: np.ndarray, pairs: np.ndarray, counts: np.ndarray):
    """Sum up each text's counts. Pairs that aren't among the given ones are left."""
    pairs, counts = np.append(pairs, np.iinfo(np.int64).max), np.append(counts, 0)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            n_best, total = np.zeros(len(batch), np.int64), np.zeros(len(batch), np.int64)

            def lists(column: str, batch: pa.RecordBatch = batch) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
                values, times = (batch.column(c) for c in (column, f"{column}_times"))
                return np.repeat(np.arange(len(batch)), values.value_lengths().to_numpy()), values.flatten().to_numpy(), times.flatten().to_numpy()

            row, keys, times = lists("pairs")
            at = np.searchsorted(pairs, keys)
            known = pairs[at] == keys
            row_same, ids, times_same = lists("same")
            for r, a, count, t in ((row_same, ids, same[ids], times_same), (row[known], keys[known] >> 32, counts[at[known]], times[known])):
                np.add.at(total, r, t * count)
                np.add.at(n_best, r, t * (count == best[a]))
            ends = pa.array(np.append(0, np.cumsum(np.bincount(row[~known], minlength=len(batch)))).astype(np.int32))
            left = [pa.ListArray.from_arrays(ends, pa.array(v[~known])) for v in (keys, times)]
            kept = [batch.column(c) for c in ("row", "id", *_COUNTS, "groups")]
            yield pa.RecordBatch.from_arrays([*kept, pa.array(n_best), pa.array(total), *left], ["row", "id", *_COUNTS, "groups", "n_best", "count_sum", "pairs", "pairs_times"])

    return run


def align(docs: DataFrame, a: str, b: str, id_column: str = "doc_id", text_column: str = "text", digest: bool = False, known: int = 1 << 19) -> DataFrame:
    """``(<id_column>, n_a, n_b, n_groups, n_links, n_best, count_sum, groups)`` for
    every row: how its text's tokens in two vocabularies correspond.

    ``a`` is a byte-level ``tokenizers`` file and ``b`` a ``sentencepiece`` model that
    puts a space before a text; ``a`` gets one too. Strings of special tokens are
    plain text. A group has the tokens between two places where both end one, written
    as ``a1,a2|b1;a3|b2,b3``, or hashed by SHA-256 with ``digest``. Each token of a
    group is linked with each of the other vocabulary. A pair's count is the number of
    rows that have it linked: ``count_sum`` adds it up over a row's links, and
    ``n_best`` are those links whose count is the highest of their id in ``a``.

    Texts that are null or empty, or that the tokens don't give back byte for byte,
    have no tokens. Repeated rows count each.

    The ``known`` most frequent pairs are sent to all tasks. All others are rarer than
    these, so no key is crowded when they are joined."""
    docs = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    kind = docs.schema["id"].dataType.simpleString()
    counts, arrays = "n_a long, n_b long, n_groups long, n_links long, groups string", ", ".join(f"{c} array<long>" for c in _LISTS)
    rows = stored(docs.mapInArrow(_aligned(a, b, digest), f"id {kind}, {counts}, {arrays}").withColumn("row", F.monotonically_increasing_id()), "aligned")

    same = rows.select("same").mapInArrow(_id_counts, "a long, n long").groupBy("a").agg(F.sum("n").alias("n"))
    same = stored(same, "same-counts")
    pairs = stored(rows.select(F.explode("pairs").alias("pair")).groupBy("pair").agg(F.count("*").alias("n")), "pair-counts")
    first = F.shiftright("pair", 32).alias("a")
    best = same.unionByName(pairs.select(first, "n")).groupBy("a").agg(F.max("n").alias("n"))
    # Both have a row for each id of the vocabulary at most.
    same_counts, best_counts = same.toArrow(), best.toArrow()
    size = 1 + max(best_counts["a"].to_pylist(), default=0)
    vectors = []
    for table in (same_counts, best_counts):
        vectors.append(np.zeros(size, np.int64))
        vectors[-1][table["a"].to_numpy()] = table["n"].to_numpy()

    # The least power of two from which on at most `known` pairs occur as often.
    level = F.floor(F.log2("n")).cast("int")
    least, total = 0, 0
    for r in pairs.groupBy(level.alias("level")).agg(F.count("*").alias("n")).orderBy(F.desc("level")).collect():  # 64 rows at most
        total += r["n"]
        if total > known:
            least = r["level"] + 1
            break
    frequent = pairs.filter(level >= least).toArrow().sort_by("pair")  # `known` rows at most
    score = _scored(*vectors, frequent["pair"].to_numpy(), frequent["n"].to_numpy())
    scores = stored(rows.mapInArrow(score, f"row long, id {kind}, {counts}, n_best long, count_sum long, pairs array<long>, pairs_times array<long>"), "scores")

    # The pairs left, each with its count and the highest count of its id in `a`.
    left = scores.select("row", F.inline(F.arrays_zip(F.col("pairs").alias("pair"), F.col("pairs_times").alias("times"))))
    rare = pairs.filter(level < least).withColumn("a", first).join(F.broadcast(best.withColumnRenamed("n", "most")), "a")
    more = left.join(rare, "pair").groupBy("row").agg(
        F.sum(F.col("times") * F.col("n")).alias("more"), F.sum(F.when(F.col("n") == F.col("most"), F.col("times"))).alias("more_best")
    )
    return scores.join(more, "row", "left").select(
        F.col("id").alias(id_column), *_COUNTS,
        (F.col("n_best") + F.coalesce("more_best", F.lit(0))).alias("n_best"),
        (F.col("count_sum") + F.coalesce("more", F.lit(0))).alias("count_sum"),
        "groups",
    )
