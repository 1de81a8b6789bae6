"""Fingerprints of texts that differ in as few bits as the texts do in edits.

A walk goes through a text and stays at each character for a random number of steps,
which depends on the character and on the time. All texts share these numbers, so
soon after an edit the walks through two texts are at the same character at the same
time again: what was an edit distance has become one between sequences compared step
by step. A fingerprint has a bit for each of some times, drawn so that texts of
different lengths still share most of them."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType

from eventflow.llm.components import components, stored
from eventflow.llm.packed import mixed, slices

#: Bits of a fingerprint, and characters that each of them depends on.
BITS, GRAM = 512, 3

#: Kinds of characters and times for which stays are drawn; both then repeat.
KINDS, TIMES = 256, 4096

#: Texts that share a key and are compared in one task, at most.
CROWD = 1 << 16

#: Texts of which the walks are computed together, at the least.
TOGETHER = 32

#: Bytes of texts handled at a time; a longer text is handled alone.
SLICE = 4 << 20

_RANDOM = np.random.default_rng(13)

#: For each kind, the steps that a walk stays at it from each time on: one with
#: probability 1/2, two with 1/4, and so on.
_STAYS = np.minimum(_RANDOM.geometric(0.5, KINDS * TIMES), 255).astype(np.uint8)

_SALTS = _RANDOM.integers(1, 1 << 63, BITS, np.uint64)


def _drawn_times(most: int = 96) -> np.ndarray:
    """For each bit a rising row of times. Its last one before the end of a walk of
    any length is drawn evenly from that walk: from a time t on, the next one is
    beyond m with probability (t + 1) / (m + 1)."""
    rows = np.zeros((BITS, most))
    for k in range(1, most):
        rows[:, k] = np.floor((rows[:, k - 1] + 1) / (1 - _RANDOM.random(BITS)))
    return np.minimum(rows, 1 << 62).astype(np.int64)


_DRAWN = _drawn_times()


def _walks(codes: np.ndarray, begins: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The time at which each text's walk leaves each of its characters. All texts go
    on together, as long as there are enough of them; then each of the longest alone."""
    kinds = ((codes ^ codes >> 8) & (KINDS - 1)).astype(np.int64) * TIMES
    order = np.argsort(-sizes, kind="stable")
    begins, sizes, last = begins[order], sizes[order], TIMES - 1
    ends, now = np.zeros(len(codes), np.int64), np.zeros(len(sizes), np.int64)
    going = np.searchsorted(-sizes, -np.arange(sizes[0] if len(sizes) else 0)).tolist()
    step = 0
    while step < len(going) and going[step] >= TOGETHER:
        here, time = begins[: going[step]] + step, now[: going[step]]
        time += _STAYS[kinds[here] + (time & last)]
        ends[here] = time
        step += 1
    stays = _STAYS.tobytes()
    for k in range(going[step] if step < len(going) else 0):
        time, left = int(now[k]), []
        for kind in kinds[begins[k] + step : begins[k] + sizes[k]].tolist():
            time += stays[kind + (time & last)]
            left.append(time)
        ends[begins[k] + step : begins[k] + sizes[k]] = left
    return ends


def text_bits(texts: list[str]) -> np.ndarray:
    """The bits of each text's fingerprint, as a row of numbers of 64 bits."""
    sizes = np.array([len(t) for t in texts], np.int64)
    out = np.zeros((len(texts), BITS // 64), np.int64)
    rows = np.flatnonzero(sizes)
    if not len(rows):
        return out
    codes, sizes = np.frombuffer("".join(texts).encode("utf-32-le", "surrogatepass"), "<u4"), sizes[rows]
    stops = np.cumsum(sizes)
    ends = _walks(codes, stops - sizes, sizes)
    length = ends[stops - 1]
    drawn = _DRAWN[:, : 1 + int((_DRAWN.min(0) < length.max()).sum())]
    at = np.stack([drawn[np.arange(BITS), (drawn < n).sum(1) - 1] for n in length.tolist()])
    # Times of one text after another, so that one search finds all characters.
    before = (np.cumsum(length) - length)[:, None]
    here = np.searchsorted(ends + np.repeat(before[:, 0], sizes), at + before, "right")
    grams = np.broadcast_to(_SALTS, here.shape)
    for k in range(GRAM):
        inside = here + k < stops[:, None]
        grams = mixed(grams + np.where(inside, codes[np.minimum(here + k, len(codes) - 1)] + np.uint64(1), np.uint64(0)))
    out[rows] = np.packbits((grams >> np.uint64(63)).astype(bool), axis=1).view(">i8")
    return out


@F.arrow_udf(ArrayType(LongType()))
def _fingerprints(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
    for column in columns:
        batches = slices(iter([pa.record_batch([column], ["text"])]), "text", SLICE)
        bits = [text_bits([t or "" for t in b.column("text").to_pylist()]) for b in batches]
        flat = pa.array(np.concatenate([np.zeros(0, np.int64), *(b.ravel() for b in bits)]))
        yield pa.FixedSizeListArray.from_arrays(flat, BITS // 64).cast(pa.list_(pa.int64()))


def edit_fingerprint(text: Column) -> Column:
    """A text's fingerprint of 512 bits, as an array of eight numbers. Equal texts have
    equal ones; null counts as empty. The whole text takes part, whatever its length."""
    return _fingerprints(text)


def fingerprint_text(fingerprint: Column) -> Column:
    """A fingerprint as 128 hexadecimal digits."""
    return F.array_join(F.transform(fingerprint, lambda x: F.lpad(F.lower(F.hex(x)), 16, "0")), "")


def likeness(a: Column, b: Column) -> Column:
    """About the share of two texts that is the same in both, from their fingerprints:
    1 for equal ones, about 0 for unrelated texts, of which half the bits agree."""
    differing = F.aggregate(F.zip_with(a, b, lambda x, y: F.bit_count(x.bitwiseXOR(y))), F.lit(0), lambda total, n: total + n)
    return F.greatest(F.lit(0.0), 1 - 2 * differing / BITS)


def shared_bits(texts: int, most: int) -> list[np.ndarray]:
    """Sets of bits, so that fingerprints that differ in ``most`` bits agree in all bits
    of at least one set.

    The bits are cut into parts, of which all but ``most`` are the same in both. The
    parts are dealt to one group fewer than that, so two equal ones share a group: a set
    is any two parts of a group. It has a few more bits than tell so many texts apart,
    so that unrelated ones seldom meet."""
    parts = min(BITS, max(most + 2, 2 * BITS // (texts.bit_length() + 6)))
    if parts < most + 2:
        return [np.zeros(0, np.int64)]
    bits = np.array_split(np.arange(BITS), parts)
    groups = np.array_split(np.arange(parts), parts - most - 1)
    return [np.concatenate([bits[i], bits[j]]) for group in groups for i, j in combinations(group, 2)]


def _bits_key(fingerprint: Column, bits: np.ndarray, seed: int) -> Column:
    """A key of 40 bits from some bits of the fingerprint, the others masked."""
    mask = np.zeros(BITS, bool)
    mask[bits] = True
    masks = np.packbits(mask).view(">i8").tolist()
    return F.shiftrightunsigned(F.xxhash64(F.lit(seed), *(F.get(fingerprint, F.lit(i)).bitwiseAND(m) for i, m in enumerate(masks) if m)), 24)


def _connect(most: int):
    """Links that connect all texts of a crowd that differ in ``most`` bits at most,
    directly or over others. Texts that are already connected aren't compared again."""

    def run(table: pa.Table) -> pa.Table:
        table = table.combine_chunks().sort_by("crowd")
        crowd, number = (table.column(c).to_numpy() for c in ("crowd", "number"))
        prints = table.column("print").combine_chunks().flatten().to_numpy().view(np.uint64).reshape(len(crowd), -1)
        starts = np.flatnonzero(np.r_[True, crowd[1:] != crowd[:-1]])
        sizes = np.diff(np.r_[starts, len(crowd)])
        first = np.repeat(starts, sizes)
        linked = np.bitwise_count(prints ^ prints[first]).sum(1) <= most
        a, b = [np.flatnonzero(linked)], [first[linked]]
        apart = np.add.reduceat(~linked, starts, dtype=np.int64)
        for k in np.flatnonzero((apart > 0) & (sizes > 2)):
            start, members = starts[k], prints[starts[k] : starts[k] + sizes[k]]
            group = np.where(linked[start : start + sizes[k]], 0, np.arange(sizes[k]))
            for one in np.flatnonzero(group):
                others = np.flatnonzero(group != group[one])
                near = others[np.bitwise_count(members[others] ^ members[one]).sum(1) <= most]
                if len(near):
                    met, at = np.unique(group[near], return_index=True)
                    a.append(np.full(len(met), start + one))
                    b.append(start + near[at])
                    group[np.isin(group, met)] = group[one]
        a, b = number[np.concatenate(a)], number[np.concatenate(b)]
        return pa.table({"a": a[a != b], "b": b[a != b]})

    return run


def similar_texts(docs: DataFrame, least: float = 0.9, id_column: str = "doc_id", fingerprint_column: str = "fingerprint") -> DataFrame:
    """``(<id_column>, component_id, kept)`` for every row: the smallest id that can be
    reached over fingerprints with a likeness of ``least``, and whether it is its own.

    No link is missed: fingerprints that are so much alike agree in all bits of some
    key, and those that share a key are compared until all that are linked are
    connected. Equal fingerprints are compared once, and so are texts that meet in the
    same company under several keys. Rows with a null fingerprint are linked with
    nothing."""
    rows = docs.select(F.col(id_column).alias("id"), F.col(fingerprint_column).alias("print"))
    rows = rows.withColumn("key", F.when(F.col("print").isNotNull(), F.xxhash64("print")))
    distinct = rows.filter("key is not null").groupBy("key").agg(F.first("print").alias("print"), F.min("id").alias("id"))
    distinct = stored(distinct.withColumn("number", F.monotonically_increasing_id()), "fingerprints")
    texts, most = distinct.count(), max(n for n in range(BITS + 1) if max(0.0, 1 - 2 * n / BITS) >= least)
    keys = F.array(*(_bits_key(F.col("print"), bits, seed) for seed, bits in enumerate(shared_bits(texts, most))))
    company = Window.partitionBy("table")
    met = distinct.select("number", F.explode(keys).alias("table")).select(
        "number", F.count("*").over(company).alias("n"), F.min("number").over(company).alias("low"), F.max("number").over(company).alias("high"), F.bit_xor(F.xxhash64("number")).over(company).alias("all")
    )
    crowds = met.filter("n > 1").select("number", "n", F.xxhash64("n", "low", "high", "all").alias("crowd")).distinct()
    # A large crowd is compared in blocks, each two of them in a task; small ones share a task.
    blocks = F.ceil(F.col("n") / CROWD)
    own = F.pmod(F.xxhash64("number"), blocks)
    pairs = F.transform(F.sequence(F.lit(0).cast("long"), blocks - 1), lambda other: F.struct(F.least(own, other).alias("i"), F.greatest(own, other).alias("j")))
    task = F.when(blocks > 1, F.col("crowd")).otherwise(F.pmod("crowd", F.lit(texts // 4096 + 1)))
    dealt = crowds.select("number", "crowd", task.alias("task"), F.explode(pairs).alias("pair")).join(distinct.select("number", "print"), "number")
    links = dealt.select("task", "pair.i", "pair.j", "crowd", "number", "print").groupBy("task", "i", "j").applyInArrow(_connect(most), "a long, b long")
    groups = components(links).withColumnRenamed("id", "number")
    named = distinct.select("key", "number", "id").join(groups, "number", "left").withColumn("component", F.coalesce("component", "number"))
    named = stored(named, "named")
    groups = named.join(named.groupBy("component").agg(F.min("id").alias("component_id")), "component").select("key", "component_id")
    component = F.coalesce("component_id", "id")
    return rows.join(groups, "key", "left").select(F.col("id").alias(id_column), component.alias("component_id"), F.coalesce(F.col("id") == component, F.lit(False)).alias("kept"))
