"""Near-duplicate texts by MinHash with tensored banding.

Two texts are linked if the sets of their word shingles have a Jaccard
similarity of at least ``percent`` %. Banding usually needs a key of several
minhashes of its own for each of L tables. Here a few short keys are computed
for either side of a grid, and table (i, j) is keyed by the i-th left and the
j-th right key: L tables for about two times the square root of L short keys.
Every link is confirmed on the full sets."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventflow.llm.components import components, remove_stored, stored
from eventflow.llm.packed import ASCII_SPACE, Stretches, mixed, packed, shingles, slices, words

#: Minhashes in each short key and number of short keys, for either side. At
#: similarity 0.8, 3 linked pairs in 1,000 agree in none of the 60 tables; a
#: table's key has 5 minhashes, so that unrelated texts seldom meet.
GRID = ((2, 6), (3, 10))

#: Texts in a block, when the texts of a crowded key are compared in full.
BLOCK = 256

_SEEDS = np.random.default_rng(11).integers(1, 1 << 63, (2, 64, 4), np.uint64) | np.uint64(1)


def _sets(batch: pa.RecordBatch, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Shingles of each text of the ``text`` column, and where each begins."""
    data, ends = packed(batch.column("text"))
    first, last, texts = words(data, ends, ASCII_SPACE)
    return shingles(Stretches(data, fold_case=True).hashes(first, last), texts, size)


def _signatures(size: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            h, begins = _sets(batch, size)
            n, keys = np.zeros(len(batch), np.int64), np.zeros(len(batch), np.int64)
            for i in range(len(batch)):
                own = np.unique(h[begins[i] : begins[i + 1]])
                n[i] = len(own)
                keys[i] = np.bitwise_xor.reduce(mixed(own + np.uint64(len(own)))).view(np.int64) if len(own) else 0
            full = n > 0
            at = begins[:-1][full]
            out = []
            for side, (rows, sides) in zip(_SEEDS, GRID, strict=True):
                short = np.zeros((len(batch), sides), np.uint64)
                for k in range(sides if len(at) else 0):
                    for seed in side[k, :rows]:
                        x = h * seed
                        x ^= x >> np.uint64(31)
                        x *= seed
                        short[full, k] = mixed(short[full, k] + np.minimum.reduceat(x, at))
                out.append(pa.FixedSizeListArray.from_arrays(pa.array(short.view(np.int64).ravel()), sides).cast(pa.list_(pa.int64())))
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), batch.column("text_key"), pa.array(n), pa.array(keys), *out],
                ["id", "text_key", "n_shingles", "set_key", "left", "right"],
            )

    return run


def _full_sets(size: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            h, begins = _sets(batch, size)
            sets = [np.unique(h[a:b]).tobytes() for a, b in zip(begins, begins[1:], strict=False)]
            yield pa.RecordBatch.from_arrays([batch.column("set_key"), pa.array(sets, pa.binary())], ["set_key", "items"])

    return run


def _similar(percent: int):
    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for f in frames:
            ok = np.zeros(len(f), bool)
            for i, (x, y) in enumerate(zip(f["x"], f["y"], strict=True)):
                x, y = np.frombuffer(x, np.uint64), np.frombuffer(y, np.uint64)
                both = len(x) + len(y) - len(np.union1d(x, y))
                ok[i] = 100 * both >= percent * (len(x) + len(y) - both)
            yield f.loc[ok, ["a", "b"]]

    return run


def _compare(percent: int):
    """Links between different components among the texts of two blocks."""

    def run(f: pd.DataFrame) -> pd.DataFrame:
        sets = [np.frombuffer(x, np.uint64) for x in f["items"]]
        sizes = np.array([len(x) for x in sets])
        begins = np.concatenate([[0], np.cumsum(sizes)[:-1]])
        values, codes = np.unique(np.concatenate(sets), return_inverse=True)
        group, keys, found = f["component"].to_numpy().copy(), f["set_key"].to_numpy(), []
        here = np.zeros(len(values), bool)
        for i in range(len(f)):
            own = codes[begins[i] : begins[i] + sizes[i]]
            here[own] = True
            both = np.add.reduceat(here[codes], begins, dtype=np.int64)
            here[own] = False
            for j in np.flatnonzero(100 * both >= percent * (sizes[i] + sizes - both)):
                if group[i] != group[j]:
                    found.append((keys[i], keys[j]))
                    group[group == group[j]] = group[i]
        return pd.DataFrame(found, columns=["a", "b"], dtype="int64")

    return run


def _links(docs: DataFrame, signatures: DataFrame, size: int, percent: int, made: list[str]) -> DataFrame:
    """Links ``(a, b)`` between set keys that connect all that are similar. They are
    read from the tables added to ``made``."""
    classes = signatures.filter("n_shingles > 0").groupBy("set_key").agg(F.first("left").alias("left"), F.first("right").alias("right"))
    table_keys = F.flatten(F.transform("left", lambda x, i: F.transform("right", lambda y, j: F.xxhash64(i, x, j, y))))
    keyed = classes.select("set_key", F.explode(table_keys).alias("key"))
    shared = keyed.groupBy("key").agg(F.count("*").alias("n"), F.min("set_key").alias("first")).filter("n > 1")
    met = stored(keyed.join(stored(shared, "shared-keys", made), "key"), "candidates", made)

    # The full sets of one text for each set that shares a key with another.
    texts = signatures.groupBy("set_key").agg(F.min("text_key").alias("text_key")).join(met.select("set_key").distinct(), "set_key")
    sets = docs.join(texts, "text_key").select("set_key", "text").mapInArrow(_full_sets(size), "set_key long, items binary")
    sets = stored(sets.dropDuplicates(["set_key"]), "sets", made)

    # Compare all texts of a key with its first one.
    pairs = met.filter("set_key != first").select(F.col("set_key").alias("a"), F.col("first").alias("b")).distinct()
    links = stored(
        pairs.join(sets.select(F.col("set_key").alias("a"), F.col("items").alias("x")), "a")
        .join(sets.select(F.col("set_key").alias("b"), F.col("items").alias("y")), "b")
        .mapInPandas(_similar(percent), "a long, b long"),
        "links",
        made,
    )

    # That settles keys of two texts, and keys whose texts are all connected.
    # The texts of the others are compared with each other, in blocks.
    connected = components(links, made).withColumnRenamed("id", "set_key")
    crowded = met.filter("n > 2").join(connected, "set_key", "left").withColumn("component", F.coalesce("component", "set_key"))
    unsettled = crowded.groupBy("key").agg(F.min("component").alias("least"), F.max("component").alias("most")).filter("least != most")
    open_keys = stored(crowded.join(stored(unsettled.select("key"), "open-keys", made), "key").select("set_key", "first", "component").distinct(), "open", made)
    groups = components(open_keys.select(F.col("set_key").alias("a"), F.col("first").alias("b")), made).withColumnRenamed("component", "group").withColumnRenamed("id", "set_key")
    blocks = groups.groupBy("group").agg(F.ceil(F.count("*") / BLOCK).alias("blocks"))
    own = F.pmod(F.xxhash64("set_key"), "blocks")
    members = (
        groups.join(stored(blocks, "blocks", made), "group")
        .join(open_keys.select("set_key", "component").distinct(), "set_key")
        .select("set_key", "group", "component", own.alias("own"), F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)).alias("other"))
        .select("set_key", "group", "component", F.least("own", "other").alias("i"), F.greatest("own", "other").alias("j"))
    )
    more = members.join(sets, "set_key").groupBy("group", "i", "j").applyInPandas(_compare(percent), "a long, b long")
    return links.unionByName(more)


def near_duplicates(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", size: int = 5, percent: int = 80) -> DataFrame:
    """Near-duplicate groups of texts: a row ``(<id_column>, n_shingles,
    component_id, kept)`` for every row of ``docs``.

    A word is a run of characters other than ASCII white space, A-Z taken as
    a-z; a text's set has its distinct runs of ``size`` words, or all its words
    if there are fewer. ``component_id`` is the smallest id that can be reached
    over links, and ``kept`` marks the row that has it. Null, empty and blank
    texts have no shingles and are linked with nothing. Rows with a null id
    take part, but name no group unless all its ids are null."""
    docs = docs.select(F.col(id_column).alias("id"), F.xxhash64(text_column).alias("text_key"), F.col(text_column).alias("text"))
    id_type = docs.schema["id"].dataType.simpleString()
    signatures = stored(
        docs.mapInArrow(_signatures(size), f"id {id_type}, text_key long, n_shingles long, set_key long, left array<long>, right array<long>"),
        "signatures",
    )
    made: list[str] = []
    links = _links(docs.drop("id"), signatures, size, percent, made)
    found = components(links, made).withColumnRenamed("id", "set_key")
    named = (
        signatures.filter("n_shingles > 0").groupBy("set_key").agg(F.min("id").alias("id"))
        .join(found, "set_key", "left").withColumn("component", F.coalesce("component", "set_key"))
    )
    least = stored(named.groupBy("component").agg(F.min("id").alias("component_id")), "least-ids", made)
    groups = stored(named.join(least, "component").select("set_key", "component_id"), "groups")
    remove_stored(docs.sparkSession, made)
    rows = signatures.select("id", "n_shingles", F.when(F.col("n_shingles") > 0, F.col("set_key")).alias("set_key"))
    component = F.coalesce("component_id", "id")
    return rows.join(groups, "set_key", "left").select(
        F.col("id").alias(id_column), "n_shingles", component.alias("component_id"), F.coalesce(F.col("id") == component, F.lit(False)).alias("kept")
    )
