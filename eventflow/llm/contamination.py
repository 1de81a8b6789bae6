"""Benchmark passages in training documents.

A benchmark item's windows are its runs of 13 words; a shorter item is one
window. The hashes of all windows make a set that every task holds, and each run
of as many words in a document is looked up in it. The words of the few that are
found are then compared."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventflow.llm.components import stored
from eventflow.llm.url_rules import LOWER, UPPER

#: Windows in a set; a larger benchmark is looked up in several sets.
MOST_WINDOWS = 100_000

#: What stands between words: all of ASCII but letters and digits.
BETWEEN = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def _words(text: Column) -> Column:
    return F.filter(F.split(F.translate(F.coalesce(text, F.lit("")), UPPER, LOWER), BETWEEN), lambda w: w != "")


def _windows(items: DataFrame, size: int) -> DataFrame:
    words = items.select("item", _words(F.col("text")).alias("words")).filter("size(words) > 0")
    starts = F.sequence(F.lit(1), F.greatest(F.size("words") - size + 1, F.lit(1)))
    words = words.select("item", F.explode(F.transform(starts, lambda i: F.slice("words", i, size))).alias("window"))
    return words.groupBy("window").agg(F.collect_set("item").alias("items")).select(F.xxhash64("window").alias("hash"), F.size("window").alias("n"), "window", "items")


HITS = "array<struct<at: int, window: array<string>>>"


def _hits(n: int, hashes: list[int]) -> Column:
    """The runs of ``n`` words whose hash is one of ``hashes``."""
    starts = F.when(F.size("words") >= n, F.sequence(F.lit(1), F.size("words") - n + 1)).otherwise(F.array().cast("array<int>"))
    met = F.filter(starts, lambda i: F.xxhash64(F.slice("words", i, n)).isin(hashes))
    return F.transform(met, lambda i: F.struct(i.alias("at"), F.slice("words", i, n).alias("window")))


def find_contamination(
    docs: DataFrame, items: DataFrame, size: int = 13, percent: int = 5,
    id_column: str = "doc_id", text_column: str = "text", item_column: str = "item_id", item_text_column: str = "text",
) -> DataFrame:
    """``(<id_column>, n_words, hits, n_hit, items, contaminated)`` for every row.

    ``hits`` has the runs of words, counted from 0, that lie in windows of
    ``items``, as ``(first, last)`` with ``last`` excluded; ``items`` lists the
    items that these windows come from. A document is contaminated if at least
    ``percent`` % of its words are hit, and at least one. Words are runs of
    letters, digits and characters beyond ASCII, A-Z taken as a-z. Null and empty
    texts have none; items without an id are looked for, but not listed."""
    windows = stored(_windows(items.select(F.col(item_column).alias("item"), F.col(item_text_column).alias("text")), size), "windows")
    parts = max(1, -(-windows.count() // MOST_WINDOWS))
    docs = docs.select(F.monotonically_increasing_id().alias("row"), F.col(id_column).alias("id"), _words(F.col(text_column)).alias("words"))
    met = []
    for part in range(parts):
        some = windows.filter(F.pmod("hash", F.lit(parts)) == part)  # about MOST_WINDOWS rows
        hashes: dict[int, list[int]] = {}
        for r in some.select("n", "hash").distinct().collect():
            hashes.setdefault(r["n"], []).append(r["hash"])
        hits = F.concat(F.array().cast(HITS), *(_hits(n, h) for n, h in hashes.items()))
        looked = docs.select("row", "id", F.size("words").alias("n_words"), F.explode_outer(hits).alias("hit")).select("row", "id", "n_words", "hit.*")
        met.append(looked.join(F.broadcast(some.select("window", "items")), "window", "left"))
    found = reduce(DataFrame.unionByName, met)
    runs = F.array_sort(F.collect_set(F.when(F.col("items").isNotNull(), F.struct((F.col("at") - 1).alias("first"), (F.col("at") - 1 + F.size("window")).alias("last")))))
    by_row = found.groupBy("row", "id", "n_words").agg(runs.alias("runs"), F.array_distinct(F.flatten(F.collect_set("items"))).alias("items"))
    empty = F.array().cast("array<struct<first: int, last: int>>")

    def joined(done: Column, run: Column) -> Column:
        last = F.element_at(done, -1)
        longer = F.struct(last["first"].alias("first"), F.greatest(last["last"], run["last"]).alias("last"))
        meets = (F.size(done) > 0) & (F.try_element_at(done, F.lit(-1))["last"] >= run["first"])
        return F.when(meets, F.concat(F.slice(done, 1, F.size(done) - 1), F.array(longer))).otherwise(F.concat(done, F.array(run)))

    hits = F.aggregate("runs", empty, joined)
    n_hit = F.aggregate("hits", F.lit(0), lambda n, r: n + r["last"] - r["first"])
    out = by_row.withColumn("hits", hits).withColumn("n_hit", n_hit)
    dirty = (F.col("n_hit") > 0) & (100 * F.col("n_hit").cast("long") >= percent * F.col("n_words").cast("long"))
    return out.select(F.col("id").alias(id_column), "n_words", "hits", "n_hit", "items", dirty.alias("contaminated"))
