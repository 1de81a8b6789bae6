"""Labelled documents to fit classifiers on."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def held_out(id_: Column) -> Column:
    """Whether a document's label is kept for evaluation: one id in five, by its
    checksum. Rows without an id aren't held out, but have no label either."""
    return F.coalesce(F.crc32(id_.cast("string").cast("binary")) % 5 == 0, F.lit(False))


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, most: int) -> DataFrame:
    """``(id, text, label)`` of up to ``most`` labelled documents, half of them
    with label 1, without those held out. They are the first by a hash of their
    ids, so the same on each run. ``docs`` has the columns id and text."""
    labels = labels.select(F.col("doc_id").alias("id"), F.col(label).alias("label")).filter(~held_out(F.col("id"))).dropDuplicates(["id"])
    halves = [labels.filter(F.col("label") == k).orderBy(F.xxhash64("id"), "id").limit(most // 2) for k in (0, 1)]
    # `most` rows at most.
    return docs.join(F.broadcast(reduce(DataFrame.unionByName, halves)), "id").select("id", "text", "label").limit(2 * most)
