"""Connected components of a graph held in a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventflow.session import new_work_dir, remove_own_folder


def stored(df: DataFrame, name: str, made: list[str] | None = None) -> DataFrame:
    """Write ``df`` under the session's shared checkpoint folder and read it
    back: cuts the lineage, and survives the loss of executors.

    The new folder is added to ``made``, for ``remove_stored`` once nothing reads
    the table any more."""
    path = new_work_dir(df.sparkSession, name)
    if made is not None:
        made.append(path)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def remove_stored(spark: SparkSession, made: list[str]) -> None:
    """Remove the tables that ``stored`` has added to ``made``."""
    while made:
        remove_own_folder(spark, made.pop())


def components(links: DataFrame, made: list[str] | None = None) -> DataFrame:
    """``(id, component)`` for every id in ``links(a, b)``: the smallest id
    that it reaches.

    Each turn hangs every id's larger neighbours on its smallest neighbour,
    then does the same seen from the larger end; the links become stars within
    a number of turns that grows with the logarithm of the graph. Only minima
    and links are shuffled, so no id's neighbours ever meet in one task. Only the last
    turn's table stays; it is added to ``made`` as by ``stored``."""
    spark, turn = links.sparkSession, []
    links = stored(links.filter("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links", turn)
    before = None
    while True:
        around = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = around.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least"))
        large = around.filter("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()
        least = large.groupBy("a").agg(F.min("b").alias("least"))
        small = large.join(least, "a").select(F.explode(F.array(F.struct("a", F.col("least").alias("b")), F.struct(F.col("b").alias("a"), F.col("least").alias("b")))).alias("l")).select("l.*")
        last, turn = turn, []
        links = stored(small.filter("a != b").distinct(), "links", turn)
        remove_stored(spark, last)
        now = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before:
            break
        before = now
    if made is not None:
        made += turn
    stars = links.select(F.col("a").alias("id"), F.col("b").alias("component"))
    return stars.unionByName(stars.select(F.col("component").alias("id"), "component").distinct())
