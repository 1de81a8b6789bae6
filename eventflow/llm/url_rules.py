"""Allow and block rules for URLs, by host and path.

A host's labels in reverse order, ``net.example.www.``, make a key under which a
domain and all its subdomains are one interval, and intervals are either nested
or apart. Rules and URLs are sorted by this key together. The rules that are
active at a URL are then among those that were when the last rule before it
began: that rule and the ones around it, its stack."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
_PARTS = r"(?s)^.*?://([^/?#]*)([^?#]*)"


def _key(host: Column) -> Column:
    return F.concat(F.array_join(F.reverse(F.split(host, r"\.")), "."), F.lit("."))


def _stacks(rules: DataFrame) -> DataFrame:
    """For each host that has rules, these and the rules of the domains around it."""
    rules = rules.select(_key(F.translate("host", UPPER, LOWER)).alias("key"), F.struct(
        (F.length("host") + F.length("path")).alias("length"), "host", "path", "verdict").alias("rule")).filter("rule.length is not null")
    keys = rules.select("key").distinct()
    labels = F.split("key", r"\.")
    around = keys.select(F.col("key").alias("start"), F.explode(F.transform(
        F.sequence(F.lit(1), F.size(labels) - 1), lambda n: F.concat(F.array_join(F.slice(labels, 1, n), "."), F.lit(".")))).alias("key"))
    return around.join(rules, "key").groupBy("start").agg(F.collect_set(F.struct("key", "rule")).alias("stack"))


def judge_urls(pages: DataFrame, rules: DataFrame, id_column: str = "page_id", url_column: str = "url", default: str = "allow") -> DataFrame:
    """``(<id_column>, host, path, rule, verdict)`` for every row of ``pages``.

    ``rules`` has the columns ``host``, ``path`` and ``verdict``. A rule fits its
    host and all subdomains if the URL's path starts with the rule's; of several,
    the longest decides, and of equally long ones the last in order of host and
    path. Where none fits, ``rule`` is null and the verdict is ``default``. Null
    URLs and URLs without ``://`` have an empty host and path."""
    url = F.coalesce(F.col(url_column), F.lit(""))
    host = F.translate(F.regexp_extract(url, _PARTS, 1), UPPER, LOWER)
    urls = pages.select(F.col(id_column).alias("id"), host.alias("host"), F.regexp_extract(url, _PARTS, 2).alias("path"))
    # Each part of the URLs is swept with all rules, so that a host that has most
    # of the URLs is spread over all parts.
    parts = int(pages.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    stacks = _stacks(rules)
    starts = stacks.select(F.explode(F.sequence(F.lit(0), F.lit(parts - 1))).alias("part"), F.col("start").alias("key"), "stack")
    urls = urls.withColumn("part", F.pmod(F.xxhash64("id", "path"), F.lit(parts)).cast("int")).withColumn("key", _key(F.col("host")))
    both = urls.withColumn("is_url", F.lit(1)).unionByName(starts.withColumn("is_url", F.lit(0)), allowMissingColumns=True)
    sweep = Window.partitionBy("part").orderBy("key", "is_url").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    swept = both.withColumn("stack", F.last("stack", ignorenulls=True).over(sweep)).filter("is_url = 1")
    fits = F.filter("stack", lambda r: F.startswith(F.col("key"), r["key"]) & F.startswith(F.col("path"), r["rule"]["path"]))
    best = F.array_max(F.transform(fits, lambda r: r["rule"]))
    return swept.withColumn("best", best).select(
        F.col("id").alias(id_column), "host", "path",
        F.concat("best.host", "best.path").alias("rule"), F.coalesce("best.verdict", F.lit(default)).alias("verdict"),
    )
