"""The jobs of this package over a folder of tables, each ``(spark, folder)``."""

from __future__ import annotations

import os
import zlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventflow.llm.alignment import align
from eventflow.llm.archives import read_archives, write_archives
from eventflow.llm.contamination import find_contamination
from eventflow.llm.labelled import held_out
from eventflow.llm.near_duplicates import near_duplicates
from eventflow.llm.packing import pack
from eventflow.llm.quality import fit_quality, score_quality
from eventflow.llm.repeats import remove_repeats
from eventflow.llm.token_counts import count_tokens
from eventflow.llm.toxicity import score_toxicity
from eventflow.llm.url_rules import judge_urls
from eventflow.llm.vectors import near_vectors
from eventflow.llm.whitening import whiten
from eventflow.session import new_work_dir


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share 80 % of their pairs of words."""
    return near_duplicates(_table(spark, folder, "documents"), size=2)


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of each document without passages of 400 bytes that occur
    more than once, as a digest."""
    cut = remove_repeats(_table(spark, folder, "documents"))
    return cut.select(
        "doc_id",
        F.col("n_bytes").cast("long").alias("n_bytes"),
        (F.col("n_bytes") - F.octet_length("kept")).cast("long").alias("n_removed"),
        F.size("spans").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Documents packed into sequences of 1024 tokens, with a checksum of each
    piece's ids instead of the ids."""
    docs = _table(spark, folder, "documents")
    pieces = pack(docs, f"{os.environ['TOKENIZER_DIR']}/byte_bpe_50k.json", content=zlib.crc32, content_type="long")
    return pieces.select("doc_id", "start", "length", F.col("content").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Pages written to web archives and read back, without the payloads."""
    packages = write_archives(_table(spark, folder, "pages"), new_work_dir(spark, "archives"), date="2024-01-01T00:00:00Z")
    return read_archives(packages).select(F.col("id").alias("page_id"), "payload_bytes", "payload_digest", "record_type", "refers_to")


def benchmark_passages(spark: SparkSession, folder: str) -> DataFrame:
    """How much of each document lies in runs of 13 words of a benchmark item."""
    found = find_contamination(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))
    items = F.array_sort(F.transform("items", lambda i: i.cast("string")))
    return found.select(
        "doc_id",
        F.col("n_words").cast("long").alias("n_words"),
        F.col("n_hit").cast("long").alias("n_hit"),
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join(items, ","), 256).alias("items_sha256"),
        "contaminated",
    )


#: Domains to leave out or keep, from the widest to single sections.
URL_RULES = [("net", "/", "block"), ("example.net", "/en/", "allow"), ("example.com", "/de/", "block"), ("org", "/fr/", "allow")]


def judged_urls(spark: SparkSession, folder: str) -> DataFrame:
    """Each page's verdict by host and path."""
    return judge_urls(_table(spark, folder, "pages"), spark.createDataFrame(URL_RULES, "host string, path string, verdict string"))


def document_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Tokens of each document, and whether it exceeds a window of 2048."""
    counts = count_tokens(_table(spark, folder, "documents"), f"{os.environ['TOKENIZER_DIR']}/word_bpe_49k.json")
    return counts.withColumn("over_limit", F.col("n_tokens") > 2048)


def near_duplicate_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of embeddings with a cosine of 0.9 or more."""
    return near_vectors(_table(spark, folder, "embeddings"))


def _scored(scores: DataFrame, least: float) -> DataFrame:
    return scores.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", (F.col("score") >= least).cast("int").alias("predicted"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of each document; from 0.3 on it counts as good."""
    docs = _table(spark, folder, "documents")
    return _scored(score_quality(docs, fit_quality(docs, _table(spark, folder, "labels"))), 0.3)


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of each document; from 0.5 on it counts as toxic."""
    return _scored(score_toxicity(_table(spark, folder, "documents"), _table(spark, folder, "labels")), 0.5)


def aligned_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """How each document's tokens in a byte-level vocabulary correspond to those in
    one of word pieces, its groups of tokens as a digest."""
    tokenizers = os.environ["TOKENIZER_DIR"]
    found = align(_table(spark, folder, "documents"), f"{tokenizers}/byte_bpe_50k.json", f"{tokenizers}/piece_bpe_32k.model", digest=True)
    return found.withColumnRenamed("groups", "groups_sha256")


def whitened_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The first four uncorrelated components of each embedding."""
    return whiten(_table(spark, folder, "embeddings")).withColumn("deviation", F.col("deviation").cast("long"))
