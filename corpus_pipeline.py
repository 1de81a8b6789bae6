"""From raw documents to packed training sequences, stage by stage.

Each stage takes the documents that the one before it kept. All but the last
return the columns of ``documents``."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventflow.llm.components import remove_stored, stored
from eventflow.llm.contamination import find_contamination
from eventflow.llm.near_duplicates import near_duplicates
from eventflow.llm.packing import pack
from eventflow.llm.quality import fit_quality, score_quality
from eventflow.llm.repeats import remove_repeats
from eventflow.session import new_work_dir

#: Documents that score less are left out.
LEAST_QUALITY = 0.3
#: Words of the shortest passage that is cut when it occurs again.
LEAST_REPEATED = 51


def _free_name(docs: DataFrame, name: str) -> str:
    """``name``, made longer until no column has it."""
    while name.lower() in map(str.lower, docs.columns):
        name += "_"
    return name


def _numbered(docs: DataFrame) -> tuple[DataFrame, str]:
    """The rows with a number each, as ids may be missing or repeated, and the name of
    that column. They are stored, so that each step that reads them sees the same
    numbers, however the files are then split."""
    number = _free_name(docs, "row_number")
    return stored(docs.withColumn(number, F.monotonically_increasing_id()), "numbered"), number


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Leave out documents that look like those labelled as bad. Null and empty texts
    are judged alike; without labels all documents stay."""
    model = fit_quality(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))
    score = _free_name(docs, "quality_score")
    return score_quality(docs, model, keep=docs.columns).toDF(*docs.columns, score).filter(F.col(score) >= LEAST_QUALITY).drop(score)


def keep_one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group that shares 80 % of its runs of five words.
    Repeated rows are copies too; documents without words are no copies and stay."""
    docs, number = _numbered(docs)
    copies = near_duplicates(docs, id_column=number).filter("not kept and n_shingles > 0").select(number)
    return docs.join(copies, number, "left_anti").drop(number)


def cut_repeats(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut passages of over 50 words that occur more than once. Cuts lie between
    words, so they divide no character. Null texts become empty."""
    others = F.struct(*(c for c in docs.columns if c != "text")).alias("others")
    cut = remove_repeats(docs.select(others, "text"), LEAST_REPEATED, id_column="others", in_words=True)
    return cut.select("others.*", F.col("kept").cast("string").alias("text")).withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)).select(docs.columns)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Leave out documents of which 5 % or more are passages of the benchmark.
    Documents without words stay. Equal texts are judged alike, so what is found is
    kept by their hashes, and no document is stored for it."""
    key = _free_name(docs, "text_hash")
    docs = docs.withColumn(key, F.sha2("text", 256))
    found = find_contamination(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"), id_column=key)
    dirty = stored(found.filter("contaminated").select(key).distinct(), "contaminated")
    return docs.join(dirty, key, "left_anti").drop(key)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids in sequences of 1024, a row for each piece of a document."""
    return pack(docs, f"{os.environ['TOKENIZER_DIR']}/byte_bpe_50k.json").withColumnRenamed("content", "ids")


STAGES = [
    ("quality", keep_good),
    ("near duplicates", keep_one_of_each),
    ("repeated passages", cut_repeats),
    ("contamination", drop_contaminated),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the table ``documents`` in ``sf_dir``, each written and
    read again. What a stage has written goes once the next one has read it."""
    docs, last = spark.read.parquet(f"{sf_dir}/documents.parquet"), []
    for name, stage in STAGES:
        path = new_work_dir(spark, name.replace(" ", "-"))
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
        remove_stored(spark, last)
        last.append(path)
    return docs
