"""Each stage of the corpus pipeline on odd tables."""

from __future__ import annotations

import pytest

import corpus_pipeline
from eventflow.session import child_folders, shared_dir
from tests.llm.rows import odd_texts, prose

#: Names that the stages use themselves are other columns here.
SCHEMA = "doc_id long, text string, lang string, source string, n_chars int, score double, row_number long, id string, text_key long, number array<int>"


def table(spark, texts):
    return spark.createDataFrame([(i, t, None, "web", len(t or ""), 0.5, 7, None, 1, [i or 0]) for i, t in texts], SCHEMA)


@pytest.fixture
def folder(spark, tmp_path):
    """Labels that tell made-up prose from runs of signs, and a benchmark."""
    spark.createDataFrame([(1000 + k, k % 2, 0) for k in range(60)], "doc_id long, quality int, toxic int").write.parquet(str(tmp_path / "labels.parquet"))
    spark.createDataFrame([("a", prose(70, 40)), (None, None), ("b", "")], "item_id string, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    return str(tmp_path)


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES[:-1])
def test_stages_keep_all_columns_of_odd_rows(spark, folder, name, stage):
    docs = table(spark, [*odd_texts(), *odd_texts()])
    got = stage(spark, docs, folder)
    assert got.columns == docs.columns
    assert {(r["row_number"], r["score"], r["text_key"]) for r in got.collect()} == {(7, 0.5, 1)}
    assert stage(spark, docs.limit(0), folder).collect() == []


def test_bad_documents_go(spark, folder):
    texts = [(1000 + k, prose(k, 80) if k % 2 else "$$$ ### ??? 11 " * 20 + "!" * k) for k in range(60)]
    assert {r["doc_id"] for r in corpus_pipeline.keep_good(spark, table(spark, texts), folder).collect()} == {i for i, _ in texts if i % 2}


def test_contaminated_documents_go(spark, folder):
    texts = [(1, prose(71, 200)), (2, f"{prose(72, 50)} {prose(70, 40)}"), (3, None), (4, " "), (None, prose(70, 40))]
    assert {r["doc_id"] for r in corpus_pipeline.drop_contaminated(spark, table(spark, texts), folder).collect()} == {1, 3, 4}


def test_one_document_of_each_group_stays_however_files_are_split(spark, folder, tmp_path):
    """The files are split in another way when the result is read than when copies
    were looked for, as happens if a cluster shrinks in between."""
    texts = [(k, prose(k % 60, 80)) for k in range(80)]
    table(spark, texts).repartition(7).write.parquet(str(tmp_path / "docs"))
    setting = "spark.sql.files.minPartitionNum"
    try:
        spark.conf.set(setting, "1")
        kept = corpus_pipeline.keep_one_of_each(spark, spark.read.parquet(str(tmp_path / "docs")), folder)
        spark.conf.set(setting, "64")
        assert sorted(r["text"] for r in kept.collect()) == sorted({t for _, t in texts})
    finally:
        spark.conf.unset(setting)


@pytest.mark.parametrize(
    "stage, tables",
    [
        (corpus_pipeline.keep_one_of_each, ["groups", "numbered", "signatures"]),
        (corpus_pipeline.cut_repeats, ["starts"]),
        (corpus_pipeline.drop_contaminated, ["contaminated", "windows"]),
    ],
)
def test_only_tables_that_the_result_is_read_from_stay(spark, folder, stage, tables):
    docs = table(spark, [(k, prose(k % 20, 80)) for k in range(30)])
    before = set(child_folders(spark, shared_dir(spark)))
    result = stage(spark, docs, folder)
    left = set(child_folders(spark, shared_dir(spark))) - before
    assert sorted(path.rsplit("/", 1)[1].rsplit("-", 1)[0] for path in left) == tables
    assert result.count() <= 30
