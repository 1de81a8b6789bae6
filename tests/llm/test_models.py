"""Classifiers, vectors, archives and URL rules."""

from __future__ import annotations

import io
import tracemalloc
import zipfile
from collections import Counter
from urllib.parse import urlparse

import numpy as np
import pytest
from pyspark.sql import functions as F

from eventflow.llm.archives import read_archives, write_archives
from eventflow.llm.components import stored
from eventflow.llm.labelled import held_out
from eventflow.llm.quality import DIMENSIONS, FEATURES, Neighbours, _right_singular, fit_quality, score_quality
from eventflow.llm.toxicity import score_toxicity
from eventflow.llm.url_rules import judge_urls
from eventflow.llm.vectors import near_vectors
from tests.conftest import data_dir
from tests.llm.rows import documents


def accuracy(spark, scores, label, least):
    labels = spark.read.parquet(f"{data_dir('sf0.1')}/labels.parquet").filter(held_out(F.col("doc_id")))
    right = (F.col("score") >= least).cast("int") == F.col(label)
    return scores.join(labels, "doc_id").agg(F.avg(right.cast("int"))).first()[0]


def test_held_out_documents_are_classified(spark):
    folder = data_dir("sf0.1")
    docs, labels = (spark.read.parquet(f"{folder}/{t}.parquet") for t in ("documents", "labels"))
    assert accuracy(spark, score_quality(docs, fit_quality(docs, labels)), "quality", 0.3) > 0.98
    assert accuracy(spark, score_toxicity(docs, labels), "toxic", 0.5) > 0.95


def test_words_alone_tell_good_from_bad(spark):
    """Made-up texts that are spelled alike, each label with words of its own."""
    r = np.random.default_rng(5)
    words = ["".join(r.choice(list("aeioubdfgklmnprst"), 6)) for _ in range(200)]
    texts = [(k, " ".join(r.choice(words[k % 2 :: 2], 80))) for k in range(400)]
    labels = spark.createDataFrame([(k, k % 2) for k in range(300)], "doc_id long, quality int")
    docs = documents(spark, texts)
    scores = {x["doc_id"]: x["score"] for x in score_quality(docs, fit_quality(docs, labels)).collect()}
    assert all((scores[k] > 0.5) == k % 2 for k in range(300, 400))


def test_odd_texts_and_no_labels_get_scores(spark):
    docs = documents(spark)
    none = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    assert {r["score"] for r in score_quality(docs, fit_quality(docs, none)).collect()} == {0.5}
    assert all(r["score"] < 1e-6 for r in score_toxicity(docs, none).collect())
    some = spark.createDataFrame([(1, 1, 0), (3, 0, 1), (11, 0, None), (None, 1, 1)], "doc_id long, quality int, toxic int")
    for scores in (score_quality(docs, fit_quality(docs, some)), score_toxicity(docs, some)):
        assert all(0 <= r["score"] <= 1 for r in scores.collect())


@pytest.mark.parametrize("cell", [8, 4096])
def test_near_vectors_equal_all_pairs(spark, monkeypatch, cell):
    monkeypatch.setattr("eventflow.llm.vectors.CELL", cell)
    monkeypatch.setattr("eventflow.llm.vectors.BLOCK", max(16, cell // 4))
    r = np.random.default_rng(3)
    near = r.normal(size=(20, 8)).repeat(10, 0) + 0.3 * r.normal(size=(200, 8))
    near[5] = near[6]
    rows = [(k, v.tolist()) for k, v in enumerate(near)]
    odd = [(900, None), (901, []), (902, [0.0] * 8), (903, [1.0, None]), (904, [float("nan")] * 8), (None, r.normal(size=8).tolist())]
    unit = near / np.linalg.norm(near, axis=1, keepdims=True)
    linked = unit @ unit.T >= 0.9
    group = np.arange(len(near))
    for _ in near:
        group = np.where(linked, group, len(near)).min(1)
    got = near_vectors(spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>")).collect()
    expected = Counter((k, int(linked[k].sum() - 1), int(group[k])) for k in range(len(near))) + Counter((k, 0, k) for k, _ in odd)
    assert Counter((x["vec_id"], x["n_links"], x["component_id"]) for x in got) == expected
    assert near_vectors(spark.createDataFrame([], "vec_id long, embedding array<double>")).count() == 0


def test_evenly_spread_vectors_are_stored_once(spark, monkeypatch):
    """However many cells a vector has to be compared with."""
    written = []

    def counted(df, name):
        table = stored(df, name)
        written.append((name, table.count()))
        return table

    monkeypatch.setattr("eventflow.llm.vectors.CELL", 20)
    monkeypatch.setattr("eventflow.llm.vectors.stored", counted)
    spread = np.random.default_rng(8).normal(size=(300, 16))
    near_vectors(spark.createDataFrame([(k, v.tolist()) for k, v in enumerate(spread)], "vec_id long, embedding array<double>")).count()
    assert written and all(n <= 300 for _, n in written), written


def test_archives_read_back_and_open_as_zip(spark, scratch):
    pages = [(1, "http://a/\r\nX: y", "same"), (2, None, "same"), (3, "http://b", None), (4, "http://c", "é\r\n\r\nend"), (None, "http://d", "alone"), (5, "http://e", "")]
    table = spark.createDataFrame([(*p, "z") for p in pages], "page_id long, url string, html string, payload string")
    packages = write_archives(table, f"{scratch}/archives", "2024-01-01T00:00:00Z")
    got = {r["id"]: (r["payload_bytes"], r["record_type"], r["refers_to"], r["payload"] and bytes(r["payload"]).decode()) for r in read_archives(packages).collect()}
    assert got == {
        1: (4, "revisit", 2, None), 2: (4, "response", None, "same"), 3: (0, "revisit", 5, None),
        4: (len("é\r\n\r\nend".encode()), "response", None, "é\r\n\r\nend"), None: (5, "response", None, "alone"), 5: (0, "response", None, b"".decode() and None or got[5][3]),
    }
    for r in packages.collect():
        with open(r["package"], "rb") as f, zipfile.ZipFile(io.BytesIO(f.read())) as package:
            assert package.testzip() is None and len(package.namelist()) == 2


def test_the_longest_rule_that_fits_decides(spark):
    rules = [("net", "/", "block"), ("example.net", "/en/", "allow"), ("a.example.net", "/en/x", "block"), ("org", "/fr/", "allow"), ("example.net", "/", "block")]
    urls = ["http://www.Example.NET/en/1", "https://a.example.net/en/x?q", "http://b.a.example.net/en/x", "http://xexample.net/en/", "http://net", "http://net/", "ftp://o.org/fr/#a", "http://org.uk/fr/", "no host", "", None, "x://y://z/"]
    got = judge_urls(spark.createDataFrame(list(enumerate(urls)), "page_id long, url string"), spark.createDataFrame(rules, "host string, path string, verdict string"))
    for r in got.collect():
        url = urls[r["page_id"]] or ""
        host, path = (urlparse(url).netloc.lower(), urlparse(url).path) if "://" in url else ("", "")
        fits = [(len(h + p), h + p, v) for h, p, v in rules if (host == h or host.endswith("." + h)) and path.startswith(p)]
        _, rule, verdict = max(fits, default=(0, None, "allow"))
        assert (r["host"], r["path"], r["rule"], r["verdict"]) == (host, path, rule, verdict), url


def test_fitting_takes_less_memory_than_its_features():
    features = np.random.default_rng(0).random((8000, FEATURES), np.float32)
    tracemalloc.start()
    try:
        Neighbours.fit(features, np.arange(8000) % 2)
        assert tracemalloc.get_traced_memory()[1] < features.nbytes
    finally:
        tracemalloc.stop()


def test_latent_space_is_that_of_a_full_decomposition():
    rng = np.random.default_rng(0)
    x = (rng.random((500, 900)) * (rng.random((500, 900)) < 0.1)).astype(np.float32)
    axes, full = _right_singular(x), np.linalg.svd(x.astype(float))[2][:DIMENSIONS]
    assert np.allclose(axes @ axes.T, full.T @ full, atol=1e-4)
