"""Fingerprints of edited texts, and groups of similar ones."""

from __future__ import annotations

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from eventflow.llm.edit_fingerprints import BITS, edit_fingerprint, fingerprint_text, likeness, similar_texts, text_bits
from tests.llm.rows import documents, odd_texts, prose


def like(a, b) -> float:
    """The share of equal bits above one half, doubled."""
    return max(0.0, 1 - 2 * sum((int(x) ^ int(y)).bit_count() if (int(x) ^ int(y)) >= 0 else 64 - (~(int(x) ^ int(y))).bit_count() for x, y in zip(a, b, strict=True)) / BITS)


def test_texts_are_as_like_as_the_part_that_they_share():
    for k in range(20):
        text, other = prose(60 + k, 300), prose(90 + k, 300)
        half = len(text) // 2
        a, b, c, inserted = text_bits([text, other, text[:half] + other[half:], text[:half] + "x" + text[half:]])
        assert like(a, b) < 0.25
        assert 0.35 < like(a, c) < 0.65
        assert like(a, inserted) > 0.45


def test_most_single_edits_change_few_bits():
    r, found = random.Random(3), []
    for k in range(60):
        text = prose(200 + k, 300)
        at = r.randrange(len(text))
        found.append(like(*text_bits([text, text[:at] + r.choice(["", "q", "xyz"]) + text[at + 1 :]])))
    assert sorted(found)[15] > 0.9


def test_a_text_has_the_same_fingerprint_in_any_company(spark):
    texts = [t or "" for _, t in odd_texts()] + [prose(k, 20 * k) for k in range(40)]
    alone = [text_bits([t])[0].tolist() for t in texts]
    assert text_bits(texts).tolist() == alone
    docs = documents(spark, [(i, t) for i, t in enumerate(texts)]).withColumn("text", F.when(F.col("text") != "", F.col("text")))
    rows = docs.select("doc_id", edit_fingerprint(F.col("text")).alias("f")).select("doc_id", "f", fingerprint_text(F.col("f")).alias("t"), likeness(F.col("f"), F.reverse("f")).alias("l")).collect()
    for r in rows:
        assert r["f"] == alone[r["doc_id"]]
        assert r["t"] == "".join(f"{x & (1 << 64) - 1:016x}" for x in r["f"])
        assert r["l"] == like(r["f"], r["f"][::-1])


def test_similar_texts_are_grouped(spark):
    """Copies, near copies and a row without a text."""
    texts = [(10 * k + j, prose(k, 200) + " " + "end " * j) for k in range(12) for j in range(4)] + [(900, prose(3, 200) + " "), (None, prose(5, 200)), (901, None)]
    docs = documents(spark, texts).withColumn("fingerprint", F.when(F.col("text").isNotNull(), edit_fingerprint(F.col("text"))))
    prints = {r["doc_id"]: r["fingerprint"] for r in docs.collect() if r["fingerprint"]}
    expected = {i: i for i in prints if i is not None}
    for _ in texts:  # the smallest id over links, by comparing all with all
        expected = {i: min(expected[j] for j in expected if like(prints[i], prints[j]) >= 0.9) for i in expected}
    got = similar_texts(docs).collect()
    assert len(got) == len(texts)
    assert {r["doc_id"]: r["component_id"] for r in got if r["doc_id"] not in (None, 901)} == expected
    assert all(r["kept"] == (r["doc_id"] is not None and r["doc_id"] == r["component_id"]) for r in got)
    assert len(set(expected.values())) < 20
    assert similar_texts(docs.limit(0)).collect() == []


@pytest.mark.parametrize("crowd", [1 << 16, 8])
def test_no_link_between_fingerprints_is_missed(spark, monkeypatch, crowd):
    """Made-up fingerprints: chains in which only neighbours are alike, just enough,
    and a crowd around one fingerprint of which some are like few others."""
    monkeypatch.setattr("eventflow.llm.edit_fingerprints.CROWD", crowd)
    r, prints = np.random.default_rng(4), []

    def changed(bits, n):
        bits = bits.copy()
        bits[r.choice(BITS, n, replace=False)] ^= True
        return bits

    for _ in range(60):
        prints.append(r.random(BITS) < 0.5)
        for _ in range(4):
            prints.append(changed(prints[-1], 25))
    prints += [changed(prints[0], int(n)) for n in r.integers(5, 40, 60)]
    prints = np.array(prints)[r.permutation(len(prints))]
    near = (prints[:, None] != prints[None]).sum(2) <= 25
    expected = np.arange(len(prints))
    for _ in prints:
        expected = np.where(near, expected, len(prints)).min(1)
    rows = [(k, p.tolist()) for k, p in enumerate(np.packbits(prints, axis=1).view(">i8"))]
    got = similar_texts(spark.createDataFrame(rows, "doc_id long, fingerprint array<long>")).collect()
    assert {x["doc_id"]: x["component_id"] for x in got} == dict(enumerate(expected.tolist()))
