"""Operators on texts against plain versions of what they compute."""

from __future__ import annotations

import os
import re
from collections import Counter

import numpy as np
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from eventflow.llm import token_counts
from eventflow.llm.contamination import find_contamination
from eventflow.llm.near_duplicates import near_duplicates
from eventflow.llm.packing import pack, plan
from eventflow.llm.repeats import remove_repeats
from eventflow.llm.token_counts import count_tokens
from tests.llm.rows import documents, odd_texts, prose


def test_repeated_passages_are_cut_byte_for_byte(spark):
    length, again = 100, "so it is. "
    texts = [*odd_texts(), (15, again * 40), (16, prose(7, 20) + " " + again * 90 + prose(8, 20)), (17, again[3:] * 30), (18, again * 9), (19, "xy" * 80 + prose(9, 9))]
    data = [(t or "").encode() for _, t in texts]
    seen = Counter(b[i : i + length] for b in data for i in range(len(b) - length + 1))
    expected = []
    for (i, _), b in zip(texts, data, strict=True):
        cut = np.zeros(len(b), bool)
        for k in range(len(b) - length + 1):
            if seen[b[k : k + length]] > 1:
                cut[k : k + length] = True
        expected.append((i, len(b), bytes(np.frombuffer(b, np.uint8)[~cut])))
    got = remove_repeats(documents(spark, texts), length).collect()
    assert Counter((r["doc_id"], r["n_bytes"], bytes(r["kept"])) for r in got) == Counter(expected)
    assert all(sum(s["last"] - s["first"] for s in r["spans"]) == r["n_bytes"] - len(r["kept"]) for r in got)


@pytest.mark.parametrize("length", [51, 12])
def test_repeated_passages_of_words_are_cut_whole(spark, length):
    han = "".join(chr(0x4E00 + 7 * k) for k in range(60))  # made-up text without spaces
    texts = [
        *odd_texts(), (15, "so it is. " * 40), (16, prose(7, 20) + " " + "a b " * 90 + prose(8, 20)), (17, "a\n" * 50), (18, prose(2, 90).replace(" ", "\n ")),
        (19, f"one {han}two three"), (20, f"{han[3:]} four"), (21, prose(21, 40) + " " + prose(22, 40)), (22, prose(21, 40)), (23, prose(22, 40)),
    ]
    found = [[m.span() for m in re.finditer("[\u3000-\u9fff]|[^ \t-\r\u3000-\u9fff]+", t or "")] for _, t in texts]
    runs = [[tuple(t[a:b] for a, b in w[k : k + length]) for k in range(len(w) - length + 1)] for (_, t), w in zip(texts, found, strict=True)]
    seen = Counter(r for rs in runs for r in rs)
    expected = []
    for (i, t), w, rs in zip(texts, found, runs, strict=True):
        cut = np.zeros(len(t or ""), bool)
        for k, r in enumerate(rs):
            if seen[r] > 1:
                cut[w[k][0] : w[k + length - 1][1]] = True
                # Nothing is left between two passages side by side.
                if k and seen[rs[k - 1]] > 1 or k >= length and seen[rs[k - length]] > 1:
                    cut[w[k - 1][1] : w[k][0]] = True
        expected.append((i, "".join(c for c, gone in zip(t or "", cut, strict=True) if not gone)))
    got = remove_repeats(documents(spark, texts), length, in_words=True).collect()
    assert Counter((r["doc_id"], bytes(r["kept"]).decode()) for r in got) == Counter(expected)


def test_the_pipeline_cuts_repeats_of_over_50_words(spark):
    over, under = " ".join(prose(30, 51).split()), prose(31, 50)
    assert len(over.encode()) < 400
    texts = [f"{prose(32 + k, 9)} {over} {prose(42 + k, 9)} {under} {prose(52 + k, 9)}" for k in range(2)]
    docs = spark.createDataFrame([(k, t, len(t)) for k, t in enumerate(texts)], "doc_id long, text string, n_chars int")
    got = corpus_pipeline.cut_repeats(spark, docs, "").collect()
    assert {r["doc_id"]: r["text"] for r in got} == {k: t.replace(over, "") for k, t in enumerate(texts)}


def test_the_pipeline_keeps_replacement_characters(spark):
    """Made-up texts with U+FFFD, beside a cut and without any."""
    again = prose(33, 60)
    texts = [f"caf� {again} � end", again, "na�ve text"]
    docs = spark.createDataFrame([(k, t, len(t)) for k, t in enumerate(texts)], "doc_id long, text string, n_chars int")
    got = {r["doc_id"]: (r["text"], r["n_chars"]) for r in corpus_pipeline.cut_repeats(spark, docs, "").collect()}
    assert got == {0: ("caf�  � end", 11), 1: ("", 0), 2: ("na�ve text", 10)}


@pytest.mark.parametrize("size", [2, 5])
def test_near_duplicates_equal_all_pairs(spark, size):
    texts = odd_texts() + [(100 + k, prose(50, 200) + " " + prose(60 + k, 8)) for k in range(30)]
    sets = []
    for _, t in texts:
        words = re.findall(r"[^\x20\x09-\x0D]+", (t or "").lower())
        sets.append({tuple(words[i : i + size]) for i in range(max(1, len(words) - size + 1))} if words else set())
    group = list(range(len(texts)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets):
            if a and b and 100 * len(a & b) >= 80 * len(a | b):
                group = [group[i] if g == group[j] else g for g in group]
    least = {}
    for (i, _), g in zip(texts, group, strict=True):
        if i is not None:
            least[g] = min(i, least.get(g, i))
    expected = Counter((i, len(s), least.get(g, i)) for (i, _), g, s in zip(texts, group, sets, strict=True))
    got = near_duplicates(documents(spark, texts), size=size).collect()
    assert Counter((r["doc_id"], r["n_shingles"], r["component_id"]) for r in got) == expected


def test_contamination_marks_words_in_benchmark_windows(spark):
    words = prose(9, 20).split()
    items = [(1, " ".join(words)), (2, "short item"), (3, None), (4, ""), (None, "no name")]
    texts = [(1, "x " + " ".join(words[2:16]).upper().replace("É", "é").replace("Ñ", "ñ") + " y"), (2, " ".join(words[:12])), (3, "a Short, ITEM!"), (4, None), (5, "no name")]
    got = find_contamination(documents(spark, texts), spark.createDataFrame(items, "item_id long, text string"))
    rows = {r["doc_id"]: (r["n_words"], r["n_hit"], sorted(r["items"]), r["contaminated"]) for r in got.collect()}
    assert rows == {1: (16, 14, [1], True), 2: (12, 0, [], False), 3: (3, 2, [2], True), 4: (0, 0, [], False), 5: (2, 2, [], True)}


def test_contamination_in_several_sets(spark, monkeypatch):
    monkeypatch.setattr("eventflow.llm.contamination.MOST_WINDOWS", 5)
    items = spark.createDataFrame([(1, prose(9, 40))], "item_id long, text string")
    row = find_contamination(documents(spark, [(1, "z " + prose(9, 40))]), items).first()
    assert (row["n_hit"], [tuple(h) for h in row["hits"]]) == (40, [(1, 41)])


def test_pieces_hold_all_ids_and_fill_sequences(spark):
    path = f"{os.environ['TOKENIZER_DIR']}/byte_bpe_50k.json"
    library = Tokenizer.from_file(path)
    rows = pack(documents(spark), path, window=64).collect()
    texts: dict = {}
    for r in sorted(rows, key=lambda r: r["start"]):
        texts.setdefault((r["doc_id"], r["doc_tokens"]), []).append(np.frombuffer(r["content"], "<u4"))
    for i, t in odd_texts():
        ids = library.encode(t or "", add_special_tokens=False).ids + [0]
        if i != 2:  # the repeated row
            assert np.concatenate(texts[i, len(ids)]).tolist() == ids
    ends: dict = {}
    for r in sorted(rows, key=lambda r: (r["sequence_id"], r["offset"])):
        assert r["offset"] == ends.get(r["sequence_id"], 0)
        ends[r["sequence_id"]] = r["offset"] + r["length"]
    assert max(ends.values()) <= 64


@pytest.mark.parametrize(("typical", "padding"), [(40, 0.01), (10_000, 0.04)])
def test_a_plan_leaves_little_padding(typical, padding):
    """With rests of document-like lengths, and with as many of each length."""
    histogram = np.random.default_rng(0).poisson(400 * np.exp(-np.arange(256) / typical))
    histogram[0] = 0
    places = plan(histogram, 256)
    assert places.groupby("length").size().index.tolist() == np.flatnonzero(histogram).tolist()
    # No two rests of over half a window fit into one.
    least = max((histogram * np.arange(256)).sum() / 256, histogram[129:].sum())
    assert places["sequence"].max() < (1 + padding) * least + 2


@pytest.mark.parametrize(("chunk", "overlap"), [(1 << 15, 256), (500, 4), (40, 1)])
def test_token_counts_equal_the_library(spark, chunk, overlap):
    path = f"{os.environ['TOKENIZER_DIR']}/word_bpe_49k.json"
    library = Tokenizer.from_file(path)
    expected = Counter((i, len((t or "").encode()), len(library.encode(t or "", add_special_tokens=False).ids)) for i, t in odd_texts())
    assert Counter(map(tuple, count_tokens(documents(spark), path, chunk=chunk, overlap=overlap).collect())) == expected


def test_copies_of_a_long_text_are_counted_once(spark, monkeypatch):
    read, chunks = spark.sparkContext.accumulator(0), token_counts._chunks

    def counted(*sizes):
        def run(batches):
            for batch in batches:
                read.add(len(batch))
                yield from chunks(*sizes)(iter([batch]))

        return run

    monkeypatch.setattr(token_counts, "_chunks", counted)
    path = f"{os.environ['TOKENIZER_DIR']}/word_bpe_49k.json"
    text = prose(70, 900)
    rows = count_tokens(documents(spark, [(k, text) for k in range(50)]), path, chunk=1000).collect()
    n = len(Tokenizer.from_file(path).encode(text, add_special_tokens=False).ids)
    assert sorted((r["doc_id"], r["n_tokens"]) for r in rows) == [(k, n) for k in range(50)]
    assert read.value == 1


def test_empty_tables_give_no_rows(spark):
    empty = documents(spark, []).limit(0)
    items = spark.createDataFrame([], "item_id long, text string")
    folder = os.environ["TOKENIZER_DIR"]
    for result in (
        remove_repeats(empty), near_duplicates(empty), find_contamination(empty, items),
        pack(empty, f"{folder}/byte_bpe_50k.json"), count_tokens(empty, f"{folder}/word_bpe_49k.json"),
    ):
        assert result.count() == 0
