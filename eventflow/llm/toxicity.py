"""Toxicity scores of documents by weak supervision.

Many weak voters look at a document: one for each word of a lexicon, and one for
each beginning of words that a family of insults shares. A generative model of
how a hidden label makes them speak up estimates, by expectation maximisation,
how accurate each voter is and how correlated they are, so that voters that speak
up together don't count twice. Its posterior labels then train a linear
classifier, which scores all documents."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventflow.llm.components import stored
from eventflow.llm.labelled import labelled_sample
from eventflow.llm.packed import Stretches, packed, slices, words

#: Labelled documents to learn from, and voters.
LABELLED, VOTERS = 8000, 600

#: Bytes of the beginnings of words that voters look at.
BEGINNINGS = (4, 5, 6)

#: Documents that a voter must know, and the share of them that is toxic.
LEAST_SEEN, LEAST_TOXIC = 5, 0.9

_BETWEEN = np.array([b < 128 and not chr(b).isalnum() for b in range(256)])


def _terms(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the words and beginnings of words of each text, and its row."""
    data, ends = packed(batch.column("text"))
    first, last, begins = words(data, ends, _BETWEEN)
    text, stretches = np.repeat(np.arange(len(batch)), np.diff(begins)), Stretches(data, fold_case=True)
    found = [(stretches.hashes(first, last), text)]
    for k in BEGINNINGS:
        long = last - first > k
        found.append((stretches.hashes(first[long], first[long] + k) ^ np.uint64(k), text[long]))
    return np.concatenate([h for h, _ in found]).view(np.int64), np.concatenate([t for _, t in found])


def _term_lists(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches, "text"):
        h, text = _terms(batch)
        lists = [np.unique(h[text == i]) for i in range(len(batch))]
        yield pa.RecordBatch.from_arrays([batch.column("label"), pa.array(lists, pa.list_(pa.int64()))], ["label", "terms"])


def _votes(terms: np.ndarray, h: np.ndarray, text: np.ndarray, n: int) -> np.ndarray:
    """Which of the sorted ``terms`` each of ``n`` texts has."""
    out = np.zeros((n, len(terms)), np.float32)
    if len(terms):
        at = np.minimum(np.searchsorted(terms, h), len(terms) - 1)
        met = terms[at] == h
        out[text[met], at[met]] = 1
    return out


def label_model(votes: np.ndarray, prior: np.ndarray, turns: int = 20) -> np.ndarray:
    """Posterior probability of label 1 for each row of ``votes``.

    Each class has a rate at which each voter speaks up. What a vote says about
    the label is shared out among the voters that are correlated with it within
    the classes. ``prior`` has the labels that people gave, which are one more
    voter, right nine times in ten; it also tells the model which class is which."""
    people = np.clip(prior.astype(float), 0.1, 0.9)
    posterior = people
    for _ in range(turns):
        classes = (1 - posterior, posterior)
        rates = [np.clip((w @ votes + 0.01) / (w.sum() + 1), 1e-4, 1 - 1e-4) for w in classes]
        apart = [(votes - r) * np.sqrt(w)[:, None] for r, w in zip(rates, classes, strict=True)]
        covariance = sum(a.T @ a for a in apart)
        spread = np.sqrt(np.diag(covariance)) + 1e-9
        alike = np.maximum(0, covariance / np.outer(spread, spread)).sum(1)
        says = votes * np.log(rates[1] / rates[0]) + (1 - votes) * np.log((1 - rates[1]) / (1 - rates[0]))
        share = posterior.mean()
        odds = says @ (1 / np.maximum(1, alike)) + np.log(share / (1 - share)) + np.log(people / (1 - people))
        posterior = 1 / (1 + np.exp(-np.clip(odds, -9, 9)))
    return posterior


def linear_classifier(votes: np.ndarray, labels: np.ndarray, turns: int = 30, penalty: float = 0.01) -> tuple[np.ndarray, float]:
    """Weights and offset of a logistic regression on soft ``labels``."""
    x = np.hstack([votes, np.ones((len(votes), 1))]).astype(float)
    w, ridge = np.zeros(x.shape[1]), penalty * np.eye(x.shape[1])
    ridge[-1, -1] = 1e-6
    for _ in range(turns):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        step = np.linalg.solve((x * (p * (1 - p) + 1e-6)[:, None]).T @ x + ridge, x.T @ (labels - p) - ridge @ w)
        w += step
        if np.abs(step).max() < 1e-6:
            break
    return w[:-1], float(w[-1])


def score_toxicity(docs: DataFrame, labels: DataFrame, id_column: str = "doc_id", text_column: str = "text", labelled: int = LABELLED) -> DataFrame:
    """``(<id_column>, score)`` for every row: from 0 to 1, the probability that
    the text is toxic, as ``toxic`` marks it in ``labels``.

    The lexicon and the models are made from up to ``labelled`` labelled
    documents, none of them held out (see ``labelled.held_out``). Null and empty
    texts have no word that speaks against them, and score like any clean text;
    with no labels at all, every score is 0."""
    docs = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    kind = docs.schema["id"].dataType.simpleString()
    sample = labelled_sample(docs, labels, "toxic", labelled).select("text", F.col("label").cast("int").alias("label"))
    sample = stored(sample.mapInArrow(_term_lists, "label int, terms array<long>"), "labelled-terms")
    counts = sample.select("label", F.explode("terms").alias("term")).groupBy("term").agg(F.count("*").alias("n"), F.sum("label").alias("toxic"))
    lexicon = counts.filter(f"toxic >= {LEAST_SEEN} and toxic >= {LEAST_TOXIC} * n").orderBy(F.desc("toxic"), "term").limit(VOTERS)
    terms = np.sort(np.array([r["term"] for r in lexicon.collect()], np.int64))  # VOTERS rows at most
    own = F.array_intersect("terms", F.array(*map(F.lit, terms.tolist())).cast("array<bigint>"))
    rows = sample.select("label", own.alias("terms")).collect()  # 2 * labelled rows of VOTERS terms at most
    weights, offset = np.zeros(len(terms)), -30.0
    if len(terms):
        votes = np.stack([np.isin(terms, r["terms"]) for r in rows]).astype(np.float32)
        weights, offset = linear_classifier(votes, label_model(votes, np.array([r["label"] for r in rows])))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            odds = _votes(terms, *_terms(batch), len(batch)) @ weights + offset
            yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(1 / (1 + np.exp(-np.clip(odds, -30, 30))), pa.float64())], ["id", "score"])

    return docs.mapInArrow(score, f"id {kind}, score double").withColumnRenamed("id", id_column)
