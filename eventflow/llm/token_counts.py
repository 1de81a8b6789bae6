"""Token counts of texts of any length.

A text longer than a chunk is counted in overlapping chunks, on many machines.
A chunk that starts within a word gets the first tokens wrong, but falls into
step with its neighbour at the next word that begins alike in both: no token
crosses such a place, so the counts up to it and from it on add up. A text with a
pair of chunks that have no such place in common is counted again with wider
overlaps, in the end as one chunk."""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from eventflow.llm.components import stored
from eventflow.llm.packed import slices

#: Words whose counts a task remembers; then it starts anew.
REMEMBERED = 1_000_000

_UNCLEAR = re.compile("[\x1c-\x1f]")
_SPACES = str.maketrans("\n\t\r", "   ")


class WordCounter(dict):
    """Tokens of each word, for vocabularies that drop white space, so that a
    text has as many tokens as its words."""

    def __init__(self, path: str):
        self.library = Tokenizer.from_file(path)
        if self.whole(" \n "):
            raise ValueError(f"{path} has tokens for white space")

    def __missing__(self, word: str) -> int:
        self[word] = n = self.whole(word)
        return n

    def whole(self, text: str) -> int:
        return len(self.library.encode(text, add_special_tokens=False))

    def words(self, text: str) -> list[str]:
        """The text cut at single spaces; an odd text is one word."""
        if len(self) > REMEMBERED:
            self.clear()
        return [text] if _UNCLEAR.search(text) else text.translate(_SPACES).split(" ")

    def count(self, text: str) -> int:
        return sum(map(self.__getitem__, self.words(text)))


@lru_cache(maxsize=1)
def _counter(path: str) -> WordCounter:
    return WordCounter(path)


def _short(path: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = _counter(path)
        for batch in slices(batches, "text"):
            n = [counter.count(t or "") for t in batch.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column("id"), batch.column("n_bytes"), pa.array(n, pa.int64())], ["id", "n_bytes", "n_tokens"])

    return run


def _chunks(chunk: int, overlap: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            for i, text in enumerate(batch.column("text").to_pylist()):
                step = chunk if overlap < len(text) else len(text)
                for k in range(0, len(text), step):
                    yield pa.RecordBatch.from_arrays(
                        [batch.column("text_key").slice(i, 1), pa.array([k]), pa.array([text[max(0, k - overlap) : k + step + overlap]])],
                        ["text_key", "start", "chunk"],
                    )

    return run


def _in_step(path: str, chunk: int, overlap: int):
    """For each chunk, the places in its overlaps at which words begin, and how
    many tokens stand before them."""

    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counter = _counter(path)
        for f in frames:
            rows = []
            for start, text in zip(f["start"], f["chunk"], strict=True):
                words = counter.words(text)
                tokens = np.concatenate([[0], np.cumsum([counter[w] for w in words])])
                at = max(0, start - overlap) + np.concatenate([[0], np.cumsum([len(w) + 1 for w in words])])
                # The first word may be the rest of one, and the last its beginning.
                inner = np.arange(len(at)) > 0
                inner[-1] = False
                left, right = inner & (at <= start + overlap), inner & (at >= start + chunk - overlap)
                rows.append((at[left], tokens[left], at[right], tokens[right], int(tokens[-1])))
            yield f[["text_key", "start"]].join(pd.DataFrame(rows, columns=["left", "left_tokens", "right", "right_tokens", "tokens"], index=f.index))

    return run


def _spliced(key: tuple, f: pd.DataFrame) -> pd.DataFrame:
    """The tokens of one text; null if two neighbours never fall into step."""
    f = f.sort_values("start")
    total, before = 0, None
    for row in f.itertuples():
        if before is not None:
            common, i, j = np.intersect1d(before.right, row.left, return_indices=True)
            if not len(common):
                return pd.DataFrame({"text_key": key, "n_tokens": pd.array([None], "Int64")})
            total += before.right_tokens[i[0]] - before.tokens - row.left_tokens[j[0]]
        total += row.tokens
        before = row
    return pd.DataFrame({"text_key": key, "n_tokens": pd.array([total], "Int64")})


def count_tokens(
    docs: DataFrame, tokenizer: str, id_column: str = "doc_id", text_column: str = "text", chunk: int = 1 << 15, overlap: int = 1 << 8
) -> DataFrame:
    """``(<id_column>, n_bytes, n_tokens)`` for every row: the length of its text
    in UTF-8, and how many tokens it has without added special tokens.

    ``tokenizer`` is the path of a ``tokenizers`` file that all machines can read,
    of a vocabulary that drops white space. Null texts count as empty. Texts of
    over ``chunk`` characters are counted in parts."""
    docs = docs.select(F.col(id_column).alias("id"), F.coalesce(text_column, F.lit("")).alias("text")).withColumn("n_bytes", F.octet_length("text").cast("long"))
    kind = docs.schema["id"].dataType.simpleString()
    short = docs.filter(F.length("text") <= chunk).mapInArrow(_short(tokenizer), f"id {kind}, n_bytes long, n_tokens long")
    long = docs.filter(F.length("text") > chunk).withColumn("text_key", F.xxhash64("text"))
    texts, counts = long.select("text_key", "text").dropDuplicates(["text_key"]), None  # copies share a count
    while True:
        parts = texts.mapInArrow(_chunks(chunk, overlap), "text_key long, start long, chunk string").repartition("text_key", "start")
        steps = parts.mapInPandas(
            _in_step(tokenizer, chunk, overlap),
            "text_key long, start long, left array<long>, left_tokens array<long>, right array<long>, right_tokens array<long>, tokens long",
        )
        counted = stored(steps.groupBy("text_key").applyInPandas(_spliced, "text_key long, n_tokens long"), "token-counts")
        done = counted.filter("n_tokens is not null")
        counts = done if counts is None else counts.unionByName(done)
        failed = counted.filter("n_tokens is null").select("text_key")
        if failed.isEmpty():
            break
        overlap *= 64
        texts = texts.join(failed, "text_key", "left_semi")
    long = long.drop("text").join(counts, "text_key").select("id", "n_bytes", "n_tokens")
    return short.unionByName(long).withColumnRenamed("id", id_column)
