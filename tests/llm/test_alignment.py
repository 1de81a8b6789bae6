"""Aligned tokens against the libraries' own tokens, compared pair by pair."""

from __future__ import annotations

import os
from collections import Counter

import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from eventflow.llm import alignment
from eventflow.llm.alignment import Aligner, align
from eventflow.llm.encoding import byte_letters
from tests.llm.rows import documents, odd_texts

A, B = (os.path.join(os.environ["TOKENIZER_DIR"], f) for f in ("byte_bpe_50k.json", "piece_bpe_32k.model"))


def plain_groups(texts):
    """Groups ``[(ids in a, ids in b), ...]`` of each text, token by token."""
    a, b, letters = Tokenizer.from_file(A), SentencePieceProcessor(model_file=B), byte_letters()
    a.encode_special_tokens = True
    for text in texts:
        left = [(i, bytes(letters[c] for c in a.id_to_token(i))) for i in a.encode(" " + text, add_special_tokens=False).ids] if text else []
        right = [(i, bytes([int(b.id_to_piece(i)[1:-1], 16)]) if b.is_byte(i) else b.id_to_piece(i).replace("▁", " ").encode()) for i in b.encode(text or "")]
        groups = []
        if text and b"".join(t for _, t in left) == b"".join(t for _, t in right) == b" " + text.encode():
            while left:
                (x, own), (y, other) = left.pop(0), right.pop(0)
                ids, size, others, other_size = [x], len(own), [y], len(other)
                while size != other_size:
                    i, token = (left if size < other_size else right).pop(0)
                    if size < other_size:
                        ids, size = [*ids, i], size + len(token)
                    else:
                        others, other_size = [*others, i], other_size + len(token)
                groups.append((ids, others))
        yield groups


@pytest.mark.parametrize("known", [1 << 19, 20, 0])
def test_tokens_are_aligned_as_by_hand(spark, known):
    """Whether the counts of all, few or no pairs are sent to the tasks."""
    texts = [*odd_texts(), (20, "a  b "), (21, "\ta\r\nb\x1cc"), (22, "under▁score"), (23, "don't <s> it's 12,345"), (24, "ab" * 700), (25, "  a \n b\n\n  c \t d.  E\u3000 f \n")]
    groups = list(plain_groups(t for _, t in texts))
    links = [Counter((x, y) for a, b in g for x in a for y in b) for g in groups]
    count = Counter(pair for found in links for pair in found)
    best = {}
    for (x, _), n in count.items():
        best[x] = max(n, best.get(x, 0))
    expected = Counter(
        (
            i, sum(len(a) for a, _ in g), sum(len(b) for _, b in g), len(g), sum(found.values()),
            sum(n for p, n in found.items() if count[p] == best[p[0]]), sum(n * count[p] for p, n in found.items()),
            ";".join(f"{','.join(map(str, a))}|{','.join(map(str, b))}" for a, b in g),
        )
        for (i, _), g, found in zip(texts, groups, links, strict=True)
    )
    assert sum(map(bool, groups)) == len(texts) - 3  # null, empty, and a letter that stands for a space
    assert Counter(map(tuple, align(documents(spark, texts), A, B, known=known).collect())) == expected


def test_no_documents_have_no_tokens(spark):
    assert align(documents(spark, []), A, B).collect() == []
    assert [tuple(r)[1:] for r in align(documents(spark, [(1, None)]), A, B, digest=True).collect()] == [(0,) * 6 + ("",)]


def test_each_word_is_encoded_once(monkeypatch):
    texts, encoded = ["one two  two", "two one", "", "under▁score one", " two one ", "two one"], []
    aligner = Aligner(A, B)
    plain = aligner.aligned
    monkeypatch.setattr(aligner, "aligned", lambda words: encoded.extend(words) or plain(words))
    found = [aligner.align(texts[:3]), aligner.align(texts[3:])]
    assert encoded == ["one", "two", " two", "under▁score", "one "]
    monkeypatch.setattr(alignment, "REMEMBERED", 0)
    assert [aligner.align(texts[:3]), aligner.align(texts[3:])] == found
