"""Token ids of texts, word by word.

Public BPE vocabularies never join what stands before a space with the space:
a text's tokens are those of its words, in order. As most words recur, a task
encodes each of them once and looks the others up."""

from __future__ import annotations

import json
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import tiktoken
from tokenizers import Tokenizer

#: Words whose tokens a task remembers; then it starts anew.
REMEMBERED = 500_000

#: The split pattern that goes with byte-level vocabularies.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

# A space after other white space belongs to the same run. U+001C to U+001F are
# white space to Python, but not to the tokenizers.
_RUNS, _UNCLEAR = re.compile(r"\s "), re.compile("[\x1c-\x1f]")
_UNITS = re.compile(r"\s*\S+|\s+")


def byte_letters() -> dict[str, int]:
    """The letters that stand for bytes in byte-level vocabularies: printable
    Latin-1 characters for themselves, U+0100 and on for the others."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + k): b for k, b in enumerate(others)}


class _Words(dict):
    """Ids of words, as the bytes of little-endian unsigned 32-bit integers."""

    def __init__(self, before: str, encode):
        self.before, self.encode = before, encode

    def __missing__(self, word: str) -> bytes:
        self[word] = ids = np.array(self.encode(self.before + word), "<u4").tobytes()
        return ids


class ByteLevelEncoder:
    """Ids of a byte-level BPE vocabulary in a ``tokenizers`` file, without
    added special tokens; the strings of special tokens count as these."""

    def __init__(self, path: str):
        self.library = Tokenizer.from_file(path)
        with open(path, encoding="utf-8") as f:
            parts = json.load(f)
        letters, vocabulary = byte_letters(), parts["model"]["vocab"]
        self.special = [t["content"] for t in parts["added_tokens"]]
        merges = [m if isinstance(m, str) else " ".join(m) for m in parts["model"]["merges"]]
        ids = [vocabulary[m.replace(" ", "")] for m in merges]
        if parts["pre_tokenizer"]["type"] != "ByteLevel" or parts["normalizer"] or ids != sorted(ids):
            raise ValueError(f"{path} isn't a byte-level vocabulary in the order of its merges")
        ranks = {bytes(letters[c] for c in token): i for token, i in vocabulary.items() if token not in self.special}
        self.encode = tiktoken.Encoding("words", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={}).encode_ordinary
        self.first, self.spaced = _Words("", self.encode), _Words(" ", self.encode)

    def _unclear(self, text: str) -> bool:
        return bool(_UNCLEAR.search(text)) or any(s in text for s in self.special)

    def encoded(self, texts: list[str]) -> Iterator[list[int]]:
        """The ids of each text, without remembering its words."""
        some = self._unclear("\n".join(texts))
        for text in texts:
            yield self.library.encode(text, add_special_tokens=False).ids if some and self._unclear(text) else self.encode(text)

    def ids(self, text: str) -> bytes:
        """The ids as the bytes of little-endian unsigned 32-bit integers."""
        if self._unclear(text):
            return np.array(self.library.encode(text, add_special_tokens=False).ids, "<u4").tobytes()
        if len(self.first) + len(self.spaced) > REMEMBERED:
            self.first.clear()
            self.spaced.clear()
        if _RUNS.search(text):
            return b"".join(map(self.first.__getitem__, _UNITS.findall(text)))
        first, *others = text.split(" ")
        return self.first[first] + b"".join(map(self.spaced.__getitem__, others))


@lru_cache(maxsize=1)
def byte_level_encoder(path: str) -> ByteLevelEncoder:
    return ByteLevelEncoder(path)
