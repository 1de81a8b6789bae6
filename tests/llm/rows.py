"""Small tables of texts that the tests build, odd rows included."""

from __future__ import annotations

import random

SYLLABLES = ["ba", "ko", "ri", "tu", "me", "su", "la", "né", "ño", "zi"]


def prose(seed: int, n: int) -> str:
    """Made-up words for the tests."""
    r = random.Random(seed)
    return " ".join("".join(r.choices(SYLLABLES, k=r.randint(1, 4))) for _ in range(n))


def odd_texts() -> list[tuple]:
    """Ids and texts: nulls, blanks, copies, near copies, a long text, and shared
    passages."""
    one, shared = prose(1, 120), prose(2, 90)
    words = one.split()
    words[7] = "other"
    return [
        (1, one), (2, one), (2, one), (3, " ".join(words)), (4, None), (5, ""), (6, " \n "), (7, "Word"), (8, "word"),
        (None, prose(3, 60)), (9, prose(4, 30) + " " + shared), (10, shared + "\n" + prose(5, 30)), (11, "a" * 900), (12, prose(6, 9000)),
        (13, "  two  spaces\t\n and tabs "), (14, "漢字 and 😀 <|endoftext|>"),
    ]


def documents(spark, texts=None):
    """A table with columns whose names the operators use themselves."""
    texts = odd_texts() if texts is None else texts
    return spark.createDataFrame([(i, t, 1, "x", 2) for i, t in texts], "doc_id long, text string, n long, key string, score int")
