"""Small made-up documents for the tests of the training-data operators."""

from __future__ import annotations

import random

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint"


def prose(seed: int, n_words: int) -> str:
    """Made-up words, so that two seeds share next to no phrases."""
    pick = random.Random(seed)
    return " ".join("".join(pick.choices("abcdefghiklmnoprstuvw", k=pick.randint(2, 9))) for _ in range(n_words))


def odd_documents() -> list[tuple]:
    """Nulls, empty and blank texts, copies, near copies, shared passages, repeated rows and a long text."""
    base, passage = prose(1, 120), prose(2, 40)
    rows = [
        (0, base, "en", "a"), (1, base, "en", "a"), (2, base.replace("a", "b", 1), "en", None),
        (3, None, "en", "a"), (4, "", None, "b"), (5, " \t\n ", "de", "b"), (6, "One", "de", "b"),
        (7, prose(3, 50) + "\n" + passage + "\n" + prose(4, 50), "fr", "a"),
        (8, passage + " " + prose(5, 60), "fr", "c"), (9, "äöü€𝄞 " * 60, "de", "a"),
        (10, "na " * 300, "en", "a"), (11, prose(6, 12_000), "en", "a"), (12, "x" * 3_000, "en", "a"),
        (13, "▁ literal mark \\ and | bar\r\n<|end|>", "en", "a"), (13, "▁ literal mark \\ and | bar\r\n<|end|>", "en", "a"),
    ]
    rows += [(20 + i, prose(50 + i, 30 + i), "en", "a") for i in range(25)]
    return [(*r, len(r[1]) if r[1] is not None else None) for r in rows]
