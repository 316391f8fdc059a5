"""Small invented documents for the tests: sound ones, copies, and odd rows."""

from __future__ import annotations

import random

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
SYLLABLES = ["ba", "do", "ki", "lu", "me", "no", "ri", "su", "ta", "ve"]


def prose(seed: int, words: int, lines: int = 1) -> str:
    """Invented words, the same for the same seed."""
    draw = random.Random(seed)
    made = ["".join(draw.choices(SYLLABLES, k=draw.randint(1, 4))) for _ in range(words)]
    step = max(1, -(-words // lines))
    return "\n".join(" ".join(made[at : at + step]) for at in range(0, words, step))


def documents(spark, texts: list[tuple[int | None, str | None]], source=lambda doc_id: f"s{(doc_id or 0) % 3}"):
    rows = [(doc_id, text, None, source(doc_id), len(text or "")) for doc_id, text in texts]
    return spark.createDataFrame(rows, SCHEMA)


# Nulls in every column, empty, blank and very long texts, repeated rows and a repeated id.
ODD = [
    (1, prose(1, 60, 6)),
    (1, prose(1, 60, 6)),
    (2, None),
    (3, ""),
    (4, " \n\t\n "),
    (5, prose(5, 60_000, 900)),
    (None, prose(1, 60, 6)),
    (None, None),
    (7, "x" * 300_000),
    (8, "1 " * 20_000 + "é\x00\x0b ok"),
]
