"""Removal of repeated passages against a plain version, on invented lines with many repeats."""

from __future__ import annotations

import random
import re
from collections import Counter

import pytest

from auditflow.llm import lines
from llm.rows import documents


def plain_removal(rows) -> Counter:
    cut = re.compile(r"(?<=\n)|(?<=[.!?] )|(?<=[。！？])")
    windows = []
    for doc, text in rows:
        filled = [(at, piece.strip()) for at, piece in enumerate(cut.split(text or "")) if piece.strip()]
        windows.append([([at for at, _ in filled[k : k + 3]], tuple(piece for _, piece in filled[k : k + 3])) for k in range(len(filled) - 2)])
    first: dict = {}
    for (doc, _), own in zip(rows, windows):
        for _, window in own:
            if doc is not None:
                first[window] = min(doc, first.get(window, doc))
    found = Counter()
    for (doc, text), own in zip(rows, windows):
        gone, seen = set(), set()
        for places, window in own if doc is not None else []:
            if first[window] < doc or window in seen:
                gone.update(places)
            seen.add(window)
        words = [piece.strip() for at, piece in enumerate(cut.split(text or "")) if at not in gone and piece.strip()]
        found[(doc, " ".join(words), len(gone))] += 1
    return found


@pytest.mark.parametrize("block_bytes", [2**26, 300])
def test_equals_a_plain_version(spark, monkeypatch, block_bytes):
    monkeypatch.setattr(lines, "BLOCK_BYTES", block_bytes)
    draw = random.Random(8)
    ends = ["\n", ". ", "! ", "。", "\n\n", " \n"]
    texts = ["".join(draw.choice("abcdef") * draw.randint(1, 2) + draw.choice(ends) for _ in range(draw.randint(0, 30))) for _ in range(300)]
    # Some ids are shared or missing; one passage is in a third of all rows.
    rows = [(draw.choice([k, k, k, 7, None]), text + ("\nhot one\nhot two\nhot three\0" if k % 3 == 0 else "")) for k, text in enumerate(texts)] + [(900, None), (901, "")]
    found = Counter()
    for row in lines.drop_repeated_lines(documents(spark, rows).repartition(6)).collect():
        words = [piece.strip() for piece in lines.pieces_of(row["text"] or "") if piece.strip()]
        found[(row["doc_id"], " ".join(words), row["n_removed"])] += 1
    assert found == plain_removal(rows)


def test_rows_of_one_id_keep_their_own_text(spark):
    rows = [(1, "a\nb\nc"), (2, "p\nq\nr\ns"), (2, "a\nb\nc\nd"), (2, "p\nq\nr\nt")]
    found = sorted((r["doc_id"], r["text"], r["n_removed"]) for r in lines.drop_repeated_lines(documents(spark, rows)).collect())
    assert found == [(1, "a\nb\nc", 0), (2, "d", 3), (2, "p\nq\nr\ns", 0), (2, "p\nq\nr\nt", 0)]


def test_work_grows_with_the_length_of_a_text():
    text = "\n".join(f"line {k % 50_000}" for k in range(100_000))
    left, removed = lines.without_repeats(text, set())
    assert removed == 50_000 and left == "\n".join(f"line {k}" for k in range(50_000))
