"""The trie of rebuilt conversations against one built turn by turn from whole texts."""

from __future__ import annotations

import hashlib
import random
import zlib
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from auditflow.llm import prefix_trie, queries

SCHEMA = "conv_id long, turn long, role string, text string, depth string"


def plain_trie(rows) -> list[tuple]:
    own = defaultdict(list)
    for conv, turn, role, text, *_ in sorted(rows, key=lambda r: (r[0], r[1] is not None, r[1] or 0, r[2] or "", r[3] or "")):
        own[conv].append((role or "", text or ""))
    rebuilt = {}
    for conv in own:
        head = zlib.crc32(str(conv).encode()) % 6
        rebuilt[conv] = tuple(own.get(int(conv / 100) * 100, [])[:head] + own[conv][head:])
    found = defaultdict(list)
    for conv, turns in rebuilt.items():
        for depth in range(len(turns) + 1):
            found[turns[:depth]].append(conv)
    below = defaultdict(list)
    for node in found:
        for depth in range(len(node) + 1):
            below[node[:depth]].append(node)
    parents = {node[:-1] for node in found if node}
    rows = []
    for node, convs in found.items():
        ends = ",".join(str(conv) for conv in sorted(convs) if len(rebuilt[conv]) == len(node))
        rows.append(
            (
                min(convs),
                len(node),
                min(found[node[:-1]]) if node else None,
                len(convs),
                sum(len(other) == len(node) + 1 for other in below[node]),
                sum(other not in parents for other in below[node]),
                sum((len(found[other]) - 1) * len(other[-1][1]) for other in below[node] if other),
                hashlib.sha256(ends.encode()).hexdigest(),
            )
        )
    return sorted(rows, key=str)


def invented_chats(seed: int) -> list[tuple]:
    """Chat turns made up for this test: few texts, so that many conversations share beginnings, and odd rows."""
    draw = random.Random(seed)
    rows = []
    for conv in [*range(0, 40), *range(130, 170), *range(300, 310), -3]:
        for turn in range(draw.choice([1, 2, 3, 5, 7, 9])):
            rows.append((conv, turn, ("user", "assistant")[turn % 2], draw.choice(["hi", "é 😀", "", None]), "x"))
    rows += [(301, None, None, "first", "x"), (302, 0, "user", "again", "x"), (302, 0, "user", "again", "x"), (302, 0, "user", "b", "x")]
    rows += [(5000 + k, turn, "user", "same", "x") for k in range(60) for turn in range(8)]
    return rows + [(305, turn, "user", f"long {turn % 3}", "x") for turn in range(10, 200)]


@pytest.mark.parametrize("seed", [1, 2])
def test_equals_a_trie_of_whole_texts(spark, tmp_path, seed, monkeypatch):
    monkeypatch.setattr(prefix_trie, "BLOCK", 16)
    monkeypatch.setattr(prefix_trie, "IDS_TOGETHER", 7)
    rows = invented_chats(seed)
    spark.createDataFrame(rows, SCHEMA).repartition(5).write.parquet(f"{tmp_path}/conversations.parquet")
    found = queries.conversation_trie(spark, str(tmp_path))
    assert sorted(map(tuple, found.collect()), key=str) == plain_trie(rows)


def test_clashing_numbers_are_found_and_replaced(spark, monkeypatch):
    rows = [(1, 0, "user", "a", ""), (2, 0, "user", "b", "")]
    table = spark.createDataFrame(rows, SCHEMA)
    real, seeds = prefix_trie.numbered_turns, []

    def clashing(conversations, seed):
        seeds.append(seed)
        turns = real(conversations, seed)
        return turns.withColumns({"x1": F.lit(7).cast("long"), "x2": F.lit(7).cast("long")}) if seed == 1 else turns

    monkeypatch.setattr(prefix_trie, "numbered_turns", clashing)
    found = prefix_trie.prefix_trie(table, F.col("conv_id"), F.lit(0), 0).collect()
    assert seeds == [1, 2] and sorted((r["depth"], r["conv_id"], r["n_convs"]) for r in found) == [(0, 1, 2), (1, 1, 1), (1, 2, 1)]


def test_empty_table(spark):
    table = spark.createDataFrame([(None, 1, "user", "a", "")], SCHEMA)
    assert prefix_trie.prefix_trie(table, F.col("conv_id"), F.lit(0), 0).count() == 0
