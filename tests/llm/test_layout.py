"""Sharding and mixing: exact placement, balance and targets."""

from __future__ import annotations

import zlib
from collections import defaultdict

import pytest

from auditflow.llm import mixing, sharding
from llm.rows import ODD, documents, prose


def test_every_row_has_one_place(spark, tmp_path):
    texts = [(doc, prose(doc, 5 + doc % 40)) for doc in range(500)] + ODD
    rows = sharding.shard_documents(documents(spark, texts), str(tmp_path / "maps")).collect()
    assert len(rows) == len(texts)
    places = defaultdict(list)
    for row in rows:
        places[row["shard"]].append(row["position"])
    assert all(sorted(own) == list(range(len(own))) for own in places.values())
    want = sorted((str(doc), len((text or "").encode()) + 1, zlib.crc32((text or "").encode())) for doc, text in texts)
    assert sorted((str(r["doc_id"]), r["size"], r["text_crc32"]) for r in rows) == want


def test_maps_level_bytes_and_edits_move_little(spark, tmp_path):
    sizes = [(slot * 7919) % 1000 + 1 for slot in range(2000)]
    first = sharding.new_map(sizes, 8)
    held = lambda m, n: [sum(s for s, shard in zip(sizes, m.shards) if shard == k) for k in range(n)]
    assert max(held(first, 8)) - min(held(first, 8)) <= 5
    grown = sharding.rebalanced(first, sizes, 9)
    moved = sum(size for size, a, b in zip(sizes, first.shards, grown.shards) if a != b)
    assert grown.version == 2 and moved < 1.1 * sum(sizes) / 9
    assert max(held(grown, 9)) - min(held(grown, 9)) <= 5
    shrunk = sharding.rebalanced(grown, sizes, 4)
    assert set(shrunk.shards) == {0, 1, 2, 3}
    sharding.write_map(spark, first, str(tmp_path / "maps"))
    sharding.write_map(spark, grown, str(tmp_path / "maps"))
    assert sharding.read_map(spark, str(tmp_path / "maps"), 2) == grown
    with pytest.raises(Exception, match="already exists"):
        sharding.write_map(spark, first, str(tmp_path / "maps"))


def test_a_grown_table_keeps_most_documents_in_their_shards(spark, tmp_path):
    texts, maps = [(doc, prose(doc, 5 + doc % 40)) for doc in range(3000)], str(tmp_path / "maps")

    def run(count: int, shards: int) -> tuple[dict, list, int]:
        rows = sharding.shard_documents(documents(spark, texts[:count]), maps, shards, 1024).collect()
        held = [sum(row["size"] for row in rows if row["shard"] == shard) for shard in range(shards)]
        return {row["doc_id"]: row["shard"] for row in rows}, held, rows[0]["map_version"]

    before, _, first = run(2400, 8)
    assert run(2400, 8)[::2] == (before, first) == (before, 1)
    for count, shards, version, most in [(3000, 8, 2, 0.1), (3000, 9, 3, 0.15)]:
        after, held, found = run(count, shards)
        assert found == version and max(held) - min(held) < 0.02 * max(held)
        assert sum(after[doc] != shard for doc, shard in before.items()) < most * len(before)
        before = after
    with pytest.raises(ValueError, match="1024 slots"):
        sharding.shard_documents(documents(spark, texts), maps, 8, 512)


def slow_targets(sizes: dict, weights: dict, total: float) -> dict:
    held: dict = {}
    while True:
        left, open_ = total - sum(held.values()), [s for s in sizes if s not in held]
        level = left / sum(weights[s] for s in open_) if open_ else 0
        over = [s for s in open_ if level * weights[s] > 2 * sizes[s]]
        if not over:
            return held | {s: level * weights[s] for s in open_}
        held |= {s: 2 * sizes[s] for s in over}


def test_targets_equal_repeated_sharing(spark):
    sources = ["B", "a", "é", "", None, "z", "big"]
    texts = [(doc, prose(doc, 1 + doc % 30)) for doc in range(700)] + [(1000, None), (1001, "")]
    docs = documents(spark, texts, source=lambda doc: sources[min(doc % 20, 6)])
    rows = mixing.mix(docs).select("doc.source", "size", "source_size", "target", "repeats").collect()
    sizes, taken, target = defaultdict(int), defaultdict(int), {}
    for row in rows:
        sizes[row["source"]] += row["size"]
        taken[row["source"]] += row["size"] * row["repeats"]
        target[row["source"]] = row["target"]
        assert row["repeats"] <= 2
    order = sorted(s for s in sizes if s is not None) + [None]
    want = slow_targets(sizes, {s: (5, 2, 1)[k % 3] for k, s in enumerate(order)}, 1.5 * sum(sizes.values()))
    assert target == pytest.approx(want)
    assert all(abs(taken[s] - target[s]) <= 15.5 for s in sizes)
    assert sorted(map(tuple, rows), key=str) == sorted(
        map(tuple, mixing.mix(docs).select("doc.source", "size", "source_size", "target", "repeats").collect()), key=str
    )


def test_documents_without_words_are_read_no_more_often_than_others(spark):
    # The second source is asked for more than it may give, so all of it is read twice.
    docs = documents(spark, [*[(doc, prose(doc, 9)) for doc in range(60)], *[(doc, None) for doc in range(60, 90)]], source=lambda doc: "ab"[doc % 5 == 0])
    rows = mixing.mix(docs, weights=(1.0, 9.0)).select("doc.source", "repeats").distinct().collect()
    assert max(r["repeats"] for r in rows) == 2 and {r["repeats"] for r in rows if r["source"] == "b"} == {2}
