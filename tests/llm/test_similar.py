"""Near-duplicates, repeated lines and top-k search against brute force."""

from __future__ import annotations

import math
import random

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from auditflow.llm import lines, simhash, topk
from llm.rows import documents, prose


def slow_fingerprint(text: str | None) -> int:
    words = (text or "").encode().lower().split()
    grams = [words[i : i + 3] for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(b" ".join(gram), 42) for gram in grams]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def components(values: dict[int, int], radius: int = 3) -> dict[int, int]:
    smallest = {doc: doc for doc in values}
    changed = True
    while changed:
        changed = False
        for a in values:
            for b in values:
                if bin(values[a] ^ values[b]).count("1") <= radius and smallest[b] < smallest[a]:
                    smallest[a], changed = smallest[b], True
    return smallest


def test_components_equal_brute_force(spark):
    base = prose(1, 400).split()
    texts = {0: None, 1: "", 2: "One two", 3: "one\x0btwo", 4: prose(4, 9)}
    for doc in range(5, 60):
        copy = base.copy()
        copy[(doc * 7) % 400] = "changed"
        texts[doc] = " ".join(copy) if doc % 2 else prose(doc, 50)
    found = {r["doc_id"]: r for r in simhash.near_duplicates(documents(spark, list(texts.items()))).collect()}
    values = {doc: slow_fingerprint(text) for doc, text in texts.items()}
    assert {doc: r["fingerprint"] % 2**64 for doc, r in found.items()} == values
    assert {doc: r["component_id"] for doc, r in found.items()} == components(values)


def test_crowded_places_are_split_without_losing_links(spark, monkeypatch):
    monkeypatch.setattr(simhash, "PART_ROWS", 16)
    monkeypatch.setattr(simhash, "TILE_ROWS", 4)
    draw = random.Random(3)
    values = {0, *(sum(1 << bit for bit in draw.sample(range(48), 2)) for _ in range(80))}
    frame = spark.createDataFrame([(v,) for v in values], "fingerprint long")
    links = simhash.connected_components(simhash.fingerprint_links(frame)).collect()
    linked = components({v: v for v in values})
    assert {r["node"]: r["component"] for r in links} == {v: low for v, low in linked.items() if v != low}


def test_one_document_of_each_group_stays(spark):
    docs = documents(spark, [(3, prose(1, 90)), (1, prose(1, 90)), (2, prose(2, 90)), (None, prose(1, 90)), (9, None), (8, "")])
    kept = simhash.drop_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert sorted(r["doc_id"] for r in kept.collect()) == [1, 2, 8]


def test_later_copies_of_three_lines_go(spark):
    docs = documents(
        spark,
        [(1, "a\nb\nc\nd"), (2, "x\nb\n\n c \nd\ny"), (3, "a\nb\nz"), (4, "q\nq\nq\nq"), (5, None), (6, "a\nb"), (None, "a\nb\nc")],
    )
    found = {(r["doc_id"], r["text"]): r["n_removed"] for r in lines.drop_repeated_lines(docs).collect()}
    assert found == {
        (1, "a\nb\nc\nd"): 0,
        (2, "x\n\ny"): 3,
        (3, "a\nb\nz"): 0,
        (4, "q"): 3,
        (5, None): 0,
        (6, "a\nb"): 0,
        (None, "a\nb\nc"): 0,
    }


def test_later_copies_of_sentences_within_long_lines_go(spark):
    passage = "One is here. Two is there!  Is three? Four"
    docs = documents(spark, [(1, f"Start. {passage}."), (2, f"Other start. {passage} ends.\n\nLast."), (3, "Two is there!\nIs three? Four.\nNew."), (4, "One is here. Two is there! New.")])
    found = {r["doc_id"]: (r["text"], r["n_removed"]) for r in lines.drop_repeated_lines(docs).collect()}
    assert found == {
        1: (f"Start. {passage}.", 0),
        2: ("Other start. Four ends.\n\nLast.", 3),
        3: ("New.", 3),
        4: ("One is here. Two is there! New.", 0),
    }


@pytest.mark.parametrize("blocks", [16_384, 50])
def test_top_k_equals_a_full_scan(spark, monkeypatch, blocks):
    monkeypatch.setattr(topk, "VECTOR_BLOCK", blocks)
    monkeypatch.setattr(topk, "QUERY_BLOCK", blocks // 10)
    draw = np.random.default_rng(5)
    vectors = np.round(draw.normal(0, 0.3, (300, 8)), 2)
    vectors[100:160] = vectors[7]
    rows = [(i, [float(x) for x in v]) for i, v in enumerate(vectors)]
    odd = [(1000, None), (1001, []), (1002, [None] * 8), (1003, [float("nan")] * 8), (1004, [float("inf")] * 8), (None, [1.0] * 8), rows[7]]
    frame = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>")
    whole = frame.select("vec_id", topk.whole_components(F.col("embedding")).alias("vector"))
    found = sorted(map(tuple, topk.top_k(whole, F.col("vec_id") % 20 == 0).collect()))
    numbers = np.floor(1024 * vectors).astype(int)
    want = []
    # The repeated row is found like any other.
    numbers, ids = np.vstack([numbers, numbers[7]]), np.append(np.arange(300), 7)
    for query in range(0, 300, 20):
        scores = numbers @ numbers[query]
        best = [i for i in np.lexsort((ids, -scores)) if i != query][:10]
        want += [(query, rank, ids[i], scores[i]) for rank, i in enumerate(best, 1)]
    assert found == want


def test_large_components_and_repeated_queries_take_part(spark):
    draw = np.random.default_rng(6)
    vectors = [[float(x) for x in v] for v in draw.normal(0, 1, (60, 4))]
    vectors[3][1], vectors[4][0], vectors[20][2], vectors[21] = 9000.0, -3e6, 1e12, [4e15] * 4
    rows = [*enumerate(vectors), (20, vectors[5]), (20, vectors[5])]
    frame = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    whole = frame.select("vec_id", topk.whole_components(F.col("embedding")).alias("vector"))
    found = sorted(map(tuple, topk.top_k(whole, F.col("vec_id") % 20 == 0).collect()))
    numbers = [(i, [math.floor(1024 * x) for x in v]) for i, v in rows]
    want = []
    for at, (query, asked) in enumerate(numbers):
        if query % 20 == 0:
            scores = sorted((-sum(a * b for a, b in zip(asked, v)), i) for k, (i, v) in enumerate(numbers) if k != at)
            want += [(query, rank, i, min(max(-score, -(2**63) + 1), 2**63 - 1)) for rank, (score, i) in enumerate(scores[:10], 1)]
    assert found == sorted(want)


def test_top_k_of_few_rows(spark):
    frame = spark.createDataFrame([(0, [1, 2]), (1, [3, 4]), (2, [1, 2, 3])], "vec_id long, vector array<long>")
    assert [tuple(r) for r in topk.top_k(frame, F.col("vec_id") == 0).collect()] == [(0, 1, 1, 11)]
    assert topk.top_k(frame.limit(0), F.col("vec_id") == 0).count() == 0


def test_one_row_of_each_group_stays_whatever_its_id(spark):
    one, two, three = prose(1, 60), prose(2, 60), prose(3, 60)
    rows = [(1, one), (1, one), (None, one), (4, one), (5, two), (5, three), (6, three), (None, prose(7, 60)), (None, prose(7, 60)), (8, prose(8, 60))]
    docs = documents(spark, rows).withColumn("fingerprint", F.lit("extra"))
    kept = simhash.drop_near_duplicates(docs)
    assert kept.columns == docs.columns
    want = [(1, one), (5, two), (5, three), (None, prose(7, 60)), (8, prose(8, 60))]
    assert sorted((r["doc_id"] or 0, r["text"]) for r in kept.collect()) == sorted((doc or 0, text) for doc, text in want)
