"""Packing: every token in one place, ids as the tokenizer gives them, all limits kept and little padding."""

from __future__ import annotations

import os
import random
import zlib
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from auditflow.llm import packing, queries
from auditflow.llm.packing import Limits
from llm.rows import ODD, documents, prose


@pytest.fixture(scope="module")
def path():
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def test_words_give_the_ids_of_whole_texts(path):
    parts = [*"aAbBzZ .,!?'\n\t-_01#é ÉİıßẞçÇσΣς中。…<|>\x00\x1c\x85²😀ǅ×", "'s", "<|endoftext|>", "<|ENDOFTEXT|>", "é", "İ", "​", "ﬁ", "the", "walking"]
    draw = random.Random(3)
    texts = ["".join(draw.choices(parts, k=draw.randint(0, 14))) for _ in range(20_000)] + [prose(1, 500, 9), "x" * 50_000]
    plain = Tokenizer.from_file(path).encode_batch(texts, add_special_tokens=False)
    for text, got, want in zip(texts, packing.WordTokenizer(path)(pa.array(texts)), plain):
        assert got.tolist() == want.ids, repr(text[:99])


def test_each_token_is_packed_once(spark, tmp_path, path):
    texts = [*[(doc, prose(doc, 20 + doc * 37 % 900, 7)) for doc in range(100, 400)], *ODD]
    documents(spark, texts).write.parquet(f"{tmp_path}/documents.parquet")
    rows = queries.packed_documents(spark, str(tmp_path)).collect()
    tokenizer = Tokenizer.from_file(path)
    want = []
    for doc, text in texts:
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
        for start in range(0, len(ids), 4096):
            own = np.array(ids[start : start + 4096], dtype="<u4")
            want.append((str(doc), start, len(own), zlib.crc32(own.tobytes()), len(ids)))
    assert sorted((str(r["doc_id"]), r["start"], r["length"], r["ids_crc32"], r["doc_tokens"]) for r in rows) == sorted(want)
    sequences = defaultdict(list)
    for r in rows:
        sequences[r["sequence_id"]].append((r["offset"], r["length"]))
    for own in sequences.values():
        assert [at for at, _ in sorted(own)] == [sum(n for _, n in sorted(own)[:k]) for k in range(len(own))]
        assert sum(n for _, n in own) <= 4096
    assert sum(r["length"] for r in rows) > 0.98 * 4096 * (len(sequences) - 1)


@pytest.mark.parametrize("limits, over", [(Limits(1000, 4, 1000), 1.06), (Limits(1000, 50, 300), 1.06), (Limits(1000, 8, 400), 1.2)])
def test_all_limits_hold_at_once(limits, over):
    """Invented instruction data: prompts without loss before short or long answers. In the last case all limits bind alike."""
    draw = np.random.default_rng(5)
    answer = np.minimum(draw.geometric(1 / 60, 3000), limits.loss_tokens)
    tokens = np.minimum(answer + draw.geometric(1 / 90, 3000), limits.tokens)
    answer = np.minimum(answer, tokens)
    sequence, offset = packing.fill_sequences(tokens, answer, limits)
    held = [np.bincount(sequence, need) for need in (tokens, np.ones(3000), answer)]
    most = [limits.tokens, limits.segments, limits.loss_tokens]
    assert all(own.max() <= top for own, top in zip(held, most))
    order = np.lexsort([offset, sequence])
    assert all(offset[b] == (offset[a] + tokens[a]) * (sequence[a] == sequence[b]) for a, b in zip(order, order[1:]))
    least = max(own.sum() / top for own, top in zip(held, most))
    assert sequence.max() + 1 <= over * least + 2


def test_too_large_pieces_stand_alone():
    sequence, offset = packing.fill_sequences(np.array([5, 20, 5, 3]), np.array([5, 1, 0, 9]), Limits(10, 9, 8))
    assert sequence[0] == sequence[2] and len(set(sequence)) == 3 and sorted(offset) == [0, 0, 0, 5]
    assert len(packing.fill_sequences(np.zeros(0, int), np.zeros(0, int), Limits())[0]) == 0


def test_empty_table(spark, tmp_path):
    documents(spark, [(1, "x")]).limit(0).write.parquet(f"{tmp_path}/documents.parquet")
    assert queries.packed_documents(spark, str(tmp_path)).count() == 0


def test_a_worker_loads_the_tokenizer_once_and_starts_no_threads_for_it(path):
    """In a process of its own, as threads and settings stay with a process."""
    import subprocess
    import sys

    code = """
import os, sys
from auditflow.llm.packing import task_tokenizer
tokenizer = task_tokenizer(sys.argv[1])
before = len(os.listdir("/proc/self/task"))
tokenizer.encode(["some words"] * 500)
assert task_tokenizer(sys.argv[1]) is tokenizer
assert len(os.listdir("/proc/self/task")) == before
"""
    subprocess.run([sys.executable, "-c", code, path], check=True, env=os.environ | {"PYTHONPATH": os.pathsep.join(sys.path)})
