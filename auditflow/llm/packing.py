"""Packing of tokenised examples into training sequences, by vector bin packing.

A sequence holds a limited number of tokens, of examples (each costs attention masks and
position resets) and of tokens that bear loss. Examples longer than a sequence are
cut; the full parts are sequences of their own. For the rest one
sequence is filled at a time: of all pieces that still fit, it takes the one whose needs have the largest dot
product with the room left, each measured as a share of its limit. So a piece that needs much of what
is plentiful comes first, and small ones fill the gaps.

Pieces are dealt at random into groups of bounded size, which are packed apart. Each leaves
at most a few sequences part empty.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache
from math import ceil

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from auditflow.functions.session import reliable_checkpoint

END_OF_TEXT = 2
# Pieces packed together in one task.
GROUP_PIECES = 50_000
# Bytes of text tokenised at once.
TEXT_AT_ONCE = 2**22
WORDS_AT_ONCE = 2000
# A lower-case word of Latin letters.
PLAIN_WORD = r"^[a-zß-öø-ÿ]+$"
# A word's last letter and the marks between it and the next space. İ is left out, as it turns into a letter and a mark.
WORD_AND_MARKS = r"([^\PLİ])([^\s\pL\pN\pM]+) "


@dataclass(frozen=True)
class Limits:
    """What one sequence may hold."""

    tokens: int = 4096
    segments: int = 256
    loss_tokens: int = 4096


def fill_sequences(tokens: np.ndarray, loss: np.ndarray, limits: Limits) -> tuple[np.ndarray, np.ndarray]:
    """The sequence of each piece, from 0, and its offset there.

    Pieces of equal needs are interchangeable, so each choice looks at the different needs
    only, of which there are few beside the pieces. A piece that exceeds a limit on its own gets a sequence of its own.
    """
    sequence, offset = np.zeros(len(tokens), dtype=np.int64), np.zeros(len(tokens), dtype=np.int64)
    alone = (tokens > limits.tokens) | (loss > limits.loss_tokens)
    sequence[alone] = np.arange(alone.sum())
    now, others = int(alone.sum()), np.flatnonzero(~alone)
    kinds, kind, left = np.unique(np.column_stack([tokens, loss])[others], axis=0, return_inverse=True, return_counts=True)
    waiting = others[np.argsort(kind.ravel(), kind="stable")]
    last = np.cumsum(left)
    size, cost = np.ascontiguousarray(kinds.T)
    full = (limits.tokens, limits.segments, limits.loss_tokens)
    room = full
    for _ in range(len(others)):
        while True:
            # Needs are sorted by tokens. Each piece is one segment, which adds the same to all products.
            fits = np.searchsorted(size, room[0], side="right") if room[1] else 0
            product = size[:fits] * (room[0] / limits.tokens**2) + cost[:fits] * (room[2] / limits.loss_tokens**2)
            product[cost[:fits] > room[2]] = -1
            best = int(product.argmax()) if fits else 0
            if fits and product[best] >= 0:
                break
            now, room = now + 1, full
        piece = waiting[last[best] - left[best]]
        sequence[piece], offset[piece] = now, limits.tokens - room[0]
        room = (room[0] - int(size[best]), room[1] - 1, room[2] - int(cost[best]))
        left[best] -= 1
        if not left[best]:
            size, cost, last, left = (np.delete(own, best) for own in (size, cost, last, left))
    return sequence, offset


def pack(pieces: DataFrame, limits: Limits = Limits(), group_pieces: int = GROUP_PIECES) -> DataFrame:
    """``pieces`` with the columns ``sequence_id`` and ``offset``, gapless from 0 in each sequence.

    ``pieces`` is a stored table whose ``length`` and ``loss_tokens`` say what each needs. Every row is placed,
    repeated rows too. Ids of sequences are unique, not gapless.
    """
    groups = max(1, ceil(pieces.count() / group_pieces))
    # A row's place in the stored table, so that copies spread over the groups too.
    dealt = pieces.withColumn("group", F.pmod(F.xxhash64(F.monotonically_increasing_id()), F.lit(groups)))

    def packed(table: pa.Table) -> pa.Table:
        # In a fixed order, so that a repeated task packs alike.
        table = table.sort_by([(name, "ascending") for name in table.column_names])
        needs = [table.column(name).to_numpy().astype(np.int64) for name in ("length", "loss_tokens")]
        sequence, offset = fill_sequences(*needs, limits)
        group = table.column("group").to_numpy()
        return table.drop(["group"]).append_column("sequence_id", pa.array(sequence * groups + group)).append_column("offset", pa.array(offset))

    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in pieces.schema)
    return dealt.groupBy("group").applyInArrow(packed, f"{fields}, sequence_id long, offset long")


class WordTokenizer:
    """Token ids by a stored tokenizer that never joins characters across white space.

    Texts are cut at spaces and line ends, and each different word is tokenised once for all texts of a call.
    """

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        vocabulary = self.tokenizer.get_vocab()
        self.ends_word = np.zeros(max(vocabulary.values()) + 1, dtype=bool)
        self.ends_word[[number for token, number in vocabulary.items() if token.endswith("</w>")]] = True

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        # A few at a time, as the tokenizer's own results take many times the room of the ids.
        batches = (texts[at : at + 64] for at in range(0, len(texts), 64))
        return [np.array(found.ids, dtype=np.int32) for some in batches for found in self.tokenizer.encode_batch_fast(some, add_special_tokens=False)]

    def words(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Ids of different words, one after the other, with each word's start and length there."""
        plain = pc.match_substring_regex(words, PLAIN_WORD).to_numpy(zero_copy_only=False)
        # Words of letters only are one unit each, so many are handed over as one text and told apart by their last tokens.
        simple = words.filter(pa.array(plain))
        bounds = pa.array(np.append(np.arange(0, len(simple), WORDS_AT_ONCE), len(simple)).astype(np.int32))
        ids = self.encode(pc.binary_join(pa.ListArray.from_arrays(bounds, simple), " ").to_pylist())
        rest = self.encode(words.filter(pa.array(~plain)).to_pylist())
        flat = np.concatenate([*ids, *rest, np.zeros(0, dtype=np.int32)])
        joined = sum(map(len, ids))
        stops = np.zeros(len(words), dtype=np.int64)
        stops[plain] = np.flatnonzero(self.ends_word[flat[:joined]]) + 1
        stops[~plain] = joined + np.cumsum([len(own) for own in rest], dtype=np.int64)
        lengths = np.zeros(len(words), dtype=np.int64)
        for part, first in ((plain, 0), (~plain, joined)):
            lengths[part] = np.diff(stops[part], prepend=first)
        return flat, stops - lengths, lengths

    def __call__(self, texts: pa.Array) -> list[np.ndarray]:
        """Ids of each text; null texts have none."""
        texts = texts.fill_null("")
        # Names of special tokens have to reach the tokenizer whole.
        special = pc.match_substring(texts, "<|")
        split = pc.if_else(special, "", texts) if pc.any(special).as_py() else texts
        spaced = pc.replace_substring(pc.ascii_lower(split), "\n", " ")
        cut = pc.split_pattern(pc.replace_substring_regex(spaced, WORD_AND_MARKS, r"\1 \2 "), " ")
        coded = cut.flatten().dictionary_encode()
        flat, starts, lengths = self.words(coded.dictionary)
        word = coded.indices.to_numpy()
        sizes = lengths[word]
        after = np.cumsum(sizes)
        places = np.repeat(starts[word] - after + sizes, sizes)
        places += np.arange(len(places))
        ids = flat[places]
        ends = np.append(0, after)[cut.offsets.to_numpy() - cut.offsets[0].as_py()]
        found = [ids[a:b] for a, b in zip(ends, ends[1:])]
        whole = np.flatnonzero(special.to_numpy(zero_copy_only=False))
        for at, own in zip(whole, self.encode(texts.take(pa.array(whole)).to_pylist())):
            found[at] = own
        return found


@lru_cache(maxsize=1)
def task_tokenizer(path: str) -> WordTokenizer:
    """The tokenizer of a worker process, loaded once for all its tasks.

    A task has one core. Threads of the tokenizer's own would each keep memory of the largest texts, without being faster.
    """
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    return WordTokenizer(path)


def token_pieces(docs: DataFrame, path: str, most: int = Limits.tokens) -> DataFrame:
    """Each document's token ids, closed by ``END_OF_TEXT``, cut into pieces of at most ``most``.

    ``doc_id``, ``start`` (ids before the piece), ``length``, ``ids_crc32`` (of the ids as little-endian 32-bit
    numbers), ``doc_tokens`` and ``loss_tokens``: all but the first of a piece, which nothing predicts.
    Null texts count as empty, and so hold the closing id alone.
    ``path`` names the tokenizer's file, which every executor has.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = task_tokenizer(path)
        for batch in batches:
            sizes = np.cumsum(pc.binary_length(batch.column(1)).fill_null(0).to_numpy(zero_copy_only=False).astype(np.int64))
            bounds = np.searchsorted(sizes, np.arange(TEXT_AT_ONCE, sizes[-1] if len(sizes) else 0, TEXT_AT_ONCE), side="right")
            for low, high in zip([0, *bounds], [*bounds, len(sizes)]):
                if low < high:
                    yield pieces_of(batch.slice(low, high - low), tokenizer)
                    # Else the worker holds on to the room of the largest texts.
                    pa.default_memory_pool().release_unused()

    def pieces_of(batch: pa.RecordBatch, tokenizer: WordTokenizer) -> pa.RecordBatch:
        owner, rows = [], []
        for at, ids in enumerate(tokenizer(batch.column(1))):
            ids = np.append(ids, END_OF_TEXT).astype("<u4")
            for start in range(0, len(ids), most):
                own = ids[start : start + most]
                owner.append(at)
                rows.append((start, len(own), zlib.crc32(own.tobytes()), len(ids), len(own) - 1))
        columns = np.array(rows, dtype=np.int64).T
        return pa.RecordBatch.from_arrays([batch.column(0).take(pa.array(owner)), *map(pa.array, columns)], names)

    names = ["doc_id", "start", "length", "ids_crc32", "doc_tokens", "loss_tokens"]
    kind = docs.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {kind}, " + ", ".join(f"{name} long" for name in names[1:])
    return docs.select("doc_id", F.col("text").cast("string")).mapInArrow(cut, schema)


def pack_documents(docs: DataFrame, path: str, limits: Limits = Limits()) -> DataFrame:
    """All pieces of ``docs`` with their sequence and offset; see ``token_pieces`` and ``pack``."""
    return pack(reliable_checkpoint(token_pieces(docs, path, limits.tokens)), limits)
