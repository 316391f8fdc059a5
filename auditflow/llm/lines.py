"""Removal of repeated passages by windows of three sentences or short lines.

Texts are cut into pieces at line breaks and at the ends of sentences, so that a passage within one long
line is found too. Every run of three neighbouring pieces is hashed. The first place of a window, by
``doc_id`` and place in the text, stays. At every later place its three pieces are
covered, overlapping windows merge, and covered pieces are removed. A removed piece
therefore has a copy at an earlier place, and short pieces that only repeat on
their own stay.

Each batch of texts settles its own repeats and passes on every window once, with its
smallest document. A window that a third of all documents hold is thus a few rows, not one per document. What is
passed on is dealt by a second hash into blocks of bounded size, where the smallest document of all is found.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from math import ceil

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from auditflow.functions.session import reliable_checkpoint

WINDOW_PIECES = 3
# What ends a piece.
ENDS = ("\n", ". ", "! ", "? ", "。", "！", "？")
CUT = re.compile("|".join(f"(?<={re.escape(end)})" for end in ENDS))
# Bytes of text whose windows are compared in one task.
BLOCK_BYTES = 2**26
PAIRS = "doc long, hashes binary"


def pieces_of(text: str) -> list[str]:
    """The text cut after each line and sentence; joined, the pieces give the text again."""
    if "\0" in text:
        return CUT.split(text)
    for end in ENDS:
        text = text.replace(end, f"{end}\0")
    return text.split("\0")


def windows_of(pieces: list[str], window: int = WINDOW_PIECES) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Places of the pieces that are not blank, and two independent hashes of the window that begins at each.

    White space around pieces does not count, and windows run on past blank ones.
    """
    words = [piece.strip() for piece in pieces]
    filled = np.flatnonzero(np.array([bool(word) for word in words]))
    hashes = np.array([xxhash.xxh3_64_intdigest(word) for word in words if word], dtype=np.uint64)
    count = max(0, len(filled) - window + 1)
    both = []
    for factor in (np.uint64(0x9E3779B97F4A7C15), np.uint64(0xC2B2AE3D27D4EB4F)):
        mixed = np.zeros(count, dtype=np.uint64)
        for k in range(window):
            mixed = (mixed ^ hashes[k : k + count]) * factor
            mixed ^= mixed >> np.uint64(29)
        both.append(mixed)
    return filled, *both


def not_first(hashes: np.ndarray, docs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Indices of the row with the smallest document of each hash, and of all rows with larger ones."""
    order = np.lexsort([docs, hashes])
    starts = np.flatnonzero(np.append(True, hashes[order][1:] != hashes[order][:-1])) if len(order) else order
    smallest = np.repeat(docs[order][starts], np.diff(np.append(starts, len(order))))
    return order[starts], order[docs[order] > smallest]


def by_document(docs: np.ndarray, hashes: np.ndarray) -> tuple[list[int], list[bytes]]:
    order = np.argsort(docs, kind="stable")
    own, starts = np.unique(docs[order], return_index=True)
    return own.tolist(), [part.tobytes() for part in np.split(hashes[order], starts[1:])] if len(own) else []


def later_windows(docs: DataFrame, window: int = WINDOW_PIECES) -> DataFrame:
    """``doc`` (its id) and the ``hashes`` of its windows that a document of a smaller id holds too.

    A document that only repeats windows of its own has an entry without hashes.
    """
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = ceil(size / BLOCK_BYTES) or 1

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [(doc, *windows_of(pieces_of(text), window)[1:]) for doc, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()) if text]
            found = [one for one in found if len(one[1])]
            if not found:
                continue
            owner = np.repeat(np.array([doc for doc, *_ in found], dtype=np.int64), [len(own) for _, own, _ in found])
            hashes, dealt = (np.concatenate([one[k] for one in found]) for k in (1, 2))
            twice = [doc for doc, own, _ in found if len(np.unique(own)) < len(own)]
            first, later = not_first(hashes, owner)
            block = (dealt[first] % np.uint64(blocks)).astype(np.int64)
            order = np.argsort(block, kind="stable")
            held, starts = np.unique(block[order], return_index=True)
            parts = np.split(first[order], starts[1:])
            doc, own = by_document(owner[later], hashes[later])
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array([*held.tolist(), *[None] * (len(doc) + len(twice))], pa.int64()),
                    pa.array([*[None] * len(held), *doc, *twice], pa.int64()),
                    pa.array([*[hashes[part].tobytes() for part in parts], *own, *[b""] * len(twice)], pa.binary()),
                    pa.array([*[owner[part].tobytes() for part in parts], *[None] * (len(doc) + len(twice))], pa.binary()),
                ],
                ["block", "doc", "hashes", "owners"],
            )

    def compare(table: pa.Table) -> pa.Table:
        hashes, owners = (np.frombuffer(b"".join(table.column(name).to_pylist()), dtype=kind) for name, kind in (("hashes", np.uint64), ("owners", np.int64)))
        _, later = not_first(hashes, owners)
        doc, own = by_document(owners[later], hashes[later])
        return pa.table({"doc": pa.array(doc, pa.int64()), "hashes": pa.array(own, pa.binary())})

    known = docs.where("doc_id is not null").select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    scanned = reliable_checkpoint(known.mapInArrow(scan, "block long, doc long, hashes binary, owners binary"))
    among = scanned.where("block is not null").groupBy("block").applyInArrow(compare, PAIRS)
    return scanned.where("block is null").select("doc", "hashes").union(among)


def without_repeats(text: str, later: set[int], window: int = WINDOW_PIECES) -> tuple[str, int]:
    """The text without pieces under windows of ``later`` or under repeats of its own windows, and how many these are."""
    pieces = pieces_of(text)
    filled, hashes, _ = windows_of(pieces, window)
    seen, gone = set(), np.zeros(len(filled) + 1, dtype=np.int64)
    for at, own in enumerate(hashes.tolist()):
        if own in later or own in seen:
            gone[at] += 1
            gone[min(at + window, len(filled))] -= 1
        seen.add(own)
    removed = filled[np.cumsum(gone[:-1]) > 0]
    kept: list[str] = []
    dropped = set(removed.tolist())
    for at, piece in enumerate(pieces):
        if at not in dropped:
            kept.append(piece)
        elif piece.endswith("\n") and kept and not kept[-1].endswith("\n"):
            # The rest of the line stays a line.
            kept.append("\n")
    left = "".join(kept)
    # A text that ended within a line still does.
    return left if text.endswith("\n") else left.removesuffix("\n"), len(removed)


def drop_repeated_lines(docs: DataFrame, window: int = WINDOW_PIECES) -> DataFrame:
    """``doc_id``, ``text`` without repeated pieces, and ``n_removed``, their number, for every row of ``docs``.

    Texts without a repeated window are unchanged, as are null texts, texts of fewer
    pieces than a window, and rows without a ``doc_id``. Rows that share a ``doc_id`` count as one document: each loses what documents of smaller
    ids hold and what it repeats itself, but not what only these rows have in common.
    """
    later = later_windows(docs, window).groupBy(F.col("doc").alias("doc_id")).agg(F.collect_list("hashes").alias("later"))
    rows = docs.select("doc_id", F.col("text").cast("string").alias("text"))
    kind = docs.schema["doc_id"].dataType.simpleString()

    def clean(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, removed = batch.column(1), np.zeros(batch.num_rows, dtype=np.int64)
            marked = np.flatnonzero(pc.and_(batch.column(2).is_valid(), texts.is_valid()).to_numpy(zero_copy_only=False))
            if len(marked):
                found = []
                for at, text, hashes in zip(marked, texts.take(marked).to_pylist(), batch.column(2).take(marked).to_pylist()):
                    text, removed[at] = without_repeats(text, set(np.frombuffer(b"".join(hashes), dtype=np.uint64).tolist()), window)
                    found.append(text)
                mask = np.zeros(batch.num_rows, dtype=bool)
                mask[marked] = True
                texts = pc.replace_with_mask(texts, pa.array(mask), pa.array(found, texts.type))
            yield pa.RecordBatch.from_arrays([batch.column(0), texts, pa.array(removed)], ["doc_id", "text", "n_removed"])

    joined = rows.join(later.hint("shuffle_hash"), "doc_id", "left").select("doc_id", "text", "later")
    return joined.mapInArrow(clean, f"doc_id {kind}, text string, n_removed long")
