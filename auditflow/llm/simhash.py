"""Near-duplicate documents by SimHash fingerprints.

Each document gets a 64-bit fingerprint of its word shingles. Two fingerprints
link when at most ``radius`` bits differ, and linked documents form a component.

Fingerprints that differ in ``radius`` bits agree in full on at least one of
``radius + 1`` equal blocks of bits. So each distinct fingerprint is dealt once
per block, by the leading bits of that block, and only fingerprints dealt to the
same place are compared: exactly, tile against tile, with exclusive-or and bit
counts. Tiles are ordered by how many bits are set; two tiles whose counts
differ by more than the radius cannot hold a link and are skipped. A place
that holds too many fingerprints is split into parts, and each pair of parts is
compared in a task of its own. Each task returns a spanning forest of the
links it found, never all pairs.
"""

from __future__ import annotations

from itertools import accumulate
from math import ceil, log2

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from auditflow.functions.session import reliable_checkpoint
from auditflow.llm.common import utf8
from auditflow.operators.graph import connected_components

SHINGLE_WORDS = 3
RADIUS = 3
SEED = 42
# Rows compared at once, fingerprints aimed at for one place, and the most one task takes from a side.
TILE_ROWS = 256
PLACE_ROWS = 2048
PART_ROWS = 8192
# Hashes whose bits are spread out at once: bounds the memory a very long text takes.
HASHES_AT_ONCE = 1 << 16


def fingerprint(text: bytes | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """Signed 64-bit SimHash of a text; 0 for a text without words.

    Words are parted by ASCII white space and A-Z count as a-z. A bit is set if
    more than half of the shingles' XXH64 values have it, repeats included. A text of
    fewer words than a shingle is one shingle.
    """
    words = (text or b"").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    starts = [0, *accumulate(len(word) + 1 for word in words)]
    size = min(shingle_words, len(words))
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(joined[a : b - 1], SEED) for a, b in zip(starts, starts[size:])], dtype="<u8")
    counts = np.zeros(64, dtype=np.int64)
    for at in range(0, len(hashes), HASHES_AT_ONCE):
        octets = hashes[at : at + HASHES_AT_ONCE].view(np.uint8).reshape(-1, 8)
        counts += np.unpackbits(octets, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * counts > len(hashes), bitorder="little").view("<i8")[0])


def _of_text(shingle_words: int):
    """Function of a column of UTF-8 texts that gives their fingerprints."""

    @F.pandas_udf("long")
    def of_text(texts: pd.Series) -> pd.Series:
        return pd.Series([fingerprint(text, shingle_words) for text in texts], dtype="int64")

    return of_text


def fingerprints(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """``doc_id`` and ``fingerprint`` (long) of every row of ``docs``."""
    return docs.select("doc_id", _of_text(shingle_words)(utf8(F.col("text"))).alias("fingerprint"))


def spanning_links(values: np.ndarray, radius: int) -> tuple[np.ndarray, np.ndarray]:
    """Links that join the same fingerprints as all pairs within ``radius`` bits do.

    Returns two arrays: each fingerprint that is not the first of its group, and
    the group's first one.
    """
    bits = np.bitwise_count(values)
    order = np.argsort(bits, kind="stable")
    values, bits = values[order], bits[order].astype(np.int64)
    group = np.arange(len(values))
    for i in range(0, len(values), TILE_ROWS):
        left = values[i : i + TILE_ROWS, None]
        most = bits[min(i + TILE_ROWS, len(values)) - 1] + radius
        for j in range(i, len(values), TILE_ROWS):
            if bits[j] > most:
                break
            a, b = np.nonzero(np.bitwise_count(left ^ values[None, j : j + TILE_ROWS]) <= radius)
            join_groups(group, a + i, b + j)
    rest = np.flatnonzero(group != np.arange(len(values)))
    return values[rest], values[group[rest]]


def join_groups(group: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    """Merge, in place, the groups of the positions ``a`` and ``b``, named by their first position."""
    while True:
        low, high = np.minimum(group[a], group[b]), np.maximum(group[a], group[b])
        apart = low < high
        if not apart.any():
            return
        a, b = a[apart], b[apart]
        np.minimum.at(group, high[apart], low[apart])
        while (group[group] != group).any():
            group[:] = group[group]


def fingerprint_links(distinct: DataFrame, radius: int = RADIUS) -> DataFrame:
    """Links (``src``, ``dst``) that join all ``fingerprint`` values within ``radius`` bits of each other."""
    blocks = radius + 1
    width = 64 // blocks
    leading = min(width, max(0, ceil(log2(max(1, distinct.count()) / PLACE_ROWS))))
    value = F.col("fingerprint")
    places = distinct.select(
        "fingerprint",
        F.posexplode(
            F.array(*[F.shiftrightunsigned(F.shiftleft(value, width * k), 64 - leading) if leading else F.lit(0).cast("long") for k in range(blocks)])
        ).alias("block", "place"),
    )
    parts = places.groupBy("block", "place").agg(F.ceil(F.count("*") / PART_ROWS).cast("int").alias("parts"))
    part = F.pmod(F.xxhash64("fingerprint"), F.col("parts")).cast("int")
    dealt = places.join(parts, ["block", "place"]).select(
        "fingerprint", "block", "place", part.alias("part"), F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("other")
    )

    def compare(table: pa.Table) -> pa.Table:
        values = table.column("fingerprint").to_numpy().view(np.uint64)
        src, dst = spanning_links(values, radius)
        return pa.table({"src": src.view(np.int64), "dst": dst.view(np.int64)})

    pair = [F.least("part", "other").alias("low"), F.greatest("part", "other").alias("high")]
    return (
        dealt.select("fingerprint", "block", "place", *pair)
        .groupBy("block", "place", "low", "high")
        .applyInArrow(compare, "src long, dst long")
    )


def _linked(docs: DataFrame, shingle_words: int, radius: int) -> tuple[DataFrame, DataFrame]:
    """The ``fingerprints`` of ``docs``, and for each different one its ``component`` and the smallest ``doc_id`` in that."""
    rows = reliable_checkpoint(fingerprints(docs, shingle_words))
    firsts = reliable_checkpoint(rows.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")))
    linked = connected_components(fingerprint_links(firsts, radius))
    named = firsts.join(linked.withColumnRenamed("node", "fingerprint"), "fingerprint", "left").withColumn(
        "component", F.coalesce("component", "fingerprint")
    )
    smallest = named.groupBy("component").agg(F.min("first_id").alias("component_id"))
    return rows, named.select("fingerprint", "component").join(smallest, "component")


def near_duplicates(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, radius: int = RADIUS) -> DataFrame:
    """``doc_id``, ``fingerprint`` and ``component_id`` of every row of ``docs``.

    ``component_id`` is the smallest ``doc_id`` that links lead to, the row's own
    included. Null and wordless texts have fingerprint 0 and link like any other.
    Repeated rows each give a row. A null ``doc_id`` never names a component.
    """
    rows, components = _linked(docs, shingle_words, radius)
    return rows.join(components, "fingerprint").select("doc_id", "fingerprint", "component_id")


def drop_near_duplicates(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, radius: int = RADIUS) -> DataFrame:
    """``docs`` with one row of each component: one with its smallest ``doc_id``, or any row if none has an id.

    Rows are told apart by ``doc_id``. Those without one, or that share one, are told
    apart by their fingerprint instead; where there are none, that step is left out.
    """
    rows, components = _linked(docs, shingle_words, radius)
    others = rows.join(components, "fingerprint").where("doc_id > component_id").select("doc_id")
    shared = rows.groupBy("doc_id").count().where("doc_id is null or count > 1").select("doc_id")
    gone = others.union(shared).distinct().hint("shuffle_hash")
    kept = docs.where("doc_id is not null").join(gone, "doc_id", "left_anti").select(docs.columns)
    if shared.isEmpty():
        return kept
    unclear = docs.join(shared.withColumnRenamed("doc_id", "shared_id"), F.col("doc_id").eqNullSafe(F.col("shared_id")), "left_semi")
    # One row for each fingerprint and id first, so that a large group of copies is never gathered.
    first = F.min_by("doc", F.xxhash64("doc.text"))
    distinct = (
        unclear.select(F.struct("*").alias("doc"), "doc_id", _of_text(shingle_words)(utf8(F.col("text"))).alias("fingerprint"))
        .groupBy("fingerprint", "doc_id")
        .agg(first.alias("doc"))
    )
    picked = distinct.join(components, "fingerprint").where(F.col("doc_id").eqNullSafe(F.col("component_id"))).groupBy("component").agg(first.alias("doc"))
    return kept.unionByName(picked.select("doc.*"))
