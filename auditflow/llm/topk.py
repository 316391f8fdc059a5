"""Exact top-k search by inner product over vector-approximation files.

Vectors are dealt into blocks. Within a block each component is cut into a few equal
cells, and only cell numbers, one byte each, are scanned for all queries. The cells
bound every score from above and below. Exact vectors are then read in the order of their
upper bounds, until the bound of the next one lies below the k-th best exact score. The best
of every block are merged per query.

Queries are a stated part of the rows. They are dealt into blocks too, and each pair of a
query block and a vector block is one task, so neither side has to fit in one place.
"""

from __future__ import annotations

import heapq
from decimal import Decimal
from math import ceil, isqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from auditflow.functions.session import reliable_checkpoint

CELLS = 32
K = 10
VECTOR_BLOCK = 16_384
QUERY_BLOCK = 2_048
# Queries bounded at once within a task.
QUERIES_AT_ONCE = 64
# Scores up to this are exact in the floating-point numbers that bound them.
EXACT_SCORE = 2**51


def whole_components(vectors: Column, scale: int = 1024) -> Column:
    """``floor(scale * x)`` of each component as long; null if any is null or not finite.

    A component beyond 64 bits becomes the nearest number that fits.
    """
    whole = F.transform(vectors, lambda x: F.floor(F.lit(float(scale)) * x.cast("double")))
    return F.when(F.forall(vectors, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))), whole)


def best_of_block(queries: np.ndarray, query_rows: np.ndarray, vectors: np.ndarray, rows: np.ndarray, ids: np.ndarray, k: int = K) -> list[tuple[int, int, int]]:
    """``(query row, vec_id, score)`` of the ``k`` best vectors of this block for each query, ties to the smaller id.

    Vectors are sorted by id. A row never finds itself.
    """
    low = vectors.min(axis=0)
    step = np.maximum(1, -(-(vectors.max(axis=0) - low + 1) // CELLS))
    cells = ((vectors - low) // step).astype(np.uint8)
    # Middle of a cell and its half width, both doubled so that they are whole numbers.
    middle = (2 * low + cells * (2 * step) + (step - 1)).astype(np.float64)
    found = []
    for at in range(0, len(queries), QUERIES_AT_ONCE):
        some = queries[at : at + QUERIES_AT_ONCE]
        reach = np.abs(some) @ (step - 1)
        upper = ((middle @ some.T.astype(np.float64)) + reach) / 2
        lower = upper - reach
        for column, query in enumerate(some):
            own = rows != query_rows[at + column]
            bound, least = upper[own, column], lower[own, column]
            rest, rest_ids = vectors[own], ids[own]
            if len(rest) > k:
                # No vector whose upper bound is below the k-th best lower bound can be among the best.
                open_ = np.flatnonzero(bound >= np.partition(least, len(least) - k)[len(least) - k] - 1)
                order = open_[np.argsort(-bound[open_], kind="stable")]
            else:
                order = np.arange(len(rest))
            scores, read = np.zeros(0, dtype=np.int64), 0
            while read < len(order):
                if read >= k and bound[order[read]] + 1 < np.partition(scores, read - k)[read - k]:
                    break
                chunk = order[read : read + max(4 * k, read)]
                scores = np.concatenate([scores, rest[chunk] @ query])
                read += len(chunk)
            best = np.lexsort((rest_ids[order[:read]], -scores))[:k]
            found += [(int(query_rows[at + column]), int(rest_ids[order[b]]), int(scores[b])) for b in best]
    return found


def best_of_large(queries: np.ndarray, query_rows: np.ndarray, vectors: np.ndarray, rows: np.ndarray, ids: np.ndarray, k: int = K) -> list[tuple[int, int, int]]:
    """The same by a full scan with whole numbers of any size, for vectors whose scores may be too large to bound."""
    found, whole = [], vectors.astype(object)
    for query, own in zip(queries.astype(object), query_rows):
        best = heapq.nsmallest(k, ((-score, number) for score, number, row in zip(whole @ query, ids.tolist(), rows) if row != own))
        found += [(int(own), number, -score) for score, number in best]
    return found


def search_block(queries: np.ndarray, query_rows: np.ndarray, vectors: np.ndarray, rows: np.ndarray, ids: np.ndarray, k: int = K) -> list[tuple[int, int, int]]:
    """The best of a block, where large vectors are searched apart; at most ``2 * k`` for each query."""
    most = isqrt(EXACT_SCORE // vectors.shape[1])
    # Compared on both sides, as the least 64-bit number has no positive twin.
    asks, held = (((side >= -most) & (side <= most)).all(axis=1) for side in (queries, vectors))
    found = []
    for search, q, v in ((best_of_block, asks, held), (best_of_large, asks, ~held), (best_of_large, ~asks, np.ones_like(held))):
        if q.any() and v.any():
            found += search(queries[q], query_rows[q], vectors[v], rows[v], ids[v], k)
    return found


def top_k(vectors: DataFrame, is_query: Column, k: int = K) -> DataFrame:
    """``query_id``, ``rank`` (from 1), ``vec_id`` and ``score`` of the ``k`` best other rows for each query.

    ``vectors`` has ``vec_id`` and ``vector`` (whole numbers). Null vectors and rows without
    ``vec_id`` take no part. Scores are only taken between vectors of one length. Rows that repeat a
    ``vec_id`` are rows of their own: each asks, and each is found. A score beyond 64 bits is ranked as it is and shown as the nearest number that fits.
    """
    filled = vectors.dropna(subset=["vec_id", "vector"]).where(F.size("vector") > 0)
    rows = reliable_checkpoint(filled.select("vec_id", "vector", is_query.alias("asks"))).withColumn("row", F.monotonically_increasing_id())
    n, asking = rows.agg(F.count("*"), F.count_if("asks")).first()
    vector_blocks, query_blocks = max(1, ceil(n / VECTOR_BLOCK)), max(1, ceil(asking / QUERY_BLOCK))

    def dealt(rows: DataFrame, own: str, blocks: int, other: str, others: int, side: bool) -> DataFrame:
        return rows.select(
            "vec_id",
            "row",
            "vector",
            F.size("vector").alias("length"),
            F.pmod(F.xxhash64("row"), F.lit(blocks)).cast("int").alias(own),
            F.explode(F.sequence(F.lit(0), F.lit(others - 1))).alias(other),
            F.lit(side).alias("query"),
        )

    pairs = dealt(rows, "block", vector_blocks, "queries", query_blocks, False).unionByName(
        dealt(rows.where("asks"), "queries", query_blocks, "block", vector_blocks, True)
    )

    def search(table: pa.Table) -> pa.Table:
        asks, ids, own = (table.column(name).to_numpy() for name in ("query", "vec_id", "row"))
        both = table.column("vector").combine_chunks().flatten().to_numpy().reshape(len(ids), -1)
        order = np.flatnonzero(~asks)
        order = order[np.argsort(ids[order], kind="stable")]
        found = search_block(both[asks], own[asks], both[order], own[order], ids[order], k) if len(order) and asks.any() else []
        asked = dict(zip(own[asks].tolist(), ids[asks].tolist()))
        columns = [[row for row, *_ in found], [asked[row] for row, *_ in found], [number for _, number, _ in found], [Decimal(score) for *_, score in found]]
        return pa.table(dict(zip(("row", "query_id", "vec_id", "exact"), map(pa.array, columns, kinds))))

    kinds = (pa.int64(), pa.int64(), pa.int64(), pa.decimal128(38, 0))
    near = pairs.groupBy("length", "queries", "block").applyInArrow(search, "row long, query_id long, vec_id long, exact decimal(38,0)")
    best = Window.partitionBy("row").orderBy(F.col("exact").desc(), "vec_id")
    score = F.greatest(F.least("exact", F.lit(2**63 - 1)), F.lit(-(2**63) + 1)).cast("long")
    ranked = near.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
    return ranked.select("query_id", "rank", "vec_id", score.alias("score"))
