"""Helpers shared by the corpus operators."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Characters that part words: space, tab, line feed, vertical tab, form feed, carriage return.
NOT_SPACE = r"[^\x20\x09-\x0D]+"


def utf8(text: Column) -> Column:
    """The text's UTF-8 bytes, the form in which the Python functions read texts."""
    return text.cast("string").cast("binary")


def broadcast_up_to(df: DataFrame, most_rows: int) -> DataFrame:
    """``df`` marked for broadcast when it holds at most ``most_rows`` rows, else as it is.

    For joins of the corpus with a small side: a broadcast keeps the texts where
    they are. Call it on a table that is stored or cheap to count; beyond the
    bound the planner joins with a shuffle.
    """
    return F.broadcast(df) if df.limit(most_rows + 1).count() <= most_rows else df


def labelled_sample(docs: DataFrame, labels: DataFrame, flag: str, most_rows: int) -> DataFrame:
    """``doc_id``, ``text`` and ``flag`` (0 or 1) of at most ``most_rows`` labelled documents.

    The sample takes the lowest hashes of ``doc_id``, so reruns agree. Labels that
    are null are left out; a document labelled twice counts as flagged if either
    label says so.
    """
    picked = (
        labels.select("doc_id", F.col(flag).cast("int").alias("flag"))
        .dropna()
        .groupBy("doc_id")
        .agg(F.max("flag").alias("flag"))
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(most_rows)
    )
    return docs.select("doc_id", "text").join(F.broadcast(picked), "doc_id")


def summed(parts: DataFrame, size: int, kind: type) -> np.ndarray:
    """Sum of the arrays of ``size`` numbers that the one column of ``parts`` holds as bytes.

    Arrays are added in three levels, so no task and not the driver receives one from every partition.
    """
    arrays = parts.rdd.map(lambda row: np.frombuffer(row[0], dtype=kind))
    return arrays.treeAggregate(np.zeros(size, dtype=kind), np.add, np.add, depth=3)
