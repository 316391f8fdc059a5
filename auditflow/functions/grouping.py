"""Grouping on case-insensitive names.

Spark plans a sort-based aggregate as soon as a string ``min`` or a computed
grouping key appears, which would sort every input row. ``fold_group`` therefore
aggregates in two steps:

1. a hash aggregate on the raw spellings, which combines on the map side, so a
   hot key collapses to one row per task before any shuffle;
2. a second aggregate on the folded names over that much smaller result, where
   each name takes its smallest spelling in code-point order. Without carried columns a group has
   few rows left by then, its spellings, so they are shuffled as they are and sorted once.

Additive measures are summed in both steps; other measures are computed in step 2
from columns carried through step 1.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from auditflow.functions.names import fold


def _fold_key(name: str) -> str:
    return f"__folded_{name}"


def fold_group(
    df: DataFrame,
    names: Sequence[str],
    keys: Sequence[str] = (),
    carry: Sequence[str] = (),
    pre: Sequence[Column] = (),
    post: Sequence[Column] = (),
) -> DataFrame:
    """Group ``df`` by ``keys`` and the folded ``names``.

    ``pre`` are aggregates over the raw rows, grouped by keys, names and ``carry``;
    ``post`` aggregate their results per folded group. The output holds the keys,
    each name in its smallest spelling, and the ``post`` columns.
    """
    if not pre:
        pre = [F.count(F.lit(1)).alias("__rows")]
    step1 = df.groupBy(*keys, *names, *carry).agg(*pre)
    folded = [fold(n).alias(_fold_key(n)) for n in names]
    spellings = step1 if carry else step1.repartition(*keys, *[fold(n) for n in names])
    step2 = spellings.groupBy(*keys, *folded).agg(*[F.min(n).alias(n) for n in names], *post)
    return step2.drop(*[_fold_key(n) for n in names])


def fold_sum(
    df: DataFrame,
    names: Sequence[str],
    keys: Sequence[str] = (),
    measure: str = "Hits",
    out: str | None = None,
) -> DataFrame:
    """Sum ``measure`` per keys and folded names, showing the smallest spellings."""
    out = out or measure
    return fold_group(
        df,
        names,
        keys,
        pre=[F.sum(measure).alias("__sum")],
        post=[F.sum("__sum").cast("long").alias(out)],
    ).select(*keys, *names, out)


def fold_stored(df: DataFrame, names: Sequence[str], keys: Sequence[str], measure: str) -> DataFrame:
    """``fold_sum`` for rows that are sums already, few to a group: one shuffle and one sort."""
    folded = {_fold_key(n): fold(n) for n in names}
    met = df.withColumns(folded).repartition(*keys, *folded)
    sums = met.groupBy(*keys, *folded).agg(*[F.min(n).alias(n) for n in names], F.sum(measure).cast("long").alias(measure))
    return sums.select(*keys, *names, measure)


def fold_count(df: DataFrame, names: Sequence[str], keys: Sequence[str] = (), out: str = "Hits") -> DataFrame:
    """Count rows per keys and folded names, showing the smallest spellings."""
    return fold_group(
        df,
        names,
        keys,
        pre=[F.count(F.lit(1)).alias("__n")],
        post=[F.sum("__n").cast("long").alias(out)],
    ).select(*keys, *names, out)



def respelled(df: DataFrame, *names: str) -> DataFrame:
    """``df`` with each of the ``names`` in its smallest spelling over all rows."""
    for name in names:
        spellings = df.groupBy(name).agg(F.lit(1)).groupBy(fold(name).alias(_fold_key(name))).agg(F.min(name).alias("__shown"))
        df = df.join(spellings, fold(name) == F.col(_fold_key(name))).withColumn(name, F.col("__shown")).drop(_fold_key(name), "__shown")
    return df
