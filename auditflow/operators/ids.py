"""Row identities for loaded events: consecutive, in start-time order.

The raw audit table numbers its rows in insert order, and an import inserts in
``StartTime`` order. Numbering rows consecutively needs a global order, which
Spark gives without funnelling rows through one task:

1. ``repartitionByRange`` on the full sort key samples the data and cuts it into
   ranges. The key holds every column, so even one very hot start time spreads
   over several ranges; only fully identical rows, which are interchangeable,
   stay together.
2. Each range is sorted; ``monotonically_increasing_id`` then yields the row's
   position inside its partition (the partition index sits in the upper bits).
3. The result is stored so that the positions stay fixed, and a small
   per-partition count (one row per partition) gives each partition its offset,
   which is broadcast back.

Identities are ``id_offset + global position``, starting at ``id_offset + 1``.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from auditflow.functions.session import reliable_checkpoint

# Sort key of an import, after StartTime: every remaining audit column.
TIE_BREAK_COLUMNS = ["HostName", "ApplicationName", "LoginName", "DatabaseName", "DatabaseID", "TextData"]
_POSITION_BITS = 33
_PLACE = ("__part", "__pos")


def id_order(df: DataFrame) -> list:
    """Ascending sort key with NULLs first: the import batch, if there is one, StartTime, then the other columns."""
    return [F.col(c).asc_nulls_first() for c in ["TraceCollectBatchID", "StartTime", *TIE_BREAK_COLUMNS] if c in df.columns]


def assign_ids(
    events: DataFrame,
    id_offset: int | DataFrame = 0,
    partitions: int | None = None,
    store: Callable[[DataFrame], DataFrame] = reliable_checkpoint,
) -> DataFrame:
    """``events`` with a first column ``ID``: ``id_offset + 1, + 2, ...`` in start-time order.

    ``id_offset`` is a number, or a one-row one-column DataFrame holding it (for
    example the largest stored ID), which is read inside the plan. ``store``
    writes the positions and reads them back.
    """
    return numbered(store(positioned(events, partitions)), id_offset)


def positioned(events: DataFrame, partitions: int | None = None, last: Column | None = None) -> DataFrame:
    """``events`` in the order of their identities, with their places; store them before they are ``numbered``.

    Rows for which ``last`` is true come after all others, which can then be numbered alone.
    """
    n = partitions or int(events.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    order = [*([] if last is None else [last.asc()]), *id_order(events)]
    ranged = events.repartitionByRange(n, *order).sortWithinPartitions(*order)
    mono = F.monotonically_increasing_id()
    return ranged.select(
        F.spark_partition_id().alias("__part"),
        (mono - F.shiftleft(F.spark_partition_id().cast("long"), _POSITION_BITS)).alias("__pos"),
        *events.columns,
    )


def numbered(fixed: DataFrame, id_offset: int | DataFrame = 0, sizes: DataFrame | None = None) -> DataFrame:
    """Stored ``positioned`` rows, or the first of them, with a first column ``ID`` instead of their places.

    ``sizes`` has the number ``__n`` of these rows in each ``__part``; give it if it is known, or the rows are read once more.
    """
    if sizes is None:
        sizes = fixed.groupBy("__part").agg(F.count(F.lit(1)).alias("__n"))
    offsets = sizes.select(
        "__part",
        (F.sum("__n").over(Window.orderBy("__part").rowsBetween(Window.unboundedPreceding, -1))).alias("__before"),
    ).fillna(0, subset=["__before"])
    if isinstance(id_offset, DataFrame):
        base = id_offset.select(F.coalesce(F.col(id_offset.columns[0]).cast("long"), F.lit(0))).scalar()
    else:
        base = F.lit(int(id_offset)).cast("long")
    offsets = offsets.withColumn("__base", base)
    # One offset row per partition: the broadcast is bounded by the partition count.
    placed = fixed.join(F.broadcast(offsets), "__part")
    ident = (F.col("__base") + F.col("__before") + F.col("__pos") + 1).cast("long")
    return placed.select(ident.alias("ID"), *[name for name in fixed.columns if name not in _PLACE])
