"""What the same login did around given moments.

Uses and moments of a login stand on one line of time. A running count of the uses gives those around a moment as the
difference between two places on the line. A database counts from ``minutes`` before its first use until ``minutes`` after its
last one, with a gap wherever no use is near; how many count at a moment is a running sum as well. So the work grows with the
number of rows however dense a login's events are. It is done for one login and one short part of time at once, after a
single shuffle, and each use is held there about once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

CONTEXT_MINUTES = 5
# Length of a part of time, in reaches; more than two.
PART_REACHES = 12
# Order of what happens at one microsecond: databases start to count, sums are read, uses are counted and databases end, sums are read.
STARTS, READ_BEFORE, PASSES, READ_AFTER = 0, 1, 2, 3
MEASURES = ["events_before", "events_after", "databases"]


def context_of(moments: DataFrame, uses: DataFrame, minutes: int = CONTEXT_MINUTES) -> DataFrame:
    """``login``, ``at`` and the uses around it for each of ``moments``.

    ``uses`` has ``login``, ``at`` in microseconds, ``database`` and its number of ``events``. Uses at most ``minutes`` away count: earlier ones
    in ``events_before``, others in ``events_after``. ``databases`` counts different ones.
    """
    reach = minutes * 60_000_000
    length = PART_REACHES * reach
    at, moment = F.col("at"), F.col("moment")

    def part(at: Column) -> Column:
        return F.floor(at / length)

    # A part also has the uses within reach of its ends, so a moment finds all that is around it in its own part.
    placed = uses.select("login", F.explode(F.sequence(part(at - reach), part(at + reach))).alias("part"), "at", "database", "events", F.lit(False).alias("asks"))
    asked = moments.select("login", part(at).alias("part"), "at", F.lit(True).alias("asks"))
    rows = placed.unionByName(asked, allowMissingColumns=True).repartition("login", "part")

    same = Window.partitionBy("login", "part", "asks", "database").orderBy("at")
    near = rows.withColumns({"last": F.lag("at").over(same), "next": F.lead("at").over(same)})
    starts, ends = (F.coalesce(gap > 2 * reach, F.lit(True)) for gap in (at - F.col("last"), F.col("next") - at))

    def step(at: Column, phase: int, events: Column | int = 0, databases: int = 0, moment: Column | None = None) -> Column:
        counts = [F.lit(value).cast("long").alias(name) for name, value in (("events", events), ("databases", databases), ("moment", moment))]
        return F.struct(at.alias("at"), F.lit(phase).alias("phase"), *counts)

    reads = F.array(step(at - reach, READ_BEFORE, moment=at), step(at, READ_BEFORE, moment=at), step(at + reach, READ_AFTER, moment=at))
    counted = F.array(
        step(at, PASSES, events=F.col("events")),
        F.when(starts, step(at - reach, STARTS, databases=1)),
        F.when(ends, step(at + reach, PASSES, databases=-1)),
    )
    steps = near.select("login", "part", F.inline(F.when(F.col("asks"), reads).otherwise(counted))).where("at is not null")

    order = Window.partitionBy("login", "part").orderBy("at", "phase").rowsBetween(Window.unboundedPreceding, 0)
    sums = steps.select("login", "part", "at", "moment", *[F.sum(name).over(order).alias(name) for name in ("events", "databases")])
    before, then, after = (F.max(F.when(place, F.col("events"))) for place in (at < moment, at == moment, at > moment))
    found = sums.where("moment is not null").groupBy("login", "part", "moment").agg(
        (then - before).alias("events_before"), (after - then).alias("events_after"), F.max(F.when(at == moment, F.col("databases"))).alias("databases")
    )
    return found.select("login", moment.alias("at"), *MEASURES)
