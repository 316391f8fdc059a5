"""How the use of databases changes and ends: periods of steady load, and the chance that an idle one is used again."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from auditflow.functions.grouping import fold_sum, respelled
from auditflow.functions.names import day_of
from auditflow.operators.usage import hour_index

LEAST_PERIOD_DAYS = 14
PENALTY = 3.0
WEEK = 7
NEXT_HOURS = 24
EPOCH = dt.date(1970, 1, 1)


def period_starts(hits: np.ndarray, least: int = LEAST_PERIOD_DAYS) -> list[int]:
    """First days of the periods into which ``hits``, one number a day, divides best.

    The best division up to each day ends in a period that follows the best one before it. Of equally good divisions the one with
    fewest periods counts, then the one with the earliest change.
    """
    n, load = len(hits), np.log2(1 + hits.astype(float))
    if n < 2 * least:
        return [0]
    price = PENALTY * np.mean((load[WEEK:] - load[:-WEEK]) ** 2) / 2 * np.log(n)
    sums, squares = (np.append(0, np.cumsum(values)) for values in (load, load**2))
    # For each day: what the best division of the days before it costs, its number of periods and their first days.
    costs, divisions = np.full(n + 1, np.inf), [(0, [])] * (n + 1)
    costs[0] = 0
    for end in range(least, n + 1):
        start = np.arange(end - least + 1)
        spread = squares[end] - squares[start] - (sums[end] - sums[start]) ** 2 / (end - start)
        totals = costs[start] + price + np.maximum(0, spread)
        equal = np.flatnonzero(totals <= totals.min() + 1e-9 * (1 + totals.min()))
        divisions[end] = min((divisions[at][0] + 1, [*divisions[at][1], int(at)]) for at in equal)
        costs[end] = totals[divisions[end][1][-1]]
    return divisions[n][1]


def database_load_periods(legit: DataFrame, least: int = LEAST_PERIOD_DAYS) -> DataFrame:
    """Periods of steady load of each database: ``period_start``, ``period_end`` and the ``mean_hits`` of their days.

    All databases share the days from the first to the last of the input. Each is one short series by then.
    """
    day = F.date_diff(day_of("DateHour"), F.lit(EPOCH)).alias("day")
    daily = fold_sum(respelled(legit, "DatabaseName").select("DatabaseName", day, "Hits"), ["DatabaseName"], keys=["day"])
    span = daily.agg(F.struct(F.min("day").alias("first"), F.max("day").alias("last"))).scalar()

    def divide(table: pa.Table) -> pa.Table:
        first, last = table.column("span")[0].as_py().values()
        hits = np.zeros(last - first + 1, dtype=np.int64)
        hits[table.column("day").to_numpy() - first] = table.column("Hits").to_numpy()
        starts = period_starts(hits, least)
        ends = [*starts[1:], len(hits)]
        return pa.table(
            {
                "DatabaseName": pa.repeat(table.column("DatabaseName")[0], len(starts)),
                "period_start": pa.array([EPOCH + dt.timedelta(days=first + at) for at in starts]),
                "period_end": pa.array([EPOCH + dt.timedelta(days=first + at - 1) for at in ends]),
                "mean_hits": pa.array([sum(hits[a:b].tolist()) / (b - a) for a, b in zip(starts, ends)]),
            }
        )

    schema = "DatabaseName string, period_start date, period_end date, mean_hits double"
    return daily.withColumn("span", span).groupBy("DatabaseName").applyInArrow(divide, schema)


def database_reuse_chance(legit: DataFrame, hours: int = NEXT_HOURS) -> DataFrame:
    """Each database's ``last_hour``, the ``idle_hours`` since, and ``idle_chance``: how likely it stays unused for ``hours`` more.

    The chance comes from the gaps of all databases. Each one's gap at the end is unfinished: it only tells that a gap can last at
    least so long. Gaps are counted by length first, so there are at most as many as hours in the history.
    """
    used = respelled(legit, "DatabaseName").groupBy("DatabaseName", "DateHour").agg(F.lit(1)).withColumn("at", hour_index())
    before = F.lag("at").over(Window.partitionBy("DatabaseName").orderBy("at"))
    gaps = used.select((F.col("at") - before).alias("length"), F.lit(1).alias("finished")).where("length is not null")
    end = used.agg(F.max("at")).scalar()
    idle = used.groupBy("DatabaseName").agg(F.max("DateHour").alias("last_hour"), F.max("at").alias("at")).withColumn("idle_hours", end - F.col("at"))
    lengths = gaps.union(idle.select("idle_hours", F.lit(0))).groupBy("length").agg(F.sum("finished").alias("finished"), F.count("*").alias("gaps"))
    curve = lengths.agg(F.array_sort(F.collect_list(F.struct("length", "finished", "gaps"))).alias("curve"), F.sum("gaps").alias("all"))

    def lasting(length: Column) -> Column:
        """Chance that a gap lasts longer than ``length``."""
        start = F.struct(F.lit(1.0).alias("chance"), F.col("all").alias("left"))

        def step(state: Column, one: Column) -> Column:
            ends = F.when(one["length"] <= length, 1 - one["finished"] / state["left"]).otherwise(F.lit(1.0))
            return F.struct((state["chance"] * ends).alias("chance"), (state["left"] - one["gaps"]).alias("left"))

        return F.aggregate("curve", start, step, lambda state: state["chance"])

    # Few different idle times stand for all databases; the curve is one row.
    times = idle.select("idle_hours").distinct().join(F.broadcast(curve))
    chances = times.select("idle_hours", (lasting(F.col("idle_hours") + hours) / F.nullif(lasting(F.col("idle_hours")), F.lit(0.0))).alias("idle_chance"))
    return idle.join(chances, "idle_hours").select("DatabaseName", "last_hour", "idle_hours", "idle_chance")
