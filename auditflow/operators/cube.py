"""Hits and active hours at every level of day, database, login and host.

The active hours of a day are 24 bits, which any set of rows joins by OR. Hours of different days
never coincide, so hours add up over days though not over names. One pass with grouping sets therefore
gives all levels that tell days apart, and a sum of its rows the others.
"""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from auditflow.functions.grouping import respelled
from auditflow.functions.names import day_of

LEVELS = ["DatabaseName", "LoginName", "HostName"]


def usage_cube(legit: DataFrame) -> DataFrame:
    """One row per subset of day and the three names, and combination of their values; other columns are NULL.

    Each name is shown in its smallest spelling over all rows, so it reads alike at every level.
    """
    spelled = legit.withColumn("day", day_of("DateHour"))
    rows = spelled.groupBy("day", *LEVELS).agg(F.sum("Hits").alias("Hits"), F.bit_or(F.expr("shiftleft(1, hour(DateHour))")).alias("hours"))
    rows = respelled(rows, *LEVELS)
    sets = [["day", *kept] for size in range(len(LEVELS) + 1) for kept in combinations(LEVELS, size)]
    daily = rows.groupingSets(sets, "day", *LEVELS).agg(F.grouping_id().alias("level"), F.sum("Hits").alias("Hits"), F.bit_or("hours").alias("hours"))
    daily = daily.withColumn("hours", F.bit_count("hours").cast("long"))
    whole = daily.groupBy(*LEVELS, "level").agg(F.sum("Hits").alias("Hits"), F.sum("hours").alias("hours"))
    columns = [*LEVELS, "Hits", "hours"]
    return daily.select("day", *columns).union(whole.select(F.lit(None).cast("date"), *columns))
