"""Logins that touch many databases within minutes, which hourly counts hide.

A database counts at a moment when the login uses it in the window that starts
there. Each use therefore opens a stretch of moments that ends with it and begins a window earlier, or
at the database's use before. Such stretches of one database never overlap, so the
number of stretches over a moment is the number of distinct databases, and a
running sum gives it. All windows run within one login and one short part of
time, so a login with much of the history spreads over many tasks.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from auditflow.functions.grouping import fold_group
from auditflow.functions.names import day_of, fold, ts_literal
from auditflow.operators.noise import exclude_noise_hosts

WINDOW_MINUTES = 10
# Length of a part of time, in windows; more than one.
PART_WINDOWS = 6
EPOCH = dt.date(1970, 1, 1)


def micros_of(time: Column) -> Column:
    """Microseconds since 1970-01-01 00:00 of a TIMESTAMP_NTZ, free of time zones."""
    seconds = F.date_diff(day_of(time), F.lit(EPOCH)).cast("long") * 86_400 + F.hour(time) * 3600 + F.minute(time) * 60
    return seconds * 1_000_000 + (F.extract(F.lit("SECOND"), time) * 1_000_000).cast("long")


def time_of(micros: Column) -> Column:
    """The TIMESTAMP_NTZ that ``micros_of`` turned into a number."""
    return ts_literal(EPOCH) + F.make_dt_interval(secs=(micros / F.lit(1_000_000).cast("decimal(7,0)")).cast("decimal(18,6)"))


def login_database_sweeps(events: DataFrame, params: DataFrame, minutes: int = WINDOW_MINUTES) -> DataFrame:
    """Per login: most databases used within ``minutes``, the earliest such window, and all databases used.

    Events of the monitoring server and the local instance, and those without a login, are left out.
    """
    width = minutes * 60_000_000
    length = PART_WINDOWS * width

    def part(at: Column) -> Column:
        return F.floor(at / length)

    used = exclude_noise_hosts(events, params).where(fold("LoginName") != "").withColumn("database", fold("DatabaseName"))
    logins = fold_group(used, ["LoginName"], carry=["database"], post=[F.count_distinct("database").alias("databases")])
    uses = used.select(fold("LoginName").alias("login"), "database", micros_of(F.col("StartTime")).alias("at")).distinct()
    # A use is also put into the part after its own when it may be the one before a use there.
    placed = uses.withColumn("part", F.explode(F.sequence(part(F.col("at")), part(F.col("at") + width))))
    before = F.lag("at").over(Window.partitionBy("login", "database", "part").orderBy("at"))
    stretches = placed.withColumn("since", F.greatest(before, F.col("at") - width)).where(F.col("part") == part(F.col("at")))
    steps = stretches.withColumn("over", F.explode(F.sequence(part(F.col("since")), F.col("part")))).select(
        "login",
        F.col("over").alias("part"),
        F.inline(F.array(F.struct(F.col("since").alias("at"), F.lit(1).alias("step")), F.struct(F.col("at"), F.lit(-1).alias("step")))),
    )
    moments = steps.groupBy("login", "part", "at").agg(F.sum("step").alias("step"), F.min("step").alias("kind"))
    earlier = Window.partitionBy("login", "part").orderBy("at").rowsBetween(Window.unboundedPreceding, -1)
    counted = moments.withColumn("open", F.sum("step").over(earlier)).where((F.col("kind") < 0) & (F.col("part") == part(F.col("at"))))
    peaks = counted.groupBy("login").agg(F.max(F.struct("open", (-F.col("at")).alias("back"))).alias("peak"))
    return logins.join(peaks, fold("LoginName") == F.col("login")).select(
        "LoginName", F.col("peak.open").alias("peak_databases"), time_of(-F.col("peak.back")).alias("peak_start"), "databases"
    )
