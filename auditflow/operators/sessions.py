"""Sessions of logins: runs of events that follow each other within a time gap.

Events of a login within one stretch of the clock as long as the gap always belong together, so they are
first counted as one piece. A piece is small however busy the login is, and pieces
from any source join into the same sessions in any order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from auditflow.functions.names import day_of, fold
from auditflow.operators.sweeps import micros_of

GAP_MINUTES = 30
PIECE = "day date, login string, LoginName string, session_start timestamp_ntz, session_end timestamp_ntz, events long, databases array<string>, hosts array<string>"


def session_pieces(events: DataFrame, minutes: int = GAP_MINUTES) -> DataFrame:
    """Events counted per login and stretch of ``minutes`` within a day; events without a login are left out."""
    stretch = F.floor(micros_of(F.col("StartTime")) / (minutes * 60_000_000))
    return events.where(fold("LoginName") != "").groupBy(day_of("StartTime").alias("day"), fold("LoginName").alias("login"), stretch.alias("stretch")).agg(
        F.min("LoginName").alias("LoginName"),
        F.min("StartTime").alias("session_start"),
        F.max("StartTime").alias("session_end"),
        F.count("*").alias("events"),
        F.collect_set(fold("DatabaseName")).alias("databases"),
        F.collect_set(fold("HostName")).alias("hosts"),
    ).drop("stretch")


def joined_sessions(pieces: DataFrame, minutes: int = GAP_MINUTES, within: tuple[str, ...] = ("login",)) -> DataFrame:
    """Pieces, or shorter sessions, joined wherever less than ``minutes`` lie between them, apart for each value of ``within``."""
    order = Window.partitionBy(*within).orderBy("session_start", "session_end")
    reached = F.max("session_end").over(order.rowsBetween(Window.unboundedPreceding, -1))
    breaks = F.when(F.col("session_start") >= reached + F.make_dt_interval(mins=F.lit(minutes)), 1).otherwise(0)
    numbered = pieces.withColumn("break", breaks).withColumn("session", F.sum("break").over(order.rowsBetween(Window.unboundedPreceding, 0)))

    def all_of(name: str) -> Column:
        return F.array_distinct(F.flatten(F.collect_list(name))).alias(name)

    return numbered.groupBy(*within, "session").agg(
        F.min("LoginName").alias("LoginName"),
        F.min("session_start").alias("session_start"),
        F.max("session_end").alias("session_end"),
        F.sum("events").alias("events"),
        all_of("databases"),
        all_of("hosts"),
    ).drop("session")
