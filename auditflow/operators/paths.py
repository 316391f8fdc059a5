"""Common orders in which logins move from database to database.

Windows run within one hour of a login, so a busy login spreads over tasks. What an hour needs to know of the
past is a few rows, the last ones of the hours before it, which ``with_past`` puts in front.
"""

from __future__ import annotations

from math import ceil

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from auditflow.functions.names import fold, hour_bucket
from auditflow.operators.noise import exclude_noise_hosts

PAUSE_MINUTES = 30
LONGEST_PATH = 5
LEAST_LOGINS = 3
# Events for each task, so that a task's memory does not grow with the trace.
TASK_EVENTS = 500_000


def with_past(rows: DataFrame, count: int, tasks: int) -> DataFrame:
    """``rows`` (``login``, ``hour`` and a ``row`` that can be ordered) with the ``count`` rows before each hour, marked ``past``.

    Hours of logins are dealt to ``tasks`` tasks: repeated names shrink so well in a shuffle that its size says little.
    """
    newest = Window.partitionBy("login", "hour").orderBy(F.desc("row"))
    ends = rows.withColumn("n", F.row_number().over(newest)).where(F.col("n") <= count)
    recent = Window.partitionBy("login").orderBy("row").rowsBetween(1 - count, 0)
    known = ends.withColumn("rows", F.collect_list("row").over(recent)).where("n = 1")
    before = known.select("login", "hour", F.lag("rows").over(Window.partitionBy("login").orderBy("hour")).alias("rows"))
    past = before.select("login", "hour", F.explode("rows").alias("row"))
    return rows.select("login", "hour", "row", F.lit(False).alias("past")).union(past.withColumn("past", F.lit(True))).repartition(tasks, "login", "hour")


def database_paths(events: DataFrame, params: DataFrame, minutes: int = PAUSE_MINUTES, longest: int = LONGEST_PATH, least: int = LEAST_LOGINS) -> DataFrame:
    """Each ``path`` of 2 to ``longest`` successive databases that at least ``least`` ``logins`` took, and how many ``times``.

    A pause of ``minutes`` or more ends a path. Events of the monitoring server and the local instance, and those without
    a login, are left out.
    """
    used = exclude_noise_hosts(events, params).where((fold("LoginName") != "") & F.col("DatabaseName").isNotNull())
    row = F.struct(F.col("StartTime").alias("time"), fold("DatabaseName").alias("key"))
    uses = used.select(fold("LoginName").alias("login"), hour_bucket("StartTime").alias("hour"), row.alias("row"))
    tasks = max(int(events.sparkSession.conf.get("spark.sql.shuffle.partitions")), ceil(events.count() / TASK_EVENTS))
    uses = uses.repartition(tasks, "login", "hour").distinct()
    order = Window.partitionBy("login", "hour").orderBy("row")

    last = F.lag("row").over(order)
    rested = F.coalesce(F.col("row.time") >= F.col("last.time") + F.make_dt_interval(mins=F.lit(minutes)), F.lit(True))
    marked = with_past(uses, 1, tasks).withColumn("last", last).where("not past").withColumn("rested", rested)
    visits = marked.where(F.col("rested") | (F.col("row.key") != F.col("last.key")))
    visits = visits.select("login", "hour", F.struct("row.time", "row.key", "rested").alias("row"))

    recent = with_past(visits, longest - 1, tasks).withColumn("recent", F.collect_list("row").over(order.rowsBetween(1 - longest, 0))).where("not past")

    def path(length: int) -> Column:
        visited = F.slice("recent", -length, length)
        goes_on = F.forall(F.slice(visited, 2, length - 1), lambda one: ~one["rested"])
        return F.when((F.size("recent") >= length) & goes_on, F.transform(visited, lambda one: one["key"]))

    # Slices beyond the recent visits are never taken.
    taken = recent.select("login", F.explode(F.array(*[F.when(F.size("recent") >= n, path(n)) for n in range(2, longest + 1)])).alias("path")).where("path is not null")
    common = taken.groupBy("path", "login").agg(F.count("*").alias("n")).groupBy("path").agg(F.sum("n").alias("times"), F.count("*").alias("logins")).where(F.col("logins") >= least)

    # Names are compared folded all the way; only the paths found show the smallest spelling of each.
    spellings = used.groupBy("DatabaseName").agg(F.lit(1)).groupBy(fold("DatabaseName").alias("key")).agg(F.min("DatabaseName").alias("database"))
    steps = common.select("*", F.posexplode("path").alias("at", "key")).join(spellings, "key")
    spelled = steps.groupBy("path", "times", "logins").agg(F.sort_array(F.collect_list(F.struct("at", "database"))).alias("steps"))
    return spelled.select(F.col("steps.database").alias("path"), "times", "logins")
