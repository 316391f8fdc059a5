"""Moves of a login between hosts: each event tied to the login's last earlier event on another host.

Events count as *moments*, one per login and time, with the hosts used then. Going back from a
moment, the answer is the moment before, or, if that one knows only the same host, the one before the whole run
of such moments. A window over each hour of a login finds both; an hour holds few
distinct times, however many events it has. Between hours only two moments matter, the last one and
the one before its run, so these are carried on from hour to hour.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from auditflow.functions.names import fold, hour_bucket
from auditflow.operators.noise import exclude_noise_hosts


def _same_host(a: str, b: str) -> Column:
    """Whether two moments know one host each, and the same."""
    return F.coalesce((F.size(f"{a}.hosts") == 1) & (F.size(f"{b}.hosts") == 1) & (F.col(f"{a}.hosts")[0]["host"] == F.col(f"{b}.hosts")[0]["host"]), F.lit(False))


def _with_runs(moments: DataFrame, *keys: str) -> DataFrame:
    """``moments`` with ``before``, the moment before each, and ``run_before``, the one before its run on one host."""
    order = Window.partitionBy(*keys).orderBy("moment.time")
    earlier = moments.withColumn("before", F.lag("moment").over(order))
    starts = F.when(~_same_host("before", "moment"), F.col("before"))
    return earlier.withColumn("run_before", F.last(starts, ignorenulls=True).over(order.rowsBetween(Window.unboundedPreceding, 0)))


def login_host_hops(events: DataFrame, params: DataFrame) -> DataFrame:
    """Every event with the time and host of the same login's last earlier event on another host.

    Events of the monitoring server and the local instance, and those without a login, are left out. Of several other hosts at
    that time the smallest name is shown. ``from_host`` and ``from_time`` are NULL if there is none.
    """
    used = exclude_noise_hosts(events, params).where(fold("LoginName") != "")
    used = used.select("ID", "LoginName", "HostName", "StartTime", fold("LoginName").alias("login"), fold("HostName").alias("host"))
    names = used.groupBy("login", "StartTime", "host").agg(F.min("HostName").alias("name"))
    # Two hosts are enough to find another one than any given.
    hosts = F.slice(F.array_sort(F.collect_list(F.struct("name", "host"))), 1, 2)
    moments = names.groupBy("login", "StartTime").agg(hosts.alias("hosts")).select(
        "login", hour_bucket("StartTime").alias("hour"), F.struct(F.col("StartTime").alias("time"), "hosts").alias("moment")
    )

    ends = _with_runs(moments, "login", "hour").groupBy("login", "hour").agg(F.max(F.struct("moment.time", "moment", "run_before")).alias("end"))
    kept = ends.select("login", "hour", F.explode(F.array("end.moment", "end.run_before")).alias("moment")).where("moment is not null")
    latest = _with_runs(kept, "login").groupBy("login", "hour").agg(F.max(F.struct("moment.time", "moment", "run_before")).alias("end"))
    carried = latest.select("login", "hour", F.lag("end").over(Window.partitionBy("login").orderBy("hour")).alias("end"))
    carried = carried.select("login", "hour", F.explode(F.array("end.run_before", "end.moment")).alias("moment")).where("moment is not null")

    runs = _with_runs(moments.unionByName(carried), "login", "hour")
    order = Window.partitionBy("login", "hour").orderBy("moment.time")
    found = runs.withColumn("further", F.lag("run_before").over(order)).select("login", F.col("moment.time").alias("StartTime"), "hour", "before", "further")
    found = found.where(F.col("hour") == hour_bucket("StartTime"))

    def other(moment: str) -> Column:
        return F.get(F.filter(f"{moment}.hosts", lambda one: one["host"] != F.col("host")), 0)["name"]

    hops = used.join(found, ["login", "StartTime"]).withColumn("near", other("before"))
    return hops.select(
        "ID",
        "LoginName",
        "HostName",
        "StartTime",
        F.coalesce("near", other("further")).alias("from_host"),
        F.when(F.col("near").isNotNull(), F.col("before.time")).otherwise(F.col("further.time")).alias("from_time"),
    )
