"""Host hops, sessions and the context of rejected rows against plain Python on invented events."""

from __future__ import annotations

import datetime as dt
import random

from pyspark.sql import functions as F

from auditflow.operators.context import context_of
from auditflow.operators.hops import login_host_hops
from auditflow.schemas import TRACE_COLUMNS, TRACE_EVENTS
from auditflow.streaming.logins import LoginSessions, RejectsInContext

NOON = dt.datetime(2024, 4, 1, 12)
MINUTE = dt.timedelta(minutes=1)


def trace(spark, rows):
    """``rows`` are (login, minutes after noon, database, host, cycle hour); a host of 31 letters is refused."""
    full = [
        {name: None for name in TRACE_COLUMNS}
        | {"EventClass": 114, "DatabaseID": 7, "LoginName": login, "StartTime": NOON + at * MINUTE, "DatabaseName": db, "HostName": host}
        | {"TraceFile": f"AccessTrace_n1_20240401_{hour:02d}_1.trc"}
        for login, at, db, host, hour in rows
    ]
    return spark.createDataFrame([tuple(row[name] for name in TRACE_COLUMNS) for row in full], TRACE_EVENTS)


def test_hops_find_the_last_other_host(spark):
    draw = random.Random(4)
    rows = []
    for number in range(900):
        login, host = draw.choice(["ann", "Ann ", "bob", "", None]), draw.choice(["a", "A", "b ", "c", "watch"])
        rows.append((number, login, host, NOON + draw.randrange(0, 500 if number % 3 else 9000, 3) * MINUTE / 2))
    events = spark.createDataFrame(rows, "ID long, LoginName string, HostName string, StartTime timestamp_ntz")
    params = spark.createDataFrame([("MonitoringServer", "WATCH"), ("SQLInstanceName", "db0")], "paramName string, paramValue string")

    def same(name):
        return (name or "").rstrip(" ").lower()

    kept = [row for row in rows if same(row[1]) and same(row[2]) != "watch"]
    want = []
    for row in kept:
        others = [(-other[3].timestamp(), other[2], other[3]) for other in kept if same(other[1]) == same(row[1]) and same(other[2]) != same(row[2]) and other[3] < row[3]]
        want.append((*row, *(min(others)[1:] if others else (None, None))))
    assert sorted(map(tuple, login_host_hops(events, params).collect())) == sorted(want)
    assert login_host_hops(events, params.limit(0)).isEmpty()


def test_sessions_change_with_late_rows_and_replays(spark, tmp_path):
    sessions = LoginSessions(spark, str(tmp_path))

    def now(table):
        return sorted((r["LoginName"], (r["session_start"] - NOON) // MINUTE, (r["session_end"] - NOON) // MINUTE, r["events"], r["databases"], r["hosts"]) for r in table.collect())

    far = 60 * 24 * 9000
    first = trace(spark, [("ann", 0, "x", "h", 12), ("ANN ", 29, "X ", "i", 12), ("ann", 59, "y", "h", 12), ("bob", 710, "x", "h", 12), ("ann", far, "x", "h", 12), (" ", 5, "x", "h", 12)])
    sessions.add(0, first)
    assert now(sessions.table()) == [("ANN ", 0, 29, 2, 1, 2), ("ann", 59, 59, 1, 1, 1), ("ann", far, far, 1, 1, 1), ("bob", 710, 710, 1, 1, 1)]
    # The files read so far end at 13:00, half an hour after the first session and one minute after the second.
    assert now(sessions.ended()) == [("ANN ", 0, 29, 2, 1, 2)]
    # A late row joins two sessions, and one past midnight goes on.
    second = trace(spark, [("ann", 40, "z", "h", 23), ("bob", 725, "y", "h", 23), ("bob", 755, "y", "h", 23)])
    for _ in range(2):
        sessions.add(1, second)
        assert now(sessions.table()) == [("ANN ", 0, 59, 4, 3, 2), ("ann", far, far, 1, 1, 1), ("bob", 710, 725, 2, 2, 1), ("bob", 755, 755, 1, 1, 1)]


def test_context_counts_uses_around_each_moment(spark):
    draw = random.Random(6)
    minute = 60_000_000
    uses = [(draw.choice("ab"), draw.randrange(-300, 900) * minute // 4, draw.choice("xyz"), draw.randint(1, 3)) for _ in range(400)]
    moments = sorted({(draw.choice("abc"), draw.randrange(-320, 920) * minute // 4) for _ in range(300)})
    found = context_of(
        spark.createDataFrame(moments, "login string, at long"), spark.createDataFrame(uses, "login string, at long, database string, events long")
    )
    want = []
    for login, at in moments:
        near = [use for use in uses if use[0] == login and abs(use[1] - at) <= 5 * minute]
        want.append((login, at, sum(n for _, t, _, n in near if t < at), sum(n for _, t, _, n in near if t >= at), len({use[2] for use in near})))
    assert sorted(map(tuple, found.select("login", "at", "events_before", "events_after", "databases").collect())) == want


def test_context_shuffles_its_rows_once(spark):
    uses = spark.createDataFrame([("a", 0, None, 1), ("a", 0, None, 1), ("a", 0, "x", 2)], "login string, at long, database string, events long")
    found = context_of(spark.createDataFrame([("a", 0), ("a", 1), ("b", 0)], "login string, at long"), uses)
    plan = found._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[-1]
    assert plan.count("Exchange") == 1
    # Uses without a database count as those of one database.
    assert sorted(tuple(row) for row in found.collect()) == [("a", 0, 0, 4, 2), ("a", 1, 4, 0, 2), ("b", 0, 0, 0, 0)]


def test_context_arrives_in_later_files(spark, tmp_path):
    context = RejectsInContext(spark, str(tmp_path))

    def now():
        return sorted((r["LoginName"] or "", r["events_before"], r["events_after"], r["databases"]) for r in context.table().collect())

    long = "h" * 31
    refused = trace(spark, [("ann", 719, "x", long, 12), ("ann", 719, "x", long, 12), (None, 719, "x", long, 12)]).unionByName(
        trace(spark, [("bob", 0, "x", "h", 12)]).withColumn("StartTime", F.lit(None).cast("timestamp_ntz"))
    )
    context.add(0, refused)
    assert now() == [("", 0, 0, 0), ("ann", 0, 0, 0), ("ann", 0, 0, 0), ("bob", 0, 0, 0)]
    # Uses on both sides of midnight, the later ones in another day's folder.
    later = trace(spark, [("Ann", 715, "x", "h", 13), ("ann", 722, "X", "h", 13), ("ann", 724, "y", "h", 13), ("ann", 725, "y", "h", 13), ("bob", 719, "y", "h", 13)])
    for _ in range(2):
        context.add(1, later)
        assert [row for row in now() if row[0] == "ann"] == [("ann", 1, 2, 2)] * 2


def test_context_of_a_day_is_worked_out_when_read(spark, tmp_path):
    context = RejectsInContext(spark, str(tmp_path))
    context.add(0, trace(spark, [("ann", 719, "x", "h" * 31, 12), ("ann", 20, "x", "h", 12)]))
    context.add(1, trace(spark, [("ann", 721, "x", "h", 13)]))
    # Nothing is stored but what the files held, so a batch costs the same however many came before.
    assert sorted(folder.name for folder in tmp_path.iterdir()) == ["rejects", "uses"]
    day = context.rejects.days_of(0)
    assert [r["events_after"] for r in context.table(day).collect()] == [1] == [r["events_after"] for r in context.table().collect()]
