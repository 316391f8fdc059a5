"""A hand-worked example run end to end: three collection cycles, then the reports.

Hosts, logins and databases are made up for the test.
"""

from __future__ import annotations

import datetime as dt

from auditflow.functions.session import scratch_dir
from auditflow.operators import noise, reports
from auditflow.plans.cycle import run_cycle
from auditflow.plans.store import AuditStore
from auditflow.schemas import CATALOG, PARAMS, TRACE_EVENTS

T = dt.datetime
# batch, start, database, database id, host, login, application
EVENTS = [
    (1, T(2024, 1, 1, 9, 10), "sales", 5, "web01", "alice", "shop"),
    (1, T(2024, 1, 1, 9, 20), "sales", 5, "WEB01", "alice", "shop"),
    (1, T(2024, 1, 1, 9, 25), "hr", 6, "mon01", "probe", "agent"),
    (1, T(2024, 1, 1, 9, 26), "tempdb", 2, "web01", "alice", "shop"),
    (1, T(2024, 1, 1, 9, 27), "sales", 5, None, "alice", "shop"),
    (1, T(2024, 1, 1, 9, 28), "sales", 5, "web01", "alice", "profiler-1"),
    (2, T(2024, 1, 1, 9, 59, 59), "sales", 5, "web01", "alice", "shop"),
    (2, T(2024, 1, 1, 10, 0), "sales", 5, "web01", "bob", None),
    (2, T(2024, 1, 1, 10, 5), "_DBAAdmin", 7, "web02", "dba", "console"),
    (2, T(2024, 1, 1, 10, 6), "sales", 5, "sql01", "svc", "agent"),
    (3, T(2024, 1, 2, 0, 30), "sales", 5, "web01", "alice", "shop"),
    (3, T(2024, 1, 2, 1, 0), "sales", 5, "web01", "alice", "shop"),
]


def trace_of(spark, batch):
    rows = [
        (114, host, app, login, start, db, db_id, "SELECT 1", 51, f"AccessTrace_n001_20240101_{batch:02d}_1.trc")
        for b, start, db, db_id, host, login, app in EVENTS
        if b == batch
    ]
    return spark.createDataFrame(rows, TRACE_EVENTS)


def test_golden_example(spark):
    params = spark.createDataFrame([("MonitoringServer", "MON01", None), ("SQLInstanceName", "SQL01", None)], PARAMS)
    catalog = spark.createDataFrame(
        [(n, i, 0, "ONLINE", T(2020, 1, 1)) for i, n in enumerate(["master", "tempdb", "sales", "hr", "_DBAAdmin", "unused"], 1)]
        + [("archive", 7, 6, "OFFLINE", T(2020, 1, 1))],
        CATALOG,
    )
    store = AuditStore.create(spark, scratch_dir(spark, "golden"), exclude_app_like="profiler-1")
    for batch in (1, 2, 3):
        run_cycle(store, trace_of(spark, batch), batch, days_to_keep=3)

    assert store.audit().count() == 9
    summary = store.summary()
    got = sorted(tuple(r) for r in summary.collect())
    assert got == sorted([
        (T(2024, 1, 1, 9), "sales", "WEB01", "alice", "shop", 3),
        (T(2024, 1, 1, 9), "hr", "mon01", "probe", "agent", 1),
        (T(2024, 1, 1, 10), "sales", "web01", "bob", "", 1),
        (T(2024, 1, 1, 10), "_DBAAdmin", "web02", "dba", "console", 1),
        (T(2024, 1, 1, 10), "sales", "sql01", "svc", "agent", 1),
        (T(2024, 1, 2, 0), "sales", "web01", "alice", "shop", 1),
        (T(2024, 1, 2, 1), "sales", "web01", "alice", "shop", 1),
    ])

    legit = noise.legit_actions(summary, params)
    assert sorted((r["DateHour"], r["LoginName"]) for r in legit.collect()) == [
        (T(2024, 1, 1, 9), "alice"), (T(2024, 1, 1, 10), "bob"), (T(2024, 1, 2, 0), "alice"), (T(2024, 1, 2, 1), "alice"),
    ]

    live = reports.live_transaction_summary(store.audit(), params).collect()
    assert len(live) == 5 and sum(r["Calls"] for r in live) == 7
    assert any(r["DatabaseName"] == "_DBAAdmin" for r in live)
    assert [r["ApplicationName"] for r in live if r["LoginName"] == "bob"] == [None]

    dormant = sorted(tuple(r) for r in reports.dormant_databases(catalog, summary).collect())
    assert dormant == [("archive (offline)", 6), ("unused", 0)]

    trends = sorted(tuple(r) for r in reports.database_trends(catalog, summary, T(2024, 1, 1), T(2024, 1, 2), "sales").collect())
    assert trends == [("sales", "01/01/24", 5), ("sales", "01/02/24", 1)]
