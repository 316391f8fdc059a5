"""Hand-built rows for the rules that are easy to get wrong.

All names, hosts and statements below are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import random

from pyspark.sql import functions as F

from auditflow.operators import capture, noise, reports, rollup
from auditflow.schemas import AUDIT, CATALOG, PARAMS, SUMMARY, TRACE_EVENTS

T = dt.datetime


def trace_rows(spark, rows):
    return spark.createDataFrame(rows, TRACE_EVENTS)


def params_df(spark, monitoring="MonSrv01", local="sqlprd01"):
    rows = [("Transaction_Audit_path", "E:\\trace", None), ("MaxFileSizeMB", "20", None), ("MaxFileCount", "5", None)]
    if monitoring is not None:
        rows.append(("MonitoringServer", monitoring, None))
    if local is not None:
        rows.append(("SQLInstanceName", local, None))
    return spark.createDataFrame(rows, PARAMS)


def audit_rows(spark, rows):
    return spark.createDataFrame(rows, AUDIT)


def test_capture_rules_and_profiler_sessions(spark):
    f = "AccessTrace_n011_20240401_00_1.trc"
    rows = [
        (114, "web01", "Profiler - session 1", "u", T(2024, 4, 1, 0, 5), "db", 7, "x", 1, f),
        (114, "web01", "PROFILER - SESSION 1  ", "u", T(2024, 4, 1, 0, 5), "db", 7, "x", 1, f),
        (114, "web01", "Profiler - session 2", "u", T(2024, 4, 1, 0, 5), "db", 7, "x", 1, f),
        (114, "web01", None, "u", T(2024, 4, 1, 0, 5), "db", 7, "x", 1, f),
        (114, "web01", "app", "u", T(2024, 4, 1, 0, 5), "db", None, "x", 1, f),
        (114, "web01", "app", "u", T(2024, 4, 1, 0, 5), "db", 4, "x", 1, f),
        (15, "web01", "app", "u", T(2024, 4, 1, 0, 5), "db", 9, "x", 1, f),
    ]
    kept = capture.capture_filter(trace_rows(spark, rows)).select("ApplicationName").collect()
    assert sorted([r[0] or "" for r in kept]) == ["", "Profiler - session 2"]


def test_widths_are_cut_by_code_point_and_hosts_rejected(spark):
    f = "AccessTrace_n011_20240401_00_1.trc"
    long_login = "DOMAIN\\" + "é" * 300
    rows = [
        (114, "h" * 31, "a" * 120, long_login, T(2024, 4, 1, 0, 1), "d" * 60, 7, "s" * 1500, 1, f),
        (114, "host-ok", "a" * 120, long_login, T(2024, 4, 1, 0, 1), "d" * 60, 7, "s" * 1500, 1, f),
    ]
    trace = trace_rows(spark, rows)
    loaded = capture.loadable_events(trace).collect()
    assert len(loaded) == 1
    row = loaded[0]
    assert len(row["ApplicationName"]) == 100 and len(row["LoginName"]) == 255
    assert len(row["DatabaseName"]) == 50 and len(row["TextData"]) == 1000
    rejected = capture.reject_invalid_events(trace).collect()
    assert [r["reason"] for r in rejected] == ["host_too_long"]


def test_rollup_folds_case_and_trailing_spaces_but_keeps_accents(spark):
    rows = [
        (1, "web01", None, None, T(2024, 3, 31, 10, 1), "Sales", 9, None, 7),
        (2, "WEB01 ", "", "", T(2024, 3, 31, 10, 2), "sales ", 9, None, 7),
        (3, "web01", "", "CORP\\rene", T(2024, 3, 31, 10, 3), "Sales", 9, None, 7),
        (4, "web01", "", "CORP\\René", T(2024, 3, 31, 10, 4), "Sales", 9, None, 7),
        (5, "web01", "", "CORP\\RENE", T(2024, 3, 31, 10, 59, 59, 999999), "Sales", 9, None, 7),
        (6, "web01", "", "CORP\\rene", T(2024, 3, 31, 11, 0), "Sales", 9, None, 7),
    ]
    out = {
        (r["DateHour"].hour, r["LoginName"]): (r["DatabaseName"], r["HostName"], r["ApplicationName"], r["Hits"])
        for r in rollup.hourly_rollup(audit_rows(spark, rows), 7).collect()
    }
    assert out[(10, "")] == ("Sales", "WEB01 ", "", 2)
    assert out[(10, "CORP\\RENE")] == ("Sales", "web01", "", 2)
    assert out[(10, "CORP\\René")][3] == 1
    assert out[(11, "CORP\\rene")][3] == 1


def test_logins_keep_their_last_40_code_points(spark):
    login = "DOMAIN\\" + "x" * 50 + "tail"
    rows = [(1, "h", "a", login, T(2024, 3, 31, 1), "db", 9, None, 1)]
    got = rollup.hourly_rollup(audit_rows(spark, rows), 1).first()["LoginName"]
    assert got == login[-40:]


def test_merge_is_order_free_and_never_wraps(spark):
    big = 2_147_483_647
    stored = spark.createDataFrame(
        [(T(2024, 3, 1, 0), "db", "h", "l", "", big), (T(2024, 3, 1, 1), "db", "h", "l", "", 1)], SUMMARY
    )
    d1 = spark.createDataFrame([(T(2024, 3, 1, 0), "DB ", "H", "L", "", 5)], SUMMARY)
    d2 = spark.createDataFrame([(T(2024, 3, 2, 0), "db", "h", "l", "", 3)], SUMMARY)
    a = rollup.merge_summary(rollup.merge_summary(stored, d1), d2)
    b = rollup.merge_summary(rollup.merge_summary(stored, d2), d1)
    rows_a = sorted(tuple(r) for r in a.collect())
    assert rows_a == sorted(tuple(r) for r in b.collect())
    assert (T(2024, 3, 1, 0), "DB ", "H", "L", "", big + 5) in rows_a
    assert a.agg(F.sum("Hits")).first()[0] == big + 1 + 5 + 3


def test_missing_host_parameter_empties_noise_filtered_reports(spark):
    summary = spark.createDataFrame([(T(2024, 3, 1, 0), "db", "web01", "l", "", 1)], SUMMARY)
    assert noise.legit_actions(summary, params_df(spark)).count() == 1
    assert noise.legit_actions(summary, params_df(spark, monitoring=None)).count() == 0
    assert noise.legit_actions(summary, params_df(spark, local=None)).count() == 0
    assert noise.exclude_admin_databases(summary).count() == 1


def test_noise_hosts_match_ignoring_case_and_trailing_spaces(spark):
    summary = spark.createDataFrame(
        [
            (T(2024, 3, 1, 0), "db", "MONSRV01 ", "l", "", 1),
            (T(2024, 3, 1, 0), "db", "SqlPrd01", "l", "", 1),
            (T(2024, 3, 1, 0), "_dbaadmin", "web01", "l", "", 1),
            (T(2024, 3, 1, 0), "db", "web01", "l", "", 1),
        ],
        SUMMARY,
    )
    assert noise.legit_actions(summary, params_df(spark)).count() == 1


def test_trends_placeholder_and_range_rules(spark):
    catalog = spark.createDataFrame(
        [
            ("quiet", 10, 0, "ONLINE", T(2020, 1, 1)),
            ("busy", 11, 0, "ONLINE", T(2020, 1, 1)),
            ("old", 12, 6, "OFFLINE", T(2020, 1, 1)),
        ],
        CATALOG,
    )
    summary = spark.createDataFrame(
        [
            (T(2024, 3, 1, 5), "BUSY", "h", "l", "", 2),
            (T(2024, 3, 8, 0), "busy", "h", "l", "", 3),
            (T(2024, 3, 8, 1), "busy", "h", "l", "", 100),
            (T(2024, 1, 1, 0), "old", "h", "l", "", 1),
        ],
        SUMMARY,
    )
    start, end = T(2024, 3, 1), T(2024, 3, 8)
    rows = {tuple(r) for r in reports.database_trends(catalog, summary, start, end, None).collect()}
    assert rows == {("quiet", None, None), ("busy", "03/01/24", 2), ("busy", "03/08/24", 3)}
    assert reports.database_trends(catalog, summary, start, None, "quiet").count() == 0
    assert reports.database_trends(catalog, summary, start, end, "unknown").count() == 0
    assert reports.catalog_activity(catalog, summary, T(2024, 3, 9), end, "busy").count() == 1
    dormant = {tuple(r) for r in reports.dormant_databases(catalog, summary).collect()}
    assert dormant == {("quiet", 0)}


def test_live_summary_keeps_null_names_apart_from_empty(spark):
    rows = [
        (1, "web01", None, None, T(2024, 3, 31, 10), "db", 9, None, None),
        (2, "web01", "", "", T(2024, 3, 31, 10), "db", 9, None, 5),
        (3, "MonSrv01", "", "", T(2024, 3, 31, 10), "db", 9, None, 5),
    ]
    got = reports.live_transaction_summary(audit_rows(spark, rows), params_df(spark)).collect()
    assert sorted((repr(r["LoginName"]), r["Calls"]) for r in got) == [("''", 1), ("None", 1)]


def test_ids_spread_a_hot_start_time_over_partitions(spark):
    from auditflow.operators.ids import assign_ids

    random.seed(3)
    hot = T(2024, 4, 1, 0, 0, 1)
    rows = [
        (f"h{random.randint(0, 999):03d}", "app", f"u{i % 97}", hot if i % 3 == 0 else T(2024, 4, 1, 0, i % 60, i % 59), "db", 9, None)
        for i in range(3000)
    ]
    events = spark.createDataFrame(
        rows, "HostName string, ApplicationName string, LoginName string, StartTime timestamp_ntz, DatabaseName string, DatabaseID int, TextData string"
    )
    numbered = assign_ids(events, 100, partitions=8)
    ids = sorted(r["ID"] for r in numbered.select("ID").collect())
    assert ids == list(range(101, 3101))
    hot_parts = numbered.where(F.col("StartTime") == F.lit("2024-04-01 00:00:01").cast("timestamp_ntz"))
    assert hot_parts.select(F.spark_partition_id()).distinct().count() > 1
    ordered = numbered.orderBy("ID").select("StartTime").collect()
    assert [r[0] for r in ordered] == sorted(r[0] for r in ordered)


def test_summary_constraint_check_lists_every_offending_row(spark):
    from auditflow.operators.quality import check_summary_constraints

    hot = [(T(2024, 3, 1, 0), "db", "web01", "u", "", 1)] * 30
    rows = hot + [
        (T(2024, 3, 1, 0), "DB ", "WEB01", "U", "", 2),
        (T(2024, 3, 1, 1), "db", "h" * 31, "u", "", 1),
        (T(2024, 3, 1, 2), None, "web01", "u", "", 1),
        (T(2024, 3, 1, 3), "db", "web01", "x" * 41, "a" * 101, 1),
        (T(2024, 3, 1, 4), "db", "web01", "u", "", 1),
    ]
    got = check_summary_constraints(spark.createDataFrame(rows, SUMMARY)).groupBy("reason").count().collect()
    assert {r["reason"]: r["count"] for r in got} == {"duplicate_key": 31, "too_wide": 2, "null_value": 1}


def test_param_check_flags_missing_and_unusable_values(spark):
    from auditflow.operators.quality import param_check

    rows = [
        ("transaction_audit_PATH", "  ", None),
        ("MaxFileSizeMB", " 20 ", None),
        ("MaxFileCount", "0", None),
        ("SQLInstanceName", "sqlprd01", None),
    ]
    got = {r["paramName"]: (r["present"], r["valid"]) for r in param_check(spark.createDataFrame(rows, PARAMS)).collect()}
    assert got == {
        "Transaction_Audit_path": (True, False),
        "MaxFileSizeMB": (True, True),
        "MaxFileCount": (True, False),
        "SQLInstanceName": (True, True),
        "MonitoringServer": (False, False),
    }
