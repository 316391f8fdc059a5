"""Reports on a few invented rows with results worked out by hand."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from auditflow.operators import capture, graph, quality, reports, statements, sweeps, usage
from auditflow.operators.patterns import hourly_hits_forecast

SUMMARY = "DateHour string, DatabaseName string, HostName string, LoginName string, ApplicationName string, Hits long"


def summary(spark, rows):
    return spark.createDataFrame(rows, SUMMARY).withColumn("DateHour", F.col("DateHour").cast("timestamp_ntz"))


def at(text):
    return dt.datetime.fromisoformat(text)


def test_first_use_spans_history_and_trace(spark):
    history = summary(
        spark,
        [("2024-03-01 05:00", "Sales ", "h", "Ann", "", 1), ("2024-03-02 05:00", "sales", "h", "ann", "", 1), ("2024-03-01 05:00", "hr", "h", "rené", "", 1)],
    )
    pending = spark.createDataFrame(
        [("ANN", "SALES", "2024-02-28 09:59:59"), (None, "hr", "2024-04-01 00:30:00"), ("rene", "hr", "2024-04-01 01:30:00")],
        "LoginName string, DatabaseName string, StartTime string",
    ).withColumn("StartTime", F.col("StartTime").cast("timestamp_ntz"))
    assert sorted(map(tuple, usage.login_database_first_use(history, pending).collect())) == [
        ("", "hr", at("2024-04-01 00:00")),
        ("ANN", "SALES", at("2024-02-28 09:00")),
        ("rene", "hr", at("2024-04-01 01:00")),
        ("rené", "hr", at("2024-03-01 05:00")),
    ]


def test_cut_names_find_their_database(spark):
    long = "d" * 50
    names = ["Sales", long, "e" * 50, "gone", "f" * 50]
    history = summary(spark, [("2024-03-01 05:00", name, "h", "l", "", 2) for name in [*names, "sales "]])
    catalog = spark.createDataFrame([("SALES",), (long + "1",), ("e" * 50 + "1",), ("e" * 50 + "2",), ("f" * 50,), ("f" * 50 + "x",)], "name string")
    found = {r["DatabaseName"]: (r["match"], r["catalog_name"], r["hits"]) for r in usage.database_name_matches(history, catalog).collect()}
    assert found == {
        "Sales": ("full", "SALES", 4),
        long: ("cut", long + "1", 2),
        "e" * 50: ("ambiguous", None, 2),
        "gone": ("unlisted", None, 2),
        "f" * 50: ("full", "f" * 50, 2),
    }


def test_gaps_are_stretches_and_a_wrong_clock_gives_one(spark):
    hours = ["2024-03-01 05:00", "2024-03-01 06:00", "2024-03-01 09:00", "2050-01-01 00:00"]
    found = quality.collection_gaps(summary(spark, [(h, "d", "h", "l", "", 1) for h in [*hours, hours[0]]])).orderBy("first_hour").collect()
    assert tuple(found[0]) == (at("2024-03-01 07:00"), at("2024-03-01 08:00"), 2)
    assert len(found) == 2 and found[1]["last_hour"] == at("2049-12-31 23:00")


def test_a_wrong_clock_does_not_move_the_forecast(spark):
    rows = [(f"2024-03-{day:02d} 05:00", "d", "h", "l", "", 10) for day in range(1, 29)]
    usual = hourly_hits_forecast(summary(spark, rows)).orderBy("DateHour").collect()
    assert len(usual) == 24 and usual[5]["DateHour"] == at("2024-03-29 05:00")
    assert abs(usual[5]["forecast_hits"] - 10) < 1e-9 and usual[6]["forecast_hits"] == 0
    assert hourly_hits_forecast(summary(spark, [*rows, ("2050-01-01 05:00", "d", "h", "l", "", 9)])).orderBy("DateHour").collect() == usual


def test_a_backslash_in_the_application_pattern_stands_for_itself(spark):
    rows = [(114, 7, "corp\\app 1"), (114, 7, "corp_app"), (114, 7, None)]
    trace = spark.createDataFrame(rows, "EventClass int, DatabaseID int, ApplicationName string")
    kept = trace.where(capture.captured(exclude_app_like="CORP\\app%")).collect()
    assert [r["ApplicationName"] for r in kept] == ["corp_app", None]


def test_a_long_chain_of_databases_is_one_group(spark):
    pairs = [(f"db{i + k:04d}", f"login{i:04d}") for i in range(1500) for k in (0, 1)] + [("alone", ""), ("z1", "zed")]
    groups = graph.shared_access_groups(spark.createDataFrame(pairs, "DatabaseName string, LoginName string")).collect()
    assert {(r["group_id"], r["group_databases"], r["group_logins"]) for r in groups} == {("db0000", 1501, 1500), ("alone", 1, 0), ("z1", 1, 1)}
    assert len(groups) == 1503


def test_statements_lose_their_values(spark):
    shown = {
        "SELECT  *\tFROM T1 WHERE a = 'it''s 5' AND b IN (1, 2.5 ,3)": "select * from t1 where a = ? and b in (?)",
        "exec sp_executesql N'select ''x'' from [t] where id=7', N'@p int'": "select ? from [t] where id=?",
        " EXEC SP_EXECUTESQL N'select 1'": "exec sp_executesql n?",
        "set @a1 = 'never closed": "set @a1 = ?",
        ".5 5x #7 é8 1": ".5 5x #7 é8 ?",
        "": "",
    }
    texts = spark.createDataFrame([(text,) for text in shown], "text string")
    assert {r[0]: r[1] for r in texts.select("text", statements.statement_pattern(F.col("text"))).collect()} == shown


def test_sweeps_count_each_database_once_and_end_before_the_window_does(spark):
    uses = [("Ann", "a", "23:55:00"), ("ann ", "A", "23:56:00"), ("ann", "b", "23:58:00"), ("ann", "c", "24:04:59.999999"), ("ann", "d", "24:08:00"), ("  ", "a", "05:00:00")]
    rows = [(login, db, "web01", f"2024-03-0{1 + int(at[:2]) // 24} {int(at[:2]) % 24:02d}{at[2:]}") for login, db, at in uses]
    events = spark.createDataFrame([*rows, *rows], "LoginName string, DatabaseName string, HostName string, StartTime string")
    params = spark.createDataFrame([("MonitoringServer", "mon"), ("SQLInstanceName", "sql")], "paramName string, paramValue string")
    found = sweeps.login_database_sweeps(events.withColumn("StartTime", F.col("StartTime").cast("timestamp_ntz")), params).collect()
    assert list(map(tuple, found)) == [("Ann", 3, at("2024-03-01 23:55"), 4)]


TRACE = "EventClass int, HostName string, ApplicationName string, LoginName string, StartTime string, DatabaseName string, DatabaseID int, TextData string, SPID int, TraceFile string"
AUDIT = "ID long, HostName string, ApplicationName string, LoginName string, StartTime string, DatabaseName string, DatabaseID int, TextData string, TraceCollectBatchID long"
PARAMS = [("MonitoringServer", "mon"), ("SQLInstanceName", "sql")]


def timed(spark, rows, schema):
    return spark.createDataFrame(rows, schema).withColumn("StartTime", F.col("StartTime").cast("timestamp_ntz"))


def rows_of(df):
    return sorted(map(tuple, df.collect()), key=repr)


def pending_trace(spark):
    """Two invented trace files: of 05:00 with a late, a system-database and an over-long row, and of 06:00."""
    first, second = "T_n1_20240401_05_1.trc", "T_n1_20240401_06_1.trc"
    rows = [
        (114, "web01", "app", "Ann", "2024-04-01 05:10:00", "Sales", 7, "select 1", 50, first),
        (114, "web01", "app", "Ann", "2024-04-01 05:10:00", "Sales", 7, "select 1", 50, first),
        (114, "WEB01 ", "app", "ann ", "2024-04-01 03:59:59", "sales", 7, None, 50, first),
        (114, "web01", "app", "Ann", "2024-04-01 05:20:00", "master", 1, "select 1", 50, first),
        (114, "h" * 31, "app", "Ann", "2024-04-01 05:30:00", "Sales", 7, "select 1", 50, first),
        (114, None, "app", "Ann", "2024-04-01 05:40:00", "Sales", 7, "select 1", 50, first),
        (114, "Mon", "app", "Ann", "2024-04-01 06:00:00", "hr", 8, "select 1", 50, second),
        (114, "web02", "app", None, "2024-04-01 06:00:00", "hr", 8, "select 1", 50, second),
    ]
    return timed(spark, rows, TRACE)


def test_trace_files_are_accounted_for(spark):
    trace = pending_trace(spark)
    assert rows_of(quality.trace_file_inventory(trace)) == [
        ("T_n1_20240401_05_1.trc", 6, 3, 1, 2, at("2024-04-01 03:59:59"), at("2024-04-01 05:40"), 1),
        ("T_n1_20240401_06_1.trc", 2, 2, 0, 0, at("2024-04-01 06:00"), at("2024-04-01 06:00"), 0),
    ]
    loaded = capture.loadable_events(trace, keep_trace_file=True)
    assert rows_of(quality.late_trace_events(loaded)) == [(at("2024-04-01 05:00"), at("2024-04-01 03:00"), 2, 1)]
    assert rows_of(quality.reject_reasons_by_cycle(trace)) == [
        (at("2024-04-01 05:00"), "host_too_long", 1),
        (at("2024-04-01 05:00"), "incomplete", 1),
        (at("2024-04-01 05:00"), "not_captured", 1),
    ]
    (copied,) = quality.duplicate_trace_events(trace).collect()
    assert (copied["LoginName"], copied["StartTime"], copied["copies"]) == ("Ann", at("2024-04-01 05:10"), 2)


def test_new_pairs_and_hosts_leave_out_what_the_history_knows(spark):
    loaded = capture.loadable_events(pending_trace(spark))
    params = spark.createDataFrame(PARAMS, "paramName string, paramValue string")
    known = summary(spark, [("2024-03-01 05:00", "HR", "web09", "", "", 1)])
    ann = ("Ann", "Sales", at("2024-04-01 03:59:59"), 3, 1)
    assert rows_of(quality.new_access_pairs(loaded, known, params)) == [ann]
    assert rows_of(quality.new_access_pairs(loaded, known.limit(0), params)) == [("", "hr", at("2024-04-01 06:00"), 1, 1), ann]
    hosts = rows_of(quality.login_new_hosts(loaded, known, params))
    assert hosts == [("", "web02", at("2024-04-01 06:00"), 1, 1), ("Ann", "WEB01 ", at("2024-04-01 03:59:59"), 3, 1)]


def retained_audit(spark):
    rows = [
        (1, "web01", "app", "Ann", "2024-03-31 05:10:00", "Sales", 7, "delete FROM t", 11),
        (2, "web01", "app", "ann", "2024-03-31 05:20:00", "sales ", 7, "delete  from t", 11),
        (3, "web01", "app", None, "2024-03-31 06:20:00", "hr", 8, None, 13),
        (4, "web01", "app", "Ann", "2024-03-01 05:00:00", "Sales", 7, "x; DELETE FROM u", None),
    ]
    return timed(spark, rows, AUDIT)


def test_retained_rows_are_counted_searched_and_reconciled(spark):
    audit = retained_audit(spark)
    assert rows_of(quality.batch_counts(audit)) == [
        (11, 2, 1, 2, at("2024-03-31 05:10"), at("2024-03-31 05:20")),
        (13, 1, 3, 3, at("2024-03-31 06:20"), at("2024-03-31 06:20")),
        (None, 1, 4, 4, at("2024-03-01 05:00"), at("2024-03-01 05:00")),
    ]
    assert {r["ID"] for r in quality.statement_search(audit, "Delete From").collect()} == {1, 4}
    assert [r["ID"] for r in quality.statement_search(audit, "delete from", at("2024-03-31 05:10"), at("2024-03-31 05:10")).collect()] == [1]
    stored = summary(spark, [("2024-03-31 05:00", "SALES", "web01", "Ann", "APP", 1), ("2024-03-31 06:00", "hr", "web01", "", "app", 1)])
    assert rows_of(quality.summary_audit_reconciliation(audit, stored)) == [(at("2024-03-31 05:00"), "SALES", "web01", "Ann", "APP", 2, 1)]


def test_spellings_are_listed_per_column(spark):
    found = quality.name_spelling_variants({"trans_audit": retained_audit(spark)})
    assert [(r["column_name"], r["folded"], r["spellings"], r["rows"]) for r in found.orderBy("column_name").collect()] == [
        ("DatabaseName", "sales", ["Sales", "sales "], 3),
        ("LoginName", "ann", ["Ann", "ann"], 3),
    ]


def test_hourly_trend_takes_both_ends_and_marks_a_database_without_history(spark):
    hours = ["2024-03-01 04:00", "2024-03-01 05:00", "2024-03-01 06:00", "2024-03-01 07:00"]
    history = summary(spark, [*[(h, "sales ", "h", "l", "", 2) for h in hours], (hours[1], "SALES", "h2", "l", "", 3)])
    catalog = spark.createDataFrame([("Sales",), ("idle",)], "name string")
    span = (at(hours[1]), at(hours[2]))
    assert rows_of(reports.database_trends_hourly(catalog, history, *span, "SALES")) == [("Sales", at(hours[1]), 5), ("Sales", at(hours[2]), 2)]
    assert rows_of(reports.database_trends_hourly(catalog, history, *span, "idle")) == [("idle", None, None)]
