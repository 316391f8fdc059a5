"""Edge cases of the audit's rules, on small rows built here (names made up for the tests)."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from auditflow.functions.names import hour_bucket
from auditflow.functions.session import scratch_dir
from auditflow.operators import quality, reports, rollup
from auditflow.schemas import AUDIT, PARAMS, SUMMARY
from auditflow.sources.tables import trace_events
from auditflow.sources.trace_files import scan_trace_files
from compare import rows_of_spark

T = dt.datetime


def audit(spark, rows):
    return spark.createDataFrame(rows, AUDIT)


def test_purge_boundary_counts_batch_ids_and_keeps_null(spark):
    rows = [(1, "h", "a", "u", T(2024, 1, 1), "db", 9, None, 75), (2, "h", "a", "u", T(2024, 1, 1), "db", 9, None, 76),
            (3, "h", "a", "u", T(2020, 1, 1), "db", 9, None, None)]
    kept = quality.retained_after_purge(audit(spark, rows), 100, 1)
    assert sorted(r["ID"] for r in kept.collect()) == [2, 3]
    preview = {r["batch_id"]: r["expired"] for r in quality.purge_preview(audit(spark, rows), 100, 1).collect()}
    assert preview == {75: True, 76: False, None: False}


def test_null_and_empty_applications_share_a_summary_key_but_not_a_live_row(spark):
    params = spark.createDataFrame([("MonitoringServer", "mon", None), ("SQLInstanceName", "sql", None)], PARAMS)
    rows = [(i, "web01", app, "u", T(2024, 1, 1, 9, i), "db", 9, None, 1) for i, app in enumerate([None, None, "", ""])]
    summary = rollup.hourly_rollup(audit(spark, rows), 1).collect()
    assert [(r["ApplicationName"], r["Hits"]) for r in summary] == [("", 4)]
    live = reports.live_transaction_summary(audit(spark, rows), params).collect()
    assert sorted((repr(r["ApplicationName"]), r["Calls"]) for r in live) == [("''", 2), ("None", 2)]


def test_long_login_in_two_batches_of_one_hour_adds_up(spark):
    login = "DOMAIN\\" + "l" * 42
    assert len(login) == 49
    first = rollup.hourly_rollup(audit(spark, [(1, "h", "a", login, T(2024, 1, 1, 9, 1), "db", 9, None, 1)]), 1)
    second = rollup.hourly_rollup(audit(spark, [(2, "h", "a", login, T(2024, 1, 1, 9, 2), "db", 9, None, 2)]), 2)
    merged = rollup.merge_summary(rollup.merge_summary(spark.createDataFrame([], SUMMARY), first), second).collect()
    assert [(r["LoginName"], r["Hits"]) for r in merged] == [(login[-40:], 2)]


def test_every_landed_file_is_read_once(spark, odd_dir):
    trace = trace_events(spark, odd_dir)
    files = trace.select("TraceFile").distinct().count()
    assert files > 20
    landing = scratch_dir(spark, "many-files")
    trace.repartition("TraceFile").write.partitionBy("TraceFile").parquet(landing)
    back = scan_trace_files(spark, f"{landing}/*/*.parquet").drop("TraceFile")
    assert back.inputFiles() and len({p.rsplit("/", 2)[-2] for p in back.inputFiles()}) == files
    assert rows_of_spark(back) == rows_of_spark(trace.drop("TraceFile"))


def test_hour_buckets_ignore_the_session_time_zone(spark):
    assert spark.conf.get("spark.sql.session.timeZone") == "America/New_York"
    df = spark.createDataFrame([(T(2050, 1, 1, 10, 30),), (T(2024, 3, 10, 2, 30),)], "t timestamp_ntz")
    got = sorted(r[0] for r in df.select(hour_bucket("t")).collect())
    assert got == [T(2024, 3, 10, 2), T(2050, 1, 1, 10)]
    assert df.select(F.max(hour_bucket("t"))).first()[0] == T(2050, 1, 1, 10)
