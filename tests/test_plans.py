"""Physical plans: pruning and pushdown reach the scan, and no Python runs per row."""

from __future__ import annotations

import datetime as dt
import re

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from auditflow.functions.session import scratch_dir
from auditflow.jobs import checks, reporting
from auditflow.operators import ids
from auditflow.operators.rollup import latest_batch
from auditflow.plans import store as stores
from auditflow.plans.store import AuditStore
from auditflow.plans.cycle import cycle_files, pending_rows
from auditflow.sources.tables import trace_events, trans_audit, trans_summary


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_batch_selection_prunes_partitions(spark, small_dir):
    store = AuditStore.create(spark, scratch_dir(spark, "plan"), trans_audit(spark, small_dir), trans_summary(spark, small_dir))
    store.import_batch(cycle_files(trace_events(spark, small_dir), 0), 4369)
    text = plan(latest_batch(store.audit(), 4369))
    assert "PartitionFilters: [isnotnull(TraceCollectBatchID" in text
    assert "PushedFilters: [IsNotNull(TraceCollectBatchID)" in text


def test_trend_range_is_pushed_to_the_scan(spark, small_dir):
    text = plan(reporting.database_trends(spark, small_dir))
    assert "PushedFilters: [" in text and "DateHour" in text.split("PushedFilters: [", 1)[1].split("]", 1)[0]


@pytest.mark.parametrize(
    "job",
    [reporting.legit_actions, reporting.daily_database_hits, reporting.live_transaction_summary,
     checks.rollup_retained_audit, checks.merge_summary, reporting.rolling_24h_hits],
)
def test_no_python_evaluation_in_plans(spark, small_dir, job):
    text = plan(job(spark, small_dir))
    assert "BatchEvalPython" not in text and "ArrowEvalPython" not in text


def test_scan_reads_only_needed_columns(spark, small_dir):
    text = plan(reporting.daily_database_hits(spark, small_dir))
    schema = text.split("ReadSchema: struct<", 1)[1].split(">", 1)[0]
    assert "LoginName" not in schema and "ApplicationName" not in schema


@pytest.mark.parametrize("job", [checks.rollup_retained_audit, reporting.legit_hourly_activity_from_trace, checks.duplicate_trace_events])
def test_counts_combine_before_the_shuffle(spark, small_dir, job):
    """A hot key shrinks to one row per task before any row crosses the network."""
    text = plan(job(spark, small_dir))
    assert "functions=[partial_count(1)]" in text


def test_duplicate_key_check_uses_no_window(spark, small_dir):
    text = plan(checks.check_summary_constraints(spark, small_dir))
    assert "Window" not in text and "partial_count(1)" in text


def test_repeated_rows_are_counted_without_holding_all_texts(spark):
    from auditflow.operators.quality import duplicate_trace_events
    from auditflow.schemas import TRACE_EVENTS

    one = (114, None, "app", "ann", None, "Sales", 7, "select 1", 1, "f.trc")
    rows = spark.createDataFrame([one, one, (*one[:3], "Ann", *one[4:])], TRACE_EVENTS)
    found = duplicate_trace_events(rows)
    assert [tuple(r) for r in found.collect()] == [(*one, 2)]
    plan = found._jdf.queryExecution().sparkPlan().toString()
    assert "ShuffledHashJoin" in plan and "Sort " not in plan


def test_summary_merge_shuffles_and_sorts_rows_once(spark, small_dir):
    from auditflow.operators.rollup import merge_summary

    summary = trans_summary(spark, small_dir)
    text = merge_summary(summary, summary)._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[-1]
    assert text.count("Exchange hashpartitioning") == 1 and text.count("Sort [") == 1


def test_each_task_of_database_paths_holds_a_bounded_share_of_the_events(spark, small_dir, monkeypatch):
    from auditflow.operators import paths

    monkeypatch.setattr(paths, "TASK_EVENTS", 20)
    events = trace_events(spark, small_dir).count() + trans_audit(spark, small_dir).count()
    tasks = re.findall(r", (\d+)\), REPARTITION_BY_NUM", plan(reporting.database_paths(spark, small_dir)))
    assert tasks and all(events / 40 < int(n) <= events / 20 + 1 for n in tasks)


def test_backfill_takes_each_file_name_apart_once(spark, small_dir):
    trace = trace_events(spark, small_dir)
    pending = pending_rows(trace, 10, [10, 13])
    assert {row[0] for row in pending.select("TraceCollectBatchID").distinct().collect()} == {10, 13}
    assert pending.count() == sum(cycle_files(trace, hour).count() for hour in (0, 3))
    lines = [line for line in pending._jdf.queryExecution().optimizedPlan().toString().splitlines() if "regexp_extract" in line]
    assert lines and all("rows#" in line for line in lines)


def test_import_numbers_its_rows_without_counting_them_again(spark, monkeypatch):
    from auditflow.schemas import AUDIT, TRACE_EVENTS

    plans = []

    def seen(*args):
        found = ids.numbered(*args)
        plans.append(plan(found))
        return found

    monkeypatch.setattr(stores, "numbered", seen)

    def event(minute, login, host="web1", batch=2):
        values = {"EventClass": 114, "HostName": host, "LoginName": login, "StartTime": minute and dt.datetime(2024, 4, 1, 9, minute), "DatabaseName": "Sales", "DatabaseID": 7}
        return (*[values.get(name, "f.trc" if name == "TraceFile" else None) for name in TRACE_EVENTS.names], batch)

    # Made up for the test: repeated rows, a missing login, a missing start, a host name too long for the table.
    rows = [event(5, "ann"), event(5, "ann"), event(5, None), event(1, "bob"), event(None, "ann"), event(2, "ann", "h" * 31), event(9, "eve", batch=1)]
    store = AuditStore.create(spark, scratch_dir(spark, "counted"))
    trace = spark.createDataFrame(rows, StructType([*TRACE_EVENTS, AUDIT["TraceCollectBatchID"]]))
    counts = store.import_batches(trace, [1, 2, 3])
    assert [tuple(vars(c).values()) for c in counts] == [(1, 1, 1, 0), (2, 6, 4, 1), (3, 0, 0, 0)]
    loaded = store.audit().orderBy("ID").select("ID", "TraceCollectBatchID", F.minute("StartTime"), "LoginName").collect()
    assert [tuple(row) for row in loaded] == [(1, 1, 9, "eve"), (2, 2, 1, "bob"), (3, 2, 5, None), (4, 2, 5, "ann"), (5, 2, 5, "ann")]
    logged = store.log_rows([1, 2, 3])
    assert [(logged[b]["first_id"], logged[b]["last_id"]) for b in (1, 2, 3)] == [(1, 1), (2, 5), (None, None)]
    assert [logged[2][name].minute for name in ("first_start", "last_start")] == [1, 5]
    assert plans[0].count("FileScan parquet") == 1


def test_cycle_skips_row_groups_without_its_files(spark, tmp_path):
    names = ["a_20240401_03_1.trc", "a_20240401_13_3.trc", "a_03_20240401_04_1.trc", "a_20240401_03_1.txt", "_03_", "a_20240402_03_12.trc"]
    spark.createDataFrame([(name,) for name in names], "TraceFile string").write.parquet(str(tmp_path / "trace"))
    files = cycle_files(spark.read.parquet(str(tmp_path / "trace")), 3)
    assert sorted(row[0] for row in files.collect()) == [names[0], names[5]]
    assert "StringContains(TraceFile,_03_)" in plan(files)
