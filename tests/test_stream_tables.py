"""Tables that micro-batches feed, with invented rows: late data, replays and pairs known from earlier epochs."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from auditflow.functions.session import LISTING_SETTING, scratch_dir
from auditflow.plans.cycle import cycle_files
from auditflow.plans.store import AuditStore
from auditflow.sources.tables import trace_events
from auditflow.streaming import ingest


def calls(spark, rows):
    names = "Hour string, DatabaseName string, HostName string, LoginName string, ApplicationName string, Calls long"
    return spark.createDataFrame(rows, names).withColumn("Hour", F.col("Hour").cast("timestamp_ntz"))


def test_live_calls_take_late_rows_and_replays_once(spark):
    table = ingest.EpochCounts(spark, scratch_dir(spark, "live"), "Hour", ["DatabaseName", "HostName", "LoginName", "ApplicationName"], "Calls")
    table.add(0, calls(spark, [("2024-04-01 05:00", "Sales", "web01", "Ann", None, 2), ("2024-04-02 05:00", "hr", "web01", "Ann", "", 1)]))
    late = calls(spark, [("2024-04-01 05:00", "SALES ", "web01", "ann", None, 3), ("2024-04-01 05:00", "Sales", "web01", "Ann", "", 1)])
    table.add(1, late)
    table.add(1, late)
    table.add(2, late.limit(0))
    found = {(r["Hour"], r["DatabaseName"], r["LoginName"], r["ApplicationName"], r["Calls"]) for r in table.table().collect()}
    first = dt.datetime(2024, 4, 1, 5)
    assert found == {(first, "SALES ", "Ann", None, 5), (first, "Sales", "Ann", "", 1), (dt.datetime(2024, 4, 2, 5), "hr", "Ann", "", 1)}


def test_a_pair_is_alerted_once_however_many_epochs_passed(spark, monkeypatch):
    monkeypatch.setattr(ingest, "EPOCHS_GATHERED", 2)
    pairs = ingest.AccessPairs(spark, scratch_dir(spark, "pairs"))
    history = spark.createDataFrame([("ann", "hr")], ingest.PAIR)
    names = "LoginName string, DatabaseName string, HostName string, StartTime string"
    epochs = [["Sales", "hr"], ["sales "], ["b"], ["SALES", "b"], ["Sales", "c"], ["b", "c"]]
    for epoch, databases in enumerate(epochs):
        rows = spark.createDataFrame([("Ann", name, "web01", "2024-04-01 05:00:00") for name in databases], names)
        for _ in range(2):
            pairs.add(epoch, rows, history)
    assert sorted((r["dk"], r["epoch"]) for r in pairs.alerts().collect()) == [("b", 2), ("c", 4), ("sales", 0)]
    assert sorted((r["DatabaseName"], r["events"]) for r in pairs.table().collect()) == [("SALES", 4), ("b", 3), ("c", 2)]


def test_pairs_of_the_history_are_not_broadcast(spark, monkeypatch):
    pairs = ingest.AccessPairs(spark, scratch_dir(spark, "pairs"))
    history = spark.createDataFrame([("ann", "hr")], ingest.PAIR)
    asked = []
    monkeypatch.setattr(type(history), "hint", lambda frame, name, *_, hint=type(history).hint: asked.append(name) or hint(frame, name))
    pairs.add(0, spark.createDataFrame([("Ann", "Sales", "web01", "2024-04-01 05:00:00")], "LoginName string, DatabaseName string, HostName string, StartTime string"), history)
    assert asked == ["merge", "merge"]


def test_files_are_listed_in_few_tasks_unless_the_session_says_otherwise(spark, tmp_path):
    spark.conf.unset(LISTING_SETTING)
    ingest.trace_stream(spark, str(tmp_path))
    assert int(spark.conf.get(LISTING_SETTING)) <= 64
    spark.conf.set(LISTING_SETTING, "7")
    AuditStore(spark, str(tmp_path))
    assert spark.conf.get(LISTING_SETTING) == "7"
    spark.conf.unset(LISTING_SETTING)


def test_purged_batches_stay_in_the_archive_without_a_copy(spark, small_dir):
    store = AuditStore.create(spark, scratch_dir(spark, "archived"))
    files = cycle_files(trace_events(spark, small_dir), 0)
    loaded = store.import_batch(files, 1, archive=True).rows_loaded
    store.import_batch(files, 2)
    store.summarize_batches([1, 2])
    assert store.purge(100, 1).rows_purged == 2 * loaded
    assert store.audit().count() == 0
    kept = store.archive()
    assert {row[0] for row in kept.select("TraceCollectBatchID").distinct().collect()} == {1} and kept.count() == loaded
    assert all("/audit/" in file for file in kept.inputFiles())


def test_streams_that_use_no_statements_do_not_read_them(spark, small_dir):
    text = ingest.without_statements(trace_events(spark, small_dir))._jdf.queryExecution().executedPlan().toString()
    assert "LoginName:string" in text and "TextData:string" not in text
