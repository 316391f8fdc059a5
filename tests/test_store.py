"""Laws of the stored tables: import, summarize, purge, reset, replay and backfill."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from auditflow.functions.session import scratch_dir
from auditflow.operators.capture import loadable_events, reject_invalid_events
from auditflow.plans.cycle import backfill, cycle_files, reload_rejects, run_cycle
from auditflow.plans.store import AuditStore
from auditflow.sources.tables import trace_events, trans_audit, trans_summary
from compare import rows_of_spark

VALUE_COLUMNS = ["HostName", "ApplicationName", "LoginName", "StartTime", "DatabaseName", "DatabaseID", "TextData"]


def new_store(spark, tables_dir):
    return AuditStore.create(spark, scratch_dir(spark, "test-store"), trans_audit(spark, tables_dir), trans_summary(spark, tables_dir))


def total_hits(df):
    return df.agg(F.sum("Hits")).first()[0] or 0


@pytest.fixture(scope="module")
def imported(spark, small_dir):
    store = new_store(spark, small_dir)
    files = cycle_files(trace_events(spark, small_dir), 0)
    counts = store.import_batch(files, 4369)
    return store, files, counts


def test_import_loads_exactly_the_loadable_rows(spark, imported):
    store, files, counts = imported
    got = store.audit().where("TraceCollectBatchID = 4369")
    assert rows_of_spark(got.select(*VALUE_COLUMNS)) == rows_of_spark(loadable_events(files).select(*VALUE_COLUMNS))
    assert counts.rows_loaded == got.count()
    assert counts.rows_read == files.count()


def test_import_ids_are_new_unique_and_follow_start_time(spark, imported, small_dir):
    store, _, _ = imported
    largest = trans_audit(spark, small_dir).agg(F.max("ID")).first()[0]
    rows = store.audit().where("TraceCollectBatchID = 4369").select("ID", "StartTime").orderBy("ID").collect()
    ids = [r["ID"] for r in rows]
    assert len(ids) == len(set(ids))
    assert min(ids) == largest + 1 and max(ids) == largest + len(ids)
    starts = [r["StartTime"] for r in rows]
    assert starts == sorted(starts)


def test_import_rerun_replaces_the_batch(spark, imported):
    store, files, counts = imported
    again = store.import_batch(files, 4369)
    assert again.rows_loaded == counts.rows_loaded
    assert store.audit().where("TraceCollectBatchID = 4369").count() == counts.rows_loaded


def test_rejects_hold_every_row_that_breaks_a_constraint(spark, imported):
    store, files, counts = imported
    rejects = store.rejects().where("TraceCollectBatchID = 4369")
    assert rows_of_spark(rejects.drop("TraceCollectBatchID")) == rows_of_spark(reject_invalid_events(files))
    assert counts.rows_rejected <= rejects.where("reason = 'host_too_long'").count()


def test_summarize_adds_each_batch_once(spark, small_dir):
    store = new_store(spark, small_dir)
    before = total_hits(store.summary())
    batch_rows = store.audit().where("TraceCollectBatchID = 4367").count()
    assert store.summarize_batch(4367) == batch_rows
    assert total_hits(store.summary()) == before + batch_rows
    store.summarize_batch(4367)
    assert total_hits(store.summary()) == before + batch_rows


def test_cycle_purges_by_batch_id_and_keeps_null_batches(spark, small_dir):
    store = new_store(spark, small_dir)
    nulls = store.audit().where("TraceCollectBatchID IS NULL").count()
    result = run_cycle(store, cycle_files(trace_events(spark, small_dir), 0), 4369, days_to_keep=1)
    batches = {r[0] for r in store.audit().select("TraceCollectBatchID").distinct().collect()}
    assert min(b for b in batches if b is not None) >= 4370 - 24
    assert store.audit().where("TraceCollectBatchID IS NULL").count() == nulls
    assert result.purge.rows_remaining == store.audit().count()
    log = store.batch_log().where("TraceCollectBatchID = 4369").first()
    assert log["rows_read"] == result.imported.rows_read and log["summarized"]
    assert log["cycle_rows_purged"] == result.purge.rows_purged
    assert log["cycle_rows_remaining"] == result.purge.rows_remaining


def test_failed_cycle_still_purges_but_spares_unsummarized_batches(spark, small_dir):
    store = new_store(spark, small_dir)
    broken = trace_events(spark, small_dir).withColumn("StartTime", F.col("StartTime").cast("string"))
    with pytest.raises(Exception):
        run_cycle(store, broken, 4369, days_to_keep=1)
    batches = {r[0] for r in store.audit().select("TraceCollectBatchID").distinct().collect()}
    assert min(b for b in batches if b is not None) >= 4370 - 24


def test_reset_empties_tables_and_restarts_numbering(spark, small_dir):
    store = new_store(spark, small_dir)
    store.reset()
    assert store.audit().count() == 0 and store.summary().count() == 0
    assert store.next_batch_id() == 1 and store.next_row_id() == 1
    run_cycle(store, cycle_files(trace_events(spark, small_dir), 0), store.next_batch_id())
    assert store.audit().agg(F.min("ID")).first()[0] == 1


def test_backfill_leaves_what_the_hourly_schedule_would(spark, small_dir):
    store = new_store(spark, small_dir)
    trace = trace_events(spark, small_dir)
    stored_nulls = trans_audit(spark, small_dir).where("TraceCollectBatchID IS NULL")
    summary_before = total_hits(store.summary())
    backfill(store, trace, 4369, hours=range(3))
    audit = store.audit()
    loaded = sum(loadable_events(cycle_files(trace, h)).count() for h in range(3))
    assert audit.where("TraceCollectBatchID >= 4369").count() == loaded
    kept = {r[0] for r in audit.select("TraceCollectBatchID").distinct().collect() if r[0] is not None}
    assert min(kept) >= 4372 - 24
    assert rows_of_spark(audit.where("TraceCollectBatchID IS NULL")) == rows_of_spark(stored_nulls)
    assert total_hits(store.summary()) == summary_before + loaded
    by_batch = audit.where("TraceCollectBatchID >= 4369").groupBy("TraceCollectBatchID").agg(
        F.min("ID").alias("lo"), F.max("ID").alias("hi")
    ).orderBy("TraceCollectBatchID").collect()
    assert all(a["hi"] < b["lo"] for a, b in zip(by_batch, by_batch[1:]))
    # a stopped backfill resumes: running it again changes nothing
    backfill(store, trace, 4369, hours=range(3))
    assert total_hits(store.summary()) == summary_before + loaded


def test_store_purge_keeps_what_the_retention_rule_keeps(spark, small_dir):
    from auditflow.operators.quality import retained_after_purge

    store = new_store(spark, small_dir)
    counts = store.purge(4368, 1, spare_unsummarized=False)
    expected = retained_after_purge(trans_audit(spark, small_dir), 4368, 1)
    assert rows_of_spark(store.audit()) == rows_of_spark(expected)
    assert counts.rows_remaining == expected.count()
    assert counts.rows_purged == trans_audit(spark, small_dir).count() - expected.count()


# One-row traces of an invented database, so that hits can be counted by hand.
def small_trace(spark, hours):
    rows = [(114, "web01", "app", "ann", f"2024-04-0{1 + h // 24} {h % 24:02d}:10:00", "sales", 7, "select 1", 50, f"T_n1_20240401_{h % 24:02d}_1.trc") for h in hours]
    names = "EventClass int, HostName string, ApplicationName string, LoginName string, StartTime string, DatabaseName string, DatabaseID int, TextData string, SPID int, TraceFile string"
    return spark.createDataFrame(rows, names).withColumn("StartTime", F.col("StartTime").cast("timestamp_ntz"))


def stop_at(monkeypatch, store, step):
    def stopped(*_, **__):
        raise RuntimeError("stopped")

    monkeypatch.setattr(store, step, stopped)


@pytest.mark.parametrize("step", ["_write_logs", "write_counts", "_rebuild_days"])
def test_a_failed_replay_loses_and_doubles_nothing(spark, monkeypatch, step):
    store = AuditStore.create(spark, scratch_dir(spark, "test-store"))
    run_cycle(store, small_trace(spark, [0, 0]), 1)
    with monkeypatch.context() as patch:
        stop_at(patch, store, step)
        with pytest.raises(RuntimeError, match="stopped"):
            run_cycle(store, small_trace(spark, [0, 0]), 1)
    assert total_hits(store.summary()) == 2
    run_cycle(store, small_trace(spark, [1]), 2)
    assert total_hits(store.summary()) == 3 and store.is_summarized(1)
    ids = [r["ID"] for r in store.audit().collect()]
    assert len(ids) == len(set(ids)) == 3
    # No working copy of a cycle's rows outlives it, failed cycles included.
    assert not [name for name in os.listdir(store.root.removeprefix("file:")) if name.startswith("staged")]


def test_a_replay_with_fewer_files_takes_its_old_counts_back(spark):
    store = AuditStore.create(spark, scratch_dir(spark, "test-store"))
    run_cycle(store, small_trace(spark, [0, 30]), 1)
    assert total_hits(store.summary()) == 2
    run_cycle(store, small_trace(spark, [0]), 1)
    assert total_hits(store.summary()) == store.audit().count() == 1


def test_purge_spares_missed_batches_until_they_are_caught_up(spark, monkeypatch):
    store = AuditStore.create(spark, scratch_dir(spark, "test-store"))
    with monkeypatch.context() as patch:
        stop_at(patch, store, "write_counts")
        with pytest.raises(RuntimeError, match="stopped"):
            run_cycle(store, small_trace(spark, [0]), 1)
    store.purge(100, 1)
    assert store.audit().count() == 1
    assert store.summarize_missed() == [1] and store.summarize_missed() == []
    store.purge(100, 1)
    assert store.audit().count() == 0 and total_hits(store.summary()) == 1
    assert spark.read.parquet(store.batch_path("audit", 1)).count() == 0


def test_an_existing_store_is_not_created_again(spark):
    store = AuditStore.create(spark, scratch_dir(spark, "test-store"))
    with pytest.raises(Exception, match="already exists"):
        AuditStore.create(spark, store.root)


def test_checkpoints_from_before_a_reset_are_refused(spark):
    store = AuditStore.create(spark, scratch_dir(spark, "test-store"))
    store.bind_checkpoint("a")
    store.bind_checkpoint("a")
    store.reset()
    with pytest.raises(ValueError, match="reset"):
        store.bind_checkpoint("a")
    store.bind_checkpoint("b")


def test_compaction_keeps_the_summary_and_a_rebuild_reads_its_own_day(spark, monkeypatch):
    def cycle(batch_id, hours):
        run_cycle(store, small_trace(spark, hours), batch_id)

    history = small_trace(spark, [0, 24, 48]).selectExpr("date_trunc('hour', StartTime)::timestamp_ntz DateHour", "DatabaseName", "HostName", "LoginName", "ApplicationName", "5L Hits")
    store = AuditStore.create(spark, scratch_dir(spark, "test-store"), history_summary=history)
    for batch_id, hours in [(1, [0]), (2, [0, 24]), (3, [25])]:
        cycle(batch_id, hours)
    before = rows_of_spark(store.summary())
    with monkeypatch.context() as patch:
        stop_at(patch, store, "_write_layers")
        with pytest.raises(RuntimeError, match="stopped"):
            store.compact(3)
    assert rows_of_spark(store.summary()) == before and sum(r["batch_id"] is None for r in store.summary_layers().collect()) == 3
    store.compact(3)
    layers = rows_of_spark(store.summary_layers())
    assert sorted((row[0] or 0, row[-1]) for row in layers) == [(0, 5), (0, 6), (0, 7), (3, 1)]
    store.compact(3)
    store.compact(2)
    assert rows_of_spark(store.summary_layers()) == layers and rows_of_spark(store.summary()) == before
    with pytest.raises(ValueError, match="part of the base"):
        store.add_counts(2, history)
    again = AuditStore(spark, store.root, history_summary=history)
    day = again.summary_layers().where("batch_id = 3").first()["DateHour"].date()
    assert {str(day)} == {path.split("day=")[1][:10] for path in again._base_summary([day]).inputFiles()}
    cycle(4, [49])
    store.compact(5)
    assert total_hits(store.summary()) == total_hits(store.summary_layers()) == 15 + 5
    store.reset()
    assert store.summary().count() == store.summary_layers().count() == 0


def test_repaired_rejects_are_loaded_once(spark, monkeypatch):
    long_host = F.concat(F.lit("build-agent-with-a-rather-long-name-"), "SPID")
    refused = small_trace(spark, [0, 0, 25]).withColumn("HostName", long_host)
    # Neither an event of another class nor one without a start is ever accepted.
    others = refused.limit(1).withColumn("EventClass", F.lit(15)).unionByName(refused.limit(1).withColumn("StartTime", F.lit(None).cast("timestamp_ntz")))
    store = AuditStore.create(spark, scratch_dir(spark, "test-store"))
    run_cycle(store, small_trace(spark, [0]).unionByName(refused).unionByName(others), 1)
    assert total_hits(store.summary()) == 1 and store.repairable_rejects().count() == 3
    kept = store.rejects().count() - 3
    for step, loaded in [("_write_logs", 1), ("write_counts", 4)]:
        with monkeypatch.context() as patch:
            stop_at(patch, store, step)
            with pytest.raises(RuntimeError, match="stopped"):
                reload_rejects(store)
        assert store.audit().count() == loaded and total_hits(store.summary()) == 1
    for _ in range(2):
        assert reload_rejects(store) is None
        assert total_hits(store.summary()) == 4 and store.rejects().count() == kept
    assert {len(row["HostName"]) for row in store.audit().where("TraceCollectBatchID = 2").collect()} == {30}
    with pytest.raises(ValueError, match="repaired"):
        store.import_batch(small_trace(spark, [0]), 2)
    store.reset()
    assert store.rejects().count() == 0
