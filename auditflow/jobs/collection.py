"""Collection jobs: import, summarize, purge and reset, run on a store.

Each job opens a store in a fresh folder under the session's checkpoint
folder over the given raw audit table and summary, which it reads in place as
its history (nothing is copied), runs the step and returns the resulting
table. ``AuditStore`` and ``run_cycle`` run the same steps against a
long-lived store.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from auditflow.functions.session import scratch_dir
from auditflow.operators.quality import BATCHES_PER_DAY
from auditflow.plans.cycle import SCHEDULED_DAYS_TO_KEEP, backfill, cycle_files, reload_rejects, run_cycle
from auditflow.plans.store import AuditStore
from auditflow.sources.tables import audit_params, trace_events, trans_audit, trans_summary

# The pending cycles cover hours 0-23; cycle H is imported as batch FIRST_PENDING_BATCH + H.
FIRST_PENDING_BATCH = 4369
DEFAULT_CYCLE_HOUR = 0
# The batch the sequence last handed out, and the purge's defaults.
CURRENT_BATCH_ID = 4367
PURGE_CURRENT_BATCH_ID = 4368
DEFAULT_DAYS_TO_KEEP = 3
# Batches of the raw table that the given summary lacks, in the catch-up job.
MISSED_BATCHES = (4325, 4345, 4347, 4367)


def open_store(spark: SparkSession, tables_dir: str, name: str) -> AuditStore:
    """A new store over the raw rows and summary of ``tables_dir``, read in place."""
    return AuditStore.create(
        spark, scratch_dir(spark, name), trans_audit(spark, tables_dir), trans_summary(spark, tables_dir)
    )


def import_trace_batch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows loaded by importing cycle hour 0's files as batch 4369."""
    store = open_store(spark, tables_dir, "import")
    batch_id = FIRST_PENDING_BATCH + DEFAULT_CYCLE_HOUR
    store.import_batch(cycle_files(trace_events(spark, tables_dir), DEFAULT_CYCLE_HOUR), batch_id)
    return store.audit().where(F.col("TraceCollectBatchID") == batch_id)


def summarize_latest_batch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The summary after adding batch 4367's hourly counts."""
    store = open_store(spark, tables_dir, "summarize")
    store.summarize_batch(CURRENT_BATCH_ID)
    return store.summary()


def hourly_collection_cycle(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The summary after the cycle of hour 0 (batch 4369, one day of raw retention)."""
    store = open_store(spark, tables_dir, "cycle")
    batch_id = FIRST_PENDING_BATCH + DEFAULT_CYCLE_HOUR
    run_cycle(store, cycle_files(trace_events(spark, tables_dir), DEFAULT_CYCLE_HOUR), batch_id, SCHEDULED_DAYS_TO_KEEP)
    return store.summary()


def purge_expired_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw rows left after purging below batch 4368 - 24 x 3."""
    store = open_store(spark, tables_dir, "purge")
    store.purge(PURGE_CURRENT_BATCH_ID, DEFAULT_DAYS_TO_KEEP, spare_unsummarized=False)
    return store.audit()


def reset_collection(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Row counts of the raw, summary and parameter tables after a reset."""
    store = open_store(spark, tables_dir, "reset")
    store.reset()
    counts = [
        ("trans_audit", store.audit().count()),
        ("trans_summary", store.summary().count()),
        ("audit_params", audit_params(spark, tables_dir).count()),
    ]
    return spark.createDataFrame(counts, "table_name string, row_count bigint")


def backfill_pending_cycles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The raw audit table after running the 24 pending cycles in order."""
    store = open_store(spark, tables_dir, "backfill")
    backfill(store, trace_events(spark, tables_dir), FIRST_PENDING_BATCH)
    return store.audit()


def catch_up_missed_batches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The summary after adding the batches whose summary step had failed."""
    store = AuditStore.create(
        spark, scratch_dir(spark, "catch-up"), trans_audit(spark, tables_dir), trans_summary(spark, tables_dir), missed=MISSED_BATCHES
    )
    store.summarize_missed()
    return store.summary()


def reload_quarantined_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The summary after the 24 pending cycles and the repair of the rows they refused for a long host name."""
    store = open_store(spark, tables_dir, "reload")
    backfill(store, trace_events(spark, tables_dir), FIRST_PENDING_BATCH)
    reload_rejects(store)
    return store.summary()


def summary_compaction(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Base summary and open counts after adding every batch older than a day to the base.

    The summary is taken to lack all retained batches, so each has counts of its own first.
    """
    audit = trans_audit(spark, tables_dir)
    batches = [row[0] for row in audit.select("TraceCollectBatchID").dropna().distinct().collect()]
    store = AuditStore.create(spark, scratch_dir(spark, "compaction"), audit, trans_summary(spark, tables_dir), missed=tuple(batches))
    store.summarize_missed()
    store.compact(PURGE_CURRENT_BATCH_ID - BATCHES_PER_DAY)
    return store.summary_layers()
