"""The hourly collection cycle and its batch forms.

A cycle imports one hour's trace files as a new batch, adds that batch to the
hourly summary and purges expired raw batches. The purge runs even when an
earlier step fails, but then spares every batch that has not reached the
summary, and the error is raised afterwards. Every step can be repeated, so a
cycle that stopped midway is finished by running it again.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from auditflow.functions.names import left
from auditflow.operators.capture import OBJECT_ACCESS_EVENT, file_hour_of_day
from auditflow.plans.store import BATCH, AuditStore, ImportCounts, PurgeCounts
from auditflow.schemas import AUDIT_HOST_WIDTH

# Raw retention of the hourly schedule, in days of 24 batches.
SCHEDULED_DAYS_TO_KEEP = 1


@dataclass
class CycleCounts:
    batch_id: int
    imported: ImportCounts | None
    hits_added: int | None
    purge: PurgeCounts | None


def cycle_files(trace: DataFrame, hour: int) -> DataFrame:
    """Trace rows from the rollover files of cycle hour ``hour`` (0-23)."""
    # The names hold the hour as text. Unlike the parsed hour, that lets a scan skip row groups without such files.
    named = F.col("TraceFile").contains(f"_{int(hour):02d}_")
    return trace.where(named & (file_hour_of_day("TraceFile") == F.lit(int(hour))))


def pending_rows(trace: DataFrame, first_batch_id: int, batch_ids: list[int]) -> DataFrame:
    """Trace rows of those ``batch_ids``, the cycle of hour 0 being ``first_batch_id``, each with its batch."""
    batch = (F.lit(first_batch_id) + file_hour_of_day("TraceFile")).cast("long")
    # Files are few next to their rows, so each name is taken apart once. As this needs the count of a file's
    # rows, Spark does not move it to every row.
    files = trace.groupBy("TraceFile").agg(F.count("*").alias("rows")).withColumn(BATCH, F.when(F.col("rows") > 0, batch))
    files = files.where(F.col(BATCH).isin(batch_ids)).drop("rows")
    return trace.join(F.broadcast(files), "TraceFile")


def run_cycle(
    store: AuditStore,
    trace: DataFrame,
    batch_id: int,
    days_to_keep: int = SCHEDULED_DAYS_TO_KEEP,
    archive: bool = False,
) -> CycleCounts:
    """Import ``trace`` as ``batch_id``, summarize it and any batch missed before, then purge.

    The purge keeps batch ids from ``batch_id + 1 - 24 * days_to_keep`` up, and
    NULL batch ids. With ``archive`` the store's archive keeps the imported rows after the purge.
    """
    imported = added = None
    failure: BaseException | None = None
    try:
        imported = store.import_batch(trace, batch_id, archive)
        added = store.summarize_batch(batch_id)
        store.summarize_missed()
    except Exception as exc:  # the purge below still runs, as the schedule requires
        failure = exc
    if imported is None:
        purge = store.purge(batch_id + 1, days_to_keep)
    else:
        purge = store.purge_cycles([batch_id], days_to_keep)[batch_id]
    if failure is not None:
        raise failure
    return CycleCounts(batch_id, imported, added, purge)


def backfill(
    store: AuditStore,
    trace: DataFrame,
    first_batch_id: int,
    hours: range = range(24),
    days_to_keep: int = SCHEDULED_DAYS_TO_KEEP,
) -> list[CycleCounts]:
    """Run the pending cycles, batch ``first_batch_id + hour`` each, and leave what running them in order would.

    All cycles go through each step together, so the trace is read once and each
    day of the summary is rebuilt once. A cycle whose batch was imported before is
    not imported again: a stopped backfill goes on with the unfinished steps.
    Returns the cycles that this run finished.
    """
    batch_ids = [first_batch_id + hour for hour in hours]
    try:
        known = store.log_rows(batch_ids)
        fresh = [b for b in batch_ids if b not in known]
        pending = pending_rows(trace, first_batch_id, fresh)
        imported = {counts.batch_id: counts for counts in store.import_batches(pending, fresh)} if fresh else {}
        missed = store.missed_batches()
        added = store.summarize_batches(missed) if missed else {}
    except Exception:
        store.purge(first_batch_id + 1, days_to_keep)
        raise
    purges = store.purge_cycles(batch_ids, days_to_keep)
    return [CycleCounts(b, imported.get(b), added.get(b), purges[b]) for b in purges]


def reload_rejects(store: AuditStore, batch_id: int | None = None) -> ImportCounts | None:
    """Load the rows that imports refused for a long host name alone, with the name cut, as one new batch.

    The batch is ``batch_id``, or the next free one; where a stream numbers its batches itself, give one that it
    does not reach. The rows leave the store's rejects in the same write that makes the batch count. So a stop
    before it changes nothing, and after it the next run only adds the batch to the summary. Returns the import's
    counts, or ``None`` if there was nothing to repair.
    """
    refused = store.repairable_rejects()
    sources = sorted(row[BATCH] for row in refused.select(BATCH).distinct().collect())
    counts = None
    if sources:
        batch_id = store.next_batch_id() if batch_id is None else batch_id
        repaired = (
            refused.withColumn("HostName", left("HostName", AUDIT_HOST_WIDTH))
            .withColumn("EventClass", F.lit(OBJECT_ACCESS_EVENT))
            .withColumn("SPID", F.lit(None).cast("int"))
            .withColumn(BATCH, F.lit(batch_id).cast("long"))
        )
        counts = store.import_batches(repaired, [batch_id], repairs=sources)[0]
    store.summarize_missed()
    return counts
