"""Capture, load-check and data-quality jobs over the stored tables.

None of these jobs writes a table: they show what an import would keep, cut or
reject, and how the stored tables stand against their rules.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from auditflow.operators import capture, quality, rollup
from auditflow.operators.ids import assign_ids
from auditflow.sources.tables import audit_params, trace_events, trans_audit, trans_summary
from auditflow.sources.trace_files import scan_trace_files as scan_files

# Batch the sequence last handed out, and the retention the hourly schedule uses.
CURRENT_BATCH_ID = 4367
PURGE_CURRENT_BATCH_ID = 4368
SCHEDULED_DAYS_TO_KEEP = 1
# Statement text searched for when no term is given.
SEARCH_TERM = "DELETE FROM"


def scan_trace_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every landed trace row, read with the fixed trace schema."""
    return scan_files(spark, f"{tables_dir.rstrip('/')}/trace_events.parquet")


def capture_filter(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trace rows the audit subscribes to: object access on user databases, not the excluded profiler session."""
    return capture.capture_filter(trace_events(spark, tables_dir))


def drop_incomplete_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trace rows that have a host, a start time and a database name."""
    return capture.drop_incomplete_events(trace_events(spark, tables_dir))


def conform_audit_widths(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every trace row with values cut to the raw audit table's widths."""
    return capture.conform_audit_widths(trace_events(spark, tables_dir))


def reject_invalid_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trace rows that would break a raw audit constraint, one row per broken rule."""
    return capture.reject_invalid_events(trace_events(spark, tables_dir))


def check_summary_constraints(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Summary rows breaking a constraint (NULL, too wide, duplicate folded key), with the reason."""
    return quality.check_summary_constraints(trans_summary(spark, tables_dir))


def latest_batch_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw audit rows of the batch the sequence last handed out."""
    return rollup.latest_batch(trans_audit(spark, tables_dir), CURRENT_BATCH_ID)


def conform_summary_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw audit rows with names in the summary's key form."""
    return rollup.conform_summary_keys(trans_audit(spark, tables_dir))


def hourly_rollup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The latest batch's raw rows counted per hour and folded names."""
    return rollup.hourly_rollup(trans_audit(spark, tables_dir), CURRENT_BATCH_ID)


def rollup_retained_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every retained raw row counted per hour and folded names, to check or rebuild recent hours."""
    return rollup.rollup_retained_audit(trans_audit(spark, tables_dir))


def merge_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The summary after merging the rollup of every retained raw row."""
    delta = rollup.rollup_retained_audit(trans_audit(spark, tables_dir))
    return rollup.merge_summary(trans_summary(spark, tables_dir), delta)


def batch_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per import batch: rows, ID range and start-time range."""
    return quality.batch_counts(trans_audit(spark, tables_dir))


def purge_preview(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Dry run of the scheduled purge: rows per batch and whether it would be deleted."""
    return quality.purge_preview(trans_audit(spark, tables_dir), PURGE_CURRENT_BATCH_ID, SCHEDULED_DAYS_TO_KEEP)


def statement_search(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Retained raw rows whose statement text contains the search term, ignoring case."""
    return quality.statement_search(trans_audit(spark, tables_dir), SEARCH_TERM)


def summary_audit_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Summary keys whose stored hits fall below what the batch-stamped raw rows prove."""
    return quality.summary_audit_reconciliation(trans_audit(spark, tables_dir), trans_summary(spark, tables_dir))


def name_spelling_variants(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Names stored in several spellings that compare equal, per table and column."""
    tables = {
        "trace_events": trace_events(spark, tables_dir),
        "trans_audit": trans_audit(spark, tables_dir),
        "trans_summary": trans_summary(spark, tables_dir),
    }
    return quality.name_spelling_variants(tables)


def duplicate_trace_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trace rows identical in every column, with their number of copies."""
    return quality.duplicate_trace_events(trace_events(spark, tables_dir))


def param_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Presence and usability of each documented configuration parameter."""
    return quality.param_check(audit_params(spark, tables_dir))


def trace_file_inventory(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per trace file: rows read, loaded, rejected and filtered, time range and late rows."""
    return quality.trace_file_inventory(trace_events(spark, tables_dir))


def late_trace_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Loaded rows per cycle hour and earlier event hour: how far each cycle's files reach back."""
    loaded = capture.loadable_events(trace_events(spark, tables_dir), keep_trace_file=True)
    return quality.late_trace_events(loaded)


def new_access_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Login and database pairs in the pending trace that the summary history has never seen."""
    loaded = capture.loadable_events(trace_events(spark, tables_dir))
    return quality.new_access_pairs(loaded, trans_summary(spark, tables_dir), audit_params(spark, tables_dir))


def assign_event_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Loadable rows of every pending file numbered after the largest stored ID."""
    loaded = capture.loadable_events(trace_events(spark, tables_dir))
    largest = trans_audit(spark, tables_dir).agg(F.max("ID").alias("largest"))
    return assign_ids(loaded, largest)


def login_new_hosts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Logins in the pending trace seen from a host the summary never saw them use."""
    loaded = capture.loadable_events(trace_events(spark, tables_dir))
    return quality.login_new_hosts(loaded, trans_summary(spark, tables_dir), audit_params(spark, tables_dir))


def collection_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stretches of hours inside the summary history with no summary row: cycles that loaded nothing."""
    return quality.collection_gaps(trans_summary(spark, tables_dir))


def reject_reasons_by_cycle(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per cycle hour and first failed rule, how many trace rows an import would not load."""
    return quality.reject_reasons_by_cycle(trace_events(spark, tables_dir))
