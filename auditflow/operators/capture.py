"""Capture rules and load checks for trace events.

A trace row is loaded into the raw audit table when it passes the capture rules
(object-access events on user databases, not the excluded profiler session), is
complete (host, start time and database present) and its host fits the audit
table's 30-character column. ``classify_trace`` names the first rule a row breaks,
so one pass over the trace feeds the load, the rejects table and the quarantine.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from auditflow.functions.names import fold, fold_literal, hour_bucket, left
from auditflow.schemas import AUDIT_HOST_WIDTH, AUDIT_WIDTHS, TRACE_COLUMNS

# Trace event number of an object access.
OBJECT_ACCESS_EVENT = 114
# Database ids below this belong to system databases.
MIN_USER_DATABASE_ID = 5
# Application name of the profiler session that the trace leaves out.
EXCLUDED_PROFILER = "Profiler - session 1"

# Fields the trace captures, in capture order.
CAPTURED_FIELDS = [
    "HostName",
    "TextData",
    "ApplicationName",
    "DatabaseID",
    "LoginName",
    "DatabaseName",
    "SPID",
    "StartTime",
]
# Columns of a raw audit row that come from the trace, in table order.
AUDIT_VALUE_COLUMNS = [
    "HostName",
    "ApplicationName",
    "LoginName",
    "StartTime",
    "DatabaseName",
    "DatabaseID",
    "TextData",
]

# Reasons a trace row is not loaded, in the order they are checked.
NOT_CAPTURED = "not_captured"
INCOMPLETE = "incomplete"
HOST_TOO_LONG = "host_too_long"


def captured(
    event_class: int = OBJECT_ACCESS_EVENT,
    min_database_id: int = MIN_USER_DATABASE_ID,
    exclude_app_like: str | None = EXCLUDED_PROFILER,
) -> Column:
    """True when a row passes the capture rules; NULL ids and classes fail."""
    cond = (F.col("EventClass") == event_class) & (F.col("DatabaseID") >= min_database_id)
    if exclude_app_like is not None:
        # Only % and _ have a meaning in the pattern; a backslash stands for itself.
        pattern = fold_literal(exclude_app_like).replace("\\", "\\\\")
        app_ok = F.col("ApplicationName").isNull() | ~fold("ApplicationName").like(pattern)
        cond = cond & app_ok
    return F.coalesce(cond, F.lit(False))


def complete() -> Column:
    """True when host, start time and database name are all present."""
    return F.col("HostName").isNotNull() & F.col("StartTime").isNotNull() & F.col("DatabaseName").isNotNull()


def capture_filter(
    trace: DataFrame,
    event_class: int = OBJECT_ACCESS_EVENT,
    min_database_id: int = MIN_USER_DATABASE_ID,
    exclude_app_like: str | None = EXCLUDED_PROFILER,
) -> DataFrame:
    """Events the audit subscribes to, with the eight captured fields unchanged."""
    return trace.where(captured(event_class, min_database_id, exclude_app_like)).select(*CAPTURED_FIELDS)


def drop_incomplete_events(trace: DataFrame) -> DataFrame:
    """Drop rows lacking a host, a start time or a database name; other columns may be NULL."""
    return trace.where(complete())


def cut_to_audit_widths(df: DataFrame) -> DataFrame:
    """Cut application, login, database and statement text to the audit widths.

    Host names are not cut: an over-long host is rejected instead.
    """
    out = df
    for name, width in AUDIT_WIDTHS.items():
        out = out.withColumn(name, left(name, width))
    return out


def conform_audit_widths(trace: DataFrame) -> DataFrame:
    """Every trace row with values cut to the audit widths, in audit column order."""
    return cut_to_audit_widths(trace).select(*AUDIT_VALUE_COLUMNS)


def load_reason(exclude_app_like: str | None = EXCLUDED_PROFILER) -> Column:
    """First rule a trace row breaks, or NULL when the row is loaded."""
    return (
        F.when(~captured(exclude_app_like=exclude_app_like), F.lit(NOT_CAPTURED))
        .when(~complete(), F.lit(INCOMPLETE))
        .when(F.char_length("HostName") > AUDIT_HOST_WIDTH, F.lit(HOST_TOO_LONG))
    )


def classify_trace(trace: DataFrame, exclude_app_like: str | None = EXCLUDED_PROFILER) -> DataFrame:
    """Trace rows with a ``reason`` column: NULL for loaded rows."""
    return trace.withColumn("reason", load_reason(exclude_app_like))


def loadable_events(trace: DataFrame, keep_trace_file: bool = False) -> DataFrame:
    """Rows an import would load, cut to the audit widths, in audit column order."""
    kept = trace.where(load_reason().isNull())
    cols = [*AUDIT_VALUE_COLUMNS, "TraceFile"] if keep_trace_file else AUDIT_VALUE_COLUMNS
    return cut_to_audit_widths(kept).select(*cols)


def quarantine(trace: DataFrame) -> DataFrame:
    """Every trace row the import would not load, unchanged, with the first reason."""
    return classify_trace(trace).where(F.col("reason").isNotNull()).select(*TRACE_COLUMNS, "reason")


def reject_invalid_events(trace: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Rows that would break a raw audit constraint, one row per broken rule, with the columns ``keep``.

    Values are cut first, so only the required columns and the host width can
    still break a constraint.
    """
    rules = [
        ("host_null", F.col("HostName").isNull()),
        ("host_too_long", F.char_length("HostName") > AUDIT_HOST_WIDTH),
        ("start_null", F.col("StartTime").isNull()),
        ("database_null", F.col("DatabaseName").isNull()),
        ("database_id_null", F.col("DatabaseID").isNull()),
    ]
    reasons = F.filter(
        F.array(*[F.when(cond, F.lit(code)) for code, cond in rules]),
        lambda r: r.isNotNull(),
    )
    cut = cut_to_audit_widths(trace).select(*AUDIT_VALUE_COLUMNS, "TraceFile", *keep)
    return cut.withColumn("reason", F.explode(reasons))


def cycle_hour(trace_file: Column | str = "TraceFile") -> Column:
    """Cycle hour named by a rollover file, ``..._<yyyymmdd>_<hh>_<k>.trc``."""
    col = F.col(trace_file) if isinstance(trace_file, str) else trace_file
    stamp = F.regexp_extract(col, r"_(\d{8}_\d{2})_\d+\.trc$", 1)
    return F.to_timestamp_ntz(F.nullif(stamp, F.lit("")), F.lit("yyyyMMdd_HH"))


def file_hour_of_day(trace_file: Column | str = "TraceFile") -> Column:
    """Hour of day (0-23) named by a rollover file."""
    return F.hour(cycle_hour(trace_file))


def event_hour(c: Column | str = "StartTime") -> Column:
    return hour_bucket(c)
