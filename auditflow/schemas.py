"""Fixed schemas of every table the library reads or writes.

Schemas are always applied explicitly: trace exports and stored tables are never
inferred, so a partition column such as the batch id keeps its 64-bit type and a
missing column reads as NULL instead of failing the job.
"""

from __future__ import annotations

from pyspark.sql.types import (
    BooleanType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)


def _schema(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


# One row per captured trace event, as exported from the rollover files.
TRACE_EVENTS = _schema(
    ("EventClass", IntegerType()),
    ("HostName", StringType()),
    ("ApplicationName", StringType()),
    ("LoginName", StringType()),
    ("StartTime", TimestampNTZType()),
    ("DatabaseName", StringType()),
    ("DatabaseID", IntegerType()),
    ("TextData", StringType()),
    ("SPID", IntegerType()),
    ("TraceFile", StringType()),
)

# Raw audit table: one accepted event per row.
AUDIT = _schema(
    ("ID", LongType()),
    ("HostName", StringType()),
    ("ApplicationName", StringType()),
    ("LoginName", StringType()),
    ("StartTime", TimestampNTZType()),
    ("DatabaseName", StringType()),
    ("DatabaseID", IntegerType()),
    ("TextData", StringType()),
    ("TraceCollectBatchID", LongType()),
)

# Hourly summary: one row per hour, database, host, login and application.
SUMMARY = _schema(
    ("DateHour", TimestampNTZType()),
    ("DatabaseName", StringType()),
    ("HostName", StringType()),
    ("LoginName", StringType()),
    ("ApplicationName", StringType()),
    ("Hits", LongType()),
)

PARAMS = _schema(
    ("paramName", StringType()),
    ("paramValue", StringType()),
    ("testfield1", BooleanType()),
)

CATALOG = _schema(
    ("name", StringType()),
    ("database_id", IntegerType()),
    ("state", IntegerType()),
    ("state_desc", StringType()),
    ("create_date", TimestampNTZType()),
)

TABLE_SCHEMAS = {
    "trace_events": TRACE_EVENTS,
    "trans_audit": AUDIT,
    "trans_summary": SUMMARY,
    "audit_params": PARAMS,
    "database_catalog": CATALOG,
}

AUDIT_COLUMNS = [f.name for f in AUDIT.fields]
SUMMARY_COLUMNS = [f.name for f in SUMMARY.fields]
TRACE_COLUMNS = [f.name for f in TRACE_EVENTS.fields]

# The four names that, with the hour, key the summary.
NAME_COLUMNS = ["DatabaseName", "HostName", "LoginName", "ApplicationName"]
SUMMARY_KEY = ["DateHour", *NAME_COLUMNS]

# Column widths of the raw audit table (code points).
AUDIT_WIDTHS = {
    "ApplicationName": 100,
    "LoginName": 255,
    "DatabaseName": 50,
    "TextData": 1000,
}
AUDIT_HOST_WIDTH = 30

# Column widths of the summary table (code points).
SUMMARY_WIDTHS = {
    "DatabaseName": 100,
    "HostName": 30,
    "LoginName": 40,
    "ApplicationName": 100,
}
