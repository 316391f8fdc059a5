"""Reader for landed trace export files.

Trace exports land as files in one folder (Parquet by default; CSV and JSON
exports are read the same way). The fixed trace schema is always applied, never
inferred, and every file under the path is read: there is no cap on the number
or size of files. Spark splits large files and packs small ones into tasks by
``spark.sql.files.maxPartitionBytes`` and ``spark.sql.files.openCostInBytes``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from auditflow.schemas import TRACE_EVENTS


def trace_reader(reader, fmt: str = "parquet"):
    """Configure a batch or stream reader for trace exports in ``fmt`` (parquet, csv or json)."""
    reader = reader.schema(TRACE_EVENTS).format(fmt)
    if fmt == "csv":
        # Trailing spaces are part of a name's spelling, so they are never trimmed.
        reader = (
            reader.option("header", "true")
            .option("ignoreLeadingWhiteSpace", "false")
            .option("ignoreTrailingWhiteSpace", "false")
        )
    return reader


def scan_trace_files(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """All rows of all trace files under ``path`` with the ten trace columns."""
    return trace_reader(spark.read, fmt).load(path).select(*TRACE_EVENTS.fieldNames())
