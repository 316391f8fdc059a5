"""Trace exports read back exactly, in every supported format; loads account for every row."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from auditflow.functions.session import scratch_dir
from auditflow.operators.capture import classify_trace, loadable_events, quarantine
from auditflow.sources.tables import trace_events
from auditflow.sources.trace_files import scan_trace_files
from compare import diff, rows_of_spark


@pytest.mark.parametrize("fmt", ["parquet", "csv", "json"])
def test_trace_files_round_trip(spark, odd_dir, fmt):
    trace = trace_events(spark, odd_dir)
    if fmt == "csv":
        # CSV cannot tell NULL from '' or keep line breaks, so only rows without either are compared.
        trace = trace.where(
            F.greatest(*[F.col(c).isNull() | (F.col(c) == "") | F.col(c).contains("\n") | F.col(c).contains("\r")
                         for c in ["HostName", "ApplicationName", "LoginName", "DatabaseName", "TextData"]]) == F.lit(False)
        )
    folder = scratch_dir(spark, f"landing-{fmt}")
    writer = trace.write.mode("overwrite").format(fmt)
    if fmt == "json":
        # Exports carry full microsecond start times.
        writer = writer.option("timestampNTZFormat", "yyyy-MM-dd'T'HH:mm:ss.SSSSSS")
    if fmt == "csv":
        # Exports carry full microsecond start times and keep trailing spaces in names.
        writer = (
            writer.option("header", "true")
            .option("timestampNTZFormat", "yyyy-MM-dd'T'HH:mm:ss.SSSSSS")
            .option("ignoreLeadingWhiteSpace", "false")
            .option("ignoreTrailingWhiteSpace", "false")
        )
    writer.save(folder)
    got, want = rows_of_spark(scan_trace_files(spark, folder, fmt)), rows_of_spark(trace)
    assert got == want, diff(got, want)


def test_every_trace_row_is_loaded_or_quarantined(spark, odd_dir):
    trace = trace_events(spark, odd_dir)
    loaded = loadable_events(trace).count()
    held = quarantine(trace)
    assert loaded + held.count() == trace.count()
    reasons = {r[0] for r in held.select("reason").distinct().collect()}
    assert reasons <= {"not_captured", "incomplete", "host_too_long"}
    assert classify_trace(trace).where("reason IS NULL").count() == loaded
