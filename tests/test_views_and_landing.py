"""Report views for SQL users, objects that statements name, consumed landing files and a purge that stops midway."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from auditflow.functions.session import scratch_dir
from auditflow.operators.objects import objects_of
from auditflow.plans.cycle import run_cycle
from auditflow.plans.store import AuditStore
from auditflow.sources.tables import trace_events
from auditflow.streaming import ingest
from test_store import small_trace


def test_objects_that_statements_name(spark):
    texts = {
        "SELECT * FROM dbo.Orders o join [dbo].[Order Lines] l ON 1 = 1 -- from nothing": ["dbo.orders", "dbo.order lines"],
        "exec sp_executesql N'update Sales..Prices set a = ''from x'' where b = @b', N'@b int'": ["sales..prices"],
        "EXEC dbo.[Run] 'into y'; execute @name; insert into #t select 1 from dbo.RUN /* from z": ["dbo.run"],
        "select 'it''s from a' , fromage.x from[É$1]": ["é$1"],
        "select 1": [],
        "from 'open from b": [],
    }
    rows = spark.createDataFrame([(text,) for text in texts], "text string").select("text", objects_of(F.col("text"))).collect()
    assert {text: found for text, found in rows} == texts


def test_consumed_files_leave_the_landing_folder(spark, small_dir, tmp_path):
    landing, kept = tmp_path / "landing", tmp_path / "kept"
    files = trace_events(spark, small_dir).limit(300).repartition(3)
    files.write.parquet(str(landing))
    for _ in range(2):
        # Files of one run are moved when the next one has committed its own.
        trace = ingest.trace_stream(spark, str(landing), 1, archive=str(kept))
        query = ingest.stream_rejects_quarantine(trace, str(tmp_path / "out"), str(tmp_path / "checkpoint"))
        query.awaitTermination()
    left = [name for name in os.listdir(landing) if name.endswith(".parquet")]
    moved = [name for _, _, names in os.walk(kept) for name in names if name.endswith(".parquet")]
    assert len(left) + len(moved) == 3 and moved


def test_a_purge_that_stops_midway_loses_no_hits(spark, monkeypatch):
    store = AuditStore.create(spark, scratch_dir(spark, "test-store"))
    run_cycle(store, small_trace(spark, [0, 1]), 1)
    write, calls = store._write_logs, []

    def stops_at_second(rows):
        calls.append(rows)
        if len(calls) == 2:
            raise RuntimeError("stopped")
        write(rows)

    with monkeypatch.context() as patch:
        patch.setattr(store, "_write_logs", stops_at_second)
        with pytest.raises(RuntimeError, match="stopped"):
            store.purge(100, 1)
    again = AuditStore(spark, store.root)
    # A later batch of the same day has the day rebuilt from the log.
    run_cycle(again, small_trace(spark, [2]), 99)
    assert again.summary().agg(F.sum("Hits")).first()[0] == 3 and again.audit().count() == 1
