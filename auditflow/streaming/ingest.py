"""Structured Streaming forms of the collection cycle and of the live reports.

Trace export files land in a folder; a file stream reads each file exactly
once, recording consumed files in its checkpoint. Each micro-batch is handled
in ``foreachBatch`` by writes that replace what that micro-batch owns (its
batch folder, its counts, the days they touch), keyed by the micro-batch id.
When a stream stops midway and restarts, Spark replays the unfinished
micro-batch with the same id and the same files, and the writes leave the same
tables, so no event is lost or counted twice.

No job here uses a watermark: a late event is added to its own hour however
late it arrives, as the hourly summary has always done. The counts live in
stored tables partitioned by day, not in streaming state, so they do not grow
the state store.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from auditflow.functions.grouping import fold_group
from auditflow.functions.names import day_of, fold, summary_login
from auditflow.functions.session import list_in_few_tasks, rebalance
from auditflow.operators.capture import TRACE_COLUMNS, loadable_events, quarantine
from auditflow.operators.noise import ADMIN_DATABASES, exclude_databases, exclude_noise_hosts
from auditflow.operators.rollup import live_hourly_calls, rollup_events
from auditflow.plans.cycle import SCHEDULED_DAYS_TO_KEEP, run_cycle
from auditflow.plans.store import AuditStore
from auditflow.sources.trace_files import trace_reader

HOURLY = "1 hour"
# Epochs after which the pairs alerted so far are gathered in one folder.
EPOCHS_GATHERED = 24
PAIR = "lk string, dk string"


def trace_stream(
    spark: SparkSession, landing: str, max_files_per_trigger: int | None = None, fmt: str = "parquet", archive: str | None = None
) -> DataFrame:
    """A stream of trace rows from the export files landing under ``landing`` (a path or glob).

    ``max_files_per_trigger`` only spreads a backlog over several micro-batches;
    every file is still read exactly once. With ``archive``, a folder outside ``landing``, files move there once the
    micro-batch that read them is committed, so the landing folder and its listing stay small.
    """
    list_in_few_tasks(spark)
    reader = trace_reader(spark.readStream, fmt)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    if archive:
        reader = reader.option("cleanSource", "archive").option("sourceArchiveDir", archive)
    return reader.load(landing).select(*TRACE_COLUMNS)


def without_statements(trace: DataFrame) -> DataFrame:
    """Trace rows without their statement texts, for streams that do not use them.

    Micro-batches read every column of their stream, used or not, and the texts are most of a trace file.
    """
    return trace.withColumn("TextData", F.lit(None).cast("string"))


def start_stream(writer, checkpoint: str, drain: bool, interval: str) -> StreamingQuery:
    writer = writer.option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if drain else writer.trigger(processingTime=interval)
    return writer.start()


def stream_ingest(
    trace: DataFrame,
    store: AuditStore,
    checkpoint: str,
    first_batch_id: int,
    days_to_keep: int = SCHEDULED_DAYS_TO_KEEP,
    drain: bool = True,
    interval: str = HOURLY,
    archive: bool = False,
) -> StreamingQuery:
    """Run one collection cycle per micro-batch: import, summarize, purge.

    Micro-batch ``k`` is imported as batch ``first_batch_id + k``. ``drain``
    consumes every landed file and stops; otherwise a cycle runs every
    ``interval``. One checkpoint belongs to one store: a new checkpoint
    restarts at micro-batch 0 and would replace earlier batches. A checkpoint from
    before a reset of the store is refused. ``archive`` keeps every loaded row
    beyond the retention; leave it off in production.
    """
    store.bind_checkpoint(checkpoint)

    def cycle(batch: DataFrame, epoch: int) -> None:
        run_cycle(store, batch, first_batch_id + int(epoch), days_to_keep, archive=archive)

    return start_stream(trace.writeStream.foreachBatch(cycle), checkpoint, drain, interval)


def stream_summary(
    trace: DataFrame,
    store: AuditStore,
    checkpoint: str,
    first_batch_id: int,
    drain: bool = True,
    interval: str = HOURLY,
) -> StreamingQuery:
    """Keep the store's hourly summary current from trace rows, without raw tables.

    Each micro-batch's loadable rows are counted at summary grain and stored as
    the counts of batch ``first_batch_id + k``; the days they touch are rebuilt.
    A checkpoint from before a reset of the store is refused.
    """
    store.bind_checkpoint(checkpoint)

    def add(batch: DataFrame, epoch: int) -> None:
        store.add_counts(first_batch_id + int(epoch), rollup_events(loadable_events(batch)))

    return start_stream(without_statements(trace).writeStream.foreachBatch(add), checkpoint, drain, interval)


def stream_rejects_quarantine(
    trace: DataFrame, quarantine_path: str, checkpoint: str, drain: bool = True, interval: str = HOURLY
) -> StreamingQuery:
    """Append every trace row the import would not load, with its first reason.

    Stateless, so the Parquet file sink's own commit log gives exactly-once output.
    """
    writer = quarantine(trace).writeStream.format("parquet").option("path", quarantine_path).outputMode("append")
    return start_stream(writer, checkpoint, drain, interval)


class EpochCounts:
    """An additive table fed by micro-batches: per-epoch counts plus a merged view.

    Each epoch's counts are stored by day under ``counts/day=<d>/epoch=<k>`` and
    replaced when the epoch is replayed. The days an epoch touches are merged anew from
    their own folders, so the cost of an epoch does not grow with the age of the stream.
    """

    def __init__(self, spark: SparkSession, root: str, time_col: str, names: list[str], measure: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.time_col, self.names, self.measure = time_col, names, measure

    def add(self, epoch: int, counts: DataFrame) -> None:
        dated = counts.withColumn("day", day_of(self.time_col)).withColumn("epoch", F.lit(int(epoch)))
        (
            rebalance(dated, "day")
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("day", "epoch")
            .parquet(f"{self.root}/counts")
        )
        days = [r["day"] for r in dated.select("day").distinct().collect()]
        if not days:
            return
        folders = [f"{self.root}/counts/day={day}" for day in days]
        stored = self.spark.read.option("basePath", f"{self.root}/counts").parquet(*folders)
        merged = fold_group(
            stored,
            self.names,
            keys=[self.time_col],
            pre=[F.sum(self.measure).alias("__m")],
            post=[F.sum("__m").cast("long").alias(self.measure)],
        ).withColumn("day", day_of(self.time_col))
        (
            rebalance(merged.select(self.time_col, *self.names, self.measure, "day"), "day")
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("day")
            .parquet(f"{self.root}/merged")
        )

    def table(self) -> DataFrame:
        return self.spark.read.parquet(f"{self.root}/merged").select(self.time_col, *self.names, self.measure)


def stream_live_calls(
    trace: DataFrame,
    params: DataFrame,
    root: str,
    checkpoint: str,
    drain: bool = True,
    interval: str = HOURLY,
) -> tuple[StreamingQuery, EpochCounts]:
    """Live hourly calls from loadable trace rows without the noise hosts.

    NULL names stay distinct from '', and logins are not shortened.
    """
    table = EpochCounts(trace.sparkSession, root, "Hour", ["DatabaseName", "HostName", "LoginName", "ApplicationName"], "Calls")

    def add(batch: DataFrame, epoch: int) -> None:
        table.add(epoch, live_hourly_calls(exclude_noise_hosts(loadable_events(batch), params)))

    return start_stream(without_statements(trace).writeStream.foreachBatch(add), checkpoint, drain, interval), table


class AccessPairs:
    """New login and database pairs seen in a stream, with their running statistics.

    ``stats/epoch=<k>`` holds each epoch's per-pair, per-host counts; ``alerts``
    holds one row per pair, written by the epoch that first saw it. Every
    ``EPOCHS_GATHERED`` epochs the pairs alerted so far are gathered in one folder
    under ``alerted``, so an epoch reads that one and the few alerts since.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def known(self, summary: DataFrame) -> DataFrame:
        """Pairs of the history as they were when the stream first started, so that restarts judge alike."""
        try:
            known_pairs(summary).write.mode("error").parquet(f"{self.root}/known")
        except AnalysisException as exc:
            if "PATH_ALREADY_EXISTS" not in str(exc):
                raise
        return self.spark.read.parquet(f"{self.root}/known")

    def _stats(self) -> DataFrame:
        return self.spark.read.option("basePath", f"{self.root}/stats").parquet(f"{self.root}/stats")

    def _alerted(self, since: int, epoch: int) -> DataFrame:
        """Pairs alerted before ``epoch``; those before ``since`` are gathered already."""
        folders = [f"{self.root}/alerts/epoch={k}" for k in range(since, epoch)]
        if since:
            folders.append(f"{self.root}/alerted/before={since}")
        return self.spark.read.schema(PAIR).parquet(*folders) if folders else self.spark.createDataFrame([], PAIR)

    def alerted_before(self, epoch: int) -> DataFrame:
        """``lk`` and ``dk`` of the pairs that earlier epochs alerted."""
        since = epoch - epoch % EPOCHS_GATHERED
        if since and since == epoch:
            self._alerted(epoch - EPOCHS_GATHERED, epoch).write.mode("overwrite").parquet(f"{self.root}/alerted/before={epoch}")
        return self._alerted(since, epoch)

    def add(self, epoch: int, rows: DataFrame, history: DataFrame) -> None:
        per_host = rows.groupBy(
            fold("LoginName").alias("lk"), fold("DatabaseName").alias("dk"), fold("HostName").alias("hk")
        ).agg(
            F.min("LoginName").alias("LoginName"),
            F.min("DatabaseName").alias("DatabaseName"),
            F.min("StartTime").alias("first_seen"),
            F.count(F.lit(1)).cast("long").alias("events"),
        )
        # Pairs are many, and small files of them large in memory, so both joins shuffle instead of broadcasting.
        fresh = per_host.join(history.hint("merge"), ["lk", "dk"], "left_anti")
        fresh.write.mode("overwrite").parquet(f"{self.root}/stats/epoch={int(epoch)}")
        pairs = fresh.groupBy("lk", "dk").agg(
            F.min("LoginName").alias("LoginName"),
            F.min("DatabaseName").alias("DatabaseName"),
            F.min("first_seen").alias("first_seen"),
        )
        pairs = pairs.join(self.alerted_before(int(epoch)).hint("merge"), ["lk", "dk"], "left_anti")
        pairs.write.mode("overwrite").parquet(f"{self.root}/alerts/epoch={int(epoch)}")

    def alerts(self) -> DataFrame:
        """One row per new pair, as first alerted."""
        return self.spark.read.option("basePath", f"{self.root}/alerts").parquet(f"{self.root}/alerts")

    def table(self) -> DataFrame:
        """Per new pair over the whole stream: first seen, events and distinct hosts."""
        stats = self._stats()
        return fold_group(
            stats.withColumnRenamed("hk", "host_key"),
            ["LoginName", "DatabaseName"],
            carry=["host_key"],
            pre=[F.min("first_seen").alias("f"), F.sum("events").alias("n")],
            post=[
                F.min("f").alias("first_seen"),
                F.sum("n").cast("long").alias("events"),
                F.count_distinct("host_key").cast("long").alias("hosts"),
            ],
        ).select("LoginName", "DatabaseName", "first_seen", "events", "hosts")


def known_pairs(summary: DataFrame) -> DataFrame:
    """Folded login and database pairs of the summary history, as ``lk``, ``dk``."""
    return (
        summary.select("LoginName", "DatabaseName")
        .distinct()
        .select(fold("LoginName").alias("lk"), fold("DatabaseName").alias("dk"))
        .distinct()
    )


def stream_new_access_alerts(
    trace: DataFrame,
    summary: DataFrame,
    params: DataFrame,
    root: str,
    checkpoint: str,
    drain: bool = True,
    interval: str = HOURLY,
) -> tuple[StreamingQuery, AccessPairs]:
    """Alert once per login and database pair the summary history never saw.

    Noise hosts and admin databases are left out; logins take summary form.
    """
    pairs = AccessPairs(trace.sparkSession, root)
    history = pairs.known(summary)

    def add(batch: DataFrame, epoch: int) -> None:
        rows = exclude_databases(exclude_noise_hosts(loadable_events(batch), params), ADMIN_DATABASES)
        rows = rows.withColumn("LoginName", summary_login("LoginName"))
        pairs.add(epoch, rows, history)

    return start_stream(without_statements(trace).writeStream.foreachBatch(add), checkpoint, drain, interval), pairs

