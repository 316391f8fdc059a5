"""The audit's stored tables and the steps of the hourly collection cycle.

A store has two layers. Its *history* is the raw audit table and the hourly
summary it was opened over, which it never changes. The raw rows are read in place; the
summary is copied by day once. Everything the store does itself lives as partitioned Parquet under
its root folder:

``audit/TraceCollectBatchID=<b>/attempt=<a>/``
    Raw events of the batches the store imported. Each attempt at an import
    writes a folder of its own; the batch log names the one that counts. On request a batch is
    archived: purges then take it out of the raw table but leave its folder, which ``archive`` reads.
``rejects/TraceCollectBatchID=<b>/``
    Rows that break a constraint of the raw table, with each reason. Those that a later batch
    holds repaired, as its log row says, no longer count.
``delta/attempt=<a>/TraceCollectBatchID=<b>/day=<d>/``
    Each batch's hourly counts, kept so that re-running a batch replaces its
    counts instead of adding them twice. Again the batch log names the attempt.
``summary/day=<d>/``
    Every day some batch's counts reached: the history's summary of that day
    merged with all stored counts of the day. Other days are read from the
    base as they are.
``base/attempt=<a>/day=<d>/``
    The history's summary by day, copied when the store is created, so that a rebuild of a
    day reads that day alone. Compaction adds the counts of old batches.
``layers/version=<n>/``
    Which attempt holds each day of the base, and the batch id below which all
    counts are part of it; one row at creation and for each compaction.
``batch_log/TraceCollectBatchID=<b>/``
    The last row of each batch counts: rows read, loaded, rejected, purged and remaining, the
    ID and time range, whether the batch reached the summary and which days
    its counts touch (so a rebuild reads only those folders), whether its
    rows are still read from the history, and the rows the purge ending its
    cycle removed and left in the whole table. A purge of a history batch only
    records that its rows are gone.
``state``
    One row; set when the store was reset, after which the history is hidden.

``checkpoints``
    Which streaming checkpoints belong to the store, and since which reset.

A step first writes its rows, which nobody reads yet, and then switches to them
with one write of the batch's log row. A step that stops midway therefore leaves the
tables as they were, and can be repeated. A batch whose counts did not reach
the summary keeps the counts of its last finished run, is spared by purges, and is
caught up by the next cycle. Row identities continue from the largest ID in
the batch log, which purges never shrink. The design assumes one writer per store.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections import Counter
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BooleanType, DateType, LongType, StringType, StructField, StructType

from auditflow.functions.names import day_of
from auditflow.functions.session import list_in_few_tasks, rebalance, staged_tables
from auditflow.operators.capture import (
    AUDIT_VALUE_COLUMNS,
    EXCLUDED_PROFILER,
    HOST_TOO_LONG,
    classify_trace,
    cut_to_audit_widths,
    reject_invalid_events,
)
from auditflow.operators.ids import numbered, positioned
from auditflow.operators.quality import BATCHES_PER_DAY, retention_cutoff
from auditflow.operators.rollup import merge_summary, rollup_batches
from auditflow.schemas import AUDIT, AUDIT_COLUMNS, SUMMARY, SUMMARY_COLUMNS, TRACE_COLUMNS

BATCH = "TraceCollectBatchID"
# Folder name of a partition without a value.
NO_VALUE = "__HIVE_DEFAULT_PARTITION__"
# Batch folders emptied at once by a catch-up purge.
PURGE_PARALLELISM = 8

BATCH_LOG = StructType(
    [
        StructField("rows_read", LongType()),
        StructField("rows_loaded", LongType()),
        StructField("rows_rejected", LongType()),
        StructField("rows_purged", LongType()),
        StructField("rows_remaining", LongType()),
        StructField("first_id", LongType()),
        StructField("last_id", LongType()),
        StructField("first_start", AUDIT["StartTime"].dataType),
        StructField("last_start", AUDIT["StartTime"].dataType),
        StructField("summarized", BooleanType()),
        StructField("in_history", BooleanType()),
        StructField("delta_days", ArrayType(DateType())),
        # Days whose summary does not show the logged counts yet.
        StructField("stale_days", ArrayType(DateType())),
        StructField("audit_attempt", StringType()),
        StructField("delta_attempt", StringType()),
        StructField("cycle_rows_purged", LongType()),
        StructField("cycle_rows_remaining", LongType()),
        # Batches whose rejects this one holds repaired.
        StructField("repairs", ArrayType(LongType())),
        # Attempt whose rows stay readable after a purge.
        StructField("archive_attempt", StringType()),
        StructField(BATCH, LongType()),
    ]
)
# A change adds a row; the one with the highest number counts.
LOG_CHANGES = StructType([StructField("change", LongType()), *BATCH_LOG.fields])
REJECTS = StructType([*[AUDIT[c] for c in AUDIT_VALUE_COLUMNS], StructField("TraceFile", StringType()),
                      StructField("reason", StringType()), StructField("repairable", BooleanType()), StructField(BATCH, LongType())])
DELTA = StructType([*SUMMARY.fields, StructField(BATCH, LongType()), StructField("day", DateType())])
SUMMARY_DAYS = StructType([*SUMMARY.fields, StructField("day", DateType())])
STATE = StructType([StructField("history_hidden", BooleanType()), StructField("generation", StringType())])
BASE_DAY = StructType([StructField("day", DateType()), StructField("attempt", StringType())])
LAYERS = StructType(
    [
        StructField("generation", StringType()),
        StructField("horizon", LongType()),
        StructField("days", ArrayType(BASE_DAY)),
        StructField("version", LongType()),
    ]
)
CHECKPOINTS = StructType([StructField("checkpoint", StringType()), StructField("generation", StringType())])
_ROW_COLUMNS = [c for c in AUDIT_COLUMNS if c != BATCH]


@dataclass
class ImportCounts:
    batch_id: int
    rows_read: int
    rows_loaded: int
    rows_rejected: int


@dataclass
class PurgeCounts:
    cutoff: int
    rows_purged: int
    rows_remaining: int


class AuditStore:
    """The audit tables: a read-only history plus the store's own folder under ``root``.

    ``exclude_app_like`` is the application pattern the capture rules leave
    out (LIKE syntax, case and trailing spaces ignored; ``None`` keeps all).
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        history_audit: DataFrame | None = None,
        history_summary: DataFrame | None = None,
        exclude_app_like: str | None = EXCLUDED_PROFILER,
    ):
        list_in_few_tasks(spark)
        self.spark = spark
        self.exclude_app_like = exclude_app_like
        self.root = root.rstrip("/")
        self.history_audit = history_audit.select(*AUDIT_COLUMNS) if history_audit is not None else None
        self.history_summary = history_summary.select(*SUMMARY_COLUMNS) if history_summary is not None else None
        self._log_cache: dict[int, dict] = {}
        self._state: dict | None = None
        self._layers: dict | None = None
        self._changes: int | None = None

    # ---- paths and readers -------------------------------------------------

    def path(self, table: str) -> str:
        return f"{self.root}/{table}"

    def batch_path(self, table: str, batch_id: int | None) -> str:
        value = NO_VALUE if batch_id is None else str(int(batch_id))
        return f"{self.path(table)}/{BATCH}={value}"

    def attempt_path(self, table: str, batch_id: int, attempt: str) -> str:
        return f"{self.batch_path(table, batch_id)}/attempt={attempt}"

    def _read(self, table: str, schema: StructType) -> DataFrame:
        """One of the store's tables; a table nothing was written to yet reads as empty."""
        try:
            return self.spark.read.schema(schema).option("basePath", self.path(table)).parquet(self.path(table))
        except AnalysisException as exc:
            if "PATH_NOT_FOUND" not in str(exc):
                raise
            return self.spark.createDataFrame([], schema)

    def _read_folders(self, table: str, schema: StructType, folders: list[str]) -> DataFrame:
        """The given folders of one of the store's tables."""
        if not folders:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).option("basePath", self.path(table)).parquet(*folders).select(*schema.names)

    def _current_state(self) -> dict:
        """The store's state row; read once, as this object is the store's only writer."""
        if self._state is None:
            rows = self._read("state", STATE).collect()
            self._state = rows[0].asDict() if rows else {"history_hidden": False, "generation": None}
        return self._state

    def _write_state(self, history_hidden: bool, mode: str) -> None:
        """Start a new generation: streaming checkpoints of earlier ones are refused from now on."""
        self._state = {"history_hidden": history_hidden, "generation": uuid.uuid4().hex}
        self.spark.createDataFrame([self._state], STATE).coalesce(1).write.mode(mode).parquet(self.path("state"))

    def _history_hidden(self) -> bool:
        return bool(self._current_state()["history_hidden"])

    def bind_checkpoint(self, checkpoint: str) -> None:
        """Tie a streaming checkpoint to the store; refuse one from before the last reset.

        Such a checkpoint has consumed files whose rows the reset removed.
        """
        generation = self._current_state()["generation"]
        known = self._read("checkpoints", CHECKPOINTS).where(F.col("checkpoint") == checkpoint).collect()
        if any(row["generation"] != generation for row in known):
            raise ValueError(f"{checkpoint} was made before the store was reset; start with a fresh checkpoint")
        if not known:
            self.spark.createDataFrame([(checkpoint, generation)], CHECKPOINTS).write.mode("append").parquet(self.path("checkpoints"))

    def _history_batches(self) -> tuple[list[int], bool]:
        """Batch ids whose rows are still read from the history, and whether NULL-batch rows are."""
        rows = self.batch_log().where(F.col("in_history")).select(BATCH).collect()
        ids = [r[BATCH] for r in rows]
        return [b for b in ids if b is not None], None in ids

    def audit(self) -> DataFrame:
        """Retained raw rows, all batches: the history's remaining batches and the store's own."""
        kept = self.batch_log().where("audit_attempt is not null and rows_remaining > 0").select(BATCH, "audit_attempt")
        folders = [self.attempt_path("audit", row[BATCH], row["audit_attempt"]) for row in kept.collect()]
        own = self._read_folders("audit", AUDIT, folders).select(*AUDIT_COLUMNS)
        if self.history_audit is None or self._history_hidden():
            return own
        ids, nulls = self._history_batches()
        b = F.col(BATCH)
        keep = b.isin(ids) if ids else F.lit(False)
        if nulls:
            keep = keep | b.isNull()
        return self.history_audit.where(keep).unionByName(own)

    def rejects(self) -> DataFrame:
        """Rejected rows, one for each broken constraint, without those that were loaded after a repair."""
        return self._open_rejects().drop("repairable")

    def repairable_rejects(self) -> DataFrame:
        """Rejected rows that pass the capture rules and are complete, so only their host name is too long."""
        return self._open_rejects().where("repairable").drop("repairable")

    def _open_rejects(self) -> DataFrame:
        rows = self._read("rejects", REJECTS)
        repaired = self.batch_log().select(F.explode("repairs").alias("source"))
        return rows.join(repaired, F.col("repairable") & (F.col(BATCH) == F.col("source")), "left_anti")

    def _own_summary_days(self) -> list[dt.date]:
        return [r["day"] for r in self._read("summary", SUMMARY_DAYS).select("day").distinct().collect()]

    def summary(self) -> DataFrame:
        """The current hourly summary: rebuilt days from the store, every other day from the base."""
        own = self._read("summary", SUMMARY_DAYS).select(*SUMMARY_COLUMNS)
        return self._base_summary(without=self._own_summary_days()).unionByName(own)

    def _current_layers(self) -> dict:
        """What the base holds since the last reset; nothing at ``version`` 0."""
        if self._layers is None:
            since = self._read("layers", LAYERS).where(F.col("generation").eqNullSafe(F.lit(self._current_state()["generation"])))
            last = since.orderBy(F.desc("version")).first()
            self._layers = last.asDict(recursive=True) if last else {"version": 0, "horizon": None, "days": []}
        return self._layers

    def _base_summary(self, days: list[dt.date] | None = None, without: list[dt.date] | None = None) -> DataFrame:
        """Summary rows below the open counts, of ``days`` or of all days but ``without``."""
        layers = self._current_layers()
        if not layers["version"] and self.history_summary is not None and not self._history_hidden():
            raise ValueError(f"the store in {self.root} was not created to its end; create it anew in another folder")
        held = [d for d in layers["days"] if (days is None or d["day"] in days) and d["day"] not in (without or [])]
        folders = [f"{self.path('base')}/attempt={d['attempt']}/day={d['day'] or NO_VALUE}" for d in held]
        return self._read_folders("base", SUMMARY, folders)

    def batch_log(self) -> DataFrame:
        """The latest log row of each batch."""
        values = [name for name in BATCH_LOG.names if name != BATCH]
        latest = self._read("batch_log", LOG_CHANGES).groupBy(BATCH).agg(F.max_by(F.struct(*values), "change").alias("row"))
        return latest.select("row.*", BATCH)

    def archive(self) -> DataFrame:
        """Every archived raw row, purged batches included."""
        kept = self.batch_log().where("archive_attempt is not null").select(BATCH, "archive_attempt")
        folders = [self.attempt_path("audit", row[BATCH], row["archive_attempt"]) for row in kept.collect()]
        return self._read_folders("audit", AUDIT, folders).select(*AUDIT_COLUMNS)

    # ---- creation ----------------------------------------------------------

    @classmethod
    def create(
        cls,
        spark: SparkSession,
        root: str,
        history_audit: DataFrame | None = None,
        history_summary: DataFrame | None = None,
        exclude_app_like: str | None = EXCLUDED_PROFILER,
        missed: tuple[int, ...] = (),
    ) -> "AuditStore":
        """A new store under ``root`` over the given history, which is read in place.

        The history's batches are logged (one aggregate over its batch id, ID
        and start time) as already summarized, so the retention purge may
        retire them; all but those in ``missed``, whose counts the summary lacks.
        The history's summary is copied by day, so that a cycle reads only the days it touches.
        A folder that already holds a store is refused.
        """
        store = cls(spark, root, history_audit, history_summary, exclude_app_like)
        store._write_state(False, "error")
        log = spark.createDataFrame([], BATCH_LOG)
        if store.history_audit is not None:
            log = store.history_audit.groupBy(BATCH).agg(
                F.count(F.lit(1)).cast("long").alias("rows_loaded"),
                F.min("ID").alias("first_id"),
                F.max("ID").alias("last_id"),
                F.min("StartTime").alias("first_start"),
                F.max("StartTime").alias("last_start"),
            ).select(
                F.col("rows_loaded").alias("rows_read"),
                "rows_loaded",
                F.lit(0).cast("long").alias("rows_rejected"),
                F.lit(0).cast("long").alias("rows_purged"),
                F.col("rows_loaded").alias("rows_remaining"),
                "first_id",
                "last_id",
                "first_start",
                "last_start",
                (~F.coalesce(F.col(BATCH).isin(*missed), F.lit(False))).alias("summarized"),
                F.lit(True).alias("in_history"),
                BATCH,
            )
        log = log.withColumn("change", F.lit(0).cast("long"))
        rebalance(log, BATCH).write.mode("overwrite").partitionBy(BATCH).parquet(store.path("batch_log"))
        if store.history_summary is not None:
            store._write_layers(None, store._write_base(store.history_summary))
        return store

    # ---- batch log ---------------------------------------------------------

    def log_rows(self, batch_ids: list[int]) -> dict[int, dict]:
        """Log rows of those of ``batch_ids`` that are logged."""
        unknown = [b for b in batch_ids if b not in self._log_cache]
        if unknown:
            self._log_cache |= {row[BATCH]: row.asDict() for row in self.batch_log().where(F.col(BATCH).isin(unknown)).collect()}
        return {b: dict(self._log_cache[b]) for b in batch_ids if b in self._log_cache}

    def _write_logs(self, rows: list[dict]) -> None:
        """Log new rows for one or more batches. Earlier ones stay, so a stop while writing loses none."""
        if not rows:
            return
        if self._changes is None:
            self._changes = self._read("batch_log", LOG_CHANGES).agg(F.max("change")).first()[0] or 0
        self._changes += 1
        clean = [{f.name: r.get(f.name) for f in BATCH_LOG.fields} for r in rows]
        changed = self.spark.createDataFrame([{"change": self._changes, **r} for r in clean], LOG_CHANGES).coalesce(1)
        changed.write.mode("append").partitionBy(BATCH).parquet(self.path("batch_log"))
        self._log_cache |= {r[BATCH]: r for r in clean}

    def next_row_id_offset(self, batch_ids: list[int]) -> DataFrame:
        """Largest ID of every logged batch but ``batch_ids`` (0 for an empty store), as a one-row DataFrame."""
        others = self.batch_log().where(F.col(BATCH).isNull() | ~F.col(BATCH).isin(batch_ids))
        return others.agg(F.coalesce(F.max("last_id"), F.lit(0)).cast("long").alias("offset"))

    def is_summarized(self, batch_id: int) -> bool:
        return bool(self.log_rows([batch_id]).get(batch_id, {}).get("summarized"))

    def next_batch_id(self) -> int:
        """One above the largest logged batch id; 1 for an empty store."""
        top = self.batch_log().agg(F.max(BATCH)).first()[0]
        return 1 if top is None else int(top) + 1

    def next_row_id(self) -> int:
        top = self.batch_log().agg(F.max("last_id")).first()[0]
        return 1 if top is None else int(top) + 1

    # ---- step 1: import ----------------------------------------------------

    def import_batch(self, trace: DataFrame, batch_id: int, archive: bool = False) -> ImportCounts:
        """Load ``trace`` as batch ``batch_id``; see ``import_batches``."""
        return self.import_batches(trace.withColumn(BATCH, F.lit(batch_id).cast("long")), [batch_id], archive=archive)[0]

    def import_batches(
        self, trace: DataFrame, batch_ids: list[int], repairs: list[int] | None = None, archive: bool = False
    ) -> list[ImportCounts]:
        """Load each row of ``trace`` into the batch its ``TraceCollectBatchID`` names, one of ``batch_ids``.

        Accepted rows go to ``audit``, refused ones to ``rejects``. Rows are
        classified once for all batches; accepted rows are cut to the audit widths and
        numbered by batch and start time after the largest logged ID. Re-running a
        batch replaces its rows. NULL logins and applications stay NULL.

        ``repairs`` names the batches whose repaired rejects ``trace`` holds. They passed the
        capture rules before. The log row that makes them count also takes them out of ``rejects``.
        With ``archive`` the loaded rows stay in ``archive`` when a purge takes them out of the raw table.
        """
        self._refuse_folded(batch_ids)
        attempt = uuid.uuid4().hex
        earlier = self.log_rows(batch_ids)
        taken = [b for b, row in earlier.items() if row.get("repairs")]
        if taken:
            raise ValueError(f"batch {taken[0]} holds repaired rows and cannot be loaded again")
        with staged_tables(self.spark, self.root) as stage:
            # One copy serves loads, rejects and counts. It is in the order of the IDs, with refused rows at its end.
            read = cut_to_audit_widths(classify_trace(trace.select(*TRACE_COLUMNS, BATCH), None if repairs else self.exclude_app_like))
            rows = stage(positioned(read.select(*AUDIT_VALUE_COLUMNS, "TraceFile", "reason", BATCH), last=F.col("reason").isNotNull()))
            loads, start = F.col("reason").isNull(), F.when(F.col("reason").isNull(), F.col("StartTime"))
            # The rows are in order, so these counts are about as many as partitions and batches together.
            counted = rows.groupBy("__part", BATCH).agg(
                F.count(F.lit(1)).alias("read"),
                F.count_if(loads).alias("loaded"),
                F.count_if(F.col("reason") == HOST_TOO_LONG).alias("rejected"),
                F.min(start).alias("first_start"),
                F.max(start).alias("last_start"),
            )
            counts, sizes = {b: [] for b in batch_ids}, Counter()
            for row in counted.collect():
                counts[row[BATCH]].append(row)
                sizes[row["__part"]] += row["loaded"]
            last_id = self.next_row_id_offset(batch_ids).first()[0]
            parts = self.spark.createDataFrame([*sizes.items()], "__part int, __n long").coalesce(1)
            accepted = numbered(rows.where(loads), last_id, parts).select(*_ROW_COLUMNS, BATCH, F.lit(attempt).alias("attempt"))
            accepted.write.mode("append").partitionBy(BATCH, "attempt").parquet(self.path("audit"))
            # Rows that load break no constraint.
            flagged = rows.where(~loads).withColumn("repairable", F.col("reason").eqNullSafe(HOST_TOO_LONG)).drop("reason")
            self._write_rejects(reject_invalid_events(flagged, keep=["repairable", BATCH]), emptied=list(earlier))
        result = [ImportCounts(b, *[sum(row[n] for row in counts[b]) for n in ("read", "loaded", "rejected")]) for b in batch_ids]
        ranges = {}
        for c in sorted((c for c in result if c.rows_loaded), key=lambda c: c.batch_id):
            first_id, last_id = last_id + 1, last_id + c.rows_loaded
            loaded = [row for row in counts[c.batch_id] if row["loaded"]]
            first_start, last_start = min(row["first_start"] for row in loaded), max(row["last_start"] for row in loaded)
            ranges[c.batch_id] = {"first_id": first_id, "last_id": last_id, "first_start": first_start, "last_start": last_start}
        # The counts of an earlier run stay in the summary until this run's replace them.
        self._write_logs(
            [
                {
                    **{name: earlier.get(c.batch_id, {}).get(name) for name in ("delta_days", "stale_days", "delta_attempt", "archive_attempt")},
                    **ranges.get(c.batch_id, {}),
                    BATCH: c.batch_id,
                    "rows_read": c.rows_read,
                    "rows_loaded": c.rows_loaded,
                    "rows_rejected": c.rows_rejected,
                    "rows_purged": 0,
                    "rows_remaining": c.rows_loaded,
                    "summarized": False,
                    "in_history": False,
                    "audit_attempt": attempt,
                    "repairs": repairs,
                    **({"archive_attempt": attempt if c.rows_loaded else None} if archive else {}),
                }
                for c in result
            ]
        )
        return result

    def _write_rejects(self, rejects: DataFrame, emptied: list[int]) -> None:
        """Replace the rejects of the batches that have some now, after those of the batches ``emptied``."""
        for b in emptied:
            self.spark.createDataFrame([], REJECTS).drop(BATCH).write.mode("overwrite").parquet(self.batch_path("rejects", b))
        (
            rebalance(rejects, BATCH)
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy(BATCH)
            .parquet(self.path("rejects"))
        )

    # ---- step 2: summarize -------------------------------------------------

    def summarize_batch(self, batch_id: int) -> int:
        """Add batch ``batch_id``'s raw rows, counted hourly, to the summary; returns the hits added."""
        return self.summarize_batches([batch_id])[batch_id]

    def summarize_batches(self, batch_ids: list[int]) -> dict[int, int]:
        """Add the raw rows of ``batch_ids``, counted hourly, to the summary; returns each batch's hits.

        The batches' counts are stored first (replacing an earlier run's), then
        each day they touch is rebuilt once from the history plus every stored
        batch's counts for that day, so a replay never counts twice.
        """
        return self._add_batch_counts(rollup_batches(self.batch_rows(batch_ids)), batch_ids)

    def batch_rows(self, batch_ids: list[int]) -> DataFrame:
        """Raw rows of some batches; those the store imported are read from their own folders alone."""
        rows = list(self.log_rows(batch_ids).values())
        imported = [row for row in rows if not row.get("in_history")]
        folders = [self.attempt_path("audit", row[BATCH], row["audit_attempt"]) for row in imported if row.get("audit_attempt") and row["rows_remaining"]]
        own = self._read_folders("audit", AUDIT, folders).select(*AUDIT_COLUMNS)
        stored = [row[BATCH] for row in rows if row.get("in_history")]
        if not stored or self.history_audit is None or self._history_hidden():
            return own
        return self.history_audit.where(F.col(BATCH).isin(stored)).unionByName(own)

    def missed_batches(self) -> list[int]:
        """Logged batches that have not reached the summary, oldest first."""
        missed = self.batch_log().where(~F.coalesce("summarized", F.lit(False)) & F.col(BATCH).isNotNull())
        return sorted(row[BATCH] for row in missed.select(BATCH).collect())

    def summarize_missed(self) -> list[int]:
        """Add every logged batch that has not reached the summary; returns their ids."""
        missed = self.missed_batches()
        if missed:
            self.summarize_batches(missed)
        return missed

    def add_counts(self, batch_id: int, counts: DataFrame) -> int:
        """Add ``counts`` (summary rows) to the summary as those of batch ``batch_id``; returns their hits.

        Replaces earlier counts of the same batch, so repeating it never
        counts twice; days that only the earlier ones touched are rebuilt too.
        """
        return self._add_batch_counts(counts.withColumn(BATCH, F.lit(batch_id).cast("long")), [batch_id])[batch_id]

    def _add_batch_counts(self, counts: DataFrame, batch_ids: list[int]) -> dict[int, int]:
        self._refuse_folded(batch_ids)
        attempt = self.write_counts(counts)
        own = self._read_folders("delta", DELTA, [f"{self.path('delta')}/attempt={attempt}"])
        # One row per batch and day.
        per_day = own.groupBy(BATCH, "day").agg(F.sum("Hits").alias("hits")).collect()
        rows, logged = [], self.log_rows(batch_ids)
        for batch_id in batch_ids:
            row = logged.get(batch_id, {"in_history": False, BATCH: batch_id})
            days = sorted(r["day"] for r in per_day if r[BATCH] == batch_id)
            stale = sorted({*days, *(row.get("delta_days") or []), *(row.get("stale_days") or [])})
            rows.append(row | {"delta_days": days, "delta_attempt": attempt, "stale_days": stale, "summarized": False})
        self._write_logs(rows)
        stale = sorted({day for row in rows for day in row["stale_days"]})
        if stale:
            self._rebuild_days(stale)
        self._write_logs([row | {"stale_days": [], "summarized": True} for row in rows])
        return {b: sum(int(r["hits"] or 0) for r in per_day if r[BATCH] == b) for b in batch_ids}

    def write_counts(self, counts: DataFrame) -> str:
        """Store ``counts`` (summary rows with their batch) as a new attempt, which nothing reads yet; returns the attempt."""
        attempt = uuid.uuid4().hex
        dated = counts.select(*SUMMARY_COLUMNS, BATCH).withColumn("day", day_of("DateHour"))
        rebalance(dated, BATCH, "day").write.partitionBy(BATCH, "day").parquet(f"{self.path('delta')}/attempt={attempt}")
        return attempt

    def _open_counts(self, days: list[dt.date] | None = None) -> list[tuple[int, dt.date, str]]:
        """Batch, day and folder of all logged counts that the base lacks, of ``days`` or of all days.

        Taken from the batch log's record of the days each batch touched, so a
        rebuild lists only the folders it reads, not every batch ever stored.
        """
        log = self.batch_log().where("delta_attempt is not null")
        if self._current_layers()["horizon"] is not None:
            log = log.where(F.col(BATCH) >= self._current_layers()["horizon"])
        if days is not None:
            log = log.where(F.arrays_overlap("delta_days", F.array(*[F.lit(d) for d in days])))
        return [
            (r[BATCH], d, f"{self.path('delta')}/attempt={r['delta_attempt']}/{BATCH}={r[BATCH]}/day={d.isoformat()}")
            for r in log.select(BATCH, "delta_days", "delta_attempt").collect()
            for d in r["delta_days"]
            if days is None or d in days
        ]

    def _rebuild_days(self, days: list[dt.date]) -> None:
        """Rewrite the summary of ``days`` as the base's rows merged with all open counts."""
        counts = self._open_counts(days)
        stored = self._read_folders("delta", DELTA, [folder for _, _, folder in counts]).select(*SUMMARY_COLUMNS)
        base = self._base_summary(days)
        merged = merge_summary(base, stored).withColumn("day", day_of("DateHour"))
        # The write below replaces only days that have rows, so a day that lost its last counts is emptied first.
        for day in set(days) - {day for _, day, _ in counts}:
            self.spark.createDataFrame([], SUMMARY).write.mode("overwrite").parquet(f"{self.path('summary')}/day={day.isoformat()}")
        (
            rebalance(merged, "day")
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("day")
            .parquet(self.path("summary"))
        )

    def compact(self, horizon: int) -> None:
        """Add the counts of all batches below ``horizon`` to the base, so that rebuilds read few batches.

        Batches that have not reached the summary yet, and those after them, stay open. Only
        the days that receive counts are rewritten. New files count once the new row of
        ``layers`` is written, so a stop midway changes nothing. The summary stays the same.
        """
        layers = self._current_layers()
        horizon = min([horizon, *self.missed_batches()])
        if layers["horizon"] is not None and horizon <= layers["horizon"]:
            return
        folded = [(day, folder) for batch_id, day, folder in self._open_counts() if batch_id < horizon]
        days = {d["day"]: d["attempt"] for d in layers["days"]}
        if folded:
            counts = self._read_folders("delta", DELTA, [folder for _, folder in folded]).select(*SUMMARY_COLUMNS)
            days |= self._write_base(merge_summary(self._base_summary(sorted({day for day, _ in folded})), counts))
        self._write_layers(horizon, days)

    def _write_base(self, summary: DataFrame) -> dict[dt.date, str]:
        """Store ``summary`` by day as a new attempt; returns its days with the attempt."""
        attempt = uuid.uuid4().hex
        folder = f"{self.path('base')}/attempt={attempt}"
        rebalance(summary.withColumn("day", day_of("DateHour")), "day").write.partitionBy("day").parquet(folder)
        written = self.spark.read.schema(SUMMARY_DAYS).parquet(folder).select("day").distinct().collect()
        return {row["day"]: attempt for row in written}

    def _write_layers(self, horizon: int | None, days: dict[dt.date, str]) -> None:
        row = {
            "generation": self._current_state()["generation"],
            "horizon": horizon,
            "days": [{"day": day, "attempt": attempt} for day, attempt in days.items()],
            "version": self._current_layers()["version"] + 1,
        }
        self.spark.createDataFrame([row], LAYERS).drop("version").coalesce(1).write.parquet(f"{self.path('layers')}/version={row['version']}")
        self._layers = row

    def summary_layers(self) -> DataFrame:
        """The base, without a ``batch_id``, and the open counts of each batch."""
        base = self._base_summary().select(F.lit(None).cast("long").alias("batch_id"), *SUMMARY_COLUMNS)
        counts = self._read_folders("delta", DELTA, [folder for _, _, folder in self._open_counts()])
        return base.unionByName(counts.select(F.col(BATCH).alias("batch_id"), *SUMMARY_COLUMNS))

    def _refuse_folded(self, batch_ids: list[int]) -> None:
        horizon = self._current_layers()["horizon"]
        if horizon is not None and min(batch_ids) < horizon:
            raise ValueError(f"batch {min(batch_ids)} cannot be loaded again: counts below batch {horizon} are part of the base")

    # ---- step 3: purge -----------------------------------------------------

    def purge(
        self,
        current_batch_id: int,
        days_to_keep: int = 3,
        batches_per_day: int = BATCHES_PER_DAY,
        spare_unsummarized: bool = True,
    ) -> PurgeCounts:
        """Remove the raw batches below ``current - batches_per_day * days_to_keep``.

        Age is counted in batch ids only; NULL batch ids and the summary are
        never touched. With ``spare_unsummarized`` a batch whose counts have
        not reached the summary is kept. An imported batch's folder is emptied, unless it is archived;
        a history batch is marked as gone in the log, so it is no longer read.
        """
        cutoff = retention_cutoff(current_batch_id, days_to_keep, batches_per_day)
        b = F.col(BATCH)
        # A batch keeps its attempt in the log until its files are gone, so a stopped purge is finished by the next.
        due = self.batch_log().where(
            b.isNotNull() & (b < F.lit(cutoff)) & ((F.coalesce("rows_remaining", F.lit(0)) > 0) | F.col("audit_attempt").isNotNull())
        )
        if spare_unsummarized:
            due = due.where(F.coalesce("summarized", F.lit(False)))
        expired = [r.asDict() for r in due.collect()]
        empty = self.spark.createDataFrame([], StructType([f for f in AUDIT.fields if f.name != BATCH]))

        def empty_batch(batch_id: int) -> None:
            empty.write.mode("overwrite").parquet(self.batch_path("audit", batch_id))

        purged = 0
        for row in expired:
            n = int(row["rows_remaining"])
            purged += n
            row["rows_purged"] = int(row.get("rows_purged") or 0) + n
            row["rows_remaining"] = 0
            row["in_history"] = False
            if row.get("archive_attempt"):
                row["audit_attempt"] = None
        self._write_logs(expired)
        # Normally one batch expires per cycle; a catch-up purge empties many
        # folders, which are independent small jobs.
        own = [row for row in expired if row.get("audit_attempt")]
        with ThreadPoolExecutor(max_workers=PURGE_PARALLELISM) as pool:
            list(pool.map(empty_batch, [row[BATCH] for row in own]))
        self._write_logs([row | {"audit_attempt": None} for row in own])
        remaining = self.batch_log().agg(F.coalesce(F.sum("rows_remaining"), F.lit(0))).first()[0]
        return PurgeCounts(cutoff, purged, int(remaining))

    def purge_cycles(self, batch_ids: list[int], days_to_keep: int = 3, batches_per_day: int = BATCHES_PER_DAY) -> dict[int, PurgeCounts]:
        """Apply at once the purges that end the cycles of ``batch_ids``, which are logged, one after the other.

        Each batch's log row gets the counts of its own purge, as if the next
        cycles had not run yet. A batch that already has them keeps them.
        """
        logged = self.log_rows(batch_ids)
        new = [b for b in sorted(logged) if logged[b].get("cycle_rows_remaining") is None]
        # One row per batch that still has raw rows, which the purges keep few.
        others = self.batch_log().where("rows_remaining > 0").select(BATCH, "rows_remaining", "summarized").collect()
        left = {row[BATCH]: (row["rows_remaining"], row["summarized"]) for row in others if row[BATCH] not in new}
        found = {}
        for b in new:
            left[b] = (logged[b]["rows_remaining"], logged[b]["summarized"])
            cutoff = retention_cutoff(b + 1, days_to_keep, batches_per_day)
            due = [other for other, (_, summarized) in left.items() if other is not None and other < cutoff and summarized]
            purged = sum(left.pop(other)[0] for other in due)
            found[b] = PurgeCounts(cutoff, purged, sum(rows for rows, _ in left.values()))
        self._write_logs(
            [logged[b] | {"cycle_rows_purged": found[b].rows_purged, "cycle_rows_remaining": found[b].rows_remaining} for b in new]
        )
        self.purge(max(batch_ids) + 1, days_to_keep, batches_per_day)
        return found

    def cycle_report(self) -> DataFrame:
        """One row per finished or failed cycle: rows read, loaded, rejected, purged and left, and whether it reached the summary."""
        return self.batch_log().where("cycle_rows_remaining is not null").select(
            F.col(BATCH).alias("batch_id"),
            "rows_read",
            "rows_loaded",
            "rows_rejected",
            F.col("cycle_rows_purged").alias("rows_purged"),
            F.col("cycle_rows_remaining").alias("rows_remaining"),
            "first_id",
            "last_id",
            "first_start",
            "last_start",
            "summarized",
        )

    # ---- reset -------------------------------------------------------------

    def reset(self) -> None:
        """Empty the raw and summary tables; batch and row numbering restart at 1.

        The store's own tables are emptied and the history is hidden from then on. Streams
        must start with a fresh checkpoint afterwards.
        """
        self._log_cache.clear()
        self._layers = None
        empty = self.spark.createDataFrame
        self._write_state(True, "overwrite")
        for table, schema, parts in [
            ("audit", AUDIT, [BATCH]),
            ("rejects", REJECTS, [BATCH]),
            ("delta", DELTA, [BATCH, "day"]),
            ("summary", SUMMARY_DAYS, ["day"]),
            ("base", SUMMARY_DAYS, ["day"]),
            ("batch_log", LOG_CHANGES, [BATCH]),
        ]:
            empty([], schema).write.mode("overwrite").partitionBy(*parts).parquet(self.path(table))
