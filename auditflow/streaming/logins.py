"""What logins do, kept current from the trace stream: their sessions, and what surrounds rejected rows.

Neither uses a watermark: a late row changes the past however late it is, and a row from a wrong clock ends nothing
else. Each micro-batch stores its rows, counted, by day and epoch. Sessions of the days they touch are then rebuilt
from what all epochs stored there; the context of rejected rows is worked out when it is read. A replayed epoch
replaces its own rows, so stops and restarts change nothing.
"""

from __future__ import annotations

import datetime as dt

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from auditflow.functions.names import day_of, fold, left
from auditflow.functions.session import rebalance
from auditflow.operators.capture import cycle_hour, loadable_events, quarantine
from auditflow.operators.context import CONTEXT_MINUTES, MEASURES, context_of
from auditflow.operators.sessions import GAP_MINUTES, PIECE, joined_sessions, session_pieces
from auditflow.operators.sweeps import micros_of
from auditflow.schemas import AUDIT_WIDTHS, TRACE_EVENTS
from auditflow.streaming.ingest import HOURLY, start_stream, without_statements

Days = list[dt.date | None]


class DayTable:
    """Rows by ``day``, and by ``epoch`` if each epoch has rows of its own there."""

    def __init__(self, spark: SparkSession, folder: str, schema: str, by_epoch: bool = False):
        self.spark, self.folder = spark, folder
        self.parts = ["day", "epoch"] if by_epoch else ["day"]
        self.schema = f"{schema}, epoch long" if by_epoch else schema

    def write(self, rows: DataFrame) -> None:
        """Replace the days, or the epoch's part of them, that ``rows`` has."""
        writer = rebalance(rows, "day").write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
        writer.partitionBy(*self.parts).parquet(self.folder)

    def read(self, days: Days | None = None) -> DataFrame:
        try:
            rows = self.spark.read.schema(self.schema).parquet(self.folder)
        except AnalysisException as exc:
            if "PATH_NOT_FOUND" not in str(exc):
                raise
            rows = self.spark.createDataFrame([], self.schema)
        if days is None:
            return rows
        return rows.where(F.col("day").isin([day for day in days if day is not None]) | (F.col("day").isNull() & F.lit(None in days)))

    def days_of(self, epoch: int) -> Days:
        return [row["day"] for row in self.read().where(F.col("epoch") == epoch).select("day").distinct().collect()]


class LoginSessions:
    """Sessions of each login, stored by day as they are known so far."""

    def __init__(self, spark: SparkSession, root: str, minutes: int = GAP_MINUTES):
        self.minutes = minutes
        self.pieces = DayTable(spark, f"{root}/pieces", f"{PIECE}, read_until timestamp_ntz", by_epoch=True)
        self.stored = DayTable(spark, f"{root}/sessions", PIECE)

    def add(self, epoch: int, trace: DataFrame) -> None:
        # The clock is that of the trace files, which no wrong StartTime moves.
        clock = trace.select("TraceFile").distinct().agg((F.max(cycle_hour()) + F.make_dt_interval(hours=F.lit(1))).alias("read_until")).first()[0]
        until = F.lit(clock and clock.isoformat(sep=" ")).cast("timestamp_ntz")
        self.pieces.write(session_pieces(loadable_events(trace), self.minutes).withColumns({"read_until": until, "epoch": F.lit(epoch).cast("long")}))
        days = self.pieces.days_of(epoch)
        if days:
            self.stored.write(joined_sessions(self.pieces.read(days), self.minutes, within=("login", "day")))

    def table(self) -> DataFrame:
        """All sessions so far, those that still go on included; the parts of one that runs past midnight are joined."""
        whole = joined_sessions(self.stored.read(), self.minutes)
        return whole.select("LoginName", "session_start", "session_end", "events", *[F.size(name).cast("long").alias(name) for name in ("databases", "hosts")])

    def ended(self) -> DataFrame:
        """Sessions that were over when the newest trace file read so far was closed."""
        clock = self.pieces.read().agg(F.max("read_until")).scalar()
        return self.table().where(F.col("session_end") + F.make_dt_interval(mins=F.lit(self.minutes)) <= clock)


def stream_login_sessions(
    trace: DataFrame, root: str, checkpoint: str, minutes: int = GAP_MINUTES, drain: bool = True, interval: str = HOURLY
) -> tuple[StreamingQuery, LoginSessions]:
    """Keep the sessions of all logins current from loadable trace rows."""
    sessions = LoginSessions(trace.sparkSession, root, minutes)
    return start_stream(without_statements(trace).writeStream.foreachBatch(lambda batch, epoch: sessions.add(int(epoch), batch)), checkpoint, drain, interval), sessions


REJECT_COLUMNS = ["EventClass", "LoginName", "HostName", "StartTime", "DatabaseName", "TraceFile", "reason"]
REJECT = ", ".join(f"{name} {TRACE_EVENTS[name].dataType.simpleString()}" for name in REJECT_COLUMNS[:-1]) + ", reason string, day date"


class RejectsInContext:
    """Rows that an import would not load, each with what its login did within ``minutes`` (less than a day).

    Micro-batches store rejected rows and counted uses. The context is worked out when it is read, once for all of
    them, since any later file may add to it.
    """

    def __init__(self, spark: SparkSession, root: str, minutes: int = CONTEXT_MINUTES):
        self.minutes = minutes
        self.rejects = DayTable(spark, f"{root}/rejects", REJECT, by_epoch=True)
        self.uses = DayTable(spark, f"{root}/uses", "login string, at long, database string, events long, day date", by_epoch=True)

    def add(self, epoch: int, trace: DataFrame) -> None:
        day, number = day_of("StartTime").alias("day"), F.lit(epoch).cast("long").alias("epoch")
        self.rejects.write(quarantine(trace).select(*REJECT_COLUMNS, day, number))
        keys = [fold("LoginName").alias("login"), micros_of(F.col("StartTime")).alias("at"), fold("DatabaseName").alias("database")]
        uses = loadable_events(trace).where(fold("LoginName") != "").groupBy(day, *keys).agg(F.count("*").alias("events"))
        self.uses.write(uses.withColumn("epoch", number))

    def table(self, days: Days | None = None) -> DataFrame:
        """One row per rejected row so far, of ``days`` or of all, with its context as it is known now."""
        keyed = self.rejects.read(days).withColumns({"login": fold(left("LoginName", AUDIT_WIDTHS["LoginName"])), "at": micros_of(F.col("StartTime"))})
        moments = keyed.where("login != '' and at is not null").select("login", "at").distinct()
        # A use just after midnight is context of the day before, and the other way round.
        found = context_of(moments, self.uses.read(None if days is None else near(days)), self.minutes)
        counts = [F.coalesce(name, F.lit(0)).alias(name) for name in MEASURES]
        return keyed.join(found, ["login", "at"], "left").select(*REJECT_COLUMNS, *counts)


def near(days: Days) -> Days:
    """``days`` and those right before and after; a missing day has no neighbours."""
    return sorted({day + dt.timedelta(days=step) for day in days if day is not None for step in (-1, 0, 1)})


def stream_rejects_in_context(
    trace: DataFrame, root: str, checkpoint: str, minutes: int = CONTEXT_MINUTES, drain: bool = True, interval: str = HOURLY
) -> tuple[StreamingQuery, RejectsInContext]:
    """Quarantine every trace row an import would not load, with the loaded rows of its login around it."""
    context = RejectsInContext(trace.sparkSession, root, minutes)
    return start_stream(without_statements(trace).writeStream.foreachBatch(lambda batch, epoch: context.add(int(epoch), batch)), checkpoint, drain, interval), context
