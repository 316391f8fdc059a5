"""Data-quality checks and load accounting.

These jobs never change a table; they report on one: constraint breaks of the
summary, names stored in several spellings, repeated trace rows, parameter
validity, per-file load accounting, late data, the retention preview and the
reconciliation of the summary against the raw rows.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from auditflow.functions.grouping import fold_group
from auditflow.functions.names import day_of, fold, hour_bucket, summary_login, ts_literal
from auditflow.functions.params import COUNT_PARAMETERS, DOCUMENTED_PARAMETERS
from auditflow.operators.capture import HOST_TOO_LONG, cycle_hour, load_reason
from auditflow.operators.noise import ADMIN_DATABASES, exclude_databases, exclude_noise_hosts
from auditflow.operators.rollup import rollup_events
from auditflow.operators.usage import hour_index
from auditflow.schemas import NAME_COLUMNS, SUMMARY_COLUMNS, SUMMARY_WIDTHS, TRACE_COLUMNS

# Batches kept per day of retention: one import per hour.
BATCHES_PER_DAY = 24


def check_summary_constraints(summary: DataFrame) -> DataFrame:
    """Summary rows that break a table constraint, one row per row and rule.

    Rules: ``null_value`` (any column NULL), ``too_wide`` (a name over its
    width) and ``duplicate_key`` (another row has the same folded key; every
    row of such a group is listed). Duplicate keys are found by a count that
    combines on the map side and joined back, so even a key repeated in a
    third of all rows never gathers those rows in one task; the list of
    duplicate keys is normally empty or tiny and is broadcast at run time.
    """
    keys = ["__k_hour", *[f"__k_{c}" for c in NAME_COLUMNS]]
    keyed = summary.select(
        *SUMMARY_COLUMNS,
        F.col("DateHour").alias("__k_hour"),
        *[fold(c).alias(f"__k_{c}") for c in NAME_COLUMNS],
    )
    repeated = keyed.groupBy(*keys).agg(F.count(F.lit(1)).alias("__n")).where(F.col("__n") > 1)
    flagged = keyed.join(repeated, keys, "left")
    nulls = F.greatest(*[F.col(c).isNull() for c in SUMMARY_COLUMNS])
    wide = F.greatest(*[F.char_length(c) > w for c, w in SUMMARY_WIDTHS.items()])
    dup = F.col("__n").isNotNull()
    rules = [("null_value", nulls), ("too_wide", F.coalesce(wide, F.lit(False))), ("duplicate_key", dup)]
    reasons = F.filter(F.array(*[F.when(c, F.lit(code)) for code, c in rules]), lambda r: r.isNotNull())
    return flagged.select(*SUMMARY_COLUMNS, F.explode(reasons).alias("reason"))


def _variants(df: DataFrame, table: str, columns: Sequence[str]) -> DataFrame:
    """Spelling groups of every name column of one table, from a single scan."""
    cells = df.select(
        F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("v")) for c in columns])).alias("cell")
    ).select("cell.column_name", "cell.v")
    per_spelling = cells.where(F.col("v").isNotNull()).groupBy("column_name", "v").agg(F.count(F.lit(1)).alias("n"))
    return (
        per_spelling.groupBy("column_name", fold("v").alias("folded"))
        .agg(F.sort_array(F.collect_list("v")).alias("spellings"), F.sum("n").cast("long").alias("rows"))
        .where(F.size("spellings") >= 2)
        .select(F.lit(table).alias("table_name"), "column_name", "folded", "spellings", "rows")
    )


def name_spelling_variants(tables: dict[str, DataFrame], columns: Sequence[str] = NAME_COLUMNS) -> DataFrame:
    """Names stored in two or more spellings that compare equal, per table and column.

    Each table is scanned once, its name columns unpivoted into cells. Distinct
    spellings come from a map-side-combined count per exact value; only then
    are the few spellings of one folded name collected into a sorted list.
    """
    parts = [_variants(df, table, columns) for table, df in tables.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def duplicate_trace_events(trace: DataFrame) -> DataFrame:
    """Trace rows identical in all ten columns (NULL equals NULL), with their count.

    Rows are counted by a hash first, so that only those whose hash occurs again are held with their texts.
    """
    hashed = trace.withColumn("__hash", F.xxhash64(*TRACE_COLUMNS))
    again = hashed.groupBy("__hash").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("__hash")
    return (
        hashed.join(again.hint("shuffle_hash"), "__hash", "left_semi")
        .groupBy(*TRACE_COLUMNS)
        .agg(F.count(F.lit(1)).cast("long").alias("copies"))
        .where(F.col("copies") > 1)
    )


def param_check(params: DataFrame) -> DataFrame:
    """One row per documented parameter: present, its value and whether it is usable."""
    spark = params.sparkSession
    documented = spark.createDataFrame(
        [(i, name) for i, name in enumerate(DOCUMENTED_PARAMETERS)], "pos int, paramName string"
    )
    values = params.groupBy(F.lower("paramName").alias("k")).agg(F.max("paramValue").alias("paramValue"))
    joined = documented.join(values, F.lower(documented["paramName"]) == values["k"], "left")
    trimmed = F.trim(F.col("paramValue"))
    whole = trimmed.rlike(r"^\+?[0-9]+$") & (F.expr("try_cast(trim(paramValue) AS DECIMAL(38,0))") >= 1)
    is_count = F.col("paramName").isin(COUNT_PARAMETERS)
    present = F.col("k").isNotNull()
    valid = present & (F.length(trimmed) > 0) & F.when(is_count, F.coalesce(whole, F.lit(False))).otherwise(True)
    return joined.orderBy("pos").select(
        "paramName",
        present.alias("present"),
        "paramValue",
        F.coalesce(valid, F.lit(False)).alias("valid"),
    )


def trace_file_inventory(trace: DataFrame) -> DataFrame:
    """Per trace file: rows read, loaded, rejected and filtered, time range and late rows."""
    reason = load_reason()
    flagged = trace.select(
        "TraceFile",
        "StartTime",
        reason.alias("reason"),
        (F.col("StartTime") < cycle_hour("TraceFile")).alias("late"),
    )
    one = F.lit(1).cast("long")
    out = flagged.groupBy("TraceFile").agg(
        F.count(F.lit(1)).cast("long").alias("rows_read"),
        F.sum(F.when(F.col("reason").isNull(), one).otherwise(0)).cast("long").alias("rows_loaded"),
        F.sum(F.when(F.col("reason") == HOST_TOO_LONG, one).otherwise(0)).cast("long").alias("rows_rejected"),
        F.min("StartTime").alias("first_start"),
        F.max("StartTime").alias("last_start"),
        F.sum(F.when(F.col("late"), one).otherwise(0)).cast("long").alias("late_rows"),
    )
    return out.select(
        "TraceFile",
        "rows_read",
        "rows_loaded",
        "rows_rejected",
        (F.col("rows_read") - F.col("rows_loaded") - F.col("rows_rejected")).alias("rows_filtered"),
        "first_start",
        "last_start",
        "late_rows",
    )


def late_trace_events(loaded: DataFrame) -> DataFrame:
    """Per cycle hour and earlier event hour: how many loaded rows reach back, and how far.

    ``loaded`` holds rows an import would load, with ``TraceFile`` kept.
    """
    rows = loaded.select(cycle_hour("TraceFile").alias("cycle_hour"), hour_bucket("StartTime").alias("event_hour"))
    late = rows.where(F.col("event_hour") < F.col("cycle_hour"))
    lag = hour_index("cycle_hour") - hour_index("event_hour")
    return (
        late.groupBy("cycle_hour", "event_hour")
        .agg(F.count(F.lit(1)).cast("long").alias("rows"))
        .select("cycle_hour", "event_hour", lag.cast("long").alias("lag_hours"), "rows")
    )


def retention_cutoff(current_batch_id: int, days_to_keep: int, batches_per_day: int = BATCHES_PER_DAY) -> int:
    """Smallest batch id the purge keeps: ``current - batches_per_day * days``."""
    return int(current_batch_id) - int(batches_per_day) * int(days_to_keep)


def batch_counts(audit: DataFrame) -> DataFrame:
    """Per import batch (NULL ids together): rows, ID range and StartTime range."""
    return audit.groupBy(F.col("TraceCollectBatchID").alias("batch_id")).agg(
        F.count(F.lit(1)).cast("long").alias("rows"),
        F.min("ID").alias("first_id"),
        F.max("ID").alias("last_id"),
        F.min("StartTime").alias("first_start"),
        F.max("StartTime").alias("last_start"),
    )


def purge_preview(
    audit: DataFrame, current_batch_id: int, days_to_keep: int, batches_per_day: int = BATCHES_PER_DAY
) -> DataFrame:
    """Per batch: row count and whether the purge would delete it; nothing is deleted.

    Only the partition column and row counts are needed, so on the stored table
    the scan reads no data columns.
    """
    cutoff = retention_cutoff(current_batch_id, days_to_keep, batches_per_day)
    counts = audit.groupBy(F.col("TraceCollectBatchID").alias("batch_id")).agg(
        F.count(F.lit(1)).cast("long").alias("rows")
    )
    expired = F.coalesce(F.col("batch_id") < F.lit(cutoff), F.lit(False))
    return counts.select("batch_id", "rows", expired.alias("expired"))


def retained_after_purge(
    audit: DataFrame, current_batch_id: int, days_to_keep: int, batches_per_day: int = BATCHES_PER_DAY
) -> DataFrame:
    """Rows a purge keeps: batch id at or above the cutoff, and every NULL batch id."""
    cutoff = retention_cutoff(current_batch_id, days_to_keep, batches_per_day)
    b = F.col("TraceCollectBatchID")
    return audit.where(b.isNull() | (b >= F.lit(cutoff)))


def statement_search(
    audit: DataFrame,
    term: str,
    start: dt.datetime | None = None,
    end: dt.datetime | None = None,
) -> DataFrame:
    """Raw rows whose statement text contains ``term``, ignoring case, in a StartTime range."""
    cond: Column = F.lower("TextData").contains(F.lower(F.lit(term)))
    if start is not None:
        cond = cond & (F.col("StartTime") >= ts_literal(start))
    if end is not None:
        cond = cond & (F.col("StartTime") <= ts_literal(end))
    return audit.where(F.coalesce(cond, F.lit(False)))


def summary_audit_reconciliation(audit: DataFrame, summary: DataFrame) -> DataFrame:
    """Keys whose stored hits fall below what the batch-stamped raw rows prove."""
    proven = rollup_events(audit.where(F.col("TraceCollectBatchID").isNotNull())).select(
        *SUMMARY_COLUMNS[:-1], F.col("Hits").alias("a"), F.lit(0).cast("long").alias("s")
    )
    stored = summary.select(*SUMMARY_COLUMNS[:-1], F.lit(0).cast("long").alias("a"), F.col("Hits").alias("s"))
    both = fold_group(
        proven.unionByName(stored),
        NAME_COLUMNS,
        keys=["DateHour"],
        pre=[F.sum("a").alias("a"), F.sum("s").alias("s")],
        post=[F.sum("a").cast("long").alias("audit_hits"), F.sum("s").cast("long").alias("summary_hits")],
    )
    return both.where((F.col("audit_hits") > 0) & (F.col("summary_hits") < F.col("audit_hits"))).select(
        *SUMMARY_COLUMNS[:-1], "audit_hits", "summary_hits"
    )


def new_access_pairs(loaded: DataFrame, summary: DataFrame, params: DataFrame) -> DataFrame:
    """Login and database pairs of loaded trace rows that the summary has never seen.

    Noise hosts and admin databases are left out; logins take summary form. The
    history side is the distinct folded pairs of the summary, an aggregate of
    bounded size, joined with a left anti join.
    """
    rows = exclude_databases(exclude_noise_hosts(loaded, params), ADMIN_DATABASES).withColumn(
        "LoginName", summary_login("LoginName")
    )
    seen = (
        summary.select("LoginName", "DatabaseName")
        .distinct()
        .select(fold("LoginName").alias("lk"), fold("DatabaseName").alias("dk"))
        .distinct()
    )
    pairs = fold_group(
        rows,
        ["LoginName", "DatabaseName"],
        carry=["HostName"],
        pre=[F.min("StartTime").alias("f"), F.count(F.lit(1)).alias("n")],
        post=[
            F.min("f").alias("first_seen"),
            F.sum("n").cast("long").alias("events"),
            F.count_distinct(fold("HostName")).cast("long").alias("hosts"),
        ],
    )
    fresh = pairs.join(
        seen, (fold(pairs["LoginName"]) == seen["lk"]) & (fold(pairs["DatabaseName"]) == seen["dk"]), "left_anti"
    )
    return fresh.select("LoginName", "DatabaseName", "first_seen", "events", "hosts")



def login_new_hosts(loaded: DataFrame, summary: DataFrame, params: DataFrame) -> DataFrame:
    """Logins of loaded trace rows seen from a host the summary never saw them use.

    Noise hosts and admin databases are left out and logins take summary form,
    as for new database pairs. A login new to the summary altogether is listed
    with each of its hosts.
    """
    rows = exclude_databases(exclude_noise_hosts(loaded, params), ADMIN_DATABASES).withColumn(
        "LoginName", summary_login("LoginName")
    )
    seen = (
        summary.select("LoginName", "HostName")
        .distinct()
        .select(fold("LoginName").alias("lk"), fold("HostName").alias("hk"))
        .distinct()
    )
    pairs = fold_group(
        rows,
        ["LoginName", "HostName"],
        carry=["DatabaseName"],
        pre=[F.min("StartTime").alias("f"), F.count(F.lit(1)).alias("n")],
        post=[
            F.min("f").alias("first_seen"),
            F.sum("n").cast("long").alias("events"),
            F.count_distinct(fold("DatabaseName")).cast("long").alias("databases"),
        ],
    )
    fresh = pairs.join(
        seen, (fold(pairs["LoginName"]) == seen["lk"]) & (fold(pairs["HostName"]) == seen["hk"]), "left_anti"
    )
    return fresh.select("LoginName", "HostName", "first_seen", "events", "databases")


def collection_gaps(summary: DataFrame) -> DataFrame:
    """Stretches of hours without any summary row between two hours that have some.

    A gap marks collection cycles that loaded nothing, for example while the
    trace was stopped: ``first_hour`` and ``last_hour`` are its first and last empty
    hour, ``hours`` its length. Only the distinct hours are put in line, one row per
    hour of history, and a far-future hour gives one long gap.
    """
    hours = summary.select("DateHour").distinct()
    following = hours.select("DateHour", F.lead("DateHour").over(Window.orderBy("DateHour")).alias("next"))
    gap = hour_index("next") - hour_index("DateHour") - 1
    hour = F.expr("INTERVAL 1 HOUR")
    return following.where(gap > 0).select(
        (F.col("DateHour") + hour).alias("first_hour"),
        (F.col("next") - hour).alias("last_hour"),
        gap.cast("long").alias("hours"),
    )


def reject_reasons_by_cycle(trace: DataFrame) -> DataFrame:
    """Per cycle hour and first failed rule: trace rows an import would not load.

    Shows how filtering and quarantine evolve from cycle to cycle; one
    aggregate over the classified rows, combined on the map side.
    """
    classified = trace.select(cycle_hour("TraceFile").alias("cycle_hour"), load_reason().alias("reason"))
    return (
        classified.where(F.col("reason").isNotNull())
        .groupBy("cycle_hour", "reason")
        .agg(F.count(F.lit(1)).cast("long").alias("rows"))
    )
