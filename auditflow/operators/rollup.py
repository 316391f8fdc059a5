"""Hourly counting at summary grain and the additive summary merge.

The summary key is the hour plus four names. Names compare ignoring case and
trailing spaces, so counting and merging group on the folded names and show the
smallest spelling (``fold_group``). The merge is one aggregate over the union of
the stored rows and the new counts: a key present on both sides adds its hits,
a key on one side passes through, and nothing is ever counted twice.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from auditflow.functions.grouping import fold_count, fold_stored
from auditflow.functions.names import hour_bucket, left, summary_application, summary_login
from auditflow.schemas import NAME_COLUMNS, SUMMARY_COLUMNS, SUMMARY_WIDTHS


def latest_batch(audit: DataFrame, batch_id: int) -> DataFrame:
    """Raw rows of one import batch; NULL batch ids never match.

    On the stored audit table the batch id is the partition column, so this
    predicate prunes every other batch's files.
    """
    return audit.where(F.col("TraceCollectBatchID") == F.lit(batch_id).cast("long"))


def conform_summary_keys(audit: DataFrame) -> DataFrame:
    """Raw audit rows with names in the summary's key form.

    NULL applications and logins become ''; logins keep their last 40 code
    points; databases, hosts and applications are cut to the summary widths.
    """
    return audit.select(
        "ID",
        left("HostName", SUMMARY_WIDTHS["HostName"]).alias("HostName"),
        summary_application().alias("ApplicationName"),
        summary_login().alias("LoginName"),
        "StartTime",
        left("DatabaseName", SUMMARY_WIDTHS["DatabaseName"]).alias("DatabaseName"),
        "DatabaseID",
        "TextData",
        "TraceCollectBatchID",
    )


def summary_grain(events: DataFrame, cut_host: bool = True, keep: Sequence[str] = ()) -> DataFrame:
    """Hour bucket plus the four names in key form and the columns ``keep``, one row per event.

    ``cut_host=False`` keeps hosts whole, for events that never pass the load's
    host-width check.
    """
    host = left("HostName", SUMMARY_WIDTHS["HostName"]) if cut_host else F.col("HostName")
    return events.select(
        hour_bucket("StartTime").alias("DateHour"),
        left("DatabaseName", SUMMARY_WIDTHS["DatabaseName"]).alias("DatabaseName"),
        host.alias("HostName"),
        summary_login().alias("LoginName"),
        summary_application().alias("ApplicationName"),
        *keep,
    )


def rollup_events(events: DataFrame, cut_host: bool = True) -> DataFrame:
    """Count events per hour and folded names; ``Hits`` is a 64-bit row count."""
    return fold_count(summary_grain(events, cut_host), NAME_COLUMNS, keys=["DateHour"], out="Hits").select(
        *SUMMARY_COLUMNS
    )


def rollup_batches(audit: DataFrame) -> DataFrame:
    """Each import batch's rows counted at summary grain; rows without a batch are left out."""
    stamped = audit.where(F.col("TraceCollectBatchID").isNotNull())
    grain = summary_grain(stamped, keep=["TraceCollectBatchID"])
    return fold_count(grain, NAME_COLUMNS, keys=["TraceCollectBatchID", "DateHour"], out="Hits").select(
        *SUMMARY_COLUMNS, "TraceCollectBatchID"
    )


def hourly_rollup(audit: DataFrame, batch_id: int) -> DataFrame:
    """One import batch's rows counted at summary grain, with no noise filter."""
    return rollup_events(latest_batch(audit, batch_id))


def rollup_retained_audit(audit: DataFrame) -> DataFrame:
    """Every retained raw row counted at summary grain, any batch, NULL batch included."""
    return rollup_events(audit)


def merge_summary(summary: DataFrame, delta: DataFrame) -> DataFrame:
    """Additive upsert of ``delta`` into ``summary`` on the folded five-part key.

    Matching keys add their hits, new keys are inserted and other stored rows
    stay. Merged rows show the smallest spelling among both sides. The result
    does not depend on the order or grouping of merged deltas.
    """
    both = summary.select(*SUMMARY_COLUMNS).unionByName(delta.select(*SUMMARY_COLUMNS))
    # Both sides are counted already, so there is little to add up before the rows of a key meet.
    return fold_stored(both, NAME_COLUMNS, keys=["DateHour"], measure="Hits").select(*SUMMARY_COLUMNS)


def live_hourly_calls(events: DataFrame) -> DataFrame:
    """Calls per hour and folded names straight from raw rows.

    Unlike the summary grain, logins are not cut and NULL names stay NULL, a
    group of their own distinct from ''.
    """
    grain = events.select(
        hour_bucket("StartTime").alias("Hour"),
        "DatabaseName",
        "HostName",
        "LoginName",
        "ApplicationName",
    )
    return fold_count(grain, NAME_COLUMNS, keys=["Hour"], out="Calls").select(
        "Hour", *NAME_COLUMNS, "Calls"
    )

