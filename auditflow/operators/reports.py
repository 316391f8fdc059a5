"""The audit's reports: live hourly calls, dormant databases and database trends.

Catalog-driven reports join the small database catalog to the large hourly
summary. The planner broadcasts a catalog that is small enough, and then no summary
row is shuffled.

The trend reports keep a summary row when its hour lies in the range or equals
the end, and give a database with no history at all one placeholder row. That
rule is evaluated as two pushed-down parts instead of one filter after an outer
join: the in-range rows (filtered right after the scan, which reads the whole history) and
the catalog rows with no summary row at any time (an anti join on the distinct
folded names, a single-column scan).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from auditflow.functions.names import day_of, fold, fold_literal, ts_literal
from auditflow.operators.noise import SYSTEM_DATABASES, exclude_noise_hosts
from auditflow.operators.rollup import live_hourly_calls
from auditflow.schemas import SUMMARY_COLUMNS

# State code of an offline database.
OFFLINE_STATE = 6
# Text format of a trend day: month/day/two-digit year.
TREND_DATE_FORMAT = "MM/dd/yy"


def live_transaction_summary(audit: DataFrame, params: DataFrame) -> DataFrame:
    """Hourly calls from every retained raw row without the monitoring and local hosts.

    Admin databases stay, logins are not cut, and NULL names form their own groups.
    """
    return live_hourly_calls(exclude_noise_hosts(audit, params))


def summary_database_keys(summary: DataFrame) -> DataFrame:
    """Distinct folded database names of the summary, as ``db_key``."""
    return summary.select(fold("DatabaseName").alias("db_key")).distinct()


def dormant_databases(catalog: DataFrame, summary: DataFrame) -> DataFrame:
    """Non-system catalog databases with no summary row at any time.

    Every summary row counts as activity, monitoring and admin rows included.
    Offline databases are marked in the name.
    """
    system = [fold_literal(n) for n in SYSTEM_DATABASES]
    candidates = catalog.where(~fold("name").isin(system))
    dormant = candidates.join(
        summary_database_keys(summary), fold(candidates["name"]) == F.col("db_key"), "left_anti"
    )
    label = F.when(
        F.col("state") == OFFLINE_STATE, F.concat(F.col("name"), F.lit(" (offline)"))
    ).otherwise(F.col("name"))
    return dormant.select(label.alias("Name"), F.col("state").cast("int").alias("state"))


def catalog_rows(catalog: DataFrame, database_name: str | None = None) -> DataFrame:
    """Catalog rows, optionally only those named ``database_name`` (folded compare)."""
    if database_name is None:
        return catalog
    return catalog.where(fold("name") == F.lit(fold_literal(database_name)))


def catalog_activity(
    catalog: DataFrame,
    summary: DataFrame,
    start: dt.datetime | str | None,
    end: dt.datetime | str | None,
    database_name: str | None,
) -> DataFrame:
    """Catalog databases joined to their summary rows inside ``[start, end]``.

    A summary row is kept when its hour lies between ``start`` and ``end`` or
    equals ``end``. A catalog database with no summary row at any time yields one
    row with NULL summary columns, kept only when ``end`` is not NULL; one with
    history only outside the range yields nothing. ``database_name=None``
    reports every catalog database.
    """
    start_c, end_c = ts_literal(start), ts_literal(end)
    cat = catalog_rows(catalog, database_name).select("name")
    in_range = summary.where(
        F.col("DateHour").between(start_c, end_c) | (F.col("DateHour") == end_c)
    ).select(*SUMMARY_COLUMNS)
    matched = in_range.join(cat, fold(in_range["DatabaseName"]) == fold(cat["name"]), "inner").select(
        "name", *SUMMARY_COLUMNS
    )
    no_history = cat.join(
        summary_database_keys(summary), fold(cat["name"]) == F.col("db_key"), "left_anti"
    ).where(end_c.isNotNull())
    placeholders = no_history.select(
        "name",
        *[F.lit(None).cast(summary.schema[c].dataType).alias(c) for c in SUMMARY_COLUMNS],
    )
    return matched.unionByName(placeholders)


def database_trends(
    catalog: DataFrame,
    summary: DataFrame,
    start: dt.datetime | str | None,
    end: dt.datetime | str | None,
    database_name: str | None,
) -> DataFrame:
    """Daily hit totals of catalog databases over a range, as ``MM/dd/yy`` text.

    Grouped by the catalog spelling and day text; the placeholder row of a
    database without history has NULL ``FixedDate`` and ``Hits``. No host filter
    and no gap filling.
    """
    rows = catalog_activity(catalog, summary, start, end, database_name)
    fixed = F.date_format(day_of("DateHour"), TREND_DATE_FORMAT)
    return (
        rows.groupBy(F.col("name").alias("DatabaseName"), fixed.alias("FixedDate"))
        .agg(F.sum("Hits").cast("long").alias("Hits"))
        .select("DatabaseName", "FixedDate", "Hits")
    )


def database_trends_hourly(
    catalog: DataFrame,
    summary: DataFrame,
    start: dt.datetime | str | None,
    end: dt.datetime | str | None,
    database_name: str | None,
) -> DataFrame:
    """Hourly hit totals of catalog databases over a range, over all hosts and logins."""
    rows = catalog_activity(catalog, summary, start, end, database_name)
    return (
        rows.groupBy(F.col("name").alias("DatabaseName"), "DateHour")
        .agg(F.sum("Hits").cast("long").alias("Hits"))
        .select("DatabaseName", "DateHour", "Hits")
    )

