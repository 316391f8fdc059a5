"""Noise filters: admin databases, the monitoring server and the local instance.

All comparisons ignore case and trailing spaces and keep accents. Each filter is
a plain ``where`` on the scanned rows, so it runs inside the scan's code-generated
stage with no shuffle; the parameter values arrive as scalar subqueries.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from auditflow.functions.names import fold, fold_literal
from auditflow.functions.params import local_host, monitoring_host
from auditflow.schemas import SUMMARY_COLUMNS

# The audit tooling's own databases: the DBA admin database and the audit database.
ADMIN_DATABASES = ["_DBAAdmin", "Access_audit"]
# The instance's system databases.
SYSTEM_DATABASES = ["master", "model", "msdb", "tempdb"]


def exclude_databases(df: DataFrame, names: Sequence[str], column: str = "DatabaseName") -> DataFrame:
    """Drop rows whose database is one of ``names``."""
    folded = [fold_literal(n) for n in names]
    return df.where(~fold(column).isin(folded))


def exclude_admin_databases(df: DataFrame, names: Sequence[str] = ADMIN_DATABASES) -> DataFrame:
    """Drop rows of the administrative databases; kept rows are returned as stored."""
    return exclude_databases(df, names)


def exclude_monitoring_host(df: DataFrame, params: DataFrame, column: str = "HostName") -> DataFrame:
    """Drop rows sent by the monitoring server; empty when the parameter is missing."""
    return df.where(fold(column) != fold(monitoring_host(params)))


def exclude_local_host(df: DataFrame, params: DataFrame, column: str = "HostName") -> DataFrame:
    """Drop rows sent by the audited instance itself; empty when the parameter is missing."""
    return df.where(fold(column) != fold(local_host(params)))


def exclude_noise_hosts(df: DataFrame, params: DataFrame, column: str = "HostName") -> DataFrame:
    """Drop both the monitoring server and the local instance."""
    return exclude_local_host(exclude_monitoring_host(df, params, column), params, column)


def legit_actions(summary: DataFrame, params: DataFrame) -> DataFrame:
    """Summary rows without admin databases, the monitoring server and the local instance.

    Rows are returned as stored, with no aggregation.
    """
    kept = exclude_noise_hosts(exclude_admin_databases(summary), params)
    return kept.select(*SUMMARY_COLUMNS)


def noise_flags(df: DataFrame, params: DataFrame, column: str = "HostName") -> DataFrame:
    """Add boolean columns ``is_monitoring`` and ``is_local``; a missing parameter matches no host."""
    host = fold(column)
    return df.withColumn(
        "is_monitoring", F.coalesce(host == fold(monitoring_host(params)), F.lit(False))
    ).withColumn("is_local", F.coalesce(host == fold(local_host(params)), F.lit(False)))
