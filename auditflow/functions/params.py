"""Lookups into the configuration table.

A parameter is read as a scalar subquery: Spark runs it once, before the scan it
filters, and a missing row yields NULL. Comparing a host with NULL is never true,
so a missing host parameter empties every noise-filtered report, which is the
documented behaviour.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from auditflow.functions.names import fold, fold_literal, left

MONITORING_SERVER = "MonitoringServer"
SQL_INSTANCE_NAME = "SQLInstanceName"

# The parameters the collection job documents, in their documented order.
DOCUMENTED_PARAMETERS = [
    "Transaction_Audit_path",
    "MaxFileSizeMB",
    "MaxFileCount",
    "SQLInstanceName",
    "MonitoringServer",
]
# Parameters that must hold a whole number of at least 1.
COUNT_PARAMETERS = ["MaxFileSizeMB", "MaxFileCount"]


def param_value(params: DataFrame, name: str) -> Column:
    """Value of parameter ``name`` (name compared ignoring case and trailing spaces)."""
    return (
        params.where(fold("paramName") == F.lit(fold_literal(name)))
        .agg(F.max("paramValue").alias("v"))
        .scalar()
    )


def monitoring_host(params: DataFrame) -> Column:
    """The monitoring server's host name."""
    return param_value(params, MONITORING_SERVER)


def local_host(params: DataFrame) -> Column:
    """The audited instance's own host name, cut to 100 code points."""
    return left(param_value(params, SQL_INSTANCE_NAME), 100)
