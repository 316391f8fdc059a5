"""Different logins of each database over the last days, from one small digest per database and day.

A digest estimates how many different logins it has seen, and digests of several days join without counting a login
twice. A new day is added from its own rows alone.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from auditflow.functions.names import day_of, fold
from auditflow.functions.session import rebalance
from auditflow.operators.approx import HLL_LG_CONFIG_K

SHORT_DAYS, LONG_DAYS = 7, 30


def login_digests(legit: DataFrame) -> DataFrame:
    """``day``, ``database`` in comparison form, its smallest spelling that day and the ``digest`` of its logins."""
    # A sketch passes over empty texts, but the empty login counts as one.
    login = F.concat(F.lit("="), fold("LoginName"))
    rows = legit.groupBy(day_of("DateHour").alias("day"), "DatabaseName").agg(F.hll_sketch_agg(login, HLL_LG_CONFIG_K).alias("digest"))
    return rows.groupBy("day", fold("DatabaseName").alias("database")).agg(F.min("DatabaseName").alias("DatabaseName"), F.hll_union_agg("digest").alias("digest"))


def store_digests(legit: DataFrame, folder: str) -> None:
    """Write the digests of all days in ``legit``; days stored before are replaced, others stay."""
    writer = rebalance(login_digests(legit), "day").write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
    writer.partitionBy("day").parquet(folder)


def trailing_active_logins(digests: DataFrame) -> DataFrame:
    """Estimates of different logins in the 7 and 30 days up to each ``day``, for every database used in the 30.

    Days after the last one stored are not reported.
    """
    last = digests.agg(F.max("day")).scalar()
    reach = F.sequence("day", F.least(F.date_add("day", LONG_DAYS - 1), last))
    seen = digests.select("database", "digest", F.col("day").alias("used"), F.explode(reach).alias("day"))

    def estimate(digest: Column) -> Column:
        return F.coalesce(F.hll_sketch_estimate(F.hll_union_agg(digest)), F.lit(0)).cast("double")

    recent = F.when(F.date_diff("day", "used") < SHORT_DAYS, F.col("digest"))
    counts = seen.groupBy("database", "day").agg(estimate(recent).alias("logins_7d"), estimate(F.col("digest")).alias("logins_30d"))
    names = digests.groupBy("database").agg(F.min("DatabaseName").alias("DatabaseName"))
    return counts.join(names, "database").select("DatabaseName", "day", "logins_7d", "logins_30d")
