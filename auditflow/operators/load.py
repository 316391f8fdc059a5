"""Quantiles of a database's hourly load over any range of days, from one small digest per database and day.

A digest holds the hits of the day's active hours. Digests of several days join into one, so a report on a month or
a year reads no summary rows, and a new day is added from its own rows alone.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from auditflow.functions.names import day_of, fold
from auditflow.functions.session import rebalance
from auditflow.operators.approx import LOAD_QUANTILES

# Size parameter of the digests: exact up to this many active hours, and within about 0.1 % of the rank beyond.
DIGEST_SIZE = 2048


def load_digests(legit: DataFrame) -> DataFrame:
    """``day``, ``database`` in comparison form, its smallest spelling that day and the ``digest`` of its hourly hits."""
    spelled = legit.groupBy("DatabaseName", "DateHour").agg(F.sum("Hits").alias("hits"))
    hourly = spelled.groupBy(fold("DatabaseName").alias("database"), "DateHour").agg(F.min("DatabaseName").alias("DatabaseName"), F.sum("hits").alias("hits"))
    return hourly.groupBy(day_of("DateHour").alias("day"), "database").agg(
        F.min("DatabaseName").alias("DatabaseName"), F.kll_sketch_agg_bigint("hits", DIGEST_SIZE).alias("digest")
    )


def store_load_digests(legit: DataFrame, folder: str) -> None:
    """Write the digests of all days in ``legit``, which must be whole days; days stored before are replaced, others stay."""
    writer = rebalance(load_digests(legit), "day").write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
    writer.partitionBy("day").parquet(folder)


def load_quantiles(digests: DataFrame, period: Column) -> DataFrame:
    """Active hours and the median, 90th and 99th percentile of hourly hits, for every database and ``period`` of days.

    ``period`` is computed from ``day``. Each percentile is a load that occurred: the least one that the given share of hours does not exceed.
    """
    joined = digests.groupBy("database", period.alias("period")).agg(
        F.min("DatabaseName").alias("DatabaseName"), F.kll_merge_agg_bigint("digest", DIGEST_SIZE).alias("digest")
    )
    quantiles = [F.kll_sketch_get_quantile_bigint("digest", F.lit(q)).alias(f"p{round(100 * q)}") for q in LOAD_QUANTILES]
    return joined.select("DatabaseName", "period", F.kll_sketch_get_n_bigint("digest").alias("hours"), *quantiles)
