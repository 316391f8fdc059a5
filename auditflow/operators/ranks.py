"""Logins and databases ranked by whom they are tied to: a random walk along their shared hours."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from auditflow.functions.grouping import respelled
from auditflow.functions.names import fold
from auditflow.functions.session import reliable_checkpoint

# Chance that a walk goes on along a link instead of starting anew anywhere.
GOES_ON = 0.85
# Each rank lies this near to the exact one, as a part of it.
ACCURACY = 0.0005
# Rounds planned together before their result is stored.
ROUNDS = 4


def key_logins_and_databases(legit: DataFrame) -> DataFrame:
    """``kind`` (login or database), ``name``, number of ``links`` and ``rank`` of each; ranks add up to one.

    A login and a database are linked by the number of hours in which they occur together. Rows without a login are left out.
    """
    rows = respelled(legit.where(fold("LoginName") != ""), "LoginName", "DatabaseName")
    hours = rows.groupBy("LoginName", "DatabaseName", "DateHour").agg(F.lit(1)).groupBy(F.col("LoginName").alias("login"), F.col("DatabaseName").alias("database"))
    weights = reliable_checkpoint(hours.agg(F.count("*").alias("weight")))
    sides = {name: reliable_checkpoint(weights.groupBy(name).agg(F.sum("weight").alias(f"{name}_weight"), F.count("*").alias("links"))) for name in ("login", "database")}
    links = weights
    for name, side in sides.items():
        links = links.join(side.drop("links"), name)
    links = reliable_checkpoint(links)
    nodes = sum(side.count() for side in sides.values())
    if not nodes:
        return legit.sparkSession.createDataFrame([], "kind string, name string, links long, rank double")

    def passed_on(ranks: DataFrame, source: str, target: str) -> DataFrame:
        part = F.col("rank") * F.col("weight") / F.col(f"{source}_weight")
        return links.join(ranks, source).groupBy(target).agg((F.lit((1 - GOES_ON) / nodes) + GOES_ON * F.sum(part)).alias("rank"))

    # Without new starts a walk is at each node in proportion to its weight, which is near the answer.
    total = links.agg(F.sum("weight")).first()[0]
    ranks = sides["database"].select("database", (F.col("database_weight") / (2 * total)).alias("rank"))
    shrinks = GOES_ON ** (2 * ROUNDS)
    missing = 1.0
    # No rank is below that of a node reached by new starts alone.
    while missing > ACCURACY * (1 - GOES_ON) / nodes:
        later = ranks
        for _ in range(ROUNDS):
            later = passed_on(passed_on(later, "database", "login"), "login", "database")
        later = reliable_checkpoint(later)
        change = later.join(ranks.withColumnRenamed("rank", "before"), "database").agg(F.sum(F.abs(F.col("rank") - F.col("before")))).first()[0]
        ranks, missing = later, change * shrinks / (1 - shrinks)
    found = {"database": ranks, "login": passed_on(ranks, "database", "login")}
    databases, logins = (found[kind].join(sides[kind], kind).select(F.lit(kind).alias("kind"), F.col(kind).alias("name"), "links", "rank") for kind in ("database", "login"))
    return databases.union(logins)
