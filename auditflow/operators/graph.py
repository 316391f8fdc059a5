"""Connected components of a graph given as links, and groups of databases built on them.

Components are found by contracting links into stars. Each round points every
node at the smallest node its neighbours know, from both ends of each link, which
about halves the longest path, so a chain of n nodes settles in about log(n) rounds.
All steps are joins and aggregates; each round is stored in the shared
checkpoint folder, which keeps the plan short and survives lost executors.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from auditflow.functions.names import fold
from auditflow.functions.session import reliable_checkpoint


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``component``, the smallest node that links lead to, for every linked node but that smallest one.

    ``links`` has the columns ``src`` and ``dst`` of one type that can be ordered;
    direction, repeats and links from a node to itself do not matter.
    """
    stars = reliable_checkpoint(
        links.where("src != dst").select(F.greatest("src", "dst").alias("node"), F.least("src", "dst").alias("low")).distinct()
    )
    before = None
    while (now := _content(stars)) != before:
        before = now
        stars = reliable_checkpoint(_lower_ends(_upper_ends(stars)))
    return stars.withColumnRenamed("low", "component")


def _content(links: DataFrame) -> tuple:
    """Row count and hash sum, equal for equal sets of links."""
    total = F.sum(F.xxhash64("node", "low").cast("decimal(38,0)"))
    return tuple(links.agg(F.count("*"), total).first())


def _upper_ends(links: DataFrame) -> DataFrame:
    """Tie the upper end of each link to the smallest neighbour of its lower end."""
    both = links.select(F.col("low").alias("end"), F.col("node").alias("other")).union(links.select("node", "low"))
    lowest = both.groupBy(F.col("end").alias("low")).agg(F.min("other").alias("lowest"))
    return links.join(lowest, "low").select("node", F.least("low", "lowest").alias("low")).distinct()


def _lower_ends(links: DataFrame) -> DataFrame:
    """Tie each node, and all its smaller neighbours, to the smallest of these."""
    lowest = links.groupBy("node").agg(F.min("low").alias("lowest"))
    moved = links.join(lowest, "node").where("low != lowest").select(F.col("low").alias("node"), F.col("lowest").alias("low"))
    return moved.union(lowest).distinct()


def access_edges(legit: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Distinct folded databases (``db``) and database-login edges (``db``, ``login``)."""
    pairs = legit.select("DatabaseName", "LoginName").distinct().select(
        fold("DatabaseName").alias("db"), fold("LoginName").alias("login")
    )
    dbs = pairs.select("db").distinct()
    edges = pairs.where(F.col("login") != "").distinct()
    return dbs, edges


def shared_access_groups(legit: DataFrame) -> DataFrame:
    """Per folded database: its group (smallest database name) and the group's size.

    Databases and logins are the nodes; each login and database pair with activity
    is a link, except for the empty login.
    """
    dbs, edges = access_edges(legit)
    # Databases sort before logins, so the smallest node of a component is a database.
    database = F.struct(F.lit(0).alias("kind"), F.col("db").alias("name"))
    login = F.struct(F.lit(1).alias("kind"), F.col("login").alias("name"))
    groups = connected_components(edges.select(database.alias("src"), login.alias("dst")))
    linked = groups.select("node.kind", "node.name", F.col("component.name").alias("group_id"))
    alone = dbs.join(linked.where("kind = 0").select(F.col("name").alias("db")), "db", "left_anti")
    nodes = linked.union(alone.select(F.lit(0), "db", "db"))
    sizes = nodes.groupBy("group_id").agg(
        F.count_if(F.col("kind") == 0).alias("group_databases"), F.count_if(F.col("kind") == 1).alias("group_logins")
    )
    databases = nodes.where("kind = 0").select(F.col("name").alias("database"), "group_id")
    return databases.join(sizes, "group_id").select("database", "group_id", "group_databases", "group_logins")
