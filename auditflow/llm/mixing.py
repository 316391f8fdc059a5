"""Mixing sources to target weights, with DataFrame operations only.

Each source has a weight and may be read at most ``most_epochs`` times. The
mix asks for a total number of words. Sources whose share would exceed their limit are
held there, and the excess goes to the others by weight until none is above:
the level of a capped water filling.

A source's target is then met by whole repetitions of all its documents, and a
seeded draw of documents that are taken once more. The draw orders documents by a
seeded hash and takes them up to the hash where their words come nearest to
what is missing, so it needs one number per source and reruns agree.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from auditflow.functions.session import reliable_checkpoint
from auditflow.llm.common import NOT_SPACE, broadcast_up_to

# Weights of the sources in code-point order, repeating; a null source comes last.
WEIGHTS = (5.0, 2.0, 1.0)
# Words the mix asks for, as a share of all words.
TOTAL = 1.5
MOST_EPOCHS = 2.0
SEED = 20_240
# Sources up to this number are broadcast to the documents.
MOST_BROADCAST_SOURCES = 50_000


def count_words(text: Column) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(NOT_SPACE)), F.lit(0)).cast("long")


def draw(seed: int) -> Column:
    """The place of a document in the seeded order."""
    return F.xxhash64(F.lit(seed), "doc_id", "text_key")


def text_key() -> Column:
    """Tells documents without a ``doc_id`` apart by their texts; null for all others."""
    return F.when(F.col("doc_id").isNull(), F.xxhash64("text")).alias("text_key")


def water_fill(sources: DataFrame, total: Column, most_epochs: float = MOST_EPOCHS) -> DataFrame:
    """``sources`` (``source``, ``source_size``, ``weight``) with its ``target``.

    In order of limit per weight, sources reach their limit one after the other.
    The first that stays below it, given what those before left over, sets the level for
    all that follow.
    """
    order = Window.orderBy(F.col("limit") / F.col("weight"), "source")
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    left = total - F.coalesce(F.sum("limit").over(before), F.lit(0.0))
    weight_left = F.sum("weight").over(order.rowsBetween(0, Window.unboundedFollowing))
    levels = sources.withColumn("limit", most_epochs * F.col("source_size")).withColumn("level", left / weight_left)
    open_level = F.when(F.col("level") * F.col("weight") <= F.col("limit"), F.col("level"))
    level = F.first(open_level, ignorenulls=True).over(order.rowsBetween(Window.unboundedPreceding, 0))
    return levels.withColumn("target", F.coalesce(F.least("limit", level * F.col("weight")), F.col("limit"))).drop("limit", "level")


def plan_mix(sizes: DataFrame, weights: tuple[float, ...] = WEIGHTS, share: float = TOTAL, most_epochs: float = MOST_EPOCHS, seed: int = SEED) -> DataFrame:
    """One row per source: ``source_size``, ``target``, ``whole`` repetitions, and ``last_draw``.

    ``sizes`` holds ``doc_id``, ``text_key``, ``source`` and ``size``. Documents whose draw is at
    most ``last_draw`` are taken once more than ``whole``; null takes none of them.
    """
    places = sizes.groupBy("source", draw(seed).alias("at")).agg(F.sum("size").alias("size"))
    coarse = places.groupBy("source", F.shiftright("at", 52).alias("part")).agg(F.sum("size").alias("size"))
    totals = coarse.groupBy("source").agg(F.sum("size").alias("source_size"))
    rank = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weight = F.element_at(F.array(*map(F.lit, weights)), (rank % len(weights) + 1).cast("int"))
    total = share * F.sum("source_size").over(Window.partitionBy())
    sources = totals.select("source", "source_size", weight.alias("weight"), total.alias("total"))
    targets = (
        water_fill(sources, F.col("total"), most_epochs)
        .withColumn("whole", F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0))
        .withColumn("missing", F.col("target") - F.col("whole") * F.col("source_size"))
        .select("source", "source_size", "target", "whole", "missing")
    )
    targets = reliable_checkpoint(targets)
    # First the part of the order in which the missing words are reached, then the place within it.
    by_part = Window.partitionBy("source").orderBy("part")
    parts = coarse.withColumn("before", F.sum("size").over(by_part) - F.col("size"))
    reached = (
        targets.alias("t")
        .join(parts.alias("p"), F.col("t.source").eqNullSafe(F.col("p.source")))
        .where((F.col("missing") > 0) & (F.col("before") <= F.col("missing")) & (F.col("missing") < F.col("before") + F.col("size")))
        .select("t.source", "part", "before", "missing")
    )
    by_place = Window.partitionBy("p.source").orderBy("at")
    near = (
        places.alias("p")
        .join(reached.alias("r"), F.col("p.source").eqNullSafe(F.col("r.source")) & (F.shiftright("at", 52) == F.col("part")))
        .select("p.source", "at", "size", "missing", (F.col("before") + F.sum("size").over(by_place)).alias("upto"))
    )
    last = near.groupBy("source").agg(
        F.max(F.when(F.col("upto") - F.col("size") / 2 <= F.col("missing"), F.col("at"))).alias("within"), F.min("at").alias("first")
    )
    return (
        targets.alias("t")
        .join(last.alias("l"), F.col("t.source").eqNullSafe(F.col("l.source")), "left")
        .select("t.source", "source_size", "target", "whole", F.coalesce("within", F.col("first") - 1).alias("last_draw"))
    )


def mix(docs: DataFrame, seed: int = SEED, **options) -> DataFrame:
    """``doc`` (each row of ``docs`` as a struct), ``size``, its source's ``source_size`` and ``target``, and ``repeats``.

    ``repeats`` is how often the document is read. A null text has no words; a null
    ``source`` is a source of its own. Rows with one ``doc_id`` share one draw, as do those without an
    id that have the same text.
    """
    sizes = reliable_checkpoint(docs.select("doc_id", text_key(), "source", count_words(F.col("text")).alias("size")))
    plan = reliable_checkpoint(plan_mix(sizes, seed=seed, **options)).withColumnRenamed("source", "of")
    rows = docs.select(F.struct("*").alias("doc"), "doc_id", text_key(), "source", count_words(F.col("text")).alias("size"))
    more = F.coalesce(draw(seed) <= F.col("last_draw"), F.lit(False)).cast("long")
    return rows.join(broadcast_up_to(plan, MOST_BROADCAST_SOURCES), F.col("source").eqNullSafe(F.col("of"))).select(
        "doc", "size", "source_size", "target", (F.col("whole") + more).alias("repeats")
    )


def mixed_documents(docs: DataFrame, **options) -> DataFrame:
    """``docs`` as the mix reads them: each row as often as it repeats."""
    return mix(docs, **options).withColumn("copy", F.explode(F.expr("array_repeat(0, int(repeats))"))).select("doc.*")
