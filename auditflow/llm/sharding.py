"""Sharding over fixed virtual slots.

Documents hash into a fixed number of slots, thousands more than there are
shards. A small map says which shard holds which slot. Only the map changes
when shards are added or drift apart, and each edit gives it a new version. So a
reader finds a document from its id and the map, and a rebalance moves whole slots.
"""

from __future__ import annotations

import heapq
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from auditflow.functions.session import reliable_checkpoint

SLOTS = 8192
SHARDS = 8


@dataclass(frozen=True)
class SlotMap:
    """Which shard holds each slot, by slot number."""

    version: int
    shards: tuple[int, ...]

    def shard_of(self, slot: Column) -> Column:
        """The shard of a slot; the map is a constant of at most ``SLOTS`` numbers."""
        return F.element_at(F.lit(list(self.shards)), slot + 1)


def slot_of(slots: int = SLOTS) -> Column:
    """The slot of a document by ``doc_id``, or by text for documents without an id."""
    return F.pmod(F.when(F.col("doc_id").isNull(), F.xxhash64("text")).otherwise(F.xxhash64("doc_id")), F.lit(slots)).cast("int")


def size_of(text: Column) -> Column:
    """UTF-8 bytes of the text, none for null, and one for the record itself."""
    return F.coalesce(F.octet_length(text), F.lit(0)).cast("long") + 1


def slot_sizes(docs: DataFrame, slots: int = SLOTS) -> list[int]:
    """Bytes in each slot. Brings one number per slot to the driver."""
    sizes = [0] * slots
    for slot, size in docs.groupBy(slot_of(slots).alias("slot")).agg(F.sum(size_of(F.col("text")))).collect():
        sizes[slot] = size
    return sizes


def new_map(sizes: list[int], shards: int = SHARDS) -> SlotMap:
    """The first map: slots go, largest first, to the shard with the fewest bytes."""
    held = [(0, shard) for shard in range(shards)]
    placed = [0] * len(sizes)
    for slot in sorted(range(len(sizes)), key=lambda slot: (-sizes[slot], slot)):
        size, placed[slot] = heapq.heappop(held)
        heapq.heappush(held, (size + sizes[slot], placed[slot]))
    return SlotMap(1, tuple(placed))


def rebalanced(old: SlotMap, sizes: list[int], shards: int) -> SlotMap:
    """The next version of a map, for new sizes or a new number of shards.

    Slots of shards that no longer exist move to the emptiest ones. Then slots move from the
    fullest to the emptiest shard as long as that brings the two closer; all others stay.
    """
    placed = list(old.shards)
    held = [0] * shards
    for slot, shard in enumerate(placed):
        if shard < shards:
            held[shard] += sizes[slot]
    for slot in sorted((s for s, shard in enumerate(placed) if shard >= shards), key=lambda slot: -sizes[slot]):
        placed[slot] = held.index(min(held))
        held[placed[slot]] += sizes[slot]
    while True:
        full, empty = held.index(max(held)), held.index(min(held))
        gap = held[full] - held[empty]
        movable = [slot for slot, shard in enumerate(placed) if shard == full and 0 < sizes[slot] < gap]
        if not movable:
            return SlotMap(old.version + 1, tuple(placed))
        slot = min(movable, key=lambda slot: (abs(gap - 2 * sizes[slot]), slot))
        placed[slot] = empty
        held[full] -= sizes[slot]
        held[empty] += sizes[slot]


def stored_maps(spark: SparkSession, folder: str) -> DataFrame:
    """``slot``, ``shard`` and ``version`` of every map in ``folder``; no rows if there is none yet."""
    schema = "slot int, shard int, version int"
    try:
        return spark.read.schema(schema).parquet(folder)
    except AnalysisException as missing:
        if "PATH_NOT_FOUND" not in str(missing):
            raise
        return spark.createDataFrame([], schema)


def write_map(spark: SparkSession, slot_map: SlotMap, folder: str) -> None:
    """Store a version of the map in a folder of its own; a stored version never changes."""
    if not stored_maps(spark, folder).where(F.col("version") == slot_map.version).isEmpty():
        raise ValueError(f"version {slot_map.version} of the map already exists in {folder}")
    rows = [(slot, shard) for slot, shard in enumerate(slot_map.shards)]
    # A write that stopped midway leaves its folder without rows, which the next one fills.
    spark.createDataFrame(rows, "slot int, shard int").coalesce(1).write.mode("append").parquet(f"{folder}/version={slot_map.version}")


def read_map(spark: SparkSession, folder: str, version: int) -> SlotMap:
    rows = stored_maps(spark, folder).where(F.col("version") == version).collect()
    return SlotMap(version, tuple(row["shard"] for row in sorted(rows, key=lambda row: row["slot"])))


def current_map(spark: SparkSession, folder: str, sizes: list[int], shards: int = SHARDS) -> SlotMap:
    """The map for slots of these ``sizes``: the last one in ``folder``, edited where they call for it, or else a first one.

    An edited or first map is stored as the next version.
    """
    last = stored_maps(spark, folder).agg(F.max("version")).first()[0]
    if last is None:
        found = new_map(sizes, shards)
    else:
        old = read_map(spark, folder, last)
        if len(old.shards) != len(sizes):
            raise ValueError(f"the map in {folder} has {len(old.shards)} slots, not {len(sizes)}")
        found = rebalanced(old, sizes, shards)
        if found.shards == old.shards:
            return old
    write_map(spark, found, folder)
    return found


def number_in_shards(rows: DataFrame, slot_map: SlotMap) -> DataFrame:
    """``rows`` (with a ``virtual_slot``) with their ``shard`` and gapless ``position`` in it, from 0.

    Rows are counted per slot, slots are put in line within their shard, and each
    slot numbers its own rows, so no task sees a whole shard.
    """
    in_shard = Window.partitionBy("shard").orderBy("virtual_slot")
    starts = (
        rows.groupBy("virtual_slot")
        .agg(F.count("*").alias("n"))
        .withColumn("shard", slot_map.shard_of(F.col("virtual_slot")))
        .select("virtual_slot", "shard", (F.sum("n").over(in_shard) - F.col("n")).alias("start"))
    )
    own = F.row_number().over(Window.partitionBy("virtual_slot").orderBy("doc_id", "text_crc32")) - 1
    # One row per slot, at most SLOTS of them.
    return rows.withColumn("own", own).join(F.broadcast(starts), "virtual_slot").withColumn("position", F.col("start") + F.col("own")).drop("own", "start")


def shard_documents(docs: DataFrame, maps: str, shards: int = SHARDS, slots: int = SLOTS) -> DataFrame:
    """``doc_id``, ``size``, ``text_crc32``, ``shard``, ``position`` in the shard, ``virtual_slot`` and ``map_version``.

    ``maps`` is the folder with the versions of the slot map. A later run on a grown table, or with another number of
    shards, edits the last version, so most documents stay where they are.

    The map levels bytes: shards differ by little more than their smallest slots, unless
    one slot holds more than a shard's part. Every row is placed, repeated rows and null
    texts (no bytes) too.
    """
    text = F.col("text")
    rows = reliable_checkpoint(
        docs.select(
            "doc_id", size_of(text).alias("size"), F.crc32(F.coalesce(text.cast("binary"), F.lit(b""))).alias("text_crc32"), slot_of(slots).alias("virtual_slot")
        )
    )
    sizes = [0] * slots
    for slot, size in rows.groupBy("virtual_slot").agg(F.sum("size")).collect():
        sizes[slot] = size
    slot_map = current_map(docs.sparkSession, maps, sizes, shards)
    return number_in_shards(rows, slot_map).withColumn("map_version", F.lit(slot_map.version))


def with_shard(docs: DataFrame, shards: int = SHARDS, slots: int = SLOTS) -> DataFrame:
    """``docs`` with a last column ``shard``; a column of that name is replaced."""
    return docs.withColumn("shard", new_map(slot_sizes(docs, slots), shards).shard_of(slot_of(slots)))
