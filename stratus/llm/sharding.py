"""Deal documents to shards of nearly equal size through a fixed set of slots.

A hash puts each document into one of thousands of slots, for good. Only the
bytes of the slots are added up, and a stored map says which shard holds
which slot. Rebalancing edits that map: it moves the slots that a shard has
too many of and leaves the others, so most documents stay where they are.
Each edit is a new version of the map, and older ones can still be read.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stratus.session import cut_lineage
from stratus.sources.sinks import Warehouse

MAP_TABLE = "shard_slots"
OVERHEAD = 16


def measure(docs: DataFrame, slots: int = 8192) -> DataFrame:
    """``doc_id``, ``size`` in bytes, ``text_crc32`` and ``virtual_slot`` of each document.

    A document's size is its text in UTF-8 and ``OVERHEAD`` bytes; null text
    is empty. The slot follows from the id and the text's checksum, so rows
    without an id or with a repeated one spread as well.
    """
    text = F.coalesce("text", F.lit("")).cast("binary")
    rows = docs.select("doc_id", (F.octet_length(text) + OVERHEAD).cast("long").alias("size"), F.crc32(text).alias("text_crc32"))
    return rows.withColumn("virtual_slot", F.pmod(F.xxhash64("doc_id", "text_crc32"), F.lit(slots)).cast("int"))


def place_slots(slots: DataFrame, shards: int) -> DataFrame:
    """``virtual_slot``, ``bytes`` and ``shard`` from the same columns, where ``shard`` is the present one or null.

    A shard keeps slots up to its share of all bytes, the largest first. The
    others go, the largest first, each to the shard that has least by then.
    There are a few thousand slots at any volume, so one row holds them all.
    """
    largest_first = Window.partitionBy("shard").orderBy(F.desc("bytes"), "virtual_slot")
    share = F.sum("bytes").over(Window.partitionBy(F.lit(0))) / shards
    stays = (F.col("shard") < shards) & (F.sum("bytes").over(largest_first.rowsBetween(Window.unboundedPreceding, 0)) <= share)
    marked = slots.select("virtual_slot", "bytes", F.when(stays, F.col("shard")).alias("shard"))

    slot = F.struct("bytes", "virtual_slot", "shard")
    every = marked.agg(F.sort_array(F.collect_list(slot), asc=False).alias("slots"))
    kept = F.filter("slots", lambda s: s["shard"].isNotNull())
    loads = F.transform(F.sequence(F.lit(0), F.lit(shards - 1)), lambda shard: F.struct(
        F.aggregate(kept, F.lit(0).cast("long"), lambda n, s: n + F.when(s["shard"] == shard, s["bytes"]).otherwise(0)).alias("load"), shard.alias("shard")))
    start = F.struct(F.sort_array(loads).alias("loads"), kept.alias("slots"))

    def add(state: Column, s: Column) -> Column:
        least = state["loads"][0]
        fuller = F.struct((least["load"] + s["bytes"]).alias("load"), least["shard"].alias("shard"))
        placed = F.struct(s["bytes"].alias("bytes"), s["virtual_slot"].alias("virtual_slot"), least["shard"].alias("shard"))
        return F.struct(F.sort_array(F.concat(F.slice(state["loads"], 2, shards), F.array(fuller))).alias("loads"),
                        F.array_append(state["slots"], placed).alias("slots"))

    dealt = every.select(F.aggregate(F.filter("slots", lambda s: s["shard"].isNull()), start, add)["slots"].alias("slots"))
    return dealt.select(F.explode("slots").alias("s")).select("s.virtual_slot", "s.bytes", "s.shard")


def rebalance(measured: DataFrame, maps: Warehouse, shards: int) -> DataFrame:
    """Bring the stored map in line with the slots' present bytes and the number of shards; returns it.

    The first call creates the map. If another rebalancing stores its map
    first, this one edits that.
    """
    sizes = cut_lineage(measured.groupBy("virtual_slot").agg(F.sum("size").alias("bytes")))

    def edit(stored: DataFrame | None) -> DataFrame:
        present = sizes.withColumn("shard", F.lit(None).cast("int")) if stored is None else sizes.join(
            stored.select("virtual_slot", "shard"), "virtual_slot", "left")
        return place_slots(present, shards)

    return maps.read(MAP_TABLE, maps.update(MAP_TABLE, edit))


def number_in_shards(measured: DataFrame, slot_map: DataFrame, part: int = 50_000) -> DataFrame:
    """Add ``shard`` and ``slot``, the document's place in its shard, from 0 without gaps.

    Documents are numbered within parts of a slot, about ``part`` in each,
    and running totals of the parts give each its first number. So no task
    sorts a whole shard.
    """
    parts = 1 + measured.count() // (part * max(slot_map.count(), 1))
    rows = measured.join(F.broadcast(slot_map.select("virtual_slot", "shard")), "virtual_slot").withColumn(
        "part", F.pmod(F.xxhash64("text_crc32", "doc_id"), F.lit(parts)))
    group = ["shard", "virtual_slot", "part"]
    before = F.sum("n").over(Window.partitionBy("shard").orderBy("virtual_slot", "part").rowsBetween(Window.unboundedPreceding, -1))
    first = rows.groupBy(*group).agg(F.count(F.lit(1)).alias("n")).select(*group, F.coalesce(before, F.lit(0)).alias("first"))
    place = F.row_number().over(Window.partitionBy(*group).orderBy("doc_id", "text_crc32"))
    numbered = rows.withColumn("place", place).join(first, group)
    return numbered.select(*measured.columns, "shard", (F.col("first") + F.col("place") - 1).alias("slot"))


def shard_documents(docs: DataFrame, maps: Warehouse, shards: int = 40, slots: int = 8192) -> DataFrame:
    """The shard of every row of ``docs`` and its place there, after rebalancing the map that ``maps`` stores.

    Returns ``doc_id``, ``size``, ``text_crc32``, ``virtual_slot``, ``shard``
    and ``slot``. Shards differ by about the bytes of a small slot, unless a
    single document outweighs a shard. Empty tables give no rows.
    """
    measured = cut_lineage(measure(docs, slots))
    return number_in_shards(measured, rebalance(measured, maps, shards))
