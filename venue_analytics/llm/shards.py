"""Cut a corpus into shards of near equal bytes with a k-d tree over document metadata.

The tree starts with all documents in one node.  A node that stands for
several shards is split at the weighted median (by bytes) along its widest
metadata dimension, into two nodes that stand for half of its shards each,
until every node is one shard.  Neighbours in metadata so stay together.

Equal texts share a shard.  Groups of copies that are a notable part of a shard
are dealt to the shards first, largest first and back and forth; the tree then
fills what room is left in each.  Only a group too heavy for one shard is cut.

Rows: a NULL text counts no bytes, a NULL metadata value counts as 0; repeated
rows get slots of their own; an empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from venue_analytics.llm.spread import broadcast_if_small, kept, with_weight_before

ROW_OVERHEAD = 16
HEAVY_SHARE = 0.01  # part of a shard from which a group of copies is placed before the tree


def text_metadata(text: Column, lang: Column, source: Column) -> dict[str, Column]:
    """Default dimensions: length on a log scale, and language and source spread over 0 to 1."""
    spread = {name: F.crc32(F.encode(F.coalesce(c, F.lit("")), "UTF-8")) / float(1 << 32)
              for name, c in (("lang", lang), ("source", source))}
    return {"length": F.log1p(F.octet_length(F.coalesce(text, F.lit("")))), **spread}


def _place_heavy(groups: DataFrame, shards: int, shard_bytes: float) -> DataFrame:
    """Deal heavy groups to shards: (text_key, part, weight, shard), several parts only for what no shard can hold."""
    parts = (groups.withColumn("parts", F.ceil(F.col("weight") / shard_bytes))
             .withColumn("part", F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1)))
             .select("text_key", "part", (F.col("weight") / F.col("parts")).alias("weight"),
                     F.lit(0).alias("all"), F.lit(1).alias("one"), (-F.col("weight") / F.col("parts")).alias("lightness")))
    ranked = with_weight_before(parts, "all", ["lightness", "text_key", "part"], "one", "rank")
    turn, place = F.floor(F.col("rank") / shards), F.col("rank") % shards
    return ranked.select("text_key", "part", "weight",
                         F.when(turn % 2 == 0, place).otherwise(shards - 1 - place).cast("long").alias("shard"))


def _room_before(heavy: DataFrame, shards: int, shard_bytes: float) -> DataFrame:
    """(shard, room): the bytes that heavy groups leave free in all shards before each, one row more than shards."""
    taken = heavy.groupBy("shard").agg(F.sum("weight").alias("taken"))
    free = F.greatest(F.lit(shard_bytes) - F.coalesce("taken", F.lit(0.0)), F.lit(0.0))
    before = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    return (heavy.sparkSession.range(shards + 1).select(F.col("id").alias("shard")).join(taken, "shard", "left")
            .select("shard", F.coalesce(F.sum(free).over(before), F.lit(0.0)).alias("room")))


def _split(nodes: DataFrame, dimensions: list[str], room: DataFrame) -> DataFrame:
    """Split every node that stands for more than one shard.

    ``first`` to ``first + n - 1`` are a node's shards, ``start`` and ``end`` the room before and up to their end.
    """
    left = F.floor(F.col("n") / 2)
    spans = nodes.where("n > 1").groupBy("first", "n", "start", "end").agg(
        F.sum("weight").alias("node_bytes"),
        *[(F.max(d) - F.min(d)).alias(f"span_{d}") for d in dimensions]).withColumn("shard", F.col("first") + left)
    widest = F.greatest(*[F.struct(F.col(f"span_{d}").alias("span"), F.lit(i).alias("dimension"))
                          for i, d in enumerate(dimensions)])
    both = F.col("end") - F.col("start")
    share = F.when(both > 0, (F.col("room") - F.col("start")) / both).otherwise(left / F.col("n"))
    spans = F.broadcast(spans.join(room, "shard").select(
        "first", F.col("room").alias("middle"), (F.col("node_bytes") * share).alias("left_bytes"),
        widest["dimension"].alias("dimension")))  # a row per shard at most
    along = F.get(F.array(*dimensions), F.col("dimension"))
    ranked = with_weight_before(nodes.join(spans, "first").withColumn("along", along),
                                "first", ["along", "text_key"], "weight", "bytes_before")
    is_left = F.col("bytes_before") + F.col("weight") / 2 <= F.col("left_bytes")

    def either(if_left: Column, if_right: Column, name: str) -> Column:
        return F.when(is_left, if_left).otherwise(if_right).alias(name)

    halves = ranked.select("text_key", "weight", *dimensions, either(F.col("first"), F.col("first") + left, "first"),
                           either(left, F.col("n") - left, "n"), either(F.col("start"), F.col("middle"), "start"),
                           either(F.col("middle"), F.col("end"), "end"))
    return halves.unionByName(nodes.where("n = 1"))


def assign_shards(docs: DataFrame, metadata: Mapping[str, Column], id_col: str = "doc_id", text_col: str = "text",
                  target_bytes: float | None = None, shards: int | None = None) -> DataFrame:
    """Place every row: doc_id, size, text_crc32, shard and slot (from 0, without gaps, in order of ids).

    Give either the ``target_bytes`` of a shard or the number of ``shards``.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    dimensions = [f"_{name}" for name in metadata]
    sizes = kept(docs.select(
        F.col(id_col).alias("doc_id"), (F.octet_length(text) + ROW_OVERHEAD).cast("long").alias("size"),
        F.crc32(F.encode(text, "UTF-8")).alias("text_crc32"), F.xxhash64(text).alias("text_key"),
        *[F.coalesce(c.cast("double"), F.lit(0.0)).alias(d) for d, c in zip(dimensions, metadata.values())]))
    span = [(F.max(d) - F.min(d)).alias(d) for d in dimensions]
    total = sizes.agg(F.sum("size").alias("bytes"), *span).first()
    if total["bytes"] is None:
        shards = 1
    elif shards is None:
        shards = max(1, round(total["bytes"] / target_bytes))
    shard_bytes = max(1.0, (total["bytes"] or 0) / shards)
    groups = kept(sizes.groupBy("text_key").agg(
        F.sum("size").alias("weight"), F.count(F.lit(1)).alias("copies"),
        F.lit(0).cast("long").alias("first"), F.lit(shards).cast("long").alias("n"),
        *[(F.min(d) / (total[d] or 1.0)).alias(d) for d in dimensions]))
    is_heavy = (F.col("copies") > 1) & (F.col("weight") > HEAVY_SHARE * shard_bytes)
    heavy = kept(_place_heavy(groups.where(is_heavy), shards, shard_bytes))
    room = kept(_room_before(heavy, shards, shard_bytes))
    all_room = room.agg(F.max("room")).first()[0]
    nodes = groups.where(~is_heavy).select("text_key", "weight", *dimensions, "first", "n",
                                           F.lit(0.0).alias("start"), F.lit(all_room).alias("end"))
    for _ in range((shards - 1).bit_length()):
        nodes = kept(_split(nodes, dimensions, room))
    by_part = F.array_sort(F.collect_list(F.struct("part", "shard")))
    homes = broadcast_if_small(kept(heavy.groupBy("text_key").agg(by_part.alias("homes"))))
    rows = sizes.select("doc_id", "size", "text_crc32", "text_key").join(homes, "text_key", "left")
    home = F.get("homes", F.pmod(F.xxhash64("doc_id", "text_key"), F.size("homes")).cast("int"))
    columns = ["doc_id", "size", "text_crc32", "text_key"]
    placed = (rows.where("homes IS NOT NULL").select(*columns, home["shard"].alias("shard")).unionByName(
        rows.where("homes IS NULL").join(nodes.select("text_key", F.col("first").alias("shard")), "text_key")
        .select(*columns, "shard")))
    numbered = with_weight_before(placed.withColumn("one", F.lit(1)), "shard", ["doc_id", "text_key"], "one", "slot")
    return numbered.select("doc_id", "size", "text_crc32", F.col("shard").cast("int").alias("shard"),
                           F.col("slot").cast("long").alias("slot"))
