"""Streaming pop-up submissions keep venues' stored pop-up arrays current.

When the stream first starts, the pop-up arrays of all venues are written once
to a store split by venue id.  Each micro-batch validates its submissions,
appends them to a new-pop-up log and rebuilds the arrays of the touched venues
from the parts of the store that hold them, so what a batch reads follows its
own size.  Rebuilt arrays go to a log split the same way; the newest counts.
Array order is old pop-ups by id, then new ones by ``seq``.
New pop-ups get their ids by ``seq`` when the log is compacted into the next
tables, so ids are those of the batch job however the stream was split.
A batch re-run after a failure rewrites the same folders, so it is applied
once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from venue_analytics.functions.stored_popups import to_stored_text
from venue_analytics.operators.changes import assign_ids, max_id
from venue_analytics.sources import requests as rq
from venue_analytics.sources.tables import SCHEMAS
from venue_analytics.streaming.common import (COMPACT_EVERY, batch_path, current_state, maybe_compact, path_kind,
                                              read_changelog, write_batch, write_split)

STORE_PARTS = 64  # what is written relies on it: a running stream must keep its number

NEW_POPUP_LOG = T.StructType([T.StructField("seq", T.LongType())]
                             + [f for f in SCHEMAS["popups"].fields if f.name != "_id"])
ELEMENT = T.StructType([T.StructField(n, T.StringType()) for n in ("name", "date", "type", "keyword")])
REFRESH_LOG = T.StructType([T.StructField("_id", T.LongType()), T.StructField("popups", T.ArrayType(ELEMENT))])
KEYED_ELEMENT = T.StructType([T.StructField("__new", T.IntegerType()), T.StructField("__order", T.LongType())]
                             + list(ELEMENT.fields))
KEYED_LOG = T.StructType([T.StructField("_id", T.LongType()), T.StructField("items", T.ArrayType(KEYED_ELEMENT)),
                          T.StructField("part", T.IntegerType())])
_ITEM_COLS = ["name", "date", "type", "keyword"]


def _arrays(popups: DataFrame, is_new: int, order_col: str) -> DataFrame:
    """Pop-up rows as one row per venue: (_id, part, items), items with their sort keys."""
    item = F.struct(F.lit(is_new).alias("__new"), F.col(order_col).cast("long").alias("__order"),
                    *[F.col(c) for c in _ITEM_COLS])
    return (popups.where(F.col("buildingId").isNotNull()).groupBy(F.col("buildingId").alias("_id"))
            .agg(F.collect_list(item).alias("items")).withColumn("part", _part("_id")))


def _part(column: str) -> Column:
    return F.pmod(F.hash(F.col(column).cast("long")), F.lit(STORE_PARTS)).cast("int")


def _start_path(sink_root: str) -> str:
    return f"{sink_root.rstrip('/')}/start"


def write_start_store(popups: DataFrame, buildings: DataFrame, sink_root: str) -> None:
    """Write every venue's pop-ups before the stream, unless an earlier start of the stream finished that."""
    path = _start_path(sink_root)
    if path_kind(popups.sparkSession, f"{path}/_SUCCESS") == "file":
        return
    venues = buildings.select(F.col("_id").cast("long").alias("_id")).where(F.col("_id").isNotNull()).distinct()
    arrays = _arrays(popups, 0, "_id").select("_id", "items")
    nothing = F.array().cast(KEYED_LOG["items"].dataType)
    write_split(venues.join(arrays, "_id", "left").select("_id", F.coalesce("items", nothing).alias("items"),
                                                          _part("_id").alias("part")), path, "part")


def arrays_before(spark: SparkSession, sink_root: str, batch_id: int, parts: list[int]) -> DataFrame:
    """(_id, part, items) of all venues in ``parts`` of the store, as they were before a batch."""
    start = spark.read.schema(KEYED_LOG).parquet(_start_path(sink_root)).where(F.col("part").isin(parts))
    rebuilt = current_state(spark, sink_root, "keyed", KEYED_LOG, ["part", "_id"], ["items"], through=batch_id - 1) \
        .where(F.col("part").isin(parts)).withColumnRenamed("items", "rebuilt")
    return start.join(rebuilt, ["part", "_id"], "left").select("part", "_id", F.coalesce("rebuilt", "items").alias("items"))


def publish_popup_batch(batch: DataFrame, batch_id: int, sink_root: str, compact_every: int = COMPACT_EVERY) -> None:
    """Apply one micro-batch: add its accepted pop-ups to the arrays of the existing venues that they name."""
    spark = batch.sparkSession
    classified = rq.classify(batch, dedup=False).persist()
    try:
        write_batch(rq.quarantine(classified), sink_root, "quarantine", batch_id)
        f = rq.body_field
        rows = rq.accepted(classified, rq.SAVE_POPUP).select(
            "seq", f("name").alias("name"), f("date").alias("date"), f("type").alias("type"),
            f("keyword").alias("keyword"), rq.id_value("buildingId").alias("buildingId"))
        write_batch(rows, sink_root, "new_popups", batch_id)
    finally:
        classified.unpersist()
    new = _arrays(spark.read.schema(NEW_POPUP_LOG).parquet(batch_path(sink_root, "new_popups", batch_id)), 1, "seq")
    parts = [r["part"] for r in new.select("part").distinct().collect()]  # STORE_PARTS numbers at most
    keyed = (arrays_before(spark, sink_root, batch_id, parts).join(new.withColumnRenamed("items", "added"), ["part", "_id"])
             .select("_id", F.sort_array(F.concat("items", "added")).alias("items"), "part"))
    write_batch(keyed, sink_root, "keyed", batch_id, split_by="part")
    keyed = spark.read.schema(KEYED_LOG).parquet(batch_path(sink_root, "keyed", batch_id))
    published = keyed.select("_id", F.transform("items", lambda p: F.struct(*[p[c].alias(c) for c in _ITEM_COLS]))
                             .alias("popups"))
    write_batch(published, sink_root, "refreshed", batch_id)
    maybe_compact(spark, sink_root, "keyed", KEYED_LOG, ["part", "_id"], ["items"], batch_id, every=compact_every,
                  split_by="part")
    maybe_compact(spark, sink_root, "refreshed", REFRESH_LOG, ["_id"], ["popups"], batch_id, every=compact_every)


def start_popup_stream(requests: DataFrame, popups: DataFrame, buildings: DataFrame, sink_root: str,
                       checkpoint: str, available_now: bool = True, compact_every: int = COMPACT_EVERY):
    write_start_store(popups, buildings, sink_root)
    subs = requests.where(F.col("route") == F.lit(rq.SAVE_POPUP)).dropDuplicates(["seq"])
    writer = (subs.writeStream.outputMode("append")
              .foreachBatch(lambda b, i: publish_popup_batch(b, i, sink_root, compact_every))
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def current_refreshed_arrays(spark: SparkSession, sink_root: str) -> DataFrame:
    """The latest rebuilt array of every touched venue."""
    return current_state(spark, sink_root, "refreshed", REFRESH_LOG, ["_id"], ["popups"])


def next_tables(spark: SparkSession, popups: DataFrame, buildings: DataFrame, sink_root: str) -> dict[str, DataFrame]:
    """Compact the logs into the next popups and buildings tables."""
    new = assign_ids(read_changelog(spark, sink_root, "new_popups", NEW_POPUP_LOG), max_id(popups)).select(*popups.columns)
    fresh = current_refreshed_arrays(spark, sink_root).select(
        "_id", to_stored_text(F.col("popups")).alias("__text"), F.lit(True).alias("__hit"))
    b = buildings.join(fresh, "_id", "left")
    cols = [F.when(F.col("__hit").isNotNull(), F.col("__text")).otherwise(F.col("popups")).alias("popups")
            if c == "popups" else F.col(c) for c in buildings.columns]
    return {"popups": popups.unionByName(new), "buildings": b.select(*cols)}
