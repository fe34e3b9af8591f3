"""Streaming like state: toggles flip pairs as they arrive.

The stream is de-duplicated on ``event_id`` (stateful, so a copy arriving in a
later batch or after a restart is dropped).  The like state needs only each
pair's running press count (a JVM streaming aggregation): liked = initial XOR
odd.  The stored likes are a second stream into the same counts, so they are
read once and every batch publishes the current state of the pairs it touched.

Per-venue counts change by the difference between a pair's state before and
after a batch.  The aggregation therefore counts every row twice: for its pair,
and for its pair within the batch, named by the time the batch started (kept in
the checkpoint, so a batch run again has the same).  The first count less the
second is the state before.  No late event is dropped because there is no
watermark; state grows with the number of events, so a RocksDB state store is
advisable at scale.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from venue_analytics.operators.likes import PAIR
from venue_analytics.streaming.common import COMPACT_EVERY, current_state, maybe_compact, write_batch

PAIR_LOG = T.StructType([T.StructField("userId", T.LongType()), T.StructField("buildingId", T.LongType()),
                         T.StructField("liked", T.IntegerType())])
DELTA_LOG = T.StructType([T.StructField("buildingId", T.LongType()), T.StructField("delta", T.LongType())])

def _stored_and_pressed(toggles: DataFrame, likes: DataFrame) -> DataFrame:
    """Stored likes and counted presses as rows of one stream."""
    pressed = toggles.where(F.col("buildingId").isNotNull()).dropDuplicates(["event_id"])
    return (likes.select(*PAIR, F.lit(0).alias("press"), F.lit(1).alias("stored"))
            .unionByName(pressed.select(*PAIR, F.lit(1).alias("press"), F.lit(0).alias("stored"))))


def pair_press_counts(toggles: DataFrame, likes: DataFrame) -> DataFrame:
    """Streaming running press count per pair with its initial flag, from two streams (all JVM-side)."""
    return (_stored_and_pressed(toggles, likes).groupBy(*PAIR)
            .agg(F.sum("press").alias("presses"), F.max("stored").alias("initial")))


def pair_counts_by_batch(toggles: DataFrame, likes: DataFrame) -> DataFrame:
    """Streaming counts per pair: since the start (``batch_time`` NULL) and within each batch."""
    ever_and_now = F.explode(F.array(F.lit(None).cast("timestamp"), F.current_timestamp()))
    return (_stored_and_pressed(toggles, likes).withColumn("batch_time", ever_and_now).groupBy(*PAIR, "batch_time")
            .agg(F.sum("press").alias("presses"), F.sum("stored").alias("stored")))


def pair_transitions(counts: DataFrame) -> DataFrame:
    """From one batch of ``pair_counts_by_batch``: (userId, buildingId, before, after) of every pair it touched."""
    def total(column: str, where: Column) -> Column:
        return F.sum(F.when(where, F.col(column)).otherwise(0))

    ever, now = F.col("batch_time").isNull(), F.col("batch_time").isNotNull()
    both = counts.groupBy(*PAIR).agg(
        total("presses", ever).alias("presses"), total("stored", ever).alias("stored"),
        total("presses", now).alias("new_presses"), total("stored", now).alias("new_stored"))

    def liked(stored: Column, presses: Column) -> Column:
        return (((stored > 0).cast("int") + presses) % 2).cast("int")

    return both.select(*PAIR, liked(F.col("stored") - F.col("new_stored"), F.col("presses") - F.col("new_presses"))
                       .alias("before"), liked(F.col("stored"), F.col("presses")).alias("after"))


def start_pair_state_stream(toggles: DataFrame, likes: DataFrame, sink_root: str, checkpoint: str,
                            available_now: bool = True,
                            compact_every: int = COMPACT_EVERY):
    """Run the like-state stream; each batch publishes the current state of the pairs it touched.

    ``toggles`` and ``likes`` (the stored likes) are both streams.
    """

    def publish(batch: DataFrame, batch_id: int) -> None:
        liked = ((F.col("initial") + F.col("presses")) % 2).cast("int").alias("liked")
        write_batch(batch.select(*PAIR, liked), sink_root, "pairs", batch_id)
        maybe_compact(batch.sparkSession, sink_root, "pairs", PAIR_LOG, PAIR, ["liked"], batch_id,
                      every=compact_every)

    writer = (pair_press_counts(toggles, likes).writeStream.outputMode("update").foreachBatch(publish)
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def start_like_count_stream(toggles: DataFrame, likes: DataFrame, sink_root: str, checkpoint: str,
                            available_now: bool = True,
                            compact_every: int = COMPACT_EVERY):
    """Run the per-venue count stream; each batch writes touched pairs and per-venue deltas.

    ``toggles`` and ``likes`` (the stored likes) are both streams.
    """

    def publish(batch: DataFrame, batch_id: int) -> None:
        pairs = pair_transitions(batch).persist()
        try:
            write_batch(pairs.select(*PAIR, F.col("after").alias("liked")), sink_root, "pairs", batch_id)
            deltas = pairs.groupBy("buildingId").agg(F.sum(F.col("after") - F.col("before")).cast("long")
                                                     .alias("delta"))
            write_batch(deltas, sink_root, "deltas", batch_id)
        finally:
            pairs.unpersist()
        spark = batch.sparkSession
        maybe_compact(spark, sink_root, "pairs", PAIR_LOG, PAIR, ["liked"], batch_id, every=compact_every)
        maybe_compact(spark, sink_root, "deltas", DELTA_LOG, ["buildingId"], ["delta"], batch_id, how="sum",
                      every=compact_every)

    writer = (pair_counts_by_batch(toggles, likes).writeStream.outputMode("update").foreachBatch(publish)
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def current_like_state(spark: SparkSession, sink_root: str) -> DataFrame:
    """Pairs liked now: those whose latest published state is liked."""
    return current_state(spark, sink_root, "pairs", PAIR_LOG, PAIR, ["liked"]).where(F.col("liked") == 1).select(*PAIR)


def current_likes_per_building(spark: SparkSession, sink_root: str) -> DataFrame:
    """Likes per venue now: the sum of published deltas (0 kept)."""
    return current_state(spark, sink_root, "deltas", DELTA_LOG, ["buildingId"], ["delta"], how="sum").select(
        "buildingId", F.col("delta").alias("likes"))
