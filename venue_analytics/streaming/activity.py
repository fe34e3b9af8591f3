"""Streaming trend board: presses per venue per hour of press time.

Presses may arrive up to three days after they happened.  The watermark on
``ts`` allows that lateness plus a margin for arrival-order jitter, bounds
the de-duplication state (copies share ``event_id`` and ``ts``) and lets
old hourly windows leave the state.  Windows are chosen by ``ts``, never by
arrival time.  Each batch publishes the updated hourly counts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from venue_analytics.streaming.common import COMPACT_EVERY, current_state, maybe_compact, write_batch

DEFAULT_LATENESS = "4 days"  # three days of allowed lateness plus one day of margin
WINDOW_LOG = T.StructType([T.StructField("buildingId", T.LongType()), T.StructField("window_start", T.TimestampType()),
                           T.StructField("presses", T.LongType())])


def hourly_presses(toggles: DataFrame, lateness: str = DEFAULT_LATENESS) -> DataFrame:
    """Streaming (buildingId, window_start, presses) with each event counted once."""
    counted = (toggles.where(F.col("buildingId").isNotNull()).withWatermark("ts", lateness)
               .dropDuplicatesWithinWatermark(["event_id"]))
    return (counted.groupBy("buildingId", F.window("ts", "1 hour").alias("w"))
            .agg(F.count(F.lit(1)).alias("presses"))
            .select("buildingId", F.col("w.start").alias("window_start"), "presses"))


def start_activity_stream(toggles: DataFrame, sink_root: str, checkpoint: str, lateness: str = DEFAULT_LATENESS,
                          available_now: bool = True, compact_every: int = COMPACT_EVERY):
    def publish(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch, sink_root, "hourly", batch_id)
        maybe_compact(batch.sparkSession, sink_root, "hourly", WINDOW_LOG, ["buildingId", "window_start"],
                      ["presses"], batch_id, every=compact_every)

    writer = (hourly_presses(toggles, lateness).writeStream.outputMode("update").foreachBatch(publish)
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def current_hourly_presses(spark: SparkSession, sink_root: str) -> DataFrame:
    """The latest published count of every (venue, hour)."""
    return current_state(spark, sink_root, "hourly", WINDOW_LOG, ["buildingId", "window_start"], ["presses"])
