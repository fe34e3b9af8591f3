"""Streaming request validation with the same verdicts as the batch ingestion.

Copies of a request share its ``seq``; a stateful de-duplication on ``seq``
drops copies in later batches and after restarts.  There is no watermark,
because late requests must still be classified (the de-duplication state
grows with the number of requests; use a RocksDB state store at scale).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from venue_analytics.sources import requests as rq
from venue_analytics.streaming.common import read_changelog, write_batch

VERDICT_LOG = T.StructType([T.StructField("seq", T.LongType()), T.StructField("route", T.StringType()),
                            T.StructField("status", T.StringType()), T.StructField("reason", T.StringType())])


def publish_ingest_batch(batch: DataFrame, batch_id: int, sink_root: str) -> None:
    """Write one batch's verdicts, typed accepted requests per route and the quarantine."""
    classified = rq.classify(batch, dedup=False).persist()
    try:
        write_batch(rq.verdicts(classified), sink_root, "verdicts", batch_id)
        write_batch(rq.quarantine(classified), sink_root, "quarantine", batch_id)
        rq.typed_all_routes(classified).write.mode("overwrite").partitionBy("route_slug").parquet(
            f"{sink_root}/accepted/batch_id={batch_id}")
    finally:
        classified.unpersist()


def start_ingest_stream(requests: DataFrame, sink_root: str, checkpoint: str, available_now: bool = True):
    deduped = requests.dropDuplicates(["seq"])
    writer = (deduped.writeStream.outputMode("append")
              .foreachBatch(lambda batch, batch_id: publish_ingest_batch(batch, batch_id, sink_root))
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def all_verdicts(spark: SparkSession, sink_root: str) -> DataFrame:
    return read_changelog(spark, sink_root, "verdicts", VERDICT_LOG).drop("batch_id")
