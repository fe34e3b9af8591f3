"""Replay the whole request log into the next version of every table, restartably."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from venue_analytics.plans.request_log import LOG_TABLES, replay
from venue_analytics.plans.snapshots import latest_manifest, publish, read_version
from venue_analytics.session import new_work_dir
from venue_analytics.sources.tables import read_table


def replay_into(spark: SparkSession, data_dir: str, out_root: str, requests: DataFrame | None = None) -> str:
    """Apply the log's requests after the last applied seq under ``out_root``; returns the new version.

    The first run starts from the tables in ``data_dir``; later runs start
    from the newest published version and what it recorded: ``last_seq`` and the greatest ids given.
    """
    previous = latest_manifest(spark, out_root)
    base_dir = previous["version"] if previous else data_dir
    since = previous["last_seq"] if previous else None
    tables = {t: read_table(spark, base_dir, t) for t in LOG_TABLES}
    log = requests if requests is not None else read_table(spark, data_dir, "requests")
    nxt, last_seq, greatest = replay(tables, log, since, previous["issued"] if previous else None)
    done = spark.range(1).select(last_seq.alias("last_seq"), F.struct(*[c.alias(t) for t, c in greatest.items()])
                                 .alias("issued")).first()
    return publish(spark, out_root, nxt, meta=done.asDict(recursive=True))


def apply_request_log(spark: SparkSession, data_dir: str, out_root: str | None = None) -> DataFrame:
    """Replay the whole log against all tables; one row per published table with its size."""
    version = replay_into(spark, data_dir, out_root or new_work_dir(spark, "request-log"))
    manifest_seq = latest_manifest(spark, version.rsplit("/", 1)[0])["last_seq"]
    parts = [read_version(spark, version, t).select(F.lit(t).alias("table"), F.count(F.lit(1)).alias("rows"))
             for t in LOG_TABLES]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.withColumn("last_seq", F.lit(manifest_seq).cast("long"))
