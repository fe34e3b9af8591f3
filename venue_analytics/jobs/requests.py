"""Request-log ingestion: verdicts, typed per-route tables and the quarantine."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from venue_analytics.operators.changes import building_submissions
from venue_analytics.plans.request_log import next_buildings
from venue_analytics.session import checkpoint_root, new_work_dir
from venue_analytics.sources import requests as rq
from venue_analytics.sources.tables import read_table, table_path
from venue_analytics.sources.uploads import image_keys_by_content, unused_images, with_copies
from venue_analytics.sources.uploads import upload_manifest as manifest


def write_ingest_outputs(classified: DataFrame, out_dir: str, mode: str = "overwrite") -> None:
    """Write accepted requests as typed tables (one folder per route), the quarantine and the verdicts."""
    rq.typed_all_routes(classified).write.mode(mode).partitionBy("route_slug").parquet(
        table_path(out_dir, "accepted"))
    rq.quarantine(classified).write.mode(mode).parquet(table_path(out_dir, "quarantine"))
    rq.verdicts(classified).write.mode(mode).parquet(table_path(out_dir, "verdicts"))


def read_accepted(spark: SparkSession, out_dir: str, route: str) -> DataFrame:
    """The typed table of one route written by the ingestion."""
    folder = f"{table_path(out_dir, 'accepted')}/route_slug={rq.ROUTES[route].slug}"
    return spark.read.parquet(folder).select(*rq.route_columns(route))


def ingest_requests(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Validate the whole request log; returns one verdict per distinct seq."""
    target = out_dir or new_work_dir(spark, "request-ingest")
    classified = rq.classify(read_table(spark, data_dir, "requests")).persist()
    try:
        write_ingest_outputs(classified, target)
    finally:
        classified.unpersist()
    return spark.read.parquet(table_path(target, "verdicts"))


def upload_manifest(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Register every uploaded file with its storage key; writes the manifest table."""
    target = out_dir or new_work_dir(spark, "upload-manifest")
    manifest(read_table(spark, data_dir, "requests")).write.mode("overwrite").parquet(table_path(target, "manifest"))
    return spark.read.parquet(table_path(target, "manifest"))


def image_content_manifest(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Register every uploaded image under a hash of its content; writes the manifest table.

    The keys are written first, so that the files' bytes are read only once.
    """
    target = out_dir or new_work_dir(spark, "image-manifest")
    keys = table_path(target, "image_keys")
    image_keys_by_content(read_table(spark, data_dir, "uploaded_images")).write.mode("overwrite").parquet(keys)
    with_copies(spark.read.parquet(keys)).write.mode("overwrite").parquet(table_path(target, "manifest"))
    return spark.read.parquet(table_path(target, "manifest"))


def unused_venue_images(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored venue photos that no venue shows once the whole log is applied."""
    checkpoint_root(spark)
    requests, buildings = read_table(spark, data_dir, "requests"), read_table(spark, data_dir, "buildings")
    classified = rq.classify(requests, (*rq.BUILDING_ROUTES, rq.DELETE)).checkpoint(eager=True)
    venues = next_buildings(classified, buildings, building_submissions(classified, buildings))
    return unused_images(read_table(spark, data_dir, "uploaded_images"), requests, venues)
