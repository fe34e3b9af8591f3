"""Uploaded image files: one manifest row per file with its storage key."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from venue_analytics.functions.text import image_key
from venue_analytics.sources import requests as rq

UPLOAD_ROUTES = rq.BUILDING_ROUTES + (rq.USER_INFO,)


def upload_manifest(requests: DataFrame) -> DataFrame:
    """(seq, route, position, url, key, over_cap) for every uploaded file of the upload routes.

    ``key`` is the text after the URL's first ``.com/`` up to any next one
    (NULL without one); ``over_cap`` flags requests with more files than the
    route allows (20 on building routes, 1 on profile edits).
    """
    reqs = rq.distinct_requests(requests.where(F.col("route").isin(*UPLOAD_ROUTES)))
    cap = F.when(F.col("route") == F.lit(rq.USER_INFO), F.lit(rq.MAX_PROFILE_FILES)) \
        .otherwise(F.lit(rq.MAX_BUILDING_FILES))
    files = reqs.select("seq", "route", (F.size("files") > cap).alias("over_cap"),
                        F.posexplode("files").alias("pos", "url"))
    return files.select("seq", "route", (F.col("pos") + 1).cast("int").alias("position"), "url",
                        image_key(F.col("url")).alias("key"), "over_cap")


def content_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Image files under ``folder`` keyed by the SHA-256 of their bytes.

    One row per file: path, size, modification time, ``key`` (content hash)
    and ``copies`` (files sharing that content), so repeated uploads are found
    and two uploads never collide on a name.  Zero-byte files carry no image
    and are skipped by Spark's file listing.
    """
    files = (spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(folder)
             .select("path", "length", "modificationTime", F.sha2(F.col("content"), 256).alias("key")))
    copies = files.groupBy("key").agg(F.count(F.lit(1)).alias("copies"))
    return files.join(copies, "key").select("path", "length", "modificationTime", "key", "copies")


def image_keys_by_content(images: DataFrame) -> DataFrame:
    """(_id, path, content_key, size) of stored image files; ``content_key`` is the SHA-256 of the bytes."""
    return images.select("_id", "path", F.sha2("bytes", 256).alias("content_key"),
                         F.octet_length("bytes").cast("long").alias("size"))


def with_copies(keyed: DataFrame) -> DataFrame:
    """Adds the first upload and the number of uploads with the same content; NULL where the file is gone."""
    same = (keyed.where(F.col("content_key").isNotNull()).groupBy("content_key")
            .agg(F.min("_id").alias("first_id"), F.count(F.lit(1)).alias("copies")))
    return keyed.join(same, "content_key", "left").select("_id", "path", "content_key", "size", "first_id", "copies")


def unused_images(images: DataFrame, requests: DataFrame, venues: DataFrame) -> DataFrame:
    """(_id, path, key, size) of photos uploaded for venues that none of ``venues`` shows any more.

    ``requests`` may be rejected ones.  Photos without a key are never shown.
    """
    files = requests.where(F.col("route").isin(*rq.BUILDING_ROUTES)).select(F.explode("files").alias("path")).distinct()
    shown = venues.select(F.explode(F.split("img", ",")).alias("key")).where(F.col("key") != "").distinct()
    stored = images.select("_id", "path", image_key(F.col("path")).alias("key"), F.octet_length("bytes").cast("long").alias("size"))
    return stored.join(files, "path", "left_semi").join(shown, "key", "left_anti").select("_id", "path", "key", "size")
