"""Versioned snapshots: tables are never changed in place.

A version is a folder holding one ``<table>.parquet`` folder per table, the
same layout as a data folder, so every job can read a published version.
A small ``_manifest`` (written last) marks the version as complete; tables
written together in one version are published together.
"""

from __future__ import annotations

import datetime as dt
import json
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from venue_analytics.sources.tables import SCHEMAS, conform, read_table, table_path


def new_version_dir(root: str) -> str:
    stamp = dt.datetime.now(dt.timezone.utc).strftime("%Y%m%dT%H%M%S")
    return f"{root.rstrip('/')}/v={stamp}-{uuid.uuid4().hex[:8]}"


def write_table(df: DataFrame, folder: str, table: str) -> str:
    """Write one table (conformed to its schema when it is a catalogue table)."""
    out = conform(df, table) if table in SCHEMAS else df
    path = table_path(folder, table)
    out.write.mode("overwrite").parquet(path)
    return path


def publish(spark: SparkSession, root: str, tables: dict[str, DataFrame], meta: dict | None = None) -> str:
    """Write all ``tables`` into a new version folder, then its manifest."""
    previous = latest_manifest(spark, root)
    version = new_version_dir(root)
    for name, df in tables.items():
        write_table(df, version, name)
    manifest = {"tables": sorted(tables), "version": version, "number": previous["number"] + 1 if previous else 1,
                **(meta or {})}
    spark.createDataFrame([(json.dumps(manifest, sort_keys=True),)], "manifest string") \
        .coalesce(1).write.mode("overwrite").text(f"{version}/_manifest")
    return version


def read_version(spark: SparkSession, version: str, table: str) -> DataFrame:
    return read_table(spark, version, table) if table in SCHEMAS else spark.read.parquet(table_path(version, table))


def latest_manifest(spark: SparkSession, root: str) -> dict | None:
    """The manifest of the newest complete version under ``root``, or None when there is none."""
    try:
        lines = spark.read.text(f"{root.rstrip('/')}/v=*/_manifest")
    except AnalysisException:
        return None
    number = F.get_json_object("value", "$.number").cast("long")
    newest = lines.orderBy(number.desc(), F.col("value").desc()).limit(1).collect()
    return json.loads(newest[0]["value"]) if newest else None
