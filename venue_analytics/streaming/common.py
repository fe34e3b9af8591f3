"""Stream sources, per-batch changelog sinks and run helpers."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from venue_analytics.sources.tables import SCHEMAS


def read_stream(spark: SparkSession, location: str, table: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream a catalogue table from a folder of Parquet files, in file order.

    ``location`` is either the table's own folder or a data folder holding a
    single ``<table>.parquet`` file (a file cannot be a stream source, so the
    data folder is read with a file-name filter).
    """
    reader = spark.readStream.schema(SCHEMAS[table])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    single = f"{location.rstrip('/')}/{table}.parquet"
    kind = path_kind(spark, single)
    if kind == "file":
        return reader.option("pathGlobFilter", f"{table}.parquet").parquet(location)
    if kind == "dir":
        return reader.parquet(single)
    return reader.parquet(location)


def path_kind(spark: SparkSession, path: str) -> str | None:
    """'file', 'dir' or None (missing), for any file system Hadoop can reach."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(hpath):
        return None
    return "file" if fs.getFileStatus(hpath).isFile() else "dir"


def batch_path(root: str, name: str, batch_id: int) -> str:
    return f"{root.rstrip('/')}/{name}/batch_id={batch_id}"


def write_batch(df: DataFrame, root: str, name: str, batch_id: int, split_by: str | None = None) -> None:
    """Write one micro-batch's rows; re-running the batch overwrites the same folder.

    ``split_by`` names a column with few values; rows of each get a sub-folder,
    so readers that filter on it open only what they need.
    """
    write_split(df, batch_path(root, name, batch_id), split_by)


def write_split(df: DataFrame, path: str, split_by: str | None) -> None:
    if split_by is None:
        df.write.mode("overwrite").parquet(path)
    else:
        df.repartition(split_by).write.mode("overwrite").partitionBy(split_by).parquet(path)


def read_changelog(spark: SparkSession, root: str, name: str, schema: T.StructType) -> DataFrame:
    """All batches of a changelog with their ``batch_id`` (empty when nothing was written)."""
    path = f"{root.rstrip('/')}/{name}"
    full = T.StructType(list(schema.fields) + [T.StructField("batch_id", T.LongType())])
    try:
        return spark.read.schema(full).option("basePath", path).parquet(path)
    except AnalysisException:
        return spark.createDataFrame([], full)


def latest(changelog: DataFrame, keys: list[str], values: list[str]) -> DataFrame:
    """Per key, the values written by the latest batch."""
    packed = F.struct(*values)
    return (changelog.groupBy(*keys).agg(F.max_by(packed, F.col("batch_id")).alias("__v"))
            .select(*keys, *[F.col("__v")[v].alias(v) for v in values]))


def run_available(stream_writer_factory: Callable[[], object]) -> None:
    """Start a query built with ``trigger(availableNow=True)`` and wait until it has read everything."""
    query = stream_writer_factory()
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(str(query.exception()))


COMPACT_EVERY = 20  # batches between snapshots of a changelog's compacted state


def list_dirs(spark: SparkSession, path: str) -> list[str]:
    """Names of the sub-folders of ``path`` (empty when it does not exist)."""
    if path_kind(spark, path) != "dir":
        return []
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return [s.getPath().getName() for s in fs.listStatus(hpath) if s.isDirectory()]


def _newest_snapshot(spark: SparkSession, root: str, name: str, before: int | None = None) -> int | None:
    done = [int(d.split("=", 1)[1]) for d in list_dirs(spark, f"{root.rstrip('/')}/{name}_snapshot")
            if d.startswith("upto=")]
    done = [n for n in done if before is None or n < before]
    complete = [n for n in done
                if path_kind(spark, f"{root.rstrip('/')}/{name}_snapshot/upto={n}/_SUCCESS") == "file"]
    return max(complete) if complete else None


def _reduce(rows: DataFrame, keys: list[str], values: list[str], how: str) -> DataFrame:
    if how == "sum":
        return rows.groupBy(*keys).agg(*[F.sum(v).alias(v) for v in values])
    return latest(rows, keys, values)


def current_state(spark: SparkSession, root: str, name: str, schema: T.StructType, keys: list[str],
                  values: list[str], how: str = "latest", through: int | None = None) -> DataFrame:
    """A changelog's current state: the newest snapshot plus the batches written after it.

    ``how`` is ``latest`` (the last written values win) or ``sum`` (values
    add up, as for count deltas).  ``through`` limits the state to batches up
    to that id, using only snapshots taken before it.
    """
    log = read_changelog(spark, root, name, schema)
    if through is not None:
        log = log.where(F.col("batch_id") <= through)
    upto = _newest_snapshot(spark, root, name, before=through)
    if upto is None:
        return _reduce(log, keys, values, how)
    snap = spark.read.schema(T.StructType([schema[c] for c in keys + values])).parquet(
        f"{root.rstrip('/')}/{name}_snapshot/upto={upto}").withColumn("batch_id", F.lit(upto).cast("long"))
    recent = log.where(F.col("batch_id") > upto).select(*keys, *values, "batch_id")
    return _reduce(snap.unionByName(recent), keys, values, how)


def maybe_compact(spark: SparkSession, root: str, name: str, schema: T.StructType, keys: list[str],
                  values: list[str], batch_id: int, how: str = "latest", every: int = COMPACT_EVERY,
                  split_by: str | None = None) -> None:
    """Every ``every`` batches, write the compacted state up to ``batch_id`` as a snapshot.

    Re-running a batch rewrites the same snapshot folder.  Older batch
    folders stay in place; readers skip everything a snapshot covers.
    """
    if every <= 0 or (batch_id + 1) % every != 0:
        return
    state = current_state(spark, root, name, schema, keys, values, how, through=batch_id).select(*keys, *values)
    write_split(state, f"{root.rstrip('/')}/{name}_snapshot/upto={batch_id}", split_by)
