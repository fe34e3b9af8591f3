"""Distributed positions and top-k without funnelling data into one task.

``row_number()`` over an unpartitioned window moves every row into a single
task.  ``with_global_position`` instead sorts with Spark's range
partitioning, tags each row with its partition and in-partition index,
materialises that once (a reliable checkpoint, so both uses see the same
rows), and adds a per-partition offset from a table with one row per
partition, which is safe to broadcast.

``top_k_per_group`` keeps the first ``k`` rows of each group in two salted
passes, so a hot group is first cut down in many tasks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from venue_analytics.functions.tasks import in_small_tasks
from venue_analytics.session import checkpoint_root

_PID, _MID, _OFF, _N = "__pid", "__mid", "__offset", "__rows"


def with_global_position(df: DataFrame, order: Sequence[Column], name: str = "position") -> DataFrame:
    """Add a 1-based position following ``order``, which must be a total order.

    The result is checkpointed (durable, survives executor loss) so the
    positions are computed exactly once.
    """
    checkpoint_root(df.sparkSession)
    tagged = (df.orderBy(*order)
              .withColumn(_PID, F.spark_partition_id())
              .withColumn(_MID, F.monotonically_increasing_id())
              .checkpoint(eager=True))
    per_partition = tagged.groupBy(_PID).agg(F.count(F.lit(1)).alias(_N), F.min(_MID).alias("__first"))
    running = Window.orderBy(_PID).rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_partition.select(_PID, "__first", F.coalesce(F.sum(_N).over(running), F.lit(0)).alias(_OFF))
    # one row per partition: bounded by the partition count, so broadcasting is safe
    out = tagged.join(F.broadcast(offsets), _PID)
    out = out.withColumn(name, (F.col(_OFF) + F.col(_MID) - F.col("__first") + 1).cast("long"))
    return out.drop(_PID, _MID, _OFF, "__first")


def top_k_per_group(df: DataFrame, keys: Sequence[str], order: Sequence[Column], k: int, rank_name: str = "rank",
                    salt_buckets: int = 64, salt_cols: Sequence[str] | None = None, rows: int | None = None) -> DataFrame:
    """Keep the first ``k`` rows per group of ``keys`` under a total ``order``.

    Pass one ranks within (group, salt) and keeps ``k``; pass two ranks the
    at most ``k * salt_buckets`` survivors per group.  Both passes are exact.
    ``rows``, about the number of rows in ``df``, bounds what one task sorts.
    """
    salt_source = [F.col(c) for c in (salt_cols or df.columns)]
    salted = df.withColumn("__salt", F.pmod(F.xxhash64(*salt_source), F.lit(salt_buckets)))
    if rows is not None:
        salted = in_small_tasks(salted, rows, *keys, "__salt")
    first = Window.partitionBy(*keys, "__salt").orderBy(*order)
    survivors = salted.withColumn("__r1", F.row_number().over(first)).where(F.col("__r1") <= k)
    if rows is not None:
        survivors = in_small_tasks(survivors, rows, *keys)
    second = Window.partitionBy(*keys).orderBy(*order)
    ranked = survivors.withColumn(rank_name, F.row_number().over(second)).where(F.col(rank_name) <= k)
    return ranked.drop("__salt", "__r1")


def page(df: DataFrame, order: Sequence[Column], page_number: int, limit: int, name: str = "position") -> DataFrame:
    """One page (1-based) of a sorted frame with positions; uses Spark's top-k with offset."""
    if page_number < 1 or limit < 0:
        raise ValueError("page starts at 1 and limit must not be negative")
    start = (page_number - 1) * limit
    rows = df.orderBy(*order).offset(start).limit(limit) if start else df.orderBy(*order).limit(limit)
    # at most ``limit`` rows remain, so a single-partition window is bounded here
    w = Window.orderBy(*order)
    return rows.withColumn(name, (F.row_number().over(w) + F.lit(start)).cast("int"))
