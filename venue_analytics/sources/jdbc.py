"""Relational-database transfer: write a table over JDBC and read it back in parallel ranges.

Reads split the key range into ``num_partitions`` strides; Spark's first
stride also takes keys below the lower bound and NULL keys, and the last one
keys above the upper bound, so no row is lost or doubled at range edges.
The caller supplies the database (URL, driver and credentials).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def write_jdbc(df: DataFrame, url: str, table: str, properties: dict[str, str], mode: str = "overwrite",
               batch_size: int = 10_000, num_writers: int | None = None) -> None:
    """Append or overwrite ``table`` with ``df``; ``num_writers`` caps concurrent connections."""
    out = df.coalesce(num_writers) if num_writers else df
    out.write.mode(mode).option("batchsize", str(batch_size)).jdbc(url, table, properties=properties)


def read_jdbc_ranges(spark: SparkSession, url: str, table: str, key: str, properties: dict[str, str],
                     num_partitions: int = 8, fetch_size: int = 10_000) -> DataFrame:
    """Read ``table`` split into ``num_partitions`` parallel reads over ranges of ``key``."""
    bounds = (spark.read.jdbc(url, f"(SELECT MIN({key}) AS lo, MAX({key}) AS hi FROM {table}) b",
                              properties=properties).first())
    if bounds is None or bounds["lo"] is None:
        return spark.read.jdbc(url, table, properties=properties)
    props = dict(properties, fetchsize=str(fetch_size))
    return spark.read.jdbc(url, table, column=key, lowerBound=int(bounds["lo"]), upperBound=int(bounds["hi"]) + 1,
                           numPartitions=num_partitions, properties=props)


def round_trip(df: DataFrame, url: str, table: str, key: str, properties: dict[str, str],
               num_partitions: int = 8) -> DataFrame:
    """Write ``df`` to the database and read it back in parallel ranges, with the original column order."""
    write_jdbc(df, url, table, properties)
    back = read_jdbc_ranges(df.sparkSession, url, table, key, properties, num_partitions)
    return back.select(*[F.col(c).cast(df.schema[c].dataType) for c in df.columns])
