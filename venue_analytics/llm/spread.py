"""Helpers that keep work spread out: size-checked broadcasts and prefix sums without a hot task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from venue_analytics.session import checkpoint_root

# Rows of a few hundred bytes at most, so a broadcast stays in the low hundreds of MB.
MAX_BROADCAST_ROWS = 500_000


def kept(df: DataFrame) -> DataFrame:
    """Write ``df`` once to the shared checkpoint folder and go on from there."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def broadcast_if_small(df: DataFrame, max_rows: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """Mark a kept (already written) ``df`` for broadcast when it has few enough rows; else leave it to shuffle."""
    return F.broadcast(df) if df.count() <= max_rows else df


def broadcast_blocks(df: DataFrame, key: str, max_rows: int = MAX_BROADCAST_ROWS) -> list[DataFrame]:
    """A kept ``df`` as blocks by ``key`` that are each small enough to broadcast; together they hold every row."""
    blocks = -(-df.count() // max_rows)
    if blocks <= 1:
        return [F.broadcast(df)]
    return [F.broadcast(df.where(F.pmod(F.hash(key), F.lit(blocks)) == b)) for b in range(blocks)]


def mark_likely(df: DataFrame, key: Column, keys: DataFrame, name: str) -> DataFrame:
    """Add whether ``key``, a hash, may be among ``keys`` (a written table with one column of hashes).

    True for every key that is, and for few others as long as there are not many
    more keys than bits.  The bitmap that decides it has a fixed size of 16 MB.
    Rows that are surely without a partner need not be shuffled for a join.
    """
    def place(column: Column) -> Column:
        return F.pmod(column, F.lit(1 << 27)) + 1

    bits = (keys.select(place(F.col(keys.columns[0])).alias("_place")).groupBy(F.bitmap_bucket_number("_place").alias("_chunk"))
            .agg(F.bitmap_construct_agg(F.bitmap_bit_position("_place")).alias("_bits")))  # 4096 rows of 4 KB at most
    position = F.bitmap_bit_position(place(key))
    byte = F.conv(F.hex(F.substring("_bits", F.floor(position / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("long")
    bit = F.floor(byte / F.pow(F.lit(2), position % 8)) % 2
    return (df.join(F.broadcast(bits), F.bitmap_bucket_number(place(key)) == F.col("_chunk"), "left")
            .withColumn(name, F.coalesce(bit == 1, F.lit(False))).drop("_chunk", "_bits"))


def with_weight_before(df: DataFrame, group: str, order: Sequence[str], weight: str, name: str) -> DataFrame:
    """Add the summed ``weight`` of the rows before each row of its ``group``.

    Rows are dealt by ranges of (group, order), so one large group spreads over
    many tasks; each range then starts from the sum of the ranges before it.
    ``group`` must not be NULL.
    """
    ranged = kept(df.repartitionByRange(group, *order).withColumn("_range", F.spark_partition_id()))
    before = Window.partitionBy(group).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    starts = (ranged.groupBy(group, "_range").agg(F.sum(weight).alias("_sum"))
              .select(group, "_range", F.coalesce(F.sum("_sum").over(before), F.lit(0)).alias("_start")))
    within = Window.partitionBy(group, "_range").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    return (ranged.withColumn("_within", F.coalesce(F.sum(weight).over(within), F.lit(0)))
            .join(starts, [group, "_range"])
            .withColumn(name, F.col("_start") + F.col("_within"))
            .drop("_range", "_start", "_within"))


def without_rows(docs: DataFrame, id_col: str, text_col: str, rejected: DataFrame) -> DataFrame:
    """``docs`` without the rows named by ``rejected`` (doc_id and text_key, the hash of the text)."""
    rejected = broadcast_if_small(kept(rejected.select("doc_id", "text_key")))
    same = F.col(f"d.{id_col}").eqNullSafe(F.col("r.doc_id")) & (F.xxhash64(F.col(f"d.{text_col}")) == F.col("r.text_key"))
    return docs.alias("d").join(rejected.alias("r"), same, "left_anti")
