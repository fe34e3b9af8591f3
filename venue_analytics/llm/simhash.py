"""Near-duplicate groups by SimHash, searched with a hierarchical index in Gray order.

A text's fingerprint has one bit for each of 64 votes of its word shingles.
Texts are linked when their fingerprints differ in few bits, and groups are
what links connect.

Search.  If two fingerprints differ in at most two bits, one of three thirds
of their bits is equal.  So each distinct fingerprint is dealt out three
times, turned so that another third leads, to buckets that share the leading
bits.  Within a bucket, fingerprints are sorted by Gray rank, which puts
fingerprints with few differing bits side by side.  Runs of neighbours become
nodes that hold the bits all their members share, and runs of nodes become
nodes above them.  A query walks down from the top, adds up the differences to
the shared bits, and leaves out a whole node once there are too many.

Links do not leave a task as pairs: each task joins what is linked and returns
one row per member.  A bucket too large to compare in one task is joined
through the fingerprints that lie one bit from its members: two members are
linked exactly if they meet at one of those.

Rows: NULL and empty texts have the fingerprint 0 and are linked like others;
a NULL id is given the group of its text; repeated rows are in the same group;
an empty table gives an empty result.
"""

from __future__ import annotations

import string
from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from venue_analytics.llm.spread import broadcast_if_small, kept, without_rows
from venue_analytics.operators.identity import connected_components

SHINGLE_WORDS = 3
MAX_BITS = 2
HASH_SEED = 42
LEADING_BITS = 21  # a third of the fingerprint
BUCKETS_TOGETHER = 8192
LARGEST_BUCKET = 32_768  # some seconds of comparisons
NODE_SIZE = 16
_HASHES_AT_ONCE = 1 << 16
_PAIRS_AT_ONCE = 1 << 22
_LOWER = bytes.maketrans(string.ascii_uppercase.encode(), string.ascii_lowercase.encode())


def fingerprint(text: str, shingle_words: int = SHINGLE_WORDS) -> int:
    """The SimHash of a text: bit b is set if it is set in more than half of the shingles' hashes."""
    words = text.encode().translate(_LOWER).split()  # bytes split at ASCII white space only
    if not words:
        return 0
    n = max(1, len(words) - shingle_words + 1)
    set_bits = np.zeros(64, "u8")
    for first in range(0, n, _HASHES_AT_ONCE):
        part = words[first:first + _HASHES_AT_ONCE + shingle_words - 1]
        shingles = zip(*[part[i:] for i in range(shingle_words)]) if len(words) >= shingle_words else [words]
        hashes = np.array([xxhash.xxh64_intdigest(b" ".join(s), HASH_SEED) for s in shingles], "<u8")
        set_bits += np.unpackbits(hashes.view("u1").reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype="u4")
    return int(np.packbits(set_bits * 2 > n, bitorder="little").view("<i8")[0])


def fingerprints(docs: DataFrame, id_col: str, text_col: str, shingle_words: int) -> DataFrame:
    """doc_id and fingerprint (as a signed long) of every row, written once."""

    @F.pandas_udf("long")
    def of(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in texts:
            yield pd.Series([fingerprint(t, shingle_words) for t in batch], dtype="int64")

    return kept(docs.select(F.col(id_col).alias("doc_id"), of(F.coalesce(text_col, F.lit(""))).alias("fingerprint")))


def gray_rank(values: np.ndarray) -> np.ndarray:
    """Position of each value in the Gray code, where neighbours differ in one bit."""
    rank = values.copy()
    for shift in (1, 2, 4, 8, 16, 32):
        rank ^= rank >> np.uint64(shift)
    return rank


class GrayIndex:
    """Hierarchical index over fingerprints in Gray order; only members of one bucket are compared."""

    def __init__(self, values: np.ndarray, buckets: np.ndarray):
        self.values = values
        self.levels: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []  # shared ones, shared bits, first child
        ones, zeros, bucket = values, ~values, buckets
        while True:
            tops = np.flatnonzero(np.r_[True, bucket[1:] != bucket[:-1]])
            sizes = np.diff(np.r_[tops, len(bucket)])
            place = np.arange(len(bucket)) - np.repeat(tops, sizes)
            first = np.flatnonzero(place % NODE_SIZE == 0)
            ones, zeros = np.bitwise_and.reduceat(ones, first), np.bitwise_and.reduceat(zeros, first)
            if not self.levels:
                self.root_of = np.repeat(np.arange(len(tops)), sizes)
                self.bucket_size = np.repeat(sizes, sizes)
            self.levels.append((ones, ones | zeros, np.r_[first, len(bucket)]))
            bucket = bucket[first]
            if len(first) == len(tops):
                break

    def links(self, max_bits: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Pairs of positions at most ``max_bits`` apart, each once, a bounded number of comparisons at a time."""
        block = np.cumsum(self.bucket_size) // _PAIRS_AT_ONCE
        for queries in np.split(np.arange(len(self.values)), np.flatnonzero(np.diff(block)) + 1):
            queries = queries[self.bucket_size[queries] > 1]
            nodes = self.root_of[queries]
            for ones, shared, first in reversed(self.levels):
                near = np.bitwise_count((self.values[queries] ^ ones[nodes]) & shared[nodes]) <= max_bits
                queries, nodes = queries[near], nodes[near]
                n = first[nodes + 1] - first[nodes]
                nodes = np.repeat(first[nodes] - np.cumsum(n) + n, n) + np.arange(n.sum())
                queries = np.repeat(queries, n)
            near = (queries < nodes) & (np.bitwise_count(self.values[queries] ^ self.values[nodes]) <= max_bits)
            yield queries[near], nodes[near]


def join_labels(labels: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Merge the groups that the links (a, b) connect; a label is the least position of its group."""
    while len(a):
        low, high = np.minimum(labels[a], labels[b]), np.maximum(labels[a], labels[b])
        open_ = low != high
        a, b = a[open_], b[open_]
        np.minimum.at(labels, high[open_], low[open_])
        while not np.array_equal(labels, labels[labels]):
            labels = labels[labels]
    return labels


def _search(max_bits: int):
    def search(rows: pd.DataFrame) -> pd.DataFrame:
        turned = rows["turned"].to_numpy().view("u8")
        order = np.argsort(gray_rank(turned))
        values, nodes = turned[order], rows["node"].to_numpy()[order]
        index = GrayIndex(values, values >> np.uint64(64 - LEADING_BITS))
        labels = np.arange(len(values))
        for a, b in index.links(max_bits):
            labels = join_labels(labels, a, b)
        linked = labels != np.arange(len(values))
        return pd.DataFrame({"src": nodes[linked], "dst": nodes[labels[linked]]})

    return search


def _met_halfway(members: DataFrame) -> DataFrame:
    """Links of members of large buckets, through the values one bit away from them (and themselves).

    Members turned differently are kept apart: they would meet at values that neither is near to.
    """
    flips = F.array(F.lit(0).cast("long"), *[F.shiftleft(F.lit(1).cast("long"), b) for b in range(64)])
    met = (members.select("third", "node", F.explode(F.transform(flips, lambda f: F.col("turned").bitwiseXOR(f))).alias("value"))
           .groupBy("third", "value").agg(F.collect_set("node").alias("nodes")).where(F.size("nodes") > 1))  # 65 at most
    return met.select(F.explode("nodes").alias("src"), F.array_min("nodes").alias("dst")).where("src <> dst").distinct()


def fingerprint_links(nodes: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """Links (src, dst) that connect all nodes whose fingerprints differ in at most ``max_bits`` (two at most) bits.

    ``nodes`` is a written table of distinct fingerprints, each with its ``node`` id.
    """
    if not 0 <= max_bits <= 2:
        raise ValueError("thirds of a fingerprint find up to two differing bits")
    fp = F.col("fingerprint")
    turns = F.array(*[F.struct(F.lit(t).alias("third"), (fp if t == 0 else F.shiftleft(fp, t * LEADING_BITS).bitwiseOR(
        F.shiftrightunsigned(fp, 64 - t * LEADING_BITS))).alias("turned")) for t in range(3)])
    dealt = (nodes.select("node", F.explode(turns).alias("t")).select("node", "t.*")
             .withColumn("bucket", F.shiftrightunsigned("turned", 64 - LEADING_BITS)))
    large = kept(dealt.groupBy("third", "bucket").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > LARGEST_BUCKET))
    if max_bits == 2 and large.count():
        large = broadcast_if_small(large.drop("n"))
        hot = _met_halfway(dealt.join(large, ["third", "bucket"], "left_semi").select("third", "node", "turned"))
        dealt = dealt.join(large, ["third", "bucket"], "left_anti")
    else:
        hot = None
    together = max(1, nodes.count() // BUCKETS_TOGETHER)
    found = (dealt.withColumn("together", F.pmod(F.hash("bucket"), F.lit(together)))
             .groupBy("third", "together").applyInPandas(lambda rows: _search(max_bits)(rows), "src long, dst long"))
    return found if hot is None else found.unionByName(hot)


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """Per row: doc_id, fingerprint (16 hex digits) and component_id, the least doc_id that links reach."""
    prints = fingerprints(docs, id_col, text_col, shingle_words)
    # a fingerprint is known by its least document id, so the least node of a group is its least document
    nodes = kept(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("node")))
    groups = connected_components(fingerprint_links(nodes.where("node is not null"), max_bits))
    named = (nodes.join(groups, "node", "left")
             .select("fingerprint", F.coalesce("component", "node").alias("component_id")))
    return prints.join(named, "fingerprint").select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def keep_one_each(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with one row of each group left: that of the least id.  Rows without an id stay.

    Rows are known by id and text, so texts that share an id are grouped and kept apart.
    """
    key = F.struct(F.col(id_col).alias("id"), F.xxhash64(text_col).alias("text_key"))
    rows = docs.where(F.col(id_col).isNotNull()).select(key.alias("row"), F.col(text_col).alias("text"))
    prints = fingerprints(rows, "row", "text", SHINGLE_WORDS)
    nodes = kept(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first")).withColumn("node", F.col("fingerprint")))
    groups = connected_components(fingerprint_links(nodes))
    first = (nodes.join(groups, "node", "left").groupBy(F.coalesce("component", "node")).agg(F.min("first").alias("doc_id"))
             .select("doc_id"))
    others = prints.select("doc_id").join(first, "doc_id", "left_anti").select("doc_id.*")
    repeated = kept(prints.groupBy("doc_id").count().where("count > 1").join(first, "doc_id", "left_semi").select("doc_id.*"))
    one_each = without_rows(docs, id_col, text_col, others.unionByName(repeated).withColumnRenamed("id", "doc_id"))
    if repeated.isEmpty():
        return one_each
    # rows equal in id and text cannot be told apart, so one of them is picked as a whole
    copies = docs.alias("d").join(repeated.alias("r"), (F.col(f"d.{id_col}") == F.col("r.id"))
                                  & (F.xxhash64(F.col(f"d.{text_col}")) == F.col("r.text_key")), "left_semi")
    picked = copies.groupBy(F.col(id_col).alias("1"), F.xxhash64(text_col).alias("2")).agg(F.any_value(F.struct("*")).alias("3"))
    return one_each.unionByName(picked.select("3.*"))
