"""Account clusters: connected components of the "shares an email or nickname" relation.

Links are built as stars (every account to the least id sharing its key),
never as all pairs, so a key shared by many accounts costs one edge per
account.  Components are found with the large-star / small-star iteration
of Kiveris et al., "Connected Components in MapReduce and Beyond" (SoCC
2014), which converges in a logarithmic number of rounds however long the
chains are.  Each round is checkpointed to keep the lineage short.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from venue_analytics.functions.text import trim_whitespace
from venue_analytics.session import checkpoint_root


def _canonical(edges: DataFrame, a: str, b: str) -> DataFrame:
    return (edges.where(F.col(a) != F.col(b))
            .select(F.least(a, b).alias("lo"), F.greatest(a, b).alias("hi")).distinct())


def _both_ways(edges: DataFrame) -> DataFrame:
    return edges.select(F.col("lo").alias("u"), F.col("hi").alias("v")).unionByName(
        edges.select(F.col("hi").alias("u"), F.col("lo").alias("v")))


def _large_star(edges: DataFrame) -> DataFrame:
    both = _both_ways(edges)
    mins = both.groupBy("u").agg(F.min("v").alias("m"))
    out = both.where(F.col("v") > F.col("u")).join(mins, "u").select("v", F.least("u", "m").alias("m"))
    return _canonical(out, "v", "m")


def _small_star(edges: DataFrame) -> DataFrame:
    lower = _both_ways(edges).where(F.col("v") < F.col("u"))
    mins = lower.groupBy("u").agg(F.min("v").alias("m"))
    out = lower.join(mins, "u").select("v", "m").unionByName(mins.select(F.col("u").alias("v"), "m"))
    return _canonical(out, "v", "m")


def _fingerprint(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("lo", "hi").cast("decimal(38,0)"))).first())


def _same_edges(a: DataFrame, b: DataFrame, fa: tuple, fb: tuple) -> bool:
    """Exact set equality; the cheap count-and-hash fingerprints rule most rounds out first."""
    if fa != fb:
        return False
    return a.exceptAll(b).limit(1).count() == 0 and b.exceptAll(a).limit(1).count() == 0


def connected_components(edges: DataFrame, src: str = "src", dst: str = "dst") -> DataFrame:
    """Map every node that has an edge to the least node of its component: (node, component)."""
    checkpoint_root(edges.sparkSession)
    current = _canonical(edges, src, dst).checkpoint(eager=True)
    current_fp = _fingerprint(current)
    done = False
    while not done:
        nxt = _small_star(_large_star(current)).checkpoint(eager=True)
        nxt_fp = _fingerprint(nxt)
        done = _same_edges(nxt, current, nxt_fp, current_fp)
        current, current_fp = nxt, nxt_fp
    # converged: every edge joins a node to its component's least node
    labels = current.select(F.col("hi").alias("node"), F.col("lo").alias("component")).unionByName(
        current.select(F.col("lo").alias("node"), F.col("lo").alias("component")))
    return labels.groupBy("node").agg(F.min("component").alias("component"))


def key_link_edges(users: DataFrame, key_columns: tuple[str, ...] = ("email", "nickname")) -> DataFrame:
    """Star edges (src, dst): each account to the least id sharing a normalised key.

    Keys are trimmed of whitespace and lower-cased; NULL or empty keys never
    link.  Each key
    column is its own key space.
    """
    parts = []
    for c in key_columns:
        parts.append(users.select("_id", F.lit(c).alias("__kind"), F.lower(trim_whitespace(c)).alias("__key")))
    keyed = parts[0]
    for p in parts[1:]:
        keyed = keyed.unionByName(p)
    keyed = keyed.where(F.col("__key").isNotNull() & (F.col("__key") != F.lit("")))
    roots = keyed.groupBy("__kind", "__key").agg(F.min("_id").alias("dst"))
    return keyed.join(roots, ["__kind", "__key"]).select(F.col("_id").alias("src"), "dst") \
        .where(F.col("src") != F.col("dst"))


def user_identity_clusters(users: DataFrame) -> DataFrame:
    """Every account with its cluster (least id in the component) and the cluster's size."""
    comps = connected_components(key_link_edges(users))
    labelled = users.select("_id").join(comps.withColumnRenamed("node", "_id"), "_id", "left") \
        .select("_id", F.coalesce("component", "_id").alias("cluster_id"))
    sizes = labelled.groupBy("cluster_id").agg(F.count(F.lit(1)).alias("size"))
    return labelled.join(sizes, "cluster_id").select("_id", "cluster_id", "size")
