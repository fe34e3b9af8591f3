"""Like state: stored likes, button presses (toggles) and their aggregates.

A press flips a (user, venue) pair.  Redelivered copies share an
``event_id`` and are removed first; presses without a venue are ignored.
A pair is liked at the end when it was liked initially XOR it was pressed
an odd number of times, so the final state needs only a per-pair count:
one aggregation, no ordering.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from venue_analytics.functions.tasks import in_small_tasks

PAIR = ["userId", "buildingId"]


def dedup_toggles(toggles: DataFrame) -> DataFrame:
    """One row per ``event_id``; copies are identical, so any one is kept."""
    return toggles.dropDuplicates(["event_id"])


def counted_toggles(toggles: DataFrame) -> DataFrame:
    """Toggles that count: one per event, with a venue id."""
    return dedup_toggles(toggles.where(F.col("buildingId").isNotNull()))


def pair_state(likes: DataFrame, toggles: DataFrame) -> DataFrame:
    """Per touched pair: ``initial`` (0/1), ``presses`` and ``liked`` (bool) after all toggles."""
    rows = toggles.count()
    toggles = in_small_tasks(toggles.select("event_id", *PAIR), rows, "event_id")
    initial = likes.select(*PAIR, F.lit(1).alias("initial"), F.lit(0).alias("presses"))
    pressed = counted_toggles(toggles).select(*PAIR, F.lit(0).alias("initial"), F.lit(1).alias("presses"))
    state = (in_small_tasks(initial.unionByName(pressed), rows + likes.count(), *PAIR).groupBy(*PAIR)
             .agg(F.max("initial").alias("initial"), F.sum("presses").cast("long").alias("presses")))
    return state.withColumn("liked", ((F.col("initial") + F.col("presses")) % 2) == 1)


def apply_toggles(likes: DataFrame, toggles: DataFrame) -> DataFrame:
    """The next like table: one row per pair liked after all toggles."""
    return pair_state(likes, toggles).where("liked").select(*PAIR)


def toggle_history(likes: DataFrame, toggles: DataFrame) -> DataFrame:
    """The pair's state right after each toggle, ordered by (ts, event_id) within the pair.

    A pair's presses are split by day: per (pair, day) counts give each day's
    offset (a window over the pair's days only), and presses are ranked
    within their (pair, day).  So no task holds all presses of one pair, and
    the initial state is joined on the small per-day table.
    """
    t = counted_toggles(toggles).select("event_id", *PAIR, "ts").withColumn("day", F.date_trunc("day", "ts"))
    per_day = t.groupBy(*PAIR, "day").agg(F.count(F.lit(1)).alias("n"))
    earlier = Window.partitionBy(*PAIR).orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    initial = likes.select(*PAIR).distinct().withColumn("initial", F.lit(1))
    offsets = (per_day.withColumn("before", F.coalesce(F.sum("n").over(earlier), F.lit(0)))
               .join(initial, PAIR, "left").select(*PAIR, "day", "before",
                                                   F.coalesce("initial", F.lit(0)).alias("initial")))
    within = Window.partitionBy(*PAIR, "day").orderBy("ts", "event_id")
    ranked = t.join(offsets, [*PAIR, "day"]).withColumn("step", (F.col("before") + F.row_number().over(within)))
    return ranked.select("event_id", *PAIR, "ts", F.col("step").cast("int").alias("step"),
                         ((F.col("initial") + F.col("step")) % 2).cast("int").alias("state"))


def likes_per_building(likes: DataFrame) -> DataFrame:
    """Stored like rows per venue (a pair stored twice counts twice)."""
    return likes.groupBy("buildingId").agg(F.count(F.lit(1)).alias("likes"))


def liked_building_lists(users: DataFrame, likes: DataFrame, distinct: bool = False) -> DataFrame:
    """Per user, the ascending list of liked venue ids; NULL (not empty) without likes.

    Lists are aggregated before the left join, so users without likes get
    NULL rather than an empty list.
    """
    collect = F.collect_set if distinct else F.collect_list
    lists = likes.groupBy("userId").agg(F.sort_array(collect("buildingId")).alias("buildingIdList"))
    return users.select(F.col("_id").alias("userId")).join(lists, "userId", "left")


def like_status_pairs(toggles: DataFrame, likes: DataFrame) -> DataFrame:
    """Every toggled pair with its stored like count (0 when absent)."""
    pairs = toggles.where(F.col("buildingId").isNotNull()).select(*PAIR).distinct()
    stored = likes.groupBy(*PAIR).agg(F.count(F.lit(1)).alias("count"))
    return pairs.join(stored, PAIR, "left").select(*PAIR, F.coalesce("count", F.lit(0)).cast("long").alias("count"))


def likes_after_toggles(likes: DataFrame, toggles: DataFrame) -> DataFrame:
    """Distinct users liking each venue after all toggles (pairs are unique after the state step)."""
    return apply_toggles(likes, toggles).groupBy("buildingId").agg(F.count(F.lit(1)).alias("likes"))


def top_liked_buildings(likes: DataFrame, toggles: DataFrame, buildings: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` most liked known venues after all toggles; ties by venue id."""
    counts = likes_after_toggles(likes, toggles)
    named = counts.join(buildings.select(F.col("_id").alias("buildingId"), "name"), "buildingId")
    order = [F.col("likes").desc(), F.col("buildingId").asc()]
    top = named.orderBy(*order).limit(k)
    # at most k rows remain: the unpartitioned window is bounded
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
                      "buildingId", "name", "likes")


def approx_distinct_likers(toggles: DataFrame, lg_config_k: int = 14) -> DataFrame:
    """HyperLogLog sketch estimate of distinct pressing users per venue.

    DataSketches HLL keeps exact coupons while a venue has few users and
    switches to 2^``lg_config_k`` registers (about 0.8% standard error at 14)
    for large ones, so small venues are not hurt by register collisions.
    Sketches merge map-side, so a hot venue is reduced before the shuffle.
    """
    return (toggles.where(F.col("buildingId").isNotNull()).groupBy("buildingId")
            .agg(F.hll_sketch_estimate(F.hll_sketch_agg("userId", lg_config_k)).cast("double").alias("users")))


def venue_dashboard(buildings: DataFrame, popups: DataFrame, likes: DataFrame, toggles: DataFrame,
                    inquiries: DataFrame) -> DataFrame:
    """Per venue: pop-ups hosted, likes after all toggles and inquiries received (0 when none).

    All four inputs become rows keyed by venue id and meet in one grouping,
    with map-side partial sums, instead of three aggregate-then-join steps.
    Only ids that are venues are kept.
    """
    def tagged(df: DataFrame, key: str, column: str) -> DataFrame:
        return df.where(F.col(key).isNotNull()).select(
            F.col(key).alias("_id"), F.lit(None).cast("string").alias("name"), F.lit(0).alias("is_venue"),
            *[F.lit(1 if c == column else 0).cast("long").alias(c) for c in ("popups", "likes", "inquiries")])

    venues = buildings.select("_id", "name", F.lit(1).alias("is_venue"),
                              *[F.lit(0).cast("long").alias(c) for c in ("popups", "likes", "inquiries")])
    rows = (venues.unionByName(tagged(popups, "buildingId", "popups"))
            .unionByName(tagged(apply_toggles(likes, toggles), "buildingId", "likes"))
            .unionByName(tagged(inquiries, "buildingId", "inquiries")))
    per_venue = rows.groupBy("_id").agg(
        F.max("is_venue").alias("is_venue"), F.first("name", ignorenulls=True).alias("name"),
        *[F.sum(c).alias(c) for c in ("popups", "likes", "inquiries")])
    return per_venue.where(F.col("is_venue") == 1).select("_id", "name", "popups", "likes", "inquiries")


def monthly_like_trend(likes: DataFrame, toggles: DataFrame) -> DataFrame:
    """Per venue and calendar month of press time (UTC): likes gained, lost and the net change.

    Each counted press either likes (state becomes 1) or unlikes the pair;
    counts are summed map-side per (venue, month).
    """
    history = toggle_history(likes, toggles)
    month = F.date_trunc("month", F.to_utc_timestamp("ts", F.current_timezone())).cast("date")
    return (history.groupBy("buildingId", month.alias("month"))
            .agg(F.sum((F.col("state") == 1).cast("long")).alias("gained"),
                 F.sum((F.col("state") == 0).cast("long")).alias("lost"))
            .withColumn("net", F.col("gained") - F.col("lost")))
