"""Free venues near the wished one, for rental inquiries whose days are already taken."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from venue_analytics.operators.inquiries import booked_periods, date_conflicts
from venue_analytics.operators.nearby import nearby_venues, positions

FIRST_REACH, WIDER = 8, 8  # neighbours looked at first, and how many times more in each further round


def inquiry_alternatives(inquiries: DataFrame, popups: DataFrame, buildings: DataFrame, k: int = 3) -> DataFrame:
    """For each inquiry with date conflicts, the ``k`` nearest venues without any: _id, rank, venue_id, distance_m.

    Most wishes find free venues among the first few neighbours.  Only those that do
    not look further, in rounds, until they have enough or have seen every venue.
    Wishes for the same venue and days are answered once.  A venue's bookings are
    kept as the latest end for each first day, so their number is bounded by days.
    """
    wish = ["buildingId", "wish_start", "wish_end"]
    placed = positions(buildings).select("_id").checkpoint(eager=True)
    taken = (date_conflicts(inquiries, popups).where(F.col("conflicts") >= 1)
             .join(placed.withColumnRenamed("_id", "buildingId"), "buildingId", "left_semi").select("_id", *wish).checkpoint(eager=True))
    booked = (booked_periods(popups).groupBy("buildingId", "s").agg(F.max("e").alias("e"))
              .groupBy(F.col("buildingId").alias("venue_id")).agg(F.collect_list(F.struct("s", "e")).alias("booked")).checkpoint(eager=True))
    free = ~F.coalesce(F.exists("booked", lambda p: (p["s"] <= F.col("wish_end")) & (p["e"] >= F.col("wish_start"))), F.lit(False))

    venues, reach, answers = placed.count(), FIRST_REACH, []
    open_ = taken.select(*wish).distinct()
    while True:
        near = nearby_venues(buildings, reach, open_.select(F.col("buildingId").alias("_id"))).select(
            F.col("_id").alias("buildingId"), F.col("rank").alias("place"), F.col("nearby_id").alias("venue_id"), "distance_m")
        nearest = Window.partitionBy(*wish).orderBy("place")
        found = (open_.join(near, "buildingId").join(booked, "venue_id", "left").where(free)
                 .select(*wish, "venue_id", "distance_m", F.row_number().over(nearest).alias("rank"))
                 .where(F.col("rank") <= k).checkpoint(eager=True))
        if reach >= venues:
            answers.append(found)
            break
        enough = found.where(F.col("rank") == k).select(*wish)
        answers.append(found.join(enough, wish, "left_semi"))
        open_ = open_.join(enough, wish, "left_anti").checkpoint(eager=True)
        if open_.isEmpty():
            break
        reach *= WIDER
    return (taken.join(reduce(DataFrame.unionByName, answers), wish)
            .select("_id", "rank", "venue_id", "distance_m"))
