"""The nearest other venues of every venue: an exact nearest-neighbour join over a hierarchy of cells.

Positions are points in space, so that neither poles nor the date line are
special, and cells are cubes whose sides double from level to level.  The finest
cell around a position that holds enough venues bounds how far the nearest can
be.  One level up, the ring of cells around the position surely holds them, so a
single equi-join finds all candidates.  Few positions can share a cell and need its
level, however dense or lonely the surroundings, so candidates grow with the
number of venues.  Of many venues at one position, only those with the least ids
can ever be listed, and only these take part.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from venue_analytics.functions.text import strip_spaces
from venue_analytics.session import checkpoint_root

EARTH_RADIUS_M = 6_371_000
FINEST, COARSEST = 2, 24  # sides of 4 m to more than the earth's diameter
_NUMBER = r"-?[0-9]+(?:\.[0-9]+)?"


def positions(buildings: DataFrame) -> DataFrame:
    """_id, lat and lon in degrees of every venue with a valid position."""
    text = strip_spaces("coord")
    degrees = F.split(text, ",")
    found = buildings.where(text.rlike(rf"\A{_NUMBER},{_NUMBER}\z")).select(
        "_id", degrees[0].cast("double").alias("lat"), degrees[1].cast("double").alias("lon"))
    return found.where("lat between -90 and 90 and lon between -180 and 180")


def distance_m(lat1: Column, lon1: Column, lat2: Column, lon2: Column) -> Column:
    """Great-circle distance in whole metres."""
    height = F.pow(F.sin(F.radians(lat2 - lat1) / 2), F.lit(2))
    width = F.cos(F.radians(lat1)) * F.cos(F.radians(lat2)) * F.pow(F.sin(F.radians(lon2 - lon1) / 2), F.lit(2))
    return F.round(2 * EARTH_RADIUS_M * F.asin(F.least(F.sqrt(height + width), F.lit(1.0)))).cast("long")


def _with_cells(spots: DataFrame, level: Column) -> DataFrame:
    side = F.pow(F.lit(2.0), level)
    return spots.withColumns({c: F.floor(F.col(axis) / side) for c, axis in (("cx", "x"), ("cy", "y"), ("cz", "z"))})


def _spots(venues: DataFrame, at_most: int) -> DataFrame:
    """Distinct positions with their ``at_most`` least ids, also as points in space."""
    least = venues.withColumn("n", F.row_number().over(Window.partitionBy("lat", "lon").orderBy("_id"))).where(F.col("n") <= at_most)
    lat, lon = F.radians("lat"), F.radians("lon")
    return least.groupBy("lat", "lon").agg(F.collect_list("_id").alias("ids")).withColumns({
        "x": EARTH_RADIUS_M * F.cos(lat) * F.cos(lon), "y": EARTH_RADIUS_M * F.cos(lat) * F.sin(lon), "z": EARTH_RADIUS_M * F.sin(lat)})


def nearby_venues(buildings: DataFrame, k: int = 5, asking: DataFrame | None = None) -> DataFrame:
    """For each venue, the ``k`` nearest others by distance in metres, then id: _id, rank, nearby_id, distance_m.

    ``asking`` (``_id``) names the venues to answer for; without it, all are.
    """
    checkpoint_root(buildings.sparkSession)
    venues = positions(buildings)
    spots = _spots(venues, k + 1).checkpoint(eager=True)

    cell = ["level", "cx", "cy", "cz"]
    in_cells = _with_cells(spots.withColumn("level", F.explode(F.sequence(F.lit(FINEST), F.lit(COARSEST)))), F.col("level"))
    full = in_cells.groupBy(*cell).agg(F.sum(F.size("ids")).alias("n")).where(F.col("n") > k).drop("n")
    enough = in_cells.join(full, cell).groupBy("lat", "lon").agg(F.min("level").alias("enough"))
    askers = venues if asking is None else venues.join(asking, "_id", "left_semi")
    around = spots.drop("ids") if asking is None else askers.select("lat", "lon").distinct().join(spots.drop("ids"), ["lat", "lon"])
    asked = (around.join(enough, ["lat", "lon"], "left")
             .withColumn("level", F.coalesce("enough", F.lit(COARSEST)) + 1).drop("enough").checkpoint(eager=True))

    levels = [r["level"] for r in asked.select("level").distinct().collect()]  # one of the few levels each
    ring = _with_cells(asked, F.col("level"))
    for axis in ("cx", "cy", "cz"):
        ring = ring.withColumn(axis, F.explode(F.array(*[F.col(axis) + step for step in (-1, 0, 1)])))
    offered = _with_cells(spots.withColumn("level", F.explode(F.array(*map(F.lit, levels)).cast("array<int>"))), F.col("level"))
    a, b = ring.alias("a"), offered.alias("b")
    # venues in one cell are within its diagonal; a metre more, as distances are rounded
    reach = F.sqrt(F.lit(3.0)) * F.pow(F.lit(2.0), F.col("a.level") - 1) + 1
    apart = sum((F.pow(F.col(f"a.{c}") - F.col(f"b.{c}"), F.lit(2)) for c in "xyz"), F.lit(0.0))
    met = a.join(b, cell).where(apart <= reach * reach).select(
        "a.lat", "a.lon", distance_m(F.col("a.lat"), F.col("a.lon"), F.col("b.lat"), F.col("b.lon")).alias("distance_m"),
        F.explode("b.ids").alias("nearby_id"))
    nearest = Window.partitionBy("lat", "lon").orderBy("distance_m", "nearby_id")
    lists = (met.withColumn("n", F.row_number().over(nearest)).where(F.col("n") <= k + 1).groupBy("lat", "lon")
             .agg(F.array_sort(F.collect_list(F.struct("distance_m", "nearby_id"))).alias("near")))
    others = F.slice(F.filter("near", lambda v: v["nearby_id"] != F.col("_id")), 1, k)
    return (askers.join(lists, ["lat", "lon"]).select("_id", F.posexplode(others).alias("at", "v"))
            .select("_id", (F.col("at") + 1).alias("rank"), "v.nearby_id", "v.distance_m"))
