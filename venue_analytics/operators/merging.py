"""Merge venues that were submitted more than once, with everything that refers to them."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from venue_analytics.operators.catalog import duplicate_venue_submissions
from venue_analytics.operators.changes import refresh_touched

ARTICLE_SLOT = "Magazines"


def replaced_venues(buildings: DataFrame) -> DataFrame:
    """(removed, survivor): the venue with the least id of each group of duplicates replaces the others."""
    same = duplicate_venue_submissions(buildings)
    return same.where(F.col("_id") != F.col("canonical_id")).select(F.col("_id").alias("removed"),
                                                                    F.col("canonical_id").alias("survivor"))


def _names_venue() -> Column:
    return ~F.col("contentType").eqNullSafe(ARTICLE_SLOT)


def _moved(rows: DataFrame, replaced: DataFrame, column: str, applies: Column | None = None) -> DataFrame:
    """``rows`` with references to removed venues in ``column`` changed to their survivors."""
    hit = F.col(column) == F.col("removed")
    joined = rows.join(replaced, hit if applies is None else hit & applies, "left")
    return joined.withColumn(column, F.coalesce("survivor", column)).select(*rows.columns)


def merged_tables(replaced: DataFrame, buildings: DataFrame, popups: DataFrame, likes: DataFrame,
                  inquiries: DataFrame, carousels: DataFrame) -> dict[str, DataFrame]:
    """The next version of the five tables after ``replaced`` venues are gone."""
    next_popups = _moved(popups, replaced, "buildingId")
    left = buildings.join(replaced, F.col("_id") == F.col("removed"), "left_anti")
    return {
        "buildings": refresh_touched(left, next_popups, replaced.select(F.col("survivor").alias("_id"))),
        "popups": next_popups,
        "building_likes": _moved(likes, replaced, "buildingId").distinct(),
        "inquiries": _moved(inquiries, replaced, "buildingId"),
        "carousels": _moved(carousels, replaced, "contentId", _names_venue()),
    }


def merge_summary(replaced: DataFrame, popups: DataFrame, likes: DataFrame, inquiries: DataFrame,
                  carousels: DataFrame) -> DataFrame:
    """Per surviving venue, how many it replaced and what refers to it in the merged tables."""
    references = {
        "removed": replaced.select(F.col("survivor").alias("_id")),
        "popups": popups.select(F.col("buildingId").alias("_id")),
        "likes": likes.select(F.col("buildingId").alias("_id")),
        "inquiries": inquiries.select(F.col("buildingId").alias("_id")),
        "slots": carousels.where(_names_venue()).select(F.col("contentId").alias("_id")),
    }
    tagged = reduce(DataFrame.unionByName, (rows.withColumn("kind", F.lit(k)) for k, rows in references.items()))
    counts = tagged.groupBy("_id").agg(*[F.count_if(F.col("kind") == k).alias(k) for k in references])
    return counts.where(F.col("removed") > 0)
