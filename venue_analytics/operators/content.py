"""Inquiries, magazines and simple keyed reads."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from venue_analytics.functions.text import split_trimmed

IGNORED_AREAS = ("", "undefined")  # area names that carry no information


def rows_for_users(rows: DataFrame, users: DataFrame) -> DataFrame:
    """Rows (inquiries, likes, ...) whose ``userId`` is a known account; each row once."""
    return rows.join(users.select(F.col("_id").alias("userId")), "userId", "left_semi").select(*rows.columns)


def key_lookup(df: DataFrame, ids: DataFrame, id_col: str = "_id") -> DataFrame:
    """Rows of ``df`` whose id is in a table of ids; duplicates in ``ids`` do not repeat rows."""
    wanted = ids.select(F.col(ids.columns[0]).alias(id_col)).where(F.col(id_col).isNotNull())
    return df.join(wanted, id_col, "left_semi")


def magazine_articles(magazines: DataFrame, details: DataFrame) -> DataFrame:
    """Each article with its HTML body (one row per body; NULL body when it has none)."""
    bodies = details.select(F.col("magazineId").alias("_id"), "contentHTML")
    return magazines.join(bodies, "_id", "left").select("_id", "title", "cate", "date", "writer", "img",
                                                         "contentHTML")


def magazine_content(details: DataFrame, ids: DataFrame) -> DataFrame:
    """``contentHTML`` of the requested magazine ids."""
    return details.join(ids.select(F.col(ids.columns[0]).alias("magazineId")), "magazineId", "left_semi") \
        .select("magazineId", "contentHTML")


def inquiry_areas(inquiries: DataFrame) -> DataFrame:
    """(inquiry _id, area) once per inquiry and area named in its comma list."""
    parts = F.array_distinct(F.filter(split_trimmed("areaList"), lambda a: ~a.isin(*IGNORED_AREAS)))
    return inquiries.select("_id", F.explode(parts).alias("area"))


def inquiry_area_demand(inquiries: DataFrame) -> DataFrame:
    """Inquiries mentioning each area (an inquiry counts once per area; ids are unique)."""
    return inquiry_areas(inquiries).groupBy("area").agg(F.count(F.lit(1)).alias("inquiries"))
