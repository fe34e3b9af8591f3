"""Content jobs: inquiries, magazines, keyed reads and outside lookups."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from venue_analytics.operators import content as ops
from venue_analytics.operators import alternatives, enrich, inquiries
from venue_analytics.session import checkpoint_root
from venue_analytics.sources.tables import read_table


def table_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed full read of the inquiry table."""
    return read_table(spark, data_dir, "inquiries")


def inquiries_for_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Inquiries owned by known users."""
    return ops.rows_for_users(read_table(spark, data_dir, "inquiries"), read_table(spark, data_dir, "users"))


def buildings_by_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Venues named by a table of ids: here, the venues that received inquiries."""
    ids = read_table(spark, data_dir, "inquiries").select("buildingId")
    return ops.key_lookup(read_table(spark, data_dir, "buildings"), ids)


def magazine_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Articles with their HTML bodies."""
    return ops.magazine_articles(read_table(spark, data_dir, "magazines"),
                                 read_table(spark, data_dir, "magazine_details"))


def inquiry_area_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Inquiries per area named in them."""
    return ops.inquiry_area_demand(read_table(spark, data_dir, "inquiries"))


def address_code_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Up to ten register parcels per venue address."""
    return enrich.address_code_lookup(read_table(spark, data_dir, "buildings"),
                                      read_table(spark, data_dir, "parcel_register"))


def building_register_enrichment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register records attached to venues through their first address hit."""
    return enrich.building_register_enrichment(read_table(spark, data_dir, "buildings"),
                                               read_table(spark, data_dir, "parcel_register"))


def area_population_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """First five population records per area named in inquiries."""
    return enrich.area_population_lookup(read_table(spark, data_dir, "inquiries"),
                                         read_table(spark, data_dir, "area_feed"))


def article_bodies_by_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bodies of the articles that carousel slots feature."""
    slots = read_table(spark, data_dir, "carousels").where(F.col("contentType") == "Magazines")
    return ops.magazine_content(read_table(spark, data_dir, "magazine_details"), slots.select("contentId"))


def inquiry_date_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pop-ups already booked at the venue on the days that each inquiry wishes for."""
    return inquiries.date_conflicts(read_table(spark, data_dir, "inquiries"), read_table(spark, data_dir, "popups"))


def inquiry_followups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Inquiries that no later message of the same user to the same venue follows."""
    return inquiries.open_inquiries(read_table(spark, data_dir, "inquiries"), read_table(spark, data_dir, "requests"))


def inquiry_alternatives(spark: SparkSession, data_dir: str) -> DataFrame:
    """The nearest free venues for inquiries whose days are taken."""
    checkpoint_root(spark)
    return alternatives.inquiry_alternatives(*[read_table(spark, data_dir, t) for t in ("inquiries", "popups", "buildings")])
