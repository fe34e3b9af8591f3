"""Catalogue jobs: search pages, rankings and pop-up summaries."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from venue_analytics.functions.stored_popups import parse_stored_popups
from venue_analytics.operators import catalog as cat
from venue_analytics.operators import nearby
from venue_analytics.plans.snapshots import publish, read_version
from venue_analytics.session import new_work_dir
from venue_analytics.sources.exports import export_json_lines
from venue_analytics.sources.tables import read_table

SEARCH_AS_OF = dt.date(2024, 7, 15)
PAGE_COLUMNS = ["position", "_id", "name", "earliest_start_date", "latest_end_date", "popups_count"]


def current_own_venues_page(spark: SparkSession, data_dir: str, as_of: dt.date = SEARCH_AS_OF) -> DataFrame:
    """The site's own venues with a pop-up not yet ended, newest first, page 1 of 10, with the total."""
    return cat.building_search(read_table(spark, data_dir, "buildings"), isours=True, iscurrent=True, order="new",
                               page_number=1, limit=10, as_of=as_of)


def current_popular_venues(spark: SparkSession, data_dir: str, as_of: dt.date = SEARCH_AS_OF) -> DataFrame:
    """Venues with a pop-up not yet ended, by pop-ups hosted, page 1 of 10, with the total."""
    return cat.building_search(read_table(spark, data_dir, "buildings"), iscurrent=True, order="popular",
                               page_number=1, limit=10, as_of=as_of)


def address_search(spark: SparkSession, data_dir: str, q: str = "성동 구") -> DataFrame:
    """Space-insensitive address search, newest first, every match with its position."""
    matches = cat.search_matches(read_table(spark, data_dir, "buildings"), q=q, field="address")
    return cat.ranked(matches, "new", PAGE_COLUMNS)


def name_search(spark: SparkSession, data_dir: str, q: str = "h_ll") -> DataFrame:
    """Venue-name search where ``_`` matches one character, newest first."""
    matches = cat.search_matches(read_table(spark, data_dir, "buildings"), q=q, field="building")
    return cat.ranked(matches, "new", PAGE_COLUMNS)


def popup_name_search(spark: SparkSession, data_dir: str, q: str = "mel low") -> DataFrame:
    """Venues hosting a pop-up whose name matches, ranked by pop-ups hosted."""
    matches = cat.search_matches(read_table(spark, data_dir, "buildings"), q=q, field="popup")
    return cat.ranked(matches, "popular", PAGE_COLUMNS)


def category_page_with_total(spark: SparkSession, data_dir: str, cate: str = "F&B", page_number: int = 3,
                             limit: int = 20) -> DataFrame:
    """One page of a category listing, keeping the total even when the page is empty."""
    matches = cat.search_matches(read_table(spark, data_dir, "buildings"), cate=cate)
    return cat.page_with_total(matches, "new", page_number, limit, keep_empty_page=True) \
        .select("position", "_id", "earliest_start_date", "total")


def venue_ranking_newest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every venue ranked by its first pop-up's start date, the default order."""
    matches = cat.search_matches(read_table(spark, data_dir, "buildings"))
    return cat.ranked(matches, "new", ["position", "_id", "earliest_start_date"])


def venue_ranking_popular(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every venue ranked by pop-ups hosted (0 before NULL)."""
    matches = cat.search_matches(read_table(spark, data_dir, "buildings"))
    return cat.ranked(matches, "popular", ["position", "_id", "popups_count"])


def building_infos(spark: SparkSession, data_dir: str) -> DataFrame:
    """Venue detail listing with the end date of each venue's latest pop-up."""
    return cat.building_infos(read_table(spark, data_dir, "buildings"))


def unnest_popups(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per stored pop-up, keeping venues that have none."""
    return cat.unnest_popups(read_table(spark, data_dir, "buildings"))


def popup_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Start and end dates of every pop-up."""
    return cat.popup_periods(read_table(spark, data_dir, "popups"))


def nest_popups(spark: SparkSession, data_dir: str, out_root: str | None = None) -> DataFrame:
    """Full refresh of the stored pop-up arrays; publishes the next buildings table."""
    buildings, popups = read_table(spark, data_dir, "buildings"), read_table(spark, data_dir, "popups")
    version = publish(spark, out_root or new_work_dir(spark, "nest-popups"),
                      {"buildings": cat.refreshed_buildings(buildings, popups)})
    stored = read_version(spark, version, "buildings")
    return stored.select("_id", parse_stored_popups(F.col("popups")).alias("popups"))


def popup_table_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per venue: pop-up rows, earliest start and latest end, from the pop-up table."""
    return cat.popup_table_summary(read_table(spark, data_dir, "buildings"), read_table(spark, data_dir, "popups"))


def stored_popup_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Venues whose stored pop-up copy has drifted from the pop-up table."""
    return cat.stored_popup_drift(read_table(spark, data_dir, "buildings"), read_table(spark, data_dir, "popups"))


def orphan_popups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pop-ups that point at no venue."""
    return cat.orphan_popups(read_table(spark, data_dir, "buildings"), read_table(spark, data_dir, "popups"))


def overlapping_popups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Double bookings: overlapping pop-up pairs per venue."""
    return cat.overlapping_popups(read_table(spark, data_dir, "popups"))


def category_facet_counts(spark: SparkSession, data_dir: str, q: str = "성동 구") -> DataFrame:
    """Category facet counts for an address search."""
    return cat.category_facet_counts(read_table(spark, data_dir, "buildings"), q)


def popup_keyword_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keyword facet over the pop-up table."""
    return cat.popup_keyword_counts(read_table(spark, data_dir, "popups"))


def popup_duration_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Median and 90th percentile of pop-up length per venue category."""
    return cat.popup_duration_quantiles(read_table(spark, data_dir, "popups"), read_table(spark, data_dir, "buildings"))


def export_search_json(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the flagship search page as JSON lines (NULLs kept) and return the objects."""
    page = current_own_venues_page(spark, data_dir)
    target = out_dir or new_work_dir(spark, "search-export") + "/search.json"
    return export_json_lines(page, target, key="position")


def venue_occupancy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Date ranges during which each venue hosts pop-ups, with how many run at once."""
    return cat.venue_occupancy(read_table(spark, data_dir, "popups"))


def duplicate_venue_submissions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Venues submitted more than once under different ids."""
    return cat.duplicate_venue_submissions(read_table(spark, data_dir, "buildings"))


def nearby_venues(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every venue with a position, the five nearest others."""
    return nearby.nearby_venues(read_table(spark, data_dir, "buildings"))
