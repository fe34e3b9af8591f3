"""Venue catalogue: search, ranking, paging and the pop-up summaries.

Each building row carries its pop-ups as stored JSON, so search summaries are
computed per row with array functions and need no shuffle.  Only ordering
(range partitioning) and totals (a scalar sub-query) touch more than one
partition.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from venue_analytics.functions.periods import period_end, period_start
from venue_analytics.functions.ranking import page as take_page
from venue_analytics.functions.ranking import with_global_position
from venue_analytics.functions.stored_popups import (earliest_start, latest_end, parse_stored_popups,
                                                     popups_count, to_stored_text)
from venue_analytics.functions.text import remove_whitespace, space_insensitive_match, split_trimmed
from venue_analytics.sources.tables import SCHEMAS

ALL_CATEGORIES = "전체"  # the category value that means "all categories"
SUMMARY_COLUMNS = ["earliest_start_date", "latest_end_date", "popups_count"]


def _date_lit(as_of: dt.date | str | None) -> Column:
    if as_of is None:
        return F.current_date()
    return F.lit(as_of if isinstance(as_of, dt.date) else dt.date.fromisoformat(as_of))


def search_matches(buildings: DataFrame, q: str | None = None, field: str = "address", cate: str | None = None,
                   isours: bool | None = None, iscurrent: bool = False,
                   as_of: dt.date | str | None = None) -> DataFrame:
    """Apply the search filters and compute the summaries; unordered.

    * ``q`` with ``field`` address (default, also any unknown field), building
      (the name) or popup (a pop-up's name); an empty term is no filter.
    * ``cate``: exact category; empty or the "all" value is no filter.
    * ``isours``: True keeps the site's own venues; False applies no filter.
    * ``iscurrent``: keep venues whose latest end is after ``as_of``.
    When searching pop-up names, both dates cover matching pop-ups only while
    ``popups_count`` covers the whole array.
    """
    df = buildings
    if cate and cate != ALL_CATEGORIES:
        df = df.where(F.col("cate") == F.lit(cate))
    if isours:
        df = df.where(F.col("isours") == F.lit(True))
    use_term = q is not None and q != ""
    if use_term and field in ("building", "name"):
        df = df.where(space_insensitive_match("name", q))
    elif use_term and field != "popup":
        df = df.where(space_insensitive_match("address", q))
    arr = parse_stored_popups(F.col("popups"))
    df = df.withColumn("__arr", arr)
    if use_term and field == "popup":
        df = df.withColumn("__hit", F.filter(F.col("__arr"), lambda p: space_insensitive_match(p["name"], q)))
        df = df.where(F.array_size(F.col("__hit")) > 0)
        basis = F.col("__hit")
    else:
        basis = F.col("__arr")
    df = df.withColumns({"earliest_start_date": earliest_start(basis),
                         "latest_end_date": latest_end(basis),
                         "popups_count": popups_count(F.col("__arr"))})
    if iscurrent:
        df = df.where(F.col("latest_end_date") > _date_lit(as_of))
    return df.drop("__arr", "__hit")


def search_order(order: str = "new") -> list[Column]:
    """Newest: first pop-up's start descending; popular: pop-ups hosted. Ties by ``_id``."""
    if order == "popular":
        return [F.col("popups_count").desc_nulls_last(), F.col("_id").asc()]
    return [F.col("earliest_start_date").desc_nulls_last(), F.col("_id").asc()]


def ranked(matches: DataFrame, order: str = "new", columns: list[str] | None = None) -> DataFrame:
    """Every match with its 1-based position, computed without a single-task window.

    With ``columns`` only these are sorted and written; they must hold those that the order uses.
    """
    rows = matches.select(*[c for c in columns if c != "position"]) if columns else matches
    positions = with_global_position(rows, search_order(order)).withColumn("position", F.col("position").cast("int"))
    return positions.select(*columns) if columns else positions


def page_with_total(matches: DataFrame, order: str, page_number: int, limit: int,
                    keep_empty_page: bool = False) -> DataFrame:
    """One page with positions and the unpaged match count on every row.

    With ``keep_empty_page`` an empty page still returns one row carrying the
    total (the other columns NULL).
    """
    total = matches.select(F.count(F.lit(1))).scalar()
    rows = take_page(matches, search_order(order), page_number, limit).withColumn("total", total)
    if keep_empty_page:
        placeholder = (matches.sparkSession.range(1)
                       .select(F.lit(None).cast("int").alias("position"), total.alias("total"))
                       .where(~rows.exists()))
        rows = rows.unionByName(placeholder, allowMissingColumns=True)
    return rows


def building_search(buildings: DataFrame, q: str | None = None, field: str = "address", cate: str | None = None,
                    isours: bool | None = None, iscurrent: bool = False, order: str = "new",
                    page_number: int | None = None, limit: int | None = None,
                    as_of: dt.date | str | None = None) -> DataFrame:
    """The catalogue search: filters ANDed, summaries, order, and a page when both page and limit are given.

    With a page, rows carry ``total`` (the unpaged match count); without one,
    every match is returned with its position.  Unknown orders mean newest.
    """
    matches = search_matches(buildings, q=q, field=field, cate=cate, isours=isours, iscurrent=iscurrent,
                             as_of=as_of)
    columns = ["position", "_id", "name", *SUMMARY_COLUMNS]
    if page_number is not None and limit is not None:
        return page_with_total(matches, order, page_number, limit).select(*columns, "total")
    return ranked(matches, order, columns)


def building_infos(buildings: DataFrame) -> DataFrame:
    """Every building with its stored columns and the end of its latest pop-up."""
    cols = [f.name for f in SCHEMAS["buildings"].fields]
    return buildings.select(*cols, latest_end(parse_stored_popups(F.col("popups"))).alias("latest_end_date"))


def unnest_popups(buildings: DataFrame) -> DataFrame:
    """One row per stored pop-up (1-based ordinal); venues without any give one NULL row."""
    exploded = buildings.select("_id", F.posexplode_outer(parse_stored_popups(F.col("popups"))).alias("pos", "p"))
    return exploded.select("_id", (F.col("pos") + 1).cast("int").alias("ordinal"),
                           F.col("p.name").alias("name"), F.col("p.date").alias("date"),
                           F.col("p.type").alias("type"), F.col("p.keyword").alias("keyword"))


def nest_popups(buildings: DataFrame, popups: DataFrame) -> DataFrame:
    """Rebuild every venue's pop-up array from the pop-up table, in ``_id`` order.

    NULL (never empty) for venues without pop-ups.  Pop-ups of unknown venues
    are left out by the join.
    """
    arrays = (popups.where(F.col("buildingId").isNotNull())
              .groupBy("buildingId")
              .agg(F.sort_array(F.collect_list(F.struct("_id", "name", "date", "type", "keyword"))).alias("__items"))
              .select(F.col("buildingId").alias("_id"),
                      F.transform("__items", lambda p: F.struct(p["name"].alias("name"), p["date"].alias("date"),
                                                               p["type"].alias("type"),
                                                               p["keyword"].alias("keyword"))).alias("popups")))
    return buildings.select("_id").join(arrays, "_id", "left")


def refreshed_buildings(buildings: DataFrame, popups: DataFrame) -> DataFrame:
    """The buildings table with its stored ``popups`` text rebuilt from the pop-up table."""
    nested = nest_popups(buildings, popups).select("_id", to_stored_text(F.col("popups")).alias("__new"))
    cols = [F.col(f.name) if f.name != "popups" else F.col("__new").alias("popups")
            for f in SCHEMAS["buildings"].fields]
    return buildings.join(nested, "_id", "left").select(*cols)


def popup_periods(popups: DataFrame) -> DataFrame:
    """Each pop-up's start and end date, parsed independently."""
    return popups.select("_id", "buildingId", period_start("date").alias("start_date"),
                         period_end("date").alias("end_date"))


def popup_table_summary(buildings: DataFrame, popups: DataFrame) -> DataFrame:
    """Per venue: pop-up rows, least valid start and greatest valid end, from the pop-up table."""
    per_building = (popups.where(F.col("buildingId").isNotNull())
                    .groupBy(F.col("buildingId").alias("_id"))
                    .agg(F.count(F.lit(1)).alias("popups"),
                         F.min(period_start("date")).alias("earliest_start"),
                         F.max(period_end("date")).alias("latest_end")))
    return (buildings.select("_id").join(per_building, "_id", "left")
            .select("_id", F.coalesce("popups", F.lit(0)).cast("long").alias("popups"),
                    "earliest_start", "latest_end"))


def stored_popup_drift(buildings: DataFrame, popups: DataFrame) -> DataFrame:
    """Venues whose stored copy differs from the pop-up table, as multisets.

    Elements are counted on both sides per (venue, name, date, type, keyword);
    grouping treats NULL as equal to NULL, so no null-safe join is needed.
    """
    elem = ["name", "date", "type", "keyword"]
    stored = (buildings.select("_id", F.explode(parse_stored_popups(F.col("popups"))).alias("p"))
              .select(F.col("_id").alias("bid"), *[F.col("p")[c].alias(c) for c in elem],
                      F.lit(1).alias("s"), F.lit(0).alias("c")))
    current = popups.where(F.col("buildingId").isNotNull()).select(
        F.col("buildingId").alias("bid"), *elem, F.lit(0).alias("s"), F.lit(1).alias("c"))
    per_element = (stored.unionByName(current).groupBy("bid", *elem)
                   .agg(F.sum("s").alias("s"), F.sum("c").alias("c")))
    per_building = per_element.groupBy("bid").agg(
        F.sum("s").cast("int").alias("stored_count"), F.sum("c").cast("int").alias("current_count"),
        F.sum(F.greatest(F.col("c") - F.col("s"), F.lit(0))).cast("int").alias("missing"),
        F.sum(F.greatest(F.col("s") - F.col("c"), F.lit(0))).cast("int").alias("extra"))
    drift = per_building.where((F.col("missing") + F.col("extra")) > 0).withColumnRenamed("bid", "_id")
    return drift.join(buildings.select("_id"), "_id", "left_semi").select(
        "_id", "stored_count", "current_count", "missing", "extra")


def orphan_popups(buildings: DataFrame, popups: DataFrame) -> DataFrame:
    """Pop-ups with no venue id, or one that names no venue."""
    orphans = popups.select("_id", "buildingId").join(
        buildings.select(F.col("_id").alias("buildingId")), "buildingId", "left_anti")
    return orphans.select("_id", "buildingId", F.when(F.col("buildingId").isNull(), F.lit("no_building_id"))
                          .otherwise(F.lit("unknown_building")).alias("reason"))


def overlapping_popups(popups: DataFrame) -> DataFrame:
    """Per venue, the number of unordered pairs of pop-ups whose periods overlap.

    No pairs are formed.  With n intervals and S = sum over intervals i of
    #{j : start_j <= end_i}, the overlapping pairs are S - n(n+1)/2 (each
    non-overlapping pair is counted once, from the interval that ends first).
    S comes from a per-venue histogram of start and end dates, so the window
    holds at most one row per distinct date, however many pop-ups a venue has.
    """
    counted = (popups.where(F.col("buildingId").isNotNull())
               .select("buildingId", period_start("date").alias("s"), period_end("date").alias("e"))
               .where(F.col("s").isNotNull() & F.col("e").isNotNull() & (F.col("s") <= F.col("e"))))
    events = counted.select("buildingId", F.col("s").alias("d"), F.lit(1).alias("starts"), F.lit(0).alias("ends")) \
        .unionByName(counted.select("buildingId", F.col("e").alias("d"), F.lit(0).alias("starts"),
                                    F.lit(1).alias("ends")))
    hist = events.groupBy("buildingId", "d").agg(F.sum("starts").cast("long").alias("starts"),
                                                  F.sum("ends").cast("long").alias("ends"))
    upto = Window.partitionBy("buildingId").orderBy("d").rowsBetween(Window.unboundedPreceding, 0)
    hist = hist.withColumn("starts_upto", F.sum("starts").over(upto))
    per_building = hist.groupBy("buildingId").agg(F.sum("starts").alias("popups"),
                                                  F.sum(F.col("ends") * F.col("starts_upto")).alias("S"))
    pairs = F.col("S") - F.col("popups") * (F.col("popups") + 1) / 2
    return (per_building.select("buildingId", "popups", pairs.cast("long").alias("overlapping_pairs"))
            .where(F.col("overlapping_pairs") > 0))


def category_facet_counts(buildings: DataFrame, q: str) -> DataFrame:
    """Matching buildings per exact category text (NULL is its own facet)."""
    matches = buildings.where(space_insensitive_match("address", q)) if q else buildings
    return matches.groupBy("cate").agg(F.count(F.lit(1)).alias("buildings"))


def popup_keyword_counts(popups: DataFrame) -> DataFrame:
    """Pop-ups per keyword; a row listing a keyword twice counts once."""
    parts = F.array_distinct(F.filter(split_trimmed("keyword"), lambda k: k != F.lit("")))
    return (popups.where(F.col("keyword").isNotNull()).select(F.explode(parts).alias("keyword"))
            .groupBy("keyword").agg(F.count(F.lit(1)).alias("popups")))


def popup_duration_quantiles(popups: DataFrame, buildings: DataFrame,
                             fractions: tuple[float, ...] = (0.5, 0.9)) -> DataFrame:
    """Median and 90th percentile of pop-up length in days per venue category.

    Durations are first counted per (venue, duration) so a venue with many
    pop-ups shrinks to a few rows before joining its category, then per
    (category, duration).  The quantile is the duration at rank ceil(f * n)
    of the cumulative histogram: exact, and each window holds one row per
    distinct duration.
    """
    counted = (popups.where(F.col("buildingId").isNotNull())
               .select("buildingId", period_start("date").alias("s"), period_end("date").alias("e"))
               .where(F.col("s").isNotNull() & F.col("e").isNotNull() & (F.col("s") <= F.col("e")))
               .select("buildingId", (F.datediff("e", "s") + 1).alias("duration")))
    per_venue = counted.groupBy("buildingId", "duration").agg(F.count(F.lit(1)).alias("n"))
    with_cate = per_venue.join(buildings.select(F.col("_id").alias("buildingId"), "cate"), "buildingId")
    hist = with_cate.groupBy("cate", "duration").agg(F.sum("n").alias("n"))
    cum = Window.partitionBy("cate").orderBy("duration").rowsBetween(Window.unboundedPreceding, 0)
    whole = Window.partitionBy("cate")
    hist = hist.withColumn("cum", F.sum("n").over(cum)).withColumn("total", F.sum("n").over(whole))
    aggs = [F.first("total").alias("n")]
    for f in fractions:
        target = F.ceil(F.col("total") * F.lit(f))
        aggs.append(F.min(F.when(F.col("cum") >= target, F.col("duration"))).cast("int")
                    .alias(f"p{int(round(f * 100))}"))
    return hist.groupBy("cate").agg(*aggs).select("cate", F.col("n").cast("long").alias("n"),
                                                  *[f"p{int(round(f * 100))}" for f in fractions])




def venue_occupancy(popups: DataFrame) -> DataFrame:
    """Per venue, maximal date ranges with a constant number of pop-ups running (at least one).

    Each counted pop-up (valid start <= end) adds +1 on its start day and -1
    the day after its end; a running sum over each venue's distinct event
    days gives the count from one event day to the next.  Pop-ups are never
    expanded into days, and each window holds one row per distinct day.
    """
    counted = (popups.where(F.col("buildingId").isNotNull())
               .select("buildingId", period_start("date").alias("s"), period_end("date").alias("e"))
               .where(F.col("s").isNotNull() & F.col("e").isNotNull() & (F.col("s") <= F.col("e"))))
    events = counted.select("buildingId", F.col("s").alias("d"), F.lit(1).alias("change")).unionByName(
        counted.select("buildingId", F.date_add("e", 1).alias("d"), F.lit(-1).alias("change")))
    per_day = events.groupBy("buildingId", "d").agg(F.sum("change").alias("change"))
    by_day = Window.partitionBy("buildingId").orderBy("d")
    running = (per_day.withColumn("popups", F.sum("change").over(by_day.rowsBetween(Window.unboundedPreceding, 0)))
               .withColumn("next_d", F.lead("d").over(by_day)))
    return (running.where(F.col("popups") > 0)
            .select("buildingId", F.col("d").alias("from_date"), F.date_sub("next_d", 1).alias("to_date"),
                    F.col("popups").cast("long").alias("popups")))


def duplicate_venue_submissions(buildings: DataFrame) -> DataFrame:
    """Venues submitted more than once: equal name and address once lower-cased without whitespace.

    The address must be non-NULL and not blank; NULL names never match.  No
    Unicode normalisation, so decomposed Hangul differs from composed.  Groups
    are counted with a map-side aggregation and joined back on the key (one
    row per key on that side), so a large group is never gathered in a task.
    """
    keyed = (buildings.where(F.col("name").isNotNull() & F.col("address").isNotNull())
             .select("_id", F.lower(remove_whitespace("name")).alias("__name"),
                     F.lower(remove_whitespace("address")).alias("__address"))
             .where(F.col("__address") != F.lit("")))
    groups = (keyed.groupBy("__name", "__address")
              .agg(F.min("_id").alias("canonical_id"), F.count(F.lit(1)).alias("group_size"))
              .where(F.col("group_size") >= 2))
    return keyed.join(groups, ["__name", "__address"]).select("_id", "canonical_id", "group_size")
