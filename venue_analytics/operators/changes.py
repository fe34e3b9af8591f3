"""Keyed inserts, updates and deletes, set at a time.

Each operator takes a table snapshot and classified requests (see
``sources.requests``) and returns the rows it produces; the jobs publish
the next snapshots.  Shared rules:

* new ids are the greatest id given so far (``issued`` if its row is gone) plus the rank by ``seq`` among accepted
  requests; the rank is a distributed position, not a single-task window;
* when several requests change one key, the highest ``seq`` wins alone
  (``max_by`` over a struct: one partial aggregation per key);
* updates or deletes of unknown ids do nothing.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from venue_analytics.functions.ranking import with_global_position
from venue_analytics.functions.stored_popups import to_stored_text
from venue_analytics.functions.text import (apply_defaults, coerce_flag, image_keys_joined, join_non_empty,
                                             strip_spaces)
from venue_analytics.operators.catalog import nest_popups
from venue_analytics.sources import requests as rq
from venue_analytics.sources.tables import BUILDING_SCALARS, INQUIRY_TEXT_FIELDS, SCHEMAS


def max_id(df: DataFrame, column: str = "_id", issued: int = 0) -> Column:
    """The greatest id given so far, as a scalar sub-query: the table's, or ``issued`` where later rows are gone."""
    return df.select(F.greatest(F.coalesce(F.max(column), F.lit(0)), F.lit(issued)).cast("long")).scalar()


def assign_ids(rows: DataFrame, base: Column, name: str = "_id", order_col: str = "seq") -> DataFrame:
    """``base`` plus the 1-based rank of each row by ``order_col`` (unique per row)."""
    ranked = with_global_position(rows, [F.col(order_col).asc()], name="__rank")
    return ranked.withColumn(name, (base + F.col("__rank")).cast("long")).drop("__rank")


def latest_per_key(rows: DataFrame, key: str, value_cols: list[str], order_col: str = "seq") -> DataFrame:
    """Per key, the values of the row with the highest ``order_col``."""
    packed = F.struct(*[F.col(c) for c in value_cols + [order_col]])
    latest = rows.groupBy(key).agg(F.max_by(packed, F.col(order_col)).alias("__v"))
    return latest.select(key, *[F.col("__v")[c].alias(c) for c in value_cols + [order_col]])


def _building_columns(exclude: tuple[str, ...] = ()) -> list[str]:
    return [f.name for f in SCHEMAS["buildings"].fields if f.name not in exclude]


# ---------------------------------------------------------------- buildings

def building_submissions(classified: DataFrame, buildings: DataFrame, issued: int = 0) -> DataFrame:
    """New venues from admin and user submissions, with ids, image keys and coerced flags."""
    subs = rq.accepted(classified, (rq.ADMIN_SAVE_BUILDING, rq.USER_SAVE_BUILDING))
    f = rq.body_field
    rows = subs.select(
        "seq", "route", f("name").alias("name"), f("address").alias("address"), f("coord").alias("coord"),
        f("tag").alias("tag"), coerce_flag(f("isours")).alias("isours"), f("cate").alias("cate"),
        image_keys_joined("files").alias("img"),
        F.when(F.col("route") == F.lit(rq.ADMIN_SAVE_BUILDING), f("scanUrl")).alias("scanUrl"),
        F.lit(None).cast("string").alias("popups"))
    with_ids = assign_ids(rows, max_id(buildings, issued=issued))
    return with_ids.select("seq", "route", *_building_columns())


def building_edit_values(edits: DataFrame, *also: str) -> DataFrame:
    """Accepted venue edits as (seq, _id, eight new scalar values), and the columns named in ``also``."""
    f = rq.body_field
    return edits.select(
        "seq", rq.id_value("_id").alias("_id"), f("name").alias("name"), f("address").alias("address"),
        strip_spaces(f("coord")).alias("coord"), f("tag").alias("tag"), coerce_flag(f("isours")).alias("isours"),
        f("cate").alias("cate"),
        join_non_empty(F.coalesce(f("img"), F.lit("")), image_keys_joined("files")).alias("img"),
        F.coalesce(f("scanUrl"), F.lit("")).alias("scanUrl"), *also)


def building_edits(classified: DataFrame, buildings: DataFrame) -> DataFrame:
    """The next buildings table after the latest accepted edit per venue id."""
    values = building_edit_values(rq.accepted(classified, rq.EDIT_BUILDING))
    latest = latest_per_key(values, "_id", BUILDING_SCALARS).withColumn("__hit", F.lit(True))
    joined = buildings.alias("b").join(latest.alias("e"), "_id", "left")
    hit = F.col("e.__hit").isNotNull()
    cols = [F.col("_id")]
    for c in BUILDING_SCALARS:
        cols.append(F.when(hit, F.col(f"e.{c}")).otherwise(F.col(f"b.{c}")).alias(c))
    cols.append(F.col("b.popups").alias("popups"))
    return joined.select(*cols)


# ---------------------------------------------------------------- pop-ups

def popup_submissions(classified: DataFrame, popups: DataFrame, issued: int = 0) -> DataFrame:
    """Accepted pop-up submissions with new ids: seq, _id, name, date, type, keyword, buildingId."""
    subs = rq.accepted(classified, rq.SAVE_POPUP)
    f = rq.body_field
    rows = subs.select("seq", f("name").alias("name"), f("date").alias("date"), f("type").alias("type"),
                       f("keyword").alias("keyword"), rq.id_value("buildingId").alias("buildingId"))
    return assign_ids(rows, max_id(popups, issued=issued)).select("seq", "_id", "name", "date", "type", "keyword", "buildingId")


def refresh_touched(buildings: DataFrame, popups: DataFrame, touched_ids: DataFrame) -> DataFrame:
    """Rebuild the stored pop-up text of the touched venues only; others keep theirs.

    Only the touched venues' pop-up rows are aggregated (a semi-join first),
    which is the incremental form of a full refresh.  A touched venue with no
    pop-up left gets NULL.
    """
    touched = touched_ids.select(F.col("_id")).distinct()
    touched_popups = popups.join(touched.withColumnRenamed("_id", "buildingId"), "buildingId", "left_semi")
    fresh = (nest_popups(buildings.join(touched, "_id", "left_semi"), touched_popups)
             .select("_id", to_stored_text(F.col("popups")).alias("__new"), F.lit(True).alias("__hit")))
    joined = buildings.join(fresh, "_id", "left")
    cols = [F.when(F.col("__hit").isNotNull(), F.col("__new")).otherwise(F.col("popups")).alias("popups")
            if c == "popups" else F.col(c) for c in _building_columns()]
    return joined.select(*cols)


# ---------------------------------------------------------------- carousels

def _carousel_type(text: Column) -> Column:
    """Submitted carousel type: NULL when missing, JSON null, '' or the text 'null'."""
    return F.when(~text.isin("", "null"), text)


def carousel_changes(classified: DataFrame, carousels: DataFrame, keep_created: bool = False, issued: int = 0) -> DataFrame:
    """The next carousels table: accepted saves appended, then the latest edit per slot applied.

    An edit applies to a slot created in the same log only when it comes after
    the slot's creation.  With ``keep_created`` the creating ``seq`` of new
    slots is kept as ``__created`` (NULL for existing slots).
    """
    f = rq.body_field
    saves = rq.accepted(classified, rq.SAVE_CAROUSEL).select(
        "seq", f("pageType").alias("pageType"), _carousel_type(f("carouselType")).alias("carouselType"),
        f("contentType").alias("contentType"), rq.id_value("contentId").alias("contentId"))
    created = assign_ids(saves, max_id(carousels, issued=issued)).withColumnRenamed("seq", "__created")
    base = carousels.withColumn("__created", F.lit(None).cast("long")).unionByName(created)
    edits = rq.accepted(classified, rq.EDIT_CAROUSEL).select(
        "seq", rq.id_value("id").alias("_id"), f("pageType").alias("pageType"),
        _carousel_type(f("carouselType")).alias("carouselType"), f("contentType").alias("contentType"),
        rq.id_value("contentId").alias("contentId"))
    value_cols = ["pageType", "carouselType", "contentType", "contentId"]
    latest = latest_per_key(edits, "_id", value_cols)
    joined = base.alias("c").join(latest.alias("e"), "_id", "left")
    hit = F.col("e.seq").isNotNull() & (F.col("e.seq") > F.coalesce(F.col("c.__created"), F.lit(-1)))
    extra = [F.col("c.__created").alias("__created")] if keep_created else []
    return joined.select("_id", *[F.when(hit, F.col(f"e.{c}")).otherwise(F.col(f"c.{c}")).alias(c)
                                  for c in value_cols], *extra)


def carousel_content(carousels: DataFrame, buildings: DataFrame) -> DataFrame:
    """Each slot with its venue's scalar columns as ``content`` (NULL when no venue has that id).

    ``contentType`` is not consulted.  Only venues named by some slot are
    joined: a semi-join shrinks the venue side to at most one row per slot.
    """
    wanted = carousels.select(F.col("contentId").alias("_id")).where(F.col("_id").isNotNull()).distinct()
    named = buildings.join(wanted, "_id", "left_semi").select(
        F.col("_id").alias("contentId"), F.struct(*BUILDING_SCALARS).alias("content"))
    return carousels.join(named, "contentId", "left").select("_id", "pageType", "carouselType", "contentType",
                                                              "contentId", "content")


def carousel_slot(carousels: DataFrame, page_type: str, carousel_type: str | None = None,
                  content_type: str = "Buildings") -> DataFrame:
    """Slots of one page and carousel type; an absent type means NULL, not "any"."""
    t = carousel_type if carousel_type else None
    return carousels.where((F.col("pageType") == F.lit(page_type)) & (F.col("contentType") == F.lit(content_type))
                           & F.col("carouselType").eqNullSafe(F.lit(t).cast("string")))


# ---------------------------------------------------------------- deletions

def deletion_targets(classified: DataFrame) -> DataFrame:
    """Accepted deletions as (table, _id)."""
    mapping = F.create_map(*[F.lit(x) for kv in rq.DELETE_TABLES.items() for x in kv])
    return (rq.accepted(classified, rq.DELETE)
            .select(mapping[rq.body_field("tableType")].alias("table"), rq.id_value("id").alias("_id"))
            .where(F.col("_id").isNotNull()).distinct())


def apply_deletions(tables: dict[str, DataFrame], targets: DataFrame) -> tuple[dict[str, DataFrame], DataFrame]:
    """Remove targeted rows; return the next tables and the (table, _id) rows actually removed.

    There is no cascade.  Venues that lost a pop-up get their stored array
    rebuilt from the pop-ups that remain.
    """
    nxt: dict[str, DataFrame] = {}
    removed_parts = []
    for table in sorted(set(rq.DELETE_TABLES.values())):
        df = tables[table]
        ids = targets.where(F.col("table") == F.lit(table)).select("_id")
        removed_parts.append(df.select("_id").join(ids, "_id", "left_semi").select(F.lit(table).alias("table"), "_id"))
        nxt[table] = df.join(ids, "_id", "left_anti")
    removed = removed_parts[0]
    for part in removed_parts[1:]:
        removed = removed.unionByName(part)
    lost = (tables["popups"].join(targets.where(F.col("table") == F.lit("popups")).select("_id"), "_id", "left_semi")
            .where(F.col("buildingId").isNotNull()).select(F.col("buildingId").alias("_id")))
    nxt["buildings"] = refresh_touched(nxt["buildings"], nxt["popups"], lost)
    return nxt, removed


# ---------------------------------------------------------------- inquiries and magazines

def inquiry_submissions(classified: DataFrame, inquiries: DataFrame, issued: int = 0) -> DataFrame:
    """New inquiries: ids, caller, venue id from the body, request time, '' for unanswered fields."""
    subs = rq.accepted(classified, rq.CONTACT)
    rows = apply_defaults(subs.select("seq", rq.id_value("buildingId").alias("buildingId"), "userId",
                                      *[rq.body_field(c).alias(c) for c in INQUIRY_TEXT_FIELDS],
                                      F.col("ts").alias("addedDate")), empty_if_missing=tuple(INQUIRY_TEXT_FIELDS))
    cols = [f.name for f in SCHEMAS["inquiries"].fields]
    return assign_ids(rows, max_id(inquiries, issued=issued)).select("seq", *cols)


def magazine_submissions(classified: DataFrame, magazines: DataFrame, details: DataFrame, issued: int = 0) -> DataFrame:
    """New articles: one id shared by header and body, above every existing header and body id."""
    subs = rq.accepted(classified, rq.MAGAZINE)
    f = rq.body_field
    rows = apply_defaults(subs.select("seq", f("title").alias("title"), f("cate").alias("cate"),
                                      f("date").alias("date"), f("writer").alias("writer"), f("img").alias("img"),
                                      f("contentHTML").alias("contentHTML")), empty_if_missing=("img",))
    base = F.greatest(max_id(magazines, issued=issued), max_id(details, "magazineId"))
    return assign_ids(rows, base).select("seq", "_id", "title", "cate", "date", "writer", "img", "contentHTML")
