"""Replay the write-request log against every table, set at a time.

Sequential replay is reproduced per key without ordering the whole log:

* every row carries the ``seq`` that created it (existing rows: none);
* an edit applies when it comes after the row's creation, and the latest
  such edit wins;
* a delete removes a row when it comes after the row's creation (ids only
  grow, so a deleted id is never created again);
* new ids continue from the greatest id each table ever gave, ranked by ``seq``.

Venues touched by pop-up inserts or deletes after their creation get their
stored arrays rebuilt from the final pop-up table.  The log is classified once
and checkpointed, since every table's changes read it.  A replay records the
last ``seq`` it applied and the greatest ids it gave, so the next run continues
from there and never gives the id of a removed row again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from venue_analytics.operators import changes as ch
from venue_analytics.operators import users as us
from venue_analytics.sources import requests as rq
from venue_analytics.sources.tables import SCHEMAS

CREATED = "__created"
LOG_TABLES = ["buildings", "popups", "users", "carousels", "inquiries", "magazines", "magazine_details"]


def _cols(table: str) -> list[str]:
    return [f.name for f in SCHEMAS[table].fields]


def _existing(df: DataFrame) -> DataFrame:
    return df.withColumn(CREATED, F.lit(None).cast("long"))


def _after_creation(seq: Column, created: Column) -> Column:
    return seq > F.coalesce(created, F.lit(-1))


def _delete_requests(classified: DataFrame, table: str) -> DataFrame:
    """_id and seq of every accepted deletion from ``table``."""
    mapping = F.create_map(*[F.lit(x) for kv in rq.DELETE_TABLES.items() for x in kv])
    dels = rq.accepted(classified, rq.DELETE).select(
        "seq", mapping[rq.body_field("tableType")].alias("table"), rq.id_value("id").alias("_id"))
    return dels.where((F.col("table") == F.lit(table)) & F.col("_id").isNotNull()).select("_id", "seq")


def _first_and_last(deletions: DataFrame) -> DataFrame:
    return deletions.groupBy("_id").agg(F.max("seq").alias("__deleted"), F.min("seq").alias("__first"))


def _deletes(classified: DataFrame, table: str) -> DataFrame:
    return _first_and_last(_delete_requests(classified, table))


def _apply_deletes(rows: DataFrame, deletes: DataFrame) -> DataFrame:
    joined = rows.join(deletes, "_id", "left")
    keep = F.col("__deleted").isNull() | ~_after_creation(F.col("__deleted"), F.col(CREATED))
    return joined.where(keep).drop("__deleted", "__first")


def _apply_latest(rows: DataFrame, latest: DataFrame, value_cols: list[str]) -> DataFrame:
    """Overwrite ``value_cols`` with the latest edit that came after the row's creation."""
    joined = rows.alias("r").join(latest.alias("e"), "_id", "left")
    hit = F.col("e.seq").isNotNull() & _after_creation(F.col("e.seq"), F.col(f"r.{CREATED}"))
    out = [F.col("_id")]
    for c in rows.columns:
        if c == "_id":
            continue
        out.append(F.when(hit, F.col(f"e.{c}")).otherwise(F.col(f"r.{c}")).alias(c) if c in value_cols
                   else F.col(f"r.{c}"))
    return joined.select(*out)


def next_buildings(classified: DataFrame, buildings: DataFrame, subs: DataFrame) -> DataFrame:
    """Venues after all submissions, edits and deletions, each acting on the venues that exist at its turn."""
    base = _existing(buildings).unionByName(subs.withColumnRenamed("seq", CREATED).drop("route"))
    edits = rq.accepted(classified, rq.EDIT_BUILDING)
    latest = ch.latest_per_key(ch.building_edit_values(edits), "_id", ch.BUILDING_SCALARS)
    return _apply_deletes(_apply_latest(base, latest, ch.BUILDING_SCALARS), _deletes(classified, "buildings"))


def account_removals(classified: DataFrame) -> DataFrame:
    """Every removal of an account: own requests (never the protected one) and admin deletes."""
    asked = classified.where((F.col("route") == F.lit(rq.USER_REMOVE)) & F.col("userId").isNotNull()
                             & ~F.col("userId").isin(*us.PROTECTED_USER_IDS)).select(F.col("userId").alias("_id"), "seq")
    return asked.unionByName(_delete_requests(classified, "users"))


def _users(classified: DataFrame, users: DataFrame, issued: int) -> tuple[DataFrame, DataFrame]:
    """The next users table, and the accounts that logins created (removed ones included)."""
    removals = account_removals(classified)
    new_users = us.sign_ups(classified, users, removals, issued).checkpoint(eager=True)
    base = _existing(users).unionByName(new_users)
    alive = base.select(F.col("_id").alias("userId"), F.col(CREATED).alias("__born"))
    f = rq.body_field
    edits = rq.accepted(classified, rq.USER_INFO).join(alive, "userId").where(
        _after_creation(F.col("seq"), F.col("__born")))
    promos = rq.accepted(classified, rq.GUEST_UPDATE).join(alive, "userId").where(
        _after_creation(F.col("seq"), F.col("__born")))
    fields = edits.select("userId", "seq", *[f(c).alias(c) for c in rq.PROFILE_FIELDS],
                          F.get(F.col("files"), 0).alias("__img"), F.lit(False).alias("__promo")).unionByName(
        promos.select("userId", "seq", *[F.nullif(f(c), F.lit("")).alias(c) for c in rq.PROFILE_FIELDS],
                      F.lit(None).cast("string").alias("__img"), F.lit(True).alias("__promo")))
    per_user = fields.groupBy(F.col("userId").alias("_id")).agg(
        F.max_by(F.struct(*rq.PROFILE_FIELDS), F.col("seq")).alias("v"),
        F.max_by(F.col("__img"), F.when(F.col("__img").isNotNull(), F.col("seq"))).alias("__img"),
        F.max(F.col("__promo").cast("int")).alias("__promo"), F.max("seq").alias("seq"))
    changes = per_user.select("_id", "seq", *[F.col("v")[c].alias(c) for c in rq.PROFILE_FIELDS], "__img", "__promo")
    joined = base.alias("u").join(changes.alias("c"), "_id", "left")
    hit = F.col("c.seq").isNotNull()
    cols = []
    for c in _cols("users"):
        if c in rq.PROFILE_FIELDS:
            cols.append(F.when(hit, F.col(f"c.{c}")).otherwise(F.col(f"u.{c}")).alias(c))
        elif c == "img":
            cols.append(F.coalesce(F.col("c.__img"), F.col("u.img")).alias("img"))
        elif c == "role":
            cols.append(F.when(F.col("c.__promo") == 1, F.lit("USER")).otherwise(F.col("u.role")).alias("role"))
        else:
            cols.append(F.col(c) if c == "_id" else F.col(f"u.{c}"))
    updated = joined.select(*cols, F.col(f"u.{CREATED}").alias(CREATED))
    return _apply_deletes(updated, _first_and_last(removals)), new_users


def replay(tables: dict[str, DataFrame], requests: DataFrame, since_seq: int | None = None,
           issued: dict[str, int] | None = None) -> tuple[dict[str, DataFrame], Column, dict[str, Column]]:
    """Apply every request with ``seq`` above ``since_seq``.

    Returns the next tables, the last seq applied and, per table, the greatest
    id ever given (``issued`` of the next run).
    """
    given = dict.fromkeys(LOG_TABLES, 0) | (issued or {})
    greatest: dict[str, Column] = {}

    def note(table: str, new: DataFrame) -> None:
        greatest[table] = F.greatest(ch.max_id(tables[table], issued=given[table]), ch.max_id(new))

    log = requests if since_seq is None else requests.where(F.col("seq") > F.lit(since_seq))
    classified = rq.classify(log).checkpoint(eager=True)
    last_seq = classified.select(F.coalesce(F.max("seq"), F.lit(since_seq if since_seq is not None else -1))
                                 .cast("long")).scalar()
    nxt: dict[str, DataFrame] = {}

    new_buildings = ch.building_submissions(classified, tables["buildings"], given["buildings"])
    note("buildings", new_buildings)
    buildings = next_buildings(classified, tables["buildings"], new_buildings)
    new_popups = ch.popup_submissions(classified, tables["popups"], given["popups"])
    note("popups", new_popups)
    popups = _existing(tables["popups"]).unionByName(
        new_popups.withColumnRenamed("seq", CREATED).select(*_cols("popups"), CREATED))
    popup_deletes = _deletes(classified, "popups")
    lost = popups.join(popup_deletes, "_id").where(_after_creation(F.col("__deleted"), F.col(CREATED)))
    popups = _apply_deletes(popups, popup_deletes).select(*_cols("popups"))
    gone_at = F.when(_after_creation(F.col("__first"), F.col(CREATED)), F.col("__first")).otherwise(F.col("__deleted"))
    touches = new_popups.select(F.col("buildingId").alias("_id"), "seq").unionByName(
        lost.select(F.col("buildingId").alias("_id"), gone_at.alias("seq")))
    touched = (touches.groupBy("_id").agg(F.max("seq").alias("seq")).join(buildings.select("_id", CREATED), "_id")
               .where(_after_creation(F.col("seq"), F.col(CREATED))))
    nxt["popups"] = popups
    nxt["buildings"] = ch.refresh_touched(buildings.select(*_cols("buildings")), popups, touched)

    carousels = ch.carousel_changes(classified, tables["carousels"], keep_created=True, issued=given["carousels"])
    note("carousels", carousels)
    nxt["carousels"] = _apply_deletes(carousels, _deletes(classified, "carousels")).select(*_cols("carousels"))

    new_inquiries = ch.inquiry_submissions(classified, tables["inquiries"], given["inquiries"])
    note("inquiries", new_inquiries)
    inquiries = _existing(tables["inquiries"]).unionByName(
        new_inquiries.withColumnRenamed("seq", CREATED).select(*_cols("inquiries"), CREATED))
    nxt["inquiries"] = _apply_deletes(inquiries, _deletes(classified, "inquiries")).select(*_cols("inquiries"))

    articles = ch.magazine_submissions(classified, tables["magazines"], tables["magazine_details"], given["magazines"])
    note("magazines", articles)
    magazines = _existing(tables["magazines"]).unionByName(
        articles.withColumnRenamed("seq", CREATED).select(*_cols("magazines"), CREATED))
    nxt["magazines"] = _apply_deletes(magazines, _deletes(classified, "magazines")).select(*_cols("magazines"))
    nxt["magazine_details"] = tables["magazine_details"].unionByName(
        articles.select(F.col("_id").alias("magazineId"), "contentHTML"))

    users, new_users = _users(classified, tables["users"], given["users"])
    note("users", new_users)
    nxt["users"] = users.select(*_cols("users"))
    return nxt, last_seq, greatest
