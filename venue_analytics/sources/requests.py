"""The raw write-request log: validation, typing and quarantine.

Every request is a route, an optional caller id, a JSON body and optional
uploaded file URLs.  Bodies are parsed once into a struct of text fields
(numbers, booleans and nested objects come back as their JSON text), and
each request gets a verdict: the first failing check, in this order:

``no_user``        no caller on a route that needs one;
``malformed``      body not a JSON object (a NULL body is fine only for
                   account removal);
``missing_field``  a required field absent or null;
``bad_id``         an id field neither a JSON integer nor ASCII digit text;
``bad_files``      over 20 files on a building route, none on a user's
                   building submission;
``unknown_table``  a delete naming no known table.

Rows sharing a ``seq`` are copies of one request and are reduced first.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from venue_analytics.functions.text import parse_json

ADMIN_SAVE_BUILDING = "POST /admin/save/building"
USER_SAVE_BUILDING = "POST /user/save/building"
EDIT_BUILDING = "POST /admin/edit/building"
SAVE_POPUP = "POST /admin/save/popup"
SAVE_CAROUSEL = "POST /admin/save/carousel"
EDIT_CAROUSEL = "PUT /admin/edit/carousel"
DELETE = "DELETE /admin/delete"
CONTACT = "POST /contact"
MAGAZINE = "POST /magazine"
USER_INFO = "PUT /user/info"
GUEST_UPDATE = "PUT /user/guest/update"
USER_REMOVE = "GET /user/remove"
NICKNAME_CHECK = "GET /user/nickname_check"
OAUTH_CALLBACK = "GET /oauth/callback"

BUILDING_ROUTES = (ADMIN_SAVE_BUILDING, USER_SAVE_BUILDING, EDIT_BUILDING)
MAX_BUILDING_FILES = 20
MAX_PROFILE_FILES = 1

# Delete table types and the tables they name.
DELETE_TABLES = {"carousel": "carousels", "building": "buildings", "user": "users", "popup": "popups",
                 "contact": "inquiries", "magazine": "magazines"}

PROFILE_FIELDS = ["nickname", "company", "brand", "tag", "description"]
CONTACT_FIELDS = ["name", "phone", "email", "company", "date1", "date2", "budget", "reason", "enterpath", "size",
                  "areaList", "requests"]


@dataclass(frozen=True)
class RouteSpec:
    """What a route's body carries: text fields, id fields and required fields."""
    text: tuple[str, ...] = ()
    ids: tuple[str, ...] = ()
    required: tuple[str, ...] = ()
    needs_user: bool = False
    slug: str = ""


_BUILDING_TEXT = ("name", "address", "coord", "tag", "isours", "cate", "img", "scanUrl")

ROUTES: dict[str, RouteSpec] = {
    ADMIN_SAVE_BUILDING: RouteSpec(text=_BUILDING_TEXT, slug="admin_save_building"),
    USER_SAVE_BUILDING: RouteSpec(text=_BUILDING_TEXT, slug="user_save_building"),
    EDIT_BUILDING: RouteSpec(text=_BUILDING_TEXT, ids=("_id",), required=("_id",), slug="edit_building"),
    SAVE_POPUP: RouteSpec(text=("name", "date", "type", "keyword"), ids=("buildingId",), required=("buildingId",),
                          slug="save_popup"),
    SAVE_CAROUSEL: RouteSpec(text=("pageType", "carouselType", "contentType"), ids=("contentId",),
                             required=("pageType", "contentType", "contentId"), slug="save_carousel"),
    EDIT_CAROUSEL: RouteSpec(text=("pageType", "carouselType", "contentType"), ids=("id", "contentId"),
                             required=("id", "contentId"), slug="edit_carousel"),
    DELETE: RouteSpec(text=("tableType",), ids=("id",), required=("tableType", "id"), slug="delete"),
    CONTACT: RouteSpec(text=tuple(CONTACT_FIELDS), ids=("buildingId",), required=("buildingId",), needs_user=True,
                       slug="contact"),
    MAGAZINE: RouteSpec(text=("title", "cate", "date", "writer", "img", "contentHTML"),
                        required=("title", "cate", "date", "writer", "contentHTML"), slug="magazine"),
    USER_INFO: RouteSpec(text=tuple(PROFILE_FIELDS), needs_user=True, slug="user_info"),
    GUEST_UPDATE: RouteSpec(text=tuple(PROFILE_FIELDS), needs_user=True, slug="guest_update"),
    USER_REMOVE: RouteSpec(needs_user=True, slug="user_remove"),
    NICKNAME_CHECK: RouteSpec(text=("nickname",), required=("nickname",), slug="nickname_check"),
    OAUTH_CALLBACK: RouteSpec(text=("provider", "response", "properties"), slug="oauth_callback"),
}

BODY_FIELDS = sorted({f for spec in ROUTES.values() for f in spec.text + spec.ids})
BODY_SCHEMA = T.StructType([T.StructField(f, T.StringType(), True) for f in BODY_FIELDS])
ID_FIELDS = sorted({f for spec in ROUTES.values() for f in spec.ids})
# what the text of a field no longer shows: JSON integers, objects, and the kind of a nickname
_TYPED_SCHEMA = T.StructType([
    *[T.StructField(f, T.LongType()) for f in ID_FIELDS], T.StructField("response", T.StructType([T.StructField("email", T.StringType())])),
    T.StructField("properties", T.StructType([T.StructField("nickname", T.StringType())])), T.StructField("nickname", T.VariantType())])

_DIGITS = r"\A[0-9]+\z"


def body_field(name: str) -> Column:
    """A body field as text; NULL when missing or JSON null."""
    return F.col("f")[name]


def id_value(name: str) -> Column:
    """An id field as bigint when it is a JSON integer or ASCII digit text, else NULL."""
    text = body_field(name)
    return F.coalesce(F.col("typed")[name], F.when(text.rlike(_DIGITS), text.try_cast("long")))


def id_is_valid(name: str) -> Column:
    return id_value(name).isNotNull() | body_field(name).rlike(_DIGITS)


def distinct_requests(requests: DataFrame) -> DataFrame:
    """One row per ``seq``: copies sharing a seq are identical, so any one is kept."""
    return requests.dropDuplicates(["seq"])


def _route_is(routes) -> Column:
    routes = [routes] if isinstance(routes, str) else list(routes)
    return F.col("route").isin(*routes)


def _reason() -> Column:
    route, user, body = F.col("route"), F.col("userId"), F.col("body")
    needs_user = [r for r, s in ROUTES.items() if s.needs_user]
    no_user = _route_is(needs_user) & user.isNull()
    malformed = F.when(body.isNull(), route != F.lit(USER_REMOVE)).otherwise(F.col("f").isNull())
    missing = F.lit(False)
    for r, spec in ROUTES.items():
        if spec.required:
            absent = F.lit(False)
            for name in spec.required:
                absent = absent | body_field(name).isNull()
            missing = missing | (_route_is(r) & absent)
    provider = body_field("provider")
    profile_ok = (((provider == F.lit("naver")) & F.col("typed")["response"].isNotNull())
                  | ((provider == F.lit("kakao")) & F.col("typed")["properties"].isNotNull()))
    missing = missing | (_route_is(OAUTH_CALLBACK) & ~F.coalesce(profile_ok, F.lit(False)))
    bad_id = F.lit(False)
    for r, spec in ROUTES.items():
        if spec.ids:
            invalid = F.lit(False)
            for name in spec.ids:
                invalid = invalid | ~F.coalesce(id_is_valid(name), F.lit(False))
            bad_id = bad_id | (_route_is(r) & invalid)
    n_files = F.coalesce(F.array_size(F.col("files")), F.lit(0))
    bad_files = ((_route_is(BUILDING_ROUTES) & (n_files > MAX_BUILDING_FILES))
                 | (_route_is(USER_SAVE_BUILDING) & (n_files == 0)))
    unknown_table = _route_is(DELETE) & ~F.coalesce(body_field("tableType").isin(*DELETE_TABLES), F.lit(False))
    return (F.when(no_user, F.lit("no_user"))
            .when(malformed, F.lit("malformed"))
            .when(missing, F.lit("missing_field"))
            .when(bad_id, F.lit("bad_id"))
            .when(bad_files, F.lit("bad_files"))
            .when(unknown_table, F.lit("unknown_table")))


def classify(requests: DataFrame, routes: tuple[str, ...] | str | None = None, dedup: bool = True) -> DataFrame:
    """Parse bodies and give every request ``status`` and ``reason``.

    Adds ``f`` (the body as a struct of text fields) and ``typed`` (the fields whose JSON type matters).  ``routes`` keeps only
    those routes (the filter reaches the Parquet scan, and copies share their
    route, so filtering before de-duplication is safe).  With ``dedup`` the
    copies sharing a ``seq`` are reduced first.
    """
    df = requests if routes is None else requests.where(_route_is(routes))
    df = distinct_requests(df) if dedup else df
    df = df.withColumn("f", parse_json(F.col("body"), BODY_SCHEMA)).withColumn("typed", F.from_json("body", _TYPED_SCHEMA))
    df = df.withColumn("reason", _reason())
    return df.withColumn("status", F.when(F.col("reason").isNull(), F.lit("accepted")).otherwise(F.lit("rejected")))


def verdicts(classified: DataFrame) -> DataFrame:
    return classified.select("seq", "route", "status", "reason")


def accepted(classified: DataFrame, route: str | tuple[str, ...]) -> DataFrame:
    return classified.where(_route_is(route) & (F.col("status") == F.lit("accepted")))


def rejected(classified: DataFrame, route: str | tuple[str, ...] | None = None) -> DataFrame:
    df = classified.where(F.col("status") == F.lit("rejected"))
    return df if route is None else df.where(_route_is(route))


def typed_all_routes(classified: DataFrame) -> DataFrame:
    """Accepted requests of every route in one frame: text fields, typed ids and a ``route_slug``.

    Written once partitioned by ``route_slug``; ``route_columns`` names each
    route's own typed columns for readers.
    """
    text_fields = sorted({f for spec in ROUTES.values() for f in spec.text})
    slug = F.create_map(*[F.lit(x) for r, spec in ROUTES.items() for x in (r, spec.slug)])
    return classified.where(F.col("status") == F.lit("accepted")).select(
        "seq", "ts", "route", "userId", *[body_field(n).alias(n) for n in text_fields],
        *[id_value(n).alias(n) for n in ID_FIELDS], "files", slug[F.col("route")].alias("route_slug"))


def route_columns(route: str) -> list[str]:
    spec = ROUTES[route]
    return ["seq", "ts", "route", "userId", *spec.text, *spec.ids, "files"]


def quarantine(classified: DataFrame) -> DataFrame:
    """Rejected requests as received, with their reason."""
    return rejected(classified).select("seq", "ts", "route", "userId", "body", "files", "reason")
