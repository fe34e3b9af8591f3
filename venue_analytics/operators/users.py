"""Accounts: social logins, profile edits, guest promotion, removal, nickname checks."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from venue_analytics.functions.periods import utc_date
from venue_analytics.functions.text import apply_defaults
from venue_analytics.operators.changes import assign_ids, latest_per_key, max_id
from venue_analytics.sources import requests as rq
from venue_analytics.sources.tables import SCHEMAS

PROTECTED_USER_IDS = (1,)  # the test account, never removed
SYNTHETIC_EMAIL_DOMAIN = "@naver.com"  # made-up emails of logins that share no email

NAVER_PROFILE = T.StructType([T.StructField(n, T.StringType()) for n in ("name", "email", "profile_image")])
KAKAO_PROFILE = T.StructType([T.StructField(n, T.StringType()) for n in ("nickname", "profile_image")])


def _known_callers(rows: DataFrame, users: DataFrame) -> DataFrame:
    return rows.join(users.select(F.col("_id").alias("userId")), "userId", "left_semi")


def _user_columns() -> list[str]:
    return [f.name for f in SCHEMAS["users"].fields]


def profile_edits(classified: DataFrame, users: DataFrame) -> DataFrame:
    """Per user with an accepted edit: the five profile fields of the latest edit, and the image.

    The image is the first uploaded URL of the latest edit that uploaded one,
    else the stored image.
    """
    edits = _known_callers(rq.accepted(classified, rq.USER_INFO), users)
    vals = edits.select("userId", "seq", *[rq.body_field(c).alias(c) for c in rq.PROFILE_FIELDS],
                        F.get(F.col("files"), 0).alias("new_img"))
    per_user = vals.groupBy("userId").agg(
        F.max_by(F.struct(*rq.PROFILE_FIELDS), F.col("seq")).alias("v"),
        F.max_by(F.col("new_img"), F.when(F.col("new_img").isNotNull(), F.col("seq"))).alias("new_img"))
    joined = per_user.join(users.select(F.col("_id").alias("userId"), "img"), "userId")
    return joined.select(F.col("userId").alias("_id"), *[F.col("v")[c].alias(c) for c in rq.PROFILE_FIELDS],
                         F.coalesce("new_img", "img").alias("img"))


def promoted_guests(classified: DataFrame, users: DataFrame) -> DataFrame:
    """Per user, the latest sign-up completion: five fields ('' becomes NULL) and role USER."""
    subs = _known_callers(rq.accepted(classified, rq.GUEST_UPDATE), users)
    vals = apply_defaults(subs.select("userId", "seq", *[rq.body_field(c).alias(c) for c in rq.PROFILE_FIELDS]),
                          null_if_empty=tuple(rq.PROFILE_FIELDS))
    latest = latest_per_key(vals, "userId", list(rq.PROFILE_FIELDS))
    return latest.select(F.col("userId").alias("_id"), *rq.PROFILE_FIELDS, F.lit("USER").alias("role"))


def overlay_users(users: DataFrame, changes: DataFrame) -> DataFrame:
    """The users table with the given columns replaced for the ids present in ``changes``."""
    changed = [c for c in changes.columns if c != "_id"]
    joined = users.alias("u").join(changes.withColumn("__hit", F.lit(True)).alias("c"), "_id", "left")
    hit = F.col("c.__hit").isNotNull()
    return joined.select(*[F.col("_id") if c == "_id" else
                           (F.when(hit, F.col(f"c.{c}")).otherwise(F.col(f"u.{c}")).alias(c) if c in changed
                            else F.col(f"u.{c}")) for c in _user_columns()])


def removal_targets(requests: DataFrame, users: DataFrame, protected: tuple[int, ...] = PROTECTED_USER_IDS) -> DataFrame:
    """Existing accounts whose owners asked for removal, sparing the protected ids."""
    asked = (requests.where((F.col("route") == F.lit(rq.USER_REMOVE)) & F.col("userId").isNotNull()
                            & ~F.col("userId").isin(*protected))
             .select(F.col("userId").alias("_id")))
    return users.select("_id").join(asked, "_id", "left_semi")


def nickname_checks(classified: DataFrame, users: DataFrame) -> DataFrame:
    """Whether each requested nickname (a text) is free of every user's nickname, ignoring case."""
    asks = rq.accepted(classified, rq.NICKNAME_CHECK).where(F.schema_of_variant(F.col("typed")["nickname"]) == F.lit("STRING")).select("seq", rq.body_field("nickname").alias("nickname"))
    taken = (users.where(F.col("nickname").isNotNull()).select(F.lower("nickname").alias("__key")).distinct()
             .withColumn("__taken", F.lit(True)))
    out = asks.withColumn("__key", F.lower("nickname")).join(taken, "__key", "left")
    return out.select("seq", "nickname", F.col("__taken").isNull().alias("is_valid"))


def login_profiles(classified: DataFrame) -> DataFrame:
    """Accepted logins as (seq, provider, name, email, img, email_is_synthetic).

    naver takes ``response``; kakao takes ``properties`` and makes the email up
    from the nickname.  Logins without an email are dropped here (rejected).
    """
    logins = rq.accepted(classified, rq.OAUTH_CALLBACK)
    provider = rq.body_field("provider")
    naver = F.from_json(rq.body_field("response"), NAVER_PROFILE)
    kakao = F.from_json(rq.body_field("properties"), KAKAO_PROFILE)
    is_naver = provider == F.lit("naver")
    out = logins.select(
        "seq", provider.alias("provider"),
        F.when(is_naver, naver["name"]).otherwise(kakao["nickname"]).alias("name"),
        F.when(is_naver, naver["email"]).otherwise(F.concat(kakao["nickname"], F.lit(SYNTHETIC_EMAIL_DOMAIN)))
        .alias("email"),
        F.when(is_naver, naver["profile_image"]).otherwise(kakao["profile_image"]).alias("img"),
        (~is_naver).alias("email_is_synthetic"))
    return out


NEVER = 2 ** 62  # removal seq of an account that is never removed


def keyed_logins(classified: DataFrame) -> DataFrame:
    """Accepted logins with an email, and ``__key``, by which they match accounts."""
    return login_profiles(classified).where(F.col("email").isNotNull()).withColumn("__key", F.lower("email"))


def _guests(logins: DataFrame, *more: str) -> DataFrame:
    """User rows of new guests from the logins that created them (``_id``, name, email, img)."""
    unknown = [c for c in _user_columns() if c not in ("_id", "name", "email", "img", "role")]
    return logins.select("_id", "name", "email", "img", F.lit("GUEST").alias("role"),
                         *[F.lit(None).cast("string").alias(c) for c in unknown], *more)


def oauth_logins(classified: DataFrame, users: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Match logins to accounts by email ignoring case; register unseen emails as guests.

    Returns (one row per accepted login, new GUEST user rows).  The match is
    the lowest ``_id``.  New ids follow the first unmatched login's seq of
    each email.
    """
    accounts = (users.where(F.col("email").isNotNull()).groupBy(F.lower("email").alias("__key"))
                .agg(F.min("_id").alias("__uid"), F.min_by("role", "_id").alias("__role")))
    matched = keyed_logins(classified).join(accounts, "__key", "left")
    unseen = matched.where(F.col("__uid").isNull())
    firsts = unseen.groupBy("__key").agg(F.min_by(F.struct("seq", "name", "email", "img"), F.col("seq")).alias("v"))
    new_ids = assign_ids(firsts.select("__key", "v.*"), max_id(users))
    resolved = matched.join(new_ids.select("__key", F.col("_id").alias("__new")), "__key", "left")
    rows = resolved.select(
        "seq", "provider", "email", "email_is_synthetic",
        F.coalesce("__uid", "__new").alias("userId"),
        F.when(F.col("__uid").isNotNull(), F.col("__role")).otherwise(F.lit("GUEST")).alias("role"),
        F.col("__uid").isNull().alias("is_new"))
    return rows, _guests(new_ids)


def sign_ups(classified: DataFrame, users: DataFrame, removals: DataFrame, issued: int = 0) -> DataFrame:
    """Every account that logins create while accounts come and go, with the seq of its login (``__created``).

    A login creates an account when no account of its email is left.
    ``removals`` (``_id``, ``seq``) lists all removals, and may name accounts
    created here.  Ids are given in order of ``seq``, so one more account
    changes which later ones a removal hits.  Each round gives ids to the
    accounts known so far, sees which of these go, and finds the next login of
    their emails.  The accounts up to the first wrong one are right and stay so, and
    rounds end when nothing changes.
    """
    gone = removals.groupBy("_id").agg(F.min("seq").alias("__until"))
    free = (users.where(F.col("email").isNotNull()).select("_id", F.lower("email").alias("__key")).join(gone, "_id", "left")
            .groupBy("__key").agg(F.max(F.coalesce("__until", F.lit(NEVER))).alias("__free")))
    open_ = keyed_logins(classified).join(free, "__key", "left").where(F.col("seq") > F.coalesce("__free", F.lit(-1)))
    open_ = open_.select("__key", "seq", "name", "email", "img").checkpoint(eager=True)
    base = max_id(users, issued=issued)
    firsts = open_.groupBy("__key").agg(F.min("seq").alias("seq"))
    created = assign_ids(firsts, base).checkpoint(eager=True)
    while True:
        ended = (created.join(removals.withColumnRenamed("seq", "__gone"), "_id").where(F.col("__gone") > F.col("seq"))
                 .groupBy("__key", "_id").agg(F.min("__gone").alias("__until")))
        again = (ended.join(open_.select("__key", "seq"), "__key").where(F.col("seq") > F.col("__until"))
                 .groupBy("__key", "_id").agg(F.min("seq").alias("seq")))
        following = assign_ids(firsts.unionByName(again.select("__key", "seq")).distinct(), base).checkpoint(eager=True)
        before, after = created.alias("before"), following.alias("after")
        if before.join(after, "_id", "full").where(~F.col("before.seq").eqNullSafe(F.col("after.seq"))).isEmpty():
            break
        created = following
    return _guests(created.select("_id", "seq").join(open_.drop("__key"), "seq").withColumnRenamed("seq", "__created"), "__created")


def login_rejections(classified: DataFrame) -> DataFrame:
    """Login requests that cannot make an account: rejected by validation or without an email."""
    no_email = (login_profiles(classified).where(F.col("email").isNull()).select("seq")
                .withColumn("__no_email", F.lit("missing_email")))
    logins = classified.where(F.col("route") == F.lit(rq.OAUTH_CALLBACK)).join(no_email, "seq", "left")
    return (logins.where(F.col("reason").isNotNull() | F.col("__no_email").isNotNull())
            .select("seq", "ts", "route", "userId", "body", "files",
                    F.coalesce("reason", "__no_email").alias("reason")))


def synthetic_email_collisions(classified: DataFrame) -> DataFrame:
    """Made-up kakao emails shared by namesakes with different profile images."""
    kakao = login_profiles(classified).where(F.col("email_is_synthetic") & F.col("email").isNotNull())
    return (kakao.groupBy(F.lower("email").alias("email"))
            .agg(F.count(F.lit(1)).alias("logins"), F.count_distinct("img").alias("images"))
            .where(F.col("images") >= 2))


def retention_cohorts(*activity: DataFrame) -> DataFrame:
    """Users by month of first activity and month of later activity; each table gives ``userId`` and ``ts``.

    A user is reduced to the set of months they were active in before the
    shuffle, so copies and very active users cost nothing more.
    """
    months = reduce(DataFrame.unionByName, (
        rows.where(F.col("userId").isNotNull()).select("userId", F.trunc(utc_date(F.col("ts")), "month").alias("month"))
        for rows in activity))
    per_user = months.groupBy("userId").agg(F.collect_set("month").alias("months"))
    return (per_user.select(F.array_min("months").alias("cohort_month"), F.explode("months").alias("active_month"))
            .groupBy("cohort_month", "active_month").agg(F.count(F.lit(1)).alias("users")))
