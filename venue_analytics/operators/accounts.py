"""The life of accounts: when each was created and removed, and erasing what people leave behind."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from venue_analytics.operators.users import NEVER, PROTECTED_USER_IDS, keyed_logins, sign_ups
from venue_analytics.sources import requests as rq

SLICE = 65_536  # logins of one email are counted in slices of this many log positions


def account_history(classified: DataFrame, users: DataFrame, removals: DataFrame) -> DataFrame:
    """Every account that ever existed: _id, email, created_seq, removed_seq and the logins it received.

    ``removals`` (``_id``, ``seq``) lists all removals; those of absent accounts do nothing.
    """
    new = sign_ups(classified, users, removals).select("_id", "email", F.col("__created").alias("created_seq"))
    accounts = users.select("_id", "email", F.lit(None).cast("long").alias("created_seq")).unionByName(new)
    removed = (accounts.select("_id", "created_seq").join(removals, "_id")
               .where(F.col("seq") > F.coalesce("created_seq", F.lit(-1))).groupBy("_id").agg(F.min("seq").alias("removed_seq")))
    accounts = accounts.join(removed, "_id", "left").checkpoint(eager=True)
    return (accounts.join(_logins_received(keyed_logins(classified).select("__key", "seq"), accounts), "_id", "left")
            .select("_id", "email", "created_seq", "removed_seq", F.coalesce("logins", F.lit(0)).cast("long").alias("logins")))


def _logins_received(logins: DataFrame, accounts: DataFrame) -> DataFrame:
    """_id and the number of logins that went to it.

    Of the accounts of one email, the lowest id that still exists receives the
    logins, so accounts take turns: each until its removal, then the next.  The
    logins of a turn are those before its end less those before its start.  Both
    are running counts, taken within slices of the log, so no task counts all
    logins of an email.  Accounts after the first that is never removed get no turn.
    """
    keyed = accounts.where(F.col("email").isNotNull()).withColumn("__key", F.lower("email"))
    stays = keyed.groupBy("__key").agg(F.min(F.when(F.col("removed_seq").isNull(), F.col("_id"))).alias("__stays"))
    in_line = keyed.join(stays, "__key").where(F.col("_id") <= F.coalesce("__stays", F.col("_id")))
    before = Window.partitionBy("__key").orderBy("_id").rowsBetween(Window.unboundedPreceding, -1)
    turns = in_line.select("__key", "_id", F.greatest(F.max("removed_seq").over(before), "created_seq", F.lit(-1)).alias("start"),
                           F.coalesce("removed_seq", F.lit(NEVER)).alias("end")).where(F.col("start") < F.col("end"))
    ends = turns.select("__key", "_id", F.explode(F.array(F.struct(F.col("start").alias("seq"), F.lit(-1).alias("sign")),
                                                          F.struct(F.col("end").alias("seq"), F.lit(1).alias("sign")))).alias("v"))
    points = (logins.withColumns({"n": F.lit(1), "_id": F.lit(None).cast("long"), "sign": F.lit(0)})
              .unionByName(ends.select("__key", "v.seq", F.lit(0).alias("n"), "_id", "v.sign"))
              .withColumn("slice", F.floor(F.col("seq") / SLICE)))
    earlier_slices = Window.partitionBy("__key").orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (points.groupBy("__key", "slice").agg(F.sum("n").alias("n"))
               .select("__key", "slice", F.coalesce(F.sum("n").over(earlier_slices), F.lit(0)).alias("offset")))
    within = Window.partitionBy("__key", "slice").orderBy("seq").rangeBetween(Window.unboundedPreceding, -1)
    counted = points.withColumn("so_far", F.coalesce(F.sum("n").over(within), F.lit(0))).where(F.col("sign") != 0)
    return (counted.join(offsets, ["__key", "slice"]).groupBy("_id")
            .agg(F.sum(F.col("sign") * (F.col("so_far") + F.col("offset"))).alias("logins")))


def to_erase(requests: DataFrame, protected: tuple[int, ...] = PROTECTED_USER_IDS) -> DataFrame:
    """userId of everyone who asked for their account's removal, and ``last_seq`` of their last request for it."""
    asked = requests.where((F.col("route") == F.lit(rq.USER_REMOVE)) & F.col("userId").isNotNull()
                           & ~F.col("userId").isin(*protected))
    return asked.groupBy("userId").agg(F.max("seq").alias("last_seq"))


def logins_to_erase(people: DataFrame, classified: DataFrame, users: DataFrame) -> DataFrame:
    """seq and userId of logins to the stored accounts of ``people`` before they last asked for removal."""
    accounts = (users.where(F.col("email").isNotNull()).groupBy(F.lower("email").alias("__key"))
                .agg(F.min("_id").alias("userId")))
    theirs = accounts.join(people, "userId")
    return keyed_logins(classified).join(theirs, "__key").where(F.col("seq") < F.col("last_seq")).select("seq", "userId")


def pictures_to_erase(people: DataFrame, requests: DataFrame) -> DataFrame:
    """userId and path of every picture that ``people`` uploaded to their profiles."""
    edits = requests.where(F.col("route") == F.lit(rq.USER_INFO)).join(people, "userId", "left_semi")
    return edits.select("userId", F.explode("files").alias("path")).distinct()


def erased_rows(tables: dict[str, DataFrame], people: DataFrame, logins: DataFrame, pictures: DataFrame) -> DataFrame:
    """userId, table and the number of stored rows that erasing takes from it."""
    ids = people.select("userId")
    requests = tables["requests"].select("seq", "userId")
    as_login = requests.withColumnRenamed("userId", "caller").join(logins, "seq").where(~F.col("caller").eqNullSafe(F.col("userId")))
    owned = {
        "users": tables["users"].select(F.col("_id").alias("userId")).join(ids, "userId", "left_semi"),
        **{t: tables[t].select("userId").join(ids, "userId", "left_semi") for t in ("building_likes", "like_toggles", "inquiries")},
        "requests": requests.join(ids, "userId", "left_semi").select("userId").unionByName(as_login.select("userId")),
        "uploaded_images": tables["uploaded_images"].select("path").join(pictures, "path").select("userId"),
    }
    return reduce(DataFrame.unionByName, [
        rows.groupBy("userId").agg(F.count(F.lit(1)).alias("rows")).select("userId", F.lit(t).alias("table"), "rows")
        for t, rows in owned.items()])


def without_erased(tables: dict[str, DataFrame], people: DataFrame, logins: DataFrame, pictures: DataFrame) -> dict[str, DataFrame]:
    """The tables without the rows that ``erased_rows`` counts."""
    ids = people.select("userId")
    left = {t: tables[t].join(ids, "userId", "left_anti") for t in ("building_likes", "like_toggles", "inquiries", "requests")}
    return left | {
        "users": tables["users"].join(ids.withColumnRenamed("userId", "_id"), "_id", "left_anti"),
        "requests": left["requests"].join(logins.select("seq"), "seq", "left_anti"),
        "uploaded_images": tables["uploaded_images"].join(pictures.select("path"), "path", "left_anti"),
    }
