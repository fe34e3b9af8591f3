"""Rental inquiries: date conflicts with booked pop-ups, and inquiries still open."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from venue_analytics.functions.periods import period_end, period_start, token_to_date, utc_date
from venue_analytics.sources import requests as rq

_MONTH_DAY = "^([0-9]{1,2})월 ([0-9]{1,2})일$"


def wished_date(text: Column, asked: Column) -> Column:
    """A wished date: yyyy-m-d, yyyy/m/d, yy.m.d, or month and day in the UTC year of ``asked``; else NULL."""
    t = F.trim(text)
    in_year = F.concat_ws("-", F.year(utc_date(asked)).cast("string"), F.regexp_extract(t, _MONTH_DAY, 1),
                          F.regexp_extract(t, _MONTH_DAY, 2))
    return (F.when(t.rlike("^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}$"), F.try_to_date(t, "yyyy-M-d"))
            .when(t.rlike("^[0-9]{4}/[0-9]{1,2}/[0-9]{1,2}$"), F.try_to_date(t, "yyyy/M/d"))
            .when(t.rlike(_MONTH_DAY), F.try_to_date(in_year, "yyyy-M-d"))
            .otherwise(token_to_date(t)))


def booked_periods(popups: DataFrame) -> DataFrame:
    """buildingId, first day ``s`` and last day ``e`` of every pop-up with a valid period."""
    return (popups.where(F.col("buildingId").isNotNull())
            .select("buildingId", period_start("date").alias("s"), period_end("date").alias("e"))
            .where(F.col("s") <= F.col("e")))


def date_conflicts(inquiries: DataFrame, popups: DataFrame) -> DataFrame:
    """Per inquiry, the pop-ups booked at its venue on any of the wished days.

    These are the pop-ups that start by the last wished day, less those that
    end before the first.  Both are running counts over the distinct days of a
    venue, which inquiries then look up by venue and day: no inquiry meets a
    pop-up, and a busy venue's rows are spread by day.  NULL without a venue or
    a valid pair of days.
    """
    wishes = inquiries.select("_id", "buildingId", wished_date(F.col("date1"), F.col("addedDate")).alias("wish_start"),
                              wished_date(F.col("date2"), F.col("addedDate")).alias("wish_end"))
    asked = F.col("buildingId").isNotNull() & (F.col("wish_start") <= F.col("wish_end"))
    booked = booked_periods(popups)

    def days(rows: DataFrame, day: str, starts: int, ends: int) -> DataFrame:
        return rows.select("buildingId", F.col(day).alias("day"), F.lit(starts).alias("starts"), F.lit(ends).alias("ends"))

    per_day = (days(booked, "s", 1, 0).unionByName(days(booked, "e", 0, 1))
               .unionByName(days(wishes.where(asked), "wish_start", 0, 0))
               .unionByName(days(wishes.where(asked), "wish_end", 0, 0))
               .groupBy("buildingId", "day").agg(F.sum("starts").alias("starts"), F.sum("ends").alias("ends")))
    so_far = Window.partitionBy("buildingId").orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    running = per_day.select("buildingId", "day", F.sum("starts").over(so_far).alias("started"),
                             (F.sum("ends").over(so_far) - F.col("ends")).alias("over"))
    first = running.select("buildingId", F.col("day").alias("wish_start"), "over")
    last = running.select("buildingId", F.col("day").alias("wish_end"), "started")
    found = wishes.join(first, ["buildingId", "wish_start"], "left").join(last, ["buildingId", "wish_end"], "left")
    return found.select("_id", "buildingId", "wish_start", "wish_end",
                        F.when(asked, F.col("started") - F.col("over")).alias("conflicts"))


def open_inquiries(inquiries: DataFrame, requests: DataFrame) -> DataFrame:
    """Inquiries that their user did not follow up with a later message to the same venue.

    Only the last inquiry of a user and venue can be open, and it is unless a
    contact request came after it: one aggregation over both tables, joined
    back on the inquiry's place in time.
    """
    contacts = rq.classify(requests.where(F.col("userId").isNotNull()), rq.CONTACT, dedup=False)
    asked = inquiries.where(F.col("buildingId").isNotNull())
    messages = asked.select("userId", "buildingId", F.struct("addedDate", "_id").alias("inquiry"),
                            F.lit(None).cast("timestamp").alias("contact")).unionByName(
        contacts.where(F.col("f").isNotNull()).select(
            "userId", rq.id_value("buildingId").alias("buildingId"),
            F.lit(None).cast("struct<addedDate:timestamp,_id:bigint>").alias("inquiry"), F.col("ts").alias("contact")))
    last = (messages.where(F.col("userId").isNotNull() & F.col("buildingId").isNotNull())
            .groupBy("userId", "buildingId").agg(F.max("inquiry").alias("last"), F.max("contact").alias("contact")))
    answered = (F.struct("addedDate", "_id") < F.col("last")) | (F.col("contact") > F.col("addedDate"))
    return (asked.join(last, ["userId", "buildingId"], "left").where(~F.coalesce(answered, F.lit(False)))
            .select("buildingId", "_id", "userId", "addedDate", "name", "phone", "email", "company"))
