"""Visits: a user's activities in a row, without a pause of more than half an hour."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from venue_analytics.functions.tasks import in_small_tasks
from venue_analytics.operators.likes import dedup_toggles
from venue_analytics.sources import requests as rq

LONGEST_PAUSE_US = 30 * 60 * 1_000_000
COUNTS = ("presses", "requests", "inquiries")


def _activities(rows: DataFrame, at: str, **counted: Column) -> DataFrame:
    counts = [counted.get(c, F.lit(0)).cast("long").alias(c) for c in COUNTS]
    return rows.where(F.col("userId").isNotNull() & F.col(at).isNotNull()).select("userId", F.col(at).alias("at"), *counts)


def user_visits(toggles: DataFrame, requests: DataFrame, inquiries: DataFrame) -> DataFrame:
    """One row per visit: its first and last activity, and how many presses, requests and inquiries it holds.

    Activities in the same half hour of the clock always belong together, so they
    are counted there first.  What is left to be put in order per user grows with
    the time covered, not with how busy the user is.
    """
    one, presses = F.lit(1), toggles.count()
    rows = presses + requests.count() + inquiries.count()
    toggles = in_small_tasks(toggles.select("event_id", "userId", "ts"), presses, "event_id")
    activities = reduce(DataFrame.unionByName, [
        _activities(dedup_toggles(toggles), "ts", presses=one),
        _activities(rq.distinct_requests(requests.select("seq", "userId", "ts", "route")), "ts", requests=one,
                    inquiries=F.coalesce((F.col("route") == F.lit(rq.CONTACT)).cast("int"), F.lit(0))),
        _activities(inquiries, "addedDate", inquiries=one)])
    at = F.unix_micros("at")
    slots = activities.withColumn("slot", at - F.pmod(at, F.lit(LONGEST_PAUSE_US)))
    per_slot = (in_small_tasks(slots, rows, "userId", "slot").groupBy("userId", "slot")
                .agg(F.min("at").alias("first"), F.max("at").alias("last"), *[F.sum(c).alias(c) for c in COUNTS]))
    in_order = Window.partitionBy("userId").orderBy("slot")
    pause = F.unix_micros("first") - F.unix_micros(F.lag("last").over(in_order))
    starts = in_small_tasks(per_slot, rows, "userId").withColumn("starts", F.when(pause <= LONGEST_PAUSE_US, 0).otherwise(1))
    return (starts.withColumn("visit", F.sum("starts").over(in_order)).groupBy("userId", "visit")
            .agg(F.min("first").alias("started_at"), F.max("last").alias("ended_at"), *[F.sum(c).alias(c) for c in COUNTS])
            .drop("visit"))
