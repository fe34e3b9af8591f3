"""Streams equal their batch forms, across batches and a stop and restart."""

from __future__ import annotations

import datetime as dt
import json
import os
import tempfile

from pyspark.sql import functions as F

from tests.compare import spark_rows
from venue_analytics.operators import likes as like_ops
from venue_analytics.sources import requests as rq
from venue_analytics.sources.tables import SCHEMAS
from venue_analytics.streaming import activity, likes, popups, requests
from venue_analytics.streaming.common import read_stream, run_available

T0 = dt.datetime(2024, 3, 1, 10, 0, 0)


def _ts(minutes: float) -> dt.datetime:
    return T0 + dt.timedelta(minutes=minutes)


# Made-up presses: (event_id, ts, received_at, userId, buildingId).
FIRST_DROP = [
    (1, _ts(0), _ts(1), 1, 10), (2, _ts(5), _ts(6), 1, 10), (3, _ts(7), _ts(8), 1, 11),
    (4, _ts(9), _ts(9), 2, 10), (5, _ts(10), _ts(11), 3, None), (6, _ts(61), _ts(62), 2, 12),
    (6, _ts(61), _ts(62), 2, 12),  # a copy inside one drop
]
SECOND_DROP = [
    (3, _ts(7), _ts(8), 1, 11),  # a copy after the restart
    (7, _ts(-60 * 24 * 2), _ts(70), 2, 10),  # two days late
    (8, _ts(80), _ts(81), 4, 13), (9, _ts(80), _ts(82), 4, 13), (10, _ts(90), _ts(91), 5, 10),
]
STORED_LIKES = [(1, 11), (1, 11), (2, 12), (6, 14)]


def _toggle_df(spark, rows):
    return spark.createDataFrame(rows, SCHEMAS["like_toggles"])


def _drop_files(spark, folder, table, rows_list, schema):
    path = os.path.join(folder, f"{table}.parquet")
    for rows in rows_list:
        spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(path)
        yield


def _run_twice(spark, table, drops, schema, start):
    """Feed the drops, running the stream to completion after each (a stop and restart)."""
    root = tempfile.mkdtemp(prefix="stream-test-")
    data, sink, ckpt = os.path.join(root, "data"), os.path.join(root, "sink"), os.path.join(root, "ckpt")
    for _ in _drop_files(spark, data, table, drops, schema):
        run_available(lambda: start(read_stream(spark, data, table, max_files_per_trigger=1), sink, ckpt))
    return sink


def _stored_as_stream(spark, stored, folder):
    """A function that streams the stored likes, two files at most in the first batches."""
    stored.repartition(3).write.parquet(f"{folder}/building_likes.parquet")
    return lambda: read_stream(spark, str(folder), "building_likes", max_files_per_trigger=2)


def test_like_state_stream_equals_batch(spark, tmp_path):
    stored = spark.createDataFrame(STORED_LIKES, SCHEMAS["building_likes"])
    likes_stream = _stored_as_stream(spark, stored, tmp_path)
    sink = _run_twice(spark, "like_toggles", [FIRST_DROP, SECOND_DROP], SCHEMAS["like_toggles"],
                      lambda src, s, c: likes.start_pair_state_stream(src, likes_stream(), s, c))
    expected = like_ops.apply_toggles(stored, _toggle_df(spark, FIRST_DROP + SECOND_DROP))
    assert spark_rows(likes.current_like_state(spark, sink)) == spark_rows(expected)


def test_like_count_stream_equals_batch(spark, tmp_path):
    stored = spark.createDataFrame(STORED_LIKES, SCHEMAS["building_likes"])
    likes_stream = _stored_as_stream(spark, stored, tmp_path)
    sink = _run_twice(spark, "like_toggles", [FIRST_DROP, SECOND_DROP], SCHEMAS["like_toggles"],
                      lambda src, s, c: likes.start_like_count_stream(src, likes_stream(), s, c))
    got = {r.buildingId: r.likes for r in likes.current_likes_per_building(spark, sink).collect()}
    batch = {r.buildingId: r.likes for r in
             like_ops.likes_after_toggles(stored, _toggle_df(spark, FIRST_DROP + SECOND_DROP)).collect()}
    # every venue in the stored likes or a counted press appears; venues left without likes show 0
    expected = {b: batch.get(b, 0) for b in {10, 11, 12, 13, 14}}
    assert got == expected


def test_hourly_activity_stream_counts_each_press_once(spark):
    sink = _run_twice(spark, "like_toggles", [FIRST_DROP, SECOND_DROP], SCHEMAS["like_toggles"],
                      lambda src, s, c: activity.start_activity_stream(src, s, c))
    counted = like_ops.counted_toggles(_toggle_df(spark, FIRST_DROP + SECOND_DROP))
    expected = counted.groupBy("buildingId", F.date_trunc("hour", "ts").alias("window_start")).agg(
        F.count(F.lit(1)).alias("presses"))
    assert spark_rows(activity.current_hourly_presses(spark, sink)) == spark_rows(expected)


# Made-up request log rows: (seq, ts, route, userId, body, files).
REQ_FIRST = [
    (1, _ts(0), rq.SAVE_POPUP, None, '{"name": "A", "date": "24.01.01 - 24.01.05", "buildingId": 1}', None),
    (2, _ts(1), rq.SAVE_POPUP, None, '{"name": "B", "date": "24.02.01", "buildingId": "2"}', None),
    (3, _ts(2), rq.SAVE_POPUP, None, '{"name": "C", "buildingId": 1.5}', None),
    (4, _ts(3), rq.CONTACT, None, '{"buildingId": 1}', None),
    (5, _ts(4), rq.USER_REMOVE, 9, None, None),
]
REQ_SECOND = [
    (2, _ts(1), rq.SAVE_POPUP, None, '{"name": "B", "date": "24.02.01", "buildingId": "2"}', None),  # copy
    (6, _ts(-30), rq.SAVE_POPUP, None, '{"name": "D", "type": null, "buildingId": 1}', None),  # late
    (7, _ts(6), rq.SAVE_POPUP, None, '{"name": "E", "buildingId": 99}', None),  # unknown venue
    (8, _ts(7), rq.SAVE_POPUP, None, '{"name": "F", "buildingId": 1', None),  # cut off
]


def test_request_ingest_stream_equals_batch(spark):
    sink = _run_twice(spark, "requests", [REQ_FIRST, REQ_SECOND], SCHEMAS["requests"],
                      lambda src, s, c: requests.start_ingest_stream(src, s, c))
    batch = rq.verdicts(rq.classify(spark.createDataFrame(REQ_FIRST + REQ_SECOND, SCHEMAS["requests"])))
    assert spark_rows(requests.all_verdicts(spark, sink)) == spark_rows(batch)


def test_popup_stream_equals_batch(spark):
    from venue_analytics.operators import changes as ch
    from venue_analytics.operators.catalog import nest_popups

    buildings = spark.createDataFrame(
        [(1, "Hall", None, None, None, True, "F&B", "", None, None),
         (2, "Box", None, None, None, False, "art", "", None, '[{"name": "old"}]')], SCHEMAS["buildings"])
    old = spark.createDataFrame([(5, "old", None, None, None, 2), (6, "x", "23.01.01", None, None, 1)],
                                SCHEMAS["popups"])
    sink = _run_twice(spark, "requests", [REQ_FIRST, REQ_SECOND], SCHEMAS["requests"],
                      lambda src, s, c: popups.start_popup_stream(src, old, buildings, s, c))
    classified = rq.classify(spark.createDataFrame(REQ_FIRST + REQ_SECOND, SCHEMAS["requests"]), rq.SAVE_POPUP)
    new = ch.popup_submissions(classified, old)
    everything = old.unionByName(new.select(*old.columns))
    touched = new.select("buildingId").distinct().withColumnRenamed("buildingId", "_id")
    expected = nest_popups(buildings.join(touched, "_id", "left_semi"), everything)
    assert spark_rows(popups.current_refreshed_arrays(spark, sink)) == spark_rows(expected)


def test_popup_ids_do_not_depend_on_batches(spark):
    from venue_analytics.operators import changes as ch

    buildings = spark.createDataFrame([(1, "Hall", None, None, None, True, "F&B", "", None, None)], SCHEMAS["buildings"])
    old = spark.createDataFrame([(6, "x", "23.01.01", None, None, 1)], SCHEMAS["popups"])
    # the later requests of the log arrive first
    sink = _run_twice(spark, "requests", [REQ_SECOND, REQ_FIRST], SCHEMAS["requests"],
                      lambda src, s, c: popups.start_popup_stream(src, old, buildings, s, c))
    classified = rq.classify(spark.createDataFrame(REQ_FIRST + REQ_SECOND, SCHEMAS["requests"]), rq.SAVE_POPUP)
    expected = old.unionByName(ch.popup_submissions(classified, old).select(*old.columns))
    assert spark_rows(popups.next_tables(spark, old, buildings, sink)["popups"]) == spark_rows(expected)


def test_compacted_streams_equal_batch(spark, tmp_path):
    rows = FIRST_DROP + SECOND_DROP
    drops = [rows[i::5] for i in range(5)]
    stored = spark.createDataFrame(STORED_LIKES, SCHEMAS["building_likes"])
    likes_stream = _stored_as_stream(spark, stored, tmp_path)
    sinks = {}
    for name, start in [
        ("state", lambda src, s, c: likes.start_pair_state_stream(src, likes_stream(), s, c, compact_every=2)),
        ("count", lambda src, s, c: likes.start_like_count_stream(src, likes_stream(), s, c, compact_every=2)),
        ("hourly", lambda src, s, c: activity.start_activity_stream(src, s, c, compact_every=2)),
    ]:
        sinks[name] = _run_twice(spark, "like_toggles", drops, SCHEMAS["like_toggles"], start)
        assert os.path.isdir(os.path.join(sinks[name], "pairs_snapshot" if name != "hourly" else "hourly_snapshot"))
    everything = _toggle_df(spark, rows)
    assert spark_rows(likes.current_like_state(spark, sinks["state"])) == \
        spark_rows(like_ops.apply_toggles(stored, everything))
    counts = {r.buildingId: r.likes for r in likes.current_likes_per_building(spark, sinks["count"]).collect()}
    batch = {r.buildingId: r.likes for r in like_ops.likes_after_toggles(stored, everything).collect()}
    assert counts == {b: batch.get(b, 0) for b in {10, 11, 12, 13, 14}}
    hourly = like_ops.counted_toggles(everything).groupBy(
        "buildingId", F.date_trunc("hour", "ts").alias("window_start")).agg(F.count(F.lit(1)).alias("presses"))
    assert spark_rows(activity.current_hourly_presses(spark, sinks["hourly"])) == spark_rows(hourly)


def test_popup_stream_with_compaction_equals_batch(spark):
    from venue_analytics.operators import changes as ch
    from venue_analytics.operators.catalog import nest_popups

    buildings = spark.createDataFrame(
        [(1, "Hall", None, None, None, True, "F&B", "", None, None),
         (2, "Box", None, None, None, False, "art", "", None, None)], SCHEMAS["buildings"])
    old = spark.createDataFrame([(5, "old", None, None, None, 2), (6, "x", "23.01.01", None, None, 1)],
                                SCHEMAS["popups"])
    extra = [(20 + i, _ts(20 + i), rq.SAVE_POPUP, None, json.dumps({"name": f"N{i}", "buildingId": 1 + i % 2}), None)
             for i in range(6)]
    rows = REQ_FIRST + REQ_SECOND + extra
    drops = [rows[i::4] for i in range(4)]
    sink = _run_twice(spark, "requests", drops, SCHEMAS["requests"],
                      lambda src, s, c: popups.start_popup_stream(src, old, buildings, s, c, compact_every=2))
    assert os.path.isdir(os.path.join(sink, "keyed_snapshot"))
    classified = rq.classify(spark.createDataFrame(rows, SCHEMAS["requests"]), rq.SAVE_POPUP)
    new = ch.popup_submissions(classified, old)
    everything = old.unionByName(new.select(*old.columns))
    touched = new.select("buildingId").distinct().withColumnRenamed("buildingId", "_id")
    expected = nest_popups(buildings.join(touched, "_id", "left_semi"), everything)
    assert spark_rows(popups.current_refreshed_arrays(spark, sink)) == spark_rows(expected)


def test_popup_stream_reads_the_tables_once(spark, tmp_path):
    """After its first start the stream works from its own store: tables that cannot be read do not disturb it."""
    buildings = spark.createDataFrame([(i, f"V{i}", None, None, None, True, "art", "", None, None) for i in range(1, 200)],
                                      SCHEMAS["buildings"])
    old = spark.createDataFrame([(i, f"p{i}", None, None, None, i % 150) for i in range(1, 300)], SCHEMAS["popups"])
    unreadable = F.raise_error(F.lit("the table was read again")).isNull()
    tables = iter([(old, buildings), (old.where(unreadable), buildings.where(unreadable))])
    sink = _run_twice(spark, "requests", [REQ_FIRST, REQ_SECOND], SCHEMAS["requests"],
                      lambda src, s, c: popups.start_popup_stream(src, *next(tables), s, c))
    got = {r["_id"]: [p["name"] for p in r["popups"]] for r in popups.current_refreshed_arrays(spark, sink).collect()}
    assert got == {1: ["p1", "p151", "A", "D"], 2: ["p2", "p152", "B"], 99: ["p99", "p249", "E"]}
    one_part = popups.arrays_before(spark, sink, 2, [5])
    assert 0 < one_part.count() < 20
    plan = one_part._jdf.queryExecution().executedPlan().toString()
    scans = [line for line in plan.splitlines() if "FileScan" in line]
    assert scans and all("PartitionFilters: [" in line and "part" in line.split("PartitionFilters: [")[1].split("]")[0]
                         for line in scans)
