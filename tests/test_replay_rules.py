"""Sequential semantics of the request-log replay on hand-built tables (all rows are made up for the test)."""

from __future__ import annotations

import datetime as dt
import json
import random

from pyspark.sql import functions as F

from tests.compare import spark_rows
from venue_analytics.jobs.request_log import replay_into
from venue_analytics.plans.request_log import LOG_TABLES, replay
from venue_analytics.plans.snapshots import read_version, write_table
from venue_analytics.sources import requests as rq
from venue_analytics.sources.tables import SCHEMAS

TS = dt.datetime(2024, 6, 1)
URL = "https://media-bucket.s3.example.com/building/{}.jpg"


def _frame(spark, table, rows):
    return spark.createDataFrame(rows, SCHEMAS[table])


def test_replay_orders_changes_per_key(spark):
    tables = {t: _frame(spark, t, []) for t in LOG_TABLES}
    tables["buildings"] = _frame(spark, "buildings", [
        (1, "one", None, None, None, True, None, None, None, '[{"name": "stale"}]'),
        (2, "two", None, None, None, False, None, None, None, None)])
    tables["popups"] = _frame(spark, "popups", [(10, "p10", "24.01.01", None, None, 1)])
    tables["users"] = _frame(spark, "users", [
        (1, "t", "test@x", None, None, None, None, "USER", None, None, None, None, None),
        (2, "u", "u@x", None, None, None, None, "USER", "nick", None, None, None, None)])
    log = [
        (1, rq.EDIT_BUILDING, None, {"_id": 3, "name": "too early"}, None),
        (2, rq.DELETE, None, {"tableType": "building", "id": 4}, None),
        (3, rq.ADMIN_SAVE_BUILDING, None, {"name": "three"}, [URL.format("a")]),
        (4, rq.ADMIN_SAVE_BUILDING, None, {"name": "four"}, None),
        (5, rq.EDIT_BUILDING, None, {"_id": 3, "name": "three edited"}, None),
        (6, rq.DELETE, None, {"tableType": "building", "id": 2}, None),
        (7, rq.SAVE_POPUP, None, {"name": "p11", "date": "24.02.01", "buildingId": 1}, None),
        (8, rq.DELETE, None, {"tableType": "popup", "id": 10}, None),
        (9, rq.OAUTH_CALLBACK, None, {"provider": "naver", "response": {"name": "N", "email": "U@X"}}, None),
        (10, rq.USER_REMOVE, 2, None, None),
        (11, rq.OAUTH_CALLBACK, None, {"provider": "naver", "response": {"name": "N2", "email": "u@x"}}, None),
        (12, rq.USER_INFO, 3, {"nickname": "fresh"}, ["https://cdn.example.com/p.jpg"]),
        (13, rq.USER_REMOVE, 1, None, None),
        (14, rq.GUEST_UPDATE, 3, {"nickname": "", "company": "c"}, None),
    ]
    requests = spark.createDataFrame(
        [(s, TS + dt.timedelta(seconds=s), r, u, None if b is None else json.dumps(b), f) for s, r, u, b, f in log],
        SCHEMAS["requests"])
    nxt, last, _ = replay(tables, requests)
    buildings = {r._id: r for r in nxt["buildings"].collect()}
    assert set(buildings) == {1, 3, 4}
    # the edit names no image and uploads none, so the image list is cleared
    assert buildings[3].name == "three edited" and buildings[3].img == ""
    assert buildings[4].name == "four"
    assert json.loads(buildings[1].popups) == [{"name": "p11", "date": "24.02.01", "type": None, "keyword": None}]
    assert sorted(r._id for r in nxt["popups"].collect()) == [11]
    people = {r._id: r for r in nxt["users"].collect()}
    assert set(people) == {1, 3}
    assert (people[3].email, people[3].nickname, people[3].company, people[3].role, people[3].img) == \
        ("u@x", None, "c", "USER", "https://cdn.example.com/p.jpg")
    assert spark.range(1).select(last).first()[0] == 14


def test_a_replay_split_anywhere_equals_a_single_one(spark, tmp_path):
    data = str(tmp_path / "data")
    tables = {t: _frame(spark, t, []) for t in LOG_TABLES}
    tables["users"] = _frame(spark, "users", [
        (i, "u", f"u{i}@x", None, None, None, None, "USER", None, None, None, None, None) for i in (1, 2, 3)])
    tables["buildings"] = _frame(spark, "buildings", [(1, "one", None, None, None, True, None, None, None, None)])
    tables["popups"] = _frame(spark, "popups", [(10, "p10", "24.01.01", None, None, 1)])
    for name, df in tables.items():
        write_table(df, data, name)
    log = [
        (1, rq.SAVE_POPUP, None, {"name": "before its venue", "buildingId": 2}),
        (2, rq.USER_REMOVE, 3, None),  # the greatest id goes
        (3, rq.ADMIN_SAVE_BUILDING, None, {"name": "two"}),
        (4, rq.OAUTH_CALLBACK, None, {"provider": "naver", "response": {"name": "N", "email": "u3@x"}}),
        (5, rq.USER_REMOVE, 3, None),  # asked again
        (6, rq.DELETE, None, {"tableType": "popup", "id": 11}),
        (7, rq.SAVE_POPUP, None, {"name": "p12", "buildingId": 1}),
    ]
    requests = spark.createDataFrame([(s, TS, r, u, None if b is None else json.dumps(b), None) for s, r, u, b in log],
                                     SCHEMAS["requests"])
    whole = replay_into(spark, data, str(tmp_path / "whole"), requests)
    for cut in range(1, len(log)):
        root = str(tmp_path / f"cut{cut}")
        replay_into(spark, data, root, requests.where(F.col("seq") <= cut))
        resumed = replay_into(spark, data, root, requests)
        for table in LOG_TABLES:
            assert spark_rows(read_version(spark, resumed, table)) == spark_rows(read_version(spark, whole, table)), (cut, table)
    assert sorted(r["_id"] for r in read_version(spark, whole, "users").collect()) == [1, 2, 4]


def plain_sign_ups(users, log):
    """Accounts left after a request-by-request replay: {_id: (email, name)}."""
    accounts, last = {i: (f"u{i}@x", "u") for i in users}, max(users)
    for _, route, user, body in log:
        if route == rq.OAUTH_CALLBACK:
            email = body["response"]["email"]
            if all(known.lower() != email.lower() for known, _ in accounts.values()):
                last += 1
                accounts[last] = (email, body["response"]["name"])
        elif route == rq.USER_REMOVE and user != 1:
            accounts.pop(user, None)
        elif route == rq.DELETE:
            accounts.pop(body["id"], None)
    return accounts


def test_accounts_that_leave_and_return_any_number_of_times(spark, tmp_path):
    draw, log = random.Random(11), []
    for seq in range(1, 61):
        kind = draw.random()
        if kind < 0.5:
            email = f"{draw.choice('uU')}{draw.randint(1, 9)}@x"
            log.append((seq, rq.OAUTH_CALLBACK, None, {"provider": "naver", "response": {"name": f"n{seq}", "email": email}}))
        elif kind < 0.9:
            log.append((seq, rq.USER_REMOVE, draw.randint(1, 4 + seq // 3), None))
        else:
            log.append((seq, rq.DELETE, None, {"tableType": "user", "id": draw.randint(1, 20)}))
    data = str(tmp_path / "data")
    for name in LOG_TABLES:
        rows = [(i, "u", f"u{i}@x", *[None] * 4, "USER", *[None] * 5) for i in (1, 2, 3)] if name == "users" else []
        write_table(_frame(spark, name, rows), data, name)
    requests = spark.createDataFrame([(s, TS, r, u, None if b is None else json.dumps(b), None) for s, r, u, b in log],
                                     SCHEMAS["requests"])
    expected = plain_sign_ups((1, 2, 3), log)
    for cuts in ([], [31]):
        root = str(tmp_path / f"cut{len(cuts)}")
        for cut in [*cuts, 60]:
            version = replay_into(spark, data, root, requests.where(F.col("seq") <= cut))
        got = {r["_id"]: (r["email"], r["name"]) for r in read_version(spark, version, "users").collect()}
        assert got == expected, cuts
