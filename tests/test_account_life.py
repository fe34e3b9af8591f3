"""Account histories, erasure and unused photos against plain replays of the log, one request at a time."""

from __future__ import annotations

import datetime as dt
import json
import random
from collections import Counter

import pytest

from tests import request_rules as rr
from tests.compare import spark_rows
from tests.conftest import data_dirs
from venue_analytics.jobs import requests as request_jobs
from venue_analytics.jobs import users as user_jobs
from venue_analytics.operators import visits
from venue_analytics.plans.snapshots import latest_manifest, write_table
from venue_analytics.sources import requests as rq
from venue_analytics.sources.tables import SCHEMAS

TABLES = ("users", "building_likes", "like_toggles", "inquiries", "requests", "uploaded_images")
each_folder = pytest.mark.parametrize("data_dir", data_dirs(), ids=lambda d: d.rstrip("/").split("/")[-1])


def login_email(request):
    body = request["obj"]
    if body["provider"] == "naver":
        return rr.text(body["response"].get("email"))
    name = rr.text(body["properties"].get("nickname"))
    return None if name is None else name + "@naver.com"


def plain_history(data_dir):
    users = rr.load(data_dir, "users")
    accounts = {int(i): [rr.nz(e), None, None, 0] for i, e in zip(users["_id"], users["email"])}
    alive, last = set(accounts), max(accounts, default=0)
    for r in rr.requests(data_dir):
        gone = None
        if r["route"] == rq.OAUTH_CALLBACK and r["reason"] is None and login_email(r) is not None:
            email = login_email(r)
            same = [i for i in alive if accounts[i][0] is not None and accounts[i][0].lower() == email.lower()]
            if not same:
                last += 1
                accounts[last] = [email, r["seq"], None, 0]
                alive.add(last)
                same = [last]
            accounts[min(same)][3] += 1
        elif r["route"] == rq.USER_REMOVE and r["userId"] not in (None, 1):
            gone = r["userId"]
        elif r["route"] == rq.DELETE and r["reason"] is None and r["obj"]["tableType"] == "user":
            gone = rr.as_id(r["obj"]["id"])
        if gone in alive:
            alive.remove(gone)
            accounts[gone][2] = r["seq"]
    return Counter((i, *a) for i, a in accounts.items())


@each_folder
def test_account_history(spark, data_dir):
    assert spark_rows(user_jobs.account_history(spark, data_dir)) == plain_history(data_dir)


def write_log(spark, folder, users, log):
    """Made-up accounts and requests as (seq, route, userId, body)."""
    for t in TABLES:
        write_table(spark.createDataFrame([], SCHEMAS[t]), folder, t)
    people = [(i, "u", email, *[None] * 4, "USER", *[None] * 5) for i, email in users]
    write_table(spark.createDataFrame(people, SCHEMAS["users"]), folder, "users")
    rows = [(s, dt.datetime(2024, 6, 1), r, u, None if b is None else json.dumps(b), None) for s, r, u, b in log]
    write_table(spark.createDataFrame(rows, SCHEMAS["requests"]), folder, "requests")


def test_accounts_of_one_email_take_turns(spark, tmp_path):
    draw, log = random.Random(5), []
    for seq in range(1, 160):
        at = seq * 3_000  # so that turns span several slices of the log
        kind = draw.random()
        if kind < 0.6:
            login = {"provider": "naver", "response": {"name": "n", "email": f"{draw.choice('aA')}{draw.randint(1, 3)}@x"}}
            log.append((at, rq.OAUTH_CALLBACK, None, login))
        elif kind < 0.85:
            log.append((at, rq.USER_REMOVE, draw.randint(1, 14), None))
        else:
            log.append((at, rq.DELETE, None, {"tableType": "user", "id": str(draw.randint(1, 20))}))
    write_log(spark, str(tmp_path), [(i, f"a{i % 3 + 1}@X") for i in range(1, 9)] + [(9, None)], log)
    assert spark_rows(user_jobs.account_history(spark, str(tmp_path))) == plain_history(str(tmp_path))


def plain_erasure(data_dir):
    log, users = rr.requests(data_dir), rr.load(data_dir, "users")
    last = {}
    for r in log:
        if r["route"] == rq.USER_REMOVE and r["userId"] not in (None, 1):
            last[r["userId"]] = r["seq"]
    account = {}
    for i, email in sorted(zip(users["_id"], users["email"])):
        if rr.nz(email) is not None:
            account.setdefault(email.lower(), int(i))
    owner, pictures = {}, set()
    for r in log:
        if r["route"] == rq.OAUTH_CALLBACK and r["reason"] is None and login_email(r) is not None:
            user = account.get(login_email(r).lower())
            if r["seq"] < last.get(user, -1):
                owner[r["seq"]] = user
        if r["route"] == rq.USER_INFO and r["userId"] in last:
            pictures |= {(r["userId"], path) for path in r["files"] or []}
    found = Counter((int(i), "users") for i in users["_id"] if i in last)
    for t in ("building_likes", "like_toggles", "inquiries", "requests"):
        found.update((int(i), t) for i in rr.load(data_dir, t)["userId"].dropna() if i in last)
    found.update((owner[s], "requests") for s in rr.load(data_dir, "requests")["seq"] if s in owner)
    stored = Counter(rr.load(data_dir, "uploaded_images")["path"])
    for user, path in pictures:
        found[user, "uploaded_images"] += stored[path]
    return Counter((*key, n) for key, n in found.items() if n)


@each_folder
def test_erasure_takes_every_trace_and_leaves_nothing_to_erase(spark, data_dir, tmp_path):
    erased = spark_rows(user_jobs.erase_user_data(spark, data_dir, str(tmp_path)))
    assert erased == plain_erasure(data_dir) and erased
    left = latest_manifest(spark, str(tmp_path))["version"]
    for t in ("users", "building_likes", "like_toggles", "inquiries"):
        lost = sum(row[2] for row in erased if row[1] == t)
        assert len(rr.load(data_dir, t)) - lost == len(rr.load(left, t)), t
    assert user_jobs.erase_user_data(spark, left, str(tmp_path / "again")).isEmpty()


def plain_unused(data_dir):
    venues = {int(i): rr.nz(img) for i, img in zip(*[rr.load(data_dir, "buildings")[c] for c in ("_id", "img")])}
    last, uploaded = max(venues), set()
    for r in rr.requests(data_dir):
        if r["route"] in rr.BUILDING_ROUTES:
            uploaded |= set(r["files"] or [])
        if r["reason"] is not None:
            continue
        if r["route"] in (rq.ADMIN_SAVE_BUILDING, rq.USER_SAVE_BUILDING):
            last += 1
            venues[last] = rr.keys_joined(r["files"])
        elif r["route"] == rq.EDIT_BUILDING and rr.as_id(r["obj"]["_id"]) in venues:
            kept = [rr.text(r["obj"].get("img")), rr.keys_joined(r["files"])]
            venues[rr.as_id(r["obj"]["_id"])] = ",".join(part for part in kept if part)
        elif r["route"] == rq.DELETE and r["obj"]["tableType"] == "building":
            venues.pop(rr.as_id(r["obj"]["id"]), None)
    shown = {key for img in venues.values() for key in (img or "").split(",")} - {""}
    images = rr.load(data_dir, "uploaded_images")
    return Counter((int(i), path, rr.image_key(path), None if data is None else len(data))
                   for i, path, data in zip(images["_id"], images["path"], images["bytes"])
                   if path in uploaded and rr.image_key(path) not in shown)


@each_folder
def test_unused_photos(spark, data_dir):
    assert spark_rows(request_jobs.unused_venue_images(spark, data_dir)) == plain_unused(data_dir)


def test_visits_end_after_more_than_half_an_hour(spark):
    at = dt.datetime(1969, 12, 31, 23, 45, tzinfo=dt.timezone.utc)  # also before the epoch
    minutes = [0, 30, 60, 60, 91]
    presses = [(i, at + dt.timedelta(minutes=m), None, 5, None) for i, m in enumerate(minutes)]
    presses.append((5, at + dt.timedelta(minutes=121, microseconds=1), None, 5, 7))
    presses.append(presses[0])  # delivered again
    empty = {t: spark.createDataFrame([], SCHEMAS[t]) for t in ("requests", "inquiries")}
    got = visits.user_visits(spark.createDataFrame(presses, SCHEMAS["like_toggles"]), **empty).orderBy("started_at").collect()
    assert [(r["presses"], (r["ended_at"] - r["started_at"]).total_seconds() / 60) for r in got] == [(4, 60), (1, 0), (1, 0)]
