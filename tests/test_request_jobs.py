"""Request-log jobs agree with a plain-Python statement of the rules, on the small and odd tables."""

from __future__ import annotations

from collections import Counter

import pandas as pd
import pytest

from tests import request_rules as rr
from tests.compare import normalize, spark_rows
from tests.conftest import data_dirs
from venue_analytics.jobs import requests, users

DIRS = pytest.mark.parametrize("data_dir", data_dirs(), ids=lambda d: d.rstrip("/").split("/")[-1])


def _ts(v):
    if isinstance(v, pd.Timestamp):
        v = v.to_pydatetime()
    return normalize(v)


@DIRS
def test_ingest_verdicts(spark, data_dir):
    expected = Counter((r["seq"], r["route"], "accepted" if r["reason"] is None else "rejected", r["reason"])
                       for r in rr.requests(data_dir))
    assert spark_rows(requests.ingest_requests(spark, data_dir)) == expected


@DIRS
def test_profile_edits_and_promotions(spark, data_dir):
    reqs = rr.requests(data_dir)
    table = rr.load(data_dir, "users")
    known = {int(i): rr.nz(img) for i, img in zip(table["_id"], table["img"])}
    fields = ["nickname", "company", "brand", "tag", "description"]
    latest, image = {}, {}
    for r in rr.accepted(reqs, "PUT /user/info"):
        if r["userId"] in known:
            latest[r["userId"]] = [rr.text(r["obj"].get(f)) for f in fields]
            if r["files"]:
                image[r["userId"]] = r["files"][0]
    expected = Counter((u, *v, image.get(u, known[u])) for u, v in latest.items())
    assert spark_rows(users.apply_profile_edits(spark, data_dir)) == expected
    promoted = {}
    for r in rr.accepted(reqs, "PUT /user/guest/update"):
        if r["userId"] in known:
            promoted[r["userId"]] = [rr.text(r["obj"].get(f)) or None for f in fields]
    expected = Counter((u, *v, "USER") for u, v in promoted.items())
    assert spark_rows(users.promote_guests(spark, data_dir)) == expected


@DIRS
def test_oauth_logins(spark, data_dir):
    reqs = rr.requests(data_dir)
    table = rr.load(data_dir, "users")
    by_email = {}
    for i, e, role in sorted(zip(table["_id"], table["email"], table["role"])):
        if rr.nz(e) is not None:
            by_email.setdefault(e.lower(), (int(i), rr.nz(role)))
    next_id = int(table["_id"].max())
    created = {}
    expected = Counter()
    for r in rr.accepted(reqs, "GET /oauth/callback"):
        o = r["obj"]
        if o["provider"] == "naver":
            email, synthetic = rr.text(o["response"].get("email")), False
        else:
            nick = rr.text(o["properties"].get("nickname"))
            email, synthetic = (None if nick is None else nick + "@naver.com"), True
        if email is None:
            continue
        key = email.lower()
        if key in by_email:
            uid, role, new = by_email[key][0], by_email[key][1], False
        else:
            if key not in created:
                next_id += 1
                created[key] = next_id
            uid, role, new = created[key], "GUEST", True
        expected[(r["seq"], o["provider"], email, synthetic, uid, role, new)] += 1
    assert spark_rows(users.process_oauth_logins(spark, data_dir)) == expected


@DIRS
def test_upload_manifest(spark, data_dir):
    expected = Counter()
    for r in rr.requests(data_dir):
        if r["route"] in rr.BUILDING_ROUTES | {"PUT /user/info"} and r["files"]:
            cap = 1 if r["route"] == "PUT /user/info" else 20
            for pos, url in enumerate(r["files"], start=1):
                expected[(r["seq"], r["route"], pos, url, rr.image_key(url), len(r["files"]) > cap)] += 1
    assert spark_rows(requests.upload_manifest(spark, data_dir)) == expected


def test_text_of_json_values_matches_spark(spark):
    import json

    from pyspark.sql import functions as F

    from venue_analytics.sources.requests import BODY_SCHEMA

    values = ["x", 12, -3, 1.5, True, None, {"a": 1}, [1, "b"], "한글 😊"]
    bodies = [(json.dumps({"name": v}, ensure_ascii=False),) for v in values]
    got = [r.n for r in spark.createDataFrame(bodies, "body string")
           .select(F.from_json("body", BODY_SCHEMA)["name"].alias("n")).collect()]
    assert got == [rr.text(v) for v in values]




def test_typed_route_tables(spark, small_dir):
    import tempfile

    from venue_analytics.jobs.requests import read_accepted, write_ingest_outputs
    from venue_analytics.sources import requests as rq
    from venue_analytics.sources.tables import read_table

    out = tempfile.mkdtemp(prefix="ingest-")
    classified = rq.classify(read_table(spark, small_dir, "requests"))
    write_ingest_outputs(classified, out)
    popups = read_accepted(spark, out, rq.SAVE_POPUP)
    assert popups.columns == ["seq", "ts", "route", "userId", "name", "date", "type", "keyword", "buildingId",
                              "files"]
    assert dict(popups.dtypes)["buildingId"] == "bigint"
    expected = [r for r in rr.requests(small_dir) if r["route"] == rq.SAVE_POPUP and r["reason"] is None]
    assert sorted(r.seq for r in popups.collect()) == [r["seq"] for r in expected]


@DIRS
def test_stream_ingest_verdicts(spark, data_dir):
    from venue_analytics.jobs import streams

    expected = Counter((r["seq"], r["route"], "accepted" if r["reason"] is None else "rejected", r["reason"])
                       for r in rr.requests(data_dir))
    assert spark_rows(streams.stream_request_ingest(spark, data_dir)) == expected
