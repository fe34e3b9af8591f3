"""Text that only looks like JSON, an id or a record is not taken for one (all rows are made up for the test)."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from venue_analytics.functions.ranking import with_global_position
from venue_analytics.functions.stored_popups import parse_stored_popups
from venue_analytics.operators.enrich import parse_area_record
from venue_analytics.operators.users import nickname_checks
from venue_analytics.sources import requests as rq
from venue_analytics.sources.tables import SCHEMAS

REQUESTS = [
    (rq.SAVE_POPUP, '{"buildingId": 1}', None, None),
    (rq.SAVE_POPUP, "{'buildingId': 1}", None, "malformed"),
    (rq.SAVE_POPUP, '{"buildingId": 1} trailing', None, "malformed"),
    (rq.SAVE_POPUP, '{"buildingId": 1}, null', None, "malformed"),
    (rq.SAVE_POPUP, '{"buildingId": 1}], [{}', None, "malformed"),
    (rq.SAVE_POPUP, '[{"buildingId": 1}]', None, "malformed"),
    (rq.SAVE_POPUP, "5", None, "malformed"),
    (rq.SAVE_POPUP, "null", None, "malformed"),
    (rq.SAVE_POPUP, "", None, "malformed"),
    (rq.SAVE_POPUP, '{"buildingId": NaN}', None, "malformed"),
    (rq.SAVE_POPUP, '{"buildingId": 1, "name": "a", "name": "b"}', None, None),
    (rq.SAVE_POPUP, '{"buildingId": "x", "buildingId": 3}', None, None),
    (rq.SAVE_POPUP, '{"buildingId": 1, "other": {"deep": [1, {"a": "}"}]}}', None, None),
    (rq.SAVE_POPUP, '{"buildingId": 1, "other": {"deep": [1, }}', None, "malformed"),
    (rq.SAVE_POPUP, '{"buildingId": "12\\n"}', None, "bad_id"),
    (rq.OAUTH_CALLBACK, '{"provider": "naver", "response": {"email": "a", "email": "b"}}', None, None),
    (rq.OAUTH_CALLBACK, '{"provider": "kakao", "properties": {}}', None, None),
    (rq.OAUTH_CALLBACK, '{"provider": "kakao", "properties": [1]}', None, "missing_field"),
    (rq.OAUTH_CALLBACK, '{"provider": "naver", "response": {"email": "a@b"}}', None, None),
    (rq.OAUTH_CALLBACK, '{"provider": "naver", "response": "{\\"email\\": 1}"}', None, "missing_field"),
    (rq.USER_SAVE_BUILDING, '{"name": "x"}', None, "bad_files"),
    (rq.USER_SAVE_BUILDING, '{"name": "x"}', ["https://a.com/b"], None),
]


@pytest.fixture(params=["true", "false"], ids=["ansi", "not_ansi"])
def session(spark, request):
    before = spark.conf.get("spark.sql.ansi.enabled")
    spark.conf.set("spark.sql.ansi.enabled", request.param)
    yield spark
    spark.conf.set("spark.sql.ansi.enabled", before)


def test_request_bodies(session):
    rows = [(i, dt.datetime(2024, 6, 1), route, 5, body, files) for i, (route, body, files, _) in enumerate(REQUESTS)]
    got = rq.classify(session.createDataFrame(rows, SCHEMAS["requests"])).collect()
    assert {r["seq"]: r["reason"] for r in got} == {i: r[3] for i, r in enumerate(REQUESTS)}


def test_only_text_nicknames_are_checked(session):
    rows = [(i, dt.datetime(2024, 6, 1), rq.NICKNAME_CHECK, None, b, None)
            for i, b in enumerate(['{"nickname": 123}', '{"nickname": "123"}', '{"nickname": {"a": 1}}'])]
    classified = rq.classify(session.createDataFrame(rows, SCHEMAS["requests"]))
    got = nickname_checks(classified, session.createDataFrame([], SCHEMAS["users"])).collect()
    assert [tuple(r) for r in got] == [(1, "123", True)]


def test_stored_popups(session):
    texts = ['[{"name":"x"}]', "[{'name':'x'}]", '[{"name":"x"}] tail', '{"name":"x"}', "[]", "", None,
             '[{"name":"x","name":"y"},{"date":1}]', '[{"name":"x"}], [{}]', '[{"name":"x"}]], [[{}]', "[[]", "5", "null"]
    rows = session.createDataFrame(list(enumerate(texts)), "i int, t string")
    got = {r["i"]: r["n"] for r in rows.select("i", F.array_size(parse_stored_popups("t")).alias("n")).collect()}
    assert got == {0: 1, 1: None, 2: None, 3: None, 4: 0, 5: None, 6: None, 7: 2, 8: None, 9: None, 10: None, 11: None, 12: None}


def test_area_records(session):
    texts = ["<r><level>x</level></r>", "<r><level>x</level></r><b>", "<r><level>x</le",
             '<?xml version="1.0"?><r><level>x</level></r>\n', "<!-- a --><r><level>x</level></r><!-- b -->",
             "<r><r>1</r><level>x</level></r>", "<r><level>x</level></r>text", "<r><level>x</level><a></b></r>", "", None,
             "<r><level>x</level></r><b/>", "<r><level>x</level></r><r/>"]
    rows = session.createDataFrame(list(enumerate(texts)), "i int, t string")
    got = {r["i"]: r["v"] for r in rows.select("i", parse_area_record(F.col("t"))["level"].alias("v")).collect()}
    assert got == {0: "x", 1: None, 2: None, 3: "x", 4: "x", 5: "x", 6: None, 7: None, 8: None, 9: None, 10: None, 11: None}


def test_positions_behind_new_ids_are_long(spark):
    assert dict(with_global_position(spark.range(3), [F.col("id").asc()]).dtypes)["position"] == "bigint"
