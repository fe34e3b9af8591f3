"""Request validation and keyed changes on hand-built rows (all requests are made up for the test)."""

from __future__ import annotations

import datetime as dt
import json


from venue_analytics.operators import changes as ch
from venue_analytics.operators import users as us
from venue_analytics.operators.identity import user_identity_clusters
from venue_analytics.sources import requests as rq
from venue_analytics.sources.tables import SCHEMAS

TS = dt.datetime(2024, 5, 1, 12, 0, 0)
URL = "https://media-bucket.s3.example.com/building/{}.jpg"


def _requests(spark, rows):
    return spark.createDataFrame([(seq, TS + dt.timedelta(seconds=seq), route, user,
                                   body if body is None or isinstance(body, str) else json.dumps(body), files)
                                  for seq, route, user, body, files in rows], SCHEMAS["requests"])


def _buildings(spark, rows):
    return spark.createDataFrame(rows, SCHEMAS["buildings"])


def test_validation_reasons(spark):
    reqs = _requests(spark, [
        (1, rq.CONTACT, None, {"buildingId": 1}, None),
        (2, rq.SAVE_POPUP, None, "[1, 2]", None),
        (3, rq.SAVE_POPUP, None, {"name": "x"}, None),
        (4, rq.SAVE_POPUP, None, {"buildingId": "12a"}, None),
        (5, rq.SAVE_POPUP, None, {"buildingId": 12.5}, None),
        (6, rq.SAVE_POPUP, None, {"buildingId": "0012"}, None),
        (7, rq.SAVE_POPUP, None, {"buildingId": -3}, None),
        (8, rq.USER_SAVE_BUILDING, 5, {"name": "n"}, None),
        (9, rq.ADMIN_SAVE_BUILDING, None, {"name": "n"}, [URL.format(i) for i in range(21)]),
        (10, rq.DELETE, None, {"tableType": "banner", "id": 3}, None),
        (11, rq.DELETE, None, {"tableType": "user", "id": "7"}, None),
        (12, rq.USER_REMOVE, 4, None, None),
        (13, rq.USER_REMOVE, None, None, None),
        (14, rq.OAUTH_CALLBACK, None, {"provider": "naver", "properties": {"nickname": "k"}}, None),
        (15, rq.OAUTH_CALLBACK, None, {"provider": "kakao", "properties": {"nickname": "k"}}, None),
        (16, rq.MAGAZINE, None, {"title": "t", "cate": "c", "date": "d", "writer": "w", "contentHTML": None}, None),
        (17, rq.SAVE_POPUP, None, '{"buildingId": 1', None),
        (17, rq.SAVE_POPUP, None, '{"buildingId": 1', None),
        (18, rq.EDIT_CAROUSEL, None, {"id": 1}, None),
        (19, rq.USER_INFO, 3, "", None),
    ])
    got = {r.seq: (r.status, r.reason) for r in rq.verdicts(rq.classify(reqs)).collect()}
    assert got == {
        1: ("rejected", "no_user"), 2: ("rejected", "malformed"), 3: ("rejected", "missing_field"),
        4: ("rejected", "bad_id"), 5: ("rejected", "bad_id"), 6: ("accepted", None), 7: ("accepted", None),
        8: ("rejected", "bad_files"), 9: ("rejected", "bad_files"), 10: ("rejected", "unknown_table"),
        11: ("accepted", None), 12: ("accepted", None), 13: ("rejected", "no_user"),
        14: ("rejected", "missing_field"), 15: ("accepted", None), 16: ("rejected", "missing_field"),
        17: ("rejected", "malformed"), 18: ("rejected", "missing_field"), 19: ("rejected", "malformed"),
    }


def test_building_submissions_ids_keys_and_flags(spark):
    buildings = _buildings(spark, [(40, "old", None, None, None, False, None, None, None, None)])
    reqs = _requests(spark, [
        (5, rq.ADMIN_SAVE_BUILDING, None, {"name": "A", "isours": "TRUE", "scanUrl": "s"},
         [URL.format("a"), "https://other.host/x.jpg", URL.format("b")]),
        (3, rq.USER_SAVE_BUILDING, 8, {"name": "B", "isours": 1, "scanUrl": "ignored"}, [URL.format("c")]),
        (4, rq.USER_SAVE_BUILDING, 8, {"name": "C", "isours": "yes"}, []),
        (6, rq.ADMIN_SAVE_BUILDING, None, {"name": "D", "isours": True}, None),
    ])
    rows = {r.seq: r for r in ch.building_submissions(rq.classify(reqs), buildings).collect()}
    assert set(rows) == {3, 5, 6}
    assert (rows[3]._id, rows[5]._id, rows[6]._id) == (41, 42, 43)
    assert rows[5].img == "building/a.jpg,,building/b.jpg" and rows[5].isours is True and rows[5].scanUrl == "s"
    assert rows[3].img == "building/c.jpg" and rows[3].isours is True and rows[3].scanUrl is None
    assert rows[6].img == "" and rows[6].isours is True and rows[6].popups is None


def test_building_edit_latest_wins_and_images_merge(spark):
    buildings = _buildings(spark, [
        (1, "one", "addr", "1, 2", None, True, "art", "k0", "s0", '[{"name": "p"}]'),
        (2, "two", "addr2", None, None, False, None, None, None, None)])
    reqs = _requests(spark, [
        (1, rq.EDIT_BUILDING, None, {"_id": 1, "name": "first", "img": "k9"}, None),
        (2, rq.EDIT_BUILDING, None, {"_id": "1", "name": "second", "coord": "37.5, 127.0", "img": "",
                                     "isours": "false"}, [URL.format("k1"), URL.format("k2")]),
        (3, rq.EDIT_BUILDING, None, {"_id": 77, "name": "nobody"}, None),
    ])
    rows = {r._id: r for r in ch.building_edits(rq.classify(reqs), buildings).collect()}
    one = rows[1]
    assert (one.name, one.coord, one.img, one.isours, one.scanUrl, one.address) == \
        ("second", "37.5,127.0", "building/k1.jpg,building/k2.jpg", False, "", None)
    assert one.popups == '[{"name": "p"}]'
    assert rows[2].name == "two" and set(rows) == {1, 2}


def test_deleting_a_venues_only_popup_leaves_null(spark):
    buildings = _buildings(spark, [(1, "a", None, None, None, None, None, None, None, '[{"name": "x"}]'),
                                   (2, "b", None, None, None, None, None, None, None, '[{"name": "y"}]')])
    popups = spark.createDataFrame([(10, "x", None, None, None, 1), (11, "y", None, None, None, 2),
                                    (12, "z", None, None, None, 2)], SCHEMAS["popups"])
    empty = {t: spark.createDataFrame([], SCHEMAS[t]) for t in ("users", "carousels", "inquiries", "magazines")}
    reqs = _requests(spark, [(1, rq.DELETE, None, {"tableType": "popup", "id": 10}, None),
                             (2, rq.DELETE, None, {"tableType": "popup", "id": "10"}, None),
                             (3, rq.DELETE, None, {"tableType": "building", "id": 99}, None)])
    nxt, removed = ch.apply_deletions({"buildings": buildings, "popups": popups, **empty},
                                      ch.deletion_targets(rq.classify(reqs)))
    assert [tuple(r) for r in removed.collect()] == [("popups", 10)]
    stored = {r._id: r.popups for r in nxt["buildings"].collect()}
    assert stored == {1: None, 2: '[{"name": "y"}]'}


def test_carousel_edit_applies_latest_and_content_follows_id(spark):
    carousels = spark.createDataFrame([(1, "main", "hot", "Buildings", 5), (2, "map", "null", "Magazines", 6)],
                                      SCHEMAS["carousels"])
    buildings = _buildings(spark, [(6, "six", None, None, None, True, None, None, None, None)])
    reqs = _requests(spark, [
        (1, rq.SAVE_CAROUSEL, None, {"pageType": "main", "carouselType": "", "contentType": "Buildings",
                                     "contentId": 6}, None),
        (2, rq.EDIT_CAROUSEL, None, {"id": 1, "contentId": 6, "pageType": "main", "carouselType": None}, None),
        (3, rq.EDIT_CAROUSEL, None, {"id": 3, "contentId": 5, "pageType": "x"}, None),
        (4, rq.EDIT_CAROUSEL, None, {"id": 9, "contentId": 5}, None),
    ])
    nxt = ch.carousel_changes(rq.classify(reqs), carousels)
    rows = {r._id: r for r in ch.carousel_content(nxt, buildings).collect()}
    assert set(rows) == {1, 2, 3}
    assert rows[1].carouselType is None and rows[1].contentType is None and rows[1].content.name == "six"
    assert rows[2].carouselType == "null" and rows[2].content.name == "six"
    assert rows[3].pageType == "x" and rows[3].contentId == 5 and rows[3].content is None


def _users(spark, rows):
    full = [(i, None, e, img, None, None, None, role, nick, None, None, None, None) for i, e, img, role, nick in rows]
    return spark.createDataFrame(full, SCHEMAS["users"])


def test_profile_image_from_latest_upload(spark):
    users = _users(spark, [(3, "a@x", "old.jpg", "USER", "n")])
    reqs = _requests(spark, [(1, rq.USER_INFO, 3, {"nickname": "n1", "brand": "b1"}, ["u1.jpg", "u2.jpg"]),
                             (2, rq.USER_INFO, 3, {"nickname": "n2"}, None),
                             (3, rq.USER_INFO, 4, {"nickname": "ghost"}, None)])
    rows = us.profile_edits(rq.classify(reqs), users).collect()
    assert [(r._id, r.nickname, r.brand, r.img) for r in rows] == [(3, "n2", None, "u1.jpg")]


def test_guest_promotion_and_removal(spark):
    users = _users(spark, [(1, "t@x", None, "GUEST", None), (2, "g@x", None, "GUEST", None)])
    reqs = _requests(spark, [(1, rq.GUEST_UPDATE, 2, {"nickname": "nn", "brand": "", "tag": None}, None),
                             (2, rq.USER_REMOVE, 1, None, None), (3, rq.USER_REMOVE, 2, None, None),
                             (4, rq.USER_REMOVE, 5, None, None)])
    promoted = us.promoted_guests(rq.classify(reqs), users).collect()
    assert [(r._id, r.nickname, r.brand, r.tag, r.role) for r in promoted] == [(2, "nn", None, None, "USER")]
    removed = [r._id for r in us.removal_targets(reqs, users).collect()]
    assert removed == [2]


def test_logins_match_by_email_and_register_guests(spark):
    users = _users(spark, [(5, "Kim@Mail.com", None, "USER", None), (3, "kim@mail.com", None, "GUEST", None)])
    reqs = _requests(spark, [
        (1, rq.OAUTH_CALLBACK, None, {"provider": "naver", "response": {"name": "K", "email": "KIM@mail.com"}}, None),
        (2, rq.OAUTH_CALLBACK, None, {"provider": "kakao", "properties": {"nickname": "Bo", "profile_image": "a"}},
         None),
        (3, rq.OAUTH_CALLBACK, None, {"provider": "kakao", "properties": {"nickname": "bo", "profile_image": "b"}},
         None),
        (4, rq.OAUTH_CALLBACK, None, {"provider": "naver", "response": {"name": "N"}}, None),
    ])
    rows, new_users = us.oauth_logins(rq.classify(reqs), users)
    got = {r.seq: (r.email, r.email_is_synthetic, r.userId, r.role, r.is_new) for r in rows.collect()}
    assert got == {1: ("KIM@mail.com", False, 3, "GUEST", False), 2: ("Bo@naver.com", True, 6, "GUEST", True),
                   3: ("bo@naver.com", True, 6, "GUEST", True)}
    assert [(r._id, r.email, r.img, r.role) for r in new_users.collect()] == [(6, "Bo@naver.com", "a", "GUEST")]
    collisions = us.synthetic_email_collisions(rq.classify(reqs)).collect()
    assert [(r.email, r.logins, r.images) for r in collisions] == [("bo@naver.com", 2, 2)]


def test_identity_clusters_follow_long_chains(spark):
    import random

    rnd = random.Random(3)
    rows = []
    n = 80
    for i in range(1, n + 1):
        # a chain alternating shared emails and nicknames, plus random extra links and blanks
        email = f"e{(i + 1) // 2}@x" if i <= 40 else rnd.choice(
            [None, "", f" E{rnd.randint(50, 55)}@X ", f"\u3000e{rnd.randint(50, 55)}@x\xa0"])
        nick = f"n{i // 2}" if i <= 40 else rnd.choice([None, f"nick{rnd.randint(0, 3)}"])
        rows.append((i, email, None, "USER", nick))
    users = _users(spark, rows)
    parent = list(range(n + 1))

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for col in (1, 4):
        seen = {}
        for r in rows:
            key = r[col].strip().lower() if r[col] is not None else None
            if key:
                if key in seen:
                    parent[find(r[0])] = find(seen[key])
                else:
                    seen[key] = r[0]
    groups = {}
    for r in rows:
        groups.setdefault(find(r[0]), []).append(r[0])
    expected = {i: (min(g), len(g)) for g in groups.values() for i in g}
    got = {r._id: (r.cluster_id, r.size) for r in user_identity_clusters(users).collect()}
    assert got == expected
    assert got[1] == (1, 40)
