"""Search, ordering and paging rules on hand-built venues (all rows are made up for the test)."""

from __future__ import annotations

import datetime as dt
import json

import pytest

from venue_analytics.functions.periods import period_end, period_start
from venue_analytics.operators import catalog as cat
from venue_analytics.sources.tables import SCHEMAS

AS_OF = dt.date(2024, 7, 15)
VENUES = [
    (1, "Brick Hall", "서울 성동구 연무장길 1", "F&B", True,
     [{"name": "Brand A", "date": "24.01.01 - 24.01.10"}, {"name": "Brand B", "date": "24.07.01 - 24.07.31"}]),
    (2, "Blue Box", "서울 성동구 성수이로 2", "fashion", False, [{"name": "Brand A", "date": "24.07.10 - 24.07.15"}]),
    (3, "Null House", "서울 마포구 3", "F&B", False, None),
    (4, "Empty House", None, "fashion", True, []),
    (5, "Future Lab", "서울 강남구 5", "F&B", True, [{"name": "Next", "date": "24.9.1 - 24.9.5"}]),
    (6, "Old Mill", "부산 중구 6", "art", False,
     [{"name": "Retro", "date": "99.12.30 - 00.01.02"}, {"name": "Broken", "date": "TBD"},
      {"name": "One Day", "date": "24.03.01"}]),
]


@pytest.fixture(scope="module")
def venues(spark):
    rows = [(i, n, a, None, None, o, c, None, None, None if p is None else json.dumps(p))
            for i, n, a, c, o, p in VENUES]
    return spark.createDataFrame(rows, SCHEMAS["buildings"])


def _ids(df):
    return [r._id for r in df.orderBy("position").collect()]


CASES = [
    ({}, [5, 2, 1, 6, 3, 4]),
    ({"order": "popular"}, [6, 1, 2, 5, 4, 3]),
    ({"order": "likes", "cate": "전체"}, [5, 2, 1, 6, 3, 4]),
    ({"iscurrent": True}, [5, 1]),
    ({"iscurrent": True, "order": "popular"}, [1, 5]),
    ({"field": "popup", "q": "brand a"}, [2, 1]),
    ({"field": "popup", "q": "brand a", "iscurrent": True}, []),
    ({"field": "popup", "q": "e", "order": "popular"}, [6, 5]),
    ({"q": "성동 구"}, [2, 1]),
    ({"q": " "}, [5, 2, 1, 6, 3]),
    ({"q": "　"}, [5, 2, 1, 6, 3]),
    ({"field": "popup", "q": " "}, [5, 2, 1, 6]),
    ({"q": ""}, [5, 2, 1, 6, 3, 4]),
    ({"field": "building", "q": "h_use"}, [3, 4]),
    ({"field": "building", "q": "h%se"}, [3, 4]),
    ({"field": "building", "q": "h\\use"}, []),
    ({"cate": "F&B", "isours": True}, [5, 1]),
    ({"isours": False}, [5, 2, 1, 6, 3, 4]),
]


@pytest.mark.parametrize("args,expected", CASES, ids=[json.dumps(c[0], ensure_ascii=False) for c in CASES])
def test_search_order(venues, args, expected):
    args = dict(args)
    order = args.pop("order", "new")
    matches = cat.search_matches(venues, as_of=AS_OF, **args)
    assert _ids(cat.ranked(matches, order)) == expected


def test_blank_term_is_a_wildcard_that_drops_null_addresses(venues):
    # An all-blank term becomes '%%': every non-NULL address matches.
    matches = cat.search_matches(venues, q="%", as_of=AS_OF)
    assert sorted(r._id for r in matches.collect()) == [1, 2, 3, 5, 6]


def test_pages_keep_the_total(venues):
    matches = cat.search_matches(venues, as_of=AS_OF)
    page2 = cat.page_with_total(matches, "new", 2, 2).orderBy("position").collect()
    assert [(r.position, r._id, r.total) for r in page2] == [(3, 1, 6), (4, 6, 6)]
    empty = cat.page_with_total(matches, "new", 9, 2, keep_empty_page=True).collect()
    assert [(r.position, r._id, r.total) for r in empty] == [(None, None, 6)]
    with pytest.raises(ValueError):
        cat.page_with_total(matches, "new", 0, 2)


def test_pages_concatenate_to_the_unpaged_ranking(venues):
    matches = cat.search_matches(venues, as_of=AS_OF)
    pages = []
    for number in range(1, 5):
        pages += [r._id for r in cat.page_with_total(matches, "new", number, 2).orderBy("position").collect()]
    assert pages == _ids(cat.ranked(matches, "new"))


def test_summary_dates(venues):
    rows = {r._id: r for r in cat.search_matches(venues, as_of=AS_OF).collect()}
    assert rows[6].earliest_start_date == dt.date(1999, 12, 30)
    assert rows[6].latest_end_date == dt.date(2024, 3, 1)
    assert rows[5].earliest_start_date == dt.date(2024, 9, 1)
    assert rows[3].popups_count is None and rows[4].popups_count == 0


PERIODS = [
    ("24.01.01 - 24.01.10", dt.date(2024, 1, 1), dt.date(2024, 1, 10)),
    ("24.9.1 - 24.9.5", dt.date(2024, 9, 1), dt.date(2024, 9, 5)),
    ("99.12.30 - 00.01.02", dt.date(1999, 12, 30), dt.date(2000, 1, 2)),
    ("69.01.01 - 70.01.01", dt.date(2069, 1, 1), dt.date(1970, 1, 1)),
    (" 23.03.16 -  23.04.08 ", dt.date(2023, 3, 16), dt.date(2023, 4, 8)),
    ("24.03.01", dt.date(2024, 3, 1), dt.date(2024, 3, 1)),
    ("24.02.30 - 24.03.01", None, dt.date(2024, 3, 1)),
    ("2024.01.01 - 2024.01.05", None, None),
    ("24/01/01 - 24/01/05", None, None),
    ("24.1.5 - 24.1.2", dt.date(2024, 1, 5), dt.date(2024, 1, 2)),
    ("TBD", None, None),
    ("미정", None, None),
    ("", None, None),
    (None, None, None),
    ("24.01.01 - 24.01.05 - 24.02.01", dt.date(2024, 1, 1), dt.date(2024, 2, 1)),
    ("24.001.01", None, None),
]


def test_period_parsing(spark):
    df = spark.createDataFrame([(p,) for p, _, _ in PERIODS], "date string")
    got = [(r.s, r.e) for r in df.select(period_start("date").alias("s"), period_end("date").alias("e")).collect()]
    assert got == [(s, e) for _, s, e in PERIODS]


def test_stored_popups_that_are_not_arrays_mean_none(spark):
    rows = [(1, '{"name": "lone"}'), (2, '[{"name": "a"'), (3, "[]"), (4, None), (5, '[{"name": 5}]')]
    df = spark.createDataFrame([(i, None, None, None, None, None, None, None, None, p) for i, p in rows],
                               SCHEMAS["buildings"])
    got = {r._id: (r.ordinal, r.name) for r in cat.unnest_popups(df).collect()}
    assert got == {1: (None, None), 2: (None, None), 3: (None, None), 4: (None, None), 5: (1, "5")}


def test_no_python_udf_and_no_exchange_in_paged_search(venues):
    matches = cat.search_matches(venues, isours=True, iscurrent=True, as_of=AS_OF)
    page = cat.page_with_total(matches, "new", 1, 10)
    plan = page._jdf.queryExecution().executedPlan().toString()
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    assert "TakeOrderedAndProject" in plan


def test_overlapping_pairs_match_brute_force(spark):
    import itertools
    import random

    rnd = random.Random(7)
    rows = []
    for pid in range(1, 160):
        b = rnd.choice([1, 2, 3, None])
        s = dt.date(2024, 1, 1) + dt.timedelta(days=rnd.randint(0, 40))
        e = s + dt.timedelta(days=rnd.randint(-3, 12))
        text = rnd.choice([f"{s:%y.%m.%d} - {e:%y.%m.%d}", f"{s:%y.%m.%d}", "TBD"])
        rows.append((pid, "p", text, None, None, b))
    df = spark.createDataFrame(rows, SCHEMAS["popups"])
    parsed = {r._id: (r.buildingId, r.s, r.e) for r in df.select(
        "_id", "buildingId", period_start("date").alias("s"), period_end("date").alias("e")).collect()}
    valid = {k: v for k, v in parsed.items() if v[0] is not None and v[1] and v[2] and v[1] <= v[2]}
    expected = {}
    for b in {v[0] for v in valid.values()}:
        items = [v for v in valid.values() if v[0] == b]
        pairs = sum(1 for x, y in itertools.combinations(items, 2) if x[1] <= y[2] and y[1] <= x[2])
        if pairs:
            expected[b] = (len(items), pairs)
    got = {r.buildingId: (r.popups, r.overlapping_pairs) for r in cat.overlapping_popups(df).collect()}
    assert got == expected


def test_duration_quantiles_are_exact_ranks(spark):
    rows = [(i, "p", f"24.01.01 - 24.01.{1 + (i * 7) % 27:02d}", None, None, 1 + i % 2) for i in range(1, 120)]
    popups = spark.createDataFrame(rows, SCHEMAS["popups"])
    buildings = spark.createDataFrame([(1, None, None, None, None, None, "a", None, None, None),
                                       (2, None, None, None, None, None, None, None, None, None)],
                                      SCHEMAS["buildings"])
    got = {r.cate: (r.n, r.p50, r.p90) for r in cat.popup_duration_quantiles(popups, buildings).collect()}
    import math

    for cate, bid in (("a", 1), (None, 2)):
        ds = sorted(1 + (i * 7) % 27 for i in range(1, 120) if 1 + i % 2 == bid)
        n = len(ds)
        assert got[cate] == (n, ds[math.ceil(0.5 * n) - 1], ds[math.ceil(0.9 * n) - 1])


def test_occupancy_matches_day_by_day_count(spark):
    import random

    rnd = random.Random(11)
    rows = []
    for pid in range(1, 120):
        s = dt.date(2024, 3, 1) + dt.timedelta(days=rnd.randint(0, 30))
        e = s + dt.timedelta(days=rnd.randint(-2, 9))
        rows.append((pid, "p", rnd.choice([f"{s:%y.%m.%d} - {e:%y.%m.%d}", "TBD"]), None, None,
                     rnd.choice([1, 2, 3, None])))
    popups = spark.createDataFrame(rows, SCHEMAS["popups"])
    days = {}
    for r in cat.popup_periods(popups).collect():
        if r.buildingId is not None and r.start_date and r.end_date and r.start_date <= r.end_date:
            d = r.start_date
            while d <= r.end_date:
                days[(r.buildingId, d)] = days.get((r.buildingId, d), 0) + 1
                d += dt.timedelta(days=1)
    got = {}
    for r in cat.venue_occupancy(popups).collect():
        assert r.from_date <= r.to_date and r.popups > 0
        d = r.from_date
        while d <= r.to_date:
            assert (r.buildingId, d) not in got
            got[(r.buildingId, d)] = r.popups
            d += dt.timedelta(days=1)
    assert got == days


def test_duplicate_submissions_normalise_case_and_whitespace(spark):
    import unicodedata

    nfd = unicodedata.normalize("NFD", "도담 창고")
    rows = [(1, "도담 창고", "서울 중구 1"), (2, "도담　창고 ", "서울중구 1"), (3, nfd, "서울 중구 1"),
            (4, "Blue Box", "Seoul 2"), (5, "blue  box", "SEOUL 2"), (6, "blue box", "   "), (7, None, "Seoul 2"),
            (8, "Blue Box", None), (9, "blue box", "\tseoul\n2")]
    df = spark.createDataFrame([(i, n, a, None, None, None, None, None, None, None) for i, n, a in rows],
                               SCHEMAS["buildings"])
    got = {r._id: (r.canonical_id, r.group_size) for r in cat.duplicate_venue_submissions(df).collect()}
    assert got == {1: (1, 2), 2: (1, 2), 4: (4, 3), 5: (4, 3), 9: (4, 3)}


def test_building_search_pages_only_with_both_parameters(venues):
    def ids(**kw):
        return [r._id for r in cat.building_search(venues, as_of=AS_OF, **kw).orderBy("position").collect()]

    assert ids(page_number=2, limit=2) == [1, 6]
    assert ids(page_number=9, limit=2) == []
    assert ids(limit=2) == [5, 2, 1, 6, 3, 4]
    paged = cat.building_search(venues, as_of=AS_OF, page_number=1, limit=2).collect()
    assert {r.total for r in paged} == {6}
