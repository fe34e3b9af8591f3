"""Lookups, approximations, exports and clusters checked against brute force on the real tables."""

from __future__ import annotations

import json
import math
import re
import xml.etree.ElementTree as ET
from collections import Counter

import pytest

from tests import request_rules as rr
from tests.compare import spark_rows
from tests.conftest import data_dirs
from venue_analytics.jobs import catalog, content, users

DIRS = pytest.mark.parametrize("data_dir", data_dirs(), ids=lambda d: d.rstrip("/").split("/")[-1])


def _squeeze(s: str) -> str:
    return "".join(s.split())


@DIRS
def test_register_enrichment_brute_force(spark, data_dir):
    buildings = rr.load(data_dir, "buildings")
    register = rr.load(data_dir, "parcel_register")
    parcels = sorted({(r.road_address, r.sigunguCd, r.bjdongCd, r.bun, r.ji)
                      for r in register.itertuples(index=False)})
    expected = Counter()
    for _id, address in zip(buildings["_id"], buildings["address"]):
        address = rr.nz(address)
        if address is None or not _squeeze(address):
            continue
        hits = [p for p in parcels if _squeeze(address) in _squeeze(p[0])]
        if not hits:
            continue
        first = hits[0]
        for r in register.itertuples(index=False):
            if (r.sigunguCd, r.bjdongCd, r.bun, r.ji) == first[1:]:
                expected[(int(_id), *first[1:], rr.nz(r.record))] += 1
    assert spark_rows(content.building_register_enrichment(spark, data_dir)) == expected


@DIRS
def test_area_population_brute_force(spark, data_dir):
    inquiries = rr.load(data_dir, "inquiries")
    feed = rr.load(data_dir, "area_feed").sort_values("seq")
    areas = {a.strip(" ") for lst in inquiries["areaList"] if rr.nz(lst) is not None for a in lst.split(",")}
    areas -= {"", "undefined"}
    expected = Counter()
    for area in areas:
        rows = [r for r in feed.itertuples(index=False) if _squeeze(r.area) == _squeeze(area)][:5]
        if not rows:
            expected[(area, None, None, None, None, None, None)] += 1
        for rank, r in enumerate(rows, start=1):
            try:
                root = ET.fromstring(re.sub(r"^<\?xml[^>]*\?>", "", (rr.nz(r.xml) or "").strip()))
                vals = (root.findtext("level"), int(root.findtext("ppl_min")), int(root.findtext("ppl_max")),
                        root.findtext("at"))
            except (ET.ParseError, TypeError, ValueError):
                vals = (None, None, None, None)
            expected[(area, rank, int(r.seq), *vals)] += 1
    assert spark_rows(content.area_population_lookup(spark, data_dir)) == expected


@DIRS
def test_duration_quantiles_rank_bound(spark, data_dir):
    rows = {r.cate: r for r in catalog.popup_duration_quantiles(spark, data_dir).collect()}
    periods = {r._id: (r.buildingId, r.start_date, r.end_date)
               for r in catalog.popup_periods(spark, data_dir).collect()}
    cates = {int(i): rr.nz(c) for i, c in zip(rr.load(data_dir, "buildings")["_id"],
                                             rr.load(data_dir, "buildings")["cate"])}
    groups: dict = {}
    for b, s, e in periods.values():
        if b is not None and b in cates and s and e and s <= e:
            groups.setdefault(cates[b], []).append((e - s).days + 1)
    assert set(rows) == set(groups)
    for cate, ds in groups.items():
        ds.sort()
        n = len(ds)
        assert rows[cate].n == n
        for f, got in ((0.5, rows[cate].p50), (0.9, rows[cate].p90)):
            ranks = [i + 1 for i, d in enumerate(ds) if d == got]
            target, slack = math.ceil(f * n), max(1, 0.01 * n)
            assert any(abs(r - target) <= slack for r in ranks), (cate, f, got)


def test_export_round_trip(spark, small_dir):
    page = {r.position: r.asDict() for r in catalog.current_own_venues_page(spark, small_dir).collect()}
    exported = {r.position: json.loads(r.json) for r in catalog.export_search_json(spark, small_dir).collect()}
    assert set(exported) == set(page)
    for pos, obj in exported.items():
        assert list(obj) == list(page[pos])
        for k, v in page[pos].items():
            assert obj[k] == (v.isoformat() if hasattr(v, "isoformat") else v)


def test_identity_clusters_on_users_table(spark, small_dir):
    table = rr.load(small_dir, "users")
    ids = [int(i) for i in table["_id"]]
    parent = {i: i for i in ids}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for col in ("email", "nickname"):
        first = {}
        for i, v in zip(ids, table[col]):
            key = rr.nz(v)
            key = key.strip().lower() if key is not None else None
            if key:
                if key in first:
                    parent[find(i)] = find(first[key])
                else:
                    first[key] = i
    groups: dict = {}
    for i in ids:
        groups.setdefault(find(i), []).append(i)
    expected = Counter((i, min(g), len(g)) for g in groups.values() for i in g)
    assert spark_rows(users.user_identity_clusters(spark, small_dir)) == expected
