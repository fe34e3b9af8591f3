"""Nearest venues against a comparison of all pairs (all positions are made up for the test)."""

from __future__ import annotations

import math
import random

from venue_analytics.operators.nearby import nearby_venues


def metres(a, b):
    h = math.sin(math.radians(b[0] - a[0]) / 2) ** 2
    w = math.cos(math.radians(a[0])) * math.cos(math.radians(b[0])) * math.sin(math.radians(b[1] - a[1]) / 2) ** 2
    return math.floor(2 * 6_371_000 * math.asin(min(1.0, math.sqrt(h + w))) + 0.5)


def check(spark, places, k=5):
    rows = [(i, text) for i, (text, _) in enumerate(places)]
    random.Random(0).shuffle(rows)
    got = {}
    for r in nearby_venues(spark.createDataFrame(rows, "_id long, coord string"), k).collect():
        got.setdefault(r["_id"], []).append((r["rank"], r["distance_m"], r["nearby_id"]))
    at = {i: p for i, (_, p) in enumerate(places) if p}
    for i, a in at.items():
        near = sorted((metres(a, b), j) for j, b in at.items() if j != i)[:k]
        assert sorted(got.pop(i, [])) == [(n + 1, *v) for n, v in enumerate(near)], (i, a)
    assert not got


def test_dense_lone_and_equal_positions(spark):
    draw = random.Random(4)
    spots = [(37.5, 127.0)] * 12  # one crowded position
    spots += [(37.5 + draw.random() / 1e5, 127.0 + draw.random() / 1e5) for _ in range(60)]  # within a metre or so
    spots += [(37.5 + draw.gauss(0, 0.02), 127.0 + draw.gauss(0, 0.02)) for _ in range(150)]  # a city
    spots += [(draw.uniform(-90, 90), draw.uniform(-180, 180)) for _ in range(60)]  # lone ones
    spots += [(90.0, 10.0), (90.0, -170.0), (-90.0, 0.0), (0.0, 180.0), (0.0, -180.0), (0.0, 179.9999), (0.0, 0.0)]
    spots = [(round(a, 7), round(b, 7)) for a, b in spots]
    places = [(f" {a:.7f} , {b:.7f}" if i % 2 else f"{a:.7f},{b:.7f}", (a, b)) for i, (a, b) in enumerate(spots)]
    places += [(t, None) for t in (None, "", "37.5", "37.5,127.0,1", "91,0", "0,181", "a,b", "37.5;127", "1e1,2", "37.5,127.0\n")]
    check(spark, places)


def test_few_venues(spark):
    check(spark, [])
    check(spark, [("1,1", (1.0, 1.0))])
    check(spark, [("1,1", (1.0, 1.0)), ("-1,-179", (-1.0, -179.0)), ("1.0,1", (1.0, 1.0))])
