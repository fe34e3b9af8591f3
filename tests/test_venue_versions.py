"""Venue versions: numbering across slices of the log, and the latest ones against the edit job."""

from __future__ import annotations

import json
from collections import defaultdict

import pytest
from venue_analytics.operators.versions import SLICE, venue_versions
from venue_analytics.sources import requests as rq
from venue_analytics.sources.tables import BUILDING_SCALARS, SCHEMAS


def test_versions_are_numbered_across_slices(spark):
    # made-up edits of venues 1 and 9 (unknown), far apart in the log, one shipped twice and one without an id
    seqs = [5, 7, SLICE - 1, SLICE, 3 * SLICE + 2, 3 * SLICE + 4]
    log = [(s, None, rq.EDIT_BUILDING, None, json.dumps({"_id": i, "name": f"{i}-{s}"}), None) for s in seqs for i in (1,)]
    log += [log[1], (8, None, rq.EDIT_BUILDING, None, '{"_id": 9}', None), (9, None, rq.EDIT_BUILDING, None, "{}", None)]
    stored = [(i, f"stored {i}", *[None] * 8) for i in (1, 2)]
    found = venue_versions(rq.classify(spark.createDataFrame(log, SCHEMAS["requests"])),
                           spark.createDataFrame(stored, SCHEMAS["buildings"]))
    versions = defaultdict(list)
    for r in found.orderBy("_id", "version").collect():
        versions[r["_id"]].append((r["version"], r["seq"], r["next_seq"], r["name"]))
    assert versions == {
        1: [(v, s, n, f"1-{s}" if s else "stored 1") for v, (s, n) in enumerate(zip([None, *seqs], [*seqs, None]))],
        2: [(0, None, None, "stored 2")],
    }
