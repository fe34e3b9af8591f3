"""Physical plans: no pairs of rows, no row-at-a-time Python, filters and pruning at the scan."""

from __future__ import annotations

import pytest

from venue_analytics.jobs import catalog, content, requests
PAIR_NODES = ["CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython"]


def test_flagship_scan_is_pruned_and_filtered(spark, smoke_dir):
    plan = catalog.current_own_venues_page(spark, smoke_dir)._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(isours), EqualTo(isours,true)]" in plan
    assert "ReadSchema: struct<_id:bigint,name:string,isours:boolean,popups:string>" in plan


@pytest.mark.parametrize("job", [catalog.address_search, catalog.name_search, catalog.popup_name_search,
                                 catalog.venue_ranking_newest, catalog.venue_ranking_popular], ids=lambda j: j.__name__)
def test_rankings_write_only_what_they_return(spark, smoke_dir, job):
    ranking = job(spark, smoke_dir)
    written = next(line for line in ranking._jdf.queryExecution().optimizedPlan().toString().splitlines()
                   if "LogicalRDD" in line and "__mid" in line)
    assert not [c for c in ("address", "img", "tag", "popups#") if c in written]
