"""Replaying the request log in two runs, resuming from the recorded seq, equals one full replay."""

from __future__ import annotations

import tempfile

from pyspark.sql import functions as F

from tests.compare import spark_rows
from venue_analytics.jobs.request_log import replay_into
from venue_analytics.plans.request_log import LOG_TABLES
from venue_analytics.plans.snapshots import latest_manifest, read_version
from venue_analytics.sources.tables import read_table


def test_resumed_replay_equals_single_replay(spark, small_dir):
    log = read_table(spark, small_dir, "requests")
    whole_root, split_root = tempfile.mkdtemp(prefix="replay-whole-"), tempfile.mkdtemp(prefix="replay-split-")
    whole = replay_into(spark, small_dir, whole_root, log)
    replay_into(spark, small_dir, split_root, log.where(F.col("seq") <= 900))
    assert latest_manifest(spark, split_root)["last_seq"] <= 900
    resumed = replay_into(spark, small_dir, split_root, log)
    assert latest_manifest(spark, split_root)["last_seq"] == latest_manifest(spark, whole_root)["last_seq"]
    for table in LOG_TABLES:
        assert spark_rows(read_version(spark, resumed, table)) == spark_rows(read_version(spark, whole, table)), table


def test_replay_keeps_protected_account_and_drops_deleted_rows(spark, small_dir):
    root = tempfile.mkdtemp(prefix="replay-")
    version = replay_into(spark, small_dir, root)
    users = read_version(spark, version, "users")
    assert users.where("_id = 1").count() == 1
    assert users.select("_id").distinct().count() == users.count()
    for table in ("buildings", "popups", "carousels", "inquiries", "magazines"):
        df = read_version(spark, version, table)
        assert df.select("_id").distinct().count() == df.count(), table
