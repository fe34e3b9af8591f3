"""Work folders live under the session's checkpoint folder."""

from __future__ import annotations

import os

import pytest

from venue_analytics.session import _local_scratch, checkpoint_root, new_work_dir


def test_work_dirs_are_new_and_under_the_checkpoint_root(spark):
    root = checkpoint_root(spark)
    assert root == spark.sparkContext.getCheckpointDir().rstrip("/")
    first, second = new_work_dir(spark, "job"), new_work_dir(spark, "job")
    assert first != second
    assert first.startswith(root) and second.startswith(root)


def test_a_cluster_needs_a_shared_checkpoint_folder():
    for master in ("yarn", "spark://host:7077", "local-cluster[2,1,1024]"):
        with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
            _local_scratch(master)
    assert os.path.isdir(_local_scratch("local[4]"))
