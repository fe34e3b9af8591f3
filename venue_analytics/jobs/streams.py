"""Streaming jobs run to completion over what is available, then read back.

Each job streams a table from ``data_dir``, checkpoints under a fresh folder
of the shared checkpoint root, runs with an available-now trigger and
returns the compacted state its changelog describes.  The same
``start_*`` functions run continuously with another trigger.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from venue_analytics.plans.snapshots import publish
from venue_analytics.session import new_work_dir
from venue_analytics.sources.tables import read_table
from venue_analytics.streaming import activity, likes, popups, requests
from venue_analytics.streaming.common import read_stream, run_available


def _dirs(spark: SparkSession, purpose: str) -> tuple[str, str]:
    root = new_work_dir(spark, purpose)
    return f"{root}/sink", f"{root}/checkpoint"


def stream_like_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Like state kept current as toggles stream in; the final state after everything was read."""
    sink, ckpt = _dirs(spark, "like-stream")
    run_available(lambda: likes.start_pair_state_stream(
        read_stream(spark, data_dir, "like_toggles"), read_stream(spark, data_dir, "building_likes"), sink, ckpt))
    return likes.current_like_state(spark, sink)


def stream_likes_per_building(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running like count per venue as toggles stream in; final counts (0 kept)."""
    sink, ckpt = _dirs(spark, "like-count-stream")
    run_available(lambda: likes.start_like_count_stream(
        read_stream(spark, data_dir, "like_toggles"), read_stream(spark, data_dir, "building_likes"), sink, ckpt))
    return likes.current_likes_per_building(spark, sink)


def hourly_toggle_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Presses per venue per hour of press time, late presses included."""
    sink, ckpt = _dirs(spark, "hourly-activity")
    run_available(lambda: activity.start_activity_stream(read_stream(spark, data_dir, "like_toggles"), sink, ckpt))
    return activity.current_hourly_presses(spark, sink)


def stream_request_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Request validation as the log streams in; one verdict per distinct seq."""
    sink, ckpt = _dirs(spark, "request-stream")
    run_available(lambda: requests.start_ingest_stream(read_stream(spark, data_dir, "requests"), sink, ckpt))
    return requests.all_verdicts(spark, sink)


def stream_popup_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored pop-up arrays kept current as submissions stream in; publishes both tables at the end."""
    sink, ckpt = _dirs(spark, "popup-stream")
    old_popups, buildings = read_table(spark, data_dir, "popups"), read_table(spark, data_dir, "buildings")
    run_available(lambda: popups.start_popup_stream(read_stream(spark, data_dir, "requests"), old_popups, buildings,
                                                    sink, ckpt))
    publish(spark, f"{sink}/tables", popups.next_tables(spark, old_popups, buildings, sink))
    return popups.current_refreshed_arrays(spark, sink)
