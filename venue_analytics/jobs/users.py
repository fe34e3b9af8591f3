"""Account jobs: logins, profile changes, removals, nickname checks and identity clusters."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from venue_analytics.operators import accounts, identity
from venue_analytics.operators import users as ops
from venue_analytics.operators import visits
from venue_analytics.plans.request_log import account_removals
from venue_analytics.plans.snapshots import publish, read_version
from venue_analytics.session import checkpoint_root, new_work_dir
from venue_analytics.sources import requests as rq
from venue_analytics.sources.tables import read_table


def _inputs(spark: SparkSession, data_dir: str, routes) -> tuple[DataFrame, DataFrame]:
    return rq.classify(read_table(spark, data_dir, "requests"), routes), read_table(spark, data_dir, "users")


def process_oauth_logins(spark: SparkSession, data_dir: str, out_root: str | None = None) -> DataFrame:
    """Resolve social logins to accounts and publish the users table with new guests."""
    classified, users = _inputs(spark, data_dir, rq.OAUTH_CALLBACK)
    rows, new_users = ops.oauth_logins(classified, users)
    version = publish(spark, out_root or new_work_dir(spark, "oauth-logins"), {
        "logins": rows,
        "users": users.unionByName(new_users),
        "quarantine": ops.login_rejections(classified),
    })
    return read_version(spark, version, "logins")


def synthetic_email_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Made-up login emails shared by namesakes with different images."""
    classified = rq.classify(read_table(spark, data_dir, "requests"), rq.OAUTH_CALLBACK)
    return ops.synthetic_email_collisions(classified)


def nickname_availability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Answer every nickname check against all existing nicknames."""
    return ops.nickname_checks(*_inputs(spark, data_dir, rq.NICKNAME_CHECK))


def apply_profile_edits(spark: SparkSession, data_dir: str, out_root: str | None = None) -> DataFrame:
    """Apply profile edits and publish the next users table; returns the edited profiles."""
    classified, users = _inputs(spark, data_dir, rq.USER_INFO)
    edited = ops.profile_edits(classified, users)
    version = publish(spark, out_root or new_work_dir(spark, "profile-edits"), {
        "profile_edits": edited,
        "users": ops.overlay_users(users, edited),
        "quarantine": rq.quarantine(classified),
    })
    return read_version(spark, version, "profile_edits")


def promote_guests(spark: SparkSession, data_dir: str, out_root: str | None = None) -> DataFrame:
    """Complete guest sign-ups and publish the next users table; returns the promoted accounts."""
    classified, users = _inputs(spark, data_dir, rq.GUEST_UPDATE)
    promoted = ops.promoted_guests(classified, users)
    version = publish(spark, out_root or new_work_dir(spark, "guest-promotion"), {
        "promoted": promoted,
        "users": ops.overlay_users(users, promoted),
        "quarantine": rq.quarantine(classified),
    })
    return read_version(spark, version, "promoted")


def remove_user_accounts(spark: SparkSession, data_dir: str, out_root: str | None = None) -> DataFrame:
    """Remove accounts whose owners asked for it (never the protected test account)."""
    users = read_table(spark, data_dir, "users")
    removed = ops.removal_targets(read_table(spark, data_dir, "requests"), users)
    version = publish(spark, out_root or new_work_dir(spark, "user-removal"), {
        "removed_users": removed,
        "users": users.join(removed, "_id", "left_anti"),
    })
    return read_version(spark, version, "removed_users")


def user_identity_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accounts grouped transitively through shared emails or nicknames."""
    return identity.user_identity_clusters(read_table(spark, data_dir, "users"))


def user_retention_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many users come back, by month of first activity."""
    return ops.retention_cohorts(read_table(spark, data_dir, "like_toggles"), read_table(spark, data_dir, "requests"))


def user_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each user's visits, with what they did in each."""
    return visits.user_visits(*[read_table(spark, data_dir, t) for t in ("like_toggles", "requests", "inquiries")])


def account_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """When each account was created and removed, and how often it was logged in to."""
    checkpoint_root(spark)
    classified, users = _inputs(spark, data_dir, (rq.OAUTH_CALLBACK, rq.USER_REMOVE, rq.DELETE))
    classified = classified.checkpoint(eager=True)  # read in every round of sign-ups
    return accounts.account_history(classified, users, account_removals(classified))


def erase_user_data(spark: SparkSession, data_dir: str, out_root: str | None = None) -> DataFrame:
    """Erase what people who left have left behind; publish the six tables and return what was erased."""
    checkpoint_root(spark)
    names = ("users", "building_likes", "like_toggles", "inquiries", "requests", "uploaded_images")
    tables = {t: read_table(spark, data_dir, t) for t in names}
    people = accounts.to_erase(tables["requests"]).checkpoint(eager=True)
    logins = accounts.logins_to_erase(people, rq.classify(tables["requests"], rq.OAUTH_CALLBACK), tables["users"]).checkpoint(eager=True)
    pictures = accounts.pictures_to_erase(people, tables["requests"]).checkpoint(eager=True)
    version = publish(spark, out_root or new_work_dir(spark, "erasure"), {
        **accounts.without_erased(tables, people, logins, pictures),
        "erased": accounts.erased_rows(tables, people, logins, pictures),
    })
    return read_version(spark, version, "erased")
