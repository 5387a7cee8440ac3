"""Routing, lookup and table-maintenance jobs over a table folder.

Maintenance jobs return the next version of a table; the ``*_snapshot``
writers in ``chatrank.sources.sinks`` store such versions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from chatrank.operators import histories, lookups, maintenance, routing
from chatrank.sources.tables import Tables

MAINTENANCE_AS_OF = "2025-02-10 00:00:00"


def load_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed scan of the seven stored tables, reported as one row per table with its row count.

    The scans themselves (``chatrank.sources.tables.load_tables``) are what other
    jobs use; this job shows their schemas and sizes side by side.
    """
    from pyspark.sql import functions as F

    from chatrank.sources import schemas

    t = Tables(spark, tables_dir)
    parts = [
        t[name].agg(F.count(F.lit(1)).alias("n_rows")).select(
            F.lit(name).alias("table"), "n_rows", F.lit(schemas.STORED[name].simpleString()).alias("schema")
        )
        for name in schemas.STORED
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def route_updates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How the ingest path treats each distinct update."""
    return routing.route_updates(Tables(spark, tables_dir).updates)


def reject_banned_joins(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bot-added updates flagged when the group's ban has not ended."""
    t = Tables(spark, tables_dir)
    return routing.reject_banned_joins(t.updates, t.supergroups)


def append_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """New group messages from the feed not yet stored (first write wins per key)."""
    t = Tables(spark, tables_dir)
    cands = routing.message_candidates(t.updates, t.supergroups)
    new = cands.join(t.messages.select("msg_id", "group_id"), ["msg_id", "group_id"], "left_anti")
    return new.select("msg_id", "group_id", "user_id", "message_date")


def resolve_usernames(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return lookups.resolve_usernames(t.updates, t.supergroups_ref)


def vote_status_by_username(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return lookups.vote_status_by_username(t.updates, t.supergroups, t.supergroups_ref, t.votes)


def vote_status_by_id(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return lookups.vote_status_by_id(t.updates, t.supergroups, t.supergroups_ref, t.votes)


def lookup_entities(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return lookups.lookup_entities(t.updates, t.users, t.supergroups)


def first_time_users(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return lookups.first_time_users(t.updates, t.users)


def inactive_groups(spark: SparkSession, tables_dir: str, as_of=MAINTENANCE_AS_OF) -> DataFrame:
    t = Tables(spark, tables_dir)
    return lookups.inactive_groups(t.messages, t.supergroups, as_of)


def groups_due_for_poll(spark: SparkSession, tables_dir: str, as_of=MAINTENANCE_AS_OF) -> DataFrame:
    t = Tables(spark, tables_dir)
    return lookups.groups_due_for_poll(t.supergroups, t.members, as_of)


def assign_user_language(spark: SparkSession, tables_dir: str) -> DataFrame:
    return maintenance.user_languages(Tables(spark, tables_dir).users_ref)


def upsert_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return maintenance.upsert_groups(t.supergroups, t.updates)


def upsert_group_profiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return maintenance.upsert_group_profiles(t.supergroups_ref, t.updates, t.supergroups)


def refresh_group_profiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return maintenance.refresh_group_profiles(t.supergroups_ref, t.chat_outcomes)


def upsert_user_profiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return maintenance.upsert_user_profiles(t.users_ref, t.updates, t.supergroups)


def upsert_users(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return maintenance.upsert_users(t.users, t.updates)


def upsert_votes(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return maintenance.upsert_votes(t.votes, t.vote_events)


def vote_event_outcomes(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return maintenance.vote_event_outcomes(t.votes, t.vote_events)


def apply_group_settings(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return maintenance.apply_group_settings(t.supergroups, t.setting_changes)


def apply_user_settings(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return maintenance.apply_user_settings(t.users, t.setting_changes)


def apply_bans(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return maintenance.apply_bans(t.supergroups, t.ban_actions)


def mark_unreachable(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return maintenance.unreachable_ids(t.supergroups, t.users, t.chat_outcomes, t.updates)


def apply_retention(spark: SparkSession, tables_dir: str, as_of=MAINTENANCE_AS_OF) -> DataFrame:
    """Stored messages kept by the one-month retention (members are cut the same way)."""
    return maintenance.apply_retention(Tables(spark, tables_dir).messages, "message_date", as_of)


def log_member_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Member snapshots to append from successful polls."""
    return maintenance.member_snapshots(Tables(spark, tables_dir).chat_outcomes)


def retained_members(spark: SparkSession, tables_dir: str, as_of=MAINTENANCE_AS_OF) -> DataFrame:
    """Member snapshots kept by the one-month retention (undated rows stay)."""
    return maintenance.apply_retention(Tables(spark, tables_dir).members, "updated_date", as_of)


def replay_group_state(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How does the groups table stand after updates, settings, bans and call outcomes, in the order they happened?"""
    t = Tables(spark, tables_dir)
    return histories.replay_group_state(t.supergroups, t.updates, t.setting_changes, t.ban_actions, t.chat_outcomes)


def replay_user_state(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How does the users table stand after private messages, settings and refused digests, in the order they happened?"""
    t = Tables(spark, tables_dir)
    return histories.replay_user_state(t.users, t.updates, t.setting_changes, t.chat_outcomes)
