"""Jobs that write: published boards, rank profiles, user statistics, outboxes and table updates.

Each job writes below ``root`` (default: a fresh folder for this run under
the session's shared checkpoint folder) and returns what it wrote, read back
from storage.
"""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chatrank.functions.timeutil import DEFAULT_AS_OF, ts_lit
from chatrank.operators import activity, digests, maintenance, profiles, render, routing, users
from chatrank.operators.boards import with_badges
from chatrank.session import run_dir
from chatrank.sources import sinks
from chatrank.sources.tables import Tables

PREVIOUS_AS_OF = "2025-02-09 11:57:00"


def _root(spark: SparkSession, root: str | None, job: str) -> str:
    return root or run_dir(spark, job)


def publish_leaderboards(spark: SparkSession, tables_dir: str, as_of=DEFAULT_AS_OF, m: int = 10, root: str | None = None) -> DataFrame:
    """Compute all boards at one ``as_of`` and publish them as a new snapshot split by board and region."""
    t = Tables(spark, tables_dir)
    rows = profiles.leaderboard_rows(t.messages, t.members, t.votes, t.supergroups, t.supergroups_ref, as_of, m)
    base = _root(spark, root, "leaderboards")
    path = sinks.write_snapshot(rows, base, "leaderboards", as_of, partition_by=["board", "lang"])
    out = spark.read.parquet(path)
    return out.select("board", "lang", "group_id", "rank", "value", "mean_vote", "n_votes", "title", "username", "computed_at")


def group_rank_profile(spark: SparkSession, tables_dir: str, as_of=DEFAULT_AS_OF, m: int = 10, root: str | None = None) -> DataFrame:
    """Store each ranked group's profile keyed and sorted by group id, as a new snapshot.

    The groups that were in the previous snapshot but are not in this one are
    stored beside it (``rank_profile_dropped``), so their cached lookups can be
    removed; the new snapshot then becomes the one readers take.
    """
    t = Tables(spark, tables_dir)
    profile = profiles.group_rank_profile(t.messages, t.members, t.votes, t.supergroups, as_of, m)
    base = _root(spark, root, "rank_profiles")
    previous = sinks.read_latest_snapshot(spark, base, "rank_profile")
    path = sinks.write_snapshot(profile, base, "rank_profile", as_of, sort_by=["group_id"])
    current = spark.read.parquet(path)
    if previous is not None:
        sinks.write_snapshot(profiles.dropped_from_rankings(previous, current), base, "rank_profile_dropped", as_of)
    return current


def dropped_from_rankings(
    spark: SparkSession, tables_dir: str, prev_as_of=PREVIOUS_AS_OF, as_of=DEFAULT_AS_OF, m: int = 10
) -> DataFrame:
    """Groups ranked at ``prev_as_of`` but not at ``as_of``."""
    t = Tables(spark, tables_dir)
    before = profiles.group_rank_profile(t.messages, t.members, t.votes, t.supergroups, prev_as_of, m)
    now = profiles.group_rank_profile(t.messages, t.members, t.votes, t.supergroups, as_of, m)
    return profiles.dropped_from_rankings(before, now)


def render_leaderboard_pages(spark: SparkSession, tables_dir: str, as_of=DEFAULT_AS_OF, m: int = 10) -> DataFrame:
    """Display text of every page of every board and region."""
    t = Tables(spark, tables_dir)
    rows = profiles.leaderboard_rows(t.messages, t.members, t.votes, t.supergroups, t.supergroups_ref, as_of, m)
    return render.render_leaderboard_pages(with_badges(rows.join(t.supergroups.select("group_id", "nsfw", "joined_the_bot"), "group_id", "left"), as_of))


def render_status_cards(spark: SparkSession, tables_dir: str, as_of=DEFAULT_AS_OF, m: int = 10) -> DataFrame:
    """Rank cards for every group, week cards for every user and a card per stored vote."""
    t = Tables(spark, tables_dir)
    profile = profiles.group_rank_profile(t.messages, t.members, t.votes, t.supergroups, as_of, m)
    stats = users.user_week_stats(t.messages, t.users, t.supergroups_ref, as_of)
    return render.status_cards(profile, t.supergroups, t.supergroups_ref, stats, t.users, t.votes)


def user_week_stats_snapshot(spark: SparkSession, tables_dir: str, as_of=DEFAULT_AS_OF, root: str | None = None) -> DataFrame:
    """Store the weekly user statistics keyed by user id with their compute time."""
    t = Tables(spark, tables_dir)
    stats = users.user_week_stats(t.messages, t.users, t.supergroups_ref, as_of)
    base = _root(spark, root, "user_stats")
    stamped = stats.withColumn("computed_at", ts_lit(as_of))
    path = sinks.write_snapshot(stamped, base, "user_week_stats", as_of, sort_by=["user_id"])
    return spark.read.parquet(path)


def send_group_digests(spark: SparkSession, tables_dir: str, as_of=DEFAULT_AS_OF, k: int = 10, root: str | None = None) -> DataFrame:
    """Write the weekly group-digest outbox for ``as_of`` (a rerun replaces it) and return its rows."""
    t = Tables(spark, tables_dir)
    counts = sinks.stored(activity.group_user_period_counts(t.messages, as_of), "sender_counts")
    digest = digests.group_weekly_digest(t.messages, t.members, t.votes, t.supergroups, as_of, sender_counts=counts)
    tops = users.busiest_senders(counts.where("n_trailing > 0").select("group_id", "user_id", F.col("n_trailing").alias("n_messages")), k)
    texts = render.group_digest_text(digest, tops, t.users_ref, t.supergroups_ref)
    return sinks.write_outbox(texts.select("group_id", "lang", "text"), _root(spark, root, "outbox"), "group_digests", as_of)


def send_user_digests(spark: SparkSession, tables_dir: str, as_of=DEFAULT_AS_OF, chunk: int = 4096, root: str | None = None) -> DataFrame:
    """Write the personal-digest outbox for ``as_of``, long texts cut into numbered chunks, and return its rows."""
    t = Tables(spark, tables_dir)
    digest = users.user_weekly_digest(t.messages, t.users, t.users_ref, t.supergroups_ref, as_of)
    texts = render.chunk_texts(render.user_digest_text(digest), "user_id", chunk)
    return sinks.write_outbox(texts.select("user_id", "chunk", "lang", "text"), _root(spark, root, "outbox"), "user_digests", as_of)


def log_member_counts(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """The daily poll job: append ok polls as member snapshots, refresh group names, mark refused groups.

    Returns the snapshots appended; the next supergroups_ref and supergroups
    are written as new snapshots beside the member store.
    """
    t = Tables(spark, tables_dir)
    base = _root(spark, root, "member_counts")
    snaps = maintenance.member_snapshots(t.chat_outcomes)
    appended = sinks.append_new(snaps, os.path.join(base, "members"), ["group_id", "amount", "updated_date"], "updated_date")
    names = maintenance.refresh_group_profiles(t.supergroups_ref, t.chat_outcomes)
    sinks.write_snapshot(names, base, "supergroups_ref", dt.datetime.now(dt.timezone.utc).replace(tzinfo=None))
    refused = t.chat_outcomes.where(
        (F.col("source") == "poll") & F.col("status").isin("unauthorized", "not_found")
    ).select(F.col("entity_id").alias("id"), F.lit("group").alias("kind"))
    sinks.write_snapshot(
        maintenance.mark_groups_unreachable(t.supergroups, refused), base, "supergroups",
        dt.datetime.now(dt.timezone.utc).replace(tzinfo=None),
    )
    return appended.select("group_id", "amount", "updated_date")


def append_messages(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Append the feed's new group messages to a day-partitioned store; returns the rows appended."""
    t = Tables(spark, tables_dir)
    cands = routing.message_candidates(t.updates, t.supergroups).select("msg_id", "group_id", "user_id", "message_date")
    store = os.path.join(_root(spark, root, "messages"), "messages")
    return sinks.append_new(cands, store, ["msg_id", "group_id"], "message_date", existing=t.messages)


def apply_retention(spark: SparkSession, tables_dir: str, as_of="2025-02-10 00:00:00", root: str | None = None) -> DataFrame:
    """Rewrite messages and members without expired rows as new snapshots; returns the messages kept."""
    t = Tables(spark, tables_dir)
    base = _root(spark, root, "retention")
    kept = maintenance.apply_retention(t.messages, "message_date", as_of)
    path = sinks.write_snapshot(kept, base, "messages", as_of)
    sinks.write_snapshot(maintenance.apply_retention(t.members, "updated_date", as_of), base, "members", as_of)
    return spark.read.parquet(path)


def mark_unreachable(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Mark unreachable groups and blocked users as new snapshots of supergroups and users; returns the ids marked."""
    t = Tables(spark, tables_dir)
    base = _root(spark, root, "reachability")
    ids_path = sinks.write_snapshot(
        maintenance.unreachable_ids(t.supergroups, t.users, t.chat_outcomes, t.updates), base, "unreachable_ids",
        dt.datetime.now(dt.timezone.utc).replace(tzinfo=None),
    )
    ids = spark.read.parquet(ids_path)
    now = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
    sinks.write_snapshot(maintenance.mark_groups_unreachable(t.supergroups, ids), base, "supergroups", now)
    sinks.write_snapshot(maintenance.mark_users_blocked(t.users, ids), base, "users", now)
    return ids.select("id", "kind")


def user_week_stats(spark: SparkSession, tables_dir: str, as_of=DEFAULT_AS_OF, root: str | None = None) -> DataFrame:
    """Store the weekly user statistics keyed by user id (with compute time) and return them."""
    stored = user_week_stats_snapshot(spark, tables_dir, as_of, root)
    return stored.select("user_id", "lang", "n_messages", "n_groups", "global_rank", "groups")
