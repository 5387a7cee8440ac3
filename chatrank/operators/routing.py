"""How the ingest path treats each update of the feed.

The feed may deliver an update twice (same ``seq``); every function starts
from one row per ``seq``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chatrank.sources.tables import distinct_events

# User id of the bot itself; an update whose new members include it means the
# bot was added to that chat.
BOT_ID = 999000001

ROUTES = ("private", "unsupported", "group_command", "group_message", "ignored")


def route(updates: DataFrame) -> F.Column:
    """The route of an update: private, unsupported, group_command, group_message or ignored."""
    handle = F.col("chat_username")
    no_handle = handle.isNull() | (handle == F.lit(""))
    return (
        F.when(F.col("chat_type") == "private", F.lit("private"))
        .when((F.col("chat_type") == "supergroup") & no_handle, F.lit("unsupported"))
        .when((F.col("chat_type") == "supergroup") & F.col("command").isNotNull(), F.lit("group_command"))
        .when(F.col("chat_type") == "supergroup", F.lit("group_message"))
        .otherwise(F.lit("ignored"))
    )


def routed_updates(updates: DataFrame) -> DataFrame:
    """One row per distinct update with its ``route`` column."""
    return distinct_events(updates).withColumn("route", route(updates))


def route_updates(updates: DataFrame) -> DataFrame:
    """seq, chat_id and route of every distinct update."""
    return routed_updates(updates).select("seq", "chat_id", "route")


def bot_joins(updates: DataFrame, bot_id: int = BOT_ID) -> DataFrame:
    """Distinct supergroup updates whose new members include the bot."""
    return distinct_events(updates).where(
        (F.col("chat_type") == "supergroup") & F.coalesce(F.array_contains("new_member_ids", F.lit(bot_id)), F.lit(False))
    )


def reject_banned_joins(updates: DataFrame, supergroups: DataFrame, bot_id: int = BOT_ID) -> DataFrame:
    """Bot-added updates, flagged ``rejected`` when the group's ban has not ended at the update's time."""
    joins = bot_joins(updates, bot_id).select("seq", "chat_id", "ts")
    bans = supergroups.select(F.col("group_id").alias("chat_id"), "banned_until")
    return joins.join(bans, "chat_id", "left").select(
        "seq", "chat_id", "ts", F.coalesce(F.col("banned_until") >= F.col("ts"), F.lit(False)).alias("rejected")
    )


def rejected_seqs(updates: DataFrame, supergroups: DataFrame, bot_id: int = BOT_ID) -> DataFrame:
    """The ``seq`` of every rejected bot-added update."""
    banned = supergroups.where(F.col("banned_until").isNotNull())
    return reject_banned_joins(updates, banned, bot_id).where("rejected").select("seq", "chat_id")


def dimension_updates(updates: DataFrame, supergroups: DataFrame, bot_id: int = BOT_ID) -> DataFrame:
    """Distinct supergroup updates with a handle, floods and commands included, minus rejected bot joins."""
    handle = F.col("chat_username")
    cands = distinct_events(updates).where(
        (F.col("chat_type") == "supergroup") & handle.isNotNull() & (handle != F.lit(""))
    )
    return cands.join(rejected_seqs(updates, supergroups, bot_id).select("seq"), "seq", "left_anti")


def message_candidates(updates: DataFrame, supergroups: DataFrame, bot_id: int = BOT_ID) -> DataFrame:
    """Group messages to store: routed ``group_message``, not a rejected bot join, first write per key.

    Per (msg_id, chat_id) the update with the smallest (ts, seq) wins; this is a
    plain aggregate with a map-side combine, so replays of one message never
    pile up in one task.
    """
    rows = routed_updates(updates).where(F.col("route") == "group_message")
    rows = rows.join(rejected_seqs(updates, supergroups, bot_id).select("seq"), "seq", "left_anti")
    first = rows.groupBy("msg_id", "chat_id").agg(F.min(F.struct("ts", "seq", "user_id")).alias("w"))
    return first.select(
        "msg_id", F.col("chat_id").alias("group_id"), F.col("w.user_id").alias("user_id"),
        F.col("w.ts").alias("message_date"), F.col("w.seq").alias("seq"),
    )
