"""Published boards and per-group rank profiles, computed at one ``as_of``."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chatrank.functions.timeutil import DEFAULT_AS_OF, ts_lit
from chatrank.operators import boards


def leaderboard_rows(
    messages: DataFrame, members: DataFrame, votes: DataFrame, supergroups: DataFrame, supergroups_ref: DataFrame,
    as_of=DEFAULT_AS_OF, m: int = 10,
) -> DataFrame:
    """The messages, members and votes boards of every region as one table, with names and compute time."""
    msgs = boards.messages_leaderboard(messages, supergroups, as_of).select(
        F.lit("messages").alias("board"), "lang", "group_id", "rank", F.col("n_messages").cast("double").alias("value"),
        F.lit(None).cast("double").alias("mean_vote"), F.lit(None).cast("long").alias("n_votes"),
    )
    mems = boards.members_leaderboard(members, supergroups, as_of, as_of).select(
        F.lit("members").alias("board"), "lang", "group_id", "rank", F.col("amount").cast("double").alias("value"),
        F.lit(None).cast("double").alias("mean_vote"), F.lit(None).cast("long").alias("n_votes"),
    )
    vts = boards.votes_leaderboard(votes, supergroups, as_of, m).select(
        F.lit("votes").alias("board"), "lang", "group_id", "rank", F.col("score").alias("value"), "mean_vote", "n_votes",
    )
    rows = msgs.unionByName(mems).unionByName(vts)
    named = rows.join(supergroups_ref.select("group_id", "title", "username"), "group_id", "left")
    return named.select(
        "board", "lang", "group_id", "rank", "value", "mean_vote", "n_votes", "title", "username",
        ts_lit(as_of).alias("computed_at"),
    )


def group_rank_profile(messages: DataFrame, members: DataFrame, votes: DataFrame, supergroups: DataFrame, as_of=DEFAULT_AS_OF, m: int = 10) -> DataFrame:
    """One row per group on any board, with rank, region and value per board (NULL where absent)."""
    msgs = boards.messages_leaderboard(messages, supergroups, as_of).select(
        "group_id", F.col("rank").alias("messages_rank"), F.col("lang").alias("messages_region"),
        F.col("n_messages").alias("messages_value"),
    )
    mems = boards.members_leaderboard(members, supergroups, as_of, as_of).select(
        "group_id", F.col("rank").alias("members_rank"), F.col("lang").alias("members_region"),
        F.col("amount").alias("members_value"), F.col("updated_date").alias("members_at"),
    )
    vts = boards.votes_leaderboard(votes, supergroups, as_of, m).select(
        "group_id", F.col("rank").alias("votes_rank"), F.col("lang").alias("votes_region"),
        F.col("mean_vote").alias("votes_mean"), F.col("n_votes").alias("votes_count"),
    )
    joined = msgs.join(mems, "group_id", "full").join(vts, "group_id", "full")
    return joined.select(
        "group_id", "messages_rank", "messages_region", "messages_value", "members_rank", "members_region",
        "members_value", "members_at", "votes_rank", "votes_region", "votes_mean", "votes_count",
        ts_lit(as_of).alias("computed_at"),
    )


def dropped_from_rankings(previous: DataFrame, current: DataFrame) -> DataFrame:
    """Groups in the previous rank-profile snapshot but not in the new one."""
    return previous.select("group_id").subtract(current.select("group_id"))
