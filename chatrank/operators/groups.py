"""Group selections: who may appear on boards, who receives digests, census counts."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chatrank.functions.timeutil import DEFAULT_AS_OF, to_datetime, ts_lit


def is_true(col: str) -> F.Column:
    """A nullable boolean column where NULL counts as false (a null-safe equality, pushed into Parquet scans)."""
    return F.col(col).eqNullSafe(F.lit(True))


def eligibility(as_of: str | dt.datetime = DEFAULT_AS_OF) -> F.Column:
    """The bot is inside and any ban ended strictly before ``as_of``."""
    return is_true("bot_inside") & (F.col("banned_until").isNull() | (F.col("banned_until") < ts_lit(as_of)))


def eligible_groups(supergroups: DataFrame, as_of: str | dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Groups allowed on group boards at ``as_of``, with the attributes boards show."""
    return supergroups.where(eligibility(as_of)).select("group_id", "lang", "category", "nsfw", "joined_the_bot")


def group_digest_recipients(supergroups: DataFrame) -> DataFrame:
    """Groups subscribed to the weekly digest with the bot inside; bans are not checked."""
    return supergroups.where(is_true("weekly_digest") & is_true("bot_inside")).select(
        "group_id", "lang", "nsfw", "joined_the_bot", "last_date"
    )


def group_census(supergroups: DataFrame, as_of: str | dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Per region: all groups, groups with the bot inside, and those active in the last 7 days."""
    recent = ts_lit(to_datetime(as_of) - dt.timedelta(days=7))
    inside = is_true("bot_inside")
    return supergroups.groupBy("lang").agg(
        F.count(F.lit(1)).alias("n_groups"),
        F.count_if(inside).alias("n_inside"),
        F.count_if(inside & (F.col("last_date") > recent)).alias("active_7d"),
    )


def user_census(users: DataFrame, as_of: str | dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Per region: all private users, reachable ones, and reachable ones active in the last 7 days."""
    recent = ts_lit(to_datetime(as_of) - dt.timedelta(days=7))
    reachable = F.col("bot_blocked") == F.lit(False)
    reachable = F.coalesce(reachable, F.lit(False))
    return users.groupBy("region").agg(
        F.count(F.lit(1)).alias("n_users"),
        F.count_if(reachable).alias("n_reachable"),
        F.count_if(reachable & F.coalesce(F.col("message_date") > recent, F.lit(False))).alias("n_active_7d"),
    )
