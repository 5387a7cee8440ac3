"""Week-over-week reports: period changes and the weekly group digest.

The digest reads messages once: the shared (group, sender, period) count
table gives both message counts and distinct senders for the new (trailing)
and old (prior) periods. Members and votes use snapshots at ``as_of`` and at
``as_of - 7 days``. Ranks are regional ranks among eligible groups (with
today's eligibility and region) that have a nonzero value in that period;
missing values and ranks become 0.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from chatrank.functions.rounding import percent_change, with_percent_change
from chatrank.functions.timeutil import DEFAULT_AS_OF, any_period, in_period, to_datetime, ts_lit
from chatrank.operators import activity, boards
from chatrank.operators.groups import eligible_groups, group_digest_recipients


def period_change(messages: DataFrame, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Message count per group in the prior (old) and trailing (new) periods, with diff and percent."""
    window = messages.where(any_period("message_date", as_of, ("trailing", "prior")))
    counts = window.groupBy("group_id").agg(
        F.count_if(in_period("message_date", "prior", as_of)).alias("old"),
        F.count_if(in_period("message_date", "trailing", as_of)).alias("new"),
    )
    return counts.select(
        "group_id", "old", "new", (F.col("new") - F.col("old")).alias("diff"),
        percent_change(F.col("new") - F.col("old"), F.col("old")).alias("pct"),
    )


METRICS = ("msgs_new", "msgs_old", "users_new", "users_old", "members_new", "members_old")


def _members_new_old(members: DataFrame, as_of, old_as_of) -> DataFrame:
    """Latest snapshot at or before ``as_of`` and at or before ``old_as_of`` per group, in one aggregate."""
    valid = members.where(
        F.col("group_id").isNotNull() & F.col("amount").isNotNull() & F.col("updated_date").isNotNull()
        & (F.col("updated_date") <= ts_lit(as_of))
    )
    snap = F.struct("updated_date", "amount")
    agg = valid.groupBy("group_id").agg(
        F.max(snap).alias("_n"), F.max(F.when(F.col("updated_date") <= ts_lit(old_as_of), snap)).alias("_o")
    )
    return agg.select("group_id", F.col("_n.amount").alias("members_new"), F.col("_o.amount").alias("members_old"))


def _regional_ranks(values: DataFrame, eligible: DataFrame) -> DataFrame:
    """Rank of every metric among eligible groups of the same region with a nonzero value (0 otherwise).

    All six ranks are windows over one table partitioned by region; nonzero
    values order first, so a group's rank counts only nonzero competitors.
    """
    board = eligible.join(values, "group_id", "inner")
    ranks = {}
    for m in METRICS:
        v = F.coalesce(F.col(m), F.lit(0))
        w = Window.partitionBy("lang").orderBy((v != 0).desc(), v.desc())
        ranks[m.replace("_new", "_rank_new").replace("_old", "_rank_old")] = F.when(v != 0, F.rank().over(w)).otherwise(F.lit(0))
    return board.select("group_id", *[c.alias(n) for n, c in ranks.items()])


def group_weekly_digest(
    messages: DataFrame, members: DataFrame, votes: DataFrame, supergroups: DataFrame, as_of=DEFAULT_AS_OF, m: int = 10,
    sender_counts: DataFrame | None = None,
) -> DataFrame:
    """Per subscribed group: new and old values and ranks for messages, members, votes and active users.

    ``sender_counts`` are the counts of ``group_user_period_counts``, if the caller has them already.
    """
    old_as_of = to_datetime(as_of) - dt.timedelta(days=7)
    eligible = eligible_groups(supergroups, as_of).select("group_id", "lang")
    recipients = group_digest_recipients(supergroups).select("group_id", "lang", "last_date")

    shared = activity.group_user_period_counts(messages, as_of) if sender_counts is None else sender_counts
    activity_counts = shared.groupBy("group_id").agg(
        F.sum("n_trailing").alias("msgs_new"),
        F.sum("n_prior").alias("msgs_old"),
        F.count_if((F.col("n_trailing") > 0) & F.col("user_id").isNotNull()).alias("users_new"),
        F.count_if((F.col("n_prior") > 0) & F.col("user_id").isNotNull()).alias("users_old"),
    )
    values = activity_counts.join(_members_new_old(members, as_of, old_as_of), "group_id", "full")
    ranks = _regional_ranks(values, eligible)
    vote_boards = boards.votes_boards_at(votes, supergroups, as_of, {"new": as_of, "old": old_as_of}, m)
    votes_new, votes_old = (
        vote_boards[k].select(
            "group_id", F.col("mean_vote").alias(f"votes_mean_{k}"), F.col("n_votes").alias(f"votes_count_{k}"),
            F.col("rank").alias(f"votes_rank_{k}"),
        )
        for k in ("new", "old")
    )
    out = recipients
    for part in [values, ranks, votes_new, votes_old]:
        out = out.join(part, "group_id", "left")

    zero = {
        "msgs_new": "long", "msgs_old": "long", "users_new": "long", "users_old": "long",
        "members_new": "int", "members_old": "int", "votes_mean_new": "double", "votes_mean_old": "double",
        "votes_count_new": "long", "votes_count_old": "long",
        "msgs_rank_new": "int", "msgs_rank_old": "int", "members_rank_new": "int", "members_rank_old": "int",
        "votes_rank_new": "int", "votes_rank_old": "int", "users_rank_new": "int", "users_rank_old": "int",
    }
    out = out.withColumns({c: F.coalesce(F.col(c), F.lit(0)).cast(t) for c, t in zero.items()})
    out = out.withColumns({
        "msgs_diff": (F.col("msgs_new") - F.col("msgs_old")).cast("long"),
        "members_diff": (F.col("members_new") - F.col("members_old")).cast("int"),
        "users_diff": (F.col("users_new") - F.col("users_old")).cast("long"),
    })
    for name in ("msgs", "members", "users"):
        out = with_percent_change(out, f"{name}_new", f"{name}_old", f"{name}_pct")
    return out.select(
        "group_id", "lang", "last_date",
        "msgs_new", "msgs_old", "msgs_rank_new", "msgs_rank_old", "msgs_diff", "msgs_pct",
        "members_new", "members_old", "members_rank_new", "members_rank_old", "members_diff", "members_pct",
        "votes_mean_new", "votes_mean_old", "votes_count_new", "votes_count_old", "votes_rank_new", "votes_rank_old",
        "users_new", "users_old", "users_rank_new", "users_rank_old", "users_diff", "users_pct",
    )
