"""Group leaderboards per region: messages, members, votes and active users.

Each board follows one plan: aggregate the fact table to one row per group
(partial aggregation, shuffle by group), join the eligible groups (one row per
group on both sides, so Spark/AQE may broadcast whichever side is small), then
rank per region. Ranking partitions by region, of which there are few, so the
ranked input is always one row per group, never raw facts.

Boards keep the region (``lang``) of the group as stored now; a NULL region is
an ordinary partition except on the votes board (see ``bayesian_scores``).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from chatrank.functions.ranking import position, rank_desc
from chatrank.functions.rounding import mean_half_up_tenth
from chatrank.functions.text import menu_category
from chatrank.functions.timeutil import DEFAULT_AS_OF, in_period, to_datetime, ts_lit
from chatrank.operators import activity
from chatrank.operators.groups import eligible_groups


# ---------------------------------------------------------------- messages

def messages_board_detail(messages: DataFrame, supergroups: DataFrame, as_of=DEFAULT_AS_OF, period: str = "week") -> DataFrame:
    """The messages board with the group attributes later steps filter and badge on."""
    counts = activity.group_message_counts(messages, as_of, period)
    board = counts.join(eligible_groups(supergroups, as_of), "group_id", "inner")
    return rank_desc(board, "n_messages", "lang")


def messages_leaderboard(messages: DataFrame, supergroups: DataFrame, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Eligible groups ranked per region by messages this calendar week."""
    return messages_board_detail(messages, supergroups, as_of).select("group_id", "lang", "n_messages", "rank")


# ---------------------------------------------------------------- active users

def active_users_leaderboard(messages: DataFrame, supergroups: DataFrame, as_of=DEFAULT_AS_OF, period: str = "trailing") -> DataFrame:
    """Eligible groups ranked per region by distinct senders in a period."""
    counts = activity.group_active_users(messages, as_of, period)
    board = counts.join(eligible_groups(supergroups, as_of).select("group_id", "lang"), "group_id", "inner")
    return rank_desc(board, "n_users", "lang").select("group_id", "lang", "n_users", "rank")


# Accuracy of the group-level sketch: 2^14 registers, a relative standard
# deviation under 1%. A group with few senders has a sketch of a few bytes.
GROUP_SKETCH_LOG2 = 14
# Regions are few, so the region-level sketch can afford a finer setting.
REGION_SKETCH_RSD = 0.005


def active_users_leaderboard_approx(messages: DataFrame, supergroups: DataFrame, as_of=DEFAULT_AS_OF, log2_registers: int = GROUP_SKETCH_LOG2) -> DataFrame:
    """Like ``active_users_leaderboard`` (trailing week) with sketched distinct counts.

    Sketches are merged in a single aggregation, so no (group, sender) pairs are
    shuffled; the set of groups stays exact. Most groups have few senders, and
    their sketches grow with these, unlike those of ``approx_count_distinct``,
    which take 12 KiB a group from the start.
    """
    counts = (
        messages.where(in_period("message_date", "trailing", as_of))
        .groupBy("group_id")
        .agg(F.hll_sketch_estimate(F.hll_sketch_agg("user_id", log2_registers)).alias("n_users"))
    )
    board = counts.join(eligible_groups(supergroups, as_of).select("group_id", "lang"), "group_id", "inner")
    return rank_desc(board, "n_users", "lang").select("group_id", "lang", "n_users", "rank")


def region_active_users_approx(messages: DataFrame, supergroups: DataFrame, as_of=DEFAULT_AS_OF, rsd: float = REGION_SKETCH_RSD) -> DataFrame:
    """Sketched distinct senders per region over eligible groups, trailing week.

    Messages are joined to the (small, one row per group) eligible table and
    sketched per region; a sender in several groups of a region counts once.
    """
    recent = messages.where(in_period("message_date", "trailing", as_of)).select("group_id", "user_id")
    joined = recent.join(eligible_groups(supergroups, as_of).select("group_id", "lang"), "group_id", "inner")
    return joined.groupBy("lang").agg(F.approx_count_distinct("user_id", rsd).alias("n_users"))


# ---------------------------------------------------------------- members

def members_as_of(members: DataFrame, cutoff=DEFAULT_AS_OF) -> DataFrame:
    """Each group's latest snapshot at or before ``cutoff``; ties on time take the largest amount.

    ``max(struct(updated_date, amount))`` is an ordinary aggregate with a
    map-side combine, so no window over the snapshot history is needed.
    """
    latest = (
        members.where(
            F.col("group_id").isNotNull() & F.col("amount").isNotNull() & F.col("updated_date").isNotNull()
            & (F.col("updated_date") <= ts_lit(cutoff))
        )
        .groupBy("group_id")
        .agg(F.max(F.struct("updated_date", "amount")).alias("s"))
    )
    return latest.select("group_id", F.col("s.amount").alias("amount"), F.col("s.updated_date").alias("updated_date"))


def members_leaderboard(members: DataFrame, supergroups: DataFrame, as_of=DEFAULT_AS_OF, cutoff=None) -> DataFrame:
    """Eligible groups ranked per region by their latest member count at ``cutoff`` (default ``as_of``)."""
    snap = members_as_of(members, as_of if cutoff is None else cutoff)
    board = snap.join(eligible_groups(supergroups, as_of).select("group_id", "lang"), "group_id", "inner")
    return rank_desc(board, "amount", "lang").select("group_id", "lang", "amount", "updated_date", "rank")


# ---------------------------------------------------------------- votes

def counted_votes(votes: DataFrame, cutoff=None) -> DataFrame:
    """Votes that count: non-NULL value, and dated at or before ``cutoff`` when one is given."""
    cond = F.col("vote").isNotNull()
    if cutoff is not None:
        cond = cond & (F.col("vote_date") <= ts_lit(cutoff))
    return votes.where(cond)


def vote_sums(votes: DataFrame, cutoff=None) -> DataFrame:
    """Vote count and sum per group, any group."""
    return counted_votes(votes, cutoff).groupBy("group_id").agg(
        F.count(F.lit(1)).alias("n_votes"), F.sum(F.col("vote").cast("long")).alias("vote_sum")
    )


def group_vote_stats(votes: DataFrame, m: int = 10, cutoff=None) -> DataFrame:
    """Vote count, sum and half-up mean (one decimal) per group with at least ``m`` votes."""
    sums = vote_sums(votes, cutoff).where(F.col("n_votes") >= m)
    return sums.withColumn("mean_vote", mean_half_up_tenth(F.col("vote_sum"), F.col("n_votes")))


def region_vote_prior(votes: DataFrame, supergroups: DataFrame, as_of=DEFAULT_AS_OF, m: int = 10, cutoff=None) -> DataFrame:
    """Per region, the vote-weighted mean over eligible groups (groups under ``m`` votes included)."""
    sums = vote_sums(votes, cutoff).join(eligible_groups(supergroups, as_of).select("group_id", "lang"), "group_id", "inner")
    prior = sums.groupBy("lang").agg(F.sum("n_votes").alias("n_votes"), F.sum("vote_sum").alias("vote_sum"))
    return prior.where(F.col("n_votes") >= m).withColumn(
        "prior", F.col("vote_sum").cast("double") / F.col("n_votes").cast("double")
    )


def score_groups(sums: DataFrame, n_col: str, s_col: str, m: int = 10) -> DataFrame:
    """Bayesian scores from per-group vote counts and sums of eligible groups (columns group_id, lang, n, s).

    The region prior, one row per region value, is computed over all groups,
    including those under ``m`` votes; a group with a NULL region gets no prior and a NULL score.
    """
    prior = (
        sums.groupBy("lang")
        .agg(F.sum(n_col).alias("region_n"), F.sum(s_col).alias("region_sum"))
        .where(F.col("region_n") >= m)
    )
    groups = sums.where(F.col(n_col) >= m)
    scored = groups.join(prior, groups["lang"] == prior["lang"], "left").select(
        groups["group_id"], groups["lang"], groups[n_col].alias("n_votes"), groups[s_col].alias("vote_sum"),
        prior["region_n"], prior["region_sum"],
    )
    numerator = F.col("vote_sum") * F.col("region_n") + F.lit(m) * F.col("region_sum")
    denominator = (F.col("n_votes") + F.lit(m)) * F.col("region_n")
    return scored.select(
        "group_id",
        "lang",
        "n_votes",
        mean_half_up_tenth(F.col("vote_sum"), F.col("n_votes")).alias("mean_vote"),
        (numerator.cast("double") / denominator.cast("double")).alias("score"),
    )


def bayesian_scores(votes: DataFrame, supergroups: DataFrame, as_of=DEFAULT_AS_OF, m: int = 10, cutoff=None) -> DataFrame:
    """Bayesian rating v/(v+m)*R + m/(v+m)*C for eligible groups with at least ``m`` votes.

    Computed as (s*N + m*S) / ((v+m)*N) with one division, so equal scores tie
    exactly.
    """
    sums = vote_sums(votes, cutoff).join(eligible_groups(supergroups, as_of).select("group_id", "lang"), "group_id", "inner")
    return score_groups(sums, "n_votes", "vote_sum", m)


def votes_boards_at(votes: DataFrame, supergroups: DataFrame, as_of, cutoffs: dict[str, object], m: int = 10) -> dict[str, DataFrame]:
    """Votes boards at several vote-date cutoffs from one scan and one aggregate of the votes."""
    counted = votes.where(F.col("vote").isNotNull())
    aggs = []
    for name, cut in cutoffs.items():
        inside = F.col("vote_date") <= ts_lit(cut)
        aggs += [F.count_if(inside).alias(f"n_{name}"), F.sum(F.when(inside, F.col("vote").cast("long"))).alias(f"s_{name}")]
    sums = counted.groupBy("group_id").agg(*aggs).join(
        eligible_groups(supergroups, as_of).select("group_id", "lang"), "group_id", "inner"
    )
    out = {}
    for name in cutoffs:
        scores = score_groups(sums, f"n_{name}", f"s_{name}", m)
        out[name] = rank_desc(scores, "score", "lang").select("group_id", "lang", "n_votes", "mean_vote", "score", "rank")
    return out


def votes_leaderboard(votes: DataFrame, supergroups: DataFrame, as_of=DEFAULT_AS_OF, m: int = 10, cutoff=None) -> DataFrame:
    """Eligible groups ranked per region by unrounded Bayesian score, showing the rounded mean."""
    scores = bayesian_scores(votes, supergroups, as_of, m, cutoff)
    return rank_desc(scores, "score", "lang").select("group_id", "lang", "n_votes", "mean_vote", "score", "rank")


# ---------------------------------------------------------------- board views

def filter_board(board: DataFrame, region: str | None = "en", category=None) -> DataFrame:
    """Rows of a ranked board in one region and optional category; ranks keep their region-wide values."""
    out = board.where(F.col("lang") == F.lit(region)) if region is not None else board.where(F.col("lang").isNull())
    letter = menu_category(category)
    if letter is not None:
        out = out.where(F.col("category") == F.lit(letter))
    return out


def with_badges(board: DataFrame, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Add ``is_nsfw`` and ``is_new`` (joined less than 7 days before ``as_of``) without removing rows."""
    new_after = ts_lit(to_datetime(as_of) - dt.timedelta(days=7))
    return board.withColumns(
        {
            "is_nsfw": F.coalesce(F.col("nsfw"), F.lit(False)),
            "is_new": F.coalesce(F.col("joined_the_bot") > new_after, F.lit(False)),
        }
    )


def with_display_names(board: DataFrame, supergroups_ref: DataFrame) -> DataFrame:
    """Attach title and handle; groups without a profile keep NULL names."""
    return board.join(supergroups_ref.select("group_id", "title", "username"), "group_id", "left")


def board_positions(board: DataFrame, partition="lang", out: str = "position") -> DataFrame:
    """Display position per region: by rank, then group id."""
    return position(board, partition, [F.col("rank"), F.col("group_id")], out)


def paginate(board: DataFrame, page: int = 1, size: int = 10, partition="lang") -> DataFrame:
    """The requested page of each region's board; pages past the end clamp to the last page.

    Pages are cut by position (rank, then group id), not by rank. An empty
    board has no pages and returns no rows.
    """
    positioned = board_positions(board, partition)
    parts = [partition] if isinstance(partition, str) else list(partition)
    n_rows = F.count(F.lit(1)).over(Window.partitionBy(*parts))
    n_pages = F.ceil(n_rows / F.lit(size)).cast("int")
    effective = F.least(F.greatest(F.lit(page), F.lit(1)), F.col("n_pages"))
    return (
        positioned.withColumn("n_pages", n_pages)
        .withColumn("page", effective.cast("int"))
        .where(F.ceil(F.col("position") / F.lit(size)) == F.col("page"))
        .withColumn("position", F.col("position").cast("int"))
    )


def board_page(
    messages: DataFrame,
    supergroups: DataFrame,
    supergroups_ref: DataFrame,
    as_of=DEFAULT_AS_OF,
    region: str | None = "en",
    category=None,
    page: int = 1,
    size: int = 10,
) -> DataFrame:
    """One page of the messages board as a user requests it: rank region-wide, filter, then page."""
    board = messages_board_detail(messages, supergroups, as_of)
    filtered = filter_board(board, region, category)
    paged = paginate(filtered, page, size)
    badged = with_badges(paged, as_of)
    named = with_display_names(badged, supergroups_ref)
    return named.select("group_id", "rank", "position", "n_messages", "is_nsfw", "is_new", "title", "username")


def group_growth_board(members: DataFrame, supergroups: DataFrame, as_of=DEFAULT_AS_OF, days: int = 7) -> DataFrame:
    """Eligible groups ranked per region by member growth over the last ``days`` days.

    Growth is the latest snapshot at or before ``as_of`` minus the latest at or
    before ``as_of - days``; both come from one aggregate over the snapshot
    history, and groups need both snapshots.
    """
    before = to_datetime(as_of) - dt.timedelta(days=days)
    valid = members.where(
        F.col("group_id").isNotNull() & F.col("amount").isNotNull() & F.col("updated_date").isNotNull()
        & (F.col("updated_date") <= ts_lit(as_of))
    )
    snap = F.struct("updated_date", "amount")
    both = valid.groupBy("group_id").agg(
        F.max(snap).alias("_n"), F.max(F.when(F.col("updated_date") <= ts_lit(before), snap)).alias("_o")
    ).where(F.col("_o").isNotNull())
    growth = both.select(
        "group_id", F.col("_n.amount").alias("members_now"), F.col("_o.amount").alias("members_before"),
        (F.col("_n.amount") - F.col("_o.amount")).alias("growth"),
    )
    board = growth.join(eligible_groups(supergroups, as_of).select("group_id", "lang"), "group_id", "inner")
    return rank_desc(board, "growth", "lang").select("group_id", "lang", "members_now", "members_before", "growth", "rank")
