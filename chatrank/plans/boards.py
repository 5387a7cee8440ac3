"""Board jobs: read a table folder, run one board operator with its defaults.

Each function takes ``(spark, tables_dir, **params)`` and returns a lazy
DataFrame; nothing is collected.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from chatrank.functions.timeutil import DEFAULT_AS_OF
from chatrank.operators import activity, boards, groups
from chatrank.sources.tables import Tables


def eligible_groups(spark: SparkSession, tables_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Groups allowed on group boards at ``as_of``."""
    return groups.eligible_groups(Tables(spark, tables_dir).supergroups, as_of)


def in_period(spark: SparkSession, tables_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Stored messages labelled with the reporting periods they fall in."""
    return activity.label_periods(Tables(spark, tables_dir).messages, as_of)


def group_message_counts(spark: SparkSession, tables_dir: str, as_of=DEFAULT_AS_OF, period: str = "week") -> DataFrame:
    """Messages per group in a period."""
    return activity.group_message_counts(Tables(spark, tables_dir).messages, as_of, period)


def group_active_users(spark: SparkSession, tables_dir: str, as_of=DEFAULT_AS_OF, period: str = "trailing") -> DataFrame:
    """Distinct senders per group in a period."""
    return activity.group_active_users(Tables(spark, tables_dir).messages, as_of, period)


def group_user_period_counts(spark: SparkSession, tables_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Counts by group, sender and period, shared by the weekly reports."""
    return activity.group_user_period_counts(Tables(spark, tables_dir).messages, as_of)


def user_activity_totals(spark: SparkSession, tables_dir: str, as_of=DEFAULT_AS_OF, period: str = "week") -> DataFrame:
    """Messages and distinct groups per sender in a period."""
    return activity.user_activity_totals(Tables(spark, tables_dir).messages, as_of, period)


def group_vote_stats(spark: SparkSession, tables_dir: str, m: int = 10, cutoff=None) -> DataFrame:
    """Vote count, sum and rounded mean per group with at least ``m`` votes."""
    return boards.group_vote_stats(Tables(spark, tables_dir).votes, m, cutoff).select(
        "group_id", "n_votes", "vote_sum", "mean_vote"
    )


def region_vote_prior(spark: SparkSession, tables_dir: str, as_of=DEFAULT_AS_OF, m: int = 10, cutoff=None) -> DataFrame:
    """Per-region Bayesian prior over eligible groups."""
    t = Tables(spark, tables_dir)
    return boards.region_vote_prior(t.votes, t.supergroups, as_of, m, cutoff).select("lang", "n_votes", "vote_sum", "prior")


def bayesian_scores(spark: SparkSession, tables_dir: str, as_of=DEFAULT_AS_OF, m: int = 10, cutoff=None) -> DataFrame:
    """Bayesian score of each eligible group with at least ``m`` votes."""
    t = Tables(spark, tables_dir)
    return boards.bayesian_scores(t.votes, t.supergroups, as_of, m, cutoff)


def messages_leaderboard(spark: SparkSession, tables_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Eligible groups ranked per region by messages this calendar week."""
    t = Tables(spark, tables_dir)
    return boards.messages_leaderboard(t.messages, t.supergroups, as_of)


def members_as_of(spark: SparkSession, tables_dir: str, cutoff=DEFAULT_AS_OF) -> DataFrame:
    """Each group's latest member-count snapshot at or before ``cutoff``."""
    return boards.members_as_of(Tables(spark, tables_dir).members, cutoff)


def members_leaderboard(spark: SparkSession, tables_dir: str, as_of=DEFAULT_AS_OF, cutoff=None) -> DataFrame:
    """Eligible groups ranked per region by latest member count."""
    t = Tables(spark, tables_dir)
    return boards.members_leaderboard(t.members, t.supergroups, as_of, cutoff)


def votes_leaderboard(spark: SparkSession, tables_dir: str, as_of=DEFAULT_AS_OF, m: int = 10, cutoff=None) -> DataFrame:
    """Eligible groups ranked per region by Bayesian score."""
    t = Tables(spark, tables_dir)
    return boards.votes_leaderboard(t.votes, t.supergroups, as_of, m, cutoff)


def active_users_leaderboard(spark: SparkSession, tables_dir: str, as_of=DEFAULT_AS_OF, period: str = "trailing") -> DataFrame:
    """Eligible groups ranked per region by distinct senders."""
    t = Tables(spark, tables_dir)
    return boards.active_users_leaderboard(t.messages, t.supergroups, as_of, period)


def active_users_leaderboard_approx(spark: SparkSession, tables_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Eligible groups ranked per region by sketched distinct senders over the trailing week."""
    t = Tables(spark, tables_dir)
    return boards.active_users_leaderboard_approx(t.messages, t.supergroups, as_of)


def region_active_users_approx(spark: SparkSession, tables_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Sketched distinct senders per region over the trailing week."""
    t = Tables(spark, tables_dir)
    return boards.region_active_users_approx(t.messages, t.supergroups, as_of)


def filter_board(spark: SparkSession, tables_dir: str, as_of=DEFAULT_AS_OF, region: str = "en", category=None) -> DataFrame:
    """The messages board narrowed to a region and optional category."""
    t = Tables(spark, tables_dir)
    board = boards.messages_board_detail(t.messages, t.supergroups, as_of)
    return boards.filter_board(board, region, category).select("group_id", "lang", "category", "n_messages", "rank")


def with_badges(spark: SparkSession, tables_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """The messages board with adult and new-group badges."""
    t = Tables(spark, tables_dir)
    board = boards.messages_board_detail(t.messages, t.supergroups, as_of)
    return boards.with_badges(board, as_of).select("group_id", "n_messages", "rank", "is_nsfw", "is_new")


def with_display_names(spark: SparkSession, tables_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """The messages board with group titles and handles."""
    t = Tables(spark, tables_dir)
    board = boards.messages_leaderboard(t.messages, t.supergroups, as_of)
    return boards.with_display_names(board, t.supergroups_ref).select("group_id", "n_messages", "rank", "title", "username")


def paginate(spark: SparkSession, tables_dir: str, as_of=DEFAULT_AS_OF, page: int = 1, size: int = 10) -> DataFrame:
    """One page of each region's messages board."""
    t = Tables(spark, tables_dir)
    board = boards.messages_leaderboard(t.messages, t.supergroups, as_of)
    return boards.paginate(board, page, size).select("lang", "group_id", "n_messages", "rank", "position", "page", "n_pages")


def board_page(
    spark: SparkSession, tables_dir: str, as_of=DEFAULT_AS_OF, region: str = "en", category=None, page: int = 1, size: int = 10
) -> DataFrame:
    """One page of the messages board as a user requests it."""
    t = Tables(spark, tables_dir)
    return boards.board_page(t.messages, t.supergroups, t.supergroups_ref, as_of, region, category, page, size)


def group_digest_recipients(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups that receive the weekly digest."""
    return groups.group_digest_recipients(Tables(spark, tables_dir).supergroups)


def group_census(spark: SparkSession, tables_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Groups per region: all, bot inside, recently active."""
    return groups.group_census(Tables(spark, tables_dir).supergroups, as_of)


def user_census(spark: SparkSession, tables_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Private users per region: all, reachable, recently active."""
    return groups.user_census(Tables(spark, tables_dir).users, as_of)


def group_growth_board(spark: SparkSession, tables_dir: str, as_of=DEFAULT_AS_OF, days: int = 7) -> DataFrame:
    """Eligible groups ranked per region by member growth over the last week."""
    t = Tables(spark, tables_dir)
    return boards.group_growth_board(t.members, t.supergroups, as_of, days)
