"""Index of the jobs by name, and the reference SQL kept beside some of them.

A job with a ``sql/<name>.sql`` file has a DuckDB statement that states what
it returns at its default parameters, over views named after the tables.
"""

from __future__ import annotations

import os

from chatrank.plans import boards, publish, tables_jobs

SQL_DIR = os.path.join(os.path.dirname(__file__), "sql")

JOBS = {
    "eligible_groups": boards.eligible_groups,
    "in_period": boards.in_period,
    "group_message_counts": boards.group_message_counts,
    "group_active_users": boards.group_active_users,
    "group_user_period_counts": boards.group_user_period_counts,
    "user_activity_totals": boards.user_activity_totals,
    "group_vote_stats": boards.group_vote_stats,
    "region_vote_prior": boards.region_vote_prior,
    "bayesian_scores": boards.bayesian_scores,
    "messages_leaderboard": boards.messages_leaderboard,
    "members_as_of": boards.members_as_of,
    "members_leaderboard": boards.members_leaderboard,
    "votes_leaderboard": boards.votes_leaderboard,
    "active_users_leaderboard": boards.active_users_leaderboard,
    "active_users_leaderboard_approx": boards.active_users_leaderboard_approx,
    "region_active_users_approx": boards.region_active_users_approx,
    "filter_board": boards.filter_board,
    "with_badges": boards.with_badges,
    "with_display_names": boards.with_display_names,
    "paginate": boards.paginate,
    "board_page": boards.board_page,
    "group_digest_recipients": boards.group_digest_recipients,
    "group_census": boards.group_census,
    "user_census": boards.user_census,
    "group_growth_board": boards.group_growth_board,
    "user_week_stats": publish.user_week_stats,
    "load_tables": tables_jobs.load_tables,
    "route_updates": tables_jobs.route_updates,
    "reject_banned_joins": tables_jobs.reject_banned_joins,
    "append_messages": publish.append_messages,
    "resolve_usernames": tables_jobs.resolve_usernames,
    "vote_status_by_username": tables_jobs.vote_status_by_username,
    "vote_status_by_id": tables_jobs.vote_status_by_id,
    "lookup_entities": tables_jobs.lookup_entities,
    "first_time_users": tables_jobs.first_time_users,
    "inactive_groups": tables_jobs.inactive_groups,
    "groups_due_for_poll": tables_jobs.groups_due_for_poll,
    "assign_user_language": tables_jobs.assign_user_language,
    "upsert_groups": tables_jobs.upsert_groups,
    "upsert_group_profiles": tables_jobs.upsert_group_profiles,
    "refresh_group_profiles": tables_jobs.refresh_group_profiles,
    "upsert_user_profiles": tables_jobs.upsert_user_profiles,
    "upsert_users": tables_jobs.upsert_users,
    "upsert_votes": tables_jobs.upsert_votes,
    "vote_event_outcomes": tables_jobs.vote_event_outcomes,
    "apply_group_settings": tables_jobs.apply_group_settings,
    "apply_user_settings": tables_jobs.apply_user_settings,
    "apply_bans": tables_jobs.apply_bans,
    "retained_members": tables_jobs.retained_members,
    "mark_unreachable": publish.mark_unreachable,
    "apply_retention": publish.apply_retention,
    "log_member_counts": publish.log_member_counts,
    "publish_leaderboards": publish.publish_leaderboards,
    "replay_group_state": tables_jobs.replay_group_state,
    "replay_user_state": tables_jobs.replay_user_state,
    "group_rank_profile": publish.group_rank_profile,
    "dropped_from_rankings": publish.dropped_from_rankings,
    "render_leaderboard_pages": publish.render_leaderboard_pages,
    "render_status_cards": publish.render_status_cards,
    "send_group_digests": publish.send_group_digests,
    "send_user_digests": publish.send_user_digests,
}


def reference_sql(name: str) -> str | None:
    """The reference SQL of a job, or None when the job has none."""
    path = os.path.join(SQL_DIR, f"{name}.sql")
    if not os.path.exists(path):
        return None
    with open(path) as f:
        return f.read()


def sql_checked() -> list[str]:
    """Names of jobs that have reference SQL."""
    return [n for n in JOBS if os.path.exists(os.path.join(SQL_DIR, f"{n}.sql"))]
