"""Hand-checked cases for the semantic rules, on small tables built here."""

import datetime as dt

from pyspark.sql import functions as F

from chatrank.operators import boards, digests, maintenance, moderation
from chatrank.sources import schemas

T0 = dt.datetime(2025, 2, 9, 12, 0, 0)
AS_OF = "2025-02-09 12:00:00"


def ts(seconds=0, base=T0):
    return base + dt.timedelta(seconds=seconds)


def frame(spark, schema, rows):
    return spark.createDataFrame([tuple(r) for r in rows], schema)


def group(gid, lang="en", bot_inside=True, banned_until=None, category=None, nsfw=False, joined=None, weekly=True, last=None):
    return (gid, lang, nsfw, weekly, joined, None, banned_until, None, bot_inside, last, category)


def test_ties_share_rank_and_leave_gap(spark):
    msgs = [(i, -1, 1, ts(-60)) for i in range(5)] + [(10 + i, -2, 1, ts(-60)) for i in range(5)] + [
        (20 + i, -3, 1, ts(-60)) for i in range(3)
    ]
    sg = [group(-1), group(-2), group(-3)]
    board = boards.messages_leaderboard(frame(spark, schemas.MESSAGES, msgs), frame(spark, schemas.SUPERGROUPS, sg), AS_OF)
    got = {r.group_id: r.rank for r in board.collect()}
    assert got == {-1: 1, -2: 1, -3: 3}


def test_category_filter_keeps_region_ranks(spark):
    msgs = [(i, -1, 1, ts(-60)) for i in range(3)] + [(10 + i, -2, 1, ts(-60)) for i in range(2)] + [(20, -3, 1, ts(-60))]
    sg = [group(-1, category="a"), group(-2, category="b"), group(-3, category="a")]
    board = boards.messages_board_detail(frame(spark, schemas.MESSAGES, msgs), frame(spark, schemas.SUPERGROUPS, sg), AS_OF)
    assert sorted(r.rank for r in boards.filter_board(board, "en", "a").collect()) == [1, 3]
    # position 8 in the menu order is the letter 'a'
    assert sorted(r.rank for r in boards.filter_board(board, "en", 8).collect()) == [1, 3]


def test_ban_edge(spark):
    sg = [group(-1), group(-2, banned_until=ts(-1)), group(-3, banned_until=ts(0)), group(-4, bot_inside=None)]
    got = {r.group_id for r in boards.eligible_groups(frame(spark, schemas.SUPERGROUPS, sg), AS_OF).collect()}
    assert got == {-1, -2}


def test_week_and_period_edges(spark):
    monday = dt.datetime(2025, 2, 3)
    msgs = [(1, -1, 1, monday), (2, -1, 1, monday + dt.timedelta(seconds=1)),
            (3, -2, 1, ts(-7 * 86400)), (4, -2, 1, ts(-14 * 86400))]
    df = frame(spark, schemas.MESSAGES, msgs)
    from chatrank.operators import activity

    rows = {r.msg_id: r for r in activity.label_periods(df, AS_OF).collect()}
    assert not rows[1].in_week and rows[2].in_week
    assert rows[3].in_prior and not rows[3].in_trailing
    assert rows[4].in_prior and not rows[4].in_trailing


def _votes(gid, count, total, start_user=1):
    base, extra = divmod(total, count)
    out = []
    for i in range(count):
        out.append((start_user + i, gid, base + (1 if i < extra else 0), ts(-86400)))
    return out


def test_bayesian_prior_and_scores(spark):
    v = _votes(-1, 10, 50) + _votes(-2, 40, 180) + _votes(-3, 9, 45) + _votes(-4, 20, 47)
    sg = [group(-1), group(-2), group(-3), group(-4)]
    votes, sgs = frame(spark, schemas.VOTES, v), frame(spark, schemas.SUPERGROUPS, sg)
    prior = boards.region_vote_prior(votes, sgs, AS_OF).collect()[0]
    assert (prior.n_votes, prior.vote_sum) == (79, 322)
    scores = {r.group_id: r for r in boards.votes_leaderboard(votes, sgs, AS_OF).collect()}
    assert set(scores) == {-1, -2, -4}
    assert round(scores[-1].score, 6) == 4.537975
    assert round(scores[-2].score, 6) == 4.415190
    assert round(scores[-4].score, 6) == 2.925316
    assert scores[-4].mean_vote == 2.4
    assert [scores[g].rank for g in (-1, -2, -4)] == [1, 2, 3]


def test_null_region_scores_null_and_ranks_one(spark):
    v = _votes(-1, 10, 30) + _votes(-2, 10, 40, start_user=100)
    sg = [group(-1, lang=None), group(-2, lang=None)]
    rows = boards.votes_leaderboard(frame(spark, schemas.VOTES, v), frame(spark, schemas.SUPERGROUPS, sg), AS_OF).collect()
    assert [(r.score, r.rank) for r in rows] == [(None, 1), (None, 1)]


def test_percent_change(spark):
    msgs = []
    n = 0
    for gid, old, new in [(-1, 0, 5), (-2, 8, 6), (-3, 32, 33), (-4, 40, 41)]:
        for _ in range(old):
            n += 1
            msgs.append((n, gid, 1, ts(-10 * 86400)))
        for _ in range(new):
            n += 1
            msgs.append((n, gid, 1, ts(-86400)))
    got = {r.group_id: r.pct for r in digests.period_change(frame(spark, schemas.MESSAGES, msgs), AS_OF).collect()}
    assert got == {-1: None, -2: -25.0, -3: 3.12, -4: 2.5}


def test_paging_clamps_and_empty_board(spark):
    rows = [(-i, "en", 100 - i, i) for i in range(1, 24)]
    board = spark.createDataFrame(rows, "group_id long, lang string, n_messages long, rank int")
    page = boards.paginate(board, page=9).collect()
    assert {r.page for r in page} == {3} and len(page) == 3 and {r.n_pages for r in page} == {3}
    empty = spark.createDataFrame([], "group_id long, lang string, n_messages long, rank int")
    assert boards.paginate(empty, page=1).count() == 0


def test_silent_subscribed_group_has_zeroes(spark):
    sg = [group(-1, last=ts(-86400))]
    out = digests.group_weekly_digest(
        frame(spark, schemas.MESSAGES, []), frame(spark, schemas.MEMBERS, []), frame(spark, schemas.VOTES, []),
        frame(spark, schemas.SUPERGROUPS, sg), AS_OF,
    ).collect()[0]
    assert out.msgs_new == 0 and out.msgs_rank_new == 0 and out.msgs_pct is None and out.members_pct is None


def _flood(spark, seconds, rules):
    base = dt.datetime(2025, 2, 9, 0, 0, 0)
    msgs = [(i + 1, -1, 1, base + dt.timedelta(seconds=s)) for i, s in enumerate(seconds)]
    kept = moderation.flood_filter_chain(frame(spark, schemas.MESSAGES, msgs), rules).collect()
    return sorted(int((r.message_date - base).total_seconds()) for r in kept)


def test_flood_rules(spark):
    assert _flood(spark, [0, 1, 2, 11, 12], [(3, 10)]) == [11, 12]
    assert _flood(spark, [0, 1, 2], [(1, 10)]) == [0]
    assert _flood(spark, [0, 1, 2, 3, 4, 20], [(3, 10), (5, 60)]) == [20]
    assert _flood(spark, [0, 1, 2, 3, 4, 20], [(5, 60), (3, 10)]) == []


def _updates(rows):
    """rows of (seq, seconds, chat_id, chat_type, user_id, command, command_arg)"""
    base = dt.datetime(2025, 2, 9, 0, 0, 0)
    out = []
    for seq, s, chat, kind, user, cmd, arg in rows:
        out.append((seq, base + dt.timedelta(seconds=s), seq, chat, kind, "t", "h", user, None, None, None, None, cmd, arg, None))
    return out


def test_profile_merge_keeps_last_language(spark):
    base = dt.datetime(2025, 2, 9)
    ups = [
        (1, base, 1, -1, "supergroup", "t", "h", 7, "a", None, "x", "it", None, None, None),
        (2, base + dt.timedelta(seconds=5), 2, -1, "supergroup", "t", "h", 7, "a", None, None, None, None, None, None),
    ]
    out = maintenance.upsert_user_profiles(
        frame(spark, schemas.USERS_REF, []), frame(spark, schemas.UPDATES, ups), frame(spark, schemas.SUPERGROUPS, [])
    ).collect()[0]
    assert (out.username, out.tg_lang) == (None, "it")


def test_ban_then_unban(spark):
    sg = [group(-1)]
    acts = [(1, ts(0), -1, "ban", 7, "spam"), (2, ts(10), -1, "unban", None, None)]
    out = maintenance.apply_bans(frame(spark, schemas.SUPERGROUPS, sg), frame(spark, schemas.BAN_ACTIONS, acts)).collect()[0]
    assert (out.banned_on, out.banned_until, out.ban_reason, out.bot_inside) == (None, None, None, False)


def test_language_guess(spark):
    ref = [(1, None, None, None, "pt-BR", None), (2, None, None, None, "de", None), (3, None, None, None, "IT", None),
           (4, None, None, None, None, None)]
    got = {r.user_id: r.lang for r in maintenance.user_languages(frame(spark, schemas.USERS_REF, ref)).collect()}
    assert got == {1: "pt", 2: "en", 3: "en", 4: "en"}


def test_retention_cut(spark):
    assert maintenance.retention_cut("2024-03-31 10:00:00") == dt.datetime(2024, 2, 29, 10, 0)
    msgs = [(1, -1, 1, dt.datetime(2024, 2, 29, 9, 59, 59)), (2, -1, 1, dt.datetime(2024, 2, 29, 10, 0)), (3, -1, 1, None)]
    kept = maintenance.apply_retention(frame(spark, schemas.MESSAGES, msgs), "message_date", "2024-03-31 10:00:00")
    assert sorted(r.msg_id for r in kept.collect()) == [2, 3]


def test_changed_vote_drops_out_of_old_value(spark):
    votes = [(i, -1, 3, ts(-30 * 86400)) for i in range(1, 10)] + [(10, -1, 2, ts(-10 * 86400))]
    events = [(1, 10, -1, 5, ts(-86400))]
    nxt = maintenance.upsert_votes(frame(spark, schemas.VOTES, votes), frame(spark, schemas.VOTE_EVENTS, events))
    row = [r for r in nxt.collect() if r.user_id == 10][0]
    assert row.vote == 5
    old = boards.group_vote_stats(nxt, m=10, cutoff=ts(-7 * 86400)).collect()
    assert old == []
    assert F is not None
