"""Write paths: reruns do not duplicate, pages cover boards exactly once, chunks rebuild texts."""

import os

from pyspark.sql import functions as F

from chatrank.operators import render
from chatrank.plans import publish
from chatrank.sources import sinks
from chatrank.sources.tables import Tables


def test_outbox_rerun_replaces(spark, sf0001, tmp_path):
    root = str(tmp_path)
    first = publish.send_group_digests(spark, sf0001, root=root).count()
    again = publish.send_group_digests(spark, sf0001, root=root)
    assert again.count() == first
    assert again.select("group_id").distinct().count() == first


def test_user_digest_chunks_rebuild_text(spark, sf0001, tmp_path):
    rows = publish.send_user_digests(spark, sf0001, chunk=40, root=str(tmp_path)).collect()
    assert rows
    by_user = {}
    for r in rows:
        assert 0 < len(r.text) <= 40
        by_user.setdefault(r.user_id, []).append((r.chunk, r.text))
    for parts in by_user.values():
        chunks = sorted(parts)
        assert [c for c, _ in chunks] == list(range(1, len(chunks) + 1))
        assert all(len(t) == 40 for _, t in chunks[:-1])


def test_append_rerun_appends_nothing(spark, sf0001, tmp_path):
    root = str(tmp_path)
    first = publish.append_messages(spark, sf0001, root=root).count()
    assert first > 0
    assert publish.append_messages(spark, sf0001, root=root).count() == 0
    stored = spark.read.parquet(os.path.join(root, "messages"))
    assert stored.count() == first
    assert stored.select("msg_id", "group_id").distinct().count() == first


def test_snapshots_are_versioned(spark, sf0001, tmp_path):
    root = str(tmp_path)
    a = publish.publish_leaderboards(spark, sf0001, root=root)
    b = publish.publish_leaderboards(spark, sf0001, root=root)
    assert {tuple(r) for r in a.collect()} == {tuple(r) for r in b.collect()}
    latest = sinks.latest_snapshot_path(spark, root, "leaderboards")
    manifest = spark.read.parquet(os.path.join(root, "leaderboards", sinks.MANIFEST))
    assert manifest.count() == 2 and latest in {r.path for r in manifest.collect()}


def test_every_published_group_on_one_page(spark, sf001):
    pages = publish.render_leaderboard_pages(spark, sf001).collect()
    from chatrank.operators import profiles
    from chatrank.sources.tables import Tables

    t = Tables(spark, sf001)
    rows = profiles.leaderboard_rows(t.messages, t.members, t.votes, t.supergroups, t.supergroups_ref).groupBy(
        "board", "lang").agg(F.count(F.lit(1)).alias("n")).collect()
    lines = {}
    for p in pages:
        lines[(p.board, p.lang)] = lines.get((p.board, p.lang), 0) + len(p.text.split("\n")) - 1
        assert 1 <= p.page <= p.n_pages
    assert {(r.board, r.lang): r.n for r in rows} == lines


def test_rank_profile_reports_dropped_groups(spark, sf0001, tmp_path):
    root = str(tmp_path)
    early = publish.group_rank_profile(spark, sf0001, as_of="2025-02-09 12:00:00", root=root)
    late = publish.group_rank_profile(spark, sf0001, as_of="2025-02-16 12:00:00", root=root)
    dropped = sinks.read_latest_snapshot(spark, root, "rank_profile_dropped")
    want = {r.group_id for r in early.collect()} - {r.group_id for r in late.collect()}
    assert {r.group_id for r in dropped.collect()} == want
    assert "as_of=2025-02-16T12-00-00" in sinks.latest_snapshot_path(spark, root, "rank_profile")


def test_outbox_rerun_without_rows_leaves_none(spark, tmp_path):
    root, schema = str(tmp_path), "group_id long, text string"
    assert sinks.read_outbox(spark, root, "notes", "2025-02-09", schema).count() == 0
    sinks.write_outbox(spark.createDataFrame([(1, "a"), (2, "b")], schema), root, "notes", "2025-02-09")
    sinks.write_outbox(spark.createDataFrame([(3, "c")], schema), root, "notes", "2025-02-16")
    assert sinks.write_outbox(spark.createDataFrame([], schema), root, "notes", "2025-02-09").count() == 0
    assert sinks.read_outbox(spark, root, "notes", "2025-02-09", schema).count() == 0
    assert sinks.read_outbox(spark, root, "notes", "2025-02-16", schema).count() == 1


def test_pages_show_badges_and_the_time_of_the_data(spark):
    row = "SELECT 'messages' board, '{lang}' lang, {g}L group_id, {g} rank, 5.0D value, 0D mean_vote, 0L n_votes, 'Cats' title, " \
          "TIMESTAMP'2025-02-09 12:00:00' computed_at, {new} is_new, {adult} is_nsfw"
    parts = [row.format(lang="en", g=1, new=True, adult=True), row.format(lang="en", g=2, new=False, adult=False),
             row.format(lang="it", g=1, new=True, adult=False)]
    pages = {r.lang: r.text.split("\n") for r in render.render_leaderboard_pages(spark.sql(" UNION ALL ".join(parts))).collect()}
    assert "as of 2025-02-09 12:00 UTC" in pages["en"][0] and "dati del 2025-02-09 12:00 UTC" in pages["it"][0]
    assert pages["en"][1].endswith(", new, adult") and pages["en"][2] == "2. Cats - 5" and pages["it"][1].endswith(", nuovo")


def test_status_cards_cover_everyone(spark, sf0001):
    t = Tables(spark, sf0001)
    cards = publish.render_status_cards(spark, sf0001).collect()
    assert all(r.text for r in cards)
    kinds = {k: [r for r in cards if r.card == k] for k in ("group_rank", "user_summary", "vote_status")}
    assert [len(v) for v in kinds.values()] == [t.supergroups.count(), t.users.count(), t.votes.count()]
    stats = {r.user_id: r for r in publish.user_week_stats(spark, sf0001).collect()}
    assert stats
    for card in kinds["user_summary"]:
        lines = card.text.split("\n")
        assert len(lines) == (2 + len(stats[card.entity_id].groups) if card.entity_id in stats else 2)


def test_a_cancelled_vote_has_a_card(spark, sf0001):
    t = Tables(spark, sf0001)
    votes = spark.createDataFrame([(7, -5, None, None)], t.votes.schema)
    profile, stats = publish.group_rank_profile(spark, sf0001), publish.user_week_stats(spark, sf0001)
    cards = render.status_cards(profile, t.supergroups, t.supergroups_ref, stats, t.users, votes)
    assert [r.text for r in cards.where("card = 'vote_status'").collect()] == ["-5: no vote yet"]
