"""The write path and the live board give the batch results, however the feed is cut and whatever comes late."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from chatrank.operators import maintenance, moderation, routing
from chatrank.sources import schemas, sinks
from chatrank.sources.tables import Tables
from chatrank.streaming import ingest
from chatrank.streaming.board import LiveLeaderboard
from tests.test_plans import plan_text


def rows(df):
    found = [tuple(tuple(v) if isinstance(v, list) else v for v in r) for r in df.collect()]
    assert len(found) == len(set(found))
    return set(found)


def expected(t):
    """What one run of the batch operators over the whole feed gives."""
    cands = routing.message_candidates(t.updates, t.supergroups).select("msg_id", "group_id", "user_id", "message_date")
    groups = maintenance.reachability_by_latest(maintenance.upsert_groups(t.supergroups, t.updates), t.updates)
    return {
        "messages": rows(moderation.flood_filter_chain(cands).join(t.messages, ["msg_id", "group_id"], "left_anti")),
        "supergroups": rows(groups),
        "supergroups_ref": rows(maintenance.upsert_group_profiles(t.supergroups_ref, t.updates, t.supergroups)),
        "users": rows(maintenance.upsert_users(t.users, t.updates)),
        "users_ref": rows(maintenance.upsert_user_profiles(t.users_ref, t.updates, t.supergroups)),
    }


@pytest.fixture(scope="module")
def tables(spark, sf0001, tmp_path_factory):
    """The stored tables with an update feed in random order, so that many messages arrive late.

    Made-up additions: some messages come again 20 minutes earlier or later,
    and six messages of one sender within seconds lie far apart in the feed.
    """
    folder = str(tmp_path_factory.mktemp("tables"))
    for name in schemas.STORED:
        os.symlink(f"{sf0001}/{name}.parquet", f"{folder}/{name}.parquet")
    updates = Tables(spark, sf0001).updates.dropDuplicates(["seq"])
    shift = F.when(F.col("seq") % 2 == 0, F.expr("INTERVAL 20 MINUTES")).otherwise(F.expr("INTERVAL -20 MINUTES"))
    again = updates.where("seq % 7 = 0").withColumns({"seq": F.col("seq") + 10**9, "ts": F.col("ts") + shift})
    one = updates.where(routing.route(updates) == "group_message").limit(1).drop("seq", "msg_id", "ts")
    flood = one.crossJoin(spark.range(6).selectExpr("id + 2000000000 AS seq", "id + 900000000 AS msg_id"))
    flood = flood.withColumn("ts", F.timestamp_seconds(F.lit(1_739_200_000) + F.col("seq") % 6))
    feed = updates.unionByName(again).unionByName(flood).repartition(8, F.xxhash64("seq"))
    feed.write.parquet(folder + "/updates.parquet")
    return folder


@pytest.fixture(scope="module")
def whole(spark, tables):
    found = expected(Tables(spark, tables))
    assert not any(m[0] >= 900_000_000 for m in found["messages"])
    return found


def test_live_board_touches_only_the_weeks_of_a_batch(spark, tmp_path):
    monday = dt.datetime(2025, 1, 6)
    groups = [dict.fromkeys(schemas.SUPERGROUPS.fieldNames()) | {"group_id": -g, "lang": "en", "bot_inside": True} for g in (1, 2, 3)]
    groups = spark.createDataFrame([tuple(g.values()) for g in groups], schemas.SUPERGROUPS)
    handler = LiveLeaderboard(str(tmp_path), groups, "2025-02-10 00:00:00", sum_every=2)

    def send(batch_id, *messages):
        sent = [(i, g, 1, monday + dt.timedelta(days=d)) for i, (g, d) in enumerate(messages)]
        handler(spark.createDataFrame(sent, schemas.MESSAGES), batch_id)

    def files():
        return {os.path.join(at, f) for at, _, names in os.walk(handler.board) for f in names if f.endswith(".parquet")}

    send(0, (-1, 1), (-2, 1), (-2, 2), (-9, 1))
    first = files()
    send(1, (-1, 8), (-1, 9))
    assert first < files()
    send(2, (-1, 2), (-1, 3), (-3, 7))  # the next Monday at midnight still belongs to the week
    send(2, (-1, 2), (-1, 3), (-3, 7))
    send(3, (-1, 1))
    send(4, (-3, 2))
    send(5)
    found = {(r.week_start, r.group_id, r.n_messages, r["rank"]) for r in handler.result(spark).collect()}
    later = monday + dt.timedelta(days=7)
    assert found == {(monday, -1, 4, 1), (monday, -2, 2, 2), (monday, -3, 2, 2), (later, -1, 2, 1)}


@pytest.mark.parametrize("few", [10, 1_000_000])
def test_only_a_small_batch_broadcasts_its_keys(spark, sf0001, tmp_path, monkeypatch, few):
    plans, write = [], sinks.write_partitions

    def noted(df, *args):
        write(df, *args)
        plans.append(plan_text(df))

    monkeypatch.setattr(sinks, "write_partitions", noted)
    monkeypatch.setattr(ingest, "FEW_UPDATES", few, raising=False)
    t = Tables(spark, sf0001)
    handler = ingest.Ingest(str(tmp_path), {n: t[n] for n in schemas.STORED})
    for part in (0, 1):
        handler(t.updates.where(F.pmod("seq", F.lit(2)) == part), part)
    assert rows(handler.messages(spark)) == expected(t)["messages"]
    joined = [line for plan in plans for line in plan.splitlines() if "Join [msg_id" in line or "Join [group_id" in line]
    assert joined and any("BroadcastHashJoin" in line for line in joined) == (few > 10)
