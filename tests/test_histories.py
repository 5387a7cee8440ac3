"""Groups and users replayed from all feeds equal a model that goes through the events one by one."""

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from chatrank.operators import histories
from chatrank.operators.routing import BOT_ID
from chatrank.sources import schemas
from chatrank.sources.tables import Tables

FEEDS = ("updates", "setting_changes", "ban_actions", "chat_outcomes")
GROUP_FLAGS, USER_FLAGS = ("nsfw", "weekly_digest"), ("weekly_own_digest",)


def ordered(feeds):
    distinct = {u["seq"]: u for u in feeds["updates"]}
    events = [(u["ts"], 0, u["seq"], u) for u in distinct.values()]
    events += [(r["ts"], i, r["seq"], r) for i, name in enumerate(FEEDS) if i for r in feeds.get(name, [])]
    return sorted(events, key=lambda e: e[:3])


def choose(row, change, fields, flags):
    if row is None or change["field"] not in fields:
        return
    if change["field"] in flags:
        if change["value"] in ("true", "false"):
            row[change["field"]] = change["value"] == "true"
    else:
        row[change["field"]] = change["value"]


def group_model(groups, feeds):
    state = {g["group_id"]: dict(g) for g in groups}
    for ts, feed, _, e in ordered(feeds):
        if feed == 0 and e["chat_type"] == "supergroup":
            row = state.get(e["chat_id"])
            banned = row is not None and row["banned_until"] is not None and row["banned_until"] >= ts
            if not e["chat_username"] or (BOT_ID in (e["new_member_ids"] or []) and banned):
                if row is not None:
                    row["bot_inside"] = False
                continue
            if row is None:
                row = dict.fromkeys(schemas.SUPERGROUPS.fieldNames()) | {
                    "group_id": e["chat_id"], "joined_the_bot": ts, "nsfw": False, "weekly_digest": True}
                state[e["chat_id"]] = row
            row |= {"last_date": ts, "bot_inside": True}
        elif feed == 1 and e["entity_id"] < 0:
            choose(state.get(e["entity_id"]), e, ("category", "lang", *GROUP_FLAGS), GROUP_FLAGS)
        elif feed == 2 and (row := state.get(e["group_id"])) is not None:
            ban = e["action"] == "ban"
            until = ts + dt.timedelta(days=e["days"]) if ban and e["days"] is not None else None
            row |= {"banned_on": ts if ban else None, "banned_until": until, "ban_reason": e["reason"] if ban else None}
            if ban:
                row["bot_inside"] = False
        elif feed == 3 and (row := state.get(e["entity_id"])) is not None:
            if (e["source"], e["status"]) in (("poll", "unauthorized"), ("poll", "not_found"), ("group_digest", "unauthorized")):
                row["bot_inside"] = False
    return state


def user_model(users, feeds):
    state = {u["user_id"]: dict(u) for u in users}
    for ts, feed, _, e in ordered(feeds):
        if feed == 0 and e["chat_type"] == "private" and e["user_id"] is not None:
            row, tag = state.get(e["user_id"]), e["language_code"]
            if row is None:
                head = (tag or "").split("-")[0]
                guess = head if head in ("it", "en", "pt") else "en"
                row = dict.fromkeys(schemas.USERS.fieldNames()) | {
                    "user_id": e["user_id"], "lang": guess, "region": guess, "registered_at": ts, "weekly_own_digest": True}
                state[e["user_id"]] = row
            row |= {"bot_blocked": False, "message_date": ts, "tg_lang": tag or row["tg_lang"]}
        elif feed == 1 and e["entity_id"] > 0:
            choose(state.get(e["entity_id"]), e, ("lang", "region", *USER_FLAGS), USER_FLAGS)
        elif feed == 3 and e["source"] == "user_digest" and e["status"] == "blocked" and e["entity_id"] in state:
            state[e["entity_id"]]["bot_blocked"] = True
    return state


def plain(df):
    return [r.asDict() for r in df.collect()]


def made_up(seed, n=400):
    """Made-up feeds: few groups, users and times, so that every order of events occurs."""
    draw = random.Random(seed)
    when = lambda: dt.datetime(2025, 2, 9) + dt.timedelta(hours=draw.randrange(60))
    groups, people = [-i for i in range(1, 9)], list(range(1, 9))
    base = dict.fromkeys(schemas.UPDATES.fieldNames())
    updates = [
        base | {"seq": i, "ts": when(), "msg_id": i, "chat_id": draw.choice(groups), "chat_type": "supergroup",
                "chat_username": draw.choice(["name", "name", "name", "", None]), "user_id": draw.choice(people),
                "new_member_ids": draw.choice([None, [7], [BOT_ID], [BOT_ID, 7]])}
        if i % 2 else
        base | {"seq": i, "ts": when(), "msg_id": i, "chat_id": (u := draw.choice(people)), "chat_type": "private", "user_id": u,
                "language_code": draw.choice([None, "it-IT", "pt", "fr"])}
        for i in range(n // 8)
    ]
    settings = [
        {"seq": i, "ts": when(), "entity_id": draw.choice(groups + people), "field": f,
         "value": draw.choice(["true", "false", "odd"]) if f in GROUP_FLAGS + USER_FLAGS else draw.choice(["it", "a"])}
        for i in range(n // 8) for f in [draw.choice(["category", "lang", "region", *GROUP_FLAGS, *USER_FLAGS])]
    ]
    bans = [
        {"seq": i, "ts": when(), "group_id": draw.choice(groups), "action": draw.choice(["ban", "ban", "unban"]),
         "days": draw.choice([None, 0, 1, 3]), "reason": draw.choice([None, "", "spam"])}
        for i in range(n // 16)
    ]
    calls = [
        dict.fromkeys(schemas.ALL["chat_outcomes"].fieldNames()) | {
            "seq": i, "ts": when(), "entity_id": draw.choice(groups + people), "source": draw.choice(["poll", "group_digest", "user_digest"]),
            "status": draw.choice(["ok", "unauthorized", "not_found", "blocked"])}
        for i in range(n // 16)
    ]
    old = dt.datetime(2025, 1, 1)
    stored_groups = [
        dict.fromkeys(schemas.SUPERGROUPS.fieldNames()) | {
            "group_id": g, "bot_inside": draw.choice([True, False, None]), "banned_on": old, "last_date": old,
            "banned_until": draw.choice([None, old, dt.datetime(2025, 2, 10, 5)])}
        for g in groups[:4]
    ]
    stored_users = [
        dict.fromkeys(schemas.USERS.fieldNames()) | {"user_id": u, "lang": "it", "bot_blocked": draw.choice([True, False, None])} for u in people[:4]
    ]
    return stored_groups, stored_users, {"updates": updates, "setting_changes": settings, "ban_actions": bans, "chat_outcomes": calls}


def frame(spark, rows, schema):
    return spark.createDataFrame([tuple(r[c] for c in schema.fieldNames()) for r in rows], schema)


def replayed(groups, users, f):
    return (histories.replay_group_state(groups, *[f[n] for n in FEEDS]),
            histories.replay_user_state(users, f["updates"], f["setting_changes"], f["chat_outcomes"]))


def same(found, model):
    rows = plain(found)
    key = found.columns[0]
    assert len(rows) == len(model)
    for row in rows:
        assert row == model[row[key]]


@pytest.mark.parametrize("seed", range(4))
def test_any_order_of_events(spark, seed):
    groups, users, feeds = made_up(seed)
    frames = {n: frame(spark, feeds[n], schemas.ALL[n]) for n in FEEDS}
    base = frame(spark, groups, schemas.SUPERGROUPS), frame(spark, users, schemas.USERS)
    for found, model in zip(replayed(*base, frames), (group_model(groups, feeds), user_model(users, feeds)), strict=True):
        same(found, model)
    # in two consecutive pieces
    cut = F.lit(dt.datetime(2025, 2, 10, 3))
    for part in (F.col("ts") < cut, F.col("ts") >= cut):
        base = replayed(*base, {n: d.where(part) for n, d in frames.items()})
    same(base[0], group_model(groups, feeds))
    same(base[1], user_model(users, feeds))


@pytest.mark.parametrize("size", ["sf0.01", "odd"])
def test_whole_feeds(spark, data_root, size):
    t = Tables(spark, f"{data_root}/{size}")
    feeds = {n: plain(t[n]) for n in FEEDS}
    groups, users = replayed(t.supergroups, t.users, {n: t[n] for n in FEEDS})
    same(groups, group_model(plain(t.supergroups), feeds))
    same(users, user_model(plain(t.users), feeds))
