"""Current groups and users from all feeds as one history.

The feeds are read in the order in which things happened: by time, then by
feed (updates, setting changes, bans, call outcomes), then by ``seq``. Every
event changes the row as it stands at that moment. For each column only the
last event that touches it matters, and events before the row exists count for
nothing, so a history comes down to one aggregate for each feed: the largest
and smallest places of the events per key. No task goes through the history of
a busy group or user, and replaying it in consecutive pieces gives the same rows.

The one event that depends on an earlier one is the bot's return to a group: it
is refused while a ban lasts. Each return is matched to the ban it falls under.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chatrank.functions.text import display_language
from chatrank.operators import maintenance, routing
from chatrank.sources import schemas
from chatrank.sources.tables import distinct_events

#: The order of feeds whose events have the same time.
UPDATES, SETTINGS, BANS, OUTCOMES = range(4)


def place(feed: int) -> Column:
    """Where an event stands in the history; places of all feeds compare with each other."""
    return F.struct(F.col("ts"), F.lit(feed).alias("feed"), F.col("seq"))


def last(condition: Column, feed: int, *values: str) -> Column:
    """The place ``at`` and the values of the last event for which the condition holds."""
    return F.max(F.when(condition, F.struct(place(feed).alias("at"), *values)))


def _settings(changes: DataFrame, key: str, fields: tuple[str, ...], table) -> DataFrame:
    """The last readable choice of every setting, as ``_<field>`` with ``at`` and ``value``."""
    flags = [f for f in fields if table[f].dataType.simpleString() == "boolean"]
    readable = ~F.col("field").isin(*flags) | F.col("value").isin("true", "false")
    chosen = changes.where(F.col("field").isin(*fields) & readable)
    return chosen.groupBy(F.col("entity_id").alias(key)).agg(*[last(F.col("field") == f, SETTINGS, "value").alias(f"_{f}") for f in fields])


def _chosen(field: str, created: Column, otherwise: Column, table) -> Column:
    """A setting's last choice if the row existed when it was made, else the given value."""
    value = F.col(f"_{field}.value").cast(table[field].dataType)
    return F.when(F.col(f"_{field}.at") > created, value).otherwise(otherwise)


def refused_returns(returns: DataFrame, supergroups: DataFrame, ban_actions: DataFrame, created: DataFrame) -> DataFrame:
    """The updates that add the bot to a group whose ban, as it stood then, had not ended.

    ``created`` has the place of the first update of every group without a row.
    Each ban or unban holds until the next one of its group; before the first
    one holds what the table says.
    """
    actions = ban_actions.join(created, "group_id", "left").where(F.col("created").isNull() | (place(BANS) > F.col("created")))
    until = F.when(F.col("action") == "ban", F.col("ts") + F.make_dt_interval(days=F.col("days")))
    start = F.lit(None).cast(actions.select(place(BANS).alias("p")).schema["p"].dataType)
    spans = actions.select("group_id", place(BANS).alias("start"), until.alias("until")).unionByName(
        supergroups.select("group_id", start.alias("start"), F.col("banned_until").alias("until"))
    )
    following = F.lead("start").over(Window.partitionBy("group_id").orderBy(F.col("start").asc_nulls_first()))  # a group's bans
    spans = spans.withColumn("end", following).where("until IS NOT NULL")
    at = place(UPDATES)
    holds = (F.col("start").isNull() | (at > F.col("start"))) & (F.col("end").isNull() | (at < F.col("end")))
    asked = returns.select(F.col("chat_id").alias("group_id"), "ts", "seq")
    return asked.join(spans, "group_id").where(holds & (F.col("until") >= F.col("ts"))).select("seq")


def replay_group_state(
    supergroups: DataFrame, updates: DataFrame, setting_changes: DataFrame, ban_actions: DataFrame, chat_outcomes: DataFrame,
    bot_id: int = routing.BOT_ID,
) -> DataFrame:
    """The groups table after the last event of all feeds.

    Updates with a handle create a group or refresh it and show the bot inside.
    The bot is out after an update without a handle, a refused return, a ban,
    or a call that was refused. An unban only lifts the ban.
    """
    inside = distinct_events(updates).where("chat_type = 'supergroup'")
    named = F.coalesce(F.col("chat_username") != "", F.lit(False))
    adds_bot = F.coalesce(F.array_contains("new_member_ids", F.lit(bot_id)), F.lit(False))
    first = inside.where(named).groupBy(F.col("chat_id").alias("group_id")).agg(F.min(place(UPDATES)).alias("created"))
    created = first.join(supergroups.select("group_id"), "group_id", "left_anti")
    refused = refused_returns(inside.where(named & adds_bot), supergroups, ban_actions, created).withColumn("_refused", F.lit(True))
    marked = inside.join(refused, "seq", "left").withColumn("_seen", named & F.col("_refused").isNull())
    seen = marked.groupBy(F.col("chat_id").alias("group_id")).agg(
        last(F.col("_seen"), UPDATES).alias("_in"), last(~F.col("_seen"), UPDATES).alias("_out"),
        F.min(F.when(F.col("_seen"), place(UPDATES))).alias("_first"),
    )
    bans = ban_actions.groupBy("group_id").agg(
        last(F.lit(True), BANS, "action", "days", "reason").alias("_act"), last(F.col("action") == "ban", BANS).alias("_ban")
    )
    lost = ((F.col("source") == "poll") & F.col("status").isin("unauthorized", "not_found")) | (
        (F.col("source") == "group_digest") & (F.col("status") == "unauthorized")
    )
    calls = chat_outcomes.where(lost).groupBy(F.col("entity_id").alias("group_id")).agg(last(F.lit(True), OUTCOMES).alias("_lost"))
    settings = _settings(setting_changes.where("entity_id < 0"), "group_id", maintenance.GROUP_SETTINGS, schemas.SUPERGROUPS)

    whole = supergroups.withColumn("_known", F.lit(True)).join(seen, "group_id", "full")
    whole = whole.where("_known OR _first IS NOT NULL")
    for part in (bans, calls, settings):
        whole = whole.join(part, "group_id", "left")
    known = F.col("_known").isNotNull()
    # Every place is after the start of a stored group.
    start = F.when(~known, F.col("_first"))
    begun = F.coalesce(start, F.struct(F.lit("0001-01-01").cast("timestamp").alias("ts"), F.lit(0).alias("feed"), F.lit(0).cast("long").alias("seq")))
    acted = F.col("_act.at") > begun
    banned = F.col("_act.action") == "ban"
    end = F.col("_act.at.ts") + F.make_dt_interval(days=F.col("_act.days"))
    out = F.greatest("_out.at", "_ban.at", "_lost.at")
    came = F.col("_in.at")
    new = {
        "joined_the_bot": F.when(known, F.col("joined_the_bot")).otherwise(F.col("_first.ts")),
        "last_date": F.coalesce(came["ts"], F.col("last_date")),
        "bot_inside": F.when(out.isNotNull() & (came.isNull() | (out > came)), F.lit(False)).when(came.isNotNull(), F.lit(True))
        .otherwise(F.col("bot_inside")),
        "banned_on": F.when(acted, F.when(banned, F.col("_act.at.ts"))).otherwise(F.col("banned_on")),
        "banned_until": F.when(acted, F.when(banned, end)).otherwise(F.col("banned_until")),
        "ban_reason": F.when(acted, F.when(banned, F.col("_act.reason"))).otherwise(F.col("ban_reason")),
        "nsfw": F.when(known, F.col("nsfw")).otherwise(F.lit(False)),
        "weekly_digest": F.when(known, F.col("weekly_digest")).otherwise(F.lit(True)),
    }
    for field in maintenance.GROUP_SETTINGS:
        new[field] = _chosen(field, begun, new.get(field, F.col(field)), schemas.SUPERGROUPS)
    return whole.select(*[new.get(c, F.col(c)).alias(c) for c in maintenance.GROUP_COLUMNS])


def replay_user_state(users: DataFrame, updates: DataFrame, setting_changes: DataFrame, chat_outcomes: DataFrame) -> DataFrame:
    """The users table after the last private message, menu choice and refused digest.

    A private message creates a user or refreshes it and shows that the bot is
    not blocked; a refused digest shows that it is.
    """
    private = distinct_events(updates).where("chat_type = 'private' AND user_id IS NOT NULL")
    wrote = private.groupBy("user_id").agg(
        F.min(F.struct(place(UPDATES).alias("at"), "language_code")).alias("_first"),
        last(F.lit(True), UPDATES).alias("_last"),
        last(F.col("language_code").isNotNull(), UPDATES, "language_code").alias("_tag"),
    )
    blocked = chat_outcomes.where("source = 'user_digest' AND status = 'blocked'")
    blocked = blocked.groupBy(F.col("entity_id").alias("user_id")).agg(last(F.lit(True), OUTCOMES).alias("_blocked"))
    settings = _settings(setting_changes.where("entity_id > 0"), "user_id", maintenance.USER_SETTINGS, schemas.USERS)
    whole = users.withColumn("_known", F.lit(True)).join(wrote, "user_id", "full")
    whole = whole.join(blocked, "user_id", "left").join(settings, "user_id", "left")
    known = F.col("_known").isNotNull()
    begun = F.when(~known, F.col("_first.at")).otherwise(
        F.struct(F.lit("0001-01-01").cast("timestamp").alias("ts"), F.lit(0).alias("feed"), F.lit(0).cast("long").alias("seq"))
    )
    guessed = display_language(F.col("_first.language_code"))
    wrote_last, refused_last = F.col("_last.at"), F.col("_blocked.at")
    new = {
        "lang": F.when(known, F.col("lang")).otherwise(guessed),
        "region": F.when(known, F.col("region")).otherwise(guessed),
        "tg_lang": F.coalesce("_tag.language_code", "tg_lang"),
        "bot_blocked": F.when(refused_last.isNotNull() & (wrote_last.isNull() | (refused_last > wrote_last)), F.lit(True))
        .when(wrote_last.isNotNull(), F.lit(False)).otherwise(F.col("bot_blocked")),
        "weekly_own_digest": F.when(known, F.col("weekly_own_digest")).otherwise(F.lit(True)),
        "message_date": F.coalesce(wrote_last["ts"], F.col("message_date")),
        "registered_at": F.when(known, F.col("registered_at")).otherwise(F.col("_first.at.ts")),
    }
    for field in maintenance.USER_SETTINGS:
        new[field] = _chosen(field, begun, new[field], schemas.USERS)
    return whole.select(*[new.get(c, F.col(c)).alias(c) for c in maintenance.USER_COLUMNS])
