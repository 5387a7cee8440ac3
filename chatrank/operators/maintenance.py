"""Table maintenance: each function takes (current table, changes) and returns the next table.

All follow one pattern: reduce the changes to one row per key with an
ordinary aggregate (``max``/``min`` of a struct led by the ordering columns,
which combines map-side), join that to the current table on the key, and
apply a rule per column. The result is a new snapshot; writers store it as a
new version and never overwrite the table being read.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from chatrank.functions.text import display_language
from chatrank.functions.timeutil import DEFAULT_AS_OF, minus_months, ts_lit
from chatrank.operators import routing
from chatrank.sources import schemas
from chatrank.sources.tables import distinct_events

GROUP_COLUMNS = schemas.SUPERGROUPS.fieldNames()
USER_COLUMNS = schemas.USERS.fieldNames()
GROUP_SETTINGS = ("category", "lang", "nsfw", "weekly_digest")
USER_SETTINGS = ("lang", "region", "weekly_own_digest")


# ---------------------------------------------------------------- groups

def upsert_groups(supergroups: DataFrame, updates: DataFrame, bot_id: int = routing.BOT_ID) -> DataFrame:
    """Insert newly seen groups and move last activity of known ones, from dimension updates."""
    dims = routing.dimension_updates(updates, supergroups, bot_id)
    seen = dims.groupBy(F.col("chat_id").alias("group_id")).agg(
        F.min("ts").alias("_first"), F.max("ts").alias("_last"), F.lit(True).alias("_seen")
    )
    cur = supergroups.withColumn("_known", F.lit(True))
    j = cur.join(seen, "group_id", "full")
    known = F.col("_known").isNotNull()
    seen_now = F.col("_seen").isNotNull()
    out = {
        "group_id": F.col("group_id"),
        "lang": F.col("lang"),
        "nsfw": F.when(known, F.col("nsfw")).otherwise(F.lit(False)),
        "weekly_digest": F.when(known, F.col("weekly_digest")).otherwise(F.lit(True)),
        "joined_the_bot": F.when(known, F.col("joined_the_bot")).otherwise(F.col("_first")),
        "banned_on": F.col("banned_on"),
        "banned_until": F.col("banned_until"),
        "ban_reason": F.col("ban_reason"),
        "bot_inside": F.when(seen_now, F.lit(True)).otherwise(F.col("bot_inside")),
        "last_date": F.when(seen_now, F.col("_last")).otherwise(F.col("last_date")),
        "category": F.col("category"),
    }
    return j.select(*[out[c].alias(c) for c in GROUP_COLUMNS])


def upsert_group_profiles(supergroups_ref: DataFrame, updates: DataFrame, supergroups: DataFrame, bot_id: int = routing.BOT_ID) -> DataFrame:
    """Latest title, handle and time per group from dimension updates replace the stored profile."""
    dims = routing.dimension_updates(updates, supergroups, bot_id)
    latest = dims.groupBy(F.col("chat_id").alias("group_id")).agg(
        F.max(F.struct("ts", "seq", "chat_title", "chat_username")).alias("_u")
    )
    j = supergroups_ref.join(latest, "group_id", "full")
    has = F.col("_u").isNotNull()
    return j.select(
        "group_id",
        F.when(has, F.col("_u.chat_title")).otherwise(F.col("title")).alias("title"),
        F.when(has, F.col("_u.chat_username")).otherwise(F.col("username")).alias("username"),
        F.when(has, F.col("_u.ts")).otherwise(F.col("message_date")).alias("message_date"),
    )


def latest_polls(chat_outcomes: DataFrame) -> DataFrame:
    """Latest successful member poll per group by (ts, seq)."""
    ok = chat_outcomes.where((F.col("source") == "poll") & (F.col("status") == "ok"))
    return ok.groupBy(F.col("entity_id").alias("group_id")).agg(
        F.max(F.struct("ts", "seq", "title", "username")).alias("_p")
    )


def refresh_group_profiles(supergroups_ref: DataFrame, chat_outcomes: DataFrame) -> DataFrame:
    """Titles from the latest ok poll (even NULL); handles only when the poll returned one."""
    polls = latest_polls(chat_outcomes)
    j = supergroups_ref.join(polls, "group_id", "full")
    has = F.col("_p").isNotNull()
    return j.select(
        "group_id",
        F.when(has, F.col("_p.title")).otherwise(F.col("title")).alias("title"),
        F.when(has, F.coalesce(F.col("_p.username"), F.col("username"))).otherwise(F.col("username")).alias("username"),
        F.col("message_date"),
    )


def member_snapshots(chat_outcomes: DataFrame) -> DataFrame:
    """One member-count snapshot per ok poll that returned an amount."""
    ok = chat_outcomes.where(
        (F.col("source") == "poll") & (F.col("status") == "ok") & F.col("amount").isNotNull()
    )
    return ok.select(F.col("entity_id").alias("group_id"), F.col("amount").cast("int"), F.col("ts").alias("updated_date"))


def _apply_settings(current: DataFrame, key: str, changes: DataFrame, fields: tuple[str, ...], schema) -> DataFrame:
    """Latest change per (entity, field) by (ts, seq) sets that column; unknown entities are ignored."""
    per_field = [
        F.max(F.when(F.col("field") == f, F.struct("ts", "seq", "value"))).alias(f"_{f}") for f in fields
    ]
    latest = changes.where(F.col("field").isin(*fields)).groupBy(F.col("entity_id").alias(key)).agg(*per_field)
    j = current.join(latest, key, "left")
    cols = []
    for name in schema.fieldNames():
        if name in fields:
            kind = schema[name].dataType.simpleString()
            value = F.col(f"_{name}.value")
            if kind == "boolean":
                parsed = F.when(value == "true", F.lit(True)).when(value == "false", F.lit(False))
                new = F.when(parsed.isNotNull(), parsed).otherwise(F.col(name))
            else:
                new = F.when(F.col(f"_{name}").isNotNull(), value).otherwise(F.col(name))
            cols.append(F.when(F.col(f"_{name}").isNotNull(), new).otherwise(F.col(name)).cast(kind).alias(name))
        else:
            cols.append(F.col(name))
    return j.select(*cols)


def apply_group_settings(supergroups: DataFrame, setting_changes: DataFrame) -> DataFrame:
    """Category, region, adult and digest choices made in group menus (entity ids below zero)."""
    return _apply_settings(
        supergroups, "group_id", setting_changes.where(F.col("entity_id") < 0), GROUP_SETTINGS, schemas.SUPERGROUPS
    )


def apply_user_settings(users: DataFrame, setting_changes: DataFrame) -> DataFrame:
    """Display language, region and digest choices made in private menus (entity ids above zero)."""
    return _apply_settings(users, "user_id", setting_changes.where(F.col("entity_id") > 0), USER_SETTINGS, schemas.USERS)


def apply_bans(supergroups: DataFrame, ban_actions: DataFrame) -> DataFrame:
    """The latest ban or unban per group decides the ban columns; any ban in the batch takes the bot out."""
    latest = ban_actions.groupBy("group_id").agg(
        F.max(F.struct("ts", "seq", "action", "days", "reason")).alias("_a"),
        F.max(F.when(F.col("action") == "ban", F.lit(True))).alias("_any_ban"),
    )
    j = supergroups.join(latest, "group_id", "left")
    is_ban = F.col("_a.action") == "ban"
    is_unban = F.col("_a.action") == "unban"
    until = F.col("_a.ts") + F.make_dt_interval(days=F.col("_a.days"))
    out = {
        "banned_on": F.when(is_ban, F.col("_a.ts")).when(is_unban, F.lit(None)).otherwise(F.col("banned_on")),
        "banned_until": F.when(is_ban, until).when(is_unban, F.lit(None)).otherwise(F.col("banned_until")),
        "ban_reason": F.when(is_ban, F.col("_a.reason")).when(is_unban, F.lit(None)).otherwise(F.col("ban_reason")),
        "bot_inside": F.when(F.col("_any_ban"), F.lit(False)).otherwise(F.col("bot_inside")),
    }
    return j.select(*[(out[c].cast(schemas.SUPERGROUPS[c].dataType) if c in out else F.col(c)).alias(c) for c in GROUP_COLUMNS])


# ---------------------------------------------------------------- reachability

def unreachable_ids(
    supergroups: DataFrame, users: DataFrame, chat_outcomes: DataFrame, updates: DataFrame, bot_id: int = routing.BOT_ID
) -> DataFrame:
    """Ids the bot can no longer reach that have a row: groups (kind 'group') and users (kind 'user')."""
    src, status = F.col("source"), F.col("status")
    group_outcomes = chat_outcomes.where(
        ((src == "poll") & status.isin("unauthorized", "not_found")) | ((src == "group_digest") & (status == "unauthorized"))
    ).select(F.col("entity_id").alias("id"))
    unsupported = routing.routed_updates(updates).where(F.col("route") == "unsupported").select(F.col("chat_id").alias("id"))
    rejected = routing.rejected_seqs(updates, supergroups, bot_id).select(F.col("chat_id").alias("id"))
    group_ids = group_outcomes.unionByName(unsupported).unionByName(rejected).distinct()
    groups = group_ids.join(supergroups.select(F.col("group_id").alias("id")), "id", "left_semi").withColumn("kind", F.lit("group"))
    user_ids = chat_outcomes.where((src == "user_digest") & (status == "blocked")).select(F.col("entity_id").alias("id")).distinct()
    users_marked = user_ids.join(users.select(F.col("user_id").alias("id")), "id", "left_semi").withColumn("kind", F.lit("user"))
    return groups.unionByName(users_marked)


def reachability_by_latest(supergroups: DataFrame, updates: DataFrame, bot_id: int = routing.BOT_ID) -> DataFrame:
    """Set ``bot_inside`` from each chat's latest event: false after an unsupported update or a
    rejected bot re-add, true after a dimension update (which the upsert applies)."""
    distinct = routing.routed_updates(updates)
    rejected = routing.rejected_seqs(updates, supergroups, bot_id).select("seq", F.lit(True).alias("_rej"))
    events = distinct.join(rejected, "seq", "left")
    marks = events.where((F.col("route") == "unsupported") | F.col("_rej").isNotNull())
    last_mark = marks.groupBy(F.col("chat_id").alias("group_id")).agg(F.max(F.struct("ts", "seq")).alias("_m"))
    dims = routing.dimension_updates(updates, supergroups, bot_id)
    last_dim = dims.groupBy(F.col("chat_id").alias("group_id")).agg(F.max(F.struct("ts", "seq")).alias("_d"))
    j = supergroups.join(last_mark, "group_id", "left").join(last_dim, "group_id", "left")
    out_now = F.col("_m").isNotNull() & (F.col("_d").isNull() | (F.col("_m") > F.col("_d")))
    return j.select(
        *[(F.when(out_now, F.lit(False)).otherwise(F.col(c)) if c == "bot_inside" else F.col(c)).alias(c) for c in GROUP_COLUMNS]
    )


def mark_groups_unreachable(supergroups: DataFrame, ids: DataFrame) -> DataFrame:
    """Next supergroups: ``bot_inside`` false for the marked group ids."""
    marked = ids.where(F.col("kind") == "group").select(F.col("id").alias("group_id"), F.lit(True).alias("_m")).distinct()
    j = supergroups.join(marked, "group_id", "left")
    return j.select(
        *[(F.when(F.col("_m"), F.lit(False)).otherwise(F.col(c)) if c == "bot_inside" else F.col(c)).alias(c) for c in GROUP_COLUMNS]
    )


def mark_users_blocked(users: DataFrame, ids: DataFrame) -> DataFrame:
    """Next users: ``bot_blocked`` true for the marked user ids."""
    marked = ids.where(F.col("kind") == "user").select(F.col("id").alias("user_id"), F.lit(True).alias("_m")).distinct()
    j = users.join(marked, "user_id", "left")
    return j.select(
        *[(F.when(F.col("_m"), F.lit(True)).otherwise(F.col(c)) if c == "bot_blocked" else F.col(c)).alias(c) for c in USER_COLUMNS]
    )


# ---------------------------------------------------------------- users

def upsert_user_profiles(users_ref: DataFrame, updates: DataFrame, supergroups: DataFrame, bot_id: int = routing.BOT_ID) -> DataFrame:
    """Latest names, handle and time per sender win (even NULL); the client language keeps its last non-NULL value."""
    dims = routing.dimension_updates(updates, supergroups, bot_id).where(F.col("user_id").isNotNull())
    latest = dims.groupBy("user_id").agg(
        F.max(F.struct("ts", "seq", "first_name", "last_name", "username")).alias("_u"),
        F.max(F.when(F.col("language_code").isNotNull(), F.struct("ts", "seq", "language_code"))).alias("_l"),
    )
    j = users_ref.join(latest, "user_id", "full")
    has = F.col("_u").isNotNull()
    return j.select(
        "user_id",
        F.when(has, F.col("_u.first_name")).otherwise(F.col("name")).alias("name"),
        F.when(has, F.col("_u.last_name")).otherwise(F.col("last_name")).alias("last_name"),
        F.when(has, F.col("_u.username")).otherwise(F.col("username")).alias("username"),
        F.coalesce(F.col("_l.language_code"), F.col("tg_lang")).alias("tg_lang"),
        F.when(has, F.col("_u.ts")).otherwise(F.col("message_date")).alias("message_date"),
    )


def user_languages(users_ref: DataFrame) -> DataFrame:
    """Display language of every known sender from the client language tag."""
    return users_ref.select("user_id", "tg_lang", display_language(F.col("tg_lang")).alias("lang"))


def upsert_users(users: DataFrame, updates: DataFrame) -> DataFrame:
    """Insert first-time private users with a guessed language and refresh returning ones."""
    private = distinct_events(updates).where((F.col("chat_type") == "private") & F.col("user_id").isNotNull())
    seen = private.groupBy("user_id").agg(
        F.min(F.struct("ts", "seq", "language_code")).alias("_first"),
        F.max("ts").alias("_last_ts"),
        F.max(F.when(F.col("language_code").isNotNull(), F.struct("ts", "seq", "language_code"))).alias("_l"),
        F.lit(True).alias("_seen"),
    )
    cur = users.withColumn("_known", F.lit(True))
    j = cur.join(seen, "user_id", "full")
    known = F.col("_known").isNotNull()
    seen_now = F.col("_seen").isNotNull()
    guessed = display_language(F.col("_first.language_code"))
    out = {
        "user_id": F.col("user_id"),
        "lang": F.when(known, F.col("lang")).otherwise(guessed),
        "region": F.when(known, F.col("region")).otherwise(guessed),
        "tg_lang": F.when(seen_now, F.coalesce("_l.language_code", "tg_lang")).otherwise(F.col("tg_lang")),
        "bot_blocked": F.when(seen_now, F.lit(False)).otherwise(F.col("bot_blocked")),
        "banned_on": F.col("banned_on"),
        "banned_until": F.col("banned_until"),
        "weekly_own_digest": F.when(known, F.col("weekly_own_digest")).otherwise(F.lit(True)),
        "weekly_groups_digest": F.col("weekly_groups_digest"),
        "message_date": F.when(seen_now, F.col("_last_ts")).otherwise(F.col("message_date")),
        "registered_at": F.when(known, F.col("registered_at")).otherwise(F.col("_first.ts")),
    }
    return j.select(*[out[c].alias(c) for c in USER_COLUMNS])


# ---------------------------------------------------------------- votes

def upsert_votes(votes: DataFrame, vote_events: DataFrame) -> DataFrame:
    """The latest non-cancel press per (user, group) by (vote_date, seq) replaces the stored vote."""
    presses = distinct_events(vote_events).where(F.col("vote").isNotNull())
    latest = presses.groupBy("user_id", "group_id").agg(F.max(F.struct("vote_date", "seq", "vote")).alias("_p"))
    j = votes.join(latest, ["user_id", "group_id"], "full")
    has = F.col("_p").isNotNull()
    return j.select(
        "user_id", "group_id",
        F.when(has, F.col("_p.vote")).otherwise(F.col("vote")).cast("smallint").alias("vote"),
        F.when(has, F.col("_p.vote_date")).otherwise(F.col("vote_date")).alias("vote_date"),
    )


def vote_event_outcomes(votes: DataFrame, vote_events: DataFrame) -> DataFrame:
    """Each press: 'cancelled' (NULL vote), 'registered' (no vote before it) or 'updated'.

    The window runs per (user, group) pair, which holds one person's presses
    for one group, so it stays small however skewed the groups are.
    """
    presses = distinct_events(vote_events)
    stored = votes.select("user_id", "group_id", F.lit(True).alias("_stored")).distinct()
    w = Window.partitionBy("user_id", "group_id").orderBy("vote_date", "seq").rowsBetween(Window.unboundedPreceding, -1)
    earlier = F.coalesce(F.sum(F.when(F.col("vote").isNotNull(), 1).otherwise(0)).over(w), F.lit(0))
    j = presses.join(stored, ["user_id", "group_id"], "left").withColumn("_earlier", earlier)
    outcome = (
        F.when(F.col("vote").isNull(), F.lit("cancelled"))
        .when(F.col("_stored").isNull() & (F.col("_earlier") == 0), F.lit("registered"))
        .otherwise(F.lit("updated"))
    )
    return j.select("seq", "user_id", "group_id", outcome.alias("outcome"))


# ---------------------------------------------------------------- retention

def retention_cut(as_of=DEFAULT_AS_OF) -> dt.datetime:
    """One calendar month before ``as_of``, same time of day, day clamped to the month's end."""
    return minus_months(as_of, 1)


def apply_retention(table: DataFrame, column: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Rows dated at or after the retention cut, or undated."""
    cut = ts_lit(retention_cut(as_of))
    return table.where(F.col(column).isNull() | (F.col(column) >= cut))
