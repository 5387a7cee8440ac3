"""Fixed schemas of the stored tables and the input feeds, with column defaults.

Stored tables are current state (dimension snapshots, fact tables); feeds are
event streams applied to them. Every scan uses these schemas, never inference.
"""

from __future__ import annotations

from pyspark.sql import types as T

L, I, S, B, TS, SH = T.LongType(), T.IntegerType(), T.StringType(), T.BooleanType(), T.TimestampType(), T.ShortType()


def _struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


MESSAGES = _struct(("msg_id", L), ("group_id", L), ("user_id", L), ("message_date", TS))
MEMBERS = _struct(("group_id", L), ("amount", I), ("updated_date", TS))
VOTES = _struct(("user_id", L), ("group_id", L), ("vote", SH), ("vote_date", TS))
SUPERGROUPS = _struct(
    ("group_id", L), ("lang", S), ("nsfw", B), ("weekly_digest", B), ("joined_the_bot", TS), ("banned_on", TS),
    ("banned_until", TS), ("ban_reason", S), ("bot_inside", B), ("last_date", TS), ("category", S),
)
SUPERGROUPS_REF = _struct(("group_id", L), ("title", S), ("username", S), ("message_date", TS))
USERS = _struct(
    ("user_id", L), ("lang", S), ("region", S), ("tg_lang", S), ("bot_blocked", B), ("banned_on", TS),
    ("banned_until", TS), ("weekly_own_digest", B), ("weekly_groups_digest", T.ArrayType(S)), ("message_date", TS),
    ("registered_at", TS),
)
USERS_REF = _struct(("user_id", L), ("name", S), ("last_name", S), ("username", S), ("tg_lang", S), ("message_date", TS))

UPDATES = _struct(
    ("seq", L), ("ts", TS), ("msg_id", L), ("chat_id", L), ("chat_type", S), ("chat_title", S), ("chat_username", S),
    ("user_id", L), ("first_name", S), ("last_name", S), ("username", S), ("language_code", S), ("command", S),
    ("command_arg", S), ("new_member_ids", T.ArrayType(L)),
)
VOTE_EVENTS = _struct(("seq", L), ("user_id", L), ("group_id", L), ("vote", SH), ("vote_date", TS))
SETTING_CHANGES = _struct(("seq", L), ("ts", TS), ("entity_id", L), ("field", S), ("value", S))
BAN_ACTIONS = _struct(("seq", L), ("ts", TS), ("group_id", L), ("action", S), ("days", I), ("reason", S))
CHAT_OUTCOMES = _struct(
    ("seq", L), ("ts", TS), ("entity_id", L), ("source", S), ("status", S), ("amount", I), ("title", S), ("username", S),
)

STORED = {
    "messages": MESSAGES,
    "members": MEMBERS,
    "votes": VOTES,
    "supergroups": SUPERGROUPS,
    "supergroups_ref": SUPERGROUPS_REF,
    "users": USERS,
    "users_ref": USERS_REF,
}
FEEDS = {
    "updates": UPDATES,
    "vote_events": VOTE_EVENTS,
    "setting_changes": SETTING_CHANGES,
    "ban_actions": BAN_ACTIONS,
    "chat_outcomes": CHAT_OUTCOMES,
}
ALL = {**STORED, **FEEDS}

# SQL default of a column when a stored file lacks it entirely. "now" defaults
# (users.registered_at) are left NULL: a scan has no meaningful "now".
DEFAULTS = {
    "supergroups": {"nsfw": "false", "weekly_digest": "true", "bot_inside": "true"},
    "users": {"lang": "'en'", "bot_blocked": "false", "weekly_own_digest": "true"},
}
