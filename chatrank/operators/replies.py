"""Replies to private requests: own statistics, a group's ranks, its busiest writers, or the own vote.

All requests are answered at once. Each kind of request is joined to the table
that answers it, and the text is put together from columns in the language of
the asker.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chatrank.functions.text import template_language
from chatrank.operators.render import fmt, phrase
from chatrank.sources.tables import distinct_events

COMMANDS = ("aboutyou", "grouprank", "groupleaderboard", "vote")


def requests(updates: DataFrame, users: DataFrame) -> DataFrame:
    """The requests to answer, each once, with the asker's display language."""
    asked = distinct_events(updates).where((F.col("chat_type") == "private") & F.col("command").isin(*COMMANDS) & F.col("user_id").isNotNull())
    known = users.select("user_id", F.col("lang").alias("_lang"))
    return asked.select("seq", "ts", "user_id", "command", "command_arg").join(known, "user_id", "left").select(
        "seq", "ts", "user_id", "command", "command_arg", template_language(F.col("_lang")).alias("lang")
    )


def _text(value: Column) -> Column:
    return F.coalesce(value.cast("string"), F.lit("-"))


def _name(title: Column, username: Column, key: Column) -> Column:
    return F.coalesce(title, F.concat(F.lit("@"), username), key.cast("string"))


def _age(lang: Column) -> Column:
    """How old the statistics were when the request was made."""
    minutes = F.greatest(F.floor((F.unix_seconds("ts") - F.unix_seconds("computed_at")) / 60), F.lit(0))
    return fmt(phrase("age", lang), F.floor(minutes / 60).cast("long"), (minutes % 60).cast("long"))


def own_statistics(asked: DataFrame, stats: DataFrame) -> DataFrame:
    """Replies from the newest stored statistics of every user."""
    lang = F.col("lang")
    found = asked.where("command = 'aboutyou'").join(stats.drop("lang"), "user_id", "left")
    lines = F.transform("groups", lambda g: fmt(
        "%s: %d (%s %d)", F.coalesce(F.concat(F.lit("@"), g["username"]), g["title"], g["group_id"].cast("string")), g["n_messages"],
        phrase("rank", lang), g["rank"]))
    totals = fmt(phrase("you_totals", lang), F.col("n_messages"), F.col("n_groups"), F.col("global_rank"))
    active = F.col("n_messages").isNotNull()
    text = F.when(active, F.concat_ws("\n", totals, F.array_join(lines, "\n"), _age(lang))).otherwise(phrase("inactive", lang))
    outcome = F.when(active, F.lit("found")).otherwise(F.lit("inactive"))
    return found.select("seq", outcome.alias("outcome"), F.lit(None).cast("long").alias("group_id"), text.alias("text"))


def group_ranks(asked: DataFrame, resolved: DataFrame, profile: DataFrame, supergroups_ref: DataFrame) -> DataFrame:
    """Replies from the newest stored rank profile of every group."""
    lang = F.col("lang")
    names = supergroups_ref.select("group_id", "title", "username")
    named = _asked_groups(asked, resolved, "grouprank").join(names, "group_id", "left").join(profile, "group_id", "left")

    def board(name: str, value: Column) -> Column:
        line = fmt("%s: %s (%s, %s %s)", phrase(name, lang), value, _text(F.col(f"{name}_region")), phrase("rank", lang), _text(F.col(f"{name}_rank")))
        return F.when(F.col(f"{name}_rank").isNotNull(), line)

    votes = fmt("%s/5 (%s)", _text(F.col("votes_mean")), _text(F.col("votes_count")))
    boards = [board("messages", _text(F.col("messages_value"))), board("members", _text(F.col("members_value"))), board("votes", votes)]
    head = _name(F.col("title"), F.col("username"), F.col("group_id"))
    ranked = F.col("computed_at").isNotNull()
    text = F.concat_ws("\n", head, F.when(ranked, F.concat_ws("\n", *boards, _age(lang))).otherwise(phrase("no_rank", lang)))
    outcome = F.when((F.col("outcome") == "found") & ~ranked, F.lit("unranked")).otherwise(F.col("outcome"))
    return named.select("seq", outcome.alias("outcome"), "group_id", _unless_found(text).alias("text"))


def group_writers(asked: DataFrame, resolved: DataFrame, board: DataFrame, supergroups_ref: DataFrame, k: int = 10) -> DataFrame:
    """Replies with the first ``k`` writers of every group asked about."""
    lang = F.col("lang")
    place = Window.partitionBy("group_id").orderBy("rank", F.col("user_id").asc_nulls_last())
    first = board.withColumn("_n", F.row_number().over(place)).where(F.col("_n") <= k)
    who = F.coalesce(F.concat(F.lit("@"), F.col("username")), F.concat_ws(" ", F.when(F.col("name") != "", F.col("name")), "last_name"))
    shown = F.coalesce(F.when(who != "", who), _text(F.col("user_id")))
    lines = first.groupBy("group_id").agg(
        F.array_sort(F.collect_list(F.struct("_n", fmt("%d. %s (%d)", F.col("rank"), shown, F.col("n_messages")).alias("line")))).alias("lines")
    )
    named = _asked_groups(asked, resolved, "groupleaderboard").join(lines, "group_id", "left").join(
        supergroups_ref.select("group_id", "title", "username"), "group_id", "left")
    body = F.coalesce(F.array_join("lines.line", "\n"), phrase("inactive", lang))
    text = F.concat_ws("\n", _name(F.col("title"), F.col("username"), F.col("group_id")), phrase("top", lang), body)
    return named.select("seq", "outcome", "group_id", _unless_found(text).alias("text"))


def own_votes(asked: DataFrame, votes: DataFrame) -> DataFrame:
    """Replies with the group's title and the asker's current vote, if any."""
    lang = F.col("lang")
    found = _asked_groups(asked, votes, "vote")
    given = F.when(F.col("vote").isNotNull(), fmt("%s: %s/5 (%s)", phrase("votes", lang), _text(F.col("vote")), _text(F.to_date("vote_date"))))
    text = F.concat_ws("\n", _name(F.col("title"), F.col("username"), F.col("group_id")), F.coalesce(given, phrase("no_vote", lang)))
    return found.select("seq", "outcome", "group_id", _unless_found(text).alias("text"))


def _asked_groups(asked: DataFrame, resolved: DataFrame, command: str) -> DataFrame:
    """The requests of one command with the group that their handle names; without a handle the outcome is 'no_handle'."""
    mine = asked.where(F.col("command") == command).drop("user_id")
    return mine.join(resolved.drop("user_id"), "seq", "left").withColumn("outcome", F.coalesce("outcome", F.lit("no_handle")))


def _unless_found(text: Column) -> Column:
    """The text for a group that was found, else why there is none; a handle of several groups gets no reply."""
    lang, outcome = F.col("lang"), F.col("outcome")
    return F.when(outcome == "found", text).when(outcome == "no_handle", phrase("no_handle", lang)).when(
        outcome == "unknown", fmt(phrase("unknown_group", lang), _text(F.col("command_arg")))
    )
