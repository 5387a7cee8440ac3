"""Display text for boards, digests and status cards, built with column expressions.

Templates exist for the display languages it, en and pt; any other language
falls back to English. Text is assembled per row with ``format_string`` and
``array_join``; lists inside a text (a page's groups, a digest's top users, a
user's groups) are bounded by the page size, ``k`` or the user's group count.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chatrank.functions.text import safe_title, template_language

# Our own wording per display language: (key -> text). Placeholders follow
# printf conventions for format_string.
PHRASES = {
    "en": {
        "board_messages": "Most active groups this week",
        "board_members": "Largest groups",
        "board_votes": "Best rated groups",
        "page": "page %d of %d",
        "digest_head": "Weekly report for %s",
        "messages": "Messages",
        "members": "Members",
        "votes": "Rating",
        "active": "Active users",
        "rank": "rank",
        "top": "Most active users",
        "you_head": "Your week, %s",
        "you_totals": "%d messages in %d groups, global rank %d",
        "no_rank": "not ranked yet",
        "group_card": "Group %s",
        "user_card": "User %d",
        "inactive": "no messages this week",
        "vote_card": "Your rating of %s: %s (%s)",
        "new": "new",
        "adult": "adult",
        "no_vote": "no vote yet",
        "no_handle": "name a group by its handle, such as @group",
        "unknown_group": "no group is known as %s",
        "age": "statistics are %d h %d min old",
        "as_of": "as of %s UTC",
    },
    "it": {
        "board_messages": "Gruppi più attivi della settimana",
        "board_members": "Gruppi più grandi",
        "board_votes": "Gruppi meglio votati",
        "page": "pagina %d di %d",
        "digest_head": "Resoconto settimanale di %s",
        "messages": "Messaggi",
        "members": "Membri",
        "votes": "Voto",
        "active": "Utenti attivi",
        "rank": "posizione",
        "top": "Utenti più attivi",
        "you_head": "La tua settimana, %s",
        "you_totals": "%d messaggi in %d gruppi, posizione globale %d",
        "no_rank": "non ancora in classifica",
        "group_card": "Gruppo %s",
        "user_card": "Utente %d",
        "inactive": "nessun messaggio questa settimana",
        "vote_card": "Il tuo voto per %s: %s (%s)",
        "new": "nuovo",
        "adult": "adulti",
        "no_vote": "ancora nessun voto",
        "no_handle": "indica un gruppo con il suo nome utente, ad esempio @gruppo",
        "unknown_group": "nessun gruppo conosciuto come %s",
        "age": "statistiche di %d h %d min fa",
        "as_of": "dati del %s UTC",
    },
    "pt": {
        "board_messages": "Grupos mais ativos da semana",
        "board_members": "Maiores grupos",
        "board_votes": "Grupos mais bem avaliados",
        "page": "página %d de %d",
        "digest_head": "Relatório semanal de %s",
        "messages": "Mensagens",
        "members": "Membros",
        "votes": "Avaliação",
        "active": "Usuários ativos",
        "rank": "posição",
        "top": "Usuários mais ativos",
        "you_head": "Sua semana, %s",
        "you_totals": "%d mensagens em %d grupos, posição global %d",
        "no_rank": "ainda sem posição",
        "group_card": "Grupo %s",
        "user_card": "Usuário %d",
        "inactive": "nenhuma mensagem esta semana",
        "vote_card": "Sua avaliação de %s: %s (%s)",
        "new": "novo",
        "adult": "adulto",
        "no_vote": "ainda sem voto",
        "no_handle": "indique um grupo pelo nome de usuário, como @grupo",
        "unknown_group": "nenhum grupo conhecido como %s",
        "age": "estatísticas de %d h %d min atrás",
        "as_of": "dados de %s UTC",
    },
}


def fmt(template: str | Column, *cols: Column) -> Column:
    """printf-style text from a literal or per-row template."""
    return F.printf(F.lit(template) if isinstance(template, str) else template, *cols)


def phrase(key: str, lang: Column) -> Column:
    """The phrase ``key`` in the row's display language (English fallback)."""
    lang = template_language(lang)
    expr = F.lit(PHRASES["en"][key])
    for code in ("it", "pt"):
        expr = F.when(lang == code, F.lit(PHRASES[code][key])).otherwise(expr)
    return expr


def signed(value: Column) -> Column:
    """A change with an explicit sign, zero included (+0)."""
    return F.when(value >= 0, F.concat(F.lit("+"), value.cast("string"))).otherwise(value.cast("string"))


def percent_text(value: Column) -> Column:
    """A percent change as text, or a dash when it has no base."""
    return F.coalesce(F.concat(F.when(value >= 0, F.lit("+")).otherwise(F.lit("")), value.cast("string"), F.lit("%")), F.lit("-"))


# ---------------------------------------------------------------- boards

def board_value_text(board: Column, value: Column, mean_vote: Column, n_votes: Column) -> Column:
    return F.when(
        board == "votes", fmt("%.1f/5 (%d)", mean_vote, n_votes)
    ).otherwise(F.format_number(value, 0))


def render_leaderboard_pages(published: DataFrame, size: int = 10) -> DataFrame:
    """One text per (board, lang, page) of a published snapshot; every group lands on exactly one page.

    The heading tells when the board was computed. Groups are marked as new or
    as for adults where ``published`` has the columns of ``with_badges``.
    """
    badges = [F.when(F.col(flag), phrase(name, F.col("lang"))) for flag, name in (("is_new", "new"), ("is_nsfw", "adult")) if flag in published.columns]
    part = Window.partitionBy("board", "lang")
    positioned = published.withColumn(
        "_pos", F.row_number().over(part.orderBy(F.col("rank"), F.col("group_id")))
    ).withColumn("_n", F.count(F.lit(1)).over(part))
    lines = positioned.select(
        "board", "lang",
        F.ceil(F.col("_pos") / F.lit(size)).cast("int").alias("page"),
        F.ceil(F.col("_n") / F.lit(size)).cast("int").alias("n_pages"),
        F.struct(
            F.col("_pos").alias("pos"),
            F.concat_ws(
                ", ",
                fmt(
                    "%d. %s - %s", F.col("rank"), safe_title(F.col("title"), F.col("group_id")),
                    board_value_text(F.col("board"), F.col("value"), F.col("mean_vote"), F.col("n_votes")),
                ),
                *badges,
            ).alias("line"),
        ).alias("_l"),
        "computed_at",
    )
    pages = lines.groupBy("board", "lang", "page", "n_pages").agg(
        F.sort_array(F.collect_list("_l")).alias("_ls"), F.max("computed_at").alias("_at")
    )
    head = fmt(
        "%s (%s, %s)",
        F.when(F.col("board") == "messages", phrase("board_messages", F.col("lang")))
        .when(F.col("board") == "members", phrase("board_members", F.col("lang")))
        .otherwise(phrase("board_votes", F.col("lang"))),
        fmt(phrase("page", F.col("lang")), F.col("page"), F.col("n_pages")),
        fmt(phrase("as_of", F.col("lang")), F.date_format("_at", "yyyy-MM-dd HH:mm")),
    )
    body = F.array_join(F.transform("_ls", lambda x: x["line"]), "\n")
    return pages.select("board", "lang", "page", "n_pages", F.concat_ws("\n", head, body).alias("text"))


# ---------------------------------------------------------------- digests

def group_digest_text(digest: DataFrame, top_users: DataFrame, users_ref: DataFrame, supergroups_ref: DataFrame) -> DataFrame:
    """One outbox text per digest row, in the group's language, with its top senders."""
    named = top_users.join(users_ref.select("user_id", "name", "username"), "user_id", "left")
    who = F.coalesce(
        F.when(F.col("username").isNotNull(), F.concat(F.lit("@"), F.col("username"))), F.col("name"), F.col("user_id").cast("string")
    )
    tops = named.groupBy("group_id").agg(
        F.sort_array(F.collect_list(F.struct("rank", "user_id", fmt("%d. %s (%d)", F.col("rank"), who, F.col("n_messages")).alias("line")))).alias("_t")
    )
    j = digest.join(tops, "group_id", "left").join(supergroups_ref.select("group_id", "title"), "group_id", "left")
    lang = template_language(F.col("lang"))

    def metric(label: str, name: str, with_change: bool = True) -> Column:
        parts = [
            phrase(label, lang), F.col(f"{name}_old").cast("string"), F.col(f"{name}_new").cast("string"),
            phrase("rank", lang), F.col(f"{name}_rank_old").cast("string"), F.col(f"{name}_rank_new").cast("string"),
        ]
        text = fmt("%s: %s -> %s (%s %s -> %s)", *parts)
        if with_change:
            text = F.concat(text, F.lit(" "), signed(F.col(f"{name}_diff")), F.lit(" "), percent_text(F.col(f"{name}_pct")))
        return text

    votes = fmt(
        "%s: %.1f (%d) -> %.1f (%d) (%s %d -> %d)", phrase("votes", lang), F.col("votes_mean_old"), F.col("votes_count_old"),
        F.col("votes_mean_new"), F.col("votes_count_new"), phrase("rank", lang), F.col("votes_rank_old"), F.col("votes_rank_new"),
    )
    top_lines = F.array_join(F.transform(F.coalesce(F.col("_t"), F.array()), lambda x: x["line"]), "\n")
    text = F.concat_ws(
        "\n",
        fmt(phrase("digest_head", lang), safe_title(F.col("title"), F.col("group_id"))),
        metric("messages", "msgs"), metric("members", "members"), votes, metric("active", "users"),
        phrase("top", lang), top_lines,
    )
    return j.select("group_id", lang.alias("lang"), text.alias("text"))


def group_lines(lang: Column) -> Column:
    """A line for each of a user's ``groups``: messages and the user's rank there."""
    lines = F.transform(
        F.coalesce(F.col("groups"), F.array()),
        lambda g: fmt("%s: %d (%s %d)", safe_title(g["title"], g["group_id"]), g["n_messages"], phrase("rank", lang), g["rank"]),
    )
    return F.array_join(lines, "\n")


def user_digest_text(digest: DataFrame) -> DataFrame:
    """One text per personal digest row in the user's language."""
    lang = template_language(F.col("lang"))
    text = F.concat_ws(
        "\n",
        fmt(phrase("you_head", lang), F.coalesce(F.col("name"), F.col("user_id").cast("string"))),
        fmt(phrase("you_totals", lang), F.col("n_messages"), F.col("n_groups"), F.col("global_rank")),
        group_lines(lang),
    )
    return digest.select("user_id", lang.alias("lang"), text.alias("text"))


def chunk_texts(texts: DataFrame, key: str = "user_id", size: int = 4096) -> DataFrame:
    """Cut each text into consecutive pieces of at most ``size`` characters, numbered from 1."""
    n = F.greatest(F.ceil(F.length("text") / F.lit(size)), F.lit(1)).cast("int")
    exploded = texts.select(key, "lang", "text", F.explode(F.sequence(F.lit(1), n)).alias("chunk"))
    return exploded.select(
        key, "chunk", "lang", F.substring(F.col("text"), (F.col("chunk") - 1) * size + 1, size).alias("text")
    )


# ---------------------------------------------------------------- status cards

def status_cards(profile: DataFrame, supergroups: DataFrame, supergroups_ref: DataFrame, week_stats: DataFrame, users: DataFrame, votes: DataFrame) -> DataFrame:
    """Cards for every group (its ranks, or 'not ranked'), every user (its week, or 'no messages') and every vote."""
    g = supergroups.select("group_id", "lang").join(profile, "group_id", "left").join(
        supergroups_ref.select("group_id", "title", "username"), "group_id", "left"
    )
    lang = template_language(F.col("lang"))
    sections = [
        F.when(F.col("messages_rank").isNotNull(), fmt("%s: %d (%s %d)", phrase("messages", lang), F.col("messages_value"), phrase("rank", lang), F.col("messages_rank"))),
        F.when(F.col("members_rank").isNotNull(), fmt("%s: %d (%s %d)", phrase("members", lang), F.col("members_value"), phrase("rank", lang), F.col("members_rank"))),
        F.when(F.col("votes_rank").isNotNull(), fmt("%s: %.1f (%d) (%s %d)", phrase("votes", lang), F.col("votes_mean"), F.col("votes_count"), phrase("rank", lang), F.col("votes_rank"))),
    ]
    ranked = F.concat_ws("\n", *sections)
    group_text = F.concat_ws(
        "\n",
        fmt(phrase("group_card", lang), safe_title(F.col("title"), F.col("group_id"))),
        F.when(ranked == "", phrase("no_rank", lang)).otherwise(ranked),
    )
    group_cards = g.select(
        F.lit("group_rank").alias("card"), F.col("group_id").alias("entity_id"), F.lit(None).cast("long").alias("group_id"),
        lang.alias("lang"), group_text.alias("text"),
    )
    u = users.select("user_id", "lang").join(week_stats.drop("lang"), "user_id", "left")
    ulang = template_language(F.col("lang"))
    user_text = F.concat_ws(
        "\n",
        fmt(phrase("user_card", ulang), F.col("user_id")),
        F.when(F.col("n_messages").isNull(), phrase("inactive", ulang)).otherwise(
            F.concat_ws("\n", fmt(phrase("you_totals", ulang), F.col("n_messages"), F.col("n_groups"), F.col("global_rank")), group_lines(ulang))
        ),
    )
    user_cards = u.select(
        F.lit("user_summary").alias("card"), F.col("user_id").alias("entity_id"), F.lit(None).cast("long").alias("group_id"),
        ulang.alias("lang"), user_text.alias("text"),
    )
    v = votes.join(users.select("user_id", "lang"), "user_id", "left").join(
        supergroups_ref.select("group_id", "title"), "group_id", "left"
    )
    vlang = template_language(F.col("lang"))
    stars = F.when(F.col("vote").between(1, 5), F.repeat(F.lit("*"), F.col("vote").cast("int"))).otherwise(F.col("vote").cast("string"))
    title = safe_title(F.col("title"), F.col("group_id"))
    day = F.coalesce(F.date_format("vote_date", "yyyy-MM-dd"), F.lit("-"))
    vote_text = F.when(F.col("vote").isNull(), fmt("%s: %s", title, phrase("no_vote", vlang))).otherwise(
        fmt(phrase("vote_card", vlang), title, stars, day)
    )
    vote_cards = v.select(
        F.lit("vote_status").alias("card"), F.col("user_id").alias("entity_id"), F.col("group_id"), vlang.alias("lang"),
        vote_text.alias("text"),
    )
    return group_cards.unionByName(user_cards).unionByName(vote_cards)
