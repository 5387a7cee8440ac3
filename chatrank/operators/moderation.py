"""Flood detection and filtering over epoch-aligned tumbling windows.

A rule (limit L, interval S) puts a message at time t in the window
[k*S, (k+1)*S) seconds since 1970-01-01 UTC. Rules apply in order:

- a message *reaches* rule i if no earlier rule rejected it;
- rule i rejects it when its place, by (ts, id), among the messages reaching
  rule i in the same chat, sender and rule-i window is at least max(L, 2);
- it is *kept* if no rule rejected it and, for every rule with L >= 2, fewer
  than L messages reach that rule in its window (a flooded window retracts the
  messages it had let through).

So one rule with L >= 2 drops every message of a window holding L or more,
and L = 1 keeps only the first message of each window.

Plan: when every interval divides the longest one (the usual case, such as
10 s and 600 s), the rule windows nest. The input is hash-partitioned once by
(chat, sender, longest window); every rule's window is then a sub-partition
of it, so all rules share that single shuffle. A busy sender is spread over
its longest windows, so no task holds more than one sender-window of messages.
Messages without a timestamp fall in no window and are kept.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chatrank.functions.rounding import floor_div

DEFAULT_RULES: tuple[tuple[int, int], ...] = ((4, 10), (20, 600))


def window_index(ts: Column, seconds: int) -> Column:
    """Index k of the epoch-aligned window [k*S, (k+1)*S) holding ``ts``."""
    return floor_div(F.unix_micros(ts), F.lit(int(seconds) * 1_000_000))


def flood_windows(messages: DataFrame, limit: int = 4, seconds: int = 10, keys=("group_id", "user_id"), ts: str = "message_date") -> DataFrame:
    """Windows per (chat, sender) holding at least ``limit`` messages."""
    k = window_index(F.col(ts), seconds)
    counts = (
        messages.where(F.col(ts).isNotNull())
        .groupBy(*keys, k.alias("_k"))
        .agg(F.count(F.lit(1)).alias("n_messages"))
        .where(F.col("n_messages") >= limit)
    )
    start = F.timestamp_micros(F.col("_k") * F.lit(int(seconds) * 1_000_000))
    return counts.select(
        *keys, start.alias("window_start"), (start + F.make_dt_interval(secs=F.lit(seconds))).alias("window_end"), "n_messages"
    )


def flood_flags(
    messages: DataFrame,
    rules: Sequence[tuple[int, int]] = DEFAULT_RULES,
    keys: Sequence[str] = ("group_id", "user_id"),
    ts: str = "message_date",
    order: str = "msg_id",
) -> DataFrame:
    """Timestamped messages with ``_kept``: the rule chain's decision for each."""
    rules = [(int(limit), int(secs)) for limit, secs in rules]
    if not rules:
        raise ValueError("at least one flood rule is needed")
    df = messages.where(F.col(ts).isNotNull())
    longest = max(s for _, s in rules)
    nested = all(longest % s == 0 for _, s in rules)
    df = df.withColumns({f"_w{i}": window_index(F.col(ts), s) for i, (_, s) in enumerate(rules)})
    base: list[Column | str] = list(keys)
    if nested:
        df = df.withColumn("_wmax", window_index(F.col(ts), longest)).repartition(*keys, "_wmax")
        base = [*keys, "_wmax"]
    reach = F.lit(True)
    conditions = []
    for i, (limit, _) in enumerate(rules):
        spec = Window.partitionBy(*base, f"_w{i}").orderBy(F.col(ts), F.col(order))
        reaching = F.when(reach, 1).otherwise(0)
        df = df.withColumns(
            {
                f"_place{i}": F.sum(reaching).over(spec.rowsBetween(Window.unboundedPreceding, Window.currentRow)),
                f"_total{i}": F.sum(reaching).over(spec.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)),
            }
        )
        rejected = reach & (F.col(f"_place{i}") >= max(limit, 2))
        df = df.withColumn(f"_reach{i + 1}", reach & ~rejected)
        reach = F.col(f"_reach{i + 1}")
        if limit >= 2:
            conditions.append(F.col(f"_total{i}") < limit)
    kept = reach
    for c in conditions:
        kept = kept & c
    return df.withColumn("_kept", kept)


def flood_filter_chain(
    messages: DataFrame,
    rules: Sequence[tuple[int, int]] = DEFAULT_RULES,
    keys: Sequence[str] = ("group_id", "user_id"),
    ts: str = "message_date",
    order: str = "msg_id",
) -> DataFrame:
    """Messages kept by the ordered rule chain, with the input's columns."""
    columns = messages.columns
    flagged = flood_flags(messages, rules, keys, ts, order)
    undated = messages.where(F.col(ts).isNull())
    return flagged.where("_kept").select(*columns).unionByName(undated)


def flood_filter(messages: DataFrame, limit: int = 4, seconds: int = 10, keys=("group_id", "user_id"), ts: str = "message_date", order: str = "msg_id") -> DataFrame:
    """Messages kept by one rule: a window with ``limit`` or more loses them all (``limit`` 1 keeps the first)."""
    return flood_filter_chain(messages, [(limit, seconds)], keys, ts, order)
