"""Message activity aggregated by group, sender and reporting period.

Every function filters on the raw ``message_date`` column with constant
bounds, so the time range reaches the Parquet scan, and aggregates before any
join. Counting uses partial (map-side) aggregation, so a group holding a large
share of all messages is combined inside each input task before the shuffle.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chatrank.functions.timeutil import DEFAULT_AS_OF, PERIODS, any_period, in_period


def label_periods(messages: DataFrame, as_of: str | dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Messages in at least one reporting period, with a flag per period."""
    return messages.where(any_period("message_date", as_of)).withColumns(
        {f"in_{p}": in_period("message_date", p, as_of) for p in PERIODS}
    ).where(F.col("in_week") | F.col("in_trailing") | F.col("in_prior"))


def group_message_counts(messages: DataFrame, as_of: str | dt.datetime = DEFAULT_AS_OF, period: str = "week") -> DataFrame:
    """Messages per group in a period; any group, eligible or not."""
    return (
        messages.where(in_period("message_date", period, as_of))
        .groupBy("group_id")
        .agg(F.count(F.lit(1)).alias("n_messages"))
    )


def group_active_users(messages: DataFrame, as_of: str | dt.datetime = DEFAULT_AS_OF, period: str = "trailing") -> DataFrame:
    """Distinct non-NULL senders per group in a period."""
    return (
        messages.where(in_period("message_date", period, as_of))
        .groupBy("group_id")
        .agg(F.count_distinct("user_id").alias("n_users"))
    )


def group_user_period_counts(messages: DataFrame, as_of: str | dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """One shared table of counts by (group, sender) for the week, trailing and prior periods.

    Weekly reports read this table instead of scanning messages once per metric.
    """
    labelled = label_periods(messages, as_of)
    return labelled.groupBy("group_id", "user_id").agg(
        *[F.count_if(F.col(f"in_{p}")).alias(f"n_{p}") for p in PERIODS]
    )


def user_activity_totals(messages: DataFrame, as_of: str | dt.datetime = DEFAULT_AS_OF, period: str = "week") -> DataFrame:
    """Messages and distinct groups per non-NULL sender in a period."""
    return (
        messages.where(in_period("message_date", period, as_of) & F.col("user_id").isNotNull())
        .groupBy("user_id")
        .agg(F.count(F.lit(1)).alias("n_messages"), F.count_distinct("group_id").alias("n_groups"))
    )


def group_user_counts(messages: DataFrame, as_of: str | dt.datetime = DEFAULT_AS_OF, period: str = "week") -> DataFrame:
    """Messages per (group, sender) in a period."""
    return (
        messages.where(in_period("message_date", period, as_of))
        .groupBy("group_id", "user_id")
        .agg(F.count(F.lit(1)).alias("n_messages"))
    )
