"""Applying changes in two in-order halves gives the same next table as applying them at once."""

import pytest
from pyspark.sql import functions as F

from chatrank.operators import maintenance
from chatrank.sources.tables import Tables


def rows(df):
    return {tuple(tuple(v) if isinstance(v, list) else v for v in r) for r in df.collect()}


@pytest.fixture(scope="module")
def t(spark, sf001):
    return Tables(spark, sf001)


def with_seconds(df, ts):
    return df.withColumn("_s", F.unix_micros(ts).cast("double"))


def split(df, ts):
    d = with_seconds(df, ts)
    cut = d.approxQuantile("_s", [0.5], 0.0)[0]
    return d.where(F.col("_s") <= cut).drop("_s"), d.where(F.col("_s") > cut).drop("_s")


def test_votes(t):
    a, b = split(t.vote_events, "vote_date")
    once = maintenance.upsert_votes(t.votes, t.vote_events)
    twice = maintenance.upsert_votes(maintenance.upsert_votes(t.votes, a), b)
    assert rows(once) == rows(twice)


def test_group_settings_and_bans(t):
    a, b = split(t.setting_changes, "ts")
    once = maintenance.apply_group_settings(t.supergroups, t.setting_changes)
    twice = maintenance.apply_group_settings(maintenance.apply_group_settings(t.supergroups, a), b)
    assert rows(once) == rows(twice)
    a, b = split(t.ban_actions, "ts")
    once = maintenance.apply_bans(t.supergroups, t.ban_actions)
    twice = maintenance.apply_bans(maintenance.apply_bans(t.supergroups, a), b)
    assert rows(once) == rows(twice)


def test_users_and_profiles(t):
    a, b = split(t.updates, "ts")
    once = maintenance.upsert_users(t.users, t.updates)
    twice = maintenance.upsert_users(maintenance.upsert_users(t.users, a), b)
    assert rows(once) == rows(twice)
    once = maintenance.upsert_group_profiles(t.supergroups_ref, t.updates, t.supergroups)
    twice = maintenance.upsert_group_profiles(maintenance.upsert_group_profiles(t.supergroups_ref, a, t.supergroups), b, t.supergroups)
    assert rows(once) == rows(twice)
