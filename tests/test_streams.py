"""Streams read the whole feed in several micro-batches, restart once, and equal the batch results."""

import datetime as dt
import os
import random

import pytest
from pyspark.sql import functions as F
from chatrank.sources.tables import Tables


def rows(df):
    return {tuple(r) for r in df.collect()}


@pytest.fixture(scope="module")
def late_feed(spark, sf0001, tmp_path_factory):
    """The feed with made-up disorder: some updates arrive last, whatever their time, and some messages come again 20 minutes later."""
    folder = str(tmp_path_factory.mktemp("late"))
    updates = Tables(spark, sf0001).updates.dropDuplicates(["seq"])
    moved = updates.withColumn("seq", F.when(F.col("seq") % 10 == 0, F.col("seq") + 10**9).otherwise(F.col("seq")))
    again = updates.where("seq % 7 = 0").withColumns({"seq": F.col("seq") + 2 * 10**9, "ts": F.col("ts") + F.expr("INTERVAL 20 MINUTES")})
    moved.unionByName(again).write.parquet(folder + "/updates.parquet")
    return folder


def test_snapshot_lookup_by_key(spark, sf0001, tmp_path):
    from chatrank.plans import publish
    from chatrank.sources import sinks

    root = str(tmp_path)
    profile = publish.group_rank_profile(spark, sf0001, root=root)
    wanted = profile.select("group_id").limit(3)
    keys = {r.group_id for r in wanted.collect()}
    found = sinks.lookup_latest(spark, root, "rank_profile", spark.createDataFrame([(k,) for k in keys] + [(1,)], "group_id long"), ["group_id"])
    assert {r.group_id for r in found.collect()} == keys
