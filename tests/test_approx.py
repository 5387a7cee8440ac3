"""Sketched distinct counts stay within their stated error of the exact counts."""

import os

import pytest

from chatrank.plans import boards


@pytest.mark.parametrize("sf", ["sf0.01", "sf0.1", "odd"])
def test_group_sketch_within_bounds(spark, data_root, sf):
    d = os.path.join(data_root, sf)
    if not os.path.isdir(d):
        pytest.skip(f"no {sf} tables")
    exact = {r.group_id: r.n_users for r in boards.active_users_leaderboard(spark, d).collect()}
    approx = {r.group_id: r.n_users for r in boards.active_users_leaderboard_approx(spark, d).collect()}
    assert set(exact) == set(approx)
    close = 0
    for g, n in exact.items():
        a = approx[g]
        if n < 20:
            assert abs(a - n) <= 1
        else:
            assert abs(a - n) <= 0.10 * n
        close += abs(a - n) <= 0.05 * n
    assert close >= 0.95 * len(exact)


def test_region_sketch_within_three_percent(spark, data_root):
    from pyspark.sql import functions as F

    from chatrank.functions.timeutil import in_period
    from chatrank.operators.groups import eligible_groups
    from chatrank.sources.tables import Tables

    d = os.path.join(data_root, "sf0.1")
    t = Tables(spark, d)
    recent = t.messages.where(in_period("message_date", "trailing", "2025-02-09 12:00:00"))
    exact_df = recent.join(eligible_groups(t.supergroups, "2025-02-09 12:00:00"), "group_id").groupBy("lang").agg(
        F.count_distinct("user_id").alias("n"))
    exact = {r.lang: r.n for r in exact_df.collect()}
    approx = {r.lang: r.n_users for r in boards.region_active_users_approx(spark, d).collect()}
    assert set(exact) == set(approx)
    for k, n in exact.items():
        assert abs(approx[k] - n) <= 0.03 * n


def test_a_sketch_of_few_senders_holds_just_these(spark):
    """Sketches that grow with a group's senders count some hundred exactly; those of a fixed size don't."""
    from chatrank.operators import boards as operators
    from chatrank.sources import schemas

    sent = spark.range(40 * 300).selectExpr("id AS msg_id", "-1 - id % 40 AS group_id", "id * 7919 AS user_id", "TIMESTAMP '2025-02-08 00:00:00' AS message_date")
    groups = [dict.fromkeys(schemas.SUPERGROUPS.fieldNames()) | {"group_id": -g, "lang": "en", "bot_inside": True} for g in range(1, 41)]
    groups = spark.createDataFrame([tuple(g.values()) for g in groups], schemas.SUPERGROUPS)
    found = operators.active_users_leaderboard_approx(sent, groups, "2025-02-09 12:00:00").collect()
    assert [r.n_users for r in found] == [300] * 40
