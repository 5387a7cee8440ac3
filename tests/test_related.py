import random

import pytest

from chatrank.operators.related import related_groups


def brute_force(rows, groups, k):
    wrote = {g: {u for h, u in rows if h == g and u is not None} for g in groups}
    out = set()
    for g, mine in wrote.items():
        found = [(-len(mine & theirs) / len(mine | theirs), h, len(mine & theirs)) for h, theirs in wrote.items() if h != g and mine & theirs]
        out |= {(g, h, n, -s, i) for i, (s, h, n) in enumerate(sorted(found)[:k], 1)}
    return out


@pytest.mark.parametrize(("busy", "k", "seed"), [(200, 3, 1), (3, 3, 2), (1, 2, 3), (6, 10, 4), (2, 1, 5)])
def test_equals_all_pairs(spark, busy, k, seed):
    """Made-up writers: most in a few groups, one in every group, two in every second or third."""
    draw = random.Random(seed)
    groups = [-g for g in range(1, 41)]
    rows = [(g, u) for u in range(80) for g in draw.sample(groups, draw.randint(1, 5))]
    rows += [(g, 1000) for g in groups] + [(g, 1001) for g in groups[::2]] + [(g, 1002) for g in groups[::3]]
    rows += [(-1, None), (-99, 1000), (-99, 3), *rows[:20]]
    messages = spark.createDataFrame(rows, "group_id long, user_id long")
    listed = spark.createDataFrame([(g,) for g in [*groups, -1000]], "group_id long")
    found = related_groups(messages, listed, k, busy)
    assert {tuple(r) for r in found.collect()} == brute_force(rows, groups, k)


def test_one_busy_writer_makes_no_pairs_of_all_groups(spark):
    """A writer in each of 2000 groups; at most k + 1 candidates for each group are ranked."""
    messages = spark.range(2000).selectExpr("-id - 1 AS group_id", "7L AS user_id")
    found = related_groups(messages, messages, k=2, busy=100).collect()
    assert len(found) == 4000
    assert {r.related_id for r in found} == {-2000, -1999, -1998}
