"""Plan checks: time filters reach the scan, and batch boards and reports run without Python."""

import pytest

from chatrank.plans import boards


def plan_text(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", [boards.messages_leaderboard, boards.group_message_counts])
def test_time_filter_reaches_scan(spark, sf001, job):
    text = plan_text(job(spark, sf001))
    assert "PushedFilters: [IsNotNull(message_date), GreaterThan" in text or "PushedFilters: [IsNotNull(message_date), GreaterThanOrEqual" in text


@pytest.mark.parametrize(
    "job",
    [boards.messages_leaderboard, boards.members_leaderboard, boards.votes_leaderboard, boards.board_page,
     ],
)
def test_no_python_in_batch_plans(spark, sf001, job):
    text = plan_text(job(spark, sf001))
    for marker in ("PythonUDF", "ArrowEvalPython", "BatchEvalPython", "FlatMapGroupsInPandas", "MapInPandas"):
        assert marker not in text


def test_scan_reads_only_needed_columns(spark, sf001):
    text = plan_text(boards.messages_leaderboard(spark, sf001))
    assert "ReadSchema: struct<group_id:bigint,message_date:timestamp>" in text
