"""A weekly board kept current as messages arrive.

Every micro-batch appends its own counts per week and group to a log, adds up
the log of the weeks it touches, and replaces the boards of these weeks. Other
weeks are neither read nor written. Now and then a batch stores the sums
instead of its own counts, so that the log of a week stays short to read.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from chatrank.operators.groups import eligible_groups
from chatrank.sources import sinks

COUNTS = "group_id long, n_messages long, summed boolean, week date, batch long"
BOARD = "week_start timestamp, group_id long, lang string, n_messages long, rank int, week date"


def week_of(ts: F.Column) -> F.Column:
    """Start of the week holding ``ts`` when weeks are (Monday 00:00, next Monday 00:00]."""
    return F.date_trunc("week", ts - F.expr("INTERVAL 1 MICROSECOND"))


class LiveLeaderboard:
    """Handles one micro-batch of messages at a time; a repeated batch replaces what it wrote before."""

    def __init__(self, root: str, supergroups: DataFrame, as_of, sum_every: int = 16):
        self.counts, self.board = os.path.join(root, "counts"), os.path.join(root, "board")
        self.eligible = eligible_groups(supergroups, as_of).select("group_id", "lang")
        self.sum_every = sum_every

    def _totals(self, spark: SparkSession, weeks: list, batch_id: int) -> DataFrame:
        """Messages per week and group up to a batch, from the newest stored sums on."""
        log = sinks.read_optional(spark, self.counts, COUNTS)
        if log is None:
            log = spark.createDataFrame([], COUNTS)
        log = log.where(F.col("week").isin(weeks) & (F.col("batch") <= batch_id))
        sums = log.where("summed").groupBy("week").agg(F.max("batch").alias("since"))
        recent = log.join(sums, "week", "left").where("since IS NULL OR batch >= since")
        return recent.groupBy("week", "group_id").agg(F.sum("n_messages").alias("n_messages"))

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        dated = batch.where(F.col("message_date").isNotNull() & F.col("group_id").isNotNull())
        added = dated.groupBy(week_of(F.col("message_date")).cast("date").alias("week"), "group_id").agg(
            F.count(F.lit(1)).alias("n_messages")
        ).persist()
        weeks = [r.week for r in added.select("week").distinct().collect()]
        if weeks:
            summing = batch_id % self.sum_every == self.sum_every - 1
            new = added
            if summing:
                new = added.unionByName(self._totals(spark, weeks, batch_id - 1)).groupBy("week", "group_id").agg(
                    F.sum("n_messages").alias("n_messages")
                )
            rows = new.select("group_id", "n_messages", F.lit(summing).alias("summed"), "week", F.lit(batch_id).alias("batch"))
            sinks.write_partitions(rows, self.counts, ["week", "batch"])
            listed = self._totals(spark, weeks, batch_id).join(self.eligible, "group_id")
            place = F.rank().over(Window.partitionBy("week", "lang").orderBy(F.col("n_messages").desc()))
            ranked = listed.select(F.col("week").cast("timestamp").alias("week_start"), "group_id", "lang", "n_messages", place.alias("rank"), "week")
            sinks.write_partitions(ranked, self.board, ["week"])
        added.unpersist()

    def result(self, spark: SparkSession) -> DataFrame:
        """The boards of all weeks as they stand."""
        board = sinks.read_optional(spark, self.board, BOARD)
        return (spark.createDataFrame([], BOARD) if board is None else board).drop("week")
