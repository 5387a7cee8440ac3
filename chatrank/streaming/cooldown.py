"""The reply cooldown over a stream, without a state that grows with a chat's traffic.

Only the first update of a chat in a second can pass. A watermarked count per
chat and second finds these, one small state row each, and hands them on once
the watermark has closed the second. Every micro-batch therefore holds later
seconds than all batches before it, and is decided by the batch rule, which
cuts busy chats into blocks of time. What earlier batches contribute is the
last update of a chat that passed: it is put in front of the batch's own
updates, where it passes again and starts the wait.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chatrank.functions.timeutil import epoch_seconds
from chatrank.operators.sequential import COOLDOWN_SECONDS, cooldown_passes
from chatrank.sources import sinks

PASSED = "seq long, chat_id long, ts timestamp, batch long"


def first_in_second(updates: DataFrame) -> DataFrame:
    """The first group update of every chat and second of a watermarked stream, put out when the second is closed."""
    # The condition names the time so that it is not applied before the watermark, which every update moves on.
    groups = updates.where(F.when(F.col("ts").isNotNull(), F.col("chat_type")) == "supergroup")
    firsts = groups.groupBy("chat_id", F.window("ts", "1 second")).agg(F.min(F.struct("ts", "seq", "chat_id")).alias("_f"))
    return firsts.select("_f.seq", "_f.chat_id", "_f.ts")


class Cooldown:
    """Decides one micro-batch at a time and keeps a log of what passed; a repeated batch replaces its own part."""

    def __init__(self, path: str, cooldown: int = COOLDOWN_SECONDS):
        self.path, self.cooldown = path, cooldown

    def passed(self, spark: SparkSession) -> DataFrame:
        """Every update that has passed so far."""
        log = sinks.read_optional(spark, self.path, PASSED)
        return spark.createDataFrame([], PASSED) if log is None else log

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        batch = batch.persist()
        start = batch.agg(F.min("ts")).first()[0]
        if start is not None:
            # Passes from before the wait make no difference; file statistics keep them from being read.
            since = F.lit(start) - F.expr(f"INTERVAL {self.cooldown + 1} SECONDS")
            before = self.passed(spark).where((F.col("batch") < batch_id) & (F.col("ts") >= since)).groupBy("chat_id").agg(F.max("ts").alias("ts"))
            passes = cooldown_passes(before.unionByName(batch.select("chat_id", "ts")), self.cooldown)
            own = batch.withColumn("second", epoch_seconds("ts")).join(passes, ["chat_id", "second"], "left_semi")
            sinks.write_partitions(own.select("seq", "chat_id", "ts", F.lit(batch_id).cast("long").alias("batch")), self.path, ["batch"])
        batch.unpersist()
