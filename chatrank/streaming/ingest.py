"""The write path: store the update feed, decide which group messages to keep, and keep the tables current.

Every micro-batch appends to two logs and rewrites nothing:

- ``raw_updates`` holds the feed itself. The groups, group profiles, users and
  user profiles are read as their stored tables with this log applied by the
  ordinary upserts, so they don't depend on how the feed was cut into batches.
- ``decisions`` holds what became of each message: kept, dropped as flood, or
  a copy of an earlier one. A message that arrives late, or an earlier copy of
  a stored one, changes its flood window. Such a window is decided again, and
  only decisions that differ are appended. The newest one for a message counts,
  so a kept message is taken back by a later row.
"""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chatrank.operators import maintenance, moderation, routing
from chatrank.sources import schemas, sinks
from chatrank.sources.tables import distinct_events

KEPT, FLOOD, COPY = "kept", "flood", "copy"
MESSAGE = ["msg_id", "group_id", "seq"]
DECISIONS = "msg_id long, group_id long, user_id long, message_date timestamp, seq long, known boolean, decision string, day date, batch long"
TABLES = ("supergroups", "supergroups_ref", "users", "users_ref")
#: Keys of a micro-batch with at most this many updates may be broadcast. Larger ones are joined by a shuffle.
FEW_UPDATES = 50_000


def newest(decisions: DataFrame) -> DataFrame:
    """The decision that counts for every message, from a log that may hold several."""
    rest = [c for c in decisions.columns if c not in (*MESSAGE, "batch", "day")]
    last = F.max_by(F.struct(*rest), "batch").alias("last")
    return decisions.groupBy(*MESSAGE).agg(last).select(*MESSAGE, "last.*")


def beside(keys: DataFrame, many: bool) -> DataFrame:
    """Keys of a batch as the right side of a join, which passes them through Spark's driver only if they are few."""
    return keys.hint("merge") if many else keys


class Ingest:
    """Handles one micro-batch of updates at a time.

    ``stored`` has the tables from before the feed. Every update has a time. A repeated batch reads only
    what earlier batches wrote and replaces what it wrote itself.
    """

    def __init__(self, root: str, stored: dict[str, DataFrame], rules=moderation.DEFAULT_RULES, bot_id: int = routing.BOT_ID):
        self.raw, self.decisions, self.tables = (os.path.join(root, n) for n in ("raw_updates", "decisions", "tables"))
        self.stored = stored
        self.rules = [tuple(r) for r in rules]
        self.longest = max(seconds for _, seconds in self.rules)
        self.bot_id = bot_id

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        updates = distinct_events(batch).persist()
        number = F.lit(batch_id).cast("long").alias("batch")
        sinks.write_partitions(updates.select("*", F.to_date("ts").alias("day"), number), self.raw, ["day", "batch"])

        many = updates.count() > FEW_UPDATES
        log = self._log(spark).where(F.col("batch") < batch_id)
        new = self._new_messages(updates, log, many).persist()
        days = self._days(new)
        if days:
            again = self._decided(new, log.where(F.col("day").isin(days)), many)
            rows = again.select(*MESSAGE, "user_id", "message_date", "known", "decision", F.to_date("message_date").alias("day"), number)
            sinks.write_partitions(rows, self.decisions, ["day", "batch"])
        new.unpersist()
        updates.unpersist()

    def _log(self, spark: SparkSession) -> DataFrame:
        log = sinks.read_optional(spark, self.decisions, DECISIONS)
        return spark.createDataFrame([], DECISIONS) if log is None else log

    def _new_messages(self, updates: DataFrame, log: DataFrame, many: bool) -> DataFrame:
        """The batch's messages that no earlier copy stands for, and as copies the stored ones that they come before.

        Both logs of keys are narrowed to the keys of the batch, the small side.
        """
        key = ["msg_id", "group_id"]
        fresh = routing.message_candidates(updates, self.stored["supergroups"], self.bot_id)
        keys = beside(fresh.select(*key), many)
        known = self.stored["messages"].select(*key).join(keys, key, "left_semi").distinct().withColumn("known", F.lit(True))
        valid = newest(log.join(keys, key, "left_semi")).where(F.col("decision") != COPY)
        before = valid.select(*key, F.struct("message_date", "seq", "user_id").alias("was"))
        now = F.struct("message_date", "seq", "user_id")
        first = fresh.join(beside(before, many), key, "left").where(F.col("was").isNull() | (F.struct("message_date", "seq") < F.struct("was.message_date", "was.seq")))
        first = first.join(beside(known, many), key, "left").withColumn("known", F.coalesce("known", F.lit(False)))
        none = F.lit(None).cast("string")
        both = F.array(F.struct(now.alias("m"), none.alias("decision")), F.struct(F.col("was").alias("m"), F.lit(COPY).alias("decision")))
        rows = first.select(*key, "known", F.explode(both).alias("r")).where("r.m IS NOT NULL")
        return rows.select(*key, "r.m.seq", "r.m.user_id", "r.m.message_date", "known", "r.decision", self._window("r.m.message_date"))

    def _window(self, ts: str) -> F.Column:
        return moderation.window_index(F.col(ts), self.longest).alias("window")

    def _days(self, new: DataFrame) -> list[dt.date]:
        """All days that the flood windows of the messages reach into."""
        start = F.timestamp_seconds(F.col("window") * self.longest)
        end = F.timestamp_seconds((F.col("window") + 1) * self.longest - 1)
        days = new.where("window IS NOT NULL").select(F.explode(F.sequence(F.to_date(start), F.to_date(end))).alias("day"))
        return [r.day for r in days.distinct().collect()]

    def _decided(self, new: DataFrame, log: DataFrame, many: bool) -> DataFrame:
        """Decide the flood windows of the new messages over all their messages; returns what differs from the log."""
        place = ["group_id", "sender", "window"]
        sender = F.xxhash64("user_id").alias("sender")  # never NULL, so that it joins
        windows = new.select("group_id", sender, "window").distinct()
        theirs = log.select("*", sender, self._window("message_date")).join(beside(windows, many), place, "left_semi")
        stored = newest(theirs.drop("sender", "window")).join(beside(new.select(*MESSAGE), many), MESSAGE, "left_anti").where(F.col("decision") != COPY)
        valid = stored.unionByName(new.where("decision IS NULL").drop("window"))
        flagged = moderation.flood_flags(valid, self.rules)
        decided = flagged.withColumn("now", F.when(F.col("_kept"), F.lit(KEPT)).otherwise(F.lit(FLOOD)))
        changed = decided.where(~F.col("decision").eqNullSafe(F.col("now"))).withColumn("decision", F.col("now"))
        copies = new.where(F.col("decision") == COPY)
        columns = [*MESSAGE, "user_id", "message_date", "known", "decision"]
        return changed.select(*columns).unionByName(copies.select(*columns))

    def messages(self, spark: SparkSession) -> DataFrame:
        """The messages that the feed adds to the stored ones."""
        kept = newest(self._log(spark)).where((F.col("decision") == KEPT) & ~F.col("known"))
        return kept.select("msg_id", "group_id", "user_id", "message_date")

    def current(self, spark: SparkSession, name: str) -> DataFrame:
        """A stored table with all updates of the feed so far applied."""
        table, groups = self.stored[name], self.stored["supergroups"]
        updates = sinks.read_optional(spark, self.raw, schemas.UPDATES)
        if updates is None:
            return table
        if name == "supergroups":
            return maintenance.reachability_by_latest(maintenance.upsert_groups(table, updates, self.bot_id), updates, self.bot_id)
        if name == "supergroups_ref":
            return maintenance.upsert_group_profiles(table, updates, groups, self.bot_id)
        if name == "users_ref":
            return maintenance.upsert_user_profiles(table, updates, groups, self.bot_id)
        return maintenance.upsert_users(table, updates)

    def write_tables(self, spark: SparkSession, as_of) -> None:
        """Store the current tables as snapshots."""
        for name in TABLES:
            sinks.write_snapshot(self.current(spark, name), self.tables, name, as_of)
