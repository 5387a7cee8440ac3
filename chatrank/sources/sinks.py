"""Where jobs write: versioned snapshots, replaceable outboxes and idempotent appends.

- A *snapshot* (boards, rank profiles, user statistics, next dimension tables)
  is written to a new folder per run, ``<root>/<name>/as_of=<t>/run=<id>``, and
  recorded in a small manifest table once the write has finished. Readers take
  the newest recorded run, so a snapshot being read is never overwritten and a
  failed write is never seen.
- An *outbox* is a snapshot too: a rerun for the same ``as_of`` writes a new
  version, which readers take instead, even if it is empty.
- An *append* (messages, member snapshots) first removes rows whose key is
  already stored, so a rerun appends nothing twice, and writes partitioned by
  day.
"""

from __future__ import annotations

import datetime as dt
import os
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chatrank.functions.timeutil import to_datetime, ts_lit
from chatrank.session import run_dir

MANIFEST = "_manifest"


def _as_of_text(as_of) -> str:
    return to_datetime(as_of).strftime("%Y-%m-%dT%H-%M-%S")


def read_optional(spark: SparkSession, path: str, schema=None) -> DataFrame | None:
    """The Parquet data at ``path``, or None when nothing has been written there yet."""
    try:
        reader = spark.read.schema(schema) if schema is not None else spark.read
        return reader.parquet(path)
    except AnalysisException:
        return None


def stored(df: DataFrame, job: str) -> DataFrame:
    """The same rows, written once below the session's shared folder and read back, for results that several steps need."""
    path = run_dir(df.sparkSession, job)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def write_snapshot(
    df: DataFrame,
    root: str,
    name: str,
    as_of,
    partition_by: list[str] | None = None,
    sort_by: list[str] | None = None,
    partitions: int | None = None,
) -> str:
    """Write a new snapshot version and record it in the manifest; returns its path.

    With ``sort_by``, rows are range-partitioned and sorted by those keys, so a
    lookup by key reads one file's row groups (Parquet min/max statistics).
    """
    spark = df.sparkSession
    run = f"{dt.datetime.now(dt.timezone.utc).strftime('%Y%m%d%H%M%S%f')}-{uuid.uuid4().hex[:8]}"
    path = os.path.join(root, name, f"as_of={_as_of_text(as_of)}", f"run={run}")
    out = df
    if sort_by:
        n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
        out = out.repartitionByRange(n, *sort_by).sortWithinPartitions(*sort_by)
    writer = out.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    record = spark.range(1).select(
        F.lit(name).alias("name"), ts_lit(as_of).alias("as_of"), F.lit(run).alias("run"), F.lit(path).alias("path"),
        F.current_timestamp().alias("written_at"),
    )
    record.coalesce(1).write.mode("append").parquet(os.path.join(root, name, MANIFEST))
    return path


def latest_snapshot_path(spark: SparkSession, root: str, name: str, as_of=None) -> str | None:
    """Path of the newest recorded snapshot of ``name`` (latest as_of or the given one, then latest run)."""
    manifest = read_optional(spark, os.path.join(root, name, MANIFEST))
    if manifest is None:
        return None
    if as_of is not None:
        manifest = manifest.where(F.col("as_of") == ts_lit(as_of))
    rows = manifest.orderBy(F.col("as_of").desc(), F.col("run").desc()).select("path").limit(1).collect()
    return rows[0].path if rows else None


def read_latest_snapshot(spark: SparkSession, root: str, name: str) -> DataFrame | None:
    path = latest_snapshot_path(spark, root, name)
    return None if path is None else spark.read.parquet(path)


def write_outbox(df: DataFrame, root: str, name: str, as_of) -> DataFrame:
    """Write the outbox of one ``as_of`` as a new version and return it; readers take the newest version.

    A rerun so replaces all earlier rows of that ``as_of``, also when it has none itself.
    """
    path = write_snapshot(df, root, name, as_of)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def read_outbox(spark: SparkSession, root: str, name: str, as_of, schema) -> DataFrame:
    """The newest outbox of one ``as_of``, with the declared columns; empty when none was written."""
    path = latest_snapshot_path(spark, root, name, as_of)
    return spark.createDataFrame([], schema) if path is None else spark.read.schema(schema).parquet(path)


def append_new(df: DataFrame, path: str, key: list[str], day_column: str, existing: DataFrame | None = None) -> DataFrame:
    """Append rows whose key is not yet stored at ``path`` (or in ``existing``), partitioned by day.

    The new rows are first written to a staging folder beside the store, so the
    rows returned are exactly the rows appended, and the anti-join is not
    re-evaluated against the grown store. Rerunning with the same input
    appends nothing, because every key is then already present.
    """
    spark = df.sparkSession
    stored = read_optional(spark, path)
    new = df
    for k in [t.select(*key) for t in (stored, existing) if t is not None]:
        new = new.join(k, key, "left_anti")
    staging = os.path.join(os.path.dirname(path.rstrip("/")), "_staging", f"{os.path.basename(path.rstrip('/'))}-{uuid.uuid4().hex}")
    new.write.mode("errorifexists").parquet(staging)
    staged = spark.read.parquet(staging)
    staged.withColumn("day", F.to_date(F.col(day_column))).write.mode("append").partitionBy("day").parquet(path)
    return staged


def write_partitions(df: DataFrame, path: str, partition_by: list[str]) -> None:
    """Write ``df`` replacing only the partitions it contains (a replayed batch replaces its own)."""
    spark = df.sparkSession
    previous = spark.conf.get("spark.sql.sources.partitionOverwriteMode")
    spark.conf.set("spark.sql.sources.partitionOverwriteMode", "dynamic")
    try:
        df.write.mode("overwrite").partitionBy(*partition_by).parquet(path)
    finally:
        spark.conf.set("spark.sql.sources.partitionOverwriteMode", previous)


def lookup_latest(spark: SparkSession, root: str, name: str, requests: DataFrame, key: list[str]) -> DataFrame | None:
    """Rows of the newest snapshot of ``name`` whose key appears in ``requests`` (a semi join).

    Snapshots written with ``sort_by=key`` keep each key in one file's row
    groups, so the semi join reads little beyond the requested keys.
    """
    snapshot = read_latest_snapshot(spark, root, name)
    if snapshot is None:
        return None
    return snapshot.join(requests.select(*key).distinct(), key, "left_semi")
