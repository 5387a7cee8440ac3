"""Exact deduplication with keyed streaming state.

Every arriving text leaves a light record: its digest, its identifier and
where its content is stored. A streaming aggregation keeps, per digest and
without expiry, the best record seen so far and the number of arrivals; the
state lives in the disk-backed RocksDB store, so it may outgrow memory. After
the stream has caught up, digests that were hit more than once have their
whole texts compared before any document is called a copy.
"""

from __future__ import annotations

from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chatrank.llm.rows import ASCII_SPACE, numbered
from chatrank.session import run_dir

#: Keep state on disk rather than in memory, and close a store once its batch is stored, which frees its local files.
STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.unloadOnCommit": "true",
}


def without_space(text: Column) -> Column:
    """The text without any ASCII white space."""
    return F.regexp_replace(text, f"[{ASCII_SPACE}]+", "")


def sha256(text: Column) -> Column:
    return F.sha2(text, 256)


@contextmanager
def _disk_backed_state(spark: SparkSession):
    before = {key: spark.conf.get(key) for key in STATE_SETTINGS}
    for key, value in STATE_SETTINGS.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in before.items():
            spark.conf.set(key, value)


def arrival_records(docs: DataFrame, digest=sha256) -> DataFrame:
    """One light record for each row: digest of the normalised text, length, identifier, content locator and row number.

    Rows that bring a number in ``_row`` keep it.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    return docs.select(
        "doc_id",
        F.length(text).cast("long").alias("n_chars"),
        digest(without_space(text)).alias("digest"),
        F.input_file_name().alias("stored_in"),
        (F.col("_row") if "_row" in docs.columns else F.monotonically_increasing_id()).alias("row_no"),
    )


def seen_texts(arrivals: DataFrame) -> DataFrame:
    """Per digest, the record that stays and the number of arrivals; works on streams and tables.

    The longest original text stays, then the smallest identifier (a NULL
    identifier last), then the earliest row.
    """
    best = F.struct(
        (-F.col("n_chars")).alias("shorter"),
        F.col("doc_id").isNull().alias("unnamed"),
        F.col("doc_id").alias("keep_id"),
        F.col("row_no").alias("keep_row"),
        F.col("stored_in").alias("stored_in"),
    )
    return arrivals.groupBy("digest").agg(F.min(best).alias("best"), F.count(F.lit(1)).alias("group_size"))


def follow_arrivals(spark: SparkSession, path: str, schema, checkpoint: str, files_per_batch: int | None = None) -> DataFrame:
    """Bring the keyed state at ``checkpoint`` up to date with the arrival files in ``path`` and return it.

    A later call with the same folders takes in only files that are new since
    then. The result has one row per digest.
    """
    reader = spark.readStream.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    with _disk_backed_state(spark):
        query = (
            seen_texts(reader.parquet(path))
            .writeStream.outputMode("update")
            .format("noop")
            .option("checkpointLocation", checkpoint)
            .trigger(availableNow=True)
            .start()
        )
        query.awaitTermination()
    state = spark.read.format("statestore").load(checkpoint)
    return state.select("key.digest", F.col("value.min").alias("best"), F.col("value.count").alias("group_size"))


def check_hits(docs: DataFrame, state: DataFrame, digest=sha256) -> None:
    """Compare the whole normalised texts behind every digest that was hit more than once.

    Grouping by the text itself combines copies before the shuffle, so a group
    of any size costs one text per task. Raises if one digest stands for two texts.
    """
    text = without_space(F.coalesce(F.col("text"), F.lit("")))
    hits = state.filter("group_size > 1").select("digest")
    different = (
        docs.select(digest(text).alias("digest"), text.alias("whole"))
        .join(hits, "digest", "left_semi")
        .groupBy("whole")
        .agg(F.first("digest").alias("digest"))
        .groupBy("digest")
        .count()
        .filter("count > 1")
    )
    if clash := different.take(1):
        raise ValueError(f"digest {clash[0]['digest']} stands for more than one text; use a stronger digest")


def exact_copies(docs: DataFrame, digest=sha256, files_per_batch: int | None = None) -> DataFrame:
    """Say for every row which document stays of those with an equal text.

    Texts are equal when they are identical without ASCII white space. A NULL
    text counts as empty, and empty texts are copies of each other. Rows that
    repeat a document count as copies: one row stays. Returns ``doc_id``,
    ``keep_id``, ``group_size``, ``kept`` and ``text_sha256``, one row per row
    of ``docs``; other columns of ``docs`` are ignored.
    """
    return _judged(docs, digest, files_per_batch).drop("row_no")


def _judged(docs: DataFrame, digest=sha256, files_per_batch: int | None = None) -> DataFrame:
    """What ``exact_copies`` returns, with the number of every row."""
    spark = docs.sparkSession
    folder = run_dir(spark, "exact-copies")
    arrivals = arrival_records(docs, digest)
    arrivals.write.parquet(f"{folder}/arrivals")
    state = follow_arrivals(spark, f"{folder}/arrivals", arrivals.schema, f"{folder}/state", files_per_batch)
    check_hits(docs, state, digest)
    return (
        spark.read.schema(arrivals.schema)
        .parquet(f"{folder}/arrivals")
        .join(state, "digest")
        .select(
            "row_no",
            "doc_id",
            F.col("best.keep_id").alias("keep_id"),
            "group_size",
            (F.col("row_no") == F.col("best.keep_row")).alias("kept"),
            F.col("digest").alias("text_sha256"),
        )
    )


def drop_copies(docs: DataFrame) -> DataFrame:
    """The documents without exact copies, with all their columns.

    Rows are decided one by one, so a missing or repeated identifier doesn't matter.
    """
    rows = numbered(docs, "exact-rows")
    kept = _judged(rows).filter("kept").select(F.col("row_no").alias("_row"))
    return rows.join(kept, "_row", "left_semi").select(*docs.columns)
