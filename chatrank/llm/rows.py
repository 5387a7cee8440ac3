"""Small helpers shared by the text operators: columns, Arrow batches and stored intermediates."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chatrank.session import run_dir

#: The ASCII white space that separates words, as a Java regular-expression class body.
ASCII_SPACE = " \\t-\\r"

#: Characters of text handled together inside a task, which bounds the memory that word lists take.
CHARS_AT_ONCE = 1_000_000


def documents(docs: DataFrame) -> DataFrame:
    """Only ``doc_id`` and ``text``, with NULL texts made empty."""
    return docs.select("doc_id", F.coalesce(F.col("text"), F.lit("")).alias("text"))


def stored(df: DataFrame, job: str) -> DataFrame:
    """The same rows, written once to the shared folder and read back.

    Later steps read the files, so neither a second use nor a lost executor
    repeats the work, and values such as generated row numbers stay fixed.
    """
    path = run_dir(df.sparkSession, job)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def numbered(docs: DataFrame, job: str) -> DataFrame:
    """The same rows, stored, with a number of their own in ``_row``; decisions by it hold for single rows, whatever their identifiers."""
    return stored(docs.withColumn("_row", F.monotonically_increasing_id()), job)


def read_documents(spark: SparkSession, tables_dir: str, name: str = "documents") -> DataFrame:
    """One table of the folder, with the columns it has."""
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def text_batches(batches: Iterator[pa.RecordBatch], chars: int = CHARS_AT_ONCE) -> Iterator[tuple[list, list[str]]]:
    """Cut Arrow batches of (id, text) into lists of about ``chars`` characters; a longer text comes alone."""
    for batch in batches:
        ids, texts, held = [], [], 0
        for key, text in zip(batch.column(0), batch.column(1), strict=True):
            value = text.as_py()
            if texts and held + len(value) > chars:
                yield ids, texts
                ids, texts, held = [], [], 0
            ids.append(key.as_py())
            texts.append(value)
            held += len(value)
        if texts:
            yield ids, texts


def map_texts(docs: DataFrame, make: Callable[[], Callable], schema: str) -> DataFrame:
    """Run a function over the texts of every partition, a bounded amount of text at a time.

    ``make`` builds, once per task, a function of (ids, texts) that returns a
    dict of result columns named as in ``schema``.
    """
    names = [part.split()[0] for part in schema.split(",")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        work = make()
        for ids, texts in text_batches(batches):
            out = work(ids, texts)
            yield pa.RecordBatch.from_pydict({n: out[n] for n in names}, schema=arrow)

    from pyspark.sql.pandas.types import to_arrow_schema
    from pyspark.sql.types import StructType

    arrow = to_arrow_schema(StructType.fromDDL(schema))
    return documents(docs).mapInArrow(run, schema)
