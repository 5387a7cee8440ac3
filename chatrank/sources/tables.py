"""Typed scans of the stored tables and the input feeds.

``load_table`` reads Parquet with the fixed schema, so a later projection or
time filter reaches the scan as ``ReadSchema`` / ``PushedFilters``. A stored
file that lacks a column entirely gets the column's default (or NULL).
Feeds may deliver an update twice; ``distinct_events`` keeps one row per
``seq`` with a map-side combine, so many copies of one row never meet in a
single task.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chatrank.sources import schemas


def table_path(tables_dir: str, name: str) -> str:
    """Location of a table below a folder: ``<dir>/<name>.parquet``."""
    return os.path.join(tables_dir, f"{name}.parquet")


def load_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Scan one table with its fixed schema, filling absent columns with defaults."""
    schema = schemas.ALL[name]
    path = table_path(tables_dir, name)
    present = set(spark.read.parquet(path).schema.fieldNames())
    df = spark.read.schema(schema).parquet(path)
    missing = [f for f in schema.fields if f.name not in present]
    if missing:
        defaults = schemas.DEFAULTS.get(name, {})
        df = df.withColumns(
            {f.name: F.expr(defaults.get(f.name, "NULL")).cast(f.dataType) for f in missing}
        )
    return df.select(*schema.fieldNames())


def load_tables(spark: SparkSession, tables_dir: str, names=None) -> dict[str, DataFrame]:
    """Typed scans of several tables (by default the seven stored tables)."""
    return {n: load_table(spark, tables_dir, n) for n in (names or schemas.STORED)}


def distinct_events(feed: DataFrame, key: str = "seq") -> DataFrame:
    """One row per event key; rows sharing the key are identical copies."""
    return feed.dropDuplicates([key])


class Tables:
    """Lazy, cached-by-name access to the tables of one folder."""

    def __init__(self, spark: SparkSession, tables_dir: str):
        self.spark = spark
        self.dir = tables_dir
        self._frames: dict[str, DataFrame] = {}

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_") or name not in schemas.ALL:
            raise AttributeError(name)
        if name not in self._frames:
            self._frames[name] = load_table(self.spark, self.dir, name)
        return self._frames[name]

    def __getitem__(self, name: str) -> DataFrame:
        return getattr(self, name)
