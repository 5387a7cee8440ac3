"""Ranking helpers shared by every leaderboard.

Boards rank with competition ranking: ties share a rank and leave a gap
(1, 1, 3). The tie-breaker never enters ``rank()``; it only enters the
``row_number()`` that fixes a display position.

Every board partitions by region, of which there are only a handful, so the
input of a ranking step must already be one row per group; the operators
aggregate before they rank.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _cols(names: str | Sequence[str]) -> list[str]:
    return [names] if isinstance(names, str) else list(names)


def rank_desc(df: DataFrame, value: str, partition: str | Sequence[str], out: str = "rank") -> DataFrame:
    """Add a competition rank by ``value`` descending within ``partition`` (NULL keys form one partition)."""
    w = Window.partitionBy(*_cols(partition)).orderBy(F.col(value).desc())
    return df.withColumn(out, F.rank().over(w))


def position(df: DataFrame, partition: str | Sequence[str], order: Sequence[Column], out: str = "position") -> DataFrame:
    """Add a 1-based display position within ``partition`` by the given order."""
    w = Window.partitionBy(*_cols(partition)).orderBy(*order)
    return df.withColumn(out, F.row_number().over(w))


class SortKey:
    """One column of a total order: name, direction and NULL placement."""

    def __init__(self, column: Column, name: str, descending: bool = False, nulls_first: bool | None = None):
        self.column = column
        self.name = name
        self.descending = descending
        self.nulls_first = (not descending) if nulls_first is None else nulls_first

    def order(self, col: Column | None = None) -> Column:
        c = self.column if col is None else col
        if self.descending:
            return c.desc_nulls_first() if self.nulls_first else c.desc_nulls_last()
        return c.asc_nulls_first() if self.nulls_first else c.asc_nulls_last()


def global_position(df: DataFrame, order: Sequence[SortKey], coarse: Sequence[SortKey], out: str = "rank") -> DataFrame:
    """1-based position of every row in one total order, without a single-partition window over ``df``.

    ``coarse`` must be a monotone coarsening of ``order`` (ordering by the coarse
    keys, then by ``order`` within equal coarse keys, equals ordering by
    ``order``). Rows are counted per coarse key, a running sum over that much
    smaller table gives each coarse group its offset, and positions inside a
    coarse group come from a window partitioned by the coarse key. The last
    coarse key should split large tie groups (for example by id range); it is
    summed up within the keys before it, so only the distinct values of those
    are ever ordered in one task, and that table does not grow with the ids.
    """
    keyed = df.withColumns({k.name: k.column for k in coarse})
    names = [k.name for k in coarse]
    counts = keyed.groupBy(*names).agg(F.count(F.lit(1)).alias("_n"))
    before = (Window.unboundedPreceding, -1)
    *outer, last = coarse
    within = Window.partitionBy(*[k.name for k in outer]).orderBy(last.order(F.col(last.name))).rowsBetween(*before)
    placed = counts.withColumn("_inside", F.coalesce(F.sum("_n").over(within), F.lit(0)))
    if outer:
        running = Window.orderBy(*[k.order(F.col(k.name)) for k in outer]).rowsBetween(*before)
        groups = counts.groupBy(*[k.name for k in outer]).agg(F.sum("_n").alias("_all"))
        groups = groups.select(
            *[F.col(k.name).alias(f"_g_{k.name}") for k in outer], F.coalesce(F.sum("_all").over(running), F.lit(0)).alias("_ahead")
        )
        same = reduce(and_, [F.col(k.name).eqNullSafe(F.col(f"_g_{k.name}")) for k in outer])
        placed = placed.join(groups, same)
    ahead = F.col("_ahead") if outer else F.lit(0)
    offsets = placed.select(*[F.col(n).alias(f"_o_{n}") for n in names], (ahead + F.col("_inside")).alias("_offset"))
    cond = None
    for n in names:
        c = F.col(n).eqNullSafe(F.col(f"_o_{n}"))
        cond = c if cond is None else cond & c
    joined = keyed.join(offsets, cond, "inner").drop(*[f"_o_{n}" for n in names])
    inner = Window.partitionBy(*[F.col(n) for n in names]).orderBy(*[k.order() for k in order])
    return joined.withColumn(out, (F.col("_offset") + F.row_number().over(inner)).cast("int")).drop("_offset", *names)
