"""Connected components of a large set of links, by repeated contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chatrank.llm.rows import stored


def components(links: DataFrame) -> DataFrame:
    """Label every linked node so that nodes share a label exactly when links connect them.

    ``links`` has the long columns ``a`` and ``b``; the result has ``node`` and
    ``label``, where a label is one of the component's nodes. In each round
    every node joins the neighbour (or itself) with the smallest hash of that
    round, and the links are redrawn between the joined nodes. A fresh hash
    each round removes a fixed share of the nodes on average, whatever the
    shape of the component, so the number of rounds grows with the logarithm
    of the largest component.
    """
    rest = stored(links.filter("a != b").distinct(), "component-links")
    labels, turn = None, 0
    while not rest.isEmpty():
        both = rest.select("a", "b").union(rest.select(F.col("b").alias("a"), F.col("a").alias("b")))
        turn += 1
        lot = F.xxhash64("b", F.lit(turn))
        nearest = both.groupBy("a").agg(F.min(F.struct(lot.alias("lot"), "b")).alias("best"))
        own = F.struct(F.xxhash64("a", F.lit(turn)).alias("lot"), F.col("a").alias("b"))
        joined = stored(nearest.select("a", F.least("best", own)["b"].alias("into")), "component-steps")
        left, right = joined.select("a", F.col("into").alias("x")), joined.select(F.col("a").alias("b"), F.col("into").alias("y"))
        rest = stored(
            rest.join(left, "a").join(right, "b").filter("x != y")
            .select(F.least("x", "y").alias("a"), F.greatest("x", "y").alias("b")).distinct(),
            "component-links",
        )
        if labels is None:
            labels = joined.select(F.col("a").alias("node"), F.col("into").alias("label"))
        else:
            moved = joined.select(F.col("a").alias("label"), "into")
            labels = labels.join(moved, "label", "left").select("node", F.coalesce("into", "label").alias("label"))
            labels = stored(labels, "component-labels")
    if labels is None:
        return rest.select(F.col("a").alias("node"), F.col("b").alias("label"))
    return labels
