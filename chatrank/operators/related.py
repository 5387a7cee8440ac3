"""Groups that share their writers: a top-k set-similarity join.

Writers in few groups are the common case: the pairs of their groups are
counted. A writer in very many groups would make a pair of every two of them,
so busy writers are treated apart. Groups with the same busy writers form a
class, and any two classes share a fixed number of them. Of all groups that
share as many with a class, the smallest are the most similar, so only the k
smallest (and one more, as a group is not related to itself) can reach the top
by busy writers alone.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Writers in more groups than this are busy.
BUSY = 200


def related_groups(messages: DataFrame, groups: DataFrame, k: int = 10, busy: int = BUSY) -> DataFrame:
    """The ``k`` most similar other groups of every group, by writers shared over writers of either.

    ``groups`` names the groups to compare. Ties go to the smaller id. The
    result doesn't depend on ``busy``, which only decides how it is found.
    """
    wrote = messages.where(F.col("user_id").isNotNull()).join(groups.select("group_id"), "group_id", "left_semi")
    wrote = wrote.select("group_id", "user_id").distinct()
    sizes = wrote.groupBy("group_id").agg(F.count(F.lit(1)).alias("size"))
    reach = wrote.groupBy("user_id").agg(F.count(F.lit(1)).alias("reach"))
    few = wrote.join(reach.where(F.col("reach").between(2, busy)), "user_id", "left_semi")
    many = wrote.join(reach.where(F.col("reach") > busy), "user_id", "left_semi")

    # Groups by their busy writers; a group without any has no class.
    classes = many.groupBy("group_id").agg(F.xxhash64(F.array_sort(F.collect_list("user_id"))).alias("class"))
    members = classes.join(sizes, "group_id")
    of_class = members.groupBy("class").agg(F.min("group_id").alias("group_id")).join(many, "group_id").select("class", "user_id")
    other = of_class.withColumnRenamed("class", "other")
    shared = of_class.join(other, "user_id").groupBy("class", "other").agg(F.count(F.lit(1)).alias("common"))

    by_size = Window.partitionBy("class").orderBy("size", "group_id")
    smallest = members.withColumn("n", F.row_number().over(by_size)).where(F.col("n") <= k + 1)
    smallest = smallest.select(F.col("class").alias("other"), F.col("group_id").alias("related_id"), "size")
    alike = Window.partitionBy("class", "common").orderBy("size", "related_id")
    reachable = shared.join(smallest, "other").withColumn("n", F.row_number().over(alike)).where(F.col("n") <= k + 1)
    by_busy = classes.join(reachable.select("class", "related_id"), "class").where("group_id != related_id")

    lists = few.groupBy("user_id").agg(F.array_sort(F.collect_list("group_id")).alias("ids"))  # at most ``busy`` groups
    pairs = lists.select("ids", F.posexplode("ids").alias("i", "a")).select("a", F.explode(F.expr("slice(ids, i + 2, size(ids))")).alias("b"))
    counted = pairs.groupBy("a", "b").agg(F.count(F.lit(1)).alias("n"))
    both = F.explode(F.array(F.struct(F.col("a").alias("group_id"), F.col("b").alias("related_id")),
                             F.struct(F.col("b").alias("group_id"), F.col("a").alias("related_id"))))
    by_few = counted.select(both.alias("p"), "n").select("p.*", "n")

    found = by_few.unionByName(by_busy.select("group_id", "related_id", F.lit(0).cast("long").alias("n")))
    found = found.groupBy("group_id", "related_id").agg(F.sum("n").alias("n"))
    theirs = sizes.select(F.col("group_id").alias("related_id"), F.col("size").alias("related_size"))
    their_class = classes.select(F.col("group_id").alias("related_id"), F.col("class").alias("other"))
    whole = (
        found.join(sizes, "group_id").join(theirs, "related_id")
        .join(classes, "group_id", "left").join(their_class, "related_id", "left").join(shared, ["class", "other"], "left")
        .withColumn("n_shared", F.col("n") + F.coalesce("common", F.lit(0)))
        .withColumn("similarity", F.col("n_shared") / (F.col("size") + F.col("related_size") - F.col("n_shared")))
    )
    order = Window.partitionBy("group_id").orderBy(F.col("similarity").desc(), "related_id")
    return whole.withColumn("place", F.row_number().over(order)).where(F.col("place") <= k).select(
        "group_id", "related_id", "n_shared", "similarity", "place"
    )
