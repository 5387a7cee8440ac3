"""Mix sources to target weights with a low-discrepancy schedule.

Slot ``i`` of the mix belongs to the source whose share of the cumulative
target weights holds the golden-ratio point ``frac(i * phi)``, which spreads
every source evenly over the whole mix. The slots of a source are numbered,
and its k-th slot takes the k-th block of an equal number of words from the
source's shuffled documents, starting again at the first document when they
run out. Once a source has given its target, its further slots stay empty.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from chatrank.llm.rows import ASCII_SPACE, numbered, stored

GOLDEN = (math.sqrt(5) - 1) / 2

#: Cells that the interval of cumulative weights is cut into, so that points find their source by an equal key.
CELLS = 4096

#: Parts that the documents of one source are dealt into, and slots in one part; running sums go by part first.
PARTS = 1024
SLOTS_PER_PART = 4096


def word_sizes(docs: DataFrame) -> DataFrame:
    """Row number (that in ``_row`` if there is one), identifier, source and number of words (runs without ASCII white space) of every document."""
    return docs.select(
        (F.col("_row") if "_row" in docs.columns else F.monotonically_increasing_id()).alias("row_no"),
        "doc_id",
        "source",
        F.regexp_count(F.coalesce(F.col("text"), F.lit("")), F.lit(f"[^{ASCII_SPACE}]+")).cast("long").alias("size"),
    )


def source_targets(sizes: DataFrame, weights: Sequence[float] = (5, 2, 1), most: int = 3) -> DataFrame:
    """The number of words that the mix should take from each source.

    Sources in code-point order (NULL last) get the weights in turn and share
    the total size by them. No target exceeds ``most`` times its source's
    size; what is above goes to the others by weight. Sources reach their
    limit in the order of limit over weight, so one running sum finds the
    level at which the rest settles. The windows run over one row per source.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    cycle = F.array(*[F.lit(float(w)) for w in weights])
    sources = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    weighed = sources.withColumn("weight", F.get(cycle, (F.row_number().over(by_name) - 1) % len(weights)))
    weighed = weighed.withColumn("limit", F.col("source_size") * float(most))
    by_level = Window.orderBy(F.col("limit") / F.col("weight"), F.col("source").asc_nulls_last())
    everything = Window.partitionBy()
    before, after = by_level.rowsBetween(Window.unboundedPreceding, -1), by_level.rowsBetween(0, Window.unboundedFollowing)
    filled = weighed.select(
        "*",
        F.sum("source_size").over(everything).alias("total"),
        F.coalesce(F.sum("limit").over(before), F.lit(0.0)).alias("limits_before"),
        F.sum("weight").over(after).alias("weight_left"),
    ).withColumn("full", F.col("limit") * F.col("weight_left") <= F.col("weight") * (F.col("total") - F.col("limits_before")))
    open_weight = F.sum(F.when(~F.col("full"), F.col("weight"))).over(everything)
    taken = F.coalesce(F.sum(F.when(F.col("full"), F.col("limit"))).over(everything), F.lit(0.0))
    return filled.select(
        "source",
        "source_size",
        F.when(F.col("full"), F.col("limit"))
        .otherwise((F.col("total") - taken) * F.col("weight") / open_weight)
        .alias("target"),
    ).withColumn("words", F.least(F.round("target").cast("long"), F.col("source_size") * most))


def schedule(targets: DataFrame, block: int) -> DataFrame:
    """Slots of the mix: their place ``slot``, their source and their number ``k`` within the source.

    Sources share the slots by their numbers of blocks. Among the first n
    golden-ratio points no gap is wider than 2 / n, so twice as many slots as
    blocks have one for every block of every source.
    """
    spark = targets.sparkSession
    shares = targets.filter("words > 0").select("source", F.ceil(F.col("words") / block).alias("blocks"))
    total = shares.agg(F.sum("blocks")).first()[0] or 0
    upto = F.sum("blocks").over(Window.orderBy(F.col("source").asc_nulls_last()).rowsBetween(Window.unboundedPreceding, 0))
    shares = shares.select(
        "source", "blocks", (upto / F.lit(float(max(total, 1)))).alias("high"), ((upto - F.col("blocks")) / F.lit(float(max(total, 1)))).alias("low")
    ).withColumn("cell", F.explode(F.sequence(F.floor(F.col("low") * CELLS), F.floor(F.col("high") * CELLS))))
    # i = a * 2^20 + b keeps the products small, so that the fraction stays exact enough for very long mixes.
    turn = F.shiftright("id", 20) * F.lit(math.fmod(GOLDEN * 2**20, 1.0)) + (F.col("id") % 2**20) * F.lit(GOLDEN)
    points = spark.range(2 * total).select(F.col("id").alias("slot"), (turn - F.floor(turn)).alias("point"))
    drawn = (
        points.withColumn("cell", F.floor(F.col("point") * CELLS))
        .join(shares, "cell")
        .filter("point >= low AND point < high")
        .select("slot", "source", "blocks", F.floor(F.col("slot") / SLOTS_PER_PART).alias("part"))
    )
    return _numbered(drawn, F.lit(1), ["slot"], "k").filter("k < blocks").select("slot", "source", "k")


def _numbered(rows: DataFrame, amount, order: list, out: str) -> DataFrame:
    """Running sum of ``amount`` before each row of a source, in the order of ``part`` and then ``order``.

    Sums per part come first, so no task orders more than one part of a source
    or the short list of its parts.
    """
    rows = rows.withColumn("_amount", amount)
    parts = rows.groupBy("source", "part").agg(F.sum("_amount").alias("_in_part"))
    earlier = Window.partitionBy("source").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = parts.select(
        F.col("source").alias("_source"),
        F.col("part").alias("_part"),
        F.coalesce(F.sum("_in_part").over(earlier), F.lit(0)).alias("_offset"),
    )
    within = Window.partitionBy("source", "part").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    same = F.col("source").eqNullSafe(F.col("_source")) & (F.col("part") == F.col("_part"))
    return (
        rows.withColumn("_before", F.coalesce(F.sum("_amount").over(within), F.lit(0)))
        .join(parts, same)
        .withColumn(out, F.col("_offset") + F.col("_before"))
        .drop("_amount", "_source", "_part", "_offset", "_before")
    )


def mix_pieces(sizes: DataFrame, targets: DataFrame, most: int = 3, block: int = 1024, seed: int = 17) -> DataFrame:
    """The mix, piece by piece: ``slot``, ``source``, ``row_no``, ``doc_id``, ``turn``, first word ``start`` and number of ``words``.

    ``turn`` counts the times that the source started again. Reading the
    pieces by slot, and within a slot as they lie in the block, gives the mix.
    """
    shuffled = F.xxhash64("doc_id", F.lit(seed))
    laid = _numbered(
        sizes.filter("size > 0").withColumn("shuffle", shuffled).withColumn("part", F.pmod(F.col("shuffle"), F.lit(PARTS))),
        F.col("size"),
        ["shuffle", "row_no"],
        "first",
    )
    wanted = targets.filter("words > 0").select(F.col("source").alias("_from"), "source_size", F.col("words").alias("wanted"))
    rounds = laid.join(wanted, F.col("source").eqNullSafe(F.col("_from"))).withColumn(
        "turn", F.explode(F.sequence(F.lit(0), F.lit(most - 1)))
    ).withColumn("at", F.col("first") + F.col("turn") * F.col("source_size"))
    ends = F.least(F.col("at") + F.col("size"), F.col("wanted"))
    pieces = (
        rounds.filter("at < wanted")
        .withColumn("end", ends)
        .withColumn("k", F.explode(F.sequence(F.floor(F.col("at") / block), F.floor((F.col("end") - 1) / block))))
        .withColumn("from", F.greatest(F.col("at"), F.col("k") * block))
        .withColumn("words", F.least(F.col("end"), (F.col("k") + 1) * block) - F.col("from"))
    )
    slots = schedule(targets, block).select("slot", F.col("source").alias("_slot_of"), F.col("k").alias("_k"))
    return pieces.join(slots, F.col("source").eqNullSafe(F.col("_slot_of")) & (F.col("k") == F.col("_k"))).select(
        "slot", "source", "row_no", "doc_id", "turn", (F.col("from") - F.col("at")).alias("start"), "words"
    )


def mixed_documents(docs: DataFrame, weights: Sequence[float] = (5, 2, 1), most: int = 3, block: int = 1024) -> DataFrame:
    """How many words the mix takes from every document, repeats counted.

    Needs ``doc_id``, ``source`` and ``text``; a NULL text has no words, a
    NULL source is a source of its own. Returns one row per row of ``docs``:
    ``doc_id``, ``size``, ``source_size``, ``target`` and ``taken``.
    """
    sizes = stored(word_sizes(docs), "mix-sizes")
    targets = stored(source_targets(sizes, weights, most), "mix-targets")
    taken = (
        mix_pieces(sizes, targets, most, block)
        .groupBy(F.col("row_no").alias("_row"))
        .agg(F.sum("words").alias("_taken"))
    )
    goals = targets.select(F.col("source").alias("_of"), "source_size", "target")
    return (
        sizes.join(taken, F.col("row_no") == F.col("_row"), "left")
        .join(goals, F.col("source").eqNullSafe(F.col("_of")))
        .select("doc_id", "size", "source_size", "target", F.coalesce("_taken", F.lit(0)).cast("long").alias("taken"))
    )


def apply_mix(docs: DataFrame, weights: Sequence[float] = (5, 2, 1), most: int = 3, block: int = 1024) -> DataFrame:
    """The mixed documents with all their columns, each as often as the mix takes it.

    Every partition holds a random part of the mix in the order of its slots,
    so that each file written from the result is a mix by itself.
    At most one document of a source is taken in part; it counts as whole when
    the mix takes at least half of it. Documents without words are left out.
    Rows are decided one by one, so a missing or repeated identifier doesn't matter.
    """
    rows = numbered(docs, "mix-rows")
    sizes = stored(word_sizes(rows), "mix-sizes")
    targets = stored(source_targets(sizes, weights, most), "mix-targets")
    pieces = mix_pieces(sizes, targets, most, block)
    taken = pieces.groupBy(F.col("row_no").alias("_row"), "turn").agg(F.sum("words").alias("_words"), F.min("slot").alias("_slot"))
    whole = taken.join(sizes.select(F.col("row_no").alias("_row"), "size"), "_row").filter("2 * _words >= size").select("_row", "_slot")
    return rows.repartition("_row").join(whole, "_row").sortWithinPartitions("_slot", "_row").select(*docs.columns)
