"""A Merkle manifest of a dataset: one digest for all rows, and a proof for each.

Every row is a leaf. The leaves of a partition stand in order, runs of eight
become a node, runs of eight nodes the next, until one is left; the tops of
the partitions are joined in the same way. Who has the root can check any row
with the digests beside its way up.

The digits of a leaf's rank, in base eight, name its place in each run. They
are grouped away one after another, from the last, and each group nests the
structs of its members, down to the leaves. A block of four digits is one row,
whose leaves then read their proofs from the structs around them. Blocks are the
leaves of further blocks until every partition has one node.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chatrank.llm.rows import stored

#: Nodes in one run, and digits of the rank that one block nests: 4096 leaves, some 2 MB.
RUN = 8
DIGITS = 4
BLOCK = RUN**DIGITS

STEP = "struct<before:string,after:string>"


def digest(values: list[Column]) -> Column:
    """SHA-256 of the values as text, each led by its length in bytes, so that no two lists of values read alike; NULL is a dash."""
    parts = []
    for value in values:
        text = value.cast("string")
        parts.append(F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-")))
    return F.sha2(F.concat(*parts), 256)


def folded(leaf: Column, proof: Column) -> Column:
    """The root that a leaf leads to along its proof."""
    return F.aggregate(proof, leaf, lambda node, step: F.sha2(F.concat(step["before"], node, step["after"]), 256))


def _ranked(leaves: DataFrame) -> DataFrame:
    """Number the leaves of every tree from 0 in their order, and add the tree's ``total``.

    Rows are range-partitioned by tree and order, so a large tree is spread.
    The numbers within a partition are then shifted by the counts of those
    before it, one row for each tree and partition.
    """
    ordered = leaves.repartitionByRange("tree", "order", "leaf", "row_no").sortWithinPartitions("tree", "order", "leaf", "row_no")
    placed = stored(ordered.withColumn("at", F.monotonically_increasing_id()), "manifest-order")
    part = F.shiftright("at", 33)
    counts = placed.groupBy("tree", part.alias("part")).agg(F.count(F.lit(1)).alias("n"), F.min("at").alias("first"))
    earlier = Window.partitionBy("tree").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    shifts = counts.select(
        "tree",
        "part",
        (F.coalesce(F.sum("n").over(earlier), F.lit(0)) - F.col("first")).alias("shift"),
        F.sum("n").over(Window.partitionBy("tree")).alias("total"),
    )
    return placed.withColumn("part", part).join(shifts, ["tree", "part"]).select(
        "tree", (F.col("at") + F.col("shift")).alias("rank"), "total", F.col("leaf").alias("digest"), "item"
    )


def _nested(nodes: DataFrame) -> DataFrame:
    """One row for each block of nodes: its ``digest`` and the nested structs of its ``members``.

    A tree that has come down to one node keeps it: nothing is hashed then.
    """
    digits = [f"digit{i}" for i in range(DIGITS)]
    places = {d: (F.floor(F.col("rank") / RUN**i) % RUN).cast("int") for i, d in enumerate(digits)}
    block = F.floor(F.col("rank") / BLOCK).alias("rank")
    rows = nodes.select("tree", block, "total", "digest", F.col("item").alias("members"), *[c.alias(d) for d, c in places.items()])
    rows = rows.repartition("tree", "rank")
    for i, digit in enumerate(digits):
        run = F.array_sort(F.collect_list(F.struct(F.col(digit).alias("place"), "digest", "members")))
        grouped = rows.groupBy("tree", "rank", "total", *digits[i + 1 :]).agg(run.alias("members"))
        alone = F.col("total") <= RUN**i
        joined = F.sha2(F.array_join("members.digest", ""), 256)
        rows = grouped.withColumn("digest", F.when(alone, F.col("members")[0]["digest"]).otherwise(joined))
    return rows.select("tree", "rank", "total", "digest", "members")


def _unnested(members: Column, above: Column, height: Column) -> Column:
    """The leaves of a block as an array of (item, proof), each with the digests beside its way up the block."""

    def down(run: Column, digits: int, steps: list[Column]) -> Column:
        def member(node: Column) -> Column:
            before = F.array_join(F.slice(run["digest"], F.lit(1), node["place"]), "")
            after = F.array_join(F.slice(run["digest"], node["place"] + 2, F.lit(RUN)), "")
            way = [F.struct(before.alias("before"), after.alias("after")), *steps]
            if digits > 1:
                return down(node["members"], digits - 1, way)
            proof = F.concat(F.slice(F.array(*way), F.lit(1), height), above)
            return F.struct(node["members"].alias("item"), proof.alias("proof"))

        found = F.transform(run, member)
        return F.flatten(found) if digits > 1 else found

    return down(members, DIGITS, [])


def _proofs(nodes: DataFrame, partitions: bool) -> DataFrame:
    """``item``, ``subroot``, ``root`` and ``proof`` of every node; ``partitions`` tells whether the trees have tops to join."""
    blocks = stored(_nested(nodes), "manifest-blocks")
    tops = blocks.select("tree", "rank", F.ceil(F.col("total") / BLOCK).alias("total"), "digest", F.struct("tree", "rank").alias("item"))
    if blocks.agg(F.max("total")).first()[0] > BLOCK:
        above = _proofs(tops, partitions)
    elif partitions:
        by_name = Window.orderBy("tree")  # one row for each partition of the dataset
        joined = tops.select(
            F.lit("").alias("tree"),
            (F.row_number().over(by_name) - 1).alias("rank"),
            F.count(F.lit(1)).over(Window.partitionBy()).alias("total"),
            "digest",
            F.struct("item", F.col("digest").alias("subroot")).alias("item"),
        )
        above = _proofs(stored(joined, "manifest-partitions"), False).select("item.item", "item.subroot", "root", "proof")
    else:
        none = F.array().cast(f"array<{STEP}>")
        above = tops.select("item", F.col("digest").alias("subroot"), F.col("digest").alias("root"), none.alias("proof"))
    # What stands above a block meets it in a group of two rows.
    levels = sum((F.col("total") > RUN**i).cast("int") for i in range(DIGITS))
    whole = blocks.select("tree", "rank", levels.alias("height"), "members").unionByName(
        above.select("item.tree", "item.rank", "subroot", "root", "proof"), allowMissingColumns=True
    )
    met = whole.groupBy("tree", "rank").agg(*[F.first(c, True).alias(c) for c in ("height", "members", "subroot", "root", "proof")])
    leaves = F.explode(_unnested(F.col("members"), F.col("proof"), F.col("height"))).alias("leaf")
    return met.select("subroot", "root", leaves).select("leaf.item", "subroot", "root", "leaf.proof")


def merkle_manifest(rows: DataFrame, columns: list[str], partition: str, order: str, keep: dict[str, Column] | None = None) -> DataFrame:
    """The digests and the proof of every row of a dataset.

    ``columns`` are covered by the leaf digests. Rows with the same value of
    ``partition`` form a tree, ordered by ``order``, NULL first; equal values
    are ordered by digest, so that repeated rows don't depend on their place.
    NULL is a partition of its own, the first. Returns ``order``, the columns
    computed by ``keep``, ``leaf``, ``subroot`` (of the partition), ``root``
    and ``proof``: for every level the digests before and after the row's own.
    """
    kept = {order: F.col(order), **(keep or {})}
    leaves = rows.select(
        F.coalesce(F.concat(F.lit("="), F.col(partition).cast("string")), F.lit("")).alias("tree"),
        F.col(order).alias("order"),
        digest([F.col(c) for c in columns]).alias("leaf"),
        F.struct(*[c.alias(name) for name, c in kept.items()]).alias("item"),
    )
    leaves = leaves.withColumn("item", F.col("item").withField("leaf", F.col("leaf"))).withColumn("row_no", F.monotonically_increasing_id())
    nodes = stored(_ranked(stored(leaves, "manifest-leaves")), "manifest-ranks")
    if nodes.isEmpty():
        none = F.lit(None).cast("string")
        proof = F.array().cast(f"array<{STEP}>")
        return nodes.select("item.*", none.alias("subroot"), none.alias("root"), proof.alias("proof"))
    return _proofs(nodes, True).select("item.*", "subroot", "root", "proof")


def tampering_report(docs: DataFrame, tampered: Column) -> DataFrame:
    """Does the manifest notice documents whose text lost its capital letters?

    The manifest covers the documents as they are. Those for which
    ``tampered`` holds then claim the digest of a text with A to Z in lower
    case, and their proof must lead to another root, unless the text had no
    such letter. ``proof_sha256`` is a digest of all digests of the proof.
    """
    columns = ["doc_id", "source", "lang", "n_chars", "text"]
    lowered = F.translate("text", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    claim = digest([lowered if c == "text" else F.col(c) for c in columns])
    found = merkle_manifest(docs, columns, "lang", "doc_id", {"claim": F.when(tampered, claim)})
    sides = F.array_join(F.transform("proof", lambda s: F.concat(s["before"], s["after"])), "")
    checked = found.withColumn("folded_root", folded(F.coalesce("claim", "leaf"), F.col("proof")))
    return checked.select(
        "doc_id", "leaf", "subroot", "root", F.sha2(sides, 256).alias("proof_sha256"), "folded_root",
        (F.col("folded_root") == F.col("root")).alias("verified"),
    )
