"""Near-duplicates by SimHash: tiled exact comparison of fingerprints.

A fingerprint has 64 bits. Two fingerprints that differ in at most r bits
agree on at least one of r + 1 fields of their bits, so only fingerprints with
an equal field need to meet. Each such group is ordered by its number of set
bits and cut into tiles; two tiles whose bit counts lie further apart than r
hold no pair and are skipped, all others are compared with exclusive-or and
bit counts in numpy. Groups too large for one task are dealt into several,
of which every two meet once.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chatrank.llm.components import components
from chatrank.llm.rows import map_texts, numbered, stored

HASH_SEED = 42
TILE = 1024

#: Fingerprints of one field value that a task compares among themselves; larger groups are dealt into parts.
GROUP_ROWS = 4096

#: Links from each member of a component found inside a task, so that no node collects many links.
FAN_OUT = 16


def fingerprint(text: str, shingle: int = 4) -> int:
    """The SimHash of a text: bit i is set if it is set in over half of the hashes of its word shingles.

    Only A-Z are lower-cased and only ASCII white space separates words. A
    text with fewer words than a shingle is one shingle; no words give zero.
    """
    words = text.encode().lower().split()
    if not words:
        return 0
    line = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    size = min(shingle, len(words))
    starts = np.concatenate(([0], ends[: len(words) - size] + 1)).tolist()
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(line[a:b], HASH_SEED) for a, b in zip(starts, ends[size - 1 :].tolist(), strict=True)], "<u8")
    set_in = np.zeros(64, np.int64)
    for part in range(0, len(hashes), 4096):
        bits = np.unpackbits(hashes[part : part + 4096].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        set_in += bits.sum(axis=0, dtype=np.int32)
    return int(np.packbits(set_in * 2 > len(hashes), bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, shingle: int = 4) -> DataFrame:
    """``doc_id`` and ``fingerprint`` (its 64 bits as a long) of every document."""

    def make():
        def work(ids, texts):
            marks = np.array([fingerprint(t, shingle) for t in texts], np.uint64)
            return {"doc_id": ids, "fingerprint": marks.view(np.int64)}

        return work

    return map_texts(docs, make, "doc_id long, fingerprint long")


def _root(parent: np.ndarray, x: int) -> int:
    while parent[x] != x:
        parent[x] = parent[parent[x]]
        x = parent[x]
    return x


def near_sets(marks: np.ndarray, radius: int) -> np.ndarray:
    """For each distinct fingerprint, the index of the set it is connected to through pairs within ``radius`` bits."""
    ones = np.bitwise_count(marks)
    order = np.argsort(ones, kind="stable")
    marks, ones = marks[order], ones[order].astype(np.int64)
    parent = np.arange(len(marks))
    for a in range(0, len(marks), TILE):
        last = min(a + TILE, len(marks)) - 1
        for b in range(a, len(marks), TILE):
            if ones[b] - ones[last] > radius:
                break  # bit counts only grow from here, so no later tile can hold a partner
            near = np.bitwise_count(marks[a : a + TILE, None] ^ marks[None, b : b + TILE]) <= radius
            if a == b:
                np.fill_diagonal(near, False)
            # Join each row with one partner of another set at a time, so that dense tiles need few steps.
            while near.any():
                rows = np.flatnonzero(near.any(axis=1))
                for i, j in zip((rows + a).tolist(), (near[rows].argmax(axis=1) + b).tolist(), strict=True):
                    x, y = _root(parent, i), _root(parent, j)
                    parent[max(x, y)] = min(x, y)
                while not np.array_equal(parent, up := parent[parent]):
                    parent = up
                near &= parent[a : a + TILE, None] != parent[None, b : b + TILE]
    out = np.empty(len(marks), np.int64)
    out[order] = order[parent]
    return out


def _set_links(marks: np.ndarray, sets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Links that connect the members of every set as a shallow tree."""
    order = np.argsort(sets, kind="stable")
    _, first, size = np.unique(sets[order], return_index=True, return_counts=True)
    start = np.repeat(first, size)
    place = np.arange(len(order)) - start
    child = place > 0
    above = start[child] + (place[child] - 1) // FAN_OUT
    return marks[order[above]], marks[order[child]]


def _sorted_groups(batches: Iterator[pa.RecordBatch], keys: int) -> Iterator[np.ndarray]:
    """The last column of each run of rows with equal leading ``keys`` columns."""
    held, last = [], None
    for batch in batches:
        if not batch.num_rows:
            continue
        cols = [np.asarray(batch.column(i)) for i in range(keys)]
        value = np.asarray(batch.column(keys))
        change = np.flatnonzero(np.logical_or.reduce([c[1:] != c[:-1] for c in cols])) + 1
        bounds = [0, *change.tolist(), batch.num_rows]
        for lo, hi in zip(bounds, bounds[1:], strict=False):
            key = tuple(c[lo] for c in cols)
            if held and key != last:
                yield np.concatenate(held)
                held = []
            held.append(value[lo:hi])
            last = key
    if held:
        yield np.concatenate(held)


def near_links(marks: DataFrame, radius: int) -> DataFrame:
    """Links ``a``, ``b`` that connect the distinct fingerprints in ``mark`` as all pairs within ``radius`` bits do."""
    edges = [round(i * 64 / (radius + 1)) for i in range(radius + 2)]
    fields = F.array(
        *[
            F.struct(F.lit(i).alias("field"), F.shiftrightunsigned("mark", lo).bitwiseAND(F.lit(2 ** (hi - lo) - 1)).alias("value"))
            for i, (lo, hi) in enumerate(zip(edges, edges[1:], strict=False))
        ]
    )
    keyed = marks.select("mark", F.explode(fields).alias("key")).select("mark", "key.field", "key.value")
    counts = keyed.groupBy("field", "value").count().filter("count > 1")
    parts = F.ceil(F.col("count") / GROUP_ROWS).cast("int")
    mine = F.pmod(F.xxhash64("mark"), F.col("parts")).cast("int")
    dealt = (
        keyed.join(counts.select("field", "value", parts.alias("parts")), ["field", "value"])
        .withColumn("own", mine)
        .withColumn("other", F.explode(F.when(F.col("parts") <= 2, F.array(F.lit(0))).otherwise(F.sequence(F.lit(0), F.col("parts") - 1))))
        .filter("parts <= 2 OR own != other")
        .select(
            "field", "value",
            F.when(F.col("parts") <= 2, F.lit(0)).otherwise(F.least("own", "other")).alias("low"),
            F.when(F.col("parts") <= 2, F.lit(0)).otherwise(F.greatest("own", "other")).alias("high"),
            "mark",
        )
    )
    keys = ["field", "value", "low", "high"]

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in _sorted_groups(batches, len(keys)):
            sets = near_sets(group.view(np.uint64), radius)
            a, b = _set_links(group, sets)
            if len(a):
                yield pa.RecordBatch.from_arrays([pa.array(a), pa.array(b)], names=["a", "b"])

    return dealt.repartition(*keys).sortWithinPartitions(*keys).mapInArrow(link, "a long, b long")


def near_duplicates(docs: DataFrame, shingle: int = 4, radius: int = 4) -> DataFrame:
    """Group documents whose fingerprints are linked by steps of at most ``radius`` differing bits.

    Returns ``doc_id``, ``fingerprint`` (16 hexadecimal digits) and
    ``component_id``, the smallest ``doc_id`` of the group, for every row. A
    NULL text counts as empty; empty texts have the fingerprint zero and are
    linked like any other.
    """
    marked = stored(fingerprints(docs, shingle), "fingerprints")
    distinct = stored(marked.groupBy(F.col("fingerprint").alias("mark")).agg(F.min("doc_id").alias("first_id")), "fingerprint-ids")
    labels = components(near_links(distinct.select("mark"), radius)).withColumnRenamed("node", "mark")
    grouped = distinct.join(labels, "mark", "left").withColumn("label", F.coalesce("label", "mark"))
    smallest = grouped.groupBy("label").agg(F.min("first_id").alias("component_id"))
    groups = grouped.join(smallest, "label").select(F.col("mark").alias("fingerprint"), "component_id")
    return marked.join(groups, "fingerprint").select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id"
    )


def drop_near_duplicates(docs: DataFrame, shingle: int = 4, radius: int = 4) -> DataFrame:
    """One document of each near-duplicate group, that with the smallest ``doc_id``, with all its columns.

    Of rows that repeat this identifier within a group the first stays; rows without an identifier all stay.
    """
    rows = numbered(docs, "near-rows")
    found = near_duplicates(rows.select(F.col("_row").alias("doc_id"), "text"), shingle, radius)
    groups = found.select(F.col("doc_id").alias("_row"), "component_id")
    named = rows.filter("doc_id IS NOT NULL").select("_row", "doc_id").join(groups, "_row")
    first = named.groupBy("component_id").agg(F.min(F.struct("doc_id", "_row")).alias("first")).select("first._row")
    kept = first.unionByName(rows.filter("doc_id IS NULL").select("_row"))
    return rows.join(kept, "_row", "left_semi").select(*docs.columns)
