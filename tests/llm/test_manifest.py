import hashlib

import pytest
from pyspark.sql import functions as F

from chatrank.llm import manifest

COLUMNS = ["doc_id", "lang", "text"]


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def leaf(row):
    return sha("".join("-" if row[c] is None else f"{len(str(row[c]).encode())}:{row[c]}" for c in COLUMNS))


def top(nodes):
    while len(nodes) > 1:
        nodes = [sha("".join(nodes[i : i + 8])) for i in range(0, len(nodes), 8)]
    return nodes[0]


def rows_of(sizes):
    return [(i * 7 % 10_007, lang, f"Text É {i}" if i % 3 else None) for lang, n in sizes.items() for i in range(n)]


@pytest.mark.parametrize("sizes", [{"a": 1}, {"a": 8, None: 9, "b": 1}, {"a": 4097, "b": 513, "ä": 64}, {f"l{i:03}": 2 for i in range(70)}])
def test_roots_equal_a_plain_tree(spark, sizes):
    rows = spark.createDataFrame(rows_of(sizes), "doc_id long, lang string, text string").repartition(5)
    found = manifest.merkle_manifest(rows, COLUMNS, "lang", "doc_id").withColumn("again", manifest.folded(F.col("leaf"), F.col("proof")))
    found = found.collect()
    trees = {}
    for row in sorted(rows.collect(), key=lambda r: r.doc_id):
        trees.setdefault(row.lang, []).append(leaf(row))
    tops = [top(trees[k]) for k in sorted(trees, key=lambda k: (k is not None, (k or "").encode()))]
    assert {r.root for r in found} == {top(tops)} == {r.again for r in found}
    assert {r.subroot for r in found} == set(tops)
    assert sorted(r.leaf for r in found) == sorted(x for tree in trees.values() for x in tree)


def test_only_changed_texts_fail(spark):
    rows = [(i, "s", None if i % 2 else "en", 3, t) for i, t in enumerate(["Abc", "abc", None, "", "É", "XYZ", "a Z"])]
    docs = spark.createDataFrame(rows, "doc_id long, source string, lang string, n_chars int, text string")
    found = {r.doc_id: r.verified for r in manifest.tampering_report(docs, F.col("doc_id") != 6).collect()}
    assert found == {0: False, 1: True, 2: True, 3: True, 4: True, 5: False, 6: True}


def test_odd_rows(docs, empty):
    found = manifest.merkle_manifest(docs, ["doc_id", "text"], "source", "doc_id", {"size": F.col("size")})
    assert found.columns == ["doc_id", "size", "leaf", "subroot", "root", "proof"]
    assert found.count() == docs.count()
    again = manifest.merkle_manifest(docs.repartition(7), ["doc_id", "text"], "source", "doc_id")
    assert {r.root for r in found.collect()} == {r.root for r in again.collect()}
    nothing = manifest.merkle_manifest(empty, ["doc_id", "text"], "source", "doc_id", {"size": F.col("size")})
    assert nothing.columns == found.columns and nothing.count() == 0
