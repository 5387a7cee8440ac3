"""The stages of the corpus pipeline decide row by row, whatever the identifiers are."""

import os
from collections import Counter

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from chatrank.llm import exact_copies, mixing, toxicity
from tests.llm.conftest import LINE

OTHER = " ".join(reversed(LINE.split()))


def texts(df):
    return Counter((r.doc_id, r.text) for r in df.collect())


def test_copies_go_row_by_row(spark):
    rows = [(None, LINE), (None, LINE), (None, OTHER), (7, LINE + " "), (7, "third"), (7, "third"), (8, OTHER), (9, None), (None, "")]
    kept = exact_copies.drop_copies(spark.createDataFrame(rows, "doc_id long, text string"))
    assert texts(kept) == Counter([(7, LINE + " "), (7, "third"), (8, OTHER), (9, None)])


def test_toxic_rows_go_whatever_their_identifier(spark):
    """Made-up words stand for toxic ones."""
    rows = [(i, f"{'vilk grumsh' if i % 2 else 'kind'} word {i % 7} of many") for i in range(400)]
    labels = spark.createDataFrame([(i, i % 2) for i in range(300)], "doc_id long, toxic int")
    odd = [(None, "vilk grumsh word"), (None, "kind word"), (1, "kind word"), (2, "vilk grumsh word 3"), (5000, None), (5000, "")]
    kept = toxicity.drop_toxic(spark.createDataFrame(rows + odd, "doc_id long, text string").repartition(3), labels)
    assert not any("vilk" in (t or "") for _, t in texts(kept))
    assert {(None, "kind word"), (1, "kind word")} < set(texts(kept)) and sum(texts(kept).values()) >= 202


@pytest.fixture(scope="module")
def uneven(spark):
    """One large source, a middle one, a tiny one and rows without a source, with repeated identifiers."""
    sizes = {"a": 300, "b": 60, None: 40, "c": 2}
    rows = [(i % 50 if i % 3 else None, f"{s}{i} " * (1 + i % 40), s) for s, n in sizes.items() for i in range(n)]
    return spark.createDataFrame(rows, "doc_id long, text string, source string")


def plain_targets(sizes, weights=(5, 2, 1), most=3):
    """Share the words by weight; fill sources at their limit and share again, until none is above."""
    names = sorted(sizes, key=lambda s: (s is None, s))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(names)}
    full, total = {}, sum(sizes.values())
    while True:
        left = {s: (total - sum(full.values())) * weight[s] / sum(weight[t] for t in names if t not in full) for s in names if s not in full}
        over = {s: most * sizes[s] for s, t in left.items() if t > most * sizes[s]}
        if not over:
            return full | left
        full |= over


def test_targets_equal_a_plain_computation(uneven):
    found = mixing.mixed_documents(uneven, block=16).withColumn("n", F.lit(1)).collect()
    sources = {r.source_size for r in found}
    words = Counter()
    for r in uneven.collect():
        words[r.source] += len(r.text.split())
    assert sources == set(words.values())
    want = plain_targets(words)
    assert {round(r.target, 6) for r in found} == {round(t, 6) for t in want.values()}
    for name, target in want.items():
        taken = sum(r.taken for r in found if r.source_size == words[name])
        assert abs(taken - target) <= 1


def test_the_schedule_decides_the_mix(uneven, monkeypatch):
    placed = mixing.apply_mix(uneven, block=16).select("source", F.spark_partition_id().alias("part")).collect()
    share = sum(r.source == "a" for r in placed) / len(placed)
    for part in {r.part for r in placed}:
        mixed = [r.source for r in placed if r.part == part]
        half = mixed[: len(mixed) // 2]  # tells apart a mix from sources one after another
        assert len(half) < 30 or abs(half.count("a") / len(half) - share) < 0.25
    whole = mixing.schedule
    monkeypatch.setattr(mixing, "schedule", lambda targets, block: whole(targets, block).limit(0))
    assert mixing.apply_mix(uneven, block=16).count() == 0
    assert mixing.mixed_documents(uneven, block=16).agg(F.sum("taken")).first()[0] == 0


def test_every_block_gets_a_slot(spark):
    for words in ([1], [1, 1, 1], [1000, 1, 1], [7, 50, 311, 2, 2, 2]):
        targets = spark.createDataFrame([(f"s{i}", w * 10) for i, w in enumerate(words)], "source string, words long")
        found = mixing.schedule(targets, 10).groupBy("source").agg(F.count_distinct("k").alias("n"), F.max("k").alias("m")).collect()
        assert {r.source: (r.n, r.m) for r in found} == {f"s{i}": (w, w - 1) for i, w in enumerate(words)}


def test_the_whole_pipeline_on_odd_rows(spark, data_root, tmp_path):
    """Some documents lose their identifier, some share one."""
    for name in ("labels", "benchmark"):
        os.symlink(f"{data_root}/sf0.001/{name}.parquet", tmp_path / f"{name}.parquet")
    docs = spark.read.parquet(f"{data_root}/sf0.001/documents.parquet")
    odd = docs.withColumn("doc_id", F.when(F.col("doc_id") % 7 == 0, None).when(F.col("doc_id") % 7 == 1, 1).otherwise(F.col("doc_id")))
    odd.unionByName(docs.limit(20)).write.parquet(str(tmp_path / "documents.parquet"))
    found = corpus_pipeline.run(spark, str(tmp_path))
    assert found.columns == ["doc_id", "ids"]
    assert 100 < found.count() < 320 and found.filter("size(ids) = 0").count() == 0
    assert found.filter("doc_id IS NULL").count() > 0 and found.filter("doc_id = 1").count() > 1
