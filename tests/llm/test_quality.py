import random

import numpy as np
from pyspark.sql import functions as F

from chatrank.llm import quality


def test_words_have_forms():
    assert [quality.word_form(w) for w in ("Hello,", "THE!!", "and&&&", "x1234", "|", "é")] == ["Aa,", "A!", "a&", "a0", "|", "a"]


def test_features_stay_inside_their_document():
    hasher = quality.NgramHasher()
    alone = [hasher.documents([t])[0] for t in ("one two three", "", "four four")]
    together = hasher.documents(["one two three", "", "four four"])
    for (a, x), (b, y) in zip(alone, together, strict=True):
        assert a.tolist() == b.tolist() and np.allclose(x, y)
    assert len(together[1][0]) == 0


def made_up(n, seed=3):
    """Made-up labelled texts: random words, and the same with signs or repeated words."""
    draw = random.Random(seed)
    word = lambda: "".join(draw.choices("abcdefghijklmnop", k=draw.randint(2, 9)))
    rows = []
    for i in range(n):
        words = [word() for _ in range(draw.randint(20, 60))]
        bad = i % 4 == 0
        text = " ".join(words) if not bad else " ".join(w + "$$$" for w in words) if i % 8 else " ".join([words[0]] * 40)
        rows.append((i, text, int(not bad)))
    return rows


def test_unseen_documents_are_told_apart(spark):
    rows = spark.createDataFrame(made_up(800), "doc_id long, text string, label int")
    labels = rows.filter("doc_id % 5 > 0").select("doc_id", "label")
    found = quality.quality_scores(rows.drop("label"), labels).join(rows, "doc_id").filter("doc_id % 5 = 0").collect()
    assert len(found) == 160
    assert np.mean([(r.score >= 0.3) == (r.label == 1) for r in found]) > 0.97


def test_odd_rows_and_missing_labels(docs, empty, spark):
    labels = spark.createDataFrame([(1, 1), (2, 0), (4, 1), (10, None), (None, 1)], "doc_id long, label int")
    scores = quality.quality_scores(docs, labels)
    assert scores.count() == docs.count()
    assert scores.filter(F.col("score").isNull() | ~F.col("score").between(0, 1)).count() == 0
    assert {r.score for r in quality.quality_scores(docs, labels.limit(0)).collect()} == {0.5}
    assert quality.quality_scores(empty, labels).count() == 0
