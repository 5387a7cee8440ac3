"""Toxicity by a classifier chain over moderation categories.

The categories are predicted in a fixed order by linear models over hashed
word features. Each model also sees the probabilities of the categories before
it; while training, these come from models that did not see the document
(out-of-fold), so that later models learn how far the earlier ones can be
trusted.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chatrank.llm.rows import documents, map_texts, text_batches

#: Hashed features, and a word's features: the word itself and its beginnings of these lengths.
DIMENSIONS = 2**18
BEGINNINGS = (4, 5)

#: Labelled documents per value of the last category that the models are fitted on at most.
MOST_LABELLED = 3000

#: Parts that the labelled documents are split into for out-of-fold predictions.
FOLDS = 3

#: Standard errors by which a feature's share must differ between the classes, and the L2 penalty on its weight.
CLEAR = 5
PENALTY = 1e-4

#: Probability above which a document is rejected. Classes are balanced while fitting, so that over a half protects clean documents.
THRESHOLD = 0.7

#: Tokens whose weights a task remembers.
REMEMBERED = 300_000
EDGES = ".,;:!?\"'()[]{}*%$&#|-"


def word_features(token: str) -> list[int]:
    """Hashed features of a token: its lower-case word without surrounding signs, and the word's beginnings."""
    word = token.strip(EDGES).lower()
    if not word:
        return [zlib.crc32(token.encode("utf-8", "surrogatepass")) % DIMENSIONS]
    return [
        zlib.crc32(f"{n}:{word[:n] if n else word}".encode("utf-8", "surrogatepass")) % DIMENSIONS
        for n in (0, *(n for n in BEGINNINGS if n < len(word)))
    ]


def document_features(text: str) -> list[int]:
    """The features of a document's distinct tokens, each counted once."""
    return sorted({f for t in set(text.split()) for f in word_features(t)})


@dataclass
class Linear:
    """Weights of the words, of the earlier categories' probabilities, and the intercept."""

    words: np.ndarray
    earlier: np.ndarray
    intercept: float


def _probability(score: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(score, -30, 30)))


def _fit(rows: np.ndarray, feats: np.ndarray, earlier: np.ndarray, y: np.ndarray, steps: int = 100) -> Linear:
    """Logistic regression on balanced classes over the features that tell the classes apart.

    ``rows`` and ``feats`` list the set features of each document. A feature
    counts if its share differs between the classes by over ``CLEAR`` standard
    errors, and enters scaled by its log ratio, so that few steps suffice.
    """
    n, k = len(y), earlier.shape[1]
    yes, no = max(1.0, y.sum()), max(1.0, n - y.sum())
    with_yes = np.bincount(feats[(y > 0)[rows]], minlength=DIMENSIONS)
    with_no = np.bincount(feats, minlength=DIMENSIONS) - with_yes
    share = (with_yes + with_no) / n
    error = np.sqrt(np.maximum(share * (1 - share), 1 / n) * (1 / yes + 1 / no))
    clear = np.abs(with_yes / yes - with_no / no) > CLEAR * error
    scale = np.where(clear, np.log((with_yes + 0.5) / (yes + 1) * (no + 1) / (with_no + 0.5)), 0)
    told = clear[feats]
    rows, used, at = rows[told], *np.unique(feats[told], return_inverse=True)
    size = scale[used]
    weight = np.where(y > 0, 0.5 / yes, 0.5 / no)
    more = np.hstack([earlier, np.ones((n, 1))])
    w, extra = np.zeros(len(used)), np.zeros(k + 1)
    # The largest squared length among most documents bounds the curvature.
    length = np.bincount(rows, size[at] ** 2, n) + (more**2).sum(axis=1)
    rate = 4 / max(1.0, float(np.percentile(length, 95)))
    momentum_w, momentum_e = np.zeros_like(w), np.zeros_like(extra)
    for _ in range(steps):
        pull = (_probability(np.bincount(rows, (w * size)[at], n) + more @ extra) - y) * weight
        momentum_w = 0.9 * momentum_w - rate * (size * np.bincount(at, pull[rows], len(used)) + PENALTY * w)
        momentum_e = 0.9 * momentum_e - rate * (more.T @ pull)
        w, extra = w + momentum_w, extra + momentum_e
    words = np.zeros(DIMENSIONS)
    words[used] = w * size
    return Linear(words, extra[:k], float(extra[k]))


def _predict(model: Linear, rows: np.ndarray, feats: np.ndarray, earlier: np.ndarray) -> np.ndarray:
    return _probability(np.bincount(rows, model.words[feats], len(earlier)) + earlier @ model.earlier + model.intercept)


def fit_chain(sizes: np.ndarray, feats: np.ndarray, labels: np.ndarray, folds: int = FOLDS) -> list[Linear]:
    """Fit one model for each column of ``labels``, in order, on the out-of-fold probabilities of those before it.

    ``feats`` lists the features of all documents one after another, ``sizes`` how many each has.
    """
    rows = np.repeat(np.arange(len(sizes), dtype=np.int32), sizes)
    fold = np.arange(len(sizes)) % folds
    earlier, chain = np.zeros((len(sizes), 0)), []
    for c in range(labels.shape[1]):
        y = labels[:, c].astype(float)
        chain.append(_fit(rows, feats, earlier, y))
        if c + 1 == labels.shape[1]:
            break
        unseen = np.zeros(len(sizes))
        for f in range(folds):
            seen = fold != f
            number = np.cumsum(seen) - 1
            model = _fit(number[rows[seen[rows]]], feats[seen[rows]], earlier[seen], y[seen])
            unseen[~seen] = _predict(model, rows, feats, earlier)[~seen]
        earlier = np.column_stack([earlier, unseen])
    return chain


def labelled_features(docs: DataFrame, labels: DataFrame, most: int = MOST_LABELLED) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Number of features, features and labels of at most ``most`` documents for each value of the last label, chosen by a hash of their id.

    ``labels`` has ``doc_id`` and one 0/1 column for each category, in the order of the chain. Rows with a NULL are left out.
    """
    names = [c for c in labels.columns if c != "doc_id"]
    whole = labels.dropna().dropDuplicates(["doc_id"])
    chosen = None
    for value in (0, 1):
        part = whole.filter(F.col(names[-1]) == value).orderBy(F.xxhash64("doc_id"), "doc_id").limit(most)
        chosen = part if chosen is None else chosen.union(part)
    texts = documents(docs).join(F.broadcast(chosen), "doc_id", "left_semi")  # at most 2 * most rows

    def make():
        return lambda ids, found: {"doc_id": ids, "features": [document_features(t) for t in found]}

    rows = (
        map_texts(texts, make, "doc_id long, features array<int>")
        .dropDuplicates(["doc_id"])
        .join(chosen, "doc_id")
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .toArrow()
    )
    features = rows["features"].combine_chunks()
    known = np.column_stack([rows[n].to_numpy().astype(float) for n in names])
    return features.value_lengths().to_numpy(zero_copy_only=False), features.flatten().to_numpy(), known


class ChainScorer:
    """Scores whole texts; the weights of the tokens seen are remembered."""

    def __init__(self, chain: list[Linear]):
        self.chain = chain
        self.words = np.column_stack([m.words for m in chain])
        self.place: dict[str, int] = {}
        self.weights = np.zeros((REMEMBERED, len(chain)))

    def _learn(self, tokens: set[str]) -> None:
        new = list(tokens.difference(self.place))
        if len(self.place) + len(new) > len(self.weights):
            self.place.clear()
            new = list(tokens)
            if len(new) > len(self.weights):
                self.weights = np.zeros((len(new), len(self.chain)))
        start = len(self.place)
        self.place.update(zip(new, range(start, start + len(new)), strict=True))
        found = [word_features(t) for t in new]
        if found:
            sizes = np.fromiter(map(len, found), np.int64, len(found))
            flat = np.fromiter((x for f in found for x in f), np.int64, int(sizes.sum()))
            self.weights[start : start + len(new)] = np.add.reduceat(self.words[flat], np.cumsum(sizes) - sizes, axis=0)

    def score(self, texts: list[str]) -> np.ndarray:
        """The probability of every category for every text."""
        tokens = [set(t.split()) for t in texts]
        self._learn(set().union(*tokens))
        at = self.place.__getitem__
        sums = np.array([self.weights[np.fromiter(map(at, ts), np.int64, len(ts))].sum(axis=0) for ts in tokens])
        out = np.zeros((len(texts), 0))
        for c, model in enumerate(self.chain):
            out = np.column_stack([out, _probability(sums[:, c] + out @ model.earlier + model.intercept)])
        return out


def fitted(docs: DataFrame, labels: DataFrame, most: int = MOST_LABELLED) -> list[Linear] | None:
    """The chain fitted on the labelled documents, or None without labels of both kinds."""
    sizes, features, known = labelled_features(docs, labels, most)
    return fit_chain(sizes, features, known) if len(known) and len(set(known[:, -1])) == 2 else None


def toxic_documents(docs: DataFrame, labels: DataFrame, threshold: float = THRESHOLD, most_labelled: int = MOST_LABELLED) -> DataFrame:
    """Score every document with a chain fitted on the labelled ones.

    ``labels`` has ``doc_id`` and 0/1 columns in the order of the chain; the
    last is the category to decide. Returns ``doc_id``, ``probabilities`` (one
    for each category) and ``toxic`` for every row. A NULL or empty text has no
    features and is judged by the intercepts. Without labels of both kinds
    nothing can be learnt and no document is called toxic.
    """
    chain = fitted(docs, labels, most_labelled)
    if chain is None:
        none = F.array().cast("array<double>")
        return docs.select("doc_id", none.alias("probabilities"), F.lit(False).alias("toxic"))
    sent = docs.sparkSession.sparkContext.broadcast(chain)  # DIMENSIONS weights for each category

    def make():
        scorer = ChainScorer(sent.value)

        def work(ids, texts):
            p = scorer.score(texts)
            return {"doc_id": ids, "probabilities": list(p), "toxic": p[:, -1] > threshold}

        return work

    return map_texts(docs, make, "doc_id long, probabilities array<double>, toxic boolean")


def drop_toxic(docs: DataFrame, labels: DataFrame, threshold: float = THRESHOLD, most_labelled: int = MOST_LABELLED) -> DataFrame:
    """The documents that are not called toxic, with all their columns.

    Every row is judged by its own text as it passes, so a missing or repeated identifier doesn't matter.
    """
    chain = fitted(docs, labels, most_labelled)
    if chain is None:
        return docs
    sent, at = docs.sparkSession.sparkContext.broadcast(chain), docs.columns.index("text")

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scorer = ChainScorer(sent.value)
        for batch in batches:
            texts = pa.RecordBatch.from_arrays([pa.array(range(len(batch))), batch.column(at).fill_null("")], names=["row", "text"])
            toxic = [scorer.score(some)[:, -1] > threshold for _, some in text_batches([texts])]
            yield batch.filter(pa.array(~np.concatenate(toxic))) if toxic else batch

    return docs.mapInArrow(keep, docs.schema)
