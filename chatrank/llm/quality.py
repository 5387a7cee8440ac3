"""Quality of documents by logistic regression over hashed word n-grams.

Every word counts as itself and as its form, which keeps letter case and signs
but not the letters ("and&&&" is "a&"), so that words never seen before still
tell something. A word that repeats the one before it has a form of its own.
Runs of one to three words are hashed into a fixed number of features, and a
document's score is the sparse dot product of the shares of its features with
weights that follow-the-regularised-leader updates have learnt.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chatrank.llm.rows import documents, map_texts, text_batches

#: Number of hashed features.
DIMENSIONS = 2**18

#: Labelled documents that the weights are learnt from at most, chosen by a hash of their identifier, and passes over them.
MOST_LABELLED = 10_000
PASSES = 2

#: Learning rate, its smoothing, and the L1 and L2 penalties of the updates.
ALPHA, BETA, L1, L2 = 2.0, 1.0, 0.02, 0.1

#: Characters of words that a task remembers.
REMEMBERED = 8_000_000

#: The form of a word that equals the word before it.
AGAIN = np.uint64(0x9E3779B97F4A7C15)
MULTIPLIER = 0xBF58476D1CE4E5B9
MIX = np.uint64(MULTIPLIER)


class Kinds(dict):
    """What each character is written as in a word's form: letters as a or A, digits as 0, others as they are."""

    def __missing__(self, code: int) -> str:
        c = chr(code)
        self[code] = "A" if c.isupper() else "a" if c.isalpha() else "0" if c.isdigit() else c
        return self[code]


KINDS = Kinds()
RUN = re.compile(r"(.)\1+", re.DOTALL)


def word_form(word: str) -> str:
    """The kinds of the characters in a word, with runs of one kind written once."""
    return RUN.sub(r"\1", word.translate(KINDS))


def _hash(text: str) -> int:
    raw = text.encode("utf-8", "surrogatepass")
    return zlib.crc32(raw) * MULTIPLIER & 2**64 - 1


class NgramHasher:
    """Turns texts into the numbers of their hashed features, remembering the words seen."""

    def __init__(self):
        self.place: dict[str, int] = {}
        self.chars = 0
        self.forms: dict[str, int] = {}
        self.hashes = np.zeros((0, 2), np.uint64)

    def _learn(self, words: set[str]) -> None:
        new = words.difference(self.place)
        if self.chars > REMEMBERED:
            self.place.clear()
            self.forms.clear()
            self.hashes, self.chars, new = self.hashes[:0], 0, words
        words, forms = list(new), self.forms
        for form in (written := [word_form(w) for w in words]):
            if form not in forms:
                forms[form] = _hash(form)
        learnt = np.array([[_hash(w.lower()) for w in words], [forms[f] for f in written]], np.uint64).T
        self.place.update(zip(words, range(len(self.hashes), len(self.hashes) + len(words)), strict=True))
        self.hashes = np.concatenate([self.hashes, learnt])
        self.chars += sum(map(len, words))

    def features(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """For all features of the texts their document's place and their number, and the words of every document."""
        split = [t.split() for t in texts]
        self._learn(set().union(*split))
        sizes = np.fromiter(map(len, split), np.int64, len(split))
        codes = np.fromiter(map(self.place.__getitem__, chain.from_iterable(split)), np.int64, int(sizes.sum()))
        word, form = self.hashes[codes].T
        doc = np.repeat(np.arange(len(split)), sizes)
        inside = doc[1:] == doc[:-1]
        form = form.copy()
        form[1:][inside & (codes[1:] == codes[:-1])] = AGAIN
        pair_of_words = (word[:-1] * MIX ^ word[1:])[inside]
        pairs = form[:-1] * MIX ^ form[1:]
        three = inside[1:] & inside[:-1]
        triples = (pairs[:-1] * MIX ^ form[2:])[three]
        runs = [(doc, word), (doc, form * MIX), (doc[1:][inside], pair_of_words), (doc[1:][inside], pairs[inside]), (doc[2:][three], triples)]
        number = np.concatenate([(h * MIX >> np.uint64(40)) % np.uint64(DIMENSIONS) for _, h in runs]).astype(np.int64)
        return np.concatenate([d for d, _ in runs]), number, sizes


    def documents(self, texts: list[str]) -> list[tuple[np.ndarray, np.ndarray]]:
        """For every text its distinct features and how often each occurs for one word."""
        doc, number, words = self.features(texts)
        order = np.argsort(doc, kind="stable")
        parts = np.split(number[order], np.cumsum(np.bincount(doc, minlength=len(texts)))[:-1])
        found = [np.unique(part, return_counts=True) for part in parts]
        return [(at.astype(np.int32), (n / max(1, w)).astype(np.float32)) for (at, n), w in zip(found, words.tolist(), strict=True)]


class FollowTheLeader:
    """Logistic regression whose weights minimise all past gradients plus L1 and L2 penalties, coordinate by coordinate."""

    def __init__(self, dimensions: int = DIMENSIONS):
        self.pull = np.zeros(dimensions + 1)
        self.seen = np.zeros(dimensions + 1)

    def weights(self, at: np.ndarray | slice = slice(None)) -> np.ndarray:
        """Current weights of the given features; the last one is the intercept."""
        pull = self.pull[at]
        step = (BETA + np.sqrt(self.seen[at])) / ALPHA + L2
        return np.where(np.abs(pull) <= L1, 0.0, (np.sign(pull) * L1 - pull) / step)

    def learn(self, at: np.ndarray, value: np.ndarray, label: int) -> None:
        """Take in one document: its distinct features, their values and its label."""
        at, value = np.append(at, len(self.pull) - 1), np.append(value, 1.0)
        weight = self.weights(at)
        gradient = (probability(weight @ value) - label) * value
        seen = self.seen[at] + gradient**2
        self.pull[at] += gradient - (np.sqrt(seen) - np.sqrt(self.seen[at])) / ALPHA * weight
        self.seen[at] = seen


def probability(score):
    return 1 / (1 + np.exp(-np.clip(score, -30, 30)))


def learnt_weights(docs: DataFrame, labels: DataFrame, most: int = MOST_LABELLED, passes: int = PASSES) -> np.ndarray | None:
    """The weights learnt from at most ``most`` labelled documents, or None without labels of both kinds.

    ``labels`` has ``doc_id`` and the 0/1 column ``label``. The features are
    made in parallel. One task then learns from the chosen documents, in the
    order of a hash of their identifiers; only weights reach the driver.
    """
    known = labels.select("doc_id", F.col("label").cast("int").alias("label")).dropna().dropDuplicates(["doc_id"])
    chosen = known.orderBy(F.xxhash64("doc_id"), "doc_id").limit(most)
    texts = documents(docs).join(F.broadcast(chosen), "doc_id", "left_semi")  # at most ``most`` rows

    def make():
        hasher = NgramHasher()

        def work(ids, found):
            rows = hasher.documents(found)
            return {"doc_id": ids, "features": [at for at, _ in rows], "shares": [share for _, share in rows]}

        return work

    rows = (
        map_texts(texts, make, "doc_id long, features array<int>, shares array<float>")
        .dropDuplicates(["doc_id"])
        .join(chosen, "doc_id")
        .select(F.xxhash64("doc_id").alias("turn"), "doc_id", "features", "shares", "label")
    )

    def learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = [
            (at.values.to_numpy(), share.values.to_numpy(), label.as_py())
            for b in batches
            for at, share, label in zip(b.column("features"), b.column("shares"), b.column("label"), strict=True)
        ]
        model = FollowTheLeader()
        for at, share, label in seen * passes:
            model.learn(at, share, label)
        if len({label for _, _, label in seen}) == 2:
            yield pa.RecordBatch.from_pydict({"weights": [model.weights()]}, schema=pa.schema([("weights", pa.list_(pa.float64()))]))

    found = rows.repartition(1).sortWithinPartitions("turn", "doc_id").mapInArrow(learn, "weights array<double>").toArrow()
    return found["weights"][0].values.to_numpy() if len(found) else None


def quality_scores(docs: DataFrame, labels: DataFrame, most_labelled: int = MOST_LABELLED) -> DataFrame:
    """Score every document by how likely its label is 1: ``doc_id`` and ``score``, from 0 to 1.

    ``labels`` has ``doc_id`` and the 0/1 column ``label``; rows with a NULL
    are left out. Only the texts count, never other columns. A NULL or empty
    text has no features and is judged by the intercept; without labels of
    both kinds nothing can be learnt and every score is 0.5.
    """
    weights = learnt_weights(docs, labels, most_labelled)
    sent = docs.sparkSession.sparkContext.broadcast(np.zeros(DIMENSIONS + 1) if weights is None else weights)

    def make():
        hasher, known = NgramHasher(), sent.value

        def work(ids, texts):
            doc, number, words = hasher.features(texts)
            sums = np.bincount(doc, known[number], len(texts)) / np.maximum(words, 1)
            return {"doc_id": ids, "score": probability(sums + known[-1])}

        return work

    return map_texts(docs, make, "doc_id long, score double")
