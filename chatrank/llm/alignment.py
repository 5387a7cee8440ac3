"""Align the tokens of two tokenizers over the same texts.

Tokens of either tokenizer that share bytes belong together. Every token points
to the farthest-right token that it overlaps, itself included. Replacing all
pointers by the pointers of their targets doubles the distance that they reach,
until every token points to the last token of its group. Both tokenizers have a
boundary exactly where one group ends and the next begins.

How well two token numbers go together shows in how many documents link them.
The links of a document are looked up in these counts without exploding them:
documents are taken in chunks, and only the distinct pairs of a chunk meet the
counts of the whole collection.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Callable, Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import sentencepiece
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from chatrank.llm.merges import Merges, byte_letters
from chatrank.llm.rows import documents, stored, text_batches

#: Characters of text whose documents form one chunk; a longer text is one of its own.
CHUNK = 1_000_000

#: How byte-level tokenizers cut a text into pieces that are encoded on their own.
PIECE = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"

#: Signs after a token in the written form of the groups: another of its kind, the other tokenizer's tokens, the next group.
SIGNS = (",", "|", ";")

CHUNKED = (
    "chunk long, doc_id long, n_a long, n_b long, n_groups long, groups_sha256 string, links array<int>, "
    "a array<int>, b array<int>, documents array<int>"
)


def group_ends(ends_a: np.ndarray, ends_b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The last byte of every token's group, by pointer jumping.

    The arguments are the ends of the tokens of both tokenizers, ascending,
    over the same bytes. The overlapping token that reaches farthest is the one
    that holds a token's last byte.
    """
    over_a, over_b = np.searchsorted(ends_b, ends_a), np.searchsorted(ends_a, ends_b)
    n = len(ends_a)
    ends = np.concatenate([ends_a, ends_b])
    farthest = np.concatenate([over_a + n, over_b])
    here = np.arange(len(ends))
    successor = np.where(ends[farthest] > ends, farthest, here)
    while len(moved := np.flatnonzero(successor[successor] != successor)):
        successor[moved] = successor[successor[moved]]
    return ends[successor[:n]], ends[successor[n:]]


def overlaps(ends_a: np.ndarray, ends_b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All pairs of places (in a, in b) whose tokens share a byte, in the order of the text."""
    first = np.searchsorted(ends_b, np.concatenate([[0], ends_a[:-1]]), side="right")
    last = np.searchsorted(ends_b, ends_a)
    times = last - first + 1
    at = np.repeat(np.arange(len(ends_a)), times)
    return at, np.arange(len(at)) - np.repeat(np.cumsum(times) - times, times) + first[at]


def _changes(values: np.ndarray) -> np.ndarray:
    """Whether each of the ordered values is the last of its kind."""
    return np.append(values[1:] != values[:-1], True)[: len(values)]


class Side:
    """One tokenizer: the bytes of every token number and the token numbers of texts."""

    def __init__(self, tokens: list[bytes], encode: Callable[[list[str]], list[list[int]]]):
        self.tokens = tokens
        self.length = np.array([len(t) for t in tokens], np.int64)
        self.encode = encode
        #: Every number followed by each of the signs.
        self.written = [f"{i}{sign}" for i in range(len(tokens)) for sign in SIGNS]

    def spells(self, numbers: list[int], raw: bytes) -> bool:
        return b"".join(map(self.tokens.__getitem__, numbers)) == raw


def byte_level(tokenizer_json: str) -> Side:
    """A byte-level tokenizer of the ``tokenizers`` library, run by ``tiktoken``, which gives the same tokens in a third of the time.

    The vocabulary must list merged tokens in the order of their merge rules.
    Strings of special tokens are ordinary text.
    """
    merges = Merges(tokenizer_json)
    if (np.diff(merges.made) <= 0).any():
        raise ValueError("the numbers of merged tokens must follow the order of the merge rules")
    byte = {c: i for i, c in enumerate(byte_letters())}
    raw = [t.encode() if t in merges.special else bytes(map(byte.__getitem__, t)) for _, t in sorted(merges.token.items())]
    ranks = {t: i for i, t in enumerate(raw) if merges.token[i] not in merges.special}
    coding = tiktoken.Encoding("byte-level", pat_str=PIECE, mergeable_ranks=ranks, special_tokens={})
    return Side(raw, lambda texts: [coding.encode_ordinary(" " + t) for t in texts])


def pieces(model: bytes) -> Side:
    """A ``sentencepiece`` model with byte fallback, which puts a space before every text itself."""
    processor = sentencepiece.SentencePieceProcessor(model_proto=model)

    def raw(piece: str) -> bytes:
        byte = re.fullmatch("<0x([0-9A-F]{2})>", piece)
        return bytes([int(byte[1], 16)]) if byte else piece.replace("▁", " ").encode()

    tokens = [raw(processor.id_to_piece(i)) for i in range(processor.get_piece_size())]
    return Side(tokens, lambda texts: processor.encode(texts, num_threads=1))


class Aligner:
    """Aligns the tokens of texts, many texts at once."""

    def __init__(self, a: Side, b: Side):
        self.a, self.b = a, b

    def align(self, texts: list[str]) -> dict[str, list | np.ndarray]:
        """Per text the numbers of tokens and groups and their written form; for all links their text and both token numbers.

        Texts that are empty, or that one of the tokenizers does not spell out byte by byte, have no tokens.
        """
        sides = []
        sound = [t.encode("utf-8", "replace").decode() == t for t in texts]
        given = [t if ok else "" for t, ok in zip(texts, sound, strict=True)]
        raws = [b" " + t.encode() for t in given]
        found = [side.encode(given) for side in (self.a, self.b)]
        whole = [bool(t) and self.a.spells(x, r) and self.b.spells(y, r) for t, r, x, y in zip(given, raws, *found, strict=True)]
        for side, numbers in zip((self.a, self.b), found, strict=True):
            kept = [x if ok else [] for x, ok in zip(numbers, whole, strict=True)]
            sizes = np.fromiter(map(len, kept), np.int64, len(kept))
            flat = np.fromiter(chain.from_iterable(kept), np.int64, int(sizes.sum()))
            sides.append((flat, sizes, np.cumsum(side.length[flat])))
        (a, n_a, ends_a), (b, n_b, ends_b) = sides
        group_a, group_b = group_ends(ends_a, ends_b)
        stops = np.cumsum([len(r) if ok else 0 for r, ok in zip(raws, whole, strict=True)])
        last = group_a[_changes(group_a)]
        written = self._written(a, group_a, b, group_b)
        groups = np.diff(np.searchsorted(last, stops, side="right"), prepend=0)
        upto = np.concatenate([[0], np.cumsum(n_a + n_b)]).tolist()
        digests = [
            hashlib.sha256("".join(written[i:j])[:-1].encode()).hexdigest() if j > i else "" for i, j in zip(upto, upto[1:], strict=False)
        ]
        at, to = overlaps(ends_a, ends_b)
        return {
            "n_a": n_a, "n_b": n_b, "n_groups": groups, "groups_sha256": digests,
            "text": np.repeat(np.arange(len(texts)), n_a)[at], "a": a[at], "b": b[to],
        }

    def _written(self, a: np.ndarray, group_a: np.ndarray, b: np.ndarray, group_b: np.ndarray) -> list[str]:
        """All tokens with the sign after each, group by group, those of the first tokenizer first."""
        sign_a, sign_b = np.zeros(len(a), np.int64), np.zeros(len(b), np.int64)
        sign_a[_changes(group_a)] = 1
        sign_b[_changes(group_b)] = 2
        code = np.concatenate([a * len(SIGNS) + sign_a, (b + len(self.a.tokens)) * len(SIGNS) + sign_b])
        order = np.argsort(np.concatenate([group_a * 2, group_b * 2 + 1]), kind="stable")
        return list(map((self.a.written + self.b.written).__getitem__, code[order].tolist()))


def _chunks(docs: DataFrame, make: Callable[[], Aligner]) -> DataFrame:
    """Two kinds of rows, stored: every document with its links, and every chunk with its distinct pairs.

    A link is the place of its pair in the chunk's list. ``documents`` counts
    the documents of the chunk that hold a pair.
    """
    schema = to_arrow_schema(StructType.fromDDL(CHUNKED))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner, number = make(), TaskContext.get().partitionId() << 32
        size = len(aligner.b.tokens)
        for ids, texts in text_batches(batches, CHUNK):
            found = aligner.align(texts)
            pairs, link = np.unique(found["a"] * size + found["b"], return_inverse=True)
            held = np.sort(found["text"] * len(pairs) + link)
            held = held[_changes(held)] % max(1, len(pairs))
            stops = np.searchsorted(found["text"], np.arange(len(texts) + 1))
            columns = {n: pa.array(found[n]) for n in ("n_a", "n_b", "n_groups", "groups_sha256")}
            columns |= {
                "chunk": pa.array(np.full(len(texts), number)),
                "doc_id": pa.array(ids, pa.int64()),
                "links": pa.ListArray.from_arrays(stops.astype(np.int32), link.astype(np.int32)),
            }
            yield pa.RecordBatch.from_arrays([columns.get(f.name, pa.nulls(len(texts), f.type)).cast(f.type) for f in schema], schema=schema)
            whole = {"chunk": number, "a": pairs // size, "b": pairs % size, "documents": np.bincount(held, minlength=len(pairs))}
            yield pa.RecordBatch.from_pydict({f.name: [whole.get(f.name)] for f in schema}, schema=schema)
            number += 1

    return stored(documents(docs).withColumn("doc_id", F.col("doc_id").cast("long")).mapInArrow(run, CHUNKED), "alignment-chunks")


def _totals(documents: pa.Table, pairs: pa.Table) -> pa.Table:
    """Look up the links of a chunk's documents in the counts of its pairs."""
    at = pairs["at"].to_numpy()
    count, best = np.zeros(len(at), np.int64), np.zeros(len(at), np.int64)
    count[at], best[at] = pairs["count"].to_numpy(), pairs["best"].to_numpy()
    links = documents["links"].combine_chunks()
    sizes = links.value_lengths().to_numpy(zero_copy_only=False)
    flat, doc = links.flatten().to_numpy(), np.repeat(np.arange(len(sizes)), sizes)
    sums = [np.bincount(doc, weights[flat], len(sizes)).astype(np.int64) for weights in (best, count)]
    kept = documents.select(["doc_id", "n_a", "n_b", "n_groups"])
    for name, values in (("n_links", sizes.astype(np.int64)), ("n_best", sums[0]), ("count_sum", sums[1])):
        kept = kept.append_column(name, pa.array(values))
    return kept.append_column("groups_sha256", documents["groups_sha256"])


def aligned_tokens(docs: DataFrame, tokenizer_json: str, model: bytes) -> DataFrame:
    """How the tokens of a byte-level tokenizer (a) and a piece model (b) fit together in every document.

    The arguments are the contents of the tokenizer files. Returns for every
    row ``doc_id``, the numbers of tokens ``n_a`` and ``n_b``, of groups and of
    ``n_links`` (overlapping pairs), ``n_best`` (links to the partner that most
    documents link with the same token of a), ``count_sum`` (documents that
    hold the pair, over all links) and ``groups_sha256``, a digest of the
    groups as written by ``Aligner``. A NULL or empty text, or one that a
    tokenizer changes, has no tokens and an empty digest.
    """
    chunks = _chunks(docs, lambda: Aligner(byte_level(tokenizer_json), pieces(model)))
    pairs = chunks.filter("a IS NOT NULL").select(F.col("chunk").alias("of"), F.posexplode(F.arrays_zip("a", "b", "documents")).alias("at", "pair"))
    pairs = pairs.select("of", "at", "pair.*")
    counts = pairs.groupBy("a", "b").agg(F.sum("documents").alias("count"))
    partners = Window.partitionBy("a")  # at most as many rows as b has tokens
    counts = counts.withColumn("best", (F.col("count") == F.max("count").over(partners)).cast("int"))
    looked_up = pairs.join(counts, ["a", "b"]).select("of", "at", "count", "best")
    texts = chunks.filter("a IS NULL").select("chunk", "doc_id", "n_a", "n_b", "n_groups", "groups_sha256", "links")
    return texts.groupBy("chunk").cogroup(looked_up.groupBy("of")).applyInArrow(
        _totals, "doc_id long, n_a long, n_b long, n_groups long, n_links long, n_best long, count_sum long, groups_sha256 string"
    )
