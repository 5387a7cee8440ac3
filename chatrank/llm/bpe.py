"""Byte-pair encoding and decoding with a segment tree over the ranks of adjacent pairs.

The leaves of a word's tree hold, for every symbol, the rank of the merge with
the symbol after it; an inner node holds the smaller of its children. The root
is therefore the leftmost merge of the lowest rank. Applying it changes three
leaves and the nodes above them, and the word is done when the root holds no
merge. The trees of all new words of a batch are advanced together in numpy.
"""

from __future__ import annotations

import hashlib
import re
import unicodedata

import numpy as np
import regex
from pyspark.sql import DataFrame
from tokenizers import Regex, normalizers, pre_tokenizers

from chatrank.llm.merges import NEVER, NOT_SPACE, SPACE, Merges
from chatrank.llm.rows import map_texts

#: What counts as one word of the tokenizer: contractions, runs of letters, single digits, runs of other signs.
#: The line break is no word; it separates chunks that are cut into words together.
WORD = regex.compile(rf"'s|'t|'re|'ve|'m|'ll|'d|\p{{L}}+|\p{{N}}|[^{SPACE}\p{{L}}\p{{N}}]+|\n")
BREAK = "\n"

#: The same normal form and words as the ``tokenizers`` library makes them.
LIBRARY_FORM = normalizers.Sequence([normalizers.NFC(), normalizers.Lowercase()])
LIBRARY_WORDS = pre_tokenizers.Split(Regex(r"'s|'t|'re|'ve|'m|'ll|'d|\p{L}+|\p{N}|[^\s\p{L}\p{N}]+"), "removed", invert=True)

#: Encoded chunks of text that a task remembers, and the length from which a chunk is not worth remembering.
REMEMBERED = 400_000
LONG_CHUNK = 64

#: Words whose trees are advanced together.
TREES = 8192


def merge_words(symbols: np.ndarray, lengths: np.ndarray, merges: Merges) -> tuple[np.ndarray, np.ndarray]:
    """Apply the merge rules to words that lie one after another in ``symbols``; returns the same for the result."""
    starts = np.cumsum(lengths) - lengths
    widths = np.maximum(2, 1 << np.ceil(np.log2(np.maximum(lengths, 1))).astype(np.int64))
    out, kept_places = symbols.copy(), np.ones(len(symbols), bool)
    for width in np.unique(widths).tolist():
        group = np.flatnonzero((widths == width) & (lengths > 1))
        step = max(1, min(TREES, 2**21 // width))
        for lo in range(0, len(group), step):
            part = group[lo : lo + step]
            inside = np.arange(width) < lengths[part, None]
            where = (starts[part, None] + np.arange(width))[inside]
            grid = np.full((len(part), width), -1, np.int64)
            grid[inside] = symbols[where]
            _merge(grid, merges)
            out[where] = grid[inside]
            kept_places[where] = grid[inside] >= 0
    counts = np.add.reduceat(kept_places, starts, dtype=np.int64) if len(starts) else starts
    return out[kept_places], counts


def _merge(grid: np.ndarray, merges: Merges) -> None:
    """Merge every row of symbols in place; -1 marks unused and merged-away places."""
    rows, width = grid.shape
    # A node holds rank * width + place, so equal ranks are decided by the leftmost place.
    nothing = NEVER * width
    tree = np.full((rows, 2 * width), nothing, np.int64)
    place = np.arange(width)
    ranks = merges.rank(grid[:, :-1], grid[:, 1:])
    tree[:, width : 2 * width - 1] = np.where(ranks < NEVER, ranks * width + place[:-1], nothing)
    half = width // 2
    while half:
        tree[:, half : 2 * half] = np.minimum(tree[:, 2 * half : 4 * half : 2], tree[:, 2 * half + 1 : 4 * half : 2])
        half //= 2
    after = np.tile(np.append(place[1:], -1), (rows, 1))
    before = np.tile(place - 1, (rows, 1))
    flat, tops = tree.ravel(), np.arange(rows)
    while len(tops := tops[tree[tops, 1] < nothing]):
        rank, at = np.divmod(tree[tops, 1], width)
        gone = after[tops, at]
        beyond, ahead = after[tops, gone], before[tops, at]
        grid[tops, at] = merges.made[rank]
        grid[tops, gone] = -1
        after[tops, at] = beyond
        linked = beyond >= 0
        before[tops[linked], beyond[linked]] = at[linked]
        # The three changed leaves: the merged symbol, the one that is gone and the one ahead.
        symbol = grid[tops, at]
        right = merges.rank(symbol, np.where(linked, grid[tops, beyond], -1))
        left = merges.rank(np.where(ahead >= 0, grid[tops, ahead], -1), symbol)
        base = tops * (2 * width) + width
        first = ahead >= 0
        leaf = np.concatenate([base + at, base + gone, base[first] + ahead[first]])
        flat[leaf] = np.concatenate(
            [
                np.where(right < NEVER, right * width + at, nothing),
                np.full(len(tops), nothing),
                np.where(left < NEVER, left * width + ahead, nothing)[first],
            ]
        )
        origin = np.concatenate([tops, tops, tops[first]]) * (2 * width)
        node = leaf - origin
        level = width
        while level > 1:
            node >>= 1
            level >>= 1
            flat[origin + node] = np.minimum(flat[origin + 2 * node], flat[origin + 2 * node + 1])


class WordCoder:
    """Encodes texts to token numbers and decodes them, remembering chunks between white space."""

    def __init__(self, tokenizer_json: str):
        self.merges = Merges(tokenizer_json)
        self.special = self.merges.special
        self.digits = {n: str(n) for n in self.merges.token}
        self.numbers: dict[str, str] = {}
        self.decoded: dict[str, str] = {}
        self.familiar: set[str] = set()

    def chunks(self, text: str) -> list[str]:
        """The runs of the text without white space."""
        if any(c in text for c in NOT_SPACE):
            return [c for c in re.split(f"[{SPACE}]+", text) if c]
        return text.split()

    @staticmethod
    def _normalised(chunk: str) -> str:
        if chunk.isascii():
            return chunk.lower()
        return "".join([c.lower() for c in unicodedata.normalize("NFC", chunk)])  # a final sigma stays as it is

    def _words(self, chunks: list[str]) -> list[str]:
        """The words of all chunks, with a line break after each chunk.

        Python and the tokenizers know different versions of Unicode. They may
        disagree on what is a letter, and on its small form, for characters
        that Python's tables don't have; chunks with these are cut by the library.
        """
        text = BREAK.join(map(self._normalised, chunks)) + BREAK
        unseen = set(text) - self.familiar
        newer = {c for c in unseen if unicodedata.category(c) == "Cn"}
        self.familiar |= unseen - newer
        if not newer:
            return WORD.findall(text)
        words = []
        for chunk in chunks:
            if not newer.isdisjoint(chunk):
                words += [word for word, _ in LIBRARY_WORDS.pre_tokenize_str(LIBRARY_FORM.normalize_str(chunk))]
            else:
                words += WORD.findall(self._normalised(chunk))
            words.append(BREAK)
        return words

    def encode_plain(self, chunks: list[str]) -> list[list[int]]:
        """Token numbers of each chunk, special tokens read as ordinary text."""
        words = self._words(chunks)
        raw = [w.encode("utf-8", "surrogatepass") for w in words]
        lengths = np.fromiter(map(len, raw), np.int64, len(raw))
        codes = np.frombuffer(b"".join(raw), np.uint8)
        symbols = self.merges.inner[codes]
        last = np.cumsum(lengths) - 1
        symbols[last] = self.merges.final[codes[last]]
        merged, _ = merge_words(symbols, lengths, self.merges)
        ends = np.flatnonzero(merged == self.merges.final[ord(BREAK)]).tolist()
        flat = merged.tolist()
        return [flat[a + 1 : b] for a, b in zip([-1, *ends[:-1]], ends, strict=True)]

    def encode_chunks(self, chunks: list[str]) -> list[list[int]]:
        """Token numbers of each chunk; a special token's string inside it becomes that token."""
        if not chunks:
            return []
        marked = {i for i, c in enumerate(chunks) if any(s in c for s in self.special)}
        if not marked:
            return self.encode_plain(chunks)
        cut = re.compile("(" + "|".join(map(re.escape, self.special)) + ")")
        parts = [(i, p) for i, c in enumerate(chunks) for p in (cut.split(c) if i in marked else [c]) if p]
        out: list[list[int]] = [[] for _ in chunks]
        plain = iter(self.encode_plain([p for _, p in parts if p not in self.special]))
        for i, part in parts:
            out[i] += [self.special[part]] if part in self.special else next(plain)
        return out

    def decode(self, numbers: list[int]) -> str:
        """The token strings, special ones included, joined by spaces."""
        return " ".join(map(self.merges.token.__getitem__, numbers))

    def learn(self, texts: list[list[str]]) -> list[str]:
        """Encode and decode the chunks that are not known yet; returns them."""
        if len(self.numbers) > REMEMBERED:
            self.numbers.clear()
            self.decoded.clear()
        new = list(set().union(*texts).difference(self.numbers))
        for chunk, numbers in zip(new, self.encode_chunks(new), strict=True):
            self.numbers[chunk] = " ".join(map(self.digits.__getitem__, numbers))
            self.decoded[chunk] = self.decode(numbers)
        return new

    def round_trip(self, texts: list[str]) -> list[tuple[str, str]]:
        """For each text its token numbers, joined by spaces, and the text decoded from them."""
        split = [self.chunks(t) for t in texts]
        new = self.learn(split)
        numbers, decoded = self.numbers.__getitem__, self.decoded.__getitem__
        out = [(" ".join(map(numbers, chunks)), " ".join(map(decoded, chunks))) for chunks in split]
        for chunk in [c for c in new if len(c) > LONG_CHUNK]:
            del self.numbers[chunk], self.decoded[chunk]
        return out


def encoded_documents(docs: DataFrame, tokenizer_json: str) -> DataFrame:
    """Encode every text, decode it again, and return a digest of both directions.

    ``tokenizer_json`` is the content of the tokenizer file. Returns
    ``doc_id``, ``n_tokens``, ``ids_sha256`` (over the decimal numbers joined
    by spaces) and ``decoded_sha256`` for every row; an empty text has no tokens.
    """

    def make():
        coder = WordCoder(tokenizer_json)

        def work(ids, texts):
            pairs = coder.round_trip(texts)
            return {
                "doc_id": ids,
                "n_tokens": [n.count(" ") + 1 if n else 0 for n, _ in pairs],
                "ids_sha256": [hashlib.sha256(n.encode()).hexdigest() for n, _ in pairs],
                "decoded_sha256": [hashlib.sha256(t.encode()).hexdigest() for _, t in pairs],
            }

        return work

    return map_texts(docs, make, "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string")


def token_ids(docs: DataFrame, tokenizer_json: str) -> DataFrame:
    """The token numbers of every text: ``doc_id`` and ``ids``, ready for packing into training sequences."""

    def make():
        coder = WordCoder(tokenizer_json)

        def work(ids, texts):
            return {"doc_id": ids, "ids": [[int(n) for n in line.split()] for line, _ in coder.round_trip(texts)]}

        return work

    return map_texts(docs, make, "doc_id long, ids array<int>")
