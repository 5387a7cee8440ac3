"""Exact token counts at every prefix of a text, by dynamic programming.

The encoding of a prefix ends in exactly one token, and what stands before
that token is the encoding of a shorter prefix. So the last token and the
count of every prefix follow from those of shorter ones: of the tokens that
end at a place, only one leaves the boundary to the last token before it
unmerged. A budget or a cut anywhere in the text is then looked up, without
encoding again.
"""

from __future__ import annotations

import re
from bisect import bisect_right
from itertools import accumulate

import ahocorasick
import regex
from pyspark.sql import DataFrame

from chatrank.llm.merges import NOT_SPACE, SPACE, Merges, byte_letters
from chatrank.llm.rows import map_texts

#: How the tokenizer cuts a text into pieces that are encoded on their own.
PIECE = regex.compile(
    rf"'s|'t|'re|'ve|'m|'ll|'d| ?\p{{L}}+| ?\p{{N}}+| ?[^{SPACE}\p{{L}}\p{{N}}]+|[{SPACE}]+(?![^{SPACE}])|[{SPACE}]+"
)

#: White space and the signs after it; no piece reaches over the end of such a unit.
UNIT = re.compile(r"\s*\S+|\s+")
EXACT_UNIT = re.compile(f"[{SPACE}]*[^{SPACE}]+|[{SPACE}]+")

REMEMBERED = 400_000
LONG_UNIT = 64


class PrefixCounter:
    """Token counts of texts and of all their prefixes under one byte-level tokenizer."""

    def __init__(self, tokenizer_json: str):
        merges = Merges(tokenizer_json)
        byte = {c: i for i, c in enumerate(byte_letters())}
        self.special = merges.special
        #: Finds all tokens that end at each byte; a byte stands as the character of the same number.
        self.tokens = ahocorasick.Automaton()
        for number, token in merges.token.items():
            if token not in merges.special:
                self.tokens.add_word("".join(chr(byte[c]) for c in token), (len(token), number))
        self.tokens.make_automaton()
        self.size = merges.size
        #: For each merged token the rank of its rule and its two parts; bytes have none.
        self.rule = {m: (r, a, b) for r, (m, a, b) in enumerate(zip(merges.made.tolist(), merges.left.tolist(), merges.right.tolist(), strict=True))}
        self.rank = {a * self.size + b: r for r, a, b in self.rule.values()}
        self.apart: dict[int, bool] = {}
        self.pieces: dict[str, list[int]] = {}
        self.units: dict[str, int] = {}

    def stay_apart(self, a: int, b: int) -> bool:
        """Whether the merge rules leave the boundary between two neighbouring tokens alone.

        Goes back in time from the finished tokens: while the last-made of the
        two symbols at the boundary is taken apart again, no rule for the two
        may come before the rule that ended their time side by side.
        """
        key = a * self.size + b
        if (known := self.apart.get(key)) is None:
            known, until = True, len(self.rule) + 1
            while known := self.rank.get(a * self.size + b, until) >= until:
                made_a, made_b = self.rule.get(a, (-1,))[0], self.rule.get(b, (-1,))[0]
                if made_a < 0 and made_b < 0:
                    break
                if made_a > made_b:
                    until, _, a = self.rule[a]
                else:  # of two equal merges the left one comes first
                    until, b, _ = self.rule[b]
                    until += 1
            if len(self.apart) > REMEMBERED:
                self.apart.clear()
            self.apart[key] = known
        return known

    def byte_counts(self, piece: bytes) -> list[int]:
        """Number of tokens of every prefix of a piece, from the empty one on."""
        apart, size = self.apart.get, self.size
        last, counts = [-1], [0]
        for end, (length, token) in self.tokens.iter(piece.decode("latin-1")):
            if end + 1 < len(counts):
                continue  # the last token of this prefix is known
            start = end + 1 - length
            if start:
                before = last[start]
                fits = apart(before * size + token)
                if not (self.stay_apart(before, token) if fits is None else fits):
                    continue
            last.append(token)
            counts.append(counts[start] + 1)
        return counts

    def piece_counts(self, piece: str) -> list[int]:
        """Number of tokens of every prefix of a piece, by characters."""
        found = self.pieces.get(piece)
        if found is None:
            raw = piece.encode("utf-8", "surrogatepass")
            found = self.byte_counts(raw)
            if len(raw) > len(piece):
                found = [found[n] for n in accumulate((len(c.encode("utf-8", "surrogatepass")) for c in piece), initial=0)]
            if piece[0] == "'" and len(piece) == 3 and PIECE.match(piece[:2]).end() == 1:
                found[2] = 2  # a contraction cut short is a quote and a letter
            if len(piece) <= LONG_UNIT:
                if len(self.pieces) > REMEMBERED // 2:
                    self.pieces.clear()
                self.pieces[piece] = found
        return found

    def unit_counts(self, unit: str) -> list[int]:
        """Number of tokens of every prefix of a unit, by characters."""
        if unit in self.special:
            return [0] * len(unit) + [1]
        spaces = len(unit) - len(unit.lstrip()) if not any(c in unit for c in NOT_SPACE) else re.match(f"[{SPACE}]*", unit).end()
        counts = [0]
        for piece in PIECE.findall(unit):
            counts += [counts[-1] + n for n in self.piece_counts(piece)[1:]]
        if spaces:  # white space at the end of a prefix is one piece
            counts[: spaces + 1] = self.piece_counts(unit[:spaces])
        return counts

    def unit_total(self, unit: str) -> int:
        total = self.units.get(unit)
        if total is None:
            total = 1 if unit in self.special else sum(self.piece_counts(p)[-1] for p in PIECE.findall(unit))
            if len(unit) <= LONG_UNIT:
                if len(self.units) > REMEMBERED:
                    self.units.clear()
                self.units[unit] = total
        return total

    def split(self, text: str) -> list[str]:
        """The units of a text; the strings of special tokens are units of their own."""
        if any(s in text for s in self.special):
            cut = re.compile("(" + "|".join(map(re.escape, self.special)) + ")")
            return [u for part in cut.split(text) if part for u in ([part] if part in self.special else self.split(part))]
        return (EXACT_UNIT if any(c in text for c in NOT_SPACE) else UNIT).findall(text)

    def prefix_counts(self, text: str) -> list[int]:
        """Number of tokens of every prefix of the text, by characters, from the empty one to the whole text.

        Inside the string of a special token the count stays as before it.
        """
        counts = [0]
        for unit in self.split(text):
            counts += [counts[-1] + n for n in self.unit_counts(unit)[1:]]
        return counts

    def count_and_fit(self, text: str, budget: int) -> tuple[int, int]:
        """The number of tokens of a text, and the characters of its longest prefix within the budget."""
        units = self.split(text)
        known = self.units.get
        totals = [known(u) or self.unit_total(u) for u in units]
        tokens = sum(totals)
        if tokens <= budget:
            return tokens, len(text)
        upto = list(accumulate(totals, initial=0))
        whole = bisect_right(upto, budget) - 1
        inside = self.unit_counts(units[whole])[:-1]
        more = max(i for i, n in enumerate(inside) if upto[whole] + n <= budget and (i == 0 or units[whole] not in self.special))
        return tokens, sum(map(len, units[:whole])) + more


def token_counts(docs: DataFrame, tokenizer_json: str, limit: int = 512) -> DataFrame:
    """Exact token counts of every text, and where to cut it to stay within ``limit`` tokens.

    ``tokenizer_json`` is the content of the tokenizer file. Returns ``doc_id``,
    ``n_bytes``, ``n_tokens``, ``over_limit`` and ``fit_chars`` (characters of
    the longest prefix within the limit) for every row; an empty text has none
    of them.
    """

    def make():
        counter = PrefixCounter(tokenizer_json)

        def work(ids, texts):
            found = [counter.count_and_fit(t, limit) for t in texts]
            return {
                "doc_id": ids,
                "n_bytes": [len(t.encode("utf-8", "surrogatepass")) for t in texts],
                "n_tokens": [n for n, _ in found],
                "over_limit": [n > limit for n, _ in found],
                "fit_chars": [c for _, c in found],
            }

        return work

    return map_texts(docs, make, "doc_id long, n_bytes long, n_tokens long, over_limit boolean, fit_chars long")
