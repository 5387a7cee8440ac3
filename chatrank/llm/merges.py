"""The vocabulary and merge rules of a byte-pair tokenizer file, as tables for numpy.

Reads the JSON format of the ``tokenizers`` library. The operators that use it
expect byte-level symbols, an optional word-end suffix, and special tokens
that are taken out of a text before anything else.
"""

from __future__ import annotations

import json

import numpy as np

#: Rank of a pair that cannot be merged.
NEVER = np.int64(2**40)

#: Characters that the tokenizers count as white space, as the body of a regular-expression class.
SPACE = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"

#: Characters that Python splits at although the tokenizers do not.
NOT_SPACE = "\x1c\x1d\x1e\x1f"


def byte_letters() -> list[str]:
    """The printable character that stands for each byte in byte-level vocabularies."""
    plain = [b for b in range(256) if 33 <= b <= 126 or 161 <= b <= 172 or b >= 174]
    spare = iter(range(256, 512))
    return [chr(b) if b in plain else chr(next(spare)) for b in range(256)]


class Merges:
    """Token numbers, token strings and ranked merge rules."""

    def __init__(self, tokenizer_json: str):
        spec = json.loads(tokenizer_json)
        model = spec["model"]
        number = model["vocab"]
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.suffix = model.get("end_of_word_suffix") or ""
        self.token = {i: t for t, i in number.items()} | {i: t for t, i in self.special.items()}
        self.size = len(number)
        letters = byte_letters()
        self.inner = np.array([number[c] for c in letters], np.int64)
        self.final = np.array([number[c + self.suffix] for c in letters], np.int64)
        rules = [r.split(" ") if isinstance(r, str) else r for r in model["merges"]]
        left = np.array([number[a] for a, _ in rules], np.int64)
        right = np.array([number[b] for _, b in rules], np.int64)
        self.made = np.array([number[a + b] for a, b in rules], np.int64)
        self.left, self.right = left, right
        code = left * self.size + right
        order = np.argsort(code, kind="stable")
        self._code, self._rank = code[order], order

    def rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The rank of each pair's merge rule, or NEVER; a negative symbol has none."""
        code = left * self.size + right
        at = np.minimum(np.searchsorted(self._code, code), len(self._code) - 1)
        return np.where((self._code[at] == code) & (left >= 0) & (right >= 0), self._rank[at], NEVER)

