"""Every text operator against a plain version of itself, over odd rows and an empty table."""

import hashlib
import os
import random
import re
import textwrap
from pathlib import Path

import numpy as np
import pytest
import xxhash
from tokenizers import Tokenizer

from chatrank.llm import bpe, exact_copies, licences, mixing, passages, simhash, token_counts, top_k, toxicity
from tests.llm.conftest import LINE, TEXTS

CODER, COUNTER = (Path(os.environ["TOKENIZER_DIR"], n).read_text() for n in ("word_bpe_49k.json", "byte_bpe_50k.json"))


def test_encoding_equals_the_library(docs):
    plain = Tokenizer.from_str(CODER)
    for r in bpe.encoded_documents(docs, CODER).collect():
        ids = plain.encode(dict(TEXTS)[r.doc_id] or "", add_special_tokens=False).ids
        assert r.n_tokens == len(ids)
        assert r.ids_sha256 == hashlib.sha256(" ".join(map(str, ids)).encode()).hexdigest()
        assert r.decoded_sha256 == hashlib.sha256(plain.decode(ids, skip_special_tokens=False).encode()).hexdigest()


def test_counts_hold_at_every_prefix():
    plain, counter, draw = Tokenizer.from_str(COUNTER), token_counts.PrefixCounter(COUNTER), random.Random(5)
    signs = [*"abehinorst  '\n\t.,-1é\x1c", "'re", "日本", "   ", "ing"]
    for _ in range(150):
        text = "".join(draw.choices(signs, k=draw.randint(0, 40)))
        want = [len(e.ids) for e in plain.encode_batch([text[:i] for i in range(len(text) + 1)], add_special_tokens=False)]
        assert counter.prefix_counts(text) == want
        assert counter.count_and_fit(text, 5) == (want[-1], max(i for i, n in enumerate(want) if n <= 5))


def test_exact_copies(docs):
    rows = exact_copies.exact_copies(docs).collect()
    found = {r.doc_id: r for r in rows}
    assert (found[1].keep_id, found[2].keep_id, found[1].kept, found[2].kept) == (2, 2, False, True)  # the longer original stays
    assert {found[i].keep_id for i in (4, 5, 6)} == {6} and found[4].group_size == 3
    assert sorted(r.kept for r in rows if r.doc_id == 10) == [False, True]
    assert exact_copies.drop_copies(docs).count() == sum(r.kept for r in rows)


def test_equal_digests_of_different_texts_are_noticed(docs):
    with pytest.raises(ValueError, match="more than one text"):
        exact_copies.exact_copies(docs, digest=lambda text: exact_copies.sha256(text).substr(1, 0))


def test_state_takes_in_only_new_arrivals(spark, docs, tmp_path):
    arrivals, state = str(tmp_path / "arrivals"), str(tmp_path / "state")
    for day in (1, 2):
        records = exact_copies.arrival_records(docs)
        records.write.mode("append").parquet(arrivals)
        seen = exact_copies.follow_arrivals(spark, arrivals, records.schema, state)
        assert seen.groupBy().sum("group_size").first()[0] == day * len(TEXTS)


def test_near_sets_equal_all_pairs():
    draw = np.random.default_rng(1)
    base = draw.integers(0, 2**63, 300, np.uint64)
    marks = np.unique(np.concatenate([base, *(base ^ (np.uint64(1) << draw.integers(0, 64, 300, np.uint64)) for _ in range(6))]))
    near = np.bitwise_count(marks[:, None] ^ marks[None, :]) <= 4
    want = np.arange(len(marks))
    while not np.array_equal(want, lower := np.where(near, want[None, :], len(marks)).min(axis=1)):
        want = lower
    got = simhash.near_sets(marks, 4)
    assert len(set(zip(want.tolist(), got.tolist(), strict=True))) == len(set(want.tolist())) == len(set(got.tolist()))


def test_fingerprint_follows_its_definition():
    words = LINE.split()
    hashes = [xxhash.xxh64_intdigest(" ".join(words[i : i + 4]), 42) for i in range(len(words) - 3)]
    want = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
    assert simhash.fingerprint(LINE.upper()) == want and simhash.fingerprint(" \n") == 0


def test_mix_meets_its_targets(spark):
    rows = [(i, "w " * (i % 50), f"s{i % 5}" if i % 3 else "big") for i in range(900)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    source = {i: s for i, _, s in rows}
    first, again = (sorted(map(tuple, mixing.mixed_documents(docs, block=64).collect())) for _ in range(2))
    assert first == again and all(taken <= 3 * size for _, size, _, _, taken in first)
    assert abs(sum({source[i]: t for i, _, _, t, _ in first}.values()) - sum(size for _, size, *_ in first)) < 1e-6
    for name in set(source.values()):
        own = [r for r in first if source[r[0]] == name]
        assert abs(sum(r[4] for r in own) - own[0][3]) <= 1


def test_repeated_passages_equal_brute_force(spark, monkeypatch):
    monkeypatch.setattr(passages, "RUN_CHARS", 2000)
    monkeypatch.setattr(passages, "MERGED_BYTES", 5000)
    draw = random.Random(2)
    pool = ["".join(draw.choices("ab é", k=draw.randint(20, 90))) for _ in range(25)]
    texts = {i: "".join(draw.choices(pool, k=draw.randint(0, 6))).encode() for i in range(120)}
    texts |= {120: b"ab " * 60, 121: b"x" + b"ab " * 90, 122: b"ab " * 30 + b"end"}  # passages that repeat within a document
    first: dict[bytes, int] = {}
    for i, raw in texts.items():
        for p in range(len(raw) - 49):
            first.setdefault(raw[p : p + 50], i)
    found = passages.without_repeats(spark.createDataFrame([(i, t.decode()) for i, t in texts.items()], "doc_id long, text string"))
    for r in found.collect():
        raw, gone = texts[r.doc_id], set()
        for p in range(len(raw) - 49):
            if first[raw[p : p + 50]] < r.doc_id:
                gone.update(range(p, p + 50))
        assert bytes(r.kept) == bytes(c for p, c in enumerate(raw) if p not in gone)
        assert r.n_removed == len(gone) and r.n_spans == sum(p - 1 not in gone for p in gone)


def test_nearest_vectors_equal_brute_force(spark):
    draw = np.random.default_rng(3)
    rows = [(i, draw.normal(size=8).round(1).tolist()) for i in range(900)] + [(900, None), (901, [1.0] * 7 + [None]), (902, [float("nan")] * 8)]
    found = top_k.nearest_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<float>"), "vec_id % 100 = 0", k=10)
    grid = np.floor(1024 * np.array([v for _, v in rows[:900]], np.float32).astype(float))
    for q in range(0, 900, 100):
        want = sorted(((-int(s), i) for i, s in enumerate(grid @ grid[q]) if i != q))[:10]
        got = found.where(f"query_id = {q}").orderBy("rank").collect()
        assert [(-r.score, r.vec_id) for r in got] == want


def test_toxic_words_are_learnt(spark):
    draw = random.Random(4)
    words = ["".join(draw.choices("abcdefg", k=5)) for _ in range(300)]
    rows = [(i, " ".join(draw.choices(words, k=40) + (["zzrude"] if i % 4 == 0 else []))) for i in range(800)]  # an invented insult
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    labels = spark.createDataFrame([(i, i % 2, int(i % 4 == 0)) for i in range(400)], "doc_id long, even int, toxic int")
    held_out = toxicity.toxic_documents(docs, labels).where("doc_id >= 400").collect()
    assert sum(r.toxic == (r.doc_id % 4 == 0) for r in held_out) > 0.97 * len(held_out)


def test_licences_in_other_spellings(spark):
    text = "Copyright (c) 2020 A. Person\n\nlicenced under the APACHE licence -- version 2.0\n\n" + LINE
    docs = spark.createDataFrame([(1, text), (2, "the Apache License is long"), (3, None)], "doc_id long, text string")
    assert {r.doc_id: r.licences for r in licences.licensed_documents(docs).collect()} == {1: ["Apache-2.0"], 2: [], 3: []}
    assert re.match("[a-z ]+$", licences.canonical_lines("Some, Words!")[0])


APACHE_HEADER = """# Copyright 2020 A. Person
#
# Licensed under the Apache License, Version 2.0 (the "License");
# you may not use this file except in compliance with the License.
# You may obtain a copy of the License at
#
#     https://www.apache.org/licenses/LICENSE-2.0
#
# Unless required by applicable law or agreed to in writing, software
# distributed under the License is distributed on an "AS IS" BASIS,
# WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied.
# See the License for the specific language governing permissions and
# limitations under the License.

import os
"""
GPL_HEADER = """/*
 * This program is free software; you can redistribute it and/or modify
 * it under the terms of the GNU General Public License as published by
 * the Free Software Foundation; either version 2 of the License, or
 * (at your option) any later version.
 *
 * This program is distributed in the hope that it will be useful,
 * but WITHOUT ANY WARRANTY; without even the implied warranty of
 * MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE.  See the
 * GNU General Public License for more details.
 */
int main() {}
"""


def test_complete_licences_and_file_headers(spark):
    files = {"Apache-2.0": "Apache-2.0", "MPL-1.1": "MPL-1.1", "MPL-2.0": "MPL-2.0", "CC0-1.0": "CC0-1.0"}
    files |= {f"{name}-only": name for name in ("GPL-2.0", "GPL-3.0", "LGPL-2.1", "LGPL-3.0")}
    folder = Path(licences.__file__).parent / "licence_texts"
    cases = [(licence, "A made-up introduction.\n\n" + (folder / f"{name}.txt").read_text()) for licence, name in files.items()]
    bsd = licences.BSD_CONDITIONS.format("1. ", "2. ") + "\n" + licences.BSD_NAMES.format("3. ").replace("the copyright holder", "Some Firm")
    cases += [("BSD-3-Clause", bsd + "\n\n" + licences.BSD_DISCLAIMER.replace("COPYRIGHT HOLDERS AND CONTRIBUTORS", "AUTHORS"))]
    cases += [("BSD-2-Clause", licences.BSD_CONDITIONS.format("* ", "* ") + "\n" + licences.BSD_DISCLAIMER)]
    affero = licences.affero_terms((folder / "GPL-3.0.txt").read_text())
    affero = affero.replace(licences.AFFERO_SECTION, textwrap.fill(licences.AFFERO_SECTION, 72))
    cases += [("AGPL-3.0-only", "A made-up introduction.\n\n" + affero)]
    cases += [("Apache-2.0", APACHE_HEADER), ("GPL-2.0-or-later", GPL_HEADER)]
    docs = spark.createDataFrame([(i, text) for i, (_, text) in enumerate(cases)], "doc_id long, text string")
    found = {r.doc_id: r.licences for r in licences.licensed_documents(docs).collect()}
    assert [found[i] for i in range(len(cases))] == [[licence] for licence, _ in cases]


@pytest.mark.parametrize(
    ("text", "found"),
    [
        ("Permission to use, copy, modify, and/or distribute this software for any\npurpose with or without fee is hereby granted, provided "
         "that the above\ncopyright notice and this permission notice appear in all copies.", ["ISC"]),
        ("Copyright 2020 A. Licensed under the MIT License.", ["MIT"]),
        ("(c) 2020 A. Person. All rights reserved.\nReleased under\nthe MIT License.\n \nMore.", ["MIT"]),
        ("© A. Person\n \nLicensed under the MIT\nLicense.\n \nMore.", ["MIT"]),
    ],
)
def test_only_copyright_statements_are_left_out(text, found):
    texts = licences.known_texts()
    finder = licences.Finder([t for _, t in texts])
    names = {key: licence for (licence, _), key in zip(texts, finder.digests, strict=True)}
    assert [names[key] for key in finder.find(text)] == found


def test_copyright_statements():
    for line in ("Copyright (C) 1989, 1991 Free Software Foundation, Inc.", "# Copyright (c) <year> <name>", "copyright by A. Person",
                 "Copyright The Regents of the University.", "All rights reserved.", "(C) 2001 Some Firm", "Copyright [yyyy] [name of owner]"):
        assert licences.canonical_lines(line) == []
    for line in ("copyright notice, this list of conditions", "COPYRIGHT HOLDERS AND CONTRIBUTORS", "Copyright License. Subject to", "(c) You must retain"):
        assert licences.canonical_lines(line) == [" ".join(licences.WORD.findall(line.lower()))]


def test_near_copies_go_row_by_row(spark):
    other = " ".join(reversed(LINE.split()))
    rows = [(None, LINE), (None, other), (7, LINE), (7, LINE), (7, other), (8, other), (9, LINE)]
    kept = simhash.drop_near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted(map(tuple, kept), key=str) == sorted([(None, LINE), (None, other), (7, LINE), (7, other)], key=str)


def test_words_follow_the_library_for_new_characters():
    """Letters, capitals and digits that came with late Unicode versions, one at a time and beside known ones."""
    library, coder = Tokenizer.from_str(CODER), bpe.WordCoder(CODER)
    texts = [f"Ab{chr(c)}é 7{chr(c)}" for a, b in ((0x1C80, 0x1C90), (0xA7C0, 0xA7F8), (0x10D40, 0x10D90), (0x323A0, 0x323C0)) for c in range(a, b)]
    texts.append(" ".join(texts))
    assert [n for n, _ in coder.round_trip(texts)] == [" ".join(map(str, e.ids)) for e in library.encode_batch(texts, add_special_tokens=False)]
