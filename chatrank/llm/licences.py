"""Licence scans by canonical digest: known licence texts and notices, whatever their spelling.

A text is brought to a canonical form (lower case, no punctuation, no
copyright statements, one spelling) and hashed. Every run of whole lines of a
document that starts like a known text is hashed too, and joined to the
digests of the known texts.
"""

from __future__ import annotations

import hashlib
import re
from importlib import resources

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chatrank.llm.rows import map_texts

#: Spellings that licence texts use for one another, with the one that is kept.
SPELLINGS = {
    "acknowledgement": "acknowledgment",
    "analogue": "analog",
    "authorisation": "authorization",
    "authorised": "authorized",
    "behaviour": "behavior",
    "cancelation": "cancellation",
    "centre": "center",
    "copyrighted": "copyright",
    "favour": "favor",
    "fulfil": "fulfill",
    "honour": "honor",
    "https": "http",
    "initialise": "initialize",
    "judgement": "judgment",
    "labour": "labor",
    "licence": "license",
    "licenced": "licensed",
    "licences": "licenses",
    "merchantibility": "merchantability",
    "modelling": "modeling",
    "noncommercial": "non commercial",
    "organisation": "organization",
    "programme": "program",
    "recognised": "recognized",
    "sublicence": "sublicense",
    "utilisation": "utilization",
    "whilst": "while",
    "wilful": "willful",
}

#: A copyright statement at the start of a line: the word or sign with a sign, year, placeholder or holder after it, up
#: to the end of the line or to words that begin a notice. Sentences that merely begin with the word copyright are none.
COPYRIGHT = re.compile(
    r"""(?:(?!\([cC]\)|©)[\W_])*
    (?:
        (?: (?i:copyright)\b (?: [\s:,]* (?: \([cC]\) | © | [<\[{] | \d{4} | (?:19|20)yy | yyyy | (?i:by)\b )
            | \s+ (?!(?i:holders?|owners?|notices?|licen[cs]\w*|laws?|acts?|treat\w+|statements?|disclaimers?|and|or|in|is|to|of)\b) [A-Z](?:[a-z]|\.) )
          | \([cC]\)\s*(?:copyright\s*)?\d{4}
          | © )
        .*? (?= \b(?i:all\ rights\ reserved|licen[cs]ed|released|distributed|permission|redistribution|spdx|this|under\ the)\b | $ )
    )?
    (?: [\W_]* (?i:all\ rights\ reserved)\b )?""",
    re.VERBOSE,
)
WORD = re.compile(r"[^\W_]+")

#: A text found in a document starts with a line; this many of its first words tell where to look.
FIRST_WORDS = 4

#: Known notices and short licences by their SPDX identifiers.
KNOWN = [
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("Apache-2.0", "SPDX-License-Identifier: Apache-2.0"),
    ("MIT", "Released under the MIT License."),
    ("MIT", "Licensed under the MIT License."),
    ("MIT", "SPDX-License-Identifier: MIT"),
    ("GPL-3.0-only", "This work is licensed under the GNU General Public License, version 3."),
    ("GPL-3.0-only", "SPDX-License-Identifier: GPL-3.0-only"),
    ("CC-BY-4.0", "Licensed under CC BY 4.0."),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0."),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
    ("CC0-1.0", "Released under CC0 1.0."),
    (
        "ISC",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby "
        "granted, provided that the above copyright notice and this permission notice appear in all copies.",
    ),
    (
        "MIT",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
        'documentation files (the "Software"), to deal in the Software without restriction, including without limitation '
        "the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and "
        "to permit persons to whom the Software is furnished to do so, subject to the following conditions:",
    ),
]


#: Licence texts in the folder ``licence_texts``: identifier, file, and the first and last words of the part to look for.
#: The parts leave out titles, addresses and links, which differ between editions. Those of the GNU licences
#: come with and without the appendix, whose sample notice would otherwise count as a notice of its own.
PARTS = [
    ("Apache-2.0", "Apache-2.0", "1. Definitions.", "any such warranty or additional liability."),
    ("GPL-2.0-only", "GPL-2.0", "0. This License applies", "POSSIBILITY OF SUCH\nDAMAGES."),
    ("GPL-2.0-only", "GPL-2.0", "0. This License applies", "GNU General Public License for more details."),
    ("GPL-3.0-only", "GPL-3.0", "0. Definitions.", "a copy of the Program in return for a fee."),
    ("GPL-3.0-only", "GPL-3.0", "0. Definitions.", "GNU General Public License for more details."),
    ("LGPL-2.1-only", "LGPL-2.1", "0. This License Agreement applies", "POSSIBILITY OF SUCH\nDAMAGES."),
    ("LGPL-2.1-only", "LGPL-2.1", "0. This License Agreement applies", "Lesser General Public License for more details."),
    ("LGPL-3.0-only", "LGPL-3.0", "This version of the GNU Lesser", "permanent authorization for you to choose that version for the\nLibrary."),
    ("MPL-1.1", "MPL-1.1", "1. Definitions.", "specified by the Initial Developer in the file described in Exhibit A."),
    ("MPL-2.0", "MPL-2.0", "1. Definitions", "notice described in Exhibit B of this License must be attached."),
    ("CC0-1.0", "CC0-1.0", "Statement of Purpose", "this CC0 or use of the Work."),
]

#: The Affero licence is the GNU General Public License, version 3, under its own name and with this section 13.
AFFERO_SECTION = (
    "13. Remote Network Interaction; Use with the GNU General Public License. "
    "Notwithstanding any other provision of this License, if you modify the Program, your modified version must prominently offer "
    "all users interacting with it remotely through a computer network (if your version supports such interaction) an opportunity "
    "to receive the Corresponding Source of your version by providing access to the Corresponding Source from a network server at "
    "no charge, through some standard or customary means of facilitating copying of software. This Corresponding Source shall "
    "include the Corresponding Source for any work covered by version 3 of the GNU General Public License that is incorporated "
    "pursuant to the following paragraph. "
    "Notwithstanding any other provision of this License, you have permission to link or combine any covered work with a work "
    "licensed under version 3 of the GNU General Public License into a single combined work, and to convey the resulting work. The "
    "terms of this License will continue to apply to the part which is the covered work, but the work with which it is combined "
    "will remain governed by version 3 of the GNU General Public License."
)

GNU_HEADER = (
    "This {work} is free software: you can redistribute it and/or modify it under the terms of the GNU {kind} as published "
    "by the Free Software Foundation; {version}. This {work} is distributed in the hope that it will be useful, but WITHOUT ANY "
    "WARRANTY; without even the implied warranty of MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE. See the GNU {kind} for "
    "more details."
)

#: The GNU licences that file headers name, with their versions.
GNU = [
    ("GPL", "General Public License", "2.0", "2"),
    ("GPL", "General Public License", "3.0", "3"),
    ("LGPL", "Lesser General Public License", "2.1", "2.1"),
    ("LGPL", "Lesser General Public License", "3.0", "3"),
    ("AGPL", "Affero General Public License", "3.0", "3"),
]

HEADERS = [
    (
        "Apache-2.0",
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance with the '
        "License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0 Unless required by applicable "
        'law or agreed to in writing, software distributed under the License is distributed on an "AS IS" BASIS, WITHOUT WARRANTIES '
        "OR CONDITIONS OF ANY KIND, either express or implied. See the License for the specific language governing permissions and "
        "limitations under the License.",
    ),
    (
        "MPL-2.0",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was not "
        "distributed with this file, You can obtain one at http://mozilla.org/MPL/2.0/.",
    ),
]

BSD_CONDITIONS = (
    "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following "
    "conditions are met: {}Redistributions of source code must retain the above copyright notice, this list of conditions and the "
    "following disclaimer. {}Redistributions in binary form must reproduce the above copyright notice, this list of conditions and "
    "the following disclaimer in the documentation and/or other materials provided with the distribution. "
)
BSD_NAMES = (
    "{}Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products derived "
    "from this software without specific prior written permission. "
)
BSD_DISCLAIMER = (
    'THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR IMPLIED WARRANTIES, INCLUDING, '
    "BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE DISCLAIMED. IN NO EVENT "
    "SHALL THE COPYRIGHT HOLDER OR CONTRIBUTORS BE LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL, SPECIAL, EXEMPLARY, OR CONSEQUENTIAL "
    "DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR SERVICES; LOSS OF USE, DATA, OR PROFITS; OR BUSINESS "
    "INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY OF LIABILITY, WHETHER IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING "
    "NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT OF THE USE OF THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE."
)

#: Places where a licence text names its holder, as the words before and after the name.
HOLDER = re.compile(
    r"\b(neither\s+the\s+names?\s+of)\s.{1,200}?\s(nor\s+the\s+names)\b"
    r"|\b(software\s+is\s+provided\s+by)\s.{1,200}?\s(as\s+is)\b"
    r"|\b(in\s+no\s+event\s+shall)\s.{1,200}?\s(be\s+liable)\b",
    re.DOTALL,
)


def affero_terms(terms: str) -> str:
    """The terms of the Affero licence, made from those of the GNU General Public License, version 3."""
    before, after = re.split(r"13\. Use with.*?(?=14\. Revised)", terms, maxsplit=1, flags=re.DOTALL)
    before, after = (re.sub(r"\bGNU(?=\s+General)", "GNU Affero", part) for part in (before, after))
    return f"{before}{AFFERO_SECTION}\n\n{after}"


def known_texts() -> list[tuple[str, str]]:
    """Notices, file headers and complete licences with their SPDX identifiers."""
    out = KNOWN + HEADERS
    for short, kind, number, version in GNU:
        for work in ("program", "library", "file", "software"):
            for ending, words in (("or-later", "either version {} of the License, or (at your option) any later version"),
                                  ("only", "version {} of the License"), ("only", "version {}")):
                header = GNU_HEADER.format(work=work, kind=kind, version=words.format(version))
                out.append((f"{short}-{number}-{ending}", header))
    for marks in (("1. ", "2. ", "3. "), ("", "", "")):
        conditions = BSD_CONDITIONS.format(*marks)
        out += [("BSD-2-Clause", conditions + BSD_DISCLAIMER), ("BSD-3-Clause", conditions + BSD_NAMES.format(marks[2]) + BSD_DISCLAIMER)]
    for licence, name, first, last in PARTS:
        text = resources.files("chatrank.llm").joinpath("licence_texts", f"{name}.txt").read_text(encoding="utf-8")
        begin, end = (r"\s+".join(map(re.escape, words.split())) for words in (first, last))
        terms = re.search(f"{begin}.*?{end}", text, re.DOTALL)[0]
        out.append((licence, terms))
        if licence == "GPL-3.0-only":
            out.append(("AGPL-3.0-only", affero_terms(terms)))
    return out


def canonical_lines(text: str) -> list[str]:
    """The canonical form of every line that holds words besides copyright statements."""
    lines = (WORD.findall(line[COPYRIGHT.match(line).end() :].lower()) for line in text.splitlines())
    return [" ".join([SPELLINGS.get(w, w) for w in words]) for words in lines if words]


def digest(canonical: str) -> bytes:
    return hashlib.sha256(canonical.encode("utf-8", "surrogatepass")).digest()


def without_holders(canonical: str) -> str:
    """The same text without the names that a licence text gives its holder."""
    return HOLDER.sub(lambda m: " ".join(filter(None, m.groups())), canonical)


class Finder:
    """Finds known texts in documents, as runs of whole lines."""

    def __init__(self, texts: list[str]):
        known = [without_holders(" ".join(canonical_lines(t))) for t in texts]
        self.digests = [digest(k) if k else None for k in known]
        words = [k.split(" ") for k in known if k]
        self.first = min([FIRST_WORDS, *map(len, words)])
        lengths: dict[str, set[int]] = {}
        for w in words:
            lengths.setdefault(" ".join(w[: self.first]), set()).add(len(w))
        self.lengths = {first: sorted(n, reverse=True) for first, n in lengths.items()}
        self.known = frozenset(filter(None, self.digests))

    def find(self, text: str) -> list[bytes]:
        """Digests of the known texts in a document, each once; of texts within a longer one only the longer."""
        lines = canonical_lines(text)
        if not any(self._may_start(lines, i) for i in range(len(lines))):
            return []
        words, edges = [], [0]
        for line in without_holders("\n".join(lines)).split("\n"):
            words += line.split(" ")
            edges.append(len(words))
        ends, found, free = set(edges), set(), 0
        for start in edges[:-1]:
            if start < free:
                continue
            for n in self.lengths.get(" ".join(words[start : start + self.first]), ()):
                if start + n in ends and (key := digest(" ".join(words[start : start + n]))) in self.known:
                    found.add(key)
                    free = start + n
                    break
        return sorted(found)

    def _may_start(self, lines: list[str], i: int) -> bool:
        words = lines[i].split(" ", self.first)[: self.first]
        while len(words) < self.first and i + 1 < len(lines):
            i += 1
            words += lines[i].split(" ", self.first)
        return " ".join(words[: self.first]) in self.lengths


def licensed_documents(docs: DataFrame, known: DataFrame | None = None) -> DataFrame:
    """The known licences that each document carries, as its whole text or as a run of whole lines.

    ``known`` has the columns ``licence`` and ``text``; by default common
    notices, file headers and complete licences. Returns ``doc_id`` and the
    sorted array ``licences`` for every row, empty where none is found. A NULL
    or empty text carries none.
    """
    spark = docs.sparkSession
    texts = known_texts() if known is None else [(r.licence, r.text or "") for r in known.select("licence", "text").collect()]
    finder = Finder([text for _, text in texts])
    pairs = {(licence, key) for (licence, _), key in zip(texts, finder.digests, strict=True) if key}
    digests = spark.createDataFrame(sorted(pairs, key=lambda p: (p[1], p[0] or "")), "licence string, digest binary")

    def make():
        return lambda ids, texts: {"doc_id": ids, "digests": [finder.find(t) for t in texts]}

    keyed = map_texts(docs, make, "doc_id long, digests array<binary>").withColumn("row_no", F.monotonically_increasing_id())
    found = (
        keyed.select("doc_id", "row_no", F.explode_outer("digests").alias("digest"))
        .join(F.broadcast(digests), "digest", "left")
        .groupBy("row_no", "doc_id")
        .agg(F.sort_array(F.collect_set("licence")).alias("licences"))
    )
    return found.select("doc_id", "licences")
