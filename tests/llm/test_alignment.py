import hashlib
import os
from collections import Counter
from pathlib import Path

import pytest
import sentencepiece
from tokenizers import Tokenizer

from chatrank.llm import alignment

TEXTS = [
    "The quick brown fox, 123 times.", "the fox", "  two  spaces \n\n lines", "", None, "É 日本 😀 naïve", "<|endoftext|> <s> </s>",
    "a▁b", "x" * 5000, "the fox", "don't STOP", "\x00\x1c",
]


@pytest.fixture(scope="module")
def files():
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR names the folder of tokenizer files")
    return Path(folder, "byte_bpe_50k.json"), Path(folder, "piece_bpe_32k.model")


def plain(texts, files):
    """The same result by going through the bytes of every text one by one."""
    a, b = Tokenizer.from_file(str(files[0])), sentencepiece.SentencePieceProcessor(model_file=str(files[1]))
    a.encode_special_tokens = True
    letters = {c: i for i, c in enumerate(alignment.byte_letters())}
    docs = []
    for text in texts:
        raw = f" {text or ''}".encode()
        x, y = a.encode(f" {text or ''}", add_special_tokens=False).ids, b.encode(text or "")
        spelt_x = [bytes(letters[c] for c in a.id_to_token(i)) for i in x]
        pieces = [b.id_to_piece(i) for i in y]
        spelt_y = [bytes([int(p[3:5], 16)]) if p.startswith("<0x") else p.replace("▁", " ").encode() for p in pieces]
        if not text or b"".join(spelt_x) != raw or b"".join(spelt_y) != raw:
            docs.append(([], [], [], ""))
            continue
        at_x = [i for i, t in enumerate(spelt_x) for _ in t]
        at_y = [i for i, t in enumerate(spelt_y) for _ in t]
        links = sorted(set(zip(at_x, at_y, strict=True)))
        groups, start = [], 0
        for end in range(1, len(raw) + 1):
            if end == len(raw) or (at_x[end] != at_x[end - 1] and at_y[end] != at_y[end - 1]):
                sides = [sorted(set(at[start:end])) for at in (at_x, at_y)]
                groups.append("|".join(",".join(str(ids[i]) for i in side) for side, ids in zip(sides, (x, y), strict=True)))
                start = end
        docs.append((x, y, [(x[i], y[j]) for i, j in links], ";".join(groups)))
    count = Counter(pair for doc in docs for pair in set(doc[2]))
    best = {}
    for (i, _), n in count.items():
        best[i] = max(best.get(i, 0), n)
    return [
        (len(x), len(y), g.count(";") + 1 if g else 0, len(links), sum(count[p] == best[p[0]] for p in links), sum(count[p] for p in links),
         hashlib.sha256(g.encode()).hexdigest() if g else "")
        for x, y, links, g in docs
    ]


def test_equals_a_byte_by_byte_alignment(spark, files):
    docs = spark.createDataFrame(list(enumerate(TEXTS)), "doc_id long, text string").repartition(3)
    found = alignment.aligned_tokens(docs, files[0].read_text(encoding="utf-8"), files[1].read_bytes()).orderBy("doc_id").collect()
    assert [tuple(r)[1:] for r in found] == plain(TEXTS, files)


def test_odd_rows(docs, empty, files):
    args = files[0].read_text(encoding="utf-8"), files[1].read_bytes()
    found = alignment.aligned_tokens(docs, *args)
    assert sorted(r.doc_id or 0 for r in found.collect()) == sorted(r.doc_id or 0 for r in docs.collect())
    assert alignment.aligned_tokens(empty, *args).count() == 0
