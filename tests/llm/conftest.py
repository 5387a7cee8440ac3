import pytest

SCHEMA = "doc_id long, text string, source string, size long, label string, digest string, run long"

#: Made-up documents: ordinary, equal, nearly equal, empty, missing, odd and repeated ones.
LINE = "the quick brown fox jumps over the lazy dog while seven wizards quietly mix potions in the old stone tower"
TEXTS = [
    (1, LINE),
    (2, LINE.replace(" ", "\n ")),
    (3, LINE + " tonight"),
    (4, ""),
    (5, None),
    (6, " \t\n"),
    (7, "É Σίσυφος 日本 😀 <|endoftext|> don't\x1cstop 12٣"),
    (8, "a" * 3000),
    (9, "write to jane.roe@example.org or +1 (555) 555-0142"),
    (None, "no identifier here"),
    (10, "said twice"),
    (10, "said twice"),
]


@pytest.fixture(scope="session")
def docs(spark):
    rows = [(i, t, None if i == 3 else f"s{(i or 0) % 4}", 7, "x", "y", 1) for i, t in TEXTS]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


@pytest.fixture(scope="session")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)
