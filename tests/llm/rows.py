"""Small tables with odd rows for the tests of the training-data operators."""

from __future__ import annotations

import random

DOCS = "doc_id long, text string, lang string, source string, n_chars long, size long, bits long, row string"


def documents(spark, texts, **columns):
    """Documents numbered from 0, with null columns besides, some named like columns the operators use inside."""
    rows = [(i, text, columns.get("lang", {}).get(i), columns.get("source", {}).get(i), None, 7, 7, "x") for i, text in enumerate(texts)]
    return spark.createDataFrame(rows, DOCS)


def sentences(seed: int, count: int, words: int) -> list[str]:
    """Made-up texts of random words."""
    pick = random.Random(seed)
    vocabulary = ["".join(pick.choices("abcdefghij", k=pick.randint(2, 7))) for _ in range(400)]
    return [" ".join(pick.choices(vocabulary, k=words)) for _ in range(count)]


def edits(a: str, b: str) -> int:
    """The edit distance of two texts."""
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        before, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            before, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, before + (x != y))
    return row[-1]
