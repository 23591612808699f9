"""Small made-up documents for the tests of the text operators."""

from __future__ import annotations

import random

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, row string, copies int"


def prose(seed: int, words: int) -> str:
    rng = random.Random(seed)
    return " ".join("".join(rng.choice("bcdfglmnprst") + rng.choice("aeiou") for _ in range(rng.randint(1, 4))) for _ in range(words))


def documents(spark, texts, sources=None):
    """Documents with ids from 0 and two more columns, whose names operators use themselves."""
    rows = [(i, t, "en", sources[i] if sources else "site", len(t or ""), "kept", i) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA)


def odd_documents(spark):
    """NULLs in every column, empty and very long texts, ties and a repeated row."""
    same = (7, prose(7, 30), "en", "a", 100, "x", 1)
    return spark.createDataFrame([
        (None, None, None, None, None, None, None), (1, None, "en", "a", 0, "x", 1), (2, "", "en", None, 0, "x", 1), (None, "only words", None, "b", 10, None, None),
        (3, prose(3, 40_000), "en", "a", 1, "x", 1), (4, "word " * 5_000, "en", "b", 1, "x", 1), (5, "\U0001f600 été\n\n\n", "fr", "b", 1, "x", 1), same, same], SCHEMA)
