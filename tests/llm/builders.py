"""Small document and embedding tables for the tests; all texts are made up."""

from __future__ import annotations

import random

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
SYLLABLES = {"aa": ["ka", "to", "mi", "ren", "sol"], "bb": ["xu", "qui", "zor", "wem", "ypt"]}


def prose(seed: int, words: int, lang: str = "aa") -> str:
    draw = random.Random(seed)
    return " ".join("".join(draw.choices(SYLLABLES[lang], k=draw.randint(1, 3))) for _ in range(words))


def documents(spark, texts, langs=None, sources=None):
    rows = [(i, text, (langs or ["aa"])[i % len(langs or "a")], (sources or ["s"])[i % len(sources or "a")], len(text or "")) for i, text in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA)


def odd_documents(spark):
    """Nulls in every column, empty, blank and very long texts, repeated rows, and columns named like results."""
    rows = [
        (1, prose(1, 80), "aa", "s1", 1), (1, prose(1, 80), "aa", "s1", 1), (2, prose(1, 80), "aa", "s1", 1),
        (3, None, "aa", "s1", 0), (4, "", "bb", None, 0), (5, " \t\n ", None, "s2", 4), (6, "123 ...", None, "s2", 7),
        (None, prose(2, 60, "bb"), "bb", "s2", None), (None, None, None, None, None),
        (7, prose(3, 20_000), "aa", "s3", 9), (8, "x" * 60_000, "aa", "s3", 9), (9, "Ünï 日本 👍🏽 é", "bb", "s3", 9), (10, "ka " * 400, "aa", "s3", 9),
    ]
    extra = "size long, target string, secrets string, ids string, shard string, word string, row string, n long, component string, row_number string, taken string, node string"
    return spark.createDataFrame([(*row, 1, *["x"] * 5, "x", 2, "x", "x", "x", "x") for row in rows], f"{SCHEMA}, {extra}")


def empty_documents(spark):
    return spark.createDataFrame([], SCHEMA)
