"""Ranked search against a plain scoring of every document."""

import math
import random
import re
from collections import Counter

import numpy as np

from bazaar.llm import ranked_search
from tests.llm.builders import documents, empty_documents, odd_documents, prose

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
LOWER = {code: code + 32 for code in range(65, 91)}


def words(text):
    return TERM.findall((text or "").translate(LOWER))


def expected(docs, items, most=10):
    counted = [(doc_id, Counter(words(text)), len(words(text))) for doc_id, text in docs if words(text)]
    count, total = len(counted), sum(size for *_, size in counted)
    holders = Counter(term for _, counts, _ in counted for term in counts)
    out = []
    for item, text in items:
        scored = []
        for doc_id, counts, size in counted:
            length = 10 + 90 * size * count // total
            score = sum(
                math.floor(1000 * math.log((2 * count + 2) / (2 * holders[t] + 1))) * (10**9 * counts[t] // (1000 * counts[t] + 8 * length))
                for t in set(words(text)) if t in counts)
            if score > 0:
                scored.append((-score, doc_id is None, doc_id or 0, doc_id))
        out += [(item, rank, doc_id, -score) for rank, (score, _, _, doc_id) in enumerate(sorted(scored)[:most], 1)]
    return out


def ranked(docs, items):
    return [tuple(row) for row in ranked_search.rank_documents(docs, items).orderBy("item_id", "rank").collect()]


def test_equals_scoring_every_document(spark):
    draw = random.Random(4)
    vocabulary = prose(1, 60).split()
    texts = [" ".join(draw.choices(vocabulary, k=draw.randint(1, 60))) for _ in range(300)]
    texts += texts[:20]  # equal documents tie
    items = [(i, " ".join(draw.choices(vocabulary, k=8)).upper() + "!") for i in range(12)]
    docs = documents(spark, texts).repartition(5)
    assert ranked(docs, spark.createDataFrame(items, "item_id long, text string")) == expected(list(enumerate(texts)), items)


def test_small_blocks_and_query_passes_change_nothing(spark, monkeypatch):
    texts = [prose(seed % 40, 30) for seed in range(120)]
    items = spark.createDataFrame([(i, prose(i, 6)) for i in range(9)], "item_id long, text string")
    whole = ranked(documents(spark, texts), items)
    monkeypatch.setattr(ranked_search, "QUERY_TERMS", 10)
    assert ranked(documents(spark, texts), items) == whole
    lists = [(np.array([2, 0, 1]), np.array([9, 5, 5])), (np.array([1, 3]), np.array([7, 1]))]
    monkeypatch.setattr(ranked_search, "FIRST_READ", 1)
    found, sums = ranked_search.best_documents(lists, 4, 2)
    assert dict(zip(found.tolist(), sums.tolist())) == {1: 12, 2: 9}


def test_odd_rows(spark):
    docs = odd_documents(spark)
    items = [(1, "KA to, mi 日本"), (1, "xxx ren"), (2, None), (3, "!!"), (None, "xu qui")]
    table = spark.createDataFrame([(*item, "x", 1) for item in items], "item_id long, text string, score string, rank long")
    merged = [(1, "KA to, mi 日本 xxx ren"), (None, "xu qui")]
    rows = [(row["doc_id"], row["text"]) for row in docs.collect()]
    assert sorted(ranked(docs, table), key=str) == sorted(expected(rows, merged), key=str)
    assert ranked(empty_documents(spark), table) == []
    assert ranked(docs, table.limit(0)) == []


def test_long_text_counts_whole_words(monkeypatch):
    monkeypatch.setattr(ranked_search, "SLICE_BYTES", 7)
    text = "Éa b2 " * 50 + "x" * 40
    assert ranked_search.term_counts(text.encode()) == {"Éa".encode(): 50, b"b2": 50, b"x" * 40: 1}
