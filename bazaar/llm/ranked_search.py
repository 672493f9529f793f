"""Rank documents for given texts by the words they share, rare words first.

A word's part in a document's score, its impact, grows with how often the document
holds it and falls with the document's length and with the number of documents that
have the word. The best documents come from an NRA search (no random access): for each
word of a query, its documents are read from the highest impact down. What was read
gives each document a lower bound; the next impact of each list not yet met gives the
upper one. Reading goes on until every document that could still be among the best has
equal bounds, so members, ties and scores are exact.

Documents are searched in blocks, each within one task, and a block starts from the
scores that the task has already found. Only the best of each task are brought together.
Nothing is shuffled but those and the words' document counts.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Callable, Iterator
from math import floor, log

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from bazaar.llm.storage import stored

BEST = 10
#: Letters, digits and all that is not ASCII, in lower-cased UTF-8.
TERM = re.compile(rb"[0-9a-z\x80-\xff]+")
BREAK = re.compile(rb"[^0-9a-z\x80-\xff]")
SLICE_BYTES = 1 << 20
#: Words of the queries that are searched at once; more queries are searched in several passes.
QUERY_TERMS = 200_000
#: Entries of the word lists that a task holds at once.
BLOCK_ENTRIES = 2_000_000
FIRST_READ = 64

RESULT = "item_id long, rank int, doc_id long, score long"


def term_counts(text: bytes | None) -> Counter:
    """How often each word occurs; only A-Z are lower-cased. Long texts are read in slices that end between words."""
    found: Counter = Counter()
    text, at = (text or b"").lower(), 0
    while at < len(text):
        gap = BREAK.search(text, at + SLICE_BYTES)
        end = gap.start() if gap else len(text)
        found.update(TERM.findall(text, at, end))
        at = end
    return found


def _queries(items: DataFrame) -> Iterator[list[tuple[int | None, set[bytes]]]]:
    """The queries' words, in blocks of about ``QUERY_TERMS`` words. Rows with one id are one query."""
    def words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([batch[0], pa.array([list(term_counts(text.as_py())) for text in batch[1]], pa.list_(pa.binary()))], ["item_id", "terms"])

    found = items.select(F.col("item_id").cast("long"), F.col("text").cast("binary")).mapInArrow(words, "item_id long, terms array<binary>")
    block, size = [], 0
    for row in found.groupBy("item_id").agg(F.array_distinct(F.flatten(F.collect_list("terms"))).alias("terms")).toLocalIterator():
        block.append((row["item_id"], {bytes(term) for term in row["terms"]}))
        size += len(row["terms"])
        if size >= QUERY_TERMS:
            yield block
            block, size = [], 0
    if block:
        yield block


def _counter(places: dict[bytes, int]) -> Callable:
    """Per document its number of words, and how often it holds those of the queries."""
    schema = pa.schema([("doc_id", pa.int64()), ("words", pa.int64()), ("terms", pa.list_(pa.int32())), ("times", pa.list_(pa.int64()))])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words, terms, times = [], [], []
            for text in batch[1]:
                counts = term_counts(text.as_py())
                known = [(places[term], n) for term, n in counts.items() if term in places]
                words.append(counts.total())
                terms.append([place for place, _ in known])
                times.append([n for _, n in known])
            yield pa.RecordBatch.from_arrays([batch[0], pa.array(words, pa.int64()), pa.array(terms, schema.field("terms").type), pa.array(times, schema.field("times").type)], schema=schema)

    return count


def best_documents(lists: list[tuple[np.ndarray, np.ndarray]], documents: int, most: int, least: int = 1) -> tuple[np.ndarray, np.ndarray]:
    """Documents with the ``most`` highest sums of impacts, ties with the last one included, and their sums.

    Each list holds the documents of one word and their impacts, highest first, each
    document at most once. Sums below ``least`` do not count.
    """
    lower, read, depth = np.zeros(documents, np.int64), 0, FIRST_READ
    while True:
        for docs, impacts in lists:
            lower[docs[read:depth]] += impacts[read:depth]
        ahead = [int(impacts[depth]) if len(impacts) > depth else 0 for _, impacts in lists]
        upper = lower + sum(ahead)
        for (docs, _), impact in zip(lists, ahead):
            if impact:
                upper[docs[:depth]] -= impact
        bar = max(least, int(np.partition(lower, documents - most)[documents - most]) if documents > most else 0)
        if not ((upper >= bar) & (upper > lower)).any():
            found = np.flatnonzero(lower >= bar)
            return found, lower[found]
        read, depth = depth, depth * 4


def _searcher(queries: list[tuple[int | None, list[int]]], weights: np.ndarray, documents: int, words: int, most: int) -> Callable:
    """The best documents of each query among those of a task."""
    schema = pa.schema([("item_id", pa.int64()), ("doc_id", pa.int64()), ("score", pa.int64())])

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best: list[list[tuple]] = [[] for _ in queries]

        def search_block(held: list[pa.RecordBatch]) -> None:
            table = pa.Table.from_batches(held).combine_chunks()
            ids = table["doc_id"].to_pylist()
            sizes = np.diff(np.concatenate([[0], np.cumsum([len(row) for row in table["terms"]])]))
            doc = np.repeat(np.arange(len(ids)), sizes)
            term = table["terms"].combine_chunks().flatten().to_numpy().astype(np.int64)
            times = table["times"].combine_chunks().flatten().to_numpy().astype(np.int64)
            length = np.array([10 + 90 * n * documents // words for n in table["words"].to_pylist()], np.int64)
            impact = weights[term] * ((1_000_000_000 * times) // (1000 * times + 8 * length[doc]))
            order = np.lexsort((-impact, term))
            term, doc, impact = term[order], doc[order], impact[order]
            starts = np.searchsorted(term, np.arange(len(weights) + 1))
            for (_, terms), found in zip(queries, best):
                lists = [(doc[starts[t]:starts[t + 1]], impact[starts[t]:starts[t + 1]]) for t in terms if starts[t] < starts[t + 1]]
                least = -found[most - 1][0] if len(found) >= most else 1
                places, scores = best_documents(lists, len(ids), most, least)
                found += [(-int(score), ids[place] is None, ids[place]) for place, score in zip(places, scores)]
                found.sort(key=lambda one: (one[0], one[1], one[2] or 0))
                del found[most:]

        held, entries = [], 0
        for batch in batches:
            held.append(batch)
            entries += len(batch["terms"].flatten()) + batch.num_rows
            if entries >= BLOCK_ENTRIES:
                search_block(held)
                held, entries = [], 0
        if held:
            search_block(held)
        rows = [(item, doc_id, -score) for (item, _), found in zip(queries, best) for score, _, doc_id in found]
        yield pa.RecordBatch.from_arrays([pa.array(column, pa.int64()) for column in (zip(*rows) if rows else ([], [], []))], schema=schema)

    return search


def rank_documents(docs: DataFrame, items: DataFrame, most: int = BEST) -> DataFrame:
    """The ``most`` best documents (``doc_id, text``) for each query (``item_id, text``).

    Returns ``item_id, rank, doc_id, score``; equal scores rank by ascending ``doc_id``,
    null last. Documents that share no word with a query, null and empty texts among
    them, have no score and do not appear, nor do queries without a result. Rows that
    repeat a ``doc_id`` are ranked one by one; queries that repeat an ``item_id`` are one
    query with the words of all.
    """
    spark = docs.sparkSession
    texts = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("binary"))
    result = spark.createDataFrame([], RESULT)
    for block in _queries(items):
        places = {term: place for place, term in enumerate(sorted(set().union(*[terms for _, terms in block])))}
        counted = stored(texts.mapInArrow(_counter(places), "doc_id long, words long, terms array<int>, times array<long>").filter("words > 0"), "word-counts")
        documents, words = counted.agg(F.count("*"), F.sum("words")).first()
        if not documents:
            continue
        weights = np.zeros(len(places), np.int64)
        for term, holders in counted.select(F.explode("terms").alias("term")).groupBy("term").count().collect():  # at most one row per word of the block
            weights[term] = floor(1000 * log((2 * documents + 2) / (2 * holders + 1)))
        queries = [(item, sorted(places[term] for term in terms)) for item, terms in block]
        found = counted.mapInArrow(_searcher(queries, weights, documents, words, most), "item_id long, doc_id long, score long")
        order = Window.partitionBy("item_id").orderBy(F.desc("score"), F.asc_nulls_last("doc_id"))
        ranked = found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= most)
        result = result.unionByName(ranked.select("item_id", "rank", "doc_id", "score"))
    return result


def run_rank_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """The ten best documents for every benchmark item."""
    return rank_documents(spark.read.parquet(f"{source_dir}/documents.parquet"), spark.read.parquet(f"{source_dir}/benchmark.parquet"))
