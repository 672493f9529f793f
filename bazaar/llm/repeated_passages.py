"""Passages that documents share, by content-defined chunking.

A gear hash rolls over the bytes of a text, and a cut falls where it is small. A cut
depends on the ``WINDOW`` bytes before it alone, so text put in elsewhere does not
move it. Text that repeats a few words over and over may have no small hash; there a
cut falls where the hash is the smallest of the last ``QUIET_BYTES``. From every cut a chunk runs to the first cut at least ``LEAST_BYTES`` on.
Equal chunks have equal digests; where a chunk occurs in several documents, all but
the one with the smallest id repeat it. Within a document, every later place that does not
overlap the first one repeats it. Chunks that overlap or touch make one passage.

With a cut every 28 bytes on average, a shared passage of 50 words holds a chunk with
odds of about 999 in 1000. Text shorter than ``LEAST_BYTES`` is never reported, unless
it is a whole document.

Digests have 64 bits: among 10^10 chunks, about three pairs agree by chance.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from bazaar.llm.storage import stored

WINDOW = 16
MEAN_BYTES = 28
LEAST_BYTES = 64
QUIET_BYTES = 128
SLICE_BYTES = 1 << 21
#: Most frequent digests that are looked up where the chunks are, instead of bringing all their chunks together.
FREQUENT_DIGESTS = 10_000
GEAR = np.random.default_rng(20_240_229).integers(0, 1 << 32, 256, np.uint32)


def gear_hashes(data: np.ndarray) -> np.ndarray:
    """At each byte the hash ``sum(GEAR[byte] << age)`` of it and the 15 before.

    Sums over 2, 4, 8 and 16 bytes follow from each other, which is the rolling hash
    for all places at once.
    """
    hashes, width = GEAR[data], 1
    while width < WINDOW:
        hashes[width:] = hashes[width:] + (hashes[:-width] << np.uint32(width))
        width *= 2
    return hashes


def lowest_before(hashes: np.ndarray) -> np.ndarray:
    """At each place the smallest of the last ``QUIET_BYTES`` hashes."""
    lowest, width = hashes.copy(), 1
    while width < QUIET_BYTES:
        lowest[width:] = np.minimum(lowest[width:], lowest[:-width])
        width *= 2
    return lowest


def chunks(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Text number, start, end (in characters) and digest of every chunk of some UTF-8 texts."""
    data = b"".join(texts)
    array = np.frombuffer(data, np.uint8)
    sizes = np.array([len(text) for text in texts], np.int64)
    ends = np.cumsum(sizes)
    begins = ends - sizes
    hashes = gear_hashes(array)
    below = hashes < (1 << 32) // MEAN_BYTES
    small = np.flatnonzero(below | (hashes == lowest_before(hashes))) + 1
    small = small[small < len(array)]
    small = small[array[small] & 0xC0 != 0x80]  # never within a character
    text = np.searchsorted(ends, small, side="right")
    small = small[small - begins[text] >= np.where(below[small - 1], WINDOW, WINDOW + QUIET_BYTES)]  # before, the hash has seen another text
    cuts = np.unique(np.concatenate([small, begins[sizes > 0], ends[sizes > 0]]))
    starts = cuts[:-1]
    text = np.searchsorted(ends, starts, side="right")
    keep = (ends[text] - starts >= LEAST_BYTES) | (starts == begins[text])
    starts, text = starts[keep], text[keep]
    stops = np.minimum(cuts[np.minimum(np.searchsorted(cuts, starts + LEAST_BYTES), len(cuts) - 1)], ends[text])
    digests = np.array([xxh3_64_intdigest(data[a:b]) for a, b in zip(starts.tolist(), stops.tolist())], np.uint64).view(np.int64)
    character = np.concatenate([[0], np.cumsum(array & 0xC0 != 0x80)])
    return text, character[starts] - character[begins[text]], character[stops] - character[begins[text]], digests


def repeats_own_text(text: np.ndarray, start: np.ndarray, end: np.ndarray, digest: np.ndarray) -> np.ndarray:
    """Whether the same text has an equal chunk that ends before each of the chunks, which are in order."""
    key = digest.view(np.uint64) + text.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
    _, first, same = np.unique(key, return_index=True, return_inverse=True)
    return start >= end[first][same]


def _chunk_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def rows(ids: list[int], texts: list[bytes]) -> pa.RecordBatch:
        text, start, end, digest = chunks(texts)
        return pa.RecordBatch.from_arrays([pa.array(digest), pa.array(np.array(ids, np.int64)[text]), pa.array(start.astype(np.int32)), pa.array(end.astype(np.int32)), pa.array(repeats_own_text(text, start, end, digest))],
                                          ["digest", "doc_id", "start", "end", "again"])

    for batch in batches:
        ids, texts, size = [], [], 0
        for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"]):
            ids.append(doc_id)
            texts.append(text.as_py().encode("utf-8"))
            size += len(texts[-1])
            if size >= SLICE_BYTES:
                yield rows(ids, texts)
                ids, texts, size = [], [], 0
        if size:
            yield rows(ids, texts)


def repeated_passages(docs: DataFrame) -> DataFrame:
    """Passages of ``doc_id, text`` that a document with a smaller id, or the document itself further up, has too.

    Returns ``doc_id, start, end, first_doc_id``: the passage in characters from 0,
    end exclusive, and the smallest id of a document that has a part of it, which is the
    document's own if only it repeats the passage. Documents
    that repeat nothing have no row. Rows with the same id count as one document; rows
    without id or text are left out.
    """
    named = docs.filter("doc_id is not null and text is not null").select(F.col("doc_id").cast("long"), "text")
    table = stored(named.mapInArrow(_chunk_rows, "digest long, doc_id long, start int, end int, again boolean"), "chunks")
    counts = table.groupBy("digest").agg(F.min("doc_id").alias("first_doc_id"), F.max("doc_id").alias("last"), F.count("*").alias("n"))
    shared = stored(counts.filter("first_doc_id < last").drop("last"), "shared-chunks")
    frequent = F.broadcast(shared.orderBy(F.desc("n"), "digest").limit(FREQUENT_DIGESTS))
    others = [rows.join(frequent, "digest", "left_anti") for rows in (table, shared)]
    elsewhere = table.join(frequent, "digest").unionByName(others[0].join(others[1], "digest")).filter("doc_id > first_doc_id")
    own = table.filter("again").withColumn("first_doc_id", F.col("doc_id"))
    columns = ["doc_id", "start", "end", "first_doc_id"]
    repeats = elsewhere.select(*columns).unionByName(own.select(*columns)).distinct()
    in_text = Window.partitionBy("doc_id").orderBy("start", "end", "first_doc_id")
    reach = F.max("end").over(in_text.rowsBetween(Window.unboundedPreceding, -1))
    opens = repeats.withColumn("opens", F.coalesce((F.col("start") > reach).cast("int"), F.lit(1)))
    passages = opens.withColumn("passage", F.sum("opens").over(in_text.rowsBetween(Window.unboundedPreceding, 0)))
    return passages.groupBy("doc_id", "passage").agg(F.min("start").alias("start"), F.max("end").alias("end"), F.min("first_doc_id").alias("first_doc_id")).drop("passage")


def run_repeated_passages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Repeated passages of all documents."""
    return repeated_passages(spark.read.parquet(f"{source_dir}/documents.parquet"))
