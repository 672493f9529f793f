"""Near-duplicate documents by SimHash fingerprints and BK-trees.

A fingerprint has 64 bits, each the majority of that bit over the hashes of the
document's word shingles. Documents link when their fingerprints differ in at
most ``RADIUS`` bits, and linked documents form groups.

Fingerprints that differ in two bits agree in at least six of their eight bytes.
So each distinct fingerprint goes to one shard for every choice of six bytes,
and all links lie within shards. A shard's fingerprints differ in two bytes
only, so it never holds more than 65,536 of them, whatever the data. Each shard
keeps them in a BK-tree: a child hangs from its parent by their distance, and a
search follows only edges whose distance can lead to a fingerprint within reach.

Copies of a text share one fingerprint and enter the search once. Null and empty
texts, and texts of white space only, have fingerprint zero.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import accumulate, combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from bazaar.llm.components import connected_components
from bazaar.llm.storage import stored

HASH_SEED = 42
SHINGLE_WORDS = 3
RADIUS = 2


def simhash(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """The fingerprint of a UTF-8 text, as an unsigned integer."""
    words = text.lower().split()  # of bytes: ASCII letters and ASCII white space only
    if not words:
        return 0
    joined = b" ".join(words)
    ends = list(accumulate(len(word) + 1 for word in words))
    starts = [0, *ends[:-1]]
    hashes = np.array([xxh64_intdigest(joined[a:b - 1], HASH_SEED) for a, b in zip(starts, ends[shingle_words - 1:] or ends[-1:])], np.uint64)
    ones = np.zeros(64, np.int64)
    for at in range(0, len(hashes), 4096):
        part = hashes[at:at + 4096].astype(">u8").view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(part, axis=1).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > len(hashes)).tobytes(), "big")


def fingerprint(text: Column, shingle_words: int = SHINGLE_WORDS) -> Column:
    """The fingerprint of a text column as a signed 64-bit integer."""

    @F.arrow_udf("long")
    def fingerprints(texts: pa.Array) -> pa.Array:
        found = [simhash((text.as_py() or "").encode("utf-8"), shingle_words) for text in texts]
        return pa.array(np.array(found, np.uint64).view(np.int64))

    return fingerprints(text)


class BkTree:
    """Integers under Hamming distance."""

    def __init__(self, root: int):
        self.root = (root, {})

    def add(self, value: int) -> None:
        node = self.root
        while True:
            distance = (value ^ node[0]).bit_count()
            if distance not in node[1]:
                node[1][distance] = (value, {})
                return
            node = node[1][distance]

    def within(self, value: int, radius: int) -> list[int]:
        found, todo = [], [self.root]
        while todo:
            own, children = todo.pop()
            distance = (value ^ own).bit_count()
            if distance <= radius:
                found.append(own)
            todo += [child for edge, child in children.items() if distance - radius <= edge <= distance + radius]
        return found


def shard_links(values: list[int], radius: int) -> list[tuple[int, int]]:
    """Links that join the groups of a shard's distinct fingerprints: one per member, to its group's first."""
    tree, first = BkTree(values[0]), {values[0]: values[0]}

    def top(value: int) -> int:
        while first[value] != value:
            first[value] = value = first[first[value]]
        return value

    for value in values[1:]:
        first[value] = value
        for other in tree.within(value, radius):
            first[top(other)] = value
        tree.add(value)
    return [(value, top(value)) for value in values if top(value) != value]


def _links_of_sorted_shards(batches: Iterator[pa.RecordBatch], radius: int) -> Iterator[pa.RecordBatch]:
    """Search each run of equal (choice, shard); a run may go on in the next batch."""
    left = np.zeros((0, 3), np.int64)

    def links(rows: np.ndarray, cuts: np.ndarray) -> pa.RecordBatch:
        found = [link for a, b in zip(cuts, cuts[1:]) if b - a > 1 for link in shard_links((rows[a:b, 2].view(np.uint64)).tolist(), radius)]
        pairs = np.array(found, np.uint64).reshape(-1, 2).view(np.int64)
        return pa.RecordBatch.from_arrays([pa.array(pairs[:, 0]), pa.array(pairs[:, 1])], ["a", "b"])

    for batch in batches:
        rows = np.concatenate([left, np.stack([column.to_numpy().astype(np.int64) for column in batch.columns], axis=1)])
        if not len(rows):
            continue
        cuts = np.flatnonzero(np.any(rows[1:, :2] != rows[:-1, :2], axis=1)) + 1
        cuts = np.concatenate([[0], cuts])
        left = rows[cuts[-1]:]
        yield links(rows, cuts)
    yield links(left, np.array([0, len(left)]))


def link_fingerprints(fingerprints: DataFrame, radius: int = RADIUS) -> DataFrame:
    """Links that connect all groups of the distinct values in the column ``fingerprint``."""
    if not 0 <= radius <= 2:
        raise ValueError("shards hold every link only up to a distance of 2 bits")
    masks = [sum(0xFF << 8 * byte for byte in chosen) for chosen in combinations(range(8), 6)]
    signed = [mask - (1 << 64) if mask >> 63 else mask for mask in masks]
    shards = F.explode(F.array(*[F.struct(F.lit(i).alias("choice"), F.col("fingerprint").bitwiseAND(F.lit(mask)).alias("shard")) for i, mask in enumerate(signed)]))
    return (
        fingerprints.select("fingerprint", shards.alias("to"))
        .select("to.choice", "to.shard", "fingerprint")
        .repartition("choice", "shard")
        .sortWithinPartitions("choice", "shard")
        .mapInArrow(lambda batches: _links_of_sorted_shards(batches, radius), "a long, b long")
    )


def near_duplicate_groups(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, radius: int = RADIUS) -> DataFrame:
    """Group documents with close fingerprints.

    ``docs`` needs ``doc_id`` and ``text``; other columns are not carried. Returns
    ``doc_id, fingerprint, component_id``, one row per input row, where
    ``component_id`` is the smallest ``doc_id`` of the group, the own one if alone.
    """
    marked = stored(docs.select("doc_id", fingerprint(F.col("text"), shingle_words).alias("fingerprint")), "fingerprints")
    distinct = marked.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id"))
    labels = connected_components(link_fingerprints(distinct, radius))
    joined = distinct.join(labels, distinct.fingerprint == labels.node, "left").select("fingerprint", "first_id", F.coalesce("component", "fingerprint").alias("component"))
    least = joined.groupBy("component").agg(F.min("first_id").alias("component_id"))
    groups = joined.join(least, "component").select("fingerprint", "component_id")
    return marked.join(groups, "fingerprint").select("doc_id", "fingerprint", "component_id")


def run_near_duplicate_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Near-duplicate groups of all documents, fingerprints as 16 hexadecimal digits."""
    groups = near_duplicate_groups(spark.read.parquet(f"{source_dir}/documents.parquet"))
    return groups.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))
