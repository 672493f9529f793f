"""Reproducible shuffle of a table into shards of equal row counts.

Rows are numbered in the order of their key columns, a Feistel permutation moves
every number to another one, and the new number gives shard and slot. Anyone who
knows the row count and the seed can compute where a row lies, and no two rows
ever compete for a place. The shard sizes differ by one row at most, however
often a text or a key repeats.

The numbering depends on the rows alone, not on files, partitions or cluster
size. Rows that agree in all key columns may swap places.
"""

from __future__ import annotations

from math import isqrt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from bazaar.llm.storage import stored

SHARDS = 16
SEED = 20_240_229
ROUNDS = 6


def numbered(rows: DataFrame) -> DataFrame:
    """Add ``row_number``, from 0 without gaps, in the order of all columns, nulls first.

    The rows are written in that order; a row's number is its place in its file
    after the rows of the files before. Only one count per file is gathered.
    Equal rows are spread over files by a last key, so that a row repeated very
    often fills no single task.
    """
    keys = rows.columns
    tie = "row_number"
    ordered = rows.withColumn(tie, F.monotonically_increasing_id())
    table = stored(ordered.repartitionByRange(*keys, tie).sortWithinPartitions(*keys, tie).drop(tie), "numbered")
    placed = table.select("*", F.col("_metadata.file_name").alias("_file"), F.col("_metadata.row_index").alias("_place"))
    counts = placed.groupBy("_file").count()
    part = F.regexp_extract("_file", r"part-(\d+)", 1).cast("long")
    before = counts.selectExpr("_file", "count", "0L as start").withColumn("part", part)
    starts = before.selectExpr("_file", "coalesce(sum(count) over (order by part, _file rows between unbounded preceding and 1 preceding), 0L) as _start")
    return placed.join(F.broadcast(starts), "_file").withColumn("row_number", F.col("_start") + F.col("_place")).select(*keys, "row_number")


def feistel(number: Column, left_size: int, right_size: int, seed: int) -> Column:
    """Permute 0 .. left_size * right_size - 1.

    The number is cut into two digits of those sizes; in turns, a hash of one
    digit is added to the other, which can be undone and so loses no number.
    """
    left, right = number % left_size, F.call_function("div", number, F.lit(left_size))
    for turn in range(ROUNDS):
        if turn % 2:
            right = (right + F.pmod(F.xxhash64(F.lit(seed), F.lit(turn), left), F.lit(right_size))) % right_size
        else:
            left = (left + F.pmod(F.xxhash64(F.lit(seed), F.lit(turn), right), F.lit(left_size))) % left_size
    return right * left_size + left


def permuted(number: Column, rows: int, seed: int = SEED) -> Column:
    """Move the numbers 0 .. rows - 1 to each other in a seeded order.

    The Feistel permutation covers the smallest fitting rectangle, which has fewer
    than sqrt(rows) + 1 numbers too many. A row sent to one of those walks on along
    its cycle until it is back in range. It can meet each of them once at most, so
    that many steps always suffice.
    """
    left_size = max(1, isqrt(max(rows - 1, 0)) + 1)
    right_size = max(1, -(-rows // left_size))
    spare = left_size * right_size - rows
    first = feistel(number, left_size, right_size, seed)
    if not spare:
        return first
    walk = F.aggregate(
        F.sequence(F.lit(1), F.lit(spare)), first,
        lambda at, _: F.when(at < rows, at).otherwise(feistel(at, left_size, right_size, seed)))
    return F.when(first < rows, first).otherwise(walk)


def assign_shards(rows: DataFrame, shards: int = SHARDS, seed: int = SEED) -> DataFrame:
    """Add ``row_number, shard, slot`` to every row.

    Shards are numbered from 0, and so are the slots within each shard, without
    gaps. Pass key columns only and join the result to wide rows where needed;
    all columns must be sortable. Columns of the added names are replaced. An
    empty table gives an empty result.
    """
    table = numbered(rows.drop("row_number", "shard", "slot"))
    place = permuted(F.col("row_number"), table.count(), seed)
    return table.withColumn("_at", place).select(
        *table.columns, (F.col("_at") % shards).cast("int").alias("shard"), F.call_function("div", F.col("_at"), F.lit(shards)).alias("slot"))


def run_shard_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Deal all documents out to 16 shards of equal row counts (law ``rows``).

    ``size`` is the text's UTF-8 bytes plus one; a null text counts as empty. A
    further shard would move most rows, so ``grown_shard`` is null.
    """
    text = F.coalesce("text", F.lit(""))
    keys = spark.read.parquet(f"{source_dir}/documents.parquet").select(
        "doc_id", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text.cast("binary")).alias("text_crc32"))
    return assign_shards(keys).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))
