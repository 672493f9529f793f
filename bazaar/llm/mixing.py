"""Mix sources to target weights by Sainte-Laguë apportionment.

Each source has a target size in words. The mix is made of blocks of equally many
words, and the blocks are given to the sources one by one to the highest quotient
``target / (2 * blocks so far + 1)``. Each source's blocks are then given to its
shards in the same way, by the shards' sizes. Within a shard the documents stand
in a seeded order, end to end on a ring, and the shard's blocks are taken from a
seeded block on. So a word is taken at most once more than any other of its shard,
and the number of words taken is exact to one block.

All steps are window functions over sums per source or shard. Nothing is collected,
and a source with most of the rows is spread over shards like the rest.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from bazaar.llm.storage import stored

WORD = r"[^\x20\x09-\x0D]+"
WEIGHTS = (5, 2, 1)
SHARE = 1.5
MOST_REPEATS = 2
BLOCK_WORDS = 64
SHARD_WORDS = 2_000_000
SEED = 20_240_229


def word_count(text: Column) -> Column:
    """Words between ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)).cast("long"), F.lit(0).cast("long"))


def source_targets(sizes: DataFrame, weights: tuple[float, ...] = WEIGHTS, share: float = SHARE) -> DataFrame:
    """Add ``target`` to one row per ``source`` with its ``source_size``.

    Sources in code-point order, null last, take the weights in turn. Together the
    targets make ``share`` times all sizes. None exceeds ``MOST_REPEATS`` times its
    source; what that leaves over goes to the others by weight. In other words, a
    target is the smaller of that limit and ``level * weight``, where the level is
    the one that gives the right sum: the first, with sources in the order in which
    a rising level meets their limits, that lies below the limit of the next.
    """
    order = Window.orderBy(F.col("source").asc_nulls_last())
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (F.row_number().over(order) - 1) % len(weights) + 1)
    ranked = sizes.withColumn("weight", weight).withColumn("limit", F.col("source_size") * float(MOST_REPEATS))
    by_limit = Window.orderBy(F.col("limit") / F.col("weight"), F.col("source").asc_nulls_last())
    rising = ranked.select(
        "*",
        (F.sum("source_size").over(Window.partitionBy()) * share).alias("all_words"),
        F.coalesce(F.sum("limit").over(by_limit.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0)).alias("limits_before"),
        F.sum("weight").over(by_limit.rowsBetween(0, Window.unboundedFollowing)).alias("weights_left"),
    ).withColumn("level", (F.col("all_words") - F.col("limits_before")) / F.col("weights_left"))
    fits = F.when(F.col("level") * F.col("weight") <= F.col("limit"), F.struct(F.col("limit") / F.col("weight"), "level"))
    level = F.min(fits).over(Window.partitionBy())["level"]
    return rising.withColumn("target", F.least("limit", F.coalesce(level * F.col("weight"), F.col("limit")))).select("source", "source_size", "target")


def sainte_lague(parties: DataFrame, votes: str, seats: str, within: list[str], order: list[str]) -> DataFrame:
    """Add ``quota``: the integer seats that each row gets by highest quotients.

    Rows with equal ``within`` columns compete for the ``seats`` those rows state.
    ``order`` breaks ties. Rather than list all quotients, each party first gets
    seats that it is sure of: one price per seat can miss the right sum by half a
    seat per party, so no party's rounded share is off by more than its part of
    that. Only the few quotients around that number are ranked.
    """
    group = Window.partitionBy(*within)
    share = F.try_divide("_votes", F.sum("_votes").over(group))
    near = parties.withColumn("_votes", F.col(votes).cast("double")).withColumn("_share", F.coalesce(share, F.lit(0.0)))
    slack = F.ceil(F.count("*").over(group) * F.col("_share") / 2) + 2
    near = near.withColumn("_slack", slack).withColumn("_sure", F.greatest(F.lit(0).cast("long"), F.floor(F.col(seats) * F.col("_share") + 0.5) - F.col("_slack")))
    near = near.withColumn("_open", F.col(seats) - F.sum("_sure").over(group))
    keys = [F.col(c).asc_nulls_last() for c in order]
    each = near.select("*", F.explode(F.sequence(F.lit(0).cast("long"), 2 * F.col("_slack"))).alias("_next"))
    ranked = each.withColumn("_rank", F.row_number().over(group.orderBy((F.col("_votes") / (2 * (F.col("_sure") + F.col("_next")) + 1)).desc(), *keys, "_next")))
    return ranked.groupBy(*parties.columns, "_sure").agg(F.count(F.when(F.col("_rank") <= F.col("_open"), 1)).alias("_won")).select(
        *parties.columns, (F.col("_sure") + F.col("_won")).alias("quota"))


def mix_sources(docs: DataFrame, seed: int = SEED) -> DataFrame:
    """Decide how much of every document the mix takes.

    ``docs`` needs ``doc_id, source, size`` (words); other columns are carried and
    those of the added names replaced. Adds:

    * ``source_size``, ``target``: words of the document's source, and of its part
      of the mix;
    * ``taken``: words of this document in the mix, repeats counted, between 0 and
      ``MOST_REPEATS`` times its size. At a source's seams it may be a part of it;
    * ``copies``: how often the whole document is in the mix if it counts where its
      first word does.

    Null sources form a source of their own. Documents without words take nothing.
    Equal rows may swap places.
    """
    added = ["source_size", "target", "taken", "copies"]
    rows = docs.drop(*added).withColumn("_order", F.xxhash64(F.lit(seed), "doc_id", "size"))
    total = docs.agg(F.coalesce(F.sum("size"), F.lit(0))).first()[0]
    shards = max(1, round(total / SHARD_WORDS))
    rows = rows.withColumn("_shard", F.pmod("_order", F.lit(shards))).withColumn("_source", F.struct("source"))

    parts = stored(rows.groupBy("_source", "_shard").agg(F.sum("size").alias("shard_size")), "mix-parts")
    sources = source_targets(parts.groupBy(F.col("_source.source").alias("source")).agg(F.sum("shard_size").alias("source_size")))
    blocks = F.round(F.sum("target").over(Window.partitionBy()) / BLOCK_WORDS).cast("long")
    quotas = sainte_lague(sources.withColumn("blocks", blocks), "target", "blocks", [], ["source"])
    quotas = quotas.select(F.struct("source").alias("_source"), "source_size", "target", F.col("quota").alias("source_blocks"))
    shares = sainte_lague(parts.join(quotas, "_source"), "shard_size", "source_blocks", ["_source"], ["_shard"])
    arcs = shares.select(
        "_source", "_shard", "source_size", "target", "shard_size",
        F.least(F.col("quota") * BLOCK_WORDS, F.col("shard_size") * MOST_REPEATS).alias("_length"),
        (F.pmod(F.xxhash64(F.lit(seed), "_source", "_shard"), F.greatest(F.lit(1), F.call_function("div", "shard_size", F.lit(BLOCK_WORDS)))) * BLOCK_WORDS).alias("_from"),
    )
    ring = Window.partitionBy("_source", "_shard").orderBy("_order", "doc_id", "size")
    placed = rows.join(arcs, ["_source", "_shard"]).withColumn("_end", F.sum("size").over(ring.rowsBetween(Window.unboundedPreceding, 0)))
    start, to = F.col("_end") - F.col("size"), F.col("_from") + F.col("_length")
    taken, copies = F.lit(0).cast("long"), F.lit(0)
    for turn in range(MOST_REPEATS + 1):
        ahead = F.col("shard_size") * turn
        taken += F.greatest(F.lit(0).cast("long"), F.least(F.col("_end") + ahead, to) - F.greatest(start + ahead, "_from"))
        copies += ((start + ahead >= F.col("_from")) & (start + ahead < to)).cast("int")
    return placed.select(*[c for c in docs.columns if c not in added], "source_size", "target", taken.alias("taken"), copies.alias("copies"))


def run_mix_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Mix all documents: one and a half times their words, sources weighted 5, 2, 1 in turn."""
    docs = spark.read.parquet(f"{source_dir}/documents.parquet").select("doc_id", "source", word_count(F.col("text")).alias("size"))
    return mix_sources(stored(docs, "mix-sizes")).select("doc_id", "size", "source_size", "target", "taken")
