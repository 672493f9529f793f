"""Prepare a document collection for training a language model.

Five stages, each over all documents that the one before it kept: documents without a
clear language go, one document of each near-duplicate group stays, secrets are blacked
out, sources are mixed to target weights, and the rest is tokenized. Every stage writes
its result, so a lost executor or a restart costs one stage at most.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bazaar.llm.byte_bpe import RANK_FILE, ByteBpe
from bazaar.llm.language_mixture import UNDETERMINED, LanguageMixture, language_of
from bazaar.llm.mixing import mix_sources, word_count
from bazaar.llm.secrets import redact
from bazaar.llm.simhash import near_duplicate_groups
from bazaar.llm.storage import stored

LEAST_LANGUAGE_PART = 0.5


def keep_clear_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents of which at least half is in one language. Texts without a letter, null ones included, go."""
    marked = docs.withColumn("_language", language_of(F.col("text"), LanguageMixture.learn(docs)))
    clear = (F.col("_language.lang_pred") != UNDETERMINED) & (F.col("_language.score") >= LEAST_LANGUAGE_PART)
    return marked.filter(clear).drop("_language")


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group with close fingerprints; of rows with equal ids, the first."""
    rows = stored(docs.withColumn("_row", F.monotonically_increasing_id()), "numbered-documents")  # another read may number them otherwise
    groups = near_duplicate_groups(rows.select(F.struct("doc_id", "_row").alias("doc_id"), "text"))
    return rows.join(groups.filter("doc_id = component_id").select("doc_id._row"), "_row", "left_semi").drop("_row")


def black_out_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace secrets in the texts by a mark. All documents stay; ``n_chars`` follows the text."""
    clean = redact(docs.select("text", F.struct("*").alias("_document")))
    changed = {"text": F.col("text"), "n_chars": F.when(F.col("text") == F.col("_document.text"), F.col("_document.n_chars")).otherwise(F.length("text").cast("long"))}
    return clean.select(*[changed.get(name, F.col("_document")[name]).alias(name) for name in docs.columns])


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat or leave out whole documents so that each source comes near its part of the mix."""
    mixed = mix_sources(docs.select("doc_id", "source", word_count(F.col("text")).alias("size"), F.struct("*").alias("_document")))
    return mixed.filter("copies > 0").select("_document", F.explode(F.sequence(F.lit(1), F.col("copies")))).select("_document.*")


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every document, and whether they decode to its exact text."""
    bpe = ByteBpe(spark, os.path.join(os.environ["TOKENIZER_DIR"], RANK_FILE))
    tokenized = docs.select("doc_id", "lang", "source", "text", bpe.round_trip(F.col("text")).alias("both"))
    exact = F.col("both.decoded") == F.coalesce("text", F.lit("")).cast("binary")
    return tokenized.select("doc_id", "lang", "source", "both.ids", F.size("both.ids").cast("long").alias("n_tokens"), exact.alias("decodes"))


STAGES = [
    ("language_id", keep_clear_languages),
    ("near_duplicates", keep_one_of_near_duplicates),
    ("secrets", black_out_secrets),
    ("mixing", mix_to_weights),
    ("tokenize", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Take ``documents`` through all stages."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), f"pipeline-{name}")
    return docs
