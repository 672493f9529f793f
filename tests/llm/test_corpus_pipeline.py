"""Stages of the corpus pipeline."""

import corpus_pipeline
from tests.llm.builders import documents, prose


def test_kept_documents_do_not_depend_on_file_splits(spark, scratch):
    texts = [prose(i // 2, 80) for i in range(16)]
    documents(spark, texts).repartition(8).write.parquet(f"{scratch}/documents")
    kept = corpus_pipeline.keep_one_of_near_duplicates(spark, spark.read.parquet(f"{scratch}/documents"), scratch)
    spark.conf.set("spark.sql.files.openCostInBytes", "0")
    spark.conf.set("spark.sql.files.minPartitionNum", "1")
    try:
        assert sorted(row.doc_id for row in kept.collect()) == list(range(0, 16, 2))
    finally:
        spark.conf.unset("spark.sql.files.openCostInBytes")
        spark.conf.unset("spark.sql.files.minPartitionNum")
