"""Streaming ingest and incrementally maintained sessions."""

import datetime as dt
import gzip
import json
import os

from bazaar.operators.clickstream import daily_active_visitors
from bazaar.operators.sessions import sessionize
from bazaar.operators.staging import stg_clickstream
from bazaar.schemas import RAW_CLICKSTREAM
from tests.helpers import assert_same_rows, spark_rows


def _doc(event_id, session, when):
    return json.dumps({"id": event_id, "user_id": 7.0, "session_id": session, "created_at": when, "uri": "/",
                       "event_type": "home", "browser": "Firefox"})


def _land(folder, name, docs):
    path = os.path.join(folder, name)
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding="utf-8") as f:
        f.write("".join(d + "\n" for d in docs))


def _ids(raw):
    return sorted(r["enhanced_session_id"] for r in sessionize(stg_clickstream(raw)).collect())


def test_staging_a_stream_equals_staging_the_table(spark, scratch, sf_small):
    raw = spark.read.parquet(os.path.join(sf_small, "raw_clickstream.parquet"))
    folder = os.path.join(scratch, "arrivals")
    raw.write.parquet(folder)
    staged = stg_clickstream(spark.readStream.schema(RAW_CLICKSTREAM).parquet(folder))
    q = staged.writeStream.format("parquet").option("path", os.path.join(scratch, "out")).option(
        "checkpointLocation", os.path.join(scratch, "ckpt")
    ).trigger(availableNow=True).start()
    q.awaitTermination()
    streamed = spark.read.parquet(os.path.join(scratch, "out"))
    assert_same_rows(spark_rows(streamed), spark_rows(stg_clickstream(raw)))
