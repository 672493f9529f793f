"""Landed JSON documents, CSV lines, type profiling and the event export."""

import csv
import datetime as dt
import gzip
import io
import json
import os

from pyspark.sql import functions as F
from pyspark.sql import types as T

from bazaar.operators.profiling import infer_column_types
from bazaar.operators.staging import stg_clickstream
from bazaar.functions.text import safe_session_key
from bazaar.functions.value_types import value_type
from bazaar.schemas import CSV_TARGETS, SHOP_USERS
from bazaar.sources.landing_csv import landed_csv_lines, load_folder, load_with_rejects, parse_lines, rejected_lines
from bazaar.sources.tables import RawTables
from tests.builders import raw

LOAD = dt.datetime(2024, 1, 2, 3, 4, 5)


def _docs(spark, docs):
    return raw(spark, "raw_clickstream", [
        {"event_data": d, "metadata_filename": "f.json", "metadata_file_row_number": i, "ingested_at": LOAD}
        for i, d in enumerate(docs, start=1)
    ])


def test_visitor_ids_and_nan(spark):
    # documents made up for the test, including truncated and non-object lines
    docs = [
        '{"id": 1, "user_id": 7}', '{"id": 2, "user_id": 7.0}', '{"id": 3, "user_id": "7"}',
        '{"id": 4, "user_id": 12345678.0}', '{"id": 5, "user_id": null, "browser": "x"}',
        '{"id": 6, "user_id": NaN, "session_id": "s", "browser": NaN}', '{"id": 7}',
        '{"id": 8, "user_id": 99}', '{"id": 9, "user_id": " 123"}', '{"id": 10, "user_id": "NaN"}',
        '{"id": 11, "user_id": 1.5}', '{"id": 12, "user_id": 5, "created_at": "2023-02-30 10:00:00"}',
        '{"id": 13, "user_', "[1, 2]",
    ]
    rows = stg_clickstream(_docs(spark, docs)).collect()
    got = {r["metadata_file_row_number"] if "metadata_file_row_number" in r else i: r for i, r in enumerate(rows, 1)}
    users = [r["user_id"] for r in rows]
    assert users == ["7", "7", "7", "12345678", "anonymous", "anonymous", "anonymous", "99", " 123", "NaN",
                     "1.5", "5", "anonymous", "anonymous"]
    assert rows[5]["raw_session_id"] == "s" and rows[5]["browser"] is None and rows[5]["event_id"] == 6
    assert rows[4]["browser"] == "x"
    assert rows[11]["event_ts"] is None
    assert rows[12]["event_id"] is None and rows[13]["event_id"] is None
    assert all(r["ingested_at"] == LOAD for r in got.values())


def test_csv_dialect_and_rejects(spark):
    schema = T.StructType([T.StructField("id", T.LongType()), T.StructField("name", T.StringType()),
                           T.StructField("v", T.DoubleType())])
    # lines made up for the test, dirty ones included on purpose
    lines = ["1,NULL,1.5", "2,null,null", "3,,", '4,"",2', '5,"a,""b""",3', "x,bad,4", "7,short",
             "8,long,1,9", "9,ok,2.5\r", "", '10,"12,50",1', "11,x,1e3", "12, padded ,-.5"]
    df = spark.createDataFrame([("f", i + 2, s) for i, s in enumerate(lines)], "file_name string, line_number long, line string")
    out = {r["line_number"] - 1: r for r in parse_lines(df, schema).collect()}
    assert (out[1]["id"], out[1]["name"], out[1]["v"], out[1]["_reason"]) == (1, None, 1.5, None)
    assert (out[2]["name"], out[2]["v"]) == (None, None)
    assert (out[3]["name"], out[3]["v"]) == (None, None)
    assert (out[4]["name"], out[4]["v"]) == ("", 2.0)
    assert out[5]["name"] == 'a,"b"'
    assert out[6]["_reason"] == "cast"
    assert out[7]["_reason"] == "field_count" and out[8]["_reason"] == "field_count"
    assert out[9]["_reason"] is None and out[9]["v"] == 2.5 and out[9]["_text"] == "9,ok,2.5"
    assert out[10]["_reason"] == "field_count"
    assert out[11]["_reason"] is None and out[11]["name"] == "12,50"
    assert out[12]["v"] == 1000.0
    assert out[13]["name"] == " padded " and out[13]["v"] == -0.5


def _python_parse(line, width):
    """Independent reading of one line with Python's csv module."""
    text = line[:-1] if line.endswith("\r") else line
    if text == "":
        return None
    fields = next(csv.reader(io.StringIO(text), delimiter=",", quotechar='"', doublequote=True))
    return fields if len(fields) == width else None


def test_csv_loads_agree_with_python_csv(spark, sf_mid):
    landing = RawTables(spark, sf_mid).read("landing_csv")
    local = landing.collect()
    for folder, (_, schema) in CSV_TARGETS.items():
        width = len(schema.fields)
        expected_ids = []
        for r in local:
            if not r["file_name"].startswith(folder) or r["line_number"] == 1:
                continue
            fields = _python_parse(r["line"], width)
            if fields is None:
                continue
            first = fields[0]
            if first.lstrip("+-").isdigit():
                expected_ids.append(int(first))
        got = load_folder(landing, folder).select(schema.fields[0].name).collect()
        got_ids = sorted(r[0] for r in got if r[0] is not None)
        # every line the Spark load keeps is well formed for Python's csv too
        assert set(got_ids) <= set(expected_ids)
        assert len(got) <= len(expected_ids) + sum(1 for r in got if r[0] is None)
    rejected = rejected_lines(landing)
    assert rejected.count() + sum(load_folder(landing, f).count() for f in CSV_TARGETS) == sum(
        1 for r in local if r["line_number"] > 1 and any(r["file_name"].startswith(f) for f in CSV_TARGETS)
    )


def test_value_types(spark):
    cases = {
        "1": "integer", "N/A": "null", "2.5": "float", "TRUE": "boolean", "false": "boolean",
        "31/01/2024": "date", "01/31/2024": "date", "2024-01-05": "date", "2024-01-05T10:00:00.5": "datetime",
        "2024-01-05 10:00:00 UTC": "string", "31/02/2024": "string", "1d": "string", "": "null", "none": "null",
        "NaN": "null", " 7 ": "integer", "1_000": "integer", "inf": "float", "-1e5": "float", "yes": "string",
    }
    df = spark.createDataFrame([(k,) for k in cases], "v string").select("v", value_type("v").alias("t"))
    assert {r["v"]: r["t"] for r in df.collect()} == cases


def test_column_profile_merges_labels(spark):
    header = ",".join(f.name for f in SHOP_USERS.fields)
    rows = ["\ufeff" + header]
    base = ["1", "A", "B", "e", "30", "F", "S", "St", "01234", "C", "X", "1.5", "2", "Web", "2024-01-01"]
    rows.append(",".join(base))
    second = list(base)
    second[0], second[4], second[11], second[14] = "N/A", "2.5", "", "2024-01-02T10:00:00"
    rows.append(",".join(second))
    rows.append("short,line")
    df = spark.createDataFrame([("raw/users/a.csv", i + 1, s) for i, s in enumerate(rows)],
                               "file_name string, line_number long, line string")
    got = {r["column_name"]: r["inferred_type"] for r in infer_column_types(df).collect()}
    assert got["id"] == "integer" and got["age"] == "float" and got["latitude"] == "float"
    assert got["created_at"] == "datetime" and got["postal_code"] == "integer" and got["first_name"] == "string"
    assert len(got) == 15


def test_safe_session_key(spark):
    df = spark.createDataFrame([("a b/c-1", 1), (None, 2), ("   ", 4), ("sess ß/9", 5)], "s string, id long")
    keys = [r[0] for r in df.select(safe_session_key("s", "id")).collect()]
    assert keys == ["a_b_c-1", "unknown_2", "unknown_4", "sess_ß_9"]


def test_landed_csv_files_read_like_the_lines_table(spark, scratch):
    # a customer file made up for the test
    header = ",".join(f.name for f in SHOP_USERS.fields)
    good = "1,Ana,Lee,a@example.com,30,F,S,1 Main St,01234,Town,Land,1.5,2.5,Web,2024-01-01 10:00:00"
    folder = os.path.join(scratch, "landing", "raw", "users")
    os.makedirs(folder)
    with open(os.path.join(folder, "users 1.csv"), "w", encoding="utf-8", newline="") as f:
        f.write("\ufeff" + header + "\r\n" + good + "\r\n" + "x,bad\r\n" + "\r\n")
    lines = landed_csv_lines(spark, os.path.join(scratch, "landing"))
    got = sorted((r["file_name"], r["line_number"]) for r in lines.collect())
    assert got == [("raw/users/users 1.csv", n) for n in (1, 2, 3, 4)]
    users = load_folder(lines, "raw/users/").collect()
    assert len(users) == 1 and users[0]["id"] == 1 and users[0]["created_at"] == "2024-01-01 10:00:00"
    reasons = sorted(r["reason"] for r in rejected_lines(lines).collect())
    assert reasons == ["field_count", "field_count"]
    assert infer_column_types(lines, sample_rows=1).filter("column_name = 'age'").first()["inferred_type"] == "integer"


def test_load_with_rejects_splits_one_parse(spark, sf_small):
    landing = RawTables(spark, sf_small).read("landing_csv")
    good, bad = load_with_rejects(landing, "raw/orders/")
    assert good.count() == load_folder(landing, "raw/orders/").count()
    expected = rejected_lines(landing).filter(F.col("file_name").startswith("raw/orders/"))
    assert sorted(map(tuple, bad.collect())) == sorted(map(tuple, expected.collect()))


def test_landed_csv_lines_number_lines_across_file_splits(spark, scratch):
    # a large made-up export split into many small file splits
    folder = os.path.join(scratch, "landing", "raw", "orders")
    os.makedirs(folder)
    lines = ["order_id,user_id,status,gender,created_at,returned_at,shipped_at,delivered_at,num_of_item"]
    lines += [f"{i},{i % 7},Complete,F,2024-01-01 10:00:00,,,,{1 + i % 4}" for i in range(1, 20001)]
    with open(os.path.join(folder, "orders.csv"), "w", encoding="utf-8") as f:
        f.write("\n".join(lines) + "\n")
    previous = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", str(64 * 1024))
    try:
        got = landed_csv_lines(spark, os.path.join(scratch, "landing"))
        rows = got.select("line_number", "line").collect()
        splits = spark.read.text(folder).select("_metadata.file_block_start").distinct().count()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", previous)
    assert splits > 1
    assert len(rows) == len(lines)
    assert all(lines[r["line_number"] - 1] == r["line"] for r in rows)
