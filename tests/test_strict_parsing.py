"""Lines and cells that only look like what they should be; all are made up."""

import csv
import os
import pathlib

import pytest
from pyspark.sql import functions as F

from bazaar.functions.json_doc import integer_member, member, parse_members, visitor_id
from bazaar.functions.value_types import value_type
from bazaar.operators.clickstream import approx_top_pages
from bazaar.plans.csv_ingest import appended_rows, ingest_csv_files
from bazaar.sources.landing_csv import field_value, raw_fields


def _one_column(spark, texts):
    return spark.createDataFrame([(i, text) for i, text in enumerate(texts)], "i int, t string").orderBy("i")


def test_only_one_json_object_per_line_counts(spark):
    good = ['{"id":1,"user_id":2}', ' {"id": 1.0, "x": NaN, "y": {"id": 7}, "user_id": "2"} ', '{"id":1,"user_id":2,"browser":NaN}']
    bad = ['{"id":1,"user_id":2} junk', "{'id':1}", '{"id":1}{"id":2}', '{"id":1},{"id":2}', '{"id":1}] junk', '{"id":1}]', '{"id":1', "[1]", "5", '"text"', "null", "", None, "[]"]
    doc = parse_members("t", ["id", "user_id", "browser"])
    rows = _one_column(spark, good + bad).select(doc.alias("d")).select(
        integer_member(member(F.col("d"), "id")), visitor_id(member(F.col("d"), "user_id")), member(F.col("d"), "browser")).collect()
    assert [tuple(r) for r in rows] == [(1, "2", None)] * len(good) + [(None, "anonymous", None)] * len(bad)


def test_visitor_ids_change_only_if_whole(spark):
    ids = {"5": "5", "5.0": "5", "5.000000000": "5", "5.0000001": "5.0000001", "5.5": "5.5", "abc": "abc", " 5": " 5", "-3.0": "-3", "9.500000379E9": "9500000379", "1.25E1": "1.25E1", None: "anonymous"}
    assert [r[0] for r in _one_column(spark, list(ids)).select(visitor_id("t")).collect()] == list(ids.values())


def test_cells_are_trimmed_of_all_white_space(spark):
    cells = {"\t": "null", "5\t": "integer", " 5.5\r\n": "float", "　true": "boolean", " NA\x1f": "null", "a b": "string"}
    assert [r[0] for r in _one_column(spark, list(cells)).select(value_type("t")).collect()] == list(cells.values())


@pytest.mark.parametrize("partitions", [1, 3])
def test_top_pages_are_full_without_frequent_urls(spark, partitions):
    events = spark.range(5000).select(F.concat(F.lit("/p"), "id").alias("page_url")).repartition(partitions)
    rows = approx_top_pages(events).collect()
    assert len(rows) == 20 and all(0 <= r.approx_views <= 1 for r in rows)


def test_csv_fields_equal_the_csv_module(spark):
    lines = ['1,2,Complete,5" F,x', 'a,"b,c",d', '"a""b","",', '"a"b"c,d', 'x"y"z,"q"', '"open,to the end', ',,', '""""', '"a"",b",c', "", "NULL,\"NULL\",null", "é,\"日,本\"",
             ",".join(['"f,""x"""'] * 10_000), '"' + '""' * 20_000 + '"']
    got = _one_column(spark, lines).select(F.transform(raw_fields(F.col("t")), field_value)).collect()
    for line, row in zip(lines, got):
        expected = next(csv.reader([line]), []) or [""]
        raw = [None if value in ("", "NULL", "null") and not quoted else value for value, quoted in zip(expected, _quoted(line, len(expected)))]
        assert row[0] == raw


def _quoted(line, n):
    """Whether each field is enclosed; only asked for short lines with simple fields."""
    return [part.startswith('"') for part in line.split(",")] if line.count(",") == n - 1 else [True] * n


def test_files_of_all_tables_load_and_unknown_ones_are_listed(spark, scratch):
    files = {
        "raw/products/p.csv": ["id,cost,category,name,brand,retail_price,department,sku,distribution_center_id", '1,2.5,Jeans,"Slim, 32"" leg",B,9,Men,S,3', "x,1,,,,,,,"],
        "raw/distribution_centers/d.csv": ["id,name,latitude,longitude", "1,Depot 5\" F,1.5,2"],
        "raw/returns/r.csv": ["id", "1", "2"],
    }
    for name, lines in files.items():
        path = pathlib.Path(scratch, "landing", name)
        path.parent.mkdir(parents=True)
        path.write_text("\n".join(lines) + "\n")
    for _ in range(2):  # the second run finds nothing new
        ledger = ingest_csv_files(spark, f"{scratch}/landing", f"{scratch}/state").collect()
        assert sorted(map(tuple, ledger)) == [
            ("raw/distribution_centers/d.csv", "distribution_centers", 1, 1, 0), ("raw/products/p.csv", "products", 2, 1, 1), ("raw/returns/r.csv", None, 2, 0, 2)]
    assert appended_rows(spark, f"{scratch}/state", "catalog_products").first()["name"] == 'Slim, 32" leg'
    assert appended_rows(spark, f"{scratch}/state", "depots").first()["name"] == 'Depot 5" F'
    reasons = spark.read.parquet(f"{scratch}/state/quarantine").groupBy("reason").count().collect()
    assert sorted(map(tuple, reasons)) == [("cast", 1), ("unknown_folder", 2)]
