"""Keys and references that tables hold but do not declare.

All values of all columns are grouped once, each with the columns that hold it. A column
refers to a key if the key holds nearly all of its values, which then are sums over these
groups. No two columns are ever joined.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from bazaar.functions.frames import union_all

#: Distinct values per filled row that make a column a key, and the part of a column's rows that must find a key value.
LEAST_UNIQUE = 0.98
LEAST_MATCHED = 0.95
RESULT = "key_table string, key_column string, ref_table string, ref_column string, matched_share double, used_share double"


def comparable(name: str, kind: T.DataType) -> Column:
    """A value as text that is equal for equal numbers of any type, and never equal for a number and a text."""
    value = F.col(name)
    if isinstance(kind, T.StringType):
        return F.concat(F.lit("text "), value)
    if isinstance(kind, (T.DoubleType, T.FloatType)):
        number = value.cast("double")
        whole = (number == F.floor(number)) & (F.abs(number) < 2.0**63)
        return F.when(~F.isnan(number), F.when(whole, number.cast("decimal(20,0)").cast("string")).otherwise(number.cast("string")))
    return value.cast("string")


def discover_references(tables: dict[str, DataFrame], least_unique: float = LEAST_UNIQUE, least_matched: float = LEAST_MATCHED) -> DataFrame:
    """Every key with every column that refers to it, the key itself included.

    ``matched_share`` is the part of the column's filled rows that hold a value of the key,
    ``used_share`` the part of the key's values that occur in the column. NULL and NaN are no
    values, and columns without values do not appear. Columns are text, numbers or dates.
    """
    spark = next(iter(tables.values())).sparkSession
    columns = [(table, field.name) for table, df in tables.items() for field in df.schema.fields]
    cells = []
    for table, df in tables.items():
        own = [F.struct(F.lit(columns.index((table, f.name))).alias("place"), comparable(f.name, f.dataType).alias("value")) for f in df.schema.fields]
        cells.append(df.select(F.inline(F.array(*own))))
    held = union_all(*cells).filter("value is not null").groupBy("value", "place").agg(F.count("*").alias("times")).checkpoint()
    facts = {row["place"]: row for row in held.groupBy("place").agg(F.count("*").alias("values"), F.sum("times").alias("filled")).collect()}  # one row per column
    keys = [place for place, row in facts.items() if row["values"] >= least_unique * row["filled"]]
    if not keys:
        return spark.createDataFrame([], RESULT)
    # a value has at most one entry per column
    by_value = held.groupBy("value").agg(F.collect_list(F.struct("place", "times")).alias("found"))
    key_places = F.filter(F.transform("found", lambda one: one["place"]), lambda place: place.isin(keys))
    pairs = by_value.select(F.explode(key_places).alias("key"), "found").select("key", F.inline("found"))
    shared = pairs.groupBy("key", "place").agg(F.sum("times").alias("matched"), F.count("*").alias("used"))
    named = spark.createDataFrame([(place, *columns[place], row["values"], row["filled"]) for place, row in facts.items()], "at int, table string, column string, values long, filled long")
    key = named.select(F.col("at").alias("key"), F.col("table").alias("key_table"), F.col("column").alias("key_column"), "values")
    ref = named.select(F.col("at").alias("place"), F.col("table").alias("ref_table"), F.col("column").alias("ref_column"), "filled")
    found = shared.join(F.broadcast(key), "key").join(F.broadcast(ref), "place")
    shares = found.select("key_table", "key_column", "ref_table", "ref_column", (F.col("matched") / F.col("filled")).alias("matched_share"), (F.col("used") / F.col("values")).alias("used_share"))
    return shares.filter(F.col("matched_share") >= least_matched)
