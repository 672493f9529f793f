"""A lasting table of distinct events, made from many small landed files.

Each run takes in the lines that no earlier run has taken, parses them once and stores them in
few large files. Only lines without an event id keep their text; they are the quarantine. Then the events of those lines are merged into the archive, which is partitioned by
event month (or day) and sorted by event time within. Only the partitions in which one
of these events lies, or lay before, are rewritten.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from bazaar.functions.json_doc import integer_member
from bazaar.operators.staging import stg_clickstream
from bazaar.operators.staging_sql import STG_CLICKSTREAM_CTE
from bazaar.sources.tables import materialize_table, path_exists, prepare_change, replace_partitions, table_versions

TEXT_MEMBERS = ("traffic_source", "ip_address", "city", "state", "postal_code")
EVENT = ("user_id string, raw_session_id string, sequence_number bigint, event_ts timestamp_ntz, event_action string, page_url string, "
         "browser string, traffic_source string, ip_address string, city string, state string, postal_code string")
EVENT_COLUMNS = [part.split()[0] for part in EVENT.split(", ")]
#: A line's place among the deliveries of its event.
LINE = ["ingested_at", "metadata_filename", "metadata_file_row_number"]
LINE_SCHEMA = "ingested_at timestamp_ntz, metadata_filename string, metadata_file_row_number bigint"
TAKEN_SCHEMA = f"event_id bigint, {EVENT}, {LINE_SCHEMA}, copy int, event_data string"
ARCHIVE_SCHEMA = f"event_id bigint, {EVENT}, {LINE_SCHEMA}, deliveries bigint, period string"
NO_TIME = "unknown"


class EventArchive:
    """The archive below ``root``; ``unit`` (``month`` or ``day``) is the size of its partitions."""

    def __init__(self, spark: SparkSession, root: str, unit: str = "month"):
        self.spark = spark
        self.root = root
        self.unit = unit

    def _taken(self, versions: list[str]) -> DataFrame:
        if not versions:
            return self.spark.createDataFrame([], TAKEN_SCHEMA)
        return self.spark.read.schema(TAKEN_SCHEMA).parquet(*versions)

    def _stored(self) -> DataFrame:
        if not path_exists(self.spark, f"{self.root}/events"):
            return self.spark.createDataFrame([], ARCHIVE_SCHEMA)
        return self.spark.read.schema(ARCHIVE_SCHEMA).parquet(f"{self.root}/events")

    def events(self) -> DataFrame:
        """One row per distinct event, as its earliest line has it, with the number of its deliveries."""
        return self._stored().filter("event_id is not null").select(
            "event_id", *EVENT_COLUMNS, F.col("ingested_at").alias("first_ingested_at"), "deliveries")

    def quarantine(self) -> DataFrame:
        """Lines without an event id, broken documents among them, with their file and line number."""
        return self._taken(table_versions(self.spark, f"{self.root}/lines")).filter("event_id is null").select(*LINE, "event_data")

    def _new_lines(self, raw: DataFrame) -> DataFrame | None:
        """Parsed lines of ``raw`` that are not stored yet, None if there are none. Copies of a line are numbered, so later ones count as new.

        File loads with as many lines as before are passed over without reading their documents.
        """
        taken = self._taken(table_versions(self.spark, f"{self.root}/lines"))
        load = ["metadata_filename", "ingested_at"]
        size = lambda lines: lines.groupBy(*load).agg(F.count("*").alias("lines"))
        changed = size(raw).join(size(taken), [*load, "lines"], "left_anti").select(*load).checkpoint()
        if changed.isEmpty():
            return None
        # not by sorting, as the lines are long; they are parsed before they are sorted, and then keep only what is stored
        new = raw.join(changed.hint("shuffle_hash"), load, "left_semi").withColumn("_text_hash", F.xxhash64("event_data"))
        staged = stg_clickstream(new, True, ("sequence_number", *TEXT_MEMBERS), keep=("event_data", "_text_hash")).withColumns({
            "sequence_number": integer_member("sequence_number"),
            "event_data": F.when(F.col("event_id").isNull(), F.col("event_data")),
        })
        numbered = staged.withColumn("copy", F.row_number().over(Window.partitionBy(*LINE).orderBy("_text_hash"))).drop("_text_hash")
        return numbered.join(taken.select(*LINE, "copy"), [*LINE, "copy"], "left_anti")

    def _take(self, raw: DataFrame) -> None:
        new = self._new_lines(raw)
        if new is not None:
            materialize_table(new, f"{self.root}/lines")

    def _merge_newest(self) -> None:
        """Merge the newest stored lines into the archive, unless that is done."""
        versions = table_versions(self.spark, f"{self.root}/lines")
        done = f"{self.root}/merged/{len(versions)}"
        if not versions or path_exists(self.spark, f"{done}/_SUCCESS"):
            return
        period = F.coalesce(F.date_format(F.date_trunc(self.unit, "event_ts"), "yyyy-MM-dd"), F.lit(NO_TIME))
        columns = ["event_id", *LINE, *EVENT_COLUMNS, "deliveries"]

        def changed_periods() -> DataFrame | None:
            new = self._taken(versions[-1:]).filter("event_id is not null").withColumn("deliveries", F.lit(1).cast("bigint"))
            stored = self._stored().filter("event_id is not null")
            known = stored.join(new.select("event_id"), "event_id", "left_semi").select("period")  # an earlier line may move an event
            touched = [row[0] for row in new.select(period.alias("period")).union(known).distinct().collect()]  # at most one per month or day
            if not touched:
                return None
            both = new.select(*columns).unionByName(stored.filter(F.col("period").isin(touched)).select(*columns))
            first = F.min(F.struct(*LINE, *EVENT_COLUMNS)).alias("first")
            merged = both.groupBy("event_id").agg(first, F.sum("deliveries").alias("deliveries")).select("event_id", "first.*", "deliveries").withColumn("period", period)
            # a row without an event stands for a partition, as an emptied one still has to replace the old one
            empty = self.spark.createDataFrame([(one,) for one in touched], "period string")
            return merged.unionByName(empty, allowMissingColumns=True).repartitionByRange("period", "event_ts").sortWithinPartitions("period", "event_ts")

        changed = prepare_change(self.spark, f"{self.root}/pending", len(versions), changed_periods, ["period"])
        if changed is not None:
            replace_partitions(changed.withColumn("period", F.col("period").cast("string")), f"{self.root}/events", ["period"])
        self.spark.range(1).write.mode("overwrite").parquet(done)

    def add(self, raw: DataFrame) -> None:
        """Take in the lines of the raw event table that are new. A run that failed is made good by the next one."""
        self._merge_newest()
        self._take(raw)
        self._merge_newest()


_TEXTS = ", ".join(f"json_extract_string(doc, '$.{name}') AS {name}" for name in TEXT_MEMBERS)

# The earliest line of each event, from all lines at once.
EVENT_ARCHIVE_SQL = f"""WITH {STG_CLICKSTREAM_CTE},
more AS (SELECT DISTINCT ON (metadata_filename, metadata_file_row_number, ingested_at) metadata_filename, metadata_file_row_number, ingested_at,
                TRY_CAST(TRY_CAST(json_extract_string(doc, '$.sequence_number') AS DOUBLE) AS BIGINT) AS sequence_number, {_TEXTS} FROM click_docs),
ranked AS (SELECT *, count(*) OVER (PARTITION BY event_id) AS deliveries,
                  row_number() OVER (PARTITION BY event_id ORDER BY ingested_at, metadata_filename, metadata_file_row_number) AS place
           FROM stg_clickstream_lineage WHERE event_id IS NOT NULL)
SELECT event_id, user_id, raw_session_id, sequence_number, event_ts, event_action, page_url, browser, traffic_source, ip_address, city, state, postal_code,
       ingested_at AS first_ingested_at, deliveries
FROM ranked JOIN more USING (metadata_filename, metadata_file_row_number, ingested_at) WHERE place = 1"""
