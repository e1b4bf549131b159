"""The archive of zipped schedules as a whole: its tables made queryable by day, and the versions published over time."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from headway.functions.encoding import strip_jsonl_suffix
from headway.functions.schedule_archives import Schedule
from headway.plans.binary_parsing import SCHEDULE, open_schedule, opened_envelopes
from headway.plans.parsing import decoded_envelopes
from headway.session import discard, materialize, resumed_folder
from headway.sources.tables import read_table, table_path

# The declared tables of the schedule archive.
SCHEDULE_TABLES = tuple(f"gtfs_schedule__{member}_txt" for member in (
    "agency", "calendar_dates", "calendar", "fare_attributes", "fare_rules", "feed_info", "routes", "shapes", "stop_times", "stops",
    "transfers", "trips"))
STORED_SCHEMA = "record string, metadata struct<line_number: int>, file_name string, dt date, hour timestamp"


def read_schedule_table(spark: SparkSession, folder: str, table: str) -> DataFrame:
    """One table that ``store_schedule_tables`` stored. Filters on ``dt`` and ``hour`` pick folders before any file is read."""
    return spark.read.schema(STORED_SCHEMA).parquet(f"{folder.rstrip('/')}/{table}")


def store_schedule_tables(opened: DataFrame, folder: str) -> None:
    """Replace all declared tables below ``folder`` by the records of ``opened`` envelopes, tables without records too."""
    stored = opened.select("table", "record", F.struct("line_number").alias("metadata"), F.concat("b64_url", F.lit(".jsonl.gz")).alias("file_name"),
                           "dt", "hour")
    for table in SCHEDULE_TABLES:
        # Envelopes give their records table by table, so this filter passes over most of the stored file.
        (stored.where((F.col("table") == table) & F.col("record").isNotNull()).drop("table")
         .write.mode("overwrite").option("partitionOverwriteMode", "static").partitionBy("dt", "hour").parquet(f"{folder.rstrip('/')}/{table}"))


def schedule_tables_load(spark: SparkSession, root: str, out_root: str | None = None) -> DataFrame:
    """Store every declared schedule table by day and hour, and report what each feed's snapshot of a day holds of it.

    The tables go below ``out_root``, by default a folder of this job and source below the shared checkpoint folder.
    A table that a readable schedule lacks is reported with no records.
    """
    folder = out_root or resumed_folder(spark, "schedule_tables", table_path(root, "binary_envelopes"))
    envelopes = read_table(spark, root, "binary_envelopes").where(F.col("config.feed_type") == SCHEDULE)
    opened = materialize(opened_envelopes(envelopes, open_schedule), "opened-schedules")
    store_schedule_tables(opened, folder)
    snapshots = materialize(opened.where("record IS NULL AND error IS NULL").select("b64_url", "dt").distinct(), "schedule-days")
    discard(opened)
    held = None
    for table in SCHEDULE_TABLES:
        found = (
            read_schedule_table(spark, folder, table)
            .groupBy(strip_jsonl_suffix("file_name").alias("b64_url"), "dt")
            .agg(F.count(F.lit(1)).alias("records"),
                 F.array_sort(F.array_distinct(F.flatten(F.collect_set(F.json_object_keys("record"))))).alias("fields"))
            .withColumn("table", F.lit(table)))
        held = found if held is None else held.unionByName(found)
    expected = snapshots.withColumn("table", F.explode(F.array(*map(F.lit, SCHEDULE_TABLES))))
    return expected.join(held, ["table", "b64_url", "dt"], "left").select(
        "table", "b64_url", "dt", F.coalesce("records", F.lit(0)).cast("long").alias("records"),
        F.coalesce("fields", F.array().cast("array<string>")).alias("fields"))


def schedule_contents(envelopes: DataFrame) -> DataFrame:
    """For each fetched schedule that can be read: feed, time, file, the content's hash, and its members' digests by name."""
    fetched = decoded_envelopes(envelopes.where((F.col("config.feed_type") == SCHEDULE) & (F.col("response_code") == 200)))
    fetched = fetched.where(F.col("body").isNotNull()).select(F.col("base64url").alias("b64_url"), "ts", "file_path", "body")
    passed_on = ["b64_url", "ts", "file_path"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            readable, hashes, members = [], [], []
            for i, body in enumerate(batch.column("body")):
                try:
                    schedule = Schedule(body.as_py())
                except ValueError:
                    continue
                readable.append(i)
                hashes.append(schedule.digest)
                members.append(list(schedule.members.items()))
            kept = batch.select(passed_on).take(pa.array(readable, pa.int64()))
            yield pa.RecordBatch.from_arrays([*kept.columns, pa.array(hashes, pa.string()), pa.array(members, pa.map_(pa.string(), pa.string()))],
                                             names=[*passed_on, "content_hash", "members"])

    return fetched.mapInArrow(run, "b64_url string, ts timestamp, file_path string, content_hash string, members map<string, string>")


def content_versions(contents: DataFrame) -> DataFrame:
    """One row per feed and content: when it was fetched, and the members that differ from the content first seen before it."""
    versions = contents.groupBy("b64_url", "content_hash").agg(
        F.min("ts").alias("first_seen"), F.max("ts").alias("last_seen"), F.count(F.lit(1)).alias("fetches"),
        F.min_by("members", F.struct("ts", "file_path")).alias("members"))
    before = F.lag("members").over(Window.partitionBy("b64_url").orderBy("first_seen", "content_hash"))
    names = F.array_union(F.map_keys("members"), F.map_keys("before"))
    changed = F.filter(names, lambda name: ~F.try_element_at("members", name).eqNullSafe(F.try_element_at("before", name)))
    return versions.withColumn("before", before).select(
        "b64_url", "content_hash", "first_seen", "last_seen", "fetches", F.array_sort(changed).alias("changed_members"))


def schedule_archive_versions(spark: SparkSession, root: str) -> DataFrame:
    """Every schedule content that each feed has published, with the member files that it changed."""
    return content_versions(schedule_contents(read_table(spark, root, "binary_envelopes")))
