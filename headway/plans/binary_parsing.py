"""Parse jobs for the binary feeds: zipped schedules and GTFS Realtime messages.

Each envelope is opened by itself in Arrow batches, whole or not at all, and gives its records a few thousand at a time,
so that a task never holds more than one body and one batch. Records and outcomes come
from one pass, which is stored once and feeds the job's outputs.
"""

from __future__ import annotations

import datetime as _dt
import hashlib
from collections.abc import Callable, Iterator
from itertools import islice

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from headway.functions.realtime_messages import compact_json, decode_message
from headway.functions.schedule_archives import Schedule
from headway.plans.parse_output import read_parsed, write_parsed
from headway.plans.parsing import decoded_envelopes, fetch_error, hour_envelopes
from headway.session import discard, materialize, resumed_folder
from headway.sources.tables import read_table, table_path

REALTIME, SCHEDULE = "gtfs_rt__", "gtfs_schedule"
PASSED_ON = ["file_path", "feed_type", "url", "ts", "dt", "hour", "b64_url", "response_code"]
FOUND = ("`table` string, line_number int, entity_id string, header_seconds long, record string, "
         "content_md5 string, error string, unknown_members array<string>")
BATCH_RECORDS = 5000
# Table, line number, entity id, header time in seconds, and record as JSON text.
Record = tuple[str, int, str | None, int | None, str]
# The records of a body, its digest, and the members that have no table.
Opened = tuple[Iterator[Record], str, list[str]]


def open_schedule(body: bytes, feed_type: str) -> Opened:
    schedule = Schedule(body)
    return ((table, line, None, None, record) for table, line, record in schedule.records()), schedule.digest, schedule.unknown


def open_realtime(body: bytes, feed_type: str) -> Opened:
    message = decode_message(body)
    header = message["header"]
    seconds = int(header["timestamp"]) if "timestamp" in header else None
    records = ((feed_type, line, entity["id"], seconds, compact_json({"header": header, "entity": entity}))
               for line, entity in enumerate(message.get("entity", [])))
    return records, hashlib.md5(body).hexdigest(), []


def opened_envelopes(envelopes: DataFrame, open_body: Callable[[bytes, str], Opened]) -> DataFrame:
    """One row per record, and one without a ``record`` for each envelope's outcome."""
    ready = decoded_envelopes(envelopes).withColumnRenamed("base64url", "b64_url").withColumn("fetch_error", fetch_error())
    ready = ready.select(*PASSED_ON, "fetch_error", F.when(F.col("contents").isNotNull(), F.coalesce("body", F.lit(b""))).alias("body"))
    schema = pa.schema([("table", pa.string()), ("line_number", pa.int32()), ("entity_id", pa.string()), ("header_seconds", pa.int64()),
                        ("record", pa.string()), ("content_md5", pa.string()), ("error", pa.string()), ("unknown_members", pa.list_(pa.string()))])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(len(batch)):
                body, feed_type, error = (batch.column(c)[i].as_py() for c in ("body", "feed_type", "fetch_error"))
                records, digest, unknown = iter(()), None if body is None else hashlib.md5(body).hexdigest(), []
                if error is None:
                    try:
                        records, digest, unknown = open_body(body, feed_type)
                    except ValueError as problem:
                        error = str(problem)
                outcome = {"content_md5": digest, "error": error, "unknown_members": unknown}
                rows = [outcome]
                while rows:
                    found = pa.RecordBatch.from_pylist(rows, schema)
                    owner = pa.array([i] * len(rows))
                    yield pa.RecordBatch.from_arrays([batch.column(c).take(owner) for c in PASSED_ON] + found.columns, PASSED_ON + schema.names)
                    rows = [dict(zip(schema.names, record)) for record in islice(records, BATCH_RECORDS)]

    passed_on = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in ready.select(PASSED_ON).schema)
    return ready.mapInArrow(run, f"{passed_on}, {FOUND}")


def parse_binary_hour(envelopes: DataFrame, open_body: Callable[[bytes, str], Opened], out_root: str) -> DataFrame:
    """Parse the envelopes, write records, outcomes and dead letters below ``out_root``, and return the records."""
    spark = envelopes.sparkSession
    opened = materialize(opened_envelopes(envelopes, open_body), "opened-envelopes")
    records = opened.where("record IS NOT NULL").select(
        "table", "dt", "hour", "b64_url", "feed_type", "file_path", "line_number", "entity_id",
        F.timestamp_seconds("header_seconds").alias("header_ts"), "record")
    outcomes = opened.where("record IS NULL").select(
        "file_path", "feed_type", "url", "ts", "dt", "hour", "response_code", "content_md5", F.col("error").isNull().alias("success"), "error",
        "unknown_members")
    run = write_parsed(out_root, records, outcomes)
    discard(opened)
    return read_parsed(spark, out_root, "records", run)


def _envelopes(spark: SparkSession, root: str, chosen: Column, feed_type: str | None, hour: _dt.datetime | None) -> DataFrame:
    return hour_envelopes(read_table(spark, root, "binary_envelopes").where(chosen), feed_type, hour)


def parse_schedule_hour(spark: SparkSession, root: str, hour: _dt.datetime | None = None, out_root: str | None = None) -> DataFrame:
    """The rows of every table in the zipped schedules fetched in one UTC hour (default: all), written and returned.

    An outcome names the members outside the published format; its hash covers all members in their order. The outputs
    go below ``out_root``, by default a folder of this job and source below the shared checkpoint folder.
    """
    out = out_root or resumed_folder(spark, "parse_schedule_hour", table_path(root, "binary_envelopes"))
    envelopes = _envelopes(spark, root, F.col("config.feed_type") == SCHEDULE, None, hour)
    return parse_binary_hour(envelopes, open_schedule, out).select("file_path", "table", "line_number", "dt", "hour", "b64_url", "record")


def parse_realtime_hour(spark: SparkSession, root: str, feed_type: str | None = None, hour: _dt.datetime | None = None,
                        out_root: str | None = None) -> DataFrame:
    """The entities of the realtime messages of one feed type and UTC hour (default: all), written and returned.

    A message that breaks off anywhere gives no records and a failed outcome. For the outputs' folder, see ``parse_schedule_hour``.
    """
    out = out_root or resumed_folder(spark, "parse_realtime_hour", table_path(root, "binary_envelopes"))
    envelopes = _envelopes(spark, root, F.col("config.feed_type").startswith(REALTIME), feed_type, hour)
    return parse_binary_hour(envelopes, open_realtime, out).select(
        "file_path", "line_number", "table", "dt", "hour", "b64_url", "entity_id", "header_ts", "record")
