"""Incremental hourly parse: new raw envelopes in, records and outcomes out.

Each micro-batch validates and parses the envelopes that arrived, writes their
records (gzip JSON lines per table, hour and feed key) and one outcome per
envelope. Outcomes of an envelope processed again (a replayed batch, or a file
delivered twice) replace the earlier ones when read: :func:`read_outcomes` keeps
the newest batch's row per envelope, so the log never holds an envelope twice, and
:func:`read_records` the records that belong to it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from headway.plans import parsing
from headway.plans.parse_output import OUTPUT_SCHEMAS, RECORD_PARTITIONS
from headway.sources.tables import table_path
from headway.streaming.runner import file_stream, run_available, source_folder, write_batch

OUTCOME_COLUMNS = ("file_path", "feed_type", "url", "ts", "dt", "response_code", "content_md5", "success", "error")


def parse_batch(batch: DataFrame, batch_id: int, out: str) -> None:
    valid, rejected = parsing.split_envelopes(batch)
    outcomes = parsing.outcome_rows(batch, "hour")
    records = parsing.vendor_records(valid).select(*parsing.RECORD_COLUMNS).repartition(*RECORD_PARTITIONS)
    write_batch(records, f"{out}/records", batch_id, RECORD_PARTITIONS, fmt="json", compression="gzip")
    write_batch(outcomes, f"{out}/outcomes", batch_id, ["feed_type", "dt", "hour"])
    write_batch(rejected.select("file_path", F.col("config.feed_type").alias("feed_type"), "dt", "hour", "reason"),
                f"{out}/quarantine", batch_id, ["feed_type", "dt", "hour"])


def start_parse_stream(spark: SparkSession, source: str, out: str, max_files_per_trigger: int | None = None):
    """Process every envelope file under ``source`` not yet processed; returns when done."""
    stream = file_stream(spark, source, max_files_per_trigger)
    builder = stream.writeStream.foreachBatch(lambda df, bid: parse_batch(df, bid, out))
    return run_available(builder, f"{out}/_checkpoint")


def read_outcomes(spark: SparkSession, out: str) -> DataFrame:
    """The outcome log: one row per envelope, from the newest batch that processed it."""
    df = spark.read.parquet(f"{out}/outcomes")
    w = Window.partitionBy("file_path").orderBy(F.col("batch_id").desc())
    return df.withColumn("_n", F.row_number().over(w)).filter("_n = 1").select(*OUTCOME_COLUMNS)


def read_records(spark: SparkSession, out: str) -> DataFrame:
    """The parsed records, for each envelope from the newest batch that processed it."""
    newest = spark.read.parquet(f"{out}/outcomes").groupBy("file_path").agg(F.max("batch_id").cast("long").alias("batch_id"))
    stored = spark.read.schema(f"{OUTPUT_SCHEMAS['records']}, batch_id long").json(f"{out}/records")
    return stored.join(newest, ["file_path", "batch_id"], "left_semi").select(*parsing.RECORD_COLUMNS)


def hourly_parse_stream(spark: SparkSession, root: str) -> DataFrame:
    """Parse the envelopes that arrived since the last call and return the whole outcome log."""
    source = table_path(root, "fetch_envelopes")
    out = source_folder(spark, "hourly_parse_stream", source)
    start_parse_stream(spark, source, out)
    return read_outcomes(spark, out)
