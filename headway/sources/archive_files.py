"""The archive as files: list a bucket folder, write envelopes in the raw layout.

:func:`list_objects` turns a folder tree into the object listing the manifest
and coverage jobs read (``bucket_objects`` columns). It uses the ``binaryFile``
source selecting only path, length and modification time, so file contents are
never read, and the listing runs as a distributed Spark job.

:func:`write_raw_archive` writes fetch envelopes under
``feed_type/dt=/hour=/`` partitions as JSON lines, the layout the parse jobs
read back.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def list_objects(spark: SparkSession, folder: str, bucket: str) -> DataFrame:
    """Every file below ``folder`` as (generation, bucket, object_name, size_bytes, updated).

    ``object_name`` is the path relative to ``folder``; ``generation`` is a 64-bit
    hash of bucket and name, standing in for the store's object generation.
    """
    root = folder.rstrip("/")
    files = (
        spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(root)
        .select("path", "length", "modificationTime")
    )
    name = F.regexp_extract("path", re.escape(root.lstrip("/")) + "/(.*)$", 1)
    return files.select(
        F.xxhash64(F.lit(bucket), name).alias("generation"),
        F.lit(bucket).alias("bucket"),
        name.alias("object_name"),
        F.col("length").alias("size_bytes"),
        F.col("modificationTime").alias("updated"),
    )


def write_raw_archive(envelopes: DataFrame, folder: str) -> None:
    """Write envelopes as JSON lines under ``<folder>/<feed_type>/dt=/hour=/``.

    ``dt`` and ``hour`` are recomputed from ``ts`` in UTC. Each (feed type, hour)
    partition is replaced when written again, so re-running an hour does not
    duplicate it.
    """
    out = envelopes.select(
        "*",
        F.col("config.feed_type").alias("feed_type"),
    ).withColumn("dt", F.to_date("ts")).withColumn(
        "hour", F.date_format(F.date_trunc("hour", "ts"), "yyyy-MM-dd'T'HH:mm:ss'Z'")
    )
    (
        out.repartition("feed_type", "dt", "hour")
        .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
        .partitionBy("feed_type", "dt", "hour").json(folder.rstrip("/"))
    )


ENVELOPE_SCHEMA = (
    "file_path STRING, ts TIMESTAMP, config STRUCT<name: STRING, url: STRING, feed_type: STRING, agency: STRING>, "
    "page ARRAY<STRUCT<key: STRING, value: STRING>>, response_code INT, "
    "response_headers MAP<STRING, STRING>, contents STRING, exception STRING, base64url STRING"
)


def read_raw_archive(spark: SparkSession, folder: str, feed_type: str | None = None) -> DataFrame:
    """Envelopes written by :func:`write_raw_archive`, with an explicit schema.

    Filtering on ``feed_type``, ``dt`` or ``hour`` prunes partitions before any file is read.
    """
    df = (
        spark.read.schema(ENVELOPE_SCHEMA + ", feed_type STRING, dt DATE, hour STRING")
        .json(folder.rstrip("/"))
    )
    if feed_type is not None:
        df = df.filter(F.col("feed_type") == feed_type)
    return df.withColumn("hour", F.to_timestamp("hour", "yyyy-MM-dd'T'HH:mm:ss'Z'"))
