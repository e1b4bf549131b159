"""File manifests built from the object listing of the archive buckets.

Raw objects are named ``feed_type/dt=/hour=/ts=/base64url=<key>/<file key>.json``;
parsed objects ``table/dt=/hour=/<key>.jsonl.gz``. The manifests decode these names
into typed columns; every later archive report is an aggregate over them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from headway.functions.encoding import b64url_decode
from headway.functions.text import environment_of_bucket
from headway.sources.tables import read_table

# Top-level folders of the parsed buckets that hold no parsed tables.
PARSED_STRAY_PREFIXES = ("dagster/", "raw_files_list/", "parsed_and_grouped_files/")


def path_values(name: Column, suffix: str, *keys: str) -> Column:
    """What a name ``<table>/<key>=<value>/.../<file><suffix>`` holds: the table, each key's value, the file.

    NULL for a name of another shape, or with an empty part.
    """
    parts = F.split(name.substr(F.lit(1), F.length(name) - len(suffix)), "/")
    values = [F.get(parts, F.lit(0))]
    for place, key in enumerate(keys, 1):
        part = F.get(parts, F.lit(place))
        values.append(F.when(part.startswith(f"{key}="), F.substr(part, F.lit(len(key) + 2))))
    values.append(F.get(parts, F.lit(len(keys) + 1)))
    fits = name.endswith(suffix) & (F.size(parts) == len(values))
    for value in values:
        fits = fits & F.coalesce(value != "", F.lit(False))
    return F.when(fits, F.array(*values))


def raw_manifest(objects: DataFrame, extra: tuple[str, ...] = ()) -> DataFrame:
    """Raw-file manifest from a bucket listing (``bucket``, ``object_name``, ...).

    Keeps objects of buckets whose name contains ``raw`` and names ending ``.json``.
    Names off the layout give NULL fields instead of failing the job. ``extra``
    listing columns are passed through unchanged.
    """
    name = F.col("object_name")
    values = F.col("_values")
    return (
        objects.filter(F.col("bucket").contains("raw") & name.endswith(".json"))
        .withColumn("_values", path_values(name, ".json", "dt", "hour", "ts", "base64url"))
        .select(
            "generation",
            environment_of_bucket("bucket").alias("environment"),
            values[0].alias("feed_type"),
            values[3].try_cast("timestamp").alias("timestamp"),
            F.when(values.isNotNull(), b64url_decode(values[4])).alias("feed_url"),
            F.col("size_bytes").alias("file_size_bytes"),
            F.col("updated").alias("created_time"),
            *extra,
        )
    )


def parsed_manifest(objects: DataFrame, extra: tuple[str, ...] = ()) -> DataFrame:
    """Parsed-file manifest from a bucket listing.

    Keeps buckets whose name contains ``parsed`` and skips stray top-level folders.
    ``file_type`` is ``outcomes`` for outcome tables, ``data`` for other
    ``.jsonl.gz`` files and ``other`` for anything else.
    """
    name = F.col("object_name")
    table_name = F.split(name, "/").getItem(0)
    file_name = F.element_at(F.split(name, "/"), -1)
    stray = None
    for prefix in PARSED_STRAY_PREFIXES:
        cond = name.startswith(prefix)
        stray = cond if stray is None else (stray | cond)
    return (
        objects.filter(F.col("bucket").contains("parsed") & ~stray)
        .select(
            "generation",
            environment_of_bucket("bucket").alias("environment"),
            table_name.alias("table_name"),
            F.regexp_extract(name, r"(^|/)dt=([^/]+)/", 2).try_cast("date").alias("date"),
            F.regexp_extract(name, r"(^|/)hour=([^/]+)/", 2).try_cast("timestamp").alias("hour"),
            b64url_decode(F.regexp_replace(file_name, r"\.jsonl\.gz$", "")).alias("feed_url"),
            name.alias("file_path"),
            F.col("size_bytes").alias("file_size_bytes"),
            F.col("updated").alias("created_time"),
            F.when(table_name.rlike(r"__(parse_)?outcomes$"), F.lit("outcomes"))
            .when(name.endswith(".jsonl.gz"), F.lit("data"))
            .otherwise(F.lit("other"))
            .alias("file_type"),
            *extra,
        )
    )


def _objects(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "bucket_objects").select(
        "generation", "bucket", "object_name", "size_bytes", "updated"
    )


def raw_object_manifest(spark: SparkSession, root: str) -> DataFrame:
    """Raw-file manifest of the archive's raw buckets."""
    return raw_manifest(_objects(spark, root))


def parsed_object_manifest(spark: SparkSession, root: str) -> DataFrame:
    """Parsed-file manifest of the archive's parsed buckets."""
    return parsed_manifest(_objects(spark, root))
