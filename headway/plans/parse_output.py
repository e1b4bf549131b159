"""What the hourly parse jobs write, and how it is read back.

Below its folder a job keeps up to four outputs as JSON lines:

* ``records``: compressed, one file per table, hour and feed key;
* ``outcomes``: one row per envelope;
* ``dead_letter``: the outcomes of envelopes that failed;
* ``quarantine``: envelopes that break the envelope rules.

A run replaces the partitions that it has rows for. What an earlier run left in others, such as dead letters of an hour
that no longer has any, stays in storage; readers pass over it, as each hour's outcomes name the run that counts.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

RECORD_PARTITIONS = ["table", "dt", "hour", "b64_url"]
OTHER_PARTITIONS = ["feed_type", "dt", "hour"]
OUTCOME_SCHEMA = ("file_path string, feed_type string, url string, ts timestamp, dt date, response_code int, content_md5 string, "
                  "success boolean, error string, unknown_members array<string>, hour timestamp, run string")
OUTPUT_SCHEMAS = {
    "records": "`table` string, dt date, hour timestamp, b64_url string, feed_type string, file_path string, line_number int, "
               "entity_id string, header_ts timestamp, record string, run string",
    "outcomes": OUTCOME_SCHEMA,
    "dead_letter": OUTCOME_SCHEMA,
    "quarantine": "file_path string, feed_type string, dt date, hour timestamp, reason string, run string",
}


def write_partitioned(df: DataFrame, path: str, partitions: list[str], compression: str | None = None) -> None:
    """Replace exactly the partitions present in ``df`` below ``path`` (dynamic overwrite), each by one file."""
    w = df.repartition(*partitions).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
    if compression:
        w = w.option("compression", compression)
    w.partitionBy(*partitions).json(path)


def write_parsed(out_root: str, records: DataFrame, outcomes: DataFrame, rejected: DataFrame | None = None) -> str:
    """Write one run's outputs below ``out_root`` and return the run's name.

    ``records`` have the columns of the records output and ``outcomes`` those of the outcomes output, as far as the job has them.
    """
    name, out = uuid.uuid4().hex, out_root.rstrip("/")
    run = F.lit(name).alias("run")
    write_partitioned(records.select("*", run), f"{out}/records", RECORD_PARTITIONS, "gzip")
    write_partitioned(outcomes.where("NOT success").select("*", run), f"{out}/dead_letter", OTHER_PARTITIONS)
    if rejected is not None:
        write_partitioned(rejected.select("*", run), f"{out}/quarantine", OTHER_PARTITIONS)
    # Last, as every envelope has an outcome: from here on the new run's rows count for these hours.
    write_partitioned(outcomes.select("*", run), f"{out}/outcomes", OTHER_PARTITIONS)
    return name


def read_parsed(spark: SparkSession, out_root: str, output: str, run: str | None = None) -> DataFrame:
    """One output as the last complete run of each feed type and hour left it, or as the named ``run`` did."""
    out = out_root.rstrip("/")
    stored = {name: spark.read.schema(OUTPUT_SCHEMAS[name]).json(f"{out}/{name}") for name in {output, "outcomes"}}
    if run is not None:
        return stored[output].where(F.col("run") == run).drop("run")
    runs = stored["outcomes"].select(*OTHER_PARTITIONS, "run").distinct()
    return stored[output].join(runs, [*OTHER_PARTITIONS, "run"], "left_semi").drop("run")
