"""Shared plumbing of the streaming jobs: stream sources, batch sinks, run to completion."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from headway.session import resumed_folder


def file_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Parquet files under ``path`` as a stream, with the schema of the files already there.

    ``path`` is normally a folder that new files land in. A table stored as one
    file is streamed from its folder, restricted to that file's name.
    """
    existing = spark.read.parquet(path)
    reader = spark.readStream.schema(existing.schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    files = existing.inputFiles()
    clean = path.rstrip("/")
    if len(files) == 1 and files[0].rstrip("/").endswith(clean.lstrip("/")) and "/" in clean:
        folder, name = clean.rsplit("/", 1)
        return reader.option("pathGlobFilter", name).parquet(folder)
    return reader.parquet(path)


def source_folder(spark: SparkSession, job: str, path: str) -> str:
    """The folder where runs of ``job`` on the source at ``path`` go on from one another.

    A folder that new files land in is one source for good. A table stored as a single file is a new source once it is rewritten,
    as its old rows no longer count.
    """
    location = spark._jvm.org.apache.hadoop.fs.Path(path)
    status = location.getFileSystem(spark._jsc.hadoopConfiguration()).getFileStatus(location)
    version = "" if status.isDirectory() else f"#{status.getLen()}#{status.getModificationTime()}"
    return resumed_folder(spark, job, path + version)


def write_batch(df: DataFrame, path: str, batch_id: int, partitions: list[str], fmt: str = "parquet",
                compression: str | None = None) -> None:
    """Write one micro-batch under ``batch_id=<id>``, replacing an earlier attempt of that batch."""
    out = df.withColumn("batch_id", F.lit(batch_id))
    w = out.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
    if compression:
        w = w.option("compression", compression)
    w.partitionBy(*partitions, "batch_id").format(fmt).save(path)


def run_available(query_builder, checkpoint: str):
    """Start a stream, process everything available now, and wait for it to finish."""
    q = query_builder.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    q.awaitTermination()
    return q
