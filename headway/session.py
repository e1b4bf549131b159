"""Spark session defaults for the library.

All jobs assume the session time zone is UTC (archive timestamps are UTC
instants; local transit time is computed explicitly with a named zone) and ANSI
mode on, so bad casts fail loudly unless a ``try_`` function is used on purpose.
"""

from __future__ import annotations

import hashlib
import uuid
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, SparkSession

DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.ansi.enabled": "true",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(
    master: str | None = None,
    app_name: str = "headway",
    shuffle_partitions: int | None = None,
    conf: dict[str, str] | None = None,
) -> SparkSession:
    """Create (or reuse) a session with the library defaults applied."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    settings = dict(DEFAULT_CONF)
    if shuffle_partitions is not None:
        settings["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    settings.update(conf or {})
    for key, value in settings.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for stored intermediates and streaming state.

    This is the folder that ``spark.checkpoint.dir`` names. A session that names
    none uses a folder in its warehouse, which the whole cluster shares as well;
    a lost executor therefore never takes stored data with it.
    """
    named = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    return (named or f"{spark.conf.get('spark.sql.warehouse.dir').rstrip('/')}/_headway").rstrip("/")


def resumed_folder(spark: SparkSession, job: str, source: str) -> str:
    """The folder below the shared checkpoint folder where every run of ``job`` on ``source`` goes on."""
    return f"{checkpoint_root(spark)}/{job}/{hashlib.sha256(source.encode()).hexdigest()[:32]}"


def job_folder(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` below the shared checkpoint folder."""
    return f"{checkpoint_root(spark)}/{job}/{uuid.uuid4().hex}"


def spread(df: DataFrame, *keys: str) -> DataFrame:
    """``df`` with equal ``keys`` together, in as many parts as the session shuffles into.

    Spark merges small parts by their compressed size. Reports repeat their feed and vehicle and compress well, so
    a task that sorts or groups merged parts would hold far more than that size says. These parts are not merged.
    """
    return df.repartition(int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), *keys)


# Where this process has written the tables that ``materialize`` returned.
_written: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()


def materialize(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as a Parquet table in a fresh folder below the shared checkpoint folder and read it back.

    Used where one intermediate result feeds several branches of a job: the
    branches then start from stored files instead of each recomputing the
    intermediate, and the stored copy survives the loss of any executor.
    """
    spark = df.sparkSession
    path = job_folder(spark, name)
    df.write.parquet(path)
    stored = spark.read.parquet(path)
    _written[stored] = path
    return stored


def discard(*stored: DataFrame) -> None:
    """Delete the files of tables that ``materialize`` returned, once nothing reads them any more."""
    for df in stored:
        folder = df.sparkSession._jvm.org.apache.hadoop.fs.Path(_written.pop(df))
        folder.getFileSystem(df.sparkSession._jsc.hadoopConfiguration()).delete(folder, True)
