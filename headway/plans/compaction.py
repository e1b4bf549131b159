"""Compaction of the raw archive: many files of one fetch each become few large ones.

The copy is partitioned by feed type and day. A run compares the archive with the copy partition by partition, through a
fingerprint of their rows, and rewrites only partitions that differ. It can be repeated at any time, also after
more fetches have arrived or a run was broken off.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from headway.session import discard, materialize, resumed_folder
from headway.sources.tables import read_table, table_path

# A partition gets another file for every so many characters of fetched bodies.
FILE_CHARACTERS = 512 << 20
PARTITIONS = ["feed", "day"]
SIZES = ["n", "total"]


def placed(fetches: DataFrame) -> DataFrame:
    """Fetches with the partition that each belongs to: a feed type, with a mark in front so that none is empty, and a day."""
    feed = F.coalesce(F.concat(F.lit("type="), F.col("config.feed_type")), F.lit("none"))
    return fetches.withColumns({"feed": feed, "day": F.date_format("dt", "yyyy-MM-dd")})


def hashed(fetches: DataFrame) -> DataFrame:
    """Each fetch's partition, file path and a hash over all of its columns."""
    columns = sorted(set(fetches.columns) - set(PARTITIONS))
    return fetches.select(*PARTITIONS, "file_path", F.xxhash64(F.to_json(F.struct(*columns))).alias("hash"),
                          F.coalesce(F.length("contents"), F.lit(0)).alias("characters"))


def fingerprints(fetches: DataFrame) -> DataFrame:
    return hashed(fetches).groupBy(*PARTITIONS).agg(
        F.count(F.lit(1)).alias("n"), F.sum(F.col("hash").cast("decimal(38,0)")).alias("total"), F.sum("characters").alias("characters"))


def compact(fetches: DataFrame, folder: str) -> DataFrame:
    """Bring the compact copy below ``folder`` up to date with ``fetches`` and return it."""
    spark = fetches.sparkSession
    archive = placed(fetches)
    # An empty table makes sure that there is a copy to read.
    archive.limit(0).write.mode("append").partitionBy(*PARTITIONS).parquet(folder)
    stored = spark.read.schema(archive.schema).parquet(folder)
    same = fingerprints(stored).select(*PARTITIONS, *SIZES)
    # Stored, so that nothing reads the copy any more while it is written.
    changed = materialize(fingerprints(archive).join(same, [*PARTITIONS, *SIZES], "left_anti").select(
        *PARTITIONS, F.ceil((F.col("characters") + 1) / FILE_CHARACTERS).alias("files")), "changed-days")
    (archive.join(changed, PARTITIONS).withColumn("file", F.pmod(F.xxhash64("file_path"), F.col("files")))
     .repartition(*PARTITIONS, "file").drop("file", "files")
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(*PARTITIONS).parquet(folder))
    discard(changed)
    return spark.read.schema(archive.schema).parquet(folder)


def copy_problems(fetches: DataFrame, copy: DataFrame) -> DataFrame:
    """Fetches that a copy lacks, repeats, has altered or has beyond the archive: ``file_path`` and ``problem``."""
    sides = [hashed(side).select("file_path", "hash", F.lit(sign).alias("side")) for side, sign in ((placed(fetches), 1), (copy, -1))]
    n = {sign: F.count_if(F.col("side") == sign) for sign in (1, -1)}
    total = F.sum(F.col("hash").cast("decimal(38,0)") * F.col("side"))
    problem = (F.when(n[1] > n[-1], F.lit("missing")).when(n[1] == 0, F.lit("unknown")).when(n[1] < n[-1], F.lit("repeated"))
               .when(total != 0, F.lit("altered")))
    return reduce(DataFrame.unionByName, sides).groupBy("file_path").agg(problem.alias("problem")).where("problem IS NOT NULL")


def archive_contents(fetches: DataFrame) -> DataFrame:
    """Per feed type and day: fetches, failed ones, characters of their bodies and distinct bodies."""
    failed = F.col("exception").isNotNull() | F.col("response_code").isNull() | (F.col("response_code") != 200)
    return fetches.groupBy(F.col("config.feed_type").alias("feed_type"), "dt").agg(
        F.count(F.lit(1)).alias("fetches"), F.count_if(failed).alias("failed_fetches"),
        F.coalesce(F.sum(F.length("contents")), F.lit(0)).cast("long").alias("body_chars"),
        F.countDistinct(F.sha2("contents", 256)).alias("distinct_bodies"))


def archive_compaction(spark: SparkSession, root: str, out_root: str | None = None) -> DataFrame:
    """Compact the raw archive, check the copy against it, and report what the copy holds.

    Below ``out_root``, by default a folder of this job and source below the shared checkpoint folder, ``fetches`` is the
    copy and ``problems`` lists the fetches that it doesn't hold exactly once and unchanged.
    """
    out = out_root or resumed_folder(spark, "archive_compaction", table_path(root, "fetch_envelopes"))
    fetches = read_table(spark, root, "fetch_envelopes").unionByName(read_table(spark, root, "binary_envelopes"), allowMissingColumns=True)
    copy = compact(fetches, f"{out}/fetches")
    copy_problems(fetches, copy).write.mode("overwrite").parquet(f"{out}/problems")
    return archive_contents(copy)
