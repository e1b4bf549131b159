"""The compact copy of the raw archive: whole, few files, and up to date after more fetches."""

import glob

from pyspark.sql import functions as F

from headway.plans import compaction


def test_compaction_goes_on_where_it_stopped(spark, odd_root, tmp_path):
    fetches = spark.read.parquet(f"{odd_root}/fetch_envelopes.parquet").unionByName(
        spark.read.parquet(f"{odd_root}/binary_envelopes.parquet"), allowMissingColumns=True)
    folder = str(tmp_path / "copy")
    days = fetches.select("config.feed_type", "dt").distinct().count()
    compaction.compact(fetches.where(F.crc32("file_path") % 3 == 0), folder)
    copy = compaction.compact(fetches, folder)
    assert sorted(map(repr, copy.select(fetches.columns).collect())) == sorted(map(repr, fetches.collect()))
    files = set(glob.glob(f"{folder}/*/*/*.parquet"))
    assert len(files) == days
    compaction.compact(fetches, folder)
    assert set(glob.glob(f"{folder}/*/*/*.parquet")) == files  # nothing new, nothing written
    assert compaction.copy_problems(fetches, copy).isEmpty()


def test_reports_what_a_copy_gets_wrong(spark, odd_root):
    fetches = spark.read.parquet(f"{odd_root}/fetch_envelopes.parquet")
    lost, twice, other, new = (r.file_path for r in fetches.select("file_path").distinct().orderBy("file_path").limit(4).collect())
    path = F.col("file_path")
    copy = compaction.placed(fetches.where(path != lost).withColumn("contents", F.when(path == other, "x").otherwise(F.col("contents")))
                             .unionByName(fetches.where(path == twice)))
    found = compaction.copy_problems(fetches.where(path != new), copy).collect()
    assert {tuple(r) for r in found} == {(lost, "missing"), (twice, "repeated"), (other, "altered"), (new, "unknown")}


def test_report_comes_from_the_copy(spark, odd_root, tmp_path):
    found = compaction.archive_compaction(spark, odd_root, str(tmp_path)).collect()
    total = sum(spark.read.parquet(f"{odd_root}/{t}.parquet").count() for t in ("fetch_envelopes", "binary_envelopes"))
    assert sum(r.fetches for r in found) == total and all(r.distinct_bodies <= r.fetches for r in found)
    assert spark.read.parquet(f"{tmp_path}/problems").isEmpty()
