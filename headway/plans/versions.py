"""Schedule feed versions: one row per distinct schedule content and feed.

A schedule feed is fetched daily; identical content gives the same hash on
several days. A version is valid from its first sighting until the next
version's first sighting of the same URL, and the newest version until its own
last sighting. The grouping is a partial aggregate over the outcome log (one row
per version and map task reaches the shuffle), and the closing ``lead`` runs per
feed URL over versions only, never over outcome rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from headway.functions.encoding import b64_standard, urlsafe_key
from headway.sources.tables import read_table

SCHEDULE_FEED_TYPE = "gtfs_schedule"


def feed_versions(parse_outcomes: DataFrame) -> DataFrame:
    rows = parse_outcomes.filter(F.col("feed_type") == SCHEDULE_FEED_TYPE).select(
        F.to_timestamp_ntz(F.get_json_object("file", "$.ts"), F.lit("yyyy-MM-dd'T'HH:mm:ss'Z'")).alias("ts"),
        F.get_json_object("file", "$.config.url").alias("feed_url"),
        F.get_json_object("file", "$.config.name").alias("feed_name"),
        F.get_json_object("metadata", "$.hash").alias("content_hash"),
    )
    groups = rows.groupBy("content_hash", "feed_url", "feed_name").agg(
        F.min("ts").alias("valid_from"), F.max("ts").alias("_last_seen")
    )
    w = Window.partitionBy("feed_url").orderBy("valid_from", "content_hash", "feed_name")
    return groups.select(
        "content_hash",
        "feed_url",
        "feed_name",
        "valid_from",
        F.coalesce(F.lead("valid_from").over(w), F.col("_last_seen")).alias("valid_to"),
        b64_standard("feed_url").alias("b64_url"),
    )


def schedule_feed_versions(spark: SparkSession, root: str) -> DataFrame:
    """Feed-version dimension over the schedule parse outcomes."""
    return feed_versions(read_table(spark, root, "parse_outcomes"))


def join_key(b64: F.Column | str) -> F.Column:
    """Alphabet- and padding-independent form of a base64 feed key, for joins."""
    return F.rtrim(urlsafe_key(b64), F.lit("="))


def versions_with_snapshot(versions: DataFrame) -> DataFrame:
    """Versions with the join key and the snapshot date whose files belong to them."""
    return versions.select(
        "*",
        join_key("b64_url").alias("_fkey"),
        F.to_date("valid_from").alias("_snapshot_dt"),
    )
