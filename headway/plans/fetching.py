"""The fetch plan: what one collection tick requests.

Each catalogue feed is fetched once per value of its page parameter (feeds
without pages once). The request URL carries the non-secret query values and the
page parameter, form-encoded; secret values never leave the catalogue.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from headway.functions.encoding import b64_urlsafe
from headway.sources.tables import read_table


def form_encode(c: Column) -> Column:
    """``application/x-www-form-urlencoded`` text: spaces as ``+``; ``~`` kept, ``*`` escaped."""
    return F.replace(F.replace(F.url_encode(c), F.lit("*"), F.lit("%2A")), F.lit("%7E"), F.lit("~"))


def _pair(key: Column, value: Column) -> Column:
    return F.concat(form_encode(key), F.lit("="), form_encode(value))


def expand_fetch_plan(feed_catalog: DataFrame, feed_types: Iterable[str] | None = None) -> DataFrame:
    """One row per feed and page value, with the URL that fetch requests."""
    cat = feed_catalog
    if feed_types is not None:
        cat = cat.filter(F.col("feed_type").isin(list(feed_types)))
    checked = cat.select(
        "name", "feed_type", "url", "query",
        F.when(F.size("pages") > 1, F.raise_error(F.concat(F.lit("feed has more than one page key: "), F.col("name"))))
        .otherwise(F.try_element_at("pages", F.lit(1))).alias("_page"),
    )
    rows = checked.select(
        "name", "feed_type", "url", "query",
        F.col("_page.key").alias("page_key"),
        F.explode_outer("_page.values").alias("page_value"),
    )
    plain = F.filter("query", lambda kv: kv["value"].isNotNull())
    query_parts = F.transform(plain, lambda kv: _pair(kv["key"], kv["value"]))
    page_part = F.when(F.col("page_key").isNotNull() & F.col("page_value").isNotNull(),
                       F.array(_pair(F.col("page_key"), F.col("page_value"))))
    no_parts = F.array().cast("array<string>")
    request_url = _with_query(F.col("url"), F.concat(query_parts, F.coalesce(page_part, no_parts)))
    base_url = _with_query(F.col("url"), query_parts)
    return rows.select("name", "feed_type", "url", "page_key", "page_value", request_url.alias("request_url"),
                       base_url.alias("_base_url"))


def _with_query(url: Column, parts: Column) -> Column:
    joiner = F.when(url.contains("?"), F.lit("&")).otherwise(F.lit("?"))
    return F.when(F.size(parts) == 0, url).otherwise(F.concat(url, joiner, F.array_join(parts, "&")))


def _iso_utc(ts: Column) -> Column:
    return F.concat(F.date_format(ts, "yyyy-MM-dd'T'HH:mm:ss"), F.lit("+00:00"))


def archive_paths(plan: DataFrame, ts: Column) -> DataFrame:
    """The raw-archive object name each planned fetch is stored under at tick ``ts`` (UTC).

    ``feed_type/dt=<date>/hour=<hour>/ts=<tick>/base64url=<key>/<file key>.json``: the
    folder key is the URL-safe base64 of the URL with its non-secret query, the
    file key that of the full request URL, so the pages of one feed share a folder.
    """
    hour = F.date_trunc("hour", ts)
    return plan.select(
        "*",
        F.concat(
            F.col("feed_type"), F.lit("/dt="), F.date_format(ts, "yyyy-MM-dd"),
            F.lit("/hour="), _iso_utc(hour), F.lit("/ts="), _iso_utc(ts),
            F.lit("/base64url="), b64_urlsafe(F.col("_base_url")),
            F.lit("/"), b64_urlsafe(F.col("request_url")), F.lit(".json"),
        ).alias("object_name"),
    )


def fetch_plan(spark: SparkSession, root: str, feed_types: Iterable[str] | None = None) -> DataFrame:
    """Every fetch one tick makes for the chosen feed types (default all)."""
    return expand_fetch_plan(read_table(spark, root, "feed_catalog"), feed_types).drop("_base_url")
