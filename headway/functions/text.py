"""Text helpers: regex extraction with SQL-null semantics, bucket-name rules,
feed-type prefixes of table names."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def extract_or_null(c: Column | str, pattern: str, group: int = 1) -> Column:
    """``regexp_extract`` that yields NULL (not ``''``) when the pattern does not match."""
    col = _col(c)
    return F.when(col.rlike(pattern), F.regexp_extract(col, pattern, group))


def environment_of_bucket(bucket: Column | str) -> Column:
    """``'test'`` for bucket names containing ``test``, else ``'prod'``."""
    return F.when(F.lower(_col(bucket)).contains("test"), F.lit("test")).otherwise(F.lit("prod"))


def environment_of_bucket_strict(bucket: Column | str) -> Column:
    """``test`` / ``prod`` from the bucket name, ``unknown`` when it names neither."""
    b = F.lower(_col(bucket))
    return (
        F.when(b.contains("test"), F.lit("test"))
        .when(b.contains("prod"), F.lit("prod"))
        .otherwise(F.lit("unknown"))
    )


def bucket_type_of_bucket(bucket: Column | str) -> Column:
    """``parsed`` for bucket names containing ``parsed``, else ``raw``."""
    return F.when(F.lower(_col(bucket)).contains("parsed"), F.lit("parsed")).otherwise(F.lit("raw"))


def feed_type_candidates(table_name: Column | str) -> Column:
    """Every feed type a parsed table can belong to.

    A table ``t`` belongs to feed type ``f`` when ``t = f`` or ``t`` starts with
    ``f || '__'``. The candidates are therefore ``t`` itself and every prefix of
    ``t`` that ends right before an occurrence of ``__`` (overlapping occurrences
    included). Exploding this array turns the prefix rule into an equi-join key.
    """
    t = _col(table_name)
    positions = F.sequence(F.lit(1), F.greatest(F.length(t) - 1, F.lit(1)))
    prefixes = F.transform(
        positions,
        lambda i: F.when(
            (F.length(t) >= 2) & (F.substring(t, i, 2) == F.lit("__")) & (i > 1),
            F.substring(t, F.lit(1), i - 1),
        ),
    )
    return F.array_distinct(F.concat(F.array(t), F.filter(prefixes, lambda x: x.isNotNull())))


def outcome_feed_type(table_name: Column | str) -> Column:
    """Feed type of an outcome table: its name without ``__parse_outcomes`` / ``__outcomes``."""
    return F.regexp_replace(_col(table_name), r"__(parse_)?outcomes$", "")
