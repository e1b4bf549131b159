"""Base64, URL keys, hashes and surrogate keys.

The archive names feeds by the base64 of their URL. File and folder names use the
URL-safe alphabet (``-`` and ``_``), while the schedule version dimension uses the
standard alphabet; both decode to the same URL.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Placeholder written for a null part of a surrogate key; it must equal the
# warehouse convention so keys built elsewhere join with ours.
SURROGATE_NULL = "_dbt_utils_surrogate_key_null_"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def b64url_to_bytes(c: Column | str) -> Column:
    """Decode base64 text in either alphabet, padded or not; NULL when invalid."""
    return F.try_to_binary(F.translate(_col(c), "-_", "+/"), F.lit("base64"))


def b64url_decode(c: Column | str) -> Column:
    """Decode a URL-safe base64 key to text; ``''`` when it is not valid base64."""
    return F.coalesce(b64url_to_bytes(c).cast("string"), F.lit(""))


def b64_strict_bytes(c: Column | str) -> Column:
    """Decode standard-alphabet base64; NULL when the text is not valid base64."""
    return F.try_to_binary(_col(c), F.lit("base64"))


def b64_standard(text: Column | str) -> Column:
    """Standard base64 of the UTF-8 text, on one line."""
    return F.regexp_replace(F.base64(F.encode(_col(text), "UTF-8")), r"[\r\n]", "")


def b64_urlsafe(text: Column | str) -> Column:
    """URL-safe base64 of the UTF-8 text (padding kept), on one line."""
    return F.translate(b64_standard(text), "+/", "-_")


def urlsafe_key(key: Column | str) -> Column:
    """Normalise a base64 key in either alphabet to the URL-safe alphabet.

    Large tables repeat this for every row: ``replace`` searches a key's bytes, where ``translate`` looks up each character.
    """
    return F.replace(F.replace(_col(key), F.lit("+"), F.lit("-")), F.lit("/"), F.lit("_"))


def feed_number(key: Column | str) -> Column:
    """A 64-bit hash of a feed's key: keys are long, and a large table that is shuffled by feed carries this in their place."""
    return F.when(_col(key).isNotNull(), F.xxhash64(_col(key)))


def strip_jsonl_suffix(name: Column | str) -> Column:
    """Feed key of a parsed file: the file name without ``.jsonl.gz``."""
    return F.regexp_replace(_col(name), r"\.jsonl\.gz$", "")


def surrogate_key(*parts: Column | str) -> Column:
    """Lowercase hex md5 of the parts as text joined by ``-``, nulls written as a placeholder."""
    texts = [F.coalesce(_col(p).cast("string"), F.lit(SURROGATE_NULL)) for p in parts]
    return F.md5(F.concat_ws("-", *texts))


def timestamp_text(c: Column | str) -> Column:
    """``yyyy-MM-dd HH:mm:ss`` text of a timestamp, as used inside surrogate keys."""
    return F.date_format(_col(c), "yyyy-MM-dd HH:mm:ss")
