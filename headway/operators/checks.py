"""Checks that a job runs on its own result."""

from __future__ import annotations

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from headway.session import materialize

log = logging.getLogger(__name__)


def unique_violations(df: DataFrame, keys: Sequence[str], count_col: str = "n") -> DataFrame:
    """Key combinations occurring more than once, with their count."""
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias(count_col)).filter(F.col(count_col) > 1)


def report_repeated_keys(df: DataFrame, keys: Sequence[str], model: str) -> DataFrame:
    """``df``, stored once, after warning about key combinations that it holds more than once. No row is left out."""
    stored = materialize(df, model)
    repeated = unique_violations(stored, keys)
    count, example = repeated.agg(F.count(F.lit(1)), F.min(F.struct(*keys, "n"))).first()
    if count:
        log.warning("%s: %d repeated combinations of (%s), for example %s", model, count, ", ".join(keys), example.asDict())
    return stored
