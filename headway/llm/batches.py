"""Row-wise text operators over Arrow batches, and hash splits of documents.

``annotate`` appends computed columns to a table one Arrow batch at a time.
Batches are cut by text size, so that a task's memory does not depend on how long
the documents are (a single document is never cut).
"""

from __future__ import annotations

import ctypes
import sys
from collections.abc import Callable, Iterator
from types import ModuleType
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

BATCH_BYTES = 4 << 20


def hash_fold(key: Column, folds: int) -> Column:
    """crc32 of the key written as text, modulo ``folds``; a null key falls in fold 0."""
    return F.coalesce(F.crc32(key.cast("string").cast("binary")) % folds, F.lit(0))


def lasting(name: str, given: Any, make: Callable[[Any], Any]) -> Any:
    """``make(given)``, kept for later tasks of the same Python worker.

    Functions travel to workers with their code and start each task with fresh globals,
    so what should outlast a task is kept with the worker's modules. One value per name is
    kept, that of the last ``given``.
    """
    kept = sys.modules.setdefault("_headway_lasting", ModuleType("_headway_lasting")).__dict__
    if name not in kept or kept[name][0] != given:
        kept[name] = given, make(given)
    return kept[name][1]


def release_memory() -> None:
    """Give freed memory back to the system; idle Python workers live on beside those of later stages."""
    pa.default_memory_pool().release_unused()
    if trim := getattr(ctypes.CDLL(None), "malloc_trim", None):
        trim(0)


def text_offsets(texts: pa.Array) -> tuple[bytes, np.ndarray]:
    """The texts' joined UTF-8 bytes and each text's byte offset in them; null texts are empty."""
    texts = texts.cast(pa.large_string()).fill_null("")
    _, offsets, data = texts.buffers()
    ends = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    whole = data.slice(int(ends[0]), int(ends[-1] - ends[0])).to_pybytes() if data is not None and len(texts) else b""
    return whole, ends - ends[0]


def split_by_bytes(batch: pa.RecordBatch, column: str, limit: int = BATCH_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut a batch so that each part holds at most ``limit`` bytes of text, or one row."""
    sizes = batch.column(column).cast(pa.large_string()).fill_null("")
    ends = np.frombuffer(sizes.buffers()[1], np.int64)[sizes.offset : sizes.offset + len(sizes) + 1]
    start = 0
    while start < len(batch):
        stop = max(start + 1, int(np.searchsorted(ends, ends[start] + limit, "right")) - 1)
        yield batch.slice(start, stop - start)
        start = stop


def annotate(
    df: DataFrame,
    compute: Callable[[pa.RecordBatch], list[pa.Array]],
    added: str,
    keep: list[str],
    text: str = "text",
    size: int = BATCH_BYTES,
) -> DataFrame:
    """``df``'s columns ``keep`` plus the columns ``added`` (DDL) that ``compute`` returns for each batch.

    A kept column with the name of an added one is dropped.
    """
    new = StructType.fromDDL(added)
    kept = [c for c in keep if c not in new.names]
    schema = StructType([df.schema[c] for c in kept] + new.fields)
    names = schema.names

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for batch in split_by_bytes(whole, text, size):
                yield pa.RecordBatch.from_arrays([batch.column(c) for c in kept] + compute(batch), names=names)
            release_memory()

    return df.select(*dict.fromkeys([*kept, text])).mapInArrow(run, schema)
