"""Byte-level BPE encoding and decoding with tiktoken and a local rank file.

No match of the split pattern reaches from a character that is not white space into white
space after it, so a long text may be cut before such a space without changing its ids:
each part is then encoded on its own, in bounded memory. A very long run of white space is one match of the
pattern, but for its last character if text follows; it is encoded without the pattern, which could not take it in. Ids are decoded to raw bytes,
which need not be valid UTF-8 for a part of a text.
"""

from __future__ import annotations

import base64
import hashlib
import os
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from headway.llm.batches import annotate, lasting
from headway.sources.tables import table_path

# The split pattern of the rank files.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
PART_CHARS = 1 << 18
BOUNDARY = re.compile(r"(?<=\S)(?=[ \n])")
# Runs of the characters that the pattern takes for white space, too long for it.
LONG_SPACE = re.compile("[\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]{2000,}")


def rank_file(name: str, folder: str | None = None) -> bytes:
    """The content of a rank file in ``folder``, by default the one that TOKENIZER_DIR names."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), "rb") as file:
        return file.read()


def load_ranks(ranks: bytes, pattern: str = PATTERN) -> tiktoken.Encoding:
    pairs = (line.split() for line in ranks.splitlines() if line)
    return tiktoken.Encoding("local", pat_str=pattern, special_tokens={},
                             mergeable_ranks={base64.b64decode(token): int(rank) for token, rank in pairs})


def encoding(ranks: bytes) -> tiktoken.Encoding:
    """The Python worker's encoding for a rank file's content."""
    return lasting("byte encoding", ranks, load_ranks)


def parts(text: str, size: int = PART_CHARS) -> Iterator[str]:
    """The text in parts of at least ``size`` characters, cut only where no token crosses."""
    start = 0
    while len(text) - start > size and (cut := BOUNDARY.search(text, start + size)):
        yield text[start : cut.start()]
        start = cut.start()
    yield text[start:]


def encode(ranks: bytes, text: str) -> np.ndarray:
    """The ids of a whole text by a rank file's content; special strings are ordinary text."""
    found, start = [], 0
    for run in LONG_SPACE.finditer(text):
        found += [encoding(ranks).encode_to_numpy(part, disallowed_special=()) for part in parts(text[start : run.start()])]
        start = run.end() - (run.end() < len(text))
        one_piece = lasting("whole-piece encoding", ranks, lambda given: load_ranks(given, r"(?s:.+)"))
        found.append(one_piece.encode_to_numpy(text[run.start() : start], disallowed_special=()))
    return np.concatenate(found + [encoding(ranks).encode_to_numpy(part, disallowed_special=()) for part in parts(text[start:])])


def encode_texts(docs: DataFrame, ranks: bytes, keep: list[str], text: str = "text") -> DataFrame:
    """The columns ``keep`` and ``ids``, the text's token ids. A null text is an empty one."""
    shared = docs.sparkSession.sparkContext.broadcast(ranks)

    def compute(batch: pa.RecordBatch) -> list[pa.Array]:
        ids = [encode(shared.value, x or "") for x in batch.column(text).to_pylist()]
        ends = np.cumsum([0] + [len(x) for x in ids])
        return [pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.concatenate(ids).astype(np.int32)))]

    return annotate(docs, compute, "ids array<int>", keep, text)


def decode_ids(encoded: DataFrame, ranks: bytes, keep: list[str], ids: str = "ids") -> DataFrame:
    """The columns ``keep`` and ``bytes``, the raw bytes that the ids stand for; null ids give null."""
    shared = encoded.sparkSession.sparkContext.broadcast(ranks)
    schema = StructType([encoded.schema[c] for c in keep if c != "bytes"]).add("bytes", "binary")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = encoding(shared.value)
        for batch in batches:
            found = [None if x is None else bpe.decode_bytes(x) for x in batch.column(ids).to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column(c) for c in schema.names[:-1]] + [pa.array(found, pa.binary())],
                                             names=schema.names)

    return encoded.select(*dict.fromkeys([*keep, ids])).mapInArrow(run, schema)


def round_trip(docs: DataFrame, ranks: bytes, keep: list[str], text: str = "text") -> DataFrame:
    """Encode each text, decode its ids, and keep a digest of both instead of the ids and bytes themselves.

    Adds ``n_tokens``, ``ids_sha256`` (of the decimal ids joined by commas) and
    ``decoded_sha256``. A null text is an empty one.
    """
    shared = docs.sparkSession.sparkContext.broadcast(ranks)

    def compute(batch: pa.RecordBatch) -> list[pa.Array]:
        bpe = encoding(shared.value)
        decimals = lasting("decimal ids", bpe.max_token_value, decimal_ids)
        counts, listed, decoded = [], [], []
        for x in batch.column(text):
            ids = encode(shared.value, x.as_py() or "")
            counts.append(len(ids))
            listed.append(hashlib.sha256("".join(decimals[ids].tolist())[:-1].encode()).hexdigest())
            decoded.append(hashlib.sha256(bpe.decode_bytes(ids.tolist())).hexdigest())
        return [pa.array(counts, pa.int64()), pa.array(listed, pa.string()), pa.array(decoded, pa.string())]

    return annotate(docs, compute, "n_tokens long, ids_sha256 string, decoded_sha256 string", keep, text)


def decimal_ids(largest: int) -> np.ndarray:
    """Each id written out with a comma after it."""
    return np.array([f"{i}," for i in range(largest + 1)], object)


def document_round_trip(spark: SparkSession, root: str) -> DataFrame:
    """Token counts and round-trip digests of every document: ``doc_id``, ``n_tokens``, ``ids_sha256``, ``decoded_sha256``."""
    docs = spark.read.parquet(table_path(root, "documents"))
    return round_trip(docs, rank_file("byte_bpe_multi_50k.tiktoken"), ["doc_id"])
