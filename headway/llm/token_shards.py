"""Token ids of a corpus in succinct shard files.

A shard file holds the ids of consecutive documents as a wavelet matrix: one bit-plane
per bit of an id, from the highest down, where each plane lists the ids in the order that
sorting by the bits above it has left. With counts of set bits every few hundred
positions, one file answers which id stands at a place, how often an id occurs
before a place, and where its k-th occurrence is, in a step per plane and without decoding the rest.

File layout, little-endian: ``WMTX``, version, planes, documents (u32 each), ids (u64);
then documents' keys (i64), which of them are null (u8), their lengths (i64), zeros per
plane (i64), rank counts (u32 per plane and block), and the planes, packed to bytes.

Files are stored as binary rows of a Parquet table, one per shard, so that any storage
Spark writes to can hold them.
"""

from __future__ import annotations

import struct
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from headway.llm.batches import split_by_bytes
from headway.llm.tokens import PIECE_BYTES, piece_encoder, tokenizer_file
from headway.session import job_folder
from headway.sources.tables import table_path

END_TOKEN = 1
SHARD_TOKENS = 1 << 20
BLOCK_BITS = 512
HEADER = "<4sIIIQ"
MAGIC, VERSION = b"WMTX", 1


class WaveletMatrix:
    """The ids of one shard, with access, counting and search on its bit-planes."""

    def __init__(self, size: int, zeros: np.ndarray, ranks: np.ndarray, planes: np.ndarray) -> None:
        self.size, self.zeros, self.ranks, self.planes = size, zeros, ranks, planes

    @classmethod
    def build(cls, ids: np.ndarray) -> WaveletMatrix:
        depth = max(1, int(ids.max(initial=0)).bit_length())
        ids = ids.astype(np.uint16 if depth <= 16 else np.uint32)
        blocks = -(-len(ids) // BLOCK_BITS)
        zeros, planes = np.zeros(depth, np.int64), np.zeros((depth, blocks * BLOCK_BITS // 8), np.uint8)
        for k in range(depth):
            ones = (ids >> (depth - 1 - k)) & 1 == 1
            packed = np.packbits(ones)
            planes[k, : len(packed)] = packed
            low = ids[~ones]
            zeros[k] = len(low)
            ids = np.concatenate([low, ids[ones]])
        filled = np.bitwise_count(planes).reshape(depth, blocks, BLOCK_BITS // 8).sum(axis=2, dtype=np.uint32)
        ranks = np.concatenate([np.zeros((depth, 1), np.uint32), np.cumsum(filled, axis=1, dtype=np.uint32)], axis=1)
        return cls(planes.size and int(zeros[0] + np.bitwise_count(planes[0]).sum()), zeros, ranks, planes)

    def ones_before(self, plane: int, place: int) -> int:
        """Set bits of a plane before a place."""
        block, byte = place // BLOCK_BITS, place // 8
        whole = np.bitwise_count(self.planes[plane, block * BLOCK_BITS // 8 : byte]).sum()
        part = int(self.planes[plane, byte]) >> (8 - place % 8) if place % 8 else 0
        return int(self.ranks[plane, block]) + int(whole) + part.bit_count()

    def access(self, place: int) -> int:
        """The id at a place."""
        found = 0
        for k in range(len(self.planes)):
            bit = int(self.planes[k, place // 8]) >> (7 - place % 8) & 1
            ones = self.ones_before(k, place)
            place = int(self.zeros[k]) + ones if bit else place - ones
            found = found << 1 | bit
        return found

    def _range(self, token: int, place: int) -> tuple[int, int]:
        """Where the id's occurrences begin below the last plane, and where those before ``place`` end."""
        first = 0
        for k in range(len(self.planes)):
            a, b = self.ones_before(k, first), self.ones_before(k, place)
            if token >> (len(self.planes) - 1 - k) & 1:
                first, place = int(self.zeros[k]) + a, int(self.zeros[k]) + b
            else:
                first, place = first - a, place - b
        return first, place

    def count(self, token: int, place: int | None = None) -> int:
        """How often an id occurs before a place, or in all."""
        if token >> len(self.planes):
            return 0
        first, end = self._range(token, self.size if place is None else place)
        return end - first

    def find(self, token: int, occurrence: int) -> int:
        """The place of an id's occurrence, counted from 0; raises IndexError if there are fewer."""
        if not 0 <= occurrence < self.count(token):
            raise IndexError(f"id {token} has no occurrence {occurrence}")
        place = self._range(token, 0)[0] + occurrence
        for k in reversed(range(len(self.planes))):
            bit = token >> (len(self.planes) - 1 - k) & 1
            nth = place - int(self.zeros[k]) if bit else place
            low, high = 0, self.size - 1
            while low < high:  # the place after which nth + 1 equal bits have come
                middle = (low + high) // 2
                ones = self.ones_before(k, middle + 1)
                low, high = (low, middle) if (ones if bit else middle + 1 - ones) > nth else (middle + 1, high)
            place = low
        return place

    def ids(self) -> np.ndarray:
        """All ids in their order."""
        depth = len(self.planes)
        found = np.zeros(self.size, np.uint16 if depth <= 16 else np.uint32)
        for k in reversed(range(depth)):
            ones = np.unpackbits(self.planes[k], count=self.size).view(bool)
            above = np.empty_like(found)
            above[~ones] = found[: self.zeros[k]]
            above[ones] = found[self.zeros[k] :] | found.dtype.type(1 << (depth - 1 - k))
            found = above
        return found


def shard_file(keys: list[int | None], lengths: list[int], ids: np.ndarray) -> bytes:
    """The content of one shard file."""
    matrix = WaveletMatrix.build(ids)
    missing = np.array([key is None for key in keys], np.uint8)
    parts = [np.array([key or 0 for key in keys], "<i8"), missing, np.array(lengths, "<i8"),
             matrix.zeros.astype("<i8"), matrix.ranks.astype("<u4"), matrix.planes]
    return b"".join([struct.pack(HEADER, MAGIC, VERSION, len(matrix.planes), len(keys), len(ids)), *(x.tobytes() for x in parts)])


def open_shard(content: bytes) -> tuple[list[int | None], np.ndarray, WaveletMatrix]:
    """The keys and lengths of a shard file's documents, and its ids."""
    magic, version, depth, documents, size = struct.unpack_from(HEADER, content)
    if (magic, version) != (MAGIC, VERSION):
        raise ValueError("not a token shard file")
    blocks, at = -(-size // BLOCK_BITS), struct.calcsize(HEADER)

    def read(kind: str, *shape: int) -> np.ndarray:
        nonlocal at
        found = np.frombuffer(content, kind, int(np.prod(shape)), at).reshape(shape)
        at += found.nbytes
        return found

    keys, missing, lengths = read("<i8", documents), read("u1", documents), read("<i8", documents)
    zeros, ranks, planes = read("<i8", depth), read("<u4", depth, blocks + 1), read("u1", depth, blocks * BLOCK_BITS // 8)
    names = [None if gone else key for key, gone in zip(keys.tolist(), missing, strict=True)]
    return names, lengths, WaveletMatrix(size, zeros, ranks, planes)


def write_token_shards(docs: DataFrame, tokenizer: str, path: str, key: str = "doc_id", text: str = "text") -> None:
    """Encode the texts and write them as shard files in ascending order of the key, null keys first.

    Each text is followed by the end token; a null text is just that. A shard holds whole
    documents and ends with the one that reaches ``SHARD_TOKENS``.
    """
    shared = docs.sparkSession.sparkContext.broadcast(tokenizer)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, part, shard = piece_encoder(shared.value), TaskContext.get().partitionId(), 0
        keys: list[int | None] = []
        lengths: list[int] = []
        held: list[np.ndarray] = []
        waiting = 0

        def close() -> pa.RecordBatch:
            content = shard_file(keys, lengths, np.concatenate(held))
            return pa.RecordBatch.from_arrays(
                [pa.array([part], pa.int32()), pa.array([shard], pa.int32()), pa.array([waiting], pa.int64()),
                 pa.array([content], pa.binary())], names=["part", "shard", "n_tokens", "file"])

        for whole in batches:
            for batch in split_by_bytes(whole, text, PIECE_BYTES):
                ids, ends = encoder.encode(batch.column(text))
                ids = np.insert(ids, ends[1:], END_TOKEN)
                ends = ends + np.arange(len(ends))
                names, begin = batch.column(key).to_pylist(), 0
                while begin < len(names):
                    stop = min(len(names), int(np.searchsorted(ends, ends[begin] + SHARD_TOKENS - waiting)))
                    keys += names[begin:stop]
                    lengths += np.diff(ends[begin : stop + 1]).tolist()
                    held.append(ids[ends[begin] : ends[stop]])
                    waiting += int(ends[stop] - ends[begin])
                    begin = stop
                    if waiting >= SHARD_TOKENS:
                        yield close()
                        keys, lengths, held, waiting, shard = [], [], [], 0, shard + 1
        if keys:
            yield close()

    ordered = docs.select(F.col(key).cast("long").alias(key), text).repartitionByRange(key).sortWithinPartitions(key)
    ordered.mapInArrow(write, "part int, shard int, n_tokens long, file binary").write.parquet(path)


def read_token_shards(spark: SparkSession, path: str, key: str = "doc_id") -> DataFrame:
    """Per document, from the shard files: the key, ``start`` (ids before it in all files), ``n_tokens``, ``ids_crc32``."""
    files = spark.read.parquet(path)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, shard, content in zip(*(batch.column(c) for c in ("part", "shard", "file")), strict=True):
                names, lengths, matrix = open_shard(content.as_py())
                ids, ends = matrix.ids().astype("<u4"), np.concatenate([[0], np.cumsum(lengths)])
                sums = [zlib.crc32(ids[a:b]) for a, b in zip(ends[:-1], ends[1:], strict=True)]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([part.as_py()] * len(names), pa.int32()), pa.array([shard.as_py()] * len(names), pa.int32()),
                     pa.array(names, pa.int64()), pa.array(ends[:-1]), pa.array(lengths), pa.array(sums, pa.int64())],
                    names=["part", "shard", key, "within", "n_tokens", "ids_crc32"])

    # Ids before a shard: those of earlier parts, one row each, and of earlier shards of its part.
    parts = files.groupBy("part").agg(F.sum("n_tokens").alias("n")).withColumn(
        "before", F.sum("n").over(Window.orderBy("part")) - F.col("n")).drop("n")
    shards = files.select("part", "shard", (
        F.sum("n_tokens").over(Window.partitionBy("part").orderBy("shard")) - F.col("n_tokens")).alias("earlier"))
    places = shards.join(parts, "part").select("part", "shard", (F.col("before") + F.col("earlier")).alias("first"))
    found = files.select("part", "shard", "file").mapInArrow(
        read, f"part int, shard int, `{key}` long, within long, n_tokens long, ids_crc32 long")
    return found.join(places, ["part", "shard"]).select(
        key, (F.col("first") + F.col("within")).alias("start"), "n_tokens", "ids_crc32")


def document_token_files(spark: SparkSession, root: str) -> DataFrame:
    """Write all documents' ids to shard files and read them back, one row per document."""
    path = job_folder(spark, "token-shards")
    write_token_shards(spark.read.parquet(table_path(root, "documents")), tokenizer_file("word_bpe_49k.json"), path)
    return read_token_shards(spark, path)
