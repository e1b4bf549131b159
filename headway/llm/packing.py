"""Best-fit packing of tokenized documents into sequences of a fixed length.

A document longer than a sequence is cut into pieces that fill one each, except the
first, which takes the remainder. First pieces are packed best-fit decreasing: longest
first, each into the open sequence with the least room that still holds it, which a
segment tree over the remaining capacities finds in logarithmic time.

Pieces of one length are interchangeable, so the packing only needs to know how many
there are of each length. It places whole runs of them at once, which keeps that step
at the same small size for any number of documents; each document then looks up its
place by its rank among the pieces of its length.
"""

from __future__ import annotations

import zlib
from collections import defaultdict

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from headway.llm.batches import annotate
from headway.llm.tokens import PIECE_BYTES, piece_encoder, tokenizer_file
from headway.session import materialize
from headway.sources.tables import table_path

SEQUENCE_TOKENS = 1024
END_TOKEN = 2
# Parts in which pieces of one length are ranked, so that a common length is no hot group.
RANK_PARTS = 1024


class OpenSequences:
    """A segment tree over remaining capacities, with the open sequences of each capacity in its leaves."""

    def __init__(self, capacity: int) -> None:
        self.width = 1 << capacity.bit_length()
        self.filled = [0] * (2 * self.width)
        self.runs: dict[int, list[tuple[int, int]]] = defaultdict(list)

    def add(self, room: int, first: int, count: int) -> None:
        """Open ``count`` sequences numbered from ``first`` with ``room`` tokens left."""
        if count:
            self.runs[room].append((first, count))
            self._change(room, 1)

    def take(self, room: int) -> tuple[int, int]:
        """Remove one run of sequences with exactly ``room`` left."""
        self._change(room, -1)
        return self.runs[room].pop()

    def _change(self, room: int, by: int) -> None:
        node = room + self.width
        while node:
            self.filled[node] += by
            node >>= 1

    def tightest(self, length: int) -> int | None:
        """The least remaining capacity of at least ``length`` that an open sequence has."""
        node = length + self.width
        if self.filled[node]:
            return length
        while node > 1 and (node & 1 or not self.filled[node + 1]):
            node >>= 1
        if node <= 1:
            return None
        node += 1
        while node < self.width:
            node *= 2
            node += not self.filled[node]
        return node - self.width


def best_fit_decreasing(counts: dict[int, int], capacity: int) -> tuple[np.ndarray, int]:
    """Pack ``counts[length]`` pieces of each length; returns the placed runs and the number of sequences.

    A run (length, first rank, first sequence, pieces per sequence, offset) places the
    pieces of that length from that rank on, until the next run of the length begins.
    """
    opened = OpenSequences(capacity)
    placed, used = [], 0
    for length in sorted(counts, reverse=True):
        rank, left = 0, counts[length]
        while left:
            room = opened.tightest(length)
            if room is None:
                room, first, count = capacity, used, -(-left // (capacity // length))
                used += count
            else:
                first, count = opened.take(room)
            # The sequence that just took a piece is the tightest one for the next, until it is full.
            each = min(room // length, left)
            taken = min(count, left // each)
            placed.append((length, rank, first, each, capacity - room))
            opened.add(room - each * length, first, taken)
            opened.add(room, first + taken, count - taken)
            rank += taken * each
            left -= taken * each
    return np.array(placed, np.int64).reshape(-1, 5), used


def token_pieces(docs: DataFrame, tokenizer: str, key: str = "doc_id", text: str = "text",
                 length: int = SEQUENCE_TOKENS) -> DataFrame:
    """Each document's token count with its end token, and the checksum of each piece's ids.

    ``tokenizer`` is the content of a tokenizer file. A null text is an empty one: just the end token.
    """
    shared = docs.sparkSession.sparkContext.broadcast(tokenizer)

    def compute(batch: pa.RecordBatch) -> list[pa.Array]:
        ids, ends = piece_encoder(shared.value).encode(batch.column(text))
        counts, sums = np.diff(ends) + 1, []
        for k in range(len(batch)):
            own = np.append(ids[ends[k] : ends[k + 1]], np.uint32(END_TOKEN)).astype("<u4")
            first = (len(own) - 1) % length + 1
            sums.append([zlib.crc32(own[max(0, at) : at + length]) for at in range(first - length, len(own), length)])
        return [pa.array(counts), pa.array(sums, pa.list_(pa.int64()))]

    return annotate(docs, compute, "n_tokens long, checksums array<long>", [key], text, PIECE_BYTES)


def pack_documents(docs: DataFrame, tokenizer: str, key: str = "doc_id", text: str = "text",
                   length: int = SEQUENCE_TOKENS) -> DataFrame:
    """One row per piece: the key, ``piece``, ``start``, ``length``, ``ids_crc32``, ``sequence_id`` and ``offset``.

    Rows with a repeated or null key are documents of their own.
    """
    spark = docs.sparkSession
    pieces = materialize(
        token_pieces(docs, tokenizer, key, text, length)
        .withColumn("first", (F.col("n_tokens") - 1) % length + 1)
        .withColumn("part", F.pmod(F.xxhash64(key), F.lit(RANK_PARTS))), "token-pieces")
    full = F.size("checksums") - 1
    earlier = Window.partitionBy("first").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    cells = materialize(
        pieces.groupBy("first", "part").agg(F.count(F.lit(1)).alias("n"), F.sum(full).alias("full"))
        .withColumns({"n_before": F.coalesce(F.sum("n").over(earlier), F.lit(0)),
                      "full_before": F.coalesce(F.sum("full").over(earlier), F.lit(0))}), "piece-counts")
    totals = cells.groupBy("first").agg(F.sum("n").alias("n"), F.sum("full").alias("full")).orderBy("first").collect()
    runs, used = best_fit_decreasing({r["first"]: r["n"] for r in totals}, length)
    # Pieces that fill a sequence are numbered after the packed ones, document by document.
    full_from = np.zeros(length + 1, np.int64)
    full_from[[r["first"] for r in totals]] = np.cumsum([used] + [r["full"] for r in totals])[:-1]
    runs = runs[np.lexsort((runs[:, 1], runs[:, 0]))]
    shared = spark.sparkContext.broadcast((runs, np.searchsorted(runs[:, 0], np.arange(length + 2)), full_from))

    @F.pandas_udf("struct<sequence_id: long, offset: long, full_from: long>")
    def place(first: pd.Series, rank: pd.Series) -> pd.DataFrame:
        table, of_length, later_from = shared.value
        lengths, ranks, row = first.to_numpy(), rank.to_numpy(), np.zeros(len(first), np.int64)
        for own in np.unique(lengths):
            at = lengths == own
            row[at] = of_length[own] + np.searchsorted(table[of_length[own] : of_length[own + 1], 1], ranks[at], "right") - 1
        _, from_rank, sequence, each, offset = table[row].T
        turn = ranks - from_rank
        return pd.DataFrame({"sequence_id": sequence + turn // each, "offset": offset + turn % each * lengths,
                             "full_from": later_from[lengths]})

    inside = Window.partitionBy("part", "first").orderBy(key)
    ranked = (
        pieces.withColumns({
            "n_here": F.row_number().over(inside) - 1,
            "full_here": F.sum(full).over(inside.rowsBetween(Window.unboundedPreceding, 0)) - full})
        .join(cells.select("first", "part", "n_before", "full_before"), ["first", "part"])
        .select(key, "first", "checksums", (F.col("full_before") + F.col("full_here")).alias("full_rank"),
                place("first", F.col("n_before") + F.col("n_here")).alias("place")))
    later = F.col("piece") > 0
    return (
        ranked.select("*", F.posexplode("checksums").alias("piece", "ids_crc32"))
        .select(key, "piece",
                F.when(later, F.col("first") + (F.col("piece") - 1) * length).otherwise(0).cast("long").alias("start"),
                F.when(later, length).otherwise(F.col("first")).cast("long").alias("length"),
                "ids_crc32",
                F.when(later, F.col("place.full_from") + F.col("full_rank") + F.col("piece") - 1)
                .otherwise(F.col("place.sequence_id")).alias("sequence_id"),
                F.when(later, 0).otherwise(F.col("place.offset")).cast("long").alias("offset")))


def packed_documents(spark: SparkSession, root: str) -> DataFrame:
    """All documents packed into sequences of 1024 tokens, one row per piece."""
    return pack_documents(spark.read.parquet(table_path(root, "documents")), tokenizer_file("byte_bpe_50k.json"))
