"""Near-duplicate embeddings with randomised-rotation binary codes.

A vector is turned by a random rotation into at least ``CODE_BITS`` coordinates and coded by their
signs, with one stored correction factor: how well the code points along the vector. Each vector has two
codes, from independent rotations. The first code of one vector and the second of another give, with their factors,
an unbiased estimate of the cosine with a confidence bound.

Pairs are sought among vectors that share a run of sign bits in one of several tables. The
runs get longer with the number of vectors and the tables more, so that buckets keep their size and a pair
at the threshold is missed in all tables with a probability of ``MISSED`` at most. A large bucket is
compared in blocks, each a task of its own. Blocks are screened by codes alone; only vectors with a
pair whose bound reaches the threshold are then fetched, and those pairs recomputed exactly in
double precision. Tasks return counts and component roots per vector, never pairs. Equal vectors are one class from the start.

A vector that is null, zero or not all finite numbers links to nothing, nor do vectors
of different lengths. Rows that repeat a key are vectors of their own. An empty table gives an empty result.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from headway.llm.components import connected_components
from headway.session import discard, materialize
from headway.sources.tables import table_path

THRESHOLD = 0.9
MISSED = 0.002
BUCKET = 1024
CODE_BITS = 256
DEVIATIONS = 4.0
PAIRS_AT_ONCE = 1 << 17


def rotation(size: int, number: int, bits: int | None = None) -> np.ndarray:
    """A random rotation of ``size`` coordinates into ``bits`` (as many if None), the same in every task."""
    drawn, upper = np.linalg.qr(np.random.default_rng([size, number]).standard_normal((bits or size, size)))
    return (drawn * np.sign(np.diag(upper))).T


def table_shape(vectors: int) -> tuple[int, int]:
    """Bits per bucket key, and tables, for this many vectors."""
    bits = max(1, round(math.log2(max(vectors, 2) / BUCKET)))
    together = (1 - math.acos(THRESHOLD) / math.pi) ** bits
    return bits, math.ceil(math.log(MISSED) / math.log(1 - together))


def bucket_signs(unit: np.ndarray, count: int) -> np.ndarray:
    """This many sign bits of each vector, packed, from as many rotations as it takes."""
    size = unit.shape[1]
    signs = [unit @ rotation(size, 2 + k) > 0 for k in range(-(-count // size))]
    return np.packbits(np.concatenate(signs, axis=1)[:, :count], axis=1)


def bucket_keys(signs: np.ndarray, bits: int, tables: int) -> np.ndarray:
    """Each vector's bucket in each table, from its packed signs."""
    return np.unpackbits(signs, axis=1, count=bits * tables).reshape(len(signs), tables, bits) @ (1 << np.arange(bits, dtype=np.int64))


def code_length(size: int) -> int:
    return max(CODE_BITS, -(-size // 8) * 8)


def sign_codes(unit: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each unit vector's two packed codes, side by side, and their two correction factors."""
    bits = code_length(unit.shape[1])
    turned = [unit @ rotation(unit.shape[1], number, bits) for number in range(2)]
    return (np.concatenate([np.packbits(x > 0, axis=1) for x in turned], axis=1),
            np.stack([np.abs(x).sum(axis=1) / math.sqrt(bits) for x in turned], axis=1).astype(np.float32))


def open_pairs(codes: np.ndarray, factors: np.ndarray, size: int, first: np.ndarray, second: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The pairs (i of ``first``, j of ``second``) of coded vectors whose cosine may reach the threshold by their estimate's bound."""
    bits = code_length(size)

    def pointing(which: np.ndarray, number: int) -> tuple[np.ndarray, np.ndarray]:
        """Vectors that equal the coded ones on average, and each one's variance per coordinate."""
        signs = np.unpackbits(codes[which, number * bits // 8 : (number + 1) * bits // 8], axis=1).astype(np.float32) * 2 - 1
        factor = factors[which, number]
        turned = signs @ rotation(size, number, bits).T.astype(np.float32) / math.sqrt(bits)
        return turned / factor[:, None], np.maximum(1 / factor**2 - 1, 0) / (bits - 1)

    (a, a_error), (b, b_error) = pointing(first, 0), pointing(second, 1)
    # A code's error is at right angles to its vector, so it matters little for vectors that are close.
    variance = (1 - THRESHOLD**2) * (a_error[:, None] + b_error) + size * a_error[:, None] * b_error
    i, j = np.nonzero(a @ b.T >= THRESHOLD - 1e-5 - DEVIATIONS * np.sqrt(variance))
    return first[i], second[j]


def exact_links(unit: np.ndarray, i: np.ndarray, j: np.ndarray) -> np.ndarray:
    """Which of the pairs of unit vectors i - j have a cosine of at least the threshold."""
    cuts = range(0, len(i), PAIRS_AT_ONCE)
    exact = [(unit[i[k : k + PAIRS_AT_ONCE]] * unit[j[k : k + PAIRS_AT_ONCE]]).sum(axis=1) >= THRESHOLD for k in cuts]
    return np.concatenate(exact) if exact else np.zeros(0, bool)


def block_roots(size: int, i: np.ndarray, j: np.ndarray) -> np.ndarray:
    """For each of ``size`` places, the smallest place that the links i - j reach."""
    root = np.arange(size)
    while True:
        low = np.minimum(root[i], root[j])
        now = root.copy()
        np.minimum.at(now, i, low)
        np.minimum.at(now, j, low)
        now = now[now]
        if (now == root).all():
            return root
        root = now


def coded_vectors(vectors: DataFrame, key: str, embedding: str) -> DataFrame:
    """Each row's ``id``, its unit vector as bytes of doubles, and a digest of its values; null where it can't link."""

    def code(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            digests: list[bytes | None] = []
            units: list[bytes | None] = []
            for values in batch.column(embedding).to_pylist():
                vector = np.array([np.nan if x is None else x for x in values or [0.0]], np.float64) + 0.0
                largest = np.abs(vector).max(initial=0)
                if not np.isfinite(vector).all() or not largest:
                    digests.append(None)
                    units.append(None)
                    continue
                digests.append(hashlib.blake2b(vector.tobytes(), digest_size=16).digest())
                vector /= largest
                units.append((vector / np.linalg.norm(vector)).tobytes())
            yield pa.RecordBatch.from_arrays([batch.column(key), pa.array(digests, pa.binary()), pa.array(units, pa.binary())],
                                             names=["id", "digest", "unit"])

    kind = vectors.schema[key].dataType.simpleString()
    return vectors.select(key, embedding).mapInArrow(code, f"id {kind}, digest binary, unit binary")


def vector_links(vectors: DataFrame, key: str = "vec_id", embedding: str = "embedding") -> DataFrame:
    """For each row its ``key``, ``n_links`` (other vectors within the threshold), ``component_id`` and ``kept``.

    ``component_id`` is the smallest key that links reach, and ``kept`` tells whether it is the row's own.
    A row without a key links to nothing and is kept.
    """
    coded = materialize(coded_vectors(vectors, key, embedding).withColumn("node", F.monotonically_increasing_id()), "vector-codes")
    classes = materialize(
        coded.where(F.col("digest").isNotNull() & F.col("id").isNotNull()).groupBy("digest")
        .agg(F.min("node").alias("node"), F.min("id").alias("id"), F.count(F.lit(1)).alias("copies"), F.first("unit").alias("unit")),
        "vector-classes")
    bits, tables = table_shape(classes.count())

    def code(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lengths = np.array([len(x) for x in batch.column("unit").to_pylist()], np.int64)
            for length in np.unique(lengths):
                part = batch.filter(pa.array(lengths == length))
                unit = np.frombuffer(b"".join(part.column("unit").to_pylist())).reshape(len(part), -1)
                codes, factors = sign_codes(unit)
                signs = bucket_signs(unit, bits * tables)
                yield pa.RecordBatch.from_arrays(
                    [*part.select(["node", "copies"]).columns, pa.array([unit.shape[1]] * len(part), pa.int32()),
                     *(pa.array([row.tobytes() for row in rows], pa.binary()) for rows in (codes, factors, signs)),
                     pa.array(list(bucket_keys(signs, bits, tables)), pa.list_(pa.int64()))],
                    names=["node", "copies", "size", "codes", "factors", "signs", "buckets"])

    coding = "node long, copies long, size int, codes binary, factors binary, signs binary"
    placed = materialize(classes.select("node", "copies", "unit").mapInArrow(code, f"{coding}, buckets array<long>"), "vector-buckets")
    place = ["size", "k", "bucket"]
    entries = placed.select(*(c for c in placed.columns if c != "buckets"), F.posexplode("buckets").alias("k", "bucket"))
    parts = entries.groupBy(*place).agg(F.count(F.lit(1)).alias("n")).where("n > 1").select(
        *place, F.ceil(F.col("n") / (2 * BUCKET)).cast("int").alias("parts"))
    own = F.pmod(F.xxhash64("node"), F.col("parts")).cast("int")
    blocks = (
        entries.join(parts, place)
        .withColumn("own", own)
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
        .withColumns({"low": F.least("own", "other"), "high": F.greatest("own", "other")}).drop("other", "parts"))

    def block_pairs(group: pd.DataFrame) -> tuple[np.ndarray, np.ndarray]:
        """A block's open pairs that no earlier table brings together."""
        k, alone = int(group["k"].iloc[0]), group["low"].iloc[0] == group["high"].iloc[0]
        codes, signs = (np.frombuffer(b"".join(group[c]), np.uint8).reshape(len(group), -1) for c in ("codes", "signs"))
        factors = np.frombuffer(b"".join(group["factors"]), np.float32).reshape(len(group), 2)
        first = np.flatnonzero(group["own"] == group["low"])
        second = first if alone else np.flatnonzero(group["own"] == group["high"])
        i, j = open_pairs(codes, factors, int(group["size"].iloc[0]), first, second)
        if alone:
            i, j = i[i < j], j[i < j]
        buckets, new = bucket_keys(signs, bits, tables), np.ones(len(i), bool)
        for earlier in range(k):
            new &= buckets[i, earlier] != buckets[j, earlier]
        return i[new], j[new]

    def screen(group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values("node", ignore_index=True)
        return group.iloc[np.unique(np.concatenate(block_pairs(group)))]

    def compare(group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values("node", ignore_index=True)
        i, j = block_pairs(group)
        near = exact_links(np.frombuffer(b"".join(group["unit"])).reshape(len(group), -1), i, j)
        i, j = i[near], j[near]
        nodes, copies = group["node"].to_numpy(), group["copies"].to_numpy()
        links = np.bincount(i, copies[j], len(group)) + np.bincount(j, copies[i], len(group))
        found = links > 0
        return pd.DataFrame({"node": nodes[found], "links": links[found].astype(np.int64),
                             "root": nodes[block_roots(len(group), i, j)][found]})

    block = [*place, "low", "high"]
    screened = materialize(blocks.groupBy(*block).applyInPandas(screen, blocks.schema), "vector-pairs")
    found = materialize(
        screened.join(classes.select("node", "unit"), "node")
        .groupBy(*block).applyInPandas(compare, "node long, links long, root long"), "vector-links")
    discard(placed, screened)
    components = connected_components(found, "node", "root")
    linked = materialize(
        classes.select("digest", "node", "id").join(found.groupBy("node").agg(F.sum("links").alias("links")), "node")
        .join(components, "node", "left").withColumn("component", F.coalesce("component", "node")), "vector-groups")
    smallest = linked.groupBy("component").agg(F.min("id").alias("component_id"))
    named = materialize(
        classes.select("digest", "id", "copies").join(linked.join(smallest, "component").drop("id", "node"), "digest", "left")
        .select("digest", (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n_links"),
                F.coalesce("component_id", "id").alias("component_id")), "vector-groups")
    discard(classes, found, components, linked)
    rows = coded.select(F.col("id").alias(key), F.when(F.col("id").isNotNull(), F.col("digest")).alias("digest"))
    component = F.coalesce("component_id", key)
    return rows.join(named, "digest", "left").select(
        key, F.coalesce("n_links", F.lit(0)).alias("n_links"), component.alias("component_id"),
        F.coalesce(F.col(key) == component, F.lit(True)).alias("kept"))


def embedding_links(spark: SparkSession, root: str) -> DataFrame:
    """Links and components of all embeddings: ``vec_id``, ``n_links``, ``component_id``, ``kept``."""
    return vector_links(spark.read.parquet(table_path(root, "embeddings")))
