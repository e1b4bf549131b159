"""Near-duplicate documents by Order MinHash with alignment of the candidates.

A document is its sequence of five-word shingles, each labelled with how often it
occurred before in the document. A sketch takes the shingles with the smallest
hashes and keeps them in text order, so two documents share it only if the sampled
shingles agree and come in the same order. Several independent sketches make
near-copies meet in at least one. Short texts, of which one shingle more changes most sketches,
also meet by single shingles: those with the smallest hashes, so many that two similar texts share one.

Documents that share a sketch are first compared with two leaders, drawn anew for each
sketch, which joins most copies at little cost. This goes a few sketches at a time, so that later comparisons
pass over what is joined already. Sketch groups that this leaves in several
components are then compared in full: in blocks of bounded size, each a task of its own, which
pass over pairs that are in one component already and return component roots, never pairs. A
comparison aligns the two shingle sequences within the band that a sufficient similarity
leaves, and links them if the aligned shingles make up ``SIMILARITY`` of all. Groups are the
connected components of the links.

Words are lower-cased and separated by white space. A text of fewer than five words is one
shingle. Equal texts are one class from the start. Texts without a word (null ones
too) and rows without an id link to nothing.
"""

from __future__ import annotations

import math
from bisect import bisect_left
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from headway.llm.batches import annotate, split_by_bytes
from headway.llm.components import connected_components
from headway.session import discard, materialize
from headway.sources.tables import table_path

WORDS = 5
SIMILARITY = 0.8
SKETCHES = 16
SAMPLED = 4
# How many sketches have been gone through after each round of comparisons with leaders; single shingles come last.
ROUNDS = (1, 4, SKETCHES + 1)
# Texts of up to so many shingles also meet by single ones.
FEW_SHINGLES = 20
# A block compares two parts of a sketch group; each part has about so many texts and bytes of text at most.
PART_TEXTS, PART_BYTES = 512, 4 << 20
MIX = np.uint64(0x9E3779B97F4A7C15)
MULTIPLIERS = np.random.default_rng(5).integers(1, 2**63, SKETCHES, np.uint64) * np.uint64(2) + np.uint64(1)


def mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(32))) * MIX
    return x ^ (x >> np.uint64(29))


def shingles(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The hashes of the texts' labelled shingles in text order, and where each text's begin and end."""
    lists = pc.ascii_split_whitespace(pc.ascii_trim_whitespace(pc.utf8_lower(texts.fill_null(""))))
    words = lists.flatten().dictionary_encode()
    codes = pd.util.hash_array(words.dictionary.to_numpy(zero_copy_only=False).astype(object), categorize=False)
    hashes = codes[np.asarray(words.indices)] if len(words) else np.zeros(0, np.uint64)
    sizes = np.diff(np.asarray(lists.offsets))
    sizes[np.asarray(pc.equal(pc.binary_length(pc.ascii_trim_whitespace(texts.fill_null(""))), 0))] = 0
    ends = np.asarray(lists.offsets) - lists.offsets[0].as_py()
    # A rolling sum over WORDS hashes; places past the end of the text add nothing.
    row = np.repeat(np.arange(len(texts)), np.diff(ends))
    rolled = np.zeros(len(hashes), np.uint64)
    padded = np.concatenate([hashes, np.zeros(WORDS, np.uint64)])
    owner = np.concatenate([row, np.full(WORDS, -1)])
    for k in range(WORDS):
        same = owner[k : k + len(row)] == row
        rolled = rolled * MIX + np.where(same, padded[k : k + len(row)], np.uint64(0))
    counts = np.where(sizes > 0, np.maximum(sizes - WORDS + 1, 1), 0)
    place = np.arange(len(row)) - ends[row]
    chosen = place < counts[row]
    rolled, row = mixed(rolled[chosen]), row[chosen]
    # The label: how many equal shingles of the same text come before.
    key = rolled ^ mixed(row.astype(np.uint64) + np.uint64(1))
    order = np.argsort(key, kind="stable")
    ordered = key[order]
    first = np.concatenate([[True], ordered[1:] != ordered[:-1]])[: len(ordered)]
    if not first.all():
        seen = np.arange(len(ordered)) - np.maximum.accumulate(np.where(first, np.arange(len(ordered)), 0))
        again = order[seen > 0]
        rolled[again] = mixed(rolled[again] + seen[seen > 0].astype(np.uint64))
    return rolled, np.concatenate([[0], np.cumsum(counts)])


def sketches(hashes: np.ndarray) -> np.ndarray:
    """The order-keeping sketches of one text's labelled shingles; behind them, a short text's single shingles."""
    keys = np.empty(SKETCHES, np.uint64)
    step = max(1, (1 << 21) // max(1, len(hashes)))  # sketches at a time, for bounded memory on long texts
    for k in range(0, SKETCHES, step):
        permuted = hashes[None, :] * MULTIPLIERS[k : k + step, None]
        if len(hashes) > SAMPLED:
            place = np.sort(np.argpartition(permuted, SAMPLED, axis=1)[:, :SAMPLED], axis=1)
        else:
            place = np.broadcast_to(np.arange(len(hashes)), permuted.shape)
        key = np.zeros(len(permuted), np.uint64)
        for column in hashes[place].T:
            key = mixed(key * MIX + column)
        keys[k : k + step] = key
    if len(hashes) > FEW_SHINGLES:
        return keys
    # A similar text has all but ``others`` of these shingles, so the smallest one they share is among the first of both.
    others = len(hashes) - math.ceil(SIMILARITY * len(hashes) - 1e-9)
    return np.concatenate([keys, np.sort(hashes)[: others + 1]])


def sketch_entries(classes: DataFrame, *columns: str) -> DataFrame:
    """A row per text and sketch: the ``columns``, the sketch's number ``k`` (one for all single shingles) and ``sketch``."""
    return (classes.select(*columns, F.posexplode("sketches").alias("k", "sketch"))
            .withColumn("k", F.least("k", F.lit(SKETCHES))))


def aligned_similarity(a: np.ndarray, b: np.ndarray) -> float:
    """Shingles that an order-keeping alignment matches, as a share of all shingles of either text.

    Exact where it is at least ``SIMILARITY``; below that it may come out lower, since
    matches outside the band that such a similarity allows are left out.
    """
    total = len(a) + len(b)
    least = SIMILARITY * total / (1 + SIMILARITY)
    if not total or min(len(a), len(b)) < least - 1e-9:
        return 0.0
    _, i, j = np.intersect1d(a, b, assume_unique=True, return_indices=True)
    near = np.abs(i - j) <= total - 2 * least + 1e-9
    if near.sum() < least - 1e-9:
        return 0.0
    ordered = j[near][np.argsort(i[near])]
    if (np.diff(ordered) > 0).all():
        matched = len(ordered)
    else:  # the longest increasing run of places is the best alignment
        tails: list[int] = []
        for place in ordered.tolist():
            at = bisect_left(tails, place)
            tails[at : at + 1] = [place]
        matched = len(tails)
    return matched / (total - matched)


def reached_places(hashes: np.ndarray, ends: np.ndarray, known: np.ndarray, part: np.ndarray) -> np.ndarray:
    """For each text, the first text of its component: texts with equal ``known`` are in one from the start.

    Texts of the same ``part`` are not compared with each other, unless all are of one part.
    """
    count, sizes = len(ends) - 1, np.diff(ends)
    codes = np.unique(hashes, return_inverse=True)[1]
    holders = np.repeat(np.arange(count), sizes)[np.argsort(codes, kind="stable")]
    starts = np.concatenate([[0], np.cumsum(np.bincount(codes))])
    alone = (part == part[0]).all()
    root = np.full(count, -1)
    for first in range(count):
        if root[first] >= 0:
            continue
        waiting = np.flatnonzero(known == known[first]).tolist()
        root[waiting] = first
        while waiting:
            i = waiting.pop()
            open_places = (root < 0) & (alone | (part != part[i]))
            if not open_places.any():
                continue
            own = codes[ends[i] : ends[i + 1]]
            n = starts[own + 1] - starts[own]
            common = np.bincount(holders[np.repeat(starts[own] - np.cumsum(n) + n, n) + np.arange(n.sum())], minlength=count)
            enough = common >= SIMILARITY * (sizes + sizes[i]) / (1 + SIMILARITY) - 1e-9
            for j in np.flatnonzero(open_places & enough).tolist():
                if root[j] < 0 and aligned_similarity(hashes[ends[i] : ends[i + 1]], hashes[ends[j] : ends[j + 1]]) >= SIMILARITY:
                    joined = np.flatnonzero(known == known[j])
                    root[joined] = first
                    waiting.extend(joined.tolist())
    return root


def shared_sketches(classes: DataFrame) -> DataFrame:
    """``sketch_entries`` of the sketches that several texts have, each with its two leaders, ``first`` and ``last``."""
    leaders = (sketch_entries(classes, "id").groupBy("k", "sketch")
               .agg(F.min_by("id", F.xxhash64("id", "k")).alias("first"), F.max_by("id", F.xxhash64("id", "k")).alias("last"))
               .where("first != last"))
    return sketch_entries(classes, "id", "size").join(leaders, ["k", "sketch"])


def candidate_pairs(shared: DataFrame) -> DataFrame:
    """Pairs ``a < b`` of ids that share a sketch, of which one is a leader of that sketch, and the first such sketch ``k``."""
    return (shared.select("id", "k", F.explode(F.array("first", "last")).alias("leader")).where("id != leader")
            .groupBy(F.least("id", "leader").alias("a"), F.greatest("id", "leader").alias("b")).agg(F.min("k").alias("k")))


def apart(pairs: DataFrame, groups: DataFrame) -> DataFrame:
    """The pairs ``a``, ``b`` whose ends are in different components."""
    for end in ("a", "b"):
        pairs = pairs.join(groups.select(F.col("node").alias(end), F.col("component").alias(f"of_{end}")), end, "left")
    return pairs.where(F.coalesce("of_a", "a") != F.coalesce("of_b", "b")).select("a", "b")


def led_components(pairs: DataFrame, texts: DataFrame) -> DataFrame:
    """The components of the links among candidate pairs, found round by round."""
    groups, start = None, 0
    for end in ROUNDS:
        new = pairs.where(F.col("k").between(start, end - 1)).select("a", "b")
        links = aligned_links(new if groups is None else apart(new, groups), texts)
        found = connected_components(links if groups is None else links.unionAll(groups), "a", "b")
        if groups is not None:
            discard(groups)
        groups, start = found, end
    return groups


def aligned_links(pairs: DataFrame, texts: DataFrame) -> DataFrame:
    """The pairs whose texts align well enough."""

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for batch in split_by_bytes(whole, "text_b"):
                a, a_ends = shingles(batch.column("text_a"))
                b, b_ends = shingles(batch.column("text_b"))
                near = [aligned_similarity(a[a_ends[k] : a_ends[k + 1]], b[b_ends[k] : b_ends[k + 1]]) >= SIMILARITY
                        for k in range(len(batch))]
                yield batch.select(["a", "b"]).filter(pa.array(near, pa.bool_()))

    one = texts.select(F.col("id").alias("a"), F.col("text").alias("text_a"))
    other = texts.select(F.col("id").alias("b"), F.col("text").alias("text_b"))
    both = pairs.join(other, "b").join(one, "a").select("a", "b", "text_a", "text_b")
    return both.mapInArrow(align, pairs.select("a", "b").schema)


def remaining_links(shared: DataFrame, groups: DataFrame, texts: DataFrame) -> DataFrame:
    """Links ``id`` - ``root`` that join the components ``groups`` wherever texts that share a sketch align well enough."""
    members = materialize(shared.join(groups, shared["id"] == groups["node"], "left").select(
        "id", "size", "k", "sketch", F.coalesce("component", "id").alias("known")), "sketch-members")
    # In groups of up to three, the leaders' comparisons are all there are. Of groups with the same members, one is enough.
    split = (members.groupBy("k", "sketch")
             .agg(F.count(F.lit(1)).alias("n"), F.sum("size").alias("size"), F.min("known").alias("low"), F.max("known").alias("high"),
                  F.sum(F.xxhash64("id").cast("decimal(38,0)")).alias("members"))
             .where("n > 3 AND low != high")
             .groupBy("n", "size", "members").agg(F.min(F.struct("k", "sketch")).alias("group"))
             .select("group.*", F.ceil(F.greatest(F.col("n") / PART_TEXTS, F.col("size") / PART_BYTES)).cast("int").alias("parts")))
    blocks = (members.join(split, ["k", "sketch"])
              .withColumn("own", F.pmod(F.xxhash64("id", "k"), F.col("parts")).cast("int"))
              .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
              .select("id", "known", "k", "sketch", "own", F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high")))

    def compare(group: pd.DataFrame) -> pd.DataFrame:
        hashes, ends = shingles(pa.array(group["text"], pa.string()))
        root = reached_places(hashes, ends, pd.factorize(group["known"])[0], group["own"].to_numpy())
        ids = group["id"].to_numpy()
        return pd.DataFrame({"id": ids, "root": ids[root]})[root != np.arange(len(root))]

    kind = shared.schema["id"].dataType.simpleString()
    return blocks.join(texts, "id").groupBy("k", "sketch", "low", "high").applyInPandas(compare, f"id {kind}, root {kind}")


def near_duplicate_groups(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """For each row its ``key``, ``component_id`` (the smallest key of its group) and ``kept`` (whether it is that one).

    A repeated key counts as one document. A row without a key is kept and has no group.
    """

    def compute(batch: pa.RecordBatch) -> list[pa.Array]:
        hashes, ends = shingles(batch.column(text))
        return [pa.array([sketches(hashes[i:j]).view(np.int64) if j > i else None
                          for i, j in zip(ends[:-1], ends[1:], strict=True)], pa.list_(pa.int64()))]

    plain = docs.select(F.col(key), F.col(text), F.sha2(F.col(text), 256).alias("digest"), F.octet_length(text).alias("size"))
    sketched = materialize(annotate(plain, compute, "sketches array<long>", [key, "digest", "size"], text), "sketches")
    classes = materialize(
        sketched.where(F.col("sketches").isNotNull() & F.col(key).isNotNull())
        .groupBy("digest").agg(F.min(key).alias("id"), F.first("sketches").alias("sketches"), F.first("size").alias("size")), "text-classes")
    shared = materialize(shared_sketches(classes), "shared-sketches")
    pairs = materialize(candidate_pairs(shared), "candidate-pairs")
    compared = pairs.select(F.explode(F.array("a", "b")).alias(key)).distinct()
    texts = docs.select(key, text).join(compared, key, "left_semi").select(F.col(key).alias("id"), F.col(text).alias("text"))
    texts = materialize(texts.dropDuplicates(["id"]), "compared-texts")
    led = led_components(pairs, texts)
    groups = connected_components(led.unionAll(remaining_links(shared, led, texts)), "node", "component")
    named = materialize(
        classes.join(groups, classes["id"] == groups["node"], "left")
        .select("digest", F.coalesce("component", "id").alias("component_id")), "near-duplicate-groups")
    discard(classes, shared, pairs, texts, led, groups)
    found = sketched.select(key, F.when(F.col("sketches").isNotNull(), F.col("digest")).alias("digest"))
    component = F.when(F.col(key).isNotNull(), F.coalesce("component_id", key))
    return (found.join(named, "digest", "left")
            .select(key, component.alias("component_id"), F.coalesce(F.col(key) == component, F.lit(True)).alias("kept")))


def document_groups(spark: SparkSession, root: str) -> DataFrame:
    """The near-duplicate group of every document: ``doc_id``, ``component_id``, ``kept``."""
    return near_duplicate_groups(spark.read.parquet(table_path(root, "documents")))
