"""Toxic spans by a linear-chain conditional random field, and document scores from its marginals.

Only whole documents carry labels, so tokens are labelled from them first: a word's evidence is
how much more often it occurs in toxic documents than in others, counting each word with the
word after it once, so that copies of a document add nothing. In a toxic document, the words
with strong evidence are the toxic tokens.

The field has two tags. A token's potentials come from the evidence of the word and its two
neighbours, and from the tag before it. Forward-backward gives each token's probability of being
toxic. A document's score comes from its most toxic token, from how many toxic tokens are to
be expected in it and from their share, weighted by the labels; the tokens above one half are its spans.

The field is fitted on at most about ``SAMPLED_DOCUMENTS`` labelled documents, drawn by a hash
of their id; scoring covers every document and whole texts.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from headway.llm.batches import annotate, hash_fold, split_by_bytes
from headway.session import materialize
from headway.sources.tables import table_path

SAMPLED_DOCUMENTS = 8_000
WORD = regex.compile(r"[\p{L}\p{N}]+")
LEAST_SEEN = 5
# Words on either side of one with evidence that the field is fitted on.
NEAR = 10
STRONG_EVIDENCE = 2.5
LIMIT = 0.3


def split_words(texts: pa.Array) -> tuple[pa.DictionaryArray, np.ndarray]:
    """The texts' runs of letters and digits in lower case, and where each text's begin and end."""
    spaced = pc.replace_substring_regex(pc.utf8_lower(texts.fill_null("")), r"[^\p{L}\p{N}]+", " ")
    lists = pc.split_pattern(spaced, " ")
    words = lists.flatten()
    filled = np.asarray(pc.not_equal(words, ""))
    ends = np.concatenate([[0], np.cumsum(filled)])[np.asarray(lists.offsets) - lists.offsets[0].as_py()]
    return words.filter(pa.array(filled)).dictionary_encode(), ends


def chain(steps: np.ndarray) -> np.ndarray:
    """The normalised row vectors (1, 1) S1, (1, 1) S1 S2, ... for a long series of 2 by 2 matrices.

    The series is cut into blocks whose products are built side by side, then joined.
    """
    n = len(steps)
    width = max(1, int(np.sqrt(n)))
    blocks = -(-n // width)
    product = np.concatenate([steps, np.broadcast_to(np.eye(2), (blocks * width - n, 2, 2))]).reshape(blocks, width, 2, 2)
    for k in range(width):
        now = product[:, k] if not k else product[:, k - 1] @ product[:, k]
        product[:, k] = now / now.sum(axis=(1, 2), keepdims=True)
    entering, vector = np.empty((blocks, 1, 1, 2)), np.ones(2)
    for k in range(blocks):
        entering[k] = vector
        vector = vector @ product[k, -1]
        vector = vector / vector.sum()
    found = (entering @ product).reshape(-1, 2)[:n]
    return found / found.sum(axis=1, keepdims=True)


def features(evidence: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Per token: a constant, its own evidence, and that of the words before and after it in its text."""
    before, after = np.zeros_like(evidence), np.zeros_like(evidence)
    before[1:], after[:-1] = evidence[:-1], evidence[1:]
    starts = ends[:-1][np.diff(ends) > 0]
    before[starts] = 0
    after[np.append(starts[1:], len(evidence))[: len(starts)] - 1] = 0
    return np.stack([np.ones_like(evidence), evidence, before, after], axis=1)


@dataclass
class ToxicTagger:
    """The words' evidence, the field's weights, and the calibration of document scores."""

    evidence: dict[str, float]
    weights: np.ndarray = field(default_factory=lambda: np.array([-4.0, 1.0, 0.0, 0.0]))  # for the toxic tag
    moves: np.ndarray = field(default_factory=lambda: np.zeros((2, 2)))  # from tag, to tag
    scale: np.ndarray = field(default_factory=lambda: np.array([-10.0, 0.0, 0.0, 0.0]))  # for the documents' scores

    def marginals(self, x: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Each token's probability of being toxic, and of each pair of tags with the token before it."""
        if not len(x):
            return np.zeros(0), np.zeros((0, 2, 2))
        toxic = np.clip(x @ self.weights, -30, 30)
        emitted = np.stack([np.ones(len(x)), np.exp(toxic)], axis=1)
        steps = np.exp(self.moves)[None] * emitted[:, None, :]
        starts = ends[:-1][np.diff(ends) > 0]
        steps[starts] = emitted[starts][:, None, :]  # the tag before a text's beginning does not matter
        forward = chain(steps)
        backward = np.ones((len(x), 2)) / 2
        backward[:-1] = chain(steps[:0:-1].transpose(0, 2, 1))[::-1] if len(x) > 1 else backward[:-1]
        single = forward * backward
        single /= single.sum(axis=1, keepdims=True)
        pairs = np.zeros((len(x), 2, 2))
        pairs[1:] = forward[:-1, :, None] * steps[1:] * backward[1:, None, :]
        pairs[starts] = 0
        return single[:, 1], pairs / np.maximum(pairs.sum(axis=(1, 2), keepdims=True), 1e-300)

    def fit(self, x: np.ndarray, ends: np.ndarray, tags: np.ndarray, rounds: int = 60) -> None:
        """Climb the likelihood of the tags, with a mild pull of the weights to zero."""
        starts = np.isin(np.arange(len(x)), ends[:-1])
        inner = np.flatnonzero(~starts)
        seen = np.zeros((2, 2))
        np.add.at(seen, (tags[inner - 1], tags[inner]), 1)
        toxic = max(1, int(tags.sum()))
        size = [np.zeros(4), np.zeros((2, 2))]
        for _ in range(rounds):
            single, pairs = self.marginals(x, ends)
            slopes = [(x * (tags - single)[:, None]).sum(axis=0) / toxic - 0.01 * self.weights,
                      (seen - pairs.sum(axis=0)) / toxic - 0.01 * self.moves]
            for k, (values, slope) in enumerate(zip((self.weights, self.moves), slopes, strict=True)):
                size[k] += slope**2
                values += 0.5 * slope / np.sqrt(size[k] + 1e-9)

    def tag(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All tokens' marginals, and where each text's begin and end."""
        words, ends = split_words(texts)
        known = np.array([self.evidence.get(w, 0.0) for w in words.dictionary.to_pylist()] + [0.0])
        single, _ = self.marginals(features(known[np.asarray(words.indices)], ends), ends)
        return single, ends

    def score(self, single: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """The probability that a document with these marginals is labelled toxic."""
        return 1 / (1 + np.exp(-document_features(single, ends) @ self.scale))


def document_features(single: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Per document: a constant, its highest marginal, and the expected number and share of toxic tokens."""
    sizes = np.diff(ends)
    top, total = np.zeros(len(sizes)), np.zeros(len(sizes))
    if len(single):
        top[sizes > 0] = np.maximum.reduceat(single, ends[:-1][sizes > 0])
        total[sizes > 0] = np.add.reduceat(np.where(single >= 0.01, single, 0), ends[:-1][sizes > 0])
    return np.stack([np.ones(len(sizes)), np.sqrt(top), np.log1p(total), np.log1p(100 * total / np.maximum(sizes, 1))], axis=1)


def stretches(documents: list[np.ndarray], labels: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The features, the lengths and the tags of the documents' stretches near words with evidence."""
    ends = np.cumsum([0] + [len(e) for e in documents])
    evidence = np.concatenate(documents).astype(float)
    near = np.convolve(evidence > 0, np.ones(2 * NEAR + 1))[NEAR : NEAR + len(evidence)] > 0.5
    begins = near & (np.isin(np.arange(len(near)), ends[:-1]) | ~np.roll(near, 1))
    sizes = np.diff(np.append(np.flatnonzero(begins[near]), near.sum()))
    tags = (evidence >= STRONG_EVIDENCE) & (np.repeat(labels, np.diff(ends)) == 1)
    return features(evidence, ends)[near], sizes, tags[near].astype(np.int64)


def learn_tagger(labelled: DataFrame, text: str = "text", toxic: str = "toxic") -> ToxicTagger:
    """Fit a tagger on labelled documents (``toxic`` 0 or 1; rows without a label are ignored)."""
    sample = materialize(labelled.where(F.col(toxic).isNotNull())
                         .select(F.col(text).alias("text"), F.col(toxic).cast("int").alias("toxic")), "toxicity-sample")

    def pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for batch in split_by_bytes(whole, "text"):
                words, ends = split_words(batch.column("text"))
                codes = np.asarray(words.indices).astype(np.int64)
                label = np.repeat(np.asarray(batch.column("toxic")), np.diff(ends))
                following = np.append(codes[1:], 0)
                found = np.unique(np.stack([codes, following, label], axis=1)[: len(codes)], axis=0) if len(codes) else np.zeros((0, 3), int)
                names = words.dictionary
                yield pa.RecordBatch.from_arrays(
                    [names.take(pa.array(found[:, 0])), names.take(pa.array(found[:, 1])), pa.array(found[:, 2].astype(np.int32))],
                    names=["word", "next", "toxic"])

    seen = (sample.mapInArrow(pairs, "word string, next string, toxic int").distinct()
            .groupBy("word").agg(F.sum("toxic").alias("bad"), F.sum(1 - F.col("toxic")).alias("good")))
    seen = materialize(seen, "word-evidence")
    bad, good = seen.agg(F.coalesce(F.sum("bad"), F.lit(0)), F.coalesce(F.sum("good"), F.lit(0))).first()
    odds = F.log((F.col("bad") + 0.5) / (F.col("good") + 0.5)) - float(np.log((bad + 1) / (good + 1)))
    telling = seen.where(F.col("bad") >= LEAST_SEEN).select("word", odds.alias("odds")).where("odds >= 1")
    tagger = ToxicTagger({r["word"]: float(min(r["odds"], 6.0)) for r in telling.toLocalIterator()})
    shared = labelled.sparkSession.sparkContext.broadcast(tagger.evidence)

    def measured(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for batch in split_by_bytes(whole, "text"):
                words, ends = split_words(batch.column("text"))
                known = np.array([shared.value.get(w, 0.0) for w in words.dictionary.to_pylist()] + [0.0], np.float16)
                all_words = known[np.asarray(words.indices)]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([all_words[a:b].tobytes() for a, b in zip(ends[:-1], ends[1:], strict=True)], pa.binary()),
                     batch.column("toxic")], names=["evidence", "toxic"])

    rows = [(np.frombuffer(r["evidence"], np.float16), r["toxic"])
            for r in sample.mapInArrow(measured, "evidence binary, toxic int").toLocalIterator() if r["evidence"]]
    labels = np.array([label for _, label in rows])
    if labels.any():
        # A few documents at a time: their features take far more room than their evidence.
        groups = [[e for e, _ in rows[k : k + 200]] for k in range(0, len(rows), 200)]
        near = [stretches(group, labels[200 * k : 200 * k + 200]) for k, group in enumerate(groups)]
        x, sizes, tags = (np.concatenate(part) for part in zip(*near, strict=True))
        tagger.fit(x, np.concatenate([[0], np.cumsum(sizes)]), tags)
        measures = []
        for group in groups:
            ends = np.cumsum([0] + [len(e) for e in group])
            measures.append(document_features(tagger.marginals(features(np.concatenate(group).astype(float), ends), ends)[0], ends))
        tagger.scale = calibrated(np.concatenate(measures), labels)
    return tagger


def calibrated(columns: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """The weights of a logistic regression of the labels, by damped Newton steps."""
    found = np.zeros(columns.shape[1])
    for _ in range(30):
        p = 1 / (1 + np.exp(-columns @ found))
        bend = (columns * (p * (1 - p))[:, None]).T @ columns + 0.1 * np.eye(len(found))
        found += np.linalg.solve(bend, columns.T @ (labels - p) - 0.1 * found)
    return found


def score_toxicity(docs: DataFrame, tagger: ToxicTagger, keep: list[str], text: str = "text") -> DataFrame:
    """Adds ``score`` and ``spans``, the character offsets [start, end) of the toxic words.

    A text without words, null ones too, has no spans and the score of a text without any evidence.
    """
    shared = docs.sparkSession.sparkContext.broadcast(tagger)

    def compute(batch: pa.RecordBatch) -> list[pa.Array]:
        texts = batch.column(text)
        single, ends = shared.value.tag(texts)
        spans: list[list[dict[str, int]]] = []
        for k in range(len(batch)):
            toxic = set(np.flatnonzero(single[ends[k] : ends[k + 1]] >= 0.5).tolist())
            spans.append([{"start": m.start(), "end": m.end()} for n, m in enumerate(WORD.finditer(texts[k].as_py())) if n in toxic]
                         if toxic else [])
        kind = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))
        return [pa.array(shared.value.score(single, ends)), pa.array(spans, kind)]

    return annotate(docs, compute, "score double, spans array<struct<start: int, end: int>>", keep, text)


def document_toxicity(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity of every document, learned from a sample of three quarters of the labelled ones.

    One row per document: ``doc_id``, ``held_out`` (not learned from), ``score``, ``predicted``, ``spans``.
    """
    docs = spark.read.parquet(table_path(root, "documents"))
    held_out = hash_fold(F.col("doc_id"), 4) == 2
    labels = (spark.read.parquet(table_path(root, "labels")).where(~held_out & F.col("toxic").isNotNull())
              .select("doc_id", "toxic"))
    share = SAMPLED_DOCUMENTS / max(labels.count(), 1)
    drawn = labels.where(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 20)) < int(share * (1 << 20)))
    # About SAMPLED_DOCUMENTS labels at most, so the texts need not be shuffled.
    tagger = learn_tagger(docs.select("doc_id", "text").join(F.broadcast(drawn), "doc_id"))
    return score_toxicity(docs, tagger, ["doc_id"]).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= LIMIT).cast("int").alias("predicted"), "spans")
