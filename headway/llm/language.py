"""Language identification with language-bitmask n-gram filters.

Each language owns a Bloom filter of its frequent letter trigrams. The filters are
stored bit-sliced: row ``i`` of the table holds bit ``i`` of every language's
filter, so ANDing a trigram's few rows gives the set of all languages that contain
it. A text's language is the one that contains most of its trigrams, after the
false positives expected from the filter's fill are taken off.

A trigram is a letter with its two neighbours, where anything that is not a letter
counts as a word edge; so a text has as many trigrams as letters. Which trigrams
are frequent is counted over all labelled training documents. A language keeps
those that make up at least ``MIN_SHARE`` of its trigrams, which bounds its filter
at ``1 / MIN_SHARE`` entries whatever the size of the corpus, and that are not far
rarer in it than in another language, which keeps out words of foreign passages.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from headway.llm.batches import annotate, hash_fold, lasting, split_by_bytes, text_offsets
from headway.session import materialize
from headway.sources.tables import table_path

UNDETERMINED = "und"
MIN_SHARE = 1e-5
MIN_RATIO = 0.1
HASHES = 3
MULTIPLIERS = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0xD6E8FEB86659FD93], np.uint64)


def lower_letters(points: int) -> np.ndarray:
    """For each code point, its lower-case letter, or 0 where it is no letter."""
    return np.fromiter((ord(c.lower()[0]) if (c := chr(i)).isalpha() else 0 for i in range(points)), np.uint32, points)


def trigrams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The packed trigrams of a batch of texts, and the row that each belongs to."""
    whole, ends = text_offsets(texts)
    points = np.frombuffer(whole.decode().encode("utf-32-le"), np.uint32)
    starts_char = (np.frombuffer(whole, np.uint8) & 0xC0) != 0x80
    chars = np.concatenate([[0], np.cumsum(starts_char)])[ends]
    letters = np.zeros(len(points) + 2, np.uint64)  # a word edge before and after
    letters[1:-1] = lasting("letters", 0x110000, lower_letters)[points]
    at = np.flatnonzero(letters)
    left, right = letters[at - 1], letters[at + 1]
    per_row = np.diff(np.searchsorted(at, chars + 1))
    row = np.repeat(np.arange(len(texts)), per_row)
    first = np.searchsorted(at, chars[:-1][per_row > 0] + 1)
    left[first[at[first] == chars[:-1][per_row > 0] + 1]] = 0
    last = np.searchsorted(at, chars[1:][per_row > 0] + 1) - 1
    right[last] *= at[last] != chars[1:][per_row > 0]
    return (left << np.uint64(42)) | (letters[at] << np.uint64(21)) | right, row


@dataclass
class LanguageFilters:
    """The learned languages and their bit-sliced filters: ``table[i]`` holds one bit per language."""

    languages: list[str]
    table: np.ndarray
    false_positives: np.ndarray

    @staticmethod
    def slots(grams: np.ndarray, size: int) -> list[np.ndarray]:
        shift = np.uint64(64 - (size.bit_length() - 1))
        return [((grams ^ (grams >> np.uint64(31))) * m) >> shift for m in MULTIPLIERS[:HASHES]]

    @classmethod
    def build(cls, languages: list[str], owner: np.ndarray, grams: np.ndarray) -> LanguageFilters:
        largest = int(np.bincount(owner, minlength=1).max()) if len(owner) else 1
        size = 1 << max(10, (8 * largest - 1).bit_length())
        bits = np.zeros((size, len(languages)), np.uint8)
        for slot in cls.slots(grams.astype(np.uint64), size):
            bits[slot, owner] = 1
        return cls(languages, np.packbits(bits, axis=1), bits.mean(axis=0) ** HASHES)

    def containing(self, grams: np.ndarray) -> np.ndarray:
        """For each trigram, one bit per language: the languages whose filter contains it."""
        first, *rest = self.slots(grams, len(self.table))
        found = self.table[first]
        for slot in rest:
            found = found & self.table[slot]
        return found

    def shares(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Trigrams per text, and the corrected share of them that each language contains."""
        grams, row = trigrams(texts)
        total = np.bincount(row, minlength=len(texts))
        counts = np.zeros((len(texts), len(self.languages)))
        found = self.containing(grams)
        for k in range(len(self.languages)):
            counts[:, k] = np.bincount(row, (found[:, k >> 3] >> (7 - (k & 7))) & 1, minlength=len(texts))
        share = counts / np.maximum(total, 1)[:, None]
        return total, np.clip((share - self.false_positives) / np.maximum(1 - self.false_positives, 1e-9), 0, 1)


def learn_filters(docs: DataFrame, text: str = "text", lang: str = "lang") -> LanguageFilters:
    """Fit the filters on every row with a text and a language; languages without a letter are left out."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for batch in split_by_bytes(whole, text):
                names = batch.column(lang).dictionary_encode()
                codes = np.asarray(names.indices)
                grams, row = trigrams(batch.column(text))
                of = codes[row]
                for k, name in enumerate(names.dictionary.to_pylist()):
                    gram, n = np.unique(grams[of == k], return_counts=True)
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([name] * len(gram), pa.string()), pa.array(gram.view(np.int64)), pa.array(n)],
                        names=["lang", "gram", "n"])

    labelled = docs.where(F.col(text).isNotNull() & F.col(lang).isNotNull()).select(text, lang)
    counts = materialize(
        labelled.mapInArrow(count, "lang string, gram long, n long").groupBy("lang", "gram").agg(F.sum("n").alias("n")),
        "language-trigrams")
    totals = {r["lang"]: r["n"] for r in counts.groupBy("lang").agg(F.sum("n").alias("n")).collect()}
    languages = sorted(totals)
    if not languages:
        return LanguageFilters.build([], np.zeros(0, int), np.zeros(0, np.uint64))
    sizes = docs.sparkSession.createDataFrame(list(totals.items()), "lang string, total long")
    frequent = (counts.join(sizes, "lang").withColumn("share", F.col("n") / F.col("total"))
                .where(F.col("share") >= MIN_SHARE).select("lang", "gram", "share").toPandas())
    frequent = frequent[frequent.share >= MIN_RATIO * frequent.groupby("gram").share.transform("max")]
    owner = np.searchsorted(languages, frequent.lang.to_numpy(str)) if len(frequent) else np.zeros(0, int)
    return LanguageFilters.build(languages, owner, frequent.gram.to_numpy(np.int64))


def identify_languages(docs: DataFrame, filters: LanguageFilters, keep: list[str], text: str = "text") -> DataFrame:
    """Add ``lang_pred``, ``score`` (share of the text's trigrams in that language) and ``margin`` over the next one.

    A text that is null or has no letter gets ``und`` and a score of 0, as does every
    text if no language was learned. Ties go to the language first in the alphabet.
    """
    shared = docs.sparkSession.sparkContext.broadcast(filters)

    def compute(batch: pa.RecordBatch) -> list[pa.Array]:
        model = shared.value
        if not model.languages:
            n = len(batch)
            return [pa.array([UNDETERMINED] * n, pa.string()), pa.array(np.zeros(n)), pa.array(np.zeros(n))]
        total, share = model.shares(batch.column(text))
        best = share.argmax(axis=1)
        ordered = np.sort(share, axis=1)
        top = ordered[:, -1]
        second = ordered[:, -2] if share.shape[1] > 1 else np.zeros(len(top))
        names = np.where(total > 0, np.array(model.languages, object)[best], UNDETERMINED)
        return [pa.array(names, pa.string()), pa.array(np.where(total > 0, top, 0.0)), pa.array(top - second)]

    return annotate(docs, compute, "lang_pred string, score double, margin double", keep, text)


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """The language of every document, learned from three quarters of the labelled ones.

    One row per document: ``doc_id``, ``held_out`` (not learned from), ``lang_pred``, ``score``, ``margin``.
    """
    docs = spark.read.parquet(table_path(root, "documents"))
    held_out = hash_fold(F.col("doc_id"), 4) == 2
    filters = learn_filters(docs.where(~held_out))
    found = identify_languages(docs, filters, ["doc_id"])
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score", "margin")
