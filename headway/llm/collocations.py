"""Phrases of two and three words that occur together more often than their parts suggest.

The counts are stripes: a prefix (no word, one or two) keys a counter of the words that follow
it. Stripes of single words hold all words' counts, so one structure gives the extensions of a
phrase, the totals of its parts, and the longer phrases that subsume it. Each batch of documents
counts its own stripes; stripes of one prefix are then merged element by element. A stripe
travels in parts, dealt out by next word, as common words have very long stripes; all parts of
a batch that go to one place are packed into one row. What is left after merging are the
entries that are frequent enough, from which joins compute the scores.

Texts are lower-cased (A-Z only) and cut into pieces at punctuation marks and line ends; phrases stay
within a piece. Words are separated by spaces and tabs. All counts are per language; rows without one
count as ``und``. Null and empty texts have no words; an empty table gives no phrases.
Repeated rows count each time.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from headway.llm.batches import release_memory, split_by_bytes
from headway.llm.words import coded_words, lowered_bytes
from headway.session import materialize
from headway.sources.tables import table_path

BREAKS = b".,;:!?\n\x0b\x0c\r"
LEAST = 10
SUBSUMED_PERCENT = 50
TOP = 2000
# Bytes of text that are counted at a time, and for which the merged stripes get one more place to go.
BATCH_BYTES = 8 << 20
MERGE_BYTES = 4 << 20
MIX = np.uint64(0x9E3779B97F4A7C15)
STRIPES = pa.schema([("lang", pa.string()), ("prefix", pa.large_string()), ("next", pa.list_(pa.large_string())),
                     ("n", pa.list_(pa.int64()))])


def counted(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The distinct keys in order, each key's place among them, and how often each occurs."""
    return np.unique(keys, return_inverse=True, return_counts=True)


def packed(stripes: pa.RecordBatch) -> bytes:
    sink = pa.BufferOutputStream()
    with pa.ipc.new_stream(sink, STRIPES, options=pa.ipc.IpcWriteOptions(compression="zstd")) as writer:
        writer.write_batch(stripes)
    return sink.getvalue().to_pybytes()


def batch_stripes(texts: pa.Array, langs: pa.Array, places: int) -> Iterator[tuple[int, bytes]]:
    """The stripes of some texts: for each place, the packed parts of stripes that go there."""
    data, ends = lowered_bytes(texts)
    breaks = np.isin(data, np.frombuffer(BREAKS, np.uint8))
    words, codes, begins = coded_words(data, ~breaks & (data != 32) & (data != 9))
    if not len(codes):
        return
    piece = np.cumsum(breaks)[begins]
    lang = langs.fill_null("und").dictionary_encode()
    of_text = np.asarray(lang.indices, np.int64)[np.searchsorted(ends, begins, "right") - 1]
    # A token is a word of a language; phrases are pairs of a phrase one word shorter and the last token.
    tokens, token, n_tokens = counted(of_text * len(words) + codes)
    two = piece[1:] == piece[:-1]
    three = two[1:] & two[:-1]
    pairs, pair, n_pairs = counted(token[:-1][two] * len(tokens) + token[1:][two])
    at = np.zeros(len(token), np.int64)
    at[:-1][two] = pair
    triples, _, n_triples = counted(at[:-2][three] * len(tokens) + token[2:][three])
    del data, breaks, codes, begins, piece, token, at, pair

    def text_of(which: np.ndarray) -> pa.Array:
        return words.take(pa.array(tokens[which] % len(words)))

    first, second = np.divmod(pairs, len(tokens))
    before, third = np.divmod(triples, len(tokens))
    hashes = pd.util.hash_array(words.to_numpy(zero_copy_only=False).astype(object), categorize=False)[tokens % len(words)]
    pair_hashes = hashes[first] * MIX + hashes[second]
    for prefix, key, last, n, place in (
        (pa.array([""] * len(lang.dictionary), pa.large_string()), tokens // len(words), np.arange(len(tokens)), n_tokens, hashes),
        (text_of(np.arange(len(tokens))), first, second, n_pairs, pair_hashes),
        (pc.binary_join_element_wise(text_of(first), text_of(second), pa.scalar(" ", pa.large_string())), before, third, n_triples,
         pair_hashes[before] * MIX + hashes[third]),
    ):
        place = ((place ^ (place >> np.uint64(32))) * MIX >> np.uint64(33)).astype(np.int64) % places
        order = np.argsort(place, kind="stable")  # within a place, entries stay in the order of their prefixes
        cuts = np.flatnonzero(np.diff(place[order], prepend=-1))
        for part in np.split(order, cuts[1:]) if len(order) else []:
            begin = np.flatnonzero(np.diff(key[part], prepend=-1))
            offsets = pa.array(np.append(begin, len(part)).astype(np.int32))
            owner = part[begin]
            spoken = tokens[last[owner]] // len(words)
            yield int(place[part[0]]), packed(pa.RecordBatch.from_arrays(
                [lang.dictionary.take(pa.array(spoken)), prefix.take(pa.array(key[owner])),
                 pa.ListArray.from_arrays(offsets, text_of(last[part])), pa.ListArray.from_arrays(offsets, pa.array(n[part]))],
                schema=STRIPES))


def merged_entries(parts: pa.ChunkedArray, least: int) -> pa.Table:
    """The packed stripes merged element by element: entries of ``least`` or more, and per language the sum over all words."""
    flat = []
    for part in parts:
        for stripes in pa.ipc.open_stream(part.as_buffer()):
            owner = pc.list_parent_indices(stripes["next"])
            flat.append(pa.table({"lang": stripes["lang"].take(owner), "prefix": stripes["prefix"].take(owner),
                                  "next": stripes["next"].flatten(), "n": stripes["n"].flatten()}))
    entries = pa.concat_tables(flat)
    del flat
    merged = entries.group_by(["lang", "prefix", "next"], use_threads=False).aggregate([("n", "sum")]).rename_columns(entries.column_names)
    words = merged.filter(pc.equal(merged["prefix"], "")).group_by("lang", use_threads=False).aggregate([("n", "sum")])
    totals = pa.table({"lang": words["lang"], "prefix": pa.nulls(len(words), pa.large_string()),
                       "next": pa.nulls(len(words), pa.large_string()), "n": words["n_sum"]})
    return pa.concat_tables([merged.filter(pc.greater_equal(merged["n"], least)), totals])


def stripe_entries(docs: DataFrame, text: str = "text", lang: str = "lang", least: int = LEAST) -> DataFrame:
    """Frequent stripe entries ``lang``, ``prefix``, ``next``, ``n``; a null ``prefix`` marks a part of the language's word count."""
    size = docs.agg(F.sum(F.octet_length(text))).first()[0] or 0
    places = size // MERGE_BYTES + 1

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for batch in split_by_bytes(whole, "text", BATCH_BYTES):
                for place, stripes in batch_stripes(batch.column("text"), batch.column("lang"), places):
                    yield pa.RecordBatch.from_arrays([pa.array([place], pa.int64()), pa.array([stripes], pa.binary())], ["place", "stripes"])
            release_memory()

    def merge(group: pa.Table) -> pa.Table:
        found = merged_entries(group["stripes"], least)
        release_memory()
        return found.cast(pa.schema([("lang", pa.string()), ("prefix", pa.string()), ("next", pa.string()), ("n", pa.int64())]))

    plain = docs.select(F.col(text).cast("string").alias("text"), F.col(lang).cast("string").alias("lang"))
    return (plain.mapInArrow(count, "place long, stripes binary").groupBy("place")
            .applyInArrow(merge, "lang string, prefix string, next string, n long"))


def association(a: Column, left: Column, right: Column) -> Column:
    """floor(1000000 * a * a / (left * right)), in whole numbers of up to 38 digits."""
    whole = [x.cast("decimal(14,0)") for x in (a, left, right)]
    return F.call_function("div", F.lit(1000000).cast("decimal(7,0)") * whole[0] * whole[0], whole[1] * whole[2])


def scored_phrases(entries: DataFrame) -> DataFrame:
    """Frequent phrases that no longer one subsumes: ``lang``, ``phrase``, the count ``a``, and ``l``, ``r``, ``score`` of the weakest cut."""
    parts = entries.where("prefix IS NOT NULL").select("lang", F.ltrim(F.concat_ws(" ", "prefix", "next")).alias("part"), "n")
    phrases = entries.where("prefix != ''").select(
        "lang", "prefix", "next", F.concat_ws(" ", "prefix", "next").alias("phrase"), F.col("n").alias("a"))
    # A longer phrase subsumes the one that it begins with and the one that it ends with.
    longer = (phrases.where("instr(prefix, ' ') > 0")
              .select("lang", "a", F.explode(F.array(F.col("prefix"), F.expr("substr(phrase, instr(phrase, ' ') + 1)"))).alias("phrase"))
              .groupBy("lang", "phrase").agg(F.max("a").alias("longest")))
    left = phrases.join(longer, ["lang", "phrase"], "left").where(f"longest IS NULL OR 100 * longest < {SUBSUMED_PERCENT} * a")
    cuts = left.select("lang", "phrase", "a", F.posexplode(F.expr(
        "if(instr(prefix, ' ') > 0, array(struct(substring_index(phrase, ' ', 1) AS head, substring_index(phrase, ' ', -2) AS tail),"
        " struct(prefix AS head, next AS tail)), array(struct(prefix AS head, next AS tail)))")).alias("k", "cut"))
    heads, tails = (parts.select("lang", F.col("part").alias(name), F.col("n").alias(n)) for name, n in (("head", "l"), ("tail", "r")))
    return (cuts.select("lang", "phrase", "a", "k", "cut.*").join(heads, ["lang", "head"]).join(tails, ["lang", "tail"])
            .withColumn("score", association(F.col("a"), F.col("l"), F.col("r")))
            .groupBy("lang", "phrase").agg(F.min(F.struct("score", "k", "a", "l", "r")).alias("weakest"))
            .select("lang", "phrase", "weakest.a", "weakest.l", "weakest.r", "weakest.score"))


def collocations(docs: DataFrame, text: str = "text", lang: str = "lang", least: int = LEAST, top: int = TOP) -> DataFrame:
    """Each language's ``top`` phrases: ``lang``, ``rank``, ``phrase``, ``a``, ``l``, ``r``, ``n``, ``score``."""
    entries = materialize(stripe_entries(docs, text, lang, least), "stripe-entries")
    totals = entries.where("prefix IS NULL").groupBy("lang").agg(F.sum("n").alias("n"))
    best = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    ranked = scored_phrases(entries).withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= top)
    return ranked.join(totals, "lang").select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score")


def document_collocations(spark: SparkSession, root: str) -> DataFrame:
    """The strongest phrases of every language of the documents."""
    return collocations(spark.read.parquet(table_path(root, "documents")))
