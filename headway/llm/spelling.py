"""Spelling variants grouped under the form that most texts use.

The vocabulary is counted over all documents, then every word is looked up in it with one
error allowed. A word with one error still has one of its halves right, so the search matches one
half exactly and goes on across the other with one error. Searching from the right half
uses an FM-index over the delimited vocabulary; searching from the left half uses the same index over
the reversed words. Intervals of suffix ranks stand for all words that a partial match may belong to.

Words are dealt out by their halves, so each index holds only the words that can match there,
and no task sees the whole vocabulary. Halves that very many words share are split into parts,
each searched by all words with that half.

Words are runs of ASCII letters and U+00C0 to U+00FF, with A-Z lower-cased. Null and empty texts have none;
an empty table gives no words. Repeated rows count each time. Two words are near if one inserted, deleted or
replaced character turns one into the other.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from headway.llm.batches import release_memory, split_by_bytes
from headway.llm.words import coded_words, lowered_bytes
from headway.session import materialize

LETTERS = 6
LEAST = 5
# A form is at least so many times as frequent as its variant.
RATIO = 5
BATCH_BYTES = 16 << 20
# Words for which the vocabulary gets one more index, and the most words with one half that an index holds.
INDEX_WORDS, PART_WORDS = 20_000, 20_000


def text_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray, np.ndarray]:
    """The distinct words of some texts, and each occurrence's word, text and first byte in ``lowered_bytes``."""
    data, ends = lowered_bytes(texts)
    # In UTF-8, U+00C0 to U+00FF are the byte C3 and one more.
    latin = data == 0xC3
    words, codes, begins = coded_words(data, latin | np.concatenate([[False], latin[:-1]]) | ((data >= 97) & (data <= 122)))
    return words, codes, np.searchsorted(ends, begins, "right") - 1, begins


def word_counts(docs: DataFrame, text: str = "text", letters: int = LETTERS, least: int = LEAST) -> DataFrame:
    """Words of ``letters`` or more characters that occur ``least`` times or more: ``word``, ``n``."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for batch in split_by_bytes(whole, text, BATCH_BYTES):
                words, codes, *_ = text_words(batch.column(text))
                found = pa.table({"word": words.cast(pa.string()), "n": np.bincount(codes, minlength=len(words))})
                yield from found.filter(pc.greater_equal(pc.utf8_length(found["word"]), letters)).to_batches()
            release_memory()

    return (docs.select(F.col(text).cast("string").alias(text)).mapInArrow(count, "word string, n long")
            .groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= least))


class SuffixIntervals:
    """An FM-index over distinct words, each followed by a delimiter, that finds words by their endings.

    Suffixes end at their word's delimiter; equal ones are in the order of their words. ``codes`` are the
    words' characters without delimiters, each 1 or more, and ``sizes`` the words' lengths.
    """

    def __init__(self, codes: np.ndarray, sizes: np.ndarray):
        ends = np.cumsum(sizes + 1)
        self.size = n = int(ends[-1])
        text = np.zeros(n, np.int64)
        inside = np.ones(n, bool)
        inside[ends - 1] = False
        text[inside] = codes
        word = np.repeat(np.arange(len(sizes)), sizes + 1)
        left = ends[word] - np.arange(n)  # characters up to and with the delimiter
        self.base = n + int(codes.max(initial=0)) + 2  # above every rank and character
        rank, reach = text, 1
        while reach < left.max():
            on = np.zeros(n, np.int64)
            on[: n - reach] = np.where(left[: n - reach] > reach, rank[reach:] + 1, 0)
            rank = np.unique(rank * self.base + on, return_inverse=True)[1]
            reach *= 2
        order = np.argsort(rank, kind="stable")
        # What comes before each suffix, in the suffixes' order: a word's first character follows a delimiter.
        first = np.ones(n, bool)
        first[1:] = ~inside[:-1]
        self.before = np.where(first, 0, np.concatenate([[0], text[:-1]]))[order]
        self.begun = word[order][self.before == 0]
        self.places = np.sort(self.before * (n + 1) + np.arange(n))

    def extend(self, symbols: np.ndarray, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The intervals of the suffixes that have one more symbol in front."""
        at = symbols * (self.size + 1)
        return np.searchsorted(self.places, at + low), np.searchsorted(self.places, at + high)

    def extensions(self, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The characters that occur in front of the suffixes of each interval: the interval's place and the character."""
        sizes = high - low
        owner = np.repeat(np.arange(len(low)), sizes)
        symbol = self.before[np.repeat(low - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())]
        return np.divmod(np.unique((owner * self.base + symbol)[symbol > 0]), self.base)


def words_with_one_error(index: SuffixIntervals, codes: np.ndarray, sizes: np.ndarray, exact: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of a searched word and an indexed word that ends with its last ``exact`` characters and differs by one error before them."""
    ends = np.cumsum(sizes)
    word = np.arange(len(sizes))
    low, high = np.zeros(len(sizes), np.int64), np.full(len(sizes), len(index.begun))  # all suffixes that are a delimiter only
    done: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []
    wrong = [np.zeros(0, np.int64)] * 4  # partial matches with the error behind them: word, characters left, interval
    step = 0
    while len(word) or len(wrong[0]):
        begun = []
        able = exact[word] <= step
        if able.any():
            asked, left = word[able], sizes[word[able]] - step
            spans, span = np.unique(low[able] * (index.size + 1) + high[able], return_inverse=True)
            owner, symbol = index.extensions(*np.divmod(spans, index.size + 1))
            new_low, new_high = index.extend(symbol, *(x[owner] for x in np.divmod(spans, index.size + 1)))
            starts = np.searchsorted(owner, np.arange(len(spans) + 1))
            n = np.diff(starts)[span]
            each = np.repeat(np.arange(len(asked)), n)
            branch = np.repeat(starts[span] - np.cumsum(n) + n, n) + np.arange(n.sum())
            begun.append((asked[each], left[each], new_low[branch], new_high[branch]))  # a character more
            more = left > 0
            begun.append((asked[more], left[more] - 1, low[able][more], high[able][more]))  # a character less
            own = codes[np.maximum(ends[asked] - step - 1, 0)]
            other = (left[each] > 0) & (symbol[branch] != own[each])
            begun.append((asked[each][other], left[each][other] - 1, new_low[branch][other], new_high[branch][other]))
        wrong = [np.concatenate(x) for x in zip(wrong, *begun, strict=True)]
        whole = wrong[1] == 0
        done.append((wrong[0][whole], wrong[2][whole], wrong[3][whole]))
        wrong = [x[~whole] for x in wrong]
        symbol = codes[ends[wrong[0]] - sizes[wrong[0]] + wrong[1] - 1]
        wrong[2], wrong[3] = index.extend(symbol, wrong[2], wrong[3])
        wrong[1] = wrong[1] - 1
        wrong = [x[wrong[3] > wrong[2]] for x in wrong]
        on = sizes[word] > step
        word, low, high = word[on], low[on], high[on]
        low, high = index.extend(codes[ends[word] - step - 1], low, high)
        word, low, high = (x[high > low] for x in (word, low, high))
        step += 1
    asked, low, high = (np.concatenate(x) for x in zip(*done, strict=True))
    low, high = index.extend(np.zeros(len(asked), np.int64), low, high)  # the whole indexed word is matched
    asked, low = asked[high > low], low[high > low]
    pairs = np.unique(asked * (len(index.begun) + 1) + index.begun[low])
    return np.divmod(pairs, len(index.begun) + 1)


def characters(words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The words' characters, numbered from 1, and the words' lengths."""
    text = "".join(words.to_pylist())
    return np.frombuffer(text.encode("utf-32-le"), np.uint32).astype(np.int64) + 1, np.asarray(pc.utf8_length(words), np.int64)


def exact_part(size: Column, turned: bool) -> Column:
    """How many characters at the end of a word of that size are matched exactly: its right half or, in a turned word, its left one."""
    return F.floor((size + (0 if turned else 1)) / 2).cast("int")


def one_way_pairs(counts: DataFrame, turned: bool, places: int) -> DataFrame:
    """Pairs of near words that agree in the first word's right half; of turned words, in its left half."""
    words = counts.select("word", "n", F.length("word").alias("size"), F.xxhash64("word").alias("mark"))
    # An indexed word may be one character longer or shorter than the one that looks for it.
    indexed = words.withColumn("ending", F.explode(F.array_distinct(F.array(
        *(F.call_function("right", F.col("word"), exact_part(F.col("size") + d, turned)) for d in (-1, 0, 1))))))
    split = (indexed.groupBy("ending").agg(F.ceil(F.count(F.lit(1)) / PART_WORDS).cast("int").alias("parts")).where("parts > 1"))
    searched = (words.withColumn("exact", exact_part(F.col("size"), turned)).withColumn("ending", F.expr("right(word, exact)"))
                .join(split, "ending", "left").withColumn("parts", F.coalesce("parts", F.lit(1)))
                .withColumn("part", F.explode(F.sequence(F.lit(0), F.col("parts") - 1))))
    indexed = (indexed.join(split, "ending", "left").withColumn("parts", F.coalesce("parts", F.lit(1)))
               .withColumn("part", F.pmod("mark", "parts").cast("int")).withColumn("exact", F.lit(None).cast("int")))
    both = indexed.unionByName(searched).select(
        "word", "n", "mark", "exact", "part", "parts", F.pmod(F.xxhash64("ending", "part"), F.lit(places)).alias("place"))

    def search(group: pa.Table) -> pa.Table:
        asked = group.filter(pc.is_valid(group["exact"]))
        kept = group.filter(pc.is_null(group["exact"])).group_by(["word", "n", "mark"], use_threads=False).aggregate([])
        one, other = np.zeros((2, 0), np.int64)
        if len(kept) and len(asked):
            one, other = words_with_one_error(
                SuffixIntervals(*characters(kept["word"])), *characters(asked["word"]), np.asarray(asked["exact"], np.int64))
            # A word of another part may be here for another ending; it is found where its own part is.
            part, parts = (np.asarray(asked[c], np.int64)[one] for c in ("part", "parts"))
            own = np.asarray(kept["mark"], np.int64)[other] % parts == part
            one, other = one[own], other[own]
        release_memory()
        return pa.table({"word": asked["word"].take(pa.array(one)), "near": kept["word"].take(pa.array(other)),
                         "near_n": kept["n"].take(pa.array(other))})

    return both.groupBy("place").applyInArrow(search, "word string, near string, near_n long")


def near_words(counts: DataFrame) -> DataFrame:
    """Ordered pairs of near words, each once: ``word``, ``near`` and the latter's count ``near_n``."""
    places = 2 * counts.count() // INDEX_WORDS + 1
    turned = one_way_pairs(counts.withColumn("word", F.reverse("word")), True, places)
    turned = turned.select(F.reverse("word").alias("word"), F.reverse("near").alias("near"), "near_n")
    found_before = F.endswith("near", F.call_function("right", F.col("word"), exact_part(F.length("word"), False)))
    return one_way_pairs(counts, False, places).unionAll(turned.where(~found_before))


def spelling_variants(counts: DataFrame, ratio: int = RATIO) -> DataFrame:
    """For each counted word its ``form``, the ``root`` that forms lead to, ``n``, ``n_near`` and ``form_n``."""
    counts = materialize(counts.select("word", "n"), "vocabulary")
    best = near_words(counts).groupBy("word").agg(
        F.count(F.lit(1)).alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("less"), "near")).alias("best"))
    chosen = counts.join(best, "word", "left").withColumn("taken", -F.col("best.less") >= ratio * F.col("n"))
    variants = materialize(chosen.select(
        "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"),
        F.when(F.col("taken"), F.col("best.near")).alias("form"), F.when(F.col("taken"), -F.col("best.less")).alias("form_n")), "variants")
    # Each round doubles how many forms are followed; a form is more frequent by the ratio, so few rounds do.
    roots = variants.where("form IS NOT NULL").select("word", F.col("form").alias("root"))
    while True:
        after = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        followed = materialize(roots.join(after, "root", "left"), "spelling-roots")
        roots = followed.select("word", F.coalesce("next", "root").alias("root"))
        if followed.where("next IS NOT NULL").isEmpty():
            break
    return (variants.join(roots, "word", "left")
            .select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"))
