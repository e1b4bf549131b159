"""Document operators on small made-up texts: exact results by brute force, learned ones on texts left out."""

import hashlib
import math
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from headway.llm import byte_bpe, language, packing, rules, toxicity
from headway.llm.tokens import tokenizer_file

WORD = re.compile(r"[^\x20\x09-\x0D]+")
# Made up, with odd spacing, repeats, symbols, a very long text and missing ones.
TEXTS = [
    None, "", "  \n\t ", "one", "a b c a b c a b c\nx\nx\n\nx", "Lines \x0b here # $ % &\r\n| <tag>", "naïve – 日本 12  34 ",
    "the same line\nthe same line\nthe same line", "long text again and again " * 4000, "it's <|endoftext|> fine",
]


@pytest.fixture(scope="module")
def docs(spark):
    # Extra columns have the names of results.
    return spark.createDataFrame([(k, t, "own", 7) for k, t in enumerate(TEXTS)],
                                 "doc_id long, text string, score string, n_words int")


def test_rule_measurements(docs):
    for row in rules.rule_ledger(docs, ["doc_id", "n_words"]).collect():
        text = TEXTS[row.doc_id] or ""
        words = WORD.findall(text)
        lines = [line for line in text.split("\n") if WORD.search(line)]
        windows = [tuple(words[k : k + 3]) for k in range(len(words) - 2)]
        often = Counter(windows)
        repeated = {k + d for k, window in enumerate(windows) if often[window] > 1 for d in range(3)}
        assert (row.n_words, row.word_chars, row.n_symbols, row.n_dup_lines, row.n_repeat_words) == (
            len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated))


def test_ablation_counts_bits(docs):
    ledger = rules.rule_ledger(docs, ["doc_id"])
    rows = rules.apply_policy(ledger).collect()
    for found in rules.ablation(ledger).collect():
        bit = rules.policy_mask((found.rule,))
        assert found.rejected == sum(bool(r.failed & bit) for r in rows)
        assert found.rejected_alone == sum(r.failed == bit for r in rows)


def test_byte_round_trip(docs):
    ranks = byte_bpe.rank_file("byte_bpe_multi_50k.tiktoken")
    bpe = byte_bpe.load_ranks(ranks)
    for row in byte_bpe.round_trip(docs, ranks, ["doc_id"]).collect():
        ids = bpe.encode_ordinary(TEXTS[row.doc_id] or "")
        assert row.n_tokens == len(ids)
        assert row.ids_sha256 == hashlib.sha256(",".join(map(str, ids)).encode()).hexdigest()
        assert row.decoded_sha256 == hashlib.sha256((TEXTS[row.doc_id] or "").encode()).hexdigest()
    decoded = byte_bpe.decode_ids(byte_bpe.encode_texts(docs, ranks, ["doc_id"]), ranks, ["doc_id"]).collect()
    assert {r.doc_id: bytes(r.bytes).decode() for r in decoded} == {k: t or "" for k, t in enumerate(TEXTS)}


def test_long_texts_are_cut_at_safe_places():
    bpe = byte_bpe.load_ranks(byte_bpe.rank_file("byte_bpe_multi_50k.tiktoken"))
    rng = random.Random(1)
    text = "".join(rng.choice("ab  \n\t'x1.") for _ in range(3000))
    cut = list(byte_bpe.parts(text, 50))
    assert len(cut) > 20 and "".join(cut) == text
    assert [i for part in cut for i in bpe.encode_ordinary(part)] == bpe.encode_ordinary(text)


def test_packing_is_gapless_and_tight(docs):
    definition = tokenizer_file("byte_bpe_50k.json")
    library = Tokenizer.from_str(definition)
    pieces = packing.pack_documents(docs, definition).collect()
    by_sequence, by_document = {}, {}
    for p in pieces:
        by_sequence.setdefault(p.sequence_id, []).append(p)
        by_document.setdefault(p.doc_id, []).append(p)
    for own in by_sequence.values():
        place = 0
        for p in sorted(own, key=lambda p: p.offset):
            assert p.offset == place
            place += p.length
        assert place <= packing.SEQUENCE_TOKENS
    for key, text in enumerate(TEXTS):
        ids = np.array([*library.encode(text or "", add_special_tokens=False).ids, packing.END_TOKEN], "<u4")
        place = 0
        for p in sorted(by_document[key], key=lambda p: p.piece):
            assert p.start == place and p.ids_crc32 == zlib.crc32(ids[place : place + p.length])
            place += p.length
        assert place == len(ids)


def test_runs_pack_like_one_piece_at_a_time():
    rng = random.Random(7)
    lengths = sorted((rng.randint(1, 50) for _ in range(400)), reverse=True)
    rooms = []
    for length in lengths:
        fitting = [k for k, room in enumerate(rooms) if room >= length]
        if fitting:
            best = min(fitting, key=lambda k: rooms[k])
            rooms[best] -= length
        else:
            rooms.append(50 - length)
    assert packing.best_fit_decreasing(Counter(lengths), 50)[1] == len(rooms)


def test_language_of_new_texts(spark):
    rng = random.Random(5)
    syllables = {"aa": ["ka", "lo", "mi", "tu"], "bb": ["schn", "ver", "ung", "keit"], "cc": ["ção", "não", "lh", "qu"]}

    def text(lang):
        return " ".join("".join(rng.choices(syllables[lang], k=3)) for _ in range(30))

    learned = spark.createDataFrame([(text(lang), lang) for lang in syllables for _ in range(20)] + [(None, "aa"), ("x", None)],
                                    "text string, lang string")
    new = [(lang, text(lang)) for lang in syllables for _ in range(10)] + [("und", None), ("und", ""), ("und", "12 + 3")]
    found = language.identify_languages(spark.createDataFrame(new, "own string, text string"),
                                        language.learn_filters(learned), ["own"]).collect()
    assert len(found) == len(new) and all(r.own == r.lang_pred and 0 <= r.score <= 1 for r in found)
    none = language.identify_languages(learned, language.learn_filters(learned.limit(0)), ["lang"]).collect()
    assert {r.lang_pred for r in none} == {"und"}


def test_toxic_words_are_found(spark):
    rng = random.Random(6)
    plain = [f"word{k}" for k in range(80)]

    def text(toxic):  # made-up insults among made-up words
        words = rng.choices(plain, k=40)
        if toxic:
            words[rng.randrange(40)], words[rng.randrange(40)] = "blargh", "Snorf!"
        return " ".join(words)

    labelled = [(text(k % 4 == 0), int(k % 4 == 0)) for k in range(400)] + [(None, 1), ("", 0), ("word1", None)]
    tagger = toxicity.learn_tagger(spark.createDataFrame(labelled, "text string, toxic int"))
    new = [(k, text(k % 2)) for k in range(40)] + [(100, None), (102, "")]
    for row in toxicity.score_toxicity(spark.createDataFrame(new, "doc_id int, text string"), tagger, ["doc_id", "text"]).collect():
        assert (row.score >= 0.3) == bool(row.doc_id % 2)
        assert {row.text[s.start : s.end] for s in row.spans} <= {"blargh", "Snorf"} and bool(row.spans) == bool(row.doc_id % 2)


def test_chain_matches_plain_products():
    steps, vector = np.random.default_rng(3).random((57, 2, 2)) + 0.1, np.ones(2)
    for found, step in zip(toxicity.chain(steps), steps, strict=True):
        vector = vector @ step
        assert np.allclose(found, vector / vector.sum())


def test_long_white_space_is_encoded():
    ranks = byte_bpe.rank_file("byte_bpe_multi_50k.tiktoken")
    library = byte_bpe.encoding(ranks)
    for text in (" " * 2500 + "a", "x" + "\n" * 2100, "a" + " \t" * 1200 + "1" + "　" * 2000 + " é", " " * 1999 + "."):
        assert byte_bpe.encode(ranks, text).tolist() == library.encode_ordinary(text)
    for text in (" " * 1_000_000 + "x", "a" * 1_000_000):  # the first is too long for the library's pattern
        assert library.decode_bytes(byte_bpe.encode(ranks, text).tolist()).decode() == text


def test_kept_columns_may_have_any_name(spark):
    docs = spark.createDataFrame([(1, "a b", "kept", 7)], "n_lines int, text string, _words string, n_words int")
    row = rules.rule_ledger(docs, ["n_lines", "_words", "n_words"]).first()
    assert (row.n_lines, row["_words"], row.n_words) == (1, "kept", 2)


def test_texts_in_large_scripts_are_kept(spark):
    """Made-up texts: one language of a few letters, one of thousands of characters, and noise in a script of neither."""
    rng = random.Random(5)
    latin = [" ".join(rng.choices(["the", "house", "and", "garden", "is", "old"], k=60)) for _ in range(40)]
    large = ["".join(chr(0x4E00 + int(rng.paretovariate(0.5)) % 4000) for _ in range(200)) for _ in range(40)]
    rows = [(k, text, lang) for k, (text, lang) in enumerate([(t, "en") for t in latin] + [(t, "zh") for t in large])]
    noise = [(900, "กขฃ" * 40, None), (901, "123 456", None), (902, None, None)]
    docs = spark.createDataFrame([(*r, "made up", 0) for r in rows + noise], "doc_id long, text string, lang string, source string, n_chars int")
    kept = {r.doc_id for r in corpus_pipeline.keep_known_languages(spark, docs, "").collect()}
    assert kept == {k for k, *_ in rows}
    unlabelled = docs.withColumn("lang", F.lit(None).cast("string"))
    assert corpus_pipeline.keep_known_languages(spark, unlabelled, "").count() == len(rows) + 1
