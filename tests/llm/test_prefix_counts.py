"""Token counts at every prefix, against encoding every prefix with the tokenizer's library."""

import random

import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from headway.llm.prefix_counts import PrefixCounter, prefix_token_counts, token_budgets
from headway.llm.tokens import tokenizer_file

# Made-up texts with odd spacing, endings, scripts and a special string.
TEXTS = [
    "", " ", "a", "They're here, and we'll  see\n\n them 've\tgone!", "  two  spaces \n x", "naïve façade – 日本語 текст",
    "stop<|endoftext|> go", "aaaaaaaaaaaaaaaaaaaa ======== 1234567", "trailing  ", " odd spaces  here",
    "x 's y's", "the " * 30,
]


@pytest.fixture(scope="module")
def definition():
    return tokenizer_file("byte_bpe_50k.json")


def test_every_prefix_matches_the_library(definition):
    rng = random.Random(3)
    texts = TEXTS + ["".join(rng.choice("aeinrst ht'\n.") for _ in range(60)) for _ in range(40)]
    counter, library = PrefixCounter(definition), Tokenizer.from_str(definition)
    counts, ends = counter.count(pa.array(texts))
    for text, start, end in zip(texts, ends[:-1], ends[1:], strict=True):
        own = counts[start:end]
        assert len(own) == len(text.encode())
        for n in range(1, len(text) + 1):
            expected = len(library.encode(text[:n], add_special_tokens=False).ids)
            assert own[len(text[:n].encode()) - 1] == expected, (text[:n], expected)


def test_budget_is_the_longest_fitting_prefix(spark, definition):
    docs = spark.createDataFrame([(k, t) for k, t in enumerate([*TEXTS, None])], "doc_id int, text string")
    library = Tokenizer.from_str(definition)
    for row in token_budgets(docs, definition, 5, ["doc_id", "text"]).collect():
        text = row.text or ""
        fitting = [n for n in range(len(text) + 1) if len(library.encode(text[:n], add_special_tokens=False).ids) <= 5]
        assert row.fitting_bytes == len(text[: fitting[-1]].encode())
        assert row.n_tokens == len(library.encode(text, add_special_tokens=False).ids)


def test_stored_counts_start_at_the_empty_prefix(spark, definition):
    docs = spark.createDataFrame([(1, "hello world"), (2, None)], "doc_id int, text string")
    found = {r.doc_id: r.token_counts for r in prefix_token_counts(docs, definition, ["doc_id"]).collect()}
    assert found[2] == [0] and found[1][0] == 0 and len(found[1]) == 12 and found[1][-1] == 2


@pytest.mark.parametrize("text", [" " * 1_000_000 + "x", "ab" * 500_000, "é" * 1500 + "\n" * 1500])
def test_long_unbroken_texts_are_counted(definition, text):
    counts, _ = PrefixCounter(definition).count(pa.array([text]))
    assert counts[-1] == len(Tokenizer.from_str(definition).encode(text, add_special_tokens=False).ids)
