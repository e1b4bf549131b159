"""Token ids of whole texts: equal to those of the tokenizers library, which is only asked where it has to be."""

import random

import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from headway.llm.tokens import piece_encoder, tokenizer_file

# Invented texts of characters that tokenizers treat in ways of their own.
PARTS = ["a", "B", "the", "It's", "'S", "'ll", "7", "42", "é", "é", "́", "İ", "ΣΑΣ", "ß", "Ǆ", "한", "하", "中文", "½", "Ⅷ", "_", "...",
         "?!", " ", " ", " ", "  ", "\n", "\n\n", "\t", "\x0b", "\x1c", "\x85", "\xa0", "　", "​", "\0", "👍🏽", "Ᲊ", "</w>", "<|endoftext|>",
         "<|EndOfText|>"]
NAMES = ["word_bpe_49k.json", "byte_bpe_50k.json"]


def texts():
    pick = random.Random(5)
    made = ["".join(pick.choices(PARTS, k=pick.randint(1, 12))) for _ in range(3000)]
    return [None, "", " ", "\n" * 3000, "x" * 3000, "no end " * 500, *made, *made[:50], None]


@pytest.mark.parametrize("name", NAMES)
def test_ids_are_those_of_the_library(name):
    definition, given = tokenizer_file(name), texts()
    ids, ends = piece_encoder(definition).encode(pa.array(given))
    expected = Tokenizer.from_str(definition).encode_batch([text or "" for text in given], add_special_tokens=False)
    assert [ids[a:b].tolist() for a, b in zip(ends[:-1], ends[1:], strict=True)] == [found.ids for found in expected]


@pytest.mark.parametrize("name", NAMES)
def test_library_encodes_odd_pieces_only(name, monkeypatch):
    encoder, asked = piece_encoder(tokenizer_file(name)), []
    compute = encoder.compute
    monkeypatch.setattr(encoder, "compute", lambda pieces: asked.extend(pieces) or compute(pieces))
    encoder.encode(pa.array(["Plain words, été and Straße.", "More\nof them  here", "one <|endoftext|> of its own", None]))
    assert asked == [" <|endoftext|>"]


@pytest.mark.parametrize("name", NAMES)
def test_no_texts(name):
    ids, ends = piece_encoder(tokenizer_file(name)).encode(pa.array([], pa.string()))
    assert (len(ids), ends.tolist()) == (0, [0])
