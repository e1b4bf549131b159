"""Token ids of whole texts with a tokenizer file of the ``tokenizers`` library.

No pattern of these tokenizers reaches from a character that is not white space into white
space after it. So a text falls into pieces before each such space whose ids, joined,
are the ids of the text. Words repeat, so each distinct piece of a batch is encoded once.

For tokenizers of word ends in lower case and for byte-level ones (``FORMS``), tiktoken encodes the pieces, which gives the
same ids in a fraction of the time. For others the library encodes the pieces, except those that it has seen lately.
"""

from __future__ import annotations

import json
import os
import re
import unicodedata
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from tokenizers import Tokenizer

from headway.llm.batches import lasting
from headway.llm.byte_bpe import PATTERN

# White space before a space: a text with it is encoded as one piece.
RUN_OF_SPACES = r"[\s\x0b\x1c-\x1f\x{85}\p{Z}] "
REMEMBERED = 100_000
# Text per batch: the more, the fewer pieces are looked up again.
PIECE_BYTES = 4 << 20

# Stands between pieces that are encoded together.
SEPARATOR = "\0"
# Longer pieces go to the library, which takes in letters or white space without end.
LONG_PIECE = 1000
# Characters that Arrow's patterns don't know the kind of, as they are newer.
UNKNOWN = r"[^\p{L}\p{M}\p{N}\p{P}\p{S}\p{Z}\p{C}]"
# What a definition says about texts if it drops white space, ignores case and marks the ends of words.
WORD_FORM = {
    "truncation": None,
    "normalizer": {"type": "Sequence", "normalizers": [
        {"type": "NFC"}, {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "}, {"type": "Lowercase"}]},
    "pre_tokenizer": {"type": "Sequence", "pretokenizers": [
        {"type": "Split", "pattern": {"Regex": r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"},
         "behavior": "Removed", "invert": True},
        {"type": "ByteLevel", "add_prefix_space": False, "trim_offsets": True, "use_regex": False}]},
}
# What it says if it keeps texts as they are.
BYTE_FORM = {
    "truncation": None,
    "normalizer": None,
    "pre_tokenizer": {"type": "ByteLevel", "add_prefix_space": False, "trim_offsets": True, "use_regex": True},
}
# The forms by the mark that ends a word.
FORMS = {"</w>": WORD_FORM, "": BYTE_FORM}
# The words of the first form, for Arrow, whose \s is white space in ASCII only.
WORD = r"'s|'t|'re|'ve|'m|'ll|'d|\p{L}+|\p{N}|[^\x00\s\x0b\x{85}\p{Z}\p{L}\p{N}]+"


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """The content of a tokenizer file in ``folder``, by default the one that TOKENIZER_DIR names."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as file:
        return file.read()


def byte_characters() -> dict[str, int]:
    """The characters that stand for bytes in the vocabulary: printable ones for themselves, the rest from U+0100 on."""
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(0x100 + k): b for k, b in enumerate(others)}


def split_texts(texts: pa.Array) -> tuple[list[pa.Array], np.ndarray, np.ndarray]:
    """The distinct pieces of texts, the number of the piece at each place, and each text's first place with a closing one.

    Pieces are numbered through three arrays: those after a space, those that begin a text, and texts that are one piece.
    A null text is an empty one.
    """
    texts = texts.fill_null("")
    whole = pc.match_substring_regex(texts, RUN_OF_SPACES)
    lists = pc.split_pattern(pc.if_else(whole, "", texts), " ")
    words = lists.flatten().dictionary_encode()
    code = np.asarray(words.indices).astype(np.int64)
    ends = np.asarray(lists.offsets) - lists.offsets[0].as_py()
    # A text's first piece has no space before it, or is the whole text.
    first = ends[:-1]
    beginnings, place = np.unique(code[first], return_inverse=True)
    code[first] = len(words.dictionary) + place
    alone = np.flatnonzero(np.asarray(whole))
    code[first[alone]] = len(words.dictionary) + len(beginnings) + np.arange(len(alone))
    spaced = pc.binary_join_element_wise("", words.dictionary, " ")
    return [spaced, words.dictionary.take(pa.array(beginnings)), texts.filter(whole)], code, ends


class PieceValues:
    """Looks up a list of 32-bit numbers for every piece of a batch of texts.

    A subclass says in ``compute`` what a piece's numbers are. Pieces that came lately are remembered.
    """

    def __init__(self) -> None:
        self.recent: dict[str, bytes] = {}
        self.older: dict[str, bytes] = {}

    def compute(self, pieces: list[str]) -> list[bytes]:
        raise NotImplementedError

    def remembered(self, pieces: list[str]) -> list[bytes]:
        """As ``compute``, for distinct short pieces that are likely to come again."""
        found = [self.recent.get(p) or self.older.get(p) for p in pieces]
        missing = [k for k, values in enumerate(found) if values is None]
        for start in range(0, len(missing), 20_000):
            some = missing[start : start + 20_000]
            for k, values in zip(some, self.compute([pieces[k] for k in some]), strict=True):
                found[k] = values
        if len(self.recent) > REMEMBERED:
            self.older, self.recent = self.recent, {}
        self.recent.update(zip(pieces, found, strict=True))
        return found

    def look_up(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """All pieces' numbers in text order, each piece's offset in them, and each text's first piece.

        Both kinds of offsets end with a closing one. A null text is an empty one.
        """
        (spaced, beginnings, alone), code, ends = split_texts(texts)
        values = self.remembered(spaced.to_pylist())
        values += self.compute(beginnings.to_pylist())
        for text in alone:
            values += self.compute([text.as_py()])
        sizes = np.fromiter(map(len, values), np.int64, len(values)) // 4
        starts = np.concatenate([[0], np.cumsum(sizes)])
        lengths = sizes[code]
        offsets = np.concatenate([[0], np.cumsum(lengths)])
        take = np.repeat(starts[code] - offsets[:-1], lengths) + np.arange(offsets[-1])
        return np.frombuffer(b"".join(values), "<u4")[take], offsets, ends


class PieceEncoder(PieceValues):
    """Token ids of texts, with special strings handled as the library does by default."""

    def __init__(self, definition: str) -> None:
        super().__init__()
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_str(definition)

    def compute(self, pieces: list[str]) -> list[bytes]:
        return [np.array(found.ids, "<u4").tobytes()
                for found in self.tokenizer.encode_batch_fast(pieces, add_special_tokens=False)]

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The texts' ids one after the other, and the offsets at which each text's begin and end."""
        ids, offsets, first = self.look_up(texts)
        return ids, offsets[first]


class RankEncoder(PieceEncoder):
    """As ``PieceEncoder``, for definitions of a known form: tiktoken encodes all distinct pieces of a batch in one go.

    Where words end in a mark, a space stands for it, as words hold none.
    """

    def __init__(self, definition: str) -> None:
        super().__init__(definition)
        loaded = json.loads(definition)
        byte_of, end = byte_characters(), loaded["model"]["end_of_word_suffix"] or ""
        ranks = {}
        for token, rank in loaded["model"]["vocab"].items():
            word = token.removesuffix(end) or token
            ranks[bytes(byte_of[c] for c in word) + b" " * (word != token)] = rank
        self.separator = self.tokenizer.get_vocab_size()
        self.marks_ends = bool(end)
        self.ranks = tiktoken.Encoding("pieces", pat_str=r"\S+ " if end else PATTERN, mergeable_ranks=ranks,
                                       special_tokens={SEPARATOR: self.separator})
        # What may come out otherwise than from the library.
        self.odd = "|".join([r"\x00", *[UNKNOWN] * self.marks_ends, *(re.escape(token["content"]) for token in loaded["added_tokens"])])

    @staticmethod
    def takes(loaded: dict[str, Any]) -> bool:
        """Whether a definition has a known form, and ids in the order of merges, by which tiktoken merges."""
        model, unusual = loaded["model"], ("dropout", "ignore_merges", "continuing_subword_prefix")
        form = FORMS.get(model.get("end_of_word_suffix") or "")
        if not form or any(loaded.get(key) != value for key, value in form.items()) or any(map(model.get, unusual)):
            return False
        made = [model["vocab"]["".join(merge).replace(" ", "")] for merge in model.get("merges", [])]
        return bool(made) and made == sorted(set(made))

    def prepare(self, text: str) -> str:
        """The text as it is, or in lower case with a space after each word if words end in a mark."""
        if not self.marks_ends:
            return text
        # In lower case, Python writes a sigma that ends a word in another way than the library.
        lower = unicodedata.normalize("NFC", text).replace("Σ", "σ").lower()
        return pc.replace_substring_regex(pa.array([lower]), WORD, r"\0 ")[0].as_py()

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        groups, code, ends = split_texts(texts)
        pieces = pa.concat_arrays(groups)
        odd = pc.or_(pc.greater(pc.binary_length(pieces), LONG_PIECE), pc.match_substring_regex(pieces, self.odd))
        plain = pieces.filter(pc.invert(odd))
        joined = pc.binary_join(pa.ListArray.from_arrays([0, len(plain)], plain), SEPARATOR)[0].as_py()
        found = self.ranks.encode_to_numpy(self.prepare(joined + SEPARATOR), allowed_special="all")
        sizes = np.diff(np.flatnonzero(found == self.separator), prepend=-1)[: len(plain)] - 1
        others = [np.frombuffer(self.compute([piece.as_py()])[0], "<u4") for piece in pieces.filter(odd)]
        ids = np.concatenate([found[found != self.separator], *others])
        offsets = np.cumsum(np.concatenate([[0], sizes, [len(x) for x in others]]), dtype=np.int32)
        # The odd pieces' ids come last.
        place = np.argsort(np.argsort(np.asarray(odd), kind="stable"))
        lists = pa.ListArray.from_arrays(pa.array(offsets), pa.array(ids)).take(pa.array(place[code]))
        return np.asarray(lists.values), np.asarray(lists.offsets).astype(np.int64)[ends]


def make_encoder(definition: str) -> PieceEncoder:
    """The encoder that suits a tokenizer's definition."""
    return (RankEncoder if RankEncoder.takes(json.loads(definition)) else PieceEncoder)(definition)


def piece_encoder(definition: str) -> PieceEncoder:
    """The Python worker's encoder for a tokenizer; what it remembers serves all tasks."""
    return lasting("piece encoder", definition, make_encoder)
