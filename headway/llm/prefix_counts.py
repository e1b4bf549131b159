"""Exact token counts at every prefix of a text, by dynamic programming.

Byte-pair encoding has two useful properties: a sequence of tokens is the encoding of
its bytes exactly if each neighbouring pair is the encoding of its own bytes, and the
encoding of a prefix is followed by one last token only. So the encoding of a piece's
first ``i`` bytes is that of a shorter prefix plus the one token that ends at ``i`` and
fits behind it, and one pass gives the token count of every prefix. With these counts,
questions on truncation and budgets need no further encoding.

A text is split into pieces by the tokenizer's own pattern; counts add up over pieces.
Words repeat, so a piece's counts are worked out once and remembered for a while. Many
pieces are worked out side by side, byte by byte; an automaton over the vocabulary then tells
which tokens end at a byte.
"""

from __future__ import annotations

import json

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from headway.llm.batches import annotate, lasting, text_offsets
from headway.llm.tokens import PieceValues, byte_characters, tokenizer_file
from headway.sources.tables import table_path

# The split pattern of the byte-level tokenizers.
PATTERN = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
TOKEN_LIMIT = 512
# Longer pieces are worked out alone: few others would keep them company to their end.
LONG_PIECE = 400
PAIR_BITS = 20


class SuffixTokens:
    """For each byte of a text, the longest token that ends there, and for each token the next longest at its end.

    ``follow[state, byte]`` is the next state, ``ending[state]`` that token, and
    ``shorter[token]`` the longest token that ends as the token does.
    """

    def __init__(self, ids: dict[bytes, int]) -> None:
        prefixes = sorted({token[:k] for token in ids for k in range(len(token) + 1)}, key=len)
        state = {prefix: k for k, prefix in enumerate(prefixes)}
        parent = np.array([state[prefix[:-1]] for prefix in prefixes])
        byte = np.array([prefix[-1] if prefix else 0 for prefix in prefixes])
        token = np.array([ids.get(prefix, -1) for prefix in prefixes])
        depth = np.fromiter(map(len, prefixes), np.int64, len(prefixes))
        self.follow = np.zeros((len(prefixes), 256), np.int32)
        self.ending = np.full(len(prefixes), -1)
        self.shorter = np.full(max(ids.values()) + 1, -1)
        self.sizes = np.ones(len(self.shorter), np.int64)
        suffix = np.zeros(len(prefixes), np.int64)  # the longest other prefix that a state's prefix ends with
        levels = np.searchsorted(depth, np.arange(depth[-1] + 3))
        for level in range(depth[-1] + 1):
            own, below = slice(*levels[level : level + 2]), slice(*levels[level + 1 : level + 3])
            if level:
                if level > 1:
                    suffix[own] = self.follow[suffix[parent[own]], byte[own]]
                self.follow[own] = self.follow[suffix[own]]
                self.ending[own] = np.where(token[own] >= 0, token[own], self.ending[suffix[own]])
                whole = token[own] >= 0
                self.shorter[token[own][whole]] = self.ending[suffix[own]][whole]
                self.sizes[token[own][whole]] = level
            self.follow[parent[below], byte[below]] = np.arange(below.start, below.stop)


class PrefixCounter(PieceValues):
    """Token counts at the prefixes of texts, for a byte-level BPE definition without byte fallback."""

    def __init__(self, definition: str) -> None:
        super().__init__()
        loaded = json.loads(definition)
        byte_of = byte_characters()
        spelled = {token: bytes(byte_of[c] for c in token) for token in loaded["model"]["vocab"] if set(token) <= byte_of.keys()}
        self.ids = {spelled[token]: k for token, k in loaded["model"]["vocab"].items() if token in spelled}
        # For each merged token its two halves; for each pair that merges, when it does.
        self.halves: dict[int, tuple[int, int]] = {}
        self.merge_order: dict[tuple[int, int], int] = {}
        self.made_at: dict[int, int] = {}
        for order, merge in enumerate(loaded["model"]["merges"]):
            left, right = merge if isinstance(merge, list) else merge.split(" ")
            pair = self.ids[spelled[left]], self.ids[spelled[right]]
            made = self.ids[spelled[left] + spelled[right]]
            self.merge_order[pair] = order
            if made not in self.made_at:
                self.halves[made], self.made_at[made] = pair, order
        specials = [regex.escape(token["content"]) for token in loaded["added_tokens"]]
        self.special = regex.compile(f"({'|'.join(specials)})") if specials else None
        self.fitting: dict[tuple[int, int], bool] = {}
        self.suffixes = SuffixTokens(self.ids)
        self.recent_pairs = np.full(1 << PAIR_BITS, -1)  # pair * 2 + whether it fits, by a hash of the pair
        self.counted: dict[str, list[int]] = {}

    def fits(self, left: int, right: int) -> bool:
        """Whether the encoding of the two tokens' bytes is these two tokens.

        It is, unless some pair across their border was due to merge before either of its
        parts was merged further within its own token.
        """
        known = self.fitting.get((left, right))
        if known is None:
            known = self.fitting[left, right] = self._fits(left, right)
        return known

    def _fits(self, left: int, right: int) -> bool:
        never = len(self.merge_order)
        # Down the left token's right edge, then the right token's left edge: each part, and when it was merged away.
        ends, until = [], never
        part = left
        while True:
            ends.append((part, until))
            if part not in self.halves:
                break
            until, part = self.made_at[part], self.halves[part][1]
        part, until = right, never
        while True:
            for other, other_until in ends:
                order = self.merge_order.get((other, part))
                # Equal pairs merge from the left, so a tie goes to the left token's own merge.
                if order is not None and order < other_until and order <= until:
                    return False
            if part not in self.halves:
                return True
            until, part = self.made_at[part], self.halves[part][0]

    def all_fit(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """``fits`` for many pairs."""
        pair = left * len(self.suffixes.sizes) + right
        slot = (pair.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(64 - PAIR_BITS)).astype(np.int64)
        found = self.recent_pairs[slot]
        new = np.flatnonzero(found >> 1 != pair)
        if len(new):
            fit = [self.fits(a, b) for a, b in zip(left[new].tolist(), right[new].tolist(), strict=True)]
            found[new] = self.recent_pairs[slot[new]] = pair[new] * 2 + np.array(fit)
        return found & 1 == 1

    def count_pieces(self, pieces: list[str]) -> None:
        """Work out the counts of many pieces side by side, for ``piece_counts`` to return."""
        coded = sorted((piece.encode() for piece in pieces), key=len, reverse=True)
        sizes = np.fromiter(map(len, coded), np.int64, len(coded))
        ends = np.cumsum(sizes)
        begins = ends - sizes
        letters = np.frombuffer(b"".join(coded), np.uint8)
        counts, last = np.zeros(len(letters), np.int64), np.zeros(len(letters), np.int64)
        state = np.zeros(len(coded), np.int64)
        for size in range(1, int(sizes.max(initial=0)) + 1):
            reached = int(np.searchsorted(-sizes, -size, "right"))
            at = begins[:reached] + size - 1
            state = self.suffixes.follow[state[:reached], letters[at]]
            token = self.suffixes.ending[state]
            while len(at):
                before = at - self.suffixes.sizes[token]
                whole = self.suffixes.sizes[token] == size
                good = whole.copy()
                inner = np.flatnonzero(~whole)
                good[inner] = self.all_fit(last[before[inner]], token[inner])
                last[at[good]] = token[good]
                counts[at[good]] = np.where(whole[good], 0, counts[before[good]]) + 1
                at, token = at[~good], self.suffixes.shorter[token[~good]]
        plain = counts.tolist()
        self.counted = {piece.decode(): [0, *plain[a:b]]
                        for piece, a, b in zip(coded, begins.tolist(), ends.tolist(), strict=True)}

    def piece_counts(self, text: str) -> list[int]:
        """Tokens in each prefix of a piece, from the empty one on, by its length in bytes."""
        if text in self.counted:
            return self.counted[text].copy()
        counts, last, state = [0], [-1], 0
        fits, follow, ending = self.fits, self.suffixes.follow.item, self.suffixes.ending.item
        shorter, sizes = self.suffixes.shorter.item, self.suffixes.sizes.item
        for end, byte in enumerate(text.encode(), 1):
            state = follow(state, byte)
            token = ending(state)
            start = end - sizes(token)
            while start and not fits(last[start], token):
                token = shorter(token)
                start = end - sizes(token)
            counts.append(counts[start] + 1)
            last.append(token)
        return counts

    def plain_counts(self, text: str) -> list[int]:
        """Tokens in each prefix of a text without special strings, from one byte on."""
        found: list[int] = []
        before = total = 0
        space = ""
        for piece in PATTERN.findall(text):
            counts = self.piece_counts(piece)
            if len(piece) == 3 and piece[0] == "'" and piece[1:] in ("re", "ve", "ll"):
                counts[2] = 2  # cut short, this ending is an apostrophe and a letter
            own = [total + n for n in counts[1:]]
            if space and piece[0].isspace():  # cut behind its space, this piece would belong to the run before it
                head = len(piece[0].encode())
                own[:head] = [before + n for n in self.piece_counts(space + piece[0])[-head:]]
            space = piece if piece.isspace() else ""
            before, total = total, total + counts[-1]
            found += own
        return found

    def text_counts(self, text: str) -> list[int]:
        """Tokens in each prefix of a text, from one byte on; inside a character, those of the bytes so far."""
        if self.special is None or not self.special.search(text):
            return self.plain_counts(text)
        found: list[int] = []
        total = 0
        for k, part in enumerate(self.special.split(text)):
            if k % 2:  # until it is complete, a special string is ordinary text
                cut = [total + n for n in self.plain_counts(part)[:-1]] + [total + 1]
            else:
                cut = [total + n for n in self.plain_counts(part)]
            found += cut
            total = found[-1] if found else 0
        return found

    def compute(self, pieces: list[str]) -> list[bytes]:
        distinct = {part for piece in pieces for part in PATTERN.findall(piece)}
        self.count_pieces([part for part in distinct if len(part) <= LONG_PIECE])
        return [np.array(self.text_counts(piece), "<u4").tobytes() for piece in pieces]

    def count(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The token count at every byte of every text, and the offsets at which each text's begin and end."""
        counts, offsets, first = self.look_up(texts)
        sizes = np.diff(offsets)
        totals = np.zeros(len(sizes), np.int64)
        totals[sizes > 0] = counts[offsets[1:][sizes > 0] - 1]
        before = np.concatenate([[0], np.cumsum(totals)])
        base = before[:-1] - np.repeat(before[first[:-1]], np.diff(first))
        return counts + np.repeat(base, sizes), offsets[first]


def prefix_counter(definition: str) -> PrefixCounter:
    """The Python worker's counter for a tokenizer; what it remembers serves all tasks."""
    return lasting("prefix counter", definition, PrefixCounter)


def prefix_token_counts(docs: DataFrame, definition: str, keep: list[str], text: str = "text") -> DataFrame:
    """The columns ``keep`` and ``token_counts``: element ``i`` is the exact token count of the text's first ``i`` bytes.

    So ``token_counts[n]`` prices any prefix, and the longest prefix within a budget is the last
    element that does not exceed it. A null text has the one element 0.
    """
    shared = docs.sparkSession.sparkContext.broadcast(definition)

    def compute(batch: pa.RecordBatch) -> list[pa.Array]:
        counts, ends = prefix_counter(shared.value).count(batch.column(text))
        with_empty = np.insert(counts, ends[:-1], 0).astype(np.int32)
        return [pa.ListArray.from_arrays(pa.array((ends + np.arange(len(ends))).astype(np.int32)), pa.array(with_empty))]

    return annotate(docs, compute, "token_counts array<int>", keep, text)


def token_budgets(docs: DataFrame, definition: str, limit: int, keep: list[str], text: str = "text") -> DataFrame:
    """Adds ``n_bytes``, ``n_tokens``, and ``fitting_bytes``: the longest prefix of whole characters within ``limit`` tokens."""
    shared = docs.sparkSession.sparkContext.broadcast(definition)

    def compute(batch: pa.RecordBatch) -> list[pa.Array]:
        texts = batch.column(text)
        counts, ends = prefix_counter(shared.value).count(texts)
        whole, _ = text_offsets(texts)
        follows = np.frombuffer(whole + b" ", np.uint8)[1:] & 0xC0 == 0x80  # the next byte continues this character
        at = np.flatnonzero((counts <= limit) & ~follows)
        last = np.searchsorted(at, ends[1:]) - 1
        fitting = np.where(last >= 0, at[last] + 1, 0) - ends[:-1] if len(at) else np.zeros(len(batch), np.int64)
        totals = np.where(np.diff(ends) > 0, np.append(counts, 0)[ends[1:] - 1], 0)
        return [pa.array(np.diff(ends)), pa.array(totals), pa.array(np.maximum(fitting, 0))]

    return annotate(docs, compute, "n_bytes long, n_tokens long, fitting_bytes long", keep, text)


def document_token_counts(spark: SparkSession, root: str) -> DataFrame:
    """Token counts of every document, and what fits in 512 tokens.

    One row per document: ``doc_id``, ``n_bytes``, ``n_tokens``, ``over_limit``, ``fitting_bytes``.
    """
    docs = spark.read.parquet(table_path(root, "documents"))
    found = token_budgets(docs, tokenizer_file("byte_bpe_50k.json"), TOKEN_LIMIT, ["doc_id"])
    return found.select("doc_id", "n_bytes", "n_tokens", (F.col("n_tokens") > TOKEN_LIMIT).alias("over_limit"), "fitting_bytes")
