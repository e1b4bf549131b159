"""Words of many texts at once, as codes into a list of distinct words."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from headway.llm.batches import text_offsets

LOWER = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"abcdefghijklmnopqrstuvwxyz")


def lowered_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The texts' UTF-8 bytes with A-Z lower-cased and a line feed behind each text, and where each text begins and ends."""
    ended = pc.binary_join_element_wise(texts.cast(pa.large_string()).fill_null(""), pa.scalar("", pa.large_string()),
                                        pa.scalar("\n", pa.large_string()))
    data, ends = text_offsets(ended)
    return np.frombuffer(data.translate(LOWER), np.uint8), ends


def coded_words(data: np.ndarray, inside: np.ndarray) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """The distinct words, each word's code in them, and the byte at which it begins.

    ``inside`` marks the bytes that belong to words; a word is a maximal run of them.
    """
    begins = np.flatnonzero(inside & ~np.concatenate([[False], inside[:-1]]))
    offsets = np.append((np.cumsum(inside) - 1)[begins], inside.sum()).astype(np.int64)
    words = pa.LargeStringArray.from_buffers(len(begins), pa.py_buffer(offsets), pa.py_buffer(data[inside])).dictionary_encode()
    return words.dictionary, np.asarray(words.indices, np.int64), begins
