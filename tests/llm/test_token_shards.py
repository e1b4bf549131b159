"""Shard files: queries on a wavelet matrix against a plain array, and an exact round trip of documents."""

import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from headway.llm import token_shards
from headway.llm.token_shards import WaveletMatrix, open_shard, read_token_shards, shard_file, write_token_shards
from headway.llm.tokens import tokenizer_file
from headway.session import job_folder


@pytest.mark.parametrize("size", [1, 7, 512, 1500])
def test_matrix_answers_like_an_array(size):
    ids = np.random.default_rng(size).integers(0, 23, size)
    matrix = WaveletMatrix.build(ids)
    assert matrix.ids().tolist() == ids.tolist()
    for place in range(0, size, 1 + size // 40):
        assert matrix.access(place) == ids[place]
        for token in (0, 5, 22, 31, 99):
            assert matrix.count(token, place) == (ids[:place] == token).sum()
    for token in range(23):
        for k, place in list(enumerate(np.flatnonzero(ids == token)))[:3]:
            assert matrix.find(token, k) == place
    with pytest.raises(IndexError):
        matrix.find(5, size)


def test_file_keeps_keys_and_lengths():
    names, lengths, matrix = open_shard(shard_file([None, 4], [1, 2], np.array([1, 70000, 1])))
    assert names == [None, 4] and lengths.tolist() == [1, 2] and matrix.ids().tolist() == [1, 70000, 1]


def test_documents_come_back_in_order(spark, monkeypatch):
    rows = [(k, "Some words, again " * (k % 7)) for k in range(200, 0, -1)] + [(500, None), (501, ""), (None, "no key  here")]
    definition = tokenizer_file("word_bpe_49k.json")
    path = job_folder(spark, "test-shards")
    write_token_shards(spark.createDataFrame(rows, "doc_id int, text string").repartition(3), definition, path)
    found = sorted(read_token_shards(spark, path).collect(), key=lambda r: r.start)
    library, start = Tokenizer.from_str(definition), 0
    assert len(found) == len(rows)
    for row, (key, text) in zip(found, sorted(rows, key=lambda r: r[0] or -1), strict=True):
        ids = [*library.encode(text or "", add_special_tokens=False).ids, token_shards.END_TOKEN]
        assert (row.doc_id, row.start, row.n_tokens) == (key, start, len(ids))
        assert row.ids_crc32 == zlib.crc32(np.array(ids, "<u4"))
        start += len(ids)


def test_empty_table(spark):
    path = job_folder(spark, "test-shards")
    write_token_shards(spark.createDataFrame([], "doc_id int, text string"), tokenizer_file("word_bpe_49k.json"), path)
    assert read_token_shards(spark, path).count() == 0
