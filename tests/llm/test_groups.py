"""Near-duplicate documents and embeddings against brute force, and connected components."""

import random
from collections import Counter

import numpy as np
import pytest

import corpus_pipeline
from headway.llm.components import connected_components
from headway.llm.near_duplicates import near_duplicate_groups
from headway.llm.vector_links import open_pairs, sign_codes, vector_links


def labelled_shingles(text):
    words, seen, found = text.lower().split(), Counter(), set()
    for k in range(max(1, len(words) - 4)):
        shingle = tuple(words[k : k + 5])
        found.add((shingle, seen[shingle]))
        seen[shingle] += 1
    return found


def components(nodes, linked):
    smallest = {n: n for n in nodes}
    changed = True
    while changed:
        changed = False
        for a, b in linked:
            low = min(smallest[a], smallest[b])
            changed |= smallest[a] != low or smallest[b] != low
            smallest[a] = smallest[b] = low
    return smallest


def test_chain_and_star_components(spark):
    links = [(k, k + 1) for k in range(20)] + [(100, k) for k in range(101, 130)] + [(7, 7), (None, 3)]
    found = {r.node: r.component for r in connected_components(spark.createDataFrame(links, "a long, b long"), "a", "b").collect()}
    assert found == {k: 0 for k in range(1, 21)} | {k: 100 for k in range(101, 130)}


def test_document_groups_match_brute_force(spark):
    rng = random.Random(4)
    vocabulary = [f"word{k}" for k in range(500)]
    texts = {}
    for base in range(12):  # made-up texts, each with copies that differ in a few words
        words = rng.choices(vocabulary, k=rng.choice([3, 40, 300]))
        for copy in range(6):
            changed = list(words)
            for _ in range(copy * len(words) // 150):
                changed[rng.randrange(len(words))] = "other"
            texts[base * 10 + copy] = " ".join(changed)
    rows = [*texts.items(), (900, None), (901, None), (902, ""), (903, " "), (None, texts[0])]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    sets = {k: labelled_shingles(t) for k, t in texts.items()}
    linked = [(a, b) for a in texts for b in texts if a < b and len(sets[a] & sets[b]) >= 0.8 * len(sets[a] | sets[b])]
    expected = components(texts, linked) | {k: k for k in (900, 901, 902, 903)} | {None: None}
    found = near_duplicate_groups(docs).collect()
    assert {r.doc_id: r.component_id for r in found} == expected and len(found) == len(rows)
    assert all(r.kept == (r.doc_id == r.component_id) for r in found)


def test_copies_that_resemble_only_their_original_join_it(spark):
    rng = random.Random(6)
    original = [f"word{rng.randrange(5000)}" for _ in range(300)]
    texts = {0: " ".join(original)}
    for copy in range(1, 400):  # made-up copies, each with six words changed
        words = list(original)
        for k in range(6):
            words[rng.randrange(50 * k + 5, 50 * k + 45)] = f"new{copy}"
        texts[copy] = " ".join(words)
    sets = {k: labelled_shingles(t) for k, t in texts.items()}
    linked = [(a, b) for a in texts for b in texts if a < b and len(sets[a] & sets[b]) >= 0.8 * len(sets[a] | sets[b])]
    assert len(linked) < 2000
    found = near_duplicate_groups(spark.createDataFrame([*texts.items()], "doc_id long, text string")).collect()
    assert {r.doc_id: r.component_id for r in found} == components(texts, linked) == dict.fromkeys(texts, 0)


def test_short_texts_with_one_more_word_are_found(spark):
    texts = [" ".join(f"word{k}x{i}" for i in range(8 + more)) for k in range(400) for more in range(2)]
    found = near_duplicate_groups(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    assert {r.doc_id: r.component_id for r in found} == {k: k - k % 2 for k in range(len(texts))}


def test_embedding_links_match_brute_force(spark):
    rng = np.random.default_rng(2)
    centres = rng.standard_normal((8, 16))
    vectors = np.concatenate([c + 0.25 * rng.standard_normal((20, 16)) for c in centres]).astype(np.float32)
    vectors[5] = vectors[4]
    odd = [None, [0.0] * 16, [float("nan")] * 16, [None] * 16, [], [1.0] * 3]
    rows = [(k, v.tolist()) for k, v in enumerate(vectors)] + [(1000 + k, v) for k, v in enumerate(odd)]
    unit = vectors.astype(float) / np.linalg.norm(vectors.astype(float), axis=1)[:, None]
    near = unit @ unit.T >= 0.9
    np.fill_diagonal(near, False)
    expected = components(range(len(rows)), list(zip(*np.nonzero(near), strict=True)))
    found = {r.vec_id: r for r in vector_links(spark.createDataFrame(rows, "vec_id long, embedding array<float>")).collect()}
    assert len(found) == len(rows)
    for k in range(len(vectors)):
        assert (found[k].n_links, found[k].component_id) == (near[k].sum(), expected[k])
    assert all(found[1000 + k].n_links == 0 and found[1000 + k].kept for k in range(len(odd)))


@pytest.mark.parametrize("job,kind", [(near_duplicate_groups, "doc_id long, text string"),
                                      (vector_links, "vec_id long, embedding array<float>")])
def test_empty_tables(spark, job, kind):
    assert job(spark.createDataFrame([], kind)).count() == 0


def test_one_document_of_each_group_stays_whatever_its_id(spark):
    copied, unique, unnamed, other = (" ".join(f"{name}{k}" for k in range(30)) for name in ("a", "b", "c", "d"))
    rows = [(1, copied), (2, copied), (2, unique), (3, other), (3, other), (None, unnamed), (None, unnamed), (None, other)]
    docs = spark.createDataFrame([(key, text, "en", "made up", len(text)) for key, text in rows],
                                 "doc_id long, text string, lang string, source string, n_chars int")
    kept = corpus_pipeline.keep_one_of_each_group(spark, docs, "").collect()
    assert sorted((r.doc_id or 0, r.text) for r in kept) == [(0, unnamed), (1, copied), (2, unique), (3, other)]


def test_repeated_keys_keep_their_own_links(spark):
    rows = [(5, [1.0, 0.0]), (5, [0.0, 1.0]), (7, [0.01, 1.0]), (3, [1.0, 0.01]), (3, [1.0, 0.01]), (None, [1.0, 0.0])]
    found = vector_links(spark.createDataFrame(rows, "vec_id long, embedding array<double>")).collect()
    assert sorted((r.vec_id or 0, r.n_links, r.component_id or 0, r.kept) for r in found) == [
        (0, 0, 0, True), (3, 2, 3, True), (3, 2, 3, True), (5, 1, 5, True), (5, 2, 3, False), (7, 1, 5, False)]


def test_codes_leave_every_linked_pair_open_and_few_others():
    rng = np.random.default_rng(3)
    unit = rng.standard_normal((1000, 48))
    unit /= np.linalg.norm(unit, axis=1)[:, None]
    across = rng.standard_normal(unit.shape)
    across -= (across * unit).sum(axis=1)[:, None] * unit
    across /= np.linalg.norm(across, axis=1)[:, None]
    close = 0.901 * unit + np.sqrt(1 - 0.901**2) * across
    i, j = open_pairs(*sign_codes(np.concatenate([unit, close])), 48, np.arange(1000), np.arange(1000, 2000))
    assert (j - i == 1000).sum() >= 998 and len(i) < 1100
