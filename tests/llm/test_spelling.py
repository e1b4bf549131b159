import random

from headway.llm import spelling
from headway.llm.spelling import near_words, spelling_variants, word_counts


def one_error(a, b):
    """Whether exactly one inserted, deleted or replaced character turns ``a`` into ``b``."""
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    a, b = sorted((a, b), key=len)
    return len(b) - len(a) == 1 and any(b[:k] + b[k + 1 :] == a for k in range(len(b)))


def expected(counts, ratio=5):
    near = {w: [x for x in counts if one_error(w, x)] for w in counts}
    best = {w: min(x, key=lambda v: (-counts[v], v)) for w, x in near.items() if x}
    form = {w: best[w] if w in best and counts[best[w]] >= ratio * n else None for w, n in counts.items()}

    def root(w):
        while form[w]:
            w = form[w]
        return w

    return {(w, form[w], root(w), n, len(near[w]), counts.get(form[w])) for w, n in counts.items()}


def vocabulary():
    """Made-up words of few letters, so that many are near one another, and some with an error each."""
    rng = random.Random(3)
    words = {"".join(rng.choices("abé", k=rng.randint(6, 8))) for _ in range(250)} | {"aaaaaa", "aaaaaaa", "baaaaaa", "ÀÀÀÀÀÀ", "letters" * 40}
    return {w: 5 + int(rng.paretovariate(0.4)) % 100000 for w in sorted(words)}


def test_variants_equal_a_comparison_of_all_words(spark, monkeypatch):
    counts = vocabulary()
    table = spark.createDataFrame(list(counts.items()), "word string, n long")
    # Small parts, so that words with a common half are spread over several indexes.
    for held in (spelling.PART_WORDS, 20):
        monkeypatch.setattr(spelling, "PART_WORDS", held)
        monkeypatch.setattr(spelling, "INDEX_WORDS", 10 * held)
        found = spelling_variants(table).select("word", "form", "root", "n", "n_near", "form_n").collect()
        assert len(found) == len(counts) and set(map(tuple, found)) == expected(counts)
    pairs = near_words(table).select("word", "near").collect()
    assert len(pairs) == len(set(pairs))


def test_words_are_counted_over_all_texts(spark):
    docs = spark.createDataFrame([("Garden, GARDEN garden-GÄRTEN",), ("garden2gardenĀgÀrten gÄrten",), (None,), ("",), ("short " * 9,)], "text string")
    found = dict(word_counts(docs, least=2).collect())
    assert found == {"garden": 5, "gÄrten": 2}
    assert word_counts(docs.limit(0)).count() == 0 and spelling_variants(word_counts(docs.limit(0))).count() == 0
