import re
from collections import Counter, defaultdict

import pytest

from headway.llm.collocations import association, collocations
from pyspark.sql import functions as F

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def counted_phrases(rows, least, top):
    """Every language's phrases by plain counting, in the columns of ``collocations``."""
    counts, words = defaultdict(Counter), Counter()
    for text, lang in rows:
        for piece in re.split(r"[.,;:!?\n-\r]", (text or "").translate(LOWER)):
            found = re.findall(r"[^ \t]+", piece)
            words[lang or "und"] += len(found)
            for k in (1, 2, 3):
                counts[lang or "und"].update(tuple(found[i : i + k]) for i in range(len(found) - k + 1))
    result = []
    for lang, count in counts.items():
        frequent = {p: a for p, a in count.items() if len(p) > 1 and a >= least}
        covered = {q for p, a in frequent.items() if len(p) == 3 for q in (p[:2], p[1:]) if 100 * a >= 50 * frequent[q]}
        ranked = []
        for p in frequent.keys() - covered:
            a = frequent[p]
            score, k = min((1000000 * a * a // (count[p[:k]] * count[p[k:]]), k) for k in range(1, len(p)))
            ranked.append((-score, -a, " ".join(p).encode(), count[p[:k]], count[p[k:]]))
        result += [(lang, i + 1, p.decode(), -a, left, right, words[lang], -score)
                   for i, (score, a, p, left, right) in enumerate(sorted(ranked)[:top])]
    return sorted(result)


def test_phrases_equal_plain_counts(spark):
    # Texts made up for the test: repeated words, breaks, tabs, capitals, a missing language, null and empty texts.
    rows = [("New York City is big. New York\tCity, new york city", "en"), ("the the the the\nthe end", "en"), ("à la carte À la carte", "fr"),
            ("a b c a b c a b d", None), (None, "en"), ("", None), ("a b c a b", "und"), ("\x00 odd \x00 odd", "en"), ("city " * 500, "en")] * 3
    docs = spark.createDataFrame([(*r, 1, "x") for r in rows], "text string, lang string, n long, phrase string")
    for least, top in ((3, 2000), (6, 4)):
        assert sorted(map(tuple, collocations(docs, least=least, top=top).collect())) == counted_phrases(rows, least, top)


def test_no_documents_give_no_phrases(spark):
    assert collocations(spark.createDataFrame([], "text string, lang string")).count() == 0


@pytest.mark.parametrize("a, left, right", [(10, 10, 10), (7 * 10**12, 9 * 10**13, 8 * 10**12), (3 * 10**13 + 1, 3 * 10**13 + 2, 10**14 - 1)])
def test_scores_are_whole_numbers_beyond_64_bits(spark, a, left, right):
    row = spark.range(1).select(association(F.lit(a), F.lit(left), F.lit(right))).first()
    assert row[0] == 1000000 * a * a // (left * right)
