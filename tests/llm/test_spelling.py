"""Spelling variants against a comparison of all pairs of words."""

import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from boardlens.llm.spelling import letter_runs, spelling_variants


def one_edit(a, b):
    if abs(len(a) - len(b)) > 1 or a == b:
        return False
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    short, long = sorted((a, b), key=len)
    return any(long[:i] + long[i + 1 :] == short for i in range(len(long)))


def expected(occurrences, min_length=5, min_count=3):
    counts = {w: n for w, n in Counter(occurrences).items() if w is not None and len(w) >= min_length and n >= min_count}
    rows = {}
    for word, n in counts.items():
        near = [w for w in counts if one_edit(word, w)]
        best = min(near, key=lambda w: (-counts[w], w), default=None)
        form = best if best is not None and counts[best] >= 2 * n else None
        rows[word] = [word, form, None, n, len(near), counts.get(form)]
    for row in rows.values():
        root = row[0]
        while rows[root][1]:
            root = rows[root][1]
        row[2] = root
    return sorted(tuple(row) for row in rows.values())


@pytest.mark.parametrize("alphabet", ["ab", "abcé", "abcdefghijklmnopqrstuvwxyzàÿ÷"])
def test_variants_equal_a_comparison_of_all_pairs(spark, alphabet):
    random.seed(len(alphabet))
    words = ["".join(random.choices(alphabet, k=random.choice([4, 5, 5, 6, 7, 8, 12]))) for _ in range(120)]
    # Variants of variants, so that chains of forms arise.
    for _ in range(3):
        for word in random.sample(words, 60):
            i = random.randrange(len(word))
            words.append(random.choice([word[:i] + word[i + 1 :], word[:i] + random.choice(alphabet) + word[i:], word[:i] + random.choice(alphabet) + word[i + 1 :]]))
    occurrences = [word for word in words for _ in range(random.choice([1, 3, 4, 8, 20, 50]))]
    occurrences += [None, "", "x" * 3000, "x" * 3000, "x" * 3000, "x" * 2999, "x" * 2999, "x" * 2999]
    rows = spark.createDataFrame([(i, w) for i, w in enumerate(occurrences)], "n long, word string")
    got = spelling_variants(rows)
    assert got.columns == ["word", "form", "root", "n", "n_near", "form_n"]
    assert sorted(map(tuple, got.collect()), key=lambda r: r[0]) == expected(occurrences)


def test_no_words_give_no_rows(spark):
    assert spelling_variants(spark.createDataFrame([], "word string")).count() == 0
    assert spelling_variants(spark.createDataFrame([("ab",), (None,)], "word string")).count() == 0


def test_letter_runs(spark):
    texts = [("Éa-BÉ×÷ß1x_ŒuvRe Ā\n",), ("",), (None,), ("123",)]
    got = spark.createDataFrame(texts, "text string").select(letter_runs(F.col("text"))).collect()
    assert [r[0] for r in got] == [["Éa", "bÉ×÷ß", "x", "uvre"], [], None, []]


def test_word_lists_are_not_sent_through_the_driver(spark):
    # Made-up words, a variant among them.
    words = spark.createDataFrame([(w,) for w in ["harbour"] * 9 + ["harbor"] * 3], "word string")
    variants = spelling_variants(words)
    execution = variants._jdf.queryExecution()
    assert execution.toRdd().count() == 2
    assert "Broadcast" not in execution.executedPlan().toString()
