"""Spelling variants against comparing all words with each other."""

import random
import re
from collections import Counter

import pytest

from tillhouse.llm import spelling


def near(a, b):
    """Whether one inserted, deleted or replaced letter makes ``b`` of ``a``."""
    if len(a) > len(b):
        a, b = b, a
    i = next((i for i, (x, y) in enumerate(zip(a, b, strict=False)) if x != y), len(a))
    return a != b and (a[i:] == b[i + 1 :] or a[i + 1 :] == b[i + 1 :] and len(a) == len(b))


def plain_variants(texts):
    runs = [r for t in texts for r in re.findall("[A-Za-zÀ-ÿ]+", t or "")]
    small = [re.sub("[A-Z]", lambda m: m[0].lower(), r) for r in runs]
    n = {w: k for w, k in Counter(small).items() if k >= 2 and len(w) >= 7}
    rows, form = {}, {}
    for w in n:
        others = [o for o in n if abs(len(o) - len(w)) < 2 and near(w, o)]
        best = min(others, key=lambda o: (-n[o], o), default=None)
        form[w] = best if best and n[best] >= 10 * n[w] else None
        rows[w] = len(others)
    for w in n:
        root = w
        while form[root]:
            root = form[root]
        yield w, form[w], root, n[w], rows[w], form[w] and n[form[w]]


@pytest.mark.parametrize("most", [0, 3, 100])
def test_all_near_words_are_found(spark, monkeypatch, most):
    monkeypatch.setattr(spelling.frequent_grams, "__defaults__", (most,))
    rng = random.Random(most)
    words = ["aaaaaaa", "aaaaaaaa", "aaaaaaaaa", "Étaient", "étaient", "straße×÷", "abababab", "bababab", "shorter", "short", "x" * 300, "x" * 301]
    words += ["".join(rng.choices(["th", "er", "an", "é", "ing", "s"], k=rng.randint(3, 6))) for _ in range(250)]
    for word in words[:]:
        for _ in range(3):
            i = rng.randrange(len(word) + 1)
            words.append(word[:i] + rng.choice(["", "e", "ß", "th"]) + word[i + rng.randint(0, 1) :])
    texts = [None, "", "12 !?", " ".join(words), " ".join(words).upper()]
    texts += [" ".join(rng.choices(words, weights=[1 / (1 + i % 97) ** 2 for i in range(len(words))], k=3000)) for _ in range(8)]
    texts.append("chained " * 300 + "chaines " * 25 + "chaises " * 2)
    docs = spark.createDataFrame([(t, "word") for t in texts], "text string, word string")
    found = spelling.spelling_variants(docs)
    assert found.columns == ["word", "form", "root", "n", "n_near", "form_n"]
    expected = sorted(plain_variants(texts))
    assert sorted(map(tuple, found.collect())) == expected
    assert any(form and root != form for _, form, root, *_ in expected)


def test_an_empty_table_has_no_words(spark):
    assert spelling.spelling_variants(spark.createDataFrame([], "text string")).count() == 0
    assert spelling.spelling_variants(spark.createDataFrame([(None,), ("seventh seventh",)], "text string")).count() == 1
