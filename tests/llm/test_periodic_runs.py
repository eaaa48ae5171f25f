"""Periodic runs against trying every period at every place."""

import hashlib
import random

import numpy as np
import pytest

from tillhouse.llm import periodic_runs


def plain_runs(words):
    """start, length, period of every maximal stretch with a smallest period."""
    found = {}
    for period in range(1, len(words) // 4 + 1):
        start = 0
        for i in range(len(words) - period + 1):
            if i == len(words) - period or words[i] != words[i + period]:
                length = i + period - start
                if length >= max(6, 4 * period):
                    found.setdefault((start, length), period)
                start = i + 1
    return sorted((s, n, p) for (s, n), p in found.items())


def made_text(rng):
    letters = "ab" if rng.random() < 0.5 else "abcde"
    words = []
    for _ in range(rng.randint(0, 6)):
        part = [rng.choice(letters) for _ in range(rng.choice([1, 1, 2, 3, 5, 9]))]
        words += part * rng.choice([1, 2, 4, 5, 9]) + part[: rng.randint(0, len(part))]
    return words


def test_runs_of_many_texts_at_once():
    rng = random.Random(1)
    for _ in range(300):
        texts = [made_text(rng) for _ in range(rng.randint(1, 6))]
        found = list(periodic_runs._rows([" ".join(t) for t in texts]))
        assert [[tuple(r) for r in own.tolist()] for own, _ in found] == [plain_runs(t) for t in texts]


@pytest.mark.parametrize("letters", [1, 2, 3, 50])
def test_extensions_equal_plain_comparison(letters):
    rng = np.random.default_rng(letters)
    text = np.concatenate([[90], np.tile(rng.integers(0, letters, 40), 5), rng.integers(0, letters, 60), [91]])
    levels = periodic_runs.grammar(text)
    a, b = np.triu_indices(len(text) - 1, 1)
    a, b = a[a > 0], b[a > 0]
    for step in (1, -1):
        expected = []
        for i, j in zip(a, b, strict=True):
            n = 0
            while text[i + (n if step > 0 else -n - 1)] == text[j + (n if step > 0 else -n - 1)]:
                n += 1
            expected.append(n)
        assert periodic_runs.extension(levels, a, b, step).tolist() == expected


def test_documents_with_odd_rows(spark):
    rng = random.Random(2)
    texts = [None, "", " \n", "a a a a a", "a\ta\na a a  a", "x " * 5000, "a b " * 2500 + "c", "one two three " * 4]
    texts += [" ".join(made_text(rng)) for _ in range(40)]
    rows = [(i // 2, t, 7) for i, t in enumerate(texts)]
    expected = []
    for i, text, _ in rows:
        words = (text or "").split()
        found = plain_runs(words) if len(words) < 1000 else [(0, len(words) - len(words) % 5000 % 2, 1 + (words[1] == "b"))]
        dropped = {k for s, n, p in found for k in range(s + p, s + n)}
        kept = " ".join(w for k, w in enumerate(words) if k not in dropped)
        best = max(found, key=lambda r: (r[1] / r[2], -r[0], -r[2]), default=None)
        lines = "".join(f"{s},{n},{p}\n" for s, n, p in found)
        digests = [hashlib.sha256(x.encode()).hexdigest() for x in (lines, kept)]
        expected.append((i, len(found), *(best or [None] * 3), best and 1000 * best[1] // best[2], *digests))
    docs = spark.createDataFrame(rows, "doc_id long, text string, start int")
    found = periodic_runs.periodic_runs(docs)
    assert sorted(map(tuple, found.collect()), key=str) == sorted(expected, key=str)
    assert periodic_runs.periodic_runs(docs.limit(0)).count() == 0
