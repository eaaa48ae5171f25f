"""Spelling variants of words, found with an index of variable-length grams.

Two words are near if they differ by one inserted, deleted or replaced letter. Words are
decomposed into grams: one begins and one ends at every place of a word. Grams are short
where few words have them, and longer where many do; the dictionary of frequent grams is
counted over all words.

A letter changed at some place can affect the grams that begin before it and end behind
it, and no others: not those that begin behind it, and not those that end before it. For
every two places of a word, the lists of the grams that stay whichever of them is changed
are merged by one lookup, under a hash of them all. Near words meet there, and whoever
meets is compared letter by letter.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.batches import in_parts
from tillhouse.llm.storage import written

LEAST_LETTERS, LEAST_USES = 7, 2
#: A form has so many times the uses of its variant.
FORM_RATIO = 10
WORD = re.compile(f"[a-zÀ-ÿ]{{{LEAST_LETTERS},}}")
#: A task passes its counts on when it has so many different words.
COUNTED_TOGETHER = 200_000
SHORTEST, LONGEST = 2, 4
#: Grams that more words have are extended by a letter.
FREQUENT = 100
#: Neighbouring places that share one key: more would save keys and cost comparisons.
PLACES = 2
#: Letters are a to z and U+00C0 to U+00FF, numbered from 1; 0 is the blank beyond a word.
ALPHABET = 1 + 26 + 64
GRAMS = ALPHABET ** (LONGEST - 1)


def word_counts(docs: DataFrame) -> DataFrame:
    """word and n (uses) of every word that is used at least twice in ``text``.

    Words are runs of at least seven letters (A to Z and U+00C0 to U+00FF); A to Z are
    lowered. NULL texts hold none.
    """

    def of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        uses: Counter[str] = Counter()
        for batch in in_parts(batches, 500):
            for text in batch.column("text").cast(pa.binary()).to_pylist():
                uses.update(WORD.findall((text or b"").lower().decode()))
            if len(uses) > COUNTED_TOGETHER:
                yield pa.record_batch([pa.array(uses.keys(), pa.string()), pa.array(uses.values(), pa.int64())], ["word", "n"])
                uses.clear()
        yield pa.record_batch([pa.array(uses.keys(), pa.string()), pa.array(uses.values(), pa.int64())], ["word", "n"])

    uses = docs.select("text").mapInArrow(of, "word string, n long")
    return uses.groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= LEAST_USES)


def _letters(words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """(numbers of the letters, a row for each word with blanks behind it; lengths)."""
    each = words.to_pylist()
    lengths = np.fromiter(map(len, each), np.int64, len(each))
    codes = np.frombuffer("".join(each).encode("latin-1"), np.uint8).astype(np.int64)
    codes = np.where(codes >= 0xC0, codes - 0xC0 + 27, codes - ord("a") + 1)
    table = np.zeros((len(each), int(lengths.max(initial=0)) + LONGEST), np.int64)
    table[np.arange(table.shape[1]) < lengths[:, None]] = codes
    return table, lengths


def _by_length(words: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """(rows, numbers of their letters) of the words of each length."""
    table, lengths = _letters(words)
    for n in np.unique(lengths):
        rows = np.flatnonzero(lengths == n)
        yield rows, table[rows, :n]


def frequent_grams(words: DataFrame, most: int = FREQUENT) -> np.ndarray:
    """For each gram of at most three letters, by its number, whether over ``most`` words have it.

    The table has a place for every possible gram, 91 ** 3 in all, at any number of words.
    """

    def of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(GRAMS, np.int64)
        for batch in batches:
            grams = [
                _number(letters[:, i : i + size])
                for _, letters in _by_length(batch.column("word"))
                for size in range(SHORTEST, LONGEST)
                for i in range(letters.shape[1] - size + 1)
            ]
            counts += np.bincount(np.concatenate(grams), minlength=GRAMS)
        found = np.flatnonzero(counts)
        yield pa.record_batch([found, counts[found]], ["gram", "n"])

    counts = words.select("word").mapInArrow(of, "gram long, n long").groupBy("gram").agg(F.sum("n").alias("n"))
    frequent = np.zeros(GRAMS, bool)
    frequent[[r.gram for r in counts.where(F.col("n") > most).select("gram").collect()]] = True
    return frequent


def _number(letters: np.ndarray) -> np.ndarray:
    """The number of each row's gram; letters are digits, none of them 0."""
    number = np.zeros(len(letters), np.int64)
    for i in range(letters.shape[1]):
        number = number * ALPHABET + letters[:, i]
    return number


def _grams(letters: np.ndarray, frequent: np.ndarray) -> np.ndarray:
    """The gram that begins at each place: the shortest that is not frequent, or up to the word's end."""
    n = letters.shape[1]
    found = np.zeros(letters.shape, np.int64)
    for i in range(n):
        gram = _number(letters[:, i : i + SHORTEST])
        for size in range(SHORTEST, min(LONGEST, n - i)):
            gram = np.where((gram < GRAMS) & frequent[gram % GRAMS], gram * ALPHABET + letters[:, i + size], gram)
        found[:, i] = gram
    return found


def _mixed(values: np.ndarray, place: int) -> np.ndarray:
    """64-bit hashes of grams at a place."""
    x = values.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15) + np.uint64(place * 2 + 1)
    x = (x ^ (x >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    return x ^ (x >> np.uint64(29))


def _staying(letters: np.ndarray, frequent: np.ndarray) -> Iterator[tuple[int, bool, np.ndarray]]:
    """(place, put, keys): hashes of the grams that stay if a letter is changed at the place or the next.

    A word of n letters has keys for words of n letters, with one replaced, and for words
    of n + 1 letters, with one ``put`` in.
    """
    n = letters.shape[1]
    behind = np.zeros((n + 1, len(letters)), np.uint64)
    grams = _grams(letters, frequent)
    for i in range(n - 1, -1, -1):
        behind[i] = behind[i + 1] + _mixed(grams[:, i], n - i)
    grams = _grams(letters[:, ::-1], frequent)[:, ::-1]
    before = np.zeros(len(letters), np.uint64)
    for i in range(n + 1):
        for size in (n, n + 1):
            if i % PLACES == 0 and i < size:
                rest = behind[min(i + PLACES, size) - (size - n)]
                yield i, size > n, _mixed(before * np.uint64(3) + rest, size * 64 + i).view(np.int64)
        if i < n:
            before = before + _mixed(grams[:, i], -1 - i & 0xFFFF)


def near_words(words: DataFrame) -> DataFrame:
    """word, n, other and other_n of every two near words, once in each direction.

    ``words`` has distinct ``word`` of small Latin letters, and ``n``.
    """
    frequent = frequent_grams(words)

    def of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [
                (keys, np.full(len(keys), place, np.int32), np.full(len(keys), put), rows)
                for rows, letters in _by_length(batch.column("word"))
                for place, put, keys in _staying(letters, frequent)
            ]
            *columns, rows = map(np.concatenate, zip(*found, strict=True))
            words = batch.take(pa.array(rows))
            yield pa.record_batch([*columns, *words.columns], ["key", "place", "put", "word", "n"])

    keys = words.select("word", "n").mapInArrow(of, "key long, place int, put boolean, word string, n long")
    others = keys.selectExpr("key", "place as at", "put as other_put", "word as other", "n as other_n")
    # Two words with a letter put in are longer by one both, and meet by their own lengths. Words
    # that are equal at the two places differ further on, and meet there.
    once = f"word < other and place = at and not (put and other_put) and substr(word, place + 1, {PLACES}) <> substr(other, place + 1, {PLACES})"
    met = keys.join(others, "key").where(once)
    pairs = met.where(F.levenshtein("word", "other", 1) == 1).select("word", "n", "other", "other_n")
    pairs = written(pairs, "near-words")
    return pairs.unionByName(pairs.selectExpr("other as word", "other_n as n", "word as other", "n as other_n"))


def _roots(forms: DataFrame) -> DataFrame:
    """word and root: where the forms of a word lead. Each form has ten times the uses, so few steps do."""
    found = written(forms.select("word", F.col("form").alias("root")), "roots")
    while True:
        further = forms.select(F.col("word").alias("root"), F.col("form").alias("next"))
        step = found.join(further, "root", "left")
        step = written(step.select("word", F.coalesce("next", "root").alias("root"), F.isnotnull("next").alias("more")), "roots")
        found = step.select("word", "root")
        if step.where("more").isEmpty():
            return found


def spelling_variants(docs: DataFrame) -> DataFrame:
    """One row per word of ``word_counts``: word, form, root, n, n_near, form_n.

    ``form`` is the near word with the most uses (ties: the first in code-point order) if
    these are at least ten times the word's own, else NULL. ``root`` is where the forms
    lead, or the word itself. ``n_near`` counts the near words. Columns other than ``text``
    are ignored, repeated rows count again, and an empty table gives no rows.
    """
    words = written(word_counts(docs), "word-counts")
    near = near_words(words)
    number = near.groupBy("word").agg(F.count("*").alias("n_near"))
    best = F.min(F.struct((-F.col("other_n")).alias("less"), "other"))
    forms = near.where(F.col("other_n") >= FORM_RATIO * F.col("n")).groupBy("word").agg(best.alias("best"))
    forms = written(forms.select("word", F.col("best.other").alias("form"), (-F.col("best.less")).alias("form_n")), "forms")
    return (
        words.join(number, "word", "left")
        .join(forms, "word", "left")
        .join(_roots(forms), "word", "left")
        .select(
            "word",
            "form",
            F.coalesce("root", "word").alias("root"),
            "n",
            F.coalesce("n_near", F.lit(0)).alias("n_near"),
            "form_n",
        )
    )
