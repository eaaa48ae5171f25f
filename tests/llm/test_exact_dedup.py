"""Exact duplicates against a plain comparison of whole texts."""

import hashlib
import re

from pyspark.sql import functions as F

from tillhouse.llm import exact_dedup

SCHEMA = "doc_id long, text string, n_chars int, keep_id string"


def expected(rows):
    groups = {}
    for doc_id, text, *_ in rows:
        bare = re.sub(r"[\x20\x09-\x0D]", "", text or "")
        groups.setdefault(bare, []).append((-len(text or ""), doc_id))
    found = {}
    for bare, members in groups.items():
        keep = min(members)[1]
        sha = hashlib.sha256(bare.encode()).hexdigest()
        for _, doc_id in members:
            found[doc_id] = (keep, len(members), doc_id == keep, sha)
    return found


def test_groups_match_whole_text_comparison(spark):
    long = "A sentence of the long text. " * 2000
    texts = [
        "a b. c", "ab.c", " ab .c\n", None, "", " \t\r\n\x0b\x0c", long, long.replace(" ", "\n"),
        long + "x", "x" + long, "ß é", "ßé", "𝒳 𝒳", "𝒳𝒳", "y" * 9000, "y" * 9001, "a b. c",
    ]
    rows = [(i, t, None, "other") for i, t in enumerate(texts)]
    got = exact_dedup.exact_duplicates(spark.createDataFrame(rows, SCHEMA)).collect()
    assert {r.doc_id: tuple(r)[1:] for r in got} == expected(rows)
    assert len(got) == len(rows)


def test_chunks_join_to_the_text_and_follow_its_content(spark):
    text = "".join(f"Sentence number {i} says {i * 7919 % 1000}. " for i in range(3000))
    df = spark.createDataFrame([(text,), ("Put in front. " + text,)], "text string")
    one, two = (r.c for r in df.select(exact_dedup.chunks(F.col("text")).alias("c")).collect())
    assert "".join(one) == text
    assert len(set(one) & set(two)) > 0.5 * len(one)


def test_an_identifier_of_two_chunks_is_not_trusted(spark):
    # Made-up identifiers: 7 stands for two different chunks.
    rows = [
        (1, 1, "a", [(7, b"a")]), (2, 1, "b", [(7, b"b")]),
        (3, 1, "a", [(7, b"a")]), (4, 1, "c", [(8, b"c")]),
    ]
    kind = "array<struct<id: long, digest: binary>>"
    table = spark.createDataFrame(rows, f"doc_id long, n_chars long, text_sha256 string, chunks {kind}")
    got = exact_dedup.with_verified_recipe(table).collect()
    recipe = {r.doc_id: tuple(map(bytes, r.recipe)) for r in got}
    assert recipe[1] == recipe[3] != recipe[2]
    assert len(set(recipe.values())) == 3


def test_empty_table_and_filter(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert exact_dedup.exact_duplicates(empty).count() == 0
    rows = [(1, "a", 1, "p"), (2, "a ", 2, "q"), (3, None, None, None)]
    kept = exact_dedup.without_exact_duplicates(spark.createDataFrame(rows, SCHEMA))
    assert kept.columns == ["doc_id", "text", "n_chars", "keep_id"]
    assert sorted(r.doc_id for r in kept.collect()) == [2, 3]


def test_rows_without_a_doc_id_stay(spark):
    rows = [(1, "one text here"), (None, "one text here"), (None, "quite another text"), (None, "quite another text"), (None, None)]
    kept = exact_dedup.without_exact_duplicates(spark.createDataFrame(rows, "doc_id long, text string"))
    assert sorted(map(str, map(tuple, kept.collect()))) == [
        "(1, 'one text here')", "(None, 'quite another text')", "(None, None)"
    ]


def test_the_same_row_twice_leaves_one(spark):
    rows = [(1, "one text"), (1, "one text"), (2, "onetext"), (None, "other"), (None, "other"), (4, "x"), (4, "y")]
    kept = exact_dedup.without_exact_duplicates(spark.createDataFrame(rows, "doc_id long, text string"))
    assert sorted(map(tuple, kept.collect()), key=str) == [(1, "one text"), (4, "x"), (4, "y"), (None, "other")]
