"""Benchmark passages in documents, against sliding every item over every document."""

import itertools
import random

from tillhouse.llm import decontaminate

DOCS = "doc_id long, text string, item_id long, words string"


def plain(docs, items):
    found = {}
    for doc_id, text in docs:
        doc = (text or "").lower().split()
        for item_id, item_text in items:
            item = (item_text or "").lower().split()
            size = min(len(item), decontaminate.WINDOW)
            if len(item) < 6:
                continue
            for at in range(len(doc) - size + 1):
                for start in range(len(item) - size + 1):
                    pairs = zip(doc[at : at + size], item[start : start + size], strict=True)
                    same = sum(a == b for a, b in pairs)
                    if same >= 0.8 * size:
                        found[doc_id, item_id] = max(same, found.get((doc_id, item_id), 0))
    return found


def test_matches_sliding_comparison(spark):
    rng = random.Random(3)
    # A vocabulary this small makes near misses common.
    word = lambda: rng.choice(["The", "of", "and", "to", *map(str, range(60))])
    items = [(i, " ".join(word() for _ in range(n))) for i, n in enumerate([8, 15, 16, 40, 59, 5, 1])]
    items += [(90, None), (91, "")]
    docs = [(0, None), (1, ""), (2, "The"), (3, " \n "), (4, items[3][1].upper())]
    for i in range(5, 125):
        passage = items[i % 5][1].split()
        start = rng.choice([0, 0, rng.randrange(len(passage))])
        passage = passage[start:]
        for at in rng.sample(range(len(passage)), min(len(passage), rng.randrange(9))):
            passage[at] = "changed"
        text = [*(word() for _ in range(rng.randrange(40))), *passage, *(word() for _ in range(rng.randrange(40)))]
        docs.append((i, "\n".join(text)))
    df = spark.createDataFrame([(*d, 7, "x") for d in docs], DOCS)
    benchmark = spark.createDataFrame([(*b, 7) for b in items + items[:2]], "item_id long, text string, doc_id long")
    got = decontaminate.contaminated(df, benchmark).collect()
    expected = plain(docs, items)
    assert {(r.doc_id, r.item_id): r.n_words for r in got} == expected
    assert len(got) == len(expected) > 60
    clean = decontaminate.without_contaminated(df, benchmark)
    assert clean.columns == df.columns
    assert {r.doc_id for r in clean.collect()} == {d for d, _ in docs} - {d for d, _ in expected}


def test_masks_keep_a_seed_whichever_three_words_change():
    masks = [[i for i, c in enumerate(m) if c == "1"] for m in decontaminate.MASKS]
    for changed in itertools.combinations(range(15), 3):
        assert any(
            not {s + i for i in mask} & set(changed) for mask in masks for s in range(15 - mask[-1])
        )


def test_shuffled_join_and_empty_tables(spark, monkeypatch):
    monkeypatch.setattr(decontaminate, "BROADCAST_SEEDS", 0)
    text = " ".join(map(str, range(30)))
    docs = spark.createDataFrame([(1, "x " + text, 0, "")], DOCS)
    benchmark = docs.select("item_id", "text")
    assert [tuple(r) for r in decontaminate.contaminated(docs, benchmark).collect()] == [(1, 0, 15)]
    assert decontaminate.contaminated(docs.limit(0), benchmark).count() == 0
    assert decontaminate.contaminated(docs, benchmark.limit(0)).count() == 0


def test_contaminated_rows_without_a_doc_id_go(spark):
    passage = " ".join(f"word{i}" for i in range(20))
    rows = [(None, f"before {passage} after"), (None, "clean text"), (1, passage), (None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    kept = decontaminate.without_contaminated(docs, spark.createDataFrame([(1, passage)], "item_id long, text string"))
    assert sorted(map(tuple, kept.collect()), key=str) == [(None, "clean text"), (None, None)]


def test_a_large_benchmark_shuffles_no_texts(spark, monkeypatch):
    rng = random.Random(6)
    words = [f"w{i}" for i in range(50)]
    docs = [(i, " ".join(rng.choices(words, k=60))) for i in range(40)]
    items = [(i, " ".join(docs[i][1].split()[i : i + 18] + ["other"])) for i in range(0, 40, 3)]
    docs = spark.createDataFrame(docs, "doc_id long, text string")
    items = spark.createDataFrame(items, "item_id long, text string")
    few = {tuple(r) for r in decontaminate.contaminated(docs, items).collect()}
    monkeypatch.setattr(decontaminate, "BROADCAST_SEEDS", 0)
    assert {tuple(r) for r in decontaminate.contaminated(docs, items).collect()} == few and len(few) >= 14
