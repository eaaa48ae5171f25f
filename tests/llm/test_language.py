"""Language identification on invented languages, and word scores against plain sums."""

import random

import numpy as np
import pyarrow as pa

from tillhouse.llm import language

SYLLABLES = {
    "de": "ung sch ein ich ver zu", "en": "th ing er tion ly on",
    "fr": "eau oi que é tion ai", "es": "ción os ar ue ll ñ", "xx": "ка то ни ра",
}


def text_of(rng, lang, n):
    part = SYLLABLES[lang].split()
    return " ".join("".join(rng.choices(part, k=rng.randint(1, 4))) for _ in range(n))


def docs(spark, rng, first, n):
    langs = list(SYLLABLES)
    rows = [(first + i, text_of(rng, langs[i % 5], rng.randint(5, 300)), langs[i % 5], "s") for i in range(n)]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, score string")


def test_held_out_accuracy_and_odd_texts(spark):
    rng = random.Random(2)
    odd = [(9000, None, "en"), (9001, "", "en"), (9002, "12 !? \n", "de"), (9003, "sch ung", None)]
    learned = docs(spark, rng, 0, 200).unionByName(
        spark.createDataFrame(odd, "doc_id long, text string, lang string"), allowMissingColumns=True
    )
    model = language.train(learned, sample=30)
    assert model.families["germanic"] == ["de", "en"] and model.families["xx"] == ["xx"]
    new = docs(spark, rng, 1000, 150)
    found = {r.doc_id: r for r in language.predict(new, model).collect()}
    assert len(found) == 150
    right = [found[r.doc_id].lang_pred == r.lang for r in new.collect()]
    assert np.mean(right) > 0.97
    assert all(0 <= r.score <= 1 for r in found.values())
    got = {r.doc_id: (r.lang_pred, r.score) for r in language.predict(learned.where("doc_id >= 9000"), model).collect()}
    assert [got[i] for i in (9000, 9001, 9002)] == [("und", 0.0)] * 3
    assert got[9003][0] == "de"
    kept = language.with_known_language(learned)
    assert kept.columns == learned.columns
    assert {r.doc_id for r in learned.select("doc_id").collect()} - {r.doc_id for r in kept.collect()} == {9000, 9001, 9002}


def test_sums_over_distinct_words_equal_sums_over_all():
    rng = np.random.default_rng(0)
    weights = rng.normal(size=(language.FEATURES, 2))
    texts = ["", "Ab, ab c", None, "c", "...", "é ab-AB"]
    sums, sizes = language.word_sums(pa.array(texts), weights)
    for text, got, size in zip(texts, sums, sizes, strict=True):
        words = [w for w in language._letters(pa.array([text], pa.string()))[0].as_py() if w]
        found = [language._sequences([w])[0] for w in words]
        np.testing.assert_allclose(got, sum((weights[f].sum(axis=(0, 1)) for f in found), np.zeros(2)))
        assert size == sum(f.size for f in found)


def test_nothing_to_learn_from(spark):
    table = docs(spark, random.Random(1), 0, 5)
    model = language.train(table.limit(0))
    assert {(r.lang_pred, r.score) for r in language.predict(table, model).collect()} == {("und", 0.0)}
    one = language.train(table.where("lang = 'de'"))
    assert {r.lang_pred for r in language.predict(table, one).collect()} == {"de"}
    assert language.predict(table.limit(0), model).count() == 0


def test_signs_without_a_letter_have_no_language(spark):
    rows = [(1, "the wood and the river", "en"), (2, "der wald und der fluss", "de"), (3, "❤️ ✌️ 12", "en"), (4, "é", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    found = {r.doc_id: r.lang_pred for r in language.predict(docs, language.train(docs)).collect()}
    assert found[3] == language.UNKNOWN and found[4] != language.UNKNOWN


def test_without_labels_every_text_with_a_letter_stays(spark):
    docs = spark.createDataFrame([(1, "some text", None), (2, "12 ❤️", None), (3, None, None)], "doc_id long, text string, lang string")
    assert [r.doc_id for r in language.with_known_language(docs).collect()] == [1]
