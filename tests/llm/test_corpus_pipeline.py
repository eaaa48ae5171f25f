"""The pipeline drops what each stage is for, and keeps clean documents."""

import random

import corpus_pipeline
from tillhouse.session import new_run_root


def test_each_stage_takes_effect(spark):
    rng = random.Random(9)
    words = {"en": "the of ing ness ly wood river stone".split(), "de": "der und ung heit lich wald fluss stein".split()}

    def text(lang, n=120):
        return " ".join("".join(rng.choices(words[lang], k=2)) for _ in range(n))

    texts = {i: (text(lang), lang) for i, lang in enumerate(["en", "de"] * 40)}
    passage = text("en", 40)
    long = text("en", 3000)
    texts |= {
        100: ("1234 !!! 5678", "en"), 101: (texts[0][0].replace(" ", "\n"), "en"), 102: (long, "en"),
        103: (long + " more", "en"), 104: (text("en") + "\n" + passage, "en"), 105: (None, None), 106: (texts[1][0], "de"),
    }
    folder = new_run_root(spark, "test-corpus")
    rows = [(i, t, lang, "s", len(t or "")) for i, (t, lang) in texts.items()]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")
    docs.write.parquet(f"{folder}/documents.parquet")
    items = spark.createDataFrame([(1, passage)], "item_id long, text string")
    items.write.parquet(f"{folder}/benchmark.parquet")
    kept = []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, folder)
        assert docs.schema.names == ["doc_id", "text", "lang", "source", "n_chars"]
        kept.append({r.doc_id for r in docs.collect()})
    everything = set(texts)
    assert everything - kept[0] == {100, 105}
    assert kept[0] - kept[1] == {101, 106}
    assert kept[1] - kept[2] == {103}
    assert kept[2] - kept[3] == {104}
    packed = corpus_pipeline.run(spark, folder)
    assert {r.doc_id for r in packed.collect()} == kept[3]
