"""Tree-reduced byte-level BPE against the library's ids of whole texts."""

import hashlib
import random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tillhouse.llm import byte_bpe

PARTS = ["'", "'s", "'re", "'ll", " ", "  ", "\n", " ", "\t\n ", "a", "abc", "ation", "É", "ß", "的", "漢字", "12", "3", "!", "!!", "...", "🙂", "́", "re", "S"]


@pytest.fixture(scope="module")
def encoder():
    return byte_bpe.byte_encoder(byte_bpe.default_ranks())


@settings(max_examples=1500, deadline=None)
@given(st.lists(st.sampled_from(PARTS), max_size=40), st.integers(1, 9))
def test_any_tree_gives_the_ids_of_the_whole_text(parts, leaf):
    encoder = byte_bpe.byte_encoder(byte_bpe.default_ranks())
    text = "".join(parts)
    ids = encoder.encode(text, leaf)
    assert ids == encoder._library.encode_ordinary(text)
    assert encoder.decode(ids, leaf).decode() == text


@settings(max_examples=300, deadline=None)
@given(st.text(max_size=60), st.integers(1, 5))
def test_any_characters(text, leaf):
    encoder = byte_bpe.byte_encoder(byte_bpe.default_ranks())
    assert encoder.encode(text, leaf) == encoder._library.encode_ordinary(text)


def test_joins_may_be_grouped_in_any_way(encoder):
    rng = random.Random(3)
    for _ in range(200):
        a, b, c = ("".join(rng.choices(PARTS, k=rng.randint(0, 12))) for _ in range(3))
        ids = [encoder.encode(t) for t in (a, b, c)]
        left = encoder.join(encoder.join(ids[0][:], ids[1]), ids[2])
        right = encoder.join(ids[0][:], encoder.join(ids[1][:], ids[2]))
        assert left == right == encoder._library.encode_ordinary(a + b + c)


@pytest.mark.parametrize("long", ["ation" * 9000, " " * 40_000 + "x", "的" * 30_000, "=-" * 20_000, "7" * 40_000, "a" * 40_001])
def test_long_runs_without_a_cut(encoder, long):
    assert encoder.encode(long) == encoder._library.encode_ordinary(long)


def test_a_join_stays_at_the_edge(encoder, monkeypatch):
    left, right = (encoder.encode(t) for t in ("some words, " * 5000, "and others. " * 5000))
    seen = []
    library = encoder._library

    class Watched:
        _encode_single_piece = library._encode_single_piece

        def encode_ordinary(self, text):
            seen.append(len(text))
            return library.encode_ordinary(text)

    monkeypatch.setattr(encoder, "_library", Watched())
    encoder.join(left, right)
    assert sum(seen) < 100


def test_documents_with_odd_rows(spark):
    texts = [None, "", " ", "It's ours", "It's ours", "ü" * 5000, "word " * 3000]
    docs = spark.createDataFrame([(i // 2, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, ids string")
    library = byte_bpe.byte_encoder(byte_bpe.default_ranks())._library
    expected = []
    for i, text in enumerate(texts):
        ids = library.encode_ordinary(text or "")
        digests = [hashlib.sha256(x.encode()).hexdigest() for x in (",".join(map(str, ids)), text or "")]
        expected.append((i // 2, len(ids), *digests))
    assert sorted(map(tuple, byte_bpe.round_trip(docs).collect())) == sorted(expected)
    back = byte_bpe.decoded(byte_bpe.encoded(docs)).collect()
    assert sorted(map(tuple, back)) == sorted((i // 2, t or "") for i, t in enumerate(texts))
    assert byte_bpe.round_trip(docs.limit(0)).count() == 0
