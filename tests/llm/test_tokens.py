"""Word-wise encoding gives the ids that the tokenizers library gives for whole texts."""

import os

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from tillhouse.llm.tokens import TextEncoder, default_vocabulary, text_encoder

# Made-up texts with contractions, marks, special strings and unusual white space.
TEXTS = [
    None, "", "  a b", "<|endoftext|> hi<|startoftext|>", "<|StartOfText|>", "don't İstanbul ǅ ﬁ", "été ́x",
    "a b\x1cc\x85d e", "１２ 34a5", "x.,,.y ...,,", "\x0b\x0c z", "ÀÉ×÷ß. ÿ ŸŠ", "Word, WORD; (word) 'tis we'll", "𝒳𝒴 中文。",
]


@pytest.mark.parametrize("vocabulary", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_ids_equal_the_library(vocabulary):
    path = os.path.join(os.environ["TOKENIZER_DIR"], vocabulary)
    tokenizer = Tokenizer.from_file(path)
    column = pa.chunked_array([pa.array(TEXTS), pa.array(TEXTS[::-1]).slice(3)])
    bounds, ids = text_encoder(path).encode(column)
    for i, text in enumerate(column.to_pylist()):
        expected = tokenizer.encode(text or "", add_special_tokens=False).ids
        assert ids[bounds[i] : bounds[i + 1]].tolist() == expected, text
    empty, none = text_encoder(path).encode(pa.array([], pa.string()))
    assert empty.tolist() == [0] and len(none) == 0 and isinstance(none, np.ndarray)


def test_few_words_are_kept_between_batches():
    encoder = TextEncoder(default_vocabulary())
    for start in range(0, 400_000, 20_000):  # made-up words, each of them new
        encoder.encode(pa.array([" ".join(f"w{i}" for i in range(start, start + 20_000))]))
        assert len(encoder._cache) <= 130_000 and len(encoder._pieces) <= 130_000


def test_words_of_a_large_batch_are_known_in_the_next():
    encoder = TextEncoder(default_vocabulary())
    column = pa.array([" ".join(f"w{i}" for i in range(120_000))])  # made-up words
    bounds, ids = encoder.encode(column)
    encoder._tokenizer = None
    again = encoder.encode(column)
    assert (again[0] == bounds).all() and (again[1] == ids).all()
