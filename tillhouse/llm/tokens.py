"""Token ids of whole Arrow text columns.

Natural text repeats its words, and tokenizers that drop white space encode
every white-space separated word on its own. ``TextEncoder`` therefore splits
a column into words with Arrow, looks each distinct word up among a bounded
number of known ones, and sends only new words to the tokenizers library.
"""

from __future__ import annotations

import os
from array import array
from collections.abc import Callable
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

WORD_VOCABULARY = "word_bpe_49k.json"
#: Words that came in none of the last so many batches are forgotten; with more than
#: ``KNOWN_WORDS``, some 20 MB, those that were not in the last one.
RECENT, KNOWN_WORDS = 6, 1 << 20

# One run of Latin letters, then perhaps a run of marks: such a word is two
# pieces for the vocabulary's model, without normalising it again.
_PLAIN = r"^(?P<letters>[A-Za-zÀ-ÖØ-öø-ÿ]+)(?P<marks>[!#$%&*+,./:;=?@^_|~()-]*)$"


def default_vocabulary() -> str:
    """The word vocabulary in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], WORD_VOCABULARY)


class _Known:
    """Words and their ids in Arrow arrays, which take a small part of a dict's memory."""

    def __init__(self, encode: Callable[[list[str]], list[bytes]]) -> None:
        self._encode = encode
        self._words, self._ids = pa.array([], pa.large_string()), pa.array([], pa.large_binary())
        self._used, self._batch = np.zeros(0, np.int64), 0

    def __len__(self) -> int:
        return len(self._words)

    def _forget(self) -> None:
        kept = self._used > self._batch - (RECENT if len(self) <= KNOWN_WORDS else 2)
        if not kept.all():
            self._words, self._ids = self._words.filter(pa.array(kept)), self._ids.filter(pa.array(kept))
            self._used = self._used[kept]

    def ids(self, words: pa.Array) -> pa.Array:
        """The ids of each word of a batch. New words are encoded once."""
        self._batch += 1
        self._forget()
        coded = words.dictionary_encode()
        found = pc.index_in(coded.dictionary, value_set=self._words)
        new = found.is_null().to_numpy(zero_copy_only=False)
        at = found.fill_null(0).to_numpy().astype(np.int64)
        self._used[at[~new]] = self._batch
        if new.any():
            at[new] = len(self) + np.arange(new.sum())
            unknown = coded.dictionary.filter(pa.array(new))
            ids = pa.array(self._encode(unknown.to_pylist()), pa.large_binary())
            self._words, self._ids = pa.concat_arrays([self._words, unknown]), pa.concat_arrays([self._ids, ids])
            self._used = np.append(self._used, np.full(len(unknown), self._batch))
        return self._ids.take(pa.array(at).take(coded.indices))


class TextEncoder:
    """Encodes Arrow text columns with one vocabulary file of the tokenizers library.

    NULL counts as the empty text, which has no ids. No special tokens are added.
    """

    def __init__(self, vocabulary: str) -> None:
        from tokenizers import Tokenizer
        from tokenizers.pre_tokenizers import ByteLevel

        self._tokenizer = Tokenizer.from_file(vocabulary)
        self.size = self._tokenizer.get_vocab_size()
        self.dtype = np.dtype("<u2" if self.size <= 1 << 16 else "<u4")
        self._code = "H" if self.dtype.itemsize == 2 else "I"
        self._cache, self._pieces = _Known(self._library), _Known(self._spelt)
        letters = "".join(map(chr, range(0xC0, 0x100))).replace("×", "").replace("÷", "")
        spell = ByteLevel(add_prefix_space=False, use_regex=False).pre_tokenize_str
        self._spelling = str.maketrans({c: spell(c)[0][0] for c in letters})
        whole = self._library(["Ab cé,\n(d) E."])[0]
        self._by_word = whole == b"".join(self._library(["Ab", "cé,", "(d)", "E."]))
        probe = ["Ab", "Été,", "Maß", "E.,.", "x!#$%&*+,./:;=?@^_|~()-"]
        self._plain = self._by_word and self._in_pieces(pa.array(probe, pa.large_string())).to_pylist() == self._library(probe)

    def _library(self, texts: list[str]) -> list[bytes]:
        found = self._tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return [np.array(x.ids, self.dtype).tobytes() for x in found]

    def _spelt(self, pieces: list[str]) -> list[bytes]:
        """The ids of lower-case pieces, straight from the vocabulary's model."""
        tokenize, spelling = self._tokenizer.model.tokenize, self._spelling
        found = (tokenize(p if p.isascii() else p.translate(spelling)) for p in pieces)
        return [array(self._code, [x.id for x in tokens]).tobytes() for tokens in found]

    def _in_pieces(self, words: pa.Array) -> pa.Array:
        """The ids of each word: letters and marks apart where it has nothing else."""
        pieces = pc.extract_regex(words, _PLAIN)
        both = self._pieces.ids(pa.concat_arrays([pc.utf8_lower(pieces.field("letters")), pieces.field("marks")]))
        ids = pc.binary_join_element_wise(both[: len(words)], both[len(words) :], pa.scalar(b"", pa.large_binary()))
        return pc.replace_with_mask(ids, pieces.is_null(), self._cache.ids(words.filter(pieces.is_null())))

    def encode(self, texts: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
        """(offsets, ids): text i has ids[offsets[i]:offsets[i + 1]]."""
        if isinstance(texts, pa.ChunkedArray):
            texts = texts.combine_chunks()
        texts = pc.fill_null(texts, "").cast(pa.large_string())
        if len(texts) == 0:
            return np.zeros(1, np.int64), np.zeros(0, self.dtype)
        if not self._by_word:
            parts = self._library(texts.to_pylist())
            ends = np.cumsum([0, *map(len, parts)])
            return ends // self.dtype.itemsize, np.frombuffer(b"".join(parts), self.dtype)
        words = pc.ascii_split_whitespace(texts)
        bounds = np.asarray(words.offsets, np.int64)
        coded = words.flatten().dictionary_encode()
        spelled = (self._in_pieces if self._plain else self._cache.ids)(coded.dictionary)
        taken = spelled.take(coded.indices)
        if len(taken) == 0:
            return np.zeros(len(texts) + 1, np.int64), np.zeros(0, self.dtype)
        _, ends, data = taken.buffers()
        ends = np.frombuffer(ends, np.int64)[taken.offset : taken.offset + len(taken) + 1]
        ids = np.frombuffer(data or b"", self.dtype, count=ends[-1] // self.dtype.itemsize)
        return ends[bounds - bounds[0]] // self.dtype.itemsize, ids


@lru_cache(maxsize=2)
def text_encoder(vocabulary: str) -> TextEncoder:
    """The encoder of this Python process for a vocabulary file."""
    return TextEncoder(vocabulary)
