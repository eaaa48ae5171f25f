"""Byte-level BPE token ids of long texts, by reducing a tree of encoded parts.

A text is cut in halves until the parts are short; these are encoded, and neighbours
are joined up the tree. A join encodes the last ids of the left part and the first ones
of the right part anew, as one window, and widens it until the ids outside are sure to
stay. They do if at each edge of the window one of these holds:

* The split pattern always cuts there: between letters, numbers, other marks and white
  space, except after white space and apostrophes.
* Both sides are in one run of letters, numbers, marks or white space, and the two ids at
  the edge stay apart when they are encoded together. Byte pairs are merged by rank alone,
  so ids of which any two neighbours stay apart are the encoding of all their bytes.

A join looks at a few ids however long its parts are, and joins may be grouped in any way.
"""

from __future__ import annotations

import base64
import hashlib
import os
import unicodedata
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.llm.batches import in_parts

RANKS = "byte_bpe_multi_50k.tiktoken"
#: Where texts are split before any bytes are merged.
SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
#: Texts of so many characters are encoded at once.
LEAF = 2048
#: A contraction ends at most so many letters after its apostrophe.
CONTRACTED = 2
#: Ids that are sure to hold the characters next to an edge: an id is a byte at least.
NEAR = 4 * (CONTRACTED + 2)


def default_ranks() -> str:
    """The multilingual rank file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], RANKS)


def _kind(char: str) -> str:
    """Which class of the split pattern a character is in: letter, number, white space or mark."""
    if char in "\t\n\v\f\r\x85":
        return "space"
    return {"L": "letter", "N": "number", "Z": "space"}.get(unicodedata.category(char)[0], "mark")


class ByteEncoder:
    """Encodes and decodes texts with the ranks of one file, without special tokens."""

    def __init__(self, ranks: str) -> None:
        with open(ranks, "rb") as file:
            lines = [line.split() for line in file if line.strip()]
        table = {base64.b64decode(token): int(rank) for token, rank in lines}
        self._library = tiktoken.Encoding("ranks", pat_str=SPLIT, mergeable_ranks=table, special_tokens={})
        self.bytes_of = [b""] * (max(table.values()) + 1)
        for token, rank in table.items():
            self.bytes_of[rank] = token
        self._apart: dict[tuple[int, int], bool] = {}

    def encode(self, text: str, leaf: int = LEAF) -> list[int]:
        """The ids of a text; each match of the split pattern is encoded by itself."""
        if len(text) <= leaf:
            return self._library.encode_ordinary(text)
        middle = len(text) // 2
        return self.join(self.encode(text[:middle], leaf), self.encode(text[middle:], leaf))

    def decode(self, ids: list[int], leaf: int = LEAF) -> bytes:
        """The bytes of ids, concatenated up a tree."""
        if len(ids) <= leaf:
            return b"".join([self.bytes_of[i] for i in ids])
        middle = len(ids) // 2
        return self.decode(ids[:middle], leaf) + self.decode(ids[middle:], leaf)

    def join(self, left: list[int], right: list[int]) -> list[int]:
        """The ids of two texts in a row, from the ids of each. ``left`` may be changed."""
        if not left or not right:
            return left or right[:]
        before, after = 2, 2
        while True:
            start = self._character_edge(left, len(left) - before, -1)
            stop = self._character_edge(right, after, 1)
            window = b"".join([self.bytes_of[i] for i in left[start:] + right[:stop]])
            ids = self._library.encode_ordinary(window.decode())
            behind = right[stop : stop + NEAR]
            first = not start or self._stays(left[max(start - NEAR, 0) : start], ids + behind)
            last = stop == len(right) or self._stays(left[max(start - NEAR, 0) : start] + ids, behind)
            if first and last:
                del left[start:]
                left += ids
                left += right[stop:]
                return left
            before, after = before * (1 if first else 2), after * (1 if last else 2)

    def _character_edge(self, ids: list[int], at: int, step: int) -> int:
        """The next place from ``at`` on where no character is cut in two."""
        at = min(max(at, 0), len(ids))
        while 0 < at < len(ids) and 0x80 <= self.bytes_of[ids[at]][0] < 0xC0:
            at += step
        return at

    def _stays(self, left: list[int], right: list[int]) -> bool:
        """Whether ids that are right up to an edge and from there on are right in a row."""
        near = b"".join([self.bytes_of[i] for i in left[-NEAR:]]).decode(errors="ignore")[-CONTRACTED - 1 :]
        char = b"".join([self.bytes_of[i] for i in right[:NEAR]]).decode(errors="ignore")[:1]
        if not near or not char:
            return False
        kinds = [_kind(c) for c in near]
        kind = _kind(char)
        if kinds[-1] != kind:
            return kinds[-1] != "space" and near[-1] != "'"
        if char == "'" or near[-1] == "'" or (kind == "letter" and kinds != ["letter"] * (CONTRACTED + 1)):
            return False
        pair = left[-1], right[0]
        if (apart := self._apart.get(pair)) is None:
            both = self.bytes_of[pair[0]] + self.bytes_of[pair[1]]
            if len(self._apart) > 1_000_000:
                self._apart.clear()
            apart = self._apart[pair] = self._library._encode_single_piece(both) == [*pair]
        return apart


@lru_cache(maxsize=2)
def byte_encoder(ranks: str) -> ByteEncoder:
    """The encoder of this Python process for a rank file."""
    return ByteEncoder(ranks)


def encoded(docs: DataFrame, ranks: str | None = None) -> DataFrame:
    """doc_id and ids (in order) of every document's whole text; NULL and empty texts have none."""
    ranks = ranks or default_ranks()

    def of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = byte_encoder(ranks)
        for batch in in_parts(batches, 500):
            ids = [np.array(encoder.encode(text.as_py() or ""), np.int32) for text in batch.column("text")]
            yield pa.record_batch([batch.column("doc_id"), pa.array(ids, pa.list_(pa.int32()))], ["doc_id", "ids"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(of, "doc_id long, ids array<int>")


def decoded(table: DataFrame, ranks: str | None = None) -> DataFrame:
    """doc_id and text of every row of ``encoded``."""
    ranks = ranks or default_ranks()

    def of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = byte_encoder(ranks)
        for batch in in_parts(batches, 500):
            texts = [encoder.decode(ids.as_py() or []).decode() for ids in batch.column("ids")]
            yield pa.record_batch([batch.column("doc_id"), pa.array(texts, pa.string())], ["doc_id", "text"])

    return table.select("doc_id", "ids").mapInArrow(of, "doc_id long, text string")


def round_trip(docs: DataFrame, ranks: str | None = None) -> DataFrame:
    """doc_id, n_tokens, ids_sha256 and decoded_sha256 of every document.

    The first digest is that of the decimal ids joined by commas, the second that of the
    bytes that the ids decode to. NULL counts as the empty text, repeated rows give
    repeated rows, and columns other than doc_id and text are ignored.
    """
    ranks = ranks or default_ranks()

    def of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = byte_encoder(ranks)
        decimal = [str(i) for i in range(len(encoder.bytes_of))]
        for batch in in_parts(batches, 500):
            rows = []
            for text in batch.column("text"):
                ids = encoder.encode(text.as_py() or "")
                listed = ",".join([decimal[i] for i in ids]).encode()
                back = hashlib.sha256(encoder.decode(ids)).hexdigest()
                rows.append((len(ids), hashlib.sha256(listed).hexdigest(), back))
            sizes, listed, back = zip(*rows, strict=True)
            yield pa.record_batch(
                [batch.column("doc_id"), pa.array(sizes, pa.int64()), pa.array(listed), pa.array(back)],
                ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"],
            )

    schema = "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string"
    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(of, schema)


def byte_bpe_job(spark: SparkSession, folder: str) -> DataFrame:
    """The size and digests of every document's byte-level BPE ids, and of what they decode to."""
    return round_trip(spark.read.parquet(f"{folder}/documents.parquet"))
