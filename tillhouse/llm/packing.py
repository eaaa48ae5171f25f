"""Packs tokenized documents into as few training sequences as possible.

Documents become pieces of at most one sequence's length. Spark counts the pieces
of each length, the driver plans configurations from that histogram (see
``packing_plan``), and every piece finds its own place: the n-th piece of a length
goes to the n-th place that the plan has for this length.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillhouse.llm.batches import in_parts
from tillhouse.llm.packing_plan import Configuration, plan_packing
from tillhouse.llm.storage import written
from tillhouse.llm.tokens import default_vocabulary, text_encoder

CAPACITY = 2048
END_ID = 0
#: Pieces of one length that are numbered together in one task.
NUMBERED_TOGETHER = 50_000


def token_pieces(docs: DataFrame, vocabulary: str, capacity: int = CAPACITY, end_id: int = END_ID) -> DataFrame:
    """doc_id, piece, start, length and ids_crc32 of every document's ids, cut at the capacity.

    Each document ends with ``end_id``, so a NULL or empty text is one piece of one id.
    """

    def of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = text_encoder(vocabulary)
        end = end_id.to_bytes(4, "little")
        for batch in in_parts(batches):
            bounds, ids = encoder.encode(batch.column("text"))
            wide = memoryview(ids.astype("<u4").tobytes())
            sizes = np.diff(bounds) + 1
            number = -(-sizes // capacity)
            row = np.repeat(np.arange(len(sizes)), number)
            piece = np.arange(len(row)) - np.repeat(np.cumsum(number) - number, number)
            start = piece * capacity
            length = np.minimum(sizes[row] - start, capacity)
            crc = []
            for first, past, stop in zip(bounds[row] + start, bounds[row] + start + length, bounds[row + 1], strict=True):
                found = zlib.crc32(wide[4 * first : 4 * min(past, stop)])
                crc.append(zlib.crc32(end, found) if past > stop else found)
            yield pa.record_batch(
                [batch.column("doc_id").take(pa.array(row)), piece.astype(np.int32), start, length, pa.array(crc, pa.int64())],
                ["doc_id", "piece", "start", "length", "ids_crc32"],
            )

    schema = "doc_id long, piece int, start long, length long, ids_crc32 long"
    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(of, schema)


def numbered(pieces: DataFrame, total: int) -> DataFrame:
    """Adds ``number``: 0, 1, ... among the pieces of each length.

    Equal lengths are dealt into groups by a hash and numbered within each, after
    all pieces of the groups before, so that no length is gathered in one task.
    """
    groups = total // NUMBERED_TOGETHER + 1
    dealt = pieces.withColumn("deal", F.pmod(F.xxhash64("doc_id", "piece"), F.lit(groups)))
    earlier = Window.partitionBy("length").orderBy("deal").rowsBetween(Window.unboundedPreceding, -1)
    before = dealt.groupBy("length", "deal").agg(F.count("*").alias("n"))
    before = before.withColumn("before", F.coalesce(F.sum("n").over(earlier), F.lit(0))).drop("n")
    own = F.row_number().over(Window.partitionBy("length", "deal").orderBy("doc_id", "piece", "ids_crc32"))
    return (
        dealt.withColumn("own", own)
        .join(before, ["length", "deal"])
        .withColumn("number", F.col("before") + F.col("own") - 1)
        .drop("deal", "own", "before")
    )


def places(plan: list[Configuration]) -> np.ndarray:
    """Where the pieces of each length go, as runs in the order (length, first number).

    Columns: length, number of the run's first piece, pieces per sequence, first
    sequence, offset in it.
    """
    runs, sequence, seen = [], 0, {}
    for uses, lengths, counts in plan:
        offset = 0
        for length, count in zip(lengths, counts, strict=True):
            runs.append((length, seen.get(length, 0), count, sequence, offset))
            seen[length] = seen.get(length, 0) + uses * count
            offset += length * count
        sequence += uses
    return np.array(sorted(runs), np.int64).reshape(-1, 5)


def placed(pieces: DataFrame, plan: list[Configuration]) -> DataFrame:
    """Adds sequence_id and offset to numbered pieces, and drops their number."""
    runs = places(plan)
    names = ["doc_id", "piece", "start", "length", "ids_crc32"]

    def of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lengths = np.unique(runs[:, 0])
        first_run = np.searchsorted(runs[:, 0], lengths)
        for batch in batches:
            length, number = (np.asarray(batch.column(c)) for c in ("length", "number"))
            run = np.zeros(len(length), np.int64)
            for i in np.unique(length):
                of_length = length == i
                k = np.searchsorted(lengths, i)
                stop = first_run[k + 1] if k + 1 < len(lengths) else len(runs)
                starts = runs[first_run[k] : stop, 1]
                run[of_length] = first_run[k] + np.searchsorted(starts, number[of_length], side="right") - 1
            _, first, count, sequence, offset = runs[run].T
            use, place = np.divmod(number - first, count)
            yield pa.record_batch(
                [*(batch.column(c) for c in names), sequence + use, offset + place * length],
                [*names, "sequence_id", "offset"],
            )

    schema = "doc_id long, piece int, start long, length long, ids_crc32 long, sequence_id long, offset long"
    return pieces.select(*names, "number").mapInArrow(of, schema)


def pack(
    docs: DataFrame, vocabulary: str | None = None, capacity: int = CAPACITY, end_id: int = END_ID
) -> DataFrame:
    """One row per piece of every document: where its ids lie, in as few sequences as possible.

    ``docs`` has doc_id and text; other columns are ignored. The ids are those of the
    tokenizers library with ``vocabulary`` and then ``end_id``. Only documents longer
    than the capacity are cut. Columns: doc_id, piece, start, length, ids_crc32 (of the
    ids as little-endian unsigned 32-bit integers), sequence_id, offset. The places in a
    sequence have no gaps. An empty table gives no rows.
    """
    pieces = written(token_pieces(docs, vocabulary or default_vocabulary(), capacity, end_id), "pieces")
    counts = pieces.groupBy("length").count().collect()  # a row per length, up to the capacity
    histogram = {r["length"]: r["count"] for r in counts}
    return placed(numbered(pieces, sum(histogram.values())), plan_packing(histogram, capacity))


def packing_job(spark: SparkSession, folder: str) -> DataFrame:
    """Where every document lies in training sequences of 2048 tokens."""
    return pack(spark.read.parquet(f"{folder}/documents.parquet"))
