"""A corpus as files of token ids, in two formats.

*Coded files* are Parquet tables with one row per block. A block holds the ids of
whole documents, compressed by ``token_codec``, and the doc_id and size of each, so
every block can be read on its own.

They are written in ascending order of doc_id, over files and within them.

*Flat files* hold nothing but ids of two or four bytes, each document followed by an
end id, in the order in which Spark reads the documents. They have no index:
``scan_flat`` finds the documents again by searching fixed-size blocks for the end id.
A narrow table beside them tells which document lies where.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator
from contextlib import ExitStack

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillhouse.llm.batches import in_parts
from tillhouse.llm.storage import written
from tillhouse.llm.token_codec import decode_block, encode_block
from tillhouse.llm.tokens import default_vocabulary, text_encoder
from tillhouse.session import new_run_root

END_ID = 2
#: The piece of the byte 0xC0, which no UTF-8 text holds: its id ends documents in flat
#: files and never occurs within one.
FLAT_END_ID = 124
#: A block is closed with the document that brings it to so many ids.
BLOCK_IDS = 1 << 21
#: Flat files are searched in blocks of so many ids.
SCAN_IDS = 1 << 22
#: Blocks are numbered within the task that wrote them, and tasks in the order of doc_ids.
BLOCKS = "n_ids long, doc_ids array<long>, sizes array<long>, block binary, task int, number int"
PLACES = "part long, document long, doc_id long"


def _in_order(docs: DataFrame) -> DataFrame:
    docs = docs.select(F.col("doc_id").cast("long"), "text")
    return docs.repartitionByRange("doc_id").sortWithinPartitions("doc_id")


def _with_ends(bounds: np.ndarray, ids: np.ndarray, end_id: int) -> tuple[np.ndarray, np.ndarray]:
    """The same texts with an end id after each."""
    longer = bounds + np.arange(len(bounds))
    out = np.full(longer[-1], end_id, ids.dtype)
    inside = np.ones(len(out), bool)
    inside[longer[1:] - 1] = False
    out[inside] = ids
    return longer, out


def write_coded(docs: DataFrame, folder: str, vocabulary: str | None = None, end_id: int = END_ID) -> None:
    """Writes the ids of every document's whole text, and ``end_id``, as coded files.

    ``docs`` has doc_id and text. A NULL or empty text is the end id alone. Documents
    without a doc_id come first.
    """
    vocabulary = vocabulary or default_vocabulary()

    def of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, task, number = text_encoder(vocabulary), TaskContext.get().partitionId(), 0
        for batch in in_parts(batches):
            bounds, ids = _with_ends(*encoder.encode(batch.column("text")), end_id)
            first = 0
            while first < len(batch):
                last = min(int(np.searchsorted(bounds, bounds[first] + BLOCK_IDS)), len(batch))
                part = ids[bounds[first] : bounds[last]]
                yield pa.record_batch(
                    [
                        pa.array([len(part)], pa.int64()),
                        pa.array([batch.column("doc_id")[first:last].to_pylist()], pa.list_(pa.int64())),
                        pa.array([np.diff(bounds[first : last + 1])], pa.list_(pa.int64())),
                        pa.array([encode_block(part, encoder.size)], pa.binary()),
                        pa.array([task], pa.int32()),
                        pa.array([number := number + 1], pa.int32()),
                    ],
                    ["n_ids", "doc_ids", "sizes", "block", "task", "number"],
                )
                first = last

    _in_order(docs).mapInArrow(of, BLOCKS).write.parquet(folder)


def read_coded(spark: SparkSession, folder: str) -> DataFrame:
    """doc_id, start, n_tokens and ids_crc32 of every document in coded files.

    ``start`` counts the ids of all documents before it. The checksum is that of the
    ids as little-endian unsigned 32-bit integers.
    """
    blocks = spark.read.schema(BLOCKS).parquet(folder)

    def of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for doc_ids, sizes, block, task, number in zip(*batch.columns, strict=True):
                data = memoryview(decode_block(block.as_py()).tobytes())
                sizes = np.asarray(sizes.values)
                ends = np.cumsum(sizes)
                crc = [zlib.crc32(data[4 * (e - n) : 4 * e]) for e, n in zip(ends, sizes, strict=True)]
                place = [pa.array([x.as_py()] * len(sizes), pa.int32()) for x in (task, number)]
                yield pa.record_batch(
                    [doc_ids.values, *place, ends - sizes, sizes, pa.array(crc, pa.int64())],
                    ["doc_id", "task", "number", "inside", "n_tokens", "ids_crc32"],
                )

    found = blocks.select("doc_ids", "sizes", "block", "task", "number").mapInArrow(
        of, "doc_id long, task int, number int, inside long, n_tokens long, ids_crc32 long"
    )
    # One row per block of about two million ids.
    earlier = Window.orderBy("task", "number").rowsBetween(Window.unboundedPreceding, -1)
    before = F.coalesce(F.sum("n_ids").over(earlier), F.lit(0)).alias("before")
    before = written(blocks.select("task", "number", "n_ids").select("task", "number", before), "blocks")
    return found.join(before, ["task", "number"]).select(
        "doc_id", (F.col("before") + F.col("inside")).alias("start"), "n_tokens", "ids_crc32"
    )


def write_flat(docs: DataFrame, folder: str, vocabulary: str | None = None, end_id: int = FLAT_END_ID) -> np.dtype:
    """Writes every document's ids and then ``end_id`` as flat files. Returns the type of an id.

    Each task streams its documents into one file, named by the task's attempt, and returns
    their ids. Spark commits these as the table that ``flat_places`` reads, so files of
    attempts that failed or ran twice have no rows there.
    """
    vocabulary = vocabulary or default_vocabulary()
    width = text_encoder(vocabulary).dtype
    spark = docs.sparkSession
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
    target = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).makeQualified(path).toString()

    def of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, part, written_before = text_encoder(vocabulary), TaskContext.get().taskAttemptId(), 0
        with ExitStack() as opened:
            file = None
            for batch in in_parts(batches):
                if file is None:
                    store, name = _located(target)
                    store.create_dir(name)
                    file = opened.enter_context(store.open_output_stream(f"{name}/{part}.ids"))
                file.write(_with_ends(*encoder.encode(batch.column("text")), end_id)[1])
                documents = np.arange(written_before, written_before + len(batch))
                written_before += len(batch)
                yield pa.record_batch(
                    [pa.array(np.full(len(batch), part)), pa.array(documents), batch.column("doc_id")],
                    ["part", "document", "doc_id"],
                )

    places = docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(of, PLACES)
    places.write.parquet(f"{folder}/_places")
    return width


def flat_places(spark: SparkSession, folder: str) -> DataFrame:
    """part (the number in a flat file's name), document (0, 1, ... in that file) and doc_id."""
    return spark.read.schema(PLACES).parquet(f"{folder}/_places")


def _located(path: str) -> tuple[fs.FileSystem, str]:
    """The store of a path as Spark gives it, of any that Arrow knows, and the name there."""
    if path.startswith("file:"):
        return fs.LocalFileSystem(), re.sub("^file:/+", "/", path)
    return fs.FileSystem.from_uri(path)


def scan_flat(spark: SparkSession, folder: str, width: np.dtype, end_id: int = FLAT_END_ID, block_ids: int = SCAN_IDS) -> DataFrame:
    """file, document (0, 1, ... in its file), start and n_tokens of every document in flat files.

    Each task searches one block for the end id, whole or in part of a document. A prefix
    scan over the blocks of a file then tells each block how many documents end before it
    and where the last one does, which stitches documents that cross blocks, however many
    they cross. ``n_tokens`` includes the end id; ids after a file's last end id are a
    document without one.
    """
    files = spark.read.format("binaryFile").load(folder).select(F.col("path").alias("file"), "length")
    each = block_ids * width.itemsize
    blocks = files.where("length > 0").select(
        "file", "length", F.explode(F.sequence(F.lit(0), F.expr(f"(length - 1) div {each}"))).alias("block")
    )

    def of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                store, name = _located(row["file"])
                with store.open_input_file(name) as file:
                    ids = np.frombuffer(file.read_at(each, row["block"] * each), width)
                ends = np.flatnonzero(ids == end_id) + row["block"] * block_ids + 1
                if (row["block"] + 1) * each >= row["length"] and (not len(ends) or ids[-1] != end_id):
                    ends = np.append(ends, row["length"] // width.itemsize)
                yield pa.record_batch(
                    [[row["file"]], [row["block"]], pa.array([ends], pa.list_(pa.int64()))], ["file", "block", "ends"]
                )

    found = blocks.repartition("file", "block").mapInArrow(of, "file string, block long, ends array<long>")
    found = written(found, "ends")
    earlier = Window.partitionBy("file").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    before = found.select("file", "block", F.size("ends").alias("n"), F.array_max("ends").alias("last")).select(
        "file",
        "block",
        F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("documents"),
        F.coalesce(F.max("last").over(earlier), F.lit(0)).alias("last"),
    )
    stitched = found.join(before, ["file", "block"]).select(
        "file",
        "documents",
        F.posexplode(F.arrays_zip(F.concat(F.array("last"), "ends").alias("start"), F.col("ends").alias("end"))).alias("i", "at"),
    )
    return stitched.where("at.end is not null").select(
        "file",
        (F.col("documents") + F.col("i")).alias("document"),
        "at.start",
        (F.col("at.end") - F.col("at.start")).alias("n_tokens"),
    )


def coded_files_job(spark: SparkSession, folder: str) -> DataFrame:
    """Writes the documents as coded token files and reads back where each document lies."""
    target = new_run_root(spark, "coded-tokens")
    write_coded(spark.read.parquet(f"{folder}/documents.parquet"), target)
    return read_coded(spark, target)


def token_counts(docs: DataFrame, folder: str) -> DataFrame:
    """doc_id and n_tokens (with the end id) of every document, counted in flat files written to ``folder``."""
    spark = docs.sparkSession
    found = scan_flat(spark, folder, write_flat(docs, folder))
    part = F.regexp_extract("file", r"(\d+)\.ids$", 1).cast("long")
    counted = found.select(part.alias("part"), "document", "n_tokens")
    return flat_places(spark, folder).join(counted, ["part", "document"]).select("doc_id", "n_tokens")


def token_counts_job(spark: SparkSession, folder: str) -> DataFrame:
    """How many ids every document has in flat token files."""
    return token_counts(spark.read.parquet(f"{folder}/documents.parquet"), new_run_root(spark, "flat-tokens"))
