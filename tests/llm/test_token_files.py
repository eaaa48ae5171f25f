"""Token files: exact round trips, damaged blocks, and documents that cross blocks."""

import os
import zlib

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from tillhouse.llm import token_files
from tillhouse.llm.token_codec import decode_block, encode_block
from tillhouse.llm.tokens import default_vocabulary, text_encoder
from tillhouse.session import new_run_root

TEXTS = [None, "", "One", "a " * 5000, "<|endoftext|> é", "the of and", " \n", "x.y, Z! '''s don't", "１２ ǅ ﬁ", "#À#"]


def documents(spark):
    rows = [(7 * i - 20, t, "other") for i, t in enumerate(TEXTS * 5)]
    return spark.createDataFrame(rows[::-1], "doc_id long, text string, sizes string"), rows


def token_ids(text):
    return Tokenizer.from_file(default_vocabulary()).encode(text or "", add_special_tokens=False).ids


def test_coded_files_give_back_every_id(spark, monkeypatch):
    monkeypatch.setattr(token_files, "BLOCK_IDS", 700)
    docs, rows = documents(spark)
    folder = new_run_root(spark, "test-coded")
    token_files.write_coded(docs, folder)
    got = {r.doc_id: tuple(r)[1:] for r in token_files.read_coded(spark, folder).collect()}
    start, expected = 0, {}
    for doc_id, text, _ in rows:
        ids = np.array([*token_ids(text), 2], "<u4")
        expected[doc_id] = (start, len(ids), zlib.crc32(ids.tobytes()))
        start += len(ids)
    assert got == expected
    empty = new_run_root(spark, "test-coded")
    token_files.write_coded(docs.limit(0), empty)
    assert token_files.read_coded(spark, empty).count() == 0


@pytest.mark.parametrize("vocabulary", [3, 49_408, 260_000])
def test_blocks_round_trip_and_notice_damage(vocabulary):
    rng = np.random.default_rng(vocabulary)
    for n in (0, 1, 2, 129, 30_000):
        ids = np.minimum(rng.geometric(0.01, n), vocabulary) - 1
        ids[n // 2 :] = ids[: n - n // 2]
        block = encode_block(ids, vocabulary)
        assert (decode_block(block) == ids).all()
    assert len(block) < 2 * n
    for at in (len(block) // 2, 9, 0):
        bad = bytearray(block)
        bad[at] ^= 255
        with pytest.raises(ValueError):
            decode_block(bytes(bad))


@pytest.mark.parametrize("block_ids", [3, 1000, 1 << 20])
def test_flat_scan_stitches_documents_over_blocks(spark, block_ids):
    docs, rows = documents(spark)
    folder = new_run_root(spark, "test-flat")
    width = token_files.write_flat(docs.repartition(1).sortWithinPartitions("doc_id"), folder)
    found = token_files.scan_flat(spark, folder, width, block_ids=block_ids).collect()
    order = sorted(found, key=lambda r: (r.file.rpartition("/")[2], r.document))
    assert [r.n_tokens for r in order] == [len(token_ids(t)) + 1 for _, t, _ in rows]
    ends = {}
    for r in order:
        assert r.start == ends.get(r.file, 0)
        ends[r.file] = r.start + r.n_tokens


def test_flat_file_without_a_last_end(spark, tmp_path):
    np.array([5, 124, 124, 9, 9], "<u2").tofile(tmp_path / "made.bin")
    found = token_files.scan_flat(spark, str(tmp_path), np.dtype("<u2"), block_ids=4)
    assert sorted((r.document, r.start, r.n_tokens) for r in found.collect()) == [(0, 0, 2), (1, 2, 1), (2, 3, 2)]


def test_token_counts_name_their_documents(spark):
    docs, rows = documents(spark)
    found = token_files.token_counts(docs.repartition(3), new_run_root(spark, "test-flat")).collect()
    assert sorted(map(tuple, found)) == [(doc_id, len(token_ids(t)) + 1) for doc_id, t, _ in rows]
    assert token_files.token_counts(docs.limit(0), new_run_root(spark, "test-flat")).count() == 0


def test_token_counts_of_a_folder(spark, small_folder):
    counts = [r.n_tokens for r in token_files.token_counts_job(spark, small_folder).collect()]
    docs = spark.read.parquet(os.path.join(small_folder, "documents.parquet")).select("text").collect()
    bounds, _ = text_encoder(default_vocabulary()).encode(pa.array([d.text for d in docs]))
    assert sorted(counts) == sorted((np.diff(bounds) + 1).tolist())


def test_many_documents_without_a_doc_id(spark, monkeypatch):
    monkeypatch.setattr(token_files, "BLOCK_IDS", 40)
    docs = spark.createDataFrame([(None, "a few words")] * 300 + [(5, None)], "doc_id long, text string")
    folder = new_run_root(spark, "test-coded")
    token_files.write_coded(docs, folder)
    rows = token_files.read_coded(spark, folder).orderBy("start").collect()
    assert len(rows) == 301 and rows[-1].doc_id == 5
    assert [r.start for r in rows[1:]] == [r.start + r.n_tokens for r in rows[:-1]]
