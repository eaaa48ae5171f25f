"""Packing: every id in one place, without gaps, in few sequences."""

import random
import zlib

import numpy as np
from tokenizers import Tokenizer

from tillhouse.llm import packing
from tillhouse.llm.packing_plan import knapsack, plan_packing
from tillhouse.llm.tokens import default_vocabulary


def test_pieces_hold_all_ids_without_gaps(spark, monkeypatch):
    monkeypatch.setattr(packing, "NUMBERED_TOGETHER", 10)
    rng = random.Random(4)
    texts = [None, "", " ", "word " * 300, "Été, <|endoftext|>!"]
    texts += [" ".join(rng.choices("the of inea thond, ER.".split(), k=rng.randint(1, 90))) for _ in range(120)]
    docs = spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)], "doc_id long, text string, length int")
    rows = packing.pack(docs, capacity=64, end_id=0).collect()
    tokenizer = Tokenizer.from_file(default_vocabulary())
    ids = {i: [*tokenizer.encode(t or "", add_special_tokens=False).ids, 0] for i, t in enumerate(texts)}
    by_doc, by_sequence = {}, {}
    for r in rows:
        by_doc.setdefault(r.doc_id, []).append(r)
        by_sequence.setdefault(r.sequence_id, []).append((r.offset, r.length))
        part = np.array(ids[r.doc_id][r.start : r.start + r.length], "<u4")
        assert len(part) == r.length and zlib.crc32(part.tobytes()) == r.ids_crc32
    for i, whole in ids.items():
        found = sorted(by_doc[i], key=lambda r: r.piece)
        assert [r.piece for r in found] == list(range(len(found)))
        assert [r.start for r in found] == list(range(0, len(whole), 64))
        assert sum(r.length for r in found) == len(whole)
    for held in by_sequence.values():
        at = 0
        for offset, length in sorted(held):
            assert offset == at
            at += length
        assert at <= 64
    assert len(by_sequence) <= -(-sum(map(len, ids.values())) // 64) + 1
    assert packing.pack(docs.limit(0)).count() == 0


def test_plan_holds_the_histogram_near_the_lower_bound():
    rng = random.Random(1)
    for top, pieces in ((100, 5000), (40, 9), (100, 1)):
        histogram = {}
        for _ in range(pieces):
            n = min(100, max(1, int(rng.expovariate(1 / 30)))) if top == 100 else rng.randint(1, 100)
            histogram[n] = histogram.get(n, 0) + 1
        held = {}
        plan = plan_packing(histogram, 100)
        for uses, lengths, counts in plan:
            assert sum(a * b for a, b in zip(lengths, counts, strict=True)) <= 100
            for length, count in zip(lengths, counts, strict=True):
                held[length] = held.get(length, 0) + uses * count
        assert held == histogram
        bound = max(-(-sum(k * v for k, v in histogram.items()) // 100), sum(v for k, v in histogram.items() if k > 50))
        assert sum(c.uses for c in plan) <= bound + 1
    assert plan_packing({}, 100) == []


def test_few_frequent_lengths_find_their_partners():
    # 600 sequences of 1044 + 512 + 389 and 40 of 5 x 389.
    assert sum(c.uses for c in plan_packing({389: 800, 512: 600, 1044: 600}, 2048)) == 640
    # 1000 sequences of 60 + 2 x 20 and 500 of 2 x 45.
    assert sum(c.uses for c in plan_packing({20: 2000, 45: 1000, 60: 1000}, 100)) == 1500


def test_knapsack_matches_trying_all():
    lengths, prices = np.array([3, 5, 7]), np.array([0.3, 0.55, 0.7])
    best, _ = knapsack(lengths, prices, 17)
    counts = [(a, b, c) for a in range(6) for b in range(4) for c in range(3)]
    for room in range(18):
        assert np.isclose(best[room], max(np.dot(n, prices) for n in counts if np.dot(n, lengths) <= room))
