"""SimHash near duplicates against comparing all fingerprints."""

import random

import numpy as np
import pytest
import xxhash

from tillhouse.llm import simhash
from tillhouse.llm.components import connected_components


def plain_fingerprint(text):
    words = (text or "").encode().lower().split()
    grams = [b" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64(g, seed=42).intdigest() for g in grams]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_components(prints, distance):
    """Smallest reachable position for a list of fingerprints."""
    low = list(range(len(prints)))
    changed = True
    while changed:
        changed = False
        for i, a in enumerate(prints):
            for j, b in enumerate(prints):
                if low[j] < low[i] and (a ^ b).bit_count() <= distance:
                    low[i], changed = low[j], True
    return low


def test_documents_end_to_end(spark):
    rng = random.Random(5)
    words = [f"w{i}" for i in range(400)] + ["É", "ß"]
    texts = [None, "", " \n", "One", "one ", "two Words", "a b c d"]
    for _ in range(25):
        base = [rng.choice(words) for _ in range(rng.randint(3, 900))]
        texts.append(" ".join(base))
        for _ in range(2):
            base[rng.randrange(len(base))] = "changed"
            texts.append("\n".join(base).upper())
    rows = [(i, t, "other") for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, bits string")
    got = {r.doc_id: r for r in simhash.near_duplicates(docs).collect()}
    prints = [plain_fingerprint(t) for t in texts]
    assert [got[i].fingerprint for i in range(len(texts))] == [f"{p:016x}" for p in prints]
    assert [got[i].component_id for i in range(len(texts))] == plain_components(prints, 2)
    kept = simhash.without_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert {r.doc_id for r in kept.collect()} == set(plain_components(prints, 2))
    assert simhash.near_duplicates(docs.limit(0)).count() == 0


@pytest.mark.parametrize("distance", [1, 2])
@pytest.mark.parametrize("paired", [0, 64])
def test_links_lose_no_close_pair(spark, monkeypatch, distance, paired):
    monkeypatch.setattr(simhash, "PAIRED", paired)
    rng = random.Random(paired + distance)
    prints = {0, (1 << 64) - 1}
    for _ in range(12):
        base = rng.getrandbits(64)
        for _ in range(12):
            prints.add(base)
            for _ in range(rng.randint(1, 3)):
                base ^= 1 << rng.randrange(64)
    prints = [p - (1 << 64) if p >> 63 else p for p in sorted(prints)]
    df = spark.createDataFrame([(p,) for p in prints], "bits long")
    found = connected_components(simhash.links(df, distance)).collect()
    component = {r.node: r.component for r in found}
    prints.sort()
    expected = plain_components([p % (1 << 64) for p in prints], distance)
    assert [component.get(p, p) for p in prints] == [prints[i] for i in expected]


def test_thresholds_obey_the_pigeonhole_sum():
    rng = np.random.default_rng(1)
    bits = rng.random((500, 64)) < rng.random(64)
    both = bits.T.astype(int) @ bits.astype(int)
    for parts in (1, 2, 3):
        groups = simhash.group_bits(500, both, parts)
        assert sorted(b for g in groups for b in g) == list(range(64))
        _, thresholds = simhash.choose_thresholds(500, both, groups, 2)
        assert sum(thresholds) == 2 - parts + 1


def test_many_shingles_count_without_overflow():
    hashes = np.full(200_001, (1 << 64) - 1, np.uint64)
    assert (simhash._set_bits(hashes) == 200_001).all()


def test_components_of_a_long_chain(spark):
    chain = [(i, i + 1) for i in range(200)] + [(500, 500), (None, 3), (900, 901), (901, 900)]
    found = connected_components(spark.createDataFrame(chain, "a long, b long")).collect()
    got = {r.node: r.component for r in found}
    assert got == {i: 0 for i in range(201)} | {900: 900, 901: 900}
    assert len(found) == len(got)


def test_rows_without_a_doc_id_stay(spark):
    rows = [(1, "one text here"), (None, "one text here"), (None, "quite another text"), (None, "quite another text"), (None, None)]
    kept = simhash.without_near_duplicates(spark.createDataFrame(rows, "doc_id long, text string"))
    assert sorted(map(str, map(tuple, kept.collect()))) == [
        "(1, 'one text here')", "(None, 'quite another text')", "(None, None)"
    ]


def test_few_fingerprints_need_few_lookups(spark):
    for rows in ([], [(5,)], [(i * 0x123456789ABCDEF % (1 << 63),) for i in range(3000)]):
        chosen = simhash.choose_search(spark.createDataFrame(rows, "bits long"), 2)
        assert sum(len(simhash._changes(group, threshold)) for group, threshold in chosen) <= 130


def test_the_same_row_twice_leaves_one(spark):
    rows = [(1, "one text here"), (1, "one text here"), (2, "quite another text"), (3, None), (3, None)]
    kept = simhash.without_near_duplicates(spark.createDataFrame(rows, "doc_id long, text string"))
    assert sorted(r.doc_id for r in kept.collect()) == [1, 2, 3]
