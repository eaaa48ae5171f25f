"""Near duplicates by SimHash, searched with a generalised pigeonhole principle.

The 64 bits of a fingerprint are grouped into parts. If two fingerprints differ
in at most ``distance`` bits, then for any thresholds that sum up to
``distance - parts + 1`` they differ in some part by no more than its threshold
(-1 leaves a part out). Bits that tend to agree go into one part, and the
thresholds are chosen by dynamic programming on estimated costs, so that the
search looks where few fingerprints are alike.

Every distinct fingerprint is looked up under the values its parts may take,
and the candidates' full distance is checked. Where a value is so common that
comparing pairs would cost more, its fingerprints are linked over the
fingerprints one bit away from them: two that differ in at most two bits share
such a neighbour, and two that share one differ in at most two.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.llm.components import connected_components
from tillhouse.llm.ids import kept_rows, with_known_ids
from tillhouse.llm.storage import written

BITS = 64
SEED = 42
#: Fingerprints under one value that are compared in pairs: beyond that, the
#: 65 neighbours of each cost less.
PAIRED = 64


def _set_bits(hashes: np.ndarray) -> np.ndarray:
    """How many hashes have each bit set, lowest bit first."""
    total = np.zeros(BITS, np.int64)
    for start in range(0, len(hashes), 255 * 256):
        some = hashes[start : start + 255 * 256].astype("<u8")
        bits = np.unpackbits(some.view(np.uint8), bitorder="little")
        rows = np.zeros((-(-len(some) // 255) * 255, 8), np.uint64)
        rows[: len(some)] = bits.view(np.uint64).reshape(-1, 8)
        # Eight counters of one byte each are added at once; 255 rows can't overflow.
        sums = rows.reshape(-1, 255, 8).sum(axis=1, dtype=np.uint64)
        total += sums.view(np.uint8).reshape(-1, BITS).sum(axis=0, dtype=np.int64)
    return total


def simhash(text: bytes, shingle: int = 3) -> int:
    """The fingerprint of a UTF-8 text, as a signed number: 0 if it has no word.

    A-Z are lowered; words are what ASCII white space separates; a text of fewer
    words than a shingle is one shingle. A bit is 1 if over half the shingles'
    XXH64 hashes have it.
    """
    words = text.lower().split()
    if not words:
        return 0
    if len(words) < shingle:
        grams = [b" ".join(words)]
    else:
        grams = map(b" ".join, zip(*(words[i:] for i in range(shingle)), strict=False))
    hashes = np.array([xxhash.xxh64_intdigest(g, SEED) for g in grams], np.uint64)
    ones = 2 * _set_bits(hashes) > len(hashes)
    return int(np.packbits(ones, bitorder="little").view("<i8")[0])


def fingerprints(docs: DataFrame, shingle: int = 3) -> DataFrame:
    """doc_id and bits (the fingerprint as a long) of every document; NULL counts as the empty text."""

    def of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column("text").cast(pa.binary())
            bits = [simhash(t.as_py() or b"", shingle) for t in texts]
            yield pa.record_batch([batch.column("doc_id"), pa.array(bits, pa.int64())], ["doc_id", "bits"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(of, "doc_id long, bits long")


def bit_statistics(prints: DataFrame) -> tuple[int, np.ndarray]:
    """The number of fingerprints, and for each two bits how many have both set."""

    def of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, rows = np.zeros((BITS, BITS)), 0
        for batch in batches:
            bits = np.asarray(batch.column("bits")).astype("<i8").view(np.uint8).reshape(-1, 8)
            ones = np.unpackbits(bits, axis=1, bitorder="little").astype(np.float32)
            total += ones.T @ ones
            rows += len(ones)
        counts = np.append(total.ravel(), rows).astype(np.int64)
        yield pa.record_batch([np.arange(len(counts)), counts], ["cell", "n"])

    cells = prints.select("bits").mapInArrow(of, "cell long, n long").groupBy("cell").agg(F.sum("n"))
    counts = np.zeros(BITS * BITS + 1, np.int64)
    for cell, n in cells.collect():  # 4,097 numbers at any size of the table
        counts[cell] = n
    return int(counts[-1]), counts[:-1].reshape(BITS, BITS)


def group_bits(rows: int, both: np.ndarray, parts: int) -> list[list[int]]:
    """Splits the bits into parts of nearly equal size, correlated bits together."""
    share = both / max(rows, 1)
    p = np.diag(share)
    spread = np.sqrt(np.maximum(p * (1 - p), 1e-9))
    alike = np.abs(share - np.outer(p, p)) / np.outer(spread, spread)
    left, groups = set(range(BITS)), []
    for k in range(parts, 0, -1):
        size, free = -(-len(left) // k), sorted(left)
        group = [free[int(np.argmax(alike[np.ix_(free, free)].sum(axis=1)))]]
        left.discard(group[0])
        while len(group) < size:
            free = sorted(left)
            group.append(free[int(np.argmax(alike[np.ix_(free, group)].sum(axis=1)))])
            left.discard(group[-1])
        groups.append(sorted(group))
    return groups


def choose_thresholds(
    rows: int, both: np.ndarray, groups: list[list[int]], distance: int
) -> tuple[float, list[int]]:
    """The cheapest thresholds of the parts, and their estimated cost in rows.

    A part's cost under a threshold is the rows looked up plus the candidates
    expected from the shares of its set bits. The dynamic program hands out
    ``distance + 1`` units, of which a part takes its threshold + 1.
    """
    p = np.diag(both) / max(rows, 1)
    agree = np.clip(p * p + (1 - p) * (1 - p), 0.5, 1 - 1e-9)

    def cost(group: list[int], threshold: int) -> float:
        # within[k]: the chance that two fingerprints differ in k bits of the part
        within = np.zeros(distance + 1)
        within[0] = 1.0
        for a in agree[group]:
            within[1:] = within[1:] * a + within[:-1] * (1 - a)
            within[0] *= a
        looked_up = sum(len(list(itertools.combinations(group, k))) for k in range(threshold + 1))
        return max(rows, 1) * looked_up + rows * rows / 2 * within[: threshold + 1].sum()

    best = {0: (0.0, [])}
    for group in groups:
        step: dict[int, tuple[float, list[int]]] = {}
        for used, (so_far, chosen) in best.items():
            for more in range(distance + 1 - used + 1):
                total = so_far + (cost(group, more - 1) if more else 0.0)
                if used + more not in step or total < step[used + more][0]:
                    step[used + more] = (total, [*chosen, more - 1])
        best = step
    return best[distance + 1]


def _changes(bits: list[int], most: int) -> list[int]:
    """Every change of at most ``most`` of the bits, as a signed number to XOR with; 0 comes first."""
    return [_signed(c) for k in range(most + 1) for c in itertools.combinations(bits, k)]


def _signed(bits: Iterable[int]) -> int:
    number = sum(1 << b for b in bits)
    return number - (1 << BITS) if number >> (BITS - 1) else number


def choose_search(prints: DataFrame, distance: int) -> list[tuple[list[int], int]]:
    """The parts to look under and their thresholds: the cheapest choice over numbers of parts."""
    rows, both = bit_statistics(prints)
    plans = []
    for parts in range(1, distance + 2):
        groups = group_bits(rows, both, parts)
        cost, thresholds = choose_thresholds(rows, both, groups, distance)
        plans.append((cost, [(g, t) for g, t in zip(groups, thresholds, strict=True) if t >= 0]))
    return min(plans, key=lambda plan: plan[0])[1]


def links(prints: DataFrame, distance: int = 2) -> DataFrame:
    """Links (a, b) between distinct fingerprints, each within ``distance`` bits or two steps of it.

    ``prints`` holds distinct fingerprints in ``bits``; ``distance`` is 1 or 2. Not
    every close pair is returned, but any two of them are connected.
    """
    if distance not in (1, 2):
        raise ValueError("the distance is 1 or 2 bits")
    ways = [
        F.struct(
            F.lit(part).alias("part"),
            F.col("bits").bitwiseAND(F.lit(_signed(group))).bitwiseXOR(F.lit(change)).alias("key"),
            F.lit(change == 0).alias("own"),
        )
        for part, (group, threshold) in enumerate(choose_search(prints, distance))
        for change in _changes(group, threshold)
    ]
    keys = prints.select("bits", F.inline(F.array(*ways)))
    company = keys.groupBy("part", "key").agg(F.count("*").alias("n")).where("n > 1")
    keys = written(keys.join(company, ["part", "key"]), "simhash-keys")

    few = keys.where(F.col("n") <= PAIRED).select("part", "key", "bits", "own")
    pairs = (
        few.where("own").withColumnRenamed("bits", "a").drop("own")
        .join(few.withColumnRenamed("bits", "b").drop("own"), ["part", "key"])
        .where((F.col("a") < F.col("b")) & (F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= distance))
        .select("a", "b")
    )

    many = keys.where(F.col("n") > PAIRED).select("bits").distinct()
    flips = F.array(*map(F.lit, _changes(list(range(BITS)), 1)))
    near = many.select("bits", F.explode(flips).alias("flip")).select(
        "bits", F.col("bits").bitwiseXOR(F.col("flip")).alias("near")
    )
    if distance == 1:
        met = many.select(F.col("bits").alias("near"), F.col("bits").alias("low"))
    else:
        met = near.groupBy("near").agg(F.min("bits").alias("low"), F.count("*").alias("n")).where("n > 1")
    stars = near.join(met, "near").where("bits <> low").select(F.col("bits").alias("a"), F.col("low").alias("b"))
    return pairs.unionByName(stars)


def near_duplicates(docs: DataFrame, shingle: int = 3, distance: int = 2) -> DataFrame:
    """One row per document: doc_id, fingerprint (16 hex digits), component_id.

    ``docs`` has ``doc_id`` and ``text``; other columns are ignored. Documents whose
    fingerprints differ in at most ``distance`` bits are linked, and component_id is
    the smallest doc_id reachable over links. NULL, empty and blank texts have
    fingerprint 0 and are linked like any other. An empty table gives no rows.
    """
    each = written(fingerprints(docs, shingle), "fingerprints")
    prints = written(each.groupBy("bits").agg(F.min("doc_id").alias("first")), "prints")
    found = connected_components(links(prints, distance)).withColumnRenamed("node", "bits")
    linked = prints.join(found, "bits", "left").select(
        "bits", "first", F.coalesce("component", "bits").alias("component")
    )
    least = linked.groupBy("component").agg(F.min("first").alias("component_id"))
    classes = linked.join(least, "component").select("bits", "component_id")
    return each.join(classes, "bits").select(
        "doc_id", F.lower(F.lpad(F.hex("bits"), 16, "0")).alias("fingerprint"), "component_id"
    )


def without_near_duplicates(docs: DataFrame, shingle: int = 3, distance: int = 2) -> DataFrame:
    """The rows of ``docs`` that have the smallest doc_id of their component.

    A row without a doc_id stays if no row of its component has one: one per component.
    Of rows that are the same in doc_id and text, one stays.
    """
    found = near_duplicates(with_known_ids(docs), shingle, distance)
    return kept_rows(docs, found.select("doc_id", (F.col("doc_id") == F.col("component_id")).alias("kept")))


def simhash_job(spark: SparkSession, folder: str) -> DataFrame:
    """The fingerprint of every document, and its component of near duplicates."""
    return near_duplicates(spark.read.parquet(f"{folder}/documents.parquet"))
