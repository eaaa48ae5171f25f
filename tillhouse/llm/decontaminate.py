"""Benchmark passages in a corpus, found by spaced-seed hashing.

A seed hashes five words at fixed distances and ignores the words between them,
so a changed word spoils only the seeds that look at it. The two masks are
chosen such that 15 words of which at most 3 are replaced always keep a whole
seed, wherever the replaced words are.

Seeds of documents and benchmark items are joined by hash. A shared seed says how
the item would lie over the document; that overlap is compared word by word and
counts if some stretch of ``WINDOW`` words (or the whole item, if shorter) agrees
in at least 80 % of its places.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.llm.ids import with_known_ids, without_ids
from tillhouse.llm.storage import written

MASKS = ("111011", "110100011")
WINDOW = 15
SIMILARITY = 0.8
#: Seeds of the benchmark that are sent to every executor: 32 bytes each. More
#: of them are joined by a shuffle.
BROADCAST_SEEDS = 1_000_000


def words(text: Column) -> Column:
    """The lower-case words between ASCII white space; one empty word for NULL and blank texts."""
    bare = F.btrim(F.lower(F.coalesce(text, F.lit(""))), F.lit(" \t\n\x0b\f\r"))
    return F.split(bare, r"[\x20\x09-\x0D]+")


def seeds(table: DataFrame, key: str) -> DataFrame:
    """Adds ``place`` and ``seed`` for every place of ``words`` and every mask that fits there."""
    placed = table.select(key, "words", F.posexplode("words").alias("place", "word"))

    def seed(number: int, mask: str) -> Column:
        at = [i for i, c in enumerate(mask) if c == "1"]
        picked = [F.get("words", F.col("place") + i) for i in at]
        fits = F.col("place") + len(mask) <= F.size("words")
        return F.when(fits, F.xxhash64(F.lit(number), *picked))

    hashes = F.array(*[seed(i, mask) for i, mask in enumerate(MASKS)])
    return placed.select(key, "words", "place", F.explode(hashes).alias("seed")).where("seed is not null")


def longest_agreement(document: Column, item: Column) -> Column:
    """The most equal places within a window, for two word lists of the same length."""
    same = F.zip_with(document, item, lambda a, b: (a == b).cast("int"))
    size = F.least(F.size(item), F.lit(WINDOW))
    starts = F.sequence(F.lit(1), F.greatest(F.size(item) - WINDOW + 1, F.lit(1)))
    return F.array_max(
        F.transform(starts, lambda s: F.aggregate(F.slice(same, s, size), F.lit(0), lambda n, x: n + x))
    )


def contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """doc_id, item_id and n_words for every document that holds a passage of an item.

    ``docs`` has doc_id and text, ``benchmark`` item_id and text; other columns are
    ignored. ``n_words`` is the most words that agree within one stretch. A pair is
    returned once, however often the passage occurs. Letter case and white space
    don't matter. NULL and empty texts hold nothing; items under six words are too
    short to be evidence and match nothing, and those under 15 words are found if
    their replaced words leave a seed whole; repeated items match alike.
    """
    items = benchmark.select("item_id", words(F.col("text")).alias("words"))
    item_seeds = seeds(items, "item_id").select(
        "seed", "item_id", F.col("place").alias("item_place"), F.size("words").alias("item_size")
    )
    texts = docs.select("doc_id", words(F.col("text")).alias("words"))
    if item_seeds.count() <= BROADCAST_SEEDS:
        found = seeds(texts, "doc_id").join(F.broadcast(item_seeds), "seed")
    else:
        # Only places are shuffled; the documents with a hit get their words afterwards.
        hits = seeds(texts, "doc_id").select("doc_id", "place", "seed").join(item_seeds, "seed")
        found = texts.join(written(hits, "seed-hits"), "doc_id")
    # The item's first word would lie at ``shift``; both sides are cut to their overlap.
    shift = F.col("place") - F.col("item_place")
    lost = F.greatest(-shift, F.lit(0))
    size = F.least(F.col("item_size") - lost, F.size("words") - F.greatest(shift, F.lit(0)))
    overlaps = (
        found.select(
            "doc_id",
            "item_id",
            "item_size",
            lost.alias("lost"),
            F.slice("words", F.greatest(shift, F.lit(0)) + 1, size).alias("passage"),
        )
        .distinct()
    )
    compared = overlaps.join(items, "item_id").where(
        F.size("words") == F.col("item_size")
    )
    needed = F.ceil(F.least(F.col("item_size"), F.lit(WINDOW)) * SIMILARITY)
    return (
        compared.select(
            "doc_id",
            "item_id",
            needed.alias("needed"),
            longest_agreement(
                F.col("passage"), F.slice("words", F.col("lost") + 1, F.size("passage"))
            ).alias("n_words"),
        )
        .where("n_words >= needed")
        .groupBy("doc_id", "item_id")
        .agg(F.max("n_words").alias("n_words"))
    )


def without_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The rows of ``docs`` that hold no passage of the benchmark, with or without a doc_id."""
    return without_ids(docs, contaminated(with_known_ids(docs), benchmark).select("doc_id"))


def decontamination_job(spark: SparkSession, folder: str) -> DataFrame:
    """Every document that holds a benchmark passage, with the item."""
    return contaminated(
        spark.read.parquet(f"{folder}/documents.parquet"),
        spark.read.parquet(f"{folder}/benchmark.parquet"),
    )
