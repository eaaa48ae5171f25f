"""A table compared with its copy: checksums first, rows only where these differ."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.sources.files import stored

#: Rows whose keys share this many of their lowest values are one range.
RANGE = 16
#: Bits that stand for row hashes: 32 MB for every executor, however large the tables are.
BITS = 1 << 27
#: Bits of one of Spark's bitmaps, and of each of the words that it is read in.
BITMAP, WORD = 32768, 32


def row_hash(columns: list[str], seed: str = "a") -> Column:
    """A hash of a whole row."""
    # NULLs don't change a hash, so which values are NULL is hashed as well.
    return F.xxhash64(F.lit(seed), *[F.isnull(c) for c in columns], *columns)


def marked(table: DataFrame, value: Column, hashes: DataFrame, bits: int = BITS) -> DataFrame:
    """Adds ``_marked``: true where ``value`` is in the one column of ``hashes``, and for a few other rows.

    Each hash sets one of ``bits`` bits, which all executors get, so the table isn't shuffled.
    The more hashes there are, the more other rows are marked.
    """
    place = F.pmod(F.col(hashes.columns[0]), F.lit(bits))
    bitmaps = hashes.groupBy(F.bitmap_bucket_number(place).alias("_bitmap")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position(place)).alias("bytes")
    )
    word = lambda i: F.conv(F.hex(F.substring("bytes", i * 4 + 1, F.lit(4))), 16, 10).cast("long")
    words = F.transform(F.sequence(F.lit(0), F.lit(BITMAP // WORD - 1)), word)
    within = F.bitmap_bit_position("_place")
    # The first of a word's four bytes is its highest.
    bit = (3 - F.floor(within / 8) % 4) * 8 + within % 8
    placed = table.withColumn("_place", F.pmod(value, F.lit(bits)))
    words = F.broadcast(bitmaps.select("_bitmap", words.alias("_words")))
    joined = placed.join(words, F.bitmap_bucket_number("_place") == F.col("_bitmap"), "left")
    found = F.getbit(F.get("_words", F.floor(within / WORD).cast("int")), bit.cast("int")) == 1
    return joined.select(*table.columns, F.coalesce(found, F.lit(False)).alias("_marked"))


def distinct_rows(table: DataFrame) -> DataFrame:
    """Each distinct row once. Only hashes are shuffled, and the rows whose hash appears again."""
    own = row_hash(table.columns)
    # Shuffled before they are counted: nearly all differ, so counting them first would only take memory.
    hashes = table.select(own.alias("hash")).repartition("hash").groupBy("hash").count()
    repeated = stored(hashes.filter("count > 1").select("hash"), "repeated-rows")
    rows = marked(table, own, repeated)
    again = rows.filter("_marked").drop("_marked").distinct()
    return rows.filter("not _marked").drop("_marked").unionByName(again)


def _checksums(columns: list[str]) -> list[Column]:
    """Sums over a range that differ if its rows do, repeats included: four of 32 bits each."""
    found = []
    for seed in ("a", "b"):
        row = row_hash(columns, seed)
        found += [F.sum(F.shiftrightunsigned(row, 32)), F.sum(row.bitwiseAND(F.lit(0xFFFFFFFF)))]
    return found


def range_checksums(table: DataFrame, key: str, width: int = RANGE) -> DataFrame:
    """``range`` of the whole-number key, the number of its rows and their checksums."""
    sums = [s.alias(f"sum{i}") for i, s in enumerate(_checksums(sorted(table.columns)))]
    return table.groupBy(F.floor(F.col(key) / width).alias("range")).agg(F.count("*").alias("n"), *sums)


def compare_copies(source: DataFrame, copy: DataFrame, key: str, width: int = RANGE) -> DataFrame:
    """Every distinct row that the two tables hold a different number of times, with both numbers.

    Rows are equal if all columns are, NULL only to NULL. Both tables are read for the
    checksums of their key ranges. Where these differ, the hashes of the rows are shuffled
    and counted, and then the rows whose hash one table holds more often than the other.
    """
    sums = ["range", "n", *(f"sum{i}" for i in range(4))]
    sides = range_checksums(source, key, width).unionByName(range_checksums(copy, key, width))
    # A range that is the same in both tables appears twice.
    differing = sides.groupBy(*sums).agg(F.count("*").alias("tables")).filter("tables = 1").select("range").distinct()
    differing = stored(differing.withColumnRenamed("range", "_range"), "differing-ranges")
    columns = sorted(source.columns)

    def in_ranges(table: DataFrame) -> DataFrame:
        return table.join(differing, F.floor(F.col(key) / width).eqNullSafe(F.col("_range")), "left_semi")

    def hashes(table: DataFrame, n: int) -> DataFrame:
        return in_ranges(table).select(row_hash(columns).alias("a"), row_hash(columns, "b").alias("b"), F.lit(n).alias("n"))

    both = hashes(source, 1).unionByName(hashes(copy, -1)).repartition("a")
    uneven = stored(both.groupBy("a", "b").agg(F.sum("n").alias("n")).filter("n <> 0").select("a"), "differing-rows")

    def counted(table: DataFrame, in_source: int) -> DataFrame:
        kept = marked(in_ranges(table), row_hash(columns), uneven).filter("_marked")
        return kept.select(*source.columns, F.lit(in_source).alias("_s"), F.lit(1 - in_source).alias("_c"))

    rows = counted(source, 1).unionByName(counted(copy, 0))
    counts = rows.groupBy(*source.columns).agg(F.sum("_s").alias("source_rows"), F.sum("_c").alias("copy_rows"))
    return counts.filter("source_rows <> copy_rows")
