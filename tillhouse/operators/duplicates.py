"""Products of the master that are probably the same article under several ids."""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.sources.files import stored


def folded_name(name: str) -> Column:
    """The name in lower case, without outer white space and with single spaces inside."""
    return F.lower(F.regexp_replace(F.regexp_replace(name, r"(?U)\s+", " "), "^ | $", ""))


def similar_names(names: DataFrame, at_least: Fraction) -> DataFrame:
    """Pairs ``a < b`` of the distinct ``name`` values with a similarity of ``at_least``.

    Similarity is the share of common three-character pieces in all pieces of both names.
    Similar names share one of their rarest pieces: of a name's s pieces, a partner lacks m =
    (1 - at_least) * s at most, so it has one of the m + 1 rarest. Only names that meet there
    are compared.
    """
    over, under = at_least.numerator, at_least.denominator
    starts = F.sequence(F.lit(1), F.greatest(F.length("name") - 2, F.lit(1)))
    cut = F.transform(starts, lambda i: F.col("name").substr(i, F.lit(3)))
    pieces = names.select("name", F.explode(F.array_distinct(cut)).alias("piece"))
    uses = pieces.groupBy("piece").agg(F.count(F.lit(1)).alias("uses"))
    ranked = pieces.join(uses, "piece").groupBy("name")
    ranked = ranked.agg(F.sort_array(F.collect_list(F.struct("uses", "piece"))).alias("ranked"))
    sets = stored(ranked.select("name", F.col("ranked.piece").alias("pieces")), "name-pieces")

    size = F.size("pieces")
    missing = F.call_function("div", size * (under - over), F.lit(under)).cast("int")
    rare = sets.select("name", size.alias("size"), F.explode(F.slice("pieces", 1, missing + 1)).alias("piece"))
    a, b = rare.toDF("a", "size_a", "piece"), rare.toDF("b", "size_b", "piece")
    fits = F.least("size_a", "size_b") * under >= F.greatest("size_a", "size_b") * over
    met = a.join(b, "piece").filter((F.col("a") < F.col("b")) & fits).select("a", "b").distinct()

    both = met.join(sets.toDF("a", "pieces_a"), "a").join(sets.toDF("b", "pieces_b"), "b")
    shared = F.size(F.array_intersect("pieces_a", "pieces_b"))
    either = F.size("pieces_a") + F.size("pieces_b") - shared
    close = both.select("a", "b", shared.alias("shared"), either.alias("either"))
    close = close.filter(F.col("shared") * under >= F.col("either") * over)
    return close.select("a", "b", (F.col("shared") / F.col("either")).alias("similarity"))


def duplicate_product_candidates(products: DataFrame, at_least: Fraction = Fraction(4, 5)) -> DataFrame:
    """One row per pair of clean products whose names are equal or similar; see ``similar_names``.

    Products without a name have no partner. Equal names are compared once, however many
    products carry them.
    """
    named = products.filter(F.col("product_name").isNotNull())
    named = stored(named.select("product_id", "product_name", folded_name("product_name").alias("name")), "named-products")
    names = named.select("name").distinct()
    close = stored(similar_names(names, at_least), "similar-names")
    pairs = (
        close.unionByName(close.select(F.col("b").alias("a"), F.col("a").alias("b"), "similarity"))
        .unionByName(names.select(F.col("name").alias("a"), F.col("name").alias("b"), F.lit(1.0).alias("similarity")))
    )
    first = named.toDF("product_id_a", "product_name_a", "a")
    second = named.toDF("product_id_b", "product_name_b", "b")
    matched = pairs.join(first, "a").join(second, "b").filter("product_id_a < product_id_b")
    return matched.select("product_id_a", "product_id_b", "product_name_a", "product_name_b", "similarity")
