"""Exact duplicates found by comparing recipes of content-defined chunks.

A text is cut where its own content says so (after some of its sentence ends), so
that texts which share a passage share its chunks, and each chunk is known by a 64-bit identifier. A text's
recipe is its ordered list of identifiers, a few numbers even for a very long
text, and only recipes are grouped and joined; the texts are read once and
never shuffled.

An identifier is verified to stand for one chunk: all chunks that share it must
share a SHA-256 digest too. Texts holding an identifier that fails are compared
by their chunks' digests instead.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.llm.ids import kept_rows, with_known_ids
from tillhouse.llm.storage import written

WHITE_SPACE = " \t\n\x0b\f\r"
SHORTEST_CHUNK, LONGEST_CHUNK = 64, 4096
# About one sentence end in four: after every fourth letter or digit.
CUT = "[048dhlptxDHLPTX][.!?]|[。！？]"


def chunks(text: Column) -> Column:
    """The text's chunks in order: each ends after a cut, or is of the greatest length."""
    ended = f".{{{SHORTEST_CHUNK},{LONGEST_CHUNK - 2}}}?(?:{CUT})"
    return F.regexp_extract_all(text, F.lit(f"(?s){ended}|.{{1,{LONGEST_CHUNK}}}"), F.lit(0))


def recipes(docs: DataFrame) -> DataFrame:
    """doc_id, n_chars, text_sha256 and the chunks' (id, digest) of every text without white space."""
    text = F.coalesce("text", F.lit(""))
    bare = docs.select(
        "doc_id",
        F.char_length(text).alias("n_chars"),
        F.translate(text, WHITE_SPACE, "").alias("bare"),
    )
    return bare.select(
        "doc_id",
        "n_chars",
        F.sha2("bare", 256).alias("text_sha256"),
        F.transform(
            chunks(F.col("bare")),
            lambda c: F.struct(
                F.xxhash64(c).alias("id"), F.unhex(F.sha2(c, 256)).alias("digest")
            ),
        ).alias("chunks"),
    )


def with_verified_recipe(table: DataFrame) -> DataFrame:
    """Adds ``recipe``, the ordered identifiers, in place of ``chunks``.

    The digests of a text's chunks are its recipe where one of its 64-bit
    identifiers stands for two different chunks.
    """
    used = table.select("doc_id", F.explode("chunks").alias("c")).select("doc_id", "c.*")
    shared = (
        used.groupBy("id")
        .agg(F.min("digest").alias("low"), F.max("digest").alias("high"))
        .where("low <> high")
        .select("id")
    )
    unsure = used.join(shared, "id", "left_semi").select("doc_id").distinct()
    marked = table.join(unsure.withColumn("unsure", F.lit(True)), "doc_id", "left")
    plain = F.transform("chunks", lambda c: F.unhex(F.lpad(F.hex(c["id"]), 16, "0")))
    return marked.withColumn(
        "recipe", F.when(F.col("unsure"), F.col("chunks.digest")).otherwise(plain)
    ).drop("chunks", "unsure")


def exact_duplicates(docs: DataFrame) -> DataFrame:
    """One row per document: doc_id, keep_id, group_size, kept, text_sha256.

    ``docs`` has ``doc_id`` (unique) and ``text``; other columns are ignored.
    Texts are equal when they are identical without their ASCII white space. Of
    equal texts the longest original stays (in code points), then the smallest
    doc_id. A NULL text equals the empty text. An empty table gives no rows.
    """
    table = with_verified_recipe(written(recipes(docs), "exact-dedup"))
    best = F.struct(F.col("n_chars"), (-F.col("doc_id")).alias("last"))
    groups = table.groupBy("recipe").agg(
        (-F.max(best)["last"]).alias("keep_id"), F.count("*").alias("group_size")
    )
    return table.join(groups, "recipe").select(
        "doc_id",
        "keep_id",
        "group_size",
        (F.col("doc_id") == F.col("keep_id")).alias("kept"),
        "text_sha256",
    )


def without_exact_duplicates(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` whose text is no copy of a row that stays.

    Rows without a doc_id are compared like any other; of equally long copies, one with
    a doc_id stays. Of rows that are the same in doc_id and text, one stays.
    """
    return kept_rows(docs, exact_duplicates(with_known_ids(docs)).select("doc_id", "kept"))


def exact_dedup_job(spark: SparkSession, folder: str) -> DataFrame:
    """The class of equal texts of every document, and which one stays."""
    return exact_duplicates(spark.read.parquet(f"{folder}/documents.parquet"))
