"""Stages that tell documents apart by their doc_id, and drop some of them.

A stage drops few documents. Their ids are written before they are joined, so Spark knows
how many there are, and leaves the texts where they are while the list is small.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.storage import written

KNOWN = "_known_id"


def _known_id() -> Column:
    """The doc_id, or where it is NULL a number from 3 * 2^61 up that stands for the text."""
    of_text = F.shiftrightunsigned(F.xxhash64(F.coalesce("text", F.lit(""))), 3)
    return F.coalesce(F.col("doc_id"), of_text + F.lit(3 << 61))


def with_known_ids(docs: DataFrame) -> DataFrame:
    """doc_id and text of every document; those without a doc_id have one by their text, after usual ones."""
    return docs.select(_known_id().alias("doc_id"), "text")


def without_ids(docs: DataFrame, dropped: DataFrame) -> DataFrame:
    """The rows of ``docs`` whose id by ``with_known_ids`` is not in ``dropped`` (doc_id)."""
    ids = written(dropped.select(F.col("doc_id").alias(KNOWN)).distinct(), "dropped")
    return docs.withColumn(KNOWN, _known_id()).join(ids, KNOWN, "left_anti").select(docs.columns)


def kept_rows(docs: DataFrame, found: DataFrame) -> DataFrame:
    """The rows of ``docs`` that stay by ``found``: doc_id by ``with_known_ids`` and whether it is ``kept``.

    An id that has a row to keep is kept. Rows that are the same in id and text leave one.
    """
    each = found.groupBy("doc_id").agg(F.max("kept").alias("kept"), F.count("*").alias("n"))
    marked = written(each.where("not kept or n > 1").select("doc_id", "kept"), "marked")
    rest = without_ids(docs, marked.where("not kept"))
    repeated = marked.where("kept").select(F.col("doc_id").alias(KNOWN))
    if repeated.isEmpty():
        return rest
    rest = rest.withColumn(KNOWN, _known_id())
    once = rest.join(repeated, KNOWN, "left_semi").dropDuplicates([KNOWN, "text"])
    return rest.join(repeated, KNOWN, "left_anti").unionByName(once).select(docs.columns)
