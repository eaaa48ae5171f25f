"""From raw documents to packed training sequences, in five stages.

Each stage is a function of (spark, docs, folder) that works on all documents the
stage before has kept; ``folder`` holds the other tables. The stages up to the last
return documents with their columns as they were.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillhouse.llm.decontaminate import without_contaminated
from tillhouse.llm.exact_dedup import without_exact_duplicates
from tillhouse.llm.language import with_known_language
from tillhouse.llm.packing import pack
from tillhouse.llm.simhash import without_near_duplicates
from tillhouse.llm.storage import written


def known_language(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drops documents without a language: those that hold no letter."""
    return with_known_language(docs)


def exact_dedup(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keeps one document of each text, whatever its white space."""
    return without_exact_duplicates(docs)


def near_dedup(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keeps one document of each group of near copies: fingerprints of 3 words, 2 bits apart at most."""
    return without_near_duplicates(docs, shingle=3, distance=2)


def decontaminate(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drops documents that hold passages of the benchmark."""
    return without_contaminated(docs, spark.read.parquet(f"{folder}/benchmark.parquet"))


def packing(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The place of each document's tokens in sequences of 2048."""
    return pack(docs)


STAGES = [
    ("language", known_language),
    ("exact dedup", exact_dedup),
    ("near dedup", near_dedup),
    ("decontamination", decontaminate),
    ("packing", packing),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Applies the stages to the documents; each one's result is written and read back."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, folder), f"corpus-{name.replace(' ', '-')}")
    return docs
