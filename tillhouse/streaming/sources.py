"""Streaming sources: till files arriving in a landing folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillhouse.sources.raw import raw_path
from tillhouse.specs import RAW_TRANSACTIONS_DDL


def till_stream(
    spark: SparkSession, folder: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """A stream of raw till rows from the Parquet till files of ``folder``.

    The schema is fixed up front, as a streaming source requires; each
    micro-batch takes the files that arrived since the last one.
    """
    reader = spark.readStream.schema(RAW_TRANSACTIONS_DDL)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(raw_path(folder, "raw_transactions"))
