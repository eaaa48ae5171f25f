"""Versions of keyed rows that arrive in batches, kept as plain Parquet folders.

A batch is written to a folder of its own, and then recorded. A batch that stopped
part-way has no record: readers ignore it, and its next run replaces its folder. What
counts is chosen when reading: the first version per key under the log's order.

A log that runs for ever starts anew from time to time: the versions that may still
change are written as a new base, and readers take that base and the batches after it.
Nothing is renamed or deleted, so a stop at any point leaves the last recorded state.
"""

from __future__ import annotations

import datetime as _dt
from typing import NamedTuple

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.operators.cleaning import first_per_key, gathered

RECORD = (
    "batch long, base long, base_high timestamp_ntz, high timestamp_ntz, "
    "closed_through date, committed_at timestamp"
)


class Record(NamedTuple):
    """State of a log after a batch. ``high`` is the latest arrival so far."""

    batch: int
    base: int = -1
    base_high: _dt.datetime | None = None
    high: _dt.datetime | None = None
    closed_through: _dt.date | None = None


def read_if_present(spark: SparkSession, path: str) -> DataFrame | None:
    """The Parquet data at ``path``, or None before anything was written there."""
    target = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    files = target.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not files.exists(target):
        return None
    try:
        return spark.read.parquet(path)
    except AnalysisException:  # a folder without files yet
        return None


class VersionLog:
    """Batches of versions below ``path``; ``order`` puts the one that counts first."""

    def __init__(self, spark: SparkSession, path: str, key: str, order: list[Column]):
        self.spark = spark
        self.path = path.rstrip("/")
        self.key = key
        self.order = order

    def records(self) -> DataFrame | None:
        return read_if_present(self.spark, f"{self.path}/log")

    def last(self) -> Record | None:
        """The latest record; None before the first batch."""
        log = self.records()
        row = None if log is None else log.orderBy(F.desc("batch")).drop("committed_at").first()
        return row and Record(*row)

    def write(self, batch: int, rows: DataFrame) -> DataFrame:
        """Writes a batch, whole, and returns it read back; it counts once it is recorded."""
        folder = f"{self.path}/batch={batch}"
        rows.write.mode("overwrite").parquet(folder)
        return self.spark.read.schema(rows.schema).parquet(folder)

    def batch(self, batch: int) -> DataFrame:
        """The versions of one batch."""
        return self.spark.read.parquet(f"{self.path}/batch={batch}")

    def write_files(self, batch: int, files: DataFrame) -> None:
        """Writes the file_ids of a batch; they count as loaded once it is recorded."""
        files.write.mode("overwrite").parquet(f"{self.path}/files/batch={batch}")

    def loaded_files(self, last: int) -> DataFrame | None:
        """The file_ids of the batches up to ``last``; None if there are none."""
        files = read_if_present(self.spark, f"{self.path}/files")
        return None if files is None else files.filter(F.col("batch") <= last).select("file_id")

    def record(self, record: Record, at: _dt.datetime) -> None:
        frame = self.spark.createDataFrame([(*record, at)], RECORD)
        frame.coalesce(1).write.mode("append").parquet(f"{self.path}/log")

    def versions(self, base: int, last: int) -> DataFrame:
        """The base's versions and those of the batches after it up to ``last``."""
        folders = [f"{self.path}/base={base}"] if base >= 0 else []
        folders += [f"{self.path}/batch={i}" for i in range(base + 1, last + 1)]
        return self.spark.read.parquet(*folders)

    def chosen(self, base: int, last: int) -> DataFrame:
        """One version per key: the one that counts."""
        versions = gathered(self.versions(base, last), self.key, [self.key], self.order)
        return first_per_key(versions, [self.key], self.order)

    def start_base(self, batch: int, rows: DataFrame) -> None:
        """Writes the versions that later batches are chosen against."""
        rows.write.mode("overwrite").parquet(f"{self.path}/base={batch}")
