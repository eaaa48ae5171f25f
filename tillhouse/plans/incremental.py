"""Incremental load of till files into silver sales, in batches of landing days.

A file belongs to the day on which it landed; files that the manifest does not list
belong to the day on which their first row was received. A batch is a run of days whose
new files are typed and written once, whatever has been loaded before. Silver sales are
the versions that count among all recorded batches, so any batch split and any number
of stops give the same rows.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions.time import ntz_literal
from tillhouse.operators import cleaning
from tillhouse.plans.version_log import Record, VersionLog
from tillhouse.session import run_timestamp, shared_folder
from tillhouse.sources.raw import Landing

DAY = "landing_day"
#: So many batches are read together before what counts of them is written as a new base.
BATCHES_PER_BASE = 24


def files_by_day(landing: Landing, entity: str = "sales") -> DataFrame:
    """file_id and landing day of every file with till rows; rows without a file_id count as one file."""
    listed = landing.landing_files.filter(F.col("entity") == entity).groupBy("file_id").agg(
        F.min(F.to_date("landed_at")).alias("_landed")
    )
    files = landing.transactions.groupBy("file_id").agg(F.min(F.to_date("received_at")).alias("_received"))
    return files.join(listed, "file_id", "left").select("file_id", F.coalesce("_landed", "_received").alias(DAY))


def sales_versions(spark: SparkSession, root: str) -> VersionLog:
    path = f"{root.rstrip('/')}/state/sales_versions"
    return VersionLog(spark, path, "transaction_id", cleaning.sale_version_order())


def incremental_sales_upsert(
    spark: SparkSession,
    landing: Landing,
    root: str,
    days_per_batch: int = 31,
    max_batches: int | None = None,
) -> DataFrame:
    """Loads the files that are not loaded yet, and returns silver sales.

    ``max_batches`` stops the run early (as a stop would); calling again with the
    same ``root`` resumes after the last recorded batch. Files may land in any order.
    Rows without a file_id can't be told from later ones, so each run loads them anew.
    """
    log = sales_versions(spark, root)
    last = log.last()
    batch, base = (-1, -1) if last is None else (last.batch, last.base)
    files = files_by_day(landing)
    loaded = log.loaded_files(batch)
    if loaded is not None:
        files = files.join(loaded, "file_id", "left_anti")
    shared_folder(spark)
    files = files.checkpoint()
    # One row per calendar day with files; those without a day are a batch of their own.
    days = [r[0] for r in files.select(DAY).distinct().orderBy(DAY).collect()]
    known = [d for d in days if d is not None]
    spans = [F.col(DAY).between(*map(F.lit, (s[0], s[-1]))) for s in _runs(known, days_per_batch)]
    spans += [F.col(DAY).isNull()] * (None in days)
    for span in spans[:max_batches]:
        batch += 1
        at = run_timestamp()
        load_files(log, landing.transactions, files.filter(span), batch, at)
        if batch - base >= BATCHES_PER_BASE:
            log.start_base(batch, log.chosen(base, batch))
            base = batch
        log.record(Record(batch, base), at)
    return silver_sales(log)


def _runs(days: list[_dt.date], size: int) -> list[list[_dt.date]]:
    return [days[i : i + size] for i in range(0, len(days), size)]


def load_files(log: VersionLog, rows: DataFrame, files: DataFrame, batch: int, at: _dt.datetime) -> None:
    """Writes the typed versions of the files' rows, and which files they are.

    ``files`` has file_id and landing day. No row is received before its file lands, so
    the scan skips what was received earlier or lies outside the files' range of ids. The
    list of files is sent to every task, so that the rows themselves are not shuffled.
    """
    first, last, since, unnamed = files.agg(
        F.min("file_id"), F.max("file_id"), F.min(DAY), F.max(F.isnull("file_id") | F.isnull(DAY))
    ).first()
    if not unnamed:
        since = F.col("received_at").isNull() | (F.col("received_at") >= ntz_literal(since))
        rows = rows.filter(F.col("file_id").between(first, last) & since)
    files = files.select("file_id")
    chosen = F.broadcast(files.withColumnRenamed("file_id", "_file"))
    typed = cleaning.type_sales(rows.join(chosen, F.col("file_id").eqNullSafe(F.col("_file")), "left_semi"))
    keyed = typed.filter(F.col("transaction_id").isNotNull())
    log.write(batch, keyed.withColumn("ingested_at", cleaning.ingest_stamp(at)))
    log.write_files(batch, files)


def silver_sales(log: VersionLog) -> DataFrame:
    """Silver sales of a version log: the valid versions that count."""
    last = log.last()
    if last is None:
        return log.spark.createDataFrame([], cleaning.SALES_SPEC_DDL)
    valid = log.chosen(last.base, last.batch).filter(cleaning.valid_revenue())
    return valid.withColumns(
        {"year": F.year("order_date"), "month": F.month("order_date")}
    ).select(*cleaning.SALES_COLUMNS)
