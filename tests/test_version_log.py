"""A stop inside a batch leaves the recorded state, and the next run completes it."""

from __future__ import annotations

import re
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from tillhouse.operators import cleaning
from tillhouse.plans import incremental
from tillhouse.plans.version_log import VersionLog
from tillhouse.session import new_run_root
from tillhouse.sources.raw import Landing


class Stopped(Exception):
    """Stands for a process that ends in the middle of its work."""


def _same(got, expected) -> bool:
    columns = [c for c in cleaning.SALES_COLUMNS if c != "ingested_at"]
    got, expected = got.select(*columns), expected.select(*columns)
    return got.exceptAll(expected).isEmpty() and expected.exceptAll(got).isEmpty()


@pytest.mark.parametrize("after_write", [False, True])
def test_load_stopped_inside_a_batch(spark, small_folder, monkeypatch, after_write):
    landing = Landing(spark, small_folder)
    root = new_run_root(spark, "test-stop")
    incremental.incremental_sales_upsert(spark, landing, root, days_per_batch=100, max_batches=1)
    before = incremental.silver_sales(incremental.sales_versions(spark, root)).count()
    write = VersionLog.write

    def stop(log, batch, rows):
        # Half of the batch, or all of it, is written when the process ends.
        write(log, batch, rows if after_write else rows.limit(50))
        raise Stopped

    with monkeypatch.context() as patched:
        patched.setattr(VersionLog, "write", stop)
        with pytest.raises(Stopped):
            incremental.incremental_sales_upsert(spark, landing, root, days_per_batch=100)
    assert incremental.silver_sales(incremental.sales_versions(spark, root)).count() == before
    final = incremental.incremental_sales_upsert(spark, landing, root, days_per_batch=100)
    assert _same(final, cleaning.clean_sales(landing.transactions))


def test_a_batch_writes_only_its_own_rows(spark, small_folder):
    landing = Landing(spark, small_folder)
    root = new_run_root(spark, "test-growth")
    incremental.incremental_sales_upsert(spark, landing, root, days_per_batch=60)
    log = incremental.sales_versions(spark, root)
    last = log.last()
    sizes = [spark.read.parquet(f"{log.path}/batch={i}").count() for i in range(last.batch + 1)]
    assert sum(sizes) == landing.transactions.filter("transaction_id is not null").count()


def test_files_that_land_after_their_day_was_loaded(spark, small_folder):
    whole = Landing(spark, small_folder)
    # Made up for the test: every other file lands late, and some unlisted rows have no arrival time.
    rows = whole.transactions
    lost = rows.limit(3).withColumns(
        {"transaction_id": F.concat(F.lit("LATE"), "transaction_id"), "file_id": F.lit(-5).cast(rows.schema["file_id"].dataType),
         "received_at": F.lit(None).cast("timestamp_ntz")}
    )
    everything = rows.unionByName(lost)
    first = SimpleNamespace(transactions=rows.filter(F.xxhash64("file_id") % 2 == 0), landing_files=whole.landing_files)
    second = SimpleNamespace(transactions=everything, landing_files=whole.landing_files)
    root = new_run_root(spark, "test-late-files")
    incremental.incremental_sales_upsert(spark, first, root, days_per_batch=400)
    final = incremental.incremental_sales_upsert(spark, second, root, days_per_batch=400)
    assert _same(final, cleaning.clean_sales(everything))


def test_new_bases_and_scans_of_new_files_only(spark, small_folder, monkeypatch):
    monkeypatch.setattr(incremental, "BATCHES_PER_BASE", 2)
    plans, write = [], VersionLog.write

    def seen(log, batch, rows):
        plans.append(rows._jdf.queryExecution().optimizedPlan().toString())
        return write(log, batch, rows)

    monkeypatch.setattr(VersionLog, "write", seen)
    landing = Landing(spark, small_folder)
    root = new_run_root(spark, "test-bases")
    final = incremental.incremental_sales_upsert(spark, landing, root, days_per_batch=70)
    last = incremental.sales_versions(spark, root).last()
    assert last.batch >= 3 and 0 < last.base <= last.batch
    assert _same(final, cleaning.clean_sales(landing.transactions))
    assert all(re.search(r"file_id#\d+L? >= ", plan) and re.search(r"received_at#\d+ >= ", plan) for plan in plans)


def test_loading_a_batch_shuffles_no_till_rows(spark, small_folder, monkeypatch):
    plans, write = [], VersionLog.write

    def seen(log, batch, rows):
        plans.append(rows._jdf.queryExecution().executedPlan().toString())
        return write(log, batch, rows)

    monkeypatch.setattr(VersionLog, "write", seen)
    root, threshold = new_run_root(spark, "test-shuffle"), "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(threshold)
    spark.conf.set(threshold, "-1")  # as if the tables were large
    try:
        incremental.incremental_sales_upsert(spark, Landing(spark, small_folder), root, days_per_batch=400)
    finally:
        spark.conf.set(threshold, before)
    assert plans and not any("Exchange hashpartitioning" in plan for plan in plans)
