"""Streaming jobs end with the same rows as their batch definitions."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import functions as F

import pytest

from tillhouse.plans import jobs
from tillhouse.streaming import streaming_sql
from tests.oracle import assert_same_rows

CASES = [
    (jobs.stream_bronze_ingest_job, streaming_sql.STREAM_BRONZE_INGEST_SQL, ()),
    (jobs.stream_clean_sales_job, streaming_sql.STREAM_CLEAN_SALES_SQL, ("ingested_at",)),
    (jobs.stream_daily_store_revenue_job, streaming_sql.STREAM_DAILY_STORE_REVENUE_SQL, ()),
    (jobs.stream_late_arrivals_job, streaming_sql.STREAM_LATE_ARRIVALS_SQL, ()),
]


@pytest.mark.parametrize("job,sql,ignore", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["small_folder", "odd_folder"])
def test_stream_matches_reference_sql(spark, request, which, job, sql, ignore):
    folder = request.getfixturevalue(which)
    assert_same_rows(job(spark, folder), folder, sql, ignore=ignore)


def _split_landing(spark, folder: str, pieces: int) -> str:
    """A landing folder with the till rows split into files in arrival order."""
    import tempfile

    from pyspark.sql import Window
    from pyspark.sql import functions as F

    target = tempfile.mkdtemp(prefix="tillhouse-landing-")
    raw = spark.read.parquet(f"{folder}/raw_transactions.parquet")
    ranked = raw.withColumn(
        "_piece", F.ntile(pieces).over(Window.orderBy("received_at", "file_id"))
    )
    for piece in range(1, pieces + 1):
        part = ranked.filter(F.col("_piece") == piece).drop("_piece")
        part.coalesce(1).write.parquet(f"{target}/raw_transactions-{piece:03d}.parquet")
    return target


def test_stream_over_many_micro_batches(spark, small_folder):
    """Several files, one per micro-batch, give the batch results."""
    from tillhouse.session import new_run_root
    from tillhouse.streaming import daily, silver, sources

    landing = _split_landing(spark, small_folder, 5)
    root = new_run_root(spark, "test-stream")
    target = silver.StreamingSilverSales(spark, root)
    silver.start_streaming_silver(
        sources.till_stream(spark, landing, max_files_per_trigger=1), target, f"{root}/ck1"
    ).awaitTermination()
    assert target.log.records().count() == 5
    assert_same_rows(
        target.rows(), small_folder, streaming_sql.STREAM_CLEAN_SALES_SQL, ignore=("ingested_at",)
    )
    days = daily.StreamingDailyRevenue(spark, root)
    daily.start_daily_revenue(
        sources.till_stream(spark, landing, max_files_per_trigger=1), days, f"{root}/ck2"
    ).awaitTermination()
    assert days.published() is not None
    assert_same_rows(days.result(), small_folder, streaming_sql.STREAM_DAILY_STORE_REVENUE_SQL)


def test_sales_without_arrival_time_outlive_a_new_base(spark):
    from tillhouse.session import new_run_root
    from tillhouse.specs import RAW_TRANSACTIONS_DDL
    from tillhouse.streaming import silver

    target = silver.StreamingSilverSales(spark, new_run_root(spark, "test-no-arrival"))
    # Made-up till rows for the test; TX0a has no arrival time.
    for n, day in enumerate(("2024-03-02", "2024-03-12", "2024-03-22")):
        rows = [(f"TX{n}{i}", "2024-03-01", "ST001", "PR0001", "2", "1.50", "0", "3.00", "pin", n, None) for i in "ab"]
        arrival = F.when(F.col("transaction_id") != "TX0a", F.lit(f"{day} 01:00:00").cast("timestamp_ntz"))
        target.process(spark.createDataFrame(rows, RAW_TRANSACTIONS_DDL).withColumn("received_at", arrival), n)
    assert target.log.last().base == 2
    assert sorted(r.transaction_id for r in target.rows().collect()) == ["TX0a", "TX0b", "TX1a", "TX1b", "TX2a", "TX2b"]


def test_invalid_newer_version_removes_a_transaction(spark):
    """A later micro-batch holding only an invalid newer version deletes the sale."""
    import tempfile

    from tillhouse.session import new_run_root
    from tillhouse.specs import RAW_TRANSACTIONS_DDL
    from tillhouse.streaming import silver, sources

    landing = tempfile.mkdtemp(prefix="tillhouse-invalid-")
    # Made-up till rows for the test: TXA is valid, then corrected to a negative revenue.
    first = [
        ("TXA", "2024-03-01", "ST001", "PR0001", "2", "1.50", "0", "3.00", "pin", 1,
         "2024-03-02 01:00:00"),
        ("TXB", "2024-03-01", "ST002", "PR0002", "1", "2.00", "0", "2.00", "cash", 1,
         "2024-03-02 01:00:00"),
    ]
    second = [
        ("TXA", "2024-03-01", "ST001", "PR0001", "2", "1.50", "0", "-3.00", "pin", 2,
         "2024-03-03 01:00:00"),
    ]
    for n, rows in enumerate((first, second), start=1):
        frame = spark.createDataFrame(
            [r[:-1] + (None,) for r in rows], RAW_TRANSACTIONS_DDL
        ).withColumn("received_at", F.lit(rows[0][-1]).cast("timestamp_ntz"))
        frame.coalesce(1).write.parquet(f"{landing}/raw_transactions-{n:03d}.parquet")
    root = new_run_root(spark, "test-invalid")
    target = silver.StreamingSilverSales(spark, root)
    silver.start_streaming_silver(
        sources.till_stream(spark, landing, max_files_per_trigger=1), target, f"{root}/ck"
    ).awaitTermination()
    assert target.log.records().count() == 2
    assert [r.transaction_id for r in target.rows().collect()] == ["TXB"]


def test_a_day_still_counts_rows_of_a_file_that_comes_late(spark):
    """Files whose arrival times overlap give the same days in one batch and in two."""
    from tillhouse.session import new_run_root
    from tillhouse.specs import RAW_TRANSACTIONS_DDL
    from tillhouse.streaming.daily import StreamingDailyRevenue

    def rows(*sales):
        each = [(i, day, "ST1", None, "1", "5", "0", "5.00", "pin", 1, dt.datetime.fromisoformat(at)) for i, day, at in sales]
        return spark.createDataFrame(each, RAW_TRANSACTIONS_DDL)

    first = rows(("A", "2024-01-01", "2024-01-02"), ("B", "2024-01-10", "2024-01-12"))
    late = rows(("C", "2024-01-01", "2024-01-08"), ("D", "2024-01-20", "2024-02-20"))
    results = []
    for batches in ([first.unionByName(late)], [first, late]):
        target = StreamingDailyRevenue(spark, new_run_root(spark, "test-overlap"))
        for i, batch in enumerate(batches):
            target.process(batch, i)
        results.append(sorted((str(r.order_date), r.transaction_count) for r in target.result().collect()))
    assert results[0] == results[1] == [("2024-01-01", 2), ("2024-01-10", 1)]
