"""Streaming daily revenue per store, by order date, with a lateness bound.

A till row counts for its order day only if it arrives within seven days
after that day ends; later rows are dropped. Of the counting rows of one
transaction the earliest received counts. Counting rows are kept in a version
log (ordered by arrival), and a day is published once the latest arrival is a week past
its close. Rows that come in up to a week after later ones thus still count; nothing can
change the day afterwards. At the end of a bounded run
the days not yet closed are reported from the same log.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillhouse.functions.money import cents, cents_to_eur
from tillhouse.functions.time import ntz_literal
from tillhouse.operators import cleaning
from tillhouse.plans.version_log import VersionLog
from tillhouse.session import run_timestamp
from tillhouse.streaming.lateness import LATENESS_DAYS, day_close
from tillhouse.streaming.silver import RETENTION_DAYS, base_is_due, next_record

#: How long rows may take from their arrival to the stream, in days of arrivals.
DISORDER_DAYS = 7
DAILY_SCHEMA = "store_id string, order_date date, total_revenue_eur double, transaction_count bigint"


def counting_rows(batch: DataFrame) -> DataFrame:
    """Typed till rows that count for their order day."""
    typed = cleaning.type_sales(batch)
    return typed.filter(
        F.col("transaction_id").isNotNull()
        & F.col("order_date").isNotNull()
        & cleaning.valid_revenue()
        & (F.col("received_at") <= day_close(F.col("order_date")))
    )


def first_arrival_order() -> list[Column]:
    """Earliest received first; ties by the other columns ascending, NULLs last."""
    return [F.col("received_at").asc_nulls_last()] + [
        F.col(c).asc_nulls_last() for c in [*cleaning.SALE_VALUE_COLUMNS, "file_id"]
    ]


def daily_totals(counted: DataFrame) -> DataFrame:
    return counted.groupBy("store_id", "order_date").agg(
        cents_to_eur(F.sum(cents("revenue_eur"))).alias("total_revenue_eur"),
        F.count(F.lit(1)).alias("transaction_count"),
    )


class StreamingDailyRevenue:
    """State and output of the streaming daily store revenue."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.log = VersionLog(
            spark, f"{self.root}/state/counted", "transaction_id", first_arrival_order()
        )

    def process(self, batch: DataFrame, batch_id: int) -> None:
        """Takes in one micro-batch and publishes the days that it closes."""
        last = self.log.last()
        if last is not None and batch_id <= last.batch:
            return
        self.log.write(batch_id, counting_rows(batch))
        record = next_record(self.log, batch_id, batch.agg(F.max("received_at")).first()[0])
        if record.high is not None:
            # Day D is closed once the latest arrival is past D + lateness + disorder + 1 day.
            closed = (record.high - _dt.timedelta(days=LATENESS_DAYS + DISORDER_DAYS + 1, microseconds=1)).date()
            chosen = self.log.chosen(record.base, batch_id)
            newly = chosen.filter(F.col("order_date") <= F.lit(closed))
            if record.closed_through is not None:
                newly = newly.filter(F.col("order_date") > F.lit(record.closed_through))
            daily_totals(newly).write.mode("overwrite").parquet(f"{self.root}/daily/batch={batch_id}")
            record = record._replace(closed_through=closed)
            if base_is_due(record):
                # A counted row also keeps later versions of its transaction from counting.
                horizon = ntz_literal(record.high - _dt.timedelta(days=RETENTION_DAYS))
                still = (F.col("received_at") >= horizon) | (F.col("order_date") > F.lit(closed))
                self.log.start_base(batch_id, chosen.filter(still))
                record = record._replace(base=batch_id, base_high=record.high)
        self.log.record(record, run_timestamp())

    def published(self) -> DataFrame | None:
        """The closed days, as published by recorded micro-batches."""
        log = self.log.records()
        batches = [] if log is None else log.filter("high is not null").select("batch").distinct().collect()
        if not batches:
            return None
        return self.spark.read.schema(DAILY_SCHEMA).parquet(
            *[f"{self.root}/daily/batch={r.batch}" for r in batches]
        )

    def result(self) -> DataFrame:
        """Published closed days plus the days still open at the end of the run."""
        days = self.published()
        if days is None:
            return self.spark.createDataFrame([], DAILY_SCHEMA)
        last = self.log.last()
        chosen = self.log.chosen(last.base, last.batch)
        still_open = chosen.filter(F.col("order_date") > F.lit(last.closed_through))
        return days.unionByName(daily_totals(still_open))


def start_daily_revenue(
    stream: DataFrame, target: StreamingDailyRevenue, checkpoint: str, available_now: bool = True
) -> StreamingQuery:
    writer = stream.writeStream.option("checkpointLocation", checkpoint).foreachBatch(target.process)
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()
