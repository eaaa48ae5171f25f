"""Silver sales kept current from the till stream.

Each micro-batch writes its typed rows once, to a version log. A transaction can
change for 60 days after its last version; once a week the sales behind that are
written to the closed part of the table, and the log starts anew from the others.
What a micro-batch reads and writes is thus bounded by 60 days of sales, however
long the stream has run. A micro-batch that is replayed after a stop replaces what it
had written, or is skipped if it was recorded.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillhouse.functions.time import ntz_literal
from tillhouse.operators import cleaning
from tillhouse.plans.version_log import Record, VersionLog
from tillhouse.session import run_timestamp

RETENTION_DAYS = 60
CLOSE_EVERY_DAYS = 7


def next_record(log: VersionLog, batch: int, arrived: _dt.datetime | None) -> Record:
    """The record that a batch starts from: the last one, moved on to the latest arrival."""
    last = log.last() or Record(-1)
    high = max([t for t in (arrived, last.high) if t is not None], default=None)
    return last._replace(batch=batch, high=high, base_high=last.base_high or high)


def base_is_due(record: Record) -> bool:
    """Whether the log has run long enough since its base to start anew."""
    return record.high is not None and record.high - record.base_high >= _dt.timedelta(
        days=CLOSE_EVERY_DAYS
    )


class StreamingSilverSales:
    """The open versions and the closed part of the streaming silver table."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.log = VersionLog(
            spark, f"{self.root}/state/open_versions", "transaction_id", cleaning.sale_version_order()
        )

    def process(self, batch: DataFrame, batch_id: int) -> None:
        """Takes in one micro-batch."""
        last = self.log.last()
        if last is not None and batch_id <= last.batch:
            return
        at = run_timestamp()
        typed = cleaning.type_sales(batch).filter(F.col("transaction_id").isNotNull())
        arrived = self.log.write(batch_id, typed)
        record = next_record(self.log, batch_id, arrived.agg(F.max("received_at")).first()[0])
        if base_is_due(record):
            chosen = self.log.chosen(record.base, batch_id)
            horizon = ntz_literal(record.high - _dt.timedelta(days=RETENTION_DAYS))
            settled = cleaning.finish_sales(chosen.filter(F.col("received_at") < horizon), at)
            settled.write.mode("overwrite").parquet(f"{self.root}/silver/sales/closed={batch_id}")
            # Sales without an arrival time stay open, as any other version replaces them.
            still_open = F.col("received_at").isNull() | (F.col("received_at") >= horizon)
            self.log.start_base(batch_id, chosen.filter(still_open))
            record = record._replace(base=batch_id, base_high=record.high)
        self.log.record(record, at)

    def rows(self) -> DataFrame:
        """Silver sales as of the last recorded micro-batch."""
        last = self.log.last()
        if last is None:
            return self.spark.createDataFrame([], cleaning.SALES_SPEC_DDL)
        rows = cleaning.finish_sales(self.log.chosen(last.base, last.batch))
        bases = [r[0] for r in self.log.records().filter("base >= 0").select("base").distinct().collect()]
        if bases:
            closed = self.spark.read.parquet(*[f"{self.root}/silver/sales/closed={b}" for b in sorted(bases)])
            rows = rows.unionByName(closed.select(*cleaning.SALES_COLUMNS))
        return rows


def start_streaming_silver(
    stream: DataFrame, target: StreamingSilverSales, checkpoint: str, available_now: bool = True
) -> StreamingQuery:
    """Starts the stream that keeps ``target`` current."""
    writer = (
        stream.writeStream.option("checkpointLocation", checkpoint).foreachBatch(target.process)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()
