"""Arrival-delay monitor of the till stream.

Rows are counted per calendar date of ``received_at``. The state is one row
per received day, so the running result is kept whole (complete mode) and
rewritten to the report table after every micro-batch.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillhouse.functions.parse import parse_iso_date
from tillhouse.functions.time import hours_between

LATENESS_DAYS = 7


def day_close(order_date: Column, lateness_days: int = LATENESS_DAYS) -> Column:
    """End of the lateness window: the order day's end plus ``lateness_days``."""
    return F.date_add(order_date, lateness_days + 1).cast("timestamp_ntz")


def late_arrival_counts(stream: DataFrame) -> DataFrame:
    """Rows, dated rows, late rows and the longest delay per received day."""
    order_date = parse_iso_date("order_date")
    dated = order_date.isNotNull()
    delay_hours = hours_between(order_date.cast("timestamp_ntz"), F.col("received_at"))
    return stream.groupBy(F.to_date("received_at").alias("received_date")).agg(
        F.count(F.lit(1)).alias("rows_received"),
        F.count_if(dated).alias("dated_rows"),
        F.count_if(dated & (F.col("received_at") > day_close(order_date))).alias("late_rows"),
        F.max(F.when(dated, delay_hours)).alias("max_delay_hours"),
    )


def start_late_arrivals(
    stream: DataFrame, report_path: str, checkpoint: str, available_now: bool = True
) -> StreamingQuery:
    """Keeps the per-day arrival report current at ``report_path``."""

    def publish(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(report_path)

    writer = (
        late_arrival_counts(stream)
        .writeStream.outputMode("complete")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(publish)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()
