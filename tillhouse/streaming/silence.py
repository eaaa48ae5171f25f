"""Alerts for stores whose till rows stop coming.

What is known of a store are the first and last arrival within each stretch of time as
long as the limit. Two arrivals in one stretch are never too far apart, so silences lie
between stretches only. The stretches of all micro-batches are merged by minimum and
maximum; rows may thus come in any order, in any batches and more than once. A late row
takes back an alert that it disproves.

Each micro-batch writes the merged stretches and the alerts that follow from them, and is
then recorded; a replayed one replaces what it had written, or is skipped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillhouse.functions.time import MICROS_PER_HOUR, micros_between, ntz_literal, wall_micros
from tillhouse.plans.version_log import Record, VersionLog
from tillhouse.session import run_timestamp

LIMIT_HOURS = 48
ALERTS = "store_id string, silent_since timestamp_ntz, alert_at timestamp_ntz, resumed_at timestamp_ntz"


def arrival_stretches(rows: DataFrame, limit_hours: int) -> DataFrame:
    """store_id, stretch, first and last arrival in it; rows without a store have one of their own."""
    stretch = F.floor(wall_micros(F.col("received_at")) / F.lit(limit_hours * MICROS_PER_HOUR)).alias("stretch")
    return (
        rows.filter(F.col("received_at").isNotNull())
        .groupBy("store_id", stretch)
        .agg(F.min("received_at").alias("first"), F.max("received_at").alias("last"))
    )


def silences(stretches: DataFrame, limit_hours: int) -> DataFrame:
    """The times for which a store sent nothing for longer than the limit; open ones have no ``resumed_at``."""
    newest = ntz_literal(stretches.agg(F.max("last")).first()[0])
    following = F.lead("first").over(Window.partitionBy("store_id").orderBy("stretch"))
    each = stretches.filter(F.col("store_id").isNotNull()).withColumn("resumed_at", following)
    silent = micros_between(F.col("last"), F.coalesce("resumed_at", newest)) > F.lit(limit_hours * MICROS_PER_HOUR)
    alert_at = (F.col("last") + F.make_dt_interval(hours=F.lit(limit_hours))).alias("alert_at")
    return each.filter(silent).select("store_id", F.col("last").alias("silent_since"), alert_at, "resumed_at")


class SilentStores:
    """State and alerts of the stream below ``root``."""

    def __init__(self, spark: SparkSession, root: str, limit_hours: int = LIMIT_HOURS):
        self.spark = spark
        self.root = root.rstrip("/")
        self.limit_hours = limit_hours
        self.log = VersionLog(spark, f"{self.root}/state/arrivals", "store_id", [])

    def process(self, batch: DataFrame, batch_id: int) -> None:
        """Takes in one micro-batch, and publishes the alerts as they are after it."""
        last = self.log.last()
        if last is not None and batch_id <= last.batch:
            return
        known = arrival_stretches(batch, self.limit_hours)
        if last is not None:
            before = self.spark.read.parquet(f"{self.log.path}/batch={last.batch}")
            known = known.unionByName(before).groupBy("store_id", "stretch").agg(
                F.min("first").alias("first"), F.max("last").alias("last")
            )
        known = self.log.write(batch_id, known)
        silences(known, self.limit_hours).write.mode("overwrite").parquet(f"{self.root}/alerts/batch={batch_id}")
        self.log.record(Record(batch_id), run_timestamp())

    def alerts(self) -> DataFrame:
        """One row per store and silence, as of the last recorded micro-batch."""
        last = self.log.last()
        if last is None:
            return self.spark.createDataFrame([], ALERTS)
        return self.spark.read.schema(ALERTS).parquet(f"{self.root}/alerts/batch={last.batch}")


def start_silence_alerts(
    stream: DataFrame, target: SilentStores, checkpoint: str, available_now: bool = True
) -> StreamingQuery:
    """Starts the stream that keeps the alerts of ``target`` current."""
    writer = stream.writeStream.option("checkpointLocation", checkpoint).foreachBatch(target.process)
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()
