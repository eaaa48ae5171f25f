"""Tables that a job writes once and reads several times.

They go below the shared folder of the session, so that a lost executor costs
a re-read and not a recomputation.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from tillhouse.session import new_run_root


def written(df: DataFrame, label: str) -> DataFrame:
    """``df`` written as Parquet into a fresh folder, and read back."""
    spark = df.sparkSession
    folder = new_run_root(spark, label)
    df.write.parquet(folder)
    return spark.read.schema(df.schema).parquet(folder)
