"""Export of the gold marts as CSV for spreadsheet users."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillhouse.session import run_together
from tillhouse.sources.files import read_csv, write_csv

EXPORT_SCHEMA = "mart_name string, header string, rows_written bigint, round_trip_equal boolean"


def export_marts_csv(spark: SparkSession, marts: dict[str, DataFrame], folder: str) -> DataFrame:
    """Writes each mart to ``folder/<mart>`` as CSV and verifies the round trip.

    Reading the files back with the mart's schema must give the mart's rows
    as a multiset; the check is a distributed ``exceptAll`` both ways.
    """
    def export_one(name: str, mart: DataFrame) -> tuple:
        path = f"{folder.rstrip('/')}/{name}"
        rows = write_csv(mart, path)
        back = read_csv(spark, path, mart.schema)
        equal = mart.exceptAll(back).isEmpty() and back.exceptAll(mart).isEmpty()
        return (name, ",".join(mart.columns), rows, equal)

    done = run_together(
        {name: (lambda name=name, mart=mart: export_one(name, mart)) for name, mart in marts.items()}
    )
    return spark.createDataFrame([done[name] for name in marts], EXPORT_SCHEMA)
