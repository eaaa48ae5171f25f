"""Schema contracts checked before a table is written."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

CHECK_SCHEMA = "column_name string, expected_type string, actual_type string, status string"


def schema_report(spark: SparkSession, df: DataFrame, contract: StructType) -> DataFrame:
    """One row per column of the contract or the frame, with its status.

    ``ok`` when both have the column with the same type, ``missing`` when only
    the contract has it, ``unexpected`` when only the frame has it, and
    ``type_mismatch`` otherwise. Column names compare exactly.
    """
    expected = {f.name: f.dataType.simpleString() for f in contract.fields}
    actual = {f.name: f.dataType.simpleString() for f in df.schema.fields}
    names = list(expected) + [n for n in actual if n not in expected]
    rows = []
    for name in names:
        e, a = expected.get(name), actual.get(name)
        if e is not None and a is not None:
            status = "ok" if e == a else "type_mismatch"
        elif e is not None:
            status = "missing"
        else:
            status = "unexpected"
        rows.append((name, e, a, status))
    return spark.createDataFrame(rows, CHECK_SCHEMA)


def write_checked(
    spark: SparkSession, df: DataFrame, contract: StructType, path: str, fmt: str = "parquet"
) -> DataFrame:
    """Writes ``df`` to ``path`` only if it fits the contract; returns the report."""
    report = schema_report(spark, df, contract)
    if all(r.status == "ok" for r in report.collect()):
        df.select(*[f.name for f in contract.fields]).write.format(fmt).mode("overwrite").save(path)
    return report
