"""Table and file I/O for the layers.

Tables are directories of Parquet files addressed by path, replaced whole
on each refresh. ``overwrite_table`` counts rows with an observation while
it writes, so reporting a table's size costs no second pass over the data.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillhouse.session import new_run_root

TABLE_FORMAT = "parquet"
CSV_TIMESTAMP = "yyyy-MM-dd'T'HH:mm:ss[.SSSSSS]"
#: A CSV file whose text may hold line breaks is read by one task, so a file gets no more rows.
CSV_FILE_ROWS = 500_000


def table_path(root: str, layer: str, name: str) -> str:
    return f"{root.rstrip('/')}/{layer}/{name}"


def read_table(spark: SparkSession, path: str, fmt: str = TABLE_FORMAT) -> DataFrame:
    """Current contents of a layer table."""
    return spark.read.format(fmt).load(path)


def overwrite_table(
    df: DataFrame,
    path: str,
    fmt: str = TABLE_FORMAT,
    partition_by: list[str] | None = None,
) -> int:
    """Replace the table at ``path`` with ``df`` and return the rows written.

    The row count comes from an observation placed just before the write,
    so it is gathered in the same pass that writes the files.
    """
    obs = Observation()
    observed = df.observe(obs, F.count(F.lit(1)).alias("rows"))
    writer = observed.write.format(fmt).mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.save(path)
    return int(obs.get["rows"])


def stored(df: DataFrame, label: str) -> DataFrame:
    """``df`` written once into a fresh run folder and read back, for plans that use it several times."""
    folder = new_run_root(df.sparkSession, label)
    df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


def read_csv(
    spark: SparkSession, path: str, schema: StructType | str | None = None
) -> DataFrame:
    """CSV with a header line; types are inferred unless a schema is given."""
    reader = (
        spark.read.option("header", True)
        .option("escape", '"')
        .option("multiLine", True)  # text may hold line breaks
        .option("nullValue", "\0")  # stands for an unquoted empty field; "" is empty text
        .option("timestampNTZFormat", CSV_TIMESTAMP)
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
    )
    if schema is None:
        reader = reader.option("inferSchema", True)
    else:
        reader = reader.schema(schema)
    return reader.csv(path)


def write_csv(df: DataFrame, path: str, file_rows: int = CSV_FILE_ROWS) -> int:
    """UTF-8 CSV with a header, replacing earlier output; returns rows written.

    A file holds at most ``file_rows`` rows, so that reading a large table back is shared out.

    Quotes inside values are doubled, surrounding spaces are kept, and empty
    text is written as ``""`` so that it reads back as empty text while an
    unquoted empty field reads back as NULL.
    """
    obs = Observation()
    (
        df.observe(obs, F.count(F.lit(1)).alias("rows"))
        .write.mode("overwrite")
        .option("header", True)
        .option("maxRecordsPerFile", file_rows)
        .option("escape", '"')
        .option("encoding", "UTF-8")
        .option("emptyValue", '""')
        .option("timestampNTZFormat", CSV_TIMESTAMP)
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .csv(path)
    )
    return int(obs.get["rows"])
