"""Catalog registration, listing, access report and data dictionary.

Silver and gold tables are registered as external tables that point at
their folders, so they can be queried by name without copying. Names and
comments are passed as SQL parameters and quoted identifiers, never pasted
into statement text, so any character in them is taken literally.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.sources.files import TABLE_FORMAT, read_table, table_path
from tillhouse.specs import GOLD_TABLES, SILVER_TABLES

REGISTERED_SCHEMA = "schema_name string, table_name string, description string, row_count bigint"
LISTING_SCHEMA = "schema_name string, table_count bigint, table_names array<string>"
DICTIONARY_SCHEMA = (
    "layer string, table_name string, column_name string, position int, "
    "data_type string, description string"
)


def quote_identifier(*parts: str) -> str:
    """A multi-part identifier with every part back-quoted and escaped."""
    return ".".join("`" + p.replace("`", "``") + "`" for p in parts)


def create_schema(spark: SparkSession, name: str, location: str, comment: str | None = None) -> None:
    """Creates a schema if it does not exist yet; an existing one is kept."""
    spark.sql(
        "CREATE DATABASE IF NOT EXISTS IDENTIFIER(:name) COMMENT :comment LOCATION :location",
        args={"name": quote_identifier(name), "comment": comment or "", "location": location},
    )


def register_table(
    spark: SparkSession, schema: str, name: str, path: str, comment: str | None
) -> None:
    """Registers ``schema.name`` over the folder at ``path`` without copying.

    An existing registration stays as it is, wherever it points.
    """
    qualified = quote_identifier(schema, name)
    if not spark.catalog.tableExists(qualified):
        spark.catalog.createTable(
            qualified, path=path, source=TABLE_FORMAT, description=comment or ""
        )
    spark.catalog.refreshTable(qualified)


def register_catalog(spark: SparkSession, entries: DataFrame, root: str) -> DataFrame:
    """Creates the schemas and registers every entry that names one.

    Bronze entries (no schema) are not registered. Returns one row per
    registered table with its rows as read through the registered name.
    The catalog listing is a handful of rows, so it is read on the driver.
    """
    listed = (
        entries.filter(F.col("schema_name").isNotNull())
        .select("schema_name", "table_name", "layer", "description")
        .collect()
    )
    for schema in sorted({r.schema_name for r in listed}):
        create_schema(spark, schema, f"{root.rstrip('/')}/catalog/{schema}.db")
    report = []
    for r in listed:
        register_table(
            spark, r.schema_name, r.table_name, table_path(root, r.layer, r.table_name), r.description
        )
        rows = spark.table(quote_identifier(r.schema_name, r.table_name)).count()
        report.append((r.schema_name, r.table_name, r.description, rows))
    return spark.createDataFrame(report, REGISTERED_SCHEMA)


def list_catalog_tables(spark: SparkSession, entries: DataFrame) -> DataFrame:
    """Registered tables per schema of the listing, temporary views left out."""
    schemas = sorted(
        {r.schema_name for r in entries.select("schema_name").distinct().collect() if r.schema_name}
    )
    report = []
    for schema in schemas:
        names: list[str] = []
        if spark.catalog.databaseExists(quote_identifier(schema)):
            names = sorted(
                {t.name for t in spark.catalog.listTables(quote_identifier(schema)) if not t.isTemporary}
            )
        report.append((schema, len(names), names))
    return spark.createDataFrame(report, LISTING_SCHEMA)


def table_access_report(entries: DataFrame) -> DataFrame:
    """One row per table and role allowed to read it; informative only."""
    return (
        entries.select(
            "qualified_name",
            F.explode("roles").alias("role"),
            "layer",
            "schema_name",
            "description",
        )
        .dropDuplicates(["qualified_name", "role"])
    )


def data_dictionary(spark: SparkSession, root: str) -> DataFrame:
    """Every column of the silver and gold tables: position, type, meaning.

    Types are read from the written tables themselves, so the dictionary
    shows what is stored, described by the table specs.
    """
    report = []
    for spec in SILVER_TABLES + GOLD_TABLES:
        schema = read_table(spark, table_path(root, spec.layer, spec.name)).schema
        for position, field in enumerate(schema.fields, start=1):
            report.append(
                (
                    spec.layer,
                    spec.name,
                    field.name,
                    position,
                    field.dataType.simpleString(),
                    spec.column_docs.get(field.name),
                )
            )
    return spark.createDataFrame(report, DICTIONARY_SCHEMA)
