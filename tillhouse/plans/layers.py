"""The batch refresh: landing to bronze, bronze to silver, silver to gold.

Each stage reads only durable tables written by the stage before it, so a
stage can be rerun on its own and a lost executor costs only the tasks it
ran. Tables are replaced whole, which makes every stage idempotent. Row
counts come from observations taken during the writes.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.operators import cleaning, marts
from tillhouse.session import run_timestamp, run_together
from tillhouse.sources.files import overwrite_table, read_table, table_path
from tillhouse.sources.raw import CsvLanding, Landing
from tillhouse.specs import BRONZE_NAMES, GOLD_TABLES

LANDED_SCHEMA = "table_name string, column_names array<string>, row_count bigint"
RECONCILE_SCHEMA = (
    "table_name string, rows_before bigint, rows_after bigint, "
    "rows_removed bigint, rows_changed boolean"
)
GOLD_SCHEMA = "mart_name string, row_count bigint"
REFRESH_SCHEMA = "layer string, table_name string, row_count bigint"


def land_raw_to_bronze(spark: SparkSession, landing: Landing | CsvLanding, root: str) -> DataFrame:
    """Lands raw stores, products and till rows unchanged as bronze.

    No filtering, deduplication or typing: every input row, repeats and
    NULLs included, with the input's column names and order.
    """
    sources = {
        "stores": landing.stores,
        "products": landing.products,
        "sales": landing.transactions,
    }
    written = run_together(
        {
            name: (lambda df=sources[name], name=name: overwrite_table(df, table_path(root, "bronze", name)))
            for name in BRONZE_NAMES
        }
    )
    report = [(name, list(sources[name].columns), written[name]) for name in BRONZE_NAMES]
    return spark.createDataFrame(report, LANDED_SCHEMA)


CLEANERS: dict[str, Callable[[DataFrame, _dt.datetime], DataFrame]] = {
    "stores": cleaning.clean_stores,
    "products": cleaning.clean_products,
    "sales": cleaning.clean_sales,
}


def refresh_silver(
    spark: SparkSession, root: str, at: _dt.datetime | None = None
) -> DataFrame:
    """Cleans the three bronze tables into silver and reconciles row counts.

    All three silver tables carry the same ``ingested_at``. Counting a bronze
    table reads only the footers of its files.
    """
    at = at or run_timestamp()

    def clean_one(name: str) -> tuple[int, int]:
        bronze = read_table(spark, table_path(root, "bronze", name))
        after = overwrite_table(CLEANERS[name](bronze, at), table_path(root, "silver", name))
        return bronze.count(), after

    counts = run_together({name: (lambda name=name: clean_one(name)) for name in BRONZE_NAMES})
    report = []
    for name in BRONZE_NAMES:
        rows_before, after = counts[name]
        removed = rows_before - after
        report.append((name, rows_before, after, removed, removed != 0))
    return spark.createDataFrame(report, RECONCILE_SCHEMA)


def silver_inputs(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    """(sales, stores, products) of the silver layer under ``root``."""
    sales, stores, products = (
        read_table(spark, table_path(root, "silver", name))
        for name in ("sales", "stores", "products")
    )
    return sales, stores, products


MART_BUILDERS: dict[str, Callable[[DataFrame, DataFrame, DataFrame], DataFrame]] = {
    "revenue_by_store": lambda sales, stores, products: marts.revenue_by_store(sales, stores),
    "revenue_by_category": lambda sales, stores, products: marts.revenue_by_category(
        sales, products
    ),
    "revenue_by_month": lambda sales, stores, products: marts.revenue_by_month(sales),
    "revenue_by_product": lambda sales, stores, products: marts.revenue_by_product(
        sales, products
    ),
}


def gold_mart(name: str, sales: DataFrame, stores: DataFrame, products: DataFrame) -> DataFrame:
    """One gold mart; it receives only the dimension it needs."""
    return MART_BUILDERS[name](sales, stores, products)


def gold_marts(
    sales: DataFrame, stores: DataFrame, products: DataFrame
) -> dict[str, DataFrame]:
    """The four gold marts; each receives only the dimension it needs."""
    return {name: gold_mart(name, sales, stores, products) for name in MART_BUILDERS}


def refresh_gold(spark: SparkSession, root: str) -> DataFrame:
    """Builds the four marts from silver and reports rows written to each."""
    sales, stores, products = silver_inputs(spark, root)
    marts_by_name = gold_marts(sales, stores, products)
    written = run_together(
        {
            name: (lambda df=df, name=name: overwrite_table(df, table_path(root, "gold", name)))
            for name, df in marts_by_name.items()
        }
    )
    return spark.createDataFrame([(name, written[name]) for name in marts_by_name], GOLD_SCHEMA)


def full_refresh(
    spark: SparkSession, landing: Landing | CsvLanding, root: str, at: _dt.datetime | None = None
) -> DataFrame:
    """Landing to bronze, bronze to silver, silver to gold, in that order.

    Each stage starts only after the previous one has written all of its
    tables. Every table is rebuilt whole, so rerunning after success or
    after a stop part-way leaves the same ten tables.
    """
    bronze = land_raw_to_bronze(spark, landing, root).collect()
    silver = refresh_silver(spark, root, at).collect()
    gold = refresh_gold(spark, root).collect()
    rows = [("bronze", r.table_name, r.row_count) for r in bronze]
    rows += [("silver", r.table_name, r.rows_after) for r in silver]
    rows += [("gold", r.mart_name, r.row_count) for r in gold]
    return spark.createDataFrame(rows, REFRESH_SCHEMA)


def gold_table_names() -> list[str]:
    return [t.name for t in GOLD_TABLES]


FILL_SCHEMA = "layer string, table_name string, row_count bigint, filled_values bigint"


def refresh_from_csv(spark: SparkSession, exports: str, root: str) -> DataFrame:
    """Runs the whole refresh from a landing zone of CSV exports.

    Reports the rows and the non-NULL values of each of the ten tables, as read back.
    """
    tables = full_refresh(spark, CsvLanding(spark, exports), root).collect()

    def fill(layer: str, name: str) -> tuple[int, int]:
        table = read_table(spark, table_path(root, layer, name))
        counts = table.agg(F.count(F.lit(1)), *[F.count(c) for c in table.columns]).first()
        return counts[0], sum(counts[1:])

    found = run_together(
        {(t.layer, t.table_name): (lambda t=t: fill(t.layer, t.table_name)) for t in tables}
    )
    return spark.createDataFrame([(*table, *counts) for table, counts in found.items()], FILL_SCHEMA)
