"""The raw landing tables of the platform.

A landing folder holds one Parquet dataset per raw input, named after it
(``raw_transactions.parquet`` and so on). Reads are lazy: Catalyst pushes
each job's filters and column selection into the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillhouse.sources.files import read_csv
from tillhouse.specs import RAW_PRODUCTS_DDL, RAW_STORES_DDL, RAW_TRANSACTIONS_DDL

RAW_TABLES = (
    "raw_stores",
    "raw_products",
    "price_history",
    "raw_transactions",
    "raw_app_orders",
    "landing_files",
    "catalog_entries",
)


# Till exports land next to each other as raw_transactions*.parquet; batch and
# streaming jobs read the same files.
PATTERNS = {"raw_transactions": "raw_transactions*"}


def raw_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{PATTERNS.get(name, name)}.parquet"


def read_raw(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One raw table of a landing folder."""
    if name not in RAW_TABLES:
        raise ValueError(f"unknown raw table {name!r}")
    return spark.read.parquet(raw_path(folder, name))


class CsvLanding:
    """The stores, products and till rows of a landing zone of CSV exports.

    The exports lie in the folders ``stores``, ``products`` and ``sales``, each in any
    number of files with a header line.
    """

    def __init__(self, spark: SparkSession, folder: str):
        folder = folder.rstrip("/")
        self.stores = read_csv(spark, f"{folder}/stores", RAW_STORES_DDL)
        self.products = read_csv(spark, f"{folder}/products", RAW_PRODUCTS_DDL)
        self.transactions = read_csv(spark, f"{folder}/sales", RAW_TRANSACTIONS_DDL)


class Landing:
    """Lazy access to the raw tables of one landing folder."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder
        self._frames: dict[str, DataFrame] = {}

    def table(self, name: str) -> DataFrame:
        """The raw table as a lazy frame; the same plan is reused on every access."""
        if name not in self._frames:
            self._frames[name] = read_raw(self.spark, self.folder, name)
        return self._frames[name]

    @property
    def stores(self) -> DataFrame:
        return self.table("raw_stores")

    @property
    def products(self) -> DataFrame:
        return self.table("raw_products")

    @property
    def transactions(self) -> DataFrame:
        return self.table("raw_transactions")

    @property
    def app_orders(self) -> DataFrame:
        return self.table("raw_app_orders")

    @property
    def price_history(self) -> DataFrame:
        return self.table("price_history")

    @property
    def landing_files(self) -> DataFrame:
        return self.table("landing_files")

    @property
    def catalog_entries(self) -> DataFrame:
        return self.table("catalog_entries")
