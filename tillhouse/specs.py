"""Table contracts: one spec per platform table.

A spec names a table's layer, columns, types, key and meaning. The specs
drive schema checks before writes, the data dictionary, the catalog and
the health monitor, so the table list lives in exactly one place.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql.types import StructType


@dataclass(frozen=True)
class TableSpec:
    layer: str
    name: str
    ddl: str
    key: tuple[str, ...]
    description: str
    column_docs: dict[str, str] = field(default_factory=dict)

    @property
    def schema(self) -> StructType:
        return StructType.fromDDL(self.ddl)

    @property
    def qualified_name(self) -> str:
        return f"{self.layer}.{self.name}"

    def column_types(self) -> list[tuple[str, str]]:
        return [(f.name, f.dataType.simpleString()) for f in self.schema.fields]


RAW_STORES_DDL = (
    "store_id string, store_name string, city string, format string, "
    "opening_year string, floor_area_m2 string"
)
RAW_PRODUCTS_DDL = (
    "product_id string, product_name string, category string, price_eur string, "
    "is_private_label string, weight_gram string"
)
RAW_TRANSACTIONS_DDL = (
    "transaction_id string, order_date string, store_id string, product_id string, "
    "quantity string, unit_price_eur string, discount_pct string, revenue_eur string, "
    "payment_method string, file_id bigint, received_at timestamp_ntz"
)

STORES = TableSpec(
    "silver",
    "stores",
    "store_id string, store_name string, city string, format string, "
    "opening_year int, floor_area_m2 int, ingested_at timestamp",
    ("store_id",),
    "Stores: location, format and floor area",
    {
        "store_id": "Store identifier as sent by the store master",
        "store_name": "Brand, town and district of the store",
        "city": "Town of the store as filled in by the sender",
        "format": "Store format: Superstore, Stadswinkel or Buurtwinkel",
        "opening_year": "Year the store opened",
        "floor_area_m2": "Sales floor area in square metres",
        "ingested_at": "Time of the silver refresh that wrote the row",
    },
)
PRODUCTS = TableSpec(
    "silver",
    "products",
    "product_id string, product_name string, category string, price_eur double, "
    "is_private_label boolean, weight_gram int, ingested_at timestamp",
    ("product_id",),
    "Products: category, list price, weight",
    {
        "product_id": "Product identifier as sent by the product master",
        "product_name": "Product name",
        "category": "Product category",
        "price_eur": "Current list price in euros",
        "is_private_label": "True for the chain's own brand",
        "weight_gram": "Pack weight in grams",
        "ingested_at": "Time of the silver refresh that wrote the row",
    },
)
SALES = TableSpec(
    "silver",
    "sales",
    "transaction_id string, order_date date, store_id string, product_id string, "
    "quantity int, unit_price_eur double, discount_pct double, revenue_eur double, "
    "payment_method string, year int, month int, ingested_at timestamp",
    ("transaction_id",),
    "Cleaned till transactions",
    {
        "transaction_id": "Till transaction identifier; one product per transaction",
        "order_date": "Date of the sale",
        "store_id": "Store of the sale",
        "product_id": "Product sold",
        "quantity": "Units sold",
        "unit_price_eur": "Price charged per unit in euros",
        "discount_pct": "Discount as a fraction from 0 to 1",
        "revenue_eur": "Line revenue in euros after discount",
        "payment_method": "Payment method as recorded by the till",
        "year": "Calendar year of the order date",
        "month": "Calendar month of the order date",
        "ingested_at": "Time of the silver refresh that wrote the row",
    },
)
REVENUE_BY_STORE = TableSpec(
    "gold",
    "revenue_by_store",
    "store_id string, store_name string, city string, format string, "
    "total_revenue_eur double, transaction_count bigint, avg_transaction_eur double",
    ("store_id",),
    "Revenue, transactions and mean ticket per store",
    {
        "store_id": "Store of the sales",
        "store_name": "Store name; NULL for stores unknown to the master",
        "city": "Store town",
        "format": "Store format",
        "total_revenue_eur": "Revenue in euros, rounded half up to cents",
        "transaction_count": "Number of sales",
        "avg_transaction_eur": "Mean revenue per sale, rounded half up to cents",
    },
)
REVENUE_BY_CATEGORY = TableSpec(
    "gold",
    "revenue_by_category",
    "category string, total_revenue_eur double, units_sold bigint, product_count bigint",
    ("category",),
    "Revenue and units per category",
    {
        "category": "Product category; NULL for unknown products",
        "total_revenue_eur": "Revenue in euros, rounded half up to cents",
        "units_sold": "Units sold",
        "product_count": "Distinct products sold in the category",
    },
)
REVENUE_BY_MONTH = TableSpec(
    "gold",
    "revenue_by_month",
    "year int, month int, total_revenue_eur double, transaction_count bigint",
    ("year", "month"),
    "Revenue per calendar month",
    {
        "year": "Calendar year of the order date",
        "month": "Calendar month of the order date",
        "total_revenue_eur": "Revenue in euros, rounded half up to cents",
        "transaction_count": "Number of sales",
    },
)
REVENUE_BY_PRODUCT = TableSpec(
    "gold",
    "revenue_by_product",
    "product_id string, product_name string, category string, price_eur double, "
    "total_revenue_eur double, units_sold bigint",
    ("product_id",),
    "Revenue and units per product",
    {
        "product_id": "Product sold",
        "product_name": "Product name; NULL for products unknown to the master",
        "category": "Product category",
        "price_eur": "Current list price in euros",
        "total_revenue_eur": "Revenue in euros, rounded half up to cents",
        "units_sold": "Units sold",
    },
)

SILVER_TABLES = (STORES, PRODUCTS, SALES)
GOLD_TABLES = (REVENUE_BY_STORE, REVENUE_BY_CATEGORY, REVENUE_BY_MONTH, REVENUE_BY_PRODUCT)
BRONZE_NAMES = ("stores", "products", "sales")

# Store formats and product categories the masters are meant to use.
STORE_FORMATS = ("Superstore", "Stadswinkel", "Buurtwinkel")
PRODUCT_CATEGORIES = (
    "Zuivel",
    "Brood & Gebak",
    "Groente & Fruit",
    "Vlees & Vis",
    "Dranken",
    "Snacks",
)


def platform_tables() -> list[tuple[str, str]]:
    """The ten (layer, table) pairs a full refresh writes, in build order."""
    bronze = [("bronze", name) for name in BRONZE_NAMES]
    return bronze + [(t.layer, t.name) for t in SILVER_TABLES + GOLD_TABLES]
