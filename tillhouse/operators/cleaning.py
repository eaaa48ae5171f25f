"""Bronze to silver: typing, key checks, deduplication and revenue checks.

Every rule is a column expression or a window, so the whole cleaning of a
table is one lazy plan: scan, project, one shuffle on the key, filter.
Deduplication ranks rows per key with ``row_number``; Spark inserts a
partial per-partition group limit before the shuffle, so repeated rows are
thinned out before they cross the network. Keys of the growing tables are
near-unique, so this shuffle is not skewed by hot stores or products.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.functions.parse import parse_bool, parse_double, parse_int, parse_iso_date
from tillhouse.functions.text import normalize_label

RANK = "_version_rank"

STORE_COLUMNS = ["store_id", "store_name", "city", "format", "opening_year", "floor_area_m2"]
PRODUCT_COLUMNS = [
    "product_id",
    "product_name",
    "category",
    "price_eur",
    "is_private_label",
    "weight_gram",
]
SALE_VALUE_COLUMNS = [
    "order_date",
    "store_id",
    "product_id",
    "quantity",
    "unit_price_eur",
    "discount_pct",
    "revenue_eur",
    "payment_method",
]
SALES_COLUMNS = ["transaction_id", *SALE_VALUE_COLUMNS, "year", "month", "ingested_at"]
RAW_SALES_COLUMNS = ["transaction_id", *SALE_VALUE_COLUMNS, "file_id", "received_at"]
SALES_SPEC_DDL = (
    "transaction_id string, order_date date, store_id string, product_id string, "
    "quantity int, unit_price_eur double, discount_pct double, revenue_eur double, "
    "payment_method string, year int, month int, ingested_at timestamp"
)


def ingest_stamp(at: _dt.datetime | None) -> Column:
    """The run's processing time as a literal, identical on every row."""
    if at is None:
        at = _dt.datetime.now(_dt.timezone.utc).replace(tzinfo=None)
    return F.lit(at).cast("timestamp")


def rank_versions(df: DataFrame, keys: list[str | Column], order: list[Column]) -> DataFrame:
    """Adds ``_version_rank``: 1 for the row kept per key, 2.. for the rest."""
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn(RANK, F.row_number().over(w))


def first_per_key(df: DataFrame, keys: list[str | Column], order: list[Column]) -> DataFrame:
    """Keeps the first row per key in the given order."""
    return rank_versions(df, keys, order).filter(F.col(RANK) == 1).drop(RANK)


#: A key with more rows than this is crowded; a task can take that many beside its other rows.
CROWD = 100_000


def crowded_keys(df: DataFrame, key: str) -> list[str]:
    """The values of ``key`` that more than ``CROWD`` rows share; at most one per so many rows.

    Rows are counted in 65,536 groups of keys, and by key only in groups that may hold one.
    """
    keys = df.filter(F.col(key).isNotNull()).select(F.col(key).alias("_key"))
    group = F.pmod(F.xxhash64("_key"), F.lit(1 << 16))
    groups = keys.groupBy(group.alias("_group")).count().filter(F.col("count") > CROWD).collect()
    if not groups:
        return []
    suspects = keys.filter(group.isin([g["_group"] for g in groups]))
    return [r["_key"] for r in suspects.groupBy("_key").count().filter(F.col("count") > CROWD).collect()]


def gathered(df: DataFrame, key: str, keys: list[str], order: list[Column]) -> DataFrame:
    """Rows with the same ``key`` brought together, for windows that begin with the first row per ``keys``.

    The rows are shuffled unsorted: sorting them before as well, to thin out repeats, takes
    more memory than a task has once its part of the input is large. Only crowded keys are
    thinned out first, so that none of them burdens a single task.
    """
    crowded = crowded_keys(df, key)
    if crowded:
        many = F.coalesce(F.col(key).isin(crowded), F.lit(False))
        df = df.filter(~many).unionByName(first_per_key(df.filter(many), keys, order))
    return df.repartition(key)


def _asc_nulls_last(names: list[str]) -> list[Column]:
    return [F.col(n).asc_nulls_last() for n in names]


# ---------------------------------------------------------------- stores


def type_stores(raw: DataFrame) -> DataFrame:
    """Raw store rows with opening year and floor area as int; text untouched."""
    return raw.select(*STORE_COLUMNS).withColumns(
        {
            "opening_year": parse_int("opening_year"),
            "floor_area_m2": parse_int("floor_area_m2"),
        }
    )


def store_order() -> list[Column]:
    return _asc_nulls_last(STORE_COLUMNS[1:])


def clean_stores(raw: DataFrame, at: _dt.datetime | None = None) -> DataFrame:
    """Silver stores: keyed, typed, one row per ``store_id``, stamped."""
    typed = type_stores(raw).filter(F.col("store_id").isNotNull())
    return first_per_key(typed, ["store_id"], store_order()).withColumn(
        "ingested_at", ingest_stamp(at)
    )


# -------------------------------------------------------------- products


def type_products(raw: DataFrame) -> DataFrame:
    """Raw product rows with price, label flag and weight typed."""
    return raw.select(*PRODUCT_COLUMNS).withColumns(
        {
            "price_eur": parse_double("price_eur"),
            "is_private_label": parse_bool("is_private_label"),
            "weight_gram": parse_int("weight_gram"),
        }
    )


def product_order() -> list[Column]:
    return _asc_nulls_last(PRODUCT_COLUMNS[1:])


def clean_products(raw: DataFrame, at: _dt.datetime | None = None) -> DataFrame:
    """Silver products: keyed, typed, one row per ``product_id``, stamped."""
    typed = type_products(raw).filter(F.col("product_id").isNotNull())
    return first_per_key(typed, ["product_id"], product_order()).withColumn(
        "ingested_at", ingest_stamp(at)
    )


# ----------------------------------------------------------------- sales


def type_sales(raw: DataFrame) -> DataFrame:
    """Raw till rows typed: ISO date, int quantity, finite double amounts.

    ``file_id`` and ``received_at`` are kept for version choice.
    """
    return raw.select(*RAW_SALES_COLUMNS).withColumns(
        {
            "order_date": parse_iso_date("order_date"),
            "quantity": parse_int("quantity"),
            "unit_price_eur": parse_double("unit_price_eur"),
            "discount_pct": parse_double("discount_pct"),
            "revenue_eur": parse_double("revenue_eur"),
        }
    )


def sale_version_order() -> list[Column]:
    """Latest received first; ties by the other columns ascending, NULLs last."""
    return [F.col("received_at").desc_nulls_last()] + _asc_nulls_last(
        [*SALE_VALUE_COLUMNS, "file_id"]
    )


def valid_revenue(c: Column | str = "revenue_eur") -> Column:
    """Revenue that is a finite number of at least zero (NULL fails)."""
    c = F.col(c) if isinstance(c, str) else c
    return F.coalesce(c >= 0, F.lit(False))


def latest_sale_versions(raw: DataFrame) -> DataFrame:
    """Typed keyed till rows, one per transaction: the version that counts.

    Transaction ids begin alike, so sorting by them compares long texts; their hashes
    tell nearly all of them apart at once.
    """
    typed = type_sales(raw).filter(F.col("transaction_id").isNotNull())
    return first_per_key(typed, [F.xxhash64("transaction_id"), "transaction_id"], sale_version_order())


def finish_sales(versions: DataFrame, at: _dt.datetime | None = None) -> DataFrame:
    """Drops invalid revenue, derives year and month, stamps; silver columns."""
    return (
        versions.filter(valid_revenue())
        .withColumns(
            {
                "year": F.year("order_date"),
                "month": F.month("order_date"),
                "ingested_at": ingest_stamp(at),
            }
        )
        .select(*SALES_COLUMNS)
    )


def clean_sales(raw: DataFrame, at: _dt.datetime | None = None) -> DataFrame:
    """Silver sales.

    Order of rules: type, drop NULL keys, keep the latest version of each
    transaction, and only then drop it when its revenue is invalid, so a bad
    latest version removes the transaction.
    """
    return finish_sales(latest_sale_versions(raw), at)


COPIES = "_copies"
CHUNK = "_chunk"


def repeat_rows(df: DataFrame, count_col: str, chunk_rows: int = 100_000) -> DataFrame:
    """Each row repeated ``count_col`` times, the repeats spread over tasks.

    A row standing for millions of identical copies is first cut into
    chunks of at most ``chunk_rows`` repeats; the chunks are hash-spread
    over the shuffle partitions and only then expanded, so no single task
    regenerates a hot group of copies on its own.
    """
    n = F.col(count_col)
    chunks = df.filter(n > 0).withColumn(
        CHUNK, F.explode(F.sequence(F.lit(0), F.floor((n - 1) / chunk_rows).cast("int")))
    )
    sized = chunks.withColumn(
        "_size", F.least(n - F.col(CHUNK) * chunk_rows, F.lit(chunk_rows)).cast("int")
    )
    spread = sized.repartition(F.xxhash64(*[F.col(c) for c in sized.columns]))
    return spread.withColumn(
        "_one", F.explode(F.array_repeat(F.lit(1), F.col("_size")))
    ).drop("_one", "_size", CHUNK, count_col)


TYPED = {
    "order_date": parse_iso_date,
    "quantity": parse_int,
    "unit_price_eur": parse_double,
    "discount_pct": parse_double,
    "revenue_eur": parse_double,
}


def _typed_beside(rows: DataFrame) -> DataFrame:
    """Raw till rows with their typed values beside the received text, as ``_t_<column>``."""
    return rows.withColumns({f"_t_{c}": parse(c) for c, parse in TYPED.items()})


def _raw_version_order() -> list[Column]:
    """``sale_version_order`` for such rows; the received text decides between equal values."""
    names = [f"_t_{c}" if c in TYPED else c for c in [*SALE_VALUE_COLUMNS, "file_id"]]
    return [F.col("received_at").desc_nulls_last()] + _asc_nulls_last([*names, *TYPED])


def sales_rejections(raw: DataFrame) -> DataFrame:
    """Every raw till row that does not become a silver row, with its reason.

    Input columns are returned unchanged; ``reason`` is ``null_key``,
    ``duplicate`` (another version of the id survived) or
    ``invalid_revenue`` (the survivor's revenue is NULL or negative).
    Repeated input rows give repeated output rows.

    The rows are shuffled once, by transaction, and ranked there. Ids with very
    many rows are judged apart, so that none of them burdens a single task.
    """
    raw = raw.select(*RAW_SALES_COLUMNS)
    keyless = raw.filter(F.col("transaction_id").isNull()).withColumn("reason", F.lit("null_key"))
    keyed = raw.filter(F.col("transaction_id").isNotNull())
    crowded = crowded_keys(raw, "transaction_id")
    if not crowded:
        return keyless.unionByName(_ranked_rejections(keyed))
    many = F.col("transaction_id").isin(crowded)
    usual = keyless.unionByName(_ranked_rejections(keyed.filter(~many)))
    return usual.unionByName(_crowded_rejections(keyed.filter(many)))


def _ranked_rejections(keyed: DataFrame) -> DataFrame:
    """Rejected rows of ids whose rows fit into one task."""
    typed = _typed_beside(keyed.repartition("transaction_id"))
    ranked = rank_versions(typed, ["transaction_id"], _raw_version_order())
    reason = F.when(F.col(RANK) > 1, "duplicate").when(~valid_revenue("_t_revenue_eur"), "invalid_revenue")
    return ranked.select(*RAW_SALES_COLUMNS, reason.alias("reason")).filter(F.col("reason").isNotNull())


def _crowded_rejections(keyed: DataFrame) -> DataFrame:
    """Rejected rows of ids that have very many.

    Exact copies are first counted with a partial aggregation, so a group
    of copies of any size becomes one row before the shuffle. The version
    that survives is chosen among those distinct rows, and the copies are
    regenerated at the end, chunked across tasks.
    """
    typed = _typed_beside(keyed.groupBy(*RAW_SALES_COLUMNS).agg(F.count(F.lit(1)).alias(COPIES)))
    # The survivor per id comes from a top-1 window (limited per task before
    # the shuffle), and is matched back on all columns, NULL equal to NULL, so
    # an id with very many versions is spread by the join keys.
    picked = first_per_key(typed, ["transaction_id"], _raw_version_order()).select(
        *[F.col(c).alias(f"_s_{c}") for c in RAW_SALES_COLUMNS], F.lit(True).alias("_survivor")
    )
    matched = typed.join(
        picked,
        [typed[c].eqNullSafe(picked[f"_s_{c}"]) for c in RAW_SALES_COLUMNS],
        "left",
    )
    survivor = F.coalesce(F.col("_survivor"), F.lit(False))

    def rejected(reason: str, copies: Column) -> Column:
        return F.struct(F.lit(reason).alias("reason"), copies.cast("long").alias("_rejected"))

    invalid = survivor & ~valid_revenue("_t_revenue_eur")
    reasons = F.array(
        rejected("duplicate", F.col(COPIES) - survivor.cast("int")),
        rejected("invalid_revenue", invalid.cast("int")),
    )
    found = matched.select(*RAW_SALES_COLUMNS, F.inline(reasons))
    return repeat_rows(found, "_rejected").select(*RAW_SALES_COLUMNS, "reason")


def _stacked(df: DataFrame, table: str, measures: dict[str, Column]) -> DataFrame:
    """One global aggregate, returned as (table_name, reason, rows) rows."""
    totals = df.agg(*[m.alias(r) for r, m in measures.items()])
    pairs = ", ".join(f"'{r}', {r}" for r in measures)
    return totals.selectExpr(
        f"'{table}' AS table_name", f"stack({len(measures)}, {pairs}) AS (reason, rows)"
    )


def _table_losses(
    table: str, typed: DataFrame, survivors: DataFrame, key: str, invalid: Column | None
) -> DataFrame:
    """Rows removed per reason for one table, zeros included.

    Duplicates are keyed rows minus surviving rows, so no extra window or
    join is needed: the raw and survivor aggregates are added up by reason.
    """
    keyless = F.col(key).isNull()
    raw_part = _stacked(
        typed,
        table,
        {"null_key": F.count_if(keyless), "duplicate_key": F.count_if(~keyless)},
    )
    survivor_measures = {"duplicate_key": -F.count(F.lit(1))}
    if invalid is not None:
        survivor_measures["invalid_revenue"] = F.count_if(invalid)
    kept_part = _stacked(survivors, table, survivor_measures)
    return (
        raw_part.unionByName(kept_part)
        .groupBy("table_name", "reason")
        .agg(F.sum("rows").cast("long").alias("rows"))
    )


def cleaning_losses(
    raw_stores: DataFrame, raw_products: DataFrame, raw_transactions: DataFrame
) -> DataFrame:
    """Rows each cleaning rule removes, per table and reason.

    Rules apply in order: NULL key, then duplicates, then (sales only)
    invalid revenue; per table the counts add up to the rows removed.
    """
    stores = _table_losses(
        "stores",
        raw_stores,
        clean_stores(raw_stores),
        "store_id",
        None,
    )
    products = _table_losses(
        "products",
        raw_products,
        clean_products(raw_products),
        "product_id",
        None,
    )
    sales = _table_losses(
        "sales",
        raw_transactions,
        latest_sale_versions(raw_transactions),
        "transaction_id",
        ~valid_revenue(),
    )
    return stores.unionByName(products).unionByName(sales)


def _repaired(sales: DataFrame, key: str, master: DataFrame) -> DataFrame:
    """Adds ``_<key>``: the master's id that the sale's id means, or the id as it is."""
    ids = master.select(F.col(key).alias("_id"), normalize_label(key).alias("_folded"))
    alone = ids.groupBy("_folded").agg(F.min("_id").alias("_meant"), F.count("*").alias("_n")).filter("_n = 1").drop("_n")
    # Where the sale's own spelling is an id of the master, its folded spelling may mean another.
    known = ids.select("_id", F.lit(True).alias("_exact"))
    joined = sales.join(known, sales[key] == known["_id"], "left").join(alone, normalize_label(key) == alone["_folded"], "left")
    fixed = F.when(F.col("_exact"), F.col(key)).otherwise(F.coalesce("_meant", key))
    return joined.withColumn(f"_{key}", fixed).drop("_id", "_exact", "_folded", "_meant")


def repair_sale_ids(sales: DataFrame, stores: DataFrame, products: DataFrame) -> DataFrame:
    """Sales with misspelt store and product ids replaced; the received ones stay beside them.

    An id is misspelt if the master lacks it, but has exactly one that is equal without
    case and outer white space. No sale is added or lost.
    """
    fixed = _repaired(_repaired(sales, "store_id", stores), "product_id", products)
    return fixed.withColumnsRenamed(
        {"store_id": "received_store_id", "product_id": "received_product_id", "_store_id": "store_id", "_product_id": "product_id"}
    )
