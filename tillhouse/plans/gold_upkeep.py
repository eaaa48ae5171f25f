"""The four gold marts kept current load by load, from the sales that each load changes.

A load is a set of till rows: those received in one month. Its latest version of each
transaction is compared with the one that counted before: the old sale is taken back, and
the new one added, in the sums per store, product and month that the marts are made of.
Sales that a load doesn't touch are not summed again. A run that takes in several loads
finds the changes of all of them in one shuffle by transaction.

A run writes its versions, and each load its sums and marts, into folders of their own.
Each load is then recorded. What a stopped run left unrecorded isn't read again.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillhouse.functions.money import cents, cents_to_eur
from tillhouse.operators import cleaning, marts
from tillhouse.operators.marts import CENTS, COUNT, UNITS
from tillhouse.plans.version_log import Record, VersionLog
from tillhouse.session import run_timestamp, run_together
from tillhouse.sources.files import stored

KEY = "transaction_id"
SIGN = "_sign"
#: The month that a version was received in. Of two versions, that of the later month counts.
LOAD = "_load"
#: The version that a load replaced.
BEFORE = "_before"
#: What the marts need of a sale.
SALE = ["store_id", "product_id", "order_date", "quantity", "revenue_eur"]
#: How many of the summed sales have a quantity: without any, the units are NULL.
FILLED = "_filled"
MEASURES = [CENTS, COUNT, UNITS, FILLED]

#: What sales are summed by.
TOTALS = {"store": ["store_id"], "product": ["product_id"], "month": ["year", "month"]}
#: Each mart's key, and the sums that it is made of.
MARTS = {
    "revenue_by_store": (["store_id"], "store"),
    "revenue_by_category": (["category"], "product"),
    "revenue_by_month": (["year", "month"], "month"),
    "revenue_by_product": (["product_id"], "product"),
}
REPORT = (
    "load_month date, mart_name string, rows_added bigint, rows_changed bigint, rows_removed bigint, "
    "total_revenue_eur double"
)


def signed_sums(changes: DataFrame, keys: list[str]) -> DataFrame:
    """Measures of added sales (``_sign`` 1) less those of removed ones (-1), per key.

    Cents are decimals here, so that taking back a huge amount leaves the other sales' exact sum.
    """
    sign, quantity = F.col(SIGN), F.col("quantity").cast("long")
    return changes.groupBy(*keys).agg(
        F.sum((sign * cents("revenue_eur")).cast("decimal(38,0)")).alias(CENTS),
        F.sum(sign).alias(COUNT),
        F.sum(sign * F.coalesce(quantity, F.lit(0))).alias(UNITS),
        F.sum(sign * F.isnotnull(quantity).cast("long")).alias(FILLED),
    )


def compare_marts(before: DataFrame | None, after: DataFrame, keys: list[str]) -> tuple[int, int, int]:
    """(added, changed, removed) rows between two states of a mart; NULL keys equal each other."""
    others = [c for c in after.columns if c not in keys]

    def packed(mart: DataFrame, name: str) -> DataFrame:
        return mart.select(F.struct(*keys).alias("key"), F.struct(*others).alias(name))

    new = packed(after, "new")
    if before is None:
        return after.count(), 0, 0
    old = packed(before, "old")
    both = old.join(new, old["key"].eqNullSafe(new["key"]), "full")
    added, removed = F.col("old").isNull(), F.col("new").isNull()
    changed = ~added & ~removed & ~F.col("old").eqNullSafe(F.col("new"))
    return tuple(both.agg(F.count_if(added), F.count_if(changed), F.count_if(removed)).first())


class GoldUpkeep:
    """The gold marts below ``root``, and what is needed to bring them up to date."""

    def __init__(self, spark: SparkSession, root: str, stores: DataFrame, products: DataFrame):
        self.spark = spark
        self.root = root.rstrip("/")
        self.log = VersionLog(spark, f"{self.root}/state/loads", KEY, cleaning.sale_version_order())
        self.builders: dict[str, Callable[[DataFrame], DataFrame]] = {
            "revenue_by_store": lambda sums: marts.store_mart(sums, stores),
            "revenue_by_category": lambda sums: marts.category_mart(sums, products),
            "revenue_by_month": marts.month_mart,
            "revenue_by_product": lambda sums: marts.product_mart(sums, products),
        }

    def mart(self, name: str, load: int | None = None) -> DataFrame | None:
        """A mart as of a recorded load, by default the last; None before the first."""
        if load is None:
            last = self.log.last()
            load = -1 if last is None else last.batch
        return None if load < 0 else self.spark.read.parquet(self._folder("gold", name, load))

    def _folder(self, kind: str, name: str, load: int) -> str:
        return f"{self.root}/{kind}/{name}/load={load}"

    def known(self) -> DataFrame | None:
        """The versions of all recorded loads; None before the first."""
        log = self.log.records()
        if log is None:
            return None
        runs = log.groupBy("base").agg(F.max("closed_through").alias("through")).collect()
        parts = [self.log.batch(r.base).filter(F.col(LOAD) <= F.lit(r.through)) for r in runs]
        return reduce(DataFrame.unionByName, parts).drop(BEFORE)

    def changes(self, rows: DataFrame, first: int, months: list[_dt.date]) -> dict[str, DataFrame]:
        """What the loads of ``months`` change in each of the sums, by load.

        ``first`` is the number of the first of these loads; rows without an arrival time are its.
        """
        load = F.coalesce(F.trunc(F.to_date("received_at"), "month"), F.lit(months[0]))
        versions = cleaning.type_sales(rows).filter(F.col(KEY).isNotNull()).withColumn(LOAD, load)
        known = self.known()
        if known is not None:
            versions = versions.unionByName(known, allowMissingColumns=True)
        keys = [KEY, LOAD]
        latest = cleaning.first_per_key(
            cleaning.gathered(versions, KEY, keys, self.log.order), keys, self.log.order
        ).select(*keys, *SALE)
        before = F.lag(F.struct(*SALE)).over(Window.partitionBy(KEY).orderBy(LOAD))
        new = self.log.write(first, latest.withColumn(BEFORE, before).filter(F.col(LOAD) >= F.lit(months[0])))

        def signed(sign: int, of: str = "") -> Column:
            return F.struct(F.lit(sign).cast("long").alias(SIGN), *[F.col(of + c).alias(c) for c in SALE])

        # Without a version before, that one's revenue is NULL, and so not valid.
        sales = new.select(LOAD, F.inline(F.array(signed(1), signed(-1, f"{BEFORE}.")))).filter(cleaning.valid_revenue())
        dated = sales.withColumns({"year": F.year("order_date"), "month": F.month("order_date")})
        return run_together(
            {
                name: (lambda name=name, by=by: stored(signed_sums(dated, [LOAD, *by]), f"gold-changes-{name}"))
                for name, by in TOTALS.items()
            }
        )

    def apply(self, rows: DataFrame, months: list[_dt.date]) -> list[tuple]:
        """Takes in the rows received in the next ``months``, a load each; see ``apply_load``."""
        last = self.log.last()
        first = 0 if last is None else last.batch + 1
        changes = self.changes(rows, first, months)
        return [row for i, month in enumerate(months) for row in self.apply_load(changes, first, first + i, month)]

    def apply_load(self, changes: dict[str, DataFrame], first: int, load: int, month: _dt.date) -> list[tuple]:
        """Writes the marts as of a load, and tells how the rows of each changed."""

        def add_up(name: str) -> None:
            parts = changes[name].filter(F.col(LOAD) == F.lit(month)).select(*TOTALS[name], *MEASURES)
            if load:
                parts = parts.unionByName(self.spark.read.parquet(self._folder("state/sums", name, load - 1)))
            sums = parts.groupBy(*TOTALS[name]).agg(*[F.sum(m).alias(m) for m in MEASURES])
            sums.filter(F.col(COUNT) > 0).write.mode("overwrite").parquet(self._folder("state/sums", name, load))

        run_together({name: (lambda name=name: add_up(name)) for name in TOTALS})

        def rebuild(name: str) -> tuple:
            keys, of = MARTS[name]
            sums = self.spark.read.parquet(self._folder("state/sums", of, load))
            units = F.when(F.col(FILLED) > 0, F.col(UNITS))
            self.builders[name](sums.withColumn(UNITS, units)).write.mode("overwrite").parquet(self._folder("gold", name, load))
            counts = compare_marts(self.mart(name, load - 1), self.mart(name, load), keys)
            return (month, name, *counts, total)

        # Every sale is in each of the sums, so the marts have one total.
        months = self.spark.read.parquet(self._folder("state/sums", "month", load))
        total = months.agg(F.coalesce(cents_to_eur(F.sum(CENTS)), F.lit(0.0))).first()[0]
        report = run_together({name: (lambda name=name: rebuild(name)) for name in MARTS})
        # Its versions are in the folder of the run's first load.
        self.log.record(Record(load, base=first, closed_through=month), run_timestamp())
        return list(report.values())


def refresh_gold_incrementally(
    transactions: DataFrame, upkeep: GoldUpkeep, max_loads: int | None = None
) -> DataFrame:
    """Loads till rows month by month of their arrival, and reports each mart's changes.

    Months up to the last recorded one are not loaded again, so a run that was stopped
    (or limited by ``max_loads``) is resumed. Rows without an arrival time count as the
    oldest and come with the first month.
    """
    month = F.trunc(F.to_date("received_at"), "month")
    months = [r[0] for r in transactions.select(month.alias("m")).distinct().orderBy("m").collect() if r[0]]
    last = upkeep.log.last()
    months = (months if last is None else [m for m in months if m > last.closed_through])[:max_loads]
    if not months:
        return upkeep.spark.createDataFrame([], REPORT)
    # A range of the column itself, so that files of other months are not read.
    start, stop = F.lit(months[0]).cast("timestamp_ntz"), F.add_months(F.lit(months[-1]), 1).cast("timestamp_ntz")
    wanted = (F.col("received_at") >= start) & (F.col("received_at") < stop)
    if last is None:
        wanted |= F.col("received_at").isNull()
    return upkeep.spark.createDataFrame(upkeep.apply(transactions.filter(wanted), months), REPORT)
