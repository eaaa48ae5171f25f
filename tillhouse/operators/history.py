"""Silver sales at other moments or from other files than now."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.operators import cleaning

VALUES = [c for c in cleaning.SALES_COLUMNS if c not in ("transaction_id", "ingested_at")]


def _values() -> Column:
    return F.struct(*VALUES)


def sales_version_history(raw: DataFrame) -> DataFrame:
    """Every state of every sale, with the period [valid_from, valid_to) in which it held.

    A later arrival always takes over, so a transaction is first reduced to the version
    that counts at each moment of arrival. Moments that change nothing are then left
    out. A sale has no row while its version is invalid. ``valid_to`` is NULL for the
    states that still hold. All of it happens where a transaction's rows were brought together.
    """
    keyed = cleaning.type_sales(raw).filter(F.col("transaction_id").isNotNull())
    moment, order = ["transaction_id", "received_at"], cleaning.sale_version_order()
    together = cleaning.gathered(keyed, "transaction_id", moment, order)
    moments = cleaning.first_per_key(together, moment, order).withColumns({"year": F.year("order_date"), "month": F.month("order_date")})
    in_time = Window.partitionBy("transaction_id").orderBy("received_at")
    state = F.when(cleaning.valid_revenue(), _values())
    changes = (
        moments.select("transaction_id", "received_at", state.alias("state"))
        .withColumn("_before", F.lag("state").over(in_time))
        .filter(~F.col("state").eqNullSafe(F.col("_before")))
    )
    return (
        changes.withColumn("valid_to", F.lead("received_at").over(in_time))
        .filter(F.col("state").isNotNull())
        .select("transaction_id", "state.*", F.col("received_at").alias("valid_from"), "valid_to")
    )


def versions_around_withdrawal(raw: DataFrame, withdrawn: DataFrame) -> DataFrame:
    """The typed till rows that count over all files (``before``), or without ``withdrawn`` ones (``after``).

    ``withdrawn`` holds file_ids. Both choices are made in one pass over a transaction's
    rows, so only transactions that lose the row that counted have two rows here.
    """
    files = F.broadcast(withdrawn.select("file_id", F.lit(True).alias("_gone")).distinct())
    typed = cleaning.type_sales(raw).filter(F.col("transaction_id").isNotNull())
    marked = typed.join(files, "file_id", "left").withColumn("_gone", F.coalesce("_gone", F.lit(False)))
    order = cleaning.sale_version_order()
    together = cleaning.gathered(marked, "transaction_id", ["transaction_id", "_gone"], order)
    latest_first = Window.partitionBy("transaction_id").orderBy(*order)
    left = F.count_if(~F.col("_gone")).over(latest_first.rowsBetween(Window.unboundedPreceding, 0))
    chosen = together.withColumns(
        {"before": F.row_number().over(latest_first) == 1, "after": ~F.col("_gone") & (left == 1)}
    )
    return chosen.filter("before OR after").drop("_gone")


def changed_sales(before: DataFrame, after: DataFrame) -> DataFrame:
    """Transactions whose silver row differs: removed, restored or replaced, with both revenues."""
    old = before.select("transaction_id", _values().alias("old"))
    new = after.select("transaction_id", _values().alias("new"))
    change = (
        F.when(F.col("new").isNull(), "removed").when(F.col("old").isNull(), "restored").otherwise("replaced")
    )
    return (
        old.join(new, "transaction_id", "full_outer")
        .filter(~F.col("old").eqNullSafe(F.col("new")))
        .select(
            "transaction_id",
            change.alias("change"),
            F.col("old.revenue_eur").alias("revenue_before_eur"),
            F.col("new.revenue_eur").alias("revenue_after_eur"),
        )
    )
