"""App orders landed as JSON lines.

Each payload is parsed once into Spark's VARIANT type with
``try_parse_json`` (NULL for text that is not valid JSON), and fields are
read from it by path with their JSON type checked, so a quoted number is
not mistaken for a number where only numbers are accepted. Escaped and raw
Unicode decode to the same text. Everything stays in the JVM; no Python
runs per row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.parse import parse_iso_date


_INTEGER_TYPES = ("BIGINT", "INT", "SMALLINT", "TINYINT")
_INT_MIN, _INT_MAX = -(2**31), 2**31 - 1


def _field(v: Column, path: str) -> Column:
    return F.try_variant_get(v, path, "variant")


def _json_type(v: Column, path: str) -> Column:
    """JSON type of a field: BIGINT, DECIMAL(p,s), DOUBLE, STRING, VOID (null)..."""
    return F.schema_of_variant(_field(v, path))


def _text(v: Column, path: str) -> Column:
    return F.try_variant_get(v, path, "string")


def _number(v: Column, path: str) -> Column:
    """A JSON number as double; strings, booleans and objects give NULL."""
    kind = _json_type(v, path)
    is_number = kind.isin(*_INTEGER_TYPES, "DOUBLE", "FLOAT") | kind.startswith("DECIMAL")
    return F.when(is_number, F.try_variant_get(v, path, "double"))


def _integer(v: Column, path: str) -> Column:
    """A JSON integer, or a string holding only an integer, as int."""
    kind = _json_type(v, path)
    as_long = (
        F.when(kind.isin(*_INTEGER_TYPES), F.try_variant_get(v, path, "long"))
        .when(
            (kind == "STRING") & _text(v, path).rlike(r"^[+-]?\d+$"),
            _text(v, path).try_cast("long"),
        )
    )
    return F.when(as_long.between(_INT_MIN, _INT_MAX), as_long.cast("int"))


def with_payload(raw: DataFrame) -> DataFrame:
    """Adds the parsed payload ``_v``; NULL unless it is a JSON object.

    An object may name a field twice; the last value counts.
    """
    raw.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    v = F.try_parse_json("payload")
    return raw.withColumn(
        "_v", F.when(F.schema_of_variant(v).startswith("OBJECT"), v)
    )


def parse_app_orders(raw: DataFrame) -> DataFrame:
    """Typed, sales-shaped rows of the well-formed app order lines."""
    v = F.col("_v")
    parsed = with_payload(raw).filter(v.isNotNull())
    return parsed.select(
        F.col("file_id").cast("long"),
        F.col("line_no").cast("int"),
        _text(v, "$.transaction_id").alias("transaction_id"),
        parse_iso_date(
            F.when(_json_type(v, "$.order_date") == "STRING", _text(v, "$.order_date"))
        ).alias("order_date"),
        _text(v, "$.store_id").alias("store_id"),
        _text(v, "$.product_id").alias("product_id"),
        _integer(v, "$.quantity").alias("quantity"),
        _number(v, "$.unit_price_eur").alias("unit_price_eur"),
        _number(v, "$.discount_pct").alias("discount_pct"),
        _number(v, "$.revenue_eur").alias("revenue_eur"),
        _text(v, "$.payment_method").alias("payment_method"),
        _text(v, "$.device.os").alias("device_os"),
        _text(v, "$.device.app_version").alias("app_version"),
    )


def malformed_app_orders(raw: DataFrame) -> DataFrame:
    """Lines whose payload is not a valid JSON object, kept for follow-up."""
    return with_payload(raw).filter(F.col("_v").isNull()).select("file_id", "line_no", "payload")
