"""Column functions, generators and small operators on hand-made rows."""

from __future__ import annotations

from pyspark.sql import functions as F

from tillhouse.functions import parse_bool, parse_double, parse_int, parse_iso_date
from tillhouse.operators import synthetic


def test_parsers(spark):
    values = [" 3.7 ", "1.200", "n/a", "", None, "99999999999", "1e3", "-2.9", "NaN", "1d",
              "2,49", "1e400", "0x1p3", "Infinity", "\t7\n", "1 2", "+.5"]
    rows = spark.createDataFrame([(v,) for v in values], "s string").select(
        "s", parse_int("s").alias("i"), parse_double("s").alias("d")
    ).collect()
    got = {r.s: (r.i, r.d) for r in rows}
    assert got[" 3.7 "] == (3, 3.7) and got["1.200"] == (1, 1.2) and got["-2.9"] == (-2, -2.9)
    assert got["1e3"] == (1000, 1000.0) and got["\t7\n"] == (7, 7.0) and got["+.5"] == (0, 0.5)
    assert got["99999999999"] == (None, 99999999999.0)
    for bad in ("n/a", "", None, "NaN", "1d", "2,49", "0x1p3", "Infinity", "1 2"):
        assert got[bad] == (None, None), bad
    assert got["1e400"] == (None, None)


def test_flags_and_dates(spark):
    rows = spark.createDataFrame(
        [(" YES ", "2024-02-29"), ("f", "2024-02-30"), ("maybe", "05-03-2024"), ("1", "2024-1-5")],
        "f string, d string",
    ).select(parse_bool("f").alias("b"), parse_iso_date("d").alias("d")).collect()
    assert [r.b for r in rows] == [True, False, None, True]
    assert [str(r.d) if r.d else None for r in rows] == ["2024-02-29", None, None, None]


def test_dense_index_is_gapless_and_in_key_order(spark):
    keys = spark.range(5000).select(F.format_string("K%05d", (F.col("id") * 7919) % 5000).alias("k"))
    indexed = synthetic.dense_index(keys.repartition(13), "k", partitions=6).collect()
    pairs = sorted((r._idx, r.k) for r in indexed)
    assert [p[0] for p in pairs] == list(range(5000))
    assert [p[1] for p in pairs] == sorted(p[1] for p in pairs)

