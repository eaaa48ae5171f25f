"""One mistyped amount must not stop a report, nor change the figures of other groups."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tillhouse.functions.money import cents, mean_cents_half_up
from tillhouse.operators import cleaning
from tillhouse.plans import jobs


@pytest.fixture
def mistyped(spark, odd_folder):
    """Till rows with one more sale, of 1e17 euros, made up for the test; and the masters."""
    inputs = jobs.CleanInputs(spark, odd_folder)
    rows = inputs.landing.transactions
    values = {"transaction_id": "TXHUGE", "store_id": "STHUGE", "product_id": "PRHUGE", "order_date": "2024-06-01", "revenue_eur": "1e17"}
    one = rows.limit(1).withColumns({name: F.lit(value) for name, value in values.items()})
    return rows, one, inputs


def test_means_round_half_up_at_every_size(spark):
    totals = [0, 1, 3, 5, -5, 10**9 + 1, 2**51 + 1, 2**51 - 1]
    rows = [(float(t), n) for t in totals for n in (1, 2, 3, 7, 10**6)]
    frame = spark.createDataFrame(rows + [(5.0, 0), (5.0, None), (None, 2)], "t double, n long")
    for r in frame.select("t", "n", mean_cents_half_up("t", "n").alias("mean")).collect():
        if r.t is None or not r.n:
            assert r.mean is None
        else:
            size = (2 * abs(int(r.t)) + r.n) // (2 * r.n)
            assert r.mean == (-size if r.t < 0 else size)
    assert frame.select(cents(F.lit(1e300))).first()[0] == 1e302
