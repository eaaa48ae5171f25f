"""Product sets, duplicate products, inspection samples, anonymous exports and forecast accuracy."""

from __future__ import annotations

import datetime as dt
import itertools
import random
from collections import Counter
from fractions import Fraction

import numpy as np
import pytest
from pyspark.sql import functions as F

from tillhouse.operators import anonymity, baskets, baskets_sql, duplicates, duplicates_sql, inspection
from tillhouse.plans import jobs
from tests.oracle import assert_same_rows


@pytest.mark.parametrize("which", ["small_folder", "odd_folder"])
@pytest.mark.parametrize(
    "job,sql",
    [
        (jobs.frequent_product_sets_job, baskets_sql.FREQUENT_PRODUCT_SETS_SQL),
        (jobs.duplicate_product_candidates_job, duplicates_sql.DUPLICATE_PRODUCT_CANDIDATES_SQL),
    ],
    ids=["baskets", "duplicates"],
)
def test_job_matches_reference_sql(spark, request, which, job, sql):
    folder = request.getfixturevalue(which)
    assert_same_rows(job(spark, folder), folder, sql)


def product_sets(spark, lines, parts, support):
    lineitem = spark.createDataFrame(lines, "l_orderkey long, l_partkey long")
    part = spark.createDataFrame(parts, "p_partkey long, p_name string")
    found = baskets.frequent_product_sets(lineitem, part, support).collect()
    return {tuple(r.products): (r.basket_count, r.support, r.lift) for r in found}


def test_product_sets_equal_plain_counting(spark):
    rng = random.Random(3)
    parts = [(i, None if i == 9 else f"p{i % 6}") for i in range(10)]
    lines = [(o, rng.choice([0, 1, 2, 6, 7, rng.randrange(12), None])) for o in range(40) for _ in range(rng.randrange(7))]
    names = dict(parts)
    orders = {o: {names[p] for x, p in lines if x == o and names.get(p)} for o, _ in lines}
    orders = [s for s in orders.values() if s]
    counts = Counter(c for s in orders for k in range(1, 7) for c in itertools.combinations(sorted(s), k))
    for support in (0.0, 0.1, 0.25):
        got = product_sets(spark, lines + lines[:9], parts, support)
        least = max(2, Fraction(str(support)) * len(orders))
        assert set(got) == {c for c, n in counts.items() if len(c) > 1 and n >= least} != set()
        for products, (n, share, lift) in got.items():
            assert n == counts[products] and share == n / len(orders)
            single = np.prod([counts[(p,)] / len(orders) for p in products])
            assert lift == pytest.approx(share / single)
    assert product_sets(spark, [], parts, 0.1) == {}


def test_equal_baskets_are_grown_as_one(spark):
    whole = spark.createDataFrame([(0, [1, 2, 3], 1)] * 50 + [(0, [4], 1)], "set long, rest array<long>, n long")
    rests = baskets._merged(baskets._grown(whole).withColumn("set", F.col("item"))).collect()
    assert sorted((r.set, r.rest, r.n) for r in rests) == [(1, [2, 3], 50), (2, [3], 50)]


def test_similar_names_equal_comparing_all(spark):
    rng = random.Random(5)
    names = ["", " ", "a", "A ", "ab", "é𝄞x", "É𝄞X", None, None, "Melk halfvol", "melk  Halfvol", "x" * 3000]
    for _ in range(60):
        word = list(rng.choice(["biologische appel 500g", "verse halfvolle melk 1l"]))
        for _ in range(rng.randrange(3)):
            word[rng.randrange(len(word))] = rng.choice("abc ")
        names.append("".join(word))
    products = [(f"P{i:03}", n) for i, n in enumerate(names)]
    frame = spark.createDataFrame(products, "product_id string, product_name string")

    def pieces(name):
        name = " ".join(name.lower().split())
        return {name[i : i + 3] for i in range(max(len(name) - 2, 1))}

    for at_least in (Fraction(4, 5), Fraction(1, 2), Fraction(1)):
        expected = {}
        for (i, a), (j, b) in itertools.combinations([p for p in products if p[1] is not None], 2):
            x, y = pieces(a), pieces(b)
            if Fraction(len(x & y), len(x | y)) >= at_least:
                expected[i, j, a, b] = len(x & y) / len(x | y)
        got = duplicates.duplicate_product_candidates(frame, at_least).collect()
        assert {tuple(r)[:4]: r.similarity for r in got} == expected and len(got) == len(expected) > 3


def sales_of(spark, amounts):
    rows = [(f"T{i}", f"S{i % 3}", dt.date(2024, 1, 1), a) for i, a in enumerate(amounts)]
    return spark.createDataFrame(rows, "transaction_id string, store_id string, order_date date, revenue_eur double")


def test_inspection_sample_favours_large_sales_and_estimates_revenue(spark):
    rng = np.random.default_rng(1)
    amounts = [*np.round(rng.exponential(20, 2000) + 0.01, 2).tolist(), 9000.0, 0.0, None]
    sales = sales_of(spark, amounts).cache()
    estimates = []
    for seed in range(25):
        rows = inspection.sales_inspection_sample(sales, 100, seed).collect()
        if seed == 0:
            again = inspection.sales_inspection_sample(sales.orderBy("revenue_eur").repartition(5), 100, seed)
            assert sorted(again.collect()) == sorted(rows)
        threshold = min(r.weight_eur for r in rows)
        drawn = {r.transaction_id for r in rows}
        assert len(drawn) == len(rows) == 100 and all(r.weight_eur == max(r.revenue_eur, threshold) for r in rows)
        assert all(f"T{i}" in drawn for i, a in enumerate(amounts) if a and a > threshold)
        estimates.append(sum(r.weight_eur for r in rows if r.store_id == "S1"))
    actual = sum(a for i, a in enumerate(amounts) if i % 3 == 1 and a)
    assert np.mean(estimates) == pytest.approx(actual, rel=0.1) and np.std(estimates) > 0


def test_inspection_sample_of_few_sales_is_all_of_them(spark):
    for amounts in ([], [1.0, 2.0, 0.0], [1.0, 2.0, 3.0]):
        rows = inspection.sales_inspection_sample(sales_of(spark, amounts), 3).collect()
        assert sorted(r.weight_eur for r in rows) == [a for a in amounts if a]


def test_inspection_job_estimates_all_sales(spark, odd_folder):
    rows = jobs.sales_inspection_sample_job(spark, odd_folder).collect()
    total = jobs.CleanInputs(spark, odd_folder).sales.agg(F.sum("revenue_eur")).first()[0]
    assert len(rows) == 1000 and sum(r.weight_eur for r in rows) == pytest.approx(total, rel=0.2)


def check_groups(customers, rows, k):
    """The laws of the export, for customers as (nation, band, segment)."""
    low = lambda v: float("-inf") if v is None else v
    sizes = Counter(tuple(r)[:5] for r in rows)
    assert all(n == limits[4] >= k for limits, n in sizes.items())
    assert Counter(r.market_segment for r in rows) == Counter(c[2] for c in customers)
    members = {limits: [] for limits in sizes}
    for nation, band, _ in customers:
        homes = [g for g in sizes if low(g[0]) <= low(nation) <= low(g[1]) and low(g[2]) <= low(band) <= low(g[3])]
        assert len(homes) == 1
        members[homes[0]].append((low(nation), low(band)))
    for limits, cells in members.items():
        assert len(cells) == limits[4]
        for i in (0, 1):
            values = [c[i] for c in cells]
            assert {min(values), max(values)} == {low(limits[2 * i]), low(limits[2 * i + 1])}
            assert not any(k <= sum(v <= cut for v in values) <= len(values) - k for cut in values)


def test_anonymous_groups_are_large_apart_and_final(spark):
    rng = random.Random(2)
    odd = [None, float("nan"), float("inf"), -0.5, -1000.0, 999.99, 1e6]
    rows = [(rng.choice([None, 1, 2, 2, 2, 7, 20]), rng.choice([*odd, 10 ** rng.uniform(0, 4)]), rng.choice(["A", "B", None])) for _ in range(300)]
    rows += [(2, 5.0, "A")] * 150
    schema = "c_nationkey int, c_acctbal double, c_mktsegment string"
    band = lambda v: None if v is None or not np.isfinite(v) else int(v // 1000)
    for k in (1, 10, 200, 450):
        got = anonymity.anonymous_customer_export(spark.createDataFrame(rows, schema), k).collect()
        check_groups([(n, band(v), s) for n, v, s in rows], got, k)
    assert anonymity.anonymous_customer_export(spark.createDataFrame(rows, schema), 451).count() == 0
    assert anonymity.anonymous_customer_export(spark.createDataFrame([], schema), 1).count() == 0


def test_anonymous_export_job_covers_all_customers(spark, odd_folder):
    rows = jobs.anonymous_customer_export_job(spark, odd_folder).collect()
    table = spark.read.parquet(f"{odd_folder}/customer.parquet")
    band = F.when(F.abs("c_acctbal") < float("inf"), F.floor(F.col("c_acctbal") / 1000))
    check_groups([tuple(r) for r in table.select("c_nationkey", band, "c_mktsegment").collect()], rows, 10)


def test_forecast_accuracy_job_covers_every_store(spark, odd_folder):
    rows = jobs.store_forecast_accuracy_job(spark, odd_folder).collect()
    sales = jobs.CleanInputs(spark, odd_folder).sales.filter("store_id is not null and order_date < '2025-01-01'")
    assert {r.store_id for r in rows} == {r.store_id for r in sales.select("store_id").distinct().collect()}
    assert {(r.year, r.month) for r in rows} == {(2024, 12)}
    assert all((r.forecast_revenue_eur is None) == (r.history_months == 0) for r in rows)
    actual = sales.filter("month = 12").agg(F.sum("revenue_eur")).first()[0]
    assert sum(r.actual_revenue_eur for r in rows) == pytest.approx(actual)
