"""Gold upkeep, assortment breadth, silence alerts, revenue levels and table comparison."""

from __future__ import annotations

import datetime as dt
import itertools
import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from tillhouse.operators import assortment_sql, cleaning_sql, table_copies
from tillhouse.operators.levels import level_starts
from tillhouse.plans import gold_upkeep, gold_upkeep_sql, jobs, layers
from tillhouse.session import new_run_root
from tillhouse.sources.raw import Landing
from tillhouse.streaming import silence, streaming_sql
from tests.oracle import assert_same_rows


def test_gold_upkeep_equals_a_rebuild_after_stops(spark, odd_folder):
    inputs = jobs.CleanInputs(spark, odd_folder)
    root, reports = new_run_root(spark, "test-upkeep"), []
    rows = inputs.landing.transactions.filter("received_at < '2024-04-01' or received_at >= '2024-11-01'")
    for _ in range(3):  # each run is stopped after two loads, and the next one resumes
        upkeep = gold_upkeep.GoldUpkeep(spark, root, inputs.stores, inputs.products)
        reports += gold_upkeep.refresh_gold_incrementally(rows, upkeep, max_loads=2).collect()
    assert len(reports) == 4 * len({r.load_month for r in reports}) >= 20
    received = rows.filter(F.col("received_at") < F.add_months(F.lit(max(r.load_month for r in reports)), 1))
    assert any(r.rows_changed for r in reports)
    for name in gold_upkeep.MARTS:
        got = upkeep.mart(name)
        want = layers.gold_mart(name, jobs.cleaning.clean_sales(received), inputs.stores, inputs.products)
        assert got.exceptAll(want).isEmpty() and want.exceptAll(got).isEmpty()
        assert sum(r.rows_added - r.rows_removed for r in reports if r.mart_name == name) == want.count()


def test_gold_upkeep_gathers_the_sales_of_all_loads_once(spark, odd_folder, monkeypatch):
    inputs, calls, gathered = jobs.CleanInputs(spark, odd_folder), [], gold_upkeep.cleaning.gathered
    monkeypatch.setattr(gold_upkeep.cleaning, "gathered", lambda *a: calls.append(a) or gathered(*a))
    upkeep = gold_upkeep.GoldUpkeep(spark, new_run_root(spark, "test-upkeep"), inputs.stores, inputs.products)
    report = gold_upkeep.refresh_gold_incrementally(inputs.landing.transactions, upkeep, max_loads=2)
    assert report.count() == 8 and len(calls) == 1


def test_gold_upkeep_matches_reference_sql(spark, small_folder):
    job, sql = jobs.refresh_gold_incrementally_job, gold_upkeep_sql.REFRESH_GOLD_INCREMENTALLY_SQL
    assert_same_rows(job(spark, small_folder), small_folder, sql)


@pytest.mark.parametrize("which", ["small_folder", "odd_folder"])
@pytest.mark.parametrize(
    "job,sql",
    [
        (jobs.assortment_breadth_job, assortment_sql.ASSORTMENT_BREADTH_SQL),
        (jobs.silent_store_alerts_job, streaming_sql.SILENT_STORE_ALERTS_SQL),
        (jobs.customer_visits_job, streaming_sql.CUSTOMER_VISITS_SQL),
        (jobs.repair_sales_ids_job, cleaning_sql.REPAIR_SALES_IDS_SQL),
    ],
    ids=["breadth", "silence", "visits", "repair"],
)
def test_job_matches_reference_sql(spark, request, which, job, sql):
    folder = request.getfixturevalue(which)
    assert_same_rows(job(spark, folder), folder, sql)


def test_silences_do_not_depend_on_order_batches_or_repeats(spark):
    rng = random.Random(4)
    start = dt.datetime(2024, 3, 1)
    rows = [(s, start + dt.timedelta(hours=rng.choice([1, 47, 48, 49, 100]) * i)) for s in ("A", "B", None) for i in range(25)]
    rows += [("C", start), ("D", start + dt.timedelta(hours=2400)), ("E", None)]
    results = set()
    for batches in (1, 3, 7):
        rng.shuffle(rows)
        target = silence.SilentStores(spark, new_run_root(spark, "test-silence"))
        for i in range(batches):
            part = spark.createDataFrame(rows[i::batches] + rows[:2], "store_id string, received_at timestamp_ntz")
            target.process(part, i)
            target.process(part, i)
        results.add(tuple(sorted(map(str, target.alerts().collect()))))
    expected = []
    newest = max(t for _, t in rows if t)
    for store in "ABCD":
        times = sorted({t for s, t in rows if s == store})
        for a, b in itertools.pairwise([*times, None]):
            if (b or newest) - a > dt.timedelta(hours=48):
                expected.append((store, a, a + dt.timedelta(hours=48), b))
    assert len(results) == 1
    assert sorted(map(tuple, target.alerts().collect()), key=str) == sorted(expected, key=str)


def plain_level_starts(values, shortest):
    """The best of all cuts, by trying them."""
    n = len(values)
    best = None
    for k in range(max(n // shortest, 1)):
        for cuts in itertools.combinations(range(shortest, n - shortest + 1), k):
            parts = [values[a:b] for a, b in itertools.pairwise([0, *cuts, n])]
            if k and min(map(len, parts)) < shortest:
                continue
            cost = sum(((p - p.mean()) ** 2).sum() for p in parts) + 2 * math.log(n) * values.var() * (k + 1)
            if best is None or cost < best[0] * (1 - 1e-12) - 1e-12:
                best = cost, [0, *cuts]
    return best[1]


def test_levels_equal_trying_all_cuts():
    rng = np.random.default_rng(8)
    found = set()
    for _ in range(150):
        steps = np.repeat(rng.integers(0, 6, 4) * 100.0, rng.integers(1, 7, 4))
        values = steps + rng.integers(0, 60, len(steps))
        assert level_starts(values, 3) == plain_level_starts(values, 3)
        found.add(len(level_starts(values, 3)))
        assert level_starts(values * 2, 3) == level_starts(values, 3)
    assert len(found) > 2 and level_starts(np.ones(50)) == [0] and level_starts(np.ones(3)) == [0]


def test_levels_cover_every_day_with_sales(spark, odd_folder):
    rows = jobs.store_revenue_levels_job(spark, odd_folder).collect()
    sales = jobs.CleanInputs(spark, odd_folder).sales.filter("store_id is not null and order_date is not null")
    days = sales.groupBy("store_id").agg(F.count_distinct("order_date").alias("days"), F.sum("revenue_eur").alias("eur"))
    for store in days.collect():
        own = sorted((r for r in rows if r.store_id == store.store_id), key=lambda r: r.level_start)
        assert sum(r.sales_days for r in own) == store.days and own[0].change_eur is None
        assert sum(r.sales_days * r.mean_revenue_eur for r in own) == pytest.approx(store.eur)
        assert all(a.level_end < b.level_start for a, b in itertools.pairwise(own))


def test_copies_are_compared_only_where_they_differ(spark, odd_folder):
    source = Landing(spark, odd_folder).transactions
    assert table_copies.compare_copies(source, source.repartition(3), "file_id").count() == 0
    moved = source.withColumn("store_id", F.when(F.col("file_id") % 50 == 1, F.concat("store_id", F.lit(" "))).otherwise(F.col("store_id")))
    altered = moved.unionByName(source.limit(3))
    got = table_copies.compare_copies(source, altered, "file_id")
    back = table_copies.compare_copies(altered, source, "file_id")
    columns = source.columns
    count = lambda t, name: t.groupBy(*columns).agg(F.count("*").alias(name))
    a, b = count(source, "a"), count(altered, "b")
    same = [a[c].eqNullSafe(b[c]) for c in columns]
    expected = a.join(b, same, "full").select(F.coalesce("a", F.lit(0)).alias("a"), F.coalesce("b", F.lit(0)).alias("b")).filter("a <> b")
    numbers = sorted((r.a, r.b) for r in expected.collect())
    assert numbers and sorted((r.source_rows, r.copy_rows) for r in got.collect()) == numbers
    assert sorted((r.copy_rows, r.source_rows) for r in back.collect()) == numbers
    # A NULL that moves to another column is a difference.
    one = spark.createDataFrame([(1, "x", None)], "k long, a string, b string")
    other = spark.createDataFrame([(1, None, "x")], "k long, a string, b string")
    assert table_copies.compare_copies(one, other, "k").count() == 2


def test_few_rows_are_marked_beside_those_looked_for(spark):
    table = spark.range(20_000).withColumn("hash", F.xxhash64("id"))
    wanted = table.filter("id % 100 = 7").select("hash")
    for bits, most in ((1 << 20, 220), (1 << 15, 400)):
        found = {r.id for r in table_copies.marked(table, F.col("hash"), wanted, bits).filter("_marked").collect()}
        assert {i for i in range(20_000) if i % 100 == 7} <= found and len(found) <= most
    assert table_copies.marked(table, F.col("hash"), wanted.limit(0)).filter("_marked").isEmpty()


def test_distinct_rows_keep_nulls_apart_from_text(spark):
    rows = [(1, None, "x"), (1, "x", None), (1, "x", None), (2, "", None), (2, None, None), (2, None, None)]
    found = table_copies.distinct_rows(spark.createDataFrame(rows, "k long, a string, b string")).collect()
    assert sorted(map(str, map(tuple, found))) == sorted(map(str, set(rows)))
