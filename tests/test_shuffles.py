"""Large jobs move each till row over the network once, and sort it only there."""

from __future__ import annotations

import re

from pyspark.sql import functions as F

from tillhouse.functions.parse import parse_double, parse_iso_date
from tillhouse.operators import cleaning, history, levels
from tillhouse.plans import incremental
from tillhouse.session import new_run_root
from tillhouse.sources.files import write_csv
from tillhouse.sources.raw import Landing


def _below_shuffles(df) -> list[str]:
    """What the plan does before each of its shuffles by key."""
    return df._jdf.queryExecution().executedPlan().toString().split("Exchange hashpartitioning")[1:]


def test_rejections_shuffle_till_rows_once(spark, small_folder):
    plan = _below_shuffles(cleaning.sales_rejections(Landing(spark, small_folder).transactions))
    assert len(plan) == 1 and "Sort" not in plan[0]


def test_version_history_shuffles_till_rows_once(spark, small_folder):
    plan = _below_shuffles(history.sales_version_history(Landing(spark, small_folder).transactions))
    assert len(plan) == 1 and "Sort" not in plan[0]


def test_withdrawal_shuffles_till_rows_once(spark, small_folder):
    landing = Landing(spark, small_folder)
    withdrawn = spark.createDataFrame([(3,), (4,)], "file_id long").coalesce(1)
    plan = _below_shuffles(history.versions_around_withdrawal(landing.transactions, withdrawn))
    assert "Sort" not in "".join(plan) and sum("transaction_id" in p.split("\n")[0] for p in plan) == 1


def test_versions_of_a_log_are_not_sorted_before_the_shuffle(spark, small_folder):
    root = new_run_root(spark, "test-log-plan")
    silver = incremental.incremental_sales_upsert(spark, Landing(spark, small_folder), root, days_per_batch=400)
    plan = _below_shuffles(silver)
    assert len(plan) == 1 and "Sort" not in plan[0]


def test_sale_versions_are_sorted_by_the_hash_of_their_id(spark, small_folder):
    versions = cleaning.latest_sale_versions(Landing(spark, small_folder).transactions)
    plan = versions._jdf.queryExecution().executedPlan().toString()
    hashed = re.search(r"xxhash64\(transaction_id#\d+, 42\) AS (_\w+#\d+L?)", plan)
    sorts = re.findall(r"Sort \[(\S+) ASC", plan)
    assert hashed and sorts and set(sorts) == {hashed[1]}
    assert versions.count() == versions.select("transaction_id").distinct().count()


def test_levels_are_searched_in_many_tasks(spark, small_folder):
    found = levels.store_revenue_levels(cleaning.clean_sales(Landing(spark, small_folder).transactions))
    tasks = {r.task for r in found.select(F.spark_partition_id().alias("task")).collect()}
    assert len(tasks) > 4


def test_crowded_ids_give_the_same_rows(spark, small_folder, monkeypatch):
    raw = Landing(spark, small_folder).transactions
    withdrawn = raw.select("file_id").distinct().filter("file_id % 3 = 0")

    def results():
        found = [cleaning.sales_rejections(raw), history.sales_version_history(raw)]
        found.append(history.versions_around_withdrawal(raw, withdrawn))
        return [sorted(map(str, df.select(sorted(df.columns)).collect())) for df in found]

    usual = results()
    monkeypatch.setattr(cleaning, "CROWD", 1)  # every repeated id is crowded
    assert cleaning.crowded_keys(raw, "transaction_id")
    assert results() == usual


def test_csv_files_are_bounded(spark, tmp_path):
    assert write_csv(spark.range(10).coalesce(1), f"{tmp_path}/rows", file_rows=4) == 10
    assert len(list((tmp_path / "rows").glob("part-*.csv"))) == 3


def test_values_are_parsed_without_repeating_slow_steps(spark):
    rows = spark.createDataFrame([("2024-02-29", "1.5")], "d string, x string")
    parsed = rows.select(parse_iso_date("d").alias("d"), parse_double("x").alias("x"))
    plan = parsed._jdf.queryExecution().optimizedPlan().toString()
    assert "gettimestamp" not in plan and "translate" not in plan and plan.count("RLIKE") == 2
    assert parsed.select(F.col("d").cast("string"), "x").first() == ("2024-02-29", 1.5)
