"""Physical plan properties: work stays in the JVM, filters reach the scan, top-k is fused."""

from __future__ import annotations

import pytest

from tessera.plans import cells, messages, retail, sales, sensors, weblogs, words, workforce

JOBS = [sales.run_by_region, sales.run_latest_by_transaction, workforce.run_full_join,
        workforce.run_right_join, words.run_word_counts, weblogs.run_by_status, retail.run_best_city,
        cells.live_cells, cells.run_scan, sensors.run_city_averages, messages.run_latest]


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", JOBS, ids=[f"{j.__module__.rsplit('.', 1)[1]}.{j.__name__}" for j in JOBS])
def test_no_python_evaluation(spark, small_dir, job):
    plan = plan_text(job(spark, small_dir))
    assert "EvalPython" not in plan and "PythonUDF" not in plan


def test_key_lookup_reaches_the_scan(spark, small_dir):
    plan = plan_text(cells.run_get(spark, small_dir))
    assert "row_key" in plan and "IN (0x7031" in plan.replace("In(", "IN (")


def test_top_k_is_fused(spark, small_dir):
    assert "TakeOrderedAndProject" in plan_text(workforce.run_top_salaries(spark, small_dir))
    assert "TakeOrderedAndProject" in plan_text(words.run_top_words(spark, small_dir))


def test_newest_messages_limited_before_shuffle(spark, small_dir):
    assert "WindowGroupLimit" in plan_text(messages.run_latest(spark, small_dir))


def test_reports_aggregate_before_the_shuffle(spark, small_dir):
    plan = plan_text(sales.run_by_region(spark, small_dir))
    assert "partial_sum" in plan and "Exchange hashpartitioning(region" in plan


def test_scans_read_only_needed_columns(spark, small_dir):
    plan = plan_text(words.run_word_counts(spark, small_dir))
    assert "ReadSchema: struct<text:string>" in plan or "[text#" in plan
    assert "doc" not in plan.split("FileScan", 1)[1].split("]")[0]


def test_full_and_right_joins_avoid_shuffling_staff(spark, small_dir):
    for job in (workforce.run_full_join, workforce.run_right_join):
        plan = plan_text(job(spark, small_dir))
        assert "FullOuter" not in plan and "RightOuter" not in plan
        assert "BroadcastHashJoin" in plan


def test_cell_merge_passes_untouched_rows_through_a_broadcast(spark, small_dir):
    plan = plan_text(cells.live_cells(spark, small_dir))
    assert "LeftAnti" in plan and "BroadcastHashJoin" in plan
    assert "partial_max_by" in plan
